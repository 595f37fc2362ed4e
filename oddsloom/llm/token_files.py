"""Read and write a tokenized corpus as Simple-8b compressed binary files, sorted by ascending ``doc_id``.

Each task writes one *shard*, a ``doc_id`` range, to files whose names sort in the same order. A file is a
sequence of self-contained *frames*, each covering about 1 MB of text. All numbers are little-endian and every
section of a frame is 8-byte aligned, so files can be memory-mapped:

====================  ===============================================================================
header, 7 x uint64    CRC-32 of the remaining bytes up to the trailer; shard; token offset in the shard;
                      document, token, word and escape counts
documents             per document: int64 ``doc_id``, uint32 token count, uint32 flag (0 for a null id)
block offsets         two uint32 per block plus a final pair: offsets into the words and the escapes
words                 uint64 each
escapes               uint32 each, zero-padded to an even count
trailer               the eight bytes ``S8BFRAME``
====================  ===============================================================================

``_manifest.json`` is written last. It identifies the tokenizer and records each shard's token count, which is
used to convert shard offsets to corpus offsets.
"""

from __future__ import annotations

import hashlib
import json
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.tasks import register_pickle_by_value
from oddsloom.llm.blocks import BLOCK_BYTES, find_run_starts, to_utf8_bytes
from oddsloom.llm.corpus import select_document_columns
from oddsloom.llm.simple8b import IDS_PER_BLOCK, PackedIds, pack, unpack
from oddsloom.llm.token_ids import Encoder
from oddsloom.sources import files

register_pickle_by_value(__name__)

FORMAT = "simple8b-frames-1"
MANIFEST = "_manifest.json"
FRAMES_PER_FILE = 64
_TRAILER = b"S8BFRAME"
_HEADER, _HEADER_BYTES = "<7Q", 56
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "<u4")])
_TOTALS_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("shard", "documents", "tokens")]
)


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class Frame(NamedTuple):
    """Consecutive ``documents`` of a ``shard``, beginning at token offset ``start`` within that shard."""

    shard: int
    start: int
    documents: np.ndarray
    packed: PackedIds

    def ids_of(self, doc_index: int) -> np.ndarray:
        """Return the token ids of one document without unpacking the others."""
        start = int(self.documents["n_tokens"][:doc_index].sum())
        return unpack(
            self.packed, start, start + int(self.documents["n_tokens"][doc_index])
        )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    frames_per_file: int = FRAMES_PER_FILE,
) -> dict:
    """Tokenize each text, append ``end_id``, write to the new directory ``path``, and return the manifest.

    The texts are shuffled once, then encoded, packed and written in a single pass. Spark commits the files, so
    an executor failure leaves no partial output. Only the driver reads ``tokenizer_file``.

    A null or empty text produces only ``end_id``. Null ids sort first. Rows with the same id are ordered by a
    hash of their text, and duplicate rows are kept. Texts are never truncated, other columns are ignored, and
    an empty input produces a directory with no frames.
    """
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must fit 32 bits")
    spark = documents.sparkSession
    config = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = spark.sparkContext.broadcast({"config": config})
    observation = Observation()
    frames = (
        select_document_columns(documents)
        .select("doc_id", "text", *named_columns(tie="xxhash64(text)"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .mapInArrow(
            partial(_encode_shard_frames, shared=shared, end_id=end_id),
            "frame binary, totals struct<shard: bigint, documents: bigint, tokens: bigint>",
        )
        .observe(observation, *named_columns(shards="collect_set(totals)"))
    )
    # The text sink writes string bytes unchanged, and its line separator serves as the frame trailer.
    writer = frames.selectExpr("string(frame)").write.option(
        "maxRecordsPerFile", frames_per_file
    )
    writer.text(path, compression="none", lineSep=_TRAILER.decode())
    shared.destroy()
    manifest = {
        "format": FORMAT,
        "tokenizer_sha256": hashlib.sha256(config.encode()).hexdigest(),
        "end_id": end_id,
        "shards": (
            [shard.asDict() for shard in sorted(observation.get["shards"])]
            if files.size(spark, path)
            else []
        ),
    }
    files.write_text(spark, f"{path}/{MANIFEST}", json.dumps(manifest))
    return manifest


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or little-endian uint32 bytes if ``as_bytes`` is set. A corrupt frame fails the read.
    """
    manifest = json.loads(files.read_text(spark, f"{path}/{MANIFEST}"))
    if manifest["format"] != FORMAT:
        raise ValueError(f"{path} is in the format {manifest['format']}, not {FORMAT}")
    shards = manifest["shards"]
    shard_starts = dict(
        zip(
            (s["shard"] for s in shards),
            accumulate((s["tokens"] for s in shards), initial=0),
            strict=False,
        )
    )
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(
            partial(_decode_token_files, shard_starts=shard_starts, as_bytes=as_bytes),
            f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<bigint>'}",
        )
    )


def read_frames(content: bytes | memoryview) -> Iterator[Frame]:
    """Yield the frames of one file as zero-copy views of ``content``. Does not require a Spark session."""
    remaining = memoryview(content).cast("B")
    while remaining:
        if len(remaining) < _HEADER_BYTES:
            raise CorruptTokenFileError("a frame is cut short")
        checksum, shard, start, num_documents, num_tokens, num_words, num_escapes = (
            struct.unpack_from(_HEADER, remaining)
        )
        sizes = [
            _DOCUMENT_DTYPE.itemsize * num_documents,
            8 * (-(-num_tokens // IDS_PER_BLOCK) + 1),
            8 * num_words,
        ]
        boundaries = list(
            accumulate(
                [*sizes, 8 * -(-num_escapes // 2), len(_TRAILER)], initial=_HEADER_BYTES
            )
        )
        documents, offsets, words, escapes, trailer = (
            remaining[begin:end] for begin, end in pairwise(boundaries)
        )
        if trailer != _TRAILER or zlib.crc32(remaining[8 : boundaries[-2]]) != checksum:
            raise CorruptTokenFileError(
                f"a frame of shard {shard} is cut short or fails its checksum"
            )
        offsets = np.frombuffer(offsets, "<u4").reshape(-1, 2)
        escapes = np.frombuffer(escapes, "<u4")[:num_escapes]
        packed = PackedIds(num_tokens, offsets, np.frombuffer(words, "<u8"), escapes)
        yield Frame(shard, start, np.frombuffer(documents, _DOCUMENT_DTYPE), packed)
        remaining = remaining[boundaries[-1] :]


def _serialize_frame(frame: Frame) -> bytes:
    """Serialize a frame, excluding its trailer."""
    num_tokens, offsets, words, escapes = frame.packed
    header = struct.pack(
        _HEADER,
        0,
        frame.shard,
        frame.start,
        len(frame.documents),
        num_tokens,
        len(words),
        len(escapes),
    )
    sections = [
        frame.documents,
        offsets.astype("<u4"),
        words.astype("<u8"),
        escapes.astype("<u4"),
    ]
    payload = b"".join(
        [
            header[8:],
            *(section.tobytes() for section in sections),
            bytes(len(escapes) % 2 * 4),
        ]
    )
    return zlib.crc32(payload).to_bytes(8, "little") + payload


def _encode_shard_frames(
    batches: Iterator[pa.RecordBatch], shared: Broadcast[dict], end_id: int
) -> Iterator[pa.RecordBatch]:
    """Encode a partition as one row per frame. The last row also contains the shard's ``totals``."""

    def split_into_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES)
        return (batch[begin:end] for begin, end in pairwise([*starts, len(batch)]))

    # A broadcast value lives as long as its worker, so later tasks on that worker reuse the encoder's word cache.
    encoder = shared.value.setdefault("encoder", Encoder(shared.value["config"]))
    totals = {"shard": TaskContext.get().partitionId(), "documents": 0, "tokens": 0}
    end_bytes = end_id.to_bytes(4, "little")
    for block, next_block in pairwise(
        chain(chain.from_iterable(map(split_into_blocks, batches)), [None])
    ):
        encoded = encoder.encode(to_utf8_bytes(block["text"]))
        documents = np.zeros(len(block), _DOCUMENT_DTYPE)
        documents["doc_id"], documents["has_id"] = (
            block["doc_id"].fill_null(0),
            block["doc_id"].is_valid(),
        )
        documents["n_tokens"] = [len(ids) // 4 + 1 for ids in encoded]
        packed = pack(np.frombuffer(end_bytes.join([*encoded, b""]), "<u4"))
        frame = _serialize_frame(
            Frame(totals["shard"], totals["tokens"], documents, packed)
        )
        totals["documents"] += len(documents)
        totals["tokens"] += packed.count
        yield pa.record_batch(
            {
                "frame": [frame],
                "totals": pa.array(
                    [totals if next_block is None else None], _TOTALS_TYPE
                ),
            }
        )


def _decode_token_files(
    batches: Iterator[pa.RecordBatch], shard_starts: dict[int, int], as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    contents = (
        content.as_buffer() for batch in batches for content in batch["content"]
    )
    for shard, start, documents, packed in chain.from_iterable(
        map(read_frames, contents)
    ):
        ids = unpack(packed)
        lengths = documents["n_tokens"].astype(np.int64)
        offsets = np.append(0, np.cumsum(lengths))
        if as_bytes:
            buffers = [
                None,
                pa.py_buffer(4 * offsets),
                pa.py_buffer(ids.astype("<u4", copy=False)),
            ]
            ids_column = pa.Array.from_buffers(
                pa.large_binary(), len(lengths), buffers
            ).cast(pa.binary())
        else:
            ids_column = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.astype(np.int64)
            )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["has_id"] == 0
                ),
                "start": shard_starts[shard] + start + offsets[:-1],
                "n_tokens": lengths,
                "ids": ids_column,
            }
        )
