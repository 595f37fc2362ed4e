"""Executor-side steps for splitting a JSON array into elements, one segment of text at a time.

Only quotes, backslashes, brackets and commas are inspected. These are single bytes that never occur
inside a multi-byte UTF-8 character, so a segment may start and end at any byte offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs

from oddsloom.functions.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]
# Takes a segment row and start/stop offsets, and returns that byte range. A stop of None reads to the end.
SegmentReader = Callable[[dict, int, int | None], bytes]

_OUTSIDE, _IN_STRING, _AFTER_BACKSLASH = range(3)
_QUOTE, _BACKSLASH, _COMMA = b'"\\,'
_IS_STRUCTURAL_BYTE = bytes(code in b'"[]{},' for code in range(256))
_DEPTH_DELTA = np.array(
    [(code in b"[{") - (code in b"]}") for code in range(256)], np.int8
)
_ROWS_PER_BATCH = 10_000
# Convert rows to Python objects in slices of this size to avoid holding a second copy of the batch in memory.
_ROWS_PER_SLICE = 64


def read_body(segment: dict, start: int, stop: int | None) -> bytes:
    """Read a byte range from a segment stored inline in the row's ``body``."""
    return segment["body"][start:stop]


def read_file_range(segment: dict, start: int, stop: int | None, width: int) -> bytes:
    """Read a byte range from a segment of a file that is split into ``width``-byte segments."""
    scheme, _, location = segment["file_name"].partition(":")
    if scheme == "file":
        filesystem = pyarrow.fs.LocalFileSystem()
    else:
        filesystem, location = pyarrow.fs.FileSystem.from_uri(
            f"{scheme.replace('s3a', 's3')}:{location}"
        )
    with filesystem.open_input_file(location) as file:
        return file.read_at(
            (width if stop is None else stop) - start,
            segment["segment_no"] * width + start,
        )


class _ScanResult(NamedTuple):
    """The result of scanning a segment from one initial state. Depths are relative to the segment start.

    Element separators are the least deeply nested commas possible, so only the commas at the
    segment's minimum comma depth are tracked.
    """

    end_state: int
    depth_change: int
    comma_depth: int = 0
    commas: int = 0
    first_comma: int = 0
    last_comma: int = 0


def _find_structural_bytes(body: bytes) -> tuple[np.ndarray, bool]:
    """Return the offsets of unescaped quotes, brackets and commas, and whether the text ends mid-escape."""
    is_structural = np.append(
        np.frombuffer(body.translate(_IS_STRUCTURAL_BYTE), bool), True
    )
    backslashes = np.flatnonzero(np.frombuffer(body, np.uint8) == _BACKSLASH)
    is_run_start = np.diff(backslashes, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, backslashes, 0))
    is_structural[backslashes[(backslashes - run_start) % 2 == 0] + 1] = False
    return np.flatnonzero(is_structural[:-1]), not is_structural[-1]


def _scan_structure(
    tokens: np.ndarray, in_string: bool
) -> tuple[np.ndarray, np.ndarray, int, bool]:
    """Return the indices and depths of commas outside strings, and the final depth and in-string state."""
    string_mask = np.logical_xor.accumulate(np.append(in_string, tokens == _QUOTE))
    depths = np.cumsum(np.append(0, _DEPTH_DELTA.take(tokens) * ~string_mask[1:]))
    commas = np.flatnonzero((tokens == _COMMA) & ~string_mask[1:])
    return commas, depths[commas], int(depths[-1]), bool(string_mask[-1])


def _scan(body: bytes) -> list[_ScanResult]:
    """Scan a segment from each initial state: outside a string, inside a string, and after a backslash."""
    if not body:
        return [
            _ScanResult(state, 0) for state in (_OUTSIDE, _IN_STRING, _AFTER_BACKSLASH)
        ]
    text = np.frombuffer(body, np.uint8)

    def scan_from_state(
        positions: np.ndarray, ends_mid_escape: bool, in_string: bool
    ) -> _ScanResult:
        commas, depths, depth_change, ends_in_string = _scan_structure(
            text[positions], in_string
        )
        end_state = (
            (_AFTER_BACKSLASH if ends_mid_escape else _IN_STRING)
            if ends_in_string
            else _OUTSIDE
        )
        if not len(commas):
            return _ScanResult(end_state, depth_change)
        comma_offsets = positions[commas[depths == depths.min()]]
        return _ScanResult(
            end_state,
            depth_change,
            depths.min(),
            len(comma_offsets),
            comma_offsets[0],
            comma_offsets[-1],
        )

    structure = _find_structural_bytes(body)
    outside_scan = scan_from_state(*structure, False)
    in_string_scan = scan_from_state(*structure, True)
    if body[0] not in (_QUOTE, _BACKSLASH):
        return [outside_scan, in_string_scan, in_string_scan]
    positions, ends_mid_escape = _find_structural_bytes(body[1:])
    return [
        outside_scan,
        in_string_scan,
        scan_from_state(positions + 1, ends_mid_escape, True),
    ]


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _get_segment_key(segment: dict) -> dict:
    return {name: segment[name] for name in ("kind", "file_name", "segment_no")}


def scan_segments(read: SegmentReader, batches: Batches) -> Batches:
    """Yield each segment's ``size`` and its three ``scans``, one per initial state."""
    for segment in _iter_rows(batches):
        body = read(segment, 0, None)
        scans = [list(scan) for scan in _scan(body)]
        yield pa.RecordBatch.from_pylist(
            [{**_get_segment_key(segment), "size": len(body), "scans": scans}]
        )


def scan_chunk_runs(batches: Batches) -> Batches:
    """Yield the first ``chunk_no``, ``size`` and ``scans`` of each run of consecutive chunks in a segment."""
    for batch in filter(len, batches):
        chunk_metadata = batch.drop_columns("body").append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        chunks = sorted(
            chunk_metadata.to_pylist(), key=itemgetter("kind", "file_name", "chunk_no")
        )
        results = []
        for _, indexed_chunks in groupby(
            enumerate(chunks),
            lambda item: (_get_segment_key(item[1]), item[1]["chunk_no"] - item[0]),
        ):
            run = [chunk for _, chunk in indexed_chunks]
            body = b"".join(batch["body"][chunk["row"]].as_py() for chunk in run)
            scans = [list(scan) for scan in _scan(body)]
            results.append(
                {
                    "chunk_no": run[0]["chunk_no"],
                    **_get_segment_key(run[0]),
                    "size": len(body),
                    "scans": scans,
                }
            )
        yield pa.RecordBatch.from_pylist(results)


def chain_scans(batches: Batches) -> Batches:
    """Merge the scans of ordered chunk runs into one ``size`` and set of ``scans`` per segment."""

    def merge_runs(segment_key: dict, runs: Iterator[dict]) -> dict:
        size, scans = 0, _scan(b"")
        for run in runs:
            scans = [
                _merge_scans(scan, size, _ScanResult(*run["scans"][scan.end_state]))
                for scan in scans
            ]
            size += run["size"]
        return {**segment_key, "size": size, "scans": [list(scan) for scan in scans]}

    return _to_record_batches(
        merge_runs(*group) for group in groupby(_iter_rows(batches), _get_segment_key)
    )


def _merge_scans(left: _ScanResult, left_size: int, right: _ScanResult) -> _ScanResult:
    """Merge the scans of two adjacent byte ranges, the first of which is ``left_size`` bytes long."""
    merged = left._replace(
        end_state=right.end_state, depth_change=left.depth_change + right.depth_change
    )
    right_comma_depth = left.depth_change + right.comma_depth
    if not right.commas or left.commas and left.comma_depth < right_comma_depth:
        return merged
    if not left.commas or right_comma_depth < left.comma_depth:
        merged = merged._replace(
            comma_depth=right_comma_depth,
            commas=0,
            first_comma=left_size + right.first_comma,
        )
    return merged._replace(
        commas=merged.commas + right.commas, last_comma=left_size + right.last_comma
    )


def _to_record_batches(rows: Iterator[dict]) -> Batches:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def find_cuts(batches: Batches) -> Batches:
    """Find split points from each file's ordered scans. Streams only per-segment metadata, never the text."""
    segments_by_file = groupby(_iter_rows(batches), itemgetter("kind", "file_name"))
    return _to_record_batches(
        chain.from_iterable(
            _find_split_points(segments) for _, segments in segments_by_file
        )
    )


def _find_split_points(segments: Iterator[dict]) -> Iterator[dict]:
    """Yield the split points of each segment in one file.

    A segment's first element starts ``reach`` segments earlier and is ``open_bytes`` long at the first split point.
    """
    state = _OUTSIDE
    depth = 0
    element_count = 0
    open_bytes = 0
    lookback = 0
    for segment, next_segment in pairwise(chain(segments, [None])):
        scan = _ScanResult(*segment["scans"][state])
        separator_count = scan.commas if depth + scan.comma_depth == 1 else 0
        open_bytes += scan.first_comma if separator_count else segment["size"]
        state = scan.end_state
        depth = depth + scan.depth_change
        yield {
            **_get_segment_key(segment),
            "size": segment["size"],
            "first_element": element_count,
            "commas": separator_count,
            "first_comma": scan.first_comma,
            "last_comma": scan.last_comma,
            "is_last": next_segment is None,
            "is_closed": state == _OUTSIDE and depth == 0,
            "open_bytes": open_bytes,
            "reach": lookback,
        }
        element_count = element_count + separator_count
        lookback = lookback + 1
        if separator_count:
            open_bytes = segment["size"] - scan.last_comma - 1
            lookback = 1


def elements_of_runs(read: SegmentReader, batches: Batches) -> Batches:
    """Yield the elements that end in each run, in order. Each segment is a split-point row, then any chunk rows."""

    def assemble_segment(rows: Iterator[dict]) -> dict:
        return next(rows) | {"body": b"".join(chunk["body"] for chunk in rows)}

    for _, run in groupby(_iter_rows(batches), itemgetter("kind", "file_name", "run")):
        yield from _read_run_elements(
            read,
            (
                assemble_segment(rows)
                for _, rows in groupby(run, itemgetter("segment_no"))
            ),
        )


def _read_run_elements(read: SegmentReader, segments: Iterator[dict]) -> Batches:
    """Yield one run's elements. Segments preceding the run contribute only the text after the last separator."""
    pending_parts, run_first_element = [], None
    for segment in segments:
        if segment["is_own"] and run_first_element is None:
            run_first_element = segment["first_element"]
        tail_start = segment["last_comma"] + 1 if segment["commas"] else 0
        if segment["is_own"] and (segment["commas"] or segment["is_last"]):
            body = read(segment, 0, None if segment["is_last"] else tail_start)
            yield _extract_segment_elements(
                segment, b"".join(pending_parts), body, run_first_element
            )
        if segment["commas"]:
            pending_parts.clear()
        pending_parts.append(read(segment, tail_start, None))


def _extract_segment_elements(
    segment: dict, prefix: bytes, body: bytes, run_first_element: int
) -> pa.RecordBatch:
    """Split a segment into elements. ``prefix`` is the start of the first element, from earlier segments."""
    split_points = np.zeros(0, np.int64)
    if segment["commas"]:
        inner = body[segment["first_comma"] : segment["last_comma"] + 1]
        positions, _ = _find_structural_bytes(inner)
        commas, depths, _, _ = _scan_structure(
            np.frombuffer(inner, np.uint8)[positions], in_string=False
        )
        split_points = (
            len(prefix) + segment["first_comma"] + positions[commas[depths == 0]]
        )
    text = np.delete(np.frombuffer(prefix + body, np.uint8), split_points)
    count = len(split_points) + segment["is_last"]
    offsets = np.concatenate(
        [[0], split_points - np.arange(len(split_points)), [len(text)]]
    ).astype(np.int32)
    return pa.record_batch(
        {
            "kind": pa.repeat(segment["kind"], count),
            "file_name": pa.repeat(segment["file_name"], count),
            "first_element": np.full(count, run_first_element),
            "element_no": segment["first_element"] + np.arange(count),
            "text": pa.Array.from_buffers(
                pa.binary(), count, [None, pa.py_buffer(offsets), pa.py_buffer(text)]
            ),
            "is_last": np.arange(count) == len(split_points),
        }
    )
