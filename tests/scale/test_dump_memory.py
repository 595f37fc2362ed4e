from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from oddsloom.sources import json_segments


@pytest.mark.parametrize(
    "step", [json_segments.scan_chunk_runs, json_segments._iter_rows]
)
def test_task_does_not_copy_entire_arrow_batch(step):
    chunk = {"kind": "bets", "file_name": "f", "body": b"x" * 8192}
    batch = pa.RecordBatch.from_pylist(
        [chunk | {"chunk_no": n, "segment_no": n // 64} for n in range(5000)]
    )
    tracemalloc.start()
    try:
        assert sum(1 for _ in step(iter([batch])))
        assert tracemalloc.get_traced_memory()[1] < batch.nbytes / 4
    finally:
        tracemalloc.stop()
