"""A size-bounded Bloom filter for dropping unmatched rows before a join's shuffle.

The filter has no false negatives. Exceeding its capacity only raises the false positive rate, so
more rows reach the join but the result is still exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsloom.functions.expressions import named_columns
from oddsloom.functions.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_CELLS = 1 << 21  # 16 MB
EVERYTHING = np.array([-1], np.int64)
_BIT_CHOICES = (40, 46, 52)


def sieve_of(rows: DataFrame, key: str) -> np.ndarray:
    """Build a Bloom filter from a column of 64-bit hashes. Each hash sets three bits in one 64-bit cell."""
    num_cells = min(1 << rows.count().bit_length(), MAX_CELLS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))" for shift in _BIT_CHOICES
    )
    cells = (
        rows.groupBy(*named_columns(cell=f"{key} & {num_cells - 1}"))
        .agg(*named_columns(bits=f"bit_or({bitmask_sql})"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_cells, np.int64)
    bloom_filter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom_filter


def might_contain(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key against the Bloom filter. False means the key is definitely absent."""
    cells = sieve[keys & (len(sieve) - 1)]
    all_bits_set = 1
    for shift in _BIT_CHOICES:
        all_bits_set = all_bits_set & (cells >> ((keys >> shift) & 63))
    return all_bits_set.astype(bool)


def bloom_prefilter(rows: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Return all ``rows`` whose ``key`` appears in ``build_side``, plus any false positives."""
    return rows.filter(bloom_predicate(build_side, key))


def bloom_predicate(build_side: DataFrame, key: str) -> Column:
    """Build the filter condition used by :func:`bloom_prefilter`. It never evaluates to null."""
    bloom_filter = sieve_of(
        build_side.select(*named_columns(hash=f"xxhash64({key})")), "hash"
    )

    def probe_filter(hashes: pa.Array) -> pa.Array:
        return pa.array(might_contain(bloom_filter, hashes.to_numpy()))

    return F.arrow_udf(probe_filter, "boolean")(F.xxhash64(key))
