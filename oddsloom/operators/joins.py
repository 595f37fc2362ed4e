"""Many-to-one joins that let Spark split the partitions skewed by hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsloom.functions.expressions import named_columns
from oddsloom.session import get_broadcast_threshold
from oddsloom.sources.scratch import materialize

# Bloom filter size in 64-bit words, which bounds the prefilter's broadcast regardless of the number of keys.
SIEVE_WORDS = 1 << 20


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    *keys: str,
    how: str = "inner",
    busiest: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that is unique on ``keys``.

    No join hint is set, so Spark broadcasts the dimension only if it is within the session's broadcast threshold.
    Otherwise both sides are shuffled, and adaptive query execution splits skewed partitions across many
    tasks. It only does so if no other operator reuses the join's partitioning, as an aggregation on the
    same key before or after it would. Casting a join key to binary gives the join its own partitioning.
    Consecutive lookups on the same keys would still share theirs, so join such dimensions to each other first.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``busiest`` holds the result of
    :func:`get_hot_dimension_rows`, facts with a hot key use a broadcast join and only the rest are shuffled.
    """
    if busiest is not None:
        busiest, is_hot_key = F.broadcast(busiest), F.expr(
            f"xxhash64({', '.join(keys)}) = _entry"
        )
        cold_joined = join_dimension(
            *(
                side.join(busiest, is_hot_key, "left_anti")
                for side in (facts, dimension)
            ),
            *keys,
            how=how,
        )
        return (
            cold_joined
            if how == "left_anti"
            else facts.join(busiest, is_hot_key)
            .select(*cold_joined.columns)
            .union(cold_joined)
        )
    aliases = {key: f"_lookup_{key}" for key in keys}
    first_key, *other_keys = keys
    conditions = [f"binary(string({first_key})) = binary(string({aliases[first_key]}))"]
    conditions += [f"{key} = {aliases[key]}" for key in other_keys]
    joined = facts.join(
        dimension.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def with_market_columns(
    events: DataFrame,
    contracts: DataFrame,
    *columns: str,
    how: str = "inner",
    busiest_in: DataFrame | None = None,
) -> DataFrame:
    """Add ``columns``, given as SQL expressions over the market table, to ``events`` by joining on ``contractId``.

    If ``busiest_in`` is given, it must be a superset of ``events``. Events on its hottest markets avoid the shuffle.
    """
    markets = contracts.selectExpr("id AS contractId", *columns)
    hot_markets = (
        None
        if busiest_in is None
        else get_hot_dimension_rows(busiest_in, markets, "contractId")
    )
    return join_dimension(events, markets, "contractId", how=how, busiest=hot_markets)


def get_hot_dimension_rows(
    facts: DataFrame, dimension: DataFrame, key: str
) -> DataFrame | None:
    """Return the ``dimension`` rows most referenced by ``facts``, as many as fit the session's broadcast threshold.

    Return None if all or none of the rows fit, since splitting the join would not help. ``key`` must be a string
    column and the other columns numeric. To fit more rows, the key is replaced by its 64-bit hash. The join stays
    exact for these facts and any subset of them, because a key is excluded if its hash collides with that of
    another key on either side, or if it is duplicated in the dimension.
    """
    value_cols = [name for name in dimension.columns if name != key]
    threshold = get_broadcast_threshold(facts.sparkSession)
    row_bytes = 8 * (1 + len(value_cols))
    row_budget = threshold // row_bytes
    if (
        row_budget < 1
        or (
            dimension.selectExpr(f"sum(octet_length({key}) + {row_bytes})").first()[0]
            or 0
        )
        <= threshold
    ):
        return None
    agg_exprs = named_columns(
        {name: f"max({name})" for name in value_cols},
        _uses="sum(_uses)",
        _rows="sum(_rows)",
    )
    candidates = materialize(
        facts.select(key, *named_columns(_uses="1L"))
        .unionByName(
            dimension.dropna(subset=key).select("*", *named_columns(_rows="1L")),
            allowMissingColumns=True,
        )
        .groupBy(key)
        .agg(*agg_exprs)
        .groupBy(*named_columns(_entry=f"xxhash64({key})"))
        .agg(*agg_exprs, *named_columns(_keys="count(*)"))
        .filter("_keys = 1 AND _rows = 1 AND _uses > 0")
        .select("_entry", "_uses", *value_cols)
    )
    # Safe to collect: counts that sum to N have at most sqrt(2N) distinct values.
    for frequency, num_keys in sorted(
        candidates.groupBy("_uses").count().collect(), reverse=True
    ):
        row_budget -= num_keys
        if row_budget < 0:
            return candidates.filter(f"_uses > {frequency}").drop("_uses")
    return candidates.drop("_uses")


def prefilter_by_keys(
    facts: DataFrame, keys_df: DataFrame, *keys: str, how: str = "left_semi"
) -> DataFrame:
    """Return the ``facts`` whose ``keys`` occur in ``keys_df``, plus a few false positives, using a Bloom filter.

    The facts are not shuffled, so applying this before an exact join keeps most unmatched rows out of its shuffle.
    With ``left_anti`` it returns the remaining facts, which are guaranteed to have no match. The keys must have the
    same types on both sides. Beyond tens of millions of keys the filter saturates, which only adds false positives.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({key_hash}, 18) % {SIEVE_WORDS}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = keys_df.groupBy(*named_columns(_sieve_word=word_index)).agg(
        *named_columns(_sieve_bits=f"bit_or({bit_mask})")
    )
    return facts.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _sieve_word AND (({bit_mask}) & ~_sieve_bits) = 0"),
        how,
    )


def marked(facts: DataFrame, keys_df: DataFrame, *keys: str, flag: str) -> DataFrame:
    """Return all ``facts`` with a boolean column ``flag`` that is true for rows passing :func:`prefilter_by_keys`."""
    return prefilter_by_keys(facts, keys_df, *keys, how="left").select(
        *facts.columns, *named_columns({flag: "_sieve_word IS NOT NULL"})
    )
