"""Skew-resistant joins, deduplication and running aggregates for tables with hot keys."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    bit_or,
    broadcast,
    call_function,
    col,
    create_map,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stationlake.functions.common import all_of
from stationlake.workspace import (
    checkpoint,
    estimate_size_bytes,
    materialise_to_parquet,
    get_shuffle_partitions,
)

ROWS_PER_SLICE = 50_000
SLICES_PER_TASK = 4
SAMPLE_FRACTION = 0.01
FILTER_WORDS = 1 << 19

# Spark decides whether to broadcast based on file size, so the files must not be much smaller than the raw data.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order``. Null keys are grouped like any other value.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*key, *order)]
    latest_rows = rows.groupBy(*key).agg(
        max_by(struct(*order, *value_cols), struct(*order)).alias("winner")
    )
    return latest_rows.select(*key, "winner.*").select(rows.columns)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    null_matches: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join on the ``key`` columns, salting the hot keys in ``rows``.

    A ``lookup`` within Spark's broadcast threshold is joined directly. Otherwise, each hot key is split into salt
    buckets and its lookup rows are replicated to every bucket. Adaptive query execution (AQE) cannot do this
    when ``lookup`` is itself aggregated on the key, as it is for most callers.
    """
    right_key = [f"lookup_{name}" for name in key]
    is_semi_or_anti = how in ("semi", "anti")
    lookup = (lookup.select(*key) if is_semi_or_anti else lookup).withColumnsRenamed(
        dict(zip(key, right_key))
    )
    join_condition = all_of(
        col(left).eqNullSafe(col(right)) if null_matches else col(left) == col(right)
        for left, right in zip(key, right_key)
    )
    if within_broadcast_threshold(lookup):
        return rows.join(lookup, join_condition, how).drop(*right_key)
    if is_semi_or_anti:
        lookup = lookup.distinct()
    if salt_counts := compute_salt_counts(rows, key):
        # The partition id spreads identical rows across salts and, unlike a random number, is stable on task retry.
        salt = pmod(
            xxhash64(spark_partition_id(), *rows.columns), _salt_count(salt_counts, key)
        )
        rows = rows.withColumn("slice", salt.cast("int"))
        lookup = lookup.withColumn(
            "lookup_slice",
            explode(sequence(lit(0), _salt_count(salt_counts, right_key) - 1)),
        )
        join_condition &= col("slice") == col("lookup_slice")
    return rows.join(lookup, join_condition, how).drop(
        *right_key, "slice", "lookup_slice"
    )


def bloom_filter_by_key(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the ``rows`` whose ``key`` may exist in ``lookup`` (null-safe), without shuffling ``rows``.

    The Bloom filter has at most ``FILTER_WORDS`` words, so it can be broadcast regardless of the size of ``lookup``.
    False positives are possible, and become increasingly common beyond a few million keys.
    """

    def hash_to_word_and_mask(
        key_cols: Sequence[Column | str],
    ) -> tuple[Column, Column]:
        key_hash = xxhash64(*key_cols)
        one = lit(1).cast("bigint")
        bits = (
            call_function("shiftleft", one, shiftrightunsigned(key_hash, shift) % 64)
            for shift in (46, 52, 58)
        )
        return pmod(key_hash, FILTER_WORDS), reduce(lambda a, b: a.bitwiseOR(b), bits)

    word_index, mask = hash_to_word_and_mask(
        [col(name).try_cast(rows.schema[name].dataType) for name in key]
    )
    bloom_filter = lookup.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    word_index, mask = hash_to_word_and_mask(key)
    might_contain = (col("filter_word") == word_index) & (
        col("filter_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "semi")


def ensure_size_estimate(lookup: DataFrame) -> DataFrame:
    """Materialise a ``lookup`` expected to be small, unless its plan statistics already allow a broadcast."""
    return (
        lookup
        if within_broadcast_threshold(lookup)
        else materialise_to_parquet(lookup, **_UNCOMPRESSED_PARQUET_OPTIONS)
    )


def is_skew_join_enabled(rows: DataFrame) -> bool:
    """Check whether AQE is configured to split skewed partitions when joining two stored tables."""
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(
        rows.sparkSession.conf.get(name).lower() == "true" for name in config_keys
    )


def within_broadcast_threshold(rows: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``rows`` is within the auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def compute_salt_counts(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets, estimated from a sample.

    The target bucket size is at least the average rows per task divided by ``SLICES_PER_TASK``. This bounds how many
    keys can exceed it, so all of them are collected and split to that size.
    """
    max_hot_keys = SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    sampled = rows.select(xxhash64(*key).alias("key_hash")).sample(
        SAMPLE_FRACTION, seed=0
    )
    frequent_keys = (
        sampled.rollup("key_hash")
        .count()
        .filter(col("count") > SAMPLE_FRACTION * ROWS_PER_SLICE)
    )
    counts = dict(frequent_keys.orderBy(desc("count")).take(max_hot_keys + 1))
    bucket_size = max(
        SAMPLE_FRACTION * ROWS_PER_SLICE, counts.pop(None, 0) / max_hot_keys
    )
    return {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in counts.items()
        if count > bucket_size
    }


def salt_by_partition(rows: DataFrame, key: Sequence[str]) -> Column:
    """Return a salt column: the input partition id for hot keys in ``rows``, and 0 for all other keys."""
    salt_counts = compute_salt_counts(rows, key)
    return when(xxhash64(*key).isin(list(salt_counts)), spark_partition_id()).otherwise(
        0
    )


def _salt_count(slices: dict[int, int], key: Sequence[str]) -> Column:
    key_hash = xxhash64(*key)
    counts_by_hash = create_map(
        *(lit(value) for value in chain.from_iterable(slices.items()))
    )
    return when(key_hash.isin(*slices), counts_by_hash[key_hash]).otherwise(1)


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    key: Sequence[str],
    order: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add column ``name`` with ``agg_func`` (``F.min``, ``F.max`` or ``F.sum``) of ``value`` over a key's preceding rows.

    Nulls sort first in ``order``, and ``descending`` aggregates the following rows instead. A plain window would sort
    a hot key in a single task, so rows are range-partitioned by key and order into evenly sized blocks. Only one
    partial aggregate per key and block is combined across blocks, then carried into the next as an extra first row.
    """
    direction = desc if descending else asc
    preceding_frame = (Window.unboundedPreceding, -1)
    across_blocks = (
        Window.partitionBy(*key)
        .orderBy(direction("block"))
        .rowsBetween(*preceding_frame)
    )
    within_block = (
        Window.partitionBy(*key, "block")
        .orderBy("is_row", *map(direction, order))
        .rowsBetween(*preceding_frame)
    )
    partitioned = checkpoint(
        rows.repartitionByRange(*key, *order).withColumn("block", spark_partition_id())
    )
    partitioned = partitioned.withColumns({"is_row": lit(True), name: value})
    carry_rows = (
        partitioned.groupBy(*key, "block")
        .agg(agg_func(col(name)).alias(name))
        .withColumns(
            {name: agg_func(col(name)).over(across_blocks), "is_row": lit(False)}
        )
        .filter(col(name).isNotNull())
    )
    return (
        partitioned.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(name, agg_func(col(name)).over(within_block))
        .filter("is_row")
        .drop("block", "is_row")
    )
