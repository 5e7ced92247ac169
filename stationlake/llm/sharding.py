"""Split data into shards of equal byte size using histogram sort (Kalé and Krishnan, 1993).

Keys are encoded as fixed-width hexadecimal strings. A *range* holds the keys that share a prefix, so its edges are
candidate shard boundaries. Each pass computes the exact byte size of the ranges across all partitions, and adds fifteen
new candidates to each range that is still too coarse. The passes read only keys and sizes; full rows are shuffled once.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate, groupby
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from stationlake.llm.documents import stored, unique_column_name
from stationlake.llm.expressions import text_or_empty
from stationlake.workspace import get_shuffle_partitions

RANGES_PER_TASK = 4


class KeyRange(NamedTuple):
    """Statistics for the rows whose key starts with ``prefix``; ``lowest`` and ``highest`` are the min and max keys."""

    prefix: str
    n_bytes: int
    n_rows: int
    lowest: str
    highest: str


def shard_documents(
    docs: DataFrame, num_shards: int, tolerance: float = 0.002
) -> DataFrame:
    """Add ``size`` (UTF-8 byte length of the text plus one), and ``shard`` and ``slot`` from :func:`histogram_sort`.

    The sort key is the text hash followed by the id hash. This randomizes the corpus order and keeps duplicate texts
    adjacent; they are split across shards only when needed to meet the tolerance. Null text is treated as empty.
    """
    text = text_or_empty()
    sized_df = docs.withColumn("size", octet_length(text).cast("bigint") + 1)
    return histogram_sort(
        sized_df,
        [xxhash64(text), xxhash64("doc_id")],
        col("size"),
        num_shards,
        tolerance,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset to ``path``, partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def histogram_sort(
    df: DataFrame,
    key: Sequence[Column],
    size: Column,
    num_shards: int,
    tolerance: float = 0.002,
    max_range_bytes: int = 256 << 20,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (consecutive within each shard), ordered by the integer columns ``key``.

    The cumulative ``size`` at each boundary deviates from its target by at most ``tolerance`` times the shard size, or
    half the size of the row spanning the boundary, whichever is larger. Null keys sort first and null sizes count as 0.
    Rows with equal keys are assigned slots in arbitrary order. Small inputs may leave some shards empty.

    No task sorts a whole shard. Ranges are refined down to ``max_range_bytes``, and exact row counts determine each
    range's first slot. The driver holds one entry per range, which is on the order of the number of shuffle tasks.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    spark = df.sparkSession
    sort_key = concat(*map(_to_sortable_hex, key))
    keys_df = stored(
        df.select(sort_key.alias("key"), coalesce(size, lit(0)).alias("size"))
    )
    ranges, parent_prefixes, needs_tiebreaker = _refine_histogram(
        keys_df, num_shards, tolerance, max_range_bytes
    )
    if needs_tiebreaker:
        # Splitting rows with equal keys requires a unique row id. Materialize the ids so they are stable on retry.
        id_col = unique_column_name(df, "serial")
        indexed_df = stored(df.withColumn(id_col, monotonically_increasing_id()))
        return histogram_sort(
            indexed_df,
            [*key, col(id_col)],
            size,
            num_shards,
            tolerance,
            max_range_bytes,
        ).drop(id_col)

    key_col, prefix_col, assignment_col = (
        unique_column_name(df, name) for name in ("sort_key", "prefix", "place")
    )
    schema = (
        f"{prefix_col} string, {assignment_col} struct<shard: int, first_slot: bigint>"
    )
    assignments_df = spark.createDataFrame(
        _assign_ranges_to_shards(ranges, num_shards), schema
    )
    prefixed_df = df.withColumn(key_col, sort_key).withColumn(
        prefix_col, _range_prefix(col(key_col), parent_prefixes)
    )
    offset = row_number().over(Window.partitionBy(prefix_col).orderBy(key_col)) - 1
    return (
        prefixed_df.join(assignments_df.hint("shuffle_hash"), prefix_col, "left")
        .withColumns(
            {
                "shard": col(assignment_col)["shard"],
                "slot": col(assignment_col)["first_slot"] + offset,
            }
        )
        .drop(key_col, prefix_col, assignment_col)
    )


def _to_sortable_hex(number: Column) -> Column:
    """Encode the signed ``number`` as 16 hex digits that preserve its sort order."""
    unsigned = coalesce(number.cast("bigint").bitwiseXOR(lit(-(1 << 63))), lit(0))
    return lpad(F.hex(unsigned), 16, "0")


def _range_prefix(key: Column, parent_prefixes: Iterable[str]) -> Column:
    """Return the longest parent prefix matching ``key``, extended by the key's next digit, or null if none matches."""
    by_length = groupby(sorted(parent_prefixes, key=len, reverse=True), key=len)
    return coalesce(
        *(
            when(key.substr(1, n).isin(*prefixes), key.substr(1, n + 1))
            for n, prefixes in by_length
        )
    )


def _compute_subranges(
    keys_df: DataFrame, parent_prefixes: Iterable[str]
) -> list[KeyRange]:
    """Compute statistics for the non-empty subranges (up to 16) of each parent prefix in a single pass."""
    prefixed_df = keys_df.withColumn(
        "prefix", _range_prefix(col("key"), parent_prefixes)
    ).filter("prefix is not null")
    stats_df = prefixed_df.groupBy("prefix").agg(
        F.sum("size"), count("*"), F.min("key"), F.max("key")
    )
    return [KeyRange(*row) for row in stats_df.collect()]


def _refine_histogram(
    keys_df: DataFrame, num_shards: int, tolerance: float, max_range_bytes: int
) -> tuple[list[KeyRange], list[str], bool]:
    """Return the sorted final ranges, the prefixes that were split, and whether duplicate keys need a tiebreaker."""
    num_tasks = get_shuffle_partitions(keys_df.sparkSession)
    parent_prefixes = [""]
    ranges = sorted(_compute_subranges(keys_df, parent_prefixes))
    while True:
        total_bytes = sum(r.n_bytes for r in ranges)
        max_deviation = tolerance * total_bytes / num_shards
        too_coarse = {
            ranges[i]
            for i, _, deviation in _find_splitters(ranges, num_shards)
            if deviation > max_deviation
        }
        too_coarse |= {r for r in ranges if r.n_bytes > max_range_bytes}
        skewed = {
            r for r in ranges if r.n_bytes * num_tasks * RANGES_PER_TASK > total_bytes
        }
        to_split = {r for r in too_coarse | skewed if r.lowest != r.highest}
        if not to_split:
            return ranges, parent_prefixes, any(r.n_rows > 1 for r in too_coarse)
        new_prefixes = [commonprefix([r.lowest, r.highest]) for r in to_split]
        ranges = sorted(
            [
                *(r for r in ranges if r not in to_split),
                *_compute_subranges(keys_df, new_prefixes),
            ]
        )
        parent_prefixes += new_prefixes


def _find_splitters(
    ranges: list[KeyRange], num_shards: int
) -> list[tuple[int, int, float]]:
    """Return (containing range index, nearest edge index, deviation in bytes) for each target shard boundary."""
    cumulative_bytes = [0, *accumulate(r.n_bytes for r in ranges)]
    splitters = []
    for shard in range(1, num_shards if cumulative_bytes[-1] else 1):
        target_bytes = cumulative_bytes[-1] * shard / num_shards
        range_idx = bisect_right(cumulative_bytes, target_bytes) - 1
        deviation, edge = min(
            (abs(cumulative_bytes[edge] - target_bytes), edge)
            for edge in (range_idx, range_idx + 1)
        )
        splitters.append((range_idx, edge, deviation))
    return splitters


def _assign_ranges_to_shards(
    ranges: list[KeyRange], num_shards: int
) -> list[tuple[str, tuple[int, int]]]:
    """Return ``(prefix, (shard, first_slot))`` for each range."""
    boundaries = [edge for _, edge, _ in _find_splitters(ranges, num_shards)]
    next_slot, assignments = [0] * num_shards, []
    for range_idx, key_range in enumerate(ranges):
        shard = bisect_right(boundaries, range_idx)
        assignments.append((key_range.prefix, (shard, next_slot[shard])))
        next_slot[shard] += key_range.n_rows
    return assignments
