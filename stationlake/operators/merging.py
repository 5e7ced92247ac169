"""Upsert new and corrected readings into stored readings. Key comparisons are exact and null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from stationlake.operators.skew import latest_per_key, skew_join, with_running_aggregate
from stationlake.schemas import MEASURES, READING_KEY, VERSION_ORDER


def semi_join_on_key(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose ``key`` exists in ``lookup``."""
    return skew_join(rows, lookup, key, "semi", null_matches=True)


def merge_readings(
    current: DataFrame, batch: DataFrame, key: Sequence[str] = READING_KEY
) -> DataFrame:
    """Upsert ``batch`` into ``current``, replacing all rows with a matching key. The merge is idempotent."""
    unmatched = skew_join(current, batch, key, "anti", null_matches=True)
    return unmatched.unionByName(batch)


def merge_batches(
    rows: DataFrame, sequence: str, key: Sequence[str] = READING_KEY
) -> DataFrame:
    """Upsert multiple batches at once, with the same semantics as :func:`merge_readings`.

    The ``sequence`` column holds the batch number, where 0 is the existing history.
    """
    batches = rows.filter(col(sequence) > 0)
    latest_batches = batches.groupBy(*key).agg(F.max(sequence).alias("newest"))
    joined = skew_join(rows, latest_batches, key, "left", null_matches=True)
    return joined.filter(col(sequence) == coalesce("newest", lit(0))).drop("newest")


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each station-month, regardless of duplicate or out-of-order updates."""
    return latest_per_key(updates, READING_KEY, VERSION_ORDER)


def merge_versions(rows: DataFrame) -> DataFrame:
    """Return each key's latest update, or its base rows (null ``update_id``) if it has no updates."""
    base_rows = rows.filter(col("update_id").isNull())
    updates = rows.filter(col("update_id").isNotNull())
    return merge_readings(base_rows, get_latest_versions(updates))


def classify_reading_updates(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each distinct update, applied in arrival order, as ``insert``, ``update``, ``unchanged`` or ``stale``.

    No replay is needed: when an update arrives, the current row is always the latest version among the key's
    earlier updates, or the stored rows if there were none.
    """
    measures = struct(*MEASURES)
    version = struct(struct(*VERSION_ORDER).alias("order"), measures.alias("measures"))
    update_history = with_running_aggregate(
        updates.distinct(),
        "in_force",
        F.max,
        version,
        READING_KEY,
        ["received_at", "update_id"],
    )
    # All stored rows for a key equal a value if and only if both their min and max do.
    stored_bounds = (
        semi_join_on_key(readings, updates, READING_KEY)
        .groupBy(*READING_KEY)
        .agg(F.min(measures).alias("least"), F.max(measures).alias("greatest"))
    )
    is_first = col("in_force").isNull()
    is_stale = col("in_force.order") > struct(*VERSION_ORDER)
    matches_stored = measures.eqNullSafe(col("least")) & measures.eqNullSafe(
        col("greatest")
    )
    action = (
        when(is_stale, "stale")
        .when(is_first & col("least").isNull(), "insert")
        .when(
            when(is_first, matches_stored).otherwise(
                measures.eqNullSafe(col("in_force.measures"))
            ),
            "unchanged",
        )
        .otherwise("update")
    )
    # Only a key's first update needs the stored rows. Salt the join key of later updates to avoid skew.
    update_history = update_history.withColumn(
        "later_id", when(~is_first, col("update_id"))
    )
    stored_bounds = stored_bounds.withColumn("later_id", lit(None).cast("bigint"))
    join_key = struct(*READING_KEY, "later_id").alias("join_key")
    return (
        update_history.select("*", join_key)
        .join(stored_bounds.select(join_key, "least", "greatest"), "join_key", "left")
        .select(
            "update_id",
            *READING_KEY,
            action.alias("action"),
            when(~is_stale, col("in_force.order.update_id")).alias(
                "replaced_update_id"
            ),
        )
    )
