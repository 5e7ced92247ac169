"""Tests that the skew helpers match the built-in operations and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    percentile,
    spark_partition_id,
)

from stationlake.operators import skew
from stationlake.operators.distributions import exact_percentiles
from tests.support import assert_same_rows, feed_timestamp, make_df, settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture
def crowded(spark, monkeypatch):
    """Yield a skewed DataFrame in which half the rows have key 0 and a quarter have a null key."""
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 400)
    with settings(spark, NO_BROADCAST_CONF):
        yield spark.range(24_000).selectExpr(
            "id", "case when id % 2 = 0 then 0 when id % 4 = 1 then id end as key"
        )


@pytest.mark.parametrize("null_matches", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_builtin_join(spark, crowded, how, null_matches):
    lookup = make_df(
        spark,
        "key bigint, label string",
        [(0, "a"), (0, "b"), (None, "c"), (5, "d"), (-1, "e")],
    )
    join_condition = (
        crowded.key.eqNullSafe(lookup.key)
        if null_matches
        else crowded.key == lookup.key
    )
    expected = crowded.join(lookup, join_condition, how).drop(lookup.key)
    assert_same_rows(
        skew.skew_join(crowded, lookup, ["key"], how, null_matches), expected
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, crowded):
    joined = skew.skew_join(crowded, crowded.groupBy("key").count(), ["key"], "left")
    partition_sizes = (
        joined.groupBy(spark_partition_id())
        .agg(count("*").alias("n"), F.max("count"))
        .collect()
    )
    assert max(row.n for row in partition_sizes) < 24_000 / 3


def test_all_hot_keys_are_salted_regardless_of_key_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 10)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    with settings(spark, {"spark.sql.shuffle.partitions": 1000}):
        salt_counts = skew.compute_salt_counts(
            spark.range(45_000).selectExpr("id % 1500 as key"), ["key"]
        )
    assert len(salt_counts) == 1500 and set(salt_counts.values()) == {3}


def test_running_aggregate_distributes_rows_with_same_key_and_timestamp(spark):
    df = spark.range(8000).selectExpr("'a' as key", "timestamp_seconds(0) as at", "id")
    with settings(spark, NO_BROADCAST_CONF):
        result = skew.with_running_aggregate(
            df, "before", F.sum, lit(1), ["key"], ["at", "id"]
        ).fillna(0)
        n_correct = count_if(col("before") == col("id")).alias("n")
        partition_counts = result.groupBy(spark_partition_id()).agg(n_correct).collect()
    assert (
        sum(row.n for row in partition_counts) == 8000
        and max(row.n for row in partition_counts) < 4500
    )


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
def test_running_aggregate_matches_window_function(spark, aggregate, backwards):
    rng = random.Random(2)
    timestamps = [
        None,
        *(feed_timestamp(rng.uniform(-20_000, 1)) for _ in range(5)),
        *(feed_timestamp(n / 1000) for n in range(40)),
    ]
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            rng.choice(timestamps),
            number,
            rng.choice([None, *range(99)]),
        )
        for number in range(400)
    ]
    rows = make_df(spark, "key string, at timestamp, number int, value bigint", rows)
    frame_bounds = (
        (1, Window.unboundedFollowing) if backwards else (Window.unboundedPreceding, -1)
    )
    window = (
        Window.partitionBy("key").orderBy("at", "number").rowsBetween(*frame_bounds)
    )
    result = skew.with_running_aggregate(
        rows, "running", aggregate, col("value"), ["key"], ["at", "number"], backwards
    )
    assert_same_rows(
        result, rows.withColumn("running", aggregate("value").over(window))
    )


def test_exact_percentiles_match_builtin_percentile(spark):
    rng = random.Random(3)
    rows = [("wide", rng.choice([0, rng.lognormvariate(3, 4)])) for _ in range(3000)]
    rows += [("narrow", 50 + rng.random() / 100) for _ in range(500)] + [
        (None, 1.5),
        ("two", 1.0),
        ("two", 9.0),
    ]
    rows = make_df(spark, "key string, value double", rows)
    percents = (0, 10, 50, 99, 100)
    builtin_exprs = (
        percentile("value", percent / 100).alias(f"p{percent}") for percent in percents
    )
    expected = rows.groupBy("key").agg(count("*").alias("n_values"), *builtin_exprs)
    assert_same_rows(exact_percentiles(rows, ["key"], "value", percents), expected)


@pytest.mark.parametrize(("n_words", "most"), [(skew.FILTER_WORDS, 110), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, n_words, most
):
    monkeypatch.setattr(skew, "FILTER_WORDS", n_words)
    probe_df = spark.range(10_000).selectExpr("int(nullif(id, 0)) as key")
    build_df = spark.range(0, 10_000, 100).selectExpr("nullif(id, 0) as key")
    candidate_keys = [
        row.key
        for row in skew.bloom_filter_by_key(
            probe_df, build_df.union(build_df), ["key"]
        ).collect()
    ]
    assert {None, *range(100, 10_000, 100)} <= set(candidate_keys)
    assert len(set(candidate_keys)) == len(candidate_keys) <= most
