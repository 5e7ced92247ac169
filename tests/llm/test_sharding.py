"""Test histogram sort against a plain sort and cumulative sums."""

import random
import zlib
from collections import Counter

from pyspark.sql.functions import col

from stationlake.llm.queries import shard_assignment
from stationlake.llm.sharding import histogram_sort, shard_documents, write_shards
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, sorted_tuples, generate_text


def assert_balanced_and_gapless(rows, n_shards, tolerance=0.002):
    total_size = sum(row["size"] for row in rows)
    row_counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(row_counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    max_error = max(
        tolerance * total_size / n_shards, max(row["size"] for row in rows) / 2
    )
    for shard in range(1, n_shards):
        assert (
            abs(
                sum(row["size"] for row in rows if row.shard < shard)
                - total_size * shard / n_shards
            )
            <= max_error
        )


def test_sample_corpus_shards_are_balanced_by_bytes(spark, data_dir, sample):
    rows = shard_assignment(spark, data_dir).collect()
    assert_balanced_and_gapless(rows, 16)
    assert sorted_tuples((*row[:4], row.grown_shard) for row in rows) == sorted_tuples(
        (
            row.doc_id,
            len(row.text.encode()) + 1,
            zlib.crc32(row.text.encode()),
            "bytes",
            None,
        )
        for row in sample
    )


def test_histogram_sort_orders_and_balances_skewed_signed_keys(spark):
    rng = random.Random(5)
    keys = list(
        {
            -(2**63) + 1,
            2**63 - 1,
            *range(-500, 500),
            *(int(2 ** rng.uniform(0, 62)) for _ in range(2000)),
        }
    )
    df = spark.createDataFrame(
        [(key, rng.randrange(1, 50)) for key in keys], "key bigint, size bigint"
    )
    rows = (
        histogram_sort(df, [col("key")], col("size"), 7, tolerance=0.01)
        .orderBy("shard", "slot")
        .collect()
    )
    assert [row.key for row in rows] == sorted(keys)
    assert_balanced_and_gapless(rows, 7, tolerance=0.01)


def test_splits_large_groups_of_duplicate_texts_and_rows_across_shards(
    spark, no_broadcasts
):
    rng = random.Random(6)
    rows = [
        (doc_id, generate_text(rng, 10) if doc_id % 2 else "copied " * 7)
        for doc_id in range(2000)
    ]
    rows += [(None, "repeated " * 5)] * 1000 + EDGE_CASE_ROWS
    result = shard_documents(make_corpus(spark, rows), 16).collect()
    assert sorted_tuples(row[:2] for row in result) == sorted_tuples(rows)
    assert_balanced_and_gapless(result, 16)


def test_write_shards_handles_few_rows_and_very_long_text(spark, tmp_path):
    sharded_df = shard_documents(
        make_corpus(spark, [(1, "é" * 2_000_000), (2, None), (3, "")]), 16
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).orderBy("doc_id").collect()
    assert [row["size"] for row in rows] == [4_000_001, 1, 1]
    assert_balanced_and_gapless(rows, 16)
