"""Test line deduplication against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import asc_nulls_last, xxhash64

from stationlake.llm import line_dedup
from stationlake.llm.documents import stored
from stationlake.llm.line_dedup import remove_similar_lines
from stationlake.llm.queries import deduplicated_lines
from stationlake.operators import skew
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    apply_random_edits,
    sorted_tuples,
    generate_text,
    split_on_whitespace,
)


def brute_force(docs, threshold):
    rows = docs.orderBy(asc_nulls_last("doc_id"), xxhash64("text")).collect()
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen_word_sets, results = [], {}
    for doc_id, text in dict.fromkeys(rows):
        lines, removed_indices, n_kept = (text or "").split("\n"), [], 0
        for i, line in enumerate(lines):
            if words := set(split_on_whitespace(line.lower())):
                if any(
                    len(words & other) * denominator >= len(words | other) * numerator
                    for other in seen_word_sets
                ):
                    removed_indices.append(i)
                else:
                    n_kept += 1
                seen_word_sets.append(words)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = doc_id, deduped_text, n_kept, removed_indices
    return [results[row] for row in rows]


def make_edited_corpus(spark):
    rng = random.Random(2)
    base_lines = [
        generate_text(rng, rng.choice([1, 2, 4, 5, 9, 12, 20, 45, 400]), 3000)
        for _ in range(90)
    ]

    def make_line():
        original = rng.choice(base_lines)
        return apply_random_edits(rng, original, rng.randrange(3 + len(original) // 15))

    return make_corpus(
        spark,
        [(doc_id, "\n".join(make_line() for _ in range(5))) for doc_id in range(150)]
        + EDGE_CASE_ROWS,
    )


@pytest.mark.parametrize(("threshold", "bits"), [(0.8, 17), (0.5, 3), (1.0, 6)])
def test_edited_lines_of_varying_length_match_brute_force(
    spark, no_broadcasts, threshold, bits
):
    docs = make_edited_corpus(spark)
    result = remove_similar_lines(docs, threshold, bits).collect()
    assert sorted_tuples(result) == sorted_tuples(brute_force(docs, threshold))


def test_skewed_words_and_large_groups_match_brute_force(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 4)
    monkeypatch.setattr(skew, "SLICES_PER_TASK", 100)
    monkeypatch.setattr(line_dedup, "LARGE_GROUP", 1)
    docs = make_edited_corpus(spark)
    assert sorted_tuples(
        remove_similar_lines(docs, rarity_bits=10).collect()
    ) == sorted_tuples(brute_force(docs, 0.8))


def test_avoids_pair_explosion_when_groups_share_rare_words(spark, monkeypatch):
    def make_words(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    def store_and_count_rows(df, **options):
        table = stored(df, **options)
        row_counts.append(table.count())
        return table

    # Repeating the last line makes the group-specific words more frequent than the words both groups share.
    lines = [
        f"{make_words('r', 10)} {make_words(prefix, 20)} own{prefix}{n}"
        for prefix in "ab"
        for n in range(1500)
    ]
    lines += [f"{make_words('a', 20)} {make_words('b', 20)}"] * 8000
    row_counts = []
    monkeypatch.setattr(line_dedup, "stored", store_and_count_rows)
    deduped_df = remove_similar_lines(
        make_corpus(spark, list(enumerate(lines)))
    ).filter("n_kept_lines > 0")
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1500, 3000]
    assert max(row_counts) < 2 * len(lines)


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    texts = [
        "a b c d\nu v w",
        "A b c d e\n\nu v w x",
        "a b c d e f",
        "d d c b a\r\nnew",
    ]
    rows = (
        remove_similar_lines(make_corpus(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["a b c d\nu v w", "\nu v w x", "", "new"]


def test_deduplicates_large_near_duplicate_group_and_very_long_lines(spark):
    prefix = " ".join(f"s{n}" for n in range(30))
    long_line = " ".join(f"t{n}" for n in range(100_000))
    rows = [(doc_id, f"{prefix} own{doc_id}") for doc_id in range(20_000)] + [
        (-1, f"{long_line}\n{long_line} more")
    ]
    deduped_df = remove_similar_lines(make_corpus(spark, rows)).filter(
        "n_kept_lines > 0"
    )
    assert sorted_tuples(deduped_df.select("doc_id", "text").collect()) == [
        (-1, long_line),
        (0, f"{prefix} own0"),
    ]


def test_removes_all_duplicate_lines_from_sample_corpus(spark, data_dir, sample):
    rows = deduplicated_lines(spark, data_dir).collect()
    output_lines = [
        line for row in rows for line in row.text.split("\n") if line.strip()
    ]
    n_input_lines = sum(
        bool(line.strip()) for row in sample for line in row.text.split("\n")
    )
    assert len(rows) == len(sample)
    assert (
        len(set(output_lines))
        == len(output_lines)
        == n_input_lines - sum(row.n_removed_lines for row in rows)
    )


def test_keeps_templated_lines_below_similarity_threshold(spark):
    docs = spark.range(200_000).selectExpr(
        "id as doc_id", "concat('posted on monday by user', id) as text"
    )
    assert remove_similar_lines(docs).filter("n_kept_lines = 1").count() == 200_000


def test_avoids_pair_explosion_when_lines_match_only_later_group_members(
    spark, monkeypatch
):
    def store_and_count_pairs(df, **options):
        table = stored(df, **options)
        pair_counts.append(table.count() if "partner_id" in table.columns else 0)
        return table

    def make_edited_line(doc_id, n_edits):
        edit_positions = rng.sample(range(60), n_edits)
        return " ".join(
            f"own{doc_id}x{pos}" if pos in edit_positions else f"s{pos}"
            for pos in range(60)
        )

    # Lines with five edits are similar to lines with one edit, but rarely to each other.
    rng, pair_counts = random.Random(3), []
    lines = [
        make_edited_line(doc_id, n_edits)
        for doc_id, n_edits in enumerate([5] + [1] * 1500 + [5] * 300)
    ]
    monkeypatch.setattr(line_dedup, "stored", store_and_count_pairs)
    deduped_df = remove_similar_lines(
        make_corpus(spark, list(enumerate(lines)))
    ).filter("n_kept_lines > 0")
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert sum(pair_counts) < 300 * 1500 / 5
