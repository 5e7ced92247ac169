"""Test the phrase index and decontamination against a brute-force search."""

import random
from collections import defaultdict

from pyspark.sql.functions import col, lit

from stationlake.llm import phrase_index
from stationlake.llm.decontamination import with_contamination
from stationlake.llm.phrase_index import PhraseIndex, extract_terms
from stationlake.llm.queries import benchmark_contamination, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sha256_hex,
    sorted_tuples,
    tokenize_words,
    generate_text,
)


def brute_force(docs, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        words, hit_positions, matched_ids = tokenize_words(text), set(), set()
        for start in range(len(words)):
            for ngram in item_ids_by_ngram.keys() & {
                tuple(words[start : start + size]) for size in ngram_sizes
            }:
                hit_positions.update(range(start, start + len(ngram)))
                matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), matched_ids


def search(spark, index, phrase, slop):
    phrases = spark.range(1).select(
        col("id").alias("phrase_id"), extract_terms(lit(phrase)).alias("terms")
    )
    return sorted(
        map(
            tuple,
            index.search(phrases, slop).select("doc_id", "start", "end").collect(),
        )
    )


def test_sample_corpus_matches_brute_force(spark, data_dir, sample):
    items = read_corpus_table(spark, data_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(matched_ids),
            sha256_hex(",".join(sorted(map(str, matched_ids)))),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, matched_ids in brute_force(
            [row[:2] for row in sample], items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert sorted_tuples(
        benchmark_contamination(spark, data_dir).drop("hit_spans").collect()
    ) == sorted_tuples(expected)


def test_edge_case_rows_match_brute_force_across_segments_and_blocks(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(phrase_index, "PHRASES_PER_BLOCK", 30)
    monkeypatch.setattr(phrase_index, "CANDIDATES_PER_STEP", 50)
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(40), 8)) for doc_id in range(80)
    ] + EDGE_CASE_ROWS
    items = [(i % 15, generate_text(rng, rng.randrange(3, 12), 8)) for i in range(20)]
    items += [(50, None), (51, "?!"), (52, "ONCE"), (52, "once"), (None, "same, ROW")]
    items += [(53, "ÉCOLE ÉCOLE"), (54, "kelvin")]
    docs = make_corpus(spark, rows)
    index = PhraseIndex.build(docs, segment_bytes=400)
    result = with_contamination(
        docs,
        spark.createDataFrame(items, "item_id bigint, text string"),
        4,
        index=index,
    )
    assert sorted_tuples(
        result.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    ) == sorted_tuples(
        (*counts, sorted(ids, key=lambda item_id: -1 if item_id is None else item_id))
        for *counts, ids in brute_force(rows, items, 4)
    )


def test_saved_index_supports_phrase_and_proximity_search(spark, tmp_path):
    texts = [
        "the red fox ran",
        "red quick fox ran",
        "red ran fox",
        "far red",
        "fox ran",
        "red a b c fox ran",
    ]
    PhraseIndex.build(
        make_corpus(spark, list(enumerate(texts))).coalesce(1), str(tmp_path / "index")
    )
    index = PhraseIndex.read(spark, str(tmp_path / "index"))
    assert search(spark, index, "Red fox, ran", slop=0) == [(0, 1, 4)]
    assert search(spark, index, "red fox ran", slop=1) == [(0, 1, 4), (1, 0, 4)]
    assert search(spark, index, "red fox ran", slop=2) == [
        (0, 1, 4),
        (1, 0, 4),
        (2, 0, 3),
    ]


def test_merges_spans_and_matches_at_end_of_very_long_text(spark):
    benchmark = spark.createDataFrame([("q", "a b c d")], "item_id string, text string")
    docs = make_corpus(spark, [(1, "a b c d a b c " + "filler " * 500_000 + "b c d")])
    result = with_contamination(docs, benchmark, window=3).first()
    assert list(map(tuple, result.hit_spans)) == [(0, 7), (500_007, 500_010)]
    assert (result.n_hit, result.item_ids) == (10, ["q"])


def test_empty_benchmark_flags_no_contamination(spark):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    result = with_contamination(make_corpus(spark, EDGE_CASE_ROWS), benchmark).collect()
    assert [(row.n_hit, row.item_ids, row.contaminated) for row in result] == [
        (0, [], False)
    ] * len(EDGE_CASE_ROWS)
