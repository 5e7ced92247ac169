"""Test the unigram baseline against Python counts, and context mixing with probability invariants and held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from stationlake.llm import context_mixing
from stationlake.llm.context_mixing import ContextMixer
from stationlake.llm.queries import language_model_scores
from stationlake.llm.unigrams import UnigramModel
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sorted_tuples,
    ascii_lower,
    generate_text,
    split_on_whitespace,
)


def expected_unigram_scores(train_rows, eval_rows):
    counts = Counter(
        token
        for _, text in train_rows
        for token in [*split_on_whitespace(ascii_lower(text)), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in eval_rows:
        freqs = [
            counts[token] for token in [*split_on_whitespace(ascii_lower(text)), None]
        ]
        yield doc_id, len(freqs), sum(n > 0 for n in freqs), sum(
            math.log10((n + 0.5) / smoothed_total) for n in freqs
        )


def assert_unigram_scores(scored_df, train_rows, eval_rows):
    rows = sorted_tuples(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score").collect()
    )
    expected = sorted_tuples(expected_unigram_scores(train_rows, eval_rows))
    assert rows == [(*row[:3], pytest.approx(row[3], rel=1e-9)) for row in expected]


@pytest.fixture(scope="module")
def mixer(spark, sample):
    return ContextMixer.fit(make_corpus(spark, [row[:2] for row in sample[100:]]))


def test_scores_sample_corpus_with_models_fit_on_training_split(
    spark, data_dir, sample
):
    scored_df = language_model_scores(spark, data_dir).cache()
    train_rows = [
        row[:2] for row in sample if zlib.crc32(str(row.doc_id).encode()) % 5 != 1
    ]
    assert_unigram_scores(scored_df, train_rows, [row[:2] for row in sample])
    rows = scored_df.collect()
    texts = {row.doc_id: row.text.encode() for row in sample}
    assert {row.doc_id for row in rows if not row.held_out} == {
        doc_id for doc_id, _ in train_rows
    }
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    compressed_bits = 8 * len(
        zlib.compress(b"".join(texts[row.doc_id] for row in held_out), 9)
    )
    assert sum(-row.score * math.log2(10) for row in held_out) < 0.9 * compressed_bits


@pytest.mark.parametrize("n_training", [0, 40])
def test_join_based_unigram_scores_match_reference_on_edge_case_rows(
    spark, no_broadcasts, n_training
):
    rng = random.Random(7)
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(rng, 60)) for doc_id in range(60)),
        (99, generate_text(rng, 200_000)),
    ]
    model = UnigramModel.fit(make_corpus(spark, rows[:n_training]))
    assert_unigram_scores(
        model.score(make_corpus(spark, rows), max_shared_words=50),
        rows[:n_training],
        rows,
    )


@pytest.mark.parametrize("max_slots", [0, 50])
def test_join_based_mixer_scores_match_in_memory_scores(
    spark, no_broadcasts, monkeypatch, max_slots
):
    rng = random.Random(9)
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(rng, 60)) for doc_id in range(60)),
    ]
    train_docs = make_corpus(spark, rows[:40])
    docs = make_corpus(spark, rows)
    texts = [(text or "").encode() for _, text in rows]
    bits = ContextMixer.fit(train_docs).total_bits(texts)
    monkeypatch.setattr(context_mixing, "BYTES_PER_PORTION", 1000)
    capped_model = ContextMixer.fit(train_docs, max_slots=max_slots)
    result = capped_model.score(docs).collect()
    expected = dict(zip(rows, -bits * math.log10(2)))
    assert sorted_tuples(row[:2] for row in result) == sorted_tuples(rows)
    assert [row.score for row in result] == pytest.approx(
        [expected[row[:2]] for row in result], rel=1e-6
    )
    assert capped_model.total_bits(texts) == pytest.approx(bits, rel=1e-6)
    assert sum(len(table.log_odds) for table in capped_model.tables) <= max_slots


def test_mixer_retains_all_training_contexts(mixer, sample):
    ngrams = np.unique(
        context_mixing._encode_ngrams(
            [row.text.encode() for row in sample[100:]], mixer.orders[-1]
        )
    )
    _, longest_match = mixer._predictions(ngrams)
    assert (longest_match[:, :-1] == len(mixer.orders) - 1).all()


def test_report_scores_each_edge_case_row_once(spark, tmp_path):
    make_corpus(spark, EDGE_CASE_ROWS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = language_model_scores(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(row.score < 0 and row.base_score < 0 for row in result)


def test_next_byte_probabilities_sum_to_one(mixer, sample):
    """All 256 mixers adapt to the same first chunk, then each scores a different next byte."""
    chunk_size = context_mixing.BYTES_PER_CHUNK
    prefix = (sample[0].text.encode() * chunk_size)[:chunk_size]
    ngrams = [
        context_mixing._encode_ngrams([prefix + bytes([byte])], mixer.orders[-1])[:-1]
        for byte in range(256)
    ]
    bits = mixer._coded(
        np.concatenate(ngrams), np.full(256, chunk_size + 1)
    ) - mixer._coded(ngrams[0][:-1], np.array([chunk_size]))
    assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-4)


def test_score_is_independent_of_other_texts_in_batch(mixer, sample):
    texts = [b"", *(row.text.encode() for row in sample[:100])]
    assert mixer.total_bits(texts)[:20] == pytest.approx(
        [mixer.total_bits([text])[0] for text in texts[:20]], rel=1e-5
    )


def test_shuffled_text_costs_more_bits_and_online_learning_reduces_cost(
    mixer, sample, monkeypatch
):
    text = " ".join(row.text for row in sample[:20]).encode()
    # Shuffle the bytes to force mispredictions.
    texts = [text, bytes(random.Random(8).sample(text, len(text)))]
    adaptive_bits = mixer.total_bits(texts)
    monkeypatch.setattr(context_mixing, "MIXER_RATE", 0)
    monkeypatch.setattr(context_mixing, "MAP_RATE", 0)
    assert adaptive_bits[1] > 1.5 * adaptive_bits[0]
    assert (adaptive_bits < mixer.total_bits(texts)).all()


def test_edge_case_scores_are_finite_even_with_empty_training_set(spark, mixer):
    docs = make_corpus(spark, [*EDGE_CASE_ROWS, (1, "very long " * 30_000)])
    for model in (mixer, ContextMixer.fit(docs.limit(0))):
        rows = model.score(docs).collect()
        assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in rows)
        assert len({row.score for row in rows if not row.text}) == 1
    assert {row.bits_per_byte for row in rows} == {8.0}
