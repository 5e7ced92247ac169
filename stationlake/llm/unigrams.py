"""A word unigram model with exact counts, used as a baseline for evaluating stronger language models."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    log10,
    monotonically_increasing_id,
)

from stationlake.llm.batches import to_list_array, split_words, chunk_by_bytes
from stationlake.llm.documents import DOC_KEY, doc_key_columns, stored, join_results
from stationlake.llm.expressions import WHITE_SPACE, text_or_empty

PRIOR_COUNT = 0.5
BYTES_PER_CHUNK = 4 << 20
MAX_SHARED_WORD_BYTES = 32


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model over training word ``counts``. Tokens are words (A-Z lowercased) plus one end-of-text token."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Count tokens across all rows. The counts remain a DataFrame regardless of vocabulary size."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunk_by_bytes(batch["text"], BYTES_PER_CHUNK):
                    words, _ = split_words(batch["text"][chunk], WHITE_SPACE)
                    yield pa.record_batch(
                        {
                            "word": words.dictionary,
                            "n": np.bincount(words.indices.to_numpy()),
                        }
                    )

        partial_counts = docs.select(_text_bytes()).mapInArrow(
            count_words, "word binary, n bigint"
        )
        counts = stored(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        n_words, n_distinct = counts.agg(F.sum("n"), count("*")).first()
        n_texts = docs.count()
        return cls(
            counts, n_texts, (n_words or 0) + n_texts, n_distinct + (n_texts > 0)
        )

    def score(self, docs: DataFrame, max_shared_words: int = 1 << 20) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (the text's log10 probability).

        Counts are smoothed by adding ``PRIOR_COUNT``, and all out-of-vocabulary words map to a single unknown token.
        A null or empty text contains only the end-of-text token.

        Short words with a relative frequency of at least ``1 / max_shared_words`` are broadcast, which caps the
        broadcast at ``max_shared_words`` entries. The rest are looked up with a join, so frequent words cause no skew.
        """
        is_shared = (col("n") >= self.n_tokens / max_shared_words) & (
            length("word") <= MAX_SHARED_WORD_BYTES
        )
        counts_bc = docs.sparkSession.sparkContext.broadcast(
            self.counts.filter(is_shared).toArrow().combine_chunks()
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunk_by_bytes(batch["text"], BYTES_PER_CHUNK):
                    yield _score_shared_words(batch[chunk], counts_bc.value)

        texts = docs.select(*doc_key_columns(), _text_bytes())
        schema = (
            texts.drop("text").schema.toDDL()
            + ", n_words bigint, n_known bigint, gain double, rare array<binary>"
        )
        partial_df = stored(
            texts.mapInArrow(score_batches, schema).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        rare_scores_df = (
            partial_df.select("row", explode("rare").alias("word"))
            .join(self.counts.hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(1 + col("n") / PRIOR_COUNT)).alias("rare_gain"),
            )
        )
        scores_df = (
            partial_df.drop("rare")
            .join(rare_scores_df, "row", "left")
            .fillna(0, ["n_rare", "rare_gain"])
        )
        oov_log_prob = math.log10(
            PRIOR_COUNT / (self.n_tokens + PRIOR_COUNT * (self.n_distinct + 1))
        )
        end_token_gain = math.log10(1 + self.n_texts / PRIOR_COUNT)

        def build_score_columns(stats: Column) -> dict[str, Column]:
            return {
                "n_tokens": stats["n_words"] + 1,
                "n_known": stats["n_known"] + stats["n_rare"] + int(self.n_texts > 0),
                "base_score": (stats["n_words"] + 1) * oov_log_prob
                + stats["gain"]
                + stats["rare_gain"]
                + end_token_gain,
            }

        return join_results(
            docs, stored(scores_df.dropDuplicates(list(DOC_KEY))), build_score_columns
        )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def _score_shared_words(
    batch: pa.RecordBatch, shared_counts: pa.Table
) -> pa.RecordBatch:
    """Compute each text's log10 ``gain`` of broadcast words over unknown words, and list its other words as ``rare``."""
    words, offsets = split_words(batch["text"], WHITE_SPACE)
    counts = (
        shared_counts["n"]
        .take(pc.index_in(words.dictionary, shared_counts["word"]))
        .fill_null(0)
        .to_numpy()
    )
    word_ids = words.indices.to_numpy()
    n_words = np.diff(offsets)
    gains = np.log10(1 + counts / PRIOR_COUNT)[word_ids]
    rare_indices = np.flatnonzero(gains == 0)
    rare_offsets = np.searchsorted(rare_indices, offsets)
    return pa.record_batch(
        {
            **{name: batch[name] for name in DOC_KEY},
            "n_words": n_words,
            "n_known": n_words - np.diff(rare_offsets),
            "gain": np.bincount(
                np.repeat(np.arange(len(batch)), n_words), gains, len(batch)
            ).astype(float),
            "rare": to_list_array(
                words.dictionary.take(word_ids[rare_indices]), rare_offsets
            ),
        }
    )
