"""A Parquet-backed positional inverted index with phrase and proximity search.

The corpus is split into *segments* of whole documents, with consecutive word positions across each segment. The table
has one row per segment and term, holding the term's positions. The postings of a frequent term are therefore
distributed like the corpus, and a search task holds at most one segment's postings at a time. The row for the empty
term lists the segment's documents and their start offsets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    translate,
)

from stationlake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    chunk_by_weight,
    concat_ranges,
    split_words,
    chunk_by_bytes,
)
from stationlake.llm.documents import doc_key_columns, stored
from stationlake.llm.expressions import (
    ASCII_NON_ALPHANUMERIC,
    text_or_empty,
    split_into_words,
)
from stationlake.operators.skew import skew_join

DOCUMENT_STARTS_TERM = b""
PHRASES_PER_BLOCK = 200_000
CANDIDATES_PER_STEP = 500_000
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def extract_terms(text: Column) -> Column:
    """Tokenize ``text`` into index terms: lowercase A-Z and split on non-alphanumeric ASCII characters."""
    lowercased = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return split_into_words(lowercased, ASCII_NON_ALPHANUMERIC)


@dataclass(frozen=True)
class PhraseIndex:
    """A positional index of a corpus that can be built once and reused for any number of searches."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str | None = None, segment_bytes: int = 8 << 20
    ) -> "PhraseIndex":
        """Index ``docs`` without a shuffle and write the result to a new ``folder``, by default in the shared one."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segments = (
                batch[rows]
                for batch in batches
                for rows in chunk_by_bytes(batch["text"], segment_bytes)
            )
            for segment_id, segment in enumerate(
                segments, TaskContext.get().partitionId() << 32
            ):
                yield _build_inverted_index(segment, segment_id)

        doc_schema = f"doc_id: {docs.select('doc_id').dtypes[0][1]}, content_hash: bigint, n_words: bigint"
        schema = f"segment bigint, term binary, n int, positions array<int>, documents array<struct<{doc_schema}>>"
        texts = docs.select(
            *doc_key_columns(), text_or_empty().cast("binary").alias("text")
        )
        return cls(
            stored(
                texts.mapInArrow(index_partition, schema),
                folder,
                **_DELTA_ENCODING_OPTIONS,
            )
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "PhraseIndex":
        """Load the index that :meth:`build` wrote to ``folder``."""
        return cls(spark.read.parquet(folder))

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``content_hash`` and ``n_words`` for each indexed row."""
        return self.postings.select(inline("documents"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases``, given as ``phrase_id`` (any type) and ``terms`` from :func:`extract_terms`.

        Returns ``doc_id``, ``content_hash``, ``phrase_id`` and the zero-based word range ``[start, end)``.
        With ``slop=0``, terms must be consecutive. Otherwise, their positions minus their offsets in the phrase may
        differ by up to ``slop``: an inserted word costs 1 and an adjacent swap costs 2. Empty phrases match nothing.

        Each phrase is sent only to the segments that contain its rarest term, in blocks of ``PHRASES_PER_BLOCK``.
        """
        phrases = stored(
            phrases.select("phrase_id", col("terms").cast("array<binary>"))
            .filter("size(terms) > 0")
            .withColumn("number", monotonically_increasing_id())
        )
        n_blocks = phrases.count() // PHRASES_PER_BLOCK + 1
        query_terms = stored(
            phrases.select(
                explode(array_append("terms", DOCUMENT_STARTS_TERM)).alias("term")
            ).distinct()
        )
        postings = self.postings.join(query_terms, "term", "semi")
        segment_terms = stored(postings.select("segment", "term", "n"))
        probes = skew_join(
            _with_rarest_term(phrases, segment_terms),
            segment_terms.select("segment", "term"),
            ["term"],
        )
        probes = probes.select(
            "segment",
            pmod("number", n_blocks).cast("int").alias("block"),
            "phrase_id",
            "terms",
        )
        posting_lists = postings.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )

        def search_segment(probes: pa.Table, posting_lists: pa.Table) -> pa.Table:
            return _match_phrases_in_segment(probes, posting_lists, slop)

        doc_id_type = self.documents().dtypes[0][1]
        phrase_id_type = phrases.dtypes[0][1]
        schema = f"doc_id {doc_id_type}, content_hash bigint, phrase_id {phrase_id_type}, start bigint, end bigint"
        cogrouped = probes.groupBy("segment", "block").cogroup(
            posting_lists.groupBy("segment", "block")
        )
        return cogrouped.applyInArrow(search_segment, schema)


def _build_inverted_index(docs: pa.RecordBatch, segment: int) -> pa.RecordBatch:
    """Build the index rows for one segment, starting with the ``DOCUMENT_STARTS_TERM`` row."""
    words, doc_starts = split_words(docs["text"], ASCII_NON_ALPHANUMERIC)
    term_ids = words.indices.to_numpy().astype(np.int64)
    positions_by_term = np.sort(term_ids << 32 | np.arange(len(words))).astype(np.int32)
    counts = np.concatenate(([len(doc_starts)], np.bincount(term_ids)))
    fields = {
        "doc_id": docs["doc_id"],
        "content_hash": docs["content_hash"],
        "n_words": pa.array(np.diff(doc_starts)),
    }
    documents = pa.StructArray.from_arrays(fields.values(), fields)
    return pa.record_batch(
        {
            "segment": np.full(len(counts), segment, np.int64),
            "term": pa.concat_arrays(
                [pa.array([DOCUMENT_STARTS_TERM]), words.dictionary]
            ),
            "n": counts.astype(np.int32),
            "positions": to_list_array(
                np.concatenate((doc_starts.astype(np.int32), positions_by_term)),
                lengths_to_offsets(counts),
            ),
            "documents": to_list_array(
                documents, np.concatenate(([0], np.full(len(counts), len(docs))))
            ),
        }
    )


def _with_rarest_term(phrases: DataFrame, segment_terms: DataFrame) -> DataFrame:
    """Add each phrase's least frequent ``term``, which may not occur in the corpus at all."""
    frequencies = segment_terms.groupBy("term").agg(F.sum("n").alias("frequency"))
    terms = skew_join(
        phrases.select("number", explode("terms").alias("term")),
        frequencies,
        ["term"],
        "left",
    )
    rarest_terms = terms.groupBy("number").agg(
        F.min(struct("frequency", "term"))["term"].alias("term")
    )
    return phrases.join(rarest_terms, "number")


def _match_phrases_in_segment(
    probes: pa.Table, posting_lists: pa.Table, slop: int
) -> pa.Table:
    """Match the phrases in ``probes`` against one segment's ``posting_lists``."""
    header_row = posting_lists.filter(
        pc.equal(posting_lists["term"], DOCUMENT_STARTS_TERM)
    )
    documents = header_row["documents"].combine_chunks().flatten()
    doc_starts = header_row["positions"].combine_chunks().flatten().to_numpy()
    counts = posting_lists["n"].to_numpy()
    positions = posting_lists["positions"].combine_chunks().flatten().to_numpy()
    posting_keys = np.append(
        np.repeat(np.arange(len(counts)), counts) << 32 | positions,
        np.iinfo(np.int64).max,
    )
    terms = probes["terms"].combine_chunks()
    lengths = pc.list_value_length(terms).to_numpy()
    term_ids = (
        pc.index_in(terms.flatten(), posting_lists["term"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )

    matches = [np.zeros((4, 0), np.int64)]
    for length in np.unique(lengths):
        probe_indices = np.flatnonzero(lengths == length)
        phrases = term_ids[
            lengths_to_offsets(lengths)[probe_indices, None] + np.arange(length)
        ]
        has_all_terms = (phrases >= 0).all(axis=1)
        probe_indices = probe_indices[has_all_terms]
        phrases = phrases[has_all_terms]
        for chunk in chunk_by_weight(
            counts[phrases].min(axis=1) * (slop + 1), CANDIDATES_PER_STEP
        ):
            phrase_idx, *locations = _intersect_postings(
                phrases[chunk], posting_keys, counts, doc_starts, slop
            )
            matches.append(np.stack([probe_indices[chunk][phrase_idx], *locations]))
    phrase_idx, doc_idx, first_pos, last_pos = np.unique(
        np.concatenate(matches, axis=1), axis=1
    )
    return pa.table(
        {
            "doc_id": documents.field("doc_id").take(doc_idx),
            "content_hash": documents.field("content_hash").take(doc_idx),
            "phrase_id": probes["phrase_id"].take(phrase_idx),
            "start": first_pos - doc_starts[doc_idx],
            "end": last_pos + 1 - doc_starts[doc_idx],
        }
    )


def _intersect_postings(
    phrases: np.ndarray,
    posting_keys: np.ndarray,
    counts: np.ndarray,
    doc_starts: np.ndarray,
    slop: int,
) -> np.ndarray:
    """Return the phrase index, document index, and first and last position of each match.

    ``phrases`` has one row of term IDs per phrase. ``posting_keys`` holds all postings in sorted order, each packed as
    ``term_id << 32 | position``. The postings of a phrase's rarest term generate candidate start positions, which are
    then filtered by the remaining terms, rarest first.
    """
    offsets_by_rarity = np.argsort(counts[phrases], axis=1)
    rarest_terms = phrases[np.arange(len(phrases)), offsets_by_rarity[:, 0]]
    phrase_idx = np.repeat(np.arange(len(phrases)), counts[rarest_terms] * (slop + 1))
    pos = np.repeat(
        posting_keys[
            concat_ranges(
                lengths_to_offsets(counts)[rarest_terms], counts[rarest_terms]
            )
        ]
        & 0xFFFFFFFF,
        slop + 1,
    )
    phrase_start = (
        pos - offsets_by_rarity[phrase_idx, 0] - np.arange(len(pos)) % (slop + 1)
    )
    candidates = np.stack(
        [
            phrase_idx,
            np.searchsorted(doc_starts, pos, "right") - 1,
            pos,
            pos,
            phrase_start,
        ]
    )
    for offsets in offsets_by_rarity.T[1:]:
        phrase_idx, doc_idx, first_pos, last_pos, phrase_start = candidates
        expected_pos = phrase_start + offsets[phrase_idx]
        term_key = phrases[phrase_idx, offsets[phrase_idx]] << 32
        pos = (
            posting_keys[
                np.searchsorted(
                    posting_keys,
                    term_key + np.maximum(expected_pos, doc_starts[doc_idx]),
                )
            ]
            - term_key
        )
        in_range = pos <= np.minimum(expected_pos + slop, doc_starts[doc_idx + 1] - 1)
        candidates = np.stack(
            [
                phrase_idx,
                doc_idx,
                np.minimum(first_pos, pos),
                np.maximum(last_pos, pos),
                phrase_start,
            ]
        )[:, in_range]
    return candidates[:4]
