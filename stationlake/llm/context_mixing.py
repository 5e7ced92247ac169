"""Bit-level language model based on online logistic context mixing (Mahoney, 2005).

*Predictors.* Spark counts which nibble follows each context (the last few bytes) across all training texts. A
context's counts predict the four bits of the next nibble. The most frequent contexts are broadcast as a hash table, and
each portion of texts (about ``BYTES_PER_PORTION`` bytes) fetches any other contexts it needs through a join.

*Mixer.* The mixer takes a weighted sum of the predictors' log-odds. A gate selects the weight set from the longest
matching context and the nibble's position in the byte. An adaptive map then corrects the sum based on its magnitude.

*Online learning.* The weights and map are reset for each text and take a gradient step every ``BYTES_PER_CHUNK`` bytes.
Each bit is therefore predicted only from earlier bits, and a score is independent of the other texts being scored.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    lit,
    log2,
    shiftright,
    struct,
    when,
)

from stationlake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    chunk_by_weight,
    concat_ranges,
    chunk_by_bytes,
)
from stationlake.llm.documents import DOC_KEY, doc_key_columns, stored, join_results
from stationlake.llm.expressions import text_or_empty

# This byte never occurs in UTF-8. It terminates each text and pads the context of the text's first bytes.
END_OF_TEXT = b"\xff"
MAX_ORDER = 6
PRIOR_COUNT = 0.4
LOG_ODDS_UNIT = 1 / 12
BYTES_PER_CHUNK = 64
TEXTS_PER_BATCH = 128
CONTEXTS_PER_BATCH = 1 << 13
BYTES_PER_PORTION = 2 << 20
ADAPTIVE_MAP_BINS = 16
MIXER_RATE, MAP_RATE, DAMPING = 0.03, 0.05, 100.0
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ContextMixer:
    """Context mixing model, with its contexts split between in-memory hash ``tables`` and the ``others`` DataFrame."""

    orders: tuple[int, ...]
    tables: tuple["_ContextTable", ...]
    others: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        orders: Sequence[int] = (1, 2, 3, 4),
        max_slots: int = 1 << 19,
    ) -> "ContextMixer":
        """Fit one predictor per context length in ``orders`` (in bytes), counting every byte of every row.

        Up to ``max_slots`` of the most frequent contexts are broadcast, at about 80 bytes each. All remaining contexts
        are kept in a DataFrame, so ``max_slots`` does not affect scores.
        """
        orders = tuple(sorted(set(orders)))
        if not orders or orders[0] < 0 or orders[-1] > MAX_ORDER:
            raise ValueError(f"The orders must be from 0 to {MAX_ORDER}.")
        contexts = stored(_count_contexts(docs, orders))
        is_frequent = _top_contexts_filter(contexts, max_slots)
        frequent = contexts.filter(is_frequent).drop("n")
        rare = contexts.filter(~is_frequent).drop("n")
        return cls(orders, (_ContextTable(frequent.toArrow()),), rare)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the log10 probability of the full text and its end-of-text marker) and ``bits_per_byte``.

        The marker counts as one byte, so a null or empty text is scored on the marker alone.
        """
        score_columns = ("score", "bits_per_byte")
        return join_results(
            docs,
            self.score_table(docs),
            lambda result: {name: result[name] for name in score_columns},
        )

    def score_table(self, docs: DataFrame) -> DataFrame:
        """Return the columns that :meth:`score` adds, with one row per ``DOC_KEY``.

        The texts are materialized in portions and shuffled once, to cogroup them with the contexts missing from the
        hash tables. Context lookups are deduplicated within each portion to avoid skew in the join.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.orders, self.tables)
        )

        def assign_portions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = ContextMixer(*broadcast_model.value)
            portions = (
                batch[chunk]
                for batch in batches
                for chunk in chunk_by_bytes(batch["text"], BYTES_PER_PORTION, 1)
            )
            for portion_id, rows in enumerate(
                portions, TaskContext.get().partitionId() << 32
            ):
                missing = model._missing(rows["text"].to_pylist())
                missing_column = to_list_array(
                    missing, np.minimum(np.arange(len(rows) + 1), 1) * len(missing)
                )
                rows = rows.append_column(
                    "portion", pa.array(np.full(len(rows), portion_id))
                )
                yield rows.append_column("missing", missing_column)

        def score_portion(rows: pa.Table, context_counts: pa.Table) -> pa.Table:
            texts = rows["text"].to_pylist()
            bits = (
                ContextMixer(*broadcast_model.value)
                ._completed(context_counts)
                .total_bits(texts)
            )
            scores = {
                "score": -bits * math.log10(2),
                "bits_per_byte": bits / [len(text) + 1 for text in texts],
            }
            return pa.table({name: rows[name] for name in DOC_KEY} | scores)

        texts = docs.select(
            *doc_key_columns(), text_or_empty().cast("binary").alias("text")
        )
        key_ddl = texts.drop("text").schema.toDDL()
        portioned = stored(
            texts.mapInArrow(
                assign_portions,
                f"{key_ddl}, text binary, portion bigint, missing array<bigint>",
            )
        )
        lookup_keys = portioned.select(
            col("portion").alias("asker"), explode("missing").alias("context")
        )
        contexts_by_portion = lookup_keys.join(
            self.others.hint("shuffle_hash"), "context"
        ).groupBy("asker")
        cogrouped = (
            portioned.drop("missing").groupBy("portion").cogroup(contexts_by_portion)
        )
        results = cogrouped.applyInArrow(
            score_portion, f"{key_ddl}, score double, bits_per_byte double"
        )
        return stored(results.dropDuplicates(list(DOC_KEY)))

    def total_bits(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's code length in bits. Texts of similar length are batched, each with its own mixer."""
        if self.others is not None and texts:
            lookup_keys = self.others.sparkSession.createDataFrame(
                pa.table({"context": self._missing(texts)})
            )
            return self._completed(
                self.others.join(lookup_keys, "context", "semi").toArrow()
            ).total_bits(texts)
        lengths = np.array([len(text) + 1 for text in texts])
        bits = np.zeros(len(texts))
        longest_first = np.argsort(-lengths)
        for portion in chunk_by_weight(lengths[longest_first], BYTES_PER_PORTION):
            rows = longest_first[portion]
            bits[rows] = self._coded(
                _encode_ngrams([texts[row] for row in rows], self.orders[-1]),
                lengths[rows],
            )
        return bits

    def _missing(self, texts: list[bytes]) -> np.ndarray:
        """Return the distinct contexts in ``texts`` that are not in any hash table."""
        ngrams = pc.unique(pa.array(_encode_ngrams(texts, self.orders[-1]))).to_numpy()
        missing = []
        for nibble_idx, window in enumerate((ngrams >> 4, ngrams)):
            for order in self.orders:
                contexts = _nibble_contexts(window, order, nibble_idx)
                for table in self.tables:
                    contexts = contexts[table.slots_of(contexts) < 0]
                missing.append(np.unique(contexts))
        return np.concatenate(missing)

    def _completed(self, context_counts: pa.Table) -> "ContextMixer":
        """Return a model that can score, without Spark, the texts whose missing contexts are in ``context_counts``."""
        return ContextMixer(self.orders, (*self.tables, _ContextTable(context_counts)))

    def _coded(self, ngrams: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return code lengths for texts sorted by descending ``lengths``, predicting each distinct n-gram once."""
        encoded = pa.array(ngrams).dictionary_encode()
        starts = lengths_to_offsets(lengths)
        bits = np.zeros(len(lengths))
        ngram_ids, (log_odds, longest_match) = (
            encoded.indices.to_numpy(),
            self._predictions(encoded.dictionary.to_numpy()),
        )
        for batch_start in range(0, len(lengths), TEXTS_PER_BATCH):
            batch = np.arange(
                batch_start, min(batch_start + TEXTS_PER_BATCH, len(lengths))
            )
            mixers = _Mixers(len(batch), len(self.orders))
            for offset in range(0, lengths[batch_start], BYTES_PER_CHUNK):
                rows = batch[lengths[batch] > offset]
                positions = offset + np.arange(BYTES_PER_CHUNK)
                valid_mask = positions < lengths[rows, None]
                chunk_ngram_ids = np.where(
                    valid_mask,
                    ngram_ids.take(starts[rows, None] + positions, mode="clip"),
                    -1,
                )
                inputs = log_odds.take(chunk_ngram_ids, axis=0).transpose(
                    2, 3, 4, 0, 1
                ).copy() * np.float32(LOG_ODDS_UNIT)
                bits[rows] += mixers.code(
                    inputs, longest_match.take(chunk_ngram_ids, axis=1), valid_mask
                )
        return bits

    def _predictions(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds for the bits of each n-gram's last byte, and the predictor with the longest match.

        The first array is indexed by (n-gram, predictor, bit, nibble), the second by (nibble, n-gram). Both have an
        extra all-zero n-gram entry that pads chunks extending past the end of a text.
        """
        log_odds = np.zeros((len(ngrams) + 1, len(self.orders), 4, 2), np.int8)
        longest_match = np.zeros((2, len(ngrams) + 1), np.int8)
        for nibble_idx, window in enumerate((ngrams >> 4, ngrams)):
            for predictor_idx, order in enumerate(self.orders):
                contexts = _nibble_contexts(window, order, nibble_idx)
                unmatched = np.arange(len(ngrams))
                for table in self.tables:
                    slots = table.slots_of(contexts[unmatched])
                    found = slots >= 0
                    matched = unmatched[found]
                    unmatched = unmatched[~found]
                    log_odds[matched, predictor_idx, :, nibble_idx] = table.log_odds[
                        slots[found], window[matched] & 15
                    ]
                    longest_match[nibble_idx, matched] = predictor_idx
        return log_odds, longest_match


class _ContextTable:
    """Hash table with one slot per context: the key in ``owners``, and each nibble's per-bit ``log_odds``.

    ``index`` maps a context to its slot using multiplicative hashing, with linear probing to resolve collisions.
    """

    def __init__(self, context_counts: pa.Table) -> None:
        # 0 is never a valid context, so it is the sentinel key for slot -1, which empty buckets point to.
        self.owners = np.append(context_counts["context"].to_numpy(), 0)
        self.log_odds = np.zeros((len(context_counts), 16, 4), np.int8)
        for start in range(0, len(context_counts), CONTEXTS_PER_BATCH):
            batch = slice(start, start + CONTEXTS_PER_BATCH)
            self.log_odds[batch] = _log_odds(
                pc.list_flatten(context_counts["counts"][batch])
                .to_numpy()
                .reshape(-1, 16)
            )
        self.hash_bits = len(context_counts).bit_length() + 1
        self.index = np.full(1 << self.hash_bits, -1, np.int32)
        slots = np.arange(len(context_counts))
        buckets = self._hashed(self.owners[:-1])
        while len(slots):
            is_empty = self.index[buckets] < 0
            self.index[buckets[is_empty]] = slots[is_empty]
            pending = self.index[buckets] != slots
            slots = slots[pending]
            buckets = (buckets[pending] + 1) % len(self.index)

    def slots_of(self, contexts: np.ndarray) -> np.ndarray:
        """Return the slot of each context, or -1 if it is not in the table."""
        buckets = self._hashed(contexts)
        slots = self.index.take(buckets)
        pending = np.flatnonzero((slots >= 0) & (self.owners.take(slots) != contexts))
        while len(pending):
            buckets[pending] += 1
            slots[pending] = probed = self.index.take(buckets[pending], mode="wrap")
            pending = pending[
                (probed >= 0) & (self.owners.take(probed) != contexts[pending])
            ]
        return slots

    def _hashed(self, contexts: np.ndarray) -> np.ndarray:
        return (contexts.view(np.uint64) * HASH_FACTOR >> (64 - self.hash_bits)).view(
            np.int64
        )


class _Mixers:
    """Gated weights and adaptive maps for a batch of texts, trained with AdaGrad (Duchi, Hazan and Singer, 2011).

    Inputs and outputs are log-odds of the observed bit. Both stages are odd functions, so the probabilities of the two
    possible bit values sum to exactly 1.
    """

    def __init__(self, n_texts: int, n_predictors: int) -> None:
        initial_weights = np.triu(
            8.0 ** np.arange(n_predictors)[:, None] * np.ones(n_predictors)
        )
        self.weights = np.tile(
            initial_weights / initial_weights.sum(axis=0), 2 * n_texts
        ).astype(np.float32)
        self.corrections = np.zeros(n_texts * ADAPTIVE_MAP_BINS, np.float32)
        self.weight_energy = np.full_like(self.weights, DAMPING)
        self.correction_energy = np.full_like(self.corrections, DAMPING)

    def code(
        self, inputs: np.ndarray, longest_match: np.ndarray, valid_mask: np.ndarray
    ) -> np.ndarray:
        """Return one chunk's code length for each of the first ``len(valid_mask)`` texts and update their mixers.

        Code lengths use the weights from before the update. ``inputs`` is indexed by (predictor, bit, nibble, text,
        byte).
        """
        text_idx = np.arange(len(valid_mask))[:, None]
        gate = (2 * text_idx + np.arange(2)[:, None, None]) * len(
            inputs
        ) + longest_match
        logits = np.einsum("pb...,p...->b...", inputs, self.weights.take(gate, axis=1))
        sign = np.sign(logits)
        bins = (
            np.minimum(np.abs(logits), ADAPTIVE_MAP_BINS - 1).astype(np.intp)
            + text_idx * ADAPTIVE_MAP_BINS
        )
        inv_prob = 1 + np.exp(
            -np.clip(
                logits + sign * self.corrections.take(bins),
                -ADAPTIVE_MAP_BINS,
                ADAPTIVE_MAP_BINS,
            )
        )

        error = 1 - 1 / inv_prob
        gradient_terms = np.einsum("pb...,b...->p...", inputs, error)
        gradient = np.array(
            [
                np.bincount(gate.ravel(), term.ravel(), self.weights.shape[1])
                for term in gradient_terms
            ]
        )
        self.weight_energy += gradient**2
        self.weights += MIXER_RATE * gradient / np.sqrt(self.weight_energy)
        gradient = np.bincount(
            bins.ravel(), (error * sign).ravel(), len(self.corrections)
        )
        self.correction_energy += gradient**2
        self.corrections += MAP_RATE * gradient / np.sqrt(self.correction_energy)
        return (np.log2(inv_prob.prod(axis=0)).sum(axis=0) * valid_mask).sum(
            axis=1, dtype=float
        )


def _encode_ngrams(texts: list[bytes], order: int) -> np.ndarray:
    """Pack each byte of ``texts``, including end-of-text markers, with its ``order`` preceding bytes into an int64."""
    padding = END_OF_TEXT * 7
    lengths = np.array([len(text) for text in texts])
    data = padding.join([b"", *texts, b""])
    windows = np.ndarray(len(data) - len(padding), ">i8", data, strides=1)
    text_windows = windows[
        concat_ranges(lengths_to_offsets(lengths + len(padding))[:-1], lengths + 1)
    ]
    return text_windows.astype(np.int64) & (256 ** (order + 1) - 1)


def _nibble_contexts(windows: np.ndarray, order: int, nibble_idx: int) -> np.ndarray:
    """Return the context key for the last nibble of each window: the context bits prefixed with a 1 bit."""
    marker = 1 << (8 * order + 4 * nibble_idx)
    return ((windows >> 4) & (marker - 1)) | marker


def _count_contexts(docs: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    """Return each ``context`` (prefixed with a 1 bit) with its 16 next-nibble ``counts`` and their total ``n``."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], BYTES_PER_PORTION):
                values, counts = np.unique(
                    _encode_ngrams(batch["text"][chunk].to_pylist(), orders[-1]),
                    return_counts=True,
                )
                yield pa.record_batch({"gram": values, "n": counts})

    def extract_transition(order: int, nibble_idx: int) -> Column:
        window = shiftright("gram", 4 - 4 * nibble_idx)
        marker = 1 << (8 * order + 4 * nibble_idx)
        context = shiftright(window, 4).bitwiseAND(marker - 1).bitwiseOR(marker)
        return struct(context.alias("context"), window.bitwiseAND(15).alias("symbol"))

    partial_counts = docs.select(
        text_or_empty().cast("binary").alias("text")
    ).mapInArrow(count_ngrams, "gram bigint, n bigint")
    transitions = inline(
        array(
            *(
                extract_transition(order, nibble_idx)
                for order in orders
                for nibble_idx in (0, 1)
            )
        )
    )
    counts = (
        F.sum(when(col("symbol") == symbol, col("n")).otherwise(0)).cast("float")
        for symbol in range(16)
    )
    return (
        partial_counts.groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .select("n", transitions)
        .groupBy("context")
        .agg(array(*counts).alias("counts"), F.sum("n").alias("n"))
    )


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert the 16 nibble counts to quantized log-odds for each nibble's four bits, given the preceding bits."""
    by_bit = []
    for width in (8, 4, 2, 1):
        log_counts = np.log(
            counts.reshape(len(counts), -1, 2, width).sum(axis=3) + PRIOR_COUNT
        )
        by_bit.append(
            (log_counts - log_counts[:, :, ::-1])
            .reshape(len(counts), -1)
            .repeat(width, axis=1)
        )
    return np.clip(np.rint(np.stack(by_bit, axis=2) / LOG_ODDS_UNIT), -127, 127)


def _top_contexts_filter(contexts: DataFrame, limit: int) -> Column:
    """Build a filter for up to ``limit`` of the most frequent contexts, using a histogram with 8 bins per doubling."""
    frequency_bin = floor(8 * log2("n"))
    cumulative_count = 0
    for bin_id, count in sorted(
        contexts.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > limit:
            return frequency_bin > bin_id
    return lit(True)
