"""Two-stage language identification: predict the language family, then the language within that family.

Each stage uses one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. A classifier for two related
languages is trained on only those two, so it can focus on the few features that distinguish them.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    length,
    lower,
    row_number,
    when,
    xxhash64,
)

from stationlake.llm.batches import chunk_by_bytes
from stationlake.llm.documents import stored, with_struct_fields
from stationlake.llm.expressions import text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_CLASSIFIERS = 2048
FEATURE_BITS = 13
MAX_NGRAM_LENGTH = 4
EXCERPT_WORDS = (2, 6, 20)
MARGIN_SLOPE = 4.0

# ISO 639-1 codes of closely related languages, grouped by family.
FAMILY_MEMBERS = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indic": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "malayic": "id jv ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
}
FAMILIES = {
    code: family for family, codes in FAMILY_MEMBERS.items() for code in codes.split()
}


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, with classifier ``weights`` ordered between-family, then within-family."""

    families: list[list[str]]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, str] = FAMILIES,
        max_examples: int = 1000,
        cost: float = 10.0,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters.

        Each classifier uses at most ``max_examples`` distinct full texts per class, sampled by hash, and is fitted in
        its own task. Languages missing from ``families`` are grouped into one family.
        """
        labelled = docs.filter("lang is not null").select(
            "lang", _normalized_text_bytes().alias("text")
        )
        sample = stored(
            _sample_training_examples(labelled.filter(length("text") > 0), max_examples)
        )
        langs_by_family = defaultdict(list)
        for (lang,) in sorted(sample.select("lang").distinct().collect()):
            langs_by_family[families.get(lang)].append(lang)
        groups = list(langs_by_family.values())
        class_pairs = [
            *combinations(groups, 2),
            *(([a], [b]) for group in groups for a, b in combinations(group, 2)),
        ]
        if len(class_pairs) > MAX_CLASSIFIERS:
            raise ValueError(
                f"These families need over {MAX_CLASSIFIERS} machines; divide the languages more evenly."
            )
        assignments = [
            (classifier_id, lang, sign, max(1, max_examples // len(class_langs)))
            for classifier_id, class_pair in enumerate(class_pairs)
            for sign, class_langs in zip((1, -1), class_pair)
            for lang in class_langs
        ]
        assignments = docs.sparkSession.createDataFrame(
            assignments, "machine int, lang string, sign int, quota int"
        )

        def fit_classifier(examples: pa.Table) -> pa.Table:
            weights = _fit_linear_svm(
                examples.sort_by([("rank", "ascending"), ("lang", "ascending")]), cost
            )
            return pa.table({"machine": examples["machine"][:1], "weights": [weights]})

        training_data = sample.join(broadcast(assignments), "lang").filter(
            "rank <= quota"
        )
        classifiers = training_data.groupBy("machine").applyInArrow(
            fit_classifier, "machine int, weights array<float>"
        )
        weights = (
            classifiers.toArrow()
            .sort_by("machine")["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )
        return cls(groups, weights.reshape(len(class_pairs), 1 << FEATURE_BITS))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns based only on the full ``text``. Requires no shuffle.

        ``score`` ranges from 0 to 1 and increases with the minimum margins of the predicted family and language. Tied
        votes are broken by the larger sum of margins, then by name. Texts that are null or have no letters get
        ``UNDETERMINED`` and a score of 0, as do all texts if the model has no trained languages.
        """
        families = self.families
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @arrow_udf("lang_pred string, score double")
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in chunk_by_bytes(
                    texts, 16 << 20, bytes_per_row=4 << FEATURE_BITS
                ):
                    yield _predict(
                        texts[chunk].to_pylist(), families, broadcast_weights.value
                    )

        return with_struct_fields(docs, predict_batches(_normalized_text_bytes()))


def _normalized_text_bytes() -> Column:
    """Return the lowercased text as bytes, or empty bytes if it contains no letters."""
    text = text_or_empty()
    return when(text.rlike(r"\p{L}"), lower(text)).otherwise("").cast("binary")


def gram_profile(text: bytes) -> np.ndarray:
    """Return a unit-norm feature vector: the square roots of the relative frequencies of hashed n-grams in ``text``."""
    data = np.frombuffer(b" %b " % text.replace(b"\n", b" "), np.uint8)
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    hashes = np.ones(len(data) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + data[offset:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(hashes >> (32 - FEATURE_BITS), minlength=len(counts))
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


def _sample_training_examples(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Sample the texts with the smallest hashes per language, returning their ``examples`` and one-based ``rank``.

    A hash threshold prefilters to about twice ``max_examples``, so no task has to sort all the texts of a language.
    """
    hashed = labelled.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    lang_counts = (
        hashed.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} values.")
    lang_counts = labelled.sparkSession.createDataFrame(
        lang_counts, "lang string, texts bigint"
    )
    sampled = hashed.join(broadcast(lang_counts), "lang").filter(
        col("draw") * col("texts") <= 2 * max_examples
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))

    @arrow_udf("array<struct<features: array<int>, values: array<float>>>")
    def featurize(texts: pa.Array) -> pa.Array:
        sparse_vector_type = pa.struct(
            {"features": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
        )
        return pa.array(
            [_build_training_examples(text.as_py()) for text in texts],
            pa.list_(sparse_vector_type),
        )

    featurized = sampled.dropDuplicates(["lang", "draw"]).select(
        "lang", "draw", featurize("text").alias("examples")
    )
    return featurized.withColumn("rank", rank).filter(col("rank") <= max_examples)


def _build_training_examples(text: bytes) -> list[dict[str, np.ndarray]]:
    """Build sparse feature vectors for the full text and a few excerpts, so classifiers also train on short texts."""
    words = text.split()
    starts = np.linspace(0, len(words), len(EXCERPT_WORDS), endpoint=False, dtype=int)
    excerpts = [
        b" ".join(words[start : start + size])
        for start, size in zip(starts, EXCERPT_WORDS)
    ]
    vectors = map(gram_profile, dict.fromkeys([text, *excerpts]))
    return [
        {
            "features": np.flatnonzero(vector).astype(np.int32),
            "values": vector[vector > 0],
        }
        for vector in vectors
    ]


def _fit_linear_svm(
    training_data: pa.Table, cost: float, tolerance: float = 0.05
) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    examples = [
        (
            example["features"].values.to_numpy(),
            sign * example["values"].values.to_numpy(),
        )
        for sign, text_examples in zip(
            training_data["sign"].to_pylist(), training_data["examples"]
        )
        for example in text_examples
    ]
    weights = np.zeros(1 << FEATURE_BITS)
    duals = np.zeros(len(examples))
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > tolerance:
        max_violation = 0.0
        for i in rng.permutation(len(examples)):
            features, values = examples[i]
            gradient = weights[features] @ values - 1 + ridge * duals[i]
            if gradient < 0 or duals[i] > 0:
                step = max(-gradient / (1 + ridge), -duals[i])
                duals[i] += step
                weights[features] += step * values
                max_violation = max(max_violation, abs(gradient))
    return weights.astype(np.float32)


def _predict(
    texts: list[bytes], families: list[list[str]], weights: np.ndarray
) -> pa.Array:
    langs = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    nonempty_rows = np.flatnonzero([len(text) for text in texts])
    if families and len(nonempty_rows):
        vectors = np.stack([gram_profile(texts[row]) for row in nonempty_rows])
        n_classes = np.array([len(families), *map(len, families)])
        family_weights, *lang_weights = np.split(
            weights, np.cumsum(n_classes * (n_classes - 1) // 2)
        )
        family_pred, family_score = _predict_one_vs_one(
            vectors, family_weights, len(families)
        )
        for family_idx in np.unique(family_pred):
            members = np.array(families[family_idx], object)
            mask = family_pred == family_idx
            lang_pred, score = _predict_one_vs_one(
                vectors[mask], lang_weights[family_idx], len(members)
            )
            langs[nonempty_rows[mask]], scores[nonempty_rows[mask]] = (
                members[lang_pred],
                score * family_score[mask],
            )
    return pa.StructArray.from_arrays(
        [pa.array(langs, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )


def _predict_one_vs_one(
    vectors: np.ndarray, weights: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted class and confidence for each feature vector.

    ``weights`` has one row per class pair, in ``combinations`` order.
    """
    margins = np.zeros((len(vectors), n_classes, n_classes))
    margins[:, *np.triu_indices(n_classes, 1)] = np.einsum(
        "tf,mf->tm", vectors, weights
    )
    margins -= margins.transpose(0, 2, 1).copy()
    preds = ((margins > 0).sum(axis=2) + np.arctan(margins.sum(axis=2)) / np.pi).argmax(
        axis=1
    )
    pred_margins = np.where(
        np.arange(n_classes) == preds[:, None],
        np.inf,
        margins[np.arange(len(preds)), preds],
    )
    return preds, 1 / (1 + np.exp(-MARGIN_SLOPE * pred_margins.min(axis=1)))
