"""Licence notice detection using a positional inverted index keyed by rare words.

A first pass computes the document frequency of each template word. Each template is then indexed by its anchor, the
word in its key phrases with the highest inverse document frequency (IDF), with all word offsets relative to it. Key
phrases are mandatory, so every match contains the anchor. The index is about the size of the templates, so it is sent
to every task and the scan needs no shuffle.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
)

from stationlake.llm.documents import with_struct_fields
from stationlake.llm.expressions import (
    ASCII_NON_ALPHANUMERIC,
    array_sum,
    let,
    indices_where,
    text_or_empty,
    split_into_words,
)
from stationlake.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate

POSTINGS_SCHEMA = "array<struct<word: string, offset: int, weight: double>>"
PHRASES_SCHEMA = f"array<struct<shifts: array<int>, postings: {POSTINGS_SCHEMA}>>"
INDEX_ENTRY_SCHEMA = f"label: string, offset: int, postings: {POSTINGS_SCHEMA}, phrases: {PHRASES_SCHEMA}"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_score: float = 0.4,
    drift: int = 2,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, a sorted array with a (``start``, ``label``, ``score``) struct per match.

    Text is lowercased and split on non-alphanumeric ASCII characters. ``start`` is the zero-based word offset of the
    notice. A match must contain every key phrase verbatim. To tolerate insertions and deletions, phrases and other
    words may be up to ``drift`` positions from their template offsets. ``score`` is the IDF-weighted fraction of the
    template that matched, from ``min_score`` to 1.

    Null or empty text has no words and no matches. Each row is a separate document for both the scan and the IDF.
    """
    if not templates:
        raise ValueError("A scan needs at least one template.")
    words = split_into_words(lower(text_or_empty()), ASCII_NON_ALPHANUMERIC)
    idf = _compute_idf(
        docs, words, {word for template in templates for word in _split(template.text)}
    )
    shifts = sorted(range(-drift, drift + 1), key=abs)
    entries_by_anchor = defaultdict(list)
    for template in templates:
        anchor_word, entry = _build_index_entry(template, idf, shifts)
        entries_by_anchor[anchor_word].append(entry)
    index = from_json(
        lit(json.dumps(entries_by_anchor)),
        f"map<string, array<struct<{INDEX_ENTRY_SCHEMA}>>>",
    )

    def scan_words(words: Column) -> Column:
        def find_matches_at(pos: Column) -> Column:
            verified = F.filter(
                index[get(words, pos)],
                lambda entry: _has_key_phrases(words, pos, entry),
            )
            return transform(
                verified, lambda entry: _score_template_match(words, pos, entry, shifts)
            )

        anchor_positions = indices_where(
            words, lambda word: word.isin(*entries_by_anchor)
        )
        matches = F.filter(
            flatten(transform(anchor_positions, find_matches_at)),
            lambda match: match["score"] >= min_score,
        )
        return struct(
            size(words).cast("bigint").alias("n_words"),
            sort_array(matches).alias("licenses"),
        )

    return with_struct_fields(docs, let(words, scan_words))


def _split(text: str) -> list[str]:
    return re.findall(f"[^{re.escape(ASCII_NON_ALPHANUMERIC.decode())}]+", text.lower())


def _compute_idf(
    docs: DataFrame, words: Column, vocabulary: set[str]
) -> dict[str, float]:
    """Compute the IDF of each word in ``vocabulary``. An empty-string sentinel in every document counts the total."""
    vocab_words = array_distinct(
        F.filter(words, lambda word: word.isin(*sorted(vocabulary)))
    )
    doc_freqs = dict(
        docs.select(explode(array_append(vocab_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log((doc_freqs.get("", 0) + 1) / (doc_freqs.get(word, 0) + 1)) + 1
        for word in vocabulary
    }


def _build_index_entry(
    template: LicenseTemplate, idf: dict[str, float], shifts: list[int]
) -> tuple[str, dict]:
    """Return the template's anchor word and its ``INDEX_ENTRY_SCHEMA`` entry, with offsets relative to the anchor."""
    words = _split(template.text)
    phrase_spans = [
        _find_phrase_positions(_split(phrase), words)
        for phrase in template.key_phrases or [template.text]
    ]
    anchor_pos = max(
        (pos for span in phrase_spans for pos in span), key=lambda pos: idf[words[pos]]
    )
    postings = [
        {"word": word, "offset": pos - anchor_pos, "weight": idf[word]}
        for pos, word in enumerate(words)
    ]
    return words[anchor_pos], {
        "label": template.label,
        "offset": -anchor_pos,
        "postings": postings,
        "phrases": [
            {
                "shifts": [0] if anchor_pos in span else shifts,
                "postings": postings[span.start : span.stop],
            }
            for span in phrase_spans
        ],
    }


def _find_phrase_positions(phrase: list[str], words: list[str]) -> range:
    for start in range(len(words)):
        if phrase and words[start : start + len(phrase)] == phrase:
            return range(start, start + len(phrase))
    raise ValueError(
        f"The key phrase {' '.join(phrase)!r} is no part of the template {' '.join(words)!r}."
    )


def _matches_posting(words: Column, anchor_pos: Column, posting: Column) -> Column:
    return get(words, anchor_pos + posting["offset"]).eqNullSafe(posting["word"])


def _has_key_phrases(words: Column, anchor_pos: Column, entry: Column) -> Column:
    def matches_phrase(phrase: Column, shift: Column) -> Column:
        return forall(
            phrase["postings"],
            lambda posting: _matches_posting(words, anchor_pos + shift, posting),
        )

    return forall(
        entry["phrases"],
        lambda phrase: exists(
            phrase["shifts"], lambda shift: matches_phrase(phrase, shift)
        ),
    )


def _score_template_match(
    words: Column, anchor_pos: Column, entry: Column, shifts: list[int]
) -> Column:
    def matches_within_drift(posting: Column) -> Column:
        return exists(
            lit(shifts),
            lambda shift: _matches_posting(words, anchor_pos + shift, posting),
        )

    matched_weight = array_sum(
        F.filter(entry["postings"], matches_within_drift)["weight"], "double"
    )
    return struct(
        greatest(anchor_pos + entry["offset"], lit(0)).cast("bigint").alias("start"),
        entry["label"].alias("label"),
        (matched_weight / array_sum(entry["postings"]["weight"], "double")).alias(
            "score"
        ),
    )
