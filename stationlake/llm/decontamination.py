"""Detect benchmark contamination in training documents by n-gram overlap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from stationlake.llm.documents import DOC_KEY, stored, join_results
from stationlake.llm.expressions import text_or_empty
from stationlake.llm.phrase_index import PhraseIndex, extract_terms


def extract_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct ``window``-word n-grams as phrases keyed by its ``item_id``.

    An item shorter than ``window`` yields a single phrase.
    """
    items = benchmark.select(
        col("item_id").alias("phrase_id"), extract_terms(text_or_empty()).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    exploded = items.withColumn("start", explode(starts))
    return exploded.select(
        "phrase_id", F.slice("words", "start", window).alias("terms")
    ).distinct()


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    - ``n_words``: the document's word count;
    - ``n_hit``: the number of words covered by a match of any n-gram from :func:`extract_benchmark_ngrams`;
    - ``hit_spans``: the contiguous spans of matched words, as zero-based ``[start, end)`` ranges;
    - ``item_ids``: the sorted, distinct IDs of the matched items; null is treated as a regular ID;
    - ``contaminated``: whether any word matched.

    ``slop`` also matches n-grams with gaps between their words; see :meth:`PhraseIndex.search`. Pass a prebuilt
    ``index`` of ``docs`` to reuse it across benchmarks. A null or empty text on either side has no words and never
    matches.
    """
    index = index or PhraseIndex.build(docs)
    matches = stored(index.search(extract_benchmark_ngrams(benchmark, window), slop))
    matched_items = matches.groupBy(*DOC_KEY).agg(
        collect_set(struct("phrase_id")).alias("items")
    )
    combined = (
        index.documents()
        .unionByName(_merge_match_spans(matches), True)
        .unionByName(matched_items, True)
    )
    results = combined.groupBy(*DOC_KEY).agg(
        *(F.max(name).alias(name) for name in ("n_words", "spans", "items"))
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = coalesce(result["spans"], array())
        return {
            "n_words": result["n_words"],
            "n_hit": aggregate(
                spans,
                lit(0).cast("bigint"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
            "hit_spans": spans,
            "item_ids": sort_array(coalesce(result["items"]["phrase_id"], array())),
            "contaminated": size(spans) > 0,
        }

    return join_results(docs, results, build_output_columns)


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent matches into ``spans``, returning one row per matched document."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy(*DOC_KEY, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy(*DOC_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
