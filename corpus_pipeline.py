"""Corpus pipeline from raw documents to token ids: filter, deduplicate lines and documents, decontaminate, encode.

Each stage takes the Spark session, the output of the previous stage, and ``sf_dir``, the directory of the input
tables. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from stationlake.llm.bpe import encode_for_training
from stationlake.llm.decontamination import with_contamination
from stationlake.llm.documents import apply_preserving_columns, stored
from stationlake.llm.expressions import text_or_empty
from stationlake.llm.line_dedup import remove_similar_lines
from stationlake.llm.queries import (
    load_default_vocabulary,
    judge_quality,
    read_corpus_table,
)
from stationlake.llm.simhash import drop_near_duplicates


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-host boilerplate and drop documents that are null, short, repetitive or have too little text left."""
    return _update_char_count(
        apply_preserving_columns(docs, judge_quality, where=col("kept"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines. Drop documents that lose every line, but keep those that had none."""
    not_emptied = (col("n_kept_lines") > 0) | (size("removed_lines") == 0)
    return _update_char_count(
        apply_preserving_columns(docs, remove_similar_lines, where=not_emptied)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id per SimHash cluster. Null texts and texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs,
        lambda df: with_contamination(df, benchmark_df),
        where=~col("contaminated"),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids (empty for null text) and whether they decode back to the original text."""
    encoded_df = encode_for_training(docs, load_default_vocabulary())
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        "packed_ids",
        (col("decoded") == text_or_empty()).alias("lossless"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )
