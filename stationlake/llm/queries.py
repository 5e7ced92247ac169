"""Table-level queries over the text operators. Each query takes ``(spark, data_dir)`` and returns a report.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and
``conversations`` (conv_id, turn, role, text). Long outputs are reported as SHA-256 digests so runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from stationlake.llm.bpe import Vocabulary, encode_for_training
from stationlake.llm.chat import ChatTemplate, build_prefix_examples
from stationlake.llm.context_mixing import ContextMixer
from stationlake.llm.decontamination import with_contamination
from stationlake.llm.documents import DOC_KEY, doc_key_columns
from stationlake.llm.expressions import text_or_empty
from stationlake.llm.language_id import LanguageModel
from stationlake.llm.license_templates import FAMILY_PHRASES
from stationlake.llm.licenses import scan_licenses
from stationlake.llm.line_dedup import remove_similar_lines
from stationlake.llm.quality import remove_frequent_lines, with_text_statistics
from stationlake.llm.sharding import shard_documents
from stationlake.llm.simhash import with_simhash_groups
from stationlake.llm.unigrams import UnigramModel
from stationlake.sources.tables import table_path

SHARDS = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the Parquet table ``name``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary (50,000 merges) from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words in each document that are covered by benchmark 10-grams, and the matching benchmark items."""
    docs = with_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return docs.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_format_distinct_names(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
        "hit_spans",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license family phrase positions and labels, all matched labels, and the top score."""
    docs = scan_licenses(read_corpus_table(spark, data_dir))
    family_hits = F.filter(
        "licenses",
        lambda match: match["label"].isin(*(phrase.label for phrase in FAMILY_PHRASES)),
    )
    return docs.select(
        "doc_id",
        "n_words",
        size(family_hits).cast("bigint").alias("n_base"),
        array_min(family_hits["start"]).alias("first_word"),
        array_max(family_hits["start"]).alias("last_word"),
        _format_distinct_names(family_hits["label"]).alias("base_labels"),
        _format_distinct_names(col("licenses.label")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with 80% word overlap with an earlier line, and report the removed line numbers per document."""
    docs = remove_similar_lines(read_corpus_table(spark, data_dir))
    n_removed = size("removed_lines").cast("bigint").alias("n_removed_lines")
    return docs.select("doc_id", "n_kept_lines", n_removed, "removed_lines", "text")


def audit_chat_examples(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format ``turns`` as training examples, then recover each conversation's turns and loss text from those alone."""
    loss_span = substring(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    examples = build_prefix_examples(turns, template).withColumns(
        {
            "reply": template.unescape(loss_span),
            "turns": when(col("is_whole"), template.parse(col("text"))),
        }
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    loss_text = array_join(
        sort_array(collect_list(struct("n_turns", "reply")))["reply"], ""
    )
    return examples.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(sha2(array_join(serialized_turns, ""), 256)).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        F.sum(length("text")).alias("formatted_chars"),
        count_if("has_reply").alias("n_examples"),
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Remove per-host boilerplate and flag documents as ``kept`` if they pass the base rules and are not depleted."""
    cleaned_docs = remove_frequent_lines(with_text_statistics(docs))
    return cleaned_docs.withColumn("kept", ~(col("base_failed") | col("depleted")))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, number of boilerplate lines removed, and quality filter result."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = judge_quality(read_corpus_table(spark, data_dir))
    return docs.select(
        "doc_id", *stat_cols, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position in 16 byte-balanced shards, with a checksum of its text after the shuffle."""
    return shard_documents(read_corpus_table(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under context-mixing and unigram models trained on an 80% split."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _in_fold(1, of=5))
    train_df = docs.filter("not held_out")
    unigram_model = UnigramModel.fit(train_df)
    # Score separately: chaining the two models would carry the text column through their result joins.
    mixer_scores = (
        ContextMixer.fit(train_df)
        .score_table(docs)
        .withColumn("key", struct(*DOC_KEY))
        .drop(*DOC_KEY)
    )
    scored = unigram_model.score(
        docs.withColumn("key", struct(*doc_key_columns()))
    ).join(mixer_scores, "key", "left")
    train_tokens = lit(unigram_model.n_tokens).cast("bigint").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "bits_per_byte",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, using a model trained on the labels of a 75% split."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    model = LanguageModel.fit(docs.filter("not held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    docs = encode_for_training(
        read_corpus_table(spark, data_dir), load_default_vocabulary()
    )
    digests = sha2("packed_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return docs.select("doc_id", "n_tokens", *digests)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash (3-word shingles) and the smallest id in its component (Hamming radius 3)."""
    docs = with_simhash_groups(read_corpus_table(spark, data_dir), shingle=3, radius=3)
    return docs.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _format_distinct_names(names: Column) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
