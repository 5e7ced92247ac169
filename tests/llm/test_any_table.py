"""Contract tests: every document operator must handle empty input and arbitrary column names."""

import pytest
from pyspark.sql.functions import col, lit

from stationlake.llm.bpe import encode_for_training
from stationlake.llm.context_mixing import ContextMixer
from stationlake.llm.decontamination import with_contamination
from stationlake.llm.documents import stored
from stationlake.llm.language_id import LanguageModel
from stationlake.llm.licenses import scan_licenses
from stationlake.llm.line_dedup import remove_similar_lines
from stationlake.llm.queries import load_default_vocabulary, judge_quality
from stationlake.llm.sharding import shard_documents
from stationlake.llm.simhash import with_simhash_groups
from stationlake.llm.unigrams import UnigramModel
from tests.llm.support import EDGE_CASE_ROWS, make_corpus

# Each operator is keyed by one of the columns it adds.
OPERATORS = {
    "n_hit": lambda docs: with_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "licenses": scan_licenses,
    "removed_lines": remove_similar_lines,
    "kept": judge_quality,
    "slot": lambda docs: shard_documents(docs, 4),
    "base_score": lambda docs: UnigramModel.fit(docs).score(docs),
    "score": lambda docs: ContextMixer.fit(docs).score(docs),
    "lang_pred": lambda docs: LanguageModel.fit(docs).predict(docs),
    "n_tokens": lambda docs: encode_for_training(docs, load_default_vocabulary()),
    "fingerprint": with_simhash_groups,
}
INTERNAL_COLUMN_NAMES = [
    "content_hash",
    "Result",
    "hashed",
    "fields",
    "fields_",
    "prefix",
    "place",
    "serial",
    "words",
    "a.b",
]


def make_labelled_corpus(spark, rows):
    return make_corpus(
        spark, [(*row, "en", None) for row in rows], ", lang string, source string"
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_empty_result(spark, added):
    result = OPERATORS[added](make_labelled_corpus(spark, []))
    assert added in result.columns and result.collect() == []


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_extra_columns_and_overwrites_existing_output_column(spark, added):
    docs = make_labelled_corpus(spark, EDGE_CASE_ROWS).withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, added)}
    )
    result = OPERATORS[added](docs)
    rows = result.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and len(set(result.columns)) == len(
        result.columns
    )
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}
    assert all(row[added] not in ("mine", None) for row in rows)


def test_intermediate_tables_use_checkpoint_dir_and_leave_config_unchanged(spark):
    original_conf = spark.conf.getAll
    table = stored(spark.range(100).groupBy((col("id") % 7).alias("key")).count())
    assert table.count() == 7 and spark.conf.getAll == original_conf
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in table.inputFiles()
    )
