"""Test the pipeline on a synthetic corpus that exercises every stage."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from stationlake.llm.documents import stored
from stationlake.llm.queries import load_default_vocabulary
from tests.llm.support import EDGE_CASE_ROWS, make_corpus

CONFLICTING_COLUMNS = [
    "kept",
    "n_words",
    "removed_lines",
    "copies",
    "contaminated",
    "others",
]


def write_tables(spark, output_dir, rows, benchmark_text="nothing that occurs"):
    columns = {
        "lang": lit("en"),
        "source": lit("host"),
        "n_chars": length("text").cast("bigint"),
    }
    docs = make_corpus(spark, rows).withColumns(
        columns | dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(
        [(0, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_stages_drop_expected_documents_and_tokenize_the_rest(spark, tmp_path):
    rng = random.Random(14)

    def make_words(count):
        return " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(count))

    clean_texts = [make_words(60) for _ in range(8)]
    benchmark_text = make_words(12)
    unique_line = make_words(30)
    rows = [
        *(
            (doc_id, f"{text}\nVisit our made-up shop")
            for doc_id, text in enumerate(clean_texts)
        ),
        (10, "too short"),
        (11, clean_texts[0]),
        (12, f"{clean_texts[1]} extra\n{unique_line}"),
        (13, clean_texts[2][:239] + "\n" + clean_texts[2][240:]),
        (14, f"{make_words(20)} {benchmark_text.upper()}"),
    ]
    docs = input_docs = write_tables(spark, tmp_path, rows, benchmark_text)
    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, [10, 11, 13, 14]):
        ids_before = {row.doc_id for row in docs.collect()}
        docs = stored(stage(spark, docs, str(tmp_path)))
        output_rows = docs.collect()
        assert docs.dtypes == input_docs.dtypes and ids_before - {
            row.doc_id for row in output_rows
        } == {dropped_id}
        assert all(
            row.n_chars == len(row.text)
            and {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}
            for row in output_rows
        )

    tokenized_rows = (
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    ids = pa.array([np.frombuffer(row.packed_ids, "<u4") for row in tokenized_rows])
    assert load_default_vocabulary().decode(ids).to_pylist() == [
        *clean_texts,
        unique_line,
    ]
    assert all(row.lossless for row in tokenized_rows)


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    [*zip(dict(corpus_pipeline.STAGES).values(), [0, 11, 7, 11, 11])],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, n_kept):
    assert (
        len(
            stage(
                spark, write_tables(spark, tmp_path, EDGE_CASE_ROWS), str(tmp_path)
            ).collect()
        )
        == n_kept
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
