"""Helpers for keying documents, materializing intermediate tables and joining results back to documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from stationlake.functions.common import prevent_filter_pushdown
from stationlake.workspace import rebind_to_session, new_scratch_path, clone_session

DOC_KEY = ("doc_id", "content_hash")


def doc_key_columns(content_columns: Sequence[str] = ("text",)) -> list[Column]:
    """Return the ``DOC_KEY`` columns. The hash of ``content_columns`` disambiguates duplicate or null document IDs."""
    return [col("doc_id"), xxhash64(*content_columns).alias("content_hash")]


def corpus_sort_key(*tiebreakers: Column | str) -> Column:
    """Return a struct that sorts by ``DOC_KEY`` (null IDs last), then by ``tiebreakers``."""
    return struct(col("doc_id").isNull().alias("has_no_id"), *DOC_KEY, *tiebreakers)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def join_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    content_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching result row as a struct, or null if there is no match. ``results`` must have
    at most one row per ``DOC_KEY``. The texts are on the streamed side of a shuffle hash join, so they are never
    sorted, and they are only shuffled if the caller selects them.
    """
    hash_name = unique_column_name(docs, "hashed")
    result_name = unique_column_name(docs, "result")
    result = col(result_name)
    join_condition = col("doc_id").eqNullSafe(result["doc_id"]) & (
        col(hash_name) == result["content_hash"]
    )
    lookup = results.select(struct("*").alias(result_name)).hint("shuffle_hash")
    joined = docs.withColumn(hash_name, xxhash64(*content_columns)).join(
        lookup, join_condition, "left"
    )
    return joined.withColumns(dict(build_columns(result))).drop(hash_name, result_name)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], where: Column
) -> DataFrame:
    """Apply ``operator`` and filter by ``where``, returning the columns of ``docs`` with the operator's ``text``.

    All other columns keep their original values, even if the operator adds columns with the same names.
    """
    backup_name = unique_column_name(docs, "others")
    filter_name = unique_column_name(docs, "passes")
    quoted_names = (
        "`{}`".format(name.replace("`", "``"))
        for name in docs.columns
        if name != "text"
    )
    results = operator(docs.withColumn(backup_name, struct(*quoted_names)))
    filtered = results.withColumn(filter_name, prevent_filter_pushdown(where)).filter(
        filter_name
    )
    return filtered.select(
        *(
            col("text") if name == "text" else col(backup_name)[name].alias(name)
            for name in docs.columns
        )
    )


def stored(df: DataFrame, path: str | None = None, **parquet_options: str) -> DataFrame:
    """Materialize ``df`` as Parquet at a new ``path`` (by default in the shared scratch directory) and read it back.

    The job's shuffle files are not needed after the write, but Spark would keep them until garbage collection runs.
    The write therefore uses a clone of the caller's session with immediate shuffle file cleanup enabled.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    write_session = clone_session(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    rebind_to_session(write_session, df).write.options(**parquet_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
