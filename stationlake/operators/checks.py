"""Post-load data quality checks. Each returns one row of ``check_name``, ``table_name``, ``observed`` and ``passed``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit


def check_populated(df: DataFrame, table_name: str, min_rows: int = 2) -> DataFrame:
    """Check that the table has at least ``min_rows`` rows. A single row is likely spurious, so it fails by default."""
    return _build_count_check(df, "populated", table_name, col("observed") >= min_rows)


def check_key_not_null(
    df: DataFrame, table_name: str, key: str = "id", max_nulls: int = 1
) -> DataFrame:
    """Check that at most ``max_nulls`` rows have a null ``key``. One is tolerated by default."""
    return _build_count_check(
        df.filter(col(key).isNull()),
        "key_not_null",
        table_name,
        col("observed") <= max_nulls,
    )


def _build_count_check(
    df: DataFrame, check_name: str, table_name: str, pass_condition: Column
) -> DataFrame:
    return df.agg(count("*").alias("observed")).select(
        lit(check_name).alias("check_name"),
        lit(table_name).alias("table_name"),
        "observed",
        pass_condition.alias("passed"),
    )
