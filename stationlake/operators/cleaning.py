"""Parse raw lines into typed readings and report rejected files, malformed lines and cast failures.

Raw lines are rows of ``file_name``, ``line_no`` and ``line``. Each file is accepted or rejected based on the width
(field count) of its first non-blank line. Malformed lines in accepted files are parsed permissively.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from stationlake.functions.common import prevent_filter_pushdown, some
from stationlake.functions.filenames import is_gzip_name, extract_station_id
from stationlake.functions.text import (
    field_count,
    is_blank,
    lenient_float,
    lenient_int,
    split_numeric_fields,
)
from stationlake.operators.skew import skew_join, ensure_size_estimate
from stationlake.schemas import INTEGER_FIELDS, RAW_FIELDS, READING_COLUMNS

RAW_WIDTH = len(RAW_FIELDS)

# Fast path: nearly every line has nine plain numeric or empty fields, so one regex match replaces nine field checks.
_PLAIN_FIELDS = (
    r"\d{0,9}+" if name in INTEGER_FIELDS else r"(?:-?+\d++\.?+\d*+)?+"
    for name in RAW_FIELDS
)
_PLAIN_LINE = rf"\A{','.join(_PLAIN_FIELDS)}\z"


def filter_gzip_files(files: DataFrame) -> DataFrame:
    """Keep rows whose ``file_name`` identifies a gzipped readings file."""
    return files.filter(is_gzip_name(col("file_name")))


def split_lines(lines: DataFrame) -> DataFrame:
    """Split non-blank lines into fields ``_c0`` to ``_c8`` and add their ``width``. Missing fields are null."""
    line = col("line")
    split_df = (
        lines.filter(~is_blank(line))
        .withColumn("fields", prevent_filter_pushdown(split_numeric_fields(line)))
        .withColumn("is_plain", prevent_filter_pushdown(line.rlike(_PLAIN_LINE)))
    )
    field_exprs = (
        f"get(fields, {position}) as _c{position}" for position in range(RAW_WIDTH)
    )
    return split_df.selectExpr("*", "size(fields) as width", *field_exprs).drop(
        "fields"
    )


def name_columns(df: DataFrame) -> DataFrame:
    """Rename the positional columns ``_c0`` to ``_c8`` to their field names."""
    return df.withColumnsRenamed(
        {f"_c{position}": name for position, name in enumerate(RAW_FIELDS)}
    )


def cast_readings(df: DataFrame) -> DataFrame:
    """Cast the nine named string columns to numeric types. Failed casts become null and the row is kept."""
    is_plain = col("is_plain") if "is_plain" in df.columns else lit(False)
    return df.withColumns({name: _cast_field(name, is_plain) for name in RAW_FIELDS})


def tag_station_id(df: DataFrame) -> DataFrame:
    """Add a ``station_id`` column derived from ``file_name``."""
    return df.withColumn("station_id", extract_station_id(col("file_name")))


def parse_readings(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse each non-blank line into a typed reading with its station id, followed by ``extra_columns``."""
    return tag_station_id(cast_readings(name_columns(split_lines(lines)))).select(
        *READING_COLUMNS, *extra_columns
    )


def file_width_report(lines: DataFrame) -> DataFrame:
    """Report each file's first non-blank line width, acceptance, and total, blank, short and long line counts."""
    n_fields = col("n_fields")
    files = (
        lines.select("file_name", "line_no", field_count(col("line")).alias("n_fields"))
        .groupBy("file_name")
        .agg(
            coalesce(
                min_by(n_fields, when(n_fields.isNotNull(), col("line_no"))), lit(0)
            ).alias("width"),
            count("*").alias("n_lines"),
            count_if(n_fields.isNull()).alias("n_blank"),
            count_if(n_fields < RAW_WIDTH).alias("n_short"),
            count_if(n_fields > RAW_WIDTH).alias("n_long"),
        )
    )
    is_accepted = (col("width") == RAW_WIDTH) & is_gzip_name(col("file_name"))
    return files.select(
        "file_name",
        "width",
        is_accepted.alias("accepted"),
        "n_lines",
        "n_blank",
        "n_short",
        "n_long",
    )


def validate_file_width(lines: DataFrame) -> DataFrame:
    """Summarise raw lines per file and apply :func:`classify_files`."""
    files = file_width_report(lines).withColumn(
        "n_lines", col("n_lines") - col("n_blank")
    )
    return classify_files(files.withColumn("status", lit("ok")))


def classify_files(files: DataFrame) -> DataFrame:
    """Classify each file using its name, decompression ``status``, ``width`` and non-blank line count ``n_lines``.

    ``verdict`` is the first match among ``wrong_name``, ``empty``, ``not_gzip``, ``broken``, ``no_lines``,
    ``wrong_width`` and ``accepted``. The ``accepted`` flag marks files that yield rows, and ``n_rows`` counts those rows.
    A corrupt file with the expected width yields the rows read before the error. A file with no lines has width 0.
    """
    has_valid_name = is_gzip_name(col("file_name"))
    status = col("status")
    width = col("width")
    verdict = (
        when(~has_valid_name, "wrong_name")
        .when(status != "ok", status)
        .when(width == 0, "no_lines")
        .when(width != RAW_WIDTH, "wrong_width")
        .otherwise("accepted")
    )
    is_accepted = has_valid_name & (width == RAW_WIDTH)
    n_rows = when(is_accepted, col("n_lines")).otherwise(0)
    result_columns = {"accepted": is_accepted, "verdict": verdict, "n_rows": n_rows}
    return files.withColumns(result_columns).select(
        "file_name", "width", *result_columns
    )


def accepted_lines(
    lines: DataFrame, rejected_files: DataFrame | None = None
) -> DataFrame:
    """Return the lines of accepted files. Pass ``rejected_files`` if already known to avoid recomputing them.

    Uses an anti join against the rejected files because they are the smaller set.
    """
    candidates = filter_gzip_files(lines)
    if rejected_files is None:
        rejected_files = ensure_size_estimate(
            validate_file_width(candidates).filter(~col("accepted"))
        )
    return skew_join(candidates, rejected_files, ["file_name"], "anti")


def clean_readings(lines: DataFrame) -> DataFrame:
    """Return one typed reading per non-blank line of each accepted file, including duplicates and header lines."""
    return parse_readings(accepted_lines(lines))


def cast_loss_report(lines: DataFrame) -> DataFrame:
    """Count missing values, successful casts and failed casts per column in the accepted files."""

    def count_cast_outcomes(name: str) -> Column:
        text = col(name)
        n_missing = count_if(
            when(col("is_plain"), text == "").otherwise(is_blank(text))
        )
        n_failed = count_if(_is_cast_failure(name))
        return struct(
            n_missing.alias("n_missing"),
            (count("*") - n_missing - n_failed).alias("n_typed"),
            n_failed.alias("n_lost"),
        ).alias(name)

    counts = name_columns(split_lines(accepted_lines(lines))).agg(
        *map(count_cast_outcomes, RAW_FIELDS)
    )
    return counts.unpivot([], list(RAW_FIELDS), "column_name", "counts").select(
        "column_name", "counts.*"
    )


def problem_lines(lines: DataFrame) -> DataFrame:
    """Return each rejected or malformed non-blank line with the first ``reason`` that applies."""
    wrong_width_files = ensure_size_estimate(
        validate_file_width(lines).filter(col("width") != RAW_WIDTH)
    )
    flagged_lines = skew_join(
        lines,
        wrong_width_files.select("file_name", lit(True).alias("misfit")),
        ["file_name"],
        "left",
    )
    reason = (
        when(~is_gzip_name(col("file_name")), "not_gz")
        .when(col("misfit"), "file_width")
        .when(col("width") < RAW_WIDTH, "short_line")
        .when(col("width") > RAW_WIDTH, "long_line")
        .when(some(map(_is_cast_failure, RAW_FIELDS)), "bad_value")
    )
    classified_lines = name_columns(split_lines(flagged_lines)).withColumn(
        "reason", prevent_filter_pushdown(reason)
    )
    return classified_lines.select("file_name", "line_no", "line", "reason").dropna(
        subset="reason"
    )


def _cast_field(name: str, is_plain: Column) -> Column:
    text = col(name)
    dtype = "int" if name in INTEGER_FIELDS else "float"
    return when(~is_plain, _cast_field_leniently(name)).when(
        text != "", text.cast(dtype)
    )


def _cast_field_leniently(name: str) -> Column:
    return (lenient_int if name in INTEGER_FIELDS else lenient_float)(col(name))


def _is_cast_failure(name: str) -> Column:
    return (
        ~col("is_plain") & _cast_field_leniently(name).isNull() & ~is_blank(col(name))
    )
