"""Queries on the raw files: inventory, corruption checks and cleaning results."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import archives, cleaning, coverage, inventory
from stationlake.plans.cleaning import quarantine_lines
from stationlake.schemas import RAW_FIELDS
from stationlake.sources.tables import read_table, read_tables
from stationlake.workspace import new_scratch_path


def list_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects under the raw readings prefix and flag those that cleaning will read."""
    return inventory.list_raw_files(read_table(spark, data_dir, "stored_files"))


def filter_gzip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the objects under the raw readings prefix to gzipped readings files, by file name."""
    return cleaning.filter_gzip_files(list_raw_files(spark, data_dir)).select(
        "object_key", "file_name"
    )


def changed_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each source file as new, removed, changed or unchanged relative to its landed copy."""
    return inventory.detect_source_file_changes(
        *read_tables(spark, data_dir, "source_files", "stored_files")
    )


def scan_damaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored gzip file decompresses and how many lines it yields."""
    return archives.corruption_report(read_table(spark, data_dir, "stored_files"))


def gate_file_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's column count (0 if it yields no lines) and validation result."""
    return archives.validate_files(
        archives.validate_blocks(read_table(spark, data_dir, "source_files"))
    )


def file_width_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's validation result with counts of blank, short and long lines."""
    return cleaning.file_width_report(read_table(spark, data_dir, "reading_lines"))


def name_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each non-blank raw line into nine named string columns."""
    fields = cleaning.split_lines(read_table(spark, data_dir, "reading_lines"))
    return cleaning.name_columns(fields).select("file_name", "line_no", *RAW_FIELDS)


def cast_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank raw line into nine typed columns."""
    return cleaning.cast_readings(name_columns(spark, data_dir))


def tag_station_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each raw line with the station ID derived from its file name."""
    return cleaning.tag_station_id(read_table(spark, data_dir, "reading_lines"))


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per column, the raw values that lenient casting turns into nulls."""
    return cleaning.cast_loss_report(read_table(spark, data_dir, "reading_lines"))


def quarantine_raw_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw lines that are skipped or lose data in cleaning, with their source location and reason."""
    lines = read_table(spark, data_dir, "reading_lines")
    return quarantine_lines(lines, output_dir or new_scratch_path(spark, "quarantine"))


def reconcile_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per station, the months that a full refresh from the delivery would add, remove and retain."""
    lines, readings = read_tables(spark, data_dir, "reading_lines", "readings")
    return coverage.reconcile_readings(cleaning.clean_readings(lines), readings)
