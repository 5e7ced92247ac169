"""Clean a delivery and write it to the clean zone, in a single run or in resumable batches (waves).

A *delivery* is a DataFrame with ``file_name`` and one of: ``path``, as returned by ``list_folder``; the gzipped
``content``; or, if already decompressed, ``line_no`` and ``line``.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, xxhash64

from stationlake.operators.archives import (
    accepted_block_lines,
    validate_files,
    validate_blocks,
)
from stationlake.operators.cleaning import (
    accepted_lines,
    validate_file_width,
    parse_readings,
    problem_lines,
    tag_station_id,
)
from stationlake.operators.skew import skew_join
from stationlake.sources.clean_zone import (
    ALL_FILES,
    FILE_VERDICTS_SCHEMA,
    READINGS_FOLDER,
    SKIPPED_FILES,
    CleanZone,
    write_clean_readings,
)
from stationlake.sources.stored_table import StoredTable
from stationlake.workspace import new_scratch_path, materialise_to_parquet

LINES_PER_SHARE = 20_000
QUARANTINED_LINES_SCHEMA = (
    "file_name string, line_no bigint, line string, reason string"
)


def clean_delivery(delivery: DataFrame, zone: CleanZone) -> None:
    """Overwrite the zone's readings with those in ``delivery``, and store a validation result for each file."""
    zone.reading_parts.replace(partial(_write_clean_part, delivery))


def clean_in_waves(
    delivery: DataFrame, zone: CleanZone, waves: int = 4
) -> Iterator[int]:
    """Append the stations in ``delivery`` that are not yet in the zone, yielding the index of each completed wave.

    A wave's station folders and its completion record are committed atomically. An interruption therefore
    loses at most one wave, whose partial output is never read, and a restart skips the completed waves.
    The input is partitioned by wave up front, so each wave reads only its own files and none of completed stations.
    """
    spark = delivery.sparkSession
    staging_path = new_scratch_path(spark, "waves")
    pending = skew_join(
        tag_station_id(delivery),
        tag_station_id(zone.raw_files()),
        ["station_id"],
        "anti",
    )
    staged = pending.withColumn("wave", pmod(xxhash64("station_id"), waves)).drop(
        "station_id"
    )
    staged.write.partitionBy("wave").parquet(staging_path)
    staged = spark.read.schema(staged.schema).parquet(staging_path)
    for wave in range(waves):
        batch = staged.filter(col("wave") == wave).drop("wave")
        if zone.reading_parts.current().number == 0 or not batch.isEmpty():
            zone.reading_parts.append(partial(_write_clean_part, batch))
        yield wave


def resume_cleaning(delivery: DataFrame, zone: CleanZone, waves: int = 4) -> DataFrame:
    """Run :func:`clean_in_waves` to completion, then count the accepted raw files and clean rows per station."""
    for _ in clean_in_waves(delivery, zone, waves):
        pass
    files = (
        tag_station_id(zone.raw_files().filter("accepted"))
        .groupBy("station_id")
        .agg(count("*").alias("n_files"))
    )
    return files.join(
        zone.readings().groupBy("station_id").agg(count("*").alias("n_rows")),
        "station_id",
        "full",
    )


def quarantine_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write the lines that cleaning skips or cannot fully parse to ``folder``, each with a reason, and return them."""
    quarantine = StoredTable(lines.sparkSession, folder, QUARANTINED_LINES_SCHEMA)
    quarantine.replace(problem_lines(lines))
    return quarantine.read()


def _write_clean_part(delivery: DataFrame, part: str) -> None:
    """Clean ``delivery`` into ``part``. Files are decompressed once and staged, so even large ones parse in parallel."""
    if "line" in delivery.columns:
        lines = accepted_lines(
            delivery, _store_verdicts(validate_file_width(delivery), part)
        )
    else:
        blocks = materialise_to_parquet(validate_blocks(delivery))
        _store_verdicts(validate_files(blocks), part)
        lines = accepted_block_lines(blocks)
    salted = lines.withColumn(
        "share", F.hash("file_name") + expr(f"line_no div {LINES_PER_SHARE}")
    )
    write_clean_readings(
        parse_readings(salted, "share"), f"{part}/{READINGS_FOLDER}", share=col("share")
    )


def _store_verdicts(verdicts: DataFrame, part: str) -> DataFrame:
    """Write the validation results and read back the skipped files, so Spark knows if they fit in a broadcast."""
    reader = verdicts.sparkSession.read.schema(FILE_VERDICTS_SCHEMA)
    verdicts.write.parquet(f"{part}/{ALL_FILES}")
    reader.parquet(f"{part}/{ALL_FILES}").filter(~col("accepted")).write.parquet(
        f"{part}/{SKIPPED_FILES}"
    )
    return reader.parquet(f"{part}/{SKIPPED_FILES}")
