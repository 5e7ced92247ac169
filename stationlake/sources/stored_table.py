"""Parquet tables with atomic overwrite and append, so readers never see a partial write."""

from collections.abc import Callable, Sequence
from functools import lru_cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, StructField, StructType

from stationlake.operators.skew import latest_per_key, within_broadcast_threshold
from stationlake.sources.layout import DECADE, build_year_filter, with_decade
from stationlake.sources.paths import qualify_path, stored_bytes
from stationlake.sources.tables import create_empty_df
from stationlake.sources.versions import VersionedFolder

Transform = Callable[[DataFrame], DataFrame]

PART_NO = "part_no"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class StoredTable:
    """A merge-on-read table consisting of a base part and the batches appended since.

    A batch of corrections touches a few rows of nearly every year, so merging it in place would rewrite the
    whole history each day. Batches are therefore append-only, at a cost proportional to their size, and
    ``resolve`` selects the current rows at read time. It receives the rows of two or more consecutive parts,
    numbered in the ``part_no`` column; a single part must already be resolved. Once there are more than
    ``max_parts`` parts, the newer and smaller ones are compacted into one.

    A table whose key includes ``year`` may specify a sort ``order`` that begins with it. It then uses the layout
    of :mod:`stationlake.sources.layout`, and years that no batch has modified are read without being resolved.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        resolve: Transform = _identity,
        max_parts: int = 16,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)
        self.schema = StructType.fromDDL(schema)
        self._resolve = resolve
        self._max_parts = max_parts
        self._order = order
        # Parts are immutable, so cache each scan to avoid listing its files again.
        self._scan = lru_cache(2 * max_parts)(self._open)

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self.folder.current().number > 0

    def create(self, starting_from: str | None = None) -> None:
        """Create the table if it does not exist, either empty or from the Parquet files at ``starting_from``.

        Those files are referenced in place and never copied or modified. Missing columns are read as null.
        """
        version = self.folder.current()
        if version.number == 0:
            self.folder.publish(
                version,
                [qualify_path(self.spark, starting_from)] if starting_from else [],
            )

    def read(self, key_filter: Transform = _identity) -> DataFrame:
        """Return the current rows.

        ``key_filter`` is applied first to avoid resolving unneeded keys. It must keep or drop all rows of a key.
        """
        return self._resolved(self.folder.current().parts, key_filter)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table atomically. If computing ``rows`` fails, the existing data is preserved."""
        self.folder.replace(partial(self._write, rows))

    def clear(self) -> None:
        """Truncate the table."""
        self.folder.publish(self.folder.current(), [])

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``rows`` as a new part and return them as stored. Idempotent for a given streaming ``batch_id``."""
        version = self.folder.current()
        if batch_id is not None and batch_id <= version.last_batch:
            return rows
        part = self.folder.new_part()
        self._write(rows, part, in_folders=False)
        self.folder.publish(version, [*version.parts, part], batch_id)
        if len(version.parts) >= self._max_parts:
            self.compact(keep=self._large_parts([*version.parts, part]))
        return self._scan(part).select(self.schema.names)

    def compact(self, keep: int = 0) -> None:
        """Rewrite the current rows as one part, leaving the first ``keep`` parts unchanged."""
        version = self.folder.current()
        retained_parts = version.parts[:keep]
        part = self.folder.new_part()
        self._write(self._resolved(version.parts[len(retained_parts) :]), part)
        self.folder.publish(version, [*retained_parts, part])

    def _large_parts(self, parts: Sequence[str]) -> int:
        """Count the leading parts that are each larger than all later parts combined.

        Excluding them from compaction limits write amplification.
        """
        sizes = [stored_bytes(self.spark, part) for part in parts]
        max_retained = len(parts) - 2
        return next(
            (i for i in range(max_retained) if sizes[i] <= sum(sizes[i + 1 :])),
            max_retained,
        )

    def _write(self, rows: DataFrame, part: str, in_folders: bool = True) -> None:
        """Write ``rows`` to ``part`` in the table's schema and layout.

        Appended batches are only sorted, since partitioning them would require a shuffle and create many small files.
        """
        rows = self._conformed(rows)
        if not self._order:
            rows.write.parquet(part)
        elif in_folders:
            rebalanced_df = with_decade(rows.hint("rebalance", "year"))
            rebalanced_df.sortWithinPartitions(DECADE, *self._order).write.partitionBy(
                DECADE
            ).parquet(part)
        else:
            with_decade(rows).sortWithinPartitions(*self._order).write.parquet(part)

    def _resolved(
        self, parts: Sequence[str], key_filter: Transform = _identity
    ) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self.schema.toDDL())
        base_df, *batch_dfs = (
            self._scan(part).withColumn(PART_NO, lit(i)) for i, part in enumerate(parts)
        )
        if not batch_dfs:
            return key_filter(base_df).select(self.schema.names)
        changes_df = reduce(DataFrame.union, batch_dfs)
        # If the changes can be broadcast, the base part is not shuffled anyway, so a single scan of it is enough.
        if (
            self._order
            and key_filter is _identity
            and not within_broadcast_threshold(changes_df)
        ):
            year_filter = build_year_filter(changes_df)
            df = self._resolve(
                base_df.filter(year_filter).union(changes_df)
            ).unionByName(base_df.filter(~year_filter))
        else:
            df = self._resolve(key_filter(base_df.union(changes_df)))
        return df.select(self.schema.names)

    def _open(self, part: str) -> DataFrame:
        if not part.startswith(f"{self.folder.root}/"):
            df = self._conformed(self.spark.read.parquet(part))
            return with_decade(df) if self._order else df
        part_schema = (
            StructType([*self.schema, StructField(DECADE, IntegerType())])
            if self._order
            else self.schema
        )
        return self.spark.read.schema(part_schema).parquet(part)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Project and cast ``rows`` to the table schema, filling missing columns with null."""
        quoted = {name: f"`{name}`" for name in rows.columns}
        return rows.selectExpr(
            *(
                f"cast({quoted.get(f.name, 'null')} as {f.dataType.simpleString()}) as `{f.name}`"
                for f in self.schema
            )
        )


def open_keyed_table(
    spark: SparkSession,
    root: str,
    schema: str,
    key: Sequence[str],
    version_order: Sequence[str] = (PART_NO,),
    order: Sequence[str] = (),
) -> StoredTable:
    """Open a table that keeps the latest row per ``key``, ranked by ``version_order`` (append order by default)."""
    return StoredTable(
        spark,
        root,
        schema,
        partial(latest_per_key, key=key, order=version_order),
        order=order,
    )
