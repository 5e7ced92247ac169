"""Atomic commits of Spark output on plain file storage.

Spark's overwrite mode empties its target before it writes, so a job that fails halfway destroys the data
it meant to replace. Here every write goes to a new subfolder, a *part*, which becomes visible only once a small
version file lists it. Readers see the old parts or the new ones, never a mixture, and nothing is deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from stationlake.sources.paths import (
    list_child_names,
    create_text_file,
    path_exists,
    qualify_path,
    read_text,
)

_PART_PREFIX = "load-"


@dataclass(frozen=True)
class Version:
    """A snapshot of a folder after commit ``number``: its parts and the last committed streaming batch ID."""

    number: int = 0
    parts: tuple[str, ...] = ()
    last_batch: int = -1


class VersionedFolder:
    """A versioned folder on any file system that Spark can access. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)

    def current(self) -> Version:
        """Return the latest version, or version 0 if nothing has been published."""
        # Version numbers have no gaps, so binary search finds the latest quickly even for a long-running stream.
        upper = 1
        while self._has_version(upper):
            upper *= 2
        number = (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not self._has_version(n),
            )
            - 1
        )
        if number == 0:
            return Version()
        manifest = json.loads(read_text(self.spark, self._version_file(number)))
        parts = tuple(
            f"{self.root}/{part}" if part.startswith(_PART_PREFIX) else part
            for part in manifest["parts"]
        )
        return Version(number, parts, manifest["last_batch"])

    def new_part(self) -> str:
        """Return a unique path for a new part, which is invisible to readers until it is published."""
        return f"{self.root}/{_PART_PREFIX}{uuid.uuid4().hex}"

    def publish(
        self, previous: Version, parts: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Commit ``parts`` as the next version.

        Raises ``FileExistsError`` if another job has published since ``previous``.
        """
        manifest = {
            "parts": [part.removeprefix(f"{self.root}/") for part in parts],
            "last_batch": previous.last_batch if batch_id is None else batch_id,
        }
        create_text_file(
            self.spark, self._version_file(previous.number + 1), json.dumps(manifest)
        )

    def replace(self, write: Callable[[str], None]) -> None:
        """Call ``write`` with a new part path and publish that part in place of all existing parts."""
        previous, part = self.current(), self.new_part()
        write(part)
        self.publish(previous, [part])

    def append(self, write: Callable[[str], None]) -> None:
        """Call ``write`` with a new part path and publish that part after the existing parts."""
        previous, part = self.current(), self.new_part()
        write(part)
        self.publish(previous, [*previous.parts, part])

    def unused_parts(self) -> list[str]:
        """List superseded and orphaned parts, which a retention policy may expire while no job is running."""
        all_parts = {
            f"{self.root}/{name}"
            for name in list_child_names(self.spark, self.root)
            if name.startswith(_PART_PREFIX)
        }
        return sorted(all_parts - set(self.current().parts))

    def _version_file(self, number: int) -> str:
        return f"{self.root}/_versions/{number:08d}.json"

    def _has_version(self, number: int) -> bool:
        return path_exists(self.spark, self._version_file(number))
