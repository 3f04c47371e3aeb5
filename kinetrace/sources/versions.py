"""Versioned writes to a folder, where each version becomes visible only once it is committed."""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kinetrace.storage import hadoop_path, list_names


@dataclass(frozen=True)
class VersionedStore:
    """An append-only store in which each write attempt creates a new subfolder, followed by a commit marker.

    An interrupted write leaves earlier versions readable, and rewriting a committed version is a no-op.
    """

    spark: SparkSession
    folder: str

    def finished(self) -> dict[int, str]:
        """Return the path of each committed version, keyed by version number in ascending order."""
        names = sorted(list_names(self.spark, f"{self.folder}/_finished"))
        return {int(name.partition("-")[0]): f"{self.folder}/{name}" for name in names}

    def latest(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        return next(reversed(self.finished().values()), None)

    def write(
        self, write_func: Callable[[str], object], version: int | None = None
    ) -> str:
        """Call ``write_func`` with a new path, commit it as ``version``, and return the path.

        ``version`` defaults to the next number. If it is already committed, return its path without writing.
        """
        committed = self.finished()
        if version is None:
            version = max(committed, default=-1) + 1
        if version in committed:
            return committed[version]
        name = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        write_func(f"{self.folder}/{name}")
        file_system, marker_path = hadoop_path(
            self.spark, f"{self.folder}/_finished/{name}"
        )
        file_system.create(marker_path).close()
        return f"{self.folder}/{name}"

    def write_rows(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``df`` as Parquet using ``write``, and return a DataFrame that reads the stored version."""
        return self.spark.read.schema(df.schema).parquet(
            self.write(df.write.parquet, version)
        )

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given Parquet versions into one DataFrame, defaulting to all committed versions."""
        committed = self.finished()
        if not committed:
            raise FileNotFoundError(f"nothing has been written to {self.folder} yet")
        return self.spark.read.parquet(
            *(committed[version] for version in versions or committed)
        )
