"""A table stored as numbered, immutable versions.

Each commit writes a complete new version folder; Spark marks a folder
finished (``_SUCCESS``) only after every file of the job is in place.
Readers open the newest finished version, so a reader sees either the
old table or the new one, never a partly written mix.  Rewriting a table
"in place" is a commit of the rewritten rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(\d+)$")


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path, jvm

    def versions(self, finished: bool = True) -> list[int]:
        """Numbers of the finished versions (or of all started ones), oldest first."""
        fs, root, jvm = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            m = _VERSION.match(status.getPath().getName())
            if m and (not finished or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
                found.append(int(m.group(1)))
        return sorted(found)

    def path_of(self, version: int) -> str:
        return f"{self.root}/version={version:010d}"

    def read(self) -> DataFrame:
        done = self.versions()
        if not done:
            raise FileNotFoundError(f"no finished version under {self.root}")
        return self.spark.read.parquet(self.path_of(done[-1]))

    def commit(self, rows: DataFrame) -> int:
        """Write ``rows`` as the next version and return its number.

        The number follows every version ever started, finished or not, so
        a commit that died half way (say, with its executors) never blocks
        the next one; its unfinished folder is simply never read.
        """
        started = self.versions(finished=False)
        version = started[-1] + 1 if started else 0
        rows.write.mode("errorifexists").parquet(self.path_of(version))
        return version
