"""A saved table that computes again only what has changed.

Each row is saved with a digest of the text that it was computed from. A refresh compares
digests, computes the rows that are new or whose text differs, and appends them as one more
version; a reader takes each key's newest row. Now and then a version holds the whole table,
so that reads stay short. Versions count once Spark has marked them complete, so that a
refresh that was stopped leaves the table as it was. Older versions stay until their owner
removes them, and readers that have begun with them can finish.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .workspace import path_exists

DIGEST, VERSION = "text_digest", "saved_version"


class SavedTable:
    """Rows of one ``key`` each, under ``path``, which only one job at a time may refresh."""

    def __init__(self, spark: SparkSession, path: str, key: str, merge_after: int = 8):
        self.spark, self.path, self.key, self.merge_after = spark, path.rstrip("/"), key, merge_after

    def _folders(self) -> list[tuple[int, bool, str]]:
        """(number, whole, path) of each version, stopped ones included, in order."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        if not path_exists(self.spark, self.path):
            return []
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = []
        for status in files.listStatus(root):
            number, _, kind = status.getPath().getName().partition("-")
            if number.isdigit() and kind in ("whole", "changes"):
                found.append((int(number), kind == "whole", f"{self.path}/{number}-{kind}"))
        return sorted(found)

    def _versions(self) -> list[tuple[int, bool, str]]:
        """The versions that readers need: the last whole one and those after it."""
        found = [f for f in self._folders() if path_exists(self.spark, f"{f[2]}/_SUCCESS")]
        start = max((k for k, (_, whole, _) in enumerate(found) if whole), default=0)
        return found[start:]

    def read(self) -> DataFrame | None:
        """The newest row of each key, with text_digest and the saved_version that computed it; None if never saved."""
        parts = [self.spark.read.parquet(path) for _, _, path in self._versions()]
        if not parts:
            return None
        if len(parts) == 1:
            return parts[0]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        others = [c for c in rows.columns if c != self.key]
        newest = rows.groupBy(self.key).agg(F.max_by(F.struct(*others), F.col(VERSION)).alias("newest"))
        return newest.select(self.key, "newest.*")

    def refresh(self, rows: DataFrame, text: str, compute: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
        """Bring the saved table up to date with ``rows`` and return it, one row for each of their keys.

        ``compute(stale, keep)`` turns the rows that are new or changed into saved rows: the
        columns ``keep`` as they are, and what is computed. ``reused`` is true where the row of
        an earlier version is kept. Null text counts as empty. Keys that are no longer in
        ``rows`` stay saved but aren't returned.
        """
        marked = rows.withColumn(text, F.coalesce(text, F.lit(""))).withColumn(DIGEST, F.sha2(text, 256))
        before, folders = self.read(), self._folders()
        number = folders[-1][0] + 1 if folders else 1
        stale = marked
        if before is not None:
            # Joined by key alone, so that rows already dealt by their key aren't shuffled again.
            known = before.select(self.key, F.col(DIGEST).alias("saved_digest"))
            stale = (marked.join(known, self.key, "left")
                     .filter(~F.col(DIGEST).eqNullSafe(F.col("saved_digest"))).drop("saved_digest"))
        changes = compute(stale, [self.key, DIGEST]).withColumn(VERSION, F.lit(number))
        changes.write.parquet(f"{self.path}/{number:06d}-changes")
        current = self.read().join(rows.select(self.key), self.key, "left_semi").withColumn("reused", F.col(VERSION) < number)
        if len(self._versions()) > self.merge_after:
            self.read().write.parquet(f"{self.path}/{number + 1:06d}-whole")
        return current
