"""A keyed table that writers append to and readers merge.

Each batch of changes goes to a folder of its own; nothing stored earlier is
read or rewritten, so a small batch costs what its own rows cost. A replayed
batch replaces its own folder. Reading combines all rows of a key by the
table's rule. ``compact`` stores that result, and later reads start from it;
as long as nothing was added since, they take the rows as they are.

Layout::

    <path>/changes/batch=<n>/   the rows of one batch
    <path>/merged/batch=<n>/    all batches up to n, combined
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.sinks.batches import file_options

_BATCH = "_batch"
# Batches after which a stream merges its store, so that reading it stays fast however long it runs.
MERGE_AFTER = 20
# Takes all stored rows of a table and its key, and returns one row per key.
Combine = Callable[[DataFrame, list[str]], DataFrame]


def latest(rows: DataFrame, key: list[str]) -> DataFrame:
    """Each key's row of the last batch that has the key. NULL is a key like any other."""
    return rows.groupBy(*key).agg(F.max_by(F.struct(*rows.columns), _BATCH).alias("_row")).select("_row.*")


class KeyedStore:
    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: T.StructType,
                 combine: Combine = latest, fmt: str = "parquet", options: dict | None = None):
        self.spark, self.path, self.key = spark, path.rstrip("/"), list(key)
        self.schema, self.combine = schema, combine
        self.fmt, self.options = fmt, file_options(options)
        # Folders that this object made. No others are ever removed.
        self._made: set[tuple[str, int]] = set()

    def _folder(self, name: str):
        """A path below the store, and its file system."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _complete(self, part: str) -> list[int]:
        """Batch numbers of completely written folders, from one glob for their commit markers."""
        pattern, files = self._folder(f"{part}/batch=*/_SUCCESS")
        return sorted(int(s.getPath().getParent().getName()[len("batch="):]) for s in files.globStatus(pattern) or [])

    def _write(self, rows: DataFrame, part: str, batch: int) -> None:
        path, files = self._folder(f"{part}/batch={batch}")
        if not files.exists(path):
            self._made.add((part, batch))
        (rows.select(*self.schema.fieldNames(), F.lit(batch).cast("long").alias(_BATCH))
         .write.mode("overwrite").format(self.fmt).options(**self.options)
         .save(f"{self.path}/{part}/batch={batch}"))

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Store ``rows`` as batch ``version`` (default: the next)."""
        self._write(rows, "changes", self.next_version() if version is None else version)

    def next_version(self) -> int:
        return max(self._complete("changes") + self._complete("merged"), default=-1) + 1

    def read(self) -> DataFrame:
        """The table as of the batches that are complete now."""
        return self._read(self._complete("changes"))

    def _read(self, changes: list[int]) -> DataFrame:
        merged = self._complete("merged")[-1:]
        paths = [f"{self.path}/merged/batch={b}" for b in merged]
        paths += [f"{self.path}/changes/batch={b}" for b in changes if not merged or b > merged[0]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField(_BATCH, T.LongType())])
        rows = self.spark.read.schema(stored).format(self.fmt).options(**self.options).load(paths)
        if not (merged and len(paths) == 1):
            rows = self.combine(rows, self.key)
        return rows.select(*self.schema.fieldNames())

    def compact(self, min_batches: int = 1) -> None:
        """Combine all complete batches into one table for later reads, if ``min_batches`` or more came since the last time.

        Run it between two batches of the writing stream. One that is broken off
        leaves nothing that readers see, and the next one starts anew. What it
        replaces stays until the next merge, for those who are still reading it.
        Folders from earlier runs are left to the storage's retention rule.
        """
        changes, merged = self._complete("changes"), self._complete("merged")
        if sum(not merged or b > merged[-1] for b in changes) >= min_batches:
            self._write(self._read(changes), "merged", changes[-1])
            if merged:
                self._remove_replaced(merged[-1])

    def _remove_replaced(self, merged: int) -> None:
        """Remove the folders that the merge up to batch ``merged`` had replaced."""
        for part, batch in sorted(self._made):
            if batch < merged or (part, batch) == ("changes", merged):
                path, files = self._folder(f"{part}/batch={batch}")
                files.delete(path, True)
                self._made.discard((part, batch))
