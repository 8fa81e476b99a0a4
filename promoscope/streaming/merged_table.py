"""A table that micro-batches change row by row, on shared storage.

Parquet files cannot be changed, so every batch writes the rows that it adds,
changes or removes, and readers take the latest one of each key. Every so many
batches all rows are written anew, and what came before is no longer read: a
read costs one full table and a few changes at most, however long the stream runs.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MergedTable:
    """Rows by ``key`` in ``folder``, published in the catalog as ``name``.

    ``tidy``, if given, drops rows that are of no more use whenever all rows are written anew.
    """

    spark: SparkSession
    name: str
    folder: str
    key: tuple[str, ...]
    rewrite_every: int = 16
    tidy: Callable[[DataFrame], DataFrame] | None = None

    def _start(self, batch_id: int) -> int:
        """The batch at which the files begin that a reader of ``batch_id`` needs."""
        return batch_id // self.rewrite_every * self.rewrite_every

    def _files(self, batch_id: int) -> str:
        return f"{self.folder}/start={self._start(batch_id)}"

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Take in ``changes(*key, ..., removed)``, one row a key; ``removed`` rows go.

        Batches are numbered from 0 without gaps. One that is repeated after a
        failure replaces what it wrote, and sees the table as it was before."""
        whole = batch_id == self._start(batch_id)
        if whole and batch_id:
            old = self.as_of(batch_id - 1)
            kept = old.join(changes.select(*[F.col(k).alias(f"_{k}") for k in self.key]), self._same_key(), "left_anti")
            changes = kept.withColumn("removed", F.lit(False)).unionByName(changes.filter(~F.col("removed")))
            changes = self.tidy(changes) if self.tidy else changes
        changes.write.mode("overwrite").parquet(f"{self._files(batch_id)}/batch={batch_id}")
        self.publish(batch_id)

    def _same_key(self):
        condition = F.lit(True)
        for k in self.key:
            condition = condition & F.col(k).eqNullSafe(F.col(f"_{k}"))
        return condition

    def _query(self, batch_id: int) -> str:
        """SQL for the rows as they were after a batch."""
        files = self._files(batch_id)
        columns = [c for c in self.spark.read.parquet(f"{files}/batch={self._start(batch_id)}").columns if c not in self.key]
        keys = ", ".join(f"`{k}`" for k in self.key)
        latest = f"max_by(struct({', '.join(f'`{c}`' for c in columns)}), batch)"
        values = ", ".join(f"latest.`{c}`" for c in columns if c != "removed")
        return (f"SELECT {keys}, {values} FROM (SELECT {keys}, {latest} AS latest FROM parquet.`{files}` "
                f"WHERE batch <= {batch_id} GROUP BY {keys}) WHERE NOT latest.removed")

    def as_of(self, batch_id: int) -> DataFrame:
        return self.spark.sql(self._query(batch_id))

    def publish(self, batch_id: int | None = None) -> bool:
        """Let the name in the catalog stand for the rows after a batch, by default the
        latest; false if there is none yet."""
        if batch_id is None:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/start=*/batch=*/_SUCCESS")
            found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
            batch_id = max((int(re.search(r"batch=(\d+)", f.getPath().toString())[1]) for f in found), default=None)
        if batch_id is not None:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {self._query(batch_id)}")
        return batch_id is not None
