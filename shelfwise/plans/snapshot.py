"""Vendor-side snapshot tables maintained by upsert.

A diff never deletes: each diff row replaces the snapshot row with its key,
every other snapshot row stays. The table is a folder of numbered versions
(``v=000001``...), each a complete copy written with Spark's commit protocol;
readers take the highest version with a success marker, so a failed merge is
never seen and a merge can be retried. Applying the same diff twice gives the
same content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources import fs


def upsert(snapshot: DataFrame, diff: DataFrame, key: str | list[str]) -> DataFrame:
    """Snapshot rows without a diff row of the same key, plus every diff row.

    One shuffle on the key (or a broadcast of the diff's keys when small);
    the diff is assumed to hold one row per key, as extracts do.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = snapshot.join(diff.select(*keys), keys, "left_anti")
    return kept.unionByName(diff.select(*snapshot.columns))


def differences(truth: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ: ``issue`` is ``missing`` from the snapshot, ``surplus``
    in it, or ``changed``, and then ``changed_columns`` names the columns.

    Both sides hold one row per key. NULL equals NULL.
    """
    columns = truth.columns
    right = snapshot.select(F.col(key), F.struct(*columns).alias("__kept"))
    both = truth.select(F.col(key), F.struct(*columns).alias("__true")).join(right, key, "full")
    differing = F.filter(
        F.array(*(F.when(~F.col("__true")[c].eqNullSafe(F.col("__kept")[c]), F.lit(c)) for c in columns)),
        lambda c: c.isNotNull(),
    )
    issue = F.when(F.col("__kept").isNull(), "missing").when(F.col("__true").isNull(), "surplus").when(F.size(differing) > 0, "changed")
    found = both.select(key, issue.alias("issue"), differing.alias("changed_columns")).filter(F.col("issue").isNotNull())
    return found.withColumn("changed_columns", F.when(F.col("issue") == "changed", F.col("changed_columns")))


@dataclass
class SnapshotTable:
    spark: SparkSession
    path: str

    def _versions(self) -> list[int]:
        out = []
        for name in fs.list_names(self.spark, self.path):
            if name.startswith("v=") and fs.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def current_version(self) -> int:
        versions = self._versions()
        return versions[-1] if versions else 0

    def exists(self) -> bool:
        return self.current_version() > 0

    def read(self) -> DataFrame:
        version = self.current_version()
        if version == 0:
            raise FileNotFoundError(f"no snapshot under {self.path}")
        return self.spark.read.parquet(f"{self.path}/v={version:06d}")

    def write_version(self, df: DataFrame) -> int:
        version = max([self.current_version(), *self._all_version_numbers()]) + 1
        df.write.mode("errorifexists").parquet(f"{self.path}/v={version:06d}")
        return version

    def _all_version_numbers(self) -> list[int]:
        out = []
        for name in fs.list_names(self.spark, self.path):
            if name.startswith("v="):
                try:
                    out.append(int(name[2:]))
                except ValueError:
                    continue
        return out

    def merge(self, diff: DataFrame, key: str | list[str]) -> int:
        """Write a new version: the current one with ``diff`` upserted on ``key``."""
        return self.write_version(upsert(self.read(), diff, key))
