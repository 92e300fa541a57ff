"""A Parquet table that supports upserts and deletes by key.

Each write appends a numbered version directory with only the changed rows, and reads keep the latest row per key
(merge-on-read). A write is committed only once its marker file exists, so partial writes are never visible. The latest
commit marker lists all active versions. Nothing is rewritten or deleted in place. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alarmweave import files
from alarmweave.operators.frames import create_empty_df
from alarmweave.operators.skipping import build_skipping_predicate
from alarmweave.scratch import observe_metrics


class Version(NamedTuple):
    """A version directory of a table. ``level`` is 0 for a single write and increases with each compaction."""

    number: int
    level: int
    attempt: str

    @classmethod
    def parse(cls, name: str) -> Version:
        number, level, attempt = name.split("-")
        return cls(int(number), int(level), attempt)

    def __str__(self) -> str:
        return f"{self.number:010}-{self.level}-{self.attempt}"


@dataclass
class KeyedTable:
    """A table at ``path`` with the DDL string ``schema`` and a unique, non-null ``key``.

    ``periods`` defines time-based partition columns derived from the key, which reads use for partition pruning.
    Alternatively, files are range-clustered by the key column ``clustered_by``, which enables data skipping for
    reads that match on it. Every ``fold_after`` versions of one level are compacted into one version of the next
    level, so neither reads nor writes slow down much as commits accumulate.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    periods: Mapping[str, Column] = field(default_factory=dict)
    clustered_by: str | None = None
    fold_after: int = 8

    def __post_init__(self) -> None:
        self.columns = StructType.fromDDL(self.schema).names

    def versions(self) -> list[Version]:
        """Return the active versions, oldest first.

        Commit markers are numbered consecutively, so exponential search finds the latest without a directory listing.
        """
        latest, step = 0, 1
        while step:
            if files.exists(self.spark, self._marker(latest + step)):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        return (
            list(map(Version.parse, files.read_json(self.spark, self._marker(latest))))
            if latest
            else []
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted directories, which are safe to delete once no earlier snapshot is in use."""
        version_dirs = (
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if "=" in name
        )
        return sorted(set(version_dirs) - set(map(self._folder, self.versions())))

    def read(
        self, matching: DataFrame | None = None, within: Column | bool = True
    ) -> DataFrame:
        """Return a snapshot of the current rows; later writes do not affect the returned DataFrame.

        ``matching`` contains a subset of the key columns, including any that ``periods`` depend on, and filters
        rows before the shuffle. ``within`` is a predicate applied at scan time; once it is true for a key's row,
        it must be true for all later versions of that row.
        """
        return (
            self._newest(self.versions(), matching, within)
            .filter(~F.col("_removed"))
            .select(*self.columns)
        )

    def upsert(self, df: DataFrame, removed: Column | bool = False) -> None:
        """Upsert ``df`` by key, deleting the keys for which ``removed`` is true."""
        self._write(df.select(*self.columns, F.lit(removed).alias("_removed")), level=0)
        level = 0
        while (
            len(
                to_compact := [
                    version for version in self.versions() if version.level <= level
                ]
            )
            >= self.fold_after
        ):
            level += 1
            self._write(self._newest(to_compact), level)

    def revise(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the inserts, updates and deletes."""
        before, after = F.col("_before"), F.col("_after")
        joined = old_df.select(
            *self.key, F.struct(*self.columns).alias("_before")
        ).join(
            new_df.select(*self.key, F.struct(*self.columns).alias("_after")),
            list(self.key),
            "full",
        )
        changes = joined.filter(~before.eqNullSafe(after)).withColumn(
            "_row", F.coalesce(after, before)
        )
        self.upsert(changes.select("_row.*", after), removed=after.isNull())

    def replace(self, keys_df: DataFrame, new_df: DataFrame) -> None:
        """Replace all rows that match ``keys_df`` with ``new_df``."""
        self.revise(self.read(matching=keys_df), new_df)

    def _newest(
        self,
        versions: Sequence[Version],
        matching: DataFrame | None = None,
        within: Column | bool = True,
    ) -> DataFrame:
        """Return the latest row per key across ``versions``, including tombstones."""
        schema = f"{self.schema}, _removed boolean, version string"
        if not versions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(self._folder(version) for version in versions)).filter(
            F.lit(within)
        )
        if matching is not None:
            if self.clustered_by in matching.columns:
                df = df.filter(build_skipping_predicate(matching, self.clustered_by))
            for name, partition_expr in self.periods.items():
                df = df.filter(
                    F.col(name).isin(
                        matching.agg(F.collect_set(partition_expr)).first()[0]
                    )
                )
            df = df.join(matching.distinct(), matching.columns, "left_semi")
        if len(versions) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("version"))
            )
            df = df.withColumn("_age", row_number).filter(F.col("_age") == 1)
        return df.select(*self.columns, "_removed")

    def _write(self, changes: DataFrame, level: int) -> None:
        active_versions = self.versions()
        version = Version(
            max((v.number for v in active_versions), default=0) + 1, level, uuid4().hex
        )
        if self.clustered_by:
            changes = changes.orderBy(
                self.clustered_by,
                *(name for name in self.key if name != self.clustered_by),
            )
        observed_df, observation = observe_metrics(
            changes.withColumns(dict(self.periods)), n=F.count("*")
        )
        observed_df.write.partitionBy(*self.periods).parquet(self._folder(version))
        if observation.get["n"]:
            retained_versions = [str(v) for v in active_versions if v.level >= level]
            files.write_json(
                self.spark,
                self._marker(version.number),
                [*retained_versions, str(version)],
            )

    def _marker(self, number: int) -> str:
        return f"{self.path}/_finished/{number:010}.json"

    def _folder(self, version: Version) -> str:
        return f"{self.path}/version={version}"
