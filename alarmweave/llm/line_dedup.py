"""Cross-document line deduplication using tiered sorted runs of line hashes. Uses only built-in DataFrame functions.

A :class:`LineIndex` stores the line hashes of all ingested batches in *runs*: tables bucketed and sorted by line
hash. Each new batch is anti-joined against every run with a sort-merge join to find previously unseen lines, then
written as a new run. Once a level has ``fan_in`` runs, they are compacted into one run at the next level, so the run
count grows logarithmically with the batch count. Joining a run with a batch never shuffles the run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave import files
from alarmweave.llm.rows import (
    wrap_with_key,
    content_digest,
    text_or_empty,
    unwrap_documents,
)
from alarmweave.llm.runtime import workspace
from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.operators.hot_keys import join_summary_with_salting
from alarmweave.scratch import materialize, materialize_with_count, new_scratch_path

LINES_PER_BUCKET = 250_000

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ``owner`` is the document that retains the line. It is set only in the run of the first batch containing the line.
_RUN_SCHEMA = "line_hash binary, n_docs long, n_rows long, owner long"


@dataclass(frozen=True)
class LineRule:
    """A line is boilerplate if its key has at least ``min_chars`` code points and occurs in ``min_docs`` or more docs.

    The key is the line with ASCII whitespace trimmed and A-Z lowercased.
    """

    min_chars: int = 40
    min_docs: int = 5


class Run(NamedTuple):
    name: str
    level: int


def dedup_lines(
    docs: DataFrame, rule: LineRule = LineRule(), n_batches: int = 3
) -> DataFrame:
    """Remove each boilerplate line from ``text``, except in the document with the largest ``doc_id`` containing it.

    Adds or overwrites ``n_lines`` (the count before removal) and ``n_dropped``; all other columns pass through.
    Null or empty text counts as one empty line and is left unchanged. Rows sharing a ``doc_id`` are treated as one
    document, as are all rows with a null id, which ranks below every other id. Empty input yields empty output.

    The corpus is loaded into a new index in ``n_batches`` descending id ranges. The result is independent of the
    batch count, because the first batch containing a line always includes that line's largest ``doc_id``.
    """
    spark = docs.sparkSession
    doc_id = F.col("key.doc_id")
    with workspace(spark) as persist_result:
        probabilities = [i / n_batches for i in range(1, n_batches + 1)]
        lines, n_lines = materialize_with_count(_hash_lines(docs, rule))
        quantiles = (
            lines.agg(F.percentile_approx(doc_id, probabilities, 100)).first()[0] or []
        )
        boundaries = [None, *sorted(set(quantiles[:-1]), reverse=True), None]
        index = LineIndex(
            spark,
            new_scratch_path(spark, "lines"),
            rule,
            1 + n_lines // LINES_PER_BUCKET,
            fan_in=2,
        )
        for batch_index, (upper, lower) in enumerate(pairwise(boundaries)):
            upper_filter = (
                F.lit(True) if upper is None else doc_id.isNull() | (doc_id <= upper)
            )
            lower_filter = F.lit(True) if lower is None else doc_id > lower
            index.add_lines(
                f"range-{batch_index}", lines.filter(upper_filter & lower_filter)
            )
        lines_to_drop = persist_result(
            _find_lines_to_drop(lines, index.entries(), rule)
        )
    return _drop_lines(docs, lines_to_drop)


class LineIndex:
    """An incremental index of line hashes, stored in ``folder``. Does not support concurrent writers.

    A batch is committed by writing its manifest as the last step, so an interrupted batch can safely be retried.
    Opening an existing index with a different rule or bucket count raises ``ValueError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: LineRule = LineRule(),
        n_buckets: int = 256,
        fan_in: int = 4,
    ) -> None:
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = folder
        self._rule = rule
        self._n_buckets = n_buckets
        self._fan_in = fan_in
        self._settings = asdict(rule) | {"n_buckets": n_buckets}
        self.batches: list[str] = []
        self.runs: list[Run] = []
        if names := [
            name
            for name in files.list_names(spark, f"{folder}/manifests")
            if name[0].isdigit()
        ]:
            manifest = files.read_json(spark, f"{folder}/manifests/{names[-1]}")
            if manifest["settings"] != self._settings:
                raise ValueError(
                    f"{folder} was built with {manifest['settings']}, not {self._settings}"
                )
            self.batches = manifest["batches"]
            self.runs = [Run(*run) for run in manifest["runs"]]

    def add(self, batch_id: str, docs: DataFrame) -> DataFrame:
        """Index a batch of documents and return them with boilerplate removed, as in :func:`dedup_lines`.

        Line counts accumulate across batches, which must not share document ids. A line is retained in the first
        batch containing it, in the matching document with the largest id. A replayed ``batch_id`` is not recounted.
        """
        with workspace(self._spark) as persist_result:
            lines = materialize(_hash_lines(docs, self._rule))
            self.add_lines(batch_id, lines)
            hashes = self._sorted_table(
                new_scratch_path(self._spark, "batch"),
                lines.select("line_hash").distinct(),
            )
            matches = (
                self._read_run(run).join(hashes.hint("merge"), "line_hash", "left_semi")
                for run in self.runs
            )
            lines_to_drop = persist_result(
                _find_lines_to_drop(
                    lines, materialize(reduce(DataFrame.union, matches)), self._rule
                )
            )
        return _drop_lines(docs, lines_to_drop)

    def add_lines(self, batch_id: str, lines: DataFrame) -> None:
        """Write a run for a batch's hashed ``lines`` and compact any full levels."""
        if batch_id in self.batches:
            return
        counts_by_doc = lines.groupBy(
            "line_hash", F.col("key.doc_id").cast("long").alias("doc_id")
        ).count()
        line_counts = counts_by_doc.groupBy("line_hash").agg(
            F.count("*").alias("n_docs"),
            F.sum("count").alias("n_rows"),
            F.max("doc_id").alias("owner"),
        )
        runs = [
            *self.runs,
            self._write_run(
                self._claim_new_lines(line_counts) if self.runs else line_counts,
                level=0,
            ),
        ]
        while full_levels := [
            level
            for level, n in Counter(run.level for run in runs).items()
            if n >= self._fan_in
        ]:
            merged = self._write_run(
                _aggregate_line_counts(
                    self.entries([run for run in runs if run.level == full_levels[0]])
                ),
                full_levels[0] + 1,
            )
            runs = [*(run for run in runs if run.level != full_levels[0]), merged]
        manifest = {
            "settings": self._settings,
            "batches": [*self.batches, batch_id],
            "runs": runs,
        }
        files.write_json(
            self._spark,
            f"{self._folder}/manifests/{len(self.batches):010d}.json",
            manifest,
        )
        self.batches, self.runs = manifest["batches"], runs

    def entries(self, runs: list[Run] | None = None) -> DataFrame:
        """Read the index entries in ``runs``, defaulting to all active runs."""
        # Use one unbucketed scan: Spark 4.1 plans a union of bucketed scans as co-partitioned but doesn't run it as such.
        paths = [f"{self._folder}/runs/{run.name}" for run in runs or self.runs]
        return self._spark.read.schema(_RUN_SCHEMA).parquet(*paths)

    def obsolete_runs(self) -> list[str]:
        """Return the paths of runs that were superseded by compaction or never committed; the caller may delete them."""
        unused = set(files.list_names(self._spark, f"{self._folder}/runs")) - {
            run.name for run in self.runs
        }
        return [f"{self._folder}/runs/{name}" for name in sorted(unused)]

    def _claim_new_lines(self, line_counts: DataFrame) -> DataFrame:
        """Return all of the batch's line counts, with ``owner`` set only for lines not yet in the index."""
        batch_counts = self._sorted_table(
            new_scratch_path(self._spark, "batch"), line_counts
        )
        unseen = batch_counts
        for run in self.runs:
            unseen = unseen.join(
                self._read_run(run).hint("merge"), "line_hash", "left_anti"
            )
        return batch_counts.drop("owner").join(
            unseen.select("line_hash", "owner").hint("merge"), "line_hash", "left"
        )

    def _write_run(self, entries: DataFrame, level: int) -> Run:
        run = Run(f"level{level}-{uuid4().hex}", level)
        self._sorted_table(f"{self._folder}/runs/{run.name}", entries)
        return run

    def _sorted_table(self, path: str, entries: DataFrame) -> DataFrame:
        writer = entries.repartition(self._n_buckets, "line_hash").write.bucketBy(
            self._n_buckets, "line_hash"
        )
        with self._table_name() as name:
            writer.sortBy("line_hash").saveAsTable(
                name, format="parquet", path=files.qualify_path(self._spark, path)
            )
            return self._spark.table(name)

    def _read_run(self, run: Run) -> DataFrame:
        location = files.qualify_path(
            self._spark, f"{self._folder}/runs/{run.name}"
        ).replace("'", r"\'")
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._n_buckets} BUCKETS"
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. Dropping an external table leaves its files intact.
        """
        name = f"line_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def _aggregate_line_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy("line_hash").agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_rows").alias("n_rows"),
        F.max("owner").alias("owner"),
    )


def _find_lines_to_drop(
    lines: DataFrame, entries: DataFrame, rule: LineRule
) -> DataFrame:
    """Return the line numbers to remove (``dropped``) for each affected document ``key`` in the hashed ``lines``."""
    boilerplate = materialize(
        _aggregate_line_counts(entries).filter(F.col("n_docs") >= rule.min_docs)
    )
    matched_lines = join_summary_with_salting(
        lines, boilerplate, "line_hash", spread=["key"]
    )
    duplicate_lines = matched_lines.filter(
        ~F.col("key.doc_id").eqNullSafe(F.col("owner"))
    )
    return duplicate_lines.groupBy("key").agg(F.collect_set("line_no").alias("dropped"))


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, rule: LineRule) -> DataFrame:
    """Return ``key``, ``line_no`` and ``line_hash`` for each normalized line that meets the minimum length."""
    lines = wrap_with_key(docs).select(
        "key", F.posexplode(_split_lines()).alias("line_no", "line")
    )
    trimmed_lines = with_non_inlined_columns(
        lines, line=F.btrim("line", F.lit(_WHITE_SPACE))
    )
    line = F.col("line")
    # lower() is much faster than translate() but also changes non-ASCII letters, so use it only on ASCII lines.
    lowercased = F.when(
        F.length(line) == F.octet_length(line), F.lower(line)
    ).otherwise(F.translate(line, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()))
    eligible_lines = trimmed_lines.filter(F.length(line) >= rule.min_chars)
    return eligible_lines.select(
        "key", "line_no", content_digest(lowercased).alias("line_hash")
    )


def _drop_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    lines, dropped = F.col("lines"), F.col("dropped")
    joined_docs = with_non_inlined_columns(
        wrap_with_key(docs).join(lines_to_drop, "key", "left"), lines=_split_lines()
    )
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped),
        lambda i: lines[i],
    )
    return unwrap_documents(
        joined_docs,
        docs,
        text=F.when(dropped.isNull(), F.col("text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        n_lines=F.size(lines).cast("long"),
        n_dropped=F.coalesce(F.array_size(dropped), F.lit(0)).cast("long"),
    )
