"""An append-only index of line hashes, stored as LSM-style sorted runs of bucketed Parquet."""

import re
import uuid
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seriesflow.operators.skew import get_shuffle_partitions
from seriesflow.session import temporary_defaults
from seriesflow.workspace import has_success_marker, list_names

# The two halves of a line's 128-bit hash.
HASH_COLUMNS = ("high", "low")

_SCHEMA = "high bigint, low bigint, n_docs bigint, n_lines bigint, first_batch bigint"
_RUN_NAME = re.compile(r"level(\d+)-batches(\d+)-(\d+)-buckets(\d+)-\w+")


@dataclass(frozen=True)
class Run:
    """A sorted run of hashes from batches ``first`` to ``last``, compacted ``level`` times."""

    level: int
    first: int
    last: int
    buckets: int
    path: str


class SortedRuns:
    """Tracks the document count, line count and first-seen batch of each line hash.

    Every batch adds a level-0 run, and ``fanout`` runs at one level are compacted into one run at
    the next, which keeps write amplification logarithmic. All runs share the same bucketing and
    sort order, so Spark merge-joins them without a shuffle or sort. The first run fixes the bucket
    count, which defaults to the session's number of shuffle partitions.

    A run becomes visible only once fully written, and is never modified or deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fanout: int = 3,
        n_buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("At least two runs are needed for a merge.")
        self.spark = spark
        self.path = path
        self.fanout = fanout
        self.live: list[Run] = []
        for run in sorted(self._listed(), key=lambda run: (run.first, -run.last)):
            if (not self.live or run.first > self.live[-1].last) and has_success_marker(
                spark, run.path
            ):
                self.live.append(run)
        self.buckets = (
            self.live[0].buckets
            if self.live
            else n_buckets or get_shuffle_partitions(spark)
        )

    def add(self, counts_df: DataFrame, batch_id: int) -> None:
        """Append a batch's per-hash counts. Batch ids must increase; replayed ids are skipped."""
        if not self.live or batch_id > self.live[-1].last:
            batch_df = counts_df.withColumn("first_batch", lit(batch_id).cast("bigint"))
            self.live.append(self._write(batch_df, 0, batch_id, batch_id))
        with self.in_stored_order():
            self._compact()

    def merged(self, runs: list[Run]) -> DataFrame:
        """Merge ``runs`` into one row per hash, summing their counts.

        Runs are merge-joined newest first, so the oldest and largest is never shuffled.
        Aggregating their union would be simpler, but Spark 4.1 does not align buckets in a union.
        """
        if not runs:
            return self.spark.createDataFrame([], _SCHEMA).limit(0)
        return reduce(_merge_runs, map(self.read, reversed(runs)))

    def read(self, run: Run) -> DataFrame:
        """Read a run via a short-lived table, as Spark only gets bucket specs from the catalog."""
        table = _unique_table_name()
        keys = ", ".join(HASH_COLUMNS)
        self.spark.sql(
            f"CREATE TABLE {table} ({_SCHEMA}) USING parquet CLUSTERED BY ({keys}) "
            f"SORTED BY ({keys}) INTO {run.buckets} BUCKETS LOCATION {{path}}",
            path=run.path,
        )
        df = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return df

    def in_stored_order(self) -> AbstractContextManager:
        """Return a context manager in which jobs use the runs' sort order instead of re-sorting."""
        config_key = "spark.sql.legacy.bucketedTableScan.outputOrdering"
        return temporary_defaults(self.spark, {config_key: "true"})

    def superseded(self) -> list[str]:
        """Return the run directories that are no longer read, for a retention job to delete."""
        return [run.path for run in self._listed() if run not in self.live]

    def _compact(self) -> None:
        """Compact the newest runs. Levels never increase from old to new, so no others qualify."""
        while len(candidates := self.live[-self.fanout :]) == self.fanout:
            if candidates[0].level != candidates[-1].level:
                break
            merged = self._write(
                self.merged(candidates),
                candidates[0].level + 1,
                candidates[0].first,
                candidates[-1].last,
            )
            self.live[-self.fanout :] = [merged]

    def _write(
        self, df: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> Run:
        name = f"level{level}-batches{first_batch}-{last_batch}-buckets{self.buckets}-{uuid.uuid4().hex}"
        run = Run(level, first_batch, last_batch, self.buckets, f"{self.path}/{name}")
        table = _unique_table_name()
        writer = df.repartition(self.buckets, *HASH_COLUMNS).write.bucketBy(
            self.buckets, *HASH_COLUMNS
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.sortBy(*HASH_COLUMNS).saveAsTable(table, format="parquet", path=run.path)
        self.spark.sql(f"DROP TABLE {table}")
        return run

    def _listed(self) -> list[Run]:
        matches = filter(
            None, map(_RUN_NAME.fullmatch, list_names(self.spark, self.path))
        )
        return [
            Run(*map(int, match.groups()), f"{self.path}/{match[0]}")
            for match in matches
        ]


def _merge_runs(newer: DataFrame, older: DataFrame) -> DataFrame:
    joined_df = newer.alias("newer").join(
        older.alias("older").hint("merge"), list(HASH_COLUMNS), "full"
    )
    return joined_df.selectExpr(
        *HASH_COLUMNS,
        *(
            f"zeroifnull(newer.{col}) + zeroifnull(older.{col}) AS {col}"
            for col in ("n_docs", "n_lines")
        ),
        "least(newer.first_batch, older.first_batch) AS first_batch",
    )


def _unique_table_name() -> str:
    return f"line_run_{uuid.uuid4().hex}"
