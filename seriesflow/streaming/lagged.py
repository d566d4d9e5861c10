"""An incrementally updated table of feed records and their lags that handles arbitrarily late data.

Keyed streaming state would put a whole junction in one task, so records are stored in a table and
recomputed with the batch series operators. Each batch recomputes the affected junctions from their
earliest new record onward. Earlier history is not reread: the required values come from the stored
lags of the first recomputed record or, if there is none, the junction's last record and its lags.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, struct

from seriesflow.functions.clock import hour_number
from seriesflow.operators.numbering import lag_column_names
from seriesflow.operators.series import order_series
from seriesflow.operators.skew import Lookup
from seriesflow.sources.versioned import StreamTable, Version
from seriesflow.streaming.revision import RevisionBounds
from seriesflow.workspace import materialize

# Sort order within a junction, with session and line number as the final tiebreakers. Cutoffs use
# the hour number because Spark does not skip Parquet files based on timestamp_ntz filters.
SORT_COLUMNS = ("hour", "date_time", "id", "vehicles", "session_id", "line_no")

_RECORD_DDL = (
    "junction bigint, hour bigint, date_time timestamp_ntz, id string, vehicles int, "
    "session_id bigint, line_no bigint"
)


class LagFeatureTable:
    """The ``<output_dir>/features`` table. Lags are null if a record has too few predecessors."""

    def __init__(self, spark: SparkSession, output_dir: str, lags: int):
        self._lags = lag_column_names(lags)
        schema = ", ".join([_RECORD_DDL, *(f"{name} int" for name in self._lags)])
        # Junction and hour are part of the key so that filters on them are pushed down to the scan.
        key = ["junction", "hour", "session_id", "line_no"]
        self.table = StreamTable(spark, f"{output_dir}/features", schema, key)
        self._last = StreamTable(
            spark, f"{output_dir}/last_records", schema, ["junction"]
        )

    def add(self, batch_df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
        """Upsert a batch idempotently and return the affected rows before and after the update."""
        committed_version = self.table.find(label)
        prior_versions = self.table.live_versions(
            as_of=committed_version.number - 1 if committed_version else None
        )
        with_hour_df = batch_df.withColumn("hour", hour_number(col("date_time")))
        new_records = materialize(with_hour_df.select("junction", *SORT_COLUMNS))

        df = new_records.withColumn("_back", lit(0))
        before_df = self.table.read().limit(0)
        if prior_versions:
            bounds = RevisionBounds(new_records, "junction", "hour")
            before_df = materialize(
                bounds.reopened(self.table.read(as_of=prior_versions[0].number))
            )
            df = df.unionByName(before_df.drop(*self._lags).withColumn("_back", lit(0)))
            lookback_df = self._preceding(before_df, bounds.lookup, prior_versions[0])
            df = df.unionByName(lookback_df, allowMissingColumns=True)
        return before_df, self.table.rows_of(
            committed_version or self.table.add(self._with_lags(df), label)
        )

    def _preceding(
        self,
        affected_records: DataFrame,
        affected_junctions: Lookup,
        latest_version: Version,
    ) -> DataFrame:
        """Return the values before each affected junction's cutoff, with offsets in ``_back``."""
        self._last.add(
            self._outermost(self.table.rows_of(latest_version), F.max),
            latest_version.label,
        )
        first_df = self._outermost(affected_records, F.min)
        last_df = affected_junctions.join(self._last.read(), "left_semi").join(
            first_df, "junction", "left_anti"
        )
        lag_values = first_df.select(
            "junction", array(*self._lags).alias("values")
        ).union(last_df.select("junction", array("vehicles", *self._lags[:-1])))
        exploded_df = lag_values.select(
            "junction", posexplode("values").alias("index", "vehicles")
        )
        return exploded_df.selectExpr("junction", "vehicles", "-1 - index AS _back")

    def _outermost(
        self, records: DataFrame, agg_func: Callable[[Column], Column]
    ) -> DataFrame:
        """Return each junction's first (``F.min``) or last (``F.max``) record."""
        record = agg_func(struct(*SORT_COLUMNS, *self._lags)).alias("record")
        return records.groupBy("junction").agg(record).select("junction", "record.*")

    def _with_lags(self, df: DataFrame) -> DataFrame:
        series = order_series(
            df, ["junction"], ["_back", *SORT_COLUMNS], "vehicles", keep=SORT_COLUMNS
        )
        records = series.rows(len(self._lags)).filter("_back = 0")
        return records.select("junction", *SORT_COLUMNS, *self._lags)
