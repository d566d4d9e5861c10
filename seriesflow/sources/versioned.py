"""Versioned output tables with atomic commits, safe against interrupted or rerun jobs.

Every write goes to a new numbered subdirectory, which is committed only once Spark writes its
``_SUCCESS`` marker. Readers therefore see the old table or the new one, never a partial write.
Data from earlier runs is never modified or deleted.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, regexp_extract, struct
from pyspark.sql.types import StructType

from seriesflow.operators.skew import Lookup
from seriesflow.workspace import get_folder_size, has_success_marker, list_names

# Reads merge all live versions, so compaction keeps their count within this limit.
MAX_DELTAS = 50

_VERSION_NAME = re.compile(r"v(\d+)-(?:(full)|delta|since(\d+))(?:-(.+))?")

# Column metadata entry that marks a stored column as part of the table's key.
_KEY_MARK = "seriesflow.key"


@dataclass(frozen=True)
class Version:
    """A single write covering versions ``since`` to ``number``. Full snapshots have ``since=0``."""

    number: int
    since: int
    label: str | None
    path: str


class VersionedFolder:
    """A directory of numbered versions in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._finished: set[Version] = set()

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(filter(self._is_finished, self._newest_first()), None)

    def find(self, label: str) -> Version | None:
        """Return the latest committed version with the given label, if any."""
        candidates = (
            version for version in self._newest_first() if version.label == label
        )
        return next(filter(self._is_finished, candidates), None)

    def next_version(self, label: str | None = None, since: int | None = 0) -> Version:
        """Return the next version to write, numbered after all existing ones, committed or not.

        Defaults to a full snapshot. Pass ``since=None`` for a delta.
        """
        number = 1 + next((version.number for version in self._newest_first()), 0)
        kind = {0: "full", None: "delta"}.get(since, f"since{since}")
        dir_name = "-".join(filter(None, [f"v{number:08d}", kind, label]))
        return Version(
            number, number if since is None else since, label, f"{self.path}/{dir_name}"
        )

    def publish(
        self, writer: DataFrameWriter, label: str | None = None, since: int | None = 0
    ) -> Version:
        """Commit a configured writer's output as the next version."""
        version = self.next_version(label, since)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            version.path
        )
        self._finished.add(version)
        return version

    def live_versions(self, as_of: int | None = None) -> list[Version]:
        """Return the committed versions that have not been superseded, newest first."""
        live = []
        for version in self._newest_first():
            if (as_of is None or version.number <= as_of) and self._is_finished(
                version
            ):
                live.append(version)
                as_of = version.since - 1
        return live

    def superseded(self) -> list[str]:
        """Return the paths the current table no longer reads, for a retention job to delete."""
        live = self.live_versions()
        older_versions = (
            v for v in self._newest_first() if live and v.number < live[0].number
        )
        return [version.path for version in older_versions if version not in live]

    def _newest_first(self) -> list[Version]:
        matches = map(
            _VERSION_NAME.fullmatch, reversed(list_names(self.spark, self.path))
        )
        return [
            Version(
                int(number),
                0 if full else int(since or number),
                label,
                f"{self.path}/{name}",
            )
            for name, number, full, since, label in (
                m.group(*range(5)) for m in matches if m
            )
        ]

    def _is_finished(self, version: Version) -> bool:
        if version not in self._finished and has_success_marker(
            self.spark, version.path
        ):
            self._finished.add(version)
        return version in self._finished


class VersionedTable(VersionedFolder):
    """A merge-on-read Parquet table supporting overwrite, append and, given a ``key``, upsert.

    Appends and upserts write only the incoming rows. Reads return the latest row per key or, if
    ``unique`` is false, all of the key's rows from the latest version that contains it. The key is
    stored in column metadata, so readers need not specify it. ``combine`` overrides this with a
    custom merge function. ``schema`` is needed only to read a table that has never been written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
        unique: bool = True,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self._marks = dict.fromkeys(key, "row" if unique else "group")
        self._combine = combine or self._newest_per_key

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> Version:
        """Overwrite the table with ``rows``. Partitioned tables do not support append or upsert."""
        return self.publish(self._writer(rows).partitionBy(*partition_by), label)

    def add(self, rows: DataFrame, label: str | None = None) -> Version:
        """Append or upsert ``rows``, unless a version with this label is already committed."""
        writer = self._writer(rows)
        committed_version = label and self.find(label)
        if committed_version:
            return committed_version
        if len(live := self.live_versions()) >= MAX_DELTAS:
            self._compact(live)
        return self.publish(writer, label, since=None)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot at version number ``as_of``."""
        return self.merged(self.live_versions(as_of))

    def merged(self, versions: Sequence[Version]) -> DataFrame:
        """Read and merge only the given versions."""
        if not versions:
            if self.schema is None:
                raise FileNotFoundError(f"No finished version in {self.path}")
            return self.spark.createDataFrame([], self.schema).limit(0)
        rows = self.rows_of(*versions)
        return rows if len(versions) == 1 else self._combine(rows)

    def rows_of(self, *versions: Version) -> DataFrame:
        """Read the rows written by the given versions without merging them."""
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(*(version.path for version in versions))

    def _compact(self, live: list[Version]) -> None:
        """Compact recent versions, back to the oldest that is no larger than all newer combined.

        This leaves a large base version untouched and keeps write amplification logarithmic.
        """
        sizes = [get_folder_size(self.spark, version.path) for version in live]
        cumulative_sizes = list(accumulate(sizes))
        oldest_idx = max(
            (i for i in range(1, len(live)) if sizes[i] <= cumulative_sizes[i - 1]),
            default=1,
        )
        merged_df = self.merged(live[: oldest_idx + 1])
        self.publish(self._writer(merged_df), live[0].label, live[oldest_idx].since)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        self.schema = rows.schema
        for field in rows.schema:
            if (key_mode := self._marks.get(field.name, "")) != field.metadata.get(
                _KEY_MARK, ""
            ):
                rows = rows.withMetadata(
                    field.name, field.metadata | {_KEY_MARK: key_mode}
                )
        return rows.write.format("parquet")

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        key_modes = self._marks
        if not key_modes and self.schema is None:
            key_modes = {
                field.name: field.metadata.get(_KEY_MARK) for field in rows.schema
            }
        key_cols = [name for name, key_mode in key_modes.items() if key_mode]
        if not key_cols:
            return rows
        version_number = regexp_extract(
            "_metadata.file_path", r"/v(\d+)-[^/]+/[^/]+$", 1
        ).cast("int")
        if "group" in key_modes.values():
            versioned_df = rows.withColumn("_version", version_number)
            latest_versions = versioned_df.groupBy(*key_cols).agg(
                F.max("_version").alias("_newest")
            )
            return (
                Lookup(latest_versions, key_cols)
                .join(versioned_df)
                .filter("_version = _newest")[rows.columns]
            )
        value_struct = struct(*(name for name in rows.columns if name not in key_cols))
        return (
            rows.select(
                *key_cols, value_struct.alias("row"), version_number.alias("version")
            )
            .groupBy(*key_cols)
            .agg(max_by("row", "version").alias("row"))
            .select(*key_cols, "row.*")
            .select(*rows.columns)
        )


class StreamTable(VersionedTable):
    """A table owned by a single streaming run, so its version listing is cached across batches."""

    def publish(
        self, writer: DataFrameWriter, label: str | None = None, since: int | None = 0
    ) -> Version:
        self._listed.insert(0, super().publish(writer, label, since))
        return self._listed[0]

    @cached_property
    def _listed(self) -> list[Version]:
        return super()._newest_first()

    def _newest_first(self) -> list[Version]:
        return self._listed


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read the new version back."""
    table = VersionedTable(rows.sparkSession, path)
    return table.rows_of(table.replace(rows, partition_by=partition_by)).select(
        *rows.columns
    )
