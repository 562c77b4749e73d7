"""Versioned output tables, stored as immutable Parquet folders and committed by rename.

Plain Parquet has no transactions, so a job that fails during an overwrite loses data. Each write
therefore goes to a staging folder, which is renamed to the next version number once complete:

    raw/ed_wait_times/00000007/appended/period=20251228/part-*.parquet
    raw/ed_wait_times/00000007/version.json

The `version.json` manifest lists the table's data folders and commit metadata (`notes`), such as
the job's read offset. A rewrite may also publish a change feed in `changed`. Data, changes and
metadata are thus committed atomically, and concurrent readers are unaffected.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from fluvane.operators.changes import DELETE, INSERT
from fluvane.operators.shapes import (
    add_missing_columns,
    conform_to_schema,
    get_schema_ddl,
    union_by_name,
)
from fluvane.operators.sifting import REMOVED
from fluvane.schemas import RAW_SCHEMAS
from fluvane.session import create_scratch_dir
from fluvane.sources.files import Files
from fluvane.sources.periods import RAW_PARTITION_EXPRS
from fluvane.sources.tables import as_glob, table_path

CommitMetadata = Mapping[str, object]
PartitionExpr = Callable[[], Column]

_VERSIONS_GLOB = "[0-9]*"
_CHANGES_GLOB = f"{_VERSIONS_GLOB}/{{appended,changed}}"


@dataclass(frozen=True)
class _VersionManifest:
    """The content of a `version.json`."""

    number: int = 0
    schema: str | None = None
    file_format: str = "parquet"
    folders: list[str] = field(default_factory=list)
    notes: dict[str, object] = field(default_factory=dict)


class Table:
    """A snapshot of a table as of when it was opened or last written through this object.

    A write fails with `FileExistsError` if another job has committed to the table in the meantime.

    Writes accept `metadata` to store with the commit. A value may be an aggregate of the written
    rows, which is computed in the same pass. Writes return this metadata along with `rows`, the
    row count, and are aborted if the `only_if` predicate rejects these metrics.

    With a `period` expression, the table is partitioned by day, week or month, and jobs can read
    and overwrite individual partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        period: PartitionExpr | None = None,
        dry_run: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.dry_run = dry_run
        self._declared_schema = schema
        self._period = period
        self._files = Files(spark, path)
        self._current = _VersionManifest()
        if latest_dir := self._files.last_matching(f"{path}/{_VERSIONS_GLOB}"):
            self._current = _VersionManifest(
                **json.loads(self._files.read_text(f"{latest_dir}/version.json"))
            )

    @property
    def version(self) -> int:
        return self._current.number

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> CommitMetadata:
        return self._current.notes

    @property
    def schema(self) -> str:
        if not (self._declared_schema or self.exists):
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._declared_schema or self._current.schema

    @property
    def folders(self) -> list[str]:
        """The table's data folders. An unpartitioned table has only one after an overwrite."""
        return [self._locate(folder) for folder in self._current.folders]

    @property
    def periods(self) -> Counter[int]:
        """The number of data folders in each existing partition."""
        folder_periods = map(self._period_in, self._current.folders)
        return Counter(period for period in folder_periods if period is not None)

    @property
    def period(self) -> Column | None:
        """The partition expression, or None if the table is unpartitioned."""
        return self._period() if self._period else None

    def periods_of(self, df: DataFrame) -> list[int]:
        """Collect the sorted, distinct partition values of `df`. The calendar bounds their count."""
        return sorted(row[0] for row in df.select(self._period()).distinct().collect())

    def has_rows(self) -> bool:
        return self.exists and not self.read().isEmpty()

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the table or the given partitions. Later writes do not affect the DataFrame."""
        if periods is None:
            return self._scan(self._current.folders)
        return self._scan(self._folders_of(periods)).filter(
            self._period().isin(list(periods))
        )

    def read_since(self, start_period: int) -> DataFrame:
        """Read the `start_period` partition and all later ones."""
        periods = [period for period in self.periods if period >= start_period]
        return self._scan(self._folders_of(periods)).filter(
            self._period() >= start_period
        )

    def read_written(self) -> DataFrame:
        """Read the rows written by jobs, excluding external files registered with `adopt`."""
        return self._scan(
            [folder for folder in self._current.folders if not self._is_adopted(folder)]
        )

    def read_changes(self, after: int = 0) -> DataFrame:
        """Batch-read `stream_changes` for each `version` above `after`, excluding external files."""
        all_paths = self._files.matching(f"{self.path}/{_CHANGES_GLOB}")
        paths = [
            path
            for path in all_paths
            if after < int(path.split("/")[-2]) <= self.version
        ]
        if not paths:
            return self._no_rows(f"{self._change_schema}, version int")
        reader = self.spark.read.schema(self._change_schema).option(
            "recursiveFileLookup", True
        )
        version = regexp_extract(
            "_metadata.file_path", r".*/(\d+)/(?:appended|changed)/", 1
        )
        return _default_change_to_insert(
            reader.parquet(*paths).withColumn("version", version.cast("int"))
        )

    def stream_changes(self, **options: object) -> DataFrame:
        """Stream the change feed: the `change` type, new column values, and old ones in `before`.

        Rows from `adopt` and `append` appear as inserts. A rewrite that published no changes, such
        as a compaction, emits nothing.
        """
        patterns = [f"{self.path}/{_CHANGES_GLOB}"]
        if "adopted" in self.notes:
            patterns.append(as_glob(self.notes["adopted"]))
        reader = self.spark.readStream.schema(self._change_schema)
        reader = reader.options(recursiveFileLookup=True, **options)
        return _default_change_to_insert(
            union_by_name(reader.parquet(pattern) for pattern in patterns)
        )

    def read_stream(self, **options: object) -> DataFrame:
        """Stream inserted rows and the new versions of updated rows."""
        changes_df = self.stream_changes(**options)
        return changes_df.filter(col("change") != DELETE).drop("change", "before")

    def adopt(self, path: str) -> None:
        """Create the table from external Parquet files without copying or modifying them."""
        source_fs = Files(self.spark, path)
        if self.exists:
            raise FileExistsError(self.path)
        if not source_fs.exists(path):
            raise FileNotFoundError(path)
        if not self.dry_run:
            source = source_fs.qualified(path)
            manifest = _VersionManifest(
                1, self.schema, folders=[source], notes={"adopted": source}
            )
            self._publish(self._new_pending_folder(), manifest)

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> dict:
        """Append rows, creating the table if needed. Skip empty appends to an existing table."""

        def should_commit(metrics: dict) -> bool:
            return metrics["rows"] > 0 or not self.exists

        return self._write(df, "appended", self._current, metadata, should_commit)

    def replace(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        only_if: Callable[[dict], bool] | None = None,
        *,
        periods: Collection[int] | None = None,
        changes: Callable[[DataFrame], DataFrame] | None = None,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> dict:
        """Overwrite the table or the given partitions with `df`, which may read from the table.

        Rows outside `periods` are appended to their partitions. External files have no partition
        folders, so a table created by `adopt` needs a full overwrite before a partial one.
        `changes` receives the written rows and returns the inserts, updates and deletes.

        Output of `mark_removed_rows` is written without repartitioning. Rows marked as removed are
        visible to `metadata` and `changes`, but are neither counted nor stored.
        """
        replaced = set(
            self._current.folders if periods is None else self._folders_of(periods)
        )
        if periods is not None and any(
            self._period_in(folder) is None for folder in replaced
        ):
            raise ValueError(f"{self.path} is not divided into periods yet")
        retained = [
            folder for folder in self._current.folders if folder not in replaced
        ]
        base = replace(self._current, folders=retained, file_format=file_format)
        return self._write(
            df, "rewritten", base, metadata, only_if, changes, partition_by
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders for a retention policy to expire. Jobs never delete them."""
        active = set(self._current.folders)
        active_parents = {folder.rpartition("/")[0] for folder in active}
        unused = []
        for path in self._files.matching(
            f"{self.path}/{_VERSIONS_GLOB}/{{appended,changed,rewritten}}"
        ):
            *_, version, subdir = path.split("/")
            if f"{version}/{subdir}" in active_parents:
                names = self._period_folders(path)
                unused += [
                    f"{path}/{name}"
                    for name in names
                    if f"{version}/{subdir}/{name}" not in active
                ]
            elif int(version) < self.version and f"{version}/{subdir}" not in active:
                unused.append(path)
        return unused

    @property
    def _change_schema(self) -> str:
        return f"{self.schema}, change string, before struct<{self.schema}>"

    def _is_adopted(self, folder: str) -> bool:
        return folder == self.notes.get("adopted")

    def _locate(self, folder: str) -> str:
        return folder if self._is_adopted(folder) else f"{self.path}/{folder}"

    def _period_in(self, folder: str) -> int | None:
        _, separator, period = folder.rpartition("/period=")
        return int(period) if separator and not self._is_adopted(folder) else None

    def _period_folders(self, path: str) -> list[str]:
        return [
            folder.rpartition("/")[2]
            for folder in self._files.matching(f"{path}/period=*")
        ]

    def _folders_of(self, periods: Collection[int]) -> list[str]:
        selected = {None, *periods}
        return [
            folder
            for folder in self._current.folders
            if self._period_in(folder) in selected
        ]

    def _no_rows(self, schema: str) -> DataFrame:
        return conform_to_schema(self.spark.range(0).limit(0).select(), schema)

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._no_rows(self.schema)
        reader = self.spark.read.schema(self.schema).format(self._current.file_format)
        return reader.load([self._locate(folder) for folder in folders])

    def _write(
        self,
        df: DataFrame,
        subdir: str,
        base: _VersionManifest,
        metadata: CommitMetadata | None,
        only_if: Callable[[dict], bool] | None,
        changes: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
    ) -> dict:
        """Write `df` to new folders and commit a version that adds them to the `base` manifest."""
        metadata, schema, input_schema = (
            metadata or {},
            get_schema_ddl(df.drop(REMOVED)),
            get_schema_ddl(df),
        )
        has_removed_flag = REMOVED in df.columns
        if self._period:
            df = self._dealt_by_period(df)
            partition_by = ["period"]
        row_count = count_if(~col(REMOVED)) if has_removed_flag else count("*")
        metric_exprs = [
            value.alias(name)
            for name, value in metadata.items()
            if isinstance(value, Column)
        ]
        observation = Observation()
        writer = df.observe(observation, row_count.alias("rows"), *metric_exprs).write
        if self.dry_run:
            writer.format("noop").mode("append").save()
            return {**metadata, **observation.get}

        staging_dir = self._new_pending_folder()
        output_dir = f"{staging_dir}/{subdir}"
        if has_removed_flag:
            output_dir = f"{staging_dir}/sifted"
            partition_by = [REMOVED, *partition_by]
            retained_dir = f"{output_dir}/{REMOVED}=false"
            for folder in (output_dir, retained_dir):
                self._files.make_temporary(folder)
            writer = writer.mode("append")
        writer.format(base.file_format).partitionBy(*partition_by).save(output_dir)
        metrics = {**metadata, **observation.get}
        if only_if and not only_if(metrics):
            self._files.discard_temporary(staging_dir)
            return metrics
        if changes:
            written_df = (
                self.spark.read.schema(input_schema).parquet(output_dir).drop("period")
            )
            conform_to_schema(changes(written_df), self._change_schema).write.parquet(
                f"{staging_dir}/changed"
            )
        if has_removed_flag:
            self._files.keep_temporary(retained_dir, f"{staging_dir}/{subdir}")
            self._files.discard_temporary(output_dir)

        next_version = base.number + 1
        new_folders = [f"{next_version:08d}/{subdir}"]
        if self._period:
            new_folders = [
                f"{new_folders[0]}/{name}"
                for name in self._period_folders(f"{staging_dir}/{subdir}")
            ]
        merged_metadata = base.notes | {
            name: metrics[name] for name in metadata if metrics[name] is not None
        }
        folders = [*base.folders, *new_folders]
        self._publish(
            staging_dir,
            _VersionManifest(
                next_version, schema, base.file_format, folders, merged_metadata
            ),
        )
        return metrics

    def _dealt_by_period(self, df: DataFrame) -> DataFrame:
        """Add `period` and rebalance on it: small partitions get one file, large ones many tasks."""
        declared_types = {
            column.name: column.dataType for column in StructType.fromDDL(self.schema)
        }
        df = add_missing_columns(df, declared_types).withColumn(
            "period", self._period()
        )
        if REMOVED in df.columns:
            # Already repartitioned upstream. Removed rows share a partition to limit the file count.
            return df.withColumn(
                "period", when(col(REMOVED), 0).otherwise(col("period"))
            )
        return df.hint("rebalance", "period")

    def _new_pending_folder(self) -> str:
        staging_dir = f"{self.path}/pending-{uuid.uuid4().hex}"
        self._files.make_temporary(staging_dir)
        return staging_dir

    def _publish(self, staging_dir: str, manifest: _VersionManifest) -> None:
        self._files.write_text(
            f"{staging_dir}/version.json", json.dumps(asdict(manifest))
        )
        self._files.keep_temporary(staging_dir, f"{self.path}/{manifest.number:08d}")
        self._current = manifest


def _default_change_to_insert(changes: DataFrame) -> DataFrame:
    """Default `change` to insert, since external and appended files lack that column."""
    return changes.withColumn("change", coalesce("change", lit(INSERT)))


class Warehouse:
    """Tables organized by layer and name under one root. Dry runs compute but write nothing."""

    def __init__(self, spark: SparkSession, root: str, dry_run: bool = False) -> None:
        self.spark = spark
        self.root = str(root)
        self.dry_run = dry_run

    @classmethod
    def working_copy(
        cls, spark: SparkSession, data_dir: str = "", *names: str
    ) -> Warehouse:
        """Create a scratch warehouse, seeding its raw layer with the named tables in `data_dir`."""
        warehouse = cls(spark, create_scratch_dir(spark))
        for name in names:
            warehouse.raw(name).adopt(table_path(data_dir, name))
        return warehouse

    def table(
        self,
        layer: str,
        name: str,
        schema: str | None = None,
        period: PartitionExpr | None = None,
    ) -> Table:
        """Open a table. If a schema is declared, a table that does not exist yet reads as empty."""
        return Table(
            self.spark, f"{self.root}/{layer}/{name}", schema, period, self.dry_run
        )

    def raw(self, name: str) -> Table:
        """Open a raw-layer table with its declared schema."""
        return self.table("raw", name, RAW_SCHEMAS[name], RAW_PARTITION_EXPRS.get(name))

    def contents(self) -> list[tuple[str, str]]:
        """List the layer and name of every existing table."""
        folders = Files(self.spark, self.root).matching(f"{self.root}/*/*")
        names = (tuple(folder.split("/")[-2:]) for folder in folders)
        return [
            (layer, name) for layer, name in names if self.table(layer, name).exists
        ]

    def register_views(self) -> None:
        """Register every table as a Spark SQL temporary view named `<layer>_<name>`."""
        for layer, name in self.contents():
            table = self.raw(name) if layer == "raw" else self.table(layer, name)
            table.read().createOrReplaceTempView(f"{layer}_{name}")
