"""The mart's storage layer: Parquet tables in the Spark catalog and their write operations.

Each table has a single writer at a time. Writes are safe to retry, so an interrupted job can simply be rerun.
"""

from __future__ import annotations

import hashlib
import json
import threading
from collections.abc import Collection, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, raise_error, when, xxhash64
from pyspark.sql.types import DateType, StructField, StructType

from ratelock.functions.times import DateRange
from ratelock.mart.key_filters import KeyFilters
from ratelock.mart.latest_rows import LatestRows, compacted_table
from ratelock.operators.skew import (
    KeySet,
    rebalance_by_date,
    null_safe_filter_join,
    unmatched,
)
from ratelock.operators.tally import WriteMetrics
from ratelock.operators.timeline import latest_per_key
from ratelock.session import temporary_conf_default, configure_session
from ratelock.sources.feeds import MissingInputError
from ratelock.sources.files import (
    ManagedFolder,
    list_children,
    exists,
    make_folder,
    materialize,
    qualify_path,
    read_text,
    create_scratch_folder,
    get_size_bytes,
    write_text,
)

Partition = date | int

# Number of extra files allowed in an append-only table beyond the count expected for its size.
_MAX_SMALL_FILES = 100
_SMALL_FILE_BYTES = 8 * 2**20
_GATHERED_FILE_BYTES = 64 * 2**20

# Rows that are narrow when shuffled are much wider by the pre-write sort, which would spill at Spark's default size.
_ADVISORY_PARTITION_SIZE = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")


@dataclass(frozen=True)
class Layout:
    """A mart's persisted storage settings. Neither setting affects query results.

    Tables rewritten by key use `n_buckets` hash buckets. Tables and feeds larger than `min_filtered_bytes` get
    Bloom filters on their keys and store per-file control totals.
    """

    n_buckets: int = 32
    min_filtered_bytes: int = 16 * 2**20


@dataclass(frozen=True)
class Table:
    """A table definition. `not null` constraints are enforced on every write.

    `lookups` lists the string columns indexed to avoid full scans, and `order` is the sort order within files.
    `by_changes` makes the table merge-on-read, opened as `LatestRows`. `compression` overrides the session's Parquet
    codec for new files. `plain` lists high-cardinality columns that skip dictionary encoding, to avoid building a
    dictionary that Parquet would discard.
    """

    namespace: str
    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition: str | None = None
    lookups: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    by_changes: bool = False
    compression: str | None = None
    plain: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        _require_identifier(self.name)


def _require_identifier(name: str) -> None:
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"A name in the mart must be a plain identifier, not {name!r}")


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Mart:
    """A data mart with the namespaces `<name>_raw`, `_star`, `_ref` and `_views` under one root location.

    The files are the source of truth. Tables are registered in the catalog when first opened, so a mart
    works with either a shared metastore or Spark's in-memory catalog.
    """

    def __init__(
        self, spark: SparkSession, location: str, name: str | None = None
    ) -> None:
        self.spark = configure_session(spark)
        self.location = qualify_path(spark, str(location))
        self.name = (
            name or f"mart_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        _require_identifier(self.name)
        self._namespaces: set[str] = set()
        self._tables: dict[Table, StoredTable | LatestRows] = {}
        self._opening = threading.RLock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Mart:
        """Create an empty mart in the cluster's shared scratch folder for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark))

    def path(self, *parts: str) -> str:
        """Return a path under the mart's root location."""
        return "/".join([self.location, *parts])

    @cached_property
    def layout(self) -> Layout:
        """The persisted layout, or the default if none was saved."""
        path = self.path("layout.json")
        return (
            Layout(**json.loads(read_text(self.spark, path)))
            if exists(self.spark, path)
            else Layout()
        )

    def store_layout(self, layout: Layout) -> None:
        """Persist the layout. It cannot be changed once the mart contains tables."""
        if layout == self.layout:
            return
        if layout.n_buckets < 1 or any(
            exists(self.spark, self.path(kind)) for kind in ("raw", "star")
        ):
            raise ValueError(
                f"The mart at {self.location} has the {self.layout} and cannot take the {layout}"
            )
        write_text(
            self.spark,
            self.path("layout.json"),
            json.dumps(asdict(layout)),
            overwrite=True,
        )
        self.layout = layout

    def with_bucket(self, df: DataFrame, key: str) -> DataFrame:
        """Add a `bucket` column by hashing the `key` column."""
        return df.withColumn(
            "bucket", pmod(xxhash64(key), lit(self.layout.n_buckets)).cast("int")
        )

    def namespace(self, kind: str) -> str:
        """Return a namespace's catalog name, creating the namespace if needed."""
        name = f"{self.name}_{kind}"
        if kind not in self._namespaces:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {_sql_string_literal(self.path(kind))}"
            )
            registered_uri = self.spark.catalog.getDatabase(name).locationUri
            if unquote(registered_uri) != unquote(self.path(kind)):
                raise ValueError(
                    f"The name {self.name} already belongs to the mart that holds {registered_uri}"
                )
            self._namespaces.add(kind)
        return name

    def open(self, definition: Table) -> StoredTable | LatestRows:
        """Register and return a table without modifying its data. Safe for readers to call."""
        with self._opening:
            if definition not in self._tables:
                self._tables[definition] = (
                    LatestRows if definition.by_changes else StoredTable
                )(self, definition)
            return self._tables[definition]

    def table(self, definition: Table) -> StoredTable | LatestRows:
        """Open a table for writing: create it if needed, add missing columns and recover any interrupted rewrite."""
        table = self.open(definition)
        table.finish_stopped_rewrite()
        return table

    def working_table(
        self, name: str, columns: str, order: tuple[str, ...] = ()
    ) -> StoredTable:
        """Open a writable table in the raw namespace for a job's internal state."""
        return self.table(Table("raw", name, columns, order=order))

    def has(self, definition: Table) -> bool:
        """Return True if the table has been created by a deployment or a job."""
        base_table = (
            compacted_table(definition) if definition.by_changes else definition
        )
        return exists(self.spark, self.path(base_table.namespace, base_table.name))

    def read(self, definition: Table) -> DataFrame:
        """Read a table, raising `MissingInputError` if it does not exist."""
        if not self.has(definition):
            raise MissingInputError(
                f"The mart at {self.location} has no table {definition.name}"
            )
        return self.open(definition).read()

    def name_of(self, definition: Table) -> str:
        """Return a table's qualified SQL name."""
        return self.open(definition).name

    def create_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a reporting view and return it as a DataFrame."""
        view_name = f"{self.namespace('views')}.{name}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
        return self.spark.table(view_name)


class StoredTable:
    """A handle to a Parquet table, optionally partitioned by date or bucket. Writes touch only affected partitions."""

    def __init__(self, mart: Mart, definition: Table) -> None:
        self.spark = mart.spark
        self.name = f"{mart.namespace(definition.namespace)}.{definition.name}"
        self.path = mart.path(definition.namespace, definition.name)
        self.key = definition.key
        self.partition = definition.partition
        self._declared = StructType.fromDDL(definition.columns)
        self._pending = mart.path("pending", definition.namespace, definition.name)
        # Write lock for concurrent steps of one application that may write to this table.
        self.turn = threading.Lock()
        self._order = definition.order
        self._lookups = definition.lookups
        self._compression = definition.compression
        self._plain = definition.plain
        self._filters = KeyFilters(mart, definition.name, self.path, definition.lookups)
        self._register()

    def _register(self) -> None:
        path_existed = exists(self.spark, self.path)
        make_folder(self.spark, self.path)
        partition_clause = (
            f"PARTITIONED BY ({self.partition})" if self.partition else ""
        )
        codec_option = (
            f", compression {_sql_string_literal(self._compression)}"
            if self._compression
            else ""
        )
        encoding_options = "".join(
            f", {_sql_string_literal(f'parquet.enable.dictionary#{name}')} 'false'"
            for name in self._plain
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({self._declared.toNullable().toDDL()})
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic'{codec_option}{encoding_options})
            {partition_clause} LOCATION {_sql_string_literal(self.path)}"""
        )
        if not path_existed:
            return
        if self.partition:
            self.spark.catalog.recoverPartitions(self.name)
        if not self.spark.table(self.name).isEmpty():
            self._refuse_new_types(
                self.spark.read.parquet(self.path).schema, self._declared
            )
        self.add_columns(self._declared)

    def _refuse_new_types(
        self, existing_schema: StructType, new_schema: StructType
    ) -> None:
        for field in new_schema.toNullable():
            if (
                field.name in existing_schema.names
                and existing_schema[field.name].dataType != field.dataType
            ):
                old_type = existing_schema[field.name].dataType.simpleString()
                new_type = field.dataType.simpleString()
                raise ValueError(
                    f"{self.name}.{field.name} is stored as {old_type} and cannot become {new_type}"
                )

    def add_columns(self, columns: StructType | str) -> None:
        """Add missing columns without rewriting data; they are null in existing rows. Type changes are rejected."""
        new_schema = (
            StructType.fromDDL(columns) if isinstance(columns, str) else columns
        )
        existing_schema = self.spark.table(self.name).schema
        self._refuse_new_types(existing_schema, new_schema)
        missing_fields = StructType(
            [
                field
                for field in new_schema.toNullable()
                if field.name not in existing_schema.names
            ]
        )
        if missing_fields.names:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({missing_fields.toDDL()})"
            )

    def read(self) -> DataFrame:
        """Read the table with its declared columns first, in declaration order."""
        df = self.spark.table(self.name)
        return df.select(*dict.fromkeys([*self._declared.names, *df.columns]))

    def select(self, keys: KeySet, key_col: str | None = None) -> DataFrame:
        """Return rows matching `keys` on `key_col` (default `keys.column`), skipping files that cannot match."""
        return keys.select(
            self._filters.narrow(self.read(), keys.keys, key_col or keys.column),
            key_col,
        )

    def _near(self, existing_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Prune files with Bloom filters where possible, returning a superset of the rows that match `keys_df`."""
        lookup_col = next(
            (name for name in self._lookups if name in keys_df.columns), None
        )
        return (
            self._filters.narrow(existing_df, keys_df.select(lookup_col), lookup_col)
            if lookup_col
            else existing_df
        )

    def partitions(self) -> set[Partition]:
        """Return the partition values (dates or buckets) registered in the catalog."""
        parse = (
            date.fromisoformat
            if self._declared[self.partition].dataType == DateType()
            else int
        )
        return {
            parse(row.partition.split("=")[1])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def is_new(self) -> bool:
        """Return True if no data has been written yet. An initial load has no rows to preserve or merge with."""
        return not (
            self.partitions()
            if self.partition
            else self.spark.table(self.name).inputFiles()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating."""
        self._write(self.conform(df), overwrite=False)

    def append_wider(self, df: DataFrame) -> None:
        """Append rows, evolving the table schema to include any new columns."""
        self.add_columns(df.schema)
        self.append(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, which may be derived from this table."""
        if self.is_new():
            self.append(df)
        else:
            self._rewrite(self.conform(df), self.partitions() if self.partition else ())

    def replace_dates(
        self,
        df: DataFrame,
        days: DateRange,
        gathered: bool = False,
        tally: WriteMetrics | None = None,
    ) -> None:
        """Overwrite only the date partitions in `days`, dropping those that have no rows in `df`.

        Set `gathered` to skip the shuffle if `df` is already partitioned by date. `tally` collects write metrics.
        """
        error_message = f"Rows for {self.name} lie outside {days.first} to {days.last}"
        validated_date = when(
            days.covers(self.partition), col(self.partition)
        ).otherwise(raise_error(error_message))
        df = self.conform(df).withColumn(self.partition, validated_date)
        self._publish(
            df, [day for day in self.partitions() if day in days], gathered, tally
        )

    def insert_missing(self, df: DataFrame) -> None:
        """Insert rows whose key is not already in the table. A row's key must determine its partition."""
        if self.is_new():
            self.append(df)
            return
        df, existing_df = self.conform(df), self.read()
        if self.partition:
            df = materialize(df)
            existing_df = existing_df.where(
                col(self.partition).isin(self._partitions_of(df))
            )
        else:
            existing_df = self._near(existing_df, df.select(*self.key))
        missing_df = null_safe_filter_join(df, existing_df, self.key, "left_anti")
        if not missing_df.isEmpty():
            self._write(missing_df, overwrite=False)

    def upsert(
        self,
        df: DataFrame,
        newest: Sequence[str] = (),
        matched_df: DataFrame | None = None,
    ) -> None:
        """Upsert `df`, which must have one row per key. With `newest`, keep the latest row by those columns.

        Unchanged rows are skipped, so reloading a full feed rewrites only the date partitions that
        changed. A caller that has already read the existing rows for all of these keys can pass
        them as `matched_df` to avoid another table scan.
        """
        if self.is_new():
            self.append(df)
            return
        df = materialize(self.conform(df))
        existing_df = self.read()
        if matched_df is None:
            existing_df, _ = self._narrowed(existing_df, df, df.select(*self.key))
            matched_df = null_safe_filter_join(existing_df, df, self.key, "left_semi")
        latest_df = (
            latest_per_key(df.unionByName(matched_df), self.key, newest)
            if newest
            else df
        )
        changed_df = materialize(
            null_safe_filter_join(latest_df, matched_df, df.columns, "left_anti")
        )
        if not changed_df.isEmpty():
            merge_keys = dict.fromkeys(filter(None, (*self.key, self.partition)))
            self._merge_into(
                existing_df,
                changed_df,
                null_safe_filter_join(
                    matched_df, changed_df, self.key, "left_semi"
                ).select(*merge_keys),
            )

    def merge(self, df: DataFrame, replacing: DataFrame) -> None:
        """Delete existing rows that match `replacing` on all of its columns, and insert `df`."""
        if self.is_new():
            self.append(df)
        else:
            self._merge_into(self.read(), df, replacing)

    def sync(self, df: DataFrame) -> None:
        """Sync the table to the full snapshot `df` (one row per key), rewriting only the partitions that changed."""
        if self.is_new():
            self.append(df)
            return
        df = materialize(self.conform(df))
        if changed_partitions := self._partitions_of(unmatched(df, self.read())):
            self._rewrite(
                df.where(col(self.partition).isin(changed_partitions)),
                changed_partitions,
            )

    def gather_small_files(self) -> None:
        """Compact an unpartitioned table if appends have left too many small files."""
        n_bytes = get_size_bytes(self.spark, self.path)
        df = self.spark.table(self.name)
        if len(df.inputFiles()) > _MAX_SMALL_FILES + n_bytes // _SMALL_FILE_BYTES:
            self.replace(df.repartition(1 + n_bytes // _GATHERED_FILE_BYTES))

    def _narrowed(
        self, existing_df: DataFrame, df: DataFrame, replacing: DataFrame
    ) -> tuple[DataFrame, list[Partition]]:
        """Return `existing_df` pruned to the partitions with inserts or deletes, along with those partition values.

        If `replacing` includes the partition column, no table scan is needed to find them.
        """
        if not self.partition:
            return existing_df, []
        if self.partition not in replacing.columns:
            replacing = null_safe_filter_join(
                self._near(existing_df, replacing),
                replacing,
                replacing.columns,
                "left_semi",
            )
        affected_partitions = self._partitions_of(
            df.select(self.partition).union(replacing.select(self.partition))
        )
        return (
            existing_df.where(col(self.partition).isin(affected_partitions)),
            affected_partitions,
        )

    def _merge_into(
        self, existing_df: DataFrame, df: DataFrame, replacing: DataFrame
    ) -> None:
        df = self.conform(df)
        existing_df, affected_partitions = self._narrowed(existing_df, df, replacing)
        if affected_partitions or not self.partition:
            self._rewrite(
                df.unionByName(
                    null_safe_filter_join(
                        existing_df, replacing, replacing.columns, "left_anti"
                    )
                ),
                affected_partitions,
            )

    def _rewrite(
        self, df: DataFrame, affected_partitions: Collection[Partition]
    ) -> None:
        """Overwrite via a staging folder, since the files being replaced may hold the only copy of the rows.

        The rows are fully staged in the mart and marked ready first, so an interrupted copy loses no data.
        """
        staging_folder = ManagedFolder(self.spark, self._pending)
        df.write.parquet(f"{staging_folder.path}/rows")
        ready_marker = ManagedFolder(self.spark, f"{staging_folder.path}/ready")
        self._publish(self._saved_rows(staging_folder.path), affected_partitions)
        ready_marker.remove()
        staging_folder.remove()

    def finish_stopped_rewrite(self) -> None:
        """Publish rows staged by an interrupted job. The staging folder is kept and marked as finished."""
        for staging_path in list_children(self.spark, self._pending):
            if any(list_children(self.spark, f"{staging_path}/ready")) and not exists(
                self.spark, f"{staging_path}/finished"
            ):
                self.spark.catalog.refreshTable(self.name)
                staged_df = self._saved_rows(staging_path)
                _, affected_partitions = self._narrowed(
                    self.read(), staged_df, staged_df.select(*self.key)
                )
                self._publish(staged_df, affected_partitions)
                make_folder(self.spark, f"{staging_path}/finished")

    def _saved_rows(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.spark.table(self.name).schema).parquet(
            f"{folder}/rows"
        )

    def _publish(
        self,
        df: DataFrame,
        affected_partitions: Collection[Partition],
        gathered: bool = False,
        tally: WriteMetrics | None = None,
    ) -> None:
        """Overwrite with `df`, then drop any affected partition that still has its old files.

        The cleanup is needed because dynamic partition overwrite skips partitions that receive no rows.
        """
        old_file_by_partition = {
            value: next(
                list_children(self.spark, f"{self.path}/{self.partition}={value}"), None
            )
            for value in affected_partitions
        }
        self._write(df, overwrite=True, gathered=gathered, tally=tally)
        null_literals = ", ".join(["NULL"] * (len(df.columns) - 1))
        for value, old_file in old_file_by_partition.items():
            if old_file and exists(self.spark, old_file):
                partition_spec = f"PARTITION ({self.partition} = '{value}')"
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name} {partition_spec} SELECT {null_literals} WHERE false"
                )
                self.spark.sql(
                    f"ALTER TABLE {self.name} DROP IF EXISTS {partition_spec}"
                )

    def _write(
        self,
        df: DataFrame,
        overwrite: bool,
        gathered: bool = False,
        tally: WriteMetrics | None = None,
    ) -> None:
        if self.partition and not gathered:
            df = rebalance_by_date(df, self.partition)
        if self._order:
            df = df.sortWithinPartitions(*filter(None, (self.partition, *self._order)))
        with (
            temporary_conf_default(self.spark, *_ADVISORY_PARTITION_SIZE)
            if gathered
            else nullcontext()
        ):
            (tally.watch(df) if tally else df).write.insertInto(self.name, overwrite)
        self.spark.catalog.refreshTable(self.name)
        if self._lookups:
            self._filters.update(self.read())

    def _partitions_of(self, df: DataFrame) -> list[Partition]:
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast `df` to the table schema. A null in a required column fails at write time."""
        input_cols = set(df.columns)
        missing_cols = [name for name in self._declared.names if name not in input_cols]
        if missing_cols:
            raise ValueError(
                f"Rows for {self.name} lack the columns {', '.join(missing_cols)}"
            )

        required_cols = {field.name for field in self._declared if not field.nullable}

        def build_column_expr(field: StructField) -> str:
            quoted_name = "`" + field.name.replace("`", "``") + "`"
            expr = f"CAST({quoted_name if field.name in input_cols else 'NULL'} AS {field.dataType.simpleString()})"
            if field.name in required_cols:
                expr = f"coalesce({expr}, raise_error({_sql_string_literal(f'{self.name}.{field.name} must not be null')}))"
            return f"{expr} AS {quoted_name}"

        return df.selectExpr(
            *map(build_column_expr, self.spark.table(self.name).schema)
        )
