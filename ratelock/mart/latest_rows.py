"""A keyed merge-on-read table, backed by two regular tables so that updates write only the changed rows.

`<name>_compacted` is the base table. `<name>_changes` is a log of later upserts and tombstones, numbered by batch.
The view `<name>` returns the latest rows for each key. Applying the change log is idempotent, so compaction can
safely be interrupted between merging the log and truncating it.
"""

from __future__ import annotations

from dataclasses import replace
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ratelock.operators.skew import KeySet, unmatched
from ratelock.sources.files import materialize, get_size_bytes

if TYPE_CHECKING:
    from ratelock.mart.store import Mart, Table

# Compact once the change log exceeds this fraction of the base table's size, which bounds write amplification.
_MAX_CHANGE_SHARE = 0.25
_MIN_COMPACTED_BYTES = 4 * 2**20

_LATEST_ROWS_SQL = """
SELECT {columns} FROM {{compacted}} LEFT ANTI JOIN {{changes}} USING ({key})
UNION ALL
SELECT {columns}
FROM (SELECT *, rank() OVER (PARTITION BY {key} ORDER BY batch_no DESC) AS age FROM {{changes}})
WHERE age = 1 AND NOT is_removed
"""


def compacted_table(definition: Table) -> Table:
    """Return the definition of the base table that holds a merge-on-read table as of its last compaction."""
    return replace(
        definition,
        namespace="raw",
        name=f"{definition.name}_compacted",
        by_changes=False,
    )


class LatestRows:
    """A handle to a merge-on-read table, updated by its first key column.

    Rows that share a key, such as the versions of a loan, are replaced together.
    """

    def __init__(self, mart: Mart, definition: Table) -> None:
        self._key = definition.key[0]
        schema = StructType.fromDDL(definition.columns)
        changes_ddl = f"{schema.toNullable().toDDL()}, batch_no bigint not null, is_removed boolean not null"
        self.spark = mart.spark
        self._columns = schema.names
        self.name = f"{mart.namespace(definition.namespace)}.{definition.name}"
        compacted = compacted_table(definition)
        self.compacted = mart.open(compacted)
        self.changes = mart.open(
            replace(
                compacted,
                name=f"{definition.name}_changes",
                columns=changes_ddl,
                partition=None,
            )
        )
        self._query = _LATEST_ROWS_SQL.format(
            columns=", ".join(schema.names), key=self._key
        )
        view_sql = self._query.format(
            compacted=self.compacted.name, changes=self.changes.name
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {view_sql}")

    def finish_stopped_rewrite(self) -> None:
        """Complete any rewrite left pending by an interrupted compaction."""
        self.compacted.finish_stopped_rewrite()
        self.changes.finish_stopped_rewrite()

    def is_new(self) -> bool:
        """Return True if no data has been written yet."""
        return self.compacted.is_new() and self.changes.is_new()

    def _latest(self, compacted: DataFrame, changes: DataFrame) -> DataFrame:
        return (
            compacted
            if self.changes.is_new()
            else self.spark.sql(self._query, compacted=compacted, changes=changes)
        )

    def read(self) -> DataFrame:
        """Return the latest rows for each key, excluding deleted keys."""
        return self._latest(self.compacted.read(), self.changes.read())

    def select(self, keys: KeySet) -> DataFrame:
        """Return the latest rows matching `keys`, which may refer to any column."""
        # Non-key lookups need the full change log: a change supersedes older rows even if it no longer matches.
        changes_df = (
            self.changes.select(keys)
            if keys.column == self._key
            else self.changes.read()
        )
        return keys.select(self._latest(self.compacted.select(keys), changes_df))

    def put(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Upsert `df` by key and delete any keys in `replacing` that are absent from `df`."""
        if self.is_new():
            self.compacted.append(df)
            return
        batch_df = df.select(*self._columns, lit(False).alias("is_removed"))
        if replacing is not None:
            batch_df = batch_df.join(
                replacing.select(self._key).distinct(), self._key, "full"
            ).fillna({"is_removed": True})
        batch_no = 1 + (self.changes.read().agg(F.max("batch_no")).first()[0] or 0)
        # Keep each key's rows in one file so that a partially written batch is still atomic per key.
        self.changes.append(
            batch_df.withColumn("batch_no", lit(batch_no)).repartition(self._key)
        )

        changes_bytes, compacted_bytes = (
            get_size_bytes(self.spark, table.path)
            for table in (self.changes, self.compacted)
        )
        if changes_bytes > max(
            _MAX_CHANGE_SHARE * compacted_bytes, _MIN_COMPACTED_BYTES
        ):
            self.compact()
        else:
            self.changes.gather_small_files()

    def sync(self, df: DataFrame) -> None:
        """Sync the table to the full snapshot `df`, writing only the keys that changed."""
        if self.is_new():
            self.put(df)
        else:
            self.put_differing(materialize(self.compacted.conform(df)), self.read())

    def put_differing(self, df: DataFrame, existing_df: DataFrame) -> None:
        """Replace the stored rows in `existing_df` with `df`, writing only the keys whose rows differ."""
        changed_keys = KeySet(
            self._key, unmatched(self.compacted.conform(df), existing_df)
        )
        if not changed_keys.keys.isEmpty():
            self.put(changed_keys.select(df), replacing=changed_keys.keys)

    def compact(self) -> None:
        """Merge the change log into the base table, then truncate the log."""
        self.compacted.replace(self.read())
        self.changes.replace(self.changes.read().limit(0))
