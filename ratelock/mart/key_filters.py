"""Per-file Bloom filters that let small key lookups skip most files.

Files are immutable, so filters never go stale. A file without a filter is always read, so filters can safely be
lost, built late or disabled. They are split-block Bloom filters stored as table rows: a key hashes to one block of
eight words and sets two bits in each, so building is an aggregation and probing is an equi-join. Each file has
2^`level` blocks, or 4 to 8 bytes per key, for a false positive rate of about 1 in 200,000.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    lit,
    log2,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ratelock.operators.skew import KeySet, broadcast_if_small
from ratelock.sources.files import (
    FILE_METADATA_COLUMNS,
    file_metadata_exprs,
    file_id,
    list_files,
    materialize,
    read_files,
    get_size_bytes,
)

if TYPE_CHECKING:
    from ratelock.mart.store import Mart, StoredTable

_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
_KEYS_PER_BLOCK = 16

_FILES_SCHEMA = "file_id bigint, n_rows bigint, level int"
_BLOCK_ORDER = ("key_column", "level", "block_no")
_BLOCKS_SCHEMA = (
    "key_column string, level int, block_no bigint, file_id bigint, "
    + ", ".join(f"{w} bigint" for w in _WORD_COLUMNS)
)

# Every key is probed against every file. Reading one row costs roughly this many probes.
_PROBES_PER_ROW = 10

# Push down up to this many block numbers as an IN predicate so that Parquet skips the other blocks.
_MAX_NAMED_BLOCKS = 1_000


def _block_and_bits(key_col: str) -> dict[str, Column]:
    one = lit(1).cast("long")
    hashes = [xxhash64(lit(seed), key_col) for seed in (1, 2)]

    def build_word_mask(index: int) -> Column:
        bit_masks = [
            call_function("shiftleft", one, shiftright(h, 6 * index).bitwiseAND(63))
            for h in hashes
        ]
        return reduce(Column.bitwiseOR, bit_masks)

    block_no = pmod(xxhash64(key_col), call_function("shiftleft", one, col("level")))
    return {"block_no": block_no} | {
        word: build_word_mask(index) for index, word in enumerate(_WORD_COLUMNS)
    }


class KeyFilters:
    """Bloom filters on `columns` of the Parquet files in `folder`, stored in the mart under `name`.

    Folders below the mart's `min_filtered_bytes` are not indexed, since a full scan is faster than probing.
    """

    def __init__(
        self, mart: Mart, name: str, folder: str, columns: Sequence[str]
    ) -> None:
        self._mart = mart
        self._name = name
        self._folder = folder
        self._columns = columns

    def _is_worthwhile(self) -> bool:
        mart = self._mart
        return (
            bool(self._columns)
            and get_size_bytes(mart.spark, self._folder)
            > mart.layout.min_filtered_bytes
        )

    def _tables(self) -> tuple[StoredTable, StoredTable]:
        files_table = self._mart.working_table(
            f"filtered_files_of_{self._name}", _FILES_SCHEMA
        )
        return files_table, self._mart.working_table(
            f"key_filters_of_{self._name}", _BLOCKS_SCHEMA, order=_BLOCK_ORDER
        )

    def _files_except(
        self, df: DataFrame, excluded_df: DataFrame, *extra_cols: Column
    ) -> DataFrame:
        remaining_df = list_files(self._mart.spark, self._folder).join(
            excluded_df, "file_id", "left_anti"
        )
        return read_files(
            df,
            self._folder,
            [file.path for file in remaining_df.collect()],
            *extra_cols,
        )

    def update(self, df: DataFrame) -> None:
        """Build filters for unindexed files, reading only their key columns. `df` is the folder's data."""
        if not self._is_worthwhile():
            return
        files_table, blocks_table = self._tables()
        unindexed_df = self._files_except(
            df, files_table.read(), *file_metadata_exprs()
        )
        if not unindexed_df.inputFiles():
            return
        level = greatest(ceil(log2(count("*") / _KEYS_PER_BLOCK)), lit(0)).cast("int")
        counts_df = unindexed_df.groupBy(*FILE_METADATA_COLUMNS).agg(
            count("*").alias("n_rows"), level.alias("level")
        )
        file_stats_df = materialize(
            counts_df.select("file_path", file_id(), "n_rows", "level")
        )
        blocks_table.append(
            unindexed_df.unpivot("file_path", list(self._columns), "key_column", "key")
            .dropna()
            .join(broadcast_if_small(file_stats_df), "file_path")
            .withColumns(_block_and_bits("key"))
            .groupBy(*_BLOCK_ORDER, "file_id")
            .agg(*[bit_or(word).alias(word) for word in _WORD_COLUMNS])
        )
        # Commit the filters only after all blocks are written: a partial filter would cause false negatives.
        files_table.append(file_stats_df)
        self._forget_replaced_files(files_table, blocks_table)
        files_table.gather_small_files()
        blocks_table.gather_small_files()

    def _forget_replaced_files(
        self, files_table: StoredTable, blocks_table: StoredTable
    ) -> None:
        indexed_df = files_table.read().join(
            list_files(self._mart.spark, self._folder), "file_id", "left"
        )
        (net_stale_rows,) = indexed_df.agg(
            F.sum(when(isnull("path"), 1).otherwise(-1) * col("n_rows"))
        ).first()
        if (net_stale_rows or 0) > 0:
            files_table.replace(indexed_df.dropna())
            blocks_table.replace(
                blocks_table.read().join(files_table.read(), "file_id", "left_semi")
            )

    def narrow(self, df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
        """Return the folder's data `df`, skipping files whose filter on `key_col` matches no key in `keys_df`."""
        if key_col not in self._columns or not self._is_worthwhile():
            return df
        files_df, blocks_df = (table.read() for table in self._tables())
        keys_df = KeySet("key", keys_df.toDF("key")).keys
        levels, n_files, n_rows = files_df.agg(
            collect_set("level"), count("*"), F.sum("n_rows")
        ).first()
        n_keys = keys_df.count()
        if not n_keys:
            return df.limit(0)
        if not n_files or n_keys * n_files > _PROBES_PER_ROW * n_rows:
            return df

        probes_df = keys_df.withColumn("level", explode(lit(levels))).withColumns(
            _block_and_bits("key")
        )
        blocks_df = blocks_df.where(col("key_column") == key_col)
        if n_keys * len(levels) <= _MAX_NAMED_BLOCKS:
            blocks_df = blocks_df.where(
                col("block_no").isin(
                    sorted({probe.block_no for probe in probes_df.collect()})
                )
            )
        masks_df = broadcast_if_small(
            probes_df.select("level", "block_no", struct(*_WORD_COLUMNS).alias("bits")),
            len(levels),
        )
        word_matches = [
            col(word).bitwiseAND(col("bits")[word]) == col("bits")[word]
            for word in _WORD_COLUMNS
        ]
        hits_df = blocks_df.join(masks_df, ["level", "block_no"]).where(
            reduce(Column.__and__, word_matches)
        )
        skipped_files_df = files_df.join(
            hits_df.select("file_id").distinct(), "file_id", "left_anti"
        )
        return self._files_except(df, skipped_files_df)
