"""Readers for the lender's raw feeds. Each is a Parquet file, folder or catalog table with a declared schema."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ratelock.session import configure_session
from ratelock.sources.files import exists, get_size_bytes

CATALOG_PREFIX = "catalog:"

SCHEMAS = {
    "rate_locks": """
        lock_id string, loan_id string, status string, channel string, product string, purpose string,
        coupon_bucket string, hedge_coupon_bucket string, occupancy string, lock_ts timestamp,
        expire_ts timestamp, original_upb decimal(18,2), note_rate decimal(8,5),
        lock_net_price decimal(12,6), borrower_buy_price decimal(12,6),
        planned_lo_comp_pts decimal(12,6), planned_orig_cost_pts decimal(12,6)""",
    "lock_status_hist": """
        change_seq bigint, lock_id string, status_ts timestamp, ingested_ts timestamp, status string,
        upb decimal(18,2), net_price_current decimal(12,6), lock_net_price decimal(12,6),
        borrower_buy_price decimal(12,6), days_to_expire int""",
    "lock_events": """
        event_id string, lock_id string, loan_id string, event_type string, event_ts timestamp,
        ingested_ts timestamp, prior_lock_id string, channel string, product string, purpose string,
        coupon_bucket string, status string, upb decimal(18,2), note_rate decimal(8,5),
        lock_net_price decimal(12,6), borrower_buy_price decimal(12,6), net_price_current decimal(12,6),
        extension_days int, fee_policy_usd decimal(18,2), fee_charged_usd decimal(18,2),
        expected_fund_ts timestamp, facility_code string, event_reason string""",
    "funded_loans": """
        loan_id string, lock_id string, fund_ts timestamp, funded_upb decimal(18,2),
        note_rate decimal(8,5), facility_code string""",
    "warehouse_draws": """
        draw_id string, loan_id string, facility_code string, fund_date date, repay_date date,
        draw_upb decimal(18,2), warehouse_rate decimal(8,6), committed_capacity decimal(18,2),
        advance_rate decimal(8,4), spread_bps decimal(8,2)""",
    "loan_sales": """
        sale_id string, loan_id string, sale_date date, advice_ts timestamp, investor_code string,
        route_code string, sold_upb decimal(18,2), sale_price_pts decimal(12,6), srp_pts decimal(12,6),
        llpa_pts decimal(12,6), gfee_pts decimal(12,6), msr_fv_pts decimal(12,6),
        file_fee_usd decimal(18,2), pairoff_pnl_usd decimal(18,2), servicing_retained boolean""",
    "best_ex_quotes": """
        loan_id string, route_code string, quote_ts timestamp, net_price_pts decimal(12,6),
        includes_msr boolean""",
    "loan_eligibility": """
        loan_id string, lock_id string, event_type string, as_of_ts timestamp, occupancy string,
        property_type string, note_structure string, property_state string, units int, fico int,
        ltv decimal(8,4), cltv decimal(8,4), dti decimal(8,4), jumbo_flag boolean, mi_flag boolean,
        first_time_homebuyer boolean, llpa_pts decimal(12,6)""",
    "hedge_trades": """
        trade_id string, trade_ts timestamp, coupon_bucket string, settle_month string, side string,
        notional decimal(18,2), price_pts decimal(12,6), pairoff_ts timestamp,
        pairoff_price_pts decimal(12,6)""",
    "tba_marks": """
        coupon_bucket string, mark_ts timestamp, tba_price_pts decimal(12,6),
        tba_eff_duration decimal(8,4), settle_month string, mark_source string""",
    "pt_grids": """
        as_of_date date, status string, channel string, purpose string, product string,
        rate_itm_bucket string, n_locks bigint, pt_forecast decimal(8,6), eff_duration decimal(8,4)""",
    "landed_files": "file_name string, line_no bigint, feed string, landed_ts timestamp, line_text string",
    "rate_sheets": """
        sheet_id bigint, channel string, product string, published_ts timestamp, net_price_pts decimal(12,6),
        borrower_buy_price decimal(12,6), rival_buy_price decimal(12,6)""",
    "sheet_views": """
        view_id bigint, application_no bigint, viewed_ts timestamp, channel string, product string,
        upb decimal(18,2), lock_id string""",
    "loan_costs": "posting_id bigint, loan_id string, posted_ts timestamp, cost_type string, amount_usd decimal(18,2)",
}


class MissingInputError(FileNotFoundError):
    """Raised when a job cannot start because a required input is missing."""


def _feed_property(name: str, doc: str) -> property:
    return property(lambda feeds: feeds.read(name), doc=doc)


def _enforce_feed_schema(name: str, df: DataFrame) -> DataFrame:
    """Validate and select the feed's columns. Type mismatches raise, since a cast could silently round amounts."""
    expected = StructType.fromDDL(SCHEMAS[name])
    actual = {column.lower(): dtype for column, dtype in df.dtypes}
    mismatched = [
        field.simpleString()
        for field in expected
        if actual.get(field.name) != field.dataType.simpleString()
    ]
    if mismatched:
        raise ValueError(
            f"The table for {name} needs the columns {', '.join(mismatched)}"
        )
    return df.select(*expected.names)


class Feeds:
    """Reader for the feeds stored at `<folder>/<name>.parquet`.

    Pass `catalog:<namespace>` as the folder to read the tables `<namespace>.<name>` instead. Bucketing metadata is
    only available through the catalog; with it, history bucketed by `lock_id` needs no shuffle to build the book.
    """

    locks = _feed_property("rate_locks", "The loan system's current row per lock.")
    events = _feed_property(
        "lock_events", "The lock desk's log, one row per delivery of an event."
    )
    fundings = _feed_property("funded_loans", "Funded loans; rows may repeat.")
    draws = _feed_property("warehouse_draws", "One row per draw on a credit line.")
    advices = _feed_property(
        "loan_sales", "Investors' purchase advices and their corrections."
    )
    quotes = _feed_property(
        "best_ex_quotes", "Bids per loan, delivery route and time; rows may repeat."
    )
    eligibility = _feed_property(
        "loan_eligibility", "Credit and collateral facts at lock, funding and sale."
    )
    trades = _feed_property("hedge_trades", "One row per hedge lot.")
    marks = _feed_property("tba_marks", "Market prices per coupon; rows may repeat.")
    grids = _feed_property(
        "pt_grids", "The dated pull-through grids that the desk loaded."
    )
    landed = _feed_property(
        "landed_files", "The text lines of the files in the landing folder."
    )
    sheets = _feed_property(
        "rate_sheets", "Published prices per channel and product; rows may repeat."
    )
    sheet_views = _feed_property(
        "sheet_views", "Every pricing of an application on a sheet; rows may repeat."
    )
    costs = _feed_property(
        "loan_costs", "The cost ledger's postings to loans; rows may repeat."
    )

    def __init__(
        self, spark: SparkSession, folder: str, known_before: datetime | None = None
    ) -> None:
        self.spark = configure_session(spark)
        self.known_before = known_before and known_before.astimezone(UTC)
        self.folder = str(folder).rstrip("/")
        self._in_catalog = self.folder.startswith(CATALOG_PREFIX)

    def as_known_before(self, cutoff: datetime) -> Feeds:
        """Return a point-in-time view of the feeds that excludes history ingested at or after `cutoff`."""
        return Feeds(self.spark, self.folder, cutoff)

    def known(self, history: DataFrame) -> DataFrame:
        """Filter `history` to rows ingested before `known_before`, if set."""
        return (
            history.where(col("ingested_ts") < self.known_before)
            if self.known_before
            else history
        )

    @property
    def history(self) -> DataFrame:
        """Lock change and repricing history; may contain duplicates."""
        return self.known(self.read("lock_status_hist"))

    def _table(self, name: str) -> str:
        return f"{self.folder.removeprefix(CATALOG_PREFIX)}.{name}"

    def _parquet_location(self, name: str) -> str | None:
        if not self._in_catalog:
            return f"{self.folder}/{name}.parquet"
        description = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": self._table(name)}
        )
        metadata = {row.col_name: row.data_type for row in description.collect()}
        return (
            metadata["Location"]
            if metadata.get("Provider", "").lower() == "parquet"
            else None
        )

    def path(self, name: str) -> str:
        """Return the location of a feed's Parquet files. Raise `ValueError` for views and non-Parquet tables."""
        if location := self._parquet_location(name):
            return location
        raise ValueError(
            f"{self._table(name)} must be a Parquet table for a job that follows its files"
        )

    def stored_bytes(self, name: str) -> int:
        """Return the size of a feed's Parquet files in bytes, or 0 for views and non-Parquet tables."""
        location = self._parquet_location(name)
        return get_size_bytes(self.spark, location) if location else 0

    def has(self, name: str) -> bool:
        """Return whether a feed exists."""
        if self._in_catalog:
            return self.spark.catalog.tableExists(self._table(name))
        return exists(self.spark, self.path(name))

    def require(self, *names: str) -> None:
        """Fail fast if any of the given feeds are missing, listing them all in a `MissingInputError`."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingInputError(
                f"Missing input under {self.folder}: {', '.join(missing)}"
            )

    def read(self, name: str) -> DataFrame:
        """Read a feed's current contents as a batch DataFrame."""
        self.require(name)
        if self._in_catalog:
            # Refresh Spark's cached file listing, since external writers append to the feeds.
            self.spark.catalog.refreshTable(self._table(name))
            return _enforce_feed_schema(name, self.spark.table(self._table(name)))
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a feed as a streaming DataFrame that picks up files as they arrive."""
        self.require(name)
        reader = self.spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if self._in_catalog:
            return _enforce_feed_schema(name, reader.table(self._table(name)))
        # The braces turn the path into a glob, which lets the streaming file source accept a single file too.
        return reader.schema(SCHEMAS[name]).parquet(self.path(f"{{{name}}}"))
