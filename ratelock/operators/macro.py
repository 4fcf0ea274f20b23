"""Parse raw market rate pulls into observations and interpolate them to daily values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    datediff,
    get,
    lead,
    lit,
    posexplode,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DateType, DoubleType

from ratelock.functions.nulls import null_to_false
from ratelock.functions.text import parse_as, pushdown_barrier
from ratelock.operators.timeline import explode_range, latest_per_key
from ratelock.sources.landing import (
    LINE_ORDER,
    filter_accepted,
    to_records,
    deduplicate_lines,
)

MACRO_FEED = "macro"

# Sort order for deduplicating entries with the same series and date; the last entry is kept.
ENTRY_ORDER = ("pulled_ts", "file_name", "line_no", "entry_no")

# The series that the desk monitors: ten-year yield, overnight rate and thirty-year mortgage rate.
DESK_SERIES = {"dgs10": "DGS10", "sofr": "SOFR", "pmms_30": "MORTGAGE30US"}

_PULL_SCHEMA = """struct<
    series_id: variant, native_frequency: string, interpolate_daily: boolean,
    observations: array<struct<date: string, value: string>>>"""


def parse_pulls(lines: DataFrame) -> DataFrame:
    """Parse each raw response into a row, with a `reject_reason` for invalid JSON, `series_id` or `observations`."""
    # The parser stops after one JSON value. Wrap the line in an array to detect trailing content.
    json_array = try_parse_json(concat(lit("["), "line_text", lit(",null]")))
    values = try_variant_get(json_array, "$", f"array<{_PULL_SCHEMA}>")
    pull = when(size("values") == 2, get("values", 0))
    reject_reason = (
        when(pull.isNull(), "not a complete JSON object")
        .when(
            ~null_to_false(schema_of_variant(pull["series_id"]) == "STRING"),
            "no series_id",
        )
        .when(pull["observations"].isNull(), "no observations")
    )
    return to_records(
        deduplicate_lines(lines.where(col("feed") == MACRO_FEED)).select(
            "*", pushdown_barrier(values.alias("values"))
        ),
        reject_reason,
        pull["series_id"].try_cast("string").alias("series_id"),
        *[
            pull[name].alias(name)
            for name in ("native_frequency", "interpolate_daily", "observations")
        ],
    )


def latest_series(pulls: DataFrame) -> DataFrame:
    """Return each series' frequency and interpolation flag from its latest accepted response."""
    return latest_per_key(
        filter_accepted(pulls).drop("observations"), ["series_id"], LINE_ORDER
    )


def latest_observations(pulls: DataFrame) -> DataFrame:
    """Return the most recently pulled observation per series and date. Missing values are kept and flagged."""
    entries = (
        filter_accepted(pulls)
        .select(
            "series_id",
            *LINE_ORDER,
            posexplode("observations").alias("entry_no", "entry"),
        )
        .withColumnRenamed("landed_ts", "pulled_ts")
        .select(
            "series_id",
            parse_as(col("entry.date"), DateType()).alias("obs_date"),
            *ENTRY_ORDER,
            parse_as(col("entry.value"), DoubleType()).alias("obs_value"),
        )
        .where(col("obs_date").isNotNull())
    )
    return latest_per_key(entries, ["series_id", "obs_date"], ENTRY_ORDER).withColumn(
        "is_missing", col("obs_value").isNull()
    )


def daily_series(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Linearly interpolate daily values between consecutive observations.

    Values are never extrapolated, and a series without `interpolate_daily` keeps only its observed dates.
    """
    by_date = Window.partitionBy("series_id").orderBy("obs_date")
    obs_date = col("obs_date")
    calendar_date = col("calendar_date")
    end_date = coalesce(when(col("interpolate_daily"), col("next_date") - 1), obs_date)
    is_observed = calendar_date == obs_date
    value_delta = (
        (col("next_value") - col("obs_value"))
        * datediff(calendar_date, obs_date)
        / datediff("next_date", obs_date)
    )
    return (
        observations.where(~col("is_missing"))
        .withColumns(
            {
                "next_date": lead(obs_date).over(by_date),
                "next_value": lead("obs_value").over(by_date),
            }
        )
        .join(
            series.select("series_id", "native_frequency", "interpolate_daily"),
            "series_id",
            "left",
        )
        .withColumn("calendar_date", explode_range(obs_date, end_date))
        .select(
            "series_id",
            "calendar_date",
            (col("obs_value") + when(is_observed, 0.0).otherwise(value_delta)).alias(
                "daily_value"
            ),
            is_observed.alias("is_observed"),
            (~is_observed).alias("is_interpolated"),
            obs_date.alias("prev_obs_date"),
            when(is_observed, obs_date)
            .otherwise(col("next_date"))
            .alias("next_obs_date"),
            "native_frequency",
        )
    )


def covered_days(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Return each distinct `calendar_date` that `daily_series` would produce, without interpolating."""
    flags = series.select("series_id", "interpolate_daily")
    non_interpolated_date = when(
        ~null_to_false(col("interpolate_daily")), col("obs_date")
    )
    date_ranges = (
        observations.where(~col("is_missing"))
        .join(flags, "series_id", "left")
        .groupBy("series_id", non_interpolated_date)
        .agg(F.min("obs_date").alias("first"), F.max("obs_date").alias("last"))
        .select("first", "last")
    )
    return (
        date_ranges.distinct()
        .select(explode_range(col("first"), col("last")).alias("calendar_date"))
        .distinct()
    )


def desk_rates(daily_values: DataFrame) -> DataFrame:
    """Pivot `DESK_SERIES` to one row per day and add the mortgage spread over the ten-year yield."""
    series_id = col("series_id")
    rates = [
        F.max(when(series_id == code, col("daily_value"))).alias(name)
        for name, code in DESK_SERIES.items()
    ]
    uses_interpolation = bool_or(
        series_id.isin(*DESK_SERIES.values()) & col("is_interpolated")
    )
    return (
        daily_values.groupBy("calendar_date")
        .agg(*rates, uses_interpolation.alias("uses_interpolation"))
        .select(
            "calendar_date",
            *DESK_SERIES,
            (col("pmms_30") - col("dgs10")).alias("pmms30_minus_dgs10"),
            "uses_interpolation",
        )
    )


def with_desk_rates(df: DataFrame, rates: DataFrame, date_column: str) -> DataFrame:
    """Add the `desk_rates` for each row's date. For reporting only, since interpolation introduces look-ahead bias."""
    # Safe to broadcast: at most one row per calendar day, regardless of the number of series.
    joined = df.join(broadcast(rates), col(date_column) == col("calendar_date"), "left")
    return joined.drop("calendar_date").withColumn(
        "uses_interpolation", null_to_false(col("uses_interpolation"))
    )
