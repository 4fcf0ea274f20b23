"""Star schema transformations: the date dimension, surrogate keys and fact tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    greatest,
    last_day,
    least,
    lit,
    month,
    pmod,
    quarter,
    struct,
    to_date,
    trunc,
    weekday,
    when,
    xxhash64,
    year,
)

from ratelock.functions.nulls import null_to_zero
from ratelock.operators.eligibility import current_facts
from ratelock.operators.sale import funded_with_locks
from ratelock.operators.skew import broadcast_if_small, find_hot_keys, salted_join
from ratelock.operators.timeline import explode_range

_KEY_HASH_BUCKETS = 4096


def build_date_dimension(locks: DataFrame, holidays: Sequence[date]) -> DataFrame:
    """Build one row per day from the earliest lock to the latest expiry, with period starts and business days."""
    start_date = to_date(least(F.min("lock_ts"), F.min("expire_ts")))
    end_date = to_date(greatest(F.max("lock_ts"), F.max("expire_ts")))
    day = col("calendar_date")
    is_business_day = (weekday(day) < 5) & ~day.isin(list(holidays))
    business_day_seq = count_if(is_business_day).over(Window.orderBy(day))
    return (
        locks.agg(start_date.alias("first"), end_date.alias("last"))
        .select(explode_range(col("first"), col("last")).alias("calendar_date"))
        .select(
            day,
            (year(day) * 10_000 + month(day) * 100 + dayofmonth(day)).alias("date_key"),
            year(day).alias("calendar_year"),
            quarter(day).alias("calendar_quarter"),
            month(day).alias("calendar_month"),
            (weekday(day) + 1).alias("day_of_week"),
            when(is_business_day, business_day_seq).cast("int").alias("biz_day_seq"),
            trunc(day, "month").alias("month_start"),
            trunc(day, "week").alias("week_start"),
            is_business_day.alias("is_business_day"),
            (day == last_day(day)).alias("is_month_end"),
        )
    )


def assign_keys_to_new_codes(
    codes: DataFrame, existing_df: DataFrame, dimension: str
) -> DataFrame:
    """Return the codes missing from a dimension, with keys assigned in code-point order above the current maximum.

    Only distinct new codes are ranked, so the unpartitioned window scales with code cardinality, not book size.
    """
    code = f"{dimension}_code"
    key = f"{dimension}_key"
    new_codes = (
        codes.toDF(code).dropna().distinct().join(existing_df, code, "left_anti")
    )
    max_key = null_to_zero(existing_df.agg(F.max(key)).scalar())
    return new_codes.withColumn(
        key, F.row_number().over(Window.orderBy(code))
    ).withColumn(key, col(key) + max_key)


def with_stored_key(
    df: DataFrame, dimension: DataFrame, natural_key: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Look up each row's existing surrogate key in a dimension, using a null-safe join on the natural key."""
    key_lookup = broadcast_if_small(
        dimension.select(struct(*natural_key).alias("identity"), surrogate_key)
    )
    return (
        df.withColumn("identity", struct(*natural_key))
        .join(key_lookup, "identity", "left")
        .drop("identity")
    )


def assign_surrogate_keys(
    df: DataFrame,
    existing_df: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
    last_used_key: int = 0,
) -> DataFrame:
    """Assign each row its existing surrogate key, or a new one above all existing keys and `last_used_key`.

    New rows are numbered within hash buckets whose key sequences interleave, so keys are unique and
    deterministic while each window partition holds only one bucket.
    """
    bucket = pmod(xxhash64(*natural_key), lit(_KEY_HASH_BUCKETS))
    row_number = F.row_number().over(
        Window.partitionBy(bucket).orderBy(col(surrogate_key).isNotNull(), *natural_key)
    )
    max_key = greatest(
        existing_df.agg(F.max(surrogate_key)).scalar(), lit(last_used_key)
    )
    return (
        with_stored_key(df, existing_df, natural_key, surrogate_key)
        .withColumn(
            "offset", (row_number.cast("long") - 1) * _KEY_HASH_BUCKETS + bucket + 1
        )
        .withColumn(surrogate_key, coalesce(surrogate_key, max_key + col("offset")))
        .drop("offset")
    )


def with_dimension_keys(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    roles: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add a `<role>_key` foreign key for each role. `roles` maps a role to its dimension name and code column.

    Rows with an unknown code are kept with a null key. The code is recorded in `unknown_codes`,
    so that it can be reported from the stored fact table.
    """
    unknown_codes = []
    for role, (dimension, code_column) in roles.items():
        key_lookup = dimensions[dimension].select(
            col(f"{dimension}_code").alias(code_column),
            col(f"{dimension}_key").alias(f"{role}_key"),
        )
        df = df.join(broadcast_if_small(key_lookup), code_column, "left")
        unknown_codes.append(
            when(col(f"{role}_key").isNull(), col(code_column)).alias(role)
        )
    return df.withColumn("unknown_codes", struct(*unknown_codes))


def count_unknown_codes(fact_df: DataFrame, date_column: str) -> DataFrame:
    """Count the fact rows per `fact_date` for each code that has no matching dimension key."""
    roles = fact_df.schema["unknown_codes"].dataType.names
    codes = fact_df.select(
        col(date_column).alias("fact_date"), "unknown_codes.*"
    ).dropna(how="all", subset=roles)
    unpivoted_df = codes.unpivot("fact_date", roles, "dimension", "code").dropna()
    return unpivoted_df.groupBy("fact_date", "dimension", "code").agg(
        count("*").alias("row_count")
    )


def build_funding_facts(
    fundings: DataFrame, locks: DataFrame, eligibility: DataFrame
) -> DataFrame:
    """Build one row per funded loan, with its lock terms and the latest credit attributes recorded at funding."""
    credit_at_funding = current_facts(
        eligibility.where(col("event_type") == "fund"),
        "note_structure",
        "occupancy",
        "property_type",
        "units",
        "fico",
        "ltv",
        "cltv",
        "dti",
        "jumbo_flag",
        "mi_flag",
        "first_time_homebuyer",
    )
    return funded_with_locks(fundings, locks).join(credit_at_funding, "loan_id", "left")


def build_sale_facts(
    advices: DataFrame, fundings: DataFrame, locks: DataFrame
) -> DataFrame:
    """Build one row per sale from its latest advice record, with the loan's dates and codes. Expects distinct advices."""
    advice = struct(
        "advice_ts",
        *[name for name in advices.columns if name not in ("sale_id", "advice_ts")],
    )
    sales = (
        advices.groupBy("sale_id")
        .agg(F.max(advice).alias("advice"), count("*").alias("n_advices"))
        .select("sale_id", "advice.*", "n_advices")
    )
    return salted_join(
        sales,
        funded_with_locks(fundings, locks),
        "loan_id",
        find_hot_keys(advices, "loan_id"),
        "left",
    )


def build_quote_facts(
    quotes: DataFrame, fundings: DataFrame, locks: DataFrame
) -> DataFrame:
    """Build one row per distinct quote, with its loan's codes."""
    dated_df = quotes.distinct().withColumn("quote_date", to_date("quote_ts"))
    return salted_join(
        dated_df,
        funded_with_locks(fundings, locks),
        "loan_id",
        find_hot_keys(quotes, "loan_id"),
        "left",
    )


def build_eligibility_facts(eligibility: DataFrame, locks: DataFrame) -> DataFrame:
    """Build one row per distinct eligibility record, with its lock's codes."""
    dated_df = eligibility.distinct().withColumn("as_of_date", to_date("as_of_ts"))
    lock_codes = locks.select("lock_id", "channel", "product", "purpose")
    return salted_join(
        dated_df, lock_codes, "lock_id", find_hot_keys(eligibility, "lock_id"), "left"
    )
