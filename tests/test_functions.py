import csv
import random
from datetime import date, time
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, DecimalType, DoubleType, TimestampType

from ratelock.functions.locks import itm_bucket
from ratelock.functions.money import (
    POINTS,
    PROBABILITY,
    USD,
    clip,
    points_to_usd,
    safe_divide,
    sparse_sum,
    total,
)
from ratelock.functions.text import split_csv_line, parse_as
from ratelock.functions.times import (
    DateRange,
    PrintSchedule,
    ceil_to_print_time,
    period_start,
)
from ratelock.sources.literals import date_spine, create_literal_table
from tests.support import get_single_row

CENT = Decimal("0.01")


def evaluate(spark, expression, data_type: str, *values) -> list:
    df = create_literal_table(spark, [(value,) for value in values], "x string")
    return [row[0] for row in df.select(expression(col("x").cast(data_type))).collect()]


def test_usd_amounts_match_exact_decimal_arithmetic_across_magnitudes(spark):
    rng = random.Random(1)
    context = Context(prec=60, rounding=ROUND_HALF_UP)

    def random_decimal(precision: int, scale: int) -> Decimal:
        limit = 10 ** rng.randint(1, precision) - 1
        return Decimal(rng.randint(-limit, limit)).scaleb(-scale)

    rows = [
        (random_decimal(15, 2), random_decimal(10, 6), abs(random_decimal(6, 6)))
        for _ in range(3000)
    ]
    rows += [(Decimal(sign), Decimal(1), Decimal("0.5")) for sign in (1, -1)]
    # Rounding edge case: the product is below half a cent only in the 16th decimal place.
    rows += [(Decimal("499999999999.99"), Decimal("0.000001"), Decimal("0.000001"))]
    usd_df = create_literal_table(
        spark, rows, f"upb {USD}, points {POINTS}, pt {PROBABILITY}"
    ).select(points_to_usd("upb", "points", "pt").alias("usd"))
    expected = [
        context.quantize(context.multiply(upb * points, pt * CENT), CENT)
        for upb, points, pt in rows
    ]
    assert [row.usd for row in usd_df.collect()] == expected
    assert expected[-3:] == [CENT, -CENT, 0]
    assert get_single_row(usd_df.agg(total("usd"), sparse_sum("usd"))) == (
        sum(expected),
        sum(expected),
    )
    assert get_single_row(usd_df.limit(0).agg(total("usd"), sparse_sum("usd"))) == (
        0,
        0,
    )


def test_safe_divide_is_exact_at_threshold(spark):
    ratios = evaluate(
        spark,
        lambda x: safe_divide(x * Decimal("0.7"), x),
        USD,
        "0.10",
        "1234567.10",
        "0",
        None,
    )
    assert ratios == [0.7, 0.7, None, None]


def test_clip_preserves_null(spark):
    clipped = evaluate(
        spark,
        lambda x: clip(x, Decimal("0.05"), Decimal("0.99")),
        "double",
        "0",
        "0.5",
        "1",
        None,
    )
    assert clipped == [0.05, 0.5, 0.99, None]


def test_bucket_bounds_are_inclusive(spark):
    buckets = evaluate(
        spark, itm_bucket, POINTS, "-0.75", "-0.25", "0.25", "0.75", "0.750001", None
    )
    assert buckets == ["itm_deep", "itm", "atm", "otm", "otm_deep", "otm_deep"]


def test_ceil_to_print_time_preserves_quarter_hour_boundary(spark):
    timestamps = (
        "2026-07-01 10:15:00",
        "2026-07-01 10:15:00.000001",
        "1969-12-31 23:59:59",
    )
    print_times = evaluate(
        spark, lambda x: ceil_to_print_time(x).cast("string"), "timestamp", *timestamps
    )
    assert print_times == [
        "2026-07-01 10:15:00",
        "2026-07-01 10:30:00",
        "1970-01-01 00:00:00",
    ]


def test_prints_are_numbered_from_start_of_day(spark):
    schedule = PrintSchedule(date(2026, 7, 1))
    times = (
        "00:00:00",
        "00:00:01",
        "13:00:00",
        "13:00:00.000001",
        "21:00:00",
        "21:00:01",
    )
    timestamps = [f"2026-07-01 {time_of_day}" for time_of_day in times]
    assert evaluate(spark, schedule.number_of, "timestamp", *timestamps, None) == [
        0,
        1,
        1,
        2,
        33,
        34,
        34,
    ]
    assert [
        schedule.due_by(time(*parts))
        for parts in ((9,), (12, 59), (13, 14), (13, 15), (23,))
    ] == [0, 0, 1, 2, 33]
    assert PrintSchedule(date(2026, 7, 1), interval_minutes=50).last == 10


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            DecimalType(5, 2),
            ["1", "-999.99", "+.5", "1.500"],
            ["1000", "1.005", "1e2", "NaN", ".", "-", "", "1\n"],
        ),
        (DoubleType(), ["4.31", "-0"], [".", "1e5", "Infinity", "4d", "٣"]),
        (
            DateType(),
            ["2024-02-29"],
            ["2026-02-29", "2026-1-5", "2026-01-05T", "0000-01-01"],
        ),
        (
            TimestampType(),
            ["2026-01-05 23:59:59"],
            ["2026-01-05", "2026-01-05 24:00:00", "2026-01-05 10:00:00Z"],
        ),
    ],
)
def test_parse_as_accepts_only_well_formed_values_that_fit_the_type(
    spark, data_type, accepted, refused
):
    is_parsed = evaluate(
        spark,
        lambda x: parse_as(x, data_type).isNotNull(),
        "string",
        *accepted,
        *refused,
    )
    assert is_parsed == [True] * len(accepted) + [False] * len(refused)


def test_split_csv_line_matches_stdlib_reader(spark):
    lines = ["a,,b,", ' a , "b, c" ,"say ""hi""",""', '"' + 'x,""' * 50_000 + '",☃']
    expected = [
        [field.strip() or None for field in row]
        for row in csv.reader(lines[:2], skipinitialspace=True)
    ]
    expected += [['x,"' * 50_000, "☃"], None]
    assert evaluate(spark, split_csv_line, "string", *lines, 'a,"cut') == expected


def test_date_spine_includes_both_ends(spark):
    spine = date_spine(spark, DateRange.ending(date(2026, 3, 1), 2))
    assert [row.as_of_date for row in spine.collect()] == [
        date(2026, 2, 27),
        date(2026, 2, 28),
        date(2026, 3, 1),
    ]


def test_invalid_parameters_raise_value_error(spark):
    with pytest.raises(ValueError, match="after its end"):
        DateRange(date(2026, 2, 1), date(2026, 1, 1))
    with pytest.raises(ValueError, match="positive interval"):
        PrintSchedule(date(2026, 7, 1), interval_minutes=0)
    with pytest.raises(ValueError, match="Unknown grain"):
        period_start("day", "fortnight")
