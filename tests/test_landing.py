from datetime import date

import pytest

from ratelock.jobs import landing
from ratelock.jobs.landing import LineCounts
from ratelock.mart import tables
from ratelock.operators.macro import latest_observations, parse_pulls
from ratelock.plans import landing as queries
from ratelock.sources.csv_lines import infer_schema
from ratelock.sources.landing import read_csv, read_landing_folder
from tests.made_up import EVENT_HEADER, TAPE_HEADER, landed, make_series_response
from tests.support import assert_same_rows, get_single_row, index_rows_by_key

APPLICATION = "A1,P1,2026-06-01, Locked ,retail,CONV_30,purchase,UMBS_30_6.0,400000,102,100,102,0.8,"


def test_load_tape_quarantines_invalid_lines_and_applies_corrections(deliver, mart):
    # Deliberately malformed lines, keyed by expected reject reason.
    invalid_lines = {
        "unclosed quote": APPLICATION + '"cut',
        "15 fields, not 14": APPLICATION + "a,b",
        "no application_id": APPLICATION.replace("A1", " "),
        "invalid lock_date": APPLICATION.replace("06-01", "06-31"),
        "invalid upb": APPLICATION.replace("400000", "n/a"),
    }
    lines = landed(
        "lock_tape", "z_tape", [TAPE_HEADER, APPLICATION, "", *invalid_lines.values()]
    )
    lines += landed(
        "lock_tape",
        "a_fix",
        [TAPE_HEADER, APPLICATION + '"fixed, ""twice"""'],
        at="2026-07-01 06:00:00",
    )
    feeds = deliver(landed_files=lines * 2)

    for _ in range(2):
        assert landing.load_tape(feeds.landed, mart) == LineCounts(
            accepted=1, superseded=1, rejected=5
        )
    accepted = get_single_row(mart.read(tables.LOCK_TAPE))
    assert (accepted.status, accepted.remark, accepted.file_name, accepted.line_no) == (
        "locked",
        'fixed, "twice"',
        "a_fix",
        2,
    )
    quarantined = mart.read(tables.QUARANTINE).orderBy("line_no").collect()
    assert [(row.reject_reason, row.line_text) for row in quarantined] == list(
        invalid_lines.items()
    )
    assert [row.line_no for row in quarantined] == [4, 5, 6, 7, 8]


def test_infers_schema_and_logs_unmatched_events(deliver, mart, caplog):
    event_lines = [
        EVENT_HEADER,
        "V1,P1,2026-06-01 10:00:00,lock,400000,",
        "V2,P9,2026-06-02 10:00:00,fund,5,-0.25",
    ]
    feeds = deliver(landed_files=landed("tape_events", "log", event_lines))
    inferred_types = [field.dataType.typeName() for field in infer_schema(feeds.landed)]
    assert inferred_types == [
        "string",
        "string",
        "timestamp",
        "string",
        "long",
        "decimal",
    ]

    deliver(landed_files=landed("lock_tape", "tape", [TAPE_HEADER, APPLICATION]))
    landing.load_tape(feeds.landed, mart)
    landing.load_tape_events(feeds.landed, mart, fields=None)
    events = index_rows_by_key(mart.read(tables.TAPE_EVENT), "event_id")
    assert {key: row.application_id for key, row in events.items()} == {
        "V1": "A1",
        "V2": None,
    }
    assert "1 events have no lock" in caplog.text


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines_by_file = {
        "long.csv": ["" if n % 7 == 0 else f"line {n} ☃" for n in range(1, 2001)],
        "short.csv": ["only"],
    }
    (tmp_path / "feed").mkdir()
    for name, lines in lines_by_file.items():
        (tmp_path / "feed" / name).write_text(
            "\r\n".join(lines) + "\r\n", encoding="utf-8"
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")

    actual = index_rows_by_key(
        read_landing_folder(session, str(tmp_path), "feed"), "file_name", "line_no"
    )
    assert {key: row.line_text for key, row in actual.items()} == {
        (f"feed/{name}", line_no): text
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    }


def test_read_csv_matches_columns_by_header_name(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text('b,a\n2,"x ""y"""\n')
    assert get_single_row(read_csv(spark, str(path), "a string, b int, c date")) == (
        'x "y"',
        2,
        None,
    )
    assert read_csv(spark, str(path)).dtypes == [("b", "int"), ("a", "string")]
    with pytest.raises(ValueError, match="undeclared columns b"):
        read_csv(spark, str(path), "a string")


def test_parse_pulls_requires_json_object_with_series_id_and_observations(deliver):
    valid_response = make_series_response("S", {"2026-01-04": "6"})
    # Deliberately malformed responses, mapped to the expected reject reason (None if accepted).
    expected_reasons = {
        valid_response[:-1]: "not a complete JSON object",
        valid_response + valid_response: "not a complete JSON object",
        f"{valid_response},{valid_response}": "not a complete JSON object",
        valid_response.replace('"', "'"): "not a complete JSON object",
        valid_response.replace('"S"', "7"): "no series_id",
        '{"series_id": "S", "observations": {}}': "no observations",
        '{"series_id": "S", "observations": []}': None,
        '{"series_id": "S", "observations": [3, null, {"value": "1"}, {"date": "2026-01-05"}]}': None,
    }
    pulls = parse_pulls(
        deliver(landed_files=landed("macro", "pull", list(expected_reasons))).landed
    )
    assert [row.reject_reason for row in pulls.orderBy("line_no").collect()] == list(
        expected_reasons.values()
    )
    observation = get_single_row(latest_observations(pulls))
    assert (observation.obs_date, observation.is_missing) == (date(2026, 1, 5), True)


def test_days_between_observations_are_linearly_interpolated(spark, deliver):
    values = {
        "2026-01-04": "6.0",
        "2026-01-06": ".",
        "2026-01-11": "6.7",
        "2026-01-18": ".",
    }
    feeds = deliver(
        landed_files=landed(
            "macro",
            "pull",
            [
                make_series_response("line", values),
                make_series_response("dots", values, interpolate=False),
            ],
        )
    )
    daily_rates = index_rows_by_key(
        queries.macro_load_job(spark, feeds.folder), "series_id", "calendar_date"
    )
    assert {
        (series, day.day): row.daily_value for (series, day), row in daily_rates.items()
    } == pytest.approx(
        {("line", day): 6 + (day - 4) / 10 for day in range(4, 12)}
        | {("dots", 4): 6.0, ("dots", 11): 6.7}
    )


def test_incremental_rate_loads_are_order_independent_and_idempotent(
    spark, awkward, mart
):
    for name in ("pull_c", "pull_a", "pull_b", "pull_c"):
        landing.load_rates(awkward.landed.where(f"file_name = '{name}'"), mart)
    assert_same_rows(
        mart.read(tables.RATE_DAILY), queries.macro_load_job(spark, awkward.folder)
    )
    assert index_rows_by_key(mart.read(tables.QUARANTINE), "file_name", "line_no")
