"""Row factories for small test feeds. All data is synthetic, including the corrupted lines."""

from __future__ import annotations

import itertools
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratelock.codes import FALLOUT_STATUSES, ITM_BUCKETS, OPEN_STATUSES
from ratelock.sources.feeds import SCHEMAS

COUPON = "UMBS_30_6.0"
CODES = {"channel": "retail", "product": "CONV_30", "purpose": "purchase"}
TAPE_HEADER = (
    "application_id,lock_id,lock_date,status,channel,product,purpose,coupon_bucket,upb,"
    "lock_net_price,borrower_buy_price,net_price_current,pt_forecast,remark"
)
EVENT_HEADER = "event_id,chain_id,event_ts,event_type,upb,margin_give_pts"

_change_numbers = itertools.count(1)


def _to_arrow_array(values: list, data_type: pa.DataType) -> pa.Array:
    strings = pa.array(
        [None if value is None else str(value) for value in values], pa.string()
    )
    return (
        strings.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(data_type)
        else strings
    ).cast(data_type)


def write_feeds(folder: Path, **feeds: list[dict]) -> str:
    """Append a Parquet file to each given feed, creating other missing feeds as empty. Values may be strings."""
    assert set(feeds) <= set(SCHEMAS)
    for name, ddl in SCHEMAS.items():
        path = folder / f"{name}.parquet"
        if name in feeds or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            rows = feeds.get(name, [])
            assert all(set(row) <= set(schema.names) for row in rows)
            table = pa.table(
                [
                    _to_arrow_array([row.get(field.name) for row in rows], field.type)
                    for field in schema
                ],
                schema,
            )
            pq.write_table(table, path / f"part-{len(list(path.iterdir()))}.parquet")
    return str(folder)


def make_lock(lock_id: str, **values) -> dict:
    return {
        "lock_id": lock_id,
        "loan_id": f"loan-{lock_id}",
        "status": "locked",
        **CODES,
        "coupon_bucket": COUPON,
        "lock_ts": "2026-06-28 14:00:00",
        "expire_ts": "2026-08-01 00:00:00",
        "original_upb": 400_000,
        "lock_net_price": 102,
        "borrower_buy_price": 100,
    } | values


def make_status_change(
    lock_id: str, at: str | datetime, status: str = "locked", **values
) -> dict:
    base_fields = {"change_seq": next(_change_numbers), "lock_id": lock_id}
    return base_fields | {"status_ts": at, "ingested_ts": at, "status": status} | values


def make_lock_event(
    event_id: str,
    lock_id: str,
    at: str | datetime,
    event_type: str = "status",
    **values,
) -> dict:
    base_fields = {
        "event_id": event_id,
        "lock_id": lock_id,
        "event_type": event_type,
        "event_ts": at,
        "ingested_ts": at,
    }
    terms = {
        "status": "locked",
        "upb": 400_000,
        "note_rate": "0.065",
        "lock_net_price": 102,
        "borrower_buy_price": 100,
    }
    return base_fields | CODES | {"coupon_bucket": COUPON} | terms | values


def make_funding(lock_id: str, at: str | datetime, **values) -> dict:
    base_fields = {"loan_id": f"loan-{lock_id}", "lock_id": lock_id, "fund_ts": at}
    return (
        base_fields
        | {"funded_upb": 400_000, "note_rate": "0.07", "facility_code": "WH"}
        | values
    )


def draw(draw_id: str, loan_id: str, fund_date, **values) -> dict:
    base_fields = {
        "draw_id": draw_id,
        "loan_id": loan_id,
        "facility_code": "WH",
        "fund_date": fund_date,
    }
    terms = {"committed_capacity": 1_000_000, "advance_rate": "0.98", "spread_bps": 175}
    return (
        base_fields | {"draw_upb": 400_000, "warehouse_rate": "0.06"} | terms | values
    )


def make_purchase_advice(
    sale_id: str, loan_id: str, at: str | datetime, **values
) -> dict:
    base_fields = {
        "sale_id": sale_id,
        "loan_id": loan_id,
        "sale_date": str(at)[:10],
        "advice_ts": at,
    }
    return (
        base_fields
        | {
            "investor_code": "INV",
            "route_code": "CASH",
            "sold_upb": 400_000,
            "sale_price_pts": 102,
        }
        | values
    )


def make_trade(trade_id: str, at: str | datetime, **values) -> dict:
    base_fields = {"trade_id": trade_id, "trade_ts": at, "coupon_bucket": COUPON}
    return (
        base_fields | {"side": "SELL", "notional": 1_000_000, "price_pts": 101} | values
    )


def make_mark(at: str | datetime, price, **values) -> dict:
    return {
        "coupon_bucket": COUPON,
        "mark_ts": at,
        "tba_price_pts": price,
        "tba_eff_duration": 5,
    } | values


def make_grid_cell(forecast, bucket: str | None = None, **values) -> dict:
    codes = {
        "as_of_date": "2026-06-01",
        "status": "locked",
        **CODES,
        "rate_itm_bucket": bucket,
    }
    return codes | {"n_locks": 10, "pt_forecast": forecast} | values


def make_loan_record(
    loan_id: str, at: str | datetime, event_type: str = "lock", **values
) -> dict:
    codes = {"occupancy": "primary", "property_type": "sfr", "note_structure": "FIX_30"}
    return {
        "loan_id": loan_id,
        "event_type": event_type,
        "as_of_ts": at,
        **codes,
        "fico": 740,
        "ltv": 80,
    } | values


def make_rate_sheet(sheet_id: int, at: str | datetime, price, **values) -> dict:
    base_fields = {
        "sheet_id": sheet_id,
        "channel": "retail",
        "product": "CONV_30",
        "published_ts": at,
    }
    return base_fields | {"borrower_buy_price": price, "rival_buy_price": 100} | values


def make_sheet_view(
    view_id: int, application_no: int, at: str | datetime, **values
) -> dict:
    base_fields = {
        "view_id": view_id,
        "application_no": application_no,
        "viewed_ts": at,
    }
    return base_fields | {"channel": "retail", "product": "CONV_30"} | values


def make_cost_posting(
    posting_id: int, loan_id: str, cost_type: str | None, amount
) -> dict:
    base_fields = {
        "posting_id": posting_id,
        "loan_id": loan_id,
        "posted_ts": "2026-07-01 10:00:00",
    }
    return base_fields | {"cost_type": cost_type, "amount_usd": amount}


def landed(
    feed: str, file_name: str, lines: list[str], at: str = "2026-07-01 05:00:00"
) -> list[dict]:
    return [
        {
            "feed": feed,
            "file_name": file_name,
            "line_no": line_no,
            "landed_ts": at,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


def make_series_response(
    series_id: str, values: dict[str, str], interpolate: bool | None = True
) -> str:
    observations = [{"date": day, "value": value} for day, value in values.items()]
    response = {
        "series_id": series_id,
        "native_frequency": "w",
        "interpolate_daily": interpolate,
        "observations": observations,
    }
    return json.dumps(response)


class _EdgeCaseSampler(random.Random):
    """Samples from small value sets so that ties, boundary values and nulls are common."""

    def maybe(self, *values):
        return None if self.random() < 0.12 else self.choice(values)

    def moment(self) -> datetime:
        day = self.choice(
            [
                "2026-05-29",
                "2026-05-31",
                "2026-06-01",
                "2026-06-23",
                "2026-06-26",
                "2026-06-30",
            ]
        )
        if self.random() < 0.3:
            day = "2026-07-01"
        time_of_day = self.choice(
            [
                "00:00:00",
                "12:59:59",
                "13:00:00",
                "15:15:00",
                "15:15:00.000001",
                "21:00:00",
                "23:59:59",
            ]
        )
        return datetime.fromisoformat(f"{day} {time_of_day}")

    def arrival(self, event_ts: datetime) -> datetime:
        return event_ts + timedelta(minutes=self.choice([0, 0, 0, 1, 20, 4000, -30]))

    def price(self):
        return self.maybe(
            "101.25", "101.75", "102", "102.25", "102.75", "102.750001", "99.123457"
        )

    def amount(self):
        return self.maybe(
            "400000", "250000.50", "333333.33", "1999999.99", "0", "-1000.05"
        )

    def coupon(self):
        return self.maybe(COUPON, COUPON, "GNMA_30_5.5", "umbs_30_6.0", "é_7.5")

    def codes(self) -> dict:
        return {
            "channel": self.maybe("retail", "retail", "jv", "Retail "),
            "product": self.maybe("CONV_30", "CONV_30", "FHA_30"),
            "purpose": self.maybe("purchase", "purchase", "cashout"),
            "coupon_bucket": self.coupon(),
        }

    def terms(self) -> dict:
        return {
            "lock_net_price": self.price(),
            "borrower_buy_price": self.maybe("100", "100.25", "99.999999"),
        }

    def status(self) -> str:
        return self.choice(
            [*OPEN_STATUSES * 3, *["funded"] * 4, "sold", *FALLOUT_STATUSES, "Locked"]
        )


def _make_edge_case_locks(
    rng: _EdgeCaseSampler, lock_ids: list[str]
) -> dict[str, list[dict]]:
    locks, history, events = [], [], []
    for i, lock_id in enumerate(lock_ids):
        values = {
            "lock_ts": rng.moment() - timedelta(days=rng.choice([0, 3])),
            "original_upb": rng.amount(),
        }
        values |= {
            "expire_ts": rng.moment() + timedelta(days=rng.choice([0, 40])),
            "status": rng.status(),
        }
        values |= {"hedge_coupon_bucket": rng.choice([None, None, None, "GNMA_30_5.5"])}
        if i % 10:
            for ts in [rng.moment() for _ in range(rng.randint(0, 9))]:
                state = {
                    "upb": rng.amount(),
                    "net_price_current": rng.price(),
                    "days_to_expire": rng.maybe(3, 30),
                }
                history.append(
                    make_status_change(
                        lock_id,
                        ts,
                        rng.status(),
                        ingested_ts=rng.arrival(ts),
                        **state,
                        **rng.terms(),
                    )
                )
            # Expire every lock so the book is empty for most of June and again for one day before locks reopen.
            history += [
                make_status_change(lock_id, f"2026-06-{day} 10:00:00", "expired")
                for day in ("03", "25")
            ]
        else:
            values["lock_ts"] = "2026-06-29 00:00:00"
            history += (
                [make_status_change(lock_id, "2026-07-01 00:00:00", "ctc")]
                if i % 20
                else []
            )
        locks.append(make_lock(lock_id, **values, **rng.codes(), **rng.terms()))

        for ts in [rng.moment() for _ in range(rng.randint(0, 7))]:
            event_type = rng.choice(
                [
                    "lock",
                    "relock",
                    "status",
                    "renegotiate",
                    "extend",
                    "fallout",
                    "fund",
                    "sale",
                    "Fund",
                ]
            )
            values = {
                "status": rng.status(),
                "upb": rng.amount(),
                "note_rate": rng.maybe("0.065", "0.06375"),
            }
            values |= {
                "prior_lock_id": (
                    rng.choice([*lock_ids, "gone"]) if rng.random() < 0.35 else None
                )
            }
            values |= {
                "fee_policy_usd": rng.maybe(500),
                "fee_charged_usd": rng.maybe(250, 500),
            }
            values |= {
                "expected_fund_ts": rng.maybe(
                    "2026-07-01 17:00:00", "2026-07-01 21:00:01"
                )
            }
            values |= {
                "facility_code": rng.maybe("WH", "wh"),
                "net_price_current": rng.price(),
            }
            values |= {
                "event_reason": rng.maybe('said "no",\nthen ☃ '),
                "ingested_ts": rng.arrival(ts),
            }
            events.append(
                make_lock_event(
                    f"E{len(events)}",
                    lock_id,
                    ts,
                    event_type,
                    **values,
                    **rng.codes(),
                    **rng.terms(),
                )
            )
            if rng.random() < 0.15:
                redelivery_overrides = {
                    "ingested_ts": values["ingested_ts"] + timedelta(days=9),
                    "lock_id": rng.choice(lock_ids),
                    "upb": 1,
                }
                events.append(events[-1] | redelivery_overrides)
    return {
        "rate_locks": locks[:-3],
        "lock_status_hist": history,
        "lock_events": events,
    }


def _make_edge_case_loans(
    rng: _EdgeCaseSampler, lock_ids: list[str]
) -> dict[str, list[dict]]:
    fundings = []
    draws = []
    advices = {}
    quotes = {}
    records = {}
    for lock_id in lock_ids:
        loan_id = f"loan-{lock_id}"
        referenced_lock_id = rng.maybe(lock_id, lock_id, lock_id, rng.choice(lock_ids))
        if rng.random() < 0.6:
            values = {
                "loan_id": loan_id,
                "funded_upb": rng.amount(),
                "note_rate": rng.maybe("0.07", "0.05125"),
            }
            fundings.append(
                make_funding(
                    referenced_lock_id,
                    rng.moment(),
                    facility_code=rng.maybe("WH", "other"),
                    **values,
                )
            )
        for _ in range(rng.randint(0, 2)):
            values = {
                "repay_date": rng.choice([None, rng.moment().date()]),
                "draw_upb": rng.amount(),
            }
            values |= {
                "warehouse_rate": rng.maybe("0.06", "0.054321"),
                "facility_code": rng.choice(["WH", "wh", "X"]),
            }
            values |= {
                "committed_capacity": (
                    None if values["facility_code"] == "X" else rng.maybe(0, 9_000_000)
                )
            }
            draws.append(draw(f"D{len(draws)}", loan_id, rng.moment().date(), **values))
        for _ in range(rng.randint(0, 3)):
            sale_id = f"S{rng.randint(0, 70)}"
            ts = rng.moment()
            values = {
                name: rng.maybe("0.25", "1.000001")
                for name in ("srp_pts", "llpa_pts", "gfee_pts", "msr_fv_pts")
            }
            values |= {
                "file_fee_usd": rng.maybe(200),
                "pairoff_pnl_usd": rng.maybe(400, "-0.01"),
            }
            values |= {
                "sold_upb": rng.amount(),
                "sale_price_pts": rng.price(),
                "route_code": rng.maybe("A", "B", "z"),
            }
            values |= {
                "sale_date": rng.moment().date(),
                "servicing_retained": rng.maybe("true", "false"),
            }
            advices[sale_id, ts] = make_purchase_advice(sale_id, loan_id, ts, **values)
        for _ in range(rng.randint(0, 6)):
            key = {
                "loan_id": loan_id,
                "route_code": rng.choice(["A", "B", "a", "É"]),
                "quote_ts": rng.moment(),
            }
            quotes[tuple(key.values())] = key | {"net_price_pts": rng.price()}
        for _ in range(rng.randint(0, 5)):
            ts = rng.moment()
            event_type = rng.choice(["lock", "lock", "fund", "sale"])
            values = {
                "note_structure": rng.maybe(
                    "FIX_30_IO10", "ARM_5_6_SOFR", "FIX_30_BD21", "FIX_20"
                )
            }
            values |= {
                "occupancy": rng.maybe("primary", "primary", "Primary"),
                "fico": rng.maybe(740),
            }
            records[loan_id, ts, event_type] = make_loan_record(
                loan_id, ts, event_type, lock_id=referenced_lock_id, **values
            )
    return {
        "funded_loans": fundings,
        "warehouse_draws": draws,
        "loan_sales": list(advices.values()),
        "best_ex_quotes": list(quotes.values()),
        "loan_eligibility": list(records.values()),
    }


def _make_edge_case_market(rng: _EdgeCaseSampler) -> dict[str, list[dict]]:
    trades = []
    for i in range(40):
        ts = rng.moment()
        values = {
            "coupon_bucket": rng.coupon() or "LOTS_ONLY",
            "side": rng.choice(["SELL"] * 5 + ["BUY", "sell"]),
        }
        values |= {
            "price_pts": rng.price(),
            "pairoff_price_pts": rng.price(),
            "notional": rng.choice([250_000, 999_999]),
        }
        pairoff_ts = ts + timedelta(hours=rng.choice([-30, 0, 2, 30, 60]))
        values["pairoff_ts"] = (
            pairoff_ts if ts < datetime(2026, 6, 26) else rng.choice([None, pairoff_ts])
        )
        trades.append(make_trade(f"T{i}", ts, **values))
    marks = {
        (coupon, ts): make_mark(
            ts,
            rng.price() or 100,
            coupon_bucket=coupon,
            tba_eff_duration=rng.maybe("5", "4.1234"),
        )
        for coupon in (COUPON, "GNMA_30_5.5")
        for ts in [rng.moment() for _ in range(25)]
    }
    grids = [
        make_grid_cell(
            rng.choice(["0", "1", "0.612345", "0.8"]),
            bucket,
            as_of_date=day,
            status=status,
            channel=channel,
        )
        | {"n_locks": rng.maybe(7), "eff_duration": rng.choice([None, None, "4.4"])}
        for day in ("2026-05-31", "2026-06-30", "2026-07-01")
        for status, channel in itertools.product(
            (*OPEN_STATUSES, "funded"), ("retail", "jv")
        )
        for bucket in (*ITM_BUCKETS, None)
        if rng.random() < 0.7
    ]
    return {
        "hedge_trades": trades,
        "tba_marks": list(marks.values()),
        "pt_grids": grids,
    }


def _make_edge_case_file_rows(rng: _EdgeCaseSampler) -> list[dict]:
    def to_csv_line(*values) -> str:
        return ",".join(value or "" for value in values)

    def make_application_line() -> str:
        ids = (rng.maybe(f"A{rng.randint(0, 60)}"), rng.maybe(f"P{rng.randint(0, 30)}"))
        lock_date = rng.maybe(*["2026-06-01"] * 9, "2026-02-30", "2026-6-1")
        status = rng.maybe(rng.status(), rng.status(), " Funded ", '" ctc "')
        upb = rng.maybe(*["400000", "0.05", " -7.50 "] * 4, "n/a", "1e5", "1.005")
        remark = rng.maybe(
            *['"a, ""b"""', "café", '""'] * 3, '"cut off', "one,too many"
        )
        prices = (rng.price(), "100", rng.price(), rng.maybe("0.8000", "0.5"))
        return to_csv_line(
            *ids, lock_date, status, *rng.codes().values(), upb, *prices, remark
        )

    def make_event_line() -> str:
        ts = rng.maybe(
            *["2026-06-01 10:00:00"] * 6, "2026-06-01", "2026-06-01 25:00:00"
        )
        return to_csv_line(
            rng.maybe(f"V{rng.randint(0, 40)}"),
            rng.maybe(f"P{rng.randint(0, 40)}"),
            ts,
            "Lock",
            "5",
            "-0.25",
        )

    def make_response_line() -> str:
        days = [
            rng.choice([str(rng.moment().date())] * 9 + ["2026-06-31"])
            for _ in range(3)
        ]
        values = {day: rng.choice(["4.31", "-0.5", "7", ".", "NaN"]) for day in days}
        valid_json = make_series_response(
            rng.choice(["DGS10", "SOFR", "MORTGAGE30US", "dgs10"]),
            values,
            rng.maybe(True, True, True, False),
        )
        return rng.choice(
            [valid_json] * 6
            + [
                valid_json[:-9],
                valid_json + "}",
                f"[{valid_json}]",
                '{"error": "busy"}',
                "",
            ]
        )

    lines = []
    for name, ts in (
        ("b", "2026-07-01 05:00:00"),
        ("c", "2026-07-01 05:00:00"),
        ("a", "2026-07-01 06:00:00"),
    ):
        lines += landed(
            "lock_tape",
            f"tape_{name}",
            [TAPE_HEADER, "", *[make_application_line() for _ in range(40)]],
            ts,
        )
        lines += landed(
            "tape_events",
            f"log_{name}",
            [EVENT_HEADER, *[make_event_line() for _ in range(25)]],
            ts,
        )
        lines += landed(
            "macro", f"pull_{name}", [make_response_line() for _ in range(12)], ts
        )
    return lines


def _make_edge_case_pricing(
    rng: _EdgeCaseSampler, lock_ids: list[str]
) -> dict[str, list[dict]]:
    def sample_codes() -> dict:
        return {
            name: code
            for name, code in rng.codes().items()
            if name in ("channel", "product")
        }

    cost_types = ("lo_comp", "closing", "LO_COMP")
    feeds = {
        "rate_sheets": [
            make_rate_sheet(n, rng.moment(), rng.price(), **sample_codes())
            for n in range(120)
        ],
        "sheet_views": [
            make_sheet_view(
                n,
                rng.randint(0, 150),
                rng.moment(),
                lock_id=rng.choice([None, None, "L1"]),
                **sample_codes(),
            )
            for n in range(400)
        ],
        "loan_costs": [
            make_cost_posting(
                n, f"loan-{rng.choice(lock_ids)}", rng.maybe(*cost_types), rng.amount()
            )
            for n in range(150)
        ],
    }
    return {name: rows + rows[::8] for name, rows in feeds.items()}


def make_edge_case_feeds(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small feeds with frequent ties, nulls, duplicates, late-arriving rows, cycles, gaps and unknown codes."""
    rng = _EdgeCaseSampler(seed)
    lock_ids = [f"L{i}" for i in range(80)]
    feeds = (
        _make_edge_case_locks(rng, lock_ids)
        | _make_edge_case_loans(rng, lock_ids)
        | _make_edge_case_market(rng)
    )
    feeds["landed_files"] = _make_edge_case_file_rows(rng)
    for name, rows in feeds.items():
        if name not in ("rate_locks", "warehouse_draws", "hedge_trades", "pt_grids"):
            rows += rng.sample(rows, len(rows) // 8)
        rng.shuffle(rows)
    return feeds | _make_edge_case_pricing(rng, lock_ids)
