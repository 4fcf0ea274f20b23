"""Definitions of all data mart tables except the code dimensions.

`raw` holds typed copies of ingested data, `star` holds the fact tables, and `ref` holds reference data.
To add a column, declare it here: the stored table's schema is updated the next time it is opened.
"""

from dataclasses import replace

from ratelock.functions.money import POINTS, USD
from ratelock.mart.store import Table
from ratelock.operators.attribution import PNL_COMPONENTS, WATERFALL
from ratelock.operators.position import BALANCES
from ratelock.operators.print_changes import ENTRY_USD_COLUMNS, TOTAL_USD_COLUMNS
from ratelock.operators.pullthrough import CELL_CODES
from ratelock.operators.tape import TAPE_EVENT_SCHEMA, TAPE_SCHEMA
from ratelock.sources.feeds import SCHEMAS


def _columns_ddl(data_type: str, *names: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


def _surrogate_keys_ddl(*roles: str) -> str:
    """Return DDL for one surrogate key per dimension role, plus a struct of codes that failed the key lookup."""
    keys = _columns_ddl("int", *[f"{role}_key" for role in roles])
    return f"{keys}, unknown_codes struct<{_columns_ddl('string', *roles)}>"


_LOCK_CODES = _columns_ddl("string", "channel", "product", "purpose")
_NOTE_ROLES = ("note_structure", "occupancy", "property_type")
_RISK_FACTS = """
    units int, fico int, ltv decimal(8,4), cltv decimal(8,4), dti decimal(8,4), jumbo_flag boolean, mi_flag boolean"""
_CREDIT_FACTS = f"{_RISK_FACTS}, first_time_homebuyer boolean"
_CREDIT_BUCKETS = "fico_bucket string, ltv_bucket string"
_STATE_FIELDS = f"""status_ts timestamp, change_seq bigint, status string, upb {USD},
    {_columns_ddl(POINTS, "net_price_current", "lock_net_price", "borrower_buy_price")}"""
_SNAPSHOT_MEASURES = f"""
    pt_source string, is_funded boolean, pt_forecast decimal(8,6), pt_n bigint, pt_grid_date date,
    {_columns_ddl(POINTS, "lock_net_price", "borrower_buy_price", "net_price_current", "price_move_pts")},
    {_columns_ddl(POINTS, "locked_margin_pts", "current_margin_pts", "tba_price_pts")},
    loan_eff_duration decimal(8,4), tba_eff_duration decimal(8,4),
    {_columns_ddl(USD, "current_upb", "pt_weighted_upb", "expected_lock_margin_usd", "book_mtm_usd", "econ_usd")},
    book_dv01_usd {USD}"""
_HIGH_CARDINALITY_COLUMNS = (
    "lock_id",
    "loan_id",
    "pt_weighted_upb",
    "expected_lock_margin_usd",
    "book_mtm_usd",
    "econ_usd",
    "book_dv01_usd",
)

# Raw ingested data

QUARANTINE = Table(
    "raw",
    "quarantined_line",
    """feed string not null, file_name string not null, line_no bigint not null, landed_ts timestamp not null,
    reject_reason string not null, line_text string""",
    key=("feed", "file_name", "line_no", "landed_ts"),
)
LOCK_TAPE = Table(
    "raw",
    "lock_tape",
    f"{TAPE_SCHEMA}, file_name string, line_no bigint",
    key=("application_id",),
)
TAPE_EVENT = Table(
    "raw",
    "tape_event",
    f"{TAPE_EVENT_SCHEMA}, application_id string, lock_date date, channel string",
    key=("event_id",),
)
SALE_ADVICE = Table(
    "raw",
    "sale_advice",
    SCHEMAS["loan_sales"],
    key=("sale_id", "advice_ts"),
    lookups=("sale_id",),
)
PRINT_HISTORY = Table(
    "raw",
    "print_history",
    f"""print_date date not null, lock_id string not null, status_ts timestamp not null,
    change_seq bigint not null, ingested_ts timestamp not null, status string not null, upb {USD},
    {_columns_ddl(POINTS, "net_price_current", "lock_net_price", "borrower_buy_price")}""",
    partition="print_date",
)
RETIRED_STATE = Table(
    "raw",
    "retired_state",
    f"lock_id string not null, ingested_ts timestamp, {_STATE_FIELDS}",
)
LIVE_STATE = Table(
    "raw",
    "live_state",
    f"lock_id string not null, state struct<{_STATE_FIELDS}>",
    key=("lock_id",),
    lookups=("lock_id",),
    by_changes=True,
)
LOCK_DIGEST = Table(
    "raw",
    "lock_digest",
    f"""lock_id string not null,
    terms struct<status string, loan_id string, {_LOCK_CODES}, coupon_bucket string, hedge_coupon_bucket string,
        {_columns_ddl("timestamp", "lock_ts", "expire_ts", "fund_ts")}, original_upb {USD},
        {_columns_ddl(POINTS, "lock_net_price", "borrower_buy_price")}>,
    states array<struct<{_STATE_FIELDS}, days_to_expire int>>, settled_on date not null, settled_month date not null""",
    key=("lock_id",),
    partition="settled_month",
    lookups=("lock_id",),
    by_changes=True,
)
ACCRUING_LOAN = Table(
    "raw", "accruing_loan", "loan_id string not null", key=("loan_id",)
)
EVENT_INDEX = Table(
    "raw",
    "event_index",
    "event_id string not null, print_date date not null, bucket int not null",
    partition="bucket",
)

# Date dimension and slowly changing dimensions

CALENDAR = Table(
    "star",
    "dim_date",
    f"""calendar_date date not null, date_key int not null,
    {_columns_ddl("int", "calendar_year", "calendar_quarter", "calendar_month", "day_of_week", "biz_day_seq")},
    month_start date, week_start date, is_business_day boolean, is_month_end boolean""",
    key=("calendar_date",),
)
LOAN_VERSION = Table(
    "star",
    "dim_loan",
    f"""loan_id string not null, effective_from date not null, loan_key bigint not null, effective_to date,
    is_current boolean not null,
    {_columns_ddl("string", "occupancy", "property_type", "note_structure", "property_state")}, {_CREDIT_FACTS},
    {_CREDIT_BUCKETS}""",
    key=("loan_id", "effective_from"),
    lookups=("loan_id",),
    by_changes=True,
)
FACILITY_VERSION = Table(
    "star",
    "dim_facility_terms",
    f"""facility_code string not null, effective_from date not null, effective_to date,
    is_current boolean not null, committed_capacity {USD}, advance_rate decimal(8,4), spread_bps decimal(8,2)""",
    key=("facility_code", "effective_from"),
)

# Daily book and hedge

LOCK_SNAPSHOT = Table(
    "star",
    "lock_snapshot",
    f"""as_of_date date not null, lock_id string not null, loan_id string, {_LOCK_CODES}, coupon_bucket string,
    status_asof string not null, rate_itm_bucket string, {_SNAPSHOT_MEASURES},
    hedge_coupon_bucket string, cell_duration decimal(8,4)""",
    key=("as_of_date", "lock_id"),
    partition="as_of_date",
    compression="zstd",
    plain=_HIGH_CARDINALITY_COLUMNS,
)
SNAPSHOT_FACT = Table(
    "star",
    "fact_lock_snapshot",
    f"""as_of_date date not null, lock_id string not null, loan_id string,
    {_surrogate_keys_ddl("channel", "product", "purpose", "coupon_bucket", "hedge_coupon_bucket", "status", "itm_bucket")},
    {_SNAPSHOT_MEASURES}""",
    key=("as_of_date", "lock_id"),
    partition="as_of_date",
    compression="zstd",
    plain=_HIGH_CARDINALITY_COLUMNS,
)
# The same table, extended with each loan's credit attributes as known on the snapshot date.
SNAPSHOT_FACT_WITH_CREDIT = replace(
    SNAPSHOT_FACT,
    columns=f"""{SNAPSHOT_FACT.columns}, {_columns_ddl("int", *[f"{role}_key" for role in ("facility", *_NOTE_ROLES)])},
    {_RISK_FACTS}, {_CREDIT_BUCKETS}, original_upb {USD}, loaded_ts timestamp not null""",
)
POSITION = Table(
    "star",
    "fact_position",
    f"""as_of_date date not null, coupon_bucket string, {_columns_ddl(USD, *BALANCES, "expected_lock_margin_usd")},
    wavg_locked_margin_pts double""",
    key=("as_of_date", "coupon_bucket"),
    partition="as_of_date",
)
HEDGE_LOT = Table(
    "star",
    "fact_hedge_lot",
    f"""as_of_date date not null, trade_id string not null, coupon_bucket string not null, side string,
    {_columns_ddl(USD, "short_upb", "mtm_usd", "dv01_usd")}, {_columns_ddl(POINTS, "price_pts", "mark_price_pts")},
    contract_key bigint""",
    key=("as_of_date", "trade_id"),
    partition="as_of_date",
)
HEDGE_CONTRACT = Table(
    "star",
    "dim_contract",
    """contract_key bigint not null, coupon_bucket string not null, settle_month string,
    first_trade_date date, last_trade_date date, coupon_bucket_key int""",
    key=("coupon_bucket", "settle_month"),
)
HEDGE_TRADE = Table(
    "star",
    "fact_trade",
    f"""trade_id string not null, trade_ts timestamp not null, trade_date date not null,
    coupon_bucket string not null, settle_month string, side string not null, notional {USD} not null,
    price_pts {POINTS}, pairoff_ts timestamp, pairoff_date date, pairoff_price_pts {POINTS},
    realized_pairoff_usd {USD}, contract_key bigint not null""",
    key=("trade_id",),
    partition="trade_date",
)
MARK = Table(
    "star",
    "fact_mark",
    f"""grain string not null, coupon_bucket string not null, period_ts timestamp not null, mark_ts timestamp,
    n_marks bigint, tba_price_pts {POINTS} not null, change_pts {POINTS}, tba_eff_duration decimal(8,4),
    period_date date not null""",
    key=("grain", "coupon_bucket", "period_ts"),
    partition="period_date",
)
CHANNEL_ATTRIBUTION = Table(
    "star",
    "fact_channel_attribution",
    f"""as_of_date date not null, channel string, {_columns_ddl(USD, "econ_sod", "econ_eod", *WATERFALL)}""",
    key=("as_of_date", "channel"),
    partition="as_of_date",
)
DESK_ATTRIBUTION = Table(
    "star",
    "fact_desk_attribution",
    f"""as_of_date date not null, {_columns_ddl(USD, "econ_sod", "econ_eod", *WATERFALL)},
    {_columns_ddl(USD, "d_hedge_mtm", "realized_pairoff_usd", "hedge_pnl_total", "net_desk_pnl")},
    hedge_offset_ratio double""",
    key=("as_of_date",),
)
NIGHT_OPENING = Table(
    "raw",
    "night_opening",
    f"run_id string not null, as_of_date date not null, econ_before {USD}, run_day date not null",
    key=("run_day", "as_of_date"),
    partition="run_day",
)
PUBLISHED_CLOSE = Table(
    "star",
    "published_close",
    f"""run_day date not null, as_of_date date not null, n_locks bigint,
    {_columns_ddl(USD, "locked_ptwlv", "econ_sod", "econ_eod", "econ_revision_usd", *PNL_COMPONENTS, "pnl_residual", "net_desk_pnl")},
    pt_coverage double, verdict string, run_id string not null""",
    key=("run_day", "as_of_date"),
    partition="run_day",
)

# Loan lifecycle

LOCK_EVENT = Table(
    "star",
    "fact_event",
    f"""event_id string not null, lock_id string not null, prior_lock_id string, event_type string not null,
    {_LOCK_CODES}, event_reason string, status_before string, status_after string,
    event_ts timestamp not null, ingested_ts timestamp not null,
    {_columns_ddl(USD, "upb_before", "upb_after", "renego_cost_usd", "extension_giveaway_usd")},
    {_columns_ddl("decimal(8,5)", "note_rate_before", "note_rate_after")},
    {_columns_ddl(POINTS, "lock_net_before", "lock_net_after", "borrower_buy_before", "borrower_buy_after")},
    {_columns_ddl(POINTS, "margin_give_pts", "price_move_at_event", "tba_price_at_event", "net_price_current")},
    loan_id string, coupon_bucket string, extension_days int, {_columns_ddl(USD, "fee_policy_usd", "fee_charged_usd")},
    event_date date not null""",
    key=("event_id",),
    partition="event_date",
    lookups=("event_id", "lock_id", "prior_lock_id"),
)
LOCK_CHAIN = Table(
    "star",
    "lock_chain",
    """lock_id string not null, prior_lock_id string, event_id string, chain_id string, relock_depth int,
    in_loop boolean not null, chain_key string not null, update_no bigint not null""",
    key=("lock_id",),
    lookups=("lock_id", "event_id", "chain_key"),
    by_changes=True,
)
EVENT_FACT = Table(
    "star",
    "fact_lock_event",
    f"""event_id string not null, event_ts timestamp not null, event_date date not null, lock_id string not null,
    loan_id string, chain_id string, event_type string not null,
    {_surrogate_keys_ddl("channel", "product", "purpose", "coupon_bucket", "status_before", "status_after")}, extension_days int,
    {_columns_ddl(USD, "fee_policy_usd", "fee_charged_usd", "renego_cost_usd", "extension_giveaway_usd")},
    {_columns_ddl(POINTS, "margin_give_pts", "tba_price_at_event")},
    {_columns_ddl("boolean", "late_arrival_ind", "soft_fallout_candidate", "soft_fallout_ind", "soft_fallout_econ_ind")}""",
    key=("event_id",),
    partition="event_date",
)
ELIGIBILITY = Table(
    "star",
    "fact_eligibility",
    f"""loan_id string not null, event_type string not null, as_of_ts timestamp not null,
    as_of_date date not null, lock_id string, property_state string,
    {_surrogate_keys_ddl("channel", "product", "purpose", "occupancy", "property_type", "note_structure")},
    {_CREDIT_FACTS}, llpa_pts {POINTS}""",
    key=("loan_id", "event_type", "as_of_ts"),
    partition="as_of_date",
)
FUNDING = Table(
    "star",
    "fact_funding",
    f"""loan_id string not null, lock_id string, fund_date date not null, lock_date date,
    {_surrogate_keys_ddl("channel", "product", "purpose", "coupon_bucket", "facility", *_NOTE_ROLES)}, {_CREDIT_FACTS},
    funded_upb {USD}, note_rate decimal(8,5), {_columns_ddl(POINTS, "lock_net_price", "borrower_buy_price")}""",
    key=("loan_id",),
    partition="fund_date",
    lookups=("loan_id",),
)
DRAW = Table(
    "star",
    "fact_draw",
    f"""draw_id string not null, loan_id string not null, facility_code string not null, fund_date date not null,
    repay_date date, draw_upb {USD}, warehouse_rate decimal(8,6), days_on_line int,
    carry_usd {USD}, nim_usd {USD}, carry_pts double, nim_pts double, fund_month date not null""",
    key=("draw_id",),
    partition="fund_month",
)
LINE_BALANCE = Table(
    "star",
    "fact_line_balance",
    f"""as_of_date date not null, facility_code string not null, n_draws bigint,
    {_columns_ddl(USD, "committed_capacity", "outstanding", "available", "aging_30plus_upb")}""",
    key=("as_of_date", "facility_code"),
    partition="as_of_date",
)
BORROWING_BASE = Table(
    "star",
    "fact_borrowing_base",
    f"""as_of_date date not null, facility_code string not null, n_unknown bigint, advance_rate decimal(8,4),
    {_columns_ddl(USD, "outstanding", "collateral_upb", "own_cash_usd", "eligible_upb", "borrowing_base_usd")},
    shortfall_usd {USD}""",
    key=("as_of_date", "facility_code"),
)
QUOTE = Table(
    "star",
    "fact_quote",
    f"""loan_id string not null, route_code string not null, quote_ts timestamp not null, quote_date date not null,
    {_surrogate_keys_ddl("route", "channel", "product", "coupon_bucket")}, net_price_pts {POINTS}, includes_msr boolean""",
    key=("loan_id", "route_code", "quote_ts"),
    partition="quote_date",
)
SALE = Table(
    "star",
    "fact_sale",
    f"""sale_id string not null, loan_id string not null, sale_date date not null, fund_date date, lock_date date,
    {_surrogate_keys_ddl("investor", "route", "channel", "product", "purpose")},
    {_columns_ddl(USD, "sold_upb", "file_fee_usd", "pairoff_pnl_usd")},
    {_columns_ddl(POINTS, "sale_price_pts", "srp_pts", "llpa_pts", "gfee_pts", "msr_fv_pts")},
    n_advices bigint, servicing_retained boolean""",
    key=("sale_id",),
    partition="sale_date",
    lookups=("sale_id",),
)
GAIN_ON_SALE = Table(
    "star",
    "fact_gain_on_sale",
    f"""loan_id string not null, sale_id string not null, {_LOCK_CODES}, sale_date date not null, lock_date date,
    {_columns_ddl(USD, "sold_upb", "carry_usd", "nim_usd", "gos_usd", "slippage_usd")},
    locked_margin_pts {POINTS}, gos_pts double, slippage_pts double, advice_ts timestamp not null,
    {_columns_ddl(USD, "funded_upb", "file_fee_usd", "pairoff_pnl_usd")}, servicing_retained boolean,
    {_columns_ddl(POINTS, "sale_price_pts", "lock_net_price", "borrower_buy_price")},
    {_columns_ddl(POINTS, "srp_pts", "llpa_pts", "gfee_pts", "msr_fv_pts")},
    {_surrogate_keys_ddl("investor", "route", "facility", "coupon_bucket")},
    {_columns_ddl(POINTS, "planned_lo_comp_pts", "planned_orig_cost_pts")}""",
    key=("loan_id",),
    partition="sale_date",
    lookups=("loan_id",),
)
VINTAGE = Table(
    "star",
    "fact_vintage",
    f"""lock_month date not null, {_LOCK_CODES}, lock_count bigint, funded_count bigint,
    locked_upb {USD}, funded_upb {USD},
    {_columns_ddl("double", "pt_count", "pt_vol", "fallout_rate", "wavg_locked_margin_pts", "avg_lock_to_fund_days")}""",
    key=("lock_month", "channel", "product", "purpose"),
)
VINTAGE_SURVIVAL = Table(
    "star",
    "fact_vintage_survival",
    f"""lock_month date not null, {_LOCK_CODES}, age_days int not null,
    {_columns_ddl("bigint", "n_at_risk", "n_funded", "n_fallout", "n_censored")},
    {_columns_ddl("double", "still_open", "cum_funded", "cum_fallout")}""",
    key=(*VINTAGE.key, "age_days"),
)

# Intraday tables

CURRENT_BOOK = Table(
    "star",
    "current_book",
    f"""lock_id string not null, as_of_ts timestamp not null, loan_id string, {_LOCK_CODES}, coupon_bucket string,
    hedge_coupon_bucket string, status_asof string not null, rate_itm_bucket string, is_funded boolean,
    pt_forecast decimal(8,6), {_columns_ddl(POINTS, "net_price_current", "lock_net_price", "borrower_buy_price")},
    {_columns_ddl(USD, "current_upb", "pt_weighted_upb", "econ_usd", "book_mtm_usd", "book_dv01_usd")}""",
    key=("lock_id",),
    by_changes=True,
)
PRINT_CHANGE = Table(
    "star",
    "fact_print_change",
    f"""print_ts timestamp not null, lock_id string not null, change_sign int not null, coupon_bucket string,
    is_funded boolean, {_columns_ddl(USD, *ENTRY_USD_COLUMNS)}, print_no int not null, print_key bigint not null""",
    key=("print_ts", "lock_id", "change_sign"),
    partition="print_key",
    lookups=("lock_id",),
)
PRINT_TOTAL = Table(
    "star",
    "fact_print_total",
    f"""print_ts timestamp not null, coupon_bucket string, n_locks bigint, {_columns_ddl(USD, *TOTAL_USD_COLUMNS)},
    print_no int not null, print_date date not null""",
    key=("print_ts", "coupon_bucket"),
    partition="print_date",
)
PRINT_POSITION = Table(
    "star",
    "fact_print_position",
    f"""print_ts timestamp not null, coupon_bucket string, {_columns_ddl(USD, *BALANCES)}, pt_coverage double,
    print_no int not null, prints_in_day int, print_date date not null""",
    key=("print_ts", "coupon_bucket"),
    partition="print_date",
)
PRINT_EVENT = Table(
    "star",
    "fact_print_event",
    f"""event_id string not null, lock_id string not null, event_type string not null, event_ts timestamp not null,
    ingested_ts timestamp not null, print_ts timestamp not null, late_arrival_ind boolean not null, upb {USD},
    print_date date not null""",
    key=("event_id",),
    partition="print_date",
)
PRINT_FLOW = Table(
    "star",
    "fact_print_flow",
    f"""print_ts timestamp not null, flow string not null, n_events bigint, n_late bigint, n_events_today bigint,
    upb {USD}, upb_today {USD}, print_date date not null""",
    key=("print_ts", "flow"),
    partition="print_date",
)
DECISION = Table(
    "star",
    "decision_log",
    """print_ts timestamp not null, status string not null, n_recommendations bigint, record_json string not null,
    print_date date not null""",
    key=("print_ts",),
    partition="print_date",
)
TRUST_VERDICT = Table(
    "star",
    "trust_verdict",
    f"market_day date not null, tested_day date, gap_usd {USD}, tolerance_usd {USD}, is_trusted boolean not null",
    key=("market_day",),
)
TICKET = Table(
    "star",
    "fact_ticket",
    f"""print_ts timestamp not null, coupon_bucket string not null, reason string, ticket_action string,
    ticket_notional {USD}, disposition string not null, print_date date not null""",
    key=("print_ts", "coupon_bucket"),
    partition="print_date",
)
DESK_PLAN = Table(
    "star",
    "desk_plan",
    """print_ts timestamp not null, coupon_bucket string, outcome string not null, total_lots int, lots int not null,
    is_withheld boolean not null, print_date date not null""",
    key=("print_ts", "coupon_bucket"),
    partition="print_date",
)
CLOSING_PLACEMENT = Table(
    "star",
    "closing_placement",
    f"""print_ts timestamp not null, lock_id string not null, from_facility string not null, to_facility string,
    outcome string not null, need_usd {USD} not null, print_date date not null""",
    key=("print_ts", "lock_id"),
    partition="print_date",
)
OVERLAY_POSITION = Table(
    "star",
    "overlay_position",
    f"""min_n int not null, print_ts timestamp not null, coupon_bucket string, n_overlaid bigint,
    {_columns_ddl(USD, "locked_ptwlv", "overlay_ptwlv", "overlay_dv01_usd")}, pt_coverage double, overlay_pt_coverage double,
    print_date date not null""",
    key=("print_ts", "coupon_bucket"),
    partition="print_date",
)
DESK_ALERT = Table(
    "star",
    "desk_alert",
    f"""print_ts timestamp not null, workflow string not null, amount_usd {USD}, details string,
    print_date date not null""",
    key=("print_ts", "workflow", "details"),
    partition="print_date",
)
DESK_CARD = Table(
    "star",
    "desk_card",
    f"""print_ts timestamp not null, workflow string not null, status string not null, provisional boolean,
    n_alerts bigint, amount_usd {USD}, frozen boolean, print_date date not null""",
    key=("print_ts", "workflow"),
    partition="print_date",
)

# Job audit and data quality

AUDIT = Table(
    "star",
    "job_audit",
    """run_id string not null, as_of_date date not null, step string not null, status string not null,
    row_count bigint, notes string, logged_ts timestamp not null""",
)
PROGRESS = Table(
    "star",
    "job_progress",
    "job string not null, done_through timestamp not null",
    key=("job",),
)
UNKNOWN_CODE = Table(
    "star",
    "unknown_code",
    "fact string not null, dimension string not null, code string not null, row_count bigint not null",
    key=("fact", "dimension", "code"),
)
UNKNOWN_CODE_BY_DATE = Table(
    "raw", "unknown_code_by_date", f"{UNKNOWN_CODE.columns}, fact_date date not null"
)
CONTROL_TOTAL = Table(
    "star",
    "control_total",
    f"""refresh_no int not null, fact_name string not null, fact_date date not null, n_rows bigint,
    control_usd {USD}, control_pts decimal(24,6)""",
    key=("refresh_no", "fact_name", "fact_date"),
    partition="refresh_no",
)
REFRESH = Table(
    "star",
    "refresh_log",
    "refresh_no int not null, finished_ts timestamp not null",
    key=("refresh_no",),
)
UNKNOWN_GAIN = Table(
    "star",
    "unknown_gain",
    "loan_id string not null, sale_id string, sale_date date, missing_inputs array<string>",
    key=("loan_id",),
)
TAPE_REPORT = Table(
    "star",
    "tape_report",
    f"""is_total boolean not null, coupon_bucket string, n_locks bigint,
    {_columns_ddl(USD, "locked_upb", "ptwlv", "hfs_upb", "sold_upb", "assumed_short_upb")},
    default_pt_share double, l2f_count double, l2f_vol double, as_of_date date not null""",
    key=("as_of_date", "is_total", "coupon_bucket"),
    partition="as_of_date",
)
TAPE_MISMATCH = Table(
    "star",
    "tape_grid_mismatch",
    "application_id string not null, rate_itm_bucket string, tape_pt decimal(8,6), grid_pt decimal(8,6)",
    key=("application_id",),
)

# Models, policy and market rates

_CELL_FIELDS = f"level_name string not null, {_columns_ddl('string', *CELL_CODES)}, as_of_date date not null, n_locks bigint"

GRID = Table(
    "ref",
    "pull_through_grid",
    f"{_CELL_FIELDS}, pt_raw double, pt_parent double, pt_forecast double",
    key=("as_of_date", "level_name", *CELL_CODES),
    partition="as_of_date",
)
GRID_WITHOUT_SAVES = Table(
    "ref",
    "pull_through_grid_without_saves",
    f"{_CELL_FIELDS}, n_saves bigint, pt_forecast double, pt_forecast_ex_save double",
    key=GRID.key,
    partition="as_of_date",
)
OUTCOME_SUM = Table(
    "ref",
    "outcome_sum",
    f"""resolve_date date not null, {_columns_ddl("string", *CELL_CODES)}, {_columns_ddl("bigint", "n_locks", "n_funded", "n_moves")},
    {_columns_ddl(USD, "locked_upb", "funded_upb")}, {_columns_ddl("decimal(24,6)", "moves", "funded_moves")},
    squared_moves decimal(36,12)""",
    key=("resolve_date", *CELL_CODES),
)
SLOPE = Table(
    "ref",
    "pull_through_slope",
    f"""channel string, as_of_date date not null, n_locks bigint, locked_upb {USD},
    pt_uncond double, avg_price_move double, pt_beta_per_point double""",
    key=("channel",),
)
CHALLENGER_SCORE = Table(
    "ref",
    "challenger_score",
    "lock_id string not null, funded_ind int, pt_model double not null",
    key=("lock_id",),
)
HEDGE_POLICY = Table(
    "ref",
    "hedge_policy",
    f"""policy_as_of date not null, {_columns_ddl("decimal(8,4) not null", "coverage_low", "coverage_high", "max_net_dv01")},
    lot_size bigint not null, max_ticket bigint not null""",
    key=("policy_as_of",),
)
PRODUCT_DURATION = Table(
    "ref",
    "product_duration",
    "product string not null, coupon_bucket string not null, eff_duration decimal(8,4) not null",
    key=("product", "coupon_bucket"),
)
RATE_SERIES = Table(
    "ref",
    "rate_series",
    """series_id string not null, native_frequency string, interpolate_daily boolean,
    landed_ts timestamp not null, file_name string not null, line_no bigint not null""",
    key=("series_id",),
)
RATE_OBSERVATION = Table(
    "ref",
    "rate_observation",
    """series_id string not null, obs_date date not null, obs_value double, is_missing boolean not null,
    pulled_ts timestamp not null, file_name string not null, line_no bigint not null, entry_no int not null,
    obs_quarter date not null""",
    key=("series_id", "obs_date"),
    partition="obs_quarter",
)
RATE_DAILY = Table(
    "ref",
    "rate_daily",
    """series_id string not null, calendar_date date not null, daily_value double, is_observed boolean not null,
    is_interpolated boolean not null, prev_obs_date date, next_obs_date date, native_frequency string""",
    key=("series_id", "calendar_date"),
)

ALL = tuple(value for value in globals().copy().values() if isinstance(value, Table))
