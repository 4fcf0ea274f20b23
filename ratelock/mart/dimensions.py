"""Code dimensions, either seeded from a static list or populated incrementally from the feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratelock.codes import ITM_BUCKETS, ITM_UPPER_BOUNDS
from ratelock.functions.locks import parse_coupon_code
from ratelock.mart.store import Table
from ratelock.sources.literals import create_literal_table


@dataclass(frozen=True)
class Dimension:
    """A dimension that maps each natural key `<name>_code` to a surrogate key `<name>_key`.

    `seeds` are (code, *attributes) rows, assigned sequential keys starting at 1. `sources` are the (feed, column)
    pairs from which new codes are loaded, and `describe` derives their attributes from the code.
    """

    name: str
    attributes: str = ""
    seeds: tuple[tuple, ...] = ()
    sources: tuple[tuple[str, str], ...] = ()
    describe: Callable[[str], dict[str, Column]] = lambda code: {}

    @property
    def table(self) -> Table:
        """The dimension's table definition in the star schema."""
        key_ddl = f"{self.name}_key int not null, {self.name}_code string not null"
        schema_ddl = f"{key_ddl}, {self.attributes}" if self.attributes else key_ddl
        return Table("star", f"dim_{self.name}", schema_ddl, key=(f"{self.name}_code",))

    def seed_rows(self, spark: SparkSession) -> DataFrame:
        """Return the seed rows with their surrogate keys."""
        return create_literal_table(
            spark,
            [(key, *seed) for key, seed in enumerate(self.seeds, start=1)],
            self.table.columns,
        )


# The desk's standard code lists. Surrogate keys are assigned by position, so add new seeds at the end.
_SEEDED = (
    Dimension(
        "channel",
        "channel_group string",
        (
            ("direct", "retail"),
            ("retail", "retail"),
            ("wholesale", "third_party"),
            ("correspondent", "third_party"),
            ("jv", "partner"),
        ),
    ),
    Dimension(
        "purpose",
        "purpose_group string",
        (("purchase", "purchase"), ("rate_term_refi", "refi"), ("cashout", "refi")),
    ),
    Dimension(
        "status",
        "is_open boolean, is_hfs boolean, is_terminal boolean, status_sort int",
        (
            ("locked", True, False, False, 10),
            ("approved", True, False, False, 20),
            ("ctc", True, False, False, 30),
            ("scheduled", True, False, False, 40),
            ("funded", False, True, False, 50),
            ("fallen_out", False, False, True, 80),
            ("expired", False, False, True, 85),
            ("sold", False, False, True, 90),
        ),
    ),
    Dimension(
        "itm_bucket",
        "price_move_low decimal(8,4), price_move_high decimal(8,4)",
        tuple(zip(ITM_BUCKETS, (None, *ITM_UPPER_BOUNDS), (*ITM_UPPER_BOUNDS, None))),
    ),
    Dimension("occupancy", seeds=(("primary",), ("second",), ("investment",))),
    Dimension(
        "property_type",
        "units_typical int, project_flag boolean",
        (
            ("sfr", 1, False),
            ("pud", 1, True),
            ("condo", 1, True),
            ("coop", 1, True),
            ("2_4_unit", 2, False),
            ("manufactured", 1, False),
            ("attached", 1, False),
        ),
    ),
    Dimension(
        "note_structure",
        """amortization_type string, arm_index string, arm_margin_bps decimal(8,2), arm_initial_period_mo int,
        arm_reset_period_mo int, io_flag boolean, io_term_months int, buydown_type string, buydown_term_months int""",
        (
            ("FIX_30", "fixed", None, None, None, None, False, None, "none", None),
            ("FIX_15", "fixed", None, None, None, None, False, None, "none", None),
            (
                "ARM_5_6_SOFR",
                "arm",
                "sofr",
                Decimal(300),
                60,
                6,
                False,
                None,
                "none",
                None,
            ),
            (
                "ARM_7_6_SOFR",
                "arm",
                "sofr",
                Decimal(300),
                84,
                6,
                False,
                None,
                "none",
                None,
            ),
            ("FIX_30_IO10", "fixed", None, None, None, None, True, 120, "none", None),
            ("FIX_30_BD21", "fixed", None, None, None, None, False, None, "2_1", 24),
            ("FIX_30_BD10", "fixed", None, None, None, None, False, None, "1_0", 12),
        ),
    ),
)

_FROM_FEEDS = (
    Dimension("product", sources=(("rate_locks", "product"),)),
    Dimension(
        "coupon_bucket",
        "agency_family string, term_months int, coupon_rate decimal(6,3)",
        describe=parse_coupon_code,
        sources=(
            ("rate_locks", "coupon_bucket"),
            ("rate_locks", "hedge_coupon_bucket"),
            ("hedge_trades", "coupon_bucket"),
        ),
    ),
    Dimension("investor", sources=(("loan_sales", "investor_code"),)),
    Dimension(
        "route",
        sources=(("loan_sales", "route_code"), ("best_ex_quotes", "route_code")),
    ),
    Dimension("facility", sources=(("warehouse_draws", "facility_code"),)),
)

DIMENSIONS = {dimension.name: dimension for dimension in (*_SEEDED, *_FROM_FEEDS)}

# Maps the role in a fact table's `<role>_key` to its (dimension, code column).
ROLES = {name: (name, name) for name in DIMENSIONS} | {
    "status": ("status", "status_asof"),
    "status_before": ("status", "status_before"),
    "status_after": ("status", "status_after"),
    "itm_bucket": ("itm_bucket", "rate_itm_bucket"),
    "hedge_coupon_bucket": ("coupon_bucket", "hedge_coupon_bucket"),
    "investor": ("investor", "investor_code"),
    "route": ("route", "route_code"),
    "facility": ("facility", "facility_code"),
}


def get_dimension_roles(fact_table: Table) -> dict[str, tuple[str, str]]:
    """Return the (dimension, code column) for each surrogate key role of a fact table, in schema order."""
    return {
        role: ROLES[role]
        for role in StructType.fromDDL(fact_table.columns)[
            "unknown_codes"
        ].dataType.names
    }


def build_seeded_dimensions(spark: SparkSession, *names: str) -> dict[str, DataFrame]:
    """Build the named seeded dimensions without a mart. The rows match those stored in every mart."""
    return {name: DIMENSIONS[name].seed_rows(spark) for name in names}
