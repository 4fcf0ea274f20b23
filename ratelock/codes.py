"""Constants for lock statuses and moneyness buckets."""

from decimal import Decimal

# A lock moves through the open statuses, then either funds and is sold, or falls out.
OPEN_STATUSES = ("locked", "approved", "ctc", "scheduled")
LOCKED = "locked"
FUNDED = "funded"
SOLD = "sold"
FALLOUT_STATUSES = ("fallen_out", "expired", "withdrawn", "denied")

# The book covers everything exposed to price risk: open locks and funded loans held for sale.
BOOK_STATUSES = (*OPEN_STATUSES, FUNDED)
TERMINAL_STATUSES = (*FALLOUT_STATUSES, SOLD)
CLOSING_STATUSES = ("ctc", "scheduled")

# Moneyness buckets from the borrower's perspective, and the inclusive upper bound of each bucket
# except the last, in points of price move since the lock.
ITM_BUCKETS = ("itm_deep", "itm", "atm", "otm", "otm_deep")
ITM_UPPER_BOUNDS = (
    Decimal("-0.75"),
    Decimal("-0.25"),
    Decimal("0.25"),
    Decimal("0.75"),
)

# Borrowers in these buckets could get equal or better pricing from another lender.
SHOPPING_BUCKETS = ("atm", "otm", "otm_deep")
