"""Spark analytics for a lender that locks, funds, hedges and sells home loans."""

from ratelock.mart.store import Mart
from ratelock.session import build_session
from ratelock.sources.feeds import Feeds

__all__ = ["Feeds", "Mart", "build_session"]
