"""Detect daily anomalies in very large transaction tables with Spark."""

from tallywatch.operators.detect import Thresholds, count_daily, detect, flag, score
from tallywatch.operators.scope import keep_dates, keep_orders
from tallywatch.plans.reports.refresh import Report, refresh_report
from tallywatch.sources.transactions import as_transactions
from tallywatch.sources.warehouse import Warehouse

__all__ = [
    "Report",
    "Thresholds",
    "Warehouse",
    "as_transactions",
    "count_daily",
    "detect",
    "flag",
    "keep_dates",
    "keep_orders",
    "refresh_report",
    "score",
]
