"""Builders of small ledgers for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.schemas import FX_RATES, RAW_BUDGETS, RAW_TRANSACTIONS

UTC = dt.timezone.utc


def raw_rows(spark, rows):
    """Raw rows from tuples of the nine input columns plus (_source, _ingested_at)."""
    return spark.createDataFrame(rows, RAW_TRANSACTIONS)


def rates(spark, pairs):
    return spark.createDataFrame([(c, Decimal(r)) for c, r in pairs], FX_RATES)


def budgets(spark, pairs, at=dt.datetime(2026, 5, 1, tzinfo=UTC)):
    return spark.createDataFrame([(c, b, at) for c, b in pairs], RAW_BUDGETS)
