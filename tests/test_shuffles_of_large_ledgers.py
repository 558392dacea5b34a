"""Jobs over a large ledger move its rows once, and spill none of them before the shuffle."""

from __future__ import annotations

import datetime as dt
import re
from contextlib import contextmanager

from pyspark.sql import functions as F

from ledgerline.operators import dedupe
from ledgerline.operators.corrections import load_removal, of_load
from ledgerline.operators.dedupe import dealt_out, latest_per_transaction
from ledgerline.operators.recurring import subscription_tracker, subscriptions_from_charges
from tests.helpers import rates, raw_rows
from tests.test_golden_ledger import LOAD1, LOAD2
from tests.test_plans import _plan


@contextmanager
def _set(spark, **values):
    names = {"parts": "spark.sql.shuffle.partitions", "broadcast": "spark.sql.autoBroadcastJoinThreshold"}
    before = {names[k]: spark.conf.get(names[k]) for k in values}
    try:
        for k, value in values.items():
            spark.conf.set(names[k], value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _row(transaction_id, amount, at):
    return (transaction_id, "2026-01-05", "Shop", amount, "EUR", "expense", "Food", "", None, "csv_upload", at)


def test_rows_are_dealt_into_parts_that_need_no_memory(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "_PART_ROWS", (1, 1_500_000))
    raw = raw_rows(spark, [_row("a", "4.00", LOAD1), _row("a", "5.00", LOAD2), _row("b", "6.00", LOAD1)])
    with _set(spark, parts="300"):
        latest = latest_per_transaction(raw)
        assert "hashpartitioning(transaction_id" in _plan(latest) and ", 300)" not in _plan(latest)
        assert sorted((r.transaction_id, r.amount) for r in latest.collect()) == [("a", "5.00"), ("b", "6.00")]
        assert ", 200)" in _plan(dealt_out(raw, "transaction_id", 200_000_000))
        # Parts that would be too large to sort are not made.
        assert ", 300)" in _plan(dealt_out(raw, "transaction_id", 400_000_000))


def test_a_removed_load_does_not_shuffle_the_log(spark):
    raw = raw_rows(spark, [_row("a", "4.00", LOAD1), _row("a", "5.00", LOAD2), _row("b", "6.00", LOAD1)])
    fx = F.broadcast(rates(spark, [("EUR", "1")]))
    with _set(spark, broadcast="-1"):
        removal = load_removal(raw, fx, of_load("csv_upload", LOAD2))
        assert "LeftSemi" in _plan(removal) and "SortMergeJoin [transaction_id" not in _plan(removal)
        assert [(r.transaction_id, r.change, str(r.new_amount_eur)) for r in removal.collect()] == [("a", "restored", "4.0000")]


def test_charges_meet_their_median_after_one_shuffle(spark):
    charges = [("StreamCo", dt.date(2026, month, 3), "9.99") for month in (1, 2, 3)] + [("Shop", dt.date(2026, 1, 4), "5.00")]
    rows = spark.createDataFrame(charges, "merchant string, date date, amount string")
    curated = rows.select("merchant", "date", F.col("amount").cast("decimal(18,4)").alias("amount_eur"), F.lit("expense").alias("type"))
    with _set(spark, broadcast="-1"):
        found = subscription_tracker(curated)
        assert "hashpartitioning(merchant, amount_eur, year_month" not in re.sub(r"#\d+", "", _plan(found))
        assert [(r.merchant, r.occurrence_count, r.last_seen) for r in found.collect()] == [("StreamCo", 3, dt.date(2026, 3, 3))]
        stored = curated.select("merchant", "amount_eur", "date", F.lit(1).alias("n"))
        again = subscriptions_from_charges(stored)
        assert "hashpartitioning(merchant, amount_eur" not in re.sub(r"#\d+", "", _plan(again))
        assert again.collect() == found.collect()
