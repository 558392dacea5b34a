"""Taking back loads, compacting the log and restated months against plain recomputation."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import corrections as CO
from ledgerline.operators.curate import curate_transactions
from ledgerline.operators.dedupe import latest_per_transaction, transaction_history
from ledgerline.operators.reports import income_vs_expense
from ledgerline.plans.ingest import RAW
from ledgerline.plans.maintenance import REMOVED, undo_load
from ledgerline.sources.tables import Warehouse
from tests.conftest import scale_dirs
from tests.helpers import rates, raw_rows

UTC = dt.timezone.utc


def _bag(df):
    return Counter(map(tuple, df.collect()))


def _row(transaction_id, amount, day, source="csv_upload", date="2026-01-05"):
    at = dt.datetime(2026, *day, tzinfo=UTC)
    return (transaction_id, date, "Shop", amount, "EUR", "expense", "Food", "", "", source, at)


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = str(scale_dirs(data_root)[-1])
    return spark.read.parquet(f"{folder}/raw_txn.parquet"), spark.read.parquet(f"{folder}/fx_rates.parquet")


def test_a_load_is_taken_back(spark):
    raw = [
        _row("a", "1", (1, 6)), _row("a", "2", (1, 8)), _row("b", "3", (1, 8)), _row("b", "3", (1, 8)),
        _row("c", "4", (1, 8)), _row("c", "5", (1, 9)), _row("d", "6", (1, 8), "google_sheets"), _row(" ", "7", (1, 8)),
    ]
    wh, fx = Warehouse(spark, tempfile.mkdtemp(prefix="ledger-undo-"), fresh=True), rates(spark, [("EUR", "1")])
    wh.overwrite(RAW, raw_rows(spark, raw))
    got = undo_load(wh, fx, "csv_upload", dt.datetime(2026, 1, 8, tzinfo=UTC))
    assert {(r.transaction_id, r.change, str(r.old_amount_eur), str(r.new_amount_eur)) for r in got.collect()} == {
        ("a", "restored", "2.0000", "1.0000"), ("b", "removed", "3.0000", "None"),
    }
    assert sorted(r.amount for r in wh.read(REMOVED).collect()) == ["2", "3", "3", "4", "7"]
    assert sorted(r.amount for r in wh.read(RAW).collect()) == ["1", "5", "6"]
    assert {(r.transaction_id, int(r.amount)) for r in wh.read("stg_transactions").collect()} == {("a", 1), ("c", 5), ("d", 6)}


def test_compacting_keeps_reports_and_histories(spark, odd):
    raw, _ = odd
    small = spark.createDataFrame(CO.compacted_log(raw).collect(), raw.schema)
    later = raw.where(F.pmod(F.xxhash64("transaction_id"), F.lit(5)) == 0).withColumn("_ingested_at", F.lit(dt.datetime(2027, 1, 1, tzinfo=UTC)))
    assert small.count() < raw.count()
    assert small.groupBy("transaction_id", "_ingested_at").count().where("count > 1").count() == 0
    for a, b in ((raw, small), (raw.unionByName(later), small.unionByName(later))):
        assert _bag(latest_per_transaction(a)) == _bag(latest_per_transaction(b))
        assert _bag(transaction_history(a)) == _bag(transaction_history(b))
    assert _bag(CO.compacted_log(small)) == _bag(small)


def test_restated_months_equal_the_reports_of_their_time(odd):
    raw, fx = odd
    got = {}
    for r in CO.restated_months(raw, fx, dt.date(2021, 2, 1), dt.date(2026, 9, 1)).collect():
        got.setdefault(r.as_of, {})[r.year_month] = tuple(r)[2:]
    days = [dt.date(2021, 2, 1), dt.date(2024, 6, 1), dt.date(2024, 7, 1), dt.date(2026, 9, 1)]
    reports = {}
    for day in days:
        start = dt.datetime(day.year, day.month, 1, tzinfo=UTC)
        report = income_vs_expense(curate_transactions(raw.where(F.col("_ingested_at") < F.lit(start)), fx)).collect()
        reports[day] = {r.year_month: (r.total_income_eur, r.total_expense_eur, r.net_eur) for r in report}
        assert {month: row[:3] for month, row in got.get(day, {}).items()} == reports[day]
    before, after = reports[days[1]], got[days[2]]
    for month, row in after.items():
        assert row[3] == (row[2] - before[month][2] if month in before else None)


def test_a_month_left_without_transactions_vanishes(spark):
    raw = raw_rows(spark, [_row("a", "1", (1, 6)), _row("a", "1", (3, 6), date="2026-02-05"), _row("a", "1", (3, 7), date="2026-02-05")])
    got = CO.restated_months(raw, rates(spark, [("EUR", "1")]), dt.date(2026, 1, 1), dt.date(2026, 5, 1)).collect()
    assert sorted((str(r.as_of), r.year_month, str(r.restated_eur)) for r in got) == [
        ("2026-02-01", "2026-01", "None"), ("2026-03-01", "2026-01", "0.00"), ("2026-04-01", "2026-02", "None"), ("2026-05-01", "2026-02", "0.00"),
    ]
