"""Merchant reports and version histories on small ledgers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerline.operators import curate, dedupe, merchants
from ledgerline.plans import ingest
from ledgerline.plans.refresh import gated_refresh
from ledgerline.schemas import RAW_TRANSACTIONS
from ledgerline.sources.tables import Warehouse, shared_folder
from tests.helpers import UTC, budgets, rates, raw_rows

T1, T2, T3 = (dt.datetime(2026, 5, day, tzinfo=UTC) for day in (1, 2, 3))


def row(id_, date, merchant, amount, category="Food", source="google_sheets", at=T1, account="", type_="expense"):
    return (id_, date, merchant, amount, "EUR", type_, category, account, "", source, at)


def curated(spark, rows):
    return curate.curate_transactions(raw_rows(spark, rows), rates(spark, [("EUR", "1")]))


def test_spend_is_compared_with_the_same_month_of_the_year_before(spark):
    rows = [row("a", "2024-03-01", "Shop", "10"), row("b", "2025-03-09", "Shop", "25"), row("c", "2025-03-10", "Shop", "5"),
            row("d", "2025-04-01", "Shop", "7"), row("e", "2027-03-01", "Shop", "1"), row("f", "2025-03-01", "shop", "2")]
    got = {(r[0], r[1]): tuple(r)[2:] for r in merchants.merchant_spend_trend(curated(spark, rows)).collect()}
    assert got == {
        ("Shop", "2024-03"): (D(10), None, None), ("Shop", "2025-03"): (D(30), D(10), D(20)),
        ("Shop", "2025-04"): (D(7), None, None), ("Shop", "2027-03"): (D(1), None, None),
        ("shop", "2025-03"): (D(2), None, None),
    }


def test_double_entries_lie_within_three_days_in_either_direction(spark):
    rows = [row("s", "2026-01-10", "Cafe", "4.50")]
    rows += [row(f"c{d:02}", f"2026-01-{d:02}", "CAFE", "4.50", source="csv_upload") for d in range(5, 16)]
    rows += [row("other", "2026-01-10", "Cafe", "4.50", source="csv_upload", account="Joint")]
    got = merchants.double_entries(curated(spark, rows)).collect()
    assert sorted((r.sheet_id, r.csv_id) for r in got) == [("s", f"c{d:02}") for d in range(7, 14)]


def test_category_comes_from_most_rows_and_the_smallest_on_a_tie(spark):
    rows = [row("a", "", "Shop", "1", "Fun"), row("b", "", "Shop", "1", "Food"), row("c", "", "Shop", "1", ""),
            row("d", "", "Kiosk", "1", " "), row("e", "", "Shop", "1", "", type_="income")]
    got = {r[0]: tuple(r)[4:] for r in merchants.suggest_categories(curated(spark, rows)).collect()}
    assert got == {"c": ("Food", 1, 2), "d": (None, 0, 0), "e": (None, 0, 0)}


def test_history_keeps_returning_values_and_skips_repeats(spark):
    rows = [row("a", "2026-01-01", "Shop", x, at=at) for x, at in (("1", T1), ("1", T2), ("2", T3))]
    rows += [row("b", "2026-01-01", "Shop", x, at=at) for x, at in (("1", T1), ("2", T2), ("1", T3))] + [row("  ", "", "", "")]
    got = dedupe.transaction_history(raw_rows(spark, rows)).orderBy("transaction_id", "version_no").collect()
    naive = lambda t: t and t.replace(tzinfo=None)
    assert [(r.transaction_id, r.version_no, r.amount, r.valid_to is None) for r in got] == [
        ("a", 1, "1", False), ("a", 2, "2", True), ("b", 1, "1", False), ("b", 2, "2", False), ("b", 3, "1", True)]
    assert got[0].valid_to == got[1].valid_from and naive(got[2].valid_to) == naive(got[3].valid_from)


def test_stopped_refresh_stores_the_failed_check(spark):
    wh = Warehouse(spark, shared_folder(spark, "failed-check"), fresh=True)
    raw = raw_rows(spark, [row("a", "2026-01-01", "Shop", "-1")])
    gated_refresh(wh, raw, rates(spark, [("EUR", "1")]), budgets(spark, [("Food", "10")]))
    failed = wh.read("silver_checks").where("failures > 0").collect()
    assert sorted((r.column_name, r.check_kind) for r in failed) == [("amount", "expression_is_true"), ("amount_eur", "expression_is_true")]
    assert not wh.exists("fct_monthly_burn")


def test_sheet_load_stores_its_counts(spark):
    wh = Warehouse(spark, shared_folder(spark, "sheet-counts"), fresh=True)
    sheet = raw_rows(spark, [row("a", "2026-01-01", "Shop", "1"), row("", "2026-01-01", "Shop", "1")]).select(*RAW_TRANSACTIONS.names[:9])
    ingest.snapshot_load(wh, sheet, budgets(spark, [("Food", "10")]), T1)
    counts = wh.read(ingest.SHEET_SUMMARY).first()
    assert (counts.total_rows, counts.valid_rows, counts.skipped_rows) == (2, 1, 1)
