"""A thirteen-row ledger whose reports are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline.operators import curate, recurring, reports, views
from tests.helpers import UTC, budgets, rates, raw_rows

LOAD1 = dt.datetime(2026, 5, 1, tzinfo=UTC)
LOAD2 = dt.datetime(2026, 5, 2, tzinfo=UTC)

LEDGER = [
    ("t01", "2025-02-14", "Payroll", "500.00", "EUR", "income", "Salary", 1),
    ("t02", "2025-12-01", "Payroll", "1000.00", "EUR", "income", "Salary", 1),
    ("t03", "2025-12-05", "StreamCo", "10.00", "EUR", "expense", "Subscriptions", 1),
    ("t04", "2025-12-09", "Grocer", "90.00", "EUR", "expense", "Groceries", 1),
    ("t05", "2026-01-05", "StreamCo", "10.20", "EUR", "expense", "Subscriptions", 1),
    ("t06", "2026-02-01", "Payroll", "2000.00", "EUR", "income", "Salary", 1),
    ("t07", "2026-02-05", "StreamCo", "10.00", "EUR", "expense", "Subscriptions", 1),
    ("t08", "2026-02-07", "Grocer", "50.00", "EUR", "expense", "Groceries", 1),
    ("t08", "2026-02-07", "Grocer", "120.00", "EUR", "expense", "Groceries", 2),
    ("t09", "2026-02-10", "Airline", "100.00", "USD", "expense", "Travel", 1),
    ("t10", "2026-02-11", "Kiosk", "1000.00", "INR", "expense", "", 1),
    ("t11", "2026-04-05", "StreamCo", "9.80", "EUR", "expense", "Subscriptions", 1),
    ("t12", "2026-04-20", "StreamCo", "10.21", "EUR", "expense", "Subscriptions", 1),
]


@pytest.fixture(scope="module")
def curated(spark):
    rows = [
        (t, d, m, a, c, ty, cat, "", "", "google_sheets" if load == 1 else "csv_upload", LOAD1 if load == 1 else LOAD2)
        for t, d, m, a, c, ty, cat, load in LEDGER
    ]
    fx = rates(spark, [("EUR", "1"), ("USD", "0.926"), ("INR", "0.011")])
    return curate.curate_transactions(raw_rows(spark, rows), fx).cache()


@pytest.fixture(scope="module")
def budget_table(spark):
    return curate.curate_budgets(
        budgets(spark, [("Groceries", "100"), ("Subscriptions", "10"), ("Housing", "800")])
    )


def test_curated(curated):
    by_id = {r.transaction_id: r for r in curated.collect()}
    assert len(by_id) == 12
    assert by_id["t08"].amount == D("120.00")
    assert by_id["t09"].amount_eur == D("92.6000")
    assert by_id["t10"].amount_eur == D("11.0000") and by_id["t10"].category is None


def test_monthly_burn(curated):
    got = {(r.year_month, r.category, r.type): (r.total_eur, r.ytd_total_eur) for r in reports.monthly_burn(curated).collect()}
    assert got == {
        ("2025-02", "Salary", "income"): (D("500.00"), D("500.00")),
        ("2025-12", "Groceries", "expense"): (D("90.00"), D("90.00")),
        ("2025-12", "Salary", "income"): (D("1000.00"), D("1500.00")),
        ("2025-12", "Subscriptions", "expense"): (D("10.00"), D("10.00")),
        ("2026-01", "Subscriptions", "expense"): (D("10.20"), D("10.20")),
        ("2026-02", "Groceries", "expense"): (D("120.00"), D("120.00")),
        ("2026-02", "Salary", "income"): (D("2000.00"), D("2000.00")),
        ("2026-02", "Subscriptions", "expense"): (D("10.00"), D("20.20")),
        ("2026-02", "Travel", "expense"): (D("92.60"), D("92.60")),
        ("2026-04", "Subscriptions", "expense"): (D("20.01"), D("40.21")),
    }


def test_income_vs_expense(curated):
    got = [tuple(r) for r in reports.income_vs_expense(curated).orderBy("year_month").collect()]
    assert got == [
        ("2025-02", D("500.00"), D("0.00"), D("500.00"), D("500.00")),
        ("2025-12", D("1000.00"), D("100.00"), D("900.00"), D("700.00")),
        ("2026-01", D("0.00"), D("10.20"), D("-10.20"), D("463.27")),
        ("2026-02", D("2000.00"), D("233.60"), D("1766.40"), D("885.40")),
        ("2026-04", D("0.00"), D("20.01"), D("-20.01"), D("578.73")),
    ]


def test_budget_variance(curated, budget_table):
    got = {
        (r.year_month, r.category): tuple(r)[2:]
        for r in reports.budget_variance(reports.monthly_burn(curated), budget_table).collect()
    }
    assert got == {
        ("2025-12", "Groceries"): (D("90.00"), D("100.00"), D("-10.00"), D("-10.00"), False),
        ("2025-12", "Subscriptions"): (D("10.00"), D("10.00"), D("0.00"), D("0.00"), False),
        ("2026-01", "Subscriptions"): (D("10.20"), D("10.00"), D("0.20"), D("2.00"), True),
        ("2026-02", "Groceries"): (D("120.00"), D("100.00"), D("20.00"), D("20.00"), True),
        ("2026-02", "Subscriptions"): (D("10.00"), D("10.00"), D("0.00"), D("0.00"), False),
        ("2026-02", "Travel"): (D("92.60"), None, None, None, None),
        ("2026-04", "Subscriptions"): (D("20.01"), D("10.00"), D("10.01"), D("100.10"), True),
    }


def test_subscriptions(curated):
    got = [tuple(r) for r in recurring.subscription_tracker(curated).collect()]
    assert got == [("StreamCo", D("10.00"), dt.date(2025, 12, 5), dt.date(2026, 4, 5), 4)]


def test_year_to_date_and_month_views(curated, budget_table):
    cash = reports.income_vs_expense(curated)
    as_of = dt.date(2026, 5, 10)
    assert [tuple(r) for r in views.ytd_summary(cash, as_of).collect()] == [
        (D("2000.00"), D("263.81"), D("1736.19"), D("500.00"), D("1236.19"))
    ]
    variance = reports.budget_variance(reports.monthly_burn(curated), budget_table)
    default = [r.year_month for r in views.available_months(variance, as_of).collect() if r.is_default]
    assert default == ["2026-04"]
    assert [tuple(r) for r in views.over_budget_categories(variance, as_of).collect()] == [
        ("2026-04", "Subscriptions")
    ]


def test_ytd_without_rows_gives_no_row(spark):
    empty = spark.createDataFrame(
        [], "year_month string, total_income_eur decimal(18,2), total_expense_eur decimal(18,2), net_eur decimal(18,2), rolling_3m_avg_net_eur decimal(18,2)"
    )
    assert views.ytd_summary(empty, dt.date(2026, 5, 10)).count() == 0


def test_gate_writes_gold_then_keeps_it_when_a_check_fails(spark):
    import tempfile

    from ledgerline.plans.refresh import gated_refresh
    from ledgerline.sources.tables import Warehouse

    fx = rates(spark, [("EUR", "1"), ("USD", "0.926"), ("INR", "0.011")])
    rows = [
        (t, d, m, a, c, ty, cat, "", "", "google_sheets" if load == 1 else "csv_upload", LOAD1 if load == 1 else LOAD2)
        for t, d, m, a, c, ty, cat, load in LEDGER
    ]
    raw = raw_rows(spark, rows)
    raw_b = budgets(spark, [("Groceries", "100"), ("Subscriptions", "10"), ("Housing", "800")])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ledger-gate-"), fresh=True)
    status, _ = gated_refresh(wh, raw, fx, raw_b)
    first = {r.table_name: (r.written, r.row_count) for r in status.collect()}
    assert first["fct_monthly_burn"] == (True, 10)
    assert first["dim_subscription_tracker"] == (True, 1)
    # a currency without a rate fails the amount_eur checks; gold keeps its content
    bad = raw.unionByName(raw_rows(spark, [("t99", "2026-03-01", "Shop", "5.00", "GBP", "expense", "Food", "", "", "csv_upload", LOAD2)]))
    status, checks = gated_refresh(wh, bad, fx, raw_b)
    second = {r.table_name: (r.written, r.row_count) for r in status.collect()}
    assert second["stg_transactions"] == (True, 13)
    assert second["fct_monthly_burn"] == (False, None)
    assert wh.read("fct_monthly_burn").count() == 10
    failing = {(r.column_name, r.check_kind) for r in checks.collect() if r.failures}
    assert ("currency", "accepted_values") in failing and ("amount_eur", "not_null") in failing
