"""Edge cases of the curated tables and reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerline.operators import curate, dedupe, recurring, reports
from tests.helpers import UTC, budgets, rates, raw_rows

T0 = dt.datetime(2026, 5, 1, tzinfo=UTC)
EUR = [("EUR", "1")]


def row(tid, amount="1.00", date="2026-01-05", merchant="Shop", load=T0, notes="", category="Food"):
    return (tid, date, merchant, amount, "EUR", "expense", category, "", notes, "google_sheets", load)


def test_tie_in_one_load_has_one_winner_under_any_partitioning(spark):
    rows = [row("a", "1.00"), row("a", "2.00"), row("a", "2.00", notes="z"), row("b")]
    df = raw_rows(spark, rows)
    winners = set()
    for parts in (1, 3, 7):
        got = dedupe.latest_per_transaction(df.repartition(parts)).collect()
        winners.add(tuple(sorted(tuple(r) for r in got)))
    assert len(winners) == 1
    (a,) = [r for r in next(iter(winners)) if r[0] == "a"]
    assert a[3] == "2.00" and a[8] == "z"


def test_tiny_budget_percentage_is_null_but_over(spark):
    cur = curate.curate_transactions(raw_rows(spark, [row("a", "200.00")]), rates(spark, EUR))
    var = reports.budget_variance(reports.monthly_burn(cur), curate.curate_budgets(budgets(spark, [("Food", "0.01")])))
    (r,) = var.collect()
    assert r.variance_pct is None and r.over_budget is True


def _subs(spark, amounts):
    rows = [row(f"t{i}", a, date=f"2026-0{i + 1}-10", merchant="M") for i, a in enumerate(amounts)]
    cur = curate.curate_transactions(raw_rows(spark, rows), rates(spark, EUR))
    return [tuple(r) for r in recurring.subscription_tracker(cur).collect()]


def test_two_distant_prices_are_not_a_subscription(spark):
    assert _subs(spark, ["10", "10", "20", "20"]) == []


def test_half_cent_median_rounds_up(spark):
    (r,) = _subs(spark, ["10.00", "10.00", "10.01", "10.01"])
    assert r[1] == D("10.01") and r[4] == 4


def test_empty_inputs_give_empty_reports(spark):
    cur = curate.curate_transactions(raw_rows(spark, []), rates(spark, EUR))
    assert reports.monthly_burn(cur).count() == 0
    assert reports.income_vs_expense(cur).count() == 0
    assert recurring.subscription_tracker(cur).count() == 0
