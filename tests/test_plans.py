"""Physical plans stay in the JVM and use the intended join strategies."""

from __future__ import annotations

from ledgerline.operators import curate, recurring, reports
from ledgerline.plans import folder_jobs as J
from tests.conftest import scale_dirs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _inputs(spark, data_root):
    folder = scale_dirs(data_root)[0]
    raw = spark.read.parquet(str(folder / "raw_txn.parquet"))
    rates = spark.read.parquet(str(folder / "fx_rates.parquet"))
    budgets = spark.read.parquet(str(folder / "raw_budgets.parquet"))
    return raw, rates, budgets


def test_no_python_in_report_plans(spark, data_root):
    raw, rates, budgets = _inputs(spark, data_root)
    cur = curate.curate_transactions(raw, rates)
    burn = reports.monthly_burn(cur)
    for df in (
        cur,
        burn,
        reports.income_vs_expense(cur),
        reports.budget_variance(burn, curate.curate_budgets(budgets)),
        recurring.subscription_tracker(cur),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rate_lookup_is_broadcast(spark, data_root):
    raw, rates, _ = _inputs(spark, data_root)
    plan = _plan(curate.curate_transactions(raw, rates))
    assert "BroadcastHashJoin" in plan


def test_dedupe_aggregates_before_the_shuffle(spark, data_root):
    raw, rates, _ = _inputs(spark, data_root)
    plan = _plan(curate.curate_transactions(raw, rates))
    assert "partial_max" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    folder = str(scale_dirs(data_root)[0])
    plan = _plan(J.fx_convert(spark, folder))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0] if "ReadSchema: " in plan else plan
    assert "notes" not in read_schema
