"""The gated refresh: rebuild silver, check it, then rebuild gold only if every check passes.

Each table is written through the ``Warehouse``, so every write is all-or-nothing and can
be repeated. Silver is written and read back before the checks, so the checks and the
reports share one materialised copy instead of recomputing the dedupe. The gate decision
uses only the check counts, which are the only values brought to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.curate import curate_budgets, curate_transactions
from ledgerline.operators.dedupe import shaped_latest
from ledgerline.operators.incremental import packed_rows, state_rows, unpacked_rows
from ledgerline.operators.quality import (
    BUDGET_CHECKS,
    TRANSACTION_CHECKS,
    gate_passes,
    silver_checks,
    with_failures,
)
from ledgerline.operators.recurring import subscription_tracker
from ledgerline.operators.reports import budget_variance, income_vs_expense, monthly_burn
from ledgerline.schemas import (
    BUDGET_VARIANCE,
    CHECK_RESULTS,
    CURATED_BUDGETS,
    CURATED_TRANSACTIONS,
    INCOME_VS_EXPENSE,
    MONTHLY_BURN,
    SUBSCRIPTIONS,
)
from ledgerline.sources.tables import Warehouse

SILVER = ["stg_transactions", "stg_budgets"]
CHECKS = "silver_checks"
GOLD = [
    "fct_monthly_burn",
    "fct_income_vs_expense",
    "fct_budget_variance",
    "dim_subscription_tracker",
]

_SCHEMAS = {
    "stg_transactions": CURATED_TRANSACTIONS,
    "stg_budgets": CURATED_BUDGETS,
    "fct_monthly_burn": MONTHLY_BURN,
    "fct_income_vs_expense": INCOME_VS_EXPENSE,
    "fct_budget_variance": BUDGET_VARIANCE,
    "dim_subscription_tracker": SUBSCRIPTIONS,
}

STATUS_SCHEMA = "table_name string, written boolean, row_count bigint"


def read_layer_table(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.read(name, _SCHEMAS[name])


def write_gold(
    warehouse: Warehouse, transactions: DataFrame, budgets: DataFrame, tag: str | None = None
) -> dict[str, int]:
    """Write the four report tables in turn; returns the number of rows of each.

    The variance report reads the burn report just stored.
    """
    rows = {
        "fct_monthly_burn": warehouse.overwrite("fct_monthly_burn", monthly_burn(transactions), tag),
        "fct_income_vs_expense": warehouse.overwrite("fct_income_vs_expense", income_vs_expense(transactions), tag),
    }
    variance = budget_variance(read_layer_table(warehouse, "fct_monthly_burn"), budgets)
    rows["fct_budget_variance"] = warehouse.overwrite("fct_budget_variance", variance, tag)
    subscriptions = subscription_tracker(transactions)
    rows["dim_subscription_tracker"] = warehouse.overwrite("dim_subscription_tracker", subscriptions, tag)
    return rows


def gated_refresh(
    warehouse: Warehouse,
    raw: DataFrame,
    rates: DataFrame,
    raw_budgets: DataFrame,
    tag: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run the refresh; returns (per-table status, silver check results).

    The status has one row per table: whether this run wrote it and how many rows.
    Report tables not written keep their earlier content. The check results are stored as
    the table ``silver_checks``, so a stopped run shows which check failed.
    """
    spark: SparkSession = warehouse.spark
    status: list[tuple] = []
    status.append(
        ("stg_transactions", True, warehouse.overwrite("stg_transactions", curate_transactions(raw, rates), tag))
    )
    status.append(("stg_budgets", True, warehouse.overwrite("stg_budgets", curate_budgets(raw_budgets), tag)))
    txn = read_layer_table(warehouse, "stg_transactions")
    bud = read_layer_table(warehouse, "stg_budgets")
    warehouse.overwrite(CHECKS, silver_checks(txn, bud), tag)
    checks = warehouse.read(CHECKS, CHECK_RESULTS)
    if gate_passes(checks):
        status.extend((name, True, rows) for name, rows in write_gold(warehouse, txn, bud, tag).items())
    else:
        status.extend((name, False, None) for name in GOLD)
    return spark.createDataFrame(status, STATUS_SCHEMA), checks


def judged_rows(
    warehouse: Warehouse, raw: DataFrame, rates: DataFrame, raw_budgets: DataFrame, tag: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Curated transactions and budgets with the checks each row fails, stored once."""
    budgets = raw_budgets.withColumn("_raw", F.struct("category", "monthly_budget_eur"))
    judged = shaped_latest(raw, lambda latest: with_failures(state_rows(latest, rates), TRANSACTION_CHECKS))
    warehouse.overwrite("judged_transactions", packed_rows(judged), tag)
    warehouse.overwrite("judged_budgets", with_failures(curate_budgets(budgets, ("_raw",)), BUDGET_CHECKS), tag)
    return unpacked_rows(warehouse.read("judged_transactions")), warehouse.read("judged_budgets")


def quarantine_refresh(
    warehouse: Warehouse, raw: DataFrame, rates: DataFrame, raw_budgets: DataFrame, tag: str | None = None
) -> DataFrame:
    """Refresh all reports from the rows that pass every check; set the others aside.

    Returns the number of rows written per table. Rows set aside are in
    ``quarantine_transactions`` and ``quarantine_budgets``. The tables that the reports are
    built from are checked again first, and a failure there stops the run.
    """
    judged = judged_rows(warehouse, raw, rates, raw_budgets, tag)
    written = {}
    for rows, name in zip(judged, ("transactions", "budgets")):
        columns = _SCHEMAS[f"stg_{name}"].names
        bad = F.size("_failed") > 0
        written[f"quarantine_{name}"] = warehouse.overwrite(f"quarantine_{name}", rows.where(bad).select(*columns), tag)
        written[f"stg_{name}"] = warehouse.overwrite(f"stg_{name}", rows.where(~bad).select(*columns), tag)
    kept = [read_layer_table(warehouse, name) for name in SILVER]
    warehouse.overwrite(CHECKS, silver_checks(*kept), tag)
    if not gate_passes(warehouse.read(CHECKS, CHECK_RESULTS)):
        raise RuntimeError(f"rows that fail a check were kept; see the table {CHECKS}")
    written |= write_gold(warehouse, *kept, tag)
    return warehouse.spark.createDataFrame(list(written.items()), "table_name string, row_count bigint")
