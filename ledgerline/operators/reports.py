"""Gold layer: monthly burn, income against expense, and budget variance.

Rows are aggregated to one row per month (and category, type) before any window runs, so
the windows see a table whose size is bounded by the calendar, not by the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_key

MONEY = "decimal(18,2)"


def burn_input(curated: DataFrame) -> DataFrame:
    """Curated rows that count in the burn report: dated, categorised and converted."""
    return curated.where(
        F.col("date").isNotNull()
        & F.col("category").isNotNull()
        & F.col("amount_eur").isNotNull()
    )


def burn_totals(rows: DataFrame) -> DataFrame:
    """Unrounded EUR sum per (year_month, category, type) of burn input rows."""
    return rows.groupBy(
        month_key("date").alias("year_month"), "category", "type"
    ).agg(F.sum("amount_eur").alias("sum_eur"))


def with_running_total(totals: DataFrame) -> DataFrame:
    """Round each month's sum and add the running total within its calendar year."""
    rounded = totals.select(
        "year_month", "category", "type", F.col("sum_eur").cast(MONEY).alias("total_eur")
    )
    w = (
        Window.partitionBy(F.substring("year_month", 1, 4), "category", "type")
        .orderBy("year_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rounded.withColumn("ytd_total_eur", F.sum("total_eur").over(w).cast(MONEY))


def monthly_burn(curated: DataFrame) -> DataFrame:
    """Total EUR per month, category and type, with a running total restarting each year.

    Income and expense rows alike; rows without a category are left out. Each month's sum
    is rounded half up to 2 places and the running total adds the rounded sums.
    """
    return with_running_total(burn_totals(burn_input(curated)))


def cash_flow_totals(curated: DataFrame) -> DataFrame:
    """Income and expense per month, each rounded to 2 places; a missing side is 0.00."""
    dated = curated.where(F.col("date").isNotNull())
    zero = F.lit(0).cast(MONEY)
    return dated.groupBy(month_key("date").alias("year_month")).agg(
        F.coalesce(
            F.sum(F.when(F.col("type") == "income", F.col("amount_eur"))).cast(MONEY), zero
        ).alias("total_income_eur"),
        F.coalesce(
            F.sum(F.when(F.col("type") == "expense", F.col("amount_eur"))).cast(MONEY), zero
        ).alias("total_expense_eur"),
    )


def with_net_and_rolling(monthly: DataFrame, window: int = 3) -> DataFrame:
    """Add net cash flow and its mean over this row and up to ``window - 1`` rows before.

    The mean runs over rows in month order, not calendar months: gaps are skipped and
    years are crossed. The window has no partition key; it runs over one row per month.
    """
    w = Window.orderBy("year_month").rowsBetween(-(window - 1), Window.currentRow)
    net = (F.col("total_income_eur") - F.col("total_expense_eur")).cast(MONEY)
    return monthly.withColumn("net_eur", net).withColumn(
        "rolling_3m_avg_net_eur", F.round(F.avg("net_eur").over(w), 2).cast(MONEY)
    ).select(
        "year_month",
        "total_income_eur",
        "total_expense_eur",
        "net_eur",
        "rolling_3m_avg_net_eur",
    )


def income_vs_expense(curated: DataFrame, window: int = 3) -> DataFrame:
    """Monthly income, expense, net and the rolling mean of net, in EUR."""
    return with_net_and_rolling(cash_flow_totals(curated), window)


def budget_actuals(burn: DataFrame) -> DataFrame:
    """Actual spend per month and category, summed from the rounded expense totals."""
    return (
        burn.where(F.col("type") == "expense")
        .groupBy("year_month", "category")
        .agg(F.sum("total_eur").cast(MONEY).alias("actual_eur"))
    )


def budget_variance(burn: DataFrame, budgets: DataFrame) -> DataFrame:
    """Each month's spend per category against that category's monthly budget.

    Spend drives the rows: a budget without spend gives none, and a repeated budget
    category gives one row per budget row. The percentage is NULL when the budget is NULL
    or zero or the value does not fit DECIMAL(8,2); equal spend is not over budget.
    """
    actual = budget_actuals(burn)
    b = budgets.select("category", F.col("monthly_budget_eur").alias("budget_eur"))
    joined = actual.join(b, "category", "left")
    variance = F.col("actual_eur") - F.col("budget_eur")
    pct = F.try_divide(variance * 100, F.col("budget_eur"))
    return joined.select(
        "year_month",
        "category",
        "actual_eur",
        "budget_eur",
        variance.try_cast(MONEY).alias("variance_eur"),
        F.round(pct, 2).try_cast("decimal(8,2)").alias("variance_pct"),
        (F.col("actual_eur") > F.col("budget_eur")).alias("over_budget"),
    )


def category_share(burn: DataFrame) -> DataFrame:
    """Each category's share of the month's expense, in percent rounded half up to 2 places.

    One row per expense row of the burn report; month_total_eur is the sum of that month's
    expense totals. The share is NULL when the month totals to zero or it does not fit.
    """
    expenses = burn.where(F.col("type") == "expense").select("year_month", "category", "total_eur")
    month = Window.partitionBy("year_month")
    total = F.sum("total_eur").over(month).cast(MONEY)
    with_total = expenses.withColumn("month_total_eur", total)
    share = F.try_divide(F.col("total_eur") * 100, F.col("month_total_eur"))
    return with_total.withColumn(
        "share_pct", F.round(share, 2).try_cast("decimal(9,2)")
    )
