"""Data behind the report panels: chart series, the shown month and year-to-date figures.

All inputs here are report tables with at most one row per month (and category), so the
few unpartitioned windows below work on calendar-sized data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def expense_burn(burn: DataFrame) -> DataFrame:
    """The expense side of the monthly burn report, for the burn chart."""
    return burn.where(F.col("type") == "expense").select(
        "year_month", "category", "total_eur", "ytd_total_eur"
    )


def cash_flow_series(cash_flow: DataFrame) -> DataFrame:
    """One row per month and measure: Income, Expense and Net."""
    labelled = cash_flow.select(
        "year_month",
        F.col("total_income_eur").alias("Income"),
        F.col("total_expense_eur").alias("Expense"),
        F.col("net_eur").alias("Net"),
    )
    return labelled.unpivot("year_month", ["Income", "Expense", "Net"], "metric", "eur")


def _year(as_of: dt.date) -> int:
    return as_of.year


def prior_year_comparable(cash_flow: DataFrame, as_of: dt.date) -> DataFrame:
    """Last year's monthly rows for the month numbers present in the current year."""
    y = _year(as_of)
    month_no = F.substring("year_month", 6, 2)
    current = cash_flow.where(F.substring("year_month", 1, 4) == str(y)).select(
        month_no.alias("month_no")
    )
    prior = cash_flow.where(F.substring("year_month", 1, 4) == str(y - 1)).withColumn(
        "month_no", month_no
    )
    return prior.join(current, "month_no", "left_semi").drop("month_no")


def ytd_summary(cash_flow: DataFrame, as_of: dt.date) -> DataFrame:
    """Year-to-date income, expense and net, and the change in net against last year.

    Current rows are every month of the as-of year, future ones included. The comparison
    covers last year's months whose month number occurs this year; without any, the
    previous net and the delta are NULL. No input rows give no row.
    """
    y = str(_year(as_of))
    tagged = cash_flow.select(
        (F.substring("year_month", 1, 4) == y).alias("is_current"),
        F.lit(False).alias("is_prior"),
        "total_income_eur",
        "total_expense_eur",
        "net_eur",
    ).unionByName(
        prior_year_comparable(cash_flow, as_of).select(
            F.lit(False).alias("is_current"),
            F.lit(True).alias("is_prior"),
            "total_income_eur",
            "total_expense_eur",
            "net_eur",
        )
    )
    zero = F.lit(0).cast(MONEY)
    sums = tagged.agg(
        F.count(F.when(~F.col("is_prior"), F.lit(1))).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("is_current"), F.col("total_income_eur"))), zero)
        .cast(MONEY)
        .alias("ytd_income"),
        F.coalesce(F.sum(F.when(F.col("is_current"), F.col("total_expense_eur"))), zero)
        .cast(MONEY)
        .alias("ytd_expense"),
        F.sum(F.when(F.col("is_prior"), F.col("net_eur"))).cast(MONEY).alias("prev_net"),
    )
    ytd_net = (F.col("ytd_income") - F.col("ytd_expense")).cast(MONEY)
    return sums.where(F.col("n_rows") > 0).select(
        "ytd_income",
        "ytd_expense",
        ytd_net.alias("ytd_net"),
        "prev_net",
        (ytd_net - F.col("prev_net")).cast(MONEY).alias("net_delta"),
    )


def available_months(variance: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct months of the variance report, marking the one shown by default.

    The default is the as-of month when it has rows, else the latest month.
    """
    current = as_of.strftime("%Y-%m")
    months = variance.select("year_month").distinct()
    everything = Window.partitionBy()
    default = F.coalesce(
        F.max(F.when(F.col("year_month") == current, F.col("year_month"))).over(everything),
        F.max("year_month").over(everything),
    )
    return months.select("year_month", (F.col("year_month") == default).alias("is_default"))


def selected_month(variance: DataFrame, as_of: dt.date, month: str | None = None) -> DataFrame:
    """A one-column frame naming the shown month: ``month`` if given, else the default."""
    if month is not None:
        return variance.sparkSession.range(1).select(F.lit(month).alias("year_month"))
    return available_months(variance, as_of).where("is_default").select("year_month")


def budget_month(variance: DataFrame, as_of: dt.date, month: str | None = None) -> DataFrame:
    """The variance rows of the shown month with an over or within budget status."""
    chosen = selected_month(variance, as_of, month)
    rows = variance.join(chosen, "year_month", "left_semi")
    status = F.when(F.col("over_budget"), "Over budget").otherwise("Within budget")
    return rows.select(*variance.columns, status.alias("status"))


def over_budget_categories(
    variance: DataFrame, as_of: dt.date, month: str | None = None
) -> DataFrame:
    """The shown month and its over-budget categories joined with ', ' in code-point order."""
    chosen = selected_month(variance, as_of, month)
    over = (
        budget_month(variance, as_of, month)
        .where(F.col("over_budget"))
        .groupBy("year_month")
        .agg(F.array_join(F.array_sort(F.collect_list("category")), ", ").alias("categories"))
    )
    return chosen.join(over, "year_month", "left").select(
        "year_month", F.coalesce("categories", F.lit("")).alias("categories")
    )


def budget_chart_rows(
    variance: DataFrame, as_of: dt.date, month: str | None = None
) -> DataFrame:
    """Actual and Budget bars per category of the shown month; NULL budgets keep their row."""
    rows = budget_month(variance, as_of, month).select(
        "category",
        "status",
        F.col("actual_eur").alias("Actual"),
        F.col("budget_eur").alias("Budget"),
    )
    return rows.unpivot(["category", "status"], ["Actual", "Budget"], "metric", "eur")


# Display names of the subscription listing, in display order.
SUBSCRIPTION_COLUMNS = {
    "merchant": "Merchant",
    "estimated_monthly_cost_eur": "Monthly Cost (EUR)",
    "occurrence_count": "Months Seen",
    "first_seen": "First Seen",
    "last_seen": "Last Seen",
}


def subscription_listing(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions for display: five renamed columns, most expensive first.

    Ties in cost are ordered by merchant, so the listing is stable.
    """
    ordered = subscriptions.orderBy(F.col("estimated_monthly_cost_eur").desc(), "merchant")
    return ordered.select(*[F.col(c).alias(label) for c, label in SUBSCRIPTION_COLUMNS.items()])
