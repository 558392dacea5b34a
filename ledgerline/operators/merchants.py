"""What a ledger tells about its merchants: spend against last year, likely double entries,
and categories for rows that lack one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_key
from ledgerline.operators.recurring import expense_input
from ledgerline.schemas import SOURCE_CSV, SOURCE_SHEET


def merchant_spend_trend(curated: DataFrame) -> DataFrame:
    """EUR spend per merchant and month, and its change against the same month a year before.

    A month without spend has no row. Without a row a year earlier, the earlier spend and
    the change are NULL.
    """
    spend = (
        expense_input(curated)
        .groupBy("merchant", month_key("date").alias("year_month"))
        .agg(F.sum("amount_eur").cast("decimal(18,2)").alias("spend_eur"))
    )
    year = F.substring_index("year_month", "-", 1).cast("int")
    same_month = Window.partitionBy("merchant", F.substring_index("year_month", "-", -1)).orderBy(year)
    last_year = F.lag(year).over(same_month) == year - 1
    return spend.withColumn(
        "prev_year_eur", F.when(last_year, F.lag("spend_eur").over(same_month))
    ).withColumn("change_eur", (F.col("spend_eur") - F.col("prev_year_eur")).cast("decimal(18,2)"))


def double_entries(curated: DataFrame, days: int = 3) -> DataFrame:
    """Pairs of a spreadsheet row and a CSV row that look like one transaction.

    Both have the same amount, currency, type and account, the same merchant in any case,
    and dates at most ``days`` apart. Two missing accounts are equal; other missing values
    match nothing. Dates are cut into spans, so that a popular merchant's rows only meet
    those of about the same time.
    """
    span = 2 * days + 1
    day = F.unix_date("date")
    keyed = curated.withColumn("merchant_key", F.lower("merchant"))
    same = ["amount", "currency", "type", "merchant_key", "span"]
    sheet = keyed.where(F.col("_source") == SOURCE_SHEET).withColumn("span", F.floor(day / span)).alias("s")
    reached = F.array_distinct(F.array(F.floor((day - days) / span), F.floor((day + days) / span)))
    upload = keyed.where((F.col("_source") == SOURCE_CSV) & F.col("date").isNotNull())
    upload = upload.withColumn("span", F.explode(reached)).alias("c")
    match = F.col("s.account").eqNullSafe(F.col("c.account"))
    for name in same:
        match = match & (F.col(f"s.{name}") == F.col(f"c.{name}"))
    near = F.abs(F.datediff("s.date", "c.date")) <= days
    return sheet.join(upload, match & near).select(
        F.col("s.transaction_id").alias("sheet_id"),
        F.col("c.transaction_id").alias("csv_id"),
        "s.merchant",
        F.col("s.date").alias("sheet_date"),
        F.col("c.date").alias("csv_date"),
        "s.amount",
        "s.currency",
    )


def suggest_categories(curated: DataFrame) -> DataFrame:
    """For each row without a category, the one its merchant's rows of that type mostly have.

    On a tie the smallest category wins. ``matching_rows`` of ``evidence_rows`` have the
    suggested category; both are 0 where there is nothing to go by.
    """
    per_category = (
        curated.where("category is not null").groupBy("merchant", "type", "category").agg(F.count("*").alias("n"))
    )
    evidence = per_category.groupBy("merchant", "type").agg(
        F.min(F.struct((-F.col("n")).alias("fewer"), "category")).alias("best"), F.sum("n").alias("evidence_rows")
    )
    return (
        curated.where("category is null")
        .join(evidence, ["merchant", "type"], "left")
        .select(
            "transaction_id",
            "merchant",
            "type",
            "amount_eur",
            F.col("best.category").alias("suggested_category"),
            F.coalesce(-F.col("best.fewer"), F.lit(0)).alias("matching_rows"),
            F.coalesce("evidence_rows", F.lit(0)).alias("evidence_rows"),
        )
    )
