"""Recurring-charge detection: exact and approximate medians, in-band charges, subscriptions.

A merchant is recurring when its charges within 2 % of its median amount fall in at least
three calendar months. The hot merchant may hold a large share of all rows, so nothing here
gathers a merchant's rows in one place:

* the exact median works on counts per distinct amount and finds the middle ranks with a
  two-level prefix sum (coarse whole-euro buckets, then amounts inside the one or two
  buckets that hold the middle), so no task sees more than one bucket of distinct amounts;
* the recurrence test deals rows out by merchant and month, where they meet the medians.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_key

MEDIAN = "decimal(20,5)"


def expense_input(curated: DataFrame) -> DataFrame:
    """Curated expenses with a merchant, a date and an EUR amount."""
    return curated.where(
        (F.col("type") == "expense")
        & F.col("merchant").isNotNull()
        & F.col("date").isNotNull()
        & F.col("amount_eur").isNotNull()
    )


def amount_counts(expenses: DataFrame) -> DataFrame:
    """Rows per (merchant, amount_eur): the multiset of amounts, pre-aggregated."""
    return expenses.groupBy("merchant", "amount_eur").agg(F.count(F.lit(1)).alias("c"))


def exact_median(counts: DataFrame, key: str = "merchant", value: str = "amount_eur") -> DataFrame:
    """Exact median per key from (key, value, c) multiplicities.

    For n values sorted ascending the median is the mean of the values at ranks
    (n + 1) div 2 and n div 2 + 1 (the same rank twice when n is odd). Ranks are found
    first over whole-unit buckets of the value, then only inside the buckets that hold
    those ranks. Returns (key, n, median) with the median as DECIMAL(20,5), unrounded.
    ``counts`` that are dealt out by key and whole unit already say so by a column ``bucket``.
    """
    # The join below needs buckets without NULL. Saying so for both its sides lets Spark scan
    # and count the rows once.
    pairs = counts if "bucket" in counts.columns else counts.withColumn("bucket", F.floor(F.col(value)))
    pairs = pairs.where(F.col("bucket").isNotNull() & F.col(key).isNotNull())
    buckets = pairs.groupBy(key, "bucket").agg(F.sum("c").alias("bc"))
    by_key = Window.partitionBy(key)
    running = by_key.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        buckets.withColumn("upto", F.sum("bc").over(running))
        .withColumn("n", F.sum("bc").over(by_key))
        .withColumn("lo_rank", F.floor((F.col("n") + 1) / 2))
        .withColumn("hi_rank", F.floor(F.col("n") / 2) + 1)
        .withColumn("before", F.col("upto") - F.col("bc"))
    )
    def holds(rank: str):
        return (F.col(rank) > F.col("before")) & (F.col(rank) <= F.col("upto"))

    target = buckets.where(holds("lo_rank") | holds("hi_rank")).select(
        key, "bucket", "before", "n", "lo_rank", "hi_rank"
    )
    inner = Window.partitionBy(key, "bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = (
        pairs.join(target, [key, "bucket"])
        .withColumn("upto_v", F.col("before") + F.sum("c").over(inner))
        .withColumn("from_v", F.col("upto_v") - F.col("c"))
    )
    def at(rank: str):
        return (F.col(rank) > F.col("from_v")) & (F.col(rank) <= F.col("upto_v"))

    picked = ranked.groupBy(key).agg(
        F.max("n").alias("n"),
        F.max(F.when(at("lo_rank"), F.col(value))).alias("lo"),
        F.max(F.when(at("hi_rank"), F.col(value))).alias("hi"),
    )
    return picked.select(
        key, "n", ((F.col("lo") + F.col("hi")) / 2).cast(MEDIAN).alias("median")
    )


def merchant_medians(curated: DataFrame) -> DataFrame:
    """Exact median EUR amount per merchant over all of its expenses."""
    med = exact_median(amount_counts(expense_input(curated)))
    return med.select(
        "merchant",
        F.col("n").cast("bigint").alias("expense_count"),
        F.col("median").alias("median_amount_eur"),
    )


def approx_merchant_medians(curated: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median per merchant with rank error about n / accuracy.

    Uses Spark's mergeable quantile sketch, which keeps a bounded summary per merchant
    and per task, so very large merchants need little memory. The result is always one of
    the merchant's own amounts.
    """
    return expense_input(curated).groupBy("merchant").agg(
        F.count(F.lit(1)).alias("expense_count"),
        F.percentile_approx("amount_eur", 0.5, accuracy).cast("decimal(18,4)").alias(
            "median_amount_eur"
        ),
    )


def _band(median, tolerance: Decimal):
    lo = F.lit(Decimal(1) - tolerance) * median
    hi = F.lit(Decimal(1) + tolerance) * median
    return F.col("amount_eur").between(lo, hi)


def in_band_charges(
    curated: DataFrame, tolerance: Decimal = Decimal("0.02"), medians: DataFrame | None = None
) -> DataFrame:
    """Each merchant's expense rows within ``tolerance`` of its median, edges included."""
    expenses = expense_input(curated)
    if medians is None:
        medians = merchant_medians(curated)
    m = medians.select("merchant", F.col("median_amount_eur").alias("m"))
    return (
        expenses.join(m, "merchant")
        .where(_band(F.col("m"), tolerance))
        .select(
            "transaction_id",
            "merchant",
            "date",
            month_key("date").alias("year_month"),
            "amount_eur",
        )
    )


def recurring_from_medians(
    expenses: DataFrame,
    medians: DataFrame,
    tolerance: Decimal = Decimal("0.02"),
    min_months: int = 3,
) -> DataFrame:
    """Subscriptions from expense rows and one median per merchant (column ``m``).

    The median is repeated for each month of its merchant, so the join and the first
    grouping run on (merchant, month) and a merchant with many rows is spread over tasks.
    Both need the same shuffle, which is the only one of the expense rows.
    """
    dated = expenses.select("merchant", "amount_eur", "date", month_key("date").alias("year_month"))
    months = dated.select("merchant", "year_month").distinct().join(medians, "merchant")
    banded = dated.join(months, ["merchant", "year_month"]).where(_band(F.col("m"), tolerance))
    by_month = banded.groupBy("merchant", "year_month").agg(
        F.max("m").alias("m"), F.min("date").alias("first_d"), F.max("date").alias("last_d")
    )
    found = by_month.groupBy("merchant").agg(
        F.max("m").alias("m"),
        F.min("first_d").alias("first_seen"),
        F.max("last_d").alias("last_seen"),
        F.count("*").alias("months"),
    )
    return found.where(F.col("months") >= min_months).select(
        "merchant",
        F.col("m").cast("decimal(18,2)").alias("estimated_monthly_cost_eur"),
        "first_seen",
        "last_seen",
        F.col("months").cast("int").alias("occurrence_count"),
    )


def subscription_tracker(
    curated: DataFrame, tolerance: Decimal = Decimal("0.02"), min_months: int = 3
) -> DataFrame:
    """Recurring merchants: in-band charges in at least ``min_months`` distinct months.

    The cost is the exact median rounded half up to 2 places, per charge. First and last
    seen are the earliest and latest in-band dates.
    """
    expenses = expense_input(curated)
    med = exact_median(amount_counts(expenses)).select(
        "merchant", F.col("median").alias("m")
    )
    return recurring_from_medians(expenses, med, tolerance, min_months)


def subscriptions_from_charges(
    charges: DataFrame, tolerance: Decimal = Decimal("0.02"), min_months: int = 3
) -> DataFrame:
    """Recurring merchants from (merchant, amount_eur, date) groups of ``n`` charges each."""
    dealt = charges.select("merchant", F.floor("amount_eur").alias("bucket"), "amount_eur", "n").repartition("merchant", "bucket")
    counts = dealt.groupBy("merchant", "bucket", "amount_eur").agg(F.sum("n").alias("c"))
    med = exact_median(counts).select("merchant", F.col("median").alias("m"))
    return recurring_from_medians(charges, med, tolerance, min_months)


def approx_subscription_tracker(
    curated: DataFrame,
    tolerance: Decimal = Decimal("0.02"),
    min_months: int = 3,
    accuracy: int = 1000,
) -> DataFrame:
    """Recurring merchants as ``subscription_tracker`` finds them, from approximate medians."""
    expenses = expense_input(curated)
    med = approx_merchant_medians(curated, accuracy).select(
        "merchant", F.col("median_amount_eur").alias("m")
    )
    return recurring_from_medians(expenses, med, tolerance, min_months)
