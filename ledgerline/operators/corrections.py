"""Looking back on loads and forward to edits: taking a load back, compacting the raw log,
restated months, deleted spreadsheet rows, price changes of subscriptions, and new rates.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import clean, month_key
from ledgerline.operators.curate import curate_latest, load_rates, to_eur
from ledgerline.operators.dedupe import RAW_COLUMNS, by_id, has_key, latest_among, latest_per_transaction, load_states
from ledgerline.operators.incremental import split_by_bitmap
from ledgerline.operators.recurring import exact_median
from ledgerline.operators.reports import MONEY
from ledgerline.schemas import SOURCE_SHEET


def of_load(source: str, ingested_at: dt.datetime) -> Column:
    """Whether a raw row belongs to one load; False for rows without source or load time."""
    same = (F.col("_source") == source) & (F.col("_ingested_at") == F.lit(ingested_at))
    return F.coalesce(same, F.lit(False))


def _by_raw_id(latest: DataFrame, rates: DataFrame) -> DataFrame:
    return curate_latest(latest.withColumn("_id", F.col("transaction_id")), rates, carry=("_id",))


def load_removal(raw: DataFrame, rates: DataFrame, load: Column) -> DataFrame:
    """The transactions that change when the rows of ``load`` are taken out of the raw log.

    Only ids of the load are looked at. An id is 'restored' if an earlier version counts again,
    else 'removed'. Ids whose current row came from another load don't change.
    """
    touched = raw.where(load).where(has_key(raw)).select(F.col("transaction_id").alias("_id"))
    # A bitmap finds their rows without a shuffle of the log. It may let a few others through,
    # which change nothing: none of them has its current row from the load.
    versions, _ = split_by_bitmap(raw, F.col("transaction_id"), touched)
    before = _by_raw_id(latest_among(versions).where(load), rates)
    after = _by_raw_id(latest_among(versions.where(~load)), rates)
    old = before.select("_id", F.col("amount_eur").alias("old_amount_eur"))
    new = after.select("_id", *[F.col(c).alias(f"new_{c.lstrip('_')}") for c in ("amount_eur", "_source", "_ingested_at")], F.lit(True).alias("kept"))
    return old.join(new, "_id", "left").select(
        F.col("_id").alias("transaction_id"),
        F.when(F.col("kept"), "restored").otherwise("removed").alias("change"),
        "old_amount_eur", "new_amount_eur", "new_source", "new_ingested_at",
    )


def compacted_log(raw: DataFrame) -> DataFrame:
    """The raw rows that reports and histories depend on, and no others.

    Of each id these are the row that started each version, and the latest row. Loads that
    repeated a version unchanged leave no row, so the log stops growing with every one.
    """
    last = F.lead("_ingested_at").over(Window.partitionBy("transaction_id").orderBy("_ingested_at")).isNull()

    def compacted(rows: DataFrame) -> DataFrame:
        kept = load_states(rows).withColumn("last", last).where("starts or last")
        return kept.select(*[F.col(f"w.{c}").alias(c) for c in RAW_COLUMNS])

    return by_id(raw.where(has_key(raw)), compacted)


def _month_start_after(time: str) -> Column:
    """The first day of the month, in UTC, whose start comes after a time."""
    in_utc = F.to_utc_timestamp(time, F.current_timezone())
    return F.add_months(F.trunc(in_utc, "month"), 1)


def restated_months(raw: DataFrame, rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The cash-flow report as it stood at the start of each month from ``first`` to ``last``.

    Each version of a transaction counts from the first month start after its load to the first
    one after the next load. So it adds its amount once and takes it back once, and the reports
    are running totals of these changes: the ledger is read once, not once per month.
    """
    following = F.lead("_ingested_at").over(Window.partitionBy("transaction_id").orderBy("_ingested_at"))
    states = by_id(raw.where(has_key(raw)), lambda rows: load_states(rows).withColumn("_until", following))
    rows = states.select(*[F.col(f"w.{c}").alias(c) for c in RAW_COLUMNS], "_until")
    dated = curate_latest(rows, rates, carry=("_until",)).where("date is not null")
    spans = dated.select(
        month_key("date").alias("year_month"), "type", "amount_eur",
        F.greatest(_month_start_after("_ingested_at"), F.lit(first)).alias("begin"),
        _month_start_after("_until").alias("end"),
    ).where("end is null or begin < end")
    turns = F.array(F.struct(F.col("begin").alias("as_of"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("as_of"), F.lit(-1).alias("sign")))
    turned = spans.select("year_month", "type", "amount_eur", F.inline(turns)).where(F.col("as_of") <= F.lit(last))
    amount = F.col("amount_eur") * F.col("sign")
    changes = turned.groupBy("year_month", "as_of").agg(
        *[F.coalesce(F.sum(F.when(F.col("type") == side, amount)).cast("decimal(38,4)"), F.lit(Decimal("0.0000"))).alias(side) for side in ("income", "expense")],
        F.sum("sign").alias("n"),
    )
    # Every month start, so that unchanged months have their row too: one per month and month.
    since = changes.groupBy("year_month").agg(F.min("as_of").alias("since"))
    grid = since.select("year_month", F.explode(F.sequence("since", F.lit(last), F.expr("interval 1 month"))).alias("as_of"))
    so_far = Window.partitionBy("year_month").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = grid.join(changes, ["year_month", "as_of"], "left").select(
        "as_of", "year_month",
        *[F.sum(side).over(so_far).cast(MONEY).alias(f"total_{side}_eur") for side in ("income", "expense")],
        F.sum("n").over(so_far).alias("n"),
    )
    net = (F.col("total_income_eur") - F.col("total_expense_eur")).cast(MONEY)
    month_before = Window.partitionBy("year_month").orderBy("as_of")
    told = totals.withColumn("net_eur", net).withColumn("earlier", F.lag(F.when(F.col("n") > 0, F.col("net_eur"))).over(month_before))
    return told.where("n > 0").select(
        "as_of", "year_month", "total_income_eur", "total_expense_eur", "net_eur",
        (F.col("net_eur") - F.col("earlier")).cast(MONEY).alias("restated_eur"),
    )


def sheet_deletions(raw: DataFrame, sheet: DataFrame, rates: DataFrame) -> DataFrame:
    """Transactions last loaded from the spreadsheet whose id the spreadsheet no longer has.

    Ids compare as the loaders clean them. Rows that are merely invalid now aren't deleted.
    """
    present = sheet.select(clean("transaction_id").alias("_clean")).where("_clean != ''").distinct()
    latest = latest_per_transaction(raw).where(F.col("_source") == SOURCE_SHEET)
    gone = latest.withColumn("_clean", clean("transaction_id")).join(present, "_clean", "left_anti")
    return _by_raw_id(gone, rates).select(
        F.col("_id").alias("transaction_id"), "date", "merchant", "type", "amount_eur", F.col("_ingested_at").alias("last_loaded")
    )


def subscription_price_changes(curated: DataFrame, tolerance: Decimal = Decimal("0.02")) -> DataFrame:
    """Months in which a merchant's usual charge changed, in the currency charged.

    The price of a month is the exact median of its charges. Both the old and the new price must
    have held for three months with charges, within ``tolerance``.
    """
    charges = curated.where("type = 'expense' and merchant is not null and date is not null and currency is not null and amount > 0")
    month = F.struct("merchant", "currency", month_key("date").alias("year_month"))
    counts = charges.groupBy(month.alias("month"), "amount").agg(F.count("*").alias("c"))
    prices = exact_median(counts, "month", "amount").select("month.*", F.col("median").cast("decimal(20,3)").alias("p"))
    in_time = Window.partitionBy("merchant", "currency").orderBy("year_month")
    around = {f"p{k}": F.lag("p", k).over(in_time) if k > 0 else F.lead("p", -k).over(in_time) for k in (1, 2, 3, -1, -2)}
    prices = prices.select("*", *[price.alias(name.replace("-", "_")) for name, price in around.items()])

    def near(one: str, other: str) -> Column:
        return F.abs(F.col(one) - F.col(other)) <= F.col(other) * F.lit(tolerance)

    held = near("p_1", "p") & near("p_2", "p") & near("p2", "p1") & near("p3", "p1")
    return prices.where(~near("p", "p1") & held).select(
        "merchant", "currency", "year_month", F.col("p1").alias("old_price"), F.col("p").alias("new_price")
    )


def rate_change_impact(curated: DataFrame, new_rates: DataFrame) -> DataFrame:
    """Each month's income and expense as reported now, and as new rates would restate them.

    ``unconverted_rows`` counts the rows that have an amount in EUR now and would lose it.
    """
    new = load_rates(new_rates).withColumnRenamed("rate_to_eur", "new_rate")
    rows = curated.where("date is not null").join(new, "currency", "left")
    rows = rows.withColumn("new_eur", to_eur(F.col("amount"), F.col("new_rate")))

    def total(side: str, amount: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("type") == side, F.col(amount))).cast(MONEY), F.lit(0).cast(MONEY))

    names = {(age, side): f"{age}_{side}_eur" for age in ("old", "new") for side in ("income", "expense")}
    months = rows.groupBy(month_key("date").alias("year_month")).agg(
        *[total(side, "amount_eur" if age == "old" else "new_eur").alias(name) for (age, side), name in names.items()],
        F.count_if(F.col("amount_eur").isNotNull() & F.col("new_eur").isNull()).alias("unconverted_rows"),
    )
    change = F.expr("(new_income_eur - new_expense_eur) - (old_income_eur - old_expense_eur)").cast(MONEY)
    return months.select("year_month", *names.values(), change.alias("net_change_eur"), "unconverted_rows")
