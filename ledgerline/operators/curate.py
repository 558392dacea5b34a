"""Silver layer: typed, cleaned, EUR-converted transactions and typed budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import (
    blank_to_null,
    parse_decimal_stripped,
    parse_loose_date_stripped,
    strip_ws,
    trim_spaces,
)
from ledgerline.operators.dedupe import latest_per_transaction

CURATED_COLUMNS = [
    "transaction_id",
    "date",
    "merchant",
    "amount",
    "currency",
    "amount_eur",
    "type",
    "category",
    "account",
    "notes",
    "_source",
    "_ingested_at",
]


def load_rates(rates: DataFrame) -> DataFrame:
    """The rate table as (currency, rate_to_eur DECIMAL(10,6)), EUR per unit."""
    return rates.select(
        F.col("currency").cast("string").alias("currency"),
        F.col("rate_to_eur").cast("decimal(10,6)").alias("rate_to_eur"),
    )


def to_eur(amount, rate):
    """amount * rate rounded half up to 4 places; NULL if either side is, or on overflow."""
    return (amount * rate).try_cast("decimal(18,4)")


def fx_convert(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Every raw row with its parsed amount, its rate and the amount in EUR.

    Rows without a rate keep a NULL rate and NULL EUR amount.
    """
    typed = raw.select(
        "transaction_id",
        "_ingested_at",
        F.upper(trim_spaces("currency")).alias("currency"),
        strip_ws("amount").alias("amount_s"),
    ).select(
        "transaction_id",
        "_ingested_at",
        "currency",
        parse_decimal_stripped("amount_s").alias("amount"),
    )
    joined = typed.join(load_rates(rates), "currency", "left")
    return joined.select(
        "transaction_id",
        "_ingested_at",
        "currency",
        "amount",
        "rate_to_eur",
        to_eur(F.col("amount"), F.col("rate_to_eur")).alias("amount_eur"),
    )


def type_transactions(latest: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type and clean raw survivors, before the rate lookup.

    Date and amount are stripped in one projection and parsed in the next, so each
    regular expression runs once per row.
    """
    stripped = latest.withColumns(
        {"_date_s": strip_ws("date"), "_amount_s": strip_ws("amount")}
    )
    return stripped.select(
        trim_spaces("transaction_id").alias("transaction_id"),
        parse_loose_date_stripped("_date_s").alias("date"),
        trim_spaces("merchant").alias("merchant"),
        parse_decimal_stripped("_amount_s").alias("amount"),
        F.upper(trim_spaces("currency")).alias("currency"),
        F.lower(trim_spaces("type")).alias("type"),
        blank_to_null(trim_spaces("category")).alias("category"),
        blank_to_null(trim_spaces("account")).alias("account"),
        blank_to_null(trim_spaces("notes")).alias("notes"),
        "_source",
        "_ingested_at",
        *carry,
    )


def convert_typed(typed: DataFrame, rates: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Attach amount_eur to typed rows and put the columns in curated order."""
    joined = typed.join(load_rates(rates), "currency", "left")
    return joined.withColumn(
        "amount_eur", to_eur(F.col("amount"), F.col("rate_to_eur"))
    ).select(*CURATED_COLUMNS, *carry)


def curate_latest(latest: DataFrame, rates: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Curate rows that are already one survivor per raw id, keeping ``carry`` columns."""
    return convert_typed(type_transactions(latest, carry), rates, carry)


def curate_transactions(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """One typed EUR row per exact raw id: dedupe, then type, clean and convert.

    Ids differing only by spaces are separate raw ids and give two rows (with the same
    trimmed id); the uniqueness check reports them.
    """
    return curate_latest(latest_per_transaction(raw), rates)


def curate_budgets(raw_budgets: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed budget per raw row with a usable category; repeats and ``carry`` are kept."""
    usable = raw_budgets.where(
        F.col("category").isNotNull()
        & (trim_spaces("category") != "")
        & F.col("monthly_budget_eur").isNotNull()
    )
    return usable.select(
        trim_spaces("category").alias("category"),
        strip_ws("monthly_budget_eur").alias("budget_s"),
        *carry,
    ).select("category", parse_decimal_stripped("budget_s").alias("monthly_budget_eur"), *carry)
