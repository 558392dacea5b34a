"""What a load would change in the curated table, before it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.curate import curate_latest
from ledgerline.operators.dedupe import RAW_COLUMNS, latest_among

COMPARED = ["date", "merchant", "amount", "currency", "amount_eur", "type", "category", "account", "notes"]


def load_impact(raw: DataFrame, incoming: DataFrame, rates: DataFrame) -> DataFrame:
    """Curated transactions that appending ``incoming`` to ``raw`` would add or change.

    Only ids of incoming rows can change, so only their stored rows are curated. Rows pair
    by the exact raw id. A row that would differ only in its source or load time is left out.
    """
    touched = incoming.select("transaction_id").distinct()
    stored = latest_among(raw.join(touched, "transaction_id", "left_semi"))
    merged = latest_among(stored.unionByName(incoming.select(*RAW_COLUMNS)))

    def curated(latest: DataFrame, name: str) -> DataFrame:
        rows = curate_latest(latest.withColumn("_id", F.col("transaction_id")), rates, carry=("_id",))
        return rows.select(F.col("_id").alias("transaction_id"), F.struct(*COMPARED, "_source").alias(name))

    pairs = curated(merged, "new").join(curated(stored, "old"), "transaction_id", "left")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED])
    )
    is_new = F.col("old").isNull()
    return pairs.select(
        "transaction_id",
        F.when(is_new, "new").otherwise("changed").alias("change"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
        F.col("old._source").alias("old_source"),
        F.col("new._source").alias("new_source"),
        F.col("old.amount_eur").alias("old_amount_eur"),
        F.col("new.amount_eur").alias("new_amount_eur"),
    ).where((F.col("change") == "new") | (F.size("changed_columns") > 0))
