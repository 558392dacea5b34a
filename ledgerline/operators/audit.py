"""Audits of the raw log: how late the rows of each load arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import parse_loose_date_stripped, strip_ws


def late_arrivals(raw: DataFrame, late_days: int = 30) -> DataFrame:
    """Per load (load time and source): rows, rows loaded more than ``late_days`` after
    their transaction date, and the largest delay in days.

    The date is read as the curated table reads it; rows without a usable date count as
    rows but never as late. Every raw row counts, repeats included, because each load
    appended it.
    """
    dated = raw.select(
        "_ingested_at",
        "_source",
        parse_loose_date_stripped(strip_ws("date")).alias("d"),
    )
    # the load's UTC calendar day, independent of the session time zone
    load_day = F.date_from_unix_date(F.floor(F.unix_seconds("_ingested_at") / 86400).cast("int"))
    dated = dated.withColumn("days_late", F.datediff(load_day, F.col("d")))
    return dated.groupBy("_ingested_at", "_source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("days_late") > late_days).alias("late_rows"),
        F.max("days_late").cast("int").alias("max_days_late"),
    )
