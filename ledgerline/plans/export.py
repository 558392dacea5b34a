"""Reports as CSV text in the order in which people read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.tables import Warehouse

#: The columns each report is sorted by; a leading minus means largest first.
READING_ORDER = {
    "fct_monthly_burn": ["year_month", "category", "type"],
    "fct_income_vs_expense": ["year_month"],
    "fct_budget_variance": ["year_month", "category", "budget_eur"],
    "dim_subscription_tracker": ["-estimated_monthly_cost_eur", "merchant"],
}


def csv_field(field: T.StructField) -> Column:
    """A value as CSV text: two decimals, NULL as nothing, quotes only where they are needed."""
    value = F.col(field.name)
    if isinstance(field.dataType, T.DecimalType):
        value = value.cast("decimal(38,2)")
    text = value.cast("string")
    if isinstance(field.dataType, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text)
    return F.coalesce(text, F.lit(""))


def export_report(warehouse: Warehouse, name: str, report: DataFrame) -> DataFrame:
    """Write a report to ``<warehouse>/export/<name>`` as CSV text; returns its numbered records.

    The header is record 1. Spark sorts the records over all tasks; a record's number is its
    place in its sorted partition plus the sizes of those before, so no task holds a whole report.
    """
    order = [
        F.col(c[1:]).desc_nulls_last() if c.startswith("-") else F.col(c).asc_nulls_first() for c in READING_ORDER[name]
    ]
    header = warehouse.spark.createDataFrame([(0, ",".join(report.columns))], "body int, record string")
    fields = F.concat_ws(",", *[csv_field(f) for f in report.schema])
    records = report.withColumns({"record": fields, "body": F.lit(1)}).unionByName(header, allowMissingColumns=True)
    placed = records.orderBy("body", *order, "record").select("record", F.monotonically_increasing_id().alias("place"))
    warehouse.overwrite(f"{name}_records", placed)
    placed = warehouse.read(f"{name}_records").withColumn("part", F.shiftright("place", 33))
    sizes = placed.groupBy("part").count()
    before = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    numbered = placed.join(before, "part").select(
        F.lit(name).alias("report"),
        (F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("record_no"),
        "record",
    )
    numbered.orderBy("record_no").select("record").write.text(f"{warehouse.root}/export/{name}")
    return numbered
