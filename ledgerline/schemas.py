"""Table schemas, column lists and the loaders' fixed values."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns every transaction file or tab must provide, in canonical order.
INPUT_COLUMNS = [
    "transaction_id",
    "date",
    "merchant",
    "amount",
    "currency",
    "type",
    "category",
    "account",
    "notes",
]

# Currencies the loaders accept by default.
DEFAULT_CURRENCIES = ["EUR", "USD", "INR"]

# Transaction directions.
TRANSACTION_TYPES = ["income", "expense"]

# Lineage labels of the two loaders.
SOURCE_SHEET = "google_sheets"
SOURCE_CSV = "csv_upload"
SOURCES = [SOURCE_SHEET, SOURCE_CSV]

# Largest CSV file a load accepts, in bytes (10 MiB).
MAX_FILE_BYTES = 10 * 1024 * 1024

# Files in the drop folder with this exact name are examples, never loaded.
TEMPLATE_NAME = "template.csv"

RAW_TRANSACTIONS = T.StructType(
    [T.StructField(c, T.StringType()) for c in INPUT_COLUMNS]
    + [
        T.StructField("_source", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

RAW_BUDGETS = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("monthly_budget_eur", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

FX_RATES = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("rate_to_eur", T.DecimalType(10, 6)),
    ]
)

FILE_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

MANIFEST = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CURATED_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("amount_eur", T.DecimalType(18, 4)),
        T.StructField("type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("_source", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

CURATED_BUDGETS = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("monthly_budget_eur", T.DecimalType(18, 2)),
    ]
)

MONTHLY_BURN = T.StructType(
    [
        T.StructField("year_month", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("total_eur", T.DecimalType(18, 2)),
        T.StructField("ytd_total_eur", T.DecimalType(18, 2)),
    ]
)

INCOME_VS_EXPENSE = T.StructType(
    [
        T.StructField("year_month", T.StringType()),
        T.StructField("total_income_eur", T.DecimalType(18, 2)),
        T.StructField("total_expense_eur", T.DecimalType(18, 2)),
        T.StructField("net_eur", T.DecimalType(18, 2)),
        T.StructField("rolling_3m_avg_net_eur", T.DecimalType(18, 2)),
    ]
)

BUDGET_VARIANCE = T.StructType(
    [
        T.StructField("year_month", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("actual_eur", T.DecimalType(18, 2)),
        T.StructField("budget_eur", T.DecimalType(18, 2)),
        T.StructField("variance_eur", T.DecimalType(18, 2)),
        T.StructField("variance_pct", T.DecimalType(8, 2)),
        T.StructField("over_budget", T.BooleanType()),
    ]
)

SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("merchant", T.StringType()),
        T.StructField("estimated_monthly_cost_eur", T.DecimalType(18, 2)),
        T.StructField("first_seen", T.DateType()),
        T.StructField("last_seen", T.DateType()),
        T.StructField("occurrence_count", T.IntegerType()),
    ]
)

CHECK_RESULTS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_kind", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)
