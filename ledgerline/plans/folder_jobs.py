"""Jobs over a folder of ledger tables, one function per report or load.

Each function takes a Spark session and a folder holding the ledger's tables as Parquet
(``raw_txn``, ``sheet_txn``, ``upload_files``, ``loaded_files``, ``fx_rates``,
``raw_budgets``, ``budget_tab``) and returns the job's result as a DataFrame. Jobs that
write do so into a new warehouse folder under the session's checkpoint directory, so a
run never touches its inputs, and return what they wrote, read back.

``RUN`` holds the run parameters every job uses: the reporting date, the load time of
loads, the cut-off of incremental merges, the drop folder and the accepted currencies.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import corrections as CO
from ledgerline.operators import curate as C
from ledgerline.operators import dedupe as D
from ledgerline.operators import impact
from ledgerline.operators import merchants as M
from ledgerline.operators import quality as Q
from ledgerline.operators import recurring as R
from ledgerline.operators import reports as G
from ledgerline.operators import validation as V
from ledgerline.operators import views as W
from ledgerline.plans import incremental as IN
from ledgerline.plans import ingest as I
from ledgerline.plans import maintenance as MT
from ledgerline.plans import refresh as RF
from ledgerline.plans.export import export_report
from ledgerline.schemas import FX_RATES, MAX_FILE_BYTES, SOURCE_CSV
from ledgerline.sources import dropfolder as DF
from ledgerline.sources.snapshot import budget_overwrite as _budget_overwrite
from ledgerline.sources.snapshot import sheet_rows
from ledgerline.sources.tables import Warehouse, read_table, shared_folder

UTC = dt.timezone.utc


@dataclass(frozen=True)
class RunParameters:
    """Parameters of one run over a folder of tables."""

    as_of: dt.date = dt.date(2026, 6, 15)
    ingested_at: dt.datetime = dt.datetime(2026, 8, 20, tzinfo=UTC)
    cutoff: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=UTC)
    folder: str = "/landing/uploads/"
    currencies: tuple[str, ...] = ("EUR", "USD", "INR")
    max_bytes: int = MAX_FILE_BYTES
    restated: tuple[dt.date, dt.date] = (dt.date(2021, 2, 1), dt.date(2026, 9, 1))
    new_rates: tuple[tuple[str, str], ...] = (("EUR", "1"), ("USD", "0.926"), ("INR", "0.011"))


RUN = RunParameters()


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _curated(spark, tables_dir) -> DataFrame:
    """The curated table, written once to scratch storage and read back.

    Reports use the curated rows several times in one plan (medians, bands, checks);
    reading a written table avoids running the dedupe and typing once per use.
    """
    wh = _warehouse(spark, "stg_transactions")
    wh.overwrite(
        "stg_transactions",
        C.curate_transactions(_read(spark, tables_dir, "raw_txn"), _read(spark, tables_dir, "fx_rates")),
    )
    return wh.read("stg_transactions")


def _budgets(spark, tables_dir) -> DataFrame:
    return C.curate_budgets(_read(spark, tables_dir, "raw_budgets"))


def _burn(spark, tables_dir) -> DataFrame:
    return G.monthly_burn(_curated(spark, tables_dir))


def _variance(spark, tables_dir) -> DataFrame:
    return G.budget_variance(_burn(spark, tables_dir), _budgets(spark, tables_dir))


def _cash_flow(spark, tables_dir) -> DataFrame:
    return G.income_vs_expense(_curated(spark, tables_dir))


def _warehouse(spark, name: str, seeds: dict[str, str] | None = None) -> Warehouse:
    return Warehouse(spark, shared_folder(spark, name), seeds, fresh=True)


def _write_and_read(spark, name: str, df: DataFrame) -> DataFrame:
    wh = _warehouse(spark, name)
    wh.overwrite(name, df)
    return wh.read(name)


def _pending_parsed(spark, tables_dir) -> DataFrame:
    files = _read(spark, tables_dir, "upload_files")
    manifest = _read(spark, tables_dir, "loaded_files")
    return DF.parse_files(DF.pending(files, manifest, RUN.folder), RUN.max_bytes)


def _currencies():
    return list(RUN.currencies)


# Silver: raw log, dedupe and curation.


def latest_per_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest raw row of each transaction id, before typing."""
    return D.latest_per_transaction(_read(spark, tables_dir, "raw_txn"))


def superseded_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that lose the dedupe."""
    return D.superseded_versions(_read(spark, tables_dir, "raw_txn"))


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids held by several raw rows, profiled."""
    return D.duplicate_id_report(_read(spark, tables_dir, "raw_txn"))


def trimmed_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed ids that several raw ids collapse into."""
    return D.trimmed_id_collisions(_read(spark, tables_dir, "raw_txn"))


def fx_convert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row converted to EUR."""
    return C.fx_convert(_read(spark, tables_dir, "raw_txn"), _read(spark, tables_dir, "fx_rates"))


def curate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the curated transaction table."""
    return _curated(spark, tables_dir)


def curate_budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the curated budget table."""
    return _write_and_read(spark, "stg_budgets", _budgets(spark, tables_dir))


def load_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the rate table."""
    return _write_and_read(spark, "fx_rates", C.load_rates(_read(spark, tables_dir, "fx_rates")))


def transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each transaction with its validity times."""
    return D.transaction_history(_read(spark, tables_dir, "raw_txn"))


# Looking back on loads.


def undo_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the latest CSV load out of the raw log; returns the transactions that this changes."""
    wh = _warehouse(spark, "undo-load", {I.RAW: f"{tables_dir}/raw_txn.parquet"})
    loads = _read(spark, tables_dir, "raw_txn").where(F.col("_source") == SOURCE_CSV)
    latest = loads.agg(F.unix_micros(F.max("_ingested_at"))).first()[0] or 0
    at = dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(microseconds=latest)
    return MT.undo_load(wh, _read(spark, tables_dir, "fx_rates"), SOURCE_CSV, at)


def compact_raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log without the rows that no report and no history depends on."""
    return MT.compact_raw_log(_warehouse(spark, "compact-raw-log", {I.RAW: f"{tables_dir}/raw_txn.parquet"}))


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cash-flow report as it stood at each past month start, with what was restated since the one before."""
    return CO.restated_months(_read(spark, tables_dir, "raw_txn"), _read(spark, tables_dir, "fx_rates"), *RUN.restated)


def sheet_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that the spreadsheet no longer has but reports still count."""
    raw, sheet, rates = (_read(spark, tables_dir, name) for name in ("raw_txn", "sheet_txn", "fx_rates"))
    return CO.sheet_deletions(raw, sheet, rates)


def subscription_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a recurring charge changed its price."""
    return CO.subscription_price_changes(_curated(spark, tables_dir))


def rate_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a new rate table would restate every month."""
    new = spark.createDataFrame([(c, Decimal(rate)) for c, rate in RUN.new_rates], FX_RATES)
    return CO.rate_change_impact(_curated(spark, tables_dir), new)


# Merchants.


def merchant_spend_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend per merchant and its change against the year before."""
    return M.merchant_spend_trend(_curated(spark, tables_dir))


def double_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions probably entered both in the spreadsheet and by CSV upload."""
    return M.double_entries(_curated(spark, tables_dir))


def suggest_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A category for each uncategorised transaction, from its merchant's other rows."""
    return M.suggest_categories(_curated(spark, tables_dir))


# Gold reports.


def monthly_burn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the monthly burn report."""
    return _write_and_read(spark, "fct_monthly_burn", _burn(spark, tables_dir))


def income_vs_expense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the income against expense report."""
    return _write_and_read(spark, "fct_income_vs_expense", _cash_flow(spark, tables_dir))


def budget_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the budget variance report."""
    return _write_and_read(spark, "fct_budget_variance", _variance(spark, tables_dir))


def subscription_tracker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the subscription report."""
    return _write_and_read(
        spark, "dim_subscription_tracker", R.subscription_tracker(_curated(spark, tables_dir))
    )


def budget_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual spend per month and category."""
    return G.budget_actuals(_burn(spark, tables_dir))


def merchant_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median expense per merchant."""
    return R.merchant_medians(_curated(spark, tables_dir))


def approx_merchant_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median expense per merchant."""
    return R.approx_merchant_medians(_curated(spark, tables_dir))


def approx_subscription_tracker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurring merchants from approximate medians."""
    return R.approx_subscription_tracker(_curated(spark, tables_dir))


def in_band_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense rows within 2 % of their merchant's median."""
    return R.in_band_charges(_curated(spark, tables_dir))


# Report panels.


def expense_burn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expense side of the burn report."""
    return W.expense_burn(_burn(spark, tables_dir))


def cash_flow_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cash flow as one row per month and measure."""
    return W.cash_flow_series(_cash_flow(spark, tables_dir))


def ytd_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date figures as of the run date."""
    return W.ytd_summary(_cash_flow(spark, tables_dir), RUN.as_of)


def prior_year_comparable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last year's rows comparable with this year's months."""
    return W.prior_year_comparable(_cash_flow(spark, tables_dir), RUN.as_of)


def available_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of the variance report and the default one."""
    return W.available_months(_variance(spark, tables_dir), RUN.as_of)


def budget_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance rows of the default month with a status."""
    return W.budget_month(_variance(spark, tables_dir), RUN.as_of)


def over_budget_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-budget categories of the default month."""
    return W.over_budget_categories(_variance(spark, tables_dir), RUN.as_of)


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of the month's expense."""
    return G.category_share(_burn(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: rows, rows over 30 days late, and the largest delay."""
    from ledgerline.operators.audit import late_arrivals as audit

    return audit(_read(spark, tables_dir, "raw_txn"))


def subscription_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions with display names, most expensive first."""
    return W.subscription_listing(R.subscription_tracker(_curated(spark, tables_dir)))


def budget_chart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual and budget bars of the default month."""
    return W.budget_chart_rows(_variance(spark, tables_dir), RUN.as_of)


# Checks.


def silver_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 19 checks of the curated tables."""
    return Q.silver_checks(_curated(spark, tables_dir), _budgets(spark, tables_dir))


def gold_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24 checks of the report tables, which are written once and read back."""
    wh = _warehouse(spark, "gold-checks")
    RF.write_gold(wh, _curated(spark, tables_dir), _budgets(spark, tables_dir))
    return Q.gold_checks(*[RF.read_layer_table(wh, name) for name in RF.GOLD])


def report_grain_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grain checks of the burn and variance reports."""
    burn = _burn(spark, tables_dir)
    return Q.report_grain_checks(burn, G.budget_variance(burn, _budgets(spark, tables_dir)))


def fx_rate_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of the rate table."""
    return Q.fx_rate_checks(C.load_rates(_read(spark, tables_dir, "fx_rates")))


# Incoming rows and files.


def row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejection reason of every tab row."""
    return V.row_validation(_read(spark, tables_dir, "sheet_txn"), _currencies())


def sanitize_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tab rows as the raw table stores them."""
    return V.sanitize_rows(_read(spark, tables_dir, "sheet_txn"), _currencies())


def drop_folder_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files of the drop folder a load considers."""
    return DF.drop_folder_listing(_read(spark, tables_dir, "upload_files"), RUN.folder)


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Considered files no earlier load has taken."""
    return DF.pending_files(
        _read(spark, tables_dir, "upload_files"), _read(spark, tables_dir, "loaded_files"), RUN.folder
    )


def file_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and reason of each pending file."""
    return DF.file_admission(_pending_parsed(spark, tables_dir))


def header_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and extra header columns of each pending file."""
    files = _read(spark, tables_dir, "upload_files")
    return DF.header_contract(DF.pending(files, _read(spark, tables_dir, "loaded_files"), RUN.folder))


def csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of accepted pending files."""
    return DF.csv_records(_pending_parsed(spark, tables_dir))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per accepted file and for the tab."""
    return I.load_summary(
        _pending_parsed(spark, tables_dir), _read(spark, tables_dir, "sheet_txn"), _currencies()
    )


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected record and tab row."""
    return I.rejected_rows(
        _pending_parsed(spark, tables_dir), _read(spark, tables_dir, "sheet_txn"), _currencies()
    )


def upload_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten valid records of the pending uploads."""
    return I.upload_preview(_pending_parsed(spark, tables_dir), _currencies())


def upload_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every considered upload judged, nothing written."""
    return I.upload_dry_run(
        _read(spark, tables_dir, "upload_files"), RUN.folder, _currencies(), RUN.max_bytes
    )


def budget_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the raw budgets with the budgets tab; returns the new table."""
    wh = _warehouse(spark, "raw_budgets")
    wh.overwrite(I.BUDGETS, _budget_overwrite(_read(spark, tables_dir, "budget_tab"), RUN.ingested_at))
    return wh.read(I.BUDGETS)


def _csv_load(spark, tables_dir) -> I.CsvLoad:
    wh = _warehouse(
        spark,
        "csv-load",
        {I.RAW: f"{tables_dir}/raw_txn.parquet", I.LOADED: f"{tables_dir}/loaded_files.parquet"},
    )
    return I.CsvLoad(
        wh, _read(spark, tables_dir, "upload_files"), RUN.folder, RUN.ingested_at,
        _currencies(), RUN.max_bytes,
    )


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load pending CSV files; returns the rows appended to the raw table."""
    load = _csv_load(spark, tables_dir)
    load.run()
    return load.appended()


def manifest_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load pending CSV files; returns the manifest rows the load appended."""
    load = _csv_load(spark, tables_dir)
    load.run()
    rows = load.wh.rows_of(I.LOADED, load.run_id)
    if rows is None:
        from ledgerline.schemas import MANIFEST

        return spark.createDataFrame([], MANIFEST)
    return rows


def snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the spreadsheet tabs; returns the rows appended to the raw table."""
    wh = _warehouse(spark, "sheet-load", {I.RAW: f"{tables_dir}/raw_txn.parquet"})
    done = I.snapshot_load(
        wh, _read(spark, tables_dir, "sheet_txn"), _read(spark, tables_dir, "budget_tab"),
        RUN.ingested_at, _currencies(),
    )
    return wh.rows_of(I.RAW, done["run_id"])


def gated_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the gated refresh; returns what it wrote per table."""
    wh = _warehouse(spark, "refresh")
    status, _ = RF.gated_refresh(
        wh, _read(spark, tables_dir, "raw_txn"), _read(spark, tables_dir, "fx_rates"),
        _read(spark, tables_dir, "raw_budgets"),
    )
    return status


def check_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows behind every failed check of the curated tables, with their raw values."""
    judged = RF.judged_rows(
        _warehouse(spark, "check-failures"), _read(spark, tables_dir, "raw_txn"),
        _read(spark, tables_dir, "fx_rates"), _read(spark, tables_dir, "raw_budgets"),
    )
    return Q.check_failures(*judged)


def quarantine_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh all reports with failing rows set aside; returns the rows written per table."""
    return RF.quarantine_refresh(
        _warehouse(spark, "quarantine-refresh"), _read(spark, tables_dir, "raw_txn"),
        _read(spark, tables_dir, "fx_rates"), _read(spark, tables_dir, "raw_budgets"),
    )


def load_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated transactions that the next spreadsheet and CSV loads would add or change."""
    sheet = sheet_rows(_read(spark, tables_dir, "sheet_txn"), RUN.ingested_at, _currencies())
    uploads = I.valid_csv_rows(DF.csv_records(_pending_parsed(spark, tables_dir)), RUN.ingested_at, _currencies())
    wh = _warehouse(spark, "load-impact")
    wh.overwrite("incoming", sheet.unionByName(uploads))
    return impact.load_impact(_read(spark, tables_dir, "raw_txn"), wh.read("incoming"), _read(spark, tables_dir, "fx_rates"))


def report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the four reports as CSV in reading order; returns their numbered records."""
    wh = _warehouse(spark, "report-export")
    RF.write_gold(wh, _curated(spark, tables_dir), _budgets(spark, tables_dir))
    return Q.union_all([export_report(wh, name, RF.read_layer_table(wh, name)) for name in RF.GOLD])


# Incremental merges.


def _split_by_cutoff(spark, tables_dir) -> tuple[DataFrame, DataFrame]:
    """Raw rows loaded before the cut-off, and those loaded since."""
    raw = _read(spark, tables_dir, "raw_txn")
    later = F.col("_ingested_at") >= F.lit(RUN.cutoff).cast("timestamp")
    return raw.where(~later), raw.where(later)


def _merged_report(spark, tables_dir, name: str, build, update) -> DataFrame:
    """A report built from the rows before the cut-off and updated with the later ones."""
    wh = _warehouse(spark, f"incremental-{name}")
    state = IN.curated_state(wh, _read(spark, tables_dir, "fx_rates"))
    earlier, later = _split_by_cutoff(spark, tables_dir)
    state.build(earlier)
    build(wh, state.table.read())
    if merge := state.merge(later):
        update(wh, merge.changed)
        merge.commit()
    return RF.read_layer_table(wh, name)


def incremental_curate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the curated table from rows before the cut-off, then merge the later rows."""
    state = IN.curated_state(_warehouse(spark, "incremental-curate"), _read(spark, tables_dir, "fx_rates"))
    earlier, later = _split_by_cutoff(spark, tables_dir)
    state.build(earlier)
    if merge := state.merge(later):
        merge.commit()
    return state.table.read().select(*C.CURATED_COLUMNS)


def incremental_monthly_burn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the stored burn report after merging the rows from the cut-off on."""
    return _merged_report(spark, tables_dir, IN.BURN, IN.build_burn, IN.update_burn)


def incremental_income_vs_expense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the stored cash-flow report after merging the rows from the cut-off on."""
    return _merged_report(spark, tables_dir, IN.CASH_FLOW, IN.build_cash_flow, IN.update_cash_flow)


def incremental_subscription_tracker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the stored subscription report after merging the rows from the cut-off on."""
    return _merged_report(spark, tables_dir, IN.SUBSCRIPTIONS, IN.build_subscriptions, IN.update_subscriptions)


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh with quarantine up to the cut-off, then bring all tables up to date with the later rows."""
    refresh = IN.IncrementalRefresh(
        _warehouse(spark, "incremental-refresh"), _read(spark, tables_dir, "fx_rates"), _read(spark, tables_dir, "raw_budgets")
    )
    earlier, later = _split_by_cutoff(spark, tables_dir)
    refresh.build(earlier)
    return refresh.update(later)


# Streams over the folder's append-only tables.


def stream_latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw log into a latest-row-per-id table."""
    from ledgerline.streaming.latest import stream_latest

    wh = _warehouse(spark, "stream-latest")
    return stream_latest(wh, tables_dir, f"{wh.root}/_checkpoint", name_glob="raw_txn.parquet")


def stream_monthly_burn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw log into the monthly burn report."""
    from ledgerline.streaming.burn import stream_monthly_burn as run

    wh = _warehouse(spark, "stream-burn")
    return run(
        wh, tables_dir, _read(spark, tables_dir, "fx_rates"), f"{wh.root}/_checkpoint",
        name_glob="raw_txn.parquet",
    )


def stream_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the drop-folder listing through CSV loads; returns every row appended."""
    from ledgerline.streaming.csv_files import stream_csv_ingest as run

    wh = _warehouse(spark, "stream-csv", {I.LOADED: f"{tables_dir}/loaded_files.parquet"})
    return run(
        wh, tables_dir, RUN.folder, f"{wh.root}/_checkpoint", _currencies(), RUN.max_bytes,
        name_glob="upload_files.parquet",
    )


def scheduled_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spreadsheet load, CSV load and gated refresh over the folder's raw tables."""
    from ledgerline.plans.schedule import scheduled_run as run

    wh = _warehouse(
        spark,
        "scheduled",
        {
            I.RAW: f"{tables_dir}/raw_txn.parquet",
            I.BUDGETS: f"{tables_dir}/raw_budgets.parquet",
            I.LOADED: f"{tables_dir}/loaded_files.parquet",
        },
    )
    return run(
        wh, _read(spark, tables_dir, "sheet_txn"), _read(spark, tables_dir, "budget_tab"),
        _read(spark, tables_dir, "upload_files"), _read(spark, tables_dir, "fx_rates"),
        RUN.folder, RUN.ingested_at, _currencies(), RUN.max_bytes,
    )
