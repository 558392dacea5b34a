"""Loads into the raw tables: CSV uploads, the spreadsheet snapshot and dry runs.

A CSV load runs in three committed steps, each made of Spark writes into the ``Warehouse``:

1. the parsed files of this run and their report (every pending file with its status and
   reason), which also fixes the set of files the run loads before anything is appended;
2. the valid records of accepted files, appended to the raw transactions table, with the
   rejected records appended to the rejected-rows report;
3. the manifest rows of the accepted files, written only after the data rows.

A stop between steps 2 and 3 loads the same files again on the next run; the repeated
records carry a later load time, so the curated table still keeps one row per id.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.validation import counts, rejected, sanitized_columns, with_reason
from ledgerline.schemas import MANIFEST, MAX_FILE_BYTES, RAW_TRANSACTIONS, SOURCE_CSV, SOURCE_SHEET
from ledgerline.sources.dropfolder import FILE_KEY, csv_records, file_admission, parse_files, pending
from ledgerline.sources.snapshot import budget_overwrite, sheet_rows, stamp
from ledgerline.sources.tables import Warehouse

RAW = "raw_transactions"
BUDGETS = "raw_budgets"
LOADED = "loaded_files"
PARSED = "parsed_files"
FILE_REPORT = "file_report"
REJECTED = "rejected_rows"
SHEET_SUMMARY = "sheet_load_summary"



def valid_csv_rows(records: DataFrame, ingested_at: dt.datetime, currencies=None) -> DataFrame:
    """Valid CSV records, sanitised and stamped as ``csv_upload`` rows."""
    valid = with_reason(records, currencies).where(F.col("reason").isNull())
    return stamp(valid.select(*sanitized_columns()), SOURCE_CSV, ingested_at)


def csv_load_rows(
    files: DataFrame,
    manifest: DataFrame,
    folder: str,
    ingested_at: dt.datetime,
    currencies=None,
    max_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """The rows one CSV load appends, computed without writing anything."""
    parsed = parse_files(pending(files, manifest, folder), max_bytes)
    return valid_csv_rows(csv_records(parsed), ingested_at, currencies)


class CsvLoad:
    """One CSV load run against a warehouse holding the raw table and the manifest."""

    def __init__(
        self,
        warehouse: Warehouse,
        files: DataFrame,
        folder: str,
        ingested_at: dt.datetime,
        currencies=None,
        max_bytes: int = MAX_FILE_BYTES,
        run_id: str | None = None,
    ):
        self.wh = warehouse
        self.files = files
        self.folder = folder
        self.ingested_at = ingested_at
        self.currencies = currencies
        self.max_bytes = max_bytes
        self.run_id = run_id or f"csv-{uuid.uuid4().hex[:12]}"

    def stage(self) -> int:
        """Parse the pending files and write their report; returns their number.

        Every file is parsed once. The later steps read the records from the stored table. A
        rerun after a stop in between goes on from there. Nothing is written when no file is
        pending.
        """
        if not self.wh.committed(PARSED, self.run_id):
            files = pending(self.files, self.wh.read(LOADED, MANIFEST), self.folder)
            if files.select("path").limit(1).count() == 0:
                return 0
            parsed = parse_files(files, self.max_bytes)
            accepted = [F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in ("header", "rows")]
            self.wh.append(PARSED, parsed.select(*FILE_KEY, "reason", *accepted), tag=self.run_id)
        report = file_admission(self.wh.rows_of(PARSED, self.run_id), tuple(FILE_KEY))
        return self.wh.append(FILE_REPORT, report.withColumn("run_id", F.lit(self.run_id)), tag=self.run_id)

    def report(self) -> DataFrame:
        """(path, length, modification_time, status, reason) of this run's files."""
        staged = self.wh.rows_of(FILE_REPORT, self.run_id)
        if staged is None:
            raise RuntimeError(f"run {self.run_id} has not been staged")
        return staged.drop("run_id")

    def append_rows(self) -> int:
        """Append valid records to the raw table and rejected ones to their report.

        Either is skipped if this run id already committed it, so a rerun after a stop
        between the two still reports the rejected records.
        """
        n = 0
        records = csv_records(self.wh.rows_of(PARSED, self.run_id))
        if not self.wh.committed(RAW, self.run_id):
            rows = valid_csv_rows(records, self.ingested_at, self.currencies)
            n = self.wh.append(RAW, rows.select(*RAW_TRANSACTIONS.names), tag=self.run_id)
        if not self.wh.committed(REJECTED, self.run_id):
            bad = rejected(records, SOURCE_CSV, F.col("path"), F.col("record_no"), self.currencies)
            self.wh.append(REJECTED, bad, tag=self.run_id)
        return n

    def record_manifest(self) -> int:
        """Append the accepted files to the manifest, stamped with the load time."""
        accepted = self.report().where(F.col("status") == "accepted")
        entries = accepted.select(
            *FILE_KEY, F.lit(self.ingested_at).cast("timestamp").alias("loaded_at")
        )
        return self.wh.append(LOADED, entries.select(*MANIFEST.names), tag=self.run_id)

    def run(self) -> dict:
        """All three steps, each skipped if this run id already committed it.

        Rerunning a run id after a stop therefore completes it without repeating a write.
        """
        if not self.wh.committed(FILE_REPORT, self.run_id) and self.stage() == 0:
            return {"files": 0, "rows": 0, "manifest": 0}
        rows, entries = self.append_rows(), 0
        if not self.wh.committed(LOADED, self.run_id):
            entries = self.record_manifest()
        return {"files": self.report().count(), "rows": rows, "manifest": entries}

    def appended(self) -> DataFrame:
        """The raw rows this run appended (empty when it appended none)."""
        rows = self.wh.rows_of(RAW, self.run_id)
        if rows is None:
            return self.wh.spark.createDataFrame([], RAW_TRANSACTIONS)
        return rows


def snapshot_load(
    warehouse: Warehouse,
    sheet: DataFrame,
    budget_tab: DataFrame,
    ingested_at: dt.datetime,
    currencies=None,
    run_id: str | None = None,
) -> dict:
    """Append every valid tab row to the raw table and replace the raw budgets.

    Fails before writing anything when the tab lacks a required column. The tab's total,
    valid and skipped rows are added to the table ``sheet_load_summary``.
    """
    run_id = run_id or f"sheet-{uuid.uuid4().hex[:12]}"
    rows = sheet_rows(sheet, ingested_at, currencies)
    budgets = budget_overwrite(budget_tab, ingested_at)
    n_rows = warehouse.append(RAW, rows.select(*RAW_TRANSACTIONS.names), tag=run_id)
    n_budgets = warehouse.overwrite(BUDGETS, budgets, tag=run_id)
    summary = sheet_summary(sheet, currencies).withColumn("run_id", F.lit(run_id))
    warehouse.append(SHEET_SUMMARY, summary, tag=run_id)
    return {"run_id": run_id, "rows": n_rows, "budgets": n_budgets}


def sheet_summary(sheet: DataFrame, currencies=None) -> DataFrame:
    """Total, valid and skipped rows of the transactions tab, blank rows included."""
    return counts(sheet, [F.lit(SOURCE_SHEET).alias("source"), F.lit("transactions").alias("unit")], currencies)


def csv_summary(parsed: DataFrame, currencies=None) -> DataFrame:
    """Total, valid and skipped records per accepted file; a header-only file gives zeros."""
    accepted = parsed.where(F.col("reason").isNull()).select("path")
    per_file = counts(csv_records(parsed), [F.col("path")], currencies)
    return accepted.join(per_file, "path", "left").select(
        F.lit(SOURCE_CSV).alias("source"),
        F.col("path").alias("unit"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("total_rows", "valid_rows", "skipped_rows")],
    )


def load_summary(parsed: DataFrame, sheet: DataFrame, currencies=None) -> DataFrame:
    """Row counts per accepted CSV file and for the spreadsheet tab in one load."""
    sheet_counts = sheet_summary(sheet, currencies).select(
        "source", "unit", *[F.col(c).cast("bigint").alias(c) for c in ("total_rows", "valid_rows", "skipped_rows")]
    )
    return csv_summary(parsed, currencies).unionByName(sheet_counts)


def upload_dry_run(files: DataFrame, folder: str, currencies=None, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Judge every considered upload, loaded before or not, without writing anything."""
    from ledgerline.sources.dropfolder import folder_files

    parsed = parse_files(folder_files(files, folder), max_bytes)
    admitted = file_admission(parsed)
    per_file = csv_summary(parsed, currencies).select(
        F.col("unit").alias("path"), "total_rows", "valid_rows", "skipped_rows"
    )
    return admitted.join(per_file, "path", "left")


def upload_preview(parsed: DataFrame, currencies=None, n: int = 10) -> DataFrame:
    """The first ``n`` valid records by path and record number, as read (not sanitised)."""
    records = csv_records(parsed)
    valid = with_reason(records, currencies).where(F.col("reason").isNull()).drop("reason")
    return valid.orderBy("path", "record_no").limit(n)


def rejected_rows(parsed: DataFrame, sheet: DataFrame, currencies=None) -> DataFrame:
    """Every rejected CSV record and tab row with its position, reason and bad value."""
    csv_bad = rejected(csv_records(parsed), SOURCE_CSV, F.col("path"), F.col("record_no"), currencies)
    sheet_bad = rejected(sheet, SOURCE_SHEET, F.lit("transactions"), F.col("row_no"), currencies)
    return csv_bad.unionByName(sheet_bad)
