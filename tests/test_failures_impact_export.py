"""Failing rows, quarantine, load impact and CSV export."""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal as D

import pytest

from ledgerline.operators.curate import curate_transactions
from ledgerline.operators.impact import load_impact
from ledgerline.plans import folder_jobs
from ledgerline.plans.export import export_report
from ledgerline.plans.refresh import judged_rows, quarantine_refresh
from ledgerline.schemas import MONTHLY_BURN
from ledgerline.sources.tables import Warehouse, shared_folder
from tests.conftest import scale_dirs
from tests.helpers import UTC, rates, raw_rows

T1, T2 = (dt.datetime(2026, 5, day, tzinfo=UTC) for day in (1, 2))


def row(id_, amount="5", date="2026-01-01", source="csv_upload", at=T1, currency="EUR", type_="expense"):
    return (id_, date, "Shop", amount, currency, type_, "Food", None, None, source, at)


def warehouse(spark):
    return Warehouse(spark, shared_folder(spark, "test"), fresh=True)


def test_failing_rows_agree_with_the_counts_of_the_checks(spark, data_root):
    for folder in map(str, scale_dirs(data_root)):
        found = {}
        for r in folder_jobs.check_failures(spark, folder).collect():
            found.setdefault(tuple(r)[:3], []).append(r.row_id)
        for r in folder_jobs.silver_checks(spark, folder).collect():
            ids = found.get(tuple(r)[:3], [])
            assert r.failures == len(set(ids) if r.check_kind == "unique" else ids), r


def test_impact_lists_new_and_changed_rows_only(spark):
    raw = raw_rows(spark, [row("same"), row("edit"), row("other"), row("late", at=T2)])
    new = raw_rows(spark, [row("same", "5.00", source="google_sheets", at=T2), row("edit", "7", "2026-01-02", at=T2),
                           row("new", at=T2), row("late", "9", at=T1)])
    got = {r[0]: tuple(r)[1:] for r in load_impact(raw, new, rates(spark, [("EUR", "2")])).collect()}
    assert got == {
        "edit": ("changed", ["date", "amount", "amount_eur"], "csv_upload", "csv_upload", D(10), D(14)),
        "new": ("new", [], None, "csv_upload", None, D(10)),
    }


def test_impact_on_tables_equals_curating_before_and_after(spark, data_root):
    folder = str(data_root / "sf0.01")
    raw, fx = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("raw_txn", "fx_rates"))
    incoming = folder_jobs.csv_ingest(spark, folder).unionByName(folder_jobs.snapshot_ingest(spark, folder))
    content = lambda rows: {tuple(r)[:10] for r in curate_transactions(rows, fx).collect()}
    changed = {r[0] for r in content(raw.unionByName(incoming)) - content(raw)}
    assert changed == {r[0].strip(" ") for r in folder_jobs.load_impact(spark, folder).collect()}


@pytest.mark.parametrize("rows", [0, 3])
def test_export_reads_back_in_order(spark, rows):
    data = [("2026-02", 'a "b", c\\', "expense", D(1), D("2.5")), ("2026-02", None, "expense", D("0.1"), None),
            ("2026-01", "x\ny", "income", D(3), D(3))][:rows]
    wh = warehouse(spark)
    report = spark.createDataFrame(data, MONTHLY_BURN).repartition(3)
    got = export_report(wh, "fct_monthly_burn", report).orderBy("record_no").collect()
    assert [r.record_no for r in got] == list(range(1, rows + 2))
    want = [["2026-01", "x\ny", "income", "3.00", "3.00"], ["2026-02", "", "expense", "0.10", ""],
            ["2026-02", 'a "b", c\\', "expense", "1.00", "2.50"]][:rows]
    assert list(csv.reader(io.StringIO("\n".join(r.record for r in got)))) == [MONTHLY_BURN.names, *want]
    lines = "\n".join(r[0] for r in spark.read.text(f"{wh.root}/export/fct_monthly_burn").collect())
    assert sorted(lines.split("\n")) == sorted("\n".join(r.record for r in got).split("\n"))
