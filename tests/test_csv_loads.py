"""CSV loads against a plain-Python reading of the files with the loaders' rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from ledgerline.plans import folder_jobs as J
from ledgerline.schemas import INPUT_COLUMNS
from tests.conftest import normalise, scale_dirs
from tests.test_csv_files import judge

FOLDER = "/landing/uploads/"
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")


def clean(s: str) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", "", s.strip())


def reason(rec: dict) -> str | None:
    if clean(rec["transaction_id"]) == "":
        return "empty_id"
    if clean(rec["currency"]).upper() not in ("EUR", "USD", "INR"):
        return "currency"
    if clean(rec["type"]).lower() not in ("income", "expense"):
        return "type"
    a = rec["amount"].strip()
    try:
        ok = bool(NUMBER.fullmatch(a)) and Decimal("0") < Decimal(a).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        ) < Decimal(10) ** 16
    except InvalidOperation:
        ok = False
    if not ok:
        return "amount"
    d = rec["date"]
    try:
        ok = bool(DATE.fullmatch(d)) and not d.startswith("0000") and bool(dt.date(*map(int, d.split("-"))))
    except ValueError:
        ok = False
    return None if ok else "date"


def sanitised(rec: dict) -> tuple:
    out = []
    for c in INPUT_COLUMNS:
        v = rec[c]
        if c == "amount":
            out.append(v)
        elif c == "currency":
            out.append(clean(v).upper())
        elif c == "type":
            out.append(clean(v).lower())
        else:
            out.append(clean(v))
    return tuple(out)


def python_load(spark, folder, with_manifest=True):
    files = spark.read.parquet(str(folder / "upload_files.parquet")).collect()
    manifest = {
        (r.path, r.length, r.modification_time)
        for r in spark.read.parquet(str(folder / "loaded_files.parquet")).collect()
    }
    out = {"files": {}, "records": {}}
    for f in files:
        name = f.path[len(FOLDER):] if f.path.startswith(FOLDER) else None
        if name is None or "/" in name or not name.lower().endswith(".csv") or name == "template.csv":
            continue
        if with_manifest and (f.path, f.length, f.modification_time) in manifest:
            continue
        why, records = judge(f.length, bytes(f.content))
        out["files"][f.path] = (why, f)
        if why is None:
            out["records"][f.path] = [
                (rec[0], dict(zip(INPUT_COLUMNS, rec[1:]))) for rec in records
            ]
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    folder = data_root / request.param
    if not folder.is_dir():
        pytest.skip("no such folder")
    return folder, python_load(spark, folder)


def _bag(rows):
    return Counter(tuple(normalise(v) for v in r) for r in rows)


def test_csv_ingest_rows(spark, case):
    folder, py = case
    got = J.csv_ingest(spark, str(folder)).collect()
    when = J.RUN.ingested_at.replace(tzinfo=None)
    want = [
        (*sanitised(rec), "csv_upload", when)
        for recs in py["records"].values()
        for _, rec in recs
        if reason(rec) is None
    ]
    assert _bag(got) == _bag(want)


def test_manifest_rows(spark, case):
    folder, py = case
    got = J.manifest_update(spark, str(folder)).collect()
    when = J.RUN.ingested_at.replace(tzinfo=None)
    want = [(p, f.length, f.modification_time, when) for p, (why, f) in py["files"].items() if why is None]
    assert _bag(got) == _bag(want)


def test_load_summary_and_rejects(spark, case):
    folder, py = case
    sheet = spark.read.parquet(str(folder / "sheet_txn.parquet")).collect()
    sheet_recs = [(r.row_no, {c: (getattr(r, c) or "") for c in INPUT_COLUMNS}) for r in sheet]
    want_summary = []
    for path, recs in py["records"].items():
        valid = sum(1 for _, rec in recs if reason(rec) is None)
        want_summary.append(("csv_upload", path, len(recs), valid, len(recs) - valid))
    valid = sum(1 for _, rec in sheet_recs if reason(rec) is None)
    want_summary.append(("google_sheets", "transactions", len(sheet_recs), valid, len(sheet_recs) - valid))
    assert _bag(J.load_summary(spark, str(folder)).collect()) == _bag(want_summary)

    columns = {"empty_id": "transaction_id", "currency": "currency", "type": "type", "amount": "amount", "date": "date"}
    want_rejects = [
        ("csv_upload", path, no, reason(rec), rec[columns[reason(rec)]])
        for path, recs in py["records"].items()
        for no, rec in recs
        if reason(rec)
    ] + [
        ("google_sheets", "transactions", no, reason(rec), rec[columns[reason(rec)]])
        for no, rec in sheet_recs
        if reason(rec)
    ]
    assert _bag(J.rejected_rows(spark, str(folder)).collect()) == _bag(want_rejects)


def test_dry_run_and_preview(spark, case, data_root):
    folder, _ = case
    py_all = python_load(spark, folder, with_manifest=False)
    want = []
    for path, (why, f) in py_all["files"].items():
        if why is None:
            recs = py_all["records"][path]
            valid = sum(1 for _, rec in recs if reason(rec) is None)
            want.append((path, "accepted", None, len(recs), valid, len(recs) - valid))
        else:
            want.append((path, "rejected", why, None, None, None))
    assert _bag(J.upload_dry_run(spark, str(folder)).collect()) == _bag(want)

    py = python_load(spark, folder)
    ordered = sorted(
        (path, no, *[rec[c] for c in INPUT_COLUMNS])
        for path, recs in py["records"].items()
        for no, rec in recs
        if reason(rec) is None
    )
    got = [tuple(r) for r in J.upload_preview(spark, str(folder)).collect()]
    assert got == ordered[:10]


def test_second_run_loads_nothing(spark, data_root):
    from ledgerline.plans.ingest import LOADED, RAW, CsvLoad
    from ledgerline.sources.tables import Warehouse, read_table, shared_folder

    folder = str(scale_dirs(data_root)[0])
    wh = Warehouse(spark, shared_folder(spark, "twice"), {LOADED: f"{folder}/loaded_files.parquet"})
    files = read_table(spark, folder, "upload_files")
    first = CsvLoad(wh, files, FOLDER, J.RUN.ingested_at).run()
    second = CsvLoad(wh, files, FOLDER, J.RUN.ingested_at + dt.timedelta(days=1)).run()
    # rejected files are judged again, but nothing new is loaded or recorded
    assert first["rows"] > 0 and second["rows"] == 0 and second["manifest"] == 0
    assert wh.read(RAW).count() == first["rows"]
