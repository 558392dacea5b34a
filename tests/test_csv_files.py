"""CSV admission and records against a plain-Python reading of the same bytes."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest

from ledgerline.schemas import FILE_LISTING, INPUT_COLUMNS, MAX_FILE_BYTES
from ledgerline.sources import dropfolder as DF
from tests.conftest import scale_dirs

FOLDER = "/landing/uploads/"


def judge(length: int, content: bytes):
    """(reason, records) of one file by the loader's rules, in plain Python."""
    if length > MAX_FILE_BYTES:
        return "too_large", []
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", []
    if text.startswith("﻿"):
        text = text[1:]
    if text == "":
        return "no_header", []
    if text.count('"') % 2:
        return "unclosed_quote", []
    recs = list(csv.reader(io.StringIO(text, newline="")))
    header, rows = recs[0], recs[1:]
    if any(len(r) > len(header) for r in rows):
        return "extra_value", []
    if set(INPUT_COLUMNS) - set(header):
        return "missing_columns", []
    out = []
    for i, r in enumerate(rows):
        cells = {name: (r[j] if j < len(r) else "") for j, name in reversed(list(enumerate(header)))}
        out.append((i + 2, *[cells[c] for c in INPUT_COLUMNS]))
    return None, out


def check(spark, files):
    parsed = DF.parse_files(files)
    got_reasons = {r.path: r.reason for r in DF.file_admission(parsed).collect()}
    got_records = sorted(tuple(r) for r in DF.csv_records(parsed).collect())
    want_reasons, want_records = {}, []
    for row in files.select("path", "length", "content").collect():
        reason, records = judge(row.length, bytes(row.content))
        want_reasons[row.path] = reason
        want_records += [(row.path, *rec) for rec in records]
    assert got_reasons == want_reasons
    assert got_records == sorted(want_records)


def test_test_tables(spark, data_root):
    for folder in scale_dirs(data_root):
        files = spark.read.parquet(str(folder / "upload_files.parquet"))
        check(spark, DF.folder_files(files, FOLDER))


HEADER = ",".join(INPUT_COLUMNS)
ROW = "t1,2026-01-05,Shop,1.00,EUR,expense,Food,Main,note"

# Made-up upload files for the test, one per case.
CRAFTED = {
    "quoted.csv": f'{HEADER}\nt1,2026-01-05,"Shop, Inc.",1.00,EUR,expense,Food,Main,"say ""hi""\nnext line"\n{ROW}\n',
    "reordered.csv": "notes,account,category,type,currency,amount,merchant,date,transaction_id,balance\nn,a,c,expense,EUR,2.00,m,2026-01-05,t2,99\n",
    "crlf_bom.csv": "﻿" + HEADER.replace(",", ",") + "\r\n" + ROW + "\r\n",
    "short.csv": f"{HEADER}\nt3,2026-01-05,Shop\n",
    "extra.csv": f"{HEADER}\n{ROW},surplus\n",
    "unclosed.csv": f'{HEADER}\n"t4,2026-01-05,Shop,1.00,EUR,expense,Food,Main,note\n',
    "missing.csv": "transaction_id,date,merchant,Amount,currency,type,category,account,notes\n" + ROW + "\n",
    "header_only.csv": HEADER + "\n",
    "no_newline.csv": HEADER + "\n" + ROW,
    "empty.csv": "",
}


def test_crafted_files(spark):
    now = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    rows = [(FOLDER + name, now, len(text.encode()), text.encode()) for name, text in CRAFTED.items()]
    rows.append((FOLDER + "latin1.csv", now, 20, (HEADER + "\nt5,caf\xe9").encode("latin-1")))
    check(spark, spark.createDataFrame(rows, FILE_LISTING))


@pytest.mark.parametrize(
    "path,considered",
    [
        ("/landing/uploads/a.csv", True),
        ("/landing/uploads/B.CSV", True),
        ("/landing/uploads/template.csv", False),
        ("/landing/uploads/Template.csv", True),
        ("/landing/uploads/archive/a.csv", False),
        ("/landing/uploads/a.txt", False),
        ("/landing/other/a.csv", False),
    ],
)
def test_listing_rules(spark, path, considered):
    now = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([(path, now, 1, b"x")], FILE_LISTING)
    assert (DF.drop_folder_listing(files, FOLDER).count() == 1) == considered


def test_pending_files_identity(spark):
    t0 = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2026, 8, 2, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame(
        [(FOLDER + "a.csv", t1, 5, b"12345"), (FOLDER + "b.csv", t0, 3, b"123")], FILE_LISTING
    )
    manifest = spark.createDataFrame(
        [(FOLDER + "a.csv", 4, t0, t0), (FOLDER + "b.csv", 3, t0, t0), (FOLDER + "b.csv", 3, t0, t0)],
        "path string, length long, modification_time timestamp, loaded_at timestamp",
    )
    assert [r.path for r in DF.pending_files(files, manifest, FOLDER).collect()] == [FOLDER + "a.csv"]


def test_real_folder_listing(spark, tmp_path):
    (tmp_path / "archive").mkdir()
    files = {
        "a.csv": f"{HEADER}\n{ROW}\n",
        "B.CSV": f"{HEADER}\n{ROW}\n",
        "template.csv": f"{HEADER}\n{ROW}\n",
        "notes.txt": "x",
        "archive/old.csv": f"{HEADER}\n{ROW}\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    listing = DF.read_listing(spark, str(tmp_path))
    folder = "file:" + str(tmp_path) + "/"
    names = sorted(r.path[len(folder):] for r in DF.drop_folder_listing(listing, folder).collect())
    assert names == ["B.CSV", "a.csv"]
    records = DF.csv_records(DF.parse_files(DF.folder_files(listing, folder))).collect()
    assert len(records) == 2 and {r.transaction_id for r in records} == {"t1"}


def test_header_contract(spark, data_root):
    """Missing and extra names of each readable file, as plain Python finds them."""
    now = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    crafted = spark.createDataFrame(
        [(FOLDER + name, now, len(text.encode()), text.encode()) for name, text in CRAFTED.items()], FILE_LISTING
    )
    tables = spark.read.parquet(str(scale_dirs(data_root)[0] / "upload_files.parquet")).select(*crafted.columns)
    files = crafted.unionByName(tables)
    want = {}
    for row in files.collect():
        try:
            text = bytes(row.content).decode("utf-8").removeprefix("﻿")
        except UnicodeDecodeError:
            continue
        if text:
            header = set(next(csv.reader(io.StringIO(text, newline=""))))
            want[row.path] = (sorted(set(INPUT_COLUMNS) - header), sorted(header - set(INPUT_COLUMNS)))
    got = {r.path: (r.missing_columns, r.extra_columns) for r in DF.header_contract(files).collect()}
    assert got == want
    assert want[FOLDER + "missing.csv"] == (["amount"], ["Amount"]) and want[FOLDER + "reordered.csv"] == ([], ["balance"])
