"""Amounts with extreme exponents, quotes in CSV fields, and the shared folder. Inputs are made up."""

from __future__ import annotations

import csv
import datetime as dt
import io
import time
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.parse import parse_decimal
from ledgerline.sources.dropfolder import parse_files
from ledgerline.sources.tables import shared_folder


def test_extreme_exponents_are_read_from_the_text(spark):
    cases = {"1e-999999999": "0.00", "0e99": "0.00", "0.0E99999999": "0.00", "1e999999999": None, "1e3": "1000.00", "12.345e-1": "1.23", "-0e5": "0.00", "1e": None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").repartition(2)
    start = time.perf_counter()
    got = {r.t: r.v for r in rows.select("t", parse_decimal("t").alias("v")).collect()}
    assert time.perf_counter() - start < 10
    assert got == {k: v and Decimal(v) for k, v in cases.items()}


@pytest.mark.parametrize(
    "body",
    ['a,b\n5" pipe,x\n6" rod,y\n', 'a,b\n"x, ""y""\nz",2\r\n,\n', 'a,b\n"q"tail,1', 'a,"b\nc,d"" e\n', 'a,b\n,"",x"y"\n"",""\n'],
)
def test_fields_are_those_of_the_csv_module(spark, body):
    files = spark.createDataFrame([("f", len(body), bytearray(body.encode()))], "path string, length long, content binary")
    parsed = parse_files(files).select(F.concat(F.array("header"), "rows").alias("all"), "reason").first()
    if parsed.reason != "unclosed_quote":
        assert parsed["all"] == list(csv.reader(io.StringIO(body, newline="")))
    else:
        assert body.count('"') % 2 == 1


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context), "x")
