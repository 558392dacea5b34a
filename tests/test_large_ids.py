"""Jobs that look at each transaction id by itself, with ids of few and of very many rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from ledgerline.operators import dedupe
from ledgerline.operators.corrections import compacted_log
from tests.helpers import UTC, raw_rows

JOBS = [
    dedupe.latest_per_transaction,
    dedupe.superseded_versions,
    dedupe.duplicate_id_report,
    dedupe.transaction_history,
    compacted_log,
]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    """Ids with one to five rows made up for the test: repeats, corrections and exact copies."""
    rows = []
    for k in range(60):
        for load in range(k % 5 + 1):
            at = dt.datetime(2026, 1, 1 + load // 2 * 2, tzinfo=UTC)
            amount = None if load == 3 else str(k + load // 3)
            rows.append((f"id {k}", "2026-01-01", "Shop", amount, "EUR", "expense", "Food", "Card", None, "csv_upload", at))
    rows += [("  ", *rows[0][1:])] * 3
    folder = str(tmp_path_factory.mktemp("raw") / "raw")
    raw_rows(spark, rows).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_ids_with_many_rows_give_the_same(raw, monkeypatch, job):
    want = Counter(job(raw).collect())
    monkeypatch.setattr(dedupe, "_MANY", 2)
    assert Counter(job(raw).collect()) == want


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_whole_rows_are_shuffled_once(raw, job):
    """Rows are dealt out by id before they are sorted, not sorted and sent on afterwards."""
    frame = job(raw)
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "REPARTITION_BY_COL" in plan
    assert plan.count("Sort [") <= 2
