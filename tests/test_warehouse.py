"""The warehouse: atomic overwrite and append, repeatable writes, reading back."""

from __future__ import annotations

import tempfile

from ledgerline.sources.tables import Warehouse


def test_overwrite_append_and_reopen(spark):
    root = tempfile.mkdtemp(prefix="ledger-wh-")
    wh = Warehouse(spark, root, fresh=True)
    assert not wh.exists("t")
    assert wh.overwrite("t", spark.range(5)) == 5
    assert wh.append("t", spark.range(5, 7), tag="run-1") == 2
    assert sorted(r.id for r in wh.read("t").collect()) == list(range(7))
    # a table can be rebuilt from a plan that reads it
    assert wh.overwrite("t", wh.read("t").where("id % 2 = 0")) == 4
    reopened = Warehouse(spark, root)
    assert sorted(r.id for r in reopened.read("t").collect()) == [0, 2, 4, 6]
    assert reopened.committed("t", "run-1")
    assert sorted(r.id for r in reopened.rows_of("t", "run-1").collect()) == [5, 6]


def test_uncommitted_folder_is_invisible(spark):
    root = tempfile.mkdtemp(prefix="ledger-wh-")
    wh = Warehouse(spark, root, fresh=True)
    wh.overwrite("t", spark.range(3))
    # a write that stopped before its commit: data files exist, no log entry
    spark.range(100).write.parquet(f"{root}/t/overwrite-000099-stopped")
    assert Warehouse(spark, root).read("t").count() == 3


def test_seeded_table_appends_without_copy(spark):
    root = tempfile.mkdtemp(prefix="ledger-wh-")
    seed = f"{root}/seed"
    spark.range(3).write.parquet(seed)
    wh = Warehouse(spark, f"{root}/wh", {"t": seed}, fresh=True)
    wh.append("t", spark.range(3, 4))
    assert sorted(r.id for r in wh.read("t").collect()) == [0, 1, 2, 3]
