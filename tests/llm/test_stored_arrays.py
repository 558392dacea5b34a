"""Stored arrays and the lookups in them."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language_model as lm
from ledgerline.llm import shards
from ledgerline.llm.storage import open_arrays, save_arrays
from ledgerline.llm.wordhash import mix
from tests.llm.rows import documents, texts


def test_open_arrays_hold_no_files(tmp_path):
    want = [np.arange(5, dtype=np.uint8), np.zeros((2, 0)), np.arange(12).reshape(3, 4).T]
    for k in range(40):
        save_arrays(str(tmp_path), f"array-{k}", *want)
    before = len(os.listdir("/proc/self/fd"))
    opened = [open_arrays(str(tmp_path), f"array-{k}") for k in range(40)]
    assert len(os.listdir("/proc/self/fd")) == before
    for arrays in opened:
        assert [a.tolist() for a in arrays] == [a.tolist() for a in want]


@pytest.mark.parametrize("n_shards", [1, 3, 1000])
def test_sorted_hashes_are_found(tmp_path, n_shards):
    keys = np.unique(np.concatenate([mix(np.arange(3000)), mix(np.arange(50)) ^ np.uint64(1)]))
    numbers = np.stack([np.arange(len(keys)) % 700, np.ones(len(keys), np.int64)], axis=1)
    bounds = np.searchsorted(shards.shard_of(keys, n_shards), np.arange(n_shards + 1))
    for shard in range(n_shards):
        part = slice(bounds[shard], bounds[shard + 1])
        lm._save_sorted(str(tmp_path), "known", shard, n_shards, np.uint16, keys[part], numbers[part])
    table = lm.Sorted(str(tmp_path), "known", bounds)
    assert table.find(keys).tolist() == list(range(len(keys)))
    assert table.get(np.arange(-1, len(keys)), 2).tolist() == [[0, 0], *numbers.tolist()]
    assert set(table.find(np.sort(mix(np.arange(10_000, 20_000)))).tolist()) == {-1}


def test_scores_do_not_depend_on_the_number_of_shards(spark, monkeypatch):
    docs = documents(spark, texts()).cache()

    def scores():
        model = lm.fit_language_model(docs.where("doc_id % 3 != 1"))
        rows = docs.select("doc_id", lm.score_texts(F.col("text"), model).alias("s")).select("doc_id", "s.score").collect()
        return dict(map(tuple, rows))

    few = scores()
    monkeypatch.setattr(shards, "SHARD_TEXT", 4000)
    assert scores() == pytest.approx(few, rel=1e-12)
