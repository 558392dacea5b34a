"""Approximate medians and subscriptions on the test tables, against exact answers."""

from __future__ import annotations

from collections import defaultdict

from ledgerline.operators import curate, recurring
from tests.conftest import scale_dirs


def test_approx_medians_meet_rank_bound_and_subscriptions_agree(spark, data_root):
    folder = scale_dirs(data_root)[0]
    raw = spark.read.parquet(str(folder / "raw_txn.parquet"))
    fx = spark.read.parquet(str(folder / "fx_rates.parquet"))
    cur = curate.curate_transactions(raw, fx).cache()

    amounts = defaultdict(list)
    for r in recurring.expense_input(cur).select("merchant", "amount_eur").collect():
        amounts[r.merchant].append(r.amount_eur)
    for r in recurring.approx_merchant_medians(cur).collect():
        values = sorted(amounts[r.merchant])
        n = len(values)
        assert r.expense_count == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_amount_eur]
        assert any(abs(k - n / 2) <= 0.01 * n + 1 for k in ranks), r.merchant

    exact = {r.merchant for r in recurring.subscription_tracker(cur).collect()}
    approx = {r.merchant for r in recurring.approx_subscription_tracker(cur).collect()}
    assert exact and len(exact & approx) / len(exact | approx) >= 0.9
