"""Exact and approximate medians against a brute-force sort."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.recurring import approx_merchant_medians, exact_median


def brute(values):
    v = sorted(values)
    n = len(v)
    return (v[(n + 1) // 2 - 1] + v[n // 2]) / 2


def test_exact_median_matches_sort(spark):
    rng = random.Random(7)
    data = []
    for m in range(40):
        n = rng.choice([1, 2, 3, 4, 5, 50, 51, 400])
        spread = rng.choice([1, 3, 1000])
        for _ in range(n):
            data.append((f"m{m}", Decimal(rng.randint(-spread * 10000, spread * 10000)) / 10000))
    # one hot merchant with many repeats of few values
    data += [("hot", Decimal("9.9999"))] * 300 + [("hot", Decimal("10.0000"))] * 301
    df = spark.createDataFrame(data, "merchant string, amount_eur decimal(18,4)")
    counts = df.groupBy("merchant", "amount_eur").agg(F.count(F.lit(1)).alias("c"))
    got = {r.merchant: (r.n, r.median) for r in exact_median(counts).collect()}
    by = {}
    for m, a in data:
        by.setdefault(m, []).append(a)
    assert got.keys() == by.keys()
    for m, values in by.items():
        assert got[m][0] == len(values)
        assert got[m][1] == brute(values), m


def test_approx_median_rank_bound(spark):
    rng = random.Random(3)
    rows = []
    for m, n in [("small", 7), ("mid", 49), ("big", 5000)]:
        rows += [
            ("x", "2026-01-01", m, Decimal(rng.randint(1, 10**6)) / 100, "expense")
            for _ in range(n)
        ]
    df = spark.createDataFrame(
        rows, "transaction_id string, date string, merchant string, amount_eur decimal(18,4), type string"
    ).withColumn("date", F.to_date("date"))
    for r in approx_merchant_medians(df).collect():
        values = sorted(a for _, _, m, a, _ in rows if m == r.merchant)
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_amount_eur]
        assert r.expense_count == n
        assert any(abs(k - n / 2) <= 0.01 * n + 1 for k in ranks)
