"""Nearest neighbours against an exhaustive search, and dated URL lists on cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.neighbours import nearest
from ledgerline.llm.url_filter import match_captures


def test_neighbours(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 16))
    vectors[100:140] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16)]
    points = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(points, F.col("vec_id") % 20 == 0, k=10, block_rows=300).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 900, 20))
    hits = 0
    for query, near in found.items():
        scores = [(-sum(a * b for a, b in zip(v, vectors[query])), k) for k, v in enumerate(vectors.tolist()) if k != query]
        best = sorted(scores)[:10]
        hits += len({k for _, k in best} & {k for k, _ in near})
        assert len(near) == 10 and near == sorted(near, key=lambda x: (-x[1], x[0]))
    assert hits >= 0.9 * 10 * len(found)
    assert [k for k, _ in found[0]] == list(range(100, 110))
    assert nearest(points.where("false"), F.lit(True)).count() == 0


def test_lists_count_as_they_stood(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    changes = spark.createDataFrame(
        [("spam", "bad.example.com", day(10), True), ("spam", "bad.example.com", day(50), False), ("spam", "bad.example.com", day(90), True),
         ("adult", "http://www.ok.example.com/page/", day(0), True), ("spam", None, day(0), True), ("spam", "x.com", None, True)],
        "list_name string, entry string, changed_at timestamp, listed boolean",
    )
    cases = [
        ("https://sub.bad.example.com/a?b", 9, []), ("https://sub.bad.example.com/a?b", 10, ["spam: bad.example.com"]),
        ("http://BAD.example.com:80", 49, ["spam: bad.example.com"]), ("http://bad.example.com", 50, []),
        ("http://bad.example.com", 400, ["spam: bad.example.com"]), ("http://notbad.example.com", 20, []),
        ("ok.example.com/page?x#y", 5, ["adult: ok.example.com/page"]), ("ok.example.com/other", 5, []), (None, 5, []), ("", 5, []),
    ]
    captures = spark.createDataFrame([(k, u, day(n)) for k, (u, n, _) in enumerate(cases)] + [(99, "http://bad.example.com", None)], "matches long, url string, fetched_at timestamp")
    got = {r["capture"]["matches"]: (r["blocked"], r["matches"]) for r in match_captures(captures, changes).collect()}
    assert got == {k: (bool(m), m) for k, (_, _, m) in enumerate(cases)} | {99: (False, [])}


def test_lists_against_replaying_their_history(spark):
    """Made-up lists with many changes, and captures before, between and long after them."""
    random_ = random.Random(8)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    hosts = ["a.com", "b.a.com", "c.org", "x.c.org"]
    changes = [(random_.choice(["one", "two"]), random_.choice(hosts), day(random_.randrange(60)), random_.random() < 0.6) for _ in range(150)]
    changes.append(("one", "c.org", day(61), True))
    captures = [(k, f"https://{random_.choice(hosts)}/p", day(random_.choice([*range(-5, 70), *[9000] * 9]))) for k in range(400)]

    def listed(name, host, at):
        past = [(time, state) for n, h, time, state in changes if n == name and h == host and time <= at]
        return bool(past) and max(past)[1]

    want = {}
    for k, url, at in captures:
        host = url.split("/")[2]
        parents = [host[i:] for i in range(len(host)) if (i == 0 or host[i - 1] == ".") and "." in host[i:]]
        want[k] = sorted(f"{name}: {parent}" for name in ("one", "two") for parent in parents if listed(name, parent, at))
    frames = (
        spark.createDataFrame(captures, "id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "list_name string, entry string, changed_at timestamp, listed boolean"),
    )
    assert {r["capture"]["id"]: r["matches"] for r in match_captures(*frames).collect()} == want
    assert any(want[k] for k, _, at in captures if at > day(8000))
    assert match_captures(frames[0].where("false"), frames[1]).count() == 0
    assert match_captures(frames[0], frames[1].where("false")).where("blocked").count() == 0
