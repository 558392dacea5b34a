"""Collocations against counting every phrase directly."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerline.llm.collocations import collocations

SCHEMA = "lang string, text string, phrase string, n long"


def expected(rows, least, covered, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in range(1, 5):
                for i in range(len(found) - k + 1):
                    counts[lang][tuple(found[i : i + k])] += 1
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            inside = any(
                100 * b >= covered * a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q, b in candidates.items()
            )
            if not inside:
                cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return out


def made_up_texts(seed, n):
    """Random words around fixed phrases of up to eight words, some of which overlap."""
    random_ = random.Random(seed)
    fixed = ["in the long run", "as a matter of fact and law today", "of fact and", "ü 漢字 x", "the the the the the the", "long run"]
    rows = []
    for k in range(n):
        parts = [random_.choice([*fixed, *(f"w{random_.randrange(9)}" for _ in range(6)), "In", "the\t"]) for _ in range(40)]
        text = "".join(p + random_.choice([" ", " ", "  ", " ", ", ", "\n", "\r", ".", "\x0b"]) for p in parts)
        rows.append((random_.choice(["en", "de", None, "und"]), text, "kept", k))
    return rows


@pytest.mark.parametrize("least, covered, top", [(3, 80, 2000), (5, 50, 7), (30, 80, 2000)])
def test_collocations(spark, least, covered, top):
    rows = made_up_texts(least, 60)
    rows += rows[:5] + [("en", None, None, None), ("fr", "", None, None), (None, " \n ", None, None), ("xx", "one two " * 3000, "", 0)]
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least, covered, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    got = [tuple(row) for row in got.collect()]
    want = expected(rows, least, covered, top)
    assert want and len(got) == len(want) and set(got) == want


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
