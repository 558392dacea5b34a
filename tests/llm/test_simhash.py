"""SimHash links against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from ledgerline.llm import simhash as s
from tests.llm.rows import documents, texts, words


def plain_simhash(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[k : k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64(run.encode(), seed=42).intdigest() for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    part = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    return part


def test_near_fingerprints(spark):
    base = words(1, 300)
    rows = texts() + [" ".join([*base[:k], "edit", *base[k + 1 :]]) for k in range(0, 300, 5)] + ["One\ttwo three", "one two"]
    prints = [plain_simhash(text) for text in rows]
    part = components(prints)
    assert len(set(part)) < len(set(prints))
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in s.near_fingerprints(documents(spark, rows)).collect()}
    assert got == {k: (prints[k], part[k]) for k in range(len(rows))}


def test_long_texts_are_read_in_parts(monkeypatch):
    text = " ".join(words(7, 400)) + "\n"
    monkeypatch.setattr(s, "_READ", 50)
    assert s.simhash(text) == plain_simhash(text)


def test_components_are_not_gathered_in_the_driver(spark):
    """However well links and fingerprints compress, joins with them are by shuffle."""
    found = s.near_fingerprints(documents(spark, texts()))
    found.collect()
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_no_documents(spark):
    assert s.near_fingerprints(documents(spark, [])).collect() == []


def test_every_value_has_one_codeword_within_three_bits():
    table = s.codewords()
    assert np.bincount(table, minlength=4096).tolist() == [2048] * 4096


def test_near_fingerprints_share_a_key():
    random_ = random.Random(5)
    pairs = []
    for _ in range(20_000):
        value = random_.getrandbits(64)
        pairs.append((value, value ^ sum(1 << b for b in random_.sample(range(64), random_.randrange(4)))))
    left, right = (set(zip(*(x.tolist() for x in s.fuzzy_keys(np.array(side, np.uint64))))) for side in zip(*pairs))
    assert {row for row, _ in left & right} == set(range(len(pairs)))


def test_large_meetings_are_connected():
    random_ = random.Random(6)
    prints = {0}
    while len(prints) < 300:
        prints.add(random_.choice(sorted(prints)) ^ sum(1 << b for b in random_.sample(range(64), 3)))
    prints |= {random_.getrandbits(64) for _ in range(50)}
    prints = sorted(prints)
    links = s.near_links(np.zeros(len(prints), np.int64), np.array(prints, np.uint64)).tolist()
    assert len(links) < len(prints)
    place, part = {p: k for k, p in enumerate(prints)}, list(range(len(prints)))
    for a, b in links:
        low, high = sorted((part[place[a]], part[place[b]]))
        part = [low if p == high else p for p in part]
    assert part == components(prints)
