"""Each operator against a plain brute-force version, over small and odd rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import fingerprint as fp
from ledgerline.llm import jaccard, language_model, line_dedup, mixing, packing, quality, repeated_text, shards
from tests.llm.rows import documents, texts, words


def split(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("width, similarity", [(4, Fraction(85, 100)), (5, Fraction(8, 10)), (1, Fraction(1, 2))])
def test_near_duplicates(spark, width, similarity):
    rows = texts() + [" ".join([*words(1, 300)[:k], "edit", *words(1, 300)[k + 1 :]]) for k in range(0, 300, 12)]
    sets = []
    for text in rows:
        w = [x.lower() for x in split(text)]
        sets.append({tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= similarity * len(a | b) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(documents(spark, rows), width, similarity).collect()}
    assert got == {k: (len(s), part[k]) for k, s in enumerate(sets)}


@pytest.mark.parametrize("similarity", [Fraction(1, 2), Fraction(3, 10), Fraction(2, 3)])
def test_a_set_shares_a_signature_with_a_part_of_it(similarity):
    for size in range(1, 60):
        whole = int(size / similarity)
        items = np.arange(1, whole + 1, dtype=np.uint64)
        sets = jaccard.Sets(np.arange(2), np.array([0, size, size + whole]), np.concatenate([items[:size], items]))
        keys, row = jaccard.signatures(sets, similarity)
        # Equal sets are known by their name and need no signature.
        assert whole == size or np.intersect1d(keys[row == 0], keys[row == 1]).size, size


@pytest.mark.parametrize("size", [1, 4, 6, 8, 10])
def test_unlike_short_texts_share_no_signature(size):
    items = np.sort(np.random.default_rng(size).integers(0, 1 << 63, (20_000, size), dtype=np.uint64), axis=1)
    sets = jaccard.Sets(np.arange(20_000), np.arange(20_001) * size, items.ravel())
    keys, row = jaccard.signatures(sets, Fraction(8, 10))
    _, sharing = np.unique(np.unique(np.stack([keys, row.astype(np.uint64)]), axis=1)[0], return_counts=True)
    assert sharing.max(initial=0) <= 2


def test_blocks_of_many_shards_take_little_more_room():
    random_ = np.random.default_rng(1)
    found = [(random_.integers(0, 1 << 63, 500_000, dtype=np.uint64), random_.integers(0, 1 << 62, 5000).repeat(100))]
    few, many = (sum(map(len, shards.named_blocks(found, n)["values"].to_pylist())) for n in (30, 1800))
    assert many < 3.5 * few


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = jaccard.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 5 in ids and not ids & {6, 7} and {0, 1, 2, 8} <= ids


def test_repeated_text(spark):
    rows = [split(t) for t in texts()]
    first = {}
    for doc, w in enumerate(rows):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), doc)
    want = {}
    for doc, w in enumerate(rows):
        gone = {i for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < doc for i in range(k, k + 13)}
        want[doc] = (b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone))
    got = repeated_text.remove_repeated_text(documents(spark)).collect()
    assert {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in got} == want
    assert any(removed for _, _, removed in want.values())


def test_repeated_lines(spark):
    key = lambda line: line.encode().strip().lower().decode()
    holders = defaultdict(set)
    for doc, text in enumerate(texts()):
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    got = {r["document"].doc_id: r for r in line_dedup.drop_repeated_lines(documents(spark)).collect()}
    for doc, text in enumerate(texts()):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc]
        assert (got[doc].kept_text, got[doc].n_lines, got[doc].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert got[doc]["document"].score == "kept"


def test_lines_of_very_many_documents(spark):
    often, less = "This line is in three hundred of the documents", "This line is in one document less than that"
    docs = documents(spark, [often] + [f"{often}\n{less}"] * 299)
    got = {r["document"].doc_id: r.kept_text for r in line_dedup.drop_repeated_lines(docs, min_docs=300).collect()}
    assert got == {0: "", **{k: less for k in range(1, 299)}, 299: f"{often}\n{less}"}


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    assert sorted(line_dedup.PerfectHash.build(keys).find(keys).tolist()) == list(range(len(keys)))


def test_mix_comes_near_its_targets(spark):
    rows = [" ".join(words(k, 1 + k * 7 % 90)) for k in range(400)]
    docs = documents(spark, rows)
    got = mixing.mix_sources(docs).collect()
    taken, target, size = Counter(), {}, Counter()
    for r in got:
        source = r["document"].source
        taken[source] += r["size"] * r["copies"]
        size[source] += r["size"]
        target[source] = r["target"]
        assert 0 <= r["copies"] <= 3 and r["size"] == len(split(r["document"].text))
    weights = dict(zip(sorted(s for s in size if s is not None) + [None], (5, 2, 1, 5)))
    level = sum(size.values()) / sum(weights.values())
    for source in size:
        assert target[source] == pytest.approx(weights[source] * level)
        assert abs(taken[source] - target[source]) <= 0.02 * target[source]
    again = Counter((r["document"].doc_id, r["copies"]) for r in mixing.mix_sources(docs.repartition(7)).collect())
    assert again == Counter((r["document"].doc_id, r["copies"]) for r in got)
    assert mixing.mixed_documents(docs).columns == docs.columns


@pytest.mark.parametrize("weights", [(1, 4), (3, 7), (6, 1)])
def test_small_documents_make_up_for_a_huge_one(spark, weights):
    rows = [("a", "w " * 100_000)] + [("a", "w " * (50 + k % 100)) for k in range(1000)] + [("b", "w " * 200)] * 1000
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, source string, text string")
    got = mixing.mix_sources(docs, weights).collect()
    for source in "ab":
        own = [r for r in got if r["document"].source == source]
        assert all(0 <= r["copies"] <= 3 for r in own)
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 100


def test_targets_stop_at_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert got == {"a": 30.0, "b": pytest.approx(1980 * 2 / 3), None: pytest.approx(1980 / 3)}


def test_words_are_encoded_as_in_their_text():
    content = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    texts = [
        "Foo foo, foo!! FOO### fools", "<|ENDOFTEXT|> x<|endoftext|>Y", "don't it's!! a$$$'t", "\u00c1b e\u0301x o.\u0301",
        "x\u00b2 12a0 0", "a\u00a0b \u2003 c\x85d", "\u03a3\u03b1\u03a3. \u0130 \u212a", "", " ", None,
    ] * 2
    encoder, whole = packing.WordEncoder(content, most=4), Tokenizer.from_str(content)
    for text in texts:
        ids = np.frombuffer(next(encoder.encode(pa.array([text], pa.string()))), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids, text


def test_packing_keeps_every_token(spark):
    content = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    tokenizer, length = Tokenizer.from_str(content), 512
    rows = packing.pack_documents(documents(spark), content, length).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc, text in enumerate(texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
        for k, r in enumerate(sorted(by_doc[doc], key=lambda r: r.piece)):
            part = ids[k * length : (k + 1) * length]
            assert (r.piece, r.start, r.length) == (k, k * length, len(part))
            assert r.ids_crc32 == packing.zlib.crc32(np.array(part, "<u4").tobytes())
        assert len(by_doc[doc]) == -(-len(ids) // length)
    for placed in by_sequence.values():
        end = 0
        for offset, size in sorted(placed):
            assert offset == end
            end += size
        assert end <= length
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // length) + 1


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model(spark, order):
    every = [*texts(), None, "again and " * 400]
    docs = documents(spark, every)
    model = language_model.fit_language_model(docs.where("doc_id % 3 != 1"), order)
    got = docs.select("doc_id", language_model.score_texts(F.col("text"), model).alias("s")).select("doc_id", "s.*").collect()
    rows = [[*(w.lower() for w in split(t)), None] for t in every]
    known = [r for k, r in enumerate(rows) if k % 3 != 1]
    counts = Counter(w for r in known for w in r)
    occur = Counter(tuple(r[k : k + n]) for r in (["start", *r] for r in known) for n in range(2, order + 1) for k in range(len(r) - n + 1))
    lefts = Counter(run[1:] for run in occur)
    runs = {run: n if len(run) == order or run[0] == "start" else lefts[run] for run, n in occur.items()}
    leads, kinds = Counter(), defaultdict(Counter)
    for run, n in runs.items():
        leads[run[:-1]] += n
        kinds[run[:-1]][min(n, 3)] += 1
    follows = {w: lefts[w,] for w in counts}
    n_pairs = sum(len(run) == 2 for run in runs)
    e = model.discounts[0]
    freed = sum(e[min(n, 3)] for n in follows.values()) / n_pairs

    def probability(before, b):
        if not before:
            n = follows.get(b, 0)
            return max(n - e[min(n, 3)], 0) / n_pairs + freed / (len(counts) + 1)
        shorter = probability(before[1:], b)
        if not leads[before]:
            return shorter
        d, n = model.discounts[len(before)], runs.get((*before, b), 0)
        left = sum(d[k] * n for k, n in kinds[before].items()) / leads[before]
        return max(n - d[min(n, 3)], 0) / leads[before] + left * shorter

    for before in (("start",), ("start", *known[3])[: order - 1], tuple(known[3][: order - 1])):
        assert sum(probability(before, w) for w in [*counts, "unknown"]) == pytest.approx(1)
    total = sum(counts.values()) + len(counts) + 1
    for r in got:
        own = rows[r.doc_id]
        padded = ["start", *own]
        each = [probability(tuple(padded[max(0, k - order + 1) : k]), padded[k]) for k in range(1, len(padded))]
        assert r.score == pytest.approx(sum(map(math.log10, each)))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in own))
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[w] > 0 for w in own))


def test_quality_on_held_out_texts(spark):
    good = [" ".join(words(k, 50)) for k in range(120)]
    bad = [" ".join([f"w{k}"] * 50) for k in range(120)]
    docs = documents(spark, [x for pair in zip(good, bad) for x in pair] + [None, ""])
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("quality")).where("doc_id < 160")
    model = quality.fit_quality_model(docs, labels.unionByName(labels.limit(3)).withColumn("extra", F.lit(1)))
    scores = {r["document"].doc_id: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert len(scores) == 242 and all(0 <= s <= 1 for s in scores.values())
    assert all(scores[k] > 0.7 > scores[k + 1] for k in range(160, 240, 2))


def test_fingerprints(spark):
    docs = documents(spark)
    rarity = fp.entropy_rarity(docs)
    got = {r.doc_id: r.f for r in docs.select("doc_id", fp.fingerprint(F.col("text"), rarity).alias("f")).collect()}
    assert got[5] == got[6] and got[0] == got[1] == ""
    assert fp.compare(got[5], got[7]) > 0.7 > fp.compare(got[5], got[8]) > 0.3 > fp.compare(got[5], got[11])
    assert fp.compare(got[0], got[1]) == 1 and fp.compare(got[0], got[5]) == 0


def test_empty_tables(spark):
    docs = documents(spark).where("false")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    content = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    model = language_model.fit_language_model(docs)
    assert jaccard.without_near_duplicates(docs).count() == 0
    assert repeated_text.remove_repeated_text(docs).count() == 0
    assert line_dedup.drop_repeated_lines(docs).count() == 0
    assert mixing.mixed_documents(docs).count() == 0
    assert packing.pack_documents(docs, content).count() == 0
    assert quality.score_quality(docs, quality.fit_quality_model(docs, labels)).count() == 0
    assert documents(spark).select(language_model.score_texts(F.col("text"), model).alias("s")).where("s.score = 0").count() == len(texts())
