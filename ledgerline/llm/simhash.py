"""Link documents whose SimHash fingerprints differ in few bits, found by Golay-code fuzzy hashing.

A SimHash has a bit for each bit of its shingles' hashes, set where most of them have it set, so
similar texts get similar fingerprints. Fingerprints that differ in three bits or fewer are found
by keys that they share. Each is cut into three segments. Then one of two cases holds:

* one segment is equal in both, and another differs in one bit at most;
* each segment differs in exactly one bit, so one half of the first segment is equal, and the
  other two segments differ in one bit each.

For segments that may differ in a bit, the binary Golay code serves as a hash that forgives
errors. Every value of 23 bits lies within three bits of exactly one of the 4096 codewords, its
index is 12 bits long, and all values one bit away belong to six codewords at most. Values one
bit apart differ in parity, so it is enough that even ones take the codewords of everything
around them as keys, and odd ones their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.jaccard import connected
from ledgerline.llm.storage import stored

#: Bits by which linked fingerprints may differ. The keys are made for this number.
NEAR = 3
#: (first bit, bits) of the segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
#: Bytes of text read at a time, and fingerprints compared at a time.
_READ = 1 << 20
_COMPARED = 2048
_GAP = re.compile(rb"[\x20\x09-\x0D]")


def _shingle_hashes(text: bytes, width: int) -> Iterator[list[int]]:
    """XXH64 hashes of all runs of ``width`` words; a shorter text is one run."""
    at, words, any_yet = 0, [], False
    while at < len(text):
        gap = _GAP.search(text, at + _READ)
        end = gap.start() if gap else len(text)
        words += text[at:end].lower().split()
        at = end
        if len(words) >= width:
            runs = zip(*(words[k:] for k in range(width)))
            yield [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
            words, any_yet = words[len(words) - width + 1 :], True
    if words and not any_yet:
        yield [xxhash.xxh64_intdigest(b" ".join(words), 42)]


def simhash(text: str | None, width: int = 3) -> int:
    """The fingerprint of a text, as an unsigned number; 0 without words."""
    total, ones = 0, np.zeros(64, np.int64)
    for hashes in _shingle_hashes((text or "").encode(), width):
        total += len(hashes)
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


@cache
def codewords() -> np.ndarray:
    """For each value of 23 bits, the index of the Golay codeword within three bits of it."""
    index = np.arange(4096)
    words = reduce(np.bitwise_xor, [np.where(index >> k & 1, _GENERATOR << k, 0) for k in range(12)])
    single = np.concatenate([[0], 1 << np.arange(23)])
    errors = np.unique(single[:, None, None] ^ single[:, None] ^ single)
    errors = errors[np.bitwise_count(errors) <= 3]
    table = np.empty(1 << 23, np.uint16)
    for error in errors.tolist():
        table[words ^ error] = index
    return table


def _near_codewords(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, codeword index) such that values one bit apart, and equal ones, share an index."""
    table = codewords()
    flips = np.concatenate([[0], 1 << np.arange(bits)])
    found = np.where((np.bitwise_count(values) & 1)[:, None], table[values][:, None], table[values[:, None] ^ flips])
    found.sort(axis=1)
    fresh = np.ones(found.shape, bool)
    fresh[:, 1:] = found[:, 1:] != found[:, :-1]
    row, column = np.nonzero(fresh)
    return row, found[row, column].astype(np.int64)


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key): fingerprints that differ in three bits or fewer share a key at least."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << bits) - 1)).astype(np.int64) for at, bits in SEGMENTS]
    near = [_near_codewords(part, bits) for part, (_, bits) in zip(parts, SEGMENTS)]
    rows, keys, kind = [], [], 0
    for equal in range(3):
        for other in range(3):
            if other != equal:
                row, code = near[other]
                rows.append(row)
                keys.append(kind << 40 | parts[equal][row] << 12 | code)
                kind += 1
    # One bit in each segment: all pairs of the second's and the third's codewords.
    (row, code), (third, third_code) = near[1:]
    first = np.searchsorted(third, np.arange(len(prints) + 1))
    times = np.diff(first)[row]
    at = np.repeat(first[row] - np.cumsum(times) + times, times) + np.arange(times.sum())
    row, codes = np.repeat(row, times), np.repeat(code, times) << 12 | third_code[at]
    for half in (parts[0] & 2047, parts[0] >> 11):
        rows.append(row)
        keys.append(kind << 40 | half[row] << 24 | codes)
        kind += 1
    return np.concatenate(rows), np.concatenate(keys)


def _links_among(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what all near pairs of distinct fingerprints would connect."""
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= NEAR
            reached += left[near].tolist()
            yield from ((int(one), int(other)) for other in left[near])
            left = left[~near]


def near_links(meetings: np.ndarray, prints: np.ndarray, few: int = 8) -> np.ndarray:
    """Pairs of near fingerprints with the same meeting, enough of them to connect all such pairs."""
    order = np.lexsort((prints, meetings))
    meetings, prints = meetings[order], prints[order]
    start = np.flatnonzero(np.concatenate([[True], meetings[1:] != meetings[:-1]]))
    sizes = np.diff(np.append(start, len(meetings)))
    small = np.repeat(sizes <= few, sizes)
    found = [np.zeros((0, 2), np.uint64)]
    for step in range(1, few):
        near = small[step:] & (meetings[step:] == meetings[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= NEAR)
        found.append(np.stack([prints[:-step][near], prints[step:][near]], axis=1))
    for at, size in zip(start[sizes > few].tolist(), sizes[sizes > few].tolist()):
        found.append(np.array(list(_links_among(prints[at : at + size])), np.uint64).reshape(-1, 2))
    return np.unique(np.concatenate(found), axis=0)


def _links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough of them to connect all near ones."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            row, keys = fuzzy_keys(values.view(np.uint64))
            yield pa.record_batch([keys, values[row]], ["key", "fingerprint"])

    def link(group: pa.Table) -> pa.Table:
        pairs = near_links(group["meeting"].to_numpy(), group["fingerprint"].to_numpy().view(np.uint64)).view(np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    keys = prints.select("fingerprint").mapInArrow(sign, "key long, fingerprint long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # Many fingerprints with one key are dealt into blocks, and every two blocks meet.
    blocks = F.ceil(F.col("n") / _COMPARED).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    placed = (
        keys.join(shared.select("key", blocks.alias("blocks")).hint("merge"), "key")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("fingerprint", F.xxhash64("key", F.least(own, "other"), F.greatest(own, "other")).alias("meeting"))
    )
    placed = stored(placed, "near-fingerprints")
    parts = placed.count() // 1_000_000 + 1
    return placed.groupBy(F.pmod("meeting", F.lit(parts))).applyInArrow(link, "a long, b long")


def near_fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """SimHash of every document, and its component under links of three bits or fewer.

    ``docs`` needs doc_id and text. Shingles are runs of ``width`` words, A-Z read as a-z; with
    fewer words the whole text is one. Returns doc_id, fingerprint (64 bits) and component_id,
    the smallest doc_id that links lead to. Documents without words, missing texts included,
    have fingerprint 0 and link like any other. Repeated rows stay repeated. An empty table
    gives an empty result.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(text.as_py(), width) for text in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), prints.view(np.int64)], ["doc_id", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = stored(docs.mapInArrow(measure, "doc_id long, fingerprint long"), "simhashes")
    prints = stored(measured.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-simhashes")
    roots = connected(_links(prints)).select(F.col("name").alias("fingerprint"), "root")
    rooted = prints.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    components = rooted.join(least.hint("merge"), "root").select("fingerprint", "component_id")
    return measured.join(components.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
