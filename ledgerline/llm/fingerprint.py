"""Digests of texts that tell how much two texts have in common.

Every run of ``WINDOW`` bytes is ranked by how rare its entropy is in the corpus. Among
neighbouring runs the rarest one is a candidate, and one that stays the rarest for long
enough becomes a feature of the text. Features go into Bloom filters of a fixed size, and a
full filter starts the next, so the digest grows with the text. Two digests are compared
filter by filter: by the bits they share beyond what chance would give.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.wordhash import mix

WINDOW = 16
#: Entropy levels: the number of equal pairs of bytes in a window, 0 for all different.
LEVELS = WINDOW * (WINDOW - 1) // 2 + 1
FILTER_BITS, HASHES, FILTER_FEATURES = 2048, 5, 128
_SEGMENT = 1 << 20
_POWERS = np.cumprod(np.full(WINDOW, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Equal pairs of bytes in each window: the collision entropy, as a whole number."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    behind, ahead = np.zeros(len(data), np.int16), np.zeros(len(data), np.int16)
    first = 0
    for lag in range(1, WINDOW):
        equal = data[lag:] == data[:-lag]
        behind[lag:] += equal
        ahead[:-lag] += equal
        first += int(np.count_nonzero(equal[: WINDOW - lag]))
    # Moving on by a byte loses the pairs of the first byte and gains those of the new one.
    # The new byte's pairs do not reach back to the byte that is lost: that lag is WINDOW.
    steps = behind[WINDOW:].astype(np.int64) - ahead[: n - 1]
    return first + np.concatenate([[0], np.cumsum(steps)])


def features(data: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Hashes of a text's improbable windows, in order. A text below a window is one feature."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        whole = np.zeros(WINDOW, np.uint8)
        whole[: len(data)] = data
        return mix((whole * _POWERS).sum(keepdims=True)) if len(data) else np.zeros(0, np.uint64)
    # Short texts are looked at more closely, so that they too have some features.
    reach = 1 << min(6, (n // 48).bit_length())
    reach = min(reach, 1 << (n.bit_length() - 1))
    values, lengths = [], []
    for at in range(0, max(1, n - reach + 1), _SEGMENT):
        part = data[at : at + _SEGMENT + reach + WINDOW - 2]
        count = len(part) - WINDOW + 1
        hashed = np.zeros(count, np.uint64)
        for k in range(WINDOW):
            hashed += part[k : k + count] * _POWERS[k]
        ranked = rarity[entropy_levels(part)].astype(np.uint64) << np.uint64(48) | mix(hashed) >> np.uint64(16)
        width = 1
        while width < reach:
            ranked = np.minimum(ranked[:-width], ranked[width:])
            width *= 2
        ranked = ranked[:_SEGMENT]
        starts = np.concatenate([[0], np.flatnonzero(ranked[1:] != ranked[:-1]) + 1])
        values.append(ranked[starts])
        lengths.append(np.diff(np.concatenate([starts, [len(ranked)]])))
    values, lengths = np.concatenate(values), np.concatenate(lengths)
    lasting = lengths >= reach // 4
    return mix(values[lasting] if lasting.any() else values)


def digest(data: np.ndarray, rarity: np.ndarray) -> str:
    """The chained Bloom filters of a text, as base64; empty for an empty text."""
    found = features(data, rarity)
    if not len(found):
        return ""
    filters = np.zeros((-(-len(found) // FILTER_FEATURES), FILTER_BITS), np.uint8)
    chain = np.arange(len(found)) // FILTER_FEATURES
    for k in range(HASHES):
        filters[chain, (found >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = 1
    return base64.b64encode(np.packbits(filters, axis=1).tobytes()).decode()


def _filters(text: str) -> np.ndarray:
    packed = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, FILTER_BITS // 8)
    return np.unpackbits(packed, axis=1).astype(np.float32)


def compare(a: str, b: str) -> float:
    """Likeness of two digests, from 0 to 1.

    Each filter of the shorter digest is held against the one of the other that suits it
    best. Equal digests give 1; an empty text is like nothing but another empty one.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    a, b = sorted((_filters(a), _filters(b)), key=lambda x: (len(x), x.sum(), x.tobytes()))
    ones_a, ones_b = a.sum(1), b.sum(1)
    best = np.zeros(len(a))
    for at in range(0, len(b), 4096):
        ones = ones_b[at : at + 4096]
        chance = np.outer(ones_a, ones) / FILTER_BITS
        most = np.minimum.outer(ones_a, ones)
        share = (a @ b[at : at + 4096].T - chance) / np.maximum(most - chance, 1e-9)
        best = np.maximum(best, share.max(1))
    return float(np.clip((best * ones_a).sum() / ones_a.sum(), 0, 1))


def _bytes(text: pa.Array) -> Iterator[np.ndarray]:
    for x in text:
        yield np.frombuffer(x.as_buffer(), np.uint8) if x.is_valid and len(x.as_buffer()) else np.zeros(0, np.uint8)


def entropy_rarity(texts: DataFrame) -> np.ndarray:
    """Rank of each entropy level among all windows of ``texts`` (column text), rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for data in _bytes(batch.column(0)):
                for at in range(0, len(data), _SEGMENT):
                    part = data[at : at + _SEGMENT + WINDOW - 1]
                    total += np.bincount(entropy_levels(part), minlength=LEVELS)
        yield pa.record_batch([np.arange(LEVELS), total], ["level", "windows"])

    rows = texts.select("text").mapInArrow(count, "level long, windows long").groupBy("level").sum().collect()
    windows = np.zeros(LEVELS, np.int64)
    for row in rows:
        windows[row["level"]] = row["sum(windows)"]
    rarity = np.empty(LEVELS, np.int64)
    rarity[np.argsort(windows, kind="stable")] = np.arange(LEVELS)
    return rarity


def fingerprint(text: Column, rarity: np.ndarray) -> Column:
    """The digest of each text as a string. NULL counts as empty; equal texts have equal digests.

    Digests can be compared if they were made with the same ``rarity``.
    """

    @F.arrow_udf("string")
    def digests(column: pa.Array) -> pa.Array:
        return pa.array([digest(data, rarity) for data in _bytes(column)], pa.string())

    return digests(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two digests, from 0 to 1; NULL if one is NULL."""

    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist())
        return pa.array([None if x is None or y is None else compare(x, y) for x, y in pairs], pa.float64())

    return compared(a, b)
