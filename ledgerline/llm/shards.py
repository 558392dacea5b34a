"""Moving very many 64-bit hashes between Spark tasks.

A hash per word or word window would be hundreds of bytes of text as rows. Tasks instead sort
the hashes they found, cut them into ranges (shards), and send one compressed block per shard
with a value for every hash. Spark groups the blocks by shard like any other rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose hashes one shard holds, on average.
SHARD_TEXT = 16 << 20
BLOCKS = "shard int, keys binary, values binary"


def shard_count(docs: DataFrame) -> int:
    """How many shards the texts of ``docs`` need, so that one fits into a task's memory."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return size // SHARD_TEXT + 1


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash; it never falls as the hash grows."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def pack(numbers: np.ndarray) -> bytes:
    """Compress integers byte by byte, all first bytes first."""
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    # A copy can be written to, also where it holds a single number.
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Compress ascending 64-bit numbers by their steps."""
    return pack(np.diff(numbers.view(np.uint64), prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def blocks(keys: np.ndarray, values: np.ndarray, shards: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Rows of ``BLOCKS`` for ascending keys and their values."""
    bounds = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
    for shard in np.flatnonzero(np.diff(bounds)).tolist():
        part = slice(bounds[shard], bounds[shard + 1])
        yield shard, pack_sorted(keys[part]), pack(values[part])


def block_batch(rows: Iterator[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 3
    kinds = (pa.int32(), pa.binary(), pa.binary())
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["shard", "keys", "values"])


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sum of each one's counts (rows may hold several)."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else []
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def named_blocks(found: list[tuple[np.ndarray, np.ndarray]], shards: int) -> pa.RecordBatch:
    """Blocks of (keys, ids) in any order, where few ids have many keys.

    Each block lists the ids it uses once, and has a number in that list for each key.
    """
    keys, ids = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    bounds = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
    rows = []
    for shard in np.flatnonzero(np.diff(bounds)).tolist():
        part = slice(bounds[shard], bounds[shard + 1])
        own, index = np.unique(ids[part], return_inverse=True)
        names = pack_sorted(own)
        rows.append((shard, pack_sorted(keys[part]), len(names).to_bytes(8, "little") + names + pack(index.astype(np.uint32))))
    return block_batch(rows)


def read_named_blocks(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys and ids of several such blocks, block by block."""
    keys, ids = [], []
    for k, v in zip(group["keys"].to_pylist(), group["values"].to_pylist()):
        end = 8 + int.from_bytes(v[:8], "little")
        keys.append(unpack_sorted(k))
        ids.append(unpack_sorted(v[8:end]).view(np.int64)[unpack(v[end:], np.uint32)])
    return np.concatenate(keys), np.concatenate(ids)
