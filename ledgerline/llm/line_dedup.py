"""Drop lines that repeat across many documents, by a sharded minimal perfect hash.

The distinct lines of the corpus are hashed and counted once. Each shard of the line hashes
then gets a minimal perfect hash: a few bits per line that give every line its own position
in compact arrays (a fingerprint, whether enough documents have it, the last document). Documents
look their lines up in these arrays, which workers map into memory from the shared folder;
no line is joined back to its documents, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import open_array, save_array, stored
from ledgerline.llm.wordhash import mix
from ledgerline.sources.tables import shared_folder

#: Line hashes per shard, on average; a shard is built in one task.
SHARD_KEYS = 1_000_000
#: Bits per key on each level of the perfect hash.
_ROOM = 2


def line_hash(line: bytes, min_chars: int) -> int | None:
    """Hash of a line's key (stripped, A-Z lower-cased), or None for a key too short to count."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_64_intdigest(key)


class PerfectHash:
    """Gives each of n distinct 64-bit keys its own number below n.

    Keys are hashed to bits of a first level; those alone on their bit stay there, the rest
    go to the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, bits: np.ndarray, ranks: np.ndarray, starts: np.ndarray):
        self.bits, self.ranks, self.starts = bits, ranks, starts

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        levels, starts = [], [0]
        while len(keys):
            size = (len(keys) * _ROOM + 63) // 64 * 64
            at = PerfectHash._place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            starts.append(starts[-1] + size)
            keys = keys[~alone[at]]
        bits = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
        return PerfectHash(bits, ranks.astype(np.uint32), np.array(starts))

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number. A key that was not built in gets any number, or -1."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.starts[:-1], self.starts[1:])):
            at = self._place(keys[left], level, int(end - start)) + int(start)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.ranks[at >> 6] + below)[hit]
            left = left[~hit]
            if not len(left):
                break
        return found


_PARTS = ("bits", "ranks", "starts", "prints", "common", "last")


class LineIndex:
    """The arrays of all shards, mapped into memory when first used."""

    def __init__(self, folder: str, shards: int):
        self.folder, self.shards = folder, shards
        self._open: dict[int, tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray]] = {}

    @staticmethod
    def save(folder: str, shard: int, keys: np.ndarray, common: np.ndarray, last: np.ndarray) -> None:
        index = PerfectHash.build(keys)
        order = index.find(keys)
        arrays = [(keys >> np.uint64(32)).astype(np.uint32), common, last]
        for a, values in enumerate(arrays):
            arrays[a] = np.empty_like(values)
            arrays[a][order] = values
        for part, array in zip(_PARTS, [index.bits, index.ranks, index.starts, *arrays]):
            save_array(folder, f"{shard}-{part}", array)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each line hash: whether enough documents have it, and the last of them."""
        common, last = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        shard_of = keys % np.uint64(self.shards)
        for shard in np.unique(shard_of).tolist():
            if shard not in self._open:
                bits, ranks, starts, *arrays = (open_array(self.folder, f"{shard}-{p}") for p in _PARTS)
                self._open[shard] = PerfectHash(bits, ranks, starts), *arrays
            index, prints, is_common, last_doc = self._open[shard]
            rows = np.flatnonzero(shard_of == shard)
            at = index.find(keys[rows])
            known = (at >= 0) & (prints[at] == keys[rows] >> np.uint64(32))
            common[rows[known]], last[rows[known]] = is_common[at[known]], last_doc[at[known]]
        return common, last


def build_line_index(docs: DataFrame, min_chars: int, min_docs: int) -> LineIndex:
    """Index every distinct line of ``docs`` (doc_id, text) by whether ``min_docs`` documents have it."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_buffer()
                found = {line_hash(x, min_chars) for x in text.to_pybytes().split(b"\n")} if text else ()
                found = [k for k in found if k is not None]
                keys += found
                ids += [doc] * len(found)
            yield pa.record_batch(
                [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(ids, pa.int64())], ["line", "doc_id"]
            )

    found = docs.select("doc_id", "text").mapInArrow(lines, "line long, doc_id long")
    counted = stored(
        found.distinct()
        .groupBy("line")
        .agg((F.count("*") >= min_docs).alias("common"), F.max("doc_id").alias("last")),
        "line-counts",
    )
    shards = counted.count() // SHARD_KEYS + 1
    folder = shared_folder(docs.sparkSession, "line-index")

    def build(group: pa.Table) -> pa.Table:
        keys = group["line"].to_numpy().view(np.uint64)
        shard = int(keys[0] % np.uint64(shards))
        last = group["last"].fill_null(-(1 << 63)).to_numpy()
        LineIndex.save(folder, shard, keys, group["common"].to_numpy(), last)
        return pa.table({"shard": [shard], "lines": [len(keys)]})

    # The unsigned remainder, so that tasks and lookups agree on the shard.
    shard = F.expr(f"pmod(pmod(shiftrightunsigned(line, 1), {shards}) * 2 + (line & 1), {shards})")
    counted.groupBy(shard.alias("shard")).applyInArrow(build, "shard long, lines long").collect()
    return LineIndex(folder, shards)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Remove lines that many documents share, except from the last document holding them.

    ``docs`` needs doc_id (an integer) and text; texts are split at line feeds. Lines are
    equal if they agree after stripping space and \\t \\n \\v \\f \\r at both ends and reading A-Z
    as a-z. A line of at least ``min_chars`` characters found in at least ``min_docs``
    documents goes from all of them except the one with the largest doc_id, which keeps all
    its copies.

    Returns one row per document: ``document`` (a struct of all its columns, so no name can
    clash), ``kept_text``, ``n_lines`` before dropping and ``n_dropped``. A NULL or empty
    text is one empty line and gives an empty text. Rows with the same doc_id count as one
    document; a NULL doc_id is one more, smaller than any other. An empty table gives an
    empty result.
    """
    index = build_line_index(docs, min_chars, min_docs)
    kept_type = "struct<kept_text:string,n_lines:long,n_dropped:long>"

    @F.arrow_udf(kept_type)
    def keep(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, texts in columns:
            texts = [x.as_buffer().to_pybytes() if x.is_valid else b"" for x in texts]
            ids = ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
            split = [x.split(b"\n") for x in texts]
            hashes = [line_hash(line, min_chars) for lines in split for line in lines]
            n_lines = np.array([len(x) for x in split], np.int64)
            long = np.flatnonzero([h is not None for h in hashes])
            common, last = index.find(np.array([hashes[i] for i in long], np.uint64))
            dropped = np.zeros(len(hashes), bool)
            dropped[long] = common & (last != np.repeat(ids, n_lines)[long])
            ends = np.cumsum(n_lines)
            n_dropped = np.diff(np.concatenate([[0], np.cumsum(dropped)])[np.concatenate([[0], ends])])
            for d in np.flatnonzero(n_dropped):
                gone = dropped[ends[d] - n_lines[d] : ends[d]]
                texts[d] = b"\n".join(x for x, g in zip(split[d], gone) if not g)
            yield pa.StructArray.from_arrays(
                [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines), pa.array(n_dropped)],
                ["kept_text", "n_lines", "n_dropped"],
            )

    return docs.select(F.struct("*").alias("document"), keep("doc_id", "text").alias("kept")).select(
        "document", "kept.*"
    )


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The rows and columns of ``docs`` with repeated lines dropped from their text.

    A text that loses no line stays as it is, NULL included.
    """
    rows = drop_repeated_lines(docs, min_chars, min_docs)
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("document.text"))
    return rows.select(F.col("document").withField("text", text).alias("document")).select("document.*")
