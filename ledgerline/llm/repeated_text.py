"""Remove passages that an earlier document already has.

Hashes of all word windows are counted by shard, which confirms the windows found in several
documents and the first document of each. Documents are then dealt into blocks. From the
confirmed windows of its documents, each block compiles its own Aho-Corasick automaton of
phrases, and all its documents stream through it once to locate every occurrence. So the
automata stay small and no document has to visit more than one, however many phrases there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shards import (
    BLOCKS, block_batch, named_blocks, pack, pack_sorted, read_named_blocks, shard_count, unpack, unpack_sorted,
)
from ledgerline.llm.storage import stored
from ledgerline.llm.wordhash import NO_ID, mix, text_slices, window_hashes, word_hashes

#: Windows sorted at a time.
_SORTED = 1_500_000



def _block_of(ids: np.ndarray, count: int) -> np.ndarray:
    return (mix(ids.view(np.uint64)) % np.uint64(count)).astype(np.int64)


def repeated_windows(docs: DataFrame, width: int, shards: int) -> DataFrame:
    """Windows found in several documents, for each block of documents that repeats them.

    ``values`` holds the smallest doc_id with the window. A block is told of a window only if
    one of its documents has it after a smaller one.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for texts in text_slices(batch):
                words, bounds = word_hashes(texts.data, texts.offsets, lower=False)
                keys, start = window_hashes(words, bounds, width)
                held.append((keys, np.repeat(texts.ids, np.diff(bounds))[start]))
                size += len(keys)
                if size >= _SORTED:
                    yield named_blocks(held, shards)
                    held, size = [], 0
        if size:
            yield named_blocks(held, shards)

    def confirm(group: pa.Table) -> pa.Table:
        keys, ids = read_named_blocks(group)
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        first = np.minimum.reduceat(ids, np.flatnonzero(new))[np.cumsum(new) - 1]
        later = np.flatnonzero(ids > first)
        keys, first, block = keys[later], first[later], _block_of(ids[later], shards)
        order = np.argsort(block, kind="stable")
        keys, first, block = keys[order], first[order], block[order]
        fresh = np.concatenate([[True], (keys[1:] != keys[:-1]) | (block[1:] != block[:-1])])[: len(keys)]
        keys, first, block = keys[fresh], first[fresh], block[fresh]
        bounds = np.searchsorted(block, np.arange(shards + 1))
        rows = (
            (b, pack_sorted(keys[bounds[b] : bounds[b + 1]]), pack(first[bounds[b] : bounds[b + 1]]))
            for b in np.flatnonzero(np.diff(bounds)).tolist()
        )
        return pa.Table.from_batches([block_batch(rows)])

    found = docs.select("doc_id", "text").mapInArrow(windows, BLOCKS)
    return stored(found.groupBy("shard").applyInArrow(confirm, BLOCKS), "repeated-windows")


def _phrases(found: np.ndarray, width: int) -> np.ndarray:
    """Of ascending window positions, as few as cover the same words."""
    if not len(found):
        return found
    new = np.concatenate([[True], np.diff(found) > 1])
    start = found[new][np.cumsum(new) - 1]
    last = np.concatenate([new[1:], [True]])
    return found[((found - start) % width == 0) | last]


def _clean_block(texts: pa.RecordBatch, keys: np.ndarray, first: np.ndarray, width: int) -> Iterator[tuple]:
    """(kept text, words, removed words) of each document of a block."""
    parts = list(text_slices(texts))
    hashed = [word_hashes(t.data, t.offsets, lower=False) for t in parts]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for words, _ in hashed)]))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    sequences = []
    for t, (words, bounds) in zip(parts, hashed):
        numbers = np.searchsorted(vocabulary, words)
        sequences.append(numbers)
        windows, start = window_hashes(words, bounds, width)
        at = np.minimum(np.searchsorted(keys, windows), max(len(keys) - 1, 0))
        ids = np.repeat(t.ids, np.diff(bounds))[start]
        again = np.flatnonzero((keys[at] == windows) & (first[at] < ids)) if len(keys) else np.zeros(0, np.int64)
        # Windows of different documents are never neighbours here, as each text ends with a gap.
        chosen = np.isin(start[again], _phrases(start[again], width))
        for k in again[chosen].tolist():
            automaton.add_word(tuple(numbers[start[k] : start[k] + width].tolist()), int(at[k]))
    if len(automaton):
        automaton.make_automaton()
    for t, (_, bounds), numbers in zip(parts, hashed, sequences):
        for n, doc in enumerate(t.ids.tolist()):
            text = t.data[t.offsets[n] : t.offsets[n + 1]].tobytes().split()
            cover = np.zeros(len(text) + 1, np.int64)
            if len(automaton) and len(text) >= width:
                hits = [
                    end for end, key in automaton.iter(tuple(numbers[bounds[n] : bounds[n + 1]].tolist()))
                    if first[key] < doc
                ]
                np.add.at(cover, np.array(hits, np.int64) - (width - 1), 1)
                np.add.at(cover, np.array(hits, np.int64) + 1, -1)
            gone = np.cumsum(cover[:-1]) > 0
            removed = int(gone.sum())
            if removed:
                text = [word for word, g in zip(text, gone.tolist()) if not g]
            yield b" ".join(text), len(gone), removed


def remove_repeated_text(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove every word inside a run of ``width`` words that starts in an earlier document too.

    ``docs`` needs doc_id and text; earlier means a smaller doc_id. Words are separated by
    space and \\t \\n \\v \\f \\r. All runs are judged on the texts as given, so passages longer
    than ``width`` go whole. The first document with a passage keeps it, as often as it has it.

    Returns one row per document: doc_id, kept_text (the words left, joined by single spaces),
    n_words and n_removed. NULL and empty texts have no words and give an empty text. Rows
    with equal doc_id don't repeat each other; a NULL doc_id is smaller than any other. An
    empty table gives an empty result.
    """
    shards = shard_count(docs)
    phrases = repeated_windows(docs, width, shards)

    def clean(texts: pa.Table, phrases: pa.Table) -> pa.Table:
        keys = [np.zeros(0, np.uint64), *map(unpack_sorted, phrases["keys"].to_pylist())]
        first = [np.zeros(0, np.int64), *(unpack(v, np.int64) for v in phrases["values"].to_pylist())]
        keys, first = np.concatenate(keys), np.concatenate(first)
        order = np.argsort(keys)
        texts = texts.select(["doc_id", "text"]).combine_chunks()
        rows = [x for batch in texts.to_batches() for x in _clean_block(batch, keys[order], first[order], width)]
        kept, n_words, n_removed = zip(*rows) if rows else [[]] * 3
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
            }
        )

    @F.arrow_udf("int")
    def block(ids: pa.Array) -> pa.Array:
        ids = ids.fill_null(NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)
        return pa.array(_block_of(ids, shards).astype(np.int32))

    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("shard", block("doc_id"))
    return dealt.groupBy("shard").cogroup(phrases.groupBy("shard")).applyInArrow(
        clean, "doc_id long, kept_text string, n_words long, n_removed long"
    )
