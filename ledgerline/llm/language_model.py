"""An interpolated, modified Kneser-Ney language model of any order, counted by Spark.

The model is a set of sorted arrays in the shared folder, cut into shards: the hashes of all
words with their counts, and for each length up to the order the hashes of all runs of so many
words. Every run has its count and what is needed after it: how often it leads a longer run,
and how many it leads once, twice, more. Workers map the arrays into memory and look runs up in
sorted batches, so no worker loads the model.

The probability of a word after a run is the count of both less a discount, over the count of
the run; the mass freed by the discounts goes to the word after the run without its first word,
and so on down to single words, which are smoothed with an even share for every word, unknown
ones included. Only the longest runs, and those at the start of a text, count by how often they
occur; the others count by the number of different words before them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shards import (
    BLOCKS, block_batch, blocks, pack, pack_sorted, shard_count, shard_of, sum_by_key, unpack, unpack_sorted,
)
from ledgerline.llm.storage import open_array, open_arrays, save_array, save_arrays
from ledgerline.llm.wordhash import Texts, mix, text_slices, word_hashes
from ledgerline.sources.tables import shared_folder

#: The token after the last word of each text.
END = np.uint64(0x5851F42D4C957F2D)
#: Tokens held by a task before it sends their counts on.
_HELD = 3_000_000
#: The same for runs of words, which take more memory.
_HELD_RUNS = 1_000_000
#: Runs are hashed as polynomials of this, so that words can be taken off at both ends.
_BASE = 0x9E3779B97F4A7C15
#: Numbers of a run: its count, how often it leads, and how many runs it leads once, twice, more.
_NUMBERS = 5
#: Stands for rows of numbers that are not among a shard's commonest.
_RARE = 255
#: Ids of unknown words and of the start of a text. Words follow, frequent ones first, because
#: small numbers take less room on their way between tasks.
UNKNOWN, START, _FIRST_ID = 0, 1, 2
#: Bytes of text scored at a time. Each time all shards are looked into.
_SCORED = 4 << 20


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text closed by END, and where each text starts."""
    words, bounds = word_hashes(texts.data, texts.offsets, lower=True)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _split(hashes: np.ndarray, shard: int, shards: int, rest: type) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a shard as 32 bits that ascend with them, and their lowest bits as ``rest``.

    With 32 lowest bits nothing is lost. With 16, one in 10**8 hashes is taken for another.
    """
    first = -(-(shard << 32) // shards) << 32
    width = ((1 << 32) // shards + 1) << 32
    shift = min(width.bit_length() - 32, 32)
    return (hashes - np.uint64(first) >> np.uint64(shift)).astype(np.uint32), hashes.astype(rest)


def _save_sorted(
    folder: str, name: str, shard: int, shards: int, rest: type, keys: np.ndarray, numbers: np.ndarray, *more: np.ndarray
) -> None:
    """Store ascending keys with a row of numbers each. The 255 commonest rows take a byte."""
    _, first, kind, times = np.unique(
        _run_keys([mix(x) for x in numbers.T]), return_index=True, return_inverse=True, return_counts=True
    )
    common = np.argsort(-times, kind="stable")[:_RARE]
    codes = np.full(len(times), _RARE, np.uint8)
    codes[common] = np.arange(len(common))
    codes = codes[kind]
    rare = np.flatnonzero(codes == _RARE)
    table = np.zeros((_RARE + 1, numbers.shape[1]), np.int64)
    table[: len(common)] = numbers[first[common]]
    arrays = codes, table, rare.astype(np.uint32), np.ascontiguousarray(numbers[rare]), *more
    save_arrays(folder, f"{name}-{shard}", *_split(keys, shard, shards, rest), *arrays)


@dataclass
class Sorted:
    """Ascending hashes in shards with numbers for each, and where each shard starts in the whole."""

    folder: str
    name: str
    starts: np.ndarray
    _open: dict[int, list[np.ndarray]] = field(default_factory=dict)

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self._open:
            self._open[shard] = open_arrays(self.folder, f"{self.name}-{shard}")
        return self._open[shard]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash, or -1. The hashes must ascend."""
        shards = len(self.starts) - 1
        bounds = np.searchsorted(shard_of(hashes, shards), np.arange(shards + 1))
        found = np.full(len(hashes), -1, np.int64)
        for shard in np.flatnonzero(np.diff(bounds) * np.diff(self.starts)).tolist():
            high, low = self._arrays(shard)[:2]
            part = slice(bounds[shard], bounds[shard + 1])
            own_high, own_low = _split(hashes[part], shard, shards, low.dtype)
            at, left = np.searchsorted(high, own_high), np.arange(len(own_high))
            # Few hashes have equal high bits; those are tried one after the other.
            while len(left):
                left = left[at[left] < len(high)]
                left = left[high[at[left]] == own_high[left]]
                same = low[at[left]] == own_low[left]
                found[part][left[same]] = at[left[same]] + self.starts[shard]
                left = left[~same]
                at[left] += 1
        return found

    def get(self, positions: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` numbers at ascending positions; 0 for -1."""

        def numbers(shard: int, at: np.ndarray) -> np.ndarray:
            codes, table, places, rare = self._arrays(shard)[2:6]
            codes = codes[at]
            values = table[codes]
            unusual = np.flatnonzero(codes == _RARE)
            values[unusual] = rare[np.searchsorted(places, at[unusual])]
            return values

        return self._gather(positions, np.zeros((0, width), np.int64), numbers)

    def ids(self, positions: np.ndarray) -> np.ndarray:
        """The ids of words at ascending positions; UNKNOWN for -1."""
        return self._gather(positions, np.zeros(0, np.uint32), lambda shard, at: self._arrays(shard)[6][at])

    def _gather(self, positions: np.ndarray, empty: np.ndarray, read: Callable) -> np.ndarray:
        bounds = np.searchsorted(positions, self.starts)
        pieces = [np.zeros((bounds[0], *empty.shape[1:]), empty.dtype)]
        for shard in np.flatnonzero(np.diff(bounds)).tolist():
            pieces.append(read(shard, positions[bounds[shard] : bounds[shard + 1]] - self.starts[shard]))
        return np.concatenate(pieces)


def _counted(docs: DataFrame, keys_of, shards: int) -> DataFrame:
    """Blocks with the distinct keys that ``keys_of`` gives for texts, and their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            keys, counts = sum_by_key(*(np.concatenate(x) for x in zip(*held)))
            return block_batch(blocks(keys, counts, shards))

        for batch in batches:
            for texts in text_slices(batch):
                keys = keys_of(texts)
                keys, counts = sum_by_key(keys, np.ones(len(keys), np.int64))
                held.append((keys, counts))
                size += len(keys)
                if size >= _HELD:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(count, BLOCKS)


def _merged(group: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys = np.concatenate([unpack_sorted(x) for x in group["keys"].to_pylist()])
    counts = np.concatenate([unpack(x, np.int64) for x in group["values"].to_pylist()])
    return group["shard"][0].as_py(), *sum_by_key(keys, counts)


def discounts(of_count: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2, and 3 or more, from how many entries count 1 to 4.

    Where a small corpus lacks one of these counts the estimate is undefined; half the count
    up to 1, or what is left of 3, stands in.
    """
    n1, n2, n3, n4 = (float(x) for x in of_count)
    if min(n1, n2, n3, n4) <= 0:
        return np.array([0, 0.5, 0.75, 1.0])
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])


def _run_keys(hashes: list[np.ndarray]) -> np.ndarray:
    """Hash of the runs whose first, second, ... words have these hashes."""
    total = np.zeros(len(hashes[0]), np.uint64)
    for word in hashes:
        total = total * np.uint64(_BASE) + word
    return total


def _earlier(values: np.ndarray, starts: np.ndarray, back: int, start: int) -> np.ndarray:
    """The value ``back`` tokens before each token; ``start`` where the text begins later."""
    at = np.arange(len(values)) - back
    inside = at >= np.repeat(starts[:-1], np.diff(starts))
    return np.where(inside, values[np.maximum(at, 0)], values.dtype.type(start))


@dataclass
class LanguageModel:
    """Where the arrays lie, and the few numbers that hold for the whole corpus.

    ``runs`` and ``discounts`` have an entry for each length, from 1 to the order. The start of
    a text leads runs like a word.
    """

    words: Sorted
    runs: list[Sorted]
    discounts: list[np.ndarray]
    n_tokens: int
    n_words: int
    n_pairs: int
    word_mass: float

    def _look_up(self, length: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each run, and what is known of the runs it leads."""
        table = self.runs[length - 1]
        distinct, where = np.unique(keys, return_inverse=True)
        at = table.find(distinct)
        order = np.argsort(at, kind="stable")
        numbers = np.zeros((len(at), _NUMBERS), np.int64)
        width = _NUMBERS if length < len(self.runs) else 1
        numbers[order, :width] = table.get(at[order], width)
        return numbers[where, 0], numbers[where, 1:]

    def log_probabilities(self, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each token's probability, and its count in the corpus."""
        distinct, where = np.unique(hashes, return_inverse=True)
        at = self.words.find(distinct)
        order = np.argsort(at, kind="stable")
        counts, ids = np.empty(len(at), np.int64), np.empty(len(at), np.uint32)
        counts[order], ids[order] = self.words.get(at[order], 1)[:, 0], self.words.ids(at[order])
        token, start = mix(ids)[where], mix(np.array([START]))
        place = np.arange(len(token)) - np.repeat(starts[:-1], np.diff(starts))

        follows, stats = self._look_up(1, token)
        found = np.maximum(follows - self.discounts[0][np.minimum(follows, 3)], 0) / max(self.n_pairs, 1)
        found += self.word_mass / (self.n_words + 1)
        history = [token]
        for length in range(2, len(self.runs) + 1):
            leads = np.zeros_like(stats)
            leads[1:] = stats[:-1]
            # A run reaches back to the start of its text at most.
            leads[place < length - 2] = 0
            if length == 2:
                leads[starts[:-1]] = self._look_up(1, start)[1]
            history.insert(0, _earlier(token, starts, length - 1, start[0]))
            seen, stats = self._look_up(length, _run_keys(history))
            total = np.maximum(leads[:, 0], 1)
            freed = np.where(leads[:, 0] > 0, leads[:, 1:] @ self.discounts[length - 1][1:] / total, 1.0)
            seen = np.where(leads[:, 0] > 0, seen, 0)
            found = np.maximum(seen - self.discounts[length - 1][np.minimum(seen, 3)], 0) / total + freed * found
        return np.log10(found), counts[where]


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _distinct_runs(words: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct runs, ascending, their words, and their numbers added up."""
    keys = _run_keys([mix(x) for x in words.T])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], words[order[first]], np.add.reduceat(numbers[order], first)


def _run_blocks(words: np.ndarray, numbers: np.ndarray, shards: int) -> pa.RecordBatch:
    """Blocks of runs. In word order they take half the room of their hashes."""
    keys, words, numbers = _distinct_runs(words, numbers)
    bounds = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
    rows = []
    for shard in np.flatnonzero(np.diff(bounds)).tolist():
        part = words[bounds[shard] : bounds[shard + 1]]
        order = np.argsort(part[:, 0].astype(np.uint64) << np.uint64(32) | part[:, min(1, part.shape[1] - 1)])
        columns = part[order].T.copy()
        columns[0] = np.diff(columns[0], prepend=np.uint32(0))
        rows.append((shard, pack(columns.ravel()), pack(numbers[bounds[shard] + order].T.ravel())))
    return block_batch(rows)


def _read_runs(group: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs in the blocks of a shard, as ``_distinct_runs`` gives them."""
    words = [unpack(x, np.uint32).reshape(length, -1) for x in group["keys"].to_pylist()]
    for columns in words:
        np.cumsum(columns[0], dtype=np.uint32, out=columns[0])
    numbers = [unpack(x, np.int64).reshape(_NUMBERS, -1) for x in group["values"].to_pylist()]
    return _distinct_runs(np.concatenate(words, axis=1).T, np.concatenate(numbers, axis=1).T)


def fit_language_model(docs: DataFrame, order: int = 3) -> LanguageModel:
    """Count the runs of up to ``order`` words (2 at least) of all ``docs`` (doc_id, text).

    Holds corpora of about 4 * 10**9 different words; runs are bounded by the disk alone.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    folder = shared_folder(docs.sparkSession, "language-model")
    shards = shard_count(docs)

    def save_words(group: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(group)
        ids = np.empty(len(keys), np.uint32)
        ids[np.argsort(-counts, kind="stable")] = np.arange(len(keys)) * shards + shard + _FIRST_ID
        _save_sorted(folder, "words", shard, shards, np.uint32, keys, counts[:, None], ids)
        return pa.table({"shard": [shard], "size": [len(keys)], "total": [int(counts.sum())]})

    counted = _counted(docs, lambda texts: tokens(texts)[0], shards)
    rows = counted.groupBy("shard").applyInArrow(save_words, "shard long, size long, total long").collect()
    sizes = np.zeros(shards, np.int64)
    for row in rows:
        sizes[row["shard"]] = row["size"]
    words = Sorted(folder, "words", _starts(sizes))
    n_tokens, n_words = sum(row["total"] for row in rows), int(words.starts[-1])
    # Runs take more memory than words, so fewer go to a shard.
    run_shards = shards * (order + 1)

    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs of ``order`` words that end at each token; the start fills up the first ones."""
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            runs = np.concatenate(held)
            numbers = np.zeros((len(runs), _NUMBERS), np.int64)
            numbers[:, 0] = 1
            return _run_blocks(runs, numbers, run_shards)

        for batch in batches:
            for texts in text_slices(batch):
                hashes, starts = tokens(texts)
                distinct, where = np.unique(hashes, return_inverse=True)
                at = words.ids(words.find(distinct))[where]
                held.append(np.stack([_earlier(at, starts, k, START) for k in range(order - 1, -1, -1)], axis=1))
                size += len(at)
                if size >= _HELD_RUNS:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    def save_runs(length: int):
        def save(group: pa.Table) -> pa.Table:
            """Store the runs of a shard, and send on what they mean for runs of one word less."""
            shard = group["shard"][0].as_py()
            keys, words, numbers = _read_runs(group, length)
            # Runs with more than one start only carry the count of a shorter run.
            real = np.ones(len(keys), bool) if length < 3 else words[:, 1] != START
            counts, own = numbers[:, 0], numbers[real, 0]
            kept = numbers[real] if length < order else own[:, None]
            _save_sorted(folder, f"runs{length}", shard, run_shards, np.uint16, keys[real], kept)
            sizes = [len(own), *((own == n).sum() for n in (1, 2, 3, 4)), (own >= 3).sum()]
            save_array(folder, f"runs{length}-sizes-{shard}", np.array(sizes))
            if length == 1:
                return pa.Table.from_batches([block_batch([])])
            leads = np.stack([np.zeros_like(own), own, own == 1, own == 2, own >= 3], axis=1)
            shorter = np.zeros_like(numbers)
            shorter[:, 0] = 1 if length < 3 else np.where(words[:, 1] == START, counts, 1)
            both = np.concatenate([words[real, :-1], words[:, 1:]]), np.concatenate([leads, shorter])
            return pa.Table.from_batches([_run_blocks(*both, run_shards)])

        return save

    runs = docs.select("doc_id", "text").mapInArrow(longest, BLOCKS)
    for length in range(order, 0, -1):
        runs = runs.groupBy("shard").applyInArrow(save_runs(length), BLOCKS)
    runs.collect()

    def sizes_of(length: int, shard: int) -> np.ndarray:
        try:
            return np.array(open_array(folder, f"runs{length}-sizes-{shard}"))
        except FileNotFoundError:
            return np.zeros(6, np.int64)

    sizes = [np.stack([sizes_of(length, shard) for shard in range(run_shards)]) for length in range(1, order + 1)]
    tables = [Sorted(folder, f"runs{k + 1}", _starts(x[:, 0])) for k, x in enumerate(sizes)]
    taken_off = [discounts(x[:, 1:5].sum(0)) for x in sizes]
    follows = sizes[0].sum(0)
    freed = follows[1] * taken_off[0][1] + follows[2] * taken_off[0][2] + follows[5] * taken_off[0][3]
    n_pairs = int(tables[1].starts[-1])
    return LanguageModel(
        words, tables, taken_off, n_tokens, n_words, n_pairs, float(freed / n_pairs) if n_pairs else 1.0
    )


def score_texts(text: Column, model: LanguageModel) -> Column:
    """Score whole texts: a struct of score, base_score, n_tokens and n_known.

    ``score`` is log10 of the text's probability, its end included; perplexity is
    10 ** (-score / n_tokens). ``base_score`` is the same by single words with one added to
    every count. ``n_known`` counts tokens found in the corpus. NULL and empty texts have one
    token, the end. A model of no documents gives every token an even share.
    """
    base_total = model.n_tokens + model.n_words + 1

    @F.arrow_udf("struct<score:double,base_score:double,n_tokens:long,n_known:long>")
    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [np.zeros((0, 4))]
            batch = pa.record_batch([pa.array(np.zeros(len(column), np.int64)), column], ["id", "text"])
            for texts in text_slices(batch, _SCORED):
                hashes, starts = tokens(texts)
                logs, counts = model.log_probabilities(hashes, starts)
                base = np.log10((counts + 1) / base_total)
                sums = [np.add.reduceat(x, starts[:-1]) for x in (logs, base, (counts > 0).astype(float))]
                parts.append(np.stack([sums[0], sums[1], np.diff(starts), sums[2]], axis=1))
            rows = np.concatenate(parts)
            yield pa.StructArray.from_arrays(
                [pa.array(rows[:, 0]), pa.array(rows[:, 1]), *(pa.array(rows[:, k].astype(np.int64)) for k in (2, 3))],
                ["score", "base_score", "n_tokens", "n_known"],
            )

    return scores(text)
