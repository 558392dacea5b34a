"""Pack documents into token sequences of a fixed length, with almost no padding.

Only the number of pieces of each length matters for the plan, so a corpus of any size comes
down to one histogram with as many bins as a sequence has tokens. Patterns are a few lengths
that fill a sequence. How often to use each is a non-negative least-squares fit of the
patterns' lengths to the histogram, rounded down; what remains is packed largest first into
the best-fitting gaps. Every piece then finds its place from its rank among the pieces of
its length.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.storage import stored

#: Id put after every document.
END = 1
#: Words that a worker remembers from task to task.
KEPT = 50_000
#: Most pieces numbered in one task.
RANKED = 200_000


class WordEncoder(dict):
    """Token ids of words, as bytes of little-endian 32-bit numbers.

    For tokenizers that never join text across white space, nor letters with symbols: a text's
    ids are then those of its words in order. Words are encoded once per worker and kept.
    Beyond ``most`` words, those not met again since the last time this happened are forgotten.
    """

    #: Digits are tokens of their own, so this one marks the end of each word in a long line.
    MARK = "0"
    #: Letters, then symbols that neither compose with them nor start a contraction.
    PLAIN = re.compile(r"([^\W\d_]+)([.,;:!?#$%&*]*)\Z")
    #: Start of the names of special tokens, which only count in their own case.
    SPECIAL = b"<|"

    def __init__(self, tokenizer: str, most: int = 300_000):
        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer), most
        self.mark = int(np.frombuffer(self._ids(self.MARK), "<u4")[0])
        self.ends: dict[str, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_letters(self, words: list[str]) -> Iterator[bytes]:
        """The ids of words without digits, encoded as long lines."""
        for at in range(0, len(words), 1000):
            line = f" {self.MARK} ".join([*words[at : at + 1000], ""])
            ids = np.array(self.tokenizer.encode(line, add_special_tokens=False).ids, "<u4")
            ends = (np.flatnonzero(ids == self.mark) * 4).tolist()
            data = ids.tobytes()
            for start, end in zip([0, *(x + 4 for x in ends)], ends):
                yield data[start:end]

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that are not known yet."""
        new = words.difference(self)
        if len(self) + len(new) > self.most:
            self.before = dict(self)
            self.clear()
            new = words
        plain, letters = [], set()
        for word in new:
            if word in self.before:
                self[word] = self.before[word]
                continue
            text = word.decode()
            parts = self.PLAIN.match(text)
            if not parts:
                self[word] = self._ids(text)
                continue
            core = word[: len(word) - len(parts[2])]
            if core in self.before:
                self[core] = self.before[core]
            elif core not in self:
                letters.add(parts[1])
            if parts[2]:
                plain.append((word, core, parts[2]))
        letters = list(letters)
        for text, ids in zip(letters, self._encode_letters(letters)):
            self[text.encode()] = ids
        for word, core, end in plain:
            if end not in self.ends:
                if len(self.ends) > self.most:
                    self.ends.clear()
                self.ends[end] = self._ids(end)
            self[word] = self[core] + self.ends[end]

    def shrink(self) -> None:
        """Forget all words but the first ones met, which are the common ones for the most part."""
        first = list(islice(self.items(), KEPT))
        self.before = {}
        self.ends.clear()
        self.clear()
        self.update(first)

    def _words(self, text: pa.Scalar) -> list[bytes]:
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        return (data if self.SPECIAL in data else data.lower()).split()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; NULL has none."""
        for at in range(0, len(texts), 200):
            split = [self._words(x) for x in texts.slice(at, 200)]
            self.learn(set().union(*split))
            for words in split:
                yield b"".join(map(self.__getitem__, words))


#: Encoders of this worker process by tokenizer, kept from task to task.
_ENCODERS: dict[str, WordEncoder] = {}


def pieces(docs: DataFrame, tokenizer: str, length: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and cut what is longer than ``length`` tokens.

    ``tokenizer`` is the content of a tokenizer file. Columns: doc_id, row (tells apart rows
    of the same doc_id), piece, start, length, ids_crc32.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([END], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(shared.value) or _ENCODERS.setdefault(shared.value, WordEncoder(shared.value))
        for batch in batches:
            rows = []
            for doc, row, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), encoder.encode(batch.column(2))):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((doc, row, k, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "row", "piece", "start", "length", "ids_crc32"]
            )
        # The worker lives on for later stages, and Arrow keeps what the batches took.
        encoder.shrink()
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
        cut, "doc_id long, row long, piece int, start long, length long, ids_crc32 long"
    )


@dataclass
class Plan:
    """Places for all pieces: from rank ``first`` of its length on, a slot serves ``repeats`` ranks.

    The slots are sorted by length and first rank; ``sequence`` is that of the first one.
    """

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def patterns(present: np.ndarray, total: int, steps: int = 12) -> list[tuple[int, ...]]:
    """Sets of two to four lengths, largest first, that fill ``total`` or nearly so.

    Every length is tried as the largest. The others but the last run over ``steps`` values
    spread over what fits; the last one is the largest that still fits.
    """
    found = set()
    values = present.tolist()

    def extend(chosen: tuple[int, ...], free: int) -> None:
        fits = bisect_right(values, min(free, chosen[-1]))
        if not fits:
            return
        found.add((*chosen, values[fits - 1]))
        if len(chosen) < 3:
            for at in {k * (fits - 1) // steps for k in range(steps)}:
                if values[at] * 2 <= free + values[0]:
                    extend((*chosen, values[at]), free - values[at])

    for largest in values:
        if largest < total:
            extend((largest,), total - largest)
    return [p for p in found if total - sum(p) <= total // 256]


def repeat_counts(found: list[tuple[int, ...]], histogram: np.ndarray, rounds: int = 200) -> np.ndarray:
    """How often to use each pattern: non-negative least squares, by multiplicative steps.

    Each step scales a pattern by wanted over given pieces of its lengths, which never turns
    a count negative and never raises the squared error.
    """
    width = max(map(len, found))
    index = np.array([(*p, *[0] * (width - len(p))) for p in found])
    wanted = histogram.astype(float)
    wanted[0] = 0
    pull = wanted[index].sum(1)
    counts = np.full(len(found), histogram.sum() / len(found) / width)
    for _ in range(rounds):
        given = np.bincount(index.ravel(), np.repeat(counts, width), len(histogram))
        given[0] = 0
        counts *= pull / np.maximum(given[index].sum(1), 1e-12)
    return counts


def plan_packing(histogram: np.ndarray) -> Plan:
    """Plan sequences of len(histogram) - 1 tokens for histogram[n] pieces of each length n."""
    total = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    used: list[tuple[tuple[int, ...], int]] = []

    def use(pattern: tuple[int, ...], repeats: int) -> None:
        repeats = min(repeats, *(int(left[n]) // pattern.count(n) for n in set(pattern)))
        if repeats > 0:
            used.append((pattern, repeats))
            np.subtract.at(left, list(pattern), repeats)

    use((total,), int(left[total]))
    found = patterns(np.flatnonzero(left), total)
    if found:
        counts = np.floor(repeat_counts(found, left)).astype(np.int64)
        for at in np.argsort(-counts, kind="stable").tolist():
            if not counts[at]:
                break
            use(found[at], int(counts[at]))
    values = np.flatnonzero(left).tolist()
    while values:
        pattern, free, top = (), total, len(values)
        while top:
            length = values[top - 1]
            fits = min(free // length, int(left[length]))
            pattern += (length,) * fits
            free -= fits * length
            top = bisect_right(values, free, 0, top - 1)
        use(pattern, int(left[values[-1]]))
        for length in set(pattern):
            if not left[length]:
                values.remove(length)

    slots = []
    sequence = 0
    for pattern, repeats in used:
        offset = 0
        for length in pattern:
            slots.append((length, repeats, sequence, offset))
            offset += length
        sequence += repeats
    slots = np.array(slots or np.zeros((0, 4)), np.int64)
    slots = slots[np.argsort(slots[:, 0], kind="stable")]
    before = np.cumsum(slots[:, 1]) - slots[:, 1]
    start = np.searchsorted(slots[:, 0], slots[:, 0])
    return Plan(slots[:, 0], before - before[start] if len(slots) else before, slots[:, 2], slots[:, 3])


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096) -> DataFrame:
    """Place every document in a sequence of at most ``length`` tokens.

    ``docs`` needs doc_id and text; ``tokenizer`` is the content of a tokenizer file whose
    tokens never cross white space. Each document ends with token 1, so an empty or NULL text
    is one token long. Only documents longer than a sequence are cut, into full pieces and a
    last, shorter one.

    Returns a row per piece: doc_id, piece (from 0), start (tokens of the document before
    it), length, ids_crc32 (of its ids as little-endian 32-bit numbers), sequence_id, and
    offset in the sequence, where pieces follow each other without gaps. Rows with the same
    doc_id are documents of their own. An empty table gives an empty result.
    """
    found = stored(pieces(docs, tokenizer, length), "pack-pieces")
    histogram = np.zeros(length + 1, np.int64)
    for row in found.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    plan = plan_packing(histogram)

    # Ranks among pieces of equal length: salted groups are counted first, then numbered apart.
    salts = int(histogram.max()) // RANKED + 1
    salted = found.withColumn("salt", F.pmod(F.xxhash64("row", "piece"), F.lit(salts)))
    groups = salted.groupBy("length", "salt").count()
    groups = groups.select(
        "length", "salt",
        (F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")).alias("before"),
    )
    within = Window.partitionBy("length", "salt").orderBy("row", "piece")
    ranked = (
        salted.withColumn("within", F.row_number().over(within) - 1)
        .join(groups, ["length", "salt"])
        .withColumn("rank", F.col("before") + F.col("within"))
    )

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        widest = int(max(plan.first.max(), ranks.max(initial=0))) + 1
        slot = np.searchsorted(plan.length * widest + plan.first, lengths * widest + ranks, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(plan.sequence[slot] + ranks - plan.first[slot]), pa.array(plan.offset[slot])],
            ["sequence_id", "offset"],
        )

    return ranked.select(
        "doc_id", "piece", "start", "length", "ids_crc32", place("length", "rank").alias("place")
    ).select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
