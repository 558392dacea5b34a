"""Find word pairs, triples and quadruples that belong together, from a weighted de Bruijn graph.

Runs of three words are the graph's nodes, and runs of four are edges between the nodes that
overlap in them. Every word of the corpus starts one run: the four words from it on, or fewer
where its piece of text ends. Counting these longest runs gives the weight of every edge and of
every end, and no shorter run has to be counted: a node occurs as often as text leaves it by its
edges, plus the times that a piece ends there. The same sum gives pairs and single words.

Most runs are rare, and a run is at most as frequent as any part of it. So the texts are first
read once for each length below the longest, and runs that contain a rare one are cut short.
Those passes compare hashes, which can only spare a rare run; the final counts are of words.

Unary paths are then compacted. Where all text enters a node by one edge and leaves it by one,
the node says nothing that its edges don't, and it is dropped. A part of a phrase that is
missing therefore occurs as often as the next longer part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shards import BLOCKS, block_batch, blocks, shard_count, sum_by_key, unpack, unpack_sorted
from ledgerline.llm.storage import IdSet, stored
from ledgerline.llm.wordhash import mix, text_buffer, word_hashes

#: Words of the longest phrases, which are the edges of the graph.
LONGEST = 4
#: Stands for a missing language.
UNKNOWN = "und"
#: Bytes of text whose runs are held at a time.
_HELD = 4 << 20
#: A-Z to a-z, and every byte that ends a piece of text to a line feed.
_PIECES = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b"\n" * 9)
_SPACE = np.isin(np.arange(256), [9, 10, 32])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(lang, text) with a line for every piece; long ones in parts that cut no piece."""
    for batch in batches:
        languages = np.array(batch.column(0).fill_null(UNKNOWN).to_pylist(), object)
        data, offsets = text_buffer(batch.column(1))
        for language in sorted(set(languages)):
            rows = np.flatnonzero(languages == language)
            text = b"\n".join(data[offsets[k] : offsets[k + 1]].tobytes() for k in rows).translate(_PIECES)
            at = 0
            while at < len(text):
                end = text.find(b"\n", at + _HELD)
                end = len(text) if end < 0 else end
                yield language, text[at:end]
                at = end


class Words:
    """The words of a text with a line for every piece: hashes, first and last bytes, pieces."""

    def __init__(self, language: str, text: bytes):
        data = np.frombuffer(text, np.uint8)
        inside = np.concatenate([[False], ~_SPACE[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.text, self.start, self.end = text, edges[::2], edges[1::2]
        self.hashes = word_hashes(data, np.array([0, len(data)]), lower=False)[0]
        self.piece = np.searchsorted(np.flatnonzero(data == 10), self.start)
        self.language = np.uint64(zlib.crc32(language.encode()))

    def runs(self, common: list[IdSet], longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2, ... ``longest`` words: the first words and the keys of runs that may be common.

        ``common`` holds the keys of the common runs of 1, 2, ... words, as far as they are known.
        """
        at, keys, found = np.arange(len(self.start)), np.full(len(self.start), self.language), []
        for width in range(1, longest + 1):
            if width > 1:
                # A longer run may be common only if the runs from its first two words on are.
                both = np.flatnonzero((np.diff(at) == 1) & (self.piece[at[1:]] == self.piece[at[:-1]]))
                at, keys = at[both], keys[both]
            keys = mix(keys * _STEP + self.hashes[at + width - 1])
            if width <= len(common):
                known = common[width - 1].has(keys.view(np.int64))
                at, keys = at[known], keys[known]
            found.append((at, keys))
        return found

    def phrase(self, first: int, width: int) -> bytes:
        return b" ".join(self.text[self.start[first] : self.end[first + width - 1]].split())


def _common_runs(docs: DataFrame, shorter: list[IdSet], least: int, shards: int) -> IdSet:
    """Keys of the runs one word longer than ``shorter`` ones that occur ``least`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros(0, np.uint64)], 0

        def add_up() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            return block_batch(blocks(keys, counts.astype(np.uint32), shards))

        for language, text in _texts_by_language(batches):
            held.append(Words(language, text).runs(shorter, len(shorter) + 1)[-1][1])
            size += len(held[-1])
            if size >= 4_000_000:
                yield add_up()
                held, size = [np.zeros(0, np.uint64)], 0
        yield add_up()

    def choose(group: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack_sorted(x) for x in group["keys"].to_pylist()])
        counts = np.concatenate([unpack(x, np.uint32) for x in group["values"].to_pylist()])
        keys, counts = sum_by_key(keys, counts.astype(np.int64))
        return pa.table({"id": keys[counts >= least].view(np.int64)})

    return IdSet.save(docs.mapInArrow(count, BLOCKS).groupBy("shard").applyInArrow(choose, "id long"))


def longest_runs(docs: DataFrame, common: list[IdSet]) -> DataFrame:
    """lang, phrase and n of the longest run from each word on that may be common.

    The phrase without words counts all words of a language.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, text in _texts_by_language(batches):
            words = Words(language, text)
            width, keys = np.zeros(len(words.start), np.int64), np.zeros(len(words.start), np.uint64)
            for k, (at, found) in enumerate(words.runs(common, LONGEST), 1):
                width[at], keys[at] = k, found
            at = np.flatnonzero(width)
            _, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
            first = at[first]
            phrases = [words.phrase(*x) for x in zip(first.tolist(), width[first].tolist())]
            counts = np.append(counts, len(words.start)).astype(np.int64)
            phrases = pa.array([*phrases, b""], pa.binary()).cast(pa.string())
            yield pa.record_batch([pa.array([language] * len(counts)), phrases, counts], ["lang", "phrase", "n"])

    found = docs.mapInArrow(read, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _length(phrase: str) -> Column:
    return F.when(F.col(phrase) == "", 0).otherwise(F.size(F.split(phrase, " ")))


def phrase_counts(runs: DataFrame, least: int) -> DataFrame:
    """lang, phrase, words, n of everything that occurs ``least`` times, from the longest runs.

    Text that goes on from a phrase is in its longer runs, and text that ends there is in its own.
    """
    begins = F.expr("transform(sequence(1, size(split(phrase, ' '))), k -> substring_index(phrase, ' ', k))")
    flow = runs.select("lang", F.explode(begins).alias("phrase"), "n")
    counts = flow.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | (F.col("phrase") == "")).withColumn("words", _length("phrase"))


def _with_edges(counts: DataFrame) -> DataFrame:
    """Each phrase with the heaviest longer phrase that it ends (``into``) and begins (``out``)."""
    longer = counts.where("words > 1")
    ends = F.struct(F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("phrase"), F.col("n").alias("into"), F.lit(0).alias("out"))
    begins = F.struct(F.expr("substring_index(phrase, ' ', words - 1)").alias("phrase"), F.lit(0).alias("into"), F.col("n").alias("out"))
    edges = longer.select("lang", F.inline(F.array(ends, begins)))
    heaviest = edges.groupBy("lang", "phrase").agg(F.max("into").alias("into"), F.max("out").alias("out"))
    return counts.join(heaviest, ["lang", "phrase"], "left").fillna(0, ["into", "out"])


def _with_weakest_cut(phrases: DataFrame, junctions: DataFrame) -> DataFrame:
    """Add l, r and score of the cut that scores lowest, the first of equal ones."""
    sizes = range(1, LONGEST)
    parts = F.array(*[
        F.struct(F.lit(f"{side}{k}").alias("part"), text.alias("text"), (F.col("words") > k).alias("real"))
        for k in sizes
        for side, text in (("l", F.substring_index("phrase", " ", k)), ("r", F.substring_index("phrase", " ", -k)))
    ])
    wanted = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.inline(parts)).where("real")
    known = junctions.select("lang", F.col("phrase").alias("text"), "n")
    names = [f"{side}{k}" for side in "lr" for k in sizes]
    found = wanted.join(known, ["lang", "text"], "left").groupBy("lang", "phrase", "words", "a").agg(
        *[F.max(F.when(F.col("part") == name, F.col("n"))).alias(name) for name in names]
    )

    def part(side: str, k: int, words: int) -> Column:
        # Missing parts lie on a path: they occur as often as the next longer part.
        return F.coalesce(*[F.col(f"{side}{j}") for j in range(k, words)], "a")

    def weakest(words: int) -> Column:
        cuts = []
        for k in range(1, words):
            left, right = part("l", k, words), part("r", words - k, words)
            score = F.call_function("div", F.col("a").cast("decimal(20)") * 2_000_000, (left + right).cast("decimal(20)"))
            cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
        return F.array_min(F.array(*cuts))

    choice = reduce(lambda rest, k: F.when(F.col("words") == k, weakest(k)).otherwise(rest), range(2, LONGEST), weakest(LONGEST))
    return found.withColumn("cut", choice).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of two to four words that hold together best, for each language.

    ``docs`` needs lang and text. Texts are read with A-Z as a-z and cut into pieces at
    ``. , ; : ! ?`` and line ends; words are what spaces and tabs separate. A phrase with ``a``
    occurrences, ``least`` or more, is cut in two where that scores lowest: 2,000,000 * a,
    divided by the occurrences of both parts and rounded down. A phrase is left out where a
    longer one around it has ``covered`` percent of its occurrences or more.

    Returns lang, rank, phrase, a, l and r (occurrences of the two parts), n (words of the
    language) and score, the first ``top`` of each language. Equal scores go by ``a``, then by
    phrase. A missing language is ``und``. Missing and empty texts have no words. Repeated rows
    count every time. An empty table gives an empty result.
    """
    docs = docs.select("lang", "text")
    shards, common = shard_count(docs), []
    while len(common) < LONGEST - 1:
        common.append(_common_runs(docs, common, least, shards))
    counts = stored(phrase_counts(longest_runs(docs, common), least), "phrase-counts")
    nodes = stored(_with_edges(counts), "phrase-graph")
    junctions = nodes.where("into < n or out < n")
    alone = nodes.where("words > 1").where(F.greatest("into", "out").cast("decimal(20)") * 100 < F.col("n").cast("decimal(20)") * covered)
    scored = _with_weakest_cut(alone, junctions)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
