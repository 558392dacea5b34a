"""Link documents whose word shingles overlap enough, by PartEnum signatures.

Two sets of similar size that are similar enough differ in few elements. So the space of
shingles is cut into groups, and each group into parts: whatever the few differences are, in
some group they spoil one part at most, and the two sets agree on all the others. Each set
therefore sends one signature for every choice of all but one part of each group, and similar
sets always share a signature. Nothing is missed, and only sets that share one are compared.

Sets that share a signature are gathered around the one among them with the most such
company (for edited copies, the original), so that a pair is compared about once, not once per
shared signature. Comparison is exact. It stops for sets that are already connected, and
returns no more links than are needed to connect them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shards import BLOCKS, block_batch, named_blocks, pack_sorted, read_named_blocks, shard_count, unpack_sorted
from ledgerline.llm.storage import IdSet, open_array, save_array, stored
from ledgerline.llm.wordhash import NO_ID, Texts, mix, text_slices, window_hashes, word_hashes
from ledgerline.sources.tables import shared_folder

#: Size bands end at powers of this, or of more where less similar sets are to link.
_BAND = 1.4
#: Second-level partitions per group, of which one may differ.
PARTS = 3


@dataclass
class Sets:
    """Distinct shingles of some documents, document by document."""

    ids: np.ndarray
    starts: np.ndarray
    items: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)

    def names(self) -> np.ndarray:
        """A 64-bit name for the content of each set; equal sets have equal names."""
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.items), dtype=np.uint64)])
        return mix(total[self.starts[1:]] - total[self.starts[:-1]])


def shingle_sets(texts: Texts, width: int) -> Sets:
    """Distinct runs of ``width`` words of each text; a shorter text is one run."""
    words, bounds = word_hashes(texts.data, texts.offsets, lower=True)
    items, start = window_hashes(words, bounds, width)
    row = np.searchsorted(bounds, start, "right") - 1
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < width))
    whole = [window_hashes(w, np.array([0, len(w)]), len(w))[0][0] + np.uint64(len(w)) for w in (words[bounds[k] : bounds[k + 1]] for k in short)]
    items = np.concatenate([items, np.array(whole, np.uint64)])
    row = np.concatenate([row, short])
    bits = np.uint64(max(1, len(texts.ids)).bit_length())
    order = np.argsort(row.astype(np.uint64) << np.uint64(64) - bits | items >> bits)
    items, row = items[order], row[order]
    new = np.concatenate([[True], (items[1:] != items[:-1]) | (row[1:] != row[:-1])])[: len(items)]
    return Sets(texts.ids, np.searchsorted(row[new], np.arange(len(texts.ids) + 1)), items[new])


#: Sets that may have no more elements of their own than this are signed by what is left without some.
_FEW = 2


def _left_out(sums: np.ndarray, sizes: np.ndarray, values: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each set's sum without none, one or two of its values, but never without all: row and sum.

    ``most`` says how many may be left out. ``values`` holds the sets' values one after another.
    """
    row = np.repeat(np.arange(len(sizes)), sizes)
    end = np.cumsum(sizes)
    one = np.flatnonzero((most[row] >= 1) & (sizes[row] > 1))
    first = np.flatnonzero((most[row] >= 2) & (sizes[row] > 2))
    later = end[row[first]] - first - 1
    second = np.repeat(first + 1 - (np.cumsum(later) - later), later) + np.arange(later.sum())
    first = np.repeat(first, later)
    rows = np.concatenate([np.arange(len(sizes)), row[one], row[first]])
    gone = np.concatenate([np.zeros(len(sizes), np.uint64), values[one], values[first] + values[second]])
    return rows, sums[rows] - gone


def signatures(sets: Sets, similarity: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Signatures and the row of each; different sets as similar as asked share one at least.

    Within a size band the number of differing elements is bounded, and with it the number of
    groups needed. Empty choices would be shared by unlike sets. So there are some groups to
    spare: a set with no more empty ones than that leaves them out without losing a link.

    In small sets every element is a part of its own. Similar ones have all but one or two of
    their elements in common, so they are signed without each choice of those. Where no element
    may differ, only equal sets are similar, and those need no signature.
    """
    size = sets.sizes()
    # Band b holds sizes up to limits[b]; a set also goes to the next band if it can reach it.
    # Similar sets differ in size by 1 / similarity at most, so they are never two bands apart.
    growth = max(_BAND, float(1 / similarity))
    limits = np.floor(growth ** np.arange(1, 3 + int(26 / np.log(growth)))).astype(np.int64)
    band = np.searchsorted(limits, size)
    filled = np.flatnonzero(size)
    reach = filled[size[filled] * similarity.denominator > limits[band[filled]] * similarity.numerator]
    row, band = np.concatenate([filled, reach]), np.concatenate([band[filled], band[reach] + 1])
    own = limits[band] * (similarity.denominator - similarity.numerator) // similarity.denominator
    small = np.flatnonzero((own > 0) & (own <= _FEW))
    n = size[row[small]]
    ends = np.cumsum(n)
    values = mix(sets.items[np.repeat(sets.starts[row[small]] - (ends - n), n) + np.arange(n.sum())])
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    few, left = _left_out(totals[ends] - totals[ends - n], n, values, own[small])
    few_keys, few_rows = mix(left + mix(band[small][few].astype(np.uint64))), row[small][few]
    row, band = row[own > _FEW], band[own > _FEW]
    differ = limits[band] * 2 * (similarity.denominator - similarity.numerator) // (similarity.denominator + similarity.numerator)
    spare = np.where(differ > 3, 4 + differ // 32, 0)
    groups = differ // 2 + 1 + spare
    n = size[row]
    at = np.repeat(np.cumsum(groups) - groups, n)
    item = np.repeat(sets.starts[row] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    item = mix(sets.items[item])
    cell = (at + ((item >> np.uint64(32)) * np.repeat(groups, n).astype(np.uint64) >> np.uint64(32)).astype(np.int64)) * PARTS
    cell += (item % np.uint64(PARTS)).astype(np.int64)
    sums, counts = np.zeros(groups.sum() * PARTS, np.uint64), np.bincount(cell, minlength=groups.sum() * PARTS)
    np.add.at(sums, cell, mix(item))
    sums, counts = sums.reshape(-1, PARTS), counts.reshape(-1, PARTS)
    sums, counts = sums.sum(1, keepdims=True) - sums, counts.sum(1, keepdims=True) - counts
    owner = np.repeat(np.arange(len(row)), groups)
    empties = np.bincount(owner, (counts == 0).any(1), len(row))
    keep = (counts > 0) | (empties[owner] > spare[owner])[:, None]
    place = (np.arange(len(owner)) - np.repeat(np.cumsum(groups) - groups, groups)) * PARTS
    place = place[:, None] + np.arange(PARTS) + (band[owner] << 40)[:, None]
    keys, rows = mix(sums + mix(place.astype(np.uint64)))[keep], np.broadcast_to(row[owner][:, None], keep.shape)[keep]
    return np.concatenate([few_keys, keys]), np.concatenate([few_rows, rows])


def _set_names(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles and the name of the set of each document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in text_slices(batch):
                sets = shingle_sets(texts, width)
                ids = batch.column(0).slice(row, len(texts.ids))
                yield pa.record_batch([ids, sets.sizes(), sets.names().view(np.int64)], ["doc_id", "n_shingles", "name"])
                row += len(texts.ids)

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, name long")


def _candidates(docs: DataFrame, measured: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """Sets that share signatures, as (hub, name) rows: those gathered around the same hub.

    Of documents with equal sets only the one with the least doc_id is signed.
    """
    # Signatures take more memory than the texts they stand for, so fewer texts go to a shard.
    shards = 3 * shard_count(docs)
    firsts = measured.groupBy("name").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    copies = IdSet.save(measured.where("doc_id is not null").select("doc_id").join(firsts, "doc_id", "left_anti").distinct())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for texts in text_slices(batch):
                sets = shingle_sets(texts, width)
                keys, row = signatures(sets, similarity)
                first = ~copies.has(texts.ids)[row]
                keys, row = keys[first], row[first]
                held.append((keys, sets.names()[row].view(np.int64)))
                size += len(keys)
                if size >= 500_000:
                    yield named_blocks(held, shards)
                    held, size = [], 0
        if size:
            yield named_blocks(held, shards)

    def gather(group: pa.Table) -> pa.Table:
        """Keep the names under shared signatures, and send each group of them to its least name."""
        keys, names = read_named_blocks(group)
        order = np.lexsort((names, keys))
        return _groups(names[order], keys[order], shards)

    def choose(group: pa.Table) -> pa.Table:
        names, sizes = (np.concatenate([np.frombuffer(x, np.int64) for x in group[c].to_pylist()]) for c in ("keys", "values"))
        row = np.repeat(np.arange(len(sizes)), sizes)
        found, where = np.unique(names, return_inverse=True)
        company = np.bincount(where, np.repeat(sizes - 1, sizes), len(found))
        order = np.lexsort((names, -company[where], row))
        hubs = np.repeat(names[order][np.cumsum(sizes) - sizes], sizes)
        pairs = np.unique(np.stack([hubs, names], axis=1), axis=0)
        return pa.table({"hub": pairs[:, 0], "name": pairs[:, 1]})

    shared = docs.mapInArrow(sign, BLOCKS).groupBy("shard").applyInArrow(gather, BLOCKS)
    hubs = shared.groupBy("shard").applyInArrow(choose, "hub long, name long")
    return stored(hubs.distinct(), "similar-candidates")


def _groups(names: np.ndarray, keys: np.ndarray, shards: int) -> pa.Table:
    """Groups of two or more different names with the same key, as blocks of names and sizes.

    Groups of the same names count once. A block holds the groups whose least name belongs to
    its shard, which brings the groups of similar sets together.
    """
    fresh = np.concatenate([[True], (keys[1:] != keys[:-1]) | (names[1:] != names[:-1])])
    keys, names = keys[fresh], names[fresh]
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.concatenate([start, [len(keys)]]))
    content = np.add.reduceat(mix(names.view(np.uint64)), start)
    _, first = np.unique(np.where(sizes > 1, content, 0), return_index=True)
    first = first[sizes[first] > 1]
    home = names[start[first]] % shards
    rows = []
    for shard in np.unique(home).tolist():
        chosen = np.zeros(len(start), bool)
        chosen[first[home == shard]] = True
        rows.append((shard, names[np.repeat(chosen, sizes)].tobytes(), sizes[chosen].tobytes()))
    return pa.Table.from_batches([block_batch(rows)])


#: Sets compared with each other in one step; larger gatherings are cut into blocks.
_COMPARED = 4096


def outline(items: np.ndarray) -> np.ndarray:
    """A bit per cell: whether an odd number of elements falls into it. About two cells an element.

    Where two outlines differ, an element differs, so they never differ more than the sets.
    """
    cells = 64 << int(len(items) // 48).bit_length()
    odd = np.bincount((mix(items) % np.uint64(cells)).astype(np.int64), minlength=cells).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view(np.uint64)


def _shortened(outlines: np.ndarray, words: int) -> np.ndarray:
    while outlines.shape[-1] > words:
        half = outlines.shape[-1] // 2
        outlines = outlines[..., :half] ^ outlines[..., half:]
    return outlines


def possible_clusters(sizes: np.ndarray, outlines: list[np.ndarray], similarity: Fraction) -> np.ndarray:
    """A label per set; sets that may be similar by their outlines are connected by equal labels."""
    order = np.argsort(sizes, kind="stable")
    sizes, part = sizes[order], np.arange(len(sizes))
    words = np.array([len(outlines[k]) for k in order])
    a, b = similarity.numerator, similarity.denominator
    for length in np.unique(words).tolist():
        first = int(np.searchsorted(words, length))
        table = np.stack([_shortened(outlines[k], length) for k in order[first:]])
        for i in range(first, int(np.searchsorted(words, length, "right"))):
            # Sets ascend by size, so those too large to be similar come last.
            end = int(np.searchsorted(sizes, sizes[i] * b // a, "right"))
            later = np.flatnonzero(part[i + 1 : end] != part[i]) + i + 1
            differ = np.bitwise_count(table[later - first] ^ table[i - first]).sum(1, dtype=np.int64)
            near = later[differ * (a + b) <= (b - a) * (sizes[i] + sizes[later])]
            part[np.isin(part, part[near])] = part[i]
    labels = np.empty_like(part)
    labels[order] = part
    return labels


def link_sets(items: list[np.ndarray], similarity: Fraction) -> list[tuple[int, int]]:
    """Links that connect what all pairs of at least this similarity would connect.

    ``items`` are sorted arrays without repeats.
    """
    sizes = np.array([len(x) for x in items])
    words = len(outline(items[int(np.argmin(sizes))]))
    outlines = np.stack([_shortened(outline(x), words) for x in items])
    part, links = np.arange(len(items)), []
    a, b = similarity.numerator, similarity.denominator
    for i in range(len(items) - 1):
        differ = np.bitwise_count(outlines[i + 1 :] ^ outlines[i]).sum(1, dtype=np.int64)
        near = (part[i + 1 :] != part[i]) & (differ * (a + b) <= (b - a) * (sizes[i] + sizes[i + 1 :]))
        for j in (np.flatnonzero(near) + i + 1).tolist():
            if part[i] != part[j]:
                both = len(np.intersect1d(items[i], items[j], assume_unique=True))
                if b * both >= a * (sizes[i] + sizes[j] - both):
                    links.append((i, j))
                    part[part == part[j]] = part[i]
    return links


@dataclass
class Meetings:
    """Where each set is to be compared, as arrays that workers map into memory.

    Documents look their own set up here, so no text is shuffled to find the few that are needed.
    """

    folder: str
    shards: int
    filled: set[int]
    _open: dict[int, list[np.ndarray]] = field(default_factory=dict)

    @staticmethod
    def save(wanted: DataFrame, shards: int) -> Meetings:
        """Store rows of (name, doc_id of the document that sends the set, meetings)."""
        folder = shared_folder(wanted.sparkSession, "meetings")

        def save(group: pa.Table) -> pa.Table:
            group = group.sort_by("name")
            name, lists = group["name"].to_numpy(), group["meetings"].combine_chunks()
            shard = int(name[0] % shards)
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            owner = group["doc_id"].fill_null(NO_ID).to_numpy()
            for part, array in zip(_MEETING_PARTS, (name, owner, ends, lists.flatten().to_numpy())):
                save_array(folder, f"{part}-{shard}", array)
            return pa.table({"shard": [shard]})

        rows = wanted.groupBy(F.pmod("name", F.lit(shards)).alias("shard")).applyInArrow(save, "shard long").collect()
        return Meetings(folder, shards, {row["shard"] for row in rows})

    def of(self, names: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(row, name, meetings) of the documents that are to send their set."""
        home = names % self.shards
        for shard in sorted(self.filled.intersection(home.tolist())):
            if shard not in self._open:
                self._open[shard] = [open_array(self.folder, f"{part}-{shard}") for part in _MEETING_PARTS]
            known, owner, ends, meetings = self._open[shard]
            rows = np.flatnonzero(home == shard)
            at = np.minimum(np.searchsorted(known, names[rows]), len(known) - 1)
            hit = (known[at] == names[rows]) & (owner[at] == ids[rows])
            for row, k in zip(rows[hit].tolist(), at[hit].tolist()):
                yield row, int(names[row]), meetings[ends[k] : ends[k + 1]]


_MEETING_PARTS = ("names", "owners", "ends", "meetings")


def _meet(docs: DataFrame, holders: DataFrame, placed: DataFrame, width: int, describe, compare) -> DataFrame:
    """Bring sets together and compare them: (a, b) rows of what ``compare`` finds.

    ``placed`` has (name, meeting) rows. ``describe`` turns a set into bytes. ``compare`` gets
    the names and descriptions of the sets of one meeting and gives pairs of numbers.
    """
    wanted = placed.groupBy("name").agg(F.collect_set("meeting").alias("meetings")).join(holders, "name")
    shards = shard_count(docs)
    meetings = Meetings.save(wanted, shards)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part, width)
                rows = []
                for row, name, own in meetings.of(sets.names().view(np.int64), part.ids):
                    content = describe(sets.items[sets.starts[row] : sets.starts[row + 1]])
                    rows += [(name, content, meeting) for meeting in own.tolist()]
                kinds = (pa.int64(), pa.binary(), pa.int64())
                columns = zip(*rows) if rows else [[]] * 3
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["name", "content", "meeting"])

    def gather(group: pa.Table) -> pa.Table:
        # Rows that repeat a doc_id send their set again; once is enough.
        group = group.group_by(["meeting", "name"], use_threads=False).aggregate([("content", "min")])
        group = group.sort_by([("meeting", "ascending"), ("name", "ascending")])
        meeting, names = group["meeting"].to_numpy(), group["name"].to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], meeting[1:] != meeting[:-1], [True]]))
        pairs = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            pairs += compare(names[a:b], group["content_min"].slice(a, b - a).to_pylist())
        left, right = zip(*pairs) if pairs else [[]] * 2
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    sent = docs.mapInArrow(send, "name long, content binary, meeting long")
    return sent.groupBy(F.pmod("meeting", F.lit(shards * 4))).applyInArrow(gather, "a long, b long")


def _links(docs: DataFrame, measured: DataFrame, candidates: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """Pairs (a, b) of names of sets that are similar, enough of them to connect all such sets.

    Candidates first meet by their outlines, which are small and rule most of them out. Only
    sets that may still be similar meet in full.
    """
    holders = measured.groupBy("name").agg(F.min("doc_id").alias("doc_id"))
    size = candidates.groupBy("hub").agg(F.ceil(F.count("*") / _COMPARED).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("name"), F.col("blocks"))
    placed = (
        candidates.join(size, "hub")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("name", F.xxhash64("hub", F.least(own, "other"), F.greatest(own, "other")).alias("meeting"))
    )

    def sketch(items: np.ndarray) -> bytes:
        return len(items).to_bytes(8, "little") + outline(items).tobytes()

    def cluster(names: np.ndarray, sketches: list[bytes]) -> list[tuple[int, int]]:
        sizes = np.array([int.from_bytes(x[:8], "little") for x in sketches])
        labels = possible_clusters(sizes, [np.frombuffer(x, np.uint64, offset=8) for x in sketches], similarity)
        found = []
        for label in np.flatnonzero(np.bincount(labels) > 1).tolist():
            members = names[labels == label]
            # The same cluster found in several meetings is one.
            meeting = int(mix(mix(members.view(np.uint64)).sum(keepdims=True)).view(np.int64)[0])
            found += [(name, meeting) for name in members.tolist()]
        return found

    def pack_items(items: np.ndarray) -> bytes:
        # 40 bits tell the shingles of two documents apart.
        return pack_sorted(np.unique(items >> np.uint64(24)))

    def link(names: np.ndarray, packed: list[bytes]) -> list[tuple[int, int]]:
        pairs = link_sets([unpack_sorted(x) for x in packed], similarity)
        return [(int(names[i]), int(names[j])) for i, j in pairs]

    clusters = stored(_meet(docs, holders, placed, width, sketch, cluster).distinct(), "possible-clusters")
    return _meet(docs, holders, clusters.select(F.col("a").alias("name"), F.col("b").alias("meeting")), width, pack_items, link)


def connected(links: DataFrame) -> DataFrame:
    """The smallest member (root) of every node's component, for links (a, b).

    Each round points both ends of every link at the smallest node known beside them, first
    for larger neighbours, then for smaller ones, until each component is a star.

    Joins are by shuffle: links compress so well that Spark takes a large table of them for one
    small enough to gather in the driver.
    """
    stars, before = stored(links.where("a != b").distinct(), "links"), None
    while True:
        count = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.bit_xor(F.xxhash64("a", "b"))).first()
        if count == before:
            return stars.groupBy(F.greatest("a", "b").alias("name")).agg(F.min(F.least("a", "b")).alias("root"))
        before = count
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("root"))
        large = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("root"))
        small = down.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(least)
        stars = stored(small.where("a != b").distinct(), "links")


def near_duplicates(docs: DataFrame, width: int = 5, similarity: Fraction = Fraction(8, 10)) -> DataFrame:
    """Component of every document under links of at least this Jaccard similarity.

    ``docs`` needs doc_id and text. A document's set holds its distinct runs of ``width``
    words, A-Z read as a-z; with fewer words the whole text is one run. Two documents link if
    the runs they share make up at least ``similarity`` of all their runs.

    Returns one row per document: doc_id, n_shingles, and component_id, the smallest doc_id
    that links lead to. Documents without words, NULL texts included, have no runs and link
    with nothing. Equal texts always share a component. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = stored(_set_names(docs, width), "set-names")
    candidates = _candidates(docs, measured, width, similarity)
    roots = connected(_links(docs, measured, candidates, width, similarity))
    named = measured.join(roots.hint("merge"), "name", "left").withColumn(
        "root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "name"))
    )
    components = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(components.hint("merge"), "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, similarity: Fraction = Fraction(8, 10)) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the smallest doc_id stays.

    Rows with the same doc_id are one document and stay or go together.
    """
    found = near_duplicates(docs, width, similarity)
    copies = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    removed = IdSet.save(copies)

    @F.arrow_udf("boolean")
    def stays(ids: pa.Array) -> pa.Array:
        return pa.array(~removed.has(ids.cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)))

    return docs.where(stays("doc_id"))
