"""Score text quality with a factorisation machine.

A text becomes a sparse vector: its words, hashed to buckets, and statistics of its structure
and metadata, each cut into steps. The model has a weight and a short vector per feature. The
score adds the weights of the features present and, for every pair of them, the product of
their vectors. The pairs need no loop: their sum is half of (the square of the sum, minus the
sum of the squares), so a text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.wordhash import Texts, text_slices, word_hashes

WORD_BITS = 16
STEPS = 16
STATISTICS = (
    "upper", "digit", "symbol", "beyond_ascii", "line_ends", "word_length", "words", "distinct_words",
    "repeated_next", "repeated_at_all", "metadata_length",
)
_SIZE = (1 << WORD_BITS) + len(STATISTICS) * STEPS
_KINDS = np.zeros((5, 256), bool)
_KINDS[0, 65:91] = True
_KINDS[1, 48:58] = True
_KINDS[2, 33:127] = True
_KINDS[2, [*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_KINDS[3, 128:] = True
_KINDS[4, 10] = True


@dataclass
class Features:
    """Rows of a sparse matrix: row i has the entries from starts[i] to starts[i + 1]."""

    starts: np.ndarray
    index: np.ndarray
    value: np.ndarray


def features(texts: Texts, n_chars: np.ndarray) -> Features:
    """The features of some texts; ``n_chars`` is their length by the metadata, NaN if unknown."""
    n = len(texts.ids)
    words, bounds = word_hashes(texts.data, texts.offsets, lower=True)
    n_words = np.diff(bounds)
    row = np.repeat(np.arange(n, dtype=np.int64), n_words)
    buckets = row << WORD_BITS | (words >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    buckets, counts = np.unique(buckets, return_counts=True)
    value = np.log1p(counts).astype(np.float32)
    of = buckets >> WORD_BITS
    value /= np.sqrt(np.bincount(of, value**2, n))[of]

    size = np.maximum(np.diff(texts.offsets), 1)
    shares = []
    for kind in _KINDS:
        total = np.concatenate([[0], np.cumsum(kind[texts.data], dtype=np.int64)])
        shares.append(np.diff(total[texts.offsets]) / size)
    some = np.maximum(n_words, 1)
    distinct = np.bincount(of, minlength=n)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    most = np.zeros(n)
    np.maximum.at(most, of, counts)
    statistics = np.stack(
        [
            *shares[:4], shares[4] * 20, size / some / 20, np.log1p(n_words) / 12, distinct / some,
            np.bincount(row, again, n) / some, most / some, np.log1p(np.nan_to_num(n_chars)) / 15,
        ],
        axis=1,
    )
    # Square roots give small shares more steps.
    step = np.clip(np.sqrt(np.maximum(statistics, 0)) * STEPS, 0, STEPS - 1).astype(np.int64)
    step += (1 << WORD_BITS) + np.arange(len(STATISTICS)) * STEPS
    present = np.ones(step.shape, bool)
    present[:, -1] = ~np.isnan(n_chars)

    rows = np.concatenate([of, np.nonzero(present)[0]])
    order = np.argsort(rows, kind="stable")
    index = np.concatenate([buckets & ((1 << WORD_BITS) - 1), step[present]])[order]
    value = np.concatenate([value, np.full(present.sum(), 0.5, np.float32)])[order]
    return Features(np.searchsorted(rows[order], np.arange(n + 1)), index.astype(np.int32), value)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def _parts(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Every row has entries, so reduceat never meets an empty range.
        scaled = self.vectors[x.index] * x.value[:, None]
        total = np.add.reduceat(scaled, x.starts[:-1])
        pairs = (total**2 - np.add.reduceat(scaled**2, x.starts[:-1])).sum(1) / 2
        linear = np.add.reduceat(self.weights[x.index] * x.value, x.starts[:-1])
        return self.bias + linear + pairs, total, scaled

    def score(self, x: Features) -> np.ndarray:
        """Probability of a good text, for each row."""
        return 1 / (1 + np.exp(-np.clip(self._parts(x)[0].astype(np.float64), -30, 30)))

    @staticmethod
    def fit(x: Features, good: np.ndarray, rank: int = 8, updates: int = 800, rate: float = 0.05) -> FactorisationMachine:
        """Logistic loss, small batches, a step size per parameter that shrinks with its gradients.

        A small sample is gone through more often, so that every model gets as many updates.
        """
        random = np.random.default_rng(0)
        share = (good.sum() + 1) / (len(good) + 2)
        model = FactorisationMachine(
            float(np.log(share / (1 - share))),
            np.zeros(_SIZE, np.float32),
            random.normal(0, 0.02, (_SIZE, rank)).astype(np.float32),
        )
        seen_w, seen_v = np.full(_SIZE, 1e-2, np.float32), np.full((_SIZE, rank), 1e-2, np.float32)
        for _ in range(-(-updates * 64 // len(good)) if len(good) else 0):
            order = random.permutation(len(good))
            for rows in np.split(order, range(64, len(order), 64)):
                sizes = np.diff(x.starts)[rows]
                starts = np.concatenate([[0], np.cumsum(sizes)])
                at = np.repeat(x.starts[rows] - starts[:-1], sizes) + np.arange(starts[-1])
                part = Features(starts, x.index[at], x.value[at])
                raw, total, scaled = model._parts(part)
                slope = np.repeat((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - good[rows]) / len(rows), sizes)
                slope = (slope * part.value).astype(np.float32)
                touched, where = np.unique(part.index, return_inverse=True)
                by_feature = np.argsort(where, kind="stable")
                first = np.searchsorted(where[by_feature], np.arange(len(touched)))
                grad_v = slope[:, None] * (np.repeat(total, sizes, axis=0) - scaled)
                grad_v = np.add.reduceat(grad_v[by_feature], first) + 1e-5 * model.vectors[touched]
                grad_w = np.add.reduceat(slope[by_feature], first) + 1e-5 * model.weights[touched]
                seen_w[touched] += grad_w**2
                seen_v[touched] += grad_v**2
                model.weights[touched] -= rate * grad_w / np.sqrt(seen_w[touched])
                model.vectors[touched] -= rate * grad_v / np.sqrt(seen_v[touched])
        return model


def _lengths(column: pa.Array) -> np.ndarray:
    return column.cast(pa.float64()).fill_null(float("nan")).to_numpy(zero_copy_only=False)


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> FactorisationMachine:
    """Learn from labelled documents.

    ``docs`` needs doc_id, text and n_chars; ``labels`` has doc_id and quality (1 good, 0 bad).
    Several labels of a document count by their majority, NULL labels not at all. The model
    is fitted on at most ``max_rows`` labelled documents, chosen by a hash of their id; that
    bound is what keeps the fit on one machine. Without labels every text scores 0.5 or near.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg((F.avg("quality") >= 0.5).alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in text_slices(batch):
                n = len(texts.ids)
                x = features(texts, _lengths(batch.column(2).slice(row, n)))
                parts = [
                    [a[x.starts[i] : x.starts[i + 1]].tobytes() for i in range(n)] for a in (x.index, x.value)
                ]
                yield pa.record_batch([batch.column(0).slice(row, n), batch.column(3).slice(row, n), *parts], ["id", "good", "index", "value"])
                row += n

    rows = (
        docs.select("doc_id", "text", "n_chars")
        .join(F.broadcast(chosen), "doc_id")
        .mapInArrow(extract, "id long, good boolean, index binary, value binary")
        .orderBy("id", "index", "value")
        .limit(max_rows)
        .toArrow()
    )
    index = rows["index"].to_pylist()
    starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in index], dtype=np.int64)])
    x = Features(
        starts,
        np.frombuffer(b"".join(index), np.int32),
        np.frombuffer(b"".join(rows["value"].to_pylist()), np.float32),
    )
    return FactorisationMachine.fit(x, rows["good"].to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add a score to each document: ``document`` (a struct of its columns) and ``score``.

    ``docs`` needs doc_id, text and n_chars. Scores are between 0 and 1, higher is better,
    for empty and NULL texts too. Equal texts of equal n_chars score alike.
    """

    @F.arrow_udf("double")
    def score(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, n_chars in columns:
            batch = pa.record_batch([pa.array(np.zeros(len(text), np.int64)), text], ["id", "text"])
            scores, row, lengths = [np.zeros(0)], 0, _lengths(n_chars)
            for texts in text_slices(batch):
                scores.append(model.score(features(texts, lengths[row : row + len(texts.ids)])))
                row += len(texts.ids)
            yield pa.array(np.concatenate(scores))

    return docs.select(F.struct("*").alias("document"), score("text", "n_chars").alias("score"))
