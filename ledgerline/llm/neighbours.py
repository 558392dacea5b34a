"""Approximate nearest neighbours by inner product, from a forest of hash prefixes.

The vectors are dealt into blocks of a bounded size, and each block gets its own forest. A
tree gives every vector a long string of hash bits, one per random plane, and keeps the
strings sorted, so the vectors that share a prefix lie side by side. A query descends in all
trees to the longest prefix it shares with anything, then ascends in all of them at once, one
bit at a time, until enough vectors share its prefix. Those candidates are scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored


@dataclass
class Forest:
    """The sorted hash strings of one block of vectors."""

    vectors: np.ndarray
    planes: np.ndarray
    codes: np.ndarray
    order: np.ndarray
    bits: int

    @staticmethod
    def build(vectors: np.ndarray, trees: int, bits: int = 24) -> Forest:
        """Index ``vectors`` (n, d).

        A further coordinate brings all of them to the same length, so that the largest
        inner product becomes the smallest angle, which is what the planes can tell.
        """
        squares = (vectors**2).sum(1)
        level = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
        planes = np.random.default_rng(0).normal(size=(vectors.shape[1] + 1, trees * bits))
        codes = Forest._hash(np.column_stack([vectors, level]), planes, bits)
        order = np.argsort(codes, axis=1, kind="stable")
        return Forest(vectors, planes, np.take_along_axis(codes, order, 1), order, bits)

    @staticmethod
    def _hash(vectors: np.ndarray, planes: np.ndarray, bits: int) -> np.ndarray:
        """One hash string per tree and vector, as a number; its highest bit comes first."""
        sides = (vectors @ planes > 0).reshape(len(vectors), -1, bits)
        return (sides @ (1 << np.arange(bits - 1, -1, -1))).T

    def ranges(self, queries: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, the range of sorted vectors under the prefix reached."""
        codes = self._hash(np.column_stack([queries, np.zeros(len(queries))]), self.planes, self.bits)
        low, high = np.zeros_like(codes), np.zeros_like(codes)
        climbing = np.arange(len(queries))
        for cut in range(self.bits + 1):
            first = codes[:, climbing] >> cut << cut
            for tree, sorted_codes in enumerate(self.codes):
                low[tree, climbing] = np.searchsorted(sorted_codes, first[tree])
                high[tree, climbing] = np.searchsorted(sorted_codes, first[tree] + (1 << cut))
            climbing = climbing[(high - low)[:, climbing].sum(0) < wanted]
            if not len(climbing):
                break
        return low, high

    def search(self, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """All vectors under the query's prefixes, each once."""
        seen = np.zeros(len(self.vectors), bool)
        for tree, (a, b) in enumerate(zip(low.tolist(), high.tolist())):
            seen[self.order[tree, a:b]] = True
        return np.flatnonzero(seen)


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products summed from the first component to the last, so that equal rows tie."""
    total = np.zeros(len(vectors))
    for k, x in enumerate(query):
        total += vectors[:, k] * x
    return total


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL or zero, and all components finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    points: DataFrame,
    queries: Column,
    k: int = 20,
    trees: int = 100,
    wanted: float = 0.75,
    block_rows: int = 16384,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    ``points`` needs vec_id and embedding; the rows where ``queries`` holds are searched
    against all other rows. In each block of about ``block_rows`` rows a query ascends until
    its prefixes in all trees together hold ``wanted`` times ``block_rows`` entries, of which
    many coincide; much smaller blocks are searched nearly whole. Blocks keep their size as the table
    grows, so recall does too.

    Returns query_id, rank (from 1), vec_id and score, the exact inner product in double
    precision; equal scores come in order of vec_id. Vectors that are NULL, zero or not
    finite take no part, nor do vectors of another length than the query's. A row never
    finds itself, but another row with the same vec_id or vector is found. An empty table
    gives an empty result.
    """
    vectors = stored(
        points.where(usable(F.col("embedding"))).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("embedding").cast("array<double>").alias("embedding"),
            F.coalesce(queries, F.lit(False)).alias("asks"),
        ),
        "vectors",
    )
    n_rows, n_queries = vectors.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = n_rows // block_rows + 1, n_queries // block_rows + 1
    own = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["width", "block", "query_block"]
    both = vectors.withColumn("width", F.size("embedding"))
    indexed = both.withColumn("block", own(blocks)).withColumn("query_block", every(query_blocks))
    asking = both.where("asks").withColumn("query_block", own(query_blocks)).withColumn("block", every(blocks))

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table["embedding"].combine_chunks().flatten().to_numpy()
        return flat.reshape(table.num_rows, -1) if table.num_rows else np.zeros((0, 0))

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if points.num_rows and queries.num_rows:
            x, q = matrix(points), matrix(queries)
            rows, ids = points["row"].to_numpy(), points["vec_id"].fill_null(-(1 << 63)).to_numpy()
            forest = Forest.build(x, trees)
            low, high = forest.ranges(q, min(int(wanted * block_rows), trees * len(x)))
            for n, (row, name) in enumerate(zip(queries["row"].to_pylist(), queries["vec_id"].to_pylist())):
                near = forest.search(q[n], low[:, n], high[:, n])
                near = near[rows[near] != row]
                if len(near) > k:
                    rough = x[near] @ q[n]
                    least = np.partition(rough, -k)[-k]
                    near = near[rough >= least - 1e-9 * (1 + np.abs(rough).max())]
                scores = inner_products(x[near], q[n])
                best = np.lexsort((ids[near], -scores))[:k]
                found += [(row, name, int(i), float(s)) for i, s in zip(near[best], scores[best])]
        row, name, at, score = zip(*found) if found else [[]] * 4
        return pa.table(
            {
                "row": pa.array(row, pa.int64()),
                "query_id": pa.array(name, pa.int64()),
                "vec_id": points["vec_id"].take(pa.array(at, pa.int64())),
                "score": pa.array(score, pa.float64()),
            }
        )

    found = indexed.groupBy(*key).cogroup(asking.groupBy(*key)).applyInArrow(
        search, "row long, query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
