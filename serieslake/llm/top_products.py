"""Exact top-k search by inner product, with segment statistics that rule most vectors out.

A vector is cut into segments, and of each segment only mean and deviation are
kept.  Two vectors are at least as far apart as these statistics are, and a
least distance means a greatest inner product, since
``q.c = (|q|^2 + |c|^2 - |q - c|^2) / 2``.  Candidates whose greatest possible
product stays below the k-th best found so far are dropped: first by few long
segments, then by more and shorter ones.  Only the survivors are multiplied out.

Queries and candidates meet in blocks of fixed size, several candidate blocks to
a task, so the work spreads evenly and no task holds all of either side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.llm.stages import read_table, written

#: Vectors in a block of queries and of candidates, and candidate blocks that one group of work goes through.
QUERY_BLOCK, CANDIDATE_BLOCK, STRIPE_BLOCKS = 1024, 4096, 8
#: Segments of the statistics, coarse to fine.
RESOLUTIONS = (4, 16, 32)
_QUERIES_AT_ONCE = 256
_EXACT_DOUBLE = 2.0**52


class Segmented:
    """Whole-number vectors with ids, and their segment statistics at each resolution."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        real = vectors.astype(np.float64)
        self.norms = np.sqrt((real**2).sum(axis=1))
        self.statistics = [self._statistics(real, count) for count in RESOLUTIONS]

    @staticmethod
    def _statistics(real: np.ndarray, count: int) -> np.ndarray:
        """Mean and deviation of every segment, scaled so that distances of these rows are bounds of the vectors' own."""
        length = max(1, -(-real.shape[1] // count))
        padded = np.pad(real, ((0, 0), (0, length * count - real.shape[1]))).reshape(len(real), count, length)
        return np.sqrt(length) * np.hstack([padded.mean(axis=2), padded.std(axis=2)])

    def products(self, rows: slice, other: Segmented, columns: np.ndarray) -> np.ndarray:
        """Exact inner products; in doubles where every partial sum is a whole number that these can hold."""
        left, right = self.vectors[rows], other.vectors[columns]
        if self.norms.max() * other.norms.max() < _EXACT_DOUBLE:
            return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
        return left @ right.T


class Best:
    """The highest products found so far for a block of queries."""

    def __init__(self, queries: Segmented, k: int):
        self.queries, self.k = queries, k
        self.row, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))
        self.bar = np.full(len(queries.ids), -np.inf)

    def _add(self, row: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        row, ids, scores = (np.concatenate(both) for both in ((self.row, row), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, row))
        row, ids, scores = row[order], ids[order], scores[order]
        starts = np.searchsorted(row, np.arange(len(self.bar) + 1))
        place = np.arange(len(row)) - starts[row]
        full = np.flatnonzero(np.diff(starts) >= self.k)
        self.bar[full] = scores[starts[full] + self.k - 1]
        kept = place < self.k
        self.row, self.ids, self.scores = row[kept], ids[kept], scores[kept]

    def _first(self, rows: slice, candidates: Segmented, most: np.ndarray) -> np.ndarray:
        """Multiply each query with its most promising candidates, which sets the bar for all others."""
        chosen = np.argpartition(-most, min(self.k, most.shape[1] - 1), axis=1)[:, : self.k + 1]
        products = np.einsum("qd,qcd->qc", self.queries.vectors[rows], candidates.vectors[chosen])
        row, place = np.nonzero(candidates.ids[chosen] != self.queries.ids[rows][:, None])
        self._add(row + rows.start, candidates.ids[chosen[row, place]], products[row, place])
        return chosen

    def meet(self, candidates: Segmented) -> None:
        """Go through a block of candidates."""
        for at in range(0, len(self.bar), _QUERIES_AT_ONCE):
            rows = slice(at, min(at + _QUERIES_AT_ONCE, len(self.bar)))
            slack = 1e-9 * (1 + self.queries.norms[rows].max() * candidates.norms.max())
            columns = np.arange(len(candidates.ids))
            alive = candidates.ids != self.queries.ids[rows][:, None]
            for level, (own, others) in enumerate(zip(self.queries.statistics, candidates.statistics, strict=True)):
                most = own[rows] @ others[columns].T + slack
                if not level and not np.isfinite(self.bar[rows]).all():
                    np.put_along_axis(alive, self._first(rows, candidates, most), False, axis=1)
                alive &= most >= self.bar[rows][:, None]
                left = alive.any(axis=0)
                columns, alive = columns[left], alive[:, left]
                if not len(columns):
                    break
            else:
                products = self.queries.products(rows, candidates, columns)
                row, column = np.nonzero(alive & (products >= self.bar[rows][:, None]))
                self._add(row + rows.start, candidates.ids[columns][column], products[row, column])


def _pack(scale: float):
    """Vectors as bytes of whole numbers; those that are empty or hold NULL or non-finite numbers are left out."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed = [], []
            for vec, vector in zip(batch["vec"].to_pylist(), batch["vector"], strict=True):
                if vec is None or not vector.is_valid or not len(vector.values) or vector.values.null_count:
                    continue
                values = vector.values.to_numpy()
                if np.isfinite(values).all():
                    ids.append(vec)
                    packed.append(np.floor(scale * values).astype(np.int64).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["vec", "packed"])

    return pack


def _blocks(packed: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Vectors dealt to blocks of about ``size``, and the number of blocks."""
    count = -(-packed.count() // size)
    dealt = packed.groupBy(F.pmod(F.xxhash64("vec"), F.lit(max(1, count))).alias("block"))
    return written(dealt.agg(F.collect_list(F.struct("vec", "packed")).alias("vectors")), "search-blocks"), count


def _by_length(block: pa.StructArray) -> dict[int, Segmented]:
    """A block's vectors by their number of components."""
    ids, rows = block.field("vec").to_numpy(), block.field("packed").to_pylist()
    lengths = np.array([len(row) for row in rows])
    return {
        length: Segmented(
            ids[lengths == length], np.frombuffer(b"".join(row for row in rows if len(row) == length), np.int64).reshape(-1, length // 8)
        )
        for length in set(lengths.tolist())
    }


def _search(k: int):
    """For each group of work, which starts with its queries, the best products over its candidate blocks."""

    def found(best: dict[int, Best]) -> Iterator[pa.RecordBatch]:
        for part in best.values():
            columns = [part.queries.ids[part.row], part.ids, part.scores]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query", "vec", "score"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, Best] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                vectors = _by_length(batch["vectors"][row].values)
                if batch["candidates"][row].as_py():
                    for length, candidates in vectors.items():
                        if length in best:
                            best[length].meet(candidates)
                else:
                    yield from found(best)
                    best = {length: Best(queries, k) for length, queries in vectors.items()}
        yield from found(best)

    return search


def top_products(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, k: int = 20, scale: float = 64
) -> DataFrame:
    """For each query vector, the ``k`` other vectors with the highest inner products.

    Components count as ``floor(scale * x)`` in double precision, so products are
    whole numbers, which must fit 64 bits.  Returns ``query_id, rank`` (from 1),
    the vector's id and ``score``, ordered by score, then by the smaller id; a
    query with fewer than ``k`` others gets all of them.

    Vectors that are NULL or empty, or hold NULL or non-finite numbers, take no
    part, nor do rows without an id; vectors of different lengths don't meet.
    Vectors with the query's own id are no candidates for it.  Rows that repeat
    another id are candidates of their own.  Other columns are ignored; without
    queries or vectors there are no rows.
    """

    def packed(rows: DataFrame) -> DataFrame:
        plain = rows.select(F.col(id_col).cast("long").alias("vec"), F.col(vector_col).cast("array<double>").alias("vector"))
        return written(plain.mapInArrow(_pack(scale), "vec long, packed binary"), "packed-vectors")

    asked, n_asked = _blocks(packed(queries), QUERY_BLOCK)
    others, n_others = _blocks(packed(vectors), CANDIDATE_BLOCK)
    stripes = max(1, -(-n_others // STRIPE_BLOCKS))
    heads = asked.select(
        F.col("block").alias("query_block"), F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"), F.lit(False).alias("candidates"), "vectors"
    )
    work = others.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, n_asked) - 1).cast("long"))).alias("query_block"),
        F.pmod("block", F.lit(stripes)).cast("int").alias("stripe"), F.lit(True).alias("candidates"), "vectors",
    )
    found = (
        heads.unionByName(work)
        .repartition("query_block", "stripe")
        .sortWithinPartitions("query_block", "stripe", "candidates")
        .mapInArrow(_search(k), "query long, vec long, score long")
    )
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("vec").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding (by id) with all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))
