"""Near-duplicate vectors: every pair above a cosine threshold, by traversing cover trees in pairs.

On the unit sphere a cosine threshold is a distance threshold, and distances
obey the triangle inequality.  A cover tree nests the vectors of a block in
levels of halving radii: each node has a centre and covers everything below it.
Two trees are walked together.  A pair of nodes whose centres are farther apart
than the threshold and both covering radii allow is dropped with all that it
holds; a pair that lies wholly within the threshold links all its vectors at
once, without listing their pairs.

Equal vectors collapse first, so copies are counted and never compared.  Blocks
have a fixed size and are paired by their cells, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm.components import connected_components
from serieslake.llm.stages import read_table, written

#: Vectors in a block, which is the unit of work.
BLOCK_VECTORS = 3000
#: Cells that vectors are dealt to by their nearest pivot; pivots come from a sample of so many vectors.
MOST_CELLS, PIVOT_SAMPLE = 128, 4096
#: Nodes with no more vectors are not divided further.  Below the root they only hold vectors within this distance of
#: their centre, since a wide node would have to be compared with nearly all others, however few vectors it holds.
_LEAF_VECTORS, _LEAF_RADIUS = 24, 0.25
# Distances of near vectors are off by up to about 2e-8; pairs that near the threshold are left to the exact test.
_ROUNDING = 1e-7
# Inner products of unit vectors in single precision are off by less than this for each of their components.
_SINGLE_ROUNDING = 2.0**-23


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (left @ right.T)))


def _runs(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` up to its ``high``, one run after the other."""
    sizes = high - low
    return np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)


class CoverTree:
    """A cover tree over unit vectors, which ``order`` lists so that each node holds the run ``low`` to ``high``.

    Nodes are numbered depth first; ``span`` counts the nodes from a node to the end of its subtree.
    """

    FIELDS = ("centre", "radius", "low", "high", "span")

    def __init__(self, vectors: np.ndarray):
        self._input, order = vectors, []
        nodes: list[list] = []
        self._grow(nodes, order, np.arange(len(vectors)), 0, 2.0)
        self.order = np.array(order)
        self.vectors = vectors[self.order]
        place = np.empty(len(vectors), np.int64)
        place[self.order] = np.arange(len(vectors))
        self.centre, self.radius, self.low, self.high, self.span = (np.array(column) for column in zip(*nodes, strict=True))
        self.centre = place[self.centre]
        del self._input

    @classmethod
    def restored(cls, vectors: np.ndarray, fields: dict[str, np.ndarray]) -> CoverTree:
        """A tree from its written fields and its unit vectors in the tree's order."""
        tree = cls.__new__(cls)
        tree.vectors, tree.order = vectors, np.arange(len(vectors))
        vars(tree).update(fields)
        return tree

    def _grow(self, nodes: list[list], order: list[int], members: np.ndarray, centre: int, scale: float) -> None:
        """Add a node for ``members``, which lie within ``scale`` of the vector ``centre``."""
        vectors = self._input[members]
        reach = _distances(self._input[centre][None, :], vectors)[0]
        node = [centre, float(reach.max()) if len(members) > 1 else 0.0, len(order), 0, len(nodes)]
        nodes.append(node)
        if len(members) <= _LEAF_VECTORS or scale < 1e-6:
            order += members.tolist()
        else:
            free, head = np.ones(len(members), bool), centre
            while True:
                products = vectors @ self._input[head]
                near = free & ((products >= 1 - scale**2 / 8) | (members == head))
                if near.sum() <= _LEAF_VECTORS:
                    near &= (products >= 1 - _LEAF_RADIUS**2 / 2) | (members == head)
                self._grow(nodes, order, members[near], head, scale / 2)
                free &= ~near
                if not free.any():
                    break
                head = int(members[free.argmax()])
        node[3], node[4] = len(order), len(nodes) - node[4]

    def below(self, node: int) -> list[int]:
        """The children of a node, or the node itself if it has none."""
        found, child, end = [], node + 1, node + int(self.span[node])
        while child < end:
            found.append(child)
            child += int(self.span[child])
        return found or [node]


def _linked_pairs(one: CoverTree, two: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Linked vectors of two trees as (left, right, whole): places in each, or whole nodes where ``whole`` is true."""
    most = float(np.sqrt(2 - 2 * cosine))
    # Nearly all pairs of nodes are far apart, which single precision shows; the others are measured in double.
    rough = [tree.vectors.astype(np.float32) for tree in (one, two)]
    slack = _ROUNDING + _SINGLE_ROUNDING * (one.vectors.shape[1] + 2)
    todo = [(np.array([0]), np.array([0]))]
    while todo:
        left, right = todo.pop()
        # Nodes of like radius share one bound, so that a single comparison drops nearly all pairs.
        level = np.ceil(np.log2(np.maximum(two.radius[right], 2.0**-6)))
        for at, step in ((at, step) for step in np.unique(level) for at in range(0, len(left), 512)):
            part, others = left[at : at + 512], right[level == step]
            products = rough[0][one.centre[part]] @ rough[1][two.centre[others]].T
            bound = np.minimum(most + one.radius[part] + two.radius[others].max() + _ROUNDING, 2)
            close = products >= (1 - bound**2 / 2 - slack).astype(np.float32)[:, None]
            rows, columns = np.divmod(np.flatnonzero(close), len(others))
            ends = one.vectors[one.centre[part[rows]]], two.vectors[two.centre[others[columns]]]
            apart = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", *ends)))
            reach = one.radius[part[rows]] + two.radius[others[columns]]
            inside = apart + reach <= most - _ROUNDING
            if inside.any():
                yield part[rows[inside]], others[columns[inside]], np.True_
            near = ~inside & (apart <= most + reach + _ROUNDING)
            rows, columns = rows[near], columns[near]
            for group in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(rows)) + 1):
                if not len(group):
                    continue
                a, found = int(part[rows[group[0]]]), others[columns[group]]
                leaves = two.span[found] == 1
                if one.span[a] == 1 and leaves.any():
                    places = _runs(two.low[found[leaves]], two.high[found[leaves]])
                    own = np.arange(one.low[a], one.high[a])
                    ends = np.nonzero(one.vectors[own] @ two.vectors[places].T >= cosine)
                    if len(ends[0]):
                        yield own[ends[0]], places[ends[1]], np.False_
                    found = found[~leaves]
                if len(found):
                    todo.append((np.array(one.below(a)), np.array([child for b in found.tolist() for child in two.below(b)])))


def _roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Least member of each vertex's component."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def link_blocks(
    first: CoverTree, first_copies: np.ndarray, second: CoverTree | None, second_copies: np.ndarray | None, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Link counts and component roots of the vectors of one tree (``second`` is None) or between two trees.

    Counts include copies, and within a tree each vector itself.  Copies, counts
    and roots follow the order of the trees; roots are places in ``first``
    followed by ``second``.
    """
    alone = second is None
    second = first if alone else second
    copies = [first_copies, first_copies if alone else second_copies]
    totals = [np.concatenate([[0], np.cumsum(c)]) for c in copies]
    added = [np.zeros(len(c) + 1, np.int64) for c in copies]
    offset = 0 if alone else len(first.order)
    edges = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for left, right, whole in _linked_pairs(first, second, cosine):
        if not whole:
            np.add.at(added[0], left, copies[1][right])
            np.add.at(added[0], left + 1, -copies[1][right])
            np.add.at(added[1], right, copies[0][left])
            np.add.at(added[1], right + 1, -copies[0][left])
            edges.append((left, right + offset))
            continue
        ends = ((first, left, second, right), (second, right, first, left))
        for side, (tree, nodes, other, others) in enumerate(ends):
            weight = totals[1 - side][other.high[others]] - totals[1 - side][other.low[others]]
            np.add.at(added[side], tree.low[nodes], weight)
            np.add.at(added[side], tree.high[nodes], -weight)
            run = _runs(tree.low[nodes], tree.high[nodes])
            heads = np.repeat(other.low[others], tree.high[nodes] - tree.low[nodes])
            edges.append((run + offset * side, heads + offset * (1 - side)))
    counts = [np.cumsum(a)[:-1] for a in added]
    size = len(first.order) + (0 if alone else len(second.order))
    root = _roots(size, np.concatenate([a for a, _ in edges]), np.concatenate([b for _, b in edges]))
    return counts[0] if alone else np.concatenate(counts), root


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles; those that are empty, zero or not finite are left out."""
    for batch in batches:
        ids, packed = [], []
        for vec, vector in zip(batch["vec"].to_pylist(), batch["vector"], strict=True):
            if vec is None or not vector.is_valid or not len(vector.values) or vector.values.null_count:
                continue
            values = vector.values.to_numpy().astype(np.float64) + 0.0
            if np.isfinite(values).all() and 0 < float(values @ values) < np.inf:
                ids.append(vec)
                packed.append(values.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["vec", "packed"])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)


_TREE_TYPE = (
    "struct<leader: array<long>, copies: array<long>, points: binary, "
    "centre: array<long>, radius: array<double>, low: array<long>, high: array<long>, span: array<long>>"
)


def _grow_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the vectors of each block by their cover tree, grown once however many blocks it meets."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch["block"][row].values
            tree = CoverTree(_unit(_matrix(block.field("packed"))))
            fields = {name: block.field(name).to_numpy()[tree.order] for name in ("leader", "copies")}
            fields |= {"points": tree.vectors.tobytes()} | {name: getattr(tree, name) for name in CoverTree.FIELDS}
            grown = pa.StructArray.from_arrays([pa.array([value]) for value in fields.values()], list(fields))
            keys = ["length", "cell", "part"]
            yield pa.RecordBatch.from_arrays([*(batch[name].slice(row, 1) for name in keys), grown], [*keys, "block"])


def _read_tree(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, CoverTree]:
    """Leaders, copies and cover tree of a block."""
    fields = {name: block[name].values.to_numpy() for name in ("leader", "copies", *CoverTree.FIELDS)}
    leader, copies = fields.pop("leader"), fields.pop("copies")
    return leader, copies, CoverTree.restored(np.frombuffer(block["points"].as_py(), np.float64).reshape(len(leader), -1), fields)


def _pivots(distinct: DataFrame, count: int) -> dict[int, np.ndarray]:
    """Spread-out vectors of a sample, by vector length: each next one is the farthest from those before."""
    cells = min(MOST_CELLS, -(-count // BLOCK_VECTORS))
    sample = distinct.orderBy(F.xxhash64("packed"), "leader").limit(PIVOT_SAMPLE).select("packed").toArrow()["packed"].to_pylist()
    pivots = {}
    for length in {len(row) for row in sample}:
        vectors = _unit(np.frombuffer(b"".join(row for row in sample if len(row) == length), np.float64).reshape(-1, length // 8))
        chosen, reach = [0], _distances(vectors, vectors[:1])[:, 0]
        while len(chosen) < min(cells, len(vectors)):
            chosen.append(int(reach.argmax()))
            reach = np.minimum(reach, _distances(vectors, vectors[chosen[-1:]])[:, 0])
        pivots[length] = vectors[chosen]
    return pivots


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, cosine: float = 0.9) -> DataFrame:
    """Link all pairs of vectors whose cosine is ``cosine`` or more, computed in double precision.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (least id reachable over links, itself
    included) and ``kept`` (true for that least id).

    Vectors that are NULL, empty or zero, or hold NULL or non-finite numbers,
    link with nothing, as do rows without an id; vectors of different lengths
    don't link with each other.  Rows that repeat an id count as vectors of
    their own.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ids = vectors.select(F.col(id_col).cast("long").alias("vec"), F.col(vector_col).cast("array<double>").alias("vector"))
    packed = written(ids.mapInArrow(_pack, "vec long, packed binary"), "packed-vectors")
    distinct = written(packed.groupBy("packed").agg(F.min("vec").alias("leader"), F.count("*").alias("copies")), "distinct-vectors")
    pivots = spark.sparkContext.broadcast(_pivots(distinct, distinct.count()))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["packed"].to_pylist()
            cells, reach = np.full(len(rows), -1), np.full(len(rows), 4.0)
            lengths = np.array([len(row) for row in rows])
            for length in set(lengths.tolist()):
                own = np.flatnonzero(lengths == length)
                if length in pivots.value:
                    apart = _distances(_unit(_matrix(batch["packed"].take(pa.array(own)))), pivots.value[length])
                    cells[own], reach[own] = apart.argmin(axis=1), apart.min(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lengths), pa.array(cells), pa.array(reach)], [*batch.schema.names, "length", "cell", "reach"]
            )

    placed = written(distinct.mapInArrow(place, "packed binary, leader long, copies long, length long, cell long, reach double"), "placed-vectors")
    cells = placed.groupBy("length", "cell").agg(F.max("reach").alias("reach"), F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts"))
    near = spark.createDataFrame(_near_cells(cells, pivots.value, cosine), "length long, cell long, other_cell long, parts long, other_parts long")
    part, other_part = (F.explode(F.sequence(F.lit(0).cast("long"), F.col(c) - 1)) for c in ("parts", "other_parts"))
    pairs = (
        near.withColumn("part", part)
        .withColumn("other_part", other_part)
        .where("cell < other_cell or (cell = other_cell and part <= other_part)")
        .select("length", "cell", "part", "other_cell", "other_part")
    )
    blocks = (
        placed.join(cells.select("length", "cell", "parts"), ["length", "cell"])
        .withColumn("part", F.pmod(F.xxhash64("leader"), "parts"))
        .groupBy("length", "cell", "part")
        .agg(F.sort_array(F.collect_list(F.struct("leader", "copies", "packed"))).alias("block"))
    )
    blocks = written(blocks.mapInArrow(_grow_trees, f"length long, cell long, part long, block {_TREE_TYPE}"), "vector-trees")
    others = blocks.withColumnsRenamed({"cell": "other_cell", "part": "other_part", "block": "other_block"})
    met = pairs.join(blocks, ["length", "cell", "part"]).join(others, ["length", "other_cell", "other_part"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                same = batch["cell"][row] == batch["other_cell"][row] and batch["part"][row] == batch["other_part"][row]
                leader, copies, tree = _read_tree(batch["block"][row])
                others, other_copies, other_tree = (leader[:0], None, None) if same else _read_tree(batch["other_block"][row])
                counts, roots = link_blocks(tree, copies, other_tree, other_copies, cosine)
                leader = np.concatenate([leader, others])
                linked = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leader[linked]), pa.array(counts[linked]), pa.array(leader[roots[linked]])], ["leader", "links", "root"]
                )

    links = written(met.select("cell", "part", "other_cell", "other_part", "block", "other_block").mapInArrow(link, "leader long, links long, root long"), "vector-links")
    components = connected_components(links, "leader", "root")
    counted = links.groupBy("leader").agg(F.sum("links").alias("links"))
    known = (
        packed.join(distinct.select("packed", "leader"), "packed")
        .join(counted, "leader")
        .join(components, F.col("leader") == F.col("node"), "left")
        .groupBy("vec")
        .agg(F.max(F.col("links") - 1).alias("links"), F.min(F.coalesce("component", "leader")).alias("component"))
    )
    return ids.select("vec").join(known, "vec", "left").select(
        F.col("vec").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec").alias("component_id"),
        F.coalesce(F.col("vec") == F.coalesce("component", "vec"), F.lit(True)).alias("kept"),
    )


def _near_cells(cells: DataFrame, pivots: dict[int, np.ndarray], cosine: float) -> list[tuple[int, int, int, int, int]]:
    """Pairs of cells that may hold linked vectors, by the distance of their pivots and both covering radii."""
    rows, most = cells.collect(), float(np.sqrt(2 - 2 * cosine))
    found = []
    for one in rows:
        for two in rows:
            if one["length"] == two["length"] and one["cell"] <= two["cell"]:
                if one["cell"] >= 0:
                    centres = pivots[one["length"]]
                    apart = _distances(centres[one["cell"]][None, :], centres[two["cell"]][None, :])[0, 0]
                    if apart > most + one["reach"] + two["reach"] + _ROUNDING:
                        continue
                found.append((one["length"], one["cell"], two["cell"], one["parts"], two["parts"]))
    return found


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9 or more."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
