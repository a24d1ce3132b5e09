"""Near-duplicate documents: MinHash signatures, banding, verified links and connected components.

The steps, all of them distributed:

1. Each text becomes the set of its word shingles (64-bit fingerprints) and
   a signature of universal-hash minima.
2. Documents with equal sets collapse into one class, led by the least id.
3. Signatures are cut into bands; leaders that agree on a whole band share a
   bucket.  Inside a bucket, signatures decide which leaders may be alike.
4. The may-be-alike graph falls into clusters.  Inside each cluster the full
   shingle sets are compared, which confirms or rejects every link.
5. Confirmed links and classes form the components.

Buckets and clusters of any size are dealt out in blocks, so that a group of
copies holding a third of all documents is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm.components import connected_components
from serieslake.llm.stages import read_table, whole_groups, written
from serieslake.llm.textscan import batch_runs, mix, shingle_sets

#: Signature layout.  A pair at similarity 0.8 shares no band once in 300,000 cases, at 0.85 once in 10**8.
BANDS, ROWS_PER_BAND = 32, 5
_HASHES = BANDS * ROWS_PER_BAND
#: A signature estimate may fall this far below the threshold (five standard deviations at 0.8) before a pair is ruled out.
_ESTIMATE_SLACK = 0.16
#: Leaders of one bucket, and documents and shingles of one cluster, that are compared in one block.
BUCKET_BLOCK = 512
CLUSTER_BLOCK_DOCS, CLUSTER_BLOCK_SHINGLES = 1000, 150_000

_SKETCH_SCHEMA = "row_doc long, n_shingles long, set_high long, set_low long, bands array<long>, signature binary"


def _minima(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Signature rows: for each non-empty set the minimum of every universal hash (a*x + b, upper half)."""
    rng = np.random.default_rng(20)
    factors = rng.integers(0, 1 << 63, _HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 1 << 63, _HASHES, dtype=np.uint64)
    found = np.empty((len(starts) - 1, _HASHES), dtype=np.uint32)
    row = 0
    while row < len(found):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + 16_384, side="right")) - 1)
        values, cuts = sets[starts[row] : starts[end]], starts[row:end] - starts[row]
        for k in range(_HASHES):
            hashed = ((values * factors[k] + shifts[k]) >> np.uint64(32)).astype(np.uint32)
            found[row:end, k] = np.minimum.reduceat(hashed, cuts)
        row = end
    return found


def _sketcher(shingle_words: int):
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_runs(batch, "row_text", 2 << 20):
                sets, starts = shingle_sets(part["row_text"], shingle_words)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                minima = _minima(sets, np.append(starts[:-1][full], starts[-1]))
                banded = minima.reshape(len(full), BANDS, ROWS_PER_BAND).astype(np.uint64)
                keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), BANDS)).copy()
                for k in range(ROWS_PER_BAND):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + banded[:, :, k])
                set_keys = np.zeros((2, len(sizes)), dtype=np.uint64)
                if len(full):
                    cuts = starts[:-1][full]
                    set_keys[0, full] = np.add.reduceat(mix(sets + np.uint64(11)), cuts)
                    set_keys[1, full] = np.add.reduceat(mix(sets + np.uint64(12)), cuts)
                band_offsets = np.zeros(len(sizes) + 1, dtype=np.int32)
                band_offsets[1:] = np.cumsum((sizes > 0) * BANDS)
                small = (minima & np.uint32(0xFF)).astype(np.uint8)
                signatures = np.zeros(len(sizes), dtype=object)
                signatures[:] = b""
                for place, row in enumerate(full.tolist()):
                    signatures[row] = small[place].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        part["row_doc"],
                        pa.array(sizes, pa.int64()),
                        pa.array(set_keys[0].view(np.int64)),
                        pa.array(set_keys[1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(band_offsets), pa.array(keys.ravel().view(np.int64))),
                        pa.array(signatures.tolist(), pa.binary()),
                    ],
                    ["row_doc", "n_shingles", "set_high", "set_low", "bands", "signature"],
                )

    return sketch


def _forest(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean link matrix, the first member of each row's component."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] >= 0:
            continue
        root[start] = start
        edge = np.array([start])
        while len(edge):
            reached = linked[edge].any(axis=0) & (root < 0)
            edge = np.flatnonzero(reached)
            root[edge] = start
    return root


def _edges_out(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    left = np.concatenate([a for a, _ in pairs]) if pairs else np.zeros(0, np.int64)
    right = np.concatenate([b for _, b in pairs]) if pairs else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["left_doc", "right_doc"])


def _signature_links(least_agreement: float):
    """Links between members of a bucket block whose signatures agree well enough."""

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["band_key", "block"]):
            docs, hubs = table["row_doc"].to_numpy(), table["hub"].to_numpy()
            split = table["blocks"].to_numpy() > 1
            signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, _HASHES)
            pairs = []
            for low, high in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=False):
                if high - low == 2:
                    agree = (signatures[low] == signatures[low + 1]).mean()
                    root = np.array([0, 0 if agree >= least_agreement else 1])
                else:
                    members = signatures[low:high]
                    linked = np.empty((len(members), len(members)), dtype=bool)
                    for row in range(len(members)):
                        linked[row] = (members == members[row]).mean(axis=1) >= least_agreement
                    root = _forest(linked)
                own = docs[low:high]
                apart = root != np.arange(len(root))
                pairs.append((own[apart], own[root[apart]]))
                if split[low]:
                    heads = own[~apart]
                    pairs.append((heads, hubs[low : low + len(heads)]))
            yield _edges_out(pairs)

    return link


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, summed over slices of the shared shingles."""
    sizes = [len(x) for x in sets]
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    fresh = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    total = np.zeros((len(sets), len(sets)), dtype=np.float64)
    if len(column):
        column = np.cumsum(np.concatenate([[0], np.diff(column) > 0]))
        for first in range(0, int(column[-1]) + 1, 4096):
            low, high = np.searchsorted(column, [first, first + 4096])
            present = np.zeros((len(sets), int(column[high - 1]) - first + 1), dtype=np.float32)
            present[owner[low:high], column[low:high] - first] = 1
            total += present @ present.T
    total[np.diag_indices(len(sets))] = sizes
    return total


def _confirmed_links(shingle_words: int, percent: int):
    """Links between documents of a cluster block pair that hold on their full shingle sets."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["cluster", "first_block", "second_block"], target_bytes=2 << 20):
            docs = table["row_doc"].to_numpy()
            sets, cuts = shingle_sets(table["row_text"], shingle_words)
            pairs = []
            for low, high in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=False):
                if high - low < 2:
                    continue
                common = _intersections([sets[cuts[i] : cuts[i + 1]] for i in range(low, high)])
                sizes = np.diagonal(common)
                root = _forest(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))
                apart = root != np.arange(len(root))
                own = docs[low:high]
                pairs.append((own[apart], own[root[apart]]))
            yield _edges_out(pairs)

    return confirm


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` % or more.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text
    with fewer than ``shingle_words`` words counts as one shingle.  Returns one
    row per input row: the id, ``n_shingles``, ``component_id`` (the least id
    reachable over links, itself included) and ``kept`` (true for that least
    id).

    Texts that are NULL, empty or blank have no shingles, link with nothing
    and are kept.  Rows without an id are returned with NULL ``component_id``
    and are kept.  Rows that repeat an id are one document: links of any of
    their texts count for it.  Other columns are ignored.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("row_doc"), F.col(text_col).alias("row_text"))
    sketches = written(plain.mapInArrow(_sketcher(shingle_words), _SKETCH_SCHEMA), "sketches")

    usable = sketches.where("n_shingles > 0 and row_doc is not null")
    classes = usable.groupBy("set_high", "set_low").agg(F.min("row_doc").alias("leader"))
    same_set = usable.join(classes, ["set_high", "set_low"]).select(
        "row_doc", "leader", "n_shingles", "bands", "signature"
    )
    copies = same_set.where("row_doc > leader").select(F.col("row_doc").alias("left_doc"), F.col("leader").alias("right_doc"))
    leaders = same_set.where("row_doc = leader")

    entries = leaders.select("row_doc", F.explode("bands").alias("band_key"))
    buckets = entries.groupBy("band_key").agg(F.min("row_doc").alias("hub"), F.count("*").alias("members")).where("members > 1")
    members = (
        entries.join(buckets, "band_key")
        .join(leaders.select("row_doc", "signature"), "row_doc")
        .withColumn("blocks", F.ceil(F.col("members") / BUCKET_BLOCK))
        .withColumn("block", F.pmod(F.xxhash64("row_doc"), "blocks"))
        .select("band_key", "block", "blocks", "hub", "row_doc", "signature")
        .repartition("band_key", "block")
        .sortWithinPartitions("band_key", "block", "row_doc")
    )
    edge_schema = "left_doc long, right_doc long"
    alike = members.mapInArrow(_signature_links(percent / 100 - _ESTIMATE_SLACK), edge_schema)
    clusters = connected_components(alike, "left_doc", "right_doc").select(
        F.col("node").alias("row_doc"), F.col("component").alias("cluster")
    )
    sized = clusters.join(leaders.select("row_doc", "n_shingles"), "row_doc")
    blocks = sized.groupBy("cluster").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / CLUSTER_BLOCK_SHINGLES, F.count("*") / CLUSTER_BLOCK_DOCS)).alias("blocks")
    )
    dealt = (
        clusters.join(blocks, "cluster")
        .withColumn("own_block", F.pmod(F.xxhash64("row_doc"), "blocks"))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .where("blocks = 1 or own_block <> other_block")
        .select(
            "row_doc",
            "cluster",
            F.least("own_block", "other_block").alias("first_block"),
            F.greatest("own_block", "other_block").alias("second_block"),
        )
    )
    confirmed = (
        dealt.join(plain, "row_doc")
        .repartition("cluster", "first_block", "second_block")
        .sortWithinPartitions("cluster", "first_block", "second_block", "row_doc")
        .mapInArrow(_confirmed_links(shingle_words, percent), edge_schema)
    )
    components = connected_components(confirmed.unionAll(copies), "left_doc", "right_doc")
    return (
        sketches.select("row_doc", "n_shingles")
        .join(components, F.col("row_doc") == F.col("node"), "left")
        .select(
            F.col("row_doc").alias(id_col),
            "n_shingles",
            F.coalesce("component", "row_doc").alias("component_id"),
            F.coalesce(F.col("row_doc") == F.coalesce("component", "row_doc"), F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep one row of each near-duplicate group, one with the least id; all columns stay.

    Takes the options of ``near_duplicates``.  Rows are compared by their texts
    alone: rows that repeat an id but differ in text all stay, and so do rows
    without an id.
    """
    keyed = written(docs.withColumn("near_row", F.monotonically_increasing_id()), "documents-to-compare")
    named = keyed.where(F.col(id_col).isNotNull())
    groups = near_duplicates(named, "near_row", text_col, **options).select("near_row", F.col("component_id").alias("near_group"))
    first = F.min(F.struct(F.col(id_col), F.col("near_row")))["near_row"]
    kept = named.select("near_row", id_col).join(groups, "near_row").groupBy("near_group").agg(first.alias("near_row"))
    return named.join(kept, "near_row", "left_semi").unionByName(keyed.where(F.col(id_col).isNull())).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on three-word shingles at a similarity of 85 %."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
