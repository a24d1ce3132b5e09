"""Merkle manifest of a table: one root for all rows, and for every row a proof that it belongs to it.

Rows are the leaves.  The rows of each group (a source, say) form a tree whose
nodes are digests of up to ``fan_out`` consecutive nodes below; the groups'
roots form one more tree on top.  A row's proof lists the digests that stood
beside it on every level, so anyone who has the row, its proof and the root
can check the row without the rest of the table.

Proofs are found by pointer jumping.  Each node starts with a pointer to its
parent and the segment of siblings in between.  A self-join then replaces the
pointer by its target's pointer and appends the target's segment, which doubles
the distance, so that all nodes reach the root after a number of joins that is
logarithmic in the height of the tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.llm.stages import read_table, written

_TOP = -1  # Number of the tree over the groups' roots; group trees have numbers from 0.


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the given values as lower-case hex, each framed by its length so that no two rows look alike.

    A NULL enters as ``-``, anything else as its text after its size in UTF-8 bytes and a colon.
    """

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(framed(F.col(c) if isinstance(c, str) else c) for c in columns)), 256)


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Number the rows of each group from 0 in ``order``, and the groups in their order.

    Adds ``tree`` (grows from group to group), ``pos`` and ``size`` (rows of the
    group).  Rows are dealt by range, so a large group spreads over many tasks;
    only the row count of each group and range is summed up.
    """
    keys = [group, *order]
    placed = written(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()),
        "ordered-rows",
    ).withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy(F.col(group).alias("part_group"), F.col("part").alias("of_part")).agg(
        F.min("place").alias("first"), F.count("*").alias("rows")
    )
    whole = Window.partitionBy("part_group")
    earlier = whole.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "part_group", "of_part",
        F.min("first").over(whole).alias("tree"),
        F.sum("rows").over(whole).alias("size"),
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
    )
    found = placed.join(parts, F.col(group).eqNullSafe(F.col("part_group")) & (F.col("part") == F.col("of_part")))
    return found.select(*rows.columns, "tree", (F.col("place") + F.col("shift")).alias("pos"), "size")


def _runs(nodes: DataFrame, fan_out: int, *carried: str) -> DataFrame:
    """Runs of ``fan_out`` consecutive nodes with the digest of each run."""
    member = F.struct("pos", "digest", *carried)
    runs = nodes.groupBy("tree", "size", F.expr(f"pos div {fan_out}").alias("run")).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    return runs.withColumn("digest", F.sha2(F.array_join("members.digest", ""), 256))


def _beside(members: Column, at: Column) -> Column:
    """The digests before and after place ``at`` of a run."""
    digests = members["digest"]
    return F.struct(
        F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"),
        F.array_join(F.slice(digests, at + 2, F.size(digests)), "").alias("after"),
    )


def _climb(nodes: DataFrame, fan_out: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """Build trees over ``nodes`` (node, tree, pos, size, digest).

    Returns the links from every node to its parent and the root of each tree.
    """
    links = nodes.select(
        "node", F.lit("").alias("up"), F.lit(0).alias("level"), "digest", F.struct(F.lit("").alias("before"), F.lit("").alias("after")).alias("step")
    ).where("false")
    roots = [nodes.where("size = 1")]
    for level in range(1, levels + 1):
        runs = written(_runs(nodes.where("size > 1"), fan_out, "node"), "manifest-level")
        runs = runs.withColumn("up", F.concat_ws("/", "tree", F.lit(level), "run"))
        below = runs.select("up", "members", F.posexplode("members").alias("at", "member"))
        links = links.unionByName(
            below.select("member.node", "up", F.lit(level - 1).alias("level"), "member.digest", _beside(F.col("members"), F.col("at")).alias("step"))
        )
        nodes = runs.select(
            F.col("up").alias("node"), "tree", F.col("run").alias("pos"), F.ceil(F.col("size") / fan_out).alias("size"), "digest"
        )
        roots.append(nodes.where("size = 1"))
    return links, reduce(DataFrame.unionByName, roots)


def _levels(most: int | None, fan_out: int) -> int:
    """Levels above ``most`` nodes."""
    levels, most = 0, most or 0
    while most > 1:
        levels, most = levels + 1, -(-most // fan_out)
    return levels


def _paths_to_root(links: DataFrame, levels: int) -> DataFrame:
    """Follow the links of every node to the root by pointer jumping: ``node``, ``subroot`` and ``steps``.

    After each join a pointer spans twice the distance.  Its target then lies at
    least that many levels above the lowest nodes, so the joined side shrinks as
    more and more pointers share a target, and is soon small enough for adaptive
    execution to broadcast it.
    """
    paths = written(links, "manifest-links")
    reach = 1
    while reach < levels:
        targets = paths.where(F.col("level") >= reach).select(
            F.col("node").alias("target"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("subroot").alias("above")
        )
        open_ends = paths.where("up is not null").join(targets, F.col("up") == F.col("target"), "left")
        jumped = open_ends.select(
            "node", F.col("next").alias("up"), "level",
            F.coalesce("subroot", "above").alias("subroot"),
            F.concat("steps", F.coalesce("more", F.array().cast(paths.schema["steps"].dataType))).alias("steps"),
        )
        paths = written(jumped.unionByName(paths.where("up is null")), "manifest-jumps")
        reach *= 2
    return paths.select("node", "subroot", "steps")


def merkle_proofs(rows: DataFrame, id_col: str, group_col: str, digest_col: str, *, fan_out: int = 16) -> DataFrame:
    """Add to each row its group's root, the root of all rows and the proof that leads there.

    ``digest_col`` holds the rows' digests as hex text.  Within a group rows
    stand in the order of ``id_col``; groups stand in their own order.  NULL
    comes first in both and is a group like any other; rows that repeat an id
    are leaves of their own, in the order of their digests.  While a level has
    several nodes, every ``fan_out`` consecutive ones (fewer at the end) are
    replaced by the digest of their digests.

    The new columns ``subroot``, ``root`` and ``path`` replace those of the same
    names.  ``path`` lists, from the row upwards, the digests ``before`` and
    ``after`` the own one, each joined to one text.  A table without rows gives
    no rows.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "path")]
    leaves = rows.select(
        F.col(group_col).alias("leaf_group"), F.col(id_col).alias("leaf_id"), F.col(digest_col).alias("digest"), F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row")
    )
    numbered = _numbered(written(leaves, "leaf-digests"), "leaf_group", ["leaf_id", "digest"])
    runs = _runs(numbered, fan_out, "row").withColumn("node", F.concat_ws("/", "tree", F.lit(0), "run"))
    # A group with one row has that row's digest as its root.
    runs = written(runs.withColumn("digest", F.when(F.col("size") == 1, F.col("members")[0]["digest"]).otherwise(F.col("digest"))), "leaf-runs")
    bases = runs.select("node", "tree", F.col("run").alias("pos"), F.ceil(F.col("size") / fan_out).alias("size"), "digest")
    levels = _levels(bases.agg(F.max("size")).first()[0], fan_out)
    links, subroots = _climb(bases, fan_out, levels)

    groups = _numbered(subroots.select("node", "digest", F.lit(_TOP).alias("top"), F.col("tree").alias("group")), "top", ["group"])
    groups = written(groups.select("node", F.lit(_TOP).cast("long").alias("tree"), "pos", "size", "digest"), "group-roots")
    top_levels = _levels(groups.count(), fan_out)
    top_links, roots = _climb(groups, fan_out, top_levels)
    root = roots.first()
    if root is None:
        root = {"node": None, "digest": None}

    no_subroot = F.lit(None).cast("string")
    above = F.when(F.col("up").startswith(f"{_TOP}/"), F.lit(levels + top_levels)).otherwise(F.col("level"))
    everything = links.withColumn("subroot", no_subroot).unionByName(top_links.withColumn("subroot", F.col("digest")))
    paths = _paths_to_root(
        everything.select(
            "node", F.when(F.col("up") != F.lit(root["node"]), F.col("up")).alias("up"), above.alias("level"), "subroot", F.array("step").alias("steps")
        ),
        levels + top_levels,
    )
    found = runs.join(paths.withColumnRenamed("node", "from_node"), F.col("node") == F.col("from_node"), "left")
    upper = F.coalesce("steps", F.array().cast(paths.schema["steps"].dataType))
    each = found.select(
        "members", "size", upper.alias("upper"), F.coalesce("subroot", F.lit(root["digest"])).alias("subroot"), F.posexplode("members").alias("at", "member")
    )
    own = F.when(F.col("size") > 1, F.array(_beside(F.col("members"), F.col("at")))).otherwise(F.array().cast(paths.schema["steps"].dataType))
    return each.select("member.row.*", "subroot", F.lit(root["digest"]).alias("root"), F.concat(own, "upper").alias("path"))


def proof_digest(path: Column | str) -> Column:
    """SHA-256 over the digests of a proof, from the row upwards and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_root(digest: Column | str, path: Column | str) -> Column:
    """The root that a row's digest and its proof lead to."""
    first = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, first, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def verified_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents by source, and a check of it against a copy that changed in part.

    In the copy, every document whose id has a checksum divisible by 5 is lower-cased (A to Z); its
    proof holds only if that left the text as it was.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = ("doc_id", "source", "lang", "n_chars")
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    digests = docs.select(
        "doc_id", "source", row_digest(*fields, "text").alias("leaf"), F.when(changed, row_digest(*fields, lowered)).alias("changed_leaf")
    )
    proofs = merkle_proofs(digests, "doc_id", "source", "leaf")
    checked = proofs.select(
        "doc_id", "leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"),
        folded_root(F.coalesce("changed_leaf", "leaf"), "path").alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
