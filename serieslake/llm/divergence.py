"""How far the sources of a language differ in the words they use.

1. Texts are split into terms with Arrow kernels: ASCII lower-casing, a split
   at everything that is no term, dictionary encoding and hash aggregation.  A
   task adds up the counts of its batches before it hands them on.
2. Spark merges the partial counts and keeps the terms that enough documents
   of a language have.
3. The kept counts are dealt to shards by language and term.  A shard is a
   matrix of sources by terms; it adds up the divergences of all its source
   pairs at once, and Spark sums them over the shards.

All arithmetic is exact, on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.llm.stages import read_table, whole_groups, written
from serieslake.llm.textscan import text_runs

#: What separates terms: a term is a run of A-Z, a-z and characters beyond ASCII.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares are whole multiples of one in so many.
SHARE_UNIT = 1_000_000_000
#: Cells (sources times terms) of a shard, and rows of partial counts that a task gathers before it hands them on.
SHARD_CELLS, PARTIAL_ROWS = 1 << 20, 1 << 19

_KEYS = ["lang", "source", "term"]


def term_counts(lang: pa.Array, source: pa.Array, text: pa.Array) -> pa.Table:
    """Occurrences and documents of every term by language and source; an empty term stands for the group itself."""
    terms = pc.split_pattern_regex(pc.ascii_lower(text), SEPARATORS)
    encoded = pc.list_flatten(terms).dictionary_encode()
    rows = pa.table({"doc": pc.list_parent_indices(terms), "code": encoded.indices})
    in_doc = rows.group_by(["doc", "code"]).aggregate([([], "count_all")])
    found = pa.table(
        {
            "lang": lang.take(in_doc["doc"].combine_chunks()),
            "source": source.take(in_doc["doc"].combine_chunks()),
            "code": in_doc["code"],
            "n": in_doc["count_all"],
        }
    )
    by_group = found.group_by(["lang", "source", "code"]).aggregate([("n", "sum"), ([], "count_all")])
    counts = pa.table(
        {
            "lang": by_group["lang"],
            "source": by_group["source"],
            "term": encoded.dictionary.take(by_group["code"].combine_chunks()),
            "n": by_group["n_sum"],
            "docs": by_group["count_all"],
        }
    ).filter(pc.field("term") != "")
    groups = pa.table({"lang": lang, "source": source}).group_by(["lang", "source"]).aggregate([])
    nothing = pa.array(np.zeros(groups.num_rows, np.int64))
    return pa.concat_tables([counts, groups.append_column("term", pa.array([""] * groups.num_rows, pa.string())).append_column("n", nothing).append_column("docs", nothing)])


def _merged(parts: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(parts).group_by(_KEYS).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.rename_columns([*_KEYS, "n", "docs"])


def _partial_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        at = 0
        for run in text_runs(batch["text"], 4 << 20):
            held.append(term_counts(batch["lang"].slice(at, len(run)), batch["source"].slice(at, len(run)), run))
            at += len(run)
            if sum(part.num_rows for part in held) > PARTIAL_ROWS:
                held = [_merged(held)]
                if held[0].num_rows > PARTIAL_ROWS // 2:
                    yield from held[0].to_batches(max_chunksize=1 << 16)
                    held = []
    if held:
        yield from _merged(held).to_batches(max_chunksize=1 << 16)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(SHARE_UNIT * (counts + 1) / totals)`` by long division, which can't overflow for totals below 9e15."""
    left, share = counts + 1, np.zeros(np.broadcast(counts, totals).shape, np.int64)
    for _ in range(3):
        left = left * 1000
        share = share * 1000 + left // totals
        left = left % totals
    return share + 1


def pair_divergences(share: np.ndarray) -> np.ndarray:
    """For a matrix of shares (sources by terms), the sum over terms of ``floor((p - q)^2 / q)`` for all ordered pairs."""
    found = np.zeros((len(share), len(share)), np.int64)
    at_once = max(1, SHARD_CELLS // max(1, share.shape[1]))
    for row, own in enumerate(share):
        for at in range(0, len(share), at_once):
            other = share[at : at + at_once]
            found[row, at : at + at_once] = ((own - other) ** 2 // other).sum(axis=1)
    return found


def _shard_divergences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial divergences of all source pairs of each shard, which holds one row per source before those of its terms."""
    for table, starts in whole_groups(batches, ["lang_key", "shard"]):
        for low, high in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            rows = table.slice(low, high - low)
            heads = rows.filter(pc.field("term") == "")
            sources = heads["source"].combine_chunks()
            totals = heads["total"].to_numpy()
            cells = rows.filter(pc.field("term") != "")
            codes = cells["term"].combine_chunks().dictionary_encode()
            counts = np.zeros((len(sources), len(codes.dictionary)), np.int64)
            counts[pc.index_in(cells["source"], sources).to_numpy(), codes.indices.to_numpy()] = cells["n"].to_numpy()
            found = pair_divergences(shares(counts, totals[:, None]))
            left, right = np.nonzero(~np.eye(len(sources), dtype=bool))
            lang = pa.array([rows["lang"][0].as_py()] * len(left), pa.string())
            yield pa.RecordBatch.from_arrays(
                [lang, sources.take(pa.array(left)), sources.take(pa.array(right)), pa.array(found[left, right])], ["lang", "source", "item", "value"]
            )


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", *, least_docs: int = 3, top_terms: int = 200
) -> DataFrame:
    """Divergence of every source from each other source of its language, and the terms that set it apart.

    Terms are runs of letters (A-Z lower-cased) and characters beyond ASCII; a
    language keeps those in at least ``least_docs`` of its documents.  A term's
    share of a source is smoothed by one occurrence and rounded down to a
    multiple of one in ``SHARE_UNIT``, plus one.  The divergence of share p from
    share q is ``(p - q)^2 / q``, rounded down.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair`` the item
    is another source and the value sums over all kept terms, 0 if there are
    none.  In part ``term`` the item is a term that the source uses more than its
    language does; only the ``top_terms`` highest are listed.  Ranks go by value,
    then by item.

    NULL texts, languages and sources count as empty ones, and a document without
    terms still makes its source occur.  Repeated rows are documents of their
    own.  Other columns are ignored; a table without rows gives no rows.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    partial = texts.mapInArrow(_partial_counts, "lang string, source string, term string, n long, docs long")
    counts = partial.groupBy(*_KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    counts = counts.select(
        *_KEYS, "n", F.sum("n").over(of_term).alias("lang_n"), F.sum("docs").over(of_term).alias("lang_docs"),
        (F.col("source") == F.min("source").over(of_term)).cast("long").alias("leads"),
    )
    kept = written(counts.where((F.col("term") == "") | (F.col("lang_docs") >= least_docs)), "kept-terms")
    terms = kept.where("term <> ''")

    # One row per source: what the counts of its terms, and of its language's, are divided by.
    vocabulary = terms.groupBy(F.col("lang").alias("of_lang")).agg(F.sum("leads").alias("terms"), F.sum("n").alias("lang_n"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    rivals = sizes.groupBy(F.col("lang").alias("for_lang")).agg(F.count("*").alias("sources"))
    none = F.lit(0)
    totals = written(
        sizes.join(vocabulary, F.col("lang") == F.col("of_lang"), "left")
        .join(rivals, F.col("lang") == F.col("for_lang"))
        .select(
            "lang", "source",
            (F.col("n") + F.coalesce("terms", none)).alias("total"),
            (F.coalesce("lang_n", none) + F.coalesce("terms", none)).alias("lang_total"),
            F.ceil((F.coalesce("terms", none) * F.col("sources") + 1) / SHARD_CELLS).alias("shards"),
        ),
        "source-totals",
    )

    heads = totals.select("lang", "source", F.lit("").alias("term"), F.lit(0).cast("long").alias("n"), "total", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"))
    counted = terms.join(totals, ["lang", "source"])
    cells = counted.select("lang", "source", "term", "n", "total", F.pmod(F.xxhash64("term"), "shards").alias("shard"))
    pairs = (
        heads.unionByName(cells)
        .withColumn("lang_key", F.xxhash64("lang"))
        .repartition("lang_key", "shard")
        .sortWithinPartitions("lang_key", "shard")
        .mapInArrow(_shard_divergences, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )

    def share(count: str, total: str):
        return F.expr(f"1 + (cast({SHARE_UNIT} as decimal(38, 0)) * ({count} + 1)) div {total}")

    marked = counted.select("lang", "source", F.col("term").alias("item"), share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q"))
    telling = marked.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return (
        _ranked(pairs).withColumn("part", F.lit("pair")).select(*columns)
        .unionByName(_ranked(telling).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(*columns))
    )


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between the sources of all documents, by language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
