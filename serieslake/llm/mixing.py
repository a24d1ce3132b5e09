"""Mixing sources to target weights.

The words of each source form one stream, packed into blocks of a fixed length.
Each source gets as many slots as its target needs; each slot is thrown into one
of the output shards, so the counts of a source over the shards are a
multinomial draw while its total stays exact.  The slots walk through the
source's blocks in a pseudorandom order, as often as it takes, and the blocks
are joined by their index.  Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.llm.stages import read_table, written

_WORD = r"[^\x20\x09-\x0D]+"

#: Words per block, and slots per output shard on average.
BLOCK_WORDS = 64
SHARD_SLOTS = 4096
#: No source gives more than this many times its own size.
MOST_REPEATS = 3
#: Parts in which a source's stream is laid out, so that no task orders a whole source.
STREAM_PARTS = 4096
_ROUNDS = 12


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source should give: columns ``source``, ``source_size``, ``target``, ``source_no``.

    ``sizes`` has one row per source.  Sources in code-point order, NULL last,
    weigh 1, 2, 3, 1, 2, ... and share the size of all.  A target stops at
    ``MOST_REPEATS`` times the source's size and the rest is shared among the
    others by weight: the level that fills all sources up is found by going
    through them from the first to reach its limit to the last.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    placed = sizes.withColumn("source_no", F.row_number().over(in_order).cast("long")).withColumn(
        "weight", ((F.col("source_no") - 1) % 3 + 1).cast("double")
    )
    limit = F.col("source_size") * MOST_REPEATS
    by_limit = Window.orderBy(limit / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    filled = placed.withColumn("level", (F.sum("source_size").over(everything) - before) / left).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("weight") <= limit, F.struct(limit / F.col("weight"), "source_no", "level"))).over(everything)["level"]
    )
    return filled.select(
        "source", "source_size", F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target"), "source_no"
    )


def _shuffled(index: Column, count: Column, source: Column) -> Column:
    """A pseudorandom permutation of 0 .. count-1: in each round, each index and its mirror swap places or don't."""

    def swap(place: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(source, turn), count) - place, count)
        swapped = F.xxhash64(source, turn, F.greatest(place, mirror)) % 2 == 0
        return F.when(swapped, mirror).otherwise(place)

    return F.aggregate(F.array(*(F.lit(turn) for turn in range(_ROUNDS))), index, swap)


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per block that the mix takes: ``source_no``, ``block``, ``pass``, ``shard``.

    Slots are counted in blocks of the source's own mean length, as its last or
    only block may be short.  Every source with words gets at least one.
    """
    plan = targets.where("source_size > 0").select(
        "source_no",
        F.ceil(F.col("source_size") / block_words).alias("blocks"),
        F.greatest(F.lit(1), F.round(F.col("target") / F.col("source_size") * F.ceil(F.col("source_size") / block_words)))
        .cast("long")
        .alias("slots"),
        F.greatest(F.lit(1), F.ceil(F.sum("target").over(Window.partitionBy()) / block_words / SHARD_SLOTS)).alias("shards"),
    )
    runs = plan.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / 10_000))))
    # A fixed number of tasks, because the few rows here turn into very many.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = runs.repartition(tasks, "source_no", "run").select(
        "source_no",
        "blocks",
        "shards",
        F.explode(
            F.sequence(F.col("run") * 10_000, F.least(F.col("run") * 10_000 + 9_999, F.col("slots") - 1))
        ).alias("slot"),
    )
    return slots.select(
        "source_no",
        _shuffled(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("source_no")).alias("block"),
        F.floor(F.col("slot") / F.col("blocks")).alias("pass"),
        F.pmod(F.xxhash64("source_no", "slot", F.lit("shard")), "shards").alias("shard"),
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    *,
    block_words: int = BLOCK_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Mix documents so that each source gives its target number of words.

    Returns two tables.  The first has one row per input row: ``row_key``, the
    id, ``source``, ``size`` (words), ``source_size`` and ``target``.  The
    second has one row per run of words taken from a document: ``row_key``,
    ``from_word`` (from 0), ``words``, ``pass`` and ``shard``.

    NULL, empty and blank texts have size 0 and are never taken; a NULL source
    is a source of its own.  The draw depends on the ids and texts alone, so
    reruns agree; rows that repeat an id are separate rows.
    """
    sized = written(
        docs.select(
            F.monotonically_increasing_id().alias("row_key"),
            F.col(id_col).alias("row_doc"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
            F.pmod(F.xxhash64(F.col(id_col)), F.lit(STREAM_PARTS)).alias("part"),
        ),
        "document-sizes",
    )
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = written(source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))), "source-targets")
    earlier_parts = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "source", "part", F.coalesce(F.sum("part_size").over(earlier_parts), F.lit(0)).alias("part_start")
    )

    def with_source(left: DataFrame, right: DataFrame, *also: str) -> DataFrame:
        right = right.withColumnsRenamed({c: f"other_{c}" for c in ("source", *also)})
        same = [F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in ("source", *also)]
        return left.join(right, same).drop(*(f"other_{c}" for c in ("source", *also)))

    earlier_docs = (
        Window.partitionBy("source", "part").orderBy("row_doc", "size", "row_key").rowsBetween(Window.unboundedPreceding, -1)
    )
    streamed = sized.where("size > 0").withColumn("inner_start", F.coalesce(F.sum("size").over(earlier_docs), F.lit(0)))
    streamed = with_source(with_source(streamed, offsets, "part"), targets.select("source", "source_no")).withColumn(
        "start", F.col("part_start") + F.col("inner_start")
    )
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = streamed.select("row_key", "source_no", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    low = F.greatest(F.col("start"), F.col("block") * block_words)
    high = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    # Spark can't foresee how many slots there are and would broadcast them.
    taken = pieces.join(draw_slots(targets, block_words).hint("merge"), ["source_no", "block"]).select(
        "row_key", (low - F.col("start")).alias("from_word"), (high - low).alias("words"), "pass", "shard"
    )
    return with_source(sized.drop("part"), targets.drop("source_no")), taken


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix as documents: each row holds running text that one pass takes of a document.

    Where a pass leaves out a part of a document, the text before and the text
    after it are rows of their own, so no row joins words that are apart in the
    document.  A document of a source that is taken twice gives at least two
    rows.  All columns are those of ``docs``; documents that the mix doesn't
    take are absent.
    """
    keyed = written(docs.withColumn("mix_row", F.monotonically_increasing_id()), "documents-to-mix")
    sizes, taken = mix_sources(keyed.select("mix_row", text_col, source_col), "mix_row", text_col, source_col)
    runs = (
        taken.join(sizes.select("row_key", F.col("row_doc").alias("mix_row")), "row_key")
        .groupBy("mix_row", "pass")
        .agg(F.sort_array(F.collect_list(F.struct("from_word", (F.col("from_word") + F.col("words")).alias("to_word")))).alias("mix_runs"))
    )
    opening = F.filter("mix_runs", lambda run, at: ~F.get("mix_runs", at - 1)["to_word"].eqNullSafe(run["from_word"]))
    closing = F.filter("mix_runs", lambda run, at: ~F.get("mix_runs", at + 1)["from_word"].eqNullSafe(run["to_word"]))
    stretches = F.zip_with(opening, closing, lambda a, b: F.struct(a["from_word"], b["to_word"]))
    runs = runs.withColumn("mix_runs", stretches)
    words = F.regexp_extract_all(F.col(text_col), F.lit(_WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    texts = F.transform(
        F.array(words),
        lambda w: F.transform(
            "mix_runs",
            lambda run: F.array_join(F.slice(w, (run["from_word"] + 1).cast("int"), (run["to_word"] - run["from_word"]).cast("int")), ""),
        ),
    )[0]
    mixed = keyed.join(runs, "mix_row").withColumn(text_col, F.explode(texts)).withColumn(text_col, F.rtrim(text_col))
    return mixed.select(*(F.col(f"`{c}`") for c in docs.columns))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    sizes, taken = mix_sources(read_table(spark, data_dir, "documents"))
    totals = taken.groupBy("row_key").agg(F.sum("words").alias("taken"))
    return sizes.join(totals, "row_key", "left").select(
        F.col("row_doc").alias("doc_id"),
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
    )
