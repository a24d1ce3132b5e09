"""Text quality rules with thresholds that adapt to each language and source.

Fixed cut-offs treat a source of recipes like a source of court rulings.  Here
the measures of all texts feed mergeable quantile sketches per language and
source, whose quartiles say what is usual there; a text far outside is dropped.
A sketch counts values in bins of about 1 % width, so sketches merge by adding
counts and every run gives the same limits.  Everything is built-in DataFrame
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.llm.stages import read_table, written

_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: The adaptive rules: a measure, and the least excess over the upper quartile that counts as unusual.
EXCESS_RULES = {"symbol_share": 0.05, "repeated_share": 0.35, "duplicate_line_share": 0.4}
#: Times the quartile distance that a measure may lie outside of the quartiles.
FENCE = 3.0
#: The limits of a language count like so many texts in those of its sources, and the limits of all texts in a language's.
PRIOR_TEXTS = 20


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that stand in the text twice or more."""

    def covered(windows: Column) -> Column:
        def flags(pairs: Column) -> Column:
            size = F.size(pairs)
            places = F.filter(
                F.sequence(F.lit(0), size - 1),
                lambda i: ((i > 0) & (F.get(pairs, i - 1)["print"] == F.get(pairs, i)["print"]))
                | ((i < size - 1) & (F.get(pairs, i + 1)["print"] == F.get(pairs, i)["print"])),
            )
            return F.sort_array(F.transform(places, lambda i: F.get(pairs, i)["place"]))

        def length(places: Column) -> Column:
            last = F.struct(F.lit(0).cast("long").alias("total"), F.lit(-3).alias("place"))
            return F.aggregate(
                places,
                last,
                lambda seen, place: F.struct(
                    (seen["total"] + F.least(F.lit(3), place - seen["place"])).alias("total"), place.alias("place")
                ),
            )["total"]

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            _let(
                _let(F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("print"), i.alias("place")))), flags),
                length,
            )
        )

    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        )

    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(_let(windows(words), covered))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column by what the rules need to know about each whole text.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; all are 0 for NULL, empty and blank texts.  Words are
    runs without ASCII white space.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = _let(
        words,
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")),
    )
    return docs.select(
        *(F.col(f"`{c}`") for c in docs.columns if c != text_col),
        measured.alias("measured"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
    ).select("*", "measured.*").drop("measured")


def _shares(measures: DataFrame) -> DataFrame:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return measures.withColumns(
        {
            "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
            "repeated_share": F.col("n_repeat_words") / words,
            "duplicate_line_share": F.col("n_dup_lines") / words * 10,
            "word_length": F.col("word_chars") / words,
        }
    )


def _sketches(shares: DataFrame) -> DataFrame:
    """Number of texts by language, source, measure and bin; a measure has some 2,000 bins at most."""
    bins = [
        F.struct(F.lit(m).alias("measure"), F.floor(100 * F.log1p(100 * F.col(m))).alias("bin")) for m in (*EXCESS_RULES, "word_length")
    ]
    return (
        shares.select("rule_lang", "rule_source", F.inline(F.array(*bins)))
        .groupBy("rule_lang", "rule_source", "measure", "bin")
        .agg(F.count("*").alias("texts"))
    )


def _fences(sketches: DataFrame, *keys: str) -> DataFrame:
    """Upper fence of every measure and its number of texts, from the merged sketches of each group of ``keys``."""
    group = Window.partitionBy(*keys, "measure")
    counted = (
        sketches.groupBy(*keys, "measure", "bin")
        .agg(F.sum("texts").alias("texts"))
        .withColumns({"below": F.sum("texts").over(group.orderBy("bin")), "texts": F.sum("texts").over(group)})
        .withColumn("value", F.expm1(F.col("bin") / 100) / 100)
    )
    low, high = (F.min(F.when(4 * F.col("below") >= quarter * F.col("texts"), F.col("value"))) for quarter in (1, 3))
    return counted.groupBy(*keys, "measure").agg((high + FENCE * (high - low)).alias("fence"), F.max("texts").alias("texts"))


def _thresholds(shares: DataFrame) -> DataFrame:
    """Upper limits per language and source; the fewer texts a group has, the more the wider group decides."""
    sketches = written(_sketches(shares), "quality-sketches")
    own = _fences(sketches, "rule_lang", "rule_source")
    by_lang = _fences(sketches, "rule_lang").withColumnsRenamed({"fence": "lang_fence", "texts": "lang_texts"})
    overall = _fences(sketches).select("measure", F.col("fence").alias("all_fence"))

    def blended(fence: str, texts: str, wider: Column) -> Column:
        return (F.col(fence) * F.col(texts) + wider * PRIOR_TEXTS) / (F.col(texts) + PRIOR_TEXTS)

    limit = blended("fence", "texts", blended("lang_fence", "lang_texts", F.col("all_fence")))
    # The fences of all texts are one row for each measure.
    joined = own.join(by_lang, ["rule_lang", "measure"]).join(F.broadcast(overall), "measure").withColumn("limit", limit)
    return joined.groupBy("rule_lang", "rule_source").agg(
        *(F.max(F.when(F.col("measure") == m, F.col("limit"))).alias(f"most_{m}") for m in (*EXCESS_RULES, "word_length"))
    )


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Judge every text by fixed base rules and by what is usual in its language and source.

    Returns one row per input row: the id, the measures of ``text_measures``,
    ``base_failed`` (fewer than 50 words, or more than half of them repeated)
    and ``kept``.  A text that passes the base rules is dropped if its share of
    symbols, repeated words or repeated lines, or its mean word length, lies
    beyond the upper quartile of its language and source by ``FENCE`` quartile
    distances and the least excess.

    NULL languages and sources form groups of their own.  NULL, empty and
    blank texts fail the base rules.
    """
    measures = written(
        text_measures(
            docs.select(
                F.col(id_col).alias("row_doc"),
                F.col(text_col).alias("row_text"),
                F.coalesce(F.concat(F.lit("="), F.col(lang_col)), F.lit("")).alias("rule_lang"),
                F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("rule_source"),
            ),
            "row_text",
        ),
        "text-measures",
    )
    shares = _shares(measures).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    limits = _thresholds(shares.where(~F.col("base_failed")))
    unusual = reduce(
        Column.__or__,
        [F.col(m) > F.col(f"most_{m}") + excess for m, excess in EXCESS_RULES.items()]
        + [F.col("word_length") > F.col("most_word_length") + 1],
    )
    return shares.join(limits, ["rule_lang", "rule_source"], "left").select(
        F.col("row_doc").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~F.coalesce(unusual, F.lit(False))).alias("kept"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))
