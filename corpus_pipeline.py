"""From raw documents to training tokens: filter, deduplicate, redact, mix and tokenise.

Each stage takes the documents that the one before it kept, as a written table,
and returns documents with the same columns; the last one adds the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm.mixing import mixed_documents
from serieslake.llm.near_duplicates import drop_near_duplicates
from serieslake.llm.personal_data import redact_personal_data
from serieslake.llm.sentence_pieces import decode_pieces, default_model, encode_pieces
from serieslake.llm.stages import read_table, written
from serieslake.llm.toxicity import fit_toxicity, score_toxicity


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels scores below one half."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: five-word shingles, similarity of 80 % or more."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _with_length(redact_personal_data(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often and as far as the mix of sources takes them."""
    return _with_length(mixed_documents(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their piece ids and the text that these decode to."""
    return decode_pieces(encode_pieces(docs, default_model()), default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact),
    ("source_mix", mix),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
