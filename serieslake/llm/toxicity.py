"""Toxicity scores from confirmed toxic examples and unlabelled text.

Confirmed toxic documents are known; of the rest nobody can say that they are
clean.  A classifier trained on "toxic against the rest" would learn to call
unfound toxic text clean.  Non-negative positive-unlabelled learning avoids
that: the share of toxic text (the class prior) corrects the risk of calling
unlabelled text toxic, and the corrected part of the risk is never allowed to
fall below zero, which keeps a flexible model from overfitting.

The model is a linear one over hashed words, trained with numpy on the driver
from a bounded sample of documents; scoring runs over all texts in Arrow
batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm.stages import read_table
from serieslake.llm.textscan import Fingerprints, mix, text_runs, utf8_column

#: Hashed feature space.
FEATURE_BITS = 20
#: A feature counts if it stands in so many texts of the toxic sample and its shares in both samples differ by so many standard errors.
LEAST_TEXTS, LEAST_DEVIATION = 5, 6
#: Where toxic text is rare, its share counts this many times in the risk, up to the given prior, so that fewer toxic texts are missed.
RARE_WEIGHT, RARE_PRIOR = 2, 1 / 3
#: Besides each word, its beginnings of these lengths (in bytes) are features, which gathers inflected forms.
STEM_BYTES = (4, 5, 6)

#: Text whose words are hashed at once, which needs about 200 times its memory.
_SCAN_BYTES = 1 << 18

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = True


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashed words and word beginnings of each text, as one array and row offsets.

    Words are runs of letters; upper and lower case of A-Z are the same.
    """
    data, offsets = utf8_column(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _LETTER[data]
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    opens[cuts] = closes[cuts] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    prints = Fingerprints(data, ignore_case=True)
    found, rows = [prints.of(starts, ends)], [np.searchsorted(offsets, starts, side="right") - 1]
    for size in STEM_BYTES:
        longer = ends - starts > size
        found.append(mix(prints.of(starts[longer], starts[longer] + size) + np.uint64(size)))
        rows.append(rows[0][longer])
    words, row = (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(rows)
    keyed = np.unique((row << FEATURE_BITS) | words)
    return keyed & ((1 << FEATURE_BITS) - 1), np.searchsorted(keyed >> FEATURE_BITS, np.arange(len(offsets)))


def _features_by_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """What ``word_features`` gives, with little text hashed at once."""
    parts = [word_features(run) for run in text_runs(column, _SCAN_BYTES)]
    ends = np.cumsum([len(features) for features, _ in parts])
    starts = [part[1:] + end - len(features) for (features, part), end in zip(parts, ends, strict=True)]
    return np.concatenate([np.zeros(0, np.int64), *(features for features, _ in parts)]), np.concatenate([np.zeros(1, np.int64), *starts])


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features])])
        return 1 / (1 + np.exp(-np.clip(sums[starts[1:]] - sums[starts[:-1]] + self.bias, -30, 30)))


def _rows(features: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of the chosen rows, and which of them each belongs to."""
    sizes = starts[rows + 1] - starts[rows]
    place = np.repeat(np.arange(len(rows)), sizes)
    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return features[starts[rows][place] + inner], place


def _counts(features: np.ndarray, at_once: int = 1 << 20) -> np.ndarray:
    """How often each feature occurs, counted in parts because counting widens its input."""
    total = np.zeros(1 << FEATURE_BITS, dtype=np.int64)
    for at in range(0, len(features), at_once):
        total += np.bincount(features[at : at + at_once], minlength=len(total))
    return total


def _telling(positive: tuple[np.ndarray, np.ndarray], unlabelled: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which features occur in several toxic texts and are more or less common there than elsewhere beyond chance."""
    p_rows, u_rows = len(positive[1]) - 1, len(unlabelled[1]) - 1
    p_count, u_count = _counts(positive[0]), _counts(unlabelled[0])
    share = (p_count + u_count) / (p_rows + u_rows)
    error = np.sqrt(share * (1 - share) * (1 / p_rows + 1 / u_rows)) + 1e-12
    return (p_count >= LEAST_TEXTS) & (np.abs(p_count / p_rows - u_count / u_rows) >= LEAST_DEVIATION * error)


def _only(sample: tuple[np.ndarray, np.ndarray], usable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sample with its usable features only, renumbered from 0."""
    kept = usable[sample[0]]
    before = np.concatenate([np.zeros(1, np.int32), np.cumsum(kept, dtype=np.int32)])[sample[1]]
    return (np.cumsum(usable) - 1)[sample[0][kept]], before


def train_nnpu(
    positive: tuple[np.ndarray, np.ndarray],
    unlabelled: tuple[np.ndarray, np.ndarray],
    prior: float,
    *,
    epochs: int = 40,
    rate: float = 0.05,
    penalty: float = 1e-3,
    batch: int = 1000,
) -> ToxicityModel:
    """Fit a linear model by the non-negative positive-unlabelled risk with logistic loss.

    Both samples come as ``word_features`` gives them.  Each step takes a share
    of both.  While the corrected risk of the negatives is not below zero, the
    step lowers the whole risk; else it only raises that part back.
    """
    all_weights, bias = np.zeros(1 << FEATURE_BITS), float(np.log(prior / (1 - prior)))
    n_positive, n_unlabelled = len(positive[1]) - 1, len(unlabelled[1]) - 1
    if not n_positive or not n_unlabelled:
        return ToxicityModel(all_weights, bias)
    usable = _telling(positive, unlabelled)
    positive, unlabelled = _only(positive, usable), _only(unlabelled, usable)
    size = int(usable.sum())
    weights = np.zeros(size)
    moment, square = np.zeros(size + 1), np.zeros(size + 1)
    rng, step = np.random.default_rng(5), 0
    steps = max(8, -(-n_unlabelled // batch))
    for _ in range(epochs):
        shuffled = np.array_split(rng.permutation(n_unlabelled), steps)
        for part in shuffled:
            if not len(part):
                continue
            step += 1
            chosen = rng.choice(n_positive, size=min(n_positive, batch), replace=False)
            p_features, p_row = _rows(*positive, chosen)
            u_features, u_row = _rows(*unlabelled, part)
            p_score = np.bincount(p_row, weights[p_features], len(chosen)) + bias
            u_score = np.bincount(u_row, weights[u_features], len(part)) + bias
            negative_risk = np.logaddexp(0, u_score).mean() - prior * np.logaddexp(0, p_score).mean()
            p_toxic, u_toxic = 1 / (1 + np.exp(-p_score)), 1 / (1 + np.exp(-u_score))
            if negative_risk >= 0:
                p_slope, u_slope = -prior * np.ones(len(chosen)) / len(chosen), u_toxic / len(part)
            else:
                p_slope, u_slope = prior * p_toxic / len(chosen), -u_toxic / len(part)
            slope = np.zeros(size + 1)
            slope[:size] = np.bincount(p_features, p_slope[p_row], size) + np.bincount(u_features, u_slope[u_row], size)
            slope[:size] += penalty * weights
            slope[size] = p_slope.sum() + u_slope.sum()
            moment = 0.9 * moment + 0.1 * slope
            square = 0.999 * square + 0.001 * slope**2
            change = rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            weights -= change[:size]
            bias -= change[size]
    all_weights[usable] = weights
    return ToxicityModel(all_weights, bias)


def _featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for run in text_runs(batch["row_text"], _SCAN_BYTES):
            features, starts = word_features(run)
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(features, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["row_hash"].slice(at, len(run)), lists], ["row_hash", "features"])
            at += len(run)


def _sample(texts: DataFrame, limit: int, only: DataFrame | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of the ``limit`` texts with the least hashes of text and id, so that copies enter in proportion.

    ``only`` restricts the choice to documents in it.  The choice is made on ids
    and hashes, of which at most ``limit`` are then sent to the texts; only the
    features of the chosen texts move.  Rows with one hash hold the same text.
    """
    hashed = texts.select("row_doc", F.xxhash64("row_text", "row_doc", F.lit(3)).alias("row_hash"), "row_text")
    hashes = hashed.select("row_doc", "row_hash")
    if only is not None:
        hashes = hashes.join(only, "row_doc", "left_semi")
    first = F.broadcast(hashes.select("row_hash").orderBy("row_hash").limit(limit))
    chosen = hashed.join(first, "row_hash", "left_semi").select("row_hash", "row_text").mapInArrow(_featurize, "row_hash long, features array<int>")
    lists = chosen.orderBy("row_hash").limit(limit).select("features").toArrow()["features"]
    if not len(lists):
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    sizes = np.concatenate([part.value_lengths().to_numpy() for part in lists.chunks])
    features = np.concatenate([part.flatten().to_numpy() for part in lists.chunks])
    return features, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, most_positive: int = 10_000, most_unlabelled: int = 20_000
) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    Confirmed toxic texts are the positives, all texts the unlabelled part, and
    the toxic share of the labels (raised by ``RARE_WEIGHT`` where it is small) is
    the class prior.  Training uses at most ``most_positive`` and
    ``most_unlabelled`` texts, chosen by hash, so the same ones in every run.  NULL labels and texts are left out.  Without any toxic label
    every text scores the prior, at least 0.1 %.
    """
    labels = labels.select(F.col("doc_id").alias("label_doc"), F.col("toxic").alias("label_toxic")).where(
        "label_doc is not null and label_toxic is not null"
    )
    texts = docs.select(F.col("doc_id").alias("row_doc"), F.col("text").alias("row_text")).where("row_text is not null")
    share = labels.agg(F.avg("label_toxic")).first()[0]
    share = float(share or 0)
    prior = min(0.5, max(0.001, share, min(RARE_PRIOR, RARE_WEIGHT * share)))
    toxic = labels.where("label_toxic = 1").select(F.col("label_doc").alias("row_doc"))
    return train_nnpu(_sample(texts, most_positive, toxic), _sample(texts, most_unlabelled), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, score_col: str = "score") -> DataFrame:
    """Add the probability (0 to 1) that each text is toxic; NULL and empty texts score by the model's bias.

    All columns of ``docs`` are kept; ``score_col`` replaces one of that name.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.bias))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = ToxicityModel(*shared.value)
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(*_features_by_parts(run)) for run in text_runs(texts))]))

    return docs.withColumn(score_col, score(F.col("text").cast("string")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; one document in five, by a checksum of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
