"""Toxicity scores from a character n-gram classifier with naive Bayes features.

Each text is the set of its character n-grams. A feature's value is its naive
Bayes log-count ratio (how much likelier it is in toxic than in other labelled
texts), so a linear model starts from the evidence instead of from raw counts;
logistic regression then learns the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.llm import letters, words

SIZES = (3, 4, 5)
BITS = 18
#: Labelled texts that the model is fitted on, at most, for each of the two labels.
TEXTS_PER_LABEL = 2000
THRESHOLD = 0.3
#: Features whose log-count ratio is nearer to 0 than this say little and are left out.
MIN_RATIO = 1.0

_SCALE = 0.05  # brings sums of log ratios to the range in which gradient steps are stable


@dataclass
class ToxicityModel:
    weights: np.ndarray  # one for each hashed n-gram, the log-count ratio included
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text: text index and feature."""
    keys = []
    for hashed, starts in letters.ngrams(texts, SIZES, BITS):
        rows = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(starts))
        keys.append(rows << BITS | hashed)
    keys = np.unique(np.concatenate(keys))
    return keys >> BITS, keys & ((1 << BITS) - 1)


Piece = tuple[np.ndarray, np.ndarray, np.ndarray]  # some texts, the number of features of each, and the features


def _train(pieces: list[Piece], toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """Logistic regression on log-count ratios; ``weight`` restores the labels' true shares."""
    n, size = len(toxic), 1 << BITS
    if not toxic.any():
        return ToxicityModel(np.zeros(size, np.float32), -20.0)
    if toxic.all():
        return ToxicityModel(np.zeros(size, np.float32), 20.0)
    seen, with_toxic = np.zeros(size), np.zeros(size)
    for texts, counts, features in pieces:
        seen += np.bincount(features, minlength=size)
        with_toxic += np.bincount(features[np.repeat(toxic[texts] > 0, counts)], minlength=size)
    ratio = np.log((with_toxic + 1) / (toxic.sum() + 2)) - np.log((seen - with_toxic + 1) / (n - toxic.sum() + 2))
    ratio[(seen < 3) | (np.abs(ratio) < MIN_RATIO)] = 0
    telling = []
    while pieces:  # each piece goes as its few telling features are kept
        texts, counts, features = pieces.pop()
        told = ratio[features] != 0
        telling.append((np.repeat(texts.astype(np.int32), counts)[told], features[told]))
    scaled = ratio * _SCALE
    share = np.average(toxic, weights=weight)
    w, bias = np.zeros(size), float(np.log(share / (1 - share)))
    first, second, share = np.zeros(size), np.zeros(size), weight / weight.sum()
    for step in range(1, 81):  # full-batch steps of adaptive size
        weights = scaled * w
        margin = sum(np.bincount(rows, weights=weights[features], minlength=n) for rows, features in telling) + bias
        error = (1 / (1 + np.exp(-margin)) - toxic) * share
        gradient = scaled * sum(np.bincount(f, weights=error[r], minlength=size) for r, f in telling) + 1e-5 * w
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        w -= 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        bias -= 0.3 * error.sum()
    return ToxicityModel((w * scaled).astype(np.float32), bias)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces, toxic, weight, n = [], [], [], 0
    for piece in words.slices(batches, "text", words.SLICE_BYTES // 4):  # n-grams take many times a text's size
        rows, features = _features(words.text_column(piece, "text"))
        texts = np.arange(n, n + piece.num_rows)
        pieces.append((texts, np.bincount(rows, minlength=len(texts)), features.astype(np.int32)))
        toxic.append(piece.column("toxic").to_numpy(zero_copy_only=False).astype(float))
        weight.append(piece.column("weight").to_numpy(zero_copy_only=False))
        n += piece.num_rows
    if n:
        model = _train(pieces, np.concatenate(toxic), np.concatenate(weight))
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})


def fit_toxicity(
    labelled: DataFrame, per_label: int = TEXTS_PER_LABEL, totals: dict[int, int] | None = None, seed: int = 17
) -> ToxicityModel:
    """Fit on ``text`` and ``toxic`` (0 or 1; rows with another label are left out).

    ``totals`` gives how many texts have each label where ``labelled`` is a choice of them. At most ``per_label`` texts of each label are used, chosen by a seeded hash;
    one task fits them. Without any labelled toxic text every score is near 0.
    """
    spark = labelled.sparkSession
    words.prepare_python(spark)
    present = {r["toxic"]: r["count"] for r in labelled.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    order = F.xxhash64(F.lit(seed), "text")
    sample = None
    for label, total in sorted(present.items()):
        part = labelled.where(F.col("toxic") == label).select("text", F.col("toxic").cast("int").alias("toxic"))
        # The hash bound keeps the sort small; it leaves a margin over the texts wanted.
        share = min(1.0, (1.2 * per_label + 100) / total)
        part = part.where(order <= int((share - 0.5) * (2**64 - 2)) if share < 1 else F.lit(True))
        part = part.orderBy(order).limit(per_label).withColumn("weight", F.lit((totals or present)[label] / min(total, per_label)))
        sample = part if sample is None else sample.unionByName(part)
    if sample is None:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), -20.0)
    [row] = sample.repartition(1).mapInArrow(_fit, "weights binary, bias double").collect()
    return ToxicityModel(np.frombuffer(bytes(row["weights"]), np.float32), row["bias"])


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Scores of a slice of texts. Only n-grams with a weight count, each once per text."""
    n = len(texts)
    keys = [np.zeros(0, np.int64)]
    for hashed, starts in letters.ngrams(texts, SIZES, BITS):
        at = np.flatnonzero(model.weights[hashed])
        rows = np.searchsorted(starts, at, side="right") - 1
        keys.append(rows.astype(np.int64) << BITS | hashed[at])
    keys = np.unique(np.concatenate(keys))
    margin = np.bincount(keys >> BITS, weights=model.weights[keys & ((1 << BITS) - 1)], minlength=n) + model.bias
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score of each whole text, 0 to 1; null and empty texts get the score of no evidence."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            parts = [score_texts(words.text_column(x, "text"), model) for x in words.slices([batch], "text")]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text)
