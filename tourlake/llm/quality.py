"""Text quality: surface rules, and likeness to trusted texts.

Likeness is the log-likelihood ratio of a document's hashed word n-grams (one
and two words) between two multinomials, one of trusted texts and one of the
whole corpus, for each n-gram of the document. Every document is held against
the same fixed threshold, so the verdict of a text never depends on chance or
on its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.llm import words

BUCKET_BITS = 16
#: Mean log-likelihood ratio from which a text counts as like the trusted ones.
THRESHOLD = -0.08
#: Occurrences that pull the ratio of rare n-grams towards 1.
SMOOTHING = 3
MIN_WORDS = 50
#: Share of words in repeated three-word windows, in per cent, above which a text fails.
MAX_REPEATED = 50
SYMBOLS = r"[#*$%&|<>]"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class LikenessModel:
    log_ratio: np.ndarray  # of each bucket: trusted share over corpus share


def _buckets(found: words.Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text index and bucket of every word and of every pair of neighbours."""
    hashed = words.hash_strings(found.vocabulary)[found.codes]
    rows, shift = found.rows, np.uint64(64 - BUCKET_BITS)
    yield rows, (words.mix(hashed) >> shift).astype(np.int64)
    within = words.inside(found.starts, 2)
    yield rows[: len(within)][within], (words.window_hashes(hashed, 2)[within] >> shift).astype(np.int64)


def fit_likeness(documents: DataFrame) -> LikenessModel:
    """Count the n-grams of all documents (``text``) and of those marked ``trusted``.

    Without any trusted text every ratio is 0 and nothing is told apart.
    """
    words.prepare_python(documents.sparkSession)
    size = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, trusted = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for piece in words.slices(batches, "text"):
            good = pc.fill_null(piece.column("trusted"), False).to_numpy(zero_copy_only=False)
            for rows, buckets in _buckets(words.split_words(words.text_column(piece, "text"))):
                corpus += np.bincount(buckets, minlength=size)
                trusted += np.bincount(buckets[good[rows]], minlength=size)
        at = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_pydict({"bucket": at, "corpus": corpus[at], "trusted": trusted[at]})

    counted = documents.select("text", "trusted").mapInArrow(count, "bucket long, corpus long, trusted long")
    total = counted.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toPandas()
    corpus, trusted = np.zeros(size), np.zeros(size)
    corpus[total["bucket"]] = total["corpus"]
    trusted[total["bucket"]] = total["trusted"]
    if not trusted.any():
        return LikenessModel(np.zeros(size, np.float32))
    expected = corpus * trusted.sum() / corpus.sum()
    return LikenessModel(np.log((trusted + SMOOTHING) / (expected + SMOOTHING)).astype(np.float32))


def measure(texts: pa.Array, model: LikenessModel) -> dict[str, np.ndarray]:
    """The surface measures of each text, and ``likeness`` (0 for a text without words)."""
    n, found = len(texts), words.split_words(texts)
    rows = found.rows
    of_word = lambda values: np.bincount(rows, weights=values[found.codes], minlength=n).astype(np.int64)

    lines = pc.split_pattern(texts, "\n")
    flat, line_rows = lines.flatten(), pc.list_parent_indices(lines).to_numpy().astype(np.int64)
    filled = pc.match_substring_regex(flat, words.WORD).to_numpy(zero_copy_only=False)
    encoded = flat.dictionary_encode()
    keys = (line_rows * max(1, len(encoded.dictionary)) + encoded.indices.to_numpy())[filled]
    distinct = np.unique(keys) // max(1, len(encoded.dictionary))
    repeated_lines = np.bincount(line_rows[filled], minlength=n) - np.bincount(distinct, minlength=n)

    # Windows of three words, told apart by text.
    within = words.inside(found.starts, 3)
    at = np.flatnonzero(within)
    window = words.window_hashes(found.codes.astype(np.uint64) + np.uint64(1), 3)[at]
    window = words.mix(window + rows[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(window)
    equal = window[order][1:] == window[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    covered = np.zeros(len(rows), bool)
    for k in range(3):
        covered[at[twice] + k] = True

    total, ngrams = np.zeros(n), np.zeros(n)
    for owner, buckets in _buckets(found):
        total += np.bincount(owner, weights=model.log_ratio[buckets], minlength=n)
        ngrams += np.bincount(owner, minlength=n)
    return {
        "n_words": found.counts,
        "word_chars": of_word(pc.utf8_length(found.vocabulary).to_numpy()),
        "n_symbols": of_word(pc.count_substring_regex(found.vocabulary, SYMBOLS).to_numpy()),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": np.bincount(rows[covered], minlength=n),
        "likeness": total / np.maximum(ngrams, 1),
    }


def quality(text: Column | str, model: LikenessModel) -> Column:
    """Struct of the surface measures and ``likeness`` for each whole text; null counts as a text without words."""
    kind = ", ".join(f"{m}: long" for m in MEASURES) + ", likeness: double"

    @F.arrow_udf(f"struct<{kind}>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            parts = [measure(words.text_column(x, "text"), model) for x in words.slices([batch], "text")]
            names = (*MEASURES, "likeness")
            columns = [np.concatenate([np.zeros(0, np.int64 if m in MEASURES else float), *(p[m] for p in parts)])
                       for m in names]
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], names)

    return run(text)


def judge(documents: DataFrame, model: LikenessModel, threshold: float = THRESHOLD) -> DataFrame:
    """All rows with the measures, ``base_failed`` and ``kept``; input columns of these names are replaced.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    three-word windows. ``kept``: neither that, nor unlike the trusted texts.
    """
    words.prepare_python(documents.sparkSession)
    documents = documents.drop(*MEASURES, "likeness", "base_failed", "kept")
    measured = documents.withColumn("__quality", quality("text", model)).select(*documents.columns, "__quality.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("likeness") >= threshold))
