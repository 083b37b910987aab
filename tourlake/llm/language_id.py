"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its typical n-grams. The filters lie side
by side: one slot holds a bit for each language, so two look-ups return all
languages that contain an n-gram. A text's n-grams are counted per language,
the count that false positives alone would give is taken off, and the largest
share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.llm import letters, words

SIZES = (2, 3, 4)
SLOT_BITS = 20
#: Texts of each language that the filters are built from, at most (as expected number).
TEXTS_PER_LANGUAGE = 1000
#: An n-gram is typical of a language if this share of its texts has it ...
MIN_SHARE = 0.01
#: ... and if that share is not far below the share in another language.
MIN_OF_BEST = 0.3
UNDETERMINED = "und"


@dataclass
class LanguageFilters:
    languages: list[str]
    slots: np.ndarray  # [plane of 64 languages, slot]: a bit for each language
    false_positives: np.ndarray  # chance that a filter holds an n-gram it was not given


def _slots(hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of a 32-bit n-gram hash."""
    shift = np.uint32(32 - SLOT_BITS)
    return hashed >> shift, (hashed * np.uint32(0x27D4EB2F)) >> shift


def _text_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts with each n-gram, by language, over one partition."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for piece in words.slices(batches, "text"):
        language = piece.column("language").to_numpy().astype(np.int64)
        found = []
        for hashed, starts in letters.ngrams(words.text_column(piece, "text"), SIZES, 32):
            rows = np.repeat(np.arange(len(language), dtype=np.int64), np.diff(starts))
            each = np.unique(rows << 32 | hashed)
            found.append(language[each >> 32] << 32 | (each & 0xFFFFFFFF))
        found = np.concatenate([keys, *found])
        keys, at = np.unique(found, return_inverse=True)
        counts = np.bincount(at, weights=np.concatenate([counts, np.ones(len(found) - len(counts))])).astype(np.int64)
    if len(keys):
        yield pa.RecordBatch.from_pydict({"language": keys >> 32, "ngram": keys & 0xFFFFFFFF, "texts": counts})


def fit_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, seed: int = 17) -> LanguageFilters:
    """Build the filters from ``text`` and ``lang`` (rows without a language are left out).

    About ``per_language`` texts of each language are used, chosen by a seeded hash.
    """
    words.prepare_python(labelled.sparkSession)
    labelled = labelled.where("lang is not null").select("text", "lang")
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(totals)
    planes = max(1, -(-len(languages) // 64))
    slots = np.zeros((planes, 1 << SLOT_BITS), np.uint64)
    if not languages:
        return LanguageFilters([], slots, np.zeros(0))
    recipe = F.create_map(*[
        F.lit(x) for i, name in enumerate(languages)
        for x in (name, f"{i} {min(1.0, per_language / totals[name])!r}")])
    chosen = F.split(recipe[F.col("lang")], " ")
    place = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(place < chosen[1].cast("double")).select("text", chosen[0].cast("int").alias("language"))
    counted = (
        sample.mapInArrow(_text_frequencies, "language long, ngram long, texts long")
        .groupBy("language", "ngram").agg(F.sum("texts").alias("texts"))
    )
    expected = F.create_map(*[F.lit(x) for i, n in enumerate(languages) for x in (i, min(totals[n], per_language))])
    share = F.col("texts") / expected[F.col("language").cast("int")]
    typical = (
        counted.where((share >= MIN_SHARE) & ((F.col("texts") >= 2) | (share >= 0.1)))
        .groupBy("ngram").agg(F.collect_list(F.struct("language", share.alias("share"))).alias("found"))
        .select("ngram", F.expr(f"filter(found, x -> x.share >= {MIN_OF_BEST} * array_max(found.share)).language")
                .alias("languages"))
        .select("ngram", F.explode("languages").alias("language"))
        .toPandas()  # at most 1 / MIN_SHARE times the n-grams of one text, for each language
    )
    for k in range(len(languages)):
        mine = typical["ngram"][typical["language"] == k].to_numpy().astype(np.uint32)
        for at in _slots(mine):
            slots[k // 64, at] |= np.uint64(1 << k % 64)
    fill = np.array([(slots[k // 64] >> np.uint64(k % 64) & np.uint64(1)).mean() for k in range(len(languages))])
    return LanguageFilters(languages, slots, fill**2)


def identify(texts: pa.Array, filters: LanguageFilters) -> tuple[np.ndarray, np.ndarray]:
    """Index of each text's best language (-1: none learned) and its share of all languages' evidence."""
    n, k = len(texts), len(filters.languages)
    if not k:
        return np.full(n, -1), np.zeros(n)
    hits, total = np.zeros((n, k)), np.zeros(n)
    for hashed, starts in letters.ngrams(texts, SIZES, 32):
        one, two = _slots(hashed)
        for plane, slots in enumerate(filters.slots):
            found = slots[one] & slots[two]
            for language in range(plane * 64, min(k, plane * 64 + 64)):
                hits[:, language] += letters.sums(found >> np.uint64(language % 64) & np.uint64(1), starts)
        total += np.diff(starts)
    evidence = np.maximum(0, hits - total[:, None] * filters.false_positives) / (1 - filters.false_positives)
    return evidence.argmax(1), evidence.max(1) / np.maximum(evidence.sum(1), 1e-12)


def language(text: Column | str, filters: LanguageFilters) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    Texts that are null or have no letter are ``und`` with score 0. A text with
    letters but no known n-gram gets the first learned language with score 0.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([*filters.languages, UNDETERMINED], pa.string())
        for column in batches:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for piece in words.slices([pa.RecordBatch.from_arrays([column], ["text"])], "text"):
                texts = words.text_column(piece, "text")
                at, share = identify(texts, filters)
                unknown = ~pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) | (at < 0)
                best.append(np.where(unknown, len(filters.languages), at))
                score.append(np.where(unknown, 0.0, share))
            yield pa.StructArray.from_arrays(
                [names.take(pa.array(np.concatenate(best))), pa.array(np.concatenate(score))], ["lang", "score"])

    return predict(text)
