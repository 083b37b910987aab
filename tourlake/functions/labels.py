"""Names and categories as readers understand them, whatever their case, accents or spacing.

Spark has no Unicode normalisation, so these run in Python, on columns of Arrow data. Callers pass
distinct values, which are few next to the rows that hold them.
"""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def folded(label: Column | str) -> Column:
    """A key that is equal for labels that differ only in case, accents, spacing or Unicode form."""
    spaces = re.compile(f"[{WHITE_SPACE}]+")

    @F.arrow_udf("string")
    def run(labels: pa.Array) -> pa.Array:
        keys = []
        for text in labels.to_pylist():
            if text is not None:
                text = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")
                text = spaces.sub(" ", text.casefold()).strip(" ")
            keys.append(text)
        return pa.array(keys, pa.string())

    return run(label)


def in_reading_form(text: Column | str) -> Column:
    """Text in Unicode form NFC and lower case."""

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else unicodedata.normalize("NFC", t).lower() for t in texts.to_pylist()], pa.string())

    return run(text)


def words_of(text: Column | str) -> Column:
    """The different runs of letters, marks and numbers in a text, in order of appearance."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))


def holds_phrase(text: Column | str, phrase: Column | str) -> Column:
    """Whether a text contains a phrase that no letter, mark or number touches on either side."""

    @F.arrow_udf("boolean")
    def run(texts: pa.Array, phrases: pa.Array) -> pa.Array:
        inside = lambda c: c != "" and unicodedata.category(c)[0] in "LMN"
        found = []
        for text, phrase in zip(texts.to_pylist(), phrases.to_pylist(), strict=True):
            at = text.find(phrase)
            while at >= 0 and (inside(text[max(at - 1, 0) : at]) or inside(text[at + len(phrase) : at + len(phrase) + 1])):
                at = text.find(phrase, at + 1)
            found.append(at >= 0)
        return pa.array(found, pa.bool_())

    return run(text, phrase)


def interest_names(interests: Column | str) -> Column:
    """The different interests in a comma-joined text, in code point order: trimmed, in form NFC and lower case.

    Empty parts name nothing, nor does ``None``, which stands for a missing list element.
    """
    edges = re.compile(f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$")

    @F.arrow_udf("array<string>")
    def run(texts: pa.Array) -> pa.Array:
        names = []
        for text in texts.to_pylist():
            parts = {edges.sub("", part) for part in (text or "").split(",")} - {"", "None"}
            names.append(sorted({unicodedata.normalize("NFC", part).lower() for part in parts}))
        return pa.array(names, pa.list_(pa.string()))

    return run(interests)
