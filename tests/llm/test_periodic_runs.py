"""Runs and collapsed texts against a search of every period at every place."""

import random

from tourlake.llm.periodic_runs import LEAST_WORDS, TIMES, collapse_runs


def runs_of(words):
    """(start, length) to smallest period, by comparing each word with those before it."""
    found = {}
    for period in range(1, len(words) // TIMES + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(LEAST_WORDS, TIMES * period):
                found.setdefault((start, length), period)
            start = end + 1
    return found


def collapsed(words):
    dropped = {i for (start, length), period in runs_of(words).items() for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts():
    draw = random.Random(5)
    out = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "ab " * 5000, "x y\tz\n" * 700 + "end"]
    for k in range(400):
        words = [draw.choice("abc"[: draw.randint(1, 3)]) for _ in range(draw.randrange(1, 70))]
        period = words[: draw.randrange(1, 14)]
        out.append(" ".join(words[: k % 9] + (period * 9)[: draw.randrange(4, 90)] + words[: k % 7]))
    return out


def test_runs_and_collapsed_texts(spark):
    rows = [*enumerate(texts()), (5, "a a a a a a"), (None, "b b b b b b b")]
    found = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).select(
        "doc_id", "text", collapse_runs("text", spark).alias("found"))
    for r in found.collect():
        words = (r.text or "").split()
        assert [((x.start, x.length), x.period) for x in r.found.runs] == sorted(runs_of(words).items())
        assert r.found.collapsed == collapsed(words)
    assert found.count() == len(rows)
    assert found.where("doc_id < 0").count() == 0


def test_a_long_period_in_a_long_text(spark):
    draw = random.Random(2)
    words = [f"w{draw.randrange(10**6)}" for _ in range(30_000)]
    text = " ".join([*words[:777], *words[777:6000] * 4, *words[6000:9000]])
    row = spark.createDataFrame([(text,)], "text string").select(collapse_runs("text", spark).alias("found")).first()
    assert [tuple(x) for x in row.found.runs] == [(777, 4 * 5223, 5223)]
    assert row.found.collapsed == " ".join(words[:9000])
