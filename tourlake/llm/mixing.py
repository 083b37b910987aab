"""Mix sources to target weights, in words.

A budget of words is shared out by source weight. No source may be repeated
more than a maximum number of times: a source that would need more is held at
that maximum, and what it can't take is shared by weight among the others until
none is above its own. Each source then gives whole repetitions of all its
documents and one partial repetition, a seeded choice of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourlake.llm.words import WORD
from tourlake.session import materialize

MAX_REPEATS = 3
#: Equal parts of the hash range in which a source's partial repetition is measured before its last part is ordered.
CELLS = 1024
RESULT = ("size", "source_size", "target", "taken")


def water_fill(sizes: Sequence[float], weights: Sequence[float], budget: float, repeats: float) -> list[float]:
    """Words wanted from each source: by weight, but never above ``repeats`` times its size.

    If the budget is more than all maxima together, every source gets its maximum.
    """
    limits = [float(s * repeats) for s in sizes]
    targets = [0.0] * len(limits)
    # A source is full when its share by weight reaches its limit; the one with the lowest limit for its weight is first.
    waiting = sorted((i for i in range(len(limits)) if weights[i] > 0), key=lambda i: limits[i] / weights[i])
    left, weight = float(budget), float(sum(weights[i] for i in waiting))
    for i in waiting:
        targets[i] = min(limits[i], left * weights[i] / weight) if weight > 0 else 0.0
        left, weight = left - targets[i], weight - weights[i]
    return targets


def cycling_weights(sources: Sequence[str | None], cycle: Sequence[float] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights that repeat in order of the sources' code points, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    share: float = 1.0,
    repeats: float = MAX_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """All rows with the number of their words that the mix takes.

    ``weights`` by source (default: ``cycling_weights``; a source without a
    weight gets nothing), ``share`` is the budget as a share of all words.
    Adds ``size`` (words of ``text``, null has none), ``source_size`` and
    ``target`` (of the row's ``source``) and ``taken`` (repeats counted; a
    source's sum is its target, rounded). Input columns of these names are
    replaced. The last document of a partial repetition may count in part.
    The list of sources, one row each, is planned on the driver.
    """
    spark = documents.sparkSession
    documents = documents.drop(*RESULT)
    sized = documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    # The cell of a document is the part of the hash range that its draw falls in.
    sized = sized.withColumn("__draw", draw).withColumn("__cell", F.shiftrightunsigned("__draw", 54))
    cells = materialize(sized.groupBy("source", "__cell").agg(F.sum("size").alias("words")), "mix-cells")
    totals = {r["source"]: r["words"] for r in cells.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    sources = list(totals)
    weights = cycling_weights(sources) if weights is None else weights
    targets = water_fill(
        [totals[s] for s in sources], [weights.get(s, 0) for s in sources], share * sum(totals.values()), repeats)
    plan = spark.createDataFrame(
        [(s, totals[s], t, *divmod(round(t), max(1, totals[s]))) for s, t in zip(sources, targets, strict=True)],
        "source string, source_size long, target double, __whole long, __rest long")
    # Cells that the partial repetition takes whole, and the words left for the one after them.
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("__cell"))
    last = (
        cells.withColumnRenamed("source", "__of").join(plan, F.col("__of").eqNullSafe(F.col("source"))).drop("__of")
        .withColumn("before", so_far - F.col("words"))
        .where("before <= __rest and words > 0 and __rest > 0")
        .groupBy(F.col("source").alias("__of")).agg(F.max("__cell").alias("__last"), F.max("before").alias("__before"))
    )
    plan = plan.withColumnRenamed("source", "__source")
    # Stored, the plan has a known size: Spark sends it to all tasks while it is small.
    plan = materialize(plan.join(last, F.col("__source").eqNullSafe(F.col("__of")), "left").drop("__of"), "mix-plan")
    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    # Only the last cell of each source is ordered, a thousandth of the source.
    last_cell = F.coalesce(F.col("__cell") == F.col("__last"), F.lit(False))
    order = Window.partitionBy("source").orderBy("__draw", "size", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("__rest") - F.col("__before") - F.coalesce(F.sum("size").over(order), F.lit(0))
    ordered = planned.where(last_cell).withColumn("__part", F.greatest(F.lit(0), F.least("size", left)))
    others = planned.where(~last_cell).withColumn(
        "__part", F.when(F.col("__cell") < F.col("__last"), F.col("size")).otherwise(0))
    mixed = others.unionByName(ordered).withColumn("taken", F.col("__whole") * F.col("size") + F.col("__part"))
    return mixed.select(*documents.columns, *RESULT)


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as ``taken`` says; one taken in part is whole or left out, as is nearer."""
    copies = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + 0.5)).otherwise(0).cast("int")
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies))).drop("__copy", *RESULT)
