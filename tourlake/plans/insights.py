"""Analyses of the marketplace beyond its fixed reports: what goes together, and what is one thing under many names."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake import schemas, session
from tourlake.functions import labels as L

#: Services of one tourist that meet in one task at most, on average; busier tourists are split.
SERVICES_PER_BLOCK = 200
#: Tourists of one service whose other services meet in one task, on average.
TOURISTS_PER_PART = 10_000
#: Pairs of services of one tourist that a task counts, on average.
PAIRS_PER_TASK = 1_000_000


def co_booked_services(bookings: DataFrame, services: DataFrame, k: int = 10) -> DataFrame:
    """For every booked service, the ``k`` active services that most often share its tourists.

    ``similarity`` is the number of tourists who booked both services divided by that of tourists who
    booked one of them at least; ties go to the smaller service number.

    Each service travels with lists of the other services of its tourists, which takes far less room than
    pairs do. A tourist's services are dealt to blocks, and each pair of blocks is a join key of its own; the
    others of a popular service are dealt to parts. So neither a busy tourist nor a popular service meets in one task.
    """
    booked = session.materialize(
        bookings.select(F.col("_idTurista").alias("tourist"), F.col("_idServicio").alias("service")).dropna().distinct(),
        "booked-services")
    active = services.where("estado = 1").select(F.col("serviceid").alias("service")).distinct().withColumn("active", F.lit(True))
    sizes = session.materialize(
        booked.groupBy("service").agg(F.count(F.lit(1)).alias("tourists")).join(active, "service", "left"), "service-sizes")
    blocks = booked.groupBy("tourist").agg(
        F.count(F.lit(1)).alias("together"), F.ceil(F.count(F.lit(1)) / SERVICES_PER_BLOCK).cast("int").alias("blocks"))
    dealt = session.materialize(booked.join(sizes, "service").join(blocks, "tourist").withColumn(
        "own", F.pmod(F.xxhash64("service"), "blocks").cast("int")), "dealt-services")
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("tourist", "service", "tourists", F.col("own").alias("row"), each.alias("column"))
    lists = dealt.where("active").groupBy("tourist", "blocks", F.col("own").alias("column")).agg(
        F.sort_array(F.collect_list(F.struct("service", "tourists"))).alias("others"))
    right = lists.select("tourist", "column", F.col("others.service").alias("others"), F.col("others.tourists").alias("sizes"), each.alias("row"))
    met = left.join(right, ["tourist", "row", "column"]).withColumn(
        "parts", F.ceil(F.col("tourists") / TOURISTS_PER_PART)).withColumn(
        "part", F.explode(F.expr("if(parts = 1, array(0L), array_distinct(transform(others, o -> pmod(xxhash64(o), parts))))")))
    met = met.select("service", "tourists", "parts", "part", "others", "sizes").repartition(
        max(1, math.ceil((dealt.agg(F.sum("together")).first()[0] or 0) / PAIRS_PER_TASK)), "service", "part")
    pairs = met.select("service", "tourists", "parts", "part", F.explode(F.arrays_zip("others", "sizes")).alias("o")).select(
        "service", "part", "parts", "tourists", F.col("o.others").alias("other"), F.col("o.sizes").alias("others")).where(
        "service <> other and (parts = 1 or pmod(xxhash64(other), parts) = part)")
    shared = pairs.groupBy("service", "part", "other").agg(
        F.count(F.lit(1)).alias("shared"), F.max("tourists").alias("tourists"), F.max("others").alias("others"))
    scored = shared.withColumn("similarity", F.col("shared") / (F.col("tourists") + F.col("others") - F.col("shared")))
    best = [F.desc("similarity"), F.asc("other")]
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("service", "part").orderBy(*best))).where(F.col("rank") <= k)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("service").orderBy(*best))).where(F.col("rank") <= k).select(
        F.col("service").alias("serviceid"), "rank", F.col("other").alias("suggested"), "shared", "similarity")


def label_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Different spellings of one name or category, which split it into several groups in the reports.

    Values of one text column belong together if only case, accents, spacing or Unicode form tell them
    apart. Each value that has such variants is returned with the most frequent one of them as ``label``.
    """
    counted = []
    for name, table in tables.items():
        columns = [f.name for f in schemas.TABLES[name].fields if isinstance(f.dataType, T.StringType)]
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("variant")) for c in columns])) if columns else None
        if columns:
            counted.append(table.select(values.alias("_v")).where("_v.variant is not null").groupBy(
                F.lit(name).alias("source"), "_v.field", "_v.variant").agg(F.count(F.lit(1)).alias("total")))
    distinct = session.materialize(
        reduce(DataFrame.unionByName, counted).withColumn("_key", F.xxhash64(L.folded("variant"))), "distinct-labels")
    # The hash finds candidates; the folded labels themselves decide.
    several = distinct.groupBy("source", "field", "_key").count().where("count > 1")
    suspects = distinct.join(several.drop("count"), ["source", "field", "_key"], "left_semi").withColumn("_folded", L.folded("variant"))
    suspects = session.materialize(suspects, "label-variants")
    chosen = suspects.groupBy("source", "field", "_folded").agg(
        F.count(F.lit(1)).alias("_spellings"), F.min_by("variant", F.struct(-F.col("total"), F.col("variant"))).alias("label"))
    return suspects.join(chosen.where("_spellings > 1"), ["source", "field", "_folded"]).select(
        "source", "field", "variant", "label", "total")


def interest_pairs(searches: DataFrame, interests: DataFrame) -> DataFrame:
    """Interests that travellers name together, with the ``lift`` over what chance would give.

    Each row of either table names a set of interests. Equal texts are counted first, so a text that
    fills a third of all rows is taken apart once.
    """
    texts = searches.select("intereses").unionByName(interests.select("intereses")).groupBy("intereses").agg(
        F.count(F.lit(1)).alias("rows"))
    named = session.materialize(
        texts.select("rows", L.interest_names("intereses").alias("names")).where("size(names) > 0"), "named-interests")
    rows = named.agg(F.sum("rows")).first()[0] or 0
    totals = named.select("rows", F.explode("names").alias("interest")).groupBy("interest").agg(F.sum("rows").alias("interest_total"))
    pairs = F.expr("flatten(transform(names, (a, i) -> transform(slice(names, i + 2, size(names)), b -> struct(a as interest, b as other))))")
    together = named.select("rows", F.explode(pairs).alias("_p")).groupBy("_p.interest", "_p.other").agg(F.sum("rows").alias("together"))
    others = totals.select(F.col("interest").alias("other"), F.col("interest_total").alias("other_total"))
    found = together.join(totals, "interest").join(others, "other")
    lift = F.col("together").cast("double") * F.lit(float(rows)) / (
        F.col("interest_total").cast("double") * F.col("other_total").cast("double"))
    return found.select("interest", "other", "interest_total", "other_total", "together", lift.alias("lift"))


def booking_status_changes(bookings: DataFrame, patches: DataFrame) -> DataFrame:
    """How often bookings moved from one status to another while messages keyed on ``id`` applied.

    Rows that share an id change together and each counts; a new row's first status is no change. Case
    and outer white space make no difference between statuses. ``bookings`` counts the ids that moved.
    """
    status = lambda c: F.lower(F.regexp_replace(c, f"^[{L.WHITE_SPACE}]+|[{L.WHITE_SPACE}]+$", ""))
    stored = bookings.where("id is not null").groupBy("id", status("estado").alias("before")).agg(F.count(F.lit(1)).alias("rows"))
    sizes = stored.groupBy("id").agg(F.sum("rows").alias("stored"))
    sent = patches.where("id is not null").select("id", "seq", status("estado").alias("after"))
    sent = sent.withColumn("first", F.min("seq").over(Window.partitionBy("id"))).where("after is not null")
    sent = sent.withColumn("before", F.lag("after").over(Window.partitionBy("id").orderBy("seq")))
    sent = session.materialize(sent.join(sizes, "id", "left"), "sent-statuses")
    later = sent.where("before is not null").select("id", "before", "after", F.coalesce("stored", F.lit(1)).alias("rows"))
    opening = sent.where("before is null")
    given = opening.where("stored is not null").select("id", "after").join(stored, "id").select("id", "before", "after", "rows")
    new = opening.where("stored is null and seq > first").select("id", "before", "after", F.lit(1).cast("long").alias("rows"))
    changes = later.unionByName(given).unionByName(new).where("not (before <=> after)")
    return changes.groupBy(F.col("before").alias("from_estado"), F.col("after").alias("to_estado")).agg(
        F.sum("rows").alias("changes"), F.count_distinct("id").alias("bookings"))


def interest_trends(searches: DataFrame) -> DataFrame:
    """Searches that name each interest, by week, and their share of the week's searches that name any.

    ``searches`` has ``published_at`` and ``intereses``; a search counts in the week in which it was published.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("published_at") / 86_400_000_000).cast("int"))  # in UTC
    week = F.trunc(day, "week").alias("week")
    texts = searches.where("published_at is not null").groupBy(week, "intereses").agg(F.count(F.lit(1)).alias("rows"))
    named = texts.select("week", "rows", L.interest_names("intereses").alias("names")).where("size(names) > 0")
    named = session.materialize(named, "named-interests")
    weeks = named.groupBy("week").agg(F.sum("rows").alias("_all"))
    counted = named.select("week", "rows", F.explode("names").alias("interest")).groupBy("week", "interest").agg(
        F.sum("rows").alias("searches"))
    return counted.join(weeks, "week").select("week", "interest", "searches", (F.col("searches") / F.col("_all")).alias("share"))


def interest_supply(searches: DataFrame, interests: DataFrame, services: DataFrame, bookings: DataFrame) -> DataFrame:
    """For each interest, the rows that name it, the active services whose name offers it, and their bookings.

    A service offers an interest if its name holds it as a phrase of its own: España doesn't offer spa.
    Names and interests meet by the interest's first word, so only likely pairs are compared. Interests
    without any word, such as a lone sign, are compared with all names.
    """
    texts = searches.select("intereses").unionByName(interests.select("intereses")).groupBy("intereses").agg(
        F.count(F.lit(1)).alias("rows"))
    named = texts.select("rows", F.explode(L.interest_names("intereses")).alias("interest"))
    wanted = session.materialize(named.groupBy("interest").agg(F.sum("rows").alias("wanted")), "wanted-interests")
    phrases = wanted.select("interest", F.coalesce(F.get(L.words_of("interest"), F.lit(0)), F.lit("")).alias("word"))
    active = services.where("estado = 1 and serviceid is not null and serviceName is not null").select("serviceid", "serviceName").distinct()
    names = session.materialize(
        active.select("serviceName").distinct().select("serviceName", L.in_reading_form("serviceName").alias("name")), "service-names")
    offered = names.select("serviceName", "name", F.explode(F.concat(L.words_of("name"), F.array(F.lit("")))).alias("word")).join(
        phrases, "word").where(L.holds_phrase("name", "interest")).select("serviceName", "interest")
    offers = active.join(offered, "serviceName").select("interest", "serviceid").distinct()
    booked = bookings.groupBy(F.col("_idServicio").alias("serviceid")).agg(F.count(F.lit(1)).alias("booked"))
    supply = offers.join(booked, "serviceid", "left").groupBy("interest").agg(
        F.count(F.lit(1)).alias("services"), F.sum("booked").alias("bookings"))
    return wanted.join(supply, "interest", "left").select(
        "interest", "wanted", F.coalesce("services", F.lit(0)).cast("long").alias("services"),
        F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"))
