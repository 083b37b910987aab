"""Ordered upserts whose key column changes from message to message, settled in parallel.

A message reaches the rows that hold its key value at its turn, and sets what it sends. What a row
goes through next depends only on the values of its key columns. A message that sends all key columns
therefore leads every row that it reaches to one future, whatever their number: it is a *meeting point*.

1. Every sent key value is linked to the next messages that are keyed on it.
2. Stored rows and meeting points are followed up to the next meeting point, or to their end. Only those
   that a message with some of the key columns reaches need a join on the way.
3. A message inserts a row if nothing holds its key value at its turn. After a meeting point its key
   values are held for certain, whether it found a row or inserted one. The other messages are decided in
   rounds, those first that no undecided one could prevent.
4. Paths between meeting points are shortened to a quarter in each step, until each one knows the last
   values of its rows. Rows then take over those of the first meeting point that they come to.

Each step is a join, an aggregation or a running maximum that is split by ``seq`` too, so no task
holds all messages of a batch or of one key.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourlake import schemas, session

#: Messages of one key that a task sorts at most, on average.
ROWS_PER_BUCKET = 1_000_000

_START, _END = -(2**63), 2**63 - 1  # before and after all messages
_HOPS = 8  # messages that a path passes in one job, once few paths are left
#: So many paths are few: they are sent to the messages, which then need no shuffle.
FEW_PATHS = 100_000
#: So many messages are few: they are read again and again without looking for those that paths can still meet.
FEW_MESSAGES = 10_000
#: So many wanted key values are sent to a table, which then need not be shuffled by that key.
FEW_KEYS = 500_000
_PATH = "array<struct<slot: int, key: long, at: long, until: long, asks: boolean>>"


def layout(table: str) -> tuple[list[str], list[str]]:
    """The key columns of a table, and its other columns."""
    keys = schemas.key_columns(table)
    return keys, [c for c in schemas.column_names(table) if c not in keys]


def as_arrays(table: str, time: Column) -> list[Column]:
    """The columns of a table as ``keys`` and ``data``, a form that all tables share.

    Each value of ``data`` comes with the ``time`` when it was set.
    """
    keys, others = layout(table)
    data = [F.when(F.col(c).isNotNull(), F.struct(time.alias("time"), F.col(c).cast("string").alias("value"))) for c in others]
    return [F.array(*[F.col(c).cast("long") for c in keys]).alias("keys"),
            F.array(*data).cast("array<struct<time: long, value: string>>").alias("data")]


def from_arrays(rows: DataFrame, table: str) -> DataFrame:
    places = {c: F.col(part)[i] for part, columns in zip(("keys", "data"), layout(table), strict=True)
              for i, c in enumerate(columns)}
    return rows.select(*[places[f.name].cast(f.dataType).alias(f.name) for f in schemas.TABLES[table].fields])


def running_max(events: DataFrame, values: dict[str, Column], buckets: int, descending: bool = False) -> DataFrame:
    """Add the greatest of each of the ``values`` among the events before each one, of the same ``target``, ``slot`` and ``key``.

    Events follow each other by ``time``, then ``kind``. A task sorts the events of a key. Only keys with more
    than ``ROWS_PER_BUCKET`` are cut into buckets by time; the maxima of whole buckets then pass from one to the next.
    """
    group = ["target", "slot", "key"]
    order = [F.desc("time"), F.desc("kind")] if descending else ["time", "kind"]

    def within(*part: str) -> Window:
        return Window.partitionBy(*group, *part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    frequent = None if buckets == 1 else session.materialize(
        events.groupBy(*group).count().where(F.col("count") > ROWS_PER_BUCKET).select(*group, F.lit(True).alias("_cut")), "frequent-keys")
    if frequent is None or frequent.isEmpty():
        return events.select("*", *[F.max(value).over(within()).alias(name) for name, value in values.items()])
    cut = events.join(F.broadcast(frequent), group, "left")
    low, high = cut.where("_cut").where(F.col("time").between(_START + 1, _END - 1)).agg(
        F.coalesce(F.min("time"), F.lit(0)), F.coalesce(F.max("time"), F.lit(0))).first()
    width = (high - low) // buckets + 1
    bucket = F.when(F.col("time") < low, -1).when(F.col("time") == _END, buckets).otherwise(
        F.floor((F.col("time") - F.lit(low)) / width))
    cut = cut.withColumn("_bucket", F.when(F.col("_cut"), bucket.cast("long")))
    before = Window.partitionBy(*group).orderBy(F.desc("_bucket") if descending else "_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = cut.where("_cut").groupBy(*group, "_bucket").agg(*[F.max(value).alias(f"_whole_{name}") for name, value in values.items()]).select(
        *group, "_bucket", *[F.max(f"_whole_{name}").over(before).alias(f"_before_{name}") for name in values])
    parts = cut.select("*", *[F.max(value).over(within("_bucket")).alias(f"_within_{name}") for name, value in values.items()])
    return parts.join(F.broadcast(whole), [*group, "_bucket"], "left").select(
        *events.columns, *[F.greatest(f"_within_{name}", f"_before_{name}").alias(name) for name in values])


def _later(new: str, old: str) -> Column:
    """The values of ``old``, replaced by those of ``new`` that were sent."""
    return F.expr(f"zip_with({new}, {old}, (new, old) -> coalesce(new, old))")


class Followed(NamedTuple):
    """Paths up to their next meeting point or end, and the ``steps`` they took.

    A step is a wanted key value that a path's row held from ``at`` on, ``until`` the message that reached
    the row next (null: none), and whether it ``asks`` for messages that changed no key. Paths tell whether any step does.
    """

    paths: DataFrame
    steps: DataFrame


class Settlement:
    """The keyed messages of a batch (``target``, ``seq``, ``slot``, ``keys``, ``data``) and what they lead to.

    ``next`` has for each key value the next message that sends other key columns too (``seq``, and whether
    it sends ``all``), and the next one that does not (``calm``).
    """

    def __init__(self, messages: DataFrame, count: int):
        self.count = count
        self.buckets = max(1, math.ceil(count / ROWS_PER_BUCKET))
        messages = messages.withColumn("moves", F.size(F.filter("keys", F.isnotnull)) > 1).withColumn(
            "all", F.forall("keys", F.isnotnull))
        held = messages.select(
            "target", F.col("seq").alias("time"), F.lit(0).alias("kind"), "moves", "all", F.col("slot").alias("own"),
            F.posexplode("keys").alias("slot", "key")).where("key is not null")
        keyed = F.col("own") == F.col("slot")
        linked = running_max(held, {
            "move": F.when(keyed & F.col("moves"), F.struct((-F.col("time")).alias("time"), "all")),
            "calm": F.when(keyed & ~F.col("moves"), -F.col("time")),
        }, self.buckets, descending=True).where("move is not null or calm is not null")
        following = linked.groupBy("target", F.col("time").alias("seq")).agg(F.map_from_entries(F.collect_list(F.struct(
            "slot", F.struct((-F.col("move.time")).alias("seq"), F.col("move.all").alias("all"), (-F.col("calm")).alias("calm"))))).alias("following"))
        self.messages = session.materialize(
            messages.join(following, ["target", "seq"], "left").withColumn(
                "next", F.expr("transform(keys, (k, i) -> following[i])")).drop("following"), "linked-messages")
        #: For each key value that a message is keyed on, the first messages that are.
        first = F.min(F.when(F.col("moves"), F.struct("seq", "all")))
        self.wanted = session.materialize(
            self.messages.groupBy("target", "slot", F.expr("keys[slot]").alias("key")).agg(
                first.alias("move"), F.min(F.when(~F.col("moves"), F.col("seq"))).alias("calm")).select(
                "target", "slot", "key", F.struct("move.seq", "move.all", "calm").alias("first")), "wanted-keys")
        self.wanted_counts = {(r[0], r[1]): r[2] for r in self.wanted.groupBy("target", "slot").count().collect()}

    def touched(self, table: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Rows of a table that no message can reach, as they are, and the others as the start of paths."""
        keys, _ = layout(name)
        flagged = table
        # Rows are widest after the look-ups, so those that shuffle the table come first.
        for i in sorted(range(len(keys)), key=lambda i: -self.wanted_counts.get((name, i), 0)):
            wanted = self.wanted.where((F.col("target") == name) & (F.col("slot") == i)).select(
                F.col("key").alias(f"_key{i}"), F.col("first").alias(f"_first{i}"))
            few = self.wanted_counts.get((name, i), 0) <= FEW_KEYS
            flagged = flagged.join(F.broadcast(wanted) if few else wanted, F.col(keys[i]) == F.col(f"_key{i}"), "left")
        following = F.array(*[F.col(f"_first{i}") for i in range(len(keys))])
        reached = reduce(Column.__or__, [F.col(f"_key{i}").isNotNull() for i in range(len(keys))])
        flagged = session.materialize(flagged.select(
            *table.columns, F.when(reached, following).alias("_next"),
            F.when(reached, F.monotonically_increasing_id()).alias("_row")), "flagged-rows")
        rows = flagged.where("_next is not null").select(
            F.lit(name).alias("target"), F.lit(_START).alias("at"), F.col("_row").alias("row"),
            *as_arrays(name, F.lit(_START)), F.col("_next").alias("next"))
        return flagged.where("_next is null").select(*table.columns), rows

    def births(self, messages: DataFrame) -> DataFrame:
        """The start of the paths of rows that messages insert."""
        return messages.select("target", F.col("seq").alias("at"), F.col("seq").alias("row"), "keys", "data", "next")

    def follow(self, starts: DataFrame) -> Followed:
        """Follow paths to the next meeting point ``link`` (null: to their end).

        What a path has passed is stored once, as ``steps``, and not carried along: a path of many
        messages would else be written again with each of them.
        """
        message = self.messages.where("moves and not all").select(
            "target", F.col("seq").alias("_at"), F.col("keys").alias("_keys"), F.col("data").alias("_data"), F.col("next").alias("_next"))
        # Paths that have come to their end within a job meet an empty message.
        none = message.sparkSession.range(1).select(
            F.explode(F.array(*[F.lit(t) for t in schemas.TABLES])).alias("target"), F.lit(_START).alias("_at"))
        left, hops = self.count, 1 if self.count > FEW_MESSAGES else _HOPS

        def with_path(paths: DataFrame, before: str) -> DataFrame:
            return paths.withColumn("until", F.expr(
                "array_min(transform(filter(next, n -> n.seq is not null), n -> struct(n.seq, n.all)))")).withColumn("path", F.expr(
                    f"concat({before}, cast(filter(transform(next, (n, i) -> if(n is null or keys[i] is null, null, struct(i, keys[i], at, until.seq, "
                    f"coalesce(n.calm < coalesce(until.seq, {_END}), false)))), p -> p is not null) as {_PATH}))"))

        empty = f"cast(array() as {_PATH})"
        paths, parts, steps = with_path(starts.withColumn("first", F.col("at")).withColumn("asks", F.lit(False)), empty), [], []
        while True:
            paths = session.materialize(paths.withColumn("next", F.when(F.expr("not until.all"), F.col("next"))).withColumn(
                "asks", F.col("asks") | F.exists("path", lambda p: p["asks"])), "paths")
            steps.append(paths.select("target", "first", "row", F.inline("path")))
            parts.append(paths.where("until is null or until.all"))
            paths = paths.where("not until.all").withColumn("path", F.expr(empty))
            count, ahead = paths.agg(F.count(F.lit(1)), F.approx_count_distinct("until.seq")).first()
            if not count:
                break
            few = count <= FEW_PATHS
            if len(parts) > 1 and hops == 1:
                # Paths go on to messages that they or the messages before these lead to. All others are done with.
                led = [paths.select("target", F.explode("next.seq").alias("_at")), message.select("target", F.explode("_next.seq").alias("_at"))]
                message = session.materialize(message.join(
                    reduce(DataFrame.unionByName, led).where("_at is not null").distinct(), ["target", "_at"], "left_semi"), "messages-ahead")
                before, left = left, message.count()
                hops = _HOPS if few and (left <= FEW_MESSAGES or 2 * left > before) else 1
            reached = message.unionByName(none, allowMissingColumns=True)
            if not few and ahead <= FEW_KEYS:
                # Many paths often go on to few messages: only those are shuffled.
                reached = reached.join(F.broadcast(paths.select("target", F.col("until.seq").alias("_at")).distinct()), ["target", "_at"], "left_semi")
            for _ in range(hops if few else 1):
                passed = paths.withColumn("_at", F.expr(f"coalesce(if(until.all, null, until.seq), {_START})"))
                passed = (F.broadcast(passed) if few else passed).join(reached, ["target", "_at"])
                on = F.col("_keys").isNotNull()
                paths = with_path(passed.select(
                    "target", "first", "row", "asks", F.when(on, F.col("_at")).otherwise(F.col("at")).alias("at"),
                    F.when(on, _later("_keys", "keys")).otherwise(F.col("keys")).alias("keys"),
                    F.when(on, _later("_data", "data")).otherwise(F.col("data")).alias("data"),
                    F.when(on, F.expr("transform(_keys, (k, i) -> if(k is null, next[i], _next[i]))")).otherwise(F.col("next")).alias("next"),
                    F.col("path").alias("_path"), on.alias("_on")), "_path").withColumn(
                        "path", F.when(F.col("_on"), F.col("path")).otherwise(F.col("_path"))).drop("_path", "_on")
        return Followed(reduce(DataFrame.unionByName, [p.select(
            "target", "first", "row", F.col("until.seq").alias("link"), "keys", "data", "asks") for p in parts]),
            reduce(DataFrame.unionByName, steps))

    def spans(self, steps: DataFrame) -> DataFrame:
        """From when until when key values are held."""
        return steps.groupBy("target", "slot", "key", F.col("at").alias("time")).agg(
            F.max(F.coalesce("until", F.lit(_END))).alias("until"))

    def unreached(self, messages: DataFrame, spans: DataFrame) -> DataFrame:
        """``target`` and ``seq`` of the messages whose key value nothing holds at their turn."""
        turns = messages.select("target", "slot", F.expr("keys[slot]").alias("key"), F.col("seq").alias("time"))
        events = spans.withColumn("kind", F.lit(1)).unionByName(turns.withColumn("kind", F.lit(0)), allowMissingColumns=True)
        return running_max(events, {"held": F.col("until")}, self.buckets).where(
            "kind = 0 and (held is null or held < time)").select("target", F.col("time").alias("seq"))

    def settle(self, stored: DataFrame) -> DataFrame:
        """The last ``keys`` and ``data`` of all rows that messages reach or insert."""
        some, whole = self.messages.where("not all"), self.messages.where("all")
        followed = self.follow(stored.unionByName(self.births(whole)))
        stored, points = (Followed(*[part.where(F.col("first") == _START if old else F.col("first") != _START) for part in followed])
                          for old in (True, False))
        certain = session.materialize(self.spans(followed.steps), "held-keys")
        undecided = session.materialize(some.join(self.unreached(some, certain), ["target", "seq"], "left_semi"), "undecided")
        rows = [stored]
        while not undecided.isEmpty():
            possible = self.follow(self.births(undecided))
            free = session.materialize(self.unreached(undecided, self.spans(possible.steps)), "inserting")
            # What a message leads to if it inserts a row is known from following all undecided ones.
            inserted = Followed(*[part.join(free.withColumnRenamed("seq", "first"), ["target", "first"], "left_semi") for part in possible])
            rows.append(inserted)
            new = session.materialize(self.spans(inserted.steps), "held-keys")
            certain = certain.unionByName(new)
            left = undecided.join(free, ["target", "seq"], "left_anti")
            undecided = session.materialize(left.join(self.unreached(left, new), ["target", "seq"], "left_semi"), "undecided")
        last = self.last_values(self.with_calm(points))
        inserting = self.unreached(whole, certain).join(last, ["target", "seq"]).select("target", "keys", F.expr("data.value").alias("data"))
        paths = session.materialize(self.with_calm(Followed(*[reduce(DataFrame.unionByName, parts) for parts in zip(*rows, strict=True)])).select(
            "target", "link", F.when(F.col("link").isNull(), F.col("keys")).alias("keys"), F.expr("data.value").alias("data")), "followed-rows")
        ends = last.select("target", F.col("seq").alias("link"), F.col("keys").alias("_keys"), F.expr("data.value").alias("_data"))
        met = paths.where("link is not null").drop("keys").join(ends, ["target", "link"]).select(
            "target", F.col("_keys").alias("keys"), _later("_data", "data").alias("data"))
        return paths.where("link is null").drop("link").unionByName(met).unionByName(inserting)

    def with_calm(self, followed: Followed) -> DataFrame:
        """Add to the data of paths what messages sent that changed no key."""
        calm = self.messages.where("not moves and exists(data, d -> d is not null)").select(
            "target", "slot", F.expr("keys[slot]").alias("key"), F.col("seq").alias("time"), "data")
        paths, steps = followed
        asked = steps.where("asks").select("target", "first", "row", "slot", "key", "at", F.coalesce("until", F.lit(_END)).alias("time"))
        events = calm.withColumn("kind", F.lit(0)).unionByName(
            asked.select("target", "slot", "key", "time").distinct().withColumn("kind", F.lit(1)), allowMissingColumns=True)
        width = max(len(layout(t)[1]) for t in schemas.TABLES)
        answers = running_max(events, {f"_last{i}": F.get("data", F.lit(i)) for i in range(width)}, self.buckets).where(
            "kind = 1").drop("kind", "data")
        sent = asked.join(answers, ["target", "slot", "key", "time"]).groupBy("target", "first", "row").agg(F.array(*[
            F.max(F.when(F.col(f"_last{i}.time") > F.col("at"), F.col(f"_last{i}"))) for i in range(width)]).alias("_sent"))
        changed = paths.where("asks").join(sent, ["target", "first", "row"], "left").withColumn("data", F.expr(
            "transform(data, (d, i) -> if(d is null or _sent[i].time > d.time, coalesce(_sent[i], d), d))")).drop("_sent")
        return paths.where("not asks").unionByName(changed).drop("asks")

    def last_values(self, points: DataFrame) -> DataFrame:
        """Each meeting point ``seq`` with the ``keys`` and ``data`` that its rows end with."""
        points = session.materialize(points.select("target", F.col("first").alias("seq"), "link", "keys", "data"), "meeting-points")

        def ahead(ends: DataFrame) -> DataFrame:
            # The last point of a path leads to itself: passing it again changes nothing.
            return ends.select("target", F.col("seq").alias("link"), F.coalesce("link", "seq").alias("_link"), F.col("link").isNull().alias("_last"),
                               F.col("keys").alias("_keys"), F.col("data").alias("_data"))

        # Only points that others lead to lie within paths.
        linked = points.where("link is not null").select("target", F.col("link").alias("seq")).distinct()
        within = session.materialize(points.join(linked, ["target", "seq"], "left_semi"), "paths")
        done = within.where("link is null")
        going = within.where("link is not null")
        while count := going.count():
            further = ahead(done.unionByName(going))
            for _ in range(3):  # a path's length shrinks to a quarter
                going = (F.broadcast(going) if count <= FEW_PATHS else going).join(further, ["target", "link"]).select(
                    "target", "seq", F.col("_link").alias("link"), F.col("_last").alias("last"), F.col("_keys").alias("keys"),
                    _later("_data", "data").alias("data"))
            going = session.materialize(going.select(
                "target", "seq", F.when(~F.col("last"), F.col("link")).alias("link"), "keys", "data"), "paths")
            done, going = done.unionByName(going.where("link is null")), going.where("link is not null")
        led = points.where("link is not null").join(ahead(done), ["target", "link"]).select(
            "target", "seq", F.col("_keys").alias("keys"), _later("_data", "data").alias("data"))
        return session.materialize(points.where("link is null").drop("link").unionByName(led), "last-values")


def apply_changing_keys(tables: dict[str, DataFrame], patches: dict[str, DataFrame], count: int) -> dict[str, DataFrame]:
    """Apply the keyed ones of ``count`` patches; the result is that of applying them one at a time in ``seq`` order."""
    messages = reduce(DataFrame.unionByName, [
        part.where(F.col("key_column").isNotNull()).select(
            F.lit(name).alias("target"), "seq",
            (F.array_position(F.array(*[F.lit(c) for c in layout(name)[0]]), F.col("key_column")) - 1).cast("int").alias("slot"),
            *as_arrays(name, F.col("seq")))
        for name, part in patches.items()])
    work = Settlement(messages, count)
    rest, reached = {}, []
    for name, table in tables.items():
        rest[name], rows = work.touched(table, name)
        reached.append(rows)
    final = session.materialize(work.settle(reduce(DataFrame.unionByName, reached)), "settled-rows")
    return {name: rest[name].unionByName(from_arrays(final.where(F.col("target") == name), name)) for name in tables}
