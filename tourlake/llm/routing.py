"""Pick out the few rows that a later join needs, before their texts are shuffled."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.session import materialize

#: Size of the bitmap at most, as a power of two of bits (32 MB).
MAX_BITS = 28


def may_be_in(keys: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that is true for all values in the only column of ``keys``, and for few others.

    The keys are hashes (64-bit integers). Their leading bits set a bitmap whose
    size follows their number up to a fixed maximum; beyond that more values pass,
    none is lost.
    """
    keys = keys.toDF("key")
    bits = min(MAX_BITS, max(10, (16 * keys.count()).bit_length()))
    slot = F.shiftrightunsigned("key", 64 - bits)
    found = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - bits}) & 63 as int))")).alias("bits"))
    found = found.toArrow()  # 2 ** (MAX_BITS - 6) rows at most
    bitmap = np.zeros(1 << bits - 6, np.uint64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint64)
    shared = keys.sparkSession.sparkContext.broadcast(bitmap)

    def look_up(values: np.ndarray) -> np.ndarray:
        at = values.astype(np.uint64) >> np.uint64(64 - bits)
        return (shared.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    return look_up


def is_in(keys: DataFrame, known: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that tells exactly which of the ``known`` values are in the only column of ``keys``.

    Values that pass the first filter by mistake fill a second one, keys that pass that by mistake a
    third, and so on: each is many times smaller than the one before. The first filter that a value
    does not pass decides.
    """
    inside = keys.toDF("key")
    outside = known.toDF("key").join(inside, "key", "left_anti")
    tests = []
    while not tests or not inside.isEmpty():
        turn = 13 * len(tests) % 64  # other bits lead in each filter
        turned = F.col("key") if not turn else F.shiftleft("key", turn).bitwiseOR(F.shiftrightunsigned("key", 64 - turn))
        test = may_be_in(inside.select(turned))
        tests.append((np.uint64(turn), test))
        mistaken = materialize(outside.where(_as_column(test, turned)), "mistaken")
        inside, outside = mistaken, inside

    def look_up(values: np.ndarray) -> np.ndarray:
        values = values.astype(np.uint64)
        found, open_ = np.zeros(len(values), bool), np.ones(len(values), bool)
        for level, (turn, test) in enumerate(tests):
            passed = test(values << turn | values >> (np.uint64(64) - turn) if turn else values)
            found[open_ & ~passed] = level % 2 == 1
            open_ &= passed
        found[open_] = len(tests) % 2 == 1
        return found

    return look_up


def column_may_be_in(key: Column, keys: DataFrame) -> Column:
    """``may_be_in`` for a column of hashes."""
    return _as_column(may_be_in(keys), key)


def column_is_in(key: Column, keys: DataFrame, known: DataFrame) -> Column:
    """``is_in`` for a column of hashes."""
    return _as_column(is_in(keys, known), key)


def _as_column(look_up: Callable[[np.ndarray], np.ndarray], key: Column) -> Column:
    @F.arrow_udf("boolean")
    def run(values: pa.Array) -> pa.Array:
        return pa.array(look_up(values.to_numpy()))

    return run(key)
