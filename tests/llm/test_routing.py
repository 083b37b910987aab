"""Filters over hashes: none of the keys is lost, and the exact test makes no mistake among known values."""

import numpy as np

from tourlake.llm import routing


def test_exact_test_of_known_values(spark):
    known = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 60_000)
    frame = lambda values: spark.createDataFrame([(int(v),) for v in values], "value long")
    everything = frame(known)
    for count in (0, 1, 20_000, len(known)):
        keys = known[:count]
        may_be, exact = routing.may_be_in(frame(keys)), routing.is_in(frame(keys), everything)
        assert may_be(keys).all()
        assert exact(known).tolist() == [i < count for i in range(len(known))]
