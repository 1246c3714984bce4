"""Running counts and exact quantiles against NumPy, with ties, a hot group and tiny groups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillmark.operators.ordered import exact_quantiles, running_counts


@pytest.fixture(scope="module")
def groups():
    draw = np.random.default_rng(3)
    return {"hot": np.round(draw.normal(size=3000), 3), "tied": np.repeat([0.25, -1.0, 7.0], [500, 3, 1]),
            "pair": np.array([2.0, 5.0]), "one": np.array([4.0])}


@pytest.fixture(scope="module")
def rows(spark, groups):
    return spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs] + [("one", None)],
                                 "g string, score double")


def test_quantiles_equal_numpy_and_the_built_in_aggregate(rows, groups):
    levels = [0.0, 0.2, 1 / 3, 0.5, 0.61, 1.0]
    got = {(r.g, r.level): r.quantile for r in exact_quantiles(rows, ["g"], "score", levels).collect()}
    assert len(got) == len(groups) * len(levels)
    for g, values in groups.items():
        assert [got[g, x] for x in levels] == pytest.approx(list(np.quantile(values, levels)), abs=1e-12)
    for r in rows.groupBy("g").agg(F.percentile("score", levels).alias("q")).collect():
        assert [got[r.g, x] for x in levels] == r.q


def test_running_counts_and_a_hot_group_spread_over_ranges(rows, groups):
    counted = rows.dropna().withColumn("n", F.lit(1))
    got = running_counts(counted, ["g"], "score", ["n"]).collect()
    for g, values in groups.items():
        mine = sorted((r.score, r.n, r.upto_n) for r in got if r.g == g)
        distinct, n = np.unique(values, return_counts=True)
        assert mine == list(zip(distinct.tolist(), n.tolist(), np.cumsum(n).tolist(), strict=True))
    sizes = {}
    for r in got:
        sizes[r.part] = sizes.get(r.part, 0) + 1
    assert len({r.part for r in got if r.g == "hot"}) > 4 and max(sizes.values()) < len(got) / 2


def test_no_rows(rows):
    assert exact_quantiles(rows.filter("false"), ["g"], "score", [0.5]).count() == 0
