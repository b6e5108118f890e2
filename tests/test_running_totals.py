"""Counts and maxima over a key's earlier rows, for keys with very many buckets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logtiming.operators.ordered import count_before, greatest_before


@pytest.mark.parametrize("span", [1, 5, 3600])
def test_matches_a_loop_over_each_key(spark, span):
    rng = random.Random(3)
    rows = [(key, rng.randrange(-40, 40), i, rng.randrange(100), rng.random() < 0.3) for i, key in enumerate("aaab" * 60)]
    df = spark.createDataFrame(rows, "key string, slot int, id int, value int, flag boolean")
    order = ["slot", "id"]
    counted = {r.id: r.before for r in count_before(df, ["key"], "slot", order, F.col("flag"), span).collect()}
    greatest = {r.id: r.greatest for r in greatest_before(df, ["key"], "slot", order, "value", span).collect()}
    for key, slot, i, *_ in rows:
        earlier = [r for r in rows if r[0] == key and (r[1], r[2]) < (slot, i)]
        assert counted[i] == sum(r[4] for r in earlier)
        assert greatest[i] == max((r[3] for r in earlier), default=None)


def test_a_thread_that_writes_every_second_for_days(spark):
    seconds = 3 * 86_400
    df = spark.range(seconds).select(F.lit("t").alias("thread"), F.col("id").alias("second"), (F.col("id") % 7 == 0).alias("flag"))
    counted = count_before(df, ["thread"], "second", ["second"], F.col("flag"))
    assert counted.where(F.col("before") != F.ceil(F.col("second") / 7)).count() == 0 and counted.count() == seconds
