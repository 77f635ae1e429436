"""Shards of exact size, and the law of the communication matrix."""

import numpy as np

from bosun.llm import sharding


def test_sizes_and_slots(spark):
    rows = [(i, f"t{i % 50}") for i in range(1000)] + [(1, "t1")] * 30 + [(None, None)] * 7
    table = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, shard int").repartition(6)
    got = sharding.shuffle_into_shards(table, 7, blocks=16).toPandas()
    assert sorted(map(str, zip(got.doc_id.astype("Int64"), got.text))) == sorted(
        map(str, zip(*(lambda d: (d.doc_id.astype("Int64"), d.text))(table.toPandas()))))
    sizes = got.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(sizes) == 7 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    again = sharding.shuffle_into_shards(table.repartition(3), 7, blocks=16).toPandas()
    order = ["doc_id", "text", "shard", "slot"]
    assert got[order].sort_values(order).reset_index(drop=True).equals(again[order].sort_values(order).reset_index(drop=True))


def test_no_rows(spark):
    assert sharding.shuffle_into_shards(spark.createDataFrame([], "doc_id long"), 3).collect() == []


def test_draws_follow_the_hypergeometric_law(spark):
    marked, drawn, total, n = 30, 25, 80, 20_000
    draw = sharding._hypergeometric(f"{marked}L", f"{drawn}L", f"{total}L", sharding._uniform("9", "id"))
    got = np.array([r[0] for r in spark.range(n).selectExpr(draw).collect()])
    expected = np.random.default_rng(1).hypergeometric(marked, total - marked, drawn, 400_000)
    for value in range(5, 15):
        assert abs((got == value).mean() - (expected == value).mean()) < 0.012
    edge = "struct(" + ", ".join(sharding._hypergeometric(f"{k}L", f"{m}L", f"{t}L", "0.7D") for k, m, t in
                                 [(0, 5, 9), (9, 5, 9), (4, 0, 9), (4, 9, 9), (0, 0, 0)]) + ")"
    assert tuple(spark.range(1).selectExpr(edge).first()[0]) == (0, 5, 0, 4, 0)
