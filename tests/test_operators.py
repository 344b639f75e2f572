"""Operators against brute-force versions on small generated data with a hot key."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokewise.operators import graph
from spokewise.operators.graph import connected_components, pagerank
from spokewise.operators.intervals import overlap_summary, overlapping_pairs
from spokewise.operators.keyed import first_per_key
from spokewise.operators.ordered import previous_row, running_total, time_bucket


def _events(spark, n=600, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 15)}"
        start = 1_600_000_000 + rng.randint(0, 40 * 3600)
        rows.append((key, i, start, start + rng.randint(1, 3 * 3600), f"s{rng.randint(0, 5)}"))
    df = spark.createDataFrame(rows, "k string, id int, s long, e long, dest string")
    return df.select(
        "k", "id", "dest",
        F.timestamp_seconds("s").alias("start"), F.timestamp_seconds("e").alias("end"),
    )


def test_previous_row_matches_lag(spark):
    df = _events(spark)
    got = previous_row(df, ["k"], ["start", "id"], time_bucket("start", 1800), ["dest", "end"])
    w = Window.partitionBy("k").orderBy("start", "id")
    want = df.withColumn("prev_dest", F.lag("dest").over(w)).withColumn("prev_end", F.lag("end").over(w))
    cols = ["k", "id", "prev_dest", "prev_end"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_running_total_matches_window(spark):
    df = _events(spark).withColumn("v", F.col("id") % 7)
    got = running_total(df, ["k"], ["start", "id"], time_bucket("start", 900), "v", "acc")
    w = Window.partitionBy("k").orderBy("start", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("acc", F.sum("v").over(w))
    assert sorted(got.select("id", "acc").collect()) == sorted(want.select("id", "acc").collect())


def test_overlaps_match_brute_force(spark):
    df = _events(spark, n=300)
    rows = df.collect()
    want_pairs = set()
    for a in rows:
        for b in rows:
            if a["k"] == b["k"] and (a["start"], a["id"]) < (b["start"], b["id"]):
                if a["start"] < b["end"] and b["start"] < a["end"]:
                    want_pairs.add((a["k"], a["id"], b["id"]))
    got = overlapping_pairs(df, ["k"], "start", "end", ["id"], ["id"], bucket_seconds=1200)
    assert {(r["k"], r["id_a"], r["id_b"]) for r in got.collect()} == want_pairs

    summary = {r["k"]: (r["pairs"], r["max_concurrent"]) for r in
               overlap_summary(df, ["k"], "start", "end", ["id"], bucket_seconds=1200).collect()}
    for key in {r["k"] for r in rows}:
        mine = [r for r in rows if r["k"] == key]
        points = sorted([(r["start"], 1) for r in mine] + [(r["end"], -1) for r in mine], key=lambda p: (p[0], p[1]))
        active = peak = 0
        for _, d in points:
            active += d
            peak = max(peak, active)
        pairs = sum(1 for p in want_pairs if p[0] == key)
        assert summary[key] == (pairs, peak)


def test_span_with_a_far_end_meets_all_its_partners(spark):
    short = spark.range(1, 2502).selectExpr("'a' k", "timestamp_seconds(id * 60) start", "timestamp_seconds(id * 60 + 30) end", "id")
    far = spark.sql("select 'a' k, timestamp_seconds(0) start, timestamp_seconds(1000000) end, 0L id")
    got = overlapping_pairs(short.union(far), ["k"], "start", "end", ["id"], ["id"])
    assert sorted(tuple(row) for row in got.select("id_a", "id_b").collect()) == [(0, i) for i in range(1, 2502)]


def test_first_per_key_ignores_partitioning(spark):
    df = _events(spark).withColumn("line", F.col("id") % 13)
    a = first_per_key(df.repartition(7), ["k", "dest"], ["line", "id"], ["start"])
    b = first_per_key(df.repartition(2, "id"), ["k", "dest"], ["line", "id"], ["start"])
    assert sorted(a.collect()) == sorted(b.collect())


def test_pagerank_matches_linear_solve(spark):
    rng = random.Random(3)
    names = [f"n{i}" for i in range(30)]
    edges = [(rng.choice(names[:22]), rng.choice(names), rng.randint(1, 5)) for _ in range(90)]
    edges.append(("n1", "n1", 4))
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    got = {r["node"]: r["rank"] for r in pagerank(nodes, spark.createDataFrame(edges, "src string, dst string, weight long")).collect()}
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[idx[d], idx[s]] += x
    out = w.sum(axis=0)
    m = np.divide(w, out, out=np.zeros_like(w), where=out > 0)
    dangling = (out == 0).astype(float)
    a = np.eye(n) - 0.85 * m - 0.85 * np.outer(np.ones(n) / n, dangling)
    r = np.linalg.solve(a, np.full(n, 0.15 / n))
    for name in names:
        assert abs(got[name] - r[idx[name]]) <= 1e-6 * r[idx[name]]


def test_components_match_union_find(spark):
    rng = random.Random(5)
    names = [f"v{i:02d}" for i in range(40)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(25)]
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: min(m for m in names if find(m) == find(n)) for n in names}
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    got = connected_components(nodes, spark.createDataFrame(edges, "src string, dst string"))
    assert {r["node"]: r["component"] for r in got.collect()} == want


def test_components_of_texts_are_spread_as_numbers(spark, monkeypatch):
    types = []
    spread = graph._spread_smallest

    def watched(nodes, edges):
        types.extend(field.dataType.simpleString() for field in [*nodes.schema, *edges.schema])
        return spread(nodes, edges)

    monkeypatch.setattr(graph, "_spread_smallest", watched)
    nodes = spark.createDataFrame([(n,) for n in ["é", "z", "Z", "a", "10", "9", None]], "node string")
    edges = spark.createDataFrame([("é", "z"), ("a", "Z"), ("9", "10"), ("z", "z")], "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {"é": "z", "z": "z", "Z": "Z", "a": "Z", "10": "10", "9": "10", None: None}
    assert types == ["bigint"] * 3


def test_first_per_key_limits_each_key_before_the_shuffle(spark):
    # A key repeated by many copies must shrink in every map task before it moves.
    df = spark.range(0, 2000).select(
        F.substring(F.concat(F.lit("hot"), F.col("id").cast("string")), 1, 3).alias("k"),
        (F.col("id") % 3).alias("line"), F.col("id").alias("v")
    )
    plan = first_per_key(df, ["k"], ["line"], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    row = first_per_key(df.repartition(9), ["k"], ["line"], ["v"]).collect()
    assert [tuple(r) for r in row] == [("hot", 0, 0)]


def test_first_per_key_combines_map_side_when_group_limits_are_off(spark):
    df = spark.range(0, 2000).select(
        F.substring(F.concat(F.lit("hot"), F.col("id").cast("string")), 1, 3).alias("k"),
        (F.col("id") % 3).alias("line"), F.col("id").alias("v")
    )
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        got = first_per_key(df.repartition(9), ["k"], ["line"], ["v"])
        plan = got._jdf.queryExecution().executedPlan().toString()
        rows = [tuple(r) for r in got.collect()]
    finally:
        spark.conf.set(key, old)
    assert "Window" not in plan and "Aggregate" in plan
    assert rows == [("hot", 0, 0)]
