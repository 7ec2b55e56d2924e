import random

import pytest
from pyspark.sql import functions as F

from polymask.operators.components import connected_components
from polymask.operators.spatial_join import bbox_join


def random_boxes(rng, n, start):
    rows = []
    for i in range(n):
        x, y = rng.uniform(-62, -58), rng.uniform(-12, -8)
        kind = rng.random()
        w = 0 if kind < 0.05 else (rng.uniform(1, 3) if kind > 0.95 else rng.uniform(0, 0.05))
        h = 0 if kind < 0.05 else (rng.uniform(1, 3) if kind > 0.95 else rng.uniform(0, 0.05))
        rows.append((start + i, x, y, x + w, y + h))
    # exact touches: shared edge and shared corner with the first box
    i0, x0, y0, x1, y1 = rows[0]
    rows.append((start + n, x1, y0, x1 + 0.01, y1))
    rows.append((start + n + 1, x1, y1, x1 + 0.01, y1 + 0.01))
    return rows


@pytest.mark.parametrize("cell", [None, 0.001, 0.5])
def test_grid_join_equals_brute_force(spark, cell):
    rng = random.Random(7)
    left = random_boxes(rng, 300, 0)
    right = random_boxes(rng, 200, 10000)
    ldf = spark.createDataFrame(left, "lid long, l_xmin double, l_ymin double, l_xmax double, l_ymax double")
    rdf = spark.createDataFrame(right, "rid long, r_xmin double, r_ymin double, r_xmax double, r_ymax double")
    got = bbox_join(ldf, rdf, "l_", "r_", cell).select("lid", "rid").collect()
    pairs = [(r["lid"], r["rid"]) for r in got]
    assert len(pairs) == len(set(pairs)), "a pair came out twice"
    expected = {(a[0], b[0]) for a in left for b in right
                if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]}
    assert set(pairs) == expected


def test_a_table_joined_with_itself_gives_each_pair_once(spark):
    boxes = random_boxes(random.Random(11), 300, 0)
    boxes.append((0, *boxes[5][1:3], *boxes[6][3:]))  # an id may occur twice; its rows are no pair
    ldf = spark.createDataFrame(boxes, "lid long, l_xmin double, l_ymin double, l_xmax double, l_ymax double")
    rdf = spark.createDataFrame(boxes, "rid long, r_xmin double, r_ymin double, r_xmax double, r_ymax double")
    got = [tuple(sorted(r)) for r in bbox_join(ldf, rdf, "l_", "r_", once=("lid", "rid")).select("lid", "rid").collect()]
    expected = [(a[0], b[0]) for a in boxes for b in boxes
                if a[0] < b[0] and a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]]
    assert sorted(got) == sorted(expected)


def test_grid_join_plan_has_no_nested_loop(spark):
    ldf = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0)], "lid long, l_xmin double, l_ymin double, l_xmax double, l_ymax double")
    rdf = spark.createDataFrame([(2, 0.5, 0.5, 2.0, 2.0)], "rid long, r_xmin double, r_ymin double, r_xmax double, r_ymax double")
    plan = bbox_join(ldf, rdf, "l_", "r_", 0.5)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def union_find(n_ids, edges):
    parent = {i: i for i in n_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: min(j for j in n_ids if find(j) == find(i)) for i in n_ids}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    ids = list(range(1, 200))
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(120)]
    edges += [(i, i + 1) for i in range(150, 190)]  # a long chain
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == union_find(ids, edges)


def test_components_on_struct_ids(spark):
    v = spark.createDataFrame([((3, 1),), ((1, 2),), ((2, 0),)], "id struct<g:long,p:long>")
    e = spark.createDataFrame([((3, 1), (1, 2))], "src struct<g:long,p:long>, dst struct<g:long,p:long>")
    got = {tuple(r["id"]): tuple(r["component"]) for r in connected_components(v, e).collect()}
    assert got == {(3, 1): (1, 2), (1, 2): (1, 2), (2, 0): (2, 0)}


def test_chain_with_ids_in_any_order(spark, monkeypatch):
    """Rounds grow with the logarithm of a chain's length, also when ids jump up and down along it."""
    rng = random.Random(5)
    ids = [f"{i:04d}" for i in range(400)]
    rng.shuffle(ids)
    rounds = []
    checkpoint = type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda self, *a: rounds.append(1) or checkpoint(self, *a))
    v = spark.createDataFrame([(i,) for i in [*ids, "alone"]], "id string")
    e = spark.createDataFrame(list(zip(ids, ids[1:])), "src string, dst string")
    got = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == {i: "0000" for i in ids} | {"alone": "alone"}
    assert len(rounds) < 25
