"""Joins by similarity and by steps, against comparing everything."""

import random
from collections import deque
from itertools import product

import duckdb
import pytest

from oracle import as_bag
from payatlas.operators.similar_names import within_edits
from payatlas.plans import gazetteer, suggestions, territories


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_no_similar_text_is_missed(spark, most):
    pick = random.Random(5)
    texts = {"".join(pick.choice("abü") for _ in range(pick.randint(0, 9))) for _ in range(120)}
    frame = spark.createDataFrame([(t,) for t in [*sorted(texts), None]], "name string")
    found = {tuple(r) for r in within_edits(frame, frame, "name", most).collect()}
    assert found == {(a, b, edits(a, b)) for a, b in product(texts, texts) if edits(a, b) <= most}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_suggestions_match_all_pairs(spark, data_root, which):
    folder = f"{data_root}/{which}"
    con = duckdb.connect()
    for table in ("suburb_bounds", "postcodes"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    neighbours = gazetteer.suburb_neighbours(spark, folder).toPandas()
    con.register("suburb_neighbours", neighbours)
    expected = as_bag(con.execute(suggestions.SUGGEST_SUBURB_POSTCODES_SQL).fetchall())
    found = as_bag(tuple(r) for r in suggestions.suggest_suburb_postcodes(spark, folder).collect())
    assert found == expected and found


def test_fewest_steps_match_a_walk(spark):
    pick = random.Random(8)
    nodes = range(60)
    pairs = {(n, n + 1) for n in range(0, 30)} | {(pick.choice(nodes), pick.choice(nodes)) for _ in range(25)}
    links = {(a, b) for p in pairs for a, b in (p, p[::-1]) if a != b}
    seeds = [(0, "b"), (0, "c"), (45, "a"), (59, "d"), (99, "e")]
    expected = {}
    for start, label in seeds:
        steps, queue = {start: 0}, deque([start])
        while queue:
            at = queue.popleft()
            for a, b in links:
                if a == at and b not in steps:
                    steps[b] = steps[at] + 1
                    queue.append(b)
        for node, n in steps.items():
            expected[node] = min(expected.get(node, (n, label)), (n, label))
    found = territories.fewest_steps(spark.createDataFrame(seeds, "node int, label string"),
                                     spark.createDataFrame(sorted(links), "node int, other int"))
    assert {(r.node, (r.steps, r.label)) for r in found.collect()} == set(expected.items())


def test_extended_territories_lead_back_to_their_start(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = {r.feature_no: r for r in territories.extend_sales_territories(spark, folder).collect()}
    around = {}
    for a, b, *_ in gazetteer.suburb_neighbours(spark, folder).collect():
        around.setdefault(a, []).append(b)
        around.setdefault(b, []).append(a)
    for feature, row in found.items():
        near = [found[n] for n in around.get(feature, []) if n in found]
        if row.steps is None:
            assert row.territory == "Other" and all(n.steps is None for n in near)
        elif row.steps:
            assert min(n.steps for n in near if n.steps is not None) == row.steps - 1
            assert any((n.territory, n.steps) == (row.territory, row.steps - 1) for n in near)
    assert len({r.territory for r in found.values()}) > 1
