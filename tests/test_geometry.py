import json

import pytest

import brute_geometry as B
from payatlas.plans import gazetteer as G

SUBURBS = ("feature_no long, lc_ply_pid string, loc_pid string, nsw_loca_2 string, "
           "geometry_type string, coordinates string")
LGAS = ("feature_no long, lg_ply_pid string, nsw_lga__3 string, nsw_lga__2 string, "
        "geometry_type string, coordinates string")


def square(x0, y0, size, hole=None):
    ring = [[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size], [x0, y0]]
    rings = [ring]
    if hole:
        hx, hy, hs = hole
        rings.append([[hx, hy], [hx, hy + hs], [hx + hs, hy + hs], [hx + hs, hy], [hx, hy]])
    return rings


def poly(rings):
    return ("Polygon", json.dumps(rings))


def pairs_of(spark, folder):
    return {(r["suburb_feature_no"], r["lga_feature_no"])
            for r in G.suburb_lga_pairs(spark, folder).collect()}


def test_hand_made_cases(spark, folder):
    lga_square = square(0.0, 0.0, 1.0)
    holed = square(10.0, 0.0, 3.0, hole=(11.0, 1.0, 1.0))
    u_shape = [[[20.0, 0.0], [23.0, 0.0], [23.0, 3.0], [22.0, 3.0], [22.0, 1.0],
                [21.0, 1.0], [21.0, 3.0], [20.0, 3.0], [20.0, 0.0]]]
    multi = ("MultiPolygon", json.dumps([square(40.0, 40.0, 1.0), square(30.0, 0.0, 1.0)]))
    folder("lga_bounds", [
        (1, "L1", "SQUARE", "SQUARE COUNCIL", *poly(lga_square)),
        (2, "L2", "HOLED", "HOLED COUNCIL", *poly(holed)),
        (3, "L3", "U", "U COUNCIL", *poly(u_shape)),
        (4, "L4", None, "NO NAME", *multi),
        (5, "L5", "EMPTY", "EMPTY", "Polygon", "[]"),
    ], LGAS)
    cross = [[[0.4, -0.5], [0.6, -0.5], [0.6, 1.5], [0.4, 1.5], [0.4, -0.5]]]
    folder("suburb_bounds", [
        (1, "s1", "NSW1", "EDGE", *poly(square(1.0, 0.2, 0.5))),        # shares part of an edge
        (2, "s2", "NSW2", "CORNER", *poly(square(1.0, 1.0, 0.5))),      # shares one corner
        (3, "s3", "NSW3", "INSIDE", *poly(square(0.2, 0.2, 0.2))),      # contained
        (4, "s4", "NSW4", "CROSS", *poly(cross)),                       # crosses, no vertex inside
        (5, "s5", "NSW5", "IN HOLE", *poly(square(11.2, 1.2, 0.5))),    # wholly inside the hole
        (6, "s6", "NSW6", "NOTCH", *poly(square(21.2, 1.5, 0.5))),      # in the notch of the U
        (7, "s7", "NSW7", "SECOND PART", *poly(square(30.5, 0.5, 2.0))),  # meets the 2nd part only
        (8, "s8", "NSW8", "NO GEOMETRY", None, None),
        (9, "s9", "NSW9", "FAR", *poly(square(5.0, 5.0, 0.5))),
        (10, "s10", "NSW10", "AROUND", *poly(square(-1.0, -1.0, 3.0))),  # contains the square
    ], SUBURBS)
    got = pairs_of(spark, folder.path)
    assert got == {(1, 1), (2, 1), (3, 1), (4, 1), (7, 4), (10, 1)}


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_pairs_equal_brute_force(spark, data_root, which):
    import duckdb
    folder = f"{data_root}/{which}"
    con = duckdb.connect()
    sub = {r[0]: B.decode(r[1], r[2]) for r in con.execute(
        f"select feature_no, geometry_type, coordinates from '{folder}/suburb_bounds.parquet'").fetchall()}
    lga = {r[0]: B.decode(r[1], r[2]) for r in con.execute(
        f"select feature_no, geometry_type, coordinates from '{folder}/lga_bounds.parquet'").fetchall()}
    assert pairs_of(spark, folder) == B.all_pairs(sub, lga)
    neighbours = {(r["feature_no_a"], r["feature_no_b"])
                  for r in G.suburb_neighbours(spark, folder).collect()}
    assert neighbours == B.all_pairs(sub, sub, same=True)


def test_decode_counts(spark, folder):
    folder("suburb_bounds", [
        (1, "a", "NSW012", "A", *poly(square(0.0, 0.0, 1.0, hole=(0.2, 0.2, 0.1)))),
        (2, "b", "NSW", "B", "MultiPolygon", json.dumps([square(0, 0, 1), square(5, 5, 1)])),
        (3, "c", "NSW1a", None, "Polygon", "[]"),
        (4, "d", "nsw1", "D", "Point", "[1, 2]"),
        (5, "e", None, "E", None, None),
        (6, "f", "NSW1\n", "F", "Polygon", json.dumps([[[0, 0], [1, 0], [1, 1]]])),
    ], SUBURBS)
    folder("lga_bounds", [(1, "L1", None, "NAMELESS", *poly(square(0.0, 0.0, 1.0)))], LGAS)
    rows = {r["feature_no"]: r for r in G.decode_suburb_layer(spark, folder.path).collect()}
    assert (rows[1]["parts"], rows[1]["rings"], rows[1]["points"]) == (1, 2, 10)
    assert (rows[2]["parts"], rows[2]["rings"], rows[2]["points"], rows[2]["max_x"]) == (2, 2, 10, 6.0)
    for fid in (3, 4, 5):
        assert not rows[fid]["has_geometry"] and rows[fid]["points"] == 0 and rows[fid]["min_x"] is None
    ids = {r["feature_no"]: r["loc_id"] for r in G.clean_locality_ids(spark, folder.path).collect()}
    assert ids == {1: "012", 2: None, 3: None, 4: None, 5: None, 6: None}
    problems = {(r["layer"], r["feature_no"], r["problem"]) for r in
                G.invalid_boundary_features(spark, folder.path).collect()}
    assert {p[1:] for p in problems if p[0] == "lga"} == {(1, "no_name")}
    assert {p[1:] for p in problems if p[0] == "suburb"} == {(3, "no_geometry"), (3, "no_name"), (4, "unknown_type"), (5, "no_geometry"),
                        (6, "open_ring"), (6, "short_ring")}


def test_gazetteer_grain(spark, folder):
    # A suburb with two postcodes meeting two LGAs gives four rows.
    folder("suburb_bounds", [(1, "s1", "NSW1", "TWIN", *poly(square(0.9, 0.2, 0.2))),
                             (2, "s2", "NSW2", "LONELY", *poly(square(0.2, 0.2, 0.2))),
                             (3, "s3", "NSW3", "AWAY", *poly(square(9.0, 9.0, 0.2)))], SUBURBS)
    folder("lga_bounds", [(1, "L1", "A", "A", *poly(square(0.0, 0.0, 1.0))),
                          (2, "L2", "B", "B", *poly(square(1.0, 0.0, 1.0)))], LGAS)
    folder("postcodes", [(2000, "TWIN", "NSW", "Delivery Area"), (2001, "TWIN", "NSW", "Delivery Area"),
                         (3000, "LONELY", "VIC", "Delivery Area"), (2002, "Twin", "NSW", "x")],
           "pcode int, locality string, state string, category string")
    rows = G.build_gazetteer(spark, folder.path).collect()
    assert sorted((r["feature_no"], r["postcode"], r["lga_id"]) for r in rows) == [
        (1, 2000, "L1"), (1, 2000, "L2"), (1, 2001, "L1"), (1, 2001, "L2"), (2, None, "L1")]
    outside = [r["feature_no"] for r in G.suburbs_outside_lgas(spark, folder.path).collect()]
    assert outside == [3]
    lonely = {r["feature_no"]: r["in_gazetteer"] for r in
              G.suburbs_without_postcode(spark, folder.path).collect()}
    assert lonely == {2: True, 3: False}
    ids = {r["feature_id"] for r in G.gazetteer_feature_ids(spark, folder.path).collect()}
    assert "s2::L1" in ids and "s1:2000:L2" in ids


def test_touch_only_pairs(spark, folder):
    tri = [[[0.0, 0.5], [0.5, 0.0], [1.0, 0.5], [0.0, 0.5]]]        # vertices on the square's edges
    folder("lga_bounds", [(1, "L1", "SQUARE", "S", *poly(square(0.0, 0.0, 1.0)))], LGAS)
    folder("suburb_bounds", [
        (1, "s1", "NSW1", "OUTSIDE EDGE", *poly(square(1.0, 0.2, 0.5))),
        (2, "s2", "NSW2", "CORNER", *poly(square(1.0, 1.0, 0.5))),
        (3, "s3", "NSW3", "INSIDE EDGE", *poly(square(0.5, 0.2, 0.5))),
        (4, "s4", "NSW4", "SAME", *poly(square(0.0, 0.0, 1.0))),
        (5, "s5", "NSW5", "CHORDS", *poly(tri)),
        (6, "s6", "NSW6", "ACROSS", *poly(square(0.8, 0.8, 0.5))),
        (7, "s7", "NSW7", "EDGE MIDDLE", *poly([[[1.0, 0.5], [2.0, 0.0], [2.0, 1.0], [1.0, 0.5]]])),
        (8, "s8", "NSW8", "AROUND", *poly(square(-1.0, -1.0, 3.0, hole=(0.0, 0.0, 1.0)))),
    ], SUBURBS)
    pairs = {r["suburb_feature_no"] for r in G.suburb_lga_pairs(spark, folder.path).collect()}
    assert pairs == {1, 2, 3, 4, 5, 6, 7, 8}
    touching = {r["suburb_feature_no"] for r in G.touch_only_pairs(spark, folder.path).collect()}
    assert touching == {1, 2, 7, 8}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_touch_only_is_a_subset(spark, data_root, which):
    folder = f"{data_root}/{which}"
    touching = {(r[0], r[2]) for r in G.touch_only_pairs(spark, folder).collect()}
    assert touching <= pairs_of(spark, folder)


def test_salted_hot_cells_find_the_same_pairs(spark, data_root, monkeypatch):
    import duckdb
    from payatlas.operators import spatial
    folder = f"{data_root}/sf0.001"
    # A tiny budget salts every cell, exercising the split path.
    monkeypatch.setattr(spatial, "PAIRS_PER_TASK", 2)
    edges_s = G.edge_table(spark, folder, "suburb")
    edges_l = G.edge_table(spark, folder, "lga")
    got = {(r["a_fid"], r["b_fid"]) for r in spatial.intersecting_pairs(
        edges_s, G.part_point_table(spark, folder, "suburb"), edges_l, G.part_point_table(spark, folder, "lga")).collect()}
    con = duckdb.connect()
    sub = {r[0]: B.decode(r[1], r[2]) for r in con.execute(
        f"select feature_no, geometry_type, coordinates from '{folder}/suburb_bounds.parquet'").fetchall()}
    lga = {r[0]: B.decode(r[1], r[2]) for r in con.execute(
        f"select feature_no, geometry_type, coordinates from '{folder}/lga_bounds.parquet'").fetchall()}
    assert got == B.all_pairs(sub, lga)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_touch_only_equals_slab_brute_force(spark, data_root, which):
    import duckdb
    folder = f"{data_root}/{which}"
    con = duckdb.connect()
    q = "select feature_no, geometry_type, coordinates from "
    sub = {r[0]: B.decode(r[1], r[2]) for r in con.execute(f"{q} '{folder}/suburb_bounds.parquet'").fetchall()}
    lga = {r[0]: B.decode(r[1], r[2]) for r in con.execute(f"{q} '{folder}/lga_bounds.parquet'").fetchall()}
    want = {(a, b) for a, b in B.all_pairs(sub, lga) if not B.interiors_overlap(sub[a], lga[b])}
    got = {(r[0], r[2]) for r in G.touch_only_pairs(spark, folder).collect()}
    assert got == want


def test_cells_of_an_edge_grow_with_its_length(spark):
    from payatlas.operators import spatial
    edge = "fid long, x1 long, y1 long, x2 long, y2 long"
    for dx, dy in ((1, 1), (1, -1), (3, 1), (0, 1), (1, 0)):
        rows = spark.createDataFrame([(1, 7, 7, 7 + 100_000 * dx, 7 + 100_000 * dy)], edge)
        cells = {(r.cx, r.cy) for r in spatial.edges_in_cells(rows, rows.limit(0), 1_024)[0].collect()}
        assert len(cells) <= 2 * 100 * (abs(dx) + abs(dy)) + 2
        for k in range(1_001):
            assert ((7 + 100 * k * dx) // 1_024, (7 + 100 * k * dy) // 1_024) in cells


def test_dense_cells_are_quartered(spark, monkeypatch):
    import random
    from payatlas.operators import spatial
    monkeypatch.setattr(spatial, "EDGES_PER_CELL", 60)
    pick, unit = random.Random(2), spatial.FIXED_SCALE // 10**5
    places = [(pick.randint(0, 400), pick.randint(0, 400)) for _ in range(500)] + [(9_000, 9_000), (0, 9_000)]
    rows = [(i, *(v * unit for v in (x, y, x + pick.randint(-20, 20), y + pick.randint(-20, 20))))
            for i, (x, y) in enumerate(places)]
    edges = spark.createDataFrame(rows, "fid long, x1 long, y1 long, x2 long, y2 long").selectExpr(
        "*", "0 AS part", "0 AS ring")
    a, _ = spatial.edges_in_cells(edges, edges, 10_000 * unit)
    held = a.groupBy(*spatial.CELL).count().collect()
    assert len({r["size"] for r in held}) > 2 and max(r["count"] for r in held) <= 30
    found = {(r.a_fid, r.b_fid) for r in spatial.meeting_edges(edges, edges, 10_000 * unit, same_layer=True).collect()}
    import numpy as np
    segments = {r[0]: np.array([[v // unit for v in r[1:]]]) for r in rows}
    assert found == {(i, j) for i in segments for j in segments if i < j and B.edges_meet(segments[i], segments[j])}


def test_turns_are_exact(spark):
    import random
    from fractions import Fraction
    from payatlas.operators import spatial
    pick, rows = random.Random(4), []
    for _ in range(300):  # third points on a line or next to it, up to 360 degrees away
        ax, ay, dx, dy = (pick.randint(-10**13, 10**13) for _ in range(4))
        k = pick.randint(1, 17)
        rows.append((ax, ay, ax + dx, ay + dy, ax + k * dx + pick.randint(-1, 1), ay + k * dy + pick.randint(-1, 1)))
    frame = spark.createDataFrame(rows, "a long, b long, c long, d long, e long, f long")
    from pyspark.sql import functions as F
    found = [r[0] for r in frame.select(spatial._orient(*(F.col(c) for c in "abcdef"))).collect()]
    turns = [Fraction(c - a) * (f - b) - Fraction(d - b) * (e - a) for a, b, c, d, e, f in rows]
    assert found == [(t > 0) - (t < 0) for t in turns]


def test_a_gap_of_a_billionth_degree_is_a_gap(spark, folder):
    near, apart = 150.000000001, 150.000000002

    def box(west, east):
        return poly([[[west, -34.0], [east, -34.0], [east, -33.0], [west, -33.0], [west, -34.0]]])

    folder("suburb_bounds", [(1, "s1", "NSW1", "A", *box(149.0, near))], SUBURBS)
    folder("lga_bounds", [(n, f"L{n}", "L", "L", *box(west, 151.0)) for n, west in ((1, near), (2, apart))], LGAS)
    assert [(r[0], r[1]) for r in G.suburb_lga_pair_table(spark, folder.path).collect()] == [(1, 1)]
