"""Property tests: the spatial join equals brute force on random shapes,
whatever the grid cell size."""

import json

from hypothesis import HealthCheck, given, settings, strategies as st

import brute_geometry as B
from payatlas.functions.geometry import decode_layer
from payatlas.operators.spatial import FIXED_SCALE, Grid, intersecting_pairs, layer_edges, part_points

coord = st.integers(min_value=0, max_value=40)


@st.composite
def shape(draw):
    """A random rectangle, triangle or rectangle with a rectangular hole."""
    kind = draw(st.sampled_from(["rect", "tri", "holed"]))
    x, y = draw(coord), draw(coord)
    w, h = draw(st.integers(1, 12)), draw(st.integers(1, 12))
    if kind == "tri":
        cx, cy = draw(coord), draw(coord)
        pts = [[x, y], [x + w, y], [cx, cy]]
        if (pts[1][0] - x) * (cy - y) - (pts[1][1] - y) * (cx - x) == 0:
            pts[2] = [x, y + h]
        return [pts + [pts[0]]]
    ring = [[x, y], [x + w, y], [x + w, y + h], [x, y + h], [x, y]]
    if kind == "holed" and w >= 3 and h >= 3:
        return [ring, [[x + 1, y + 1], [x + 1, y + h - 1], [x + w - 1, y + h - 1],
                       [x + w - 1, y + 1], [x + 1, y + 1]]]
    return [ring]


def _layer(spark, shapes):
    rows = [(i + 1, "Polygon", json.dumps([[[p[0] / 1000, p[1] / 1000] for p in r] for r in s]))
            for i, s in enumerate(shapes)]
    df = spark.createDataFrame(rows, "feature_no long, geometry_type string, coordinates string")
    return decode_layer(df, [df["feature_no"]])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=st.lists(shape(), min_size=1, max_size=12), right=st.lists(shape(), min_size=1, max_size=8),
       cell=st.sampled_from([FIXED_SCALE // n for n in (10_000, 1_400, 200, 25)]))
def test_join_equals_brute_force(spark, left, right, cell):
    a, b = _layer(spark, left), _layer(spark, right)
    got = {(r["a_fid"], r["b_fid"]) for r in intersecting_pairs(
        layer_edges(a, "feature_no"), part_points(a, "feature_no"),
        layer_edges(b, "feature_no"), part_points(b, "feature_no"), grid=Grid(cell, cell * 3)).collect()}

    def decoded(shapes):
        return {i + 1: B.decode("Polygon", json.dumps([[[p[0] / 1000, p[1] / 1000] for p in r] for r in s]))
                for i, s in enumerate(shapes)}
    assert got == B.all_pairs(decoded(left), decoded(right))
