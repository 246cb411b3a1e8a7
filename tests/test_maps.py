import json
import tracemalloc

import numpy as np
import pytest

from payatlas.operators.simplify import simplify_geojson, simplify_parts
from payatlas.plans import maps as M
from payatlas.plans import territories as T

TOL = 0.001


def _subsequence(small, big):
    it = iter(map(tuple, big))
    return all(any(p == q for q in it) for p in map(tuple, small))


def _dist_to_ring(p, ring):
    a, b = ring[:-1], ring[1:]
    ab = b - a
    denom = (ab * ab).sum(1)
    t = np.where(denom > 0, ((p - a) * ab).sum(1) / np.where(denom > 0, denom, 1), 0).clip(0, 1)
    return np.hypot(*(a + t[:, None] * ab - p).T).min()


def _proper_crossings(segs_a, segs_b):
    def orient(a, b, c):
        return np.sign((b[..., 0] - a[..., 0]) * (c[..., 1] - a[..., 1])
                       - (b[..., 1] - a[..., 1]) * (c[..., 0] - a[..., 0]))
    a1, a2 = segs_a[:, None, :2], segs_a[:, None, 2:]
    b1, b2 = segs_b[None, :, :2], segs_b[None, :, 2:]
    return int(((orient(a1, a2, b1) * orient(a1, a2, b2) < 0)
                & (orient(b1, b2, a1) * orient(b1, b2, a2) < 0)).sum())


def check_laws(geometry_type, before, after):
    polys_in = [before] if geometry_type == "Polygon" else before
    polys_out = [after] if geometry_type == "Polygon" else after
    assert len(polys_in) == len(polys_out)
    segs = []
    for pin, pout in zip(polys_in, polys_out):
        assert len(pin) == len(pout)
        for rin, rout in zip(pin, pout):
            rin, rout = np.asarray(rin, float), np.asarray(rout, float)
            assert len(rout) >= 4 and tuple(rout[0]) == tuple(rin[0]) and tuple(rout[0]) == tuple(rout[-1])
            assert _subsequence(rout, rin)
            assert max(_dist_to_ring(p, rout) for p in rin) <= TOL + 1e-12
            segs.append(np.hstack([rout[:-1], rout[1:]]))
    for i, a in enumerate(segs):
        for b in segs[i:]:
            assert _proper_crossings(a, b) == 0


def test_simplified_suburbs_keep_the_laws(spark, sf001):
    raw = {r["feature_no"]: (r["geometry_type"], r["coordinates"]) for r in
           spark.read.parquet(f"{sf001}/suburb_bounds.parquet").collect()}
    out = M.simplify_suburb_boundaries(spark, sf001).collect()
    with_geometry = [f for f, (t, c) in raw.items() if t in ("Polygon", "MultiPolygon") and c and c != "[]"]
    assert sorted(r["feature_no"] for r in out) == sorted(with_geometry)
    for r in out:
        kind, text = raw[r["feature_no"]]
        assert r["geometry_type"] == kind and r["points_out"] <= r["points_in"]
        check_laws(kind, json.loads(text), json.loads(r["coordinates"]))


def test_tiny_ring_and_close_hole():
    tiny = [[[0, 0], [0.0001, 0], [0.0002, 0.0001], [0.0001, 0.0002], [0, 0.0001], [0, 0]]]
    text, n_in, n_out = simplify_geojson("Polygon", json.dumps(tiny), TOL)
    check_laws("Polygon", tiny, json.loads(text))
    # A wiggly shell with a hole whose corner sits just inside a wiggle.
    shell = [[0, 0]] + [[x / 10, 0.0008 * (x % 2)] for x in range(1, 10)] + [[1, 0], [1, 1], [0, 1], [0, 0]]
    hole = [[0.5, 0.0004], [0.5, 0.5], [0.6, 0.5], [0.6, 0.0004], [0.5, 0.0004]]
    shape = [shell, hole]
    text, _, _ = simplify_geojson("Polygon", json.dumps(shape), TOL)
    check_laws("Polygon", shape, json.loads(text))


def test_small_loops_are_cut_off():
    # Both rings cross themselves; the second one's loop holds its first position.
    edge = [[0, 0], [1, 0], [1, 0.5], [1.0004, 0.5004], [1.0004, 0.5], [1, 0.5004], [1, 1], [0, 1], [0, 0]]
    turned = edge[4:-1] + edge[:5]
    for ring in (edge, turned):
        text, _, _ = simplify_geojson("Polygon", json.dumps([ring]), TOL)
        check_laws("Polygon", [ring], json.loads(text))


def test_long_ring_needs_little_memory():
    turn = np.linspace(0, 2 * np.pi, 50_000, endpoint=False)
    radius = 1 + 0.002 * np.random.default_rng(1).random(len(turn))
    ring = np.stack([radius * np.cos(turn), radius * np.sin(turn)], axis=1)
    tracemalloc.start()
    [[simple]] = simplify_parts([[np.vstack([ring, ring[:1]])]], TOL)
    assert tracemalloc.get_traced_memory()[1] < 500_000_000
    tracemalloc.stop()
    assert 4 <= len(simple) < len(ring) / 2


@pytest.mark.parametrize("job", [M.export_density_geojson, M.export_franchise_geojson,
                                 M.export_territory_geojson])
def test_exports_round_trip(spark, sf001, job):
    back = job(spark, sf001)
    assert back.count() == back.select("feature_id").distinct().count()
    if job is M.export_density_geojson:
        source = M.density_rows(spark, sf001)
        assert back.count() == source.selectExpr("suburb_id", "postcode", "lga_id").distinct().count()
        pairs = {(r["feature_id"], r["postcode_count"]) for r in back.collect()}
        want = {(f"{r['suburb_id']}:{'' if r['postcode'] is None else r['postcode']}:{r['lga_id']}",
                 r["postcode_count"]) for r in source.collect()}
        assert pairs == want
    if job is M.export_territory_geojson:
        assert back.count() == T.assign_sales_territories(spark, sf001).count()


def test_density_never_sums(spark, sf001):
    from payatlas.plans import customers as C
    per_postcode = {r["p_code"]: r["customers"] for r in C.customers_per_postcode(spark, sf001).collect()}
    for r in M.customer_density_map(spark, sf001).collect():
        assert r["postcode_count"] == per_postcode.get(r["postcode"], 0)
