"""Overlay areas, outlines and map tiles, against slabs computed one by one."""

import json
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from payatlas.operators.overlay import arrange, enclosed_area, in_any, in_both, in_member, outline
from payatlas.operators.rings import trace_outlines
from payatlas.operators.spatial import FIXED_SCALE
from payatlas.plans import areas, customers, gazetteer

UNIT = FIXED_SCALE // 10  # a grid step is a tenth of a degree


def sides(ring):
    return list(zip(ring, ring[1:] + ring[:1]))


def slab_area(members, inside):
    """Area by upright slabs between all corners and crossings; ``inside`` gets the
    set of members that hold a point."""
    edges = [(a, b, m, p) for m, parts in members.items() for p, rings in enumerate(parts) for r in rings for a, b in sides(r)]
    xs = {x for a, b, *_ in edges for x in (a[0], b[0])}
    for (a, b, *_), (c, d, *_) in combinations(edges, 2):
        det = (b[0] - a[0]) * (d[1] - c[1]) - (b[1] - a[1]) * (d[0] - c[0])
        if det:
            t = ((c[0] - a[0]) * (d[1] - c[1]) - (c[1] - a[1]) * (d[0] - c[0])) / det
            if 0 < t < 1:
                xs.add(a[0] + t * (b[0] - a[0]))
    xs, total = sorted(xs), 0.0
    for low, high in zip(xs, xs[1:]):
        x = (low + high) / 2
        hits = sorted((a[1] + (x - a[0]) * (b[1] - a[1]) / (b[0] - a[0]), m, p)
                      for a, b, m, p in edges if min(a[0], b[0]) < x < max(a[0], b[0]))
        held, before = set(), None
        for y, m, p in hits:
            if before is not None and inside({member for member, _ in held}):
                total += (y - before) * (high - low)
            held ^= {(m, p)}
            before = y
    return total / 100


def random_members(pick):
    """Rings on a coarse grid, so that they cross, touch and run along each other."""
    ring = lambda: [(pick.randint(0, 6), pick.randint(0, 6)) for _ in range(pick.randint(3, 7))]
    return {m: [[ring() for _ in range(pick.randint(1, 2))] for _ in range(pick.randint(1, 2))] for m in (0, 1)}


@pytest.fixture(scope="module")
def cases():
    pick = random.Random(11)
    return {g: random_members(pick) for g in range(60)}


@pytest.fixture(scope="module")
def pieces(spark, cases):
    corner = 149 * FIXED_SCALE  # far from the origin, as real longitudes are
    rows = [(g, m, p, *((v * UNIT + corner) for v in (*a, *b))) for g, members in cases.items()
            for m, parts in members.items() for p, rings in enumerate(parts) for r in rings for a, b in sides(r)]
    edges = spark.createDataFrame(rows, "g int, member int, part int, x1 long, y1 long, x2 long, y2 long")
    return arrange(edges, ["g"]).cache()


def test_areas_of_random_polygons(pieces, cases):
    found = pieces.groupBy("g").agg(enclosed_area(in_both(0, 1)).alias("both"), enclosed_area(in_any).alias("any"),
                                    enclosed_area(in_member(0)).alias("first")).collect()
    found = {r.g: r for r in found}
    for g, members in cases.items():
        row = found.get(g)
        expected = [slab_area(members, test) for test in (lambda h: len(h) == 2, bool, lambda h: 0 in h)]
        assert [row.both, row.any, row["first"]] == pytest.approx(expected, abs=1e-10), g


def ring_area(ring):
    moved = [(x - ring[0][0], y - ring[0][1]) for x, y in ring]
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(moved, moved[1:])) / 2


def enclosed(coordinates):
    polygons = json.loads(coordinates)
    for shell, *holes in polygons:
        assert shell[0] == shell[-1] and ring_area(shell) > 0 and all(ring_area(h) < 0 for h in holes)
    return sum(ring_area(r) for polygon in polygons for r in polygon)


def proper_crossings(coordinates):
    edges = [e for polygon in json.loads(coordinates) for r in polygon for e in zip(r, r[1:])]
    turn = lambda a, b, c: (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    sign = lambda v: 0 if abs(v) < 1e-10 else (1 if v > 0 else -1)
    return sum(sign(turn(a, b, c)) * sign(turn(a, b, d)) < 0 and sign(turn(c, d, a)) * sign(turn(c, d, b)) < 0
               for (a, b), (c, d) in combinations(edges, 2))


def test_outlines_enclose_the_union(pieces, cases):
    shapes = trace_outlines(outline(pieces, ["g"], in_any), ["g"]).collect()
    assert {r.g for r in shapes} == {g for g, m in cases.items() if slab_area(m, bool)}
    for row in shapes:
        assert enclosed(row.coordinates) == pytest.approx(slab_area(cases[row.g], bool), abs=1e-9), row.g
        assert proper_crossings(row.coordinates) == 0, row.g


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_overlaps_agree_with_touching_pairs(spark, data_root, which):
    folder = f"{data_root}/{which}"
    overlaps = areas.suburb_overlap_area(spark, folder).collect()
    assert len(overlaps) == gazetteer.suburb_lga_pairs(spark, folder).count()
    touching = {(r.suburb_feature_no, r.lga_feature_no) for r in gazetteer.touch_only_pairs(spark, folder).collect()}
    degenerate = {(r.suburb_feature_no, r.lga_feature_no) for r in overlaps if r.suburb_share is None}
    assert {(r.suburb_feature_no, r.lga_feature_no) for r in overlaps if r.overlap_area == 0} - degenerate == touching - degenerate
    assert all(0 <= (r.suburb_share or 0) <= 1 for r in overlaps)


def test_apportioned_customers_keep_their_sum(spark, data_root):
    folder = f"{data_root}/odd"
    found = areas.apportion_customers_by_lga(spark, folder).collect()
    assert len(found) == gazetteer.lga_layer(spark, folder).count()
    overlapping = areas.suburb_overlap_area(spark, folder).where("overlap_area > 0").select(
        F.col("suburb_feature_no").alias("feature_no"))
    weighted = gazetteer.build_gazetteer(spark, folder).join(overlapping, "feature_no", "left_semi").select("postcode").distinct()
    counted = customers.customers_per_postcode(spark, folder)
    expected = counted.join(weighted, counted["p_code"] == weighted["postcode"]).agg(F.sum("customers")).first()[0]
    assert sum(r.customers for r in found) == pytest.approx(expected)


def test_merged_boundaries_enclose_their_area(spark, data_root):
    folder = f"{data_root}/odd"
    merged = areas.merge_postcode_boundaries(spark, folder).collect()
    lookup = gazetteer.suburb_postcode_lookup(spark, folder).join(
        gazetteer.suburb_layer(spark, folder).where("has_geometry").select("feature_no"), "feature_no")
    expected = dict(lookup.where("postcode IS NOT NULL").groupBy("postcode").agg(F.countDistinct("feature_no")).collect())
    assert {r.postcode: r.suburbs for r in merged} == expected
    assert all(enclosed(r.coordinates) == pytest.approx(r.area, abs=1e-12) for r in merged)


def test_tiles_share_out_every_feature(spark, data_root):
    folder = f"{data_root}/odd"
    tiles = areas.customer_map_tiles(spark, folder).collect()
    whole = {}
    for r in tiles:
        assert enclosed(r.coordinates) == pytest.approx(r.area, abs=1e-12)
        whole.setdefault(r.feature_no, {}).setdefault(r.zoom, []).append(r.area)
    for zooms in whole.values():
        assert zooms.keys() == {9, 10, 11, 12}
        sums = [sum(parts) for parts in zooms.values()]
        assert sums == pytest.approx([sums[0]] * 4, abs=1e-11)
