"""Exact polygon intersection joins written as Spark equi-joins.

Catalyst has no spatial join: a range condition between two tables plans as
a nested loop.  This module rewrites "which features of A meet which
features of B" into grid-cell equi-joins that shuffle on the cell key:

1. **Boundaries.**  Every edge is assigned to the grid cells it passes
   through, so its number of rows grows with its length.  Cells with many
   edges are quartered until they hold few (a quadtree), so a detailed coast
   costs no more than its own detail.  Edges of A and B that share a cell are
   tested exactly (closed segments, touching and collinear overlap included).
2. **Containment.**  If no boundaries meet, A and B still intersect when a
   part of one lies inside the other.  One shell position of every part is
   tested against the other layer's polygons by ray casting: positions are
   matched to candidate polygons through a coarse grid of bounding boxes,
   then to the polygon's edges in the same horizontal strip, and an odd
   number of crossings means inside (even-odd rule, so holes are not area).

Coordinates are converted to integers (``FIXED_SCALE`` units per degree).
Orientation tests take the sign of a floating-point product where it is larger
than its error can be, and of an exact decimal one otherwise.  Everything runs
inside whole-stage code generation; no Python runs in the join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from payatlas.sources.tables import stored

# Integer units per coordinate unit: exact for inputs with up to twelve decimals.
# Coordinates of up to 360 degrees are then whole numbers that a double holds.
FIXED_SCALE = 10**12

# The share of its terms by which a floating-point orientation may be wrong.
TURN_ERROR = 2.0**-50


def _fixed(value: Column) -> Column:
    return F.round(value * F.lit(FIXED_SCALE)).cast("long")


def layer_edges(layer: DataFrame, fid: str) -> DataFrame:
    """One row per ring edge: ``fid, part, ring, x1, y1, x2, y2`` in fixed units.

    Open rings are closed implicitly.
    """
    parts = layer.where(F.col("geom").isNotNull()).select(
        F.col(fid).alias("fid"), F.posexplode("geom").alias("part", "poly"))
    rings = parts.select("fid", "part", F.posexplode("poly").alias("ring", "pts"))
    pts = F.transform(F.col("pts"), lambda p: F.struct(_fixed(p[0]).alias("x"), _fixed(p[1]).alias("y")))
    rings = rings.select("fid", "part", "ring", pts.alias("pts"))
    n = F.size("pts")

    def edge(i):
        a = F.col("pts")[i]
        b = F.col("pts")[i + 1]
        return F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2"))

    inner = F.when(n >= 2, F.transform(F.sequence(F.lit(0), n - 2), edge)) \
        .otherwise(F.array().cast("array<struct<x1:long,y1:long,x2:long,y2:long>>"))
    last, first = F.col("pts")[n - 1], F.col("pts")[0]
    closing = F.when((n >= 3) & ((last["x"] != first["x"]) | (last["y"] != first["y"])),
                     F.array(F.struct(last["x"].alias("x1"), last["y"].alias("y1"),
                                      first["x"].alias("x2"), first["y"].alias("y2"))))
    all_edges = F.concat(inner, F.coalesce(closing, F.array().cast(
        "array<struct<x1:long,y1:long,x2:long,y2:long>>")))
    return rings.select("fid", "part", "ring", F.inline(all_edges))


def part_points(layer: DataFrame, fid: str) -> DataFrame:
    """One shell position per polygon part: ``fid, part, px, py``."""
    parts = layer.where(F.col("geom").isNotNull()).select(
        F.col(fid).alias("fid"), F.posexplode("geom").alias("part", "poly"))
    first = F.col("poly")[0][0]
    return (parts.where(F.size(F.col("poly")) > 0).where(F.size(F.col("poly")[0]) > 0)
            .select("fid", "part", _fixed(first[0]).alias("px"), _fixed(first[1]).alias("py")))


def layer_boxes(edges: DataFrame) -> DataFrame:
    """Bounding box of each feature in fixed units, from its edges."""
    return edges.groupBy("fid").agg(
        F.least(F.min("x1"), F.min("x2")).alias("bx0"), F.least(F.min("y1"), F.min("y2")).alias("by0"),
        F.greatest(F.max("x1"), F.max("x2")).alias("bx1"),
        F.greatest(F.max("y1"), F.max("y2")).alias("by1"))


@dataclass(frozen=True)
class Grid:
    """Cell sizes (fixed units) for edges and for feature boxes."""

    edge_cell: int
    box_cell: int


def choose_grid(edges_a: DataFrame, edges_b: DataFrame, boxes_a: DataFrame,
                boxes_b: DataFrame) -> Grid:
    """Cell sizes from the data: a few typical edge lengths, a typical box.

    One small aggregation job; the result does not change which pairs are
    found, only how the work is spread.
    """
    ext = F.greatest(F.abs(F.col("x2") - F.col("x1")), F.abs(F.col("y2") - F.col("y1")))
    edge_ext = (edges_a.select(ext.alias("e")).unionByName(edges_b.select(ext.alias("e")))
                .agg(F.percentile_approx("e", 0.5).alias("m")))
    box_ext = F.greatest(F.col("bx1") - F.col("bx0"), F.col("by1") - F.col("by0"))
    box = (boxes_a.select(box_ext.alias("e")).unionByName(boxes_b.select(box_ext.alias("e")))
           .agg(F.percentile_approx("e", 0.5).alias("m")))
    typical_edge = edge_ext.first()["m"] or 0
    typical_box = box.first()["m"] or 0
    edge_cell = max(int(typical_edge * 4), FIXED_SCALE // 10**4)
    box_cell = max(int(typical_box), edge_cell)
    return Grid(edge_cell, box_cell)


def _cells(x0: Column, y0: Column, x1: Column, y1: Column, size: int) -> Column:
    """All (cx, cy) cells a box covers, as an array to explode."""
    s = F.lit(size)
    return F.flatten(F.transform(
        F.sequence(F.floor(x0 / s), F.floor(x1 / s)),
        lambda cx: F.transform(F.sequence(F.floor(y0 / s), F.floor(y1 / s)),
                               lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


def _edge_cells(size: int) -> Column:
    """All (cx, cy) cells the edge x1, y1, x2, y2 passes through.

    Column by column, from the heights at which the edge enters and leaves;
    a unit is added on both sides to make up for rounding.
    """
    s = F.lit(size)
    x0, x1 = F.least("x1", "x2"), F.greatest("x1", "x2")
    y0, y1 = F.least("y1", "y2"), F.greatest("y1", "y2")

    def height(x: Column) -> Column:
        inside = F.greatest(x0, F.least(x1, x))
        slope = F.try_divide(F.col("y2") - F.col("y1"), F.col("x2") - F.col("x1"))
        return F.col("y1") + (inside - F.col("x1")) * slope

    def column_cells(cx: Column) -> Column:
        enters, leaves = height(cx * s), height((cx + 1) * s)
        upright = F.col("x1") == F.col("x2")
        low = F.when(upright, y0).otherwise(F.greatest(y0, F.floor(F.least(enters, leaves)) - 1))
        high = F.when(upright, y1).otherwise(F.least(y1, F.ceil(F.greatest(enters, leaves)) + 1))
        return F.transform(F.sequence(F.floor(low / s), F.floor(high / s)),
                           lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))

    return F.flatten(F.transform(F.sequence(F.floor(x0 / s), F.floor(x1 / s)), column_cells))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    """Sign of the turn a -> b -> c: 1 left, -1 right, 0 collinear (exact).

    The differences are whole numbers that a double holds, so only the products and
    their difference are rounded.  Decimals are used where that could matter.
    """
    real = lambda v: v.cast("double")
    whole = lambda v: v.cast("decimal(16,0)")
    up, down = real(bx - ax) * real(cy - ay), real(by - ay) * real(cx - ax)
    exact = whole(bx - ax) * whole(cy - ay) - whole(by - ay) * whole(cx - ax)
    clear = F.abs(up - down) > TURN_ERROR * (F.abs(up) + F.abs(down))
    # Neighbours share corners, so c is often b itself.
    return (F.when(clear | ((up == 0) & (down == 0)) | ((cx == bx) & (cy == by)), F.signum(up - down))
            .otherwise(F.signum(exact).cast("double")))


# Edges that a cell may hold before it is quartered, and the smallest cell.  Edges
# that meet in one point or repeat each other can't be told apart by cells.
EDGES_PER_CELL = 2_000
SMALLEST_CELL = FIXED_SCALE // 10**7
CELL = ["size", "cx", "cy"]


def edges_in_cells(edges_a: DataFrame, edges_b: DataFrame | None, size: int) -> tuple[DataFrame, DataFrame]:
    """Edges of two layers with every cell they pass through (``size, cx, cy``).

    Without ``edges_b``, the first layer is both.

    Cells start at ``size``, rounded up to a power of two, and are quartered where both
    layers together have more than ``EDGES_PER_CELL`` edges.
    """
    size = 1 << (size - 1).bit_length()
    both = edges_a.withColumn("layer", F.lit("a"))
    if edges_b is not None:
        both = both.unionByName(edges_b.withColumn("layer", F.lit("b")))
    both = both.withColumns({
        "ex0": F.least("x1", "x2"), "ey0": F.least("y1", "y2"), "ex1": F.greatest("x1", "x2"), "ey1": F.greatest("y1", "y2")})
    rows = both.select("*", F.lit(size).alias("size"), F.inline(_edge_cells(size)))
    settled = None
    while True:
        dense = (rows.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") > EDGES_PER_CELL).select(*CELL))
        if size // 2 < SMALLEST_CELL or dense.isEmpty():
            break
        # Stored: the next round reads dense cells alone, however many rounds there are.
        rows, dense = stored(rows, "cells"), stored(dense, "dense-cells")
        sparse = rows.join(dense, CELL, "left_anti")
        settled = sparse if settled is None else settled.unionByName(sparse)
        half = size // 2
        within = rows.join(dense, CELL).withColumnsRenamed({"cx": "px", "cy": "py"}).drop("size")
        low_x, low_y = F.col("px") * size, F.col("py") * size
        quarters = within.select("*", F.lit(half).alias("size"), F.inline(_edge_cells(half)))
        inside = ((F.col("cx") * half >= low_x) & (F.col("cx") * half < low_x + size)
                  & (F.col("cy") * half >= low_y) & (F.col("cy") * half < low_y + size))
        rows, size = quarters.where(inside).drop("px", "py"), half
    rows = rows if settled is None else settled.unionByName(rows)

    def of(layer: str) -> DataFrame:
        found = (rows if edges_b is None else rows.where(F.col("layer") == layer)).drop("layer")
        return found.select([F.col(c).alias(c if c in CELL else f"{layer}_{c}") for c in found.columns])

    return of("a"), of("b")


# Candidate edge pairs one task should test in one cell.  A denser cell is
# split: its A edges are spread over several salt buckets and its B edges
# copied to each, so no cell (say, a very detailed coastline) lands whole on
# one task.
PAIRS_PER_TASK = 2_000_000
MAX_SALTS = 512


def salt_hot_cells(a: DataFrame, b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` join key that splits cells with too many edge pairs."""
    per_cell = (a.groupBy(*CELL).agg(F.count(F.lit(1)).alias("na"))
                .join(b.groupBy(*CELL).agg(F.count(F.lit(1)).alias("nb")), CELL))
    salts = F.least(F.ceil(F.col("na") * F.col("nb") / F.lit(PAIRS_PER_TASK)),
                    F.col("na"), F.lit(MAX_SALTS)).cast("int")
    hot = per_cell.where(F.col("na") * F.col("nb") > PAIRS_PER_TASK).select(
        *CELL, salts.alias("salts"))
    edge_key = F.xxhash64("a_fid", "a_part", "a_ring", "a_x1", "a_y1", "a_x2", "a_y2")
    a = (a.join(hot, CELL, "left")
         .withColumn("salt", F.when(F.col("salts").isNull(), F.lit(0))
                     .otherwise(F.pmod(edge_key, F.col("salts")).cast("int")))
         .drop("salts"))
    b = (b.join(hot, CELL, "left")
         .withColumn("salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("salts") - 1, F.lit(0)))))
         .drop("salts"))
    return a, b


def meeting_edges(edges_a: DataFrame, edges_b: DataFrame, size: int,
                  same_layer: bool = False) -> DataFrame:
    """Pairs of edges (A, B) that intersect; edges sharing several cells may
    be reported in each.  With ``same_layer`` only those of ``a_fid < b_fid``.

    Returns ``a_fid, a_part, a_ring, a_x1..a_y2, b_fid, ...`` plus
    ``proper`` (the edges cross at a point inside both).
    """
    a, b = salt_hot_cells(*edges_in_cells(edges_a, None if same_layer else edges_b, size))
    j = a.join(b, [*CELL, "salt"])
    overlap = ((F.col("a_ex0") <= F.col("b_ex1")) & (F.col("b_ex0") <= F.col("a_ex1"))
               & (F.col("a_ey0") <= F.col("b_ey1")) & (F.col("b_ey0") <= F.col("a_ey1")))
    j = j.where(overlap & (F.col("a_fid") < F.col("b_fid")) if same_layer else overlap)
    ax1, ay1, ax2, ay2 = (F.col(f"a_{c}") for c in ("x1", "y1", "x2", "y2"))
    bx1, by1, bx2, by2 = (F.col(f"b_{c}") for c in ("x1", "y1", "x2", "y2"))
    o1 = _orient(ax1, ay1, ax2, ay2, bx1, by1)
    o2 = _orient(ax1, ay1, ax2, ay2, bx2, by2)
    o3 = _orient(bx1, by1, bx2, by2, ax1, ay1)
    o4 = _orient(bx1, by1, bx2, by2, ax2, ay2)
    j = j.withColumns({"o1": o1, "o2": o2, "o3": o3, "o4": o4})
    meets = (F.col("o1") * F.col("o2") <= 0) & (F.col("o3") * F.col("o4") <= 0)
    proper = (F.col("o1") * F.col("o2") < 0) & (F.col("o3") * F.col("o4") < 0)
    cols = [c for c in j.columns if c.startswith(("a_", "b_")) and not c[2:].startswith(("ex", "ey"))]
    return j.where(meets).select(*cols, "o1", "o2", "o3", "o4", proper.alias("proper"))


def box_candidates(points: DataFrame, boxes: DataFrame, grid: Grid, keys: list[str]) -> DataFrame:
    """(point, polygon) pairs whose polygon's bounding box holds the point.

    ``points`` has ``keys, px, py``; ``boxes`` has ``fid, bx0, by0, bx1, by1``.
    Boxes are spread over a coarse grid and points fall in one cell, so this
    is an equi-join on the cell followed by an exact box test.
    """
    s = F.lit(grid.box_cell)
    box_cells = boxes.select(
        F.col("fid").alias("poly_fid"), "bx0", "by0", "bx1", "by1",
        F.inline(_cells(F.col("bx0"), F.col("by0"), F.col("bx1"), F.col("by1"), grid.box_cell)))
    pts = points.select(*keys, "px", "py",
                        F.floor(F.col("px") / s).alias("cx"), F.floor(F.col("py") / s).alias("cy"))
    return (pts.join(box_cells, ["cx", "cy"])
            .where((F.col("px") >= F.col("bx0")) & (F.col("px") <= F.col("bx1"))
                   & (F.col("py") >= F.col("by0")) & (F.col("py") <= F.col("by1")))
            .select(*keys, "px", "py", "poly_fid"))


def points_inside(points: DataFrame, edges: DataFrame, boxes: DataFrame, grid: Grid) -> DataFrame:
    """(point fid, part, polygon fid) where the point lies inside the polygon.

    Points exactly on a polygon boundary may go either way; callers only
    use this where boundaries do not meet.
    """
    pts = points.select(F.col("fid").alias("pt_fid"), "part", "px", "py")
    cand = box_candidates(pts, boxes, grid, ["pt_fid", "part"])
    return odd_crossings(cand, edges, grid.edge_cell, ["pt_fid", "part"])


def odd_crossings(cand: DataFrame, edges: DataFrame, strip: int, keys: list[str]) -> DataFrame:
    """Rows of ``cand`` (``keys, px, py, poly_fid``) whose point is inside
    polygon ``poly_fid`` by the even-odd rule: a ray to +x crosses its
    edges an odd number of times.  Edges are matched in horizontal strips
    of height ``strip``, an equi-join on (polygon, strip)."""
    h = F.lit(strip)
    strips = edges.select(
        F.col("fid").alias("poly_fid"), "x1", "y1", "x2", "y2",
        F.explode(F.sequence(F.floor(F.least("y1", "y2") / h),
                             F.floor(F.greatest("y1", "y2") / h))).alias("strip"))
    cand = cand.withColumn("strip", F.floor(F.col("py") / h))
    hits = cand.join(strips, ["poly_fid", "strip"])
    straddles = (F.col("y1") > F.col("py")) != (F.col("y2") > F.col("py"))
    # The edge lies right of the point where the point is left of an upward edge.
    cross = _orient(*(F.col(c) for c in ("x1", "y1", "x2", "y2", "px", "py")))
    right = cross == F.signum(F.col("y2") - F.col("y1"))
    counted = hits.where(straddles & right).groupBy(*keys, "poly_fid").count()
    return counted.where(F.col("count") % 2 == 1).select(*keys, "poly_fid")


def intersecting_pairs(edges_a: DataFrame, points_a: DataFrame, edges_b: DataFrame,
                       points_b: DataFrame, grid: Grid | None = None,
                       same_layer: bool = False, contacts: DataFrame | None = None) -> DataFrame:
    """Distinct ``(a_fid, b_fid)`` whose closed areas share a point.

    ``contacts`` may give the :func:`meeting_edges` where they are stored.
    With ``same_layer`` (A and B are one layer) a feature is not paired
    with itself and each unordered pair appears once, ``a_fid < b_fid``.
    """
    boxes_a, boxes_b = layer_boxes(edges_a), layer_boxes(edges_b)
    grid = grid or choose_grid(edges_a, edges_b, boxes_a, boxes_b)
    if contacts is None:
        contacts = meeting_edges(edges_a, edges_b, grid.edge_cell, same_layer)
    by_edges = contacts.select("a_fid", "b_fid").distinct()
    a_in_b = points_inside(points_a, edges_b, boxes_b, grid).select(
        F.col("pt_fid").alias("a_fid"), F.col("poly_fid").alias("b_fid"))
    b_in_a = points_inside(points_b, edges_a, boxes_a, grid).select(
        F.col("poly_fid").alias("a_fid"), F.col("pt_fid").alias("b_fid"))
    pairs = by_edges.unionByName(a_in_b).unionByName(b_in_a)
    if same_layer:
        pairs = pairs.where(F.col("a_fid") != F.col("b_fid")).select(
            F.least("a_fid", "b_fid").alias("a_fid"), F.greatest("a_fid", "b_fid").alias("b_fid"))
    return pairs.distinct()


# ------------------------------------------------------------ interiors

def _scaled(edges: DataFrame, factor: int) -> DataFrame:
    return edges.withColumns({c: F.col(c) * F.lit(factor) for c in ("x1", "y1", "x2", "y2")})


def ring_sides(edges: DataFrame) -> DataFrame:
    """Per ring: whether the feature's interior lies left of its edges.

    Left of a counter-clockwise shell, right of a counter-clockwise hole.
    """
    x1, y1 = F.col("x1") / F.lit(FIXED_SCALE), F.col("y1") / F.lit(FIXED_SCALE)
    x2, y2 = F.col("x2") / F.lit(FIXED_SCALE), F.col("y2") / F.lit(FIXED_SCALE)
    area = edges.groupBy("fid", "part", "ring").agg(F.sum(x1 * y2 - x2 * y1).alias("area2"))
    return area.select("fid", "part", "ring",
                       ((F.col("area2") > 0) != (F.col("ring") > 0)).alias("left"))


def _on_segment(px, py, sx1, sy1, sx2, sy2) -> Column:
    return ((_orient(sx1, sy1, sx2, sy2, px, py) == 0)
            & (px >= F.least(sx1, sx2)) & (px <= F.greatest(sx1, sx2))
            & (py >= F.least(sy1, sy2)) & (py <= F.greatest(sy1, sy2)))


def _side_pieces(contacts: DataFrame, me: str, other: str) -> DataFrame:
    """Midpoints (doubled units) of the pieces of ``me`` edges that touch the
    other feature's boundary, split at the other's vertices lying on them,
    except pieces that run along one of the other's edges."""
    ex1, ey1, ex2, ey2 = (F.col(f"{me}_{c}") for c in ("x1", "y1", "x2", "y2"))
    ox1, oy1, ox2, oy2 = (F.col(f"{other}_{c}") for c in ("x1", "y1", "x2", "y2"))
    key = [f"{me}_fid", f"{me}_part", f"{me}_ring", f"{me}_x1", f"{me}_y1", f"{me}_x2", f"{me}_y2",
           f"{other}_fid"]

    def split(px, py):
        inner = _on_segment(px, py, ex1, ey1, ex2, ey2) & ~((px == ex1) & (py == ey1)) \
            & ~((px == ex2) & (py == ey2))
        # How far along the edge; the length of each step is exact, their order is all that counts.
        t = F.abs(px - ex1) + F.abs(py - ey1)
        return F.when(inner, F.struct(t.alias("t"), px.alias("x"), py.alias("y")))

    collinear = (F.col("o1") == 0) & (F.col("o2") == 0) if me == "a" else \
        (F.col("o3") == 0) & (F.col("o4") == 0)
    per_edge = contacts.groupBy(*key).agg(
        F.array_compact(F.collect_set(split(ox1, oy1))).alias("s1"),
        F.array_compact(F.collect_set(split(ox2, oy2))).alias("s2"),
        F.collect_list(F.when(collinear, F.struct(ox1.alias("x1"), oy1.alias("y1"),
                                                  ox2.alias("x2"), oy2.alias("y2")))).alias("along"))
    start = F.struct(F.lit(0).cast("long").alias("t"), ex1.alias("x"), ey1.alias("y"))
    end = F.struct(F.lit(None).cast("long").alias("t"), ex2.alias("x"), ey2.alias("y"))
    pts = F.concat(F.array(start), F.array_sort(F.array_distinct(F.concat("s1", "s2"))), F.array(end))
    per_edge = per_edge.withColumn("pts", pts)
    mids = F.transform(F.sequence(F.lit(0), F.size("pts") - 2),
                       lambda i: F.struct((F.col("pts")[i]["x"] + F.col("pts")[i + 1]["x"]).alias("mx"),
                                          (F.col("pts")[i]["y"] + F.col("pts")[i + 1]["y"]).alias("my")))
    out = per_edge.select(*key, "along", F.explode(mids).alias("m"))

    def covered(seg):
        return ((F.col("m.mx") >= 2 * F.least(seg["x1"], seg["x2"]))
                & (F.col("m.mx") <= 2 * F.greatest(seg["x1"], seg["x2"]))
                & (F.col("m.my") >= 2 * F.least(seg["y1"], seg["y2"]))
                & (F.col("m.my") <= 2 * F.greatest(seg["y1"], seg["y2"])))

    out = out.where(~F.exists("along", covered))
    return out.select(F.col(f"{me}_fid").alias("pt_fid"), F.col("m.mx").alias("px"),
                      F.col("m.my").alias("py"), F.col(f"{other}_fid").alias("poly_fid"))


def interior_overlaps(edges_a: DataFrame, edges_b: DataFrame, pairs: DataFrame,
                      grid: Grid, contacts: DataFrame) -> DataFrame:
    """Distinct ``(a_fid, b_fid)`` of ``pairs`` whose interiors share a point.

    ``contacts`` are their :func:`meeting_edges`; every test below reads them,
    so they should be stored.

    Interiors meet exactly when edges cross properly; or a vertex, or the
    midpoint of an edge piece between boundary contacts, of one feature lies
    strictly inside the other; or the two run along a common piece of
    boundary with both interiors on the same side of it.
    """
    proper = contacts.where("proper").select("a_fid", "b_fid")

    # Same side along a shared piece of positive length.
    sides_a = ring_sides(edges_a).select(F.col("fid").alias("a_fid"), F.col("part").alias("a_part"),
                                         F.col("ring").alias("a_ring"), F.col("left").alias("a_left"))
    sides_b = ring_sides(edges_b).select(F.col("fid").alias("b_fid"), F.col("part").alias("b_part"),
                                         F.col("ring").alias("b_ring"), F.col("left").alias("b_left"))
    ax1, ay1, ax2, ay2 = (F.col(f"a_{c}") for c in ("x1", "y1", "x2", "y2"))
    bx1, by1, bx2, by2 = (F.col(f"b_{c}") for c in ("x1", "y1", "x2", "y2"))
    flat = F.abs(ax2 - ax1) >= F.abs(ay2 - ay1)
    lo = F.when(flat, F.greatest(F.least(ax1, ax2), F.least(bx1, bx2))) \
        .otherwise(F.greatest(F.least(ay1, ay2), F.least(by1, by2)))
    hi = F.when(flat, F.least(F.greatest(ax1, ax2), F.greatest(bx1, bx2))) \
        .otherwise(F.least(F.greatest(ay1, ay2), F.greatest(by1, by2)))
    same_dir = F.signum(ax2 - ax1) * F.signum(bx2 - bx1) + F.signum(ay2 - ay1) * F.signum(by2 - by1) > 0
    shared = (contacts.where((F.col("o1") == 0) & (F.col("o2") == 0) & (lo < hi))
              .withColumn("same_dir", same_dir)
              .join(sides_a, ["a_fid", "a_part", "a_ring"]).join(sides_b, ["b_fid", "b_part", "b_ring"]))
    same_side = shared.where(F.when(F.col("same_dir"), F.col("a_left") == F.col("b_left"))
                             .otherwise(F.col("a_left") != F.col("b_left"))).select("a_fid", "b_fid")

    # The tests below cost more; pairs decided already are left out.
    settled = proper.unionByName(same_side).distinct()
    pairs = pairs.join(settled, ["a_fid", "b_fid"], "left_anti")
    contacts = contacts.join(settled, ["a_fid", "b_fid"], "left_anti")

    # Vertices strictly inside the other feature.
    def vertices(edges, fid_name, other_edges, other_fid):
        # Each vertex meets the boxes of the other layer through the box
        # grid, then only the listed pairs are kept.
        pts = edges.select(F.col("fid").alias("pt_fid"), F.col("x1").alias("px"),
                           F.col("y1").alias("py")).distinct()
        cand = box_candidates(pts, layer_boxes(other_edges), grid, ["pt_fid"])
        listed = pairs.select(F.col(fid_name).alias("pt_fid"), F.col(other_fid).alias("poly_fid"))
        return cand.join(listed, ["pt_fid", "poly_fid"], "left_semi")

    on_b = contacts.where(_on_segment(ax1, ay1, bx1, by1, bx2, by2)).select(
        F.col("a_fid").alias("pt_fid"), ax1.alias("px"), ay1.alias("py"), F.col("b_fid").alias("poly_fid"))
    on_b = on_b.unionByName(contacts.where(_on_segment(ax2, ay2, bx1, by1, bx2, by2)).select(
        F.col("a_fid").alias("pt_fid"), ax2.alias("px"), ay2.alias("py"), F.col("b_fid").alias("poly_fid")))
    on_a = contacts.where(_on_segment(bx1, by1, ax1, ay1, ax2, ay2)).select(
        F.col("b_fid").alias("pt_fid"), bx1.alias("px"), by1.alias("py"), F.col("a_fid").alias("poly_fid"))
    on_a = on_a.unionByName(contacts.where(_on_segment(bx2, by2, ax1, ay1, ax2, ay2)).select(
        F.col("b_fid").alias("pt_fid"), bx2.alias("px"), by2.alias("py"), F.col("a_fid").alias("poly_fid")))
    keys = ["pt_fid", "px", "py"]
    a_in_b = odd_crossings(vertices(edges_a, "a_fid", edges_b, "b_fid"), edges_b, grid.edge_cell, keys) \
        .join(on_b, keys + ["poly_fid"], "left_anti") \
        .select(F.col("pt_fid").alias("a_fid"), F.col("poly_fid").alias("b_fid"))
    b_in_a = odd_crossings(vertices(edges_b, "b_fid", edges_a, "a_fid"), edges_a, grid.edge_cell, keys) \
        .join(on_a, keys + ["poly_fid"], "left_anti") \
        .select(F.col("poly_fid").alias("a_fid"), F.col("pt_fid").alias("b_fid"))

    # Midpoints of edge pieces, in doubled units against doubled edges.
    pieces_a = _side_pieces(contacts, "a", "b")
    pieces_b = _side_pieces(contacts, "b", "a")
    mid_a = odd_crossings(pieces_a, _scaled(edges_b, 2), 2 * grid.edge_cell, keys) \
        .select(F.col("pt_fid").alias("a_fid"), F.col("poly_fid").alias("b_fid"))
    mid_b = odd_crossings(pieces_b, _scaled(edges_a, 2), 2 * grid.edge_cell, keys) \
        .select(F.col("poly_fid").alias("a_fid"), F.col("pt_fid").alias("b_fid"))

    return (settled.unionByName(a_in_b).unionByName(b_in_a)
            .unionByName(mid_a).unionByName(mid_b).distinct())
