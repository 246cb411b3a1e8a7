"""Planar overlay: areas and outlines of unions and intersections of polygons.

Polygons are even-odd: a point is inside a part if a ray from it crosses the part's
rings an odd number of times, so rings may cross themselves and parts may overlap.
Many overlays are computed at once, one per *group* (a pair of features, a postcode,
a map tile).  Edges are Spark rows throughout:

1. **Split.**  Edges of a group that meet are split where they do, so that no two
   pieces cross and pieces that coincide are equal.  Groups are cut into horizontal
   strips with a bounded number of edges on average, and edges are joined by strip.
2. **Sides.**  A ray from the left to the middle of each piece tells which parts hold
   the points left of it, and the piece's own edges what changes on its right.
3. **Outline.**  Pieces with the wanted area on one side only are its outline,
   directed so that it lies on their left.  Their sum is its area, so polygons that
   only touch share exactly nothing.

Heights are compared by y and then x, as if the plane were tilted a little, which
leaves no edge horizontal.  Coordinates are relative to their group's corner, in
``PLANE_SCALE`` units per degree.  Orientation tests are exact for whole units up to
2**26 (about 6.7 degrees) from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from payatlas.operators.spatial import FIXED_SCALE
from payatlas.sources.tables import stored

PLANE_SCALE = 10**7
EDGES_PER_STRIP = 64

# Crossing points are kept to this fraction of a unit, so that edges through one
# point get one common end there.
CROSSING_FRACTION = 1024

ENDS = ["y1", "x1", "y2", "x2"]  # the lower end first


def _before(ay: Column, ax: Column, by: Column, bx: Column) -> Column:
    return (ay < by) | ((ay == by) & (ax < bx))


def _turn(ax, ay, bx, by, cx, cy) -> Column:
    """Above 0 if c is left of the line from a to b, below if it is right."""
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _odd(parts: Column) -> Column:
    """Parts that occur an odd number of times."""
    return F.filter(F.array_distinct(parts), lambda p: F.size(F.filter(parts, lambda q: q == p)) % 2 == 1)


def _strips(low: Column, high: Column) -> Column:
    size = F.col("frame")["strip"]
    return F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))


def _framed(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct edges of each group, relative to its corner, with their parts."""
    corner = edges.groupBy(*keys).agg(
        F.least(F.min("x1"), F.min("x2")).cast("double").alias("x"),
        F.least(F.min("y1"), F.min("y2")).cast("double").alias("y"),
        F.greatest(F.max("y1"), F.max("y2")).alias("top"), F.count(F.lit(1)).alias("n"))
    strip = (F.col("top") - F.col("y")) / F.ceil(F.col("n") / EDGES_PER_STRIP) + 1
    framed = edges.join(corner.select(*keys, F.struct("x", "y", strip.alias("strip")).alias("frame")), keys)
    x1, x2 = (F.col(c) - F.col("frame")["x"] for c in ("x1", "x2"))
    y1, y2 = (F.col(c) - F.col("frame")["y"] for c in ("y1", "y2"))
    up = _before(y1, x1, y2, x2)
    ends = {"y1": F.when(up, y1).otherwise(y2), "x1": F.when(up, x1).otherwise(x2),
            "y2": F.when(up, y2).otherwise(y1), "x2": F.when(up, x2).otherwise(x1)}
    return _merged(framed.select(*keys, "frame", *(c.alias(n) for n, c in ends.items()),
                                 F.array(F.struct("member", "part")).alias("parts")), keys)


def _merged(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Equal pieces as one; those that cancel out are dropped."""
    return (pieces.where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))
            .groupBy(*keys, "frame", *ENDS).agg(F.flatten(F.collect_list("parts")).alias("parts"))
            .withColumn("parts", _odd(F.col("parts"))).where(F.size("parts") > 0))


def _cuts(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Points inside edges where another edge of the group ends or crosses."""
    by_strip = edges.select(*keys, "frame", *ENDS, _strips(F.col("y1"), F.col("y2")).alias("strip"))
    same = [*keys, "frame", "strip"]
    a = by_strip.select(*same, *(F.col(c).alias(f"a_{c}") for c in ENDS))
    b = by_strip.select(*same, *(F.col(c).alias(f"b_{c}") for c in ENDS))
    ay1, ax1, ay2, ax2 = (F.col(f"a_{c}") for c in ENDS)
    by1, bx1, by2, bx2 = (F.col(f"b_{c}") for c in ENDS)
    near = ((ay1 <= by2) & (by1 <= ay2) & (F.least(ax1, ax2) <= F.greatest(bx1, bx2))
            & (F.least(bx1, bx2) <= F.greatest(ax1, ax2)))
    first = F.struct(ay1, ax1, ay2, ax2) < F.struct(by1, bx1, by2, bx2)
    pairs = a.join(b, same).where(near & first).withColumns({
        "b1": _turn(ax1, ay1, ax2, ay2, bx1, by1), "b2": _turn(ax1, ay1, ax2, ay2, bx2, by2),
        "a1": _turn(bx1, by1, bx2, by2, ax1, ay1), "a2": _turn(bx1, by1, bx2, by2, ax2, ay2)})

    def inside(turn: str, y: Column, x: Column, edge: str) -> Column:
        """The point, where it lies on the edge between its ends."""
        y1, x1, y2, x2 = (F.col(f"{edge}_{c}") for c in ENDS)
        on = (F.col(turn) == 0) & _before(y1, x1, y, x) & _before(y, x, y2, x2)
        return F.when(on, cut(edge, y, x))

    def cut(edge: str, y: Column, x: Column) -> Column:
        return F.struct(*(F.col(f"{edge}_{c}").alias(c) for c in ENDS), F.struct(y.alias("y"), x.alias("x")).alias("at"))

    along = F.col("a1") / (F.col("a1") - F.col("a2"))
    fine = lambda v: F.round(v * CROSSING_FRACTION) / CROSSING_FRACTION
    # On an upright or level edge a crossing keeps the edge's own coordinate.
    y = F.when(ay1 == ay2, ay1).when(by1 == by2, by1).otherwise(fine(ay1 + along * (ay2 - ay1)))
    x = F.when(ax1 == ax2, ax1).when(bx1 == bx2, bx1).otherwise(fine(ax1 + along * (ax2 - ax1)))
    crosses = (F.signum("a1") * F.signum("a2") < 0) & (F.signum("b1") * F.signum("b2") < 0)
    found = F.array(inside("b1", by1, bx1, "a"), inside("b2", by2, bx2, "a"), inside("a1", ay1, ax1, "b"),
                    inside("a2", ay2, ax2, "b"), F.when(crosses, cut("a", y, x)), F.when(crosses, cut("b", y, x)))
    return (pairs.select(*keys, F.inline(F.array_compact(found)))
            .groupBy(*keys, *ENDS).agg(F.collect_set("at").alias("cuts")))


def _pieces(edges: DataFrame, keys: list[str]) -> DataFrame:
    """The edges split at their cuts."""
    split = edges.join(_cuts(edges, keys), [*keys, *ENDS], "left")
    point = lambda n: F.struct(F.col(f"y{n}").alias("y"), F.col(f"x{n}").alias("x"))
    nodes = F.concat(F.array(point(1)), F.array_sort(F.coalesce("cuts", F.array())), F.array(point(2)))
    split = split.withColumn("nodes", nodes)
    steps = F.transform(F.slice("nodes", 2, F.size("nodes") - 1), lambda end, i: F.struct(
        F.col("nodes")[i]["y"].alias("y1"), F.col("nodes")[i]["x"].alias("x1"),
        end["y"].alias("y2"), end["x"].alias("x2")))
    return _merged(split.select(*keys, "frame", "parts", F.inline(steps)), keys)


def arrange(edges: DataFrame, keys: list[str]) -> DataFrame:
    """The pieces into which the edges of each group cut the plane.

    ``edges`` has ``keys``, ``member`` (the feature), ``part`` and ``x1, y1, x2, y2``
    in ``FIXED_SCALE`` units.  Pieces have ``keys, frame, y1, x1, y2, x2`` and, in ``left`` and
    ``right``, the parts (``member``, ``part``) that hold the points beside them.
    """
    plane = (F.col(c) / (FIXED_SCALE // PLANE_SCALE) for c in ENDS)
    edges = edges.select(*keys, "member", "part", *(c.alias(n) for c, n in zip(plane, ENDS)))
    pieces = stored(_pieces(stored(_framed(edges, keys), "overlay-edges"), keys), "overlay-pieces")
    same = [*keys, "frame", "strip"]
    middle = pieces.select("*", ((F.col("y1") + F.col("y2")) / 2).alias("my"), ((F.col("x1") + F.col("x2")) / 2).alias("mx"))
    middle = middle.withColumn("strip", F.floor(F.col("my") / F.col("frame")["strip"]))
    walls = pieces.select(*keys, "frame", _strips(F.col("y1"), F.col("y2")).alias("strip"),
                          *(F.col(c).alias(f"w_{c}") for c in ENDS), F.col("parts").alias("crossed"))
    wy1, wx1, wy2, wx2 = (F.col(f"w_{c}") for c in ENDS)
    my, mx = F.col("my"), F.col("mx")
    itself = (wy1 == F.col("y1")) & (wx1 == F.col("x1")) & (wy2 == F.col("y2")) & (wx2 == F.col("x2"))
    passed = _before(wy1, wx1, my, mx) & _before(my, mx, wy2, wx2) & (_turn(wx1, wy1, wx2, wy2, mx, my) < 0)
    # Each piece finds itself too, so that pieces with nothing to their left stay.
    crossed = F.when(~itself, F.col("crossed")).otherwise(F.slice("crossed", 1, 0))
    sides = (middle.join(walls, same).where(itself | passed)
             .groupBy(*same, *ENDS, "parts").agg(F.flatten(F.collect_list(crossed)).alias("crossed")))
    return sides.select(*keys, "frame", *ENDS, _odd(F.col("crossed")).alias("left"),
                        _odd(F.concat("crossed", "parts")).alias("right"))


def in_any(parts: Column) -> Column:
    """Whether a point in these parts is inside the union of all members."""
    return F.size(parts) > 0


def in_both(first: int, second: int) -> Callable[[Column], Column]:
    """Whether a point is inside two members at once."""
    return lambda parts: F.exists(parts, lambda p: p["member"] == first) & F.exists(parts, lambda p: p["member"] == second)


def in_member(member: int) -> Callable[[Column], Column]:
    return lambda parts: F.exists(parts, lambda p: p["member"] == member)


def enclosed_area(inside: Callable[[Column], Column]) -> Column:
    """Aggregate over a group's pieces: the area of the points that are ``inside``,
    in square coordinate units; exactly 0 where there are none."""
    doubled = F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1")
    left, right = inside(F.col("left")), inside(F.col("right"))
    return F.sum(F.when(left & ~right, doubled).when(right & ~left, -doubled).otherwise(0.0)) / (2.0 * PLANE_SCALE**2)


def outline(pieces: DataFrame, keys: list[str], inside: Callable[[Column], Column]) -> DataFrame:
    """Directed edges ``x1, y1, x2, y2`` around the points that are ``inside``, which
    lie on their left."""
    left, right = inside(F.col("left")), inside(F.col("right"))
    corner = F.col("frame")
    ends = {c: F.col(c) + corner[c[0]] for c in ENDS}
    turned = {"x1": "x2", "y1": "y2", "x2": "x1", "y2": "y1"}
    return pieces.where(left != right).select(
        *keys, *(F.when(left, ends[c]).otherwise(ends[other]).alias(c) for c, other in turned.items()))
