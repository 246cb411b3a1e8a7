"""Brute-force exact geometry predicates, used only to check the Spark jobs.

Every pair of features is tested with integer arithmetic on all edges, so
the result does not depend on any grid or index.
"""

from __future__ import annotations

import json

import numpy as np

SCALE = 10_000_000


def decode(geometry_type, coordinates):
    """GeoJSON text as a list of parts, each a list of rings of integer points."""
    if geometry_type is None or coordinates is None:
        return None
    try:
        value = json.loads(coordinates)
    except ValueError:
        return None
    if geometry_type == "Polygon":
        value = [value]
    elif geometry_type != "MultiPolygon":
        return None
    if not value:
        return None
    parts = []
    for poly in value:
        rings = []
        for ring in poly:
            pts = [(round(p[0] * SCALE), round(p[1] * SCALE)) for p in ring]
            if len(pts) >= 3 and pts[0] != pts[-1]:
                pts.append(pts[0])
            rings.append(np.array(pts, dtype=np.int64).reshape(-1, 2))
        parts.append(rings)
    return parts


def edges(parts):
    out = [np.hstack([r[:-1], r[1:]]) for poly in parts for r in poly if len(r) >= 2]
    return np.vstack(out) if out else np.zeros((0, 4), dtype=np.int64)


def _orient(ax, ay, bx, by, cx, cy):
    return np.sign((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def edges_meet(ea, eb):
    if len(ea) == 0 or len(eb) == 0:
        return False
    a = ea[:, None, :]
    b = eb[None, :, :]
    ax1, ay1, ax2, ay2 = (a[..., i] for i in range(4))
    bx1, by1, bx2, by2 = (b[..., i] for i in range(4))
    box = ((np.minimum(ax1, ax2) <= np.maximum(bx1, bx2)) & (np.minimum(bx1, bx2) <= np.maximum(ax1, ax2))
           & (np.minimum(ay1, ay2) <= np.maximum(by1, by2)) & (np.minimum(by1, by2) <= np.maximum(ay1, ay2)))
    o1 = _orient(ax1, ay1, ax2, ay2, bx1, by1)
    o2 = _orient(ax1, ay1, ax2, ay2, bx2, by2)
    o3 = _orient(bx1, by1, bx2, by2, ax1, ay1)
    o4 = _orient(bx1, by1, bx2, by2, ax2, ay2)
    return bool(np.any(box & (o1 * o2 <= 0) & (o3 * o4 <= 0)))


def inside(px, py, e):
    """Even-odd ray cast of one point against all edges of a feature."""
    if len(e) == 0:
        return False
    x1, y1, x2, y2 = e[:, 0], e[:, 1], e[:, 2], e[:, 3]
    straddle = (y1 > py) != (y2 > py)
    cross = np.sign((x2 - x1) * (py - y1) - (px - x1) * (y2 - y1))
    right = cross == np.sign(y2 - y1)
    return bool(np.count_nonzero(straddle & right) % 2 == 1)


def intersects(pa, pb):
    if pa is None or pb is None:
        return False
    ea, eb = edges(pa), edges(pb)
    if edges_meet(ea, eb):
        return True
    for poly in pa:
        if poly and len(poly[0]) and inside(poly[0][0][0], poly[0][0][1], eb):
            return True
    for poly in pb:
        if poly and len(poly[0]) and inside(poly[0][0][0], poly[0][0][1], ea):
            return True
    return False


def all_pairs(left, right, same=False):
    """left/right: {fid: parts}; returns the set of intersecting (fid, fid)."""
    out = set()

    def box(parts):
        e = edges(parts) if parts is not None else np.zeros((0, 4))
        if not len(e):
            return None
        return (e[:, [0, 2]].min(), e[:, [1, 3]].min(), e[:, [0, 2]].max(), e[:, [1, 3]].max())

    left_boxes = {fid: box(p) for fid, p in left.items()}
    right_boxes = {fid: box(p) for fid, p in right.items()}
    for fa, pa in left.items():
        for fb, pb in right.items():
            if same and fa >= fb:
                continue
            if pa is None or pb is None:
                continue
            ba, bb = left_boxes[fa], right_boxes[fb]
            if ba is None or bb is None or ba[0] > bb[2] or bb[0] > ba[2] or ba[1] > bb[3] or bb[1] > ba[3]:
                continue
            if intersects(pa, pb):
                out.add((fa, fb))
    return out


def _left_to_right(e):
    e = e.astype(float)
    swap = e[:, 0] > e[:, 2]
    e[swap] = e[swap][:, [2, 3, 0, 1]]
    return e


def _inside_intervals(e, x):
    m = (e[:, 0] < x) & (e[:, 2] > x)
    s = e[m]
    y = s[:, 1] + (x - s[:, 0]) * (s[:, 3] - s[:, 1]) / (s[:, 2] - s[:, 0])
    return np.sort(y).reshape(-1, 2)


def interiors_overlap(pa, pb):
    """Exact test by vertical slabs: between consecutive vertex or crossing
    x values no boundaries cross, so one vertical line per slab decides
    whether the inside intervals of the two features overlap."""
    ea, eb = edges(pa), edges(pb)
    fa, fb = _left_to_right(ea), _left_to_right(eb)
    xs = [fa[:, 0], fa[:, 2], fb[:, 0], fb[:, 2]]
    a = ea[:, None, :]
    b = eb[None, :, :]
    ax1, ay1, ax2, ay2 = (a[..., i] for i in range(4))
    bx1, by1, bx2, by2 = (b[..., i] for i in range(4))
    o1 = _orient(ax1, ay1, ax2, ay2, bx1, by1)
    o2 = _orient(ax1, ay1, ax2, ay2, bx2, by2)
    o3 = _orient(bx1, by1, bx2, by2, ax1, ay1)
    o4 = _orient(bx1, by1, bx2, by2, ax2, ay2)
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    if proper.any():
        return True
    lo = max(fa[:, 0].min(), fb[:, 0].min())
    hi = min(fa[:, 2].max(), fb[:, 2].max())
    cuts = np.unique(np.concatenate(xs))
    cuts = cuts[(cuts >= lo) & (cuts <= hi)]
    for x in (cuts[:-1] + cuts[1:]) / 2.0:
        ia, ib = _inside_intervals(fa, x), _inside_intervals(fb, x)
        if len(ia) and len(ib):
            top = np.minimum(ia[:, None, 1], ib[None, :, 1])
            bottom = np.maximum(ia[:, None, 0], ib[None, :, 0])
            if (top - bottom > 0).any():
                return True
    return False
