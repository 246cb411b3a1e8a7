"""Topology-preserving boundary simplification, one feature per call.

Douglas-Peucker (1973) keeps, per ring, the positions needed so every
dropped position lies within the tolerance of the kept chord.  Plain
Douglas-Peucker can break a geometry, so each simplified feature is checked
and any ring that

* has fewer than three distinct positions (four with the closing one),
* crosses itself or another ring of the feature,
* strays from its original by more than the tolerance,
* or leaves a hole outside its shell or a part inside another part,

is simplified again with half the tolerance, down to none at all.  Kept
positions are original positions in original order, and each ring keeps its
first position.

A ring that crosses itself in the input is mended first: the small loop at
each crossing is cut off, if what it loses lies within the tolerance of the
rest.  Segments are compared in a sweep from west to east, a bounded number
of pairs at a time, so memory grows with the ring and not with its square.

Douglas-Peucker is recursive and per geometry, which Spark expressions
cannot state, so it runs as an Arrow-batched ``mapInPandas`` step: Spark
spreads features over tasks, each task simplifies its features with NumPy.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd

SIMPLIFIED_SCHEMA = ("feature_no long, geometry_type string, coordinates string, "
                     "points_in long, points_out long")
PAIRS_AT_ONCE = 500_000
# Tolerances below this share of the given one count as none.
FINEST = 1 / 1000


def _distance(p: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of positions from segments a-b; any of them may be single."""
    ab = b - a
    square = (ab * ab).sum(-1)
    t = (((p - a) * ab).sum(-1) / np.where(square > 0, square, 1)).clip(0, 1)
    return np.hypot(*np.moveaxis(p - a - t[..., None] * ab, -1, 0))


def _douglas_peucker(pts: np.ndarray, lo: int, hi: int, tol: float, keep: np.ndarray) -> None:
    stack = [(lo, hi)]
    while stack:
        i, j = stack.pop()
        if j <= i + 1:
            continue
        d = _distance(pts[i + 1:j], pts[i], pts[j])
        k = int(np.argmax(d))
        if d[k] > tol:
            m = i + 1 + k
            keep[m] = True
            stack.append((i, m))
            stack.append((m, j))


def simplify_ring(ring: np.ndarray, tol: float) -> np.ndarray:
    """Indices of kept positions of a closed ring (first and last kept)."""
    n = len(ring)
    if n <= 4 or tol == 0:
        return np.arange(n)
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[n - 1] = True
    far = 1 + int(np.argmax(np.hypot(*(ring[1:n - 1] - ring[0]).T)))
    keep[far] = True
    _douglas_peucker(ring, 0, far, tol, keep)
    _douglas_peucker(ring, far, n - 1, tol, keep)
    if np.count_nonzero(keep[:n - 1]) < 3:
        # A ring smaller than the tolerance keeps a triangle: the position
        # farthest from the chord between the two kept ones.
        rest = np.flatnonzero(~keep[:n - 1])
        d = _distance(ring[rest], ring[0], ring[far])
        keep[rest[int(np.argmax(d))]] = True
    return np.flatnonzero(keep)


def _turn(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    return np.sign((b[:, 0] - a[:, 0]) * (c[:, 1] - a[:, 1]) - (b[:, 1] - a[:, 1]) * (c[:, 0] - a[:, 0]))


def _contacts(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of segments a-b that meet other than at a shared end position.

    Gives both segments' numbers, the smaller first, and whether they cross
    in their interiors.
    """
    order = np.argsort(np.minimum(a[:, 0], b[:, 0]), kind="stable")
    a, b = a[order], b[order]
    low, high = np.minimum(a, b), np.maximum(a, b)
    ahead = np.searchsorted(low[:, 0], high[:, 0], side="right") - np.arange(len(a)) - 1
    done = np.concatenate([[0], np.cumsum(ahead)])
    start = 0
    while start < len(a):
        stop = max(start + 1, int(np.searchsorted(done, done[start] + PAIRS_AT_ONCE, side="right")) - 1)
        size = ahead[start:stop]
        i = np.repeat(np.arange(start, stop), size)
        j = i + 1 + np.arange(len(i)) - np.repeat(done[start:stop] - done[start], size)
        start = stop
        near = (low[i, 1] <= high[j, 1]) & (low[j, 1] <= high[i, 1])
        i, j = i[near], j[near]
        j_sides = _turn(a[i], b[i], a[j]), _turn(a[i], b[i], b[j])
        i_sides = _turn(a[j], b[j], a[i]), _turn(a[j], b[j], b[i])
        across = j_sides[0] * j_sides[1], i_sides[0] * i_sides[1]
        shared = np.zeros(len(i), dtype=bool)
        for p in (a, b):
            for q in (a, b):
                shared |= (p[i] == q[j]).all(axis=1)
        in_line = (j_sides[0] == 0) & (j_sides[1] == 0)
        overlap = (np.minimum(high[i], high[j]) > np.maximum(low[i], low[j])).any(axis=1)
        meet = (across[0] <= 0) & (across[1] <= 0) & np.where(in_line, overlap | ~shared, ~shared)
        first, second = np.sort([order[i[meet]], order[j[meet]]], axis=0)
        yield first, second, ((across[0] < 0) & (across[1] < 0))[meet]


def _crossings(ring: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of a ring's segments that cross, those with the smallest loop first."""
    found = [(int(i), int(j)) for first, second, proper in _contacts(ring[:-1], ring[1:])
             for i, j in zip(first[proper], second[proper])]
    return sorted(found, key=lambda pair: (min(pair[1] - pair[0], len(ring) - pair[1] + pair[0]), pair))


def _strays(ring: np.ndarray, keep: np.ndarray, tol: float) -> bool:
    """Whether a position lies farther than ``tol`` from the ring of kept ones."""
    own = np.searchsorted(keep, np.arange(len(ring)), side="right").clip(1, len(keep) - 1)
    a, b = ring[keep[:-1]], ring[keep[1:]]
    far = _distance(ring, a[own - 1], b[own - 1]) > tol
    return any(_distance(p, a, b).min() > tol for p in ring[far])


def cut_loops(ring: np.ndarray, tol: float) -> np.ndarray:
    """Indices of a ring's positions without the small loops at its crossings.

    A crossing that no cut within the tolerance removes stays.
    """
    keep = np.arange(len(ring))
    crossings = _crossings(ring)
    while crossings:
        best = None
        for i, j in crossings:
            for cut in _cuts(i, j, len(keep)):
                trial = np.delete(keep, cut)
                if len(np.unique(ring[trial], axis=0)) < 3 or _strays(ring, trial, tol):
                    continue
                left = _crossings(ring[trial])
                if len(left) < len(crossings) and (best is None or len(left) < len(best[1])):
                    best = trial, left
            if best:
                break
        if not best:
            break
        keep, crossings = best
    return keep


def _cuts(i: int, j: int, n: int) -> list[np.ndarray]:
    """What may be dropped where segments i and j cross, the least first.

    The loop lies between the two segments, or on the side of the ring's
    first position, which stays.
    """
    inner = [(a, b) for a in (i, i + 1, i + 2) for b in (j - 1, j, j + 1)]
    spans = {(p, p) for p in (i, i + 1, j, j + 1)} | set(inner)
    cuts = [np.arange(a, b + 1) for a, b in spans if 0 < a <= b < n - 1]
    cuts.append(np.concatenate([np.arange(1, i + 1), np.arange(j + 1, n - 1)]))
    return sorted((c for c in cuts if len(c)), key=lambda c: (len(c), c[0]))


def _inside(pt: np.ndarray, ring: np.ndarray) -> bool:
    x1, y1, x2, y2 = ring[:-1, 0], ring[:-1, 1], ring[1:, 0], ring[1:, 1]
    straddle = (y1 > pt[1]) != (y2 > pt[1])
    with np.errstate(divide="ignore", invalid="ignore"):
        xc = x1 + (pt[1] - y1) * (x2 - x1) / (y2 - y1)
    return bool(np.count_nonzero(straddle & (xc > pt[0])) % 2 == 1)


def _probe(ring: np.ndarray, other: np.ndarray) -> np.ndarray | None:
    """A position of ``ring`` that is not a position of ``other``."""
    others = {tuple(p) for p in other}
    for p in ring[:-1]:
        if tuple(p) not in others:
            return p
    return None


def _is_closed(ring: np.ndarray) -> bool:
    return len(ring) >= 4 and bool((ring[0] == ring[-1]).all())


def simplify_parts(parts: list[list[np.ndarray]], tol: float) -> list[list[np.ndarray]]:
    """Simplify a multipolygon (parts -> rings -> positions) and keep it valid."""
    base = {(p, r): cut_loops(ring, tol) for p, poly in enumerate(parts)
            for r, ring in enumerate(poly) if _is_closed(ring)}
    tols = dict.fromkeys(base, tol)
    out = [list(poly) for poly in parts]
    changed = set(base)
    while changed:
        strayed = set()
        for p, r in changed:
            ring, kept = parts[p][r], base[p, r]
            kept = kept[simplify_ring(ring[kept], tols[p, r])]
            out[p][r] = ring[kept]
            if _strays(ring, kept, tol):
                strayed.add((p, r))
        # Rings at no tolerance are as the input has them and can't improve.
        changed = {x for x in strayed | _invalid_rings(out) if tols.get(x)}
        for x in changed:
            tols[x] = tols[x] / 2 if tols[x] > tol * FINEST else 0.0
    return out


def _invalid_rings(parts: list[list[np.ndarray]]) -> set[tuple[int, int]]:
    bad: set[tuple[int, int]] = set()
    rings = [((p, r), ring) for p, poly in enumerate(parts) for r, ring in enumerate(poly) if len(ring) >= 2]
    if not rings:
        return bad
    bad |= {name for name, ring in rings if len(np.unique(ring, axis=0)) < 3}
    owner = np.repeat(np.arange(len(rings)), [len(ring) - 1 for _, ring in rings])
    for first, second, _ in _contacts(np.concatenate([ring[:-1] for _, ring in rings]),
                                      np.concatenate([ring[1:] for _, ring in rings])):
        bad |= {rings[k][0] for k in np.unique(owner[np.concatenate([first, second])])}
    for pi, poly in enumerate(parts):
        shell = poly[0] if poly else None
        for ri, hole in enumerate(poly[1:], start=1):
            p = _probe(hole, shell)
            if p is not None and not _inside(p, shell):
                bad.update({(pi, 0), (pi, ri)})
        for pj, other in enumerate(parts):
            if pj == pi or not other or shell is None:
                continue
            p = _probe(shell, other[0])
            if p is not None and _inside(p, other[0]):
                inside_hole = any(_inside(p, h) for h in other[1:])
                if not inside_hole:
                    bad.update({(pi, 0), (pj, 0)})
    return bad


def simplify_geojson(geometry_type: str, coordinates: str, tol: float) -> tuple[str, int, int]:
    """Simplified GeoJSON coordinates text, with position counts before and after."""
    value = json.loads(coordinates)
    polys = [value] if geometry_type == "Polygon" else value
    parts = [[np.asarray(ring, dtype=float)[:, :2] if len(ring) else np.zeros((0, 2))
              for ring in poly] for poly in polys]
    out = simplify_parts(parts, tol)
    points_in = sum(len(r) for poly in parts for r in poly)
    points_out = sum(len(r) for poly in out for r in poly)
    listed = [[r.tolist() for r in poly] for poly in out]
    text = json.dumps(listed[0] if geometry_type == "Polygon" else listed, separators=(",", ":"))
    return text, points_in, points_out


def simplify_batches(tol: float):
    """A ``mapInPandas`` function over ``feature_no, geometry_type, coordinates``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [simplify_geojson(t, c, tol) for t, c in
                    zip(batch["geometry_type"], batch["coordinates"])]
            yield pd.DataFrame({
                "feature_no": batch["feature_no"].astype("int64"),
                "geometry_type": batch["geometry_type"],
                "coordinates": [r[0] for r in rows],
                "points_in": np.array([r[1] for r in rows], dtype="int64"),
                "points_out": np.array([r[2] for r in rows], dtype="int64"),
            })
    return run
