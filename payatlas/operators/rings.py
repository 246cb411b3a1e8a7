"""Tracing outlines into GeoJSON polygons, one group of edges per result row."""

from __future__ import annotations

import json
from collections import defaultdict
from math import atan2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from payatlas.operators.overlay import PLANE_SCALE

Point = tuple[float, float]


def _rings(edges: list[tuple[Point, Point]]) -> list[list[Point]]:
    """Closed rings without repeated points from edges that have the area on their left.

    Where several edges leave a point, the next one clockwise from the way back is
    taken, which keeps rings from crossing.  A ring that comes back to one of its
    points is cut off there.
    """
    leaving = defaultdict(list)
    for start, end in edges:
        leaving[start].append(end)
    rings = []
    for first in list(leaving):
        while leaving[first]:
            path, place = [first], {first: 0}
            while leaving[path[-1]]:
                at, choices = path[-1], leaving[path[-1]]
                if len(choices) > 1 and len(path) > 1:
                    back = atan2(path[-2][1] - at[1], path[-2][0] - at[0])
                    choices.sort(key=lambda p: -((back - atan2(p[1] - at[1], p[0] - at[0])) % (2 * pi)))
                end = choices.pop()
                if end in place:
                    rings.append(path[place[end]:])
                    for point in path[place[end] + 1:]:
                        del place[point]
                    del path[place[end] + 1:]
                else:
                    place[end] = len(path)
                    path.append(end)
    return rings


def _straightened(ring: list[Point]) -> np.ndarray:
    """The ring without points in the middle of a straight line."""
    points = np.array(ring)
    before, after = points - np.roll(points, 1, axis=0), np.roll(points, -1, axis=0) - points
    return points[before[:, 0] * after[:, 1] != before[:, 1] * after[:, 0]]


def _doubled_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y))


def _holds(ring: np.ndarray, point: np.ndarray) -> bool:
    start, end = ring, np.roll(ring, -1, axis=0)
    spans = (start[:, 1] > point[1]) != (end[:, 1] > point[1])
    start, end = start[spans], end[spans]
    at = start[:, 0] + (point[1] - start[:, 1]) * (end[:, 0] - start[:, 0]) / (end[:, 1] - start[:, 1])
    return np.count_nonzero(at < point[0]) % 2 == 1


def polygons(edges: list[tuple[Point, Point]]) -> list[list[np.ndarray]]:
    """Polygons enclosed by directed edges: each a shell, then its holes."""
    rings = [r for r in map(_straightened, _rings(edges)) if len(r) > 2]
    areas = [_doubled_area(r) for r in rings]
    shells = sorted(((area, [ring]) for area, ring in zip(areas, rings) if area > 0), key=lambda s: s[0])
    boxes = [(s[1][0].min(axis=0), s[1][0].max(axis=0)) for s in shells]
    for area, hole in zip(areas, rings):
        if area < 0:
            inner = (hole[0] + hole[1]) / 2
            around = next((shell for (_, shell), (low, high) in zip(shells, boxes)
                           if (low <= inner).all() and (inner <= high).all() and _holds(shell[0], inner)), None)
            if around:
                around.append(hole)
    return [shell for _, shell in shells]


def coordinates_text(edges: list[tuple[Point, Point]]) -> str:
    """GeoJSON MultiPolygon coordinates of what directed edges enclose."""
    return json.dumps([[np.round(np.vstack([r, r[:1]]) / PLANE_SCALE, 11).tolist() for r in polygon]
                       for polygon in polygons(edges)], separators=(",", ":"))


def trace_outlines(outlines: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and MultiPolygon ``coordinates`` of each group's directed edges.

    Coordinates are one value per group, so a group's outline has to fit in a row.
    """
    def trace(key: tuple, edges: pd.DataFrame) -> pd.DataFrame:
        starts, ends = zip(edges["x1"], edges["y1"]), zip(edges["x2"], edges["y2"])
        return pd.DataFrame([[*key, coordinates_text(list(zip(starts, ends)))]], columns=[*keys, "coordinates"])

    types = ", ".join(f"`{k}` {outlines.schema[k].dataType.simpleString()}" for k in keys)
    return outlines.groupBy(*keys).applyInPandas(trace, f"{types}, coordinates string")
