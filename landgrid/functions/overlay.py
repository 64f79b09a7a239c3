"""Shared area of, and distance between, the two shapes of each row of a batch, in flat NumPy arrays.

Shared areas come from horizontal slabs. Between two neighbouring heights at which an edge ends or two
edges cross, edges keep their order from left to right, so each gap between two of them is a trapezoid: its
width half-way up, times the slab's height. Gaps inside both shapes are added up. An edge that is misplaced by a
rounding error moves the result by that error only, and shared or touching edges need no special treatment.

A place is inside a shape if its shells wind around it more often than its holes do, so overlapping parts
count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Most array elements that one step expands to.
MAX_ELEMENTS = 1 << 20


@dataclass
class Edges:
    """Edges from (x1, y1) to (x2, y2), the row and the shape (0 or 1) of each, and how shells wind (+1) or holes (-1)."""

    row: np.ndarray
    shape: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray
    turn: np.ndarray

    def take(self, chosen: np.ndarray) -> Edges:
        return Edges(*(getattr(self, name)[chosen] for name in self.__dataclass_fields__))


def _edges(levels, shape: int, x0: np.ndarray, y0: np.ndarray) -> Edges:
    """All edges of a shape column, relative to an origin for each row."""
    poly_off, ring_off, pt_off, xs, ys, _ = levels
    sizes = np.diff(pt_off)
    ring_poly = np.repeat(np.arange(len(ring_off) - 1), np.diff(ring_off))
    ring_row = np.repeat(np.arange(len(poly_off) - 1), np.diff(poly_off))[ring_poly]
    begins = np.ones(int(pt_off[-1]), bool)
    begins[pt_off[1:][sizes > 0] - 1] = False
    first = np.flatnonzero(begins)
    ring = np.repeat(np.arange(len(sizes)), sizes)[first]
    row = ring_row[ring]
    x1, y1, x2, y2 = xs[first] - x0[row], ys[first] - y0[row], xs[first + 1] - x0[row], ys[first + 1] - y0[row]
    area = np.bincount(ring, x1 * y2 - x2 * y1, len(sizes))
    is_shell = np.arange(len(sizes)) == ring_off[ring_poly]
    return Edges(row, np.full(len(row), shape), x1, y1, x2, y2, (np.sign(area) * np.where(is_shell, 1, -1))[ring])


def _both(a_levels, b_levels) -> Edges:
    """Edges of both shapes by row, relative to the first point of the first shape."""
    poly_off, ring_off, pt_off, xs, ys, _ = a_levels
    first = pt_off[ring_off[poly_off[:-1]]]
    filled = pt_off[ring_off[poly_off[1:]]] > first
    at = np.where(filled, first, 0)
    x0, y0 = (np.where(filled, c[at], 0.0) if len(c) else np.zeros(len(at)) for c in (xs, ys))
    a, b = _edges(a_levels, 0, x0, y0), _edges(b_levels, 1, x0, y0)
    both = Edges(*(np.concatenate((getattr(a, n), getattr(b, n))) for n in Edges.__dataclass_fields__))
    return both.take(np.argsort(both.row, kind="stable"))


def _with_each(row: np.ndarray, start: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of an item and a member of its row's group, in steps of bounded size."""
    sizes = count[row]
    done = np.concatenate(([0], np.cumsum(sizes)))
    at = 0
    while at < len(row):
        end = max(at + 1, int(np.searchsorted(done, done[at] + MAX_ELEMENTS, side="right")) - 1)
        part = sizes[at:end]
        offset = np.arange(int(part.sum())) - np.repeat(done[at:end] - done[at], part)
        yield np.repeat(np.arange(at, end), part), np.repeat(start[row[at:end]], part) + offset
        at = end


def _groups(row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    count = np.bincount(row, minlength=n)
    return np.cumsum(count) - count, count


def _common_range(low: np.ndarray, high: np.ndarray, edges: Edges, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The range that both shapes of each row cover; empty if one of them has no edge."""
    least, most = np.full((2, n), np.inf), np.full((2, n), -np.inf)
    np.minimum.at(least, (edges.shape, edges.row), low)
    np.maximum.at(most, (edges.shape, edges.row), high)
    return least.max(axis=0), most.min(axis=0)


def shared_areas(a_levels, b_levels) -> np.ndarray:
    """Area that the two shapes of each row have in common; 0 for null and empty shapes.

    Each argument is ``(poly_off, ring_off, pt_off, xs, ys, valid)``.
    """
    n = len(a_levels[0]) - 1
    total, edges = np.zeros(n), _both(a_levels, b_levels)
    bottom, top = _common_range(np.minimum(edges.y1, edges.y2), np.maximum(edges.y1, edges.y2), edges, n)
    left, right = _common_range(np.minimum(edges.x1, edges.x2), np.maximum(edges.x1, edges.x2), edges, n)
    meet = (bottom < top) & (left < right)
    r = edges.row
    # Level edges bound no trapezoid, and those above, below or to the right of the common box none that counts.
    edges = edges.take(meet[r] & (edges.y1 != edges.y2) & (np.minimum(edges.y1, edges.y2) < top[r]) & (np.maximum(edges.y1, edges.y2) > bottom[r])
                       & (np.minimum(edges.x1, edges.x2) <= right[r]))
    if not len(edges.row):
        return total

    crossing = edges.take(np.maximum(edges.x1, edges.x2) > left[edges.row])
    heights, rows = [edges.y1, edges.y2], [edges.row, edges.row]
    for i, j in _with_each(crossing.row, *_groups(crossing.row, n)):
        i, j = i[i < j], j[i < j]
        dx, dy, ex, ey = (crossing.x2 - crossing.x1)[i], (crossing.y2 - crossing.y1)[i], (crossing.x2 - crossing.x1)[j], (crossing.y2 - crossing.y1)[j]
        fx, fy = crossing.x1[j] - crossing.x1[i], crossing.y1[j] - crossing.y1[i]
        turn = dx * ey - dy * ex
        with np.errstate(divide="ignore", invalid="ignore"):
            s, t = (fx * ey - fy * ex) / turn, (fx * dy - fy * dx) / turn
        cross = (turn != 0) & (s > 0) & (s < 1) & (t > 0) & (t < 1)
        heights.append(crossing.y1[i[cross]] + s[cross] * dy[cross])
        rows.append(crossing.row[i[cross]])
    y, row = np.concatenate(heights), np.concatenate(rows)
    y = np.clip(y, bottom[row], top[row])
    order = np.lexsort((y, row))
    y, row = y[order], row[order]
    slab = np.flatnonzero((row[1:] == row[:-1]) & (y[1:] > y[:-1]))
    low, high, row = y[slab], y[slab + 1], row[slab]

    middle, sign = (low + high) / 2, edges.turn * np.sign(edges.y2 - edges.y1)
    for s, e in _with_each(row, *_groups(edges.row, n)):
        across = (edges.y1[e] > middle[s]) != (edges.y2[e] > middle[s])
        s, e = s[across], e[across]
        x = edges.x1[e] + (middle[s] - edges.y1[e]) * (edges.x2[e] - edges.x1[e]) / (edges.y2[e] - edges.y1[e])
        order = np.lexsort((x, s))
        s, e, x = s[order], e[order], x[order]
        heads = np.flatnonzero(np.concatenate(([True], s[1:] != s[:-1]))) if len(s) else np.zeros(0, int)
        inside = np.ones(len(s), bool)
        for shape in (0, 1):
            wound = np.cumsum(np.where(edges.shape[e] == shape, sign[e], 0))
            before = np.repeat(np.concatenate(([0], wound))[heads], np.diff(np.concatenate((heads, [len(s)]))))
            inside &= np.abs(wound - before) > 0.5
        gap = np.flatnonzero(inside[:-1] & (s[1:] == s[:-1]))
        np.add.at(total, row[s[gap]], (x[gap + 1] - x[gap]) * (high - low)[s[gap]])
    return total


def distances(a_levels, b_levels) -> np.ndarray:
    """Shortest distance between the two shapes of each row; 0 if they share area, NaN if one is null or empty."""
    n, edges = len(a_levels[0]) - 1, _both(a_levels, b_levels)
    nearest = np.full(n, np.inf)
    for shape in (0, 1):  # without a crossing, one end of the shortest line is a corner
        corner, side = edges.take(edges.shape == shape), edges.take(edges.shape != shape)
        dx, dy = side.x2 - side.x1, side.y2 - side.y1
        length = dx * dx + dy * dy
        for i, j in _with_each(corner.row, *_groups(side.row, n)):
            px, py = corner.x1[i] - side.x1[j], corner.y1[i] - side.y1[j]
            along = np.clip(np.divide(px * dx[j] + py * dy[j], length[j], out=np.zeros(len(i)), where=length[j] > 0), 0, 1)
            np.minimum.at(nearest, corner.row[i], np.hypot(px - along * dx[j], py - along * dy[j]))
    return np.where(np.isinf(nearest), np.nan, np.where(shared_areas(a_levels, b_levels) > LEAST_AREA, 0.0, nearest))


#: Shapes that share less than this area, in square units, only touch.
LEAST_AREA = 1e-7
