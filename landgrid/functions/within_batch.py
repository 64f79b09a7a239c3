"""Containment test for a whole batch of (building, parcel) pairs at once.

The test is evaluated with flat NumPy arrays over all
pairs of a batch instead of one pair at a time.  Polygons are given as flat
point arrays with offsets (rows -> polygons -> rings -> points), the layout
Arrow uses for nested lists.

Per building part:
1. its boundary (vertices, and edge pieces between the points where parcel
   edges meet it) lies inside or on the parcel;
2. no parcel boundary point (vertices, and pieces between the points where
   the part's edges meet it) lies strictly inside the part;
3. some boundary point of the part lies strictly inside the parcel, which
   makes the interiors meet.  When every such point is on the parcel
   boundary (equal shapes, a building filling a hole), one point from the
   inside of the part decides, since no parcel boundary runs through it.

The place where a piece is tested is never rounded to coordinates: on which side of an
edge it lies follows from the sides of the piece's two ends, and those are
decided exactly.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from landgrid.functions.kernels import interior_point

# Upper bound on (points x edges) elements held at once; rows are processed
# in chunks below it so memory stays flat for parcels with many vertices.
MAX_CHUNK_WORK = 250_000


class Flat:
    """Polygons of a batch as flat arrays, with edges and their owners."""

    def __init__(self, poly_off, ring_off, pt_off, xs, ys, valid):
        self.n_rows = poly_off.shape[0] - 1
        self.valid = valid
        self.xs = xs
        self.ys = ys
        self.ring_off = ring_off
        self.pt_off = pt_off
        ring_count = np.diff(pt_off)
        poly_rings = np.diff(ring_off)
        row_polys = np.diff(poly_off)
        self.ring_poly = np.repeat(np.arange(poly_rings.shape[0]), poly_rings)
        self.poly_row = np.repeat(np.arange(row_polys.shape[0]), row_polys)
        n_points = int(pt_off[-1]) if pt_off.shape[0] else 0
        pt_ring = np.repeat(np.arange(ring_count.shape[0]), ring_count)
        is_start = np.ones(n_points, dtype=bool)
        nonempty = ring_count > 0
        is_start[pt_off[1:][nonempty] - 1] = False
        self.es = np.nonzero(is_start)[0]
        self.edge_poly = self.ring_poly[pt_ring[self.es]] if self.es.shape[0] else np.empty(0, dtype=np.int64)
        self.edge_row = self.poly_row[self.edge_poly] if self.es.shape[0] else np.empty(0, dtype=np.int64)
        self.n_polys = row_polys.sum()
        self.small_ring_row = np.zeros(self.n_rows, dtype=bool)
        small = (ring_count < 4)
        if small.any():
            self.small_ring_row[self.poly_row[self.ring_poly[np.nonzero(small)[0]]]] = True
        self.row_has_poly = row_polys > 0

    def edge_coords(self):
        return self.xs[self.es], self.ys[self.es], self.xs[self.es + 1], self.ys[self.es + 1]


def _groups(group_of_item: np.ndarray, n_groups: int):
    """Start and count of each group's items (items must be sorted by group)."""
    count = np.bincount(group_of_item, minlength=n_groups)
    start = np.cumsum(count) - count
    return start, count


def _ragged(left_group: np.ndarray, right_start: np.ndarray, right_count: np.ndarray):
    """All (left item, right item) pairs whose right item is in the left item's group."""
    c = right_count[left_group]
    total = int(c.sum())
    li = np.repeat(np.arange(left_group.shape[0]), c)
    offs = np.arange(total) - np.repeat(np.cumsum(c) - c, c)
    ri = np.repeat(right_start[left_group], c) + offs
    return li, ri


def orientation(ax, ay, bx, by, px, py) -> np.ndarray:
    """Positive if p lies left of the line from a to b, negative right of it, and zero only exactly on it."""
    left, right = (bx - ax) * (py - ay), (by - ay) * (px - ax)
    turn, size = left - right, np.abs(left) + np.abs(right)
    at_end = ((px == ax) & (py == ay)) | ((px == bx) & (py == by))
    turn = np.where(at_end, 0.0, turn)
    for i in np.flatnonzero((np.abs(turn) <= 4e-16 * size) & (size > 0) & ~at_end):
        x0, y0, x1, y1, x, y = (Fraction(float(v[i])) for v in (ax, ay, bx, by, px, py))
        turn[i] = float((x1 - x0) * (y - y0) - (y1 - y0) * (x - x0))
    return turn


# Cuts closer together than this share of an edge are one cut that was rounded twice.
_SAME_CUT = 1e-10

# Where a piece is tested.  Its middle would often lie level with a vertex of a neighbour half its length.
_INNER = 0.41421356


def _locate(s, part, qgroup, e, estart, ecount):
    """1 interior, 0 boundary, -1 exterior of the point at ``part`` of each segment, against its group's edges."""
    sx1, sy1, sx2, sy2 = s
    li, ri = _ragged(qgroup, estart, ecount)
    x1, y1, x2, y2 = (c[ri] for c in e)
    t = part[li]
    side = orientation(x1, y1, x2, y2, sx1[li], sy1[li])
    inner = np.flatnonzero(t > 0)
    far = orientation(x1[inner], y1[inner], x2[inner], y2[inner], sx2[li[inner]], sy2[li[inner]])
    side[inner] = (1 - t[inner]) * side[inner] + t[inner] * far
    px, py = (sx1 + part * (sx2 - sx1))[li], (sy1 + part * (sy2 - sy1))[li]
    flat = np.abs(x2 - x1) >= np.abs(y2 - y1)
    p, a, b = np.where(flat, px, py), np.where(flat, x1, y1), np.where(flat, x2, y2)
    on = (side == 0) & (p >= np.minimum(a, b)) & (p <= np.maximum(a, b))
    crosses = ((y1 > py) != (y2 > py)) & ((side > 0) == (y2 > y1)) & (side != 0)
    n = part.shape[0]
    boundary = np.bincount(li, weights=on, minlength=n) > 0
    odd = (np.bincount(li, weights=crosses, minlength=n).astype(np.int64) % 2) == 1
    return np.where(boundary, 0, np.where(odd, 1, -1))


def _pieces(s, sgroup, t, tstart, tcount):
    """Segment and an inner place of each piece of the segments ``s``, cut where their group's segments ``t`` meet them."""
    li, ri = _ragged(sgroup, tstart, tcount)
    sx1, sy1, sx2, sy2 = (c[li] for c in s)
    tx1, ty1, tx2, ty2 = (c[ri] for c in t)
    near = (
        (np.maximum(sx1, sx2) >= np.minimum(tx1, tx2)) & (np.maximum(tx1, tx2) >= np.minimum(sx1, sx2))
        & (np.maximum(sy1, sy2) >= np.minimum(ty1, ty2)) & (np.maximum(ty1, ty2) >= np.minimum(sy1, sy2))
    )
    li, sx1, sy1, sx2, sy2, tx1, ty1, tx2, ty2 = (c[near] for c in (li, sx1, sy1, sx2, sy2, tx1, ty1, tx2, ty2))
    begin, end = orientation(tx1, ty1, tx2, ty2, sx1, sy1), orientation(tx1, ty1, tx2, ty2, sx2, sy2)
    first, last = orientation(sx1, sy1, sx2, sy2, tx1, ty1), orientation(sx1, sy1, sx2, sy2, tx2, ty2)
    along = (first == 0) & (last == 0)
    meet = ~along & (np.sign(begin) * np.sign(end) <= 0) & (np.sign(first) * np.sign(last) <= 0) & (begin != end)
    with np.errstate(divide="ignore", invalid="ignore"):
        cut = begin / (begin - end)
        rx, ry = sx2 - sx1, sy2 - sy1
        length = rx * rx + ry * ry
        t1 = ((tx1 - sx1) * rx + (ty1 - sy1) * ry) / length
        t2 = ((tx2 - sx1) * rx + (ty2 - sy1) * ry) / length
    n = s[0].shape[0]
    seg = np.concatenate([li[meet], li[along], li[along], np.arange(n), np.arange(n)])
    par = np.concatenate([cut[meet], t1[along], t2[along], np.zeros(n), np.ones(n)])
    keep = (par >= 0) & (par <= 1)
    seg, par = seg[keep], par[keep]
    order = np.lexsort((par, seg))
    seg, par = seg[order], par[order]
    whole = (seg[1:] == seg[:-1]) & (par[1:] > par[:-1] + _SAME_CUT)
    return seg[1:][whole], par[:-1][whole] + _INNER * (par[1:] - par[:-1])[whole]


def _within_chunk(b: Flat, p: Flat) -> tuple[np.ndarray, np.ndarray]:
    """Per row: decided result, and whether degenerate rings must be removed first."""
    k = b.n_rows
    result = np.zeros(k, dtype=bool)
    usable = b.valid & p.valid & b.row_has_poly & p.row_has_poly
    fallback = usable & b.small_ring_row
    be = b.edge_coords()
    pe = p.edge_coords()
    pstart, pcount = _groups(p.edge_row, k)
    usable &= pcount > 0
    if not usable.any() or b.es.shape[0] == 0:
        return result, fallback
    bstart_part, bcount_part = _groups(b.edge_poly, b.n_polys)

    def places(s, group, e, estart, ecount):
        """Owner segment and location of every vertex and piece of ``s``."""
        piece, inner = _pieces(s, group, e, estart, ecount)
        owner = np.concatenate([np.arange(s[0].shape[0]), piece])
        part = np.concatenate([np.zeros(s[0].shape[0]), inner])
        return owner, _locate(tuple(c[owner] for c in s), part, group[owner], e, estart, ecount)

    # 1. Building boundary inside or on the parcel.
    owner, loc = places(be, b.edge_row, pe, pstart, pcount)
    q_part = b.edge_poly[owner]
    outside = np.bincount(q_part, weights=(loc < 0), minlength=b.n_polys) > 0
    inside = np.bincount(q_part, weights=(loc > 0), minlength=b.n_polys) > 0

    # 2. No parcel boundary strictly inside the building part.
    part_row = b.poly_row
    pi_part, pi_edge = _ragged(part_row, pstart, pcount)
    owner, loc = places(tuple(c[pi_edge] for c in pe), pi_part, be, bstart_part, bcount_part)
    enters = np.bincount(pi_part[owner], weights=(loc > 0), minlength=b.n_polys) > 0

    # 3. Where the whole outline is on the parcel boundary, a point from inside the part decides.
    unsure = np.flatnonzero(~outside & ~enters & ~inside & usable[part_row])
    points = [interior_point(rings) for rings in (_polygon(b, q) for q in unsure)]
    known = np.array([q is not None for q in points], dtype=bool)
    if known.any():
        x, y = np.array([q for q in points if q is not None]).T
        inside[unsure[known]] = _locate((x, y, x, y), np.zeros(x.shape[0]), part_row[unsure[known]], pe, pstart, pcount) > 0

    part_fails = outside | enters | ~inside
    row_fails = np.bincount(part_row, weights=part_fails, minlength=k) > 0
    return usable & ~fallback & ~row_fails, fallback


def _polygon(flat: Flat, polygon: int) -> list[np.ndarray]:
    xy = np.column_stack([flat.xs, flat.ys])
    return [xy[flat.pt_off[r]:flat.pt_off[r + 1]] for r in range(flat.ring_off[polygon], flat.ring_off[polygon + 1])]


def _without_small_rings(levels, i):
    """Row ``i`` without rings of fewer than four points; None if that empties a polygon."""
    poly_off, ring_off, pt_off, xs, ys, _ = levels
    rings, sizes = [], [0]
    for q in range(poly_off[i], poly_off[i + 1]):
        kept = [r for r in range(ring_off[q], ring_off[q + 1]) if pt_off[r + 1] - pt_off[r] >= 4]
        if not kept:
            return None
        rings += kept
        sizes.append(len(rings))
    at = np.concatenate([np.arange(pt_off[r], pt_off[r + 1]) for r in rings])
    counts = [pt_off[r + 1] - pt_off[r] for r in rings]
    return (np.array([0, len(sizes) - 1]), np.array(sizes), np.concatenate([[0], np.cumsum(counts)]), xs[at], ys[at], np.array([True]))


def _row(levels, i):
    poly_off, ring_off, pt_off, xs, ys, valid = levels
    polygons = ring_off[poly_off[i]:poly_off[i + 1] + 1]
    return (np.array([0, len(polygons) - 1]), polygons - polygons[0], pt_off[polygons[0]:polygons[-1] + 1] - pt_off[polygons[0]],
            xs[pt_off[polygons[0]]:pt_off[polygons[-1]]], ys[pt_off[polygons[0]]:pt_off[polygons[-1]]], valid[i:i + 1])


def within_many(b_levels, p_levels) -> np.ndarray:
    """Containment for aligned rows of two shape columns given as level tuples.

    Each argument is ``(poly_off, ring_off, pt_off, xs, ys, valid)``.
    """
    b = Flat(*b_levels)
    p = Flat(*p_levels)
    result, fallback = _within_chunk(b, p)
    for i in np.nonzero(fallback)[0]:
        whole = _without_small_rings(b_levels, i)
        result[i] = whole is not None and within_many(whole, _row(p_levels, i))[0]
    return result
