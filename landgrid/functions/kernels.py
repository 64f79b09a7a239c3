"""NumPy kernels behind the geometry column functions.

These run inside Spark tasks on Arrow batches (see ``geometry.py``); nothing
here touches Spark.  A polygon is a list of rings (shell first, then holes),
each ring an ``(n, 2)`` float64 array of closed point lists; a shape is a list
of polygons.
"""

from __future__ import annotations

import math
import struct

import numpy as np

# ---------------------------------------------------------------------------
# Transverse Mercator (UTM) inverse, Krueger series to sixth order in n
# (Karney, "Transverse Mercator with an accuracy of a few nanometers", 2011).
# ---------------------------------------------------------------------------

# GRS80 ellipsoid (ETRS89): semi-major axis in metres and inverse flattening.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
# UTM constants: central scale factor and false easting in metres.
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0


def _series_constants(a: float, inv_f: float):
    f = 1.0 / inv_f
    n = f / (2.0 - f)
    n2, n3, n4, n5, n6 = n**2, n**3, n**4, n**5, n**6
    # Rectifying radius A and the beta coefficients of the inverse series.
    big_a = a / (1.0 + n) * (1.0 + n2 / 4.0 + n4 / 64.0 + n6 / 256.0)
    beta = (
        n / 2.0 - 2.0 * n2 / 3.0 + 37.0 * n3 / 96.0 - n4 / 360.0 - 81.0 * n5 / 512.0
        + 96199.0 * n6 / 604800.0,
        n2 / 48.0 + n3 / 15.0 - 437.0 * n4 / 1440.0 + 46.0 * n5 / 105.0
        - 1118711.0 * n6 / 3870720.0,
        17.0 * n3 / 480.0 - 37.0 * n4 / 840.0 - 209.0 * n5 / 4480.0 + 5569.0 * n6 / 90720.0,
        4397.0 * n4 / 161280.0 - 11.0 * n5 / 504.0 - 830251.0 * n6 / 7257600.0,
        4583.0 * n5 / 161280.0 - 108847.0 * n6 / 3991680.0,
        20648693.0 * n6 / 638668800.0,
    )
    alpha = (
        n / 2.0 - 2.0 * n2 / 3.0 + 5.0 * n3 / 16.0 + 41.0 * n4 / 180.0 - 127.0 * n5 / 288.0
        + 7891.0 * n6 / 37800.0,
        13.0 * n2 / 48.0 - 3.0 * n3 / 5.0 + 557.0 * n4 / 1440.0 + 281.0 * n5 / 630.0
        - 1983433.0 * n6 / 1935360.0,
        61.0 * n3 / 240.0 - 103.0 * n4 / 140.0 + 15061.0 * n5 / 26880.0
        + 167603.0 * n6 / 181440.0,
        49561.0 * n4 / 161280.0 - 179.0 * n5 / 168.0 + 6601661.0 * n6 / 7257600.0,
        34729.0 * n5 / 80640.0 - 3418889.0 * n6 / 1995840.0,
        212378941.0 * n6 / 319334400.0,
    )
    e = math.sqrt(f * (2.0 - f))
    return big_a, beta, alpha, e


def _tau_from_conformal(tau_prime: np.ndarray, e: float) -> np.ndarray:
    """Solve tan(latitude) from tan(conformal latitude) by Newton's method."""
    e2m = 1.0 - e * e
    tau = tau_prime / e2m
    for _ in range(5):
        sig = np.sinh(e * np.arctanh(e * tau / np.hypot(1.0, tau)))
        tau_p_i = tau * np.hypot(1.0, sig) - sig * np.hypot(1.0, tau)
        d_tau = (
            (tau_prime - tau_p_i) / np.hypot(1.0, tau_p_i)
            * (1.0 + e2m * tau * tau) / (e2m * np.hypot(1.0, tau))
        )
        tau = tau + d_tau
    return tau


def utm_to_lonlat(
    easting: np.ndarray,
    northing: np.ndarray,
    central_meridian: np.ndarray | float,
    false_northing: float = 0.0,
    a: float = GRS80_A,
    inv_f: float = GRS80_INV_F,
    scale: float = UTM_K0,
    false_easting: float = UTM_FALSE_EASTING,
) -> tuple[np.ndarray, np.ndarray]:
    """Inverse transverse Mercator, UTM by default: metres to (longitude, latitude) in degrees."""
    big_a, beta, _, e = _series_constants(a, inv_f)
    xi_p = (np.asarray(northing, dtype=np.float64) - false_northing) / (scale * big_a)
    eta_p = (np.asarray(easting, dtype=np.float64) - false_easting) / (scale * big_a)
    xi = xi_p.copy()
    eta = eta_p.copy()
    for j, b in enumerate(beta, start=1):
        xi -= b * np.sin(2 * j * xi_p) * np.cosh(2 * j * eta_p)
        eta -= b * np.cos(2 * j * xi_p) * np.sinh(2 * j * eta_p)
    tau_prime = np.sin(xi) / np.hypot(np.sinh(eta), np.cos(xi))
    lon = np.asarray(central_meridian, dtype=np.float64) + np.degrees(np.arctan2(np.sinh(eta), np.cos(xi)))
    lat = np.degrees(np.arctan(_tau_from_conformal(tau_prime, e)))
    return lon, lat


def lonlat_to_utm(
    lon: np.ndarray,
    lat: np.ndarray,
    central_meridian: float,
    false_northing: float = 0.0,
    a: float = GRS80_A,
    inv_f: float = GRS80_INV_F,
) -> tuple[np.ndarray, np.ndarray]:
    """Forward UTM: degrees to metres. Used to check the inverse."""
    big_a, _, alpha, e = _series_constants(a, inv_f)
    phi = np.radians(np.asarray(lat, dtype=np.float64))
    lam = np.radians(np.asarray(lon, dtype=np.float64) - central_meridian)
    tau = np.tan(phi)
    sig = np.sinh(e * np.arctanh(e * tau / np.hypot(1.0, tau)))
    tau_p = tau * np.hypot(1.0, sig) - sig * np.hypot(1.0, tau)
    xi_p = np.arctan2(tau_p, np.cos(lam))
    eta_p = np.arcsinh(np.sin(lam) / np.hypot(tau_p, np.cos(lam)))
    xi = xi_p.copy()
    eta = eta_p.copy()
    for j, al in enumerate(alpha, start=1):
        xi += al * np.sin(2 * j * xi_p) * np.cosh(2 * j * eta_p)
        eta += al * np.cos(2 * j * xi_p) * np.sinh(2 * j * eta_p)
    return UTM_FALSE_EASTING + UTM_K0 * big_a * eta, false_northing + UTM_K0 * big_a * xi


# ---------------------------------------------------------------------------
# WKB and WKT
# ---------------------------------------------------------------------------

WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6


class WkbError(ValueError):
    """Raised for bytes that are not a readable WKB geometry."""


def encode_wkb(polygons: list[list[np.ndarray]], multi: bool) -> bytes:
    """Little-endian WKB of a polygon (``multi=False``, one part) or multipolygon."""
    out = []

    def polygon_body(rings):
        out.append(struct.pack("<I", len(rings)))
        for ring in rings:
            ring = np.ascontiguousarray(ring, dtype="<f8")
            out.append(struct.pack("<I", ring.shape[0]))
            out.append(ring.tobytes())

    if multi:
        out.append(struct.pack("<BII", 1, WKB_MULTIPOLYGON, len(polygons)))
        for rings in polygons:
            out.append(struct.pack("<BI", 1, WKB_POLYGON))
            polygon_body(rings)
    else:
        if len(polygons) != 1:
            raise ValueError("a polygon WKB needs exactly one part")
        out.append(struct.pack("<BI", 1, WKB_POLYGON))
        polygon_body(polygons[0])
    return b"".join(out)


def _read_header(buf: memoryview, pos: int) -> tuple[str, int, int]:
    if pos + 5 > len(buf):
        raise WkbError("truncated header")
    order = buf[pos]
    if order not in (0, 1):
        raise WkbError("bad byte order")
    end = "<" if order == 1 else ">"
    (gtype,) = struct.unpack_from(end + "I", buf, pos + 1)
    # Strip EWKB flags and ISO Z/M offsets; only 2-D polygons are supported.
    if gtype & 0xE0000000:
        raise WkbError("extended WKB is not supported")
    if gtype >= 1000:
        raise WkbError("Z or M coordinates are not supported")
    return end, gtype, pos + 5


def _read_polygon_body(buf: memoryview, pos: int, end: str) -> tuple[list[np.ndarray], int]:
    if pos + 4 > len(buf):
        raise WkbError("truncated ring count")
    (nrings,) = struct.unpack_from(end + "I", buf, pos)
    pos += 4
    rings = []
    for _ in range(nrings):
        if pos + 4 > len(buf):
            raise WkbError("truncated point count")
        (npts,) = struct.unpack_from(end + "I", buf, pos)
        pos += 4
        nbytes = 16 * npts
        if pos + nbytes > len(buf):
            raise WkbError("truncated coordinates")
        ring = np.frombuffer(buf, dtype=end + "f8", count=2 * npts, offset=pos).reshape(npts, 2)
        rings.append(ring.astype(np.float64))
        pos += nbytes
    return rings, pos


def decode_wkb(data: bytes) -> tuple[int, list[list[np.ndarray]]]:
    """Read a polygon or multipolygon WKB; returns (type code, polygons).

    Other geometry types raise ``WkbError`` with the type code in the message.
    """
    buf = memoryview(data)
    end, gtype, pos = _read_header(buf, 0)
    if gtype == WKB_POLYGON:
        rings, pos = _read_polygon_body(buf, pos, end)
        polygons = [rings]
    elif gtype == WKB_MULTIPOLYGON:
        if pos + 4 > len(buf):
            raise WkbError("truncated part count")
        (nparts,) = struct.unpack_from(end + "I", buf, pos)
        pos += 4
        polygons = []
        for _ in range(nparts):
            pend, ptype, pos = _read_header(buf, pos)
            if ptype != WKB_POLYGON:
                raise WkbError(f"multipolygon part of type {ptype}")
            rings, pos = _read_polygon_body(buf, pos, pend)
            polygons.append(rings)
    else:
        raise WkbError(f"geometry type {gtype} is not polygonal")
    if pos != len(buf):
        raise WkbError("trailing bytes")
    return gtype, polygons


#: Geometry types of the standard by their WKB code.
WKB_TYPES = {1: "Point", 2: "LineString", 3: "Polygon", 4: "MultiPoint", 5: "MultiLineString", 6: "MultiPolygon", 7: "GeometryCollection"}


def describe_wkb(data: bytes) -> tuple[str, np.ndarray]:
    """Type name and all points of a planar WKB geometry of any type; the points of an empty one have no rows."""
    buf, points = memoryview(data), []

    def count(pos: int, end: str) -> tuple[int, int]:
        if pos + 4 > len(buf):
            raise WkbError("truncated count")
        return struct.unpack_from(end + "I", buf, pos)[0], pos + 4

    def coordinates(pos: int, end: str, n: int) -> int:
        if pos + 16 * n > len(buf):
            raise WkbError("truncated coordinates")
        points.append(np.frombuffer(buf, end + "f8", 2 * n, pos).reshape(n, 2))
        return pos + 16 * n

    def geometry(pos: int) -> tuple[int, int]:
        end, kind, pos = _read_header(buf, pos)
        if kind not in WKB_TYPES:
            raise WkbError(f"unknown geometry type {kind}")
        if kind == 1:
            return kind, coordinates(pos, end, 1)
        n, pos = count(pos, end)
        if kind == 2:
            return kind, coordinates(pos, end, n)
        for _ in range(n):
            if kind == WKB_POLYGON:
                size, pos = count(pos, end)
                pos = coordinates(pos, end, size)
            else:
                _, pos = geometry(pos)
        return kind, pos

    kind, pos = geometry(0)
    if pos != len(buf):
        raise WkbError("trailing bytes")
    found = np.concatenate(points) if points else np.empty((0, 2))
    return WKB_TYPES[kind], found[~np.isnan(found).any(axis=1)]  # an empty point has no numbers


def format_number(value: float) -> str:
    """Shortest plain decimal that reads back to the same double, no '.0'."""
    text = np.format_float_positional(value, unique=True, trim="-")
    return text


def interior_point(rings: list[np.ndarray]) -> np.ndarray | None:
    """A point strictly inside one polygon (shell with holes), or None if degenerate."""
    ys = np.unique(np.concatenate([ring[:, 1] for ring in rings]))
    if ys.shape[0] < 2:
        return None
    gaps = np.diff(ys)
    k = int(np.argmax(gaps))
    y = (ys[k] + ys[k + 1]) / 2.0
    xs = []
    for ring in rings:
        a, b = ring[:-1], ring[1:]
        spans = (a[:, 1] > y) != (b[:, 1] > y)
        if spans.any():
            aa, bb = a[spans], b[spans]
            xs.append(aa[:, 0] + (y - aa[:, 1]) * (bb[:, 0] - aa[:, 0]) / (bb[:, 1] - aa[:, 1]))
    if not xs:
        return None
    xs = np.sort(np.concatenate(xs))
    if xs.shape[0] < 2:
        return None
    starts, ends = xs[0::2], xs[1::2]
    n = min(starts.shape[0], ends.shape[0])
    widths = ends[:n] - starts[:n]
    j = int(np.argmax(widths))
    if widths[j] <= 0:
        return None
    return np.array([(starts[j] + ends[j]) / 2.0, y])
