"""Pixels of one UTM zone's blocks looked up in another zone's, as numpy arrays over many blocks at once."""

from __future__ import annotations

import numpy as np

from orbitlake.functions import geo

#: 10 m pixels along a block, which covers 240 m.
SIDE, RES = 24, 10
_SCALE = geo.UTM_K0 * geo._A_RECT


def _meridian(epsg):
    return np.radians(np.where(epsg >= 32701, epsg - 32700, epsg - 32600) * 6.0 - 183)


def _false_northing(epsg):
    return np.where(epsg >= 32701, geo.UTM_FALSE_NORTHING_SOUTH, 0.0)


def between_zones(easting, northing, source_epsg, target_epsg) -> tuple[np.ndarray, np.ndarray]:
    """Easting and northing in the target's zone of points in the source's, by the series of ``geo``.

    Both zones share the ellipsoid, so the conformal latitude is carried over and the geodetic one isn't needed.
    """
    xi, eta = (northing - _false_northing(source_epsg)) / _SCALE, (easting - geo.UTM_FALSE_EASTING) / _SCALE
    x = xi - sum(b * np.sin(2 * j * xi) * np.cosh(2 * j * eta) for j, b in enumerate(geo._BETA, 1))
    y = eta - sum(b * np.cos(2 * j * xi) * np.sinh(2 * j * eta) for j, b in enumerate(geo._BETA, 1))
    tau = np.sin(x) / np.hypot(np.sinh(y), np.cos(x))
    lam = np.arctan2(np.sinh(y), np.cos(x)) + _meridian(source_epsg) - _meridian(target_epsg)
    x, y = np.arctan2(tau, np.cos(lam)), np.arctanh(np.sin(lam) / np.sqrt(1 + tau * tau))
    xi = x + sum(a * np.sin(2 * j * x) * np.cosh(2 * j * y) for j, a in enumerate(geo._ALPHA, 1))
    eta = y + sum(a * np.cos(2 * j * x) * np.sinh(2 * j * y) for j, a in enumerate(geo._ALPHA, 1))
    return geo.UTM_FALSE_EASTING + _SCALE * eta, _false_northing(target_epsg) + _SCALE * xi


def corner_places(left, top, rows: int, cols: int, target_epsg, source_epsg, source_x, source_y) -> tuple[np.ndarray, np.ndarray]:
    """Source pixel coordinates (x, y) of the corners of ``rows`` x ``cols`` target blocks, whose first corner is (left, top).

    The arguments may be arrays of areas; corners are then the last two axes.
    """
    left, top, source_epsg, source_x, source_y = (np.asarray(v)[..., None, None] for v in (left, top, source_epsg, source_x, source_y))
    across, down = np.arange(cols + 1) * SIDE * RES, np.arange(rows + 1)[:, None] * SIDE * RES
    easting, northing = between_zones(left + across + 0.0 * down, top - down + 0.0 * across, target_epsg, source_epsg)
    return (easting - source_x) / RES, (source_y - northing) / RES


def corner_range(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest value at each block's four corners."""
    four = [places[..., a:places.shape[-2] - 1 + a, b:places.shape[-1] - 1 + b] for a in (0, 1) for b in (0, 1)]
    return np.minimum.reduce(four), np.maximum.reduce(four)


def pixel_places(places: np.ndarray, at=...) -> np.ndarray:
    """The source pixel (a whole number along one axis) in which each pixel's centre falls, for the blocks ``at`` an index or all.

    Between a block's corners, coordinates are interpolated. Over 240 m that departs from the exact mapping by far less than a millimetre.
    """
    u = (np.arange(SIDE) + 0.5) / SIDE
    v = u[:, None]
    p00, p01, p10, p11 = (corner[at][..., None, None] for corner in (places[:-1, :-1], places[:-1, 1:], places[1:, :-1], places[1:, 1:]))
    top, bottom = p00 * (1 - u) + p01 * u, p10 * (1 - u) + p11 * u
    return np.floor(top * (1 - v) + bottom * v).astype(np.int64)


class SourceBlocks:
    """The blocks of one band and product, from which values are taken by pixel."""

    def __init__(self, rows: np.ndarray, cols: np.ndarray, widths: np.ndarray, starts: np.ndarray, lengths: np.ndarray, res_m: int):
        self.first_row, self.first_col, self.factor = rows.min(), cols.min(), res_m // RES
        self.at = np.full((rows.max() - self.first_row + 1, cols.max() - self.first_col + 1), -1)
        self.at[rows - self.first_row, cols - self.first_col] = np.arange(len(rows))
        self.widths, self.starts, self.lengths = widths, starts, lengths

    def _blocks(self, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        r, c = rows - self.first_row, cols - self.first_col
        known = (r >= 0) & (c >= 0) & (r < self.at.shape[0]) & (c < self.at.shape[1])
        return np.where(known, self.at[np.where(known, r, 0), np.where(known, c, 0)], -1)

    def take(self, values: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Values at 10 m pixels; NaN where no block has one."""
        block = self._blocks(y // SIDE, x // SIDE)
        column = x % SIDE // self.factor
        place = y % SIDE // self.factor * self.widths[block] + column
        found = (block >= 0) & (column < self.widths[block]) & (place < self.lengths[block])
        return np.where(found, values[np.where(found, self.starts[block] + place, 0)], np.nan)

    def any_within(self, rows: tuple[np.ndarray, np.ndarray], cols: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Whether there is a block in each range of rows and columns, ends included."""
        held = np.zeros((self.at.shape[0] + 1, self.at.shape[1] + 1), np.int64)
        held[1:, 1:] = (self.at >= 0).cumsum(0).cumsum(1)
        r0, r1 = (np.clip(r - self.first_row + k, 0, self.at.shape[0]) for k, r in enumerate(rows))
        c0, c1 = (np.clip(c - self.first_col + k, 0, self.at.shape[1]) for k, c in enumerate(cols))
        return held[r1, c1] - held[r0, c1] - held[r1, c0] + held[r0, c0] > 0
