"""Reprojection of product rasters onto one target UTM zone, nearest neighbour.

Each target block (240 m, 24 pixels at 10 m) is inverse-mapped: its four outer corners
are projected exactly (target UTM -> source UTM) and source coordinates of the
pixel centres are interpolated bilinearly between them, which over 240 m departs from
the exact mapping by far less than a millimetre. Target blocks are handled in areas of
8 x 8: the source blocks that an area needs are joined to it by block index, and each pixel
takes the value of the source pixel it falls in. Products already in the target zone pass through at 10 m.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.functions import geo, grid_sampling as gs
from orbitlake.operators import raster

BLOCK_PX = raster.BLOCK_GROUND_M // 10
RES = 10.0
#: Target blocks along an area, whose pixels are taken in one go.
AREA = 8


def _target_grids(moving: DataFrame, target_epsg: int) -> DataFrame:
    """Target-zone grid (10 m, snapped to whole metres of 10) covering each moving product."""
    W = F.col("width") * F.col("res_m") / RES
    H = F.col("height") * F.col("res_m") / RES
    x0, y0 = F.col("origin_x"), F.col("origin_y")
    corners = [(x0, y0), (x0 + W * RES, y0), (x0, y0 - H * RES), (x0 + W * RES, y0 - H * RES)]
    # Projected corners are columns of their own before anything refers to them, so that each is computed once.
    moving = moving.withColumns({f"corner{k}": geo.between_zones(cx, cy, F.col("epsg"), F.lit(target_epsg)) for k, (cx, cy) in enumerate(corners)})
    eastings, northings = ([F.col(f"corner{k}.{axis}") for k in range(4)] for axis in ("easting", "northing"))
    min_e, max_e, min_n, max_n = F.least(*eastings), F.greatest(*eastings), F.least(*northings), F.greatest(*northings)
    g = moving.select("product_name", F.col("epsg").alias("src_epsg"), F.col("origin_x").alias("src_x0"),
                      F.col("origin_y").alias("src_y0"), W.cast("int").alias("src_w"), H.cast("int").alias("src_h"),
                      min_e.alias("min_e"), max_e.alias("max_e"), min_n.alias("min_n"), max_n.alias("max_n"))
    tx0 = F.floor(F.col("min_e") / RES) * RES
    ty0 = F.ceil(F.col("max_n") / RES) * RES
    return g.select("*", tx0.alias("tx0"), ty0.alias("ty0"),
                    F.ceil((F.col("max_e") - tx0) / RES).cast("int").alias("tw"),
                    F.ceil((ty0 - F.col("min_n")) / RES).cast("int").alias("th"))


PLACING = "src_epsg int, src_x0 double, src_y0 double, src_w int, src_h int, tx0 double, ty0 double, tw int, th int"


def _needed(target_epsg: int, x0, y0, sx, sy, epsg, src_w, src_h):
    """Corners of an area's target blocks in the source, and the first and last source row and column that each block can touch."""
    x, y = gs.corner_places(x0, y0, AREA, AREA, target_epsg, epsg, sx, sy)
    ranges = []
    for places, size in ((y, src_h), (x, src_w)):
        low, high = gs.corner_range(places)
        first = np.floor(np.maximum(low, 0) / BLOCK_PX).astype(np.int64)
        last = np.floor(np.minimum(high, np.asarray(size)[..., None, None] - 1) / BLOCK_PX).astype(np.int64)
        # A target block beyond the source's edge takes the edge's blocks, and so has no pixels.
        ranges.append((np.minimum(first, last), np.maximum(first, last)))
    return x, y, *ranges


def _source_blocks(target_epsg: int, batches):
    """Every source block that an area may need, one row each."""
    for batch in batches:
        if not len(batch):
            continue
        get = {c: batch.column(c).to_numpy() for c in batch.schema.names if c != "product_name"}
        step = AREA * BLOCK_PX * RES
        _, _, *ranges = _needed(target_epsg, get["tx0"] + get["area_col"] * step, get["ty0"] - get["area_row"] * step,
                                get["src_x0"], get["src_y0"], get["src_epsg"], get["src_w"], get["src_h"])
        inside = ((get["area_row"][:, None, None] * AREA + np.arange(AREA)[:, None] <= (get["th"][:, None, None] - 1) // BLOCK_PX)
                  & (get["area_col"][:, None, None] * AREA + np.arange(AREA) <= (get["tw"][:, None, None] - 1) // BLOCK_PX))
        (r0, r1), (c0, c1) = ((np.maximum(np.where(inside, low, 1 << 40).min(axis=(1, 2)), 0), np.where(inside, high, -1).max(axis=(1, 2))) for low, high in ranges)
        across = np.maximum(c1 - c0 + 1, 0)
        times = np.maximum(r1 - r0 + 1, 0) * across
        row = np.repeat(np.arange(len(batch)), times)
        k = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        held = batch.take(pa.array(row))
        yield pa.RecordBatch.from_arrays([*held.columns, pa.array((r0[row] + k // across[row]).astype(np.int32)), pa.array((c0[row] + k % across[row]).astype(np.int32))],
                                         names=[*held.schema.names, "src_row", "src_col"])


def _move(target_epsg: int, table: pa.Table) -> pa.Table:
    """All bands' pixels of one area's target blocks."""
    table = table.combine_chunks()
    one = {c: table[c][0].as_py() for c in table.column_names if c != "dn"}
    step = BLOCK_PX * RES
    first_row, first_col = one["area_row"] * AREA, one["area_col"] * AREA
    x, y, rows, cols = _needed(target_epsg, one["tx0"] + first_col * step, one["ty0"] - first_row * step, one["src_x0"], one["src_y0"], one["src_epsg"], one["src_w"], one["src_h"])
    x, y = gs.pixel_places(x), gs.pixel_places(y)
    inside = (x >= 0) & (y >= 0) & (x < one["src_w"]) & (y < one["src_h"])
    heights = np.minimum(BLOCK_PX, one["th"] - (first_row + np.arange(AREA)) * BLOCK_PX)[:, None] + np.zeros(AREA, np.int64)
    widths = np.minimum(BLOCK_PX, one["tw"] - (first_col + np.arange(AREA)) * BLOCK_PX) + np.zeros((AREA, 1), np.int64)
    get = {c: table[c].to_numpy() for c in ("src_row", "src_col", "src_res", "sw")}
    dn = table["dn"].combine_chunks()
    values, lengths = dn.flatten().to_numpy(zero_copy_only=False).astype(np.float64), dn.value_lengths().to_numpy()
    starts, bands = np.cumsum(lengths) - lengths, table["band"].to_numpy(zero_copy_only=False)
    pixel, found = np.arange(BLOCK_PX), []
    for band, res in sorted(set(zip(bands, get["src_res"].tolist()))):
        own = np.flatnonzero((bands == band) & (get["src_res"] == res))
        source = gs.SourceBlocks(get["src_row"][own], get["src_col"][own], get["sw"][own], starts[own], lengths[own], res)
        r, c = np.nonzero(source.any_within(rows, cols) & (heights > 0) & (widths > 0))
        if not len(r):
            continue
        taken = np.where(inside[r, c], source.take(values, x[r, c], y[r, c]), np.nan)
        h, w = heights[r, c], widths[r, c]
        flat = taken[(pixel[:, None] < h[:, None, None]) & (pixel < w[:, None, None])]
        none = np.isnan(flat)
        pixels = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(h * w)), pa.int32()), pa.array(np.where(none, 0, flat).astype(np.int32), mask=none))
        found.append(pa.table({"product_name": [one["product_name"]] * len(r), "band": [band] * len(r), "block_row": pa.array(first_row + r, pa.int32()),
                               "block_col": pa.array(first_col + c, pa.int32()), "height": pa.array(h, pa.int32()), "width": pa.array(w, pa.int32()), "dn": pixels,
                               "origin_x": [one["tx0"]] * len(r), "origin_y": [one["ty0"]] * len(r)}))
    return pa.concat_tables(found) if found else _EMPTY


_EMPTY = pa.schema([("product_name", pa.string()), ("band", pa.string()), *((c, pa.int32()) for c in ("block_row", "block_col", "height", "width")),
                    ("dn", pa.list_(pa.int32())), ("origin_x", pa.float64()), ("origin_y", pa.float64())]).empty_table()


def reproject(blocks: DataFrame, grids: DataFrame, target_epsg: int = 32719) -> DataFrame:
    """All bands of every product on the ``target_epsg`` grid at 10 m, as 240 m blocks."""
    g04 = raster.b04_grids(grids)
    d = raster.distinct_blocks(blocks.filter(F.col("dn").isNotNull()))
    staying = g04.filter(F.col("epsg") == target_epsg).select("product_name", "epsg", "origin_x", "origin_y")
    still = raster.resample(d).join(staying, "product_name")
    tg = _target_grids(g04.filter(F.col("epsg") != target_epsg), target_epsg).drop("min_e", "max_e", "min_n", "max_n")

    def areas(size: str):
        return F.explode(F.sequence(F.lit(0), F.floor((F.col(size) - 1) / (BLOCK_PX * AREA)).cast("int")))

    placed = tg.withColumn("area_row", areas("th")).withColumn("area_col", areas("tw"))
    need = placed.mapInArrow(partial(_source_blocks, target_epsg), f"product_name string, {PLACING}, area_row int, area_col int, src_row int, src_col int")
    src = d.select("product_name", "band", F.col("res_m").alias("src_res"), F.col("block_row").alias("src_row"),
                   F.col("block_col").alias("src_col"), F.col("width").alias("sw"), "dn")
    moved = need.join(src, ["product_name", "src_row", "src_col"]).groupBy("product_name", "area_row", "area_col").applyInArrow(
        lambda table: _move(target_epsg, table),
        "product_name string, band string, block_row int, block_col int, height int, width int, dn array<int>, origin_x double, origin_y double")
    moved = moved.select("product_name", "band", F.lit(10).alias("res_m"), "block_row", "block_col", "height", "width", "dn",
                         F.lit(target_epsg).alias("epsg"), "origin_x", "origin_y")
    return still.select(*moved.columns).unionByName(moved)
