"""One mosaic per quarter from products of any tile and UTM zone: each pixel has its latest valid value."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.functions import grid_sampling as gs, names, times
from orbitlake.functions.raster import DEFAULT_INVALID_CLASSES
from orbitlake.operators import raster

SIDE, RES = raster.BLOCK_GROUND_M // 10, 10
#: Upper-left corner of all target blocks, whole multiples of a block from zero. It is the same for every input, so blocks keep their numbers.
ORIGIN_X, ORIGIN_Y = 0, 41_667 * raster.BLOCK_GROUND_M
#: Metres by which a block's box is widened in the other zone, where its edges bend a little.
BENT_EDGES = 0.01

#: Target blocks along an area, which is merged in one go.
AREA = 8
STEP = AREA * raster.BLOCK_GROUND_M
_MERGED = "band string, block_row int, block_col int, reflectance array<float>"


def _to_areas(target_epsg: int, batches):
    """Each source block once for every area of the target zone that it touches."""
    for batch in batches:
        if not len(batch):
            continue
        get = {c: batch.column(c).to_numpy() for c in ("src_row", "src_col", "epsg", "origin_x", "origin_y")}
        span = float(raster.BLOCK_GROUND_M)
        left, top = get["origin_x"] + get["src_col"] * span, get["origin_y"] - get["src_row"] * span
        corners = [gs.between_zones(left + dx, top - dy, get["epsg"], target_epsg) for dx in (0.0, span) for dy in (0.0, span)]
        eastings, northings = np.array([e for e, _ in corners]), np.array([n for _, n in corners])
        c0, c1 = (np.floor((e - ORIGIN_X) / STEP).astype(np.int64) for e in (eastings.min(0) - BENT_EDGES, eastings.max(0) + BENT_EDGES))
        r0, r1 = (np.floor((ORIGIN_Y - n) / STEP).astype(np.int64) for n in (northings.max(0) + BENT_EDGES, northings.min(0) - BENT_EDGES))
        across = c1 - c0 + 1
        times_sent = (r1 - r0 + 1) * across
        row = np.repeat(np.arange(len(batch)), times_sent)
        k = np.arange(len(row)) - np.repeat(np.cumsum(times_sent) - times_sent, times_sent)
        # A few rows at a time, as taking copies the pixels.
        for part in np.array_split(np.arange(len(row)), len(row) // 4096 + 1):
            held, r = batch.take(pa.array(row[part])), row[part]
            yield pa.RecordBatch.from_arrays([*held.columns, pa.array((r0[r] + k[part] // across[r]).astype(np.int32)), pa.array((c0[r] + k[part] % across[r]).astype(np.int32))],
                                             names=[*held.schema.names, "area_row", "area_col"])


def _rows(found: dict[str, np.ndarray], area_row: int, area_col: int) -> pa.Table:
    """A row for every block that has a value; ``found`` has each band's pixels by block row and column of the area."""
    tables = []
    for band, pixels in found.items():
        r, c = np.nonzero(~np.isnan(pixels).all(axis=(2, 3)))
        flat = pixels[r, c].ravel()
        tables.append(pa.table({
            "band": pa.array([band] * len(r), pa.string()), "block_row": pa.array(area_row * AREA + r, pa.int32()), "block_col": pa.array(area_col * AREA + c, pa.int32()),
            "reflectance": pa.ListArray.from_arrays(pa.array(np.arange(len(r) + 1) * SIDE * SIDE, pa.int32()), pa.array(flat, mask=np.isnan(flat)))}))
    return pa.concat_tables(tables)


def _empty_area() -> np.ndarray:
    return np.full((AREA, AREA, SIDE, SIDE), np.nan, np.float32)


def _merge_products(target_epsg: int, key: tuple, table: pa.Table) -> pa.Table:
    """Each pixel's value from the latest of the products that has one there."""
    quarter, week, area_row, area_col = (k.as_py() for k in key)
    table = table.sort_by([("sensed", "descending"), ("product_name", "ascending")]).combine_chunks()
    held = table["reflectance"].combine_chunks()
    values, lengths = held.flatten().to_numpy(zero_copy_only=False), held.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    get = {c: table[c].to_numpy() for c in ("src_row", "src_col", "res_m", "width", "epsg", "origin_x", "origin_y")}
    bands, products = (table[c].to_numpy(zero_copy_only=False) for c in ("band", "product_name"))
    found: dict[str, np.ndarray] = {}
    edges = [0, *(np.flatnonzero(products[1:] != products[:-1]) + 1), len(products)]
    for first, end in zip(edges, edges[1:]):
        x, y = gs.corner_places(ORIGIN_X + area_col * STEP, ORIGIN_Y - area_row * STEP, AREA, AREA, target_epsg, *(get[c][first] for c in ("epsg", "origin_x", "origin_y")))
        rows, cols = ([np.floor(edge / SIDE).astype(np.int64) for edge in gs.corner_range(places)] for places in (y, x))
        for band in sorted(set(bands[first:end])):
            own = first + np.flatnonzero(bands[first:end] == band)
            source = gs.SourceBlocks(get["src_row"][own], get["src_col"][own], get["width"][own], starts[own], lengths[own], int(get["res_m"][own[0]]))
            at = np.nonzero(source.any_within(rows, cols))
            pixels = found.setdefault(band, _empty_area())
            taken = source.take(values, gs.pixel_places(x, at), gs.pixel_places(y, at))
            pixels[at] = np.where(np.isnan(pixels[at]), taken, pixels[at])
    merged = _rows(found, area_row, area_col)
    for name, value in (("area_col", area_col), ("area_row", area_row), ("week", week), ("quarter", quarter)):
        merged = merged.add_column(0, name, pa.array([value] * len(merged), key[("quarter", "week", "area_row", "area_col").index(name)].type))
    return merged


def _merge_weeks(key: tuple, table: pa.Table) -> pa.Table:
    """Each pixel's value from the latest week that has one."""
    quarter, area_row, area_col = (k.as_py() for k in key)
    table = table.sort_by([("week", "descending")]).combine_chunks()
    values = table["reflectance"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, SIDE, SIDE)
    places = zip(table["band"].to_pylist(), table["block_row"].to_numpy() % AREA, table["block_col"].to_numpy() % AREA)
    found: dict[str, np.ndarray] = {}
    for (band, r, c), later in zip(places, values):
        pixels = found.setdefault(band, _empty_area())[r, c]
        np.copyto(pixels, later, where=np.isnan(pixels))
    merged = _rows(found, area_row, area_col)
    return merged.add_column(0, "quarter", pa.array([quarter] * len(merged), pa.string()))


def seamless_mosaic(blocks: DataFrame, grids: DataFrame, xml: DataFrame, target_epsg: int = 32719, invalid_classes=DEFAULT_INVALID_CLASSES) -> DataFrame:
    """Per quarter, band and 240 m block of the target zone, the reflectance of each 10 m pixel from the latest product that has one there.

    Pixels over invalid classes, no data and saturated ones have none, and a gap is filled from any other product that covers it. Ties in
    sensing time go to the smaller name; values are never averaged. Products whose grids don't fit together or whose metadata can't be read take no part.

    A pixel takes the value of the source pixel that its centre falls in. Ground is merged in areas of 8 x 8 blocks, a week's products first and the weeks'
    results then, so even for ground that is seen very often, no task holds more than a week of one area.
    """
    valid = raster.validate_grids(grids).where("verdict = 'ok'").select("product_name")
    day = names.sensing_date(F.col("product_name"))
    sources = raster.b04_grids(grids).join(valid, "product_name", "left_semi").select(
        "product_name", "epsg", "origin_x", "origin_y", times.year_quarter(day).alias("quarter"), F.date_trunc("week", day).cast("date").alias("week"),
        F.regexp_extract("product_name", r"\d{8}T\d{6}", 0).alias("sensed"))
    values = raster.blank_invalid(raster.reflectance(blocks.join(valid, "product_name", "left_semi"), raster.product_metadata(xml)), blocks, invalid_classes)
    values = values.withColumnsRenamed({"block_row": "src_row", "block_col": "src_col"}).drop("height").join(sources, "product_name")
    sent = values.mapInArrow(partial(_to_areas, target_epsg), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in values.schema) + ", area_row int, area_col int")
    weekly = sent.groupBy("quarter", "week", "area_row", "area_col").applyInArrow(
        lambda key, table: _merge_products(target_epsg, key, table), "quarter string, week date, area_row int, area_col int, " + _MERGED)
    merged = weekly.groupBy("quarter", "area_row", "area_col").applyInArrow(lambda key, table: _merge_weeks(key, table), "quarter string, " + _MERGED)
    return merged.select("quarter", "band", F.lit(target_epsg).alias("epsg"), F.lit(RES).alias("res_m"), "block_row", "block_col", "reflectance")


def mosaic_grids(mosaic: DataFrame) -> DataFrame:
    """A grid row per quarter and band, as for products: where the blocks start, and how far they reach."""
    return mosaic.groupBy(F.concat(F.lit("mosaic_"), F.col("quarter")).alias("product_name"), "band", "epsg", "res_m").agg(
        F.lit(float(ORIGIN_X)).alias("origin_x"), F.lit(float(ORIGIN_Y)).alias("origin_y"),
        ((F.max("block_col") + 1) * SIDE).alias("width"), ((F.max("block_row") + 1) * SIDE).alias("height"))
