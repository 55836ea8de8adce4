"""The mosaic against reprojecting every product on its own and laying the results over each other."""

import os
import time
from collections import defaultdict

from pyspark.sql import functions as F

from orbitlake.operators import mosaic, raster, reproject
from orbitlake.plans import silver_jobs
from orbitlake.sources.tables import Tables

INVALID = [0, 1, 2, 3, 7, 8, 9, 10, 11]


def test_mosaic_takes_the_latest_valid_value(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, data_dir)
    rows = silver_jobs.seamless_mosaic(spark, data_dir, out_dir=str(tmp_path)).collect()
    valid = {r.product_name for r in raster.validate_grids(t.band_grids).where("verdict = 'ok'").collect()}
    calibration = {(r.product_name, r.band): r for r in raster.product_metadata(t.product_xml).collect()}
    moved = defaultdict(dict)
    for r in reproject.reproject(t.band_blocks, t.band_grids).collect():
        if r.product_name in valid:
            x, y = round(r.origin_x / 10) + 24 * r.block_col, round((mosaic.ORIGIN_Y - r.origin_y) / 10) + 24 * r.block_row
            for k, v in enumerate(r.dn):
                if v is not None:
                    moved[r.product_name, r.band][y + k // r.width, x + k % r.width] = v
    wanted = {}
    for (name, band), pixels in sorted(moved.items(), key=lambda p: (p[0][0].split("_")[2], [-ord(c) for c in p[0][0]])):
        if (c := calibration.get((name, band))) is None:
            continue
        day = name.split("_")[2]
        classes = moved.get((name, "SCL"), {})
        for place, v in pixels.items():
            if v not in (c.nodata, c.saturated) and classes.get(place, 0) not in INVALID:
                wanted[f"{day[:4]}-Q{(int(day[4:6]) + 2) // 3}", band, *place] = (v + c.add_offset) / c.quantification
    got = {(r.quarter, r.band, 24 * r.block_row + k // 24, 24 * r.block_col + k % 24): v for r in rows for k, v in enumerate(r.reflectance) if v is not None}
    assert len(rows) == len({tuple(r[:6]) for r in rows}) and all(len(r.reflectance) == 576 for r in rows) and len(got) > 1_000
    # Both interpolate between the corners of other blocks. Where a centre lies on an edge to within a millimetre, they may differ.
    both = got.keys() & wanted.keys()
    differ = len(got.keys() ^ wanted.keys()) + sum(abs(got[k] - wanted[k]) > 1e-6 for k in both)
    assert differ <= 1e-4 * len(wanted)
    grids = spark.read.parquet(str(tmp_path / "grids"))
    assert grids.count() == len({(r.quarter, r.band) for r in rows}) and grids.where(F.col("width") % 24 != 0).count() == 0


def test_large_products_are_merged_in_seconds(spark):
    xml = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).product_xml
    name, side = raster.product_metadata(xml).agg(F.min("product_name")).first()[0], 150
    cells = spark.range(0, side * side, 1, 16).select(F.lit(name).alias("product_name"), F.floor(F.col("id") / side).cast("int").alias("block_row"),
                                                      (F.col("id") % side).cast("int").alias("block_col"))
    bands = F.array(*[F.struct(F.lit(b).alias("band"), F.lit(r).alias("res_m"), F.lit(240 // r).alias("height"), F.lit(240 // r).alias("width"),
                               F.array_repeat(F.lit(v), (240 // r) ** 2).alias("dn")) for b, r, v in (("B04", 10, 3000), ("SCL", 20, 4))])
    blocks = cells.select("*", F.inline(bands))
    grids = spark.createDataFrame([(name, "B04", 32720, 400_000.0, 7_000_000.0, 10, side * 24, side * 24)],
                                  "product_name string, band string, epsg int, origin_x double, origin_y double, res_m int, width int, height int")
    start = time.monotonic()
    pixels = mosaic.seamless_mosaic(blocks, grids, xml).select(F.explode("reflectance").alias("v")).agg(F.count("v")).first()[0]
    assert time.monotonic() - start < 30 and abs(pixels / (side * side * 576) - 1) < 0.02
