import os

import numpy as np

from orbitlake.operators import raster
from orbitlake.plans import silver_jobs
from orbitlake.session import new_run_dir


def test_crop_keeps_exactly_the_window_of_bands_of_both_resolutions(spark):
    rng = np.random.default_rng(3)
    ten, twenty = rng.random((60, 50)), rng.random((30, 25))
    rows = []
    for band, res, pixels in (("B04", 10, ten), ("B11", 20, twenty)):
        size = 240 // res
        for r in range(0, pixels.shape[0], size):
            for c in range(0, pixels.shape[1], size):
                part = pixels[r:r + size, c:c + size]
                rows.append(("p", band, res, r // size, c // size, *part.shape, part.ravel().tolist()))
    blocks = spark.createDataFrame(rows, "product_name string, band string, res_m int, block_row int, block_col int, "
                                         "height int, width int, reflectance array<double>")
    areas = {"inner": (20, 5, 30, 44), "one block": (25, 26, 3, 4), "edge": (47, 24, 13, 26)}
    windows = spark.createDataFrame([(a, "p", *w) for a, w in areas.items()],
                                    "aoi_id string, product_name string, row0 int, col0 int, height_px int, width_px int")
    found = raster.crop(raster.at_ten_metres(blocks, "reflectance"), windows, "reflectance").collect()
    whole = {"B04": ten, "B11": twenty.repeat(2, 0).repeat(2, 1)}
    for area, (row, col, height, width) in areas.items():
        for band, pixels in whole.items():
            got = np.full((height, width), np.nan)
            for x in (x for x in found if x.aoi_id == area and x.band == band):
                place = got[x.window_row:x.window_row + x.height, x.window_col:x.window_col + x.width]
                assert np.isnan(place).all()
                place[:] = np.reshape(x.reflectance, (x.height, x.width))
            assert np.array_equal(got, pixels[row:row + height, col:col + width])


def test_silver_rerun_adds_no_rows(spark, sf0001):
    out = new_run_dir(spark, "test_silver_rerun")
    first = silver_jobs.silver_process(spark, sf0001, out_dir=out).count()
    assert silver_jobs.silver_process(spark, sf0001, out_dir=out).count() == first
    assert os.path.isdir(os.path.join(out, "reflectance"))
