"""Archives against a plain reading with zipfile and numpy."""

import io
import os
import re
import zipfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbitlake.operators import raster
from orbitlake.plans import archive_jobs
from orbitlake.sources import archives
from orbitlake.sources.tables import Tables

INVALID = [0, 1, 2, 3, 7, 8, 9, 10, 11]
NUMBER = {"B04": 3, "B08": 7, "B11": 11, "B12": 12}


def plain(payload):
    """The grid's corner and zone, digital numbers at 10 m and reflectance of an archive; None if anything is wrong with it."""
    try:
        with zipfile.ZipFile(io.BytesIO(payload)) as z:
            names = z.namelist()
            text = {k: z.read(next(n for n in names if n.endswith(k))).decode() for k in ("MTD_TL.xml", "MTD_MSIL2A.xml")}
            numbers = {b: np.load(io.BytesIO(z.read(next(n for n in names if n.endswith(f"_{b}_{10 if b in ('B04', 'B08') else 20}m.npy"))))) for b in [*NUMBER, "SCL"]}
    except (zipfile.BadZipFile, StopIteration):
        return None
    numbers = {b: x if b in ("B04", "B08") else np.kron(x, np.ones((2, 2), x.dtype)) for b, x in numbers.items()}
    offsets = dict(re.findall(r'<BOA_ADD_OFFSET band_id="(\d+)">(-?\d+)<', text["MTD_MSIL2A.xml"]))
    values = {b: np.where((numbers[b] == 0) | (numbers[b] == 65535), np.nan, (numbers[b] + float(offsets.get(str(k), 0))) / 10000) for b, k in NUMBER.items()}
    return [float(re.search(f"<{k}>(-?\\d+)<", text["MTD_TL.xml"])[1]) for k in ("ULX", "ULY")], numbers["SCL"], values


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="module")
def contents(tables):
    return {r.product_name: plain(r.payload) for r in tables.scene_archives.collect()}


def test_dataset_holds_every_good_patch_and_its_scenes(spark, tables, contents, tmp_path):
    rows = archive_jobs.dataset_from_archives(spark, tables.data_dir, "a/b", str(tmp_path)).collect()
    wanted = {}
    for name, found in contents.items():
        if found:
            (x, y), classes, values = found
            for r in range(classes.shape[0] // 256):
                for c in range(classes.shape[1] // 256):
                    cut = np.s_[256 * r:256 * r + 256, 256 * c:256 * c + 256]
                    n, left, top = np.isin(classes[cut], INVALID).sum(), x + 2560 * c, y - 2560 * r
                    if 5 * n <= 65536 and (left + 2560) <= (left // 10000 + 1) * 10000 and top - 2560 >= top // 10000 * 10000:
                        wanted[name, r, c] = [n, *(np.nanmean(v[cut]) for v in values.values())]
    got = {(r.product_name, r.patch_row, r.patch_col): [r.n_invalid, r.mean_b04, r.mean_b08, r.mean_b11, r.mean_b12] for r in rows}
    assert len(rows) == len(got) and got.keys() == wanted.keys() and len(got) > 20
    assert all(np.allclose(got[k], wanted[k], atol=1e-9) for k in got)
    stored = archive_jobs.build_dataset(archive_jobs._scene_archives(spark, tables.data_dir), str(tmp_path), "a/b")
    assert stored.count() == len(rows), "a repeated run doubles nothing"
    one = stored.first()
    cut = np.s_[256 * one.patch_row:256 * one.patch_row + 256, 256 * one.patch_col:256 * one.patch_col + 256]
    _, classes, values = contents[one.product_name]
    assert np.allclose(np.array(one.b11, float), values["B11"][cut].ravel(), equal_nan=True) and one.scl == classes[cut].ravel().tolist()
    scenes = spark.read.parquet(str(tmp_path / "scenes" / "*"))
    assert {r.product_name for r in scenes.collect()} == {k[0] for k in got}
    bad = archive_jobs.unusable_archives(spark, str(tmp_path), "a/b").collect()
    assert {r.product_name for r in bad} == {k for k, v in contents.items() if v is None} and all(r.problem for r in bad)


def test_area_rasters_hold_the_window_and_reruns_repeat_no_success(spark, tables, contents, tmp_path):
    rows = archive_jobs.aoi_rasters(spark, tables.data_dir, str(tmp_path)).collect()
    good = [r for r in rows if r.status == "success"]
    assert len(good) > 5 and len({(r.aoi_id, r.product_name) for r in rows}) == len(rows)
    for r in good:
        cut = np.s_[r.row0:r.row0 + r.height_px, r.col0:r.col0 + r.width_px]
        _, classes, values = contents[r.product_name]
        assert classes[cut].shape == (r.height_px, r.width_px)
        assert r.invalid == np.isin(classes[cut], INVALID).ravel().tolist()
        for band in NUMBER:
            assert np.allclose(np.array(r[band.lower()], float), values[band][cut].ravel(), equal_nan=True)
    for r in (r for r in rows if r.status != "success"):
        found = contents[r.product_name]
        assert r.b04 is None and r.invalid is None
        assert found is None or r.row0 < 0 or r.col0 < 0 or r.row0 + r.height_px > found[1].shape[0] or r.col0 + r.width_px > found[1].shape[1]
    again = archive_jobs.aoi_rasters(spark, tables.data_dir, str(tmp_path))
    assert {tuple(r[:7]) for r in rows} == {tuple(r[:7]) for r in again.collect()}
    attempts = spark.read.parquet(str(tmp_path / "attempts")).groupBy("aoi_id", "product_name", "status").count().collect()
    assert {(r["status"], r["count"]) for r in attempts} == {("success", 1), ("failed_permanent", 2)}


def test_blocks_and_problems_of_odd_archives(spark):
    """Made-up archives: a whole one, one without its end, and content that is no archive."""
    grid = ('<a><HORIZONTAL_CS_CODE>EPSG:32719</HORIZONTAL_CS_CODE><Size resolution="10"><NROWS>30</NROWS><NCOLS>50</NCOLS></Size><Size resolution="20"><NROWS>15</NROWS><NCOLS>25</NCOLS></Size>'
            '<Geoposition resolution="10"><ULX>600000</ULX><ULY>7000000</ULY></Geoposition></a>')
    numbers = np.arange(1500, dtype=np.uint16).reshape(30, 50)

    def packed(**members):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            z.writestr("X.SAFE/GRANULE/MTD_TL.xml", grid)
            for name, pixels in members.items():
                held = io.BytesIO()
                np.save(held, pixels)
                z.writestr(f"X.SAFE/GRANULE/T_{name}.npy", held.getvalue())
        return out.getvalue()

    whole = packed(B04_10m=numbers, B08_10m=numbers.T, B11_20m=numbers[::2, ::2], SCL_20m=numbers[::2, ::2].astype(np.uint8))
    made = [("whole", whole), ("cut", whole[:-30]), ("none", None), ("text", b"PK\x03\x04")]
    rows = archives.read_blocks(spark.createDataFrame(made, "product_name string, archive binary")).collect()
    problems = {(r.product_name, r.band): r.problem for r in rows if r.problem}
    assert problems.keys() == {("whole", "B08"), ("whole", "B12"), ("cut", None), ("none", None), ("text", None)}
    read = defaultdict(lambda: np.zeros((30, 50), int))
    for r in (r for r in rows if not r.problem):
        step = 240 // r.res_m
        read[r.band][r.block_row * step:r.block_row * step + r.height, r.block_col * step:r.block_col * step + r.width] = np.reshape(r.dn, (r.height, r.width))
        assert (r.epsg, r.origin_x, r.origin_y) == (32719, 600000, 7000000)
    assert (read["B04"] == numbers).all() and (read["B11"][:15, :25] == numbers[::2, ::2]).all()
    assert archives.read_patches(spark.createDataFrame(made, "product_name string, archive binary")).where("problem is null").count() == 0


def test_calibration_equals_that_of_product_metadata(tables):
    """Older and newer documents, and broken ones."""
    wanted = {(r.product_name, r.band): r for r in raster.product_metadata(tables.product_xml).collect()}
    seen = set()
    for row in tables.product_xml.collect():
        held = io.BytesIO()
        with zipfile.ZipFile(held, "w") as z:
            z.writestr("MTD_MSIL2A.xml", row.xml)
        try:
            reflectance = archives.Archive(held.getvalue()).calibration()
        except archives.Unusable:
            assert (row.product_name, "B04") not in wanted
            continue
        for band in NUMBER:
            w = wanted[row.product_name, band]
            assert np.allclose(reflectance(band, np.array([0, 65535, 1234])), [np.nan, np.nan, (1234 + w.add_offset) / w.quantification], equal_nan=True)
            seen.add(w.add_offset)
    assert seen == {0, -1000}
