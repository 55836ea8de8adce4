import glob
import math
import os

import numpy as np
from pyspark.sql import functions as F

from orbitlake.operators import catalog, raster, selection
from orbitlake.plans import bronze_jobs as bj, catalog_jobs as cj, gold_jobs as gj, silver_jobs as sj
from orbitlake.sources.tables import Tables
from tests.oracle import assert_matches_sql, duck_rows

INDEX_SQL = "WITH " + cj.CATALOGUE_CTE_SQL + """
SELECT aoi_id, scene_id AS id, collection, bbox, acquisition_time, cloud_cover, harvested_at FROM cat
"""


def test_index_catalog_matches_sql(spark, sf001, odd):
    cols = ["aoi_id", "id", "collection", "bbox", "acquisition_time", "cloud_cover", "harvested_at"]
    for d in (sf001, odd):
        assert_matches_sql(bj.index_catalog(spark, d).select(*cols), INDEX_SQL, d)


def test_incremental_new_scenes_is_full_minus_early(spark, sf001):
    cut = "2024-07-01T00:00:00Z"
    added = bj.incremental_new_scenes(spark, sf001, cut)
    full = bj.index_catalog(spark, sf001).select("aoi_id", "id")
    t = Tables(spark, sf001)
    early = catalog.catalogue(catalog.parse_items(t.stac_items.filter(F.col("harvested_at") < F.to_timestamp(F.lit(cut)))),
                              t.search_areas).select("aoi_id", "id")
    exp = full.exceptAll(early)
    got = added.select("aoi_id", "id")
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    assert added.filter(F.col("harvested_at") < F.to_timestamp(F.lit(cut))).count() == 0


def _sampled_coverage(shape, box, n=300):
    xs = np.linspace(shape["x0"], shape["x1"], n + 1)
    ys = np.linspace(shape["y0"], shape["y1"], n + 1)
    X, Y = np.meshgrid((xs[:-1] + xs[1:]) / 2, (ys[:-1] + ys[1:]) / 2)
    inside = shape["contains"](X, Y)
    in_box = (X >= box[0]) & (X <= box[2]) & (Y >= box[1]) & (Y <= box[3])
    return (inside & in_box).sum() / max(inside.sum(), 1)


def test_aoi_coverage_against_sampling(spark, sf001):
    import json

    areas = {r["aoi_id"]: r for r in Tables(spark, sf001).search_areas.collect()}
    cat = {(r["aoi_id"], r["id"]): r["bbox"] for r in bj.catalog_overwrite(spark, sf001).collect()}
    got = {(r["aoi_id"], r["id"]): r["coverage"] for r in cj.aoi_coverage(spark, sf001, min_ratio=0.0).collect()}
    assert got
    for key, cov in list(got.items())[:40]:
        a = areas[key[0]]
        if a["polygon"]:
            ring = json.loads(a["polygon"])["coordinates"][0][:-1]
            n = len(ring)
            sign = np.sign(sum(ring[i][0] * ring[(i + 1) % n][1] - ring[(i + 1) % n][0] * ring[i][1] for i in range(n)))

            def contains(X, Y, ring=ring, n=n, sign=sign):
                ok = np.ones_like(X, dtype=bool)
                for i in range(n):
                    (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
                    ok &= sign * ((x2 - x1) * (Y - y1) - (y2 - y1) * (X - x1)) >= 0
                return ok
            b = a["bbox"]
        else:
            b = a["bbox"]

            def contains(X, Y):
                return np.ones_like(X, dtype=bool)
        shape = {"x0": b[0], "x1": b[2], "y0": b[1], "y1": b[3], "contains": contains}
        assert math.isclose(cov, _sampled_coverage(shape, cat[key]), abs_tol=0.01)


def test_silver_write_counts_blocks(spark, sf001):
    res = {r["product_name"]: r for r in sj.silver_write(spark, sf001).collect()}
    t = Tables(spark, sf001)
    refl = t.band_blocks.filter(F.col("band").isin("B04", "B08", "B11", "B12") & F.col("dn").isNotNull()) \
        .select("product_name", "band", "block_row", "block_col").distinct()
    scl = t.band_blocks.filter(F.col("band") == "SCL").select("product_name", "band", "block_row", "block_col").distinct()
    n = {r["product_name"]: r["count"] for r in refl.unionByName(scl).groupBy("product_name").count().collect()}
    assert set(res) == {r["product_name"] for r in t.band_grids.select("product_name").distinct().collect()}
    for name, r in res.items():
        assert r["blocks_written"] == (n.get(name, 0) if r["status"] == "success" else 0)


def test_silver_write_keeps_the_bands_of_a_product_together(spark, sf0001, tmp_path):
    out, t = str(tmp_path), Tables(spark, sf0001)
    written = {r.product_name: r.blocks_written for r in sj.silver_write(spark, sf0001, out).collect() if r.blocks_written}
    assert written and len(glob.glob(f"{out}/**/product_name=*/*.parquet", recursive=True)) == len(written)

    def same_rows(a, b):
        return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()

    stored = spark.read.parquet(f"{out}/blocks")
    ok = F.col("product_name").isin(list(written))
    refl = raster.reflectance(t.band_blocks, raster.product_metadata(t.product_xml)).where(ok)
    assert same_rows(stored.where("band != 'SCL'").select(refl.columns), refl)
    scl = t.band_blocks.where(ok & (F.col("band") == "SCL")).distinct()
    assert same_rows(stored.where("band = 'SCL'").select(scl.columns), scl)

    # a later run with fewer blocks of one product replaces that product alone
    one = F.col("product_name") == min(written)
    sj.write_silver(t.band_blocks.where(one & (F.col("band") == "SCL")), t.band_grids.where(one), t.product_xml.where(one), out)
    again = {r.product_name: r["count"] for r in spark.read.parquet(f"{out}/blocks").groupBy("product_name").count().collect()}
    assert again == written | {min(written): scl.where(one).count()}


def test_patch_write_counts_match_split(spark, sf001):
    size = 24
    written = gj.patch_write(spark, sf001, size=size).collect()
    split = gj.spatial_split(spark, sf001, size=size).groupBy("split").count().collect()
    assert sum(r["n_patches"] for r in written) == sum(r["count"] for r in split)


def test_dataset_lineage_lists_the_stored_scenes(spark, sf001, tmp_path):
    a = gj.dataset_lineage(spark, sf001, run_id="r1", out_path=str(tmp_path)).collect()
    stored = spark.read.parquet(str(tmp_path / "patches")).groupBy("product_name").count().collect()
    assert {r.product_name: r.n_patches for r in a} == {r[0]: r[1] for r in stored} and a
    b = gj.dataset_lineage(spark, sf001, run_id="r2").first()
    c = gj.dataset_lineage(spark, sf001, run_id="r3", cell_m=5000.0).first()
    assert a[0].dataset_version == b.dataset_version != c.dataset_version


def test_streaming_fetch_by_link(spark, tmp_path):
    import hashlib

    from orbitlake.sources import fetch

    # made-up objects for the test, served from local files
    src = tmp_path / "remote"
    src.mkdir()
    payloads = {"ok": os.urandom(20_000), "badsize": b"x" * 100, "badmd5": b"y" * 50, "flaky": b"z" * 70}
    for k, v in payloads.items():
        (src / f"{k}.zip").write_bytes(v)
    store = tmp_path / "store"
    rows = [
        ("ok", f"file://{src}/ok.zip", str(store / "ok.zip"), len(payloads["ok"]), hashlib.md5(payloads["ok"]).hexdigest()),
        ("badsize", f"file://{src}/badsize.zip", str(store / "badsize.zip"), 99, None),
        ("badmd5", f"file://{src}/badmd5.zip", str(store / "badmd5.zip"), None, "0" * 32),
        ("flaky", f"file://{src}/flaky.zip", str(store / "flaky.zip"), None, None),
        ("missing", f"file://{src}/missing.zip", str(store / "missing.zip"), None, None),
    ]
    work = spark.createDataFrame(rows, "product_name string, href string, target string, content_length long, expected_md5 string")
    calls = {}

    def opener(href):
        calls[href] = calls.get(href, 0) + 1
        if "flaky" in href:
            raise fetch.TransientError("503 Service Unavailable")
        return fetch.default_opener(href)

    out = {r["product_name"]: r for r in fetch.fetch_archives(work, opener=opener, sleep=lambda s: None,
                                                                chunk_bytes=4096).collect()}
    assert out["ok"]["status"] == "success" and (store / "ok.zip").read_bytes() == payloads["ok"]
    assert out["badsize"]["status"] == "failed_permanent" and out["badsize"]["error_message"].startswith("Size mismatch")
    assert out["badmd5"]["status"] == "failed_permanent" and out["badmd5"]["error_message"].startswith("Checksum mismatch")
    assert out["flaky"]["status"] == "failed_retryable" and out["flaky"]["attempts"] == 3
    # a missing object is a failed download, which is retried on later runs
    assert out["missing"]["status"] == "failed_retryable" and out["missing"]["attempts"] == 3
    assert sorted(os.listdir(store)) == ["ok.zip"]
    # a second run opens no link of what is stored
    again = fetch.fetch_archives(work.where("product_name = 'ok'"), opener=None).first()
    assert (again.status, again.attempts, again.md5) == ("success", 0, hashlib.md5(payloads["ok"]).hexdigest())


def test_mosaic_days_equal_counting_small_squares(spark):
    """Overlapping, touching, repeated, split and foreign boxes over areas that cross grid cells; all edges lie on quarters of a degree."""
    import random
    from datetime import datetime, timezone

    chance = random.Random(3)
    areas = {"a": [-1.5, 0.25, 1.75, 2.5], "b": [0.0, 0.0, 0.5, 0.5], "flat": [0.0, 0.0, 0.0, 1.0]}
    rows, days = [], {}
    for name, box in areas.items():
        for day in range(1, 9):
            boxes = []
            for _ in range(chance.randint(1, 9)):
                x, y = chance.randint(-10, 8) / 4, chance.randint(-4, 10) / 4
                boxes.append([x, y, x + chance.randint(0, 8) / 4, y + chance.randint(0, 6) / 4])
            boxes += boxes[:1]
            days[name, day] = boxes
            rows += [(name, box, b, datetime(2024, 1, day, 23, tzinfo=timezone.utc)) for b in boxes]
    table = spark.createDataFrame(rows, "aoi_id string, aoi_bbox array<double>, bbox array<double>, acquisition_time timestamp")
    got = {(r.aoi_id, r.acquisition_day.day): (r.n_scenes, r.coverage) for r in selection.mosaic_days(table).collect()}
    assert got.keys() == {k for k in days if k[0] != "flat"}
    for (name, day), (n, coverage) in got.items():
        x0, y0, x1, y1 = (round(v * 4) for v in areas[name])
        squares = [(x / 4, y / 4) for x in range(x0, x1) for y in range(y0, y1)]
        covered = sum(any(b[0] <= x < b[2] and b[1] <= y < b[3] for b in days[name, day]) for x, y in squares)
        assert n == len(days[name, day]) and math.isclose(coverage, covered / len(squares), abs_tol=1e-12)


def test_sparse_products_are_cut_into_patches_in_seconds(spark):
    import time

    from orbitlake.operators import patches

    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    name = t.product_xml.selectExpr("min(product_name)").first()[0]
    blocks = t.band_blocks.filter(F.col("product_name") == name)
    side = 250
    grids = spark.createDataFrame([(name, "B04", 32719, 400_000.0, 7_000_000.0, 10, side * 24, side * 24)],
                                  "product_name string, band string, epsg int, origin_x double, origin_y double, res_m int, width int, height int")
    start = time.monotonic()
    assert patches.assemble_patches(blocks, grids, t.product_xml, 24).select(*patches.PATCH_KEY).distinct().count() == side * side
    assert time.monotonic() - start < 15
