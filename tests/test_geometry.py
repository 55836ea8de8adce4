import math

import numpy as np
from pyspark.sql import functions as F

from orbitlake.functions import geo
from orbitlake.plans import catalog_jobs as cj, gold_jobs as gj, raster_jobs as rj
from orbitlake.sources.tables import Tables


def test_utm_known_points_and_round_trip(spark):
    pts = spark.createDataFrame([(3.0, 0.0, 32631), (-69.0, -30.0, 32719), (-71.7, -33.4, 32719),
                                 (-65.2, -18.9, 32720)], "lon double, lat double, epsg int")
    fwd = pts.withColumn("u", geo.lonlat_to_utm(F.col("lon"), F.col("lat"), F.col("epsg")))
    back = fwd.withColumn("g", geo.utm_to_lonlat(F.col("u.easting"), F.col("u.northing"), F.col("epsg"))).collect()
    assert abs(back[0]["u"]["easting"] - 500000.0) < 1e-6 and abs(back[0]["u"]["northing"]) < 1e-6
    # meridian arc to 30 degrees is 3,320,113.398 m; scaled by k0 below the southern false northing
    assert abs(back[1]["u"]["northing"] - (10000000.0 - 0.9996 * 3320113.398)) < 0.01
    for r in back:
        assert abs(r["g"]["lon"] - r["lon"]) < 1e-9 and abs(r["g"]["lat"] - r["lat"]) < 1e-9


def _clip_area(poly, box):
    """Brute force: sample a fine grid over the box and count points inside the convex polygon."""
    xs = np.linspace(box[0], box[2], 401)
    ys = np.linspace(box[1], box[3], 401)
    X, Y = np.meshgrid((xs[:-1] + xs[1:]) / 2, (ys[:-1] + ys[1:]) / 2)
    inside = np.ones_like(X, dtype=bool)
    n = len(poly)
    sign = np.sign(sum(poly[i][0] * poly[(i + 1) % n][1] - poly[(i + 1) % n][0] * poly[i][1] for i in range(n)))
    for i in range(n):
        (x1, y1), (x2, y2) = poly[i], poly[(i + 1) % n]
        inside &= sign * ((x2 - x1) * (Y - y1) - (y2 - y1) * (X - x1)) >= 0
    return inside.mean() * (box[2] - box[0]) * (box[3] - box[1])


def test_polygon_clip_area_against_sampling(spark):
    poly = [(0.0, 1.0), (1.0, 0.0), (2.0, 1.0), (1.0, 2.0)]
    boxes = [[0.5, 0.5, 1.5, 1.5], [1.2, -1.0, 3.0, 0.9], [-1.0, -1.0, 0.1, 0.1], [0.0, 0.0, 2.0, 2.0]]
    df = spark.createDataFrame([(b,) for b in boxes], "bbox array<double>").withColumn(
        "ring", F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in poly]))
    got = [r[0] for r in df.select(geo.ring_area(geo.clip_ring_to_box(F.col("ring"), F.col("bbox")))).collect()]
    for g, b in zip(got, boxes):
        assert math.isclose(g, _clip_area(poly, b), abs_tol=5e-3)


def test_aoi_coverage_in_unit_range(spark, sf001):
    cov = cj.aoi_coverage(spark, sf001, min_ratio=0.0).collect()
    assert cov and all(0.0 <= r["coverage"] <= 1.0 for r in cov)


def test_patches_reassemble_blocks(spark, sf001):
    size = 24
    p = gj.make_patches(spark, sf001, size=size).filter(F.col("patch_row") == 1).limit(3).collect()
    t = Tables(spark, sf001)
    cal = {(r["product_name"], r["band"]): r for r in rj.product_metadata(spark, sf001).collect()}
    for row in p:
        blocks = t.band_blocks.filter((F.col("product_name") == row["product_name"])
                                      & (F.col("band") == "B11")).collect()
        c = cal[(row["product_name"], "B11")]
        # B11 at 20 m: 10 m pixel (R, C) of the patch comes from 20 m pixel (R // 2, C // 2)
        for R, C in [(0, 0), (5, 7), (23, 23)]:
            gr, gc = row["patch_row"] * size + R, row["patch_col"] * size + C
            sr, sc = gr // 2, gc // 2
            b = [x for x in blocks if x["block_row"] == sr // 12 and x["block_col"] == sc // 12]
            got = row["b11"][R * size + C]
            if not b or b[0]["dn"] is None:
                assert got is None
                continue
            v = b[0]["dn"][(sr % 12) * b[0]["width"] + sc % 12]
            if v in (c["nodata"], c["saturated"]):
                assert got is None
            else:
                assert math.isclose(got, (v + c["add_offset"]) / c["quantification"], rel_tol=1e-6)


def test_patch_quality_threshold_and_split_cells(spark, sf001):
    q = gj.patch_quality(spark, sf001, size=24).collect()
    assert q
    for r in q:
        assert r["kept"] == (r["n_invalid"] * 5 <= 24 * 24)
    s = gj.spatial_split(spark, sf001, size=24).collect()
    by_cell = {}
    for r in s:
        by_cell.setdefault((r["cell_x"], r["cell_y"]), set()).add(r["split"])
    assert all(len(v) == 1 for v in by_cell.values())


def test_approx_quantile_ranks(spark, sf001):
    q = {(r["product_name"], r["band"]): r for r in rj.approx_dn_quantiles(spark, sf001).collect()}
    t = Tables(spark, sf001).band_blocks.dropDuplicates(["product_name", "band", "block_row", "block_col"])
    rows = t.filter(F.col("band") == "B04").collect()
    vals = {}
    for r in rows:
        if r["dn"] is not None:
            vals.setdefault(r["product_name"], []).extend(v for v in r["dn"] if v not in (0, 65535))
    for name, v in list(vals.items())[:5]:
        v = sorted(v)
        n = len(v)
        got = q[(name, "B04")]
        assert got["n_valid"] == n
        lo = v.index(got["p50"]) + 1
        hi = n - v[::-1].index(got["p50"])
        target = math.ceil(0.5 * n)
        assert lo - max(1, 0.01 * n) <= target <= hi + max(1, 0.01 * n)


def test_reproject_pixels_follow_exact_projection(spark, sf001):
    from orbitlake.plans import silver_jobs as sj

    out = sj.reproject(spark, sf001, target_epsg=32719)
    grids = Tables(spark, sf001).band_grids.filter("band = 'B04'").dropDuplicates(["product_name"])
    moved = grids.filter("epsg != 32719").limit(1).collect()[0]
    blk = out.filter((F.col("product_name") == moved["product_name"]) & (F.col("band") == "B04")
                     & (F.size(F.filter("dn", lambda x: x.isNotNull())) > 100)).limit(1).collect()[0]
    src = {(b["block_row"], b["block_col"]): b for b in Tables(spark, sf001).band_blocks.filter(
        (F.col("product_name") == moved["product_name"]) & (F.col("band") == "B04")).collect()}
    pts = []
    for k in (0, 37, 300, blk["height"] * blk["width"] - 1):
        r, c = divmod(k, blk["width"])
        x = blk["origin_x"] + (blk["block_col"] * 24 + c + 0.5) * 10
        y = blk["origin_y"] - (blk["block_row"] * 24 + r + 0.5) * 10
        pts.append((k, x, y))
    df = spark.createDataFrame(pts, "k int, x double, y double")
    ll = geo.utm_to_lonlat(F.col("x"), F.col("y"), F.lit(32719))
    df = df.withColumn("s", geo.lonlat_to_utm(ll["lon"], ll["lat"], F.lit(moved["epsg"])))
    for row in df.collect():
        px = math.floor((row["s"]["easting"] - moved["origin_x"]) / 10)
        py = math.floor((moved["origin_y"] - row["s"]["northing"]) / 10)
        b = src.get((py // 24, px // 24))
        expect = None
        if 0 <= px < moved["width"] and 0 <= py < moved["height"] and b is not None and b["dn"] is not None:
            expect = b["dn"][(py % 24) * b["width"] + px % 24]
        assert blk["dn"][row["k"]] == expect


def test_blank_invalid_matches_mask(spark, sf001):
    from orbitlake.operators import raster

    t = Tables(spark, sf001)
    cal = raster.product_metadata(t.product_xml)
    refl = raster.reflectance(t.band_blocks, cal).filter("band = 'B04'")
    blanked = raster.blank_invalid(refl, t.band_blocks)
    mask = raster.scl_mask(t.band_blocks).select("product_name", "block_row", "block_col", "invalid")
    rows = blanked.join(refl.select("product_name", "block_row", "block_col",
                                    F.col("reflectance").alias("orig")), ["product_name", "block_row", "block_col"]) \
        .join(mask, ["product_name", "block_row", "block_col"]).limit(20).collect()
    assert rows
    for r in rows:
        for v, o, bad in zip(r["reflectance"], r["orig"], r["invalid"]):
            assert v == (None if bad else o)


def _raster(blocks, band, product):
    """Assemble one band of one product into a numpy array (NaN where no block)."""
    rows = [b for b in blocks if b["band"] == band and b["product_name"] == product and b["dn"] is not None]
    H = max((b["block_row"] * 12 + b["height"]) for b in rows)
    W = max((b["block_col"] * 12 + b["width"]) for b in rows)
    a = np.full((H, W), np.nan)
    for b in rows:
        a[b["block_row"] * 12:b["block_row"] * 12 + b["height"],
          b["block_col"] * 12:b["block_col"] * 12 + b["width"]] = np.array(b["dn"], float).reshape(b["height"], b["width"])
    return a


def test_bilinear_resample_against_numpy(spark, sf001):
    from orbitlake.operators import raster

    t = Tables(spark, sf001)
    product = t.band_grids.filter("band = 'B11'").orderBy("product_name").first()["product_name"]
    blocks = t.band_blocks.filter(F.col("product_name") == product)
    src = _raster(blocks.collect(), "B11", product)
    out = raster.resample(blocks, "bilinear").filter("band = 'B11'").collect()
    H, W = src.shape

    def at(y, x):
        return src[y, x] if 0 <= y < H and 0 <= x < W else np.nan

    checked = 0
    for b in out[:6]:
        for k in (0, 5, 47, len(b["dn"]) - 1):
            R = b["block_row"] * 24 + k // b["width"]
            C = b["block_col"] * 24 + k % b["width"]
            y, x = (R + 0.5) / 2 - 0.5, (C + 0.5) / 2 - 0.5
            y0, x0 = math.floor(y), math.floor(x)
            fy, fx = y - y0, x - x0
            v = [at(y0, x0), at(y0, x0 + 1), at(y0 + 1, x0), at(y0 + 1, x0 + 1)]
            if all(not np.isnan(q) and q not in (0, 65535) for q in v):
                exp = math.floor((v[0] * (1 - fx) + v[1] * fx) * (1 - fy) + (v[2] * (1 - fx) + v[3] * fx) * fy + 0.5)
            else:
                exp = src[R // 2, C // 2]
            assert b["dn"][k] == exp
            checked += 1
    assert checked > 0


def test_coarsen_mean_against_numpy(spark, sf001):
    from orbitlake.operators import raster

    t = Tables(spark, sf001)
    product = t.band_grids.filter("band = 'B04'").orderBy("product_name").first()["product_name"]
    blocks = t.band_blocks.filter(F.col("product_name") == product)
    out = raster.coarsen_mean(blocks, ("B04",)).collect()
    src = {(b["block_row"], b["block_col"]): b for b in blocks.filter("band = 'B04'").collect()}
    for b in out[:5]:
        s = src[(b["block_row"], b["block_col"])]
        a = np.array(s["dn"], float).reshape(s["height"], s["width"])
        for k in range(len(b["dn"])):
            r, c = divmod(k, b["width"])
            q = a[2 * r:2 * r + 2, 2 * c:2 * c + 2].ravel()
            q = q[(q != 0) & (q != 65535)]
            assert b["dn"][k] == (int(np.floor(q.mean() + 0.5)) if q.size else 0)


def test_points_move_between_zones_as_by_way_of_longitude_and_latitude(spark):
    from orbitlake.functions import grid_sampling

    points = [(e, n, s, t) for e in (300_000.0, 500_000.0, 720_000.0) for n in (6_000_000.0, 7_400_000.0) for s in (32718, 32719, 32721) for t in (32719, 32720)]
    exact = [r.p for r in spark.createDataFrame(points, "e double, n double, s int, t int").select(geo.between_zones(F.col("e"), F.col("n"), F.col("s"), F.col("t")).alias("p")).collect()]
    moved = grid_sampling.between_zones(*np.array(points).T)
    assert np.allclose(np.array(exact).T, moved, rtol=0, atol=1e-6)


def test_large_products_are_reprojected_in_seconds(spark):
    import time

    from orbitlake.operators import reproject

    side = 200
    cell = F.col("id")
    dn = F.array_repeat((cell + 1).cast("int"), 576)
    blocks = spark.range(0, side * side, 1, 16).select(
        F.lit("P").alias("product_name"), F.lit("B04").alias("band"), F.lit(10).alias("res_m"), F.floor(cell / side).cast("int").alias("block_row"),
        (cell % side).cast("int").alias("block_col"), F.lit(24).alias("height"), F.lit(24).alias("width"), dn.alias("dn"))
    grids = spark.createDataFrame([("P", "B04", 32720, 400_000.0, 7_000_000.0, 10, side * 24, side * 24)],
                                  "product_name string, band string, epsg int, origin_x double, origin_y double, res_m int, width int, height int")
    start = time.monotonic()
    pixels, sources = reproject.reproject(blocks, grids).select(F.explode("dn").alias("v")).agg(F.count("v"), F.count_distinct("v")).first()
    assert time.monotonic() - start < 40
    # The scale of the two zones differs by a few parts in a thousand.
    assert abs(pixels / (side * side * 576) - 1) < 0.02 and sources == side * side
