import hashlib
import json
import math
import os

import duckdb
from pyspark.sql import functions as F

from orbitlake.plans import catalog_jobs as cj, gold_jobs as gj
from tests.oracle import duck_rows


def _catalogue(data_dir):
    sql = "WITH " + cj.CATALOGUE_CTE_SQL + " SELECT aoi_id, scene_id, cloud_cover FROM cat"
    return duck_rows(sql, data_dir)[1]


def test_approx_tiles_within_tolerance(spark, sf001):
    rows = _catalogue(sf001)
    tiles = {}
    for aoi, sid, _ in rows:
        tok = next((t for t in sid.split("_") if t.startswith("T") and len(t) == 6), None)
        tiles.setdefault(aoi, set())
        if tok:
            tiles[aoi].add(tok)
    got = {r["aoi_id"]: r["tiles_estimate"] for r in cj.approx_tiles_per_aoi(spark, sf001).collect()}
    assert set(got) == set(tiles)
    for aoi, s in tiles.items():
        assert abs(got[aoi] - len(s)) <= max(0.05 * len(s), 1)


def test_approx_cloud_quantiles_rank_tolerance(spark, sf001):
    vals = {}
    for aoi, _, cc in _catalogue(sf001):
        if cc is not None:
            vals.setdefault(aoi, []).append(cc)
    got = {r["aoi_id"]: r for r in cj.approx_cloud_quantiles(spark, sf001).collect()}
    assert set(got) == set(vals)
    for aoi, v in vals.items():
        v.sort()
        n = len(v)
        assert got[aoi]["n_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, x in enumerate(v) if x == got[aoi][col]]
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_normalize_items_against_json(spark, sf001):
    rows = {r["id"] + str(r["harvested_at"]): r for r in cj.normalize_items(spark, sf001).collect()}
    raw = duckdb.sql(f"SELECT id, properties, bbox, assets, harvested_at FROM '{os.path.join(sf001, 'stac_items.parquet')}'").fetchall()
    assert len(rows) <= len(raw)
    assert cj.normalize_items(spark, sf001).count() == len(raw)
    for rid, props, bbox, assets, h in raw[:60]:
        r = next(x for x in rows.values() if x["id"] == rid and x["harvested_at"] == h.replace(tzinfo=None))
        assert list(r["bbox"]) == (bbox or [])
        try:
            p = json.loads(props) if props else {}
        except json.JSONDecodeError:
            p = {}
        exp = {k: (v if isinstance(v, str) else None if v is None else json.dumps(v, separators=(",", ":")))
               for k, v in p.items()} if isinstance(p, dict) else {}
        for k, v in exp.items():
            if v is not None and not isinstance(p[k], (dict, list)):
                assert r["properties"][k] == v or float(r["properties"][k]) == float(v)
        assert set(r["assets"].keys()) == {a["key"] for a in (assets or []) if a["key"] is not None}


def test_overlap_groups_brute_force(spark, sf001):
    size = 24
    kept = gj.kept_patches(spark, sf001, size).select("product_name", "patch_row", "patch_col", "epsg",
                                                     "origin_x", "origin_y").collect()
    fp = {}
    for k in kept:
        x0 = k["origin_x"] + k["patch_col"] * size * 10
        y0 = k["origin_y"] - k["patch_row"] * size * 10
        fp[f"{k['product_name']}:{k['patch_row']}:{k['patch_col']}"] = (k["epsg"], x0, y0)
    keys = sorted(fp)
    parent = {k: k for k in keys}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    L = size * 10
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            ea, xa, ya = fp[a]
            eb, xb, yb = fp[b]
            if ea == eb and min(xa, xb) + L > max(xa, xb) and min(ya, yb) > max(ya, yb) - L:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for k in keys:
        comps.setdefault(find(k), []).append(k)
    expect = {k: (min(v), len(v)) for v in comps.values() for k in v}
    got = {f"{r['product_name']}:{r['patch_row']}:{r['patch_col']}": (r["group_id"], r["group_size"])
           for r in gj.overlap_groups(spark, sf001, size=size).collect()}
    assert got == expect


def test_split_bucket_rule(spark, sf001):
    size = 24
    kept = {(r["product_name"], r["patch_row"], r["patch_col"]): r["epsg"]
            for r in gj.kept_patches(spark, sf001, size).select("product_name", "patch_row", "patch_col", "epsg").collect()}
    for r in gj.spatial_split(spark, sf001, size=size).collect():
        epsg = kept[(r["product_name"], r["patch_row"], r["patch_col"])]
        bucket = int(hashlib.md5(f"{epsg}:{r['cell_x']}:{r['cell_y']}".encode()).hexdigest()[:8], 16) % 100
        assert r["split"] == ("train" if bucket < 70 else "val" if bucket < 85 else "test")


def test_dataset_metrics_and_tile_coverage_consistent(spark, sf001):
    size = 24
    q = gj.patch_quality(spark, sf001, size=size)
    m = gj.dataset_metrics(spark, sf001, size=size).first()
    assert m["kept"] == q.filter("kept").count() and m["dropped"] == q.filter("not kept").count()
    assert m["products"] == q.select("product_name").distinct().count()
    tc = gj.tile_coverage(spark, sf001, size=size)
    assert tc.agg(F.sum("patches")).first()[0] == q.count()
    p = gj.make_patches(spark, sf001, size=size).join(q.filter("kept"), ["product_name", "patch_row", "patch_col"])
    vals = [x for r in p.select("b04").collect() for x in r["b04"] if x is not None]
    mean = sum(vals) / len(vals)
    std = math.sqrt(sum((x - mean) ** 2 for x in vals) / len(vals))
    assert math.isclose(m["mean_b04"], mean, rel_tol=1e-6) and math.isclose(m["std_b04"], std, rel_tol=1e-5)
