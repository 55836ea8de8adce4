"""Gold-layer patch operators: cutting, quality, geographic split and overlap groups.

Patches are assembled in square areas of neighbouring patches with grouped Arrow batches:
every block row that overlaps an area is routed to that area's group (a block overlaps at
most a few), and numpy pastes the pieces into the area's arrays and cuts them. A group never
holds more than one large patch or about as many pixels of small ones, whatever the size of its product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake.functions import geo, names, raster as rf, times
from orbitlake.operators import raster
from orbitlake.operators.components import connected_components

PATCH_BANDS = ("B04", "B08", "B11", "B12")
PATCH_KEY = ["product_name", "patch_row", "patch_col"]
DEFAULT_PATCH_SIZE = 256
#: Pixels along an area of patches; larger patches are areas of their own.
AREA_PX = 192

_OUT_FIELDS = [
    T.StructField("product_name", T.StringType()),
    T.StructField("patch_row", T.IntegerType()),
    T.StructField("patch_col", T.IntegerType()),
    T.StructField("epsg", T.IntegerType()),
    T.StructField("origin_x", T.DoubleType()),
    T.StructField("origin_y", T.DoubleType()),
    T.StructField("n_invalid", T.LongType()),
    T.StructField("n_cloud", T.LongType()),
    T.StructField("n_nodata_any", T.LongType()),
    *[T.StructField(f"{b.lower()}_{m}", T.DoubleType()) for b in PATCH_BANDS for m in ("n", "s1", "s2")],
]
_ARRAY_FIELDS = [*[T.StructField(b.lower(), T.ArrayType(T.FloatType())) for b in PATCH_BANDS],
                 T.StructField("scl", T.ArrayType(T.ShortType()))]


_ARROW_TYPES = {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
                T.DoubleType: pa.float64()}


def _routed_blocks(blocks: DataFrame, grids: DataFrame, xml: DataFrame, size: int) -> DataFrame:
    """Block rows of usable products tagged with every area of whole patches they overlap, plus calibration."""
    ok = raster.usable_products(grids, xml)
    g = raster.b04_grids(grids).join(ok, "product_name", "left_semi").select(
        "product_name", "epsg", "origin_x", "origin_y", F.col("width").alias("W"), F.col("height").alias("H"))
    cal = raster.product_metadata(xml).select("product_name", "band", "quantification", "add_offset",
                                              "nodata", "saturated")
    # copies of a block collapse in a partial hash aggregate before any pixel array is shuffled
    b = raster.distinct_blocks(blocks.filter(F.col("band").isin([*PATCH_BANDS, "SCL"]) & F.col("dn").isNotNull()))
    b = b.join(g, "product_name").join(cal, ["product_name", "band"], "left")
    f = (F.col("res_m") / 10).cast("int")
    r0 = F.col("block_row") * (raster.BLOCK_GROUND_M // 10)
    c0 = F.col("block_col") * (raster.BLOCK_GROUND_M // 10)
    n_pr = (F.col("H") / size).cast("int")
    n_pc = (F.col("W") / size).cast("int")
    pr_lo = (r0 / size).cast("int")
    pr_hi = F.least(((r0 + F.col("height") * f - 1) / size).cast("int"), n_pr - 1)
    pc_lo = (c0 / size).cast("int")
    pc_hi = F.least(((c0 + F.col("width") * f - 1) / size).cast("int"), n_pc - 1)
    side = _area_side(size)

    def areas(first, last):
        return F.explode(F.sequence(F.floor(first / side).cast("int"), F.floor(last / side).cast("int")))

    b = b.filter((pr_lo <= pr_hi) & (pc_lo <= pc_hi))
    b = b.withColumn("area_row", areas(pr_lo, pr_hi)).withColumn("area_col", areas(pc_lo, pc_hi))
    found = b.select("product_name", "area_row", "area_col", "band", "res_m", "block_row", "block_col",
                     "height", "width", "dn", "quantification", "add_offset", "nodata", "saturated",
                     "epsg", "origin_x", "origin_y", n_pr.alias("n_rows"), n_pc.alias("n_cols"))
    # every whole patch of a grid exists, even where none of its blocks does
    every = (g.filter((n_pr > 0) & (n_pc > 0)).withColumn("area_row", areas(F.lit(0), n_pr - 1))
             .withColumn("area_col", areas(F.lit(0), n_pc - 1))
             .select("product_name", "area_row", "area_col", "epsg", "origin_x", "origin_y", n_pr.alias("n_rows"), n_pc.alias("n_cols")))
    return found.unionByName(every, allowMissingColumns=True)


def _area_side(size: int) -> int:
    """Patches along an area."""
    return max(1, AREA_PX // size)


def _assemble(size: int, with_arrays: bool, invalid_classes, cloud_classes):
    invalid = np.array(sorted(invalid_classes), dtype=np.int16)
    cloud = np.array(sorted(cloud_classes), dtype=np.int16)
    fields = _OUT_FIELDS + (_ARRAY_FIELDS if with_arrays else [])
    schema = T.StructType(fields)

    def fn(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        rows = table.drop_columns(["dn"]).to_pylist()
        dn_col = table["dn"].combine_chunks()
        values, lengths = dn_col.flatten().to_numpy(zero_copy_only=False).astype(np.float64), dn_col.value_lengths().fill_null(0).to_numpy()
        ends = np.cumsum(lengths)
        first, side = rows[0], _area_side(size)
        first_row, first_col = first["area_row"] * side, first["area_col"] * side
        n_rows, n_cols = min(side, first["n_rows"] - first_row), min(side, first["n_cols"] - first_col)
        top, left, high, wide = first_row * size, first_col * size, n_rows * size, n_cols * size
        bands = {b: np.full((high, wide), np.nan, dtype=np.float64) for b in PATCH_BANDS}
        scl = np.full((high, wide), -1, dtype=np.int16)
        seen = set()
        for i, r in enumerate(rows):
            if r["band"] is None:
                continue
            key = (r["band"], r["block_row"], r["block_col"])
            if key in seen:
                continue
            seen.add(key)
            f = r["res_m"] // 10
            h, w = r["height"], r["width"]
            dn = values[ends[i] - lengths[i]:ends[i]].reshape(h, w)
            if f > 1:
                dn = np.repeat(np.repeat(dn, f, axis=0), f, axis=1)
            br = r["block_row"] * raster.BLOCK_GROUND_M // 10 - top
            bc = r["block_col"] * raster.BLOCK_GROUND_M // 10 - left
            y0, y1 = max(br, 0), min(br + dn.shape[0], high)
            x0, x1 = max(bc, 0), min(bc + dn.shape[1], wide)
            if y0 >= y1 or x0 >= x1:
                continue
            piece = dn[y0 - br:y1 - br, x0 - bc:x1 - bc]
            if r["band"] == "SCL":
                scl[y0:y1, x0:x1] = np.where(np.isnan(piece), -1, piece).astype(np.int16)
            else:
                bad = np.isnan(piece)
                if r["nodata"] is not None:
                    bad |= piece == r["nodata"]
                if r["saturated"] is not None:
                    bad |= piece == r["saturated"]
                q = r["quantification"]
                off = r["add_offset"] or 0
                val = (piece + off) / q if q else np.full(piece.shape, np.nan)
                bands[r["band"]][y0:y1, x0:x1] = np.where(bad, np.nan, val)

        def cut(pixels: np.ndarray) -> np.ndarray:
            """One row of pixels per patch."""
            return pixels.reshape(n_rows, size, n_cols, size).swapaxes(1, 2).reshape(n_rows * n_cols, size * size)

        n = n_rows * n_cols
        classes, nodata_any = cut(scl), np.zeros((n, size * size), dtype=bool)
        out = {c: [first[c]] * n for c in ("product_name", "epsg", "origin_x", "origin_y")}
        out |= {"patch_row": first_row + np.arange(n) // n_cols, "patch_col": first_col + np.arange(n) % n_cols,
                "n_invalid": ((classes < 0) | np.isin(classes, invalid)).sum(axis=1), "n_cloud": np.isin(classes, cloud).sum(axis=1)}
        starts = pa.array(np.arange(n + 1) * size * size, pa.int32())
        for b in PATCH_BANDS:
            a = cut(bands[b]).astype(np.float32)
            nan = np.isnan(a)
            nodata_any |= nan
            v = np.where(nan, 0, a).astype(np.float64)
            out |= {f"{b.lower()}_n": (~nan).sum(axis=1).astype(np.float64), f"{b.lower()}_s1": v.sum(axis=1), f"{b.lower()}_s2": (v * v).sum(axis=1)}
            if with_arrays:
                out[b.lower()] = pa.ListArray.from_arrays(starts, pa.array(a.ravel(), type=pa.float32(), mask=nan.ravel()))
        out["n_nodata_any"] = nodata_any.sum(axis=1)
        if with_arrays:
            out["scl"] = pa.ListArray.from_arrays(starts, pa.array(classes.ravel(), type=pa.int16(), mask=classes.ravel() < 0))
        return pa.table([out[f.name] if isinstance(out[f.name], pa.Array) else pa.array(out[f.name], type=_ARROW_TYPES[type(f.dataType)]) for f in fields],
                        names=[f.name for f in fields])

    return fn, schema


def assemble_patches(blocks: DataFrame, grids: DataFrame, xml: DataFrame, size: int = DEFAULT_PATCH_SIZE,
                     with_arrays: bool = True, invalid_classes=rf.DEFAULT_INVALID_CLASSES,
                     cloud_classes=rf.CLOUD_CLASSES) -> DataFrame:
    """One row per whole patch of every usable product, with quality counts and band moments."""
    routed = _routed_blocks(blocks, grids, xml, size)
    fn, schema = _assemble(size, with_arrays, invalid_classes, cloud_classes)
    return routed.groupBy("product_name", "area_row", "area_col").applyInArrow(fn, schema)


def _patch_bbox(size: int):
    """WGS84 box of a patch footprint from its UTM corners."""
    x0 = F.col("origin_x") + F.col("patch_col") * size * 10.0
    y0 = F.col("origin_y") - F.col("patch_row") * size * 10.0
    x1 = x0 + size * 10.0
    y1 = y0 - size * 10.0
    pts = [geo.utm_to_lonlat(x, y, F.col("epsg")) for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1))]
    return F.array(F.least(*[p["lon"] for p in pts]), F.least(*[p["lat"] for p in pts]),
                   F.greatest(*[p["lon"] for p in pts]), F.greatest(*[p["lat"] for p in pts]))


def make_patches(assembled: DataFrame, size: int = DEFAULT_PATCH_SIZE, others=()) -> DataFrame:
    """Patch rows with stacked reflectance bands, classification, date, tile and WGS84 box, and the columns ``others``."""
    return assembled.select(
        "product_name", names.mgrs_tile(F.col("product_name")).alias("tile_id"),
        names.sensing_date(F.col("product_name")).alias("acquisition_date"), "patch_row", "patch_col",
        "b04", "b08", "b11", "b12", F.col("scl").cast("array<tinyint>").alias("scl"),
        _patch_bbox(size).alias("bbox"), *others)


def _is_kept(size: int):
    return F.col("n_invalid") * 5 <= F.lit(size * size)


def patch_quality(assembled: DataFrame, size: int = DEFAULT_PATCH_SIZE,
                  nodata_tolerance: float | None = None) -> DataFrame:
    """Cloud and valid shares per patch; kept when at most one fifth of pixels are invalid."""
    n = size * size
    kept = _is_kept(size)
    if nodata_tolerance is not None:
        kept = kept & (F.col("n_nodata_any") / F.lit(float(n)) <= F.lit(float(nodata_tolerance)))
    return assembled.select(
        "product_name", "patch_row", "patch_col", "n_invalid",
        (F.col("n_cloud") / F.lit(float(n))).alias("cloud_fraction"),
        (F.lit(1.0) - F.col("n_invalid") / F.lit(float(n))).alias("valid_fraction"),
        kept.alias("kept"))


def _footprint(size: int):
    x0 = F.col("origin_x") + F.col("patch_col") * size * 10.0
    y0 = F.col("origin_y") - F.col("patch_row") * size * 10.0
    return x0, y0, float(size * 10)


SPLIT_RATIOS = (70, 15, 15)


def with_split(found: DataFrame, size: int = DEFAULT_PATCH_SIZE, cell_m: float = 10000.0, ratios=SPLIT_RATIOS) -> DataFrame:
    """Add each patch's ground cell (cell_x, cell_y), its split, and whether it lies ``within_cell`` or crosses a border."""
    x0, y0, L = _footprint(size)
    s = found.withColumns({"cell_x": F.floor(x0 / cell_m).cast("long"), "cell_y": F.floor(y0 / cell_m).cast("long")})
    cx, cy = F.col("cell_x"), F.col("cell_y")
    key = F.concat_ws(":", F.col("epsg").cast("string"), cx.cast("string"), cy.cast("string"))
    bucket = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") % 100
    t1, t2 = ratios[0], ratios[0] + ratios[1]
    split = F.when(bucket < t1, "train").when(bucket < t2, "val").otherwise("test")
    return s.withColumns({"split": split, "within_cell": (x0 + L <= (cx + 1) * cell_m) & (y0 - L >= cy * cell_m)})


def spatial_split(kept: DataFrame, size: int = DEFAULT_PATCH_SIZE, cell_m: float = 10000.0,
                  ratios=SPLIT_RATIOS) -> DataFrame:
    """Train / val / test by coarse ground cell; patches crossing a cell border are dropped."""
    return with_split(kept.select(*PATCH_KEY, "epsg", "origin_x", "origin_y"), size, cell_m, ratios).where("within_cell").select(
        *PATCH_KEY, "cell_x", "cell_y", "split")


def kept_and_split(assembled: DataFrame, size: int = DEFAULT_PATCH_SIZE, cell_m: float = 10000.0, ratios=SPLIT_RATIOS) -> DataFrame:
    """The rows of ``make_patches`` that ``patch_quality`` keeps, with their ``spatial_split``, in one pass and without moving any pixels."""
    found = with_split(assembled.where(_is_kept(size)), size, cell_m, ratios).where("within_cell")
    placed = ["cell_x", "cell_y", "split"]
    rows = make_patches(found, size, placed)
    return rows.select(*PATCH_KEY, *[c for c in rows.columns if c not in PATCH_KEY])


def overlap_groups(kept: DataFrame, size: int = DEFAULT_PATCH_SIZE) -> DataFrame:
    """Connected components of patches whose footprints overlap with positive area (same EPSG).

    Identical footprints (the same grid position seen on several dates) collapse into one
    node first, so a much-revisited position adds no pairwise edges. Distinct footprints
    are linked by a spatial join on footprint-sized cells, and components are found in a number of
    rounds that grows with the logarithm of the longest chain.
    """
    x0, y0, L = _footprint(size)
    p = kept.select(*PATCH_KEY, "epsg", x0.alias("x0"), y0.alias("y0")).withColumn(
        "pkey", F.concat_ws(":", "product_name", F.col("patch_row").cast("string"),
                            F.col("patch_col").cast("string")))
    nodes = p.groupBy("epsg", "x0", "y0").agg(F.min("pkey").alias("label"))
    cells = nodes.withColumn("cx", F.explode(F.sequence(F.floor(F.col("x0") / L), F.floor((F.col("x0") + L) / L)))) \
        .withColumn("cy", F.explode(F.sequence(F.floor((F.col("y0") - L) / L), F.floor(F.col("y0") / L))))
    a = cells.alias("a")
    b = cells.alias("b")
    overlap = ((F.least(F.col("a.x0"), F.col("b.x0")) + L > F.greatest(F.col("a.x0"), F.col("b.x0")))
               & (F.least(F.col("a.y0"), F.col("b.y0")) > F.greatest(F.col("a.y0"), F.col("b.y0")) - L))
    lx = F.greatest(F.col("a.x0"), F.col("b.x0"))
    ly = F.greatest(F.col("a.y0"), F.col("b.y0")) - L
    owner = (F.col("a.cx") == F.floor(lx / L)) & (F.col("a.cy") == F.floor(ly / L))
    edges = (a.join(b, (F.col("a.epsg") == F.col("b.epsg")) & (F.col("a.cx") == F.col("b.cx"))
                    & (F.col("a.cy") == F.col("b.cy")) & (F.col("a.label") < F.col("b.label")))
             .filter(overlap & owner)
             .select(F.col("a.label").alias("u"), F.col("b.label").alias("v")))
    found = connected_components(edges)
    labels = nodes.select(F.col("label").alias("node")).join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("comp"))
    member = p.join(nodes.select("epsg", "x0", "y0", F.col("label").alias("node")), ["epsg", "x0", "y0"]) \
        .join(labels, "node")
    sizes = member.groupBy("comp").agg(F.count(F.lit(1)).alias("group_size"))
    return member.join(sizes, "comp").select(*PATCH_KEY, F.col("comp").alias("group_id"), "group_size")


def dataset_metrics(assembled: DataFrame, size: int = DEFAULT_PATCH_SIZE, months_total: int = 24) -> DataFrame:
    """One row: products, kept and dropped patches, month coverage and per-band mean and spread."""
    q = patch_quality(assembled, size).select(*PATCH_KEY, "kept")
    a = assembled.join(q, PATCH_KEY)
    month = times.year_month(names.sensing_date(F.col("product_name")))
    aggs = [F.count_distinct("product_name").alias("products"),
            F.count_if("kept").alias("kept"), F.count_if(~F.col("kept")).alias("dropped"),
            (F.count_distinct(F.when(F.col("kept"), month)) / F.lit(float(months_total))).alias("months_covered")]
    for b in PATCH_BANDS:
        lb = b.lower()
        aggs += [F.sum(F.when(F.col("kept"), F.col(f"{lb}_{m}"))).alias(f"{lb}_{m}") for m in ("n", "s1", "s2")]
    g = a.agg(*aggs)
    cols = ["products", "kept", "dropped", "months_covered"]
    for b in PATCH_BANDS:
        lb = b.lower()
        n, s1, s2 = F.col(f"{lb}_n"), F.col(f"{lb}_s1"), F.col(f"{lb}_s2")
        mean = F.when(n > 0, s1 / n)
        cols += [mean.alias(f"mean_{lb}"),
                 F.when(n > 0, F.sqrt(F.greatest(s2 / n - (s1 / n) * (s1 / n), F.lit(0.0)))).alias(f"std_{lb}")]
    return g.select(*cols)


def tile_coverage(quality: DataFrame) -> DataFrame:
    """Per tile with patches: products, patches and kept patches."""
    return quality.groupBy(names.mgrs_tile(F.col("product_name")).alias("tile_id")).agg(
        F.count_distinct("product_name").alias("products"), F.count(F.lit(1)).alias("patches"),
        F.count_if("kept").alias("kept"))
