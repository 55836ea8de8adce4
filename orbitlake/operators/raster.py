"""Silver-layer raster operators over decoded pixel blocks.

Pixel (r, c) of a band is dn[i * width + j] of block (block_row, block_col) with
r = block_row * s + i, c = block_col * s + j and s = 240 / res_m. Repeated block rows
count once; missing blocks and NULL dn are no data. Work is done per block with
higher-order functions and reduced per product afterwards, so the heavy product of a
hot tile is split across tasks by block and combined with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlake.functions import names, raster as rf, times

OPTICAL_BANDS = ("B04", "B08", "B11", "B12")
# Index of each optical band in the product metadata's per-band lists (Sentinel-2 band order).
BAND_IDS = {"B04": 3, "B08": 7, "B11": 11, "B12": 12}
BLOCK_KEY = ["product_name", "band", "block_row", "block_col"]
BLOCK_GROUND_M = 240

_XML_SCHEMA = (
    "struct<`n1:General_Info`: struct<"
    "Product_Info: struct<PROCESSING_BASELINE: string>, "
    "Product_Image_Characteristics: struct<"
    "Special_Values: array<struct<SPECIAL_VALUE_TEXT: string, SPECIAL_VALUE_INDEX: string>>, "
    "QUANTIFICATION_VALUES_LIST: struct<BOA_QUANTIFICATION_VALUE: struct<_VALUE: string>>, "
    "BOA_ADD_OFFSET_VALUES_LIST: struct<BOA_ADD_OFFSET: array<struct<_VALUE: string, _band_id: string>>>>>, "
    "_corrupt_record: string>"
)


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per block key.

    Repeated block rows are identical copies, so whole-row ``distinct`` removes them with a
    hash aggregate (partial on the map side) instead of sorting the pixel arrays.
    """
    return blocks.distinct()


CELL_KEY = ["product_name", "block_row", "block_col"]


def block_cells(blocks: DataFrame, bands) -> DataFrame:
    """One row per (product, block_row, block_col) with one column per band (struct or NULL).

    All bands' blocks cover the same 240 m of ground, so one shuffle on the cell key both
    removes repeated block rows and brings every band of a cell together. The set is built
    partially on the map side, so copies of a block collapse before they are shuffled and a
    group holds at most one block per band. Blocks with NULL dn are left out.
    """
    b = blocks.filter(F.col("band").isin(list(bands)) & F.col("dn").isNotNull())
    piece = F.struct("band", "res_m", "height", "width", "dn")
    g = b.groupBy(*CELL_KEY).agg(F.collect_set(piece).alias("pieces"))
    return g.select(*CELL_KEY, *[F.get(F.filter("pieces", _band_is(band)), 0).alias(band.lower())
                                 for band in bands])


def _band_is(band: str):
    return lambda p: p["band"] == band


def calibration_wide(calibration: DataFrame) -> DataFrame:
    """One row per product with a calibration struct per optical band (NULL when absent)."""
    c = F.struct("quantification", "add_offset", "nodata", "saturated")
    g = calibration.groupBy("product_name").agg(F.collect_list(F.struct("band", c.alias("c"))).alias("cs"))
    return g.select("product_name", *[F.get(F.filter("cs", _band_is(band)), 0)["c"].alias("cal_" + band.lower())
                                      for band in OPTICAL_BANDS])


def refl_array(piece: str, cal: str) -> Column:
    """Reflectance (double) array of a band piece under its calibration; NULL for special values."""
    c = F.col(cal)
    return F.transform(F.col(piece)["dn"], lambda x: F.when((x == c["nodata"]) | (x == c["saturated"]),
                                                            F.lit(None).cast("double"))
                       .otherwise((x + c["add_offset"]).cast("double") / c["quantification"]))


def scl_array_for(piece: str, scl: str = "scl") -> Column:
    """Classification array aligned with a band piece (2 x 2 replicated for 10 m pieces).

    When the cell has no classification block, an all-NULL array of the piece's length.
    """
    p = F.col(piece)
    sc = F.col(scl)
    aligned = F.when(p["res_m"] == 10, rf.upsample2(sc["dn"], sc["height"], sc["width"])).otherwise(sc["dn"])
    return F.coalesce(aligned, F.array_repeat(F.lit(None).cast("int"), F.size(p["dn"])))


def keep_where_valid(values: Column, classes_arr: Column, classes) -> Column:
    """Values whose classification is present and valid; NULL elsewhere."""
    return F.zip_with(values, classes_arr, lambda v, c: F.when(rf.class_is_valid(c, classes), v))


# ---------------------------------------------------------------- product metadata

def _ends_with_root(xml: Column) -> Column:
    """Whether the first element is closed once and nothing but comments and white space follows it."""
    bare = F.regexp_replace(xml, r"(?s)<!--.*?-->", "")
    closing = F.concat(F.lit("</"), F.regexp_extract(bare, r"<([A-Za-z_][^\s/>]*)", 1), F.lit(">"))
    parts = F.split(bare, F.concat(F.lit(r"\Q"), closing, F.lit(r"\E")), -1)
    return (F.size(parts) == 2) & ~F.element_at(parts, -1).rlike(r"\S")


def parse_metadata(xml: DataFrame) -> DataFrame:
    """Per product: well_formed flag, baseline, quantification, special values and offsets list."""
    p = F.from_xml(F.col("xml"), _XML_SCHEMA,
                   {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    x = xml.select("product_name", p.alias("p"), _ends_with_root(F.col("xml")).alias("one_root"))
    info = F.col("p.`n1:General_Info`")
    chars = info["Product_Image_Characteristics"]
    specials = chars["Special_Values"]

    def special(text):
        hit = F.get(F.filter(specials, lambda s: F.trim(s["SPECIAL_VALUE_TEXT"]) == text), 0)
        return F.trim(hit["SPECIAL_VALUE_INDEX"]).try_cast("int")

    return x.select(
        "product_name",
        (F.col("p._corrupt_record").isNull() & F.col("p").isNotNull() & F.col("one_root")).alias("well_formed"),
        F.trim(info["Product_Info"]["PROCESSING_BASELINE"]).alias("baseline"),
        F.trim(chars["QUANTIFICATION_VALUES_LIST"]["BOA_QUANTIFICATION_VALUE"]["_VALUE"])
        .try_cast("double").alias("quantification"),
        special("NODATA").alias("nodata"),
        special("SATURATED").alias("saturated"),
        chars["BOA_ADD_OFFSET_VALUES_LIST"]["BOA_ADD_OFFSET"].alias("offsets"),
    )


def product_metadata(xml: DataFrame, bands=OPTICAL_BANDS) -> DataFrame:
    """Calibration per (product, optical band); documents that are not well-formed give no rows."""
    m = parse_metadata(xml).filter("well_formed")
    band_ids = F.array(*[F.struct(F.lit(b).alias("band"), F.lit(str(BAND_IDS[b])).alias("band_id"))
                         for b in bands])
    e = m.select("*", F.explode(band_ids).alias("b"))
    off = F.get(F.filter(F.col("offsets"), lambda o: F.trim(o["_band_id"]) == F.col("b.band_id")), 0)
    return e.select(
        "product_name", F.col("b.band").alias("band"), "quantification",
        F.coalesce(F.trim(off["_VALUE"]).try_cast("int"), F.lit(0)).alias("add_offset"),
        "nodata", "saturated", "baseline",
    )


def unparsable_documents(xml: DataFrame) -> DataFrame:
    """Products whose metadata document is not well-formed XML."""
    return parse_metadata(xml).filter(~F.col("well_formed")).select("product_name")


# ---------------------------------------------------------------- grids

def validate_grids(grids: DataFrame) -> DataFrame:
    """Per product: 'ok' when bands share CRS and origin and each resolution has one size."""
    g = grids.groupBy("product_name").agg(
        F.count_distinct("band").alias("n_bands"),
        F.count_distinct("epsg").alias("n_epsg"),
        F.count_distinct("origin_x").alias("n_ox"),
        F.count_distinct("origin_y").alias("n_oy"),
        F.count_distinct("res_m").alias("n_res"),
        F.count_distinct(F.struct("res_m", "width", "height")).alias("n_sizes"),
    )
    reason = (F.when(F.col("n_epsg") > 1, "crs")
              .when((F.col("n_ox") > 1) | (F.col("n_oy") > 1), "origin")
              .when(F.col("n_sizes") > F.col("n_res"), "size"))
    return g.select("product_name", "n_bands",
                    F.when(reason.isNull(), "ok").otherwise("failed_permanent").alias("verdict"),
                    reason.alias("reason"))


def usable_products(grids: DataFrame, xml: DataFrame) -> DataFrame:
    """Products whose grids pass validation and whose metadata document is well-formed."""
    ok = validate_grids(grids).filter(F.col("verdict") == "ok").select("product_name")
    wf = parse_metadata(xml).filter("well_formed").select("product_name")
    return ok.join(wf, "product_name", "left_semi")


# ---------------------------------------------------------------- pixel operators

def reflectance(blocks: DataFrame, calibration: DataFrame) -> DataFrame:
    """Optical-band blocks as float reflectance from each product's own calibration."""
    b = distinct_blocks(blocks.filter(F.col("band").isin(list(OPTICAL_BANDS)) & F.col("dn").isNotNull()))
    j = b.join(calibration.select("product_name", "band", "quantification", "add_offset", "nodata",
                                  "saturated"), ["product_name", "band"])
    refl = rf.calibrate(F.col("dn"), F.col("add_offset"), F.col("quantification"),
                        F.col("nodata"), F.col("saturated"))
    return j.select("product_name", "band", "res_m", "block_row", "block_col", "height", "width",
                    refl.alias("reflectance"))


def resample(blocks: DataFrame, method: str = "nearest") -> DataFrame:
    """20 m bands and SCL to 10 m; 10 m bands pass through.

    ``nearest`` (default) replicates each 20 m pixel 2 x 2. ``bilinear`` interpolates the
    optical 20 m bands from the four surrounding 20 m pixel centres, reading across block
    borders from the neighbouring blocks; a 10 m pixel whose four sources are not all
    present and valid (grid edges, missing blocks, special values) takes the nearest value.
    SCL classes are always replicated, never interpolated.
    """
    d = distinct_blocks(blocks)
    ten = d.filter(F.col("res_m") == 10)
    twenty = d.filter((F.col("res_m") == 20) & F.col("dn").isNotNull())
    if method == "bilinear":
        near = _nearest_up(twenty.filter(F.col("band") == "SCL"))
        interp = _bilinear_up(twenty.filter(F.col("band") != "SCL"))
        return ten.select(*near.columns).unionByName(near).unionByName(interp.select(*near.columns))
    if method != "nearest":
        raise ValueError(f"unknown resampling method {method!r}")
    up = _nearest_up(twenty)
    return ten.select(*up.columns).unionByName(up)


def _nearest_up(twenty: DataFrame) -> DataFrame:
    return (twenty.withColumn("dn", rf.upsample2(F.col("dn"), F.col("height"), F.col("width")))
            .select("product_name", "band", F.lit(10).alias("res_m"), "block_row", "block_col",
                    (F.col("height") * 2).alias("height"), (F.col("width") * 2).alias("width"), "dn"))


def _neighbourhoods(b: DataFrame) -> DataFrame:
    """Each block with its (up to) eight neighbours of the same band, as a map (dr, dc) -> block.

    Every block is sent to the nine blocks it neighbours and grouped there; a group holds
    at most nine blocks, whatever the size of the product.
    """
    shifts = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc"))
                       for dr in (-1, 0, 1) for dc in (-1, 0, 1)])
    sent = b.select("product_name", "band", F.explode(shifts).alias("sh"), "block_row", "block_col", "height",
                    "width", "dn")
    sent = sent.select("product_name", "band",
                       (F.col("block_row") - F.col("sh.dr")).alias("t_row"),
                       (F.col("block_col") - F.col("sh.dc")).alias("t_col"),
                       F.struct(((F.col("sh.dr") + 1) * 3 + F.col("sh.dc") + 1).alias("k"),
                                F.struct("height", "width", "dn").alias("v")).alias("e"))
    g = sent.groupBy("product_name", "band", "t_row", "t_col").agg(
        F.map_from_entries(F.collect_list("e")).alias("nb"))
    return g.filter(F.col("nb")[4].isNotNull()).select(
        "product_name", "band", F.col("t_row").alias("block_row"), F.col("t_col").alias("block_col"),
        F.col("nb")[4]["height"].alias("height"), F.col("nb")[4]["width"].alias("width"), "nb")


def _bilinear_up(twenty: DataFrame) -> DataFrame:
    n = _neighbourhoods(twenty)
    h, w = F.col("height"), F.col("width")
    centre = F.col("nb")[4]

    def sample(yy, xx):
        dr = F.when(yy < 0, -1).when(yy >= h, 1).otherwise(0)
        dc = F.when(xx < 0, -1).when(xx >= w, 1).otherwise(0)
        blk = F.col("nb")[(dr + 1) * 3 + dc + 1]
        ly = F.when(dr == -1, yy + blk["height"]).when(dr == 1, yy - h).otherwise(yy)
        lx = F.when(dc == -1, xx + blk["width"]).when(dc == 1, xx - w).otherwise(xx)
        return F.get(blk["dn"], (ly * blk["width"] + lx).cast("int"))

    def pixel(k):
        R = F.floor(k / (w * 2))
        C = k % (w * 2)
        y = (R + 0.5) / 2 - 0.5
        x = (C + 0.5) / 2 - 0.5
        y0 = F.floor(y)
        x0 = F.floor(x)
        fy = y - y0
        fx = x - x0
        v00, v01 = sample(y0, x0), sample(y0, x0 + 1)
        v10, v11 = sample(y0 + 1, x0), sample(y0 + 1, x0 + 1)
        ok = rf.is_valid_dn(v00) & rf.is_valid_dn(v01) & rf.is_valid_dn(v10) & rf.is_valid_dn(v11)
        interp = ((v00 * (1 - fx) + v01 * fx) * (1 - fy) + (v10 * (1 - fx) + v11 * fx) * fy)
        near = F.get(centre["dn"], (F.floor(R / 2) * w + F.floor(C / 2)).cast("int"))
        return F.when(ok, F.round(interp).cast("int")).otherwise(near)

    out = n.withColumn("up", F.transform(F.sequence(F.lit(0), h * w * 4 - 1), pixel))
    return out.select("product_name", "band", F.lit(10).alias("res_m"), "block_row", "block_col",
                      (h * 2).alias("height"), (w * 2).alias("width"), F.col("up").alias("dn"))


def coarsen_mean(blocks: DataFrame, bands=("B04", "B08")) -> DataFrame:
    """10 m optical blocks brought to 20 m by the mean of each 2 x 2 group's valid pixels.

    A 20 m pixel with no valid 10 m pixel is no data (0). Blocks keep their index, as every
    block covers the same 240 m at any resolution.
    """
    b = distinct_blocks(blocks.filter(F.col("band").isin(list(bands)) & (F.col("res_m") == 10)
                                      & F.col("dn").isNotNull()))
    h2 = ((F.col("height") + 1) / 2).cast("int")
    w2 = ((F.col("width") + 1) / 2).cast("int")

    def pixel(k):
        r = F.floor(k / w2) * 2
        c = (k % w2) * 2
        idx = [(r + dy) * F.col("width") + c + dx for dy in (0, 1) for dx in (0, 1)]
        inb = [((r + dy) < F.col("height")) & ((c + dx) < F.col("width")) for dy in (0, 1) for dx in (0, 1)]
        vals = [F.when(i_ok, F.get(F.col("dn"), i.cast("int"))) for i, i_ok in zip(idx, inb)]
        valid = [F.when(rf.is_valid_dn(v), v) for v in vals]
        n = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in valid), F.lit(0))
        total = sum((F.coalesce(v, F.lit(0)) for v in valid), F.lit(0))
        return F.when(n > 0, F.round(total / n).cast("int")).otherwise(F.lit(rf.NODATA_DN))

    out = b.withColumn("down", F.transform(F.sequence(F.lit(0), h2 * w2 - 1), pixel)) \
        .withColumn("h2", h2).withColumn("w2", w2)
    return out.select("product_name", "band", F.lit(20).alias("res_m"), "block_row", "block_col",
                      F.col("h2").alias("height"), F.col("w2").alias("width"), F.col("down").alias("dn"))


def scl_mask(blocks: DataFrame, classes=rf.DEFAULT_INVALID_CLASSES) -> DataFrame:
    """Invalid-pixel flags at 10 m from the classification layer, per SCL block."""
    scl = distinct_blocks(blocks.filter((F.col("band") == "SCL") & F.col("dn").isNotNull()))
    up = rf.upsample2(F.col("dn"), F.col("height"), F.col("width"))
    cls = F.array(*[F.lit(c) for c in classes])
    flags = F.transform(up, lambda x: F.coalesce(F.array_contains(cls, x), F.lit(False)))
    return (scl.withColumn("invalid", flags)
            .select("product_name", "block_row", "block_col", (F.col("height") * 2).alias("height"),
                    (F.col("width") * 2).alias("width"), "invalid")
            .withColumn("n_invalid", F.size(F.filter("invalid", lambda v: v)).cast("int")))


def blank_invalid(reflectance_blocks: DataFrame, blocks: DataFrame,
                  classes=rf.DEFAULT_INVALID_CLASSES) -> DataFrame:
    """Reflectance blocks with pixels over an invalid classification set to NULL.

    Optional step of the cloud mask: the classification is taken at the band's own
    resolution (replicated 2 x 2 for 10 m bands); a block without a classification block
    is blanked entirely.
    """
    scl = block_cells(blocks, ("SCL",))
    r = reflectance_blocks.withColumn("piece", F.struct("res_m", F.col("reflectance").alias("dn")))
    j = r.join(scl, CELL_KEY, "left")
    kept = keep_where_valid(F.col("reflectance"), scl_array_for("piece"), classes)
    return j.select("product_name", "band", "res_m", "block_row", "block_col", "height", "width",
                    kept.alias("reflectance"))


def band_statistics(blocks: DataFrame) -> DataFrame:
    """Per product and optical band: valid, no-data and saturated counts; range, mean, spread of valid DN.

    Each block is reduced to a few numbers where it is read; only those small rows are
    shuffled to drop repeated blocks and then summed per product and band.
    """
    b = blocks.filter(F.col("band").isin(list(OPTICAL_BANDS)))
    dn = F.coalesce(F.col("dn"), F.array().cast("array<int>"))

    def moments(valid):
        return F.struct(
            F.size(valid).cast("long").alias("n"),
            F.size(F.filter(dn, lambda x: x == rf.NODATA_DN)).cast("long").alias("n0"),
            F.size(F.filter(dn, lambda x: x == rf.SATURATED_DN)).cast("long").alias("ns"),
            F.array_min(valid).alias("mn"), F.array_max(valid).alias("mx"),
            F.aggregate(valid, F.lit(0).cast("long"), lambda s_, x: s_ + x).alias("s1"),
            F.aggregate(valid, F.lit(0).cast("long"), lambda s_, x: s_ + x.cast("long") * x).alias("s2"),
        )

    # the valid values are filtered once per block and shared by every statistic
    stats = F.get(F.transform(F.array(F.filter(dn, rf.is_valid_dn)), moments), 0)
    fields = ["n", "n0", "ns", "mn", "mx", "s1", "s2"]
    # copies of a block give identical numbers, so max over the copies keeps one of them
    per_block = (b.select(*BLOCK_KEY, stats.alias("st")).select(*BLOCK_KEY, "st.*").groupBy(*BLOCK_KEY)
                 .agg(*[F.max(c).alias(c) for c in fields]))
    g = per_block.groupBy("product_name", "band").agg(
        F.sum("n").alias("n_valid"), F.sum("n0").alias("n_nodata"), F.sum("ns").alias("n_saturated"),
        F.min("mn").alias("min_dn"), F.max("mx").alias("max_dn"),
        F.sum("s1").alias("s1"), F.sum("s2").alias("s2"))
    n = F.col("n_valid")
    mean = F.col("s1") / n
    var = F.greatest(F.col("s2") / n - mean * mean, F.lit(0.0))
    return g.select(
        "product_name", "band", "n_valid", "n_nodata", "n_saturated", "min_dn", "max_dn",
        F.when(n > 0, mean).alias("mean_dn"), F.when(n > 0, F.sqrt(var)).alias("std_dn"))


def scl_class_distribution(blocks: DataFrame) -> DataFrame:
    """Pixels per classification class and product, with the class share of the product.

    Each block becomes a short (class, count) list where it is read (at most one entry per
    class present), so the shuffle that drops repeated blocks moves only those lists.
    """
    scl = blocks.filter((F.col("band") == "SCL") & (F.col("res_m") == 20) & F.col("dn").isNotNull())
    present = F.filter(F.col("dn"), lambda x: x.isNotNull())
    # the present classes are filtered once per block and shared by every class count
    hist = F.get(F.transform(F.array(present), lambda p: F.transform(
        F.array_distinct(p), lambda c: F.struct(c.alias("class"), F.size(F.filter(p, lambda x: x == c)).alias("n")))), 0)
    per_block = (scl.select(*BLOCK_KEY, F.explode(hist).alias("e"))
                 .groupBy(*BLOCK_KEY, F.col("e.class").alias("class")).agg(F.max("e.n").alias("n")))
    g = per_block.groupBy("product_name", "class").agg(F.sum("n").cast("long").alias("n_pixels"))
    total = F.sum("n_pixels").over(Window.partitionBy("product_name"))
    return g.select("product_name", F.col("class").cast("int").alias("class"), "n_pixels",
                    (F.col("n_pixels") / total).alias("share"))


def approx_dn_quantiles(blocks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 98th percentile of valid DN per product and optical band."""
    b = distinct_blocks(blocks.filter(F.col("band").isin(list(OPTICAL_BANDS)) & F.col("dn").isNotNull()))
    px = b.select("product_name", "band", F.explode(F.filter("dn", rf.is_valid_dn)).alias("v"))
    q = F.percentile_approx("v", [0.5, 0.98], accuracy)
    return (px.groupBy("product_name", "band").agg(F.count(F.lit(1)).alias("n_valid"), q.alias("q"))
            .select("product_name", "band", "n_valid", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p98")))


def _ndvi_cells(blocks: DataFrame, calibration: DataFrame, with_scl: bool) -> DataFrame:
    bands = ("B04", "B08", "SCL") if with_scl else ("B04", "B08")
    cells = block_cells(blocks, bands)
    cells = cells.filter(F.col("b04").isNotNull() & F.col("b08").isNotNull()
                         & (F.col("b04.height") == F.col("b08.height")) & (F.col("b04.width") == F.col("b08.width")))
    if with_scl:
        cells = cells.filter(F.col("scl").isNotNull())
    return cells.join(calibration_wide(calibration).select("product_name", "cal_b04", "cal_b08"), "product_name")


def _ndvi_array() -> Column:
    return F.zip_with(refl_array("b04", "cal_b04"), refl_array("b08", "cal_b08"),
                      lambda r, n: F.when((r + n) != 0, (n - r) / (r + n)))


def ndvi(blocks: DataFrame, calibration: DataFrame) -> DataFrame:
    """Normalised difference vegetation index per 10 m block."""
    c = _ndvi_cells(blocks, calibration, with_scl=False)
    v = F.transform(_ndvi_array(), lambda x: x.cast("float"))
    return c.select("product_name", "block_row", "block_col", F.col("b04.height").alias("height"),
                    F.col("b04.width").alias("width"), v.alias("ndvi"))


def ndvi_monthly(blocks: DataFrame, calibration: DataFrame,
                 classes=rf.DEFAULT_INVALID_CLASSES) -> DataFrame:
    """Mean NDVI over pixels with a valid classification, per tile and sensing month."""
    c = _ndvi_cells(blocks, calibration, with_scl=True)
    counted = F.filter(keep_where_valid(_ndvi_array(), scl_array_for("b04"), classes), lambda x: x.isNotNull())
    per_block = c.select("product_name", F.size(counted).cast("long").alias("n"),
                         F.aggregate(counted, F.lit(0.0), lambda s_, x: s_ + x).alias("s"))
    tile = names.mgrs_tile(F.col("product_name"))
    month = times.year_month(names.sensing_date(F.col("product_name")))
    g = per_block.filter(F.col("n") > 0).groupBy(tile.alias("tile_id"), month.alias("month")).agg(
        F.sum("n").alias("n_pixels"), F.sum("s").alias("s"),
        F.count_distinct("product_name").alias("products"))
    return g.select("tile_id", "month", "n_pixels", (F.col("s") / F.col("n_pixels")).alias("mean_ndvi"),
                    "products")


def b04_grids(grids: DataFrame) -> DataFrame:
    """One grid row per product: its B04 (10 m) grid."""
    return grids.filter(F.col("band") == "B04").dropDuplicates(["product_name"]).select(
        "product_name", "epsg", "origin_x", "origin_y", "res_m", "width", "height")


def temporal_composite(blocks: DataFrame, grids: DataFrame, xml: DataFrame,
                       classes=rf.DEFAULT_INVALID_CLASSES) -> DataFrame:
    """Per grid, calendar quarter, band and block: per-pixel count and mean of usable reflectance.

    A pixel is usable when its reflectance is present and the classification under it is
    present and valid. Block cells bring each product's bands and SCL together in one
    shuffle; the products' arrays are then summed element-wise on the JVM, day by day.
    """
    ok = usable_products(grids, xml)
    g = b04_grids(grids).join(ok, "product_name", "left_semi")
    cal = calibration_wide(product_metadata(xml))
    cells = block_cells(blocks, (*OPTICAL_BANDS, "SCL")).join(g, "product_name").join(cal, "product_name")
    per_band = []
    for band in OPTICAL_BANDS:
        lb = band.lower()
        usable = keep_where_valid(refl_array(lb, "cal_" + lb), scl_array_for(lb), classes)
        per_band.append(F.when(F.col(lb).isNotNull(), F.struct(F.lit(band).alias("band"), usable.alias("vals"))))
    u = cells.select("product_name", "epsg", "origin_x", "origin_y", "width", "height", "block_row", "block_col",
                     F.explode(F.filter(F.array(*per_band), lambda x: x.isNotNull())).alias("b"))
    quarter = times.year_quarter(names.sensing_date(F.col("product_name")))
    keys = ["epsg", "origin_x", "origin_y", "width", "height", "quarter", "band", "block_row", "block_col"]
    summed = pixel_sums(u.select("*", quarter.alias("quarter"), "b.band", "b.vals"), keys, "vals")
    return summed.select(
        "epsg", "origin_x", "origin_y", "quarter", "band", "block_row", "block_col", F.col("n").alias("n_used"),
        F.zip_with("n", "s", lambda c, x: F.when(c > 0, (x / c).cast("float"))).alias("mean"))


def pixel_sums(values: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Per key and pixel, the count (n) and sum (s) of the present values in the arrays of ``column``.

    Products of one sensing day are summed first, and the days then merged, so no group ever holds more arrays than a
    grid has passes in a day or days with a pass, however many products there are.
    """
    def over(stack: str, zero, value):
        pixels = F.sequence(F.lit(0), F.size(F.get(F.col(stack), 0)) - 1)
        return F.transform(pixels, lambda k: F.aggregate(F.col(stack), zero, lambda total, held: total + value(held, k)))

    daily = values.groupBy(*keys, names.sensing_date(F.col("product_name")).alias("day")).agg(F.collect_list(column).alias("stack"))
    n = over("stack", F.lit(0), lambda held, k: F.when(F.get(held, k).isNotNull(), 1).otherwise(0))
    s = over("stack", F.lit(0.0), lambda held, k: F.coalesce(F.get(held, k), F.lit(0.0)))
    merged = daily.select(*keys, n.alias("n"), s.alias("s")).groupBy(*keys).agg(
        F.collect_list("n").alias("counts"), F.collect_list("s").alias("sums"))
    return merged.select(*keys, over("counts", F.lit(0), F.get).alias("n"), over("sums", F.lit(0.0), F.get).alias("s"))


def baseline_shift(blocks: DataFrame, grids: DataFrame, xml: DataFrame, classes=rf.DEFAULT_INVALID_CLASSES) -> DataFrame:
    """How far reflectance of the same ground lies apart between processing baselines, per band and pair of baselines.

    Each ground pixel of a grid counts once, by its mean over all products of a baseline. A calibration that applies a
    baseline's offset wrongly shows as a mean difference near that offset; one that is right leaves only the seasons' noise.
    """
    calibration = product_metadata(xml)
    ok = validate_grids(grids).filter(F.col("verdict") == "ok")
    baselines = calibration.filter(F.col("baseline").isNotNull()).select("product_name", "baseline").distinct()
    products = b04_grids(grids).join(ok, "product_name", "left_semi").join(baselines, "product_name").select(
        "product_name", "baseline", F.struct("epsg", "origin_x", "origin_y", "width", "height").alias("grid"))
    values = blank_invalid(reflectance(blocks, calibration), blocks, classes).join(products, "product_name")
    place = ["grid", "band", "block_row", "block_col"]
    mean = F.zip_with("n", "s", lambda c, x: F.when(c > 0, x / c))
    means = pixel_sums(values, [*place, "baseline"], "reflectance").groupBy(*place).agg(
        F.collect_list(F.struct("baseline", mean.alias("mean"))).alias("held"))

    def with_later(a):
        later = F.filter("held", lambda b: b["baseline"] > a["baseline"])
        return F.transform(later, lambda b: F.struct(
            a["baseline"].alias("baseline_a"), b["baseline"].alias("baseline_b"),
            F.zip_with(b["mean"], a["mean"], lambda y, x: y - x).alias("diffs")))

    pairs = means.select("grid", "band", F.explode(F.flatten(F.transform("held", with_later))).alias("p"))
    pair = ["band", "baseline_a", "baseline_b"]
    by_grid = (pairs.select("grid", "band", "p.baseline_a", "p.baseline_b", F.explode("p.diffs").alias("d")).filter(F.col("d").isNotNull())
               .groupBy(*pair, "grid").agg(F.count("d").alias("n"), F.avg("d").alias("m"), F.var_pop("d").alias("v")))
    every = Window.partitionBy(*pair)
    centred = by_grid.withColumn("mean_diff", F.sum(F.col("n") * F.col("m")).over(every) / F.sum("n").over(every))
    spread = F.sum(F.col("n") * (F.col("v") + F.pow(F.col("m") - F.col("mean_diff"), 2)))
    return centred.groupBy(*pair, "mean_diff").agg(
        F.count("*").alias("n_grids"), F.sum("n").alias("n_pixels"), F.sqrt(spread / F.sum("n")).alias("std_diff")).select(
        *pair, "n_grids", "n_pixels", "mean_diff", "std_diff")


def scene_qa(blocks: DataFrame, grids: DataFrame, xml: DataFrame,
             classes=rf.DEFAULT_INVALID_CLASSES) -> DataFrame:
    """One quality row per product of the grid table."""
    products = grids.select("product_name").distinct()
    verdict = validate_grids(grids).select("product_name", "verdict")
    meta = parse_metadata(xml).select("product_name", "well_formed", "baseline")
    cal = product_metadata(xml)
    offsets = cal.groupBy("product_name").agg(
        F.map_from_entries(F.collect_list(F.struct("band", "add_offset"))).alias("offsets"))
    g04 = b04_grids(grids).select("product_name", F.col("res_m"), F.col("width").alias("W"),
                                 F.col("height").alias("H"))

    # one scan of the blocks: SCL blocks give valid 10 m pixel weights, optical blocks give
    # valid-DN counts and sums; copies are dropped on these small per-block rows
    b = blocks.filter(F.col("band").isin([*OPTICAL_BANDS, "SCL"]) & F.col("dn").isNotNull()).join(
        g04.select("product_name", "W", "H"), "product_name")
    f = (F.col("res_m") / 10).cast("int")
    s = (F.lit(BLOCK_GROUND_M) / F.col("res_m")).cast("int")

    def weight(k):
        r = (F.col("block_row") * s + F.floor(k / F.col("width"))) * f
        c = (F.col("block_col") * s + k % F.col("width")) * f
        rows = F.greatest(F.least(r + f, F.col("H")) - r, F.lit(0))
        cols = F.greatest(F.least(c + f, F.col("W")) - c, F.lit(0))
        return (rows * cols).cast("long")

    edge_w = F.aggregate(F.sequence(F.lit(0), F.size("dn") - 1), F.lit(0).cast("long"),
                         lambda acc, k: acc + F.when(rf.class_is_valid(F.get(F.col("dn"), k), classes),
                                                     weight(k)).otherwise(F.lit(0).cast("long")))
    # a block wholly inside the B04 grid weighs every valid pixel f * f; only edge blocks are clipped per pixel
    inside = (((F.col("block_row") * s + F.col("height")) * f <= F.col("H"))
              & ((F.col("block_col") * s + F.col("width")) * f <= F.col("W")))
    n_cls = F.size(F.filter("dn", lambda x: rf.class_is_valid(x, classes))).cast("long")
    # valid DN are filtered once per block and shared by their count and sum
    sums_dn = F.get(F.transform(F.array(F.filter("dn", rf.is_valid_dn)), lambda v: F.struct(
        F.size(v).cast("long").alias("n"), F.aggregate(v, F.lit(0).cast("long"), lambda a, x: a + x).alias("s1"))), 0)
    is_scl = F.col("band") == "SCL"
    per_block = b.select(
        *BLOCK_KEY,
        F.when(is_scl, F.when(inside, n_cls * f * f).otherwise(edge_w)).alias("w"),
        F.when(~is_scl, sums_dn).alias("sd"),
    ).groupBy(*BLOCK_KEY).agg(F.max("w").alias("w"), F.max("sd.n").alias("n"), F.max("sd.s1").alias("s1"))
    sums = per_block.groupBy("product_name").agg(
        F.sum("w").alias("valid_px"),
        *[F.sum(F.when(F.col("band") == band, F.col(c))).alias(f"{c}_{band}")
          for band in OPTICAL_BANDS for c in ("n", "s1")])
    cal_w = calibration_wide(cal)
    valid = sums.select("product_name", "valid_px")
    means = sums.join(cal_w, "product_name").select("product_name", F.map_from_arrays(
        F.array(*[F.lit(band) for band in OPTICAL_BANDS]),
        F.array(*[F.when(F.col(f"n_{band}") > 0,
                         (F.col(f"s1_{band}") / F.col(f"n_{band}") + F.col(f"cal_{band.lower()}.add_offset"))
                         / F.col(f"cal_{band.lower()}.quantification")) for band in OPTICAL_BANDS])).alias("bm"))

    j = (products.join(verdict, "product_name", "left").join(meta, "product_name", "left")
         .join(offsets, "product_name", "left").join(g04, "product_name", "left")
         .join(valid, "product_name", "left").join(means, "product_name", "left"))
    success = (F.col("verdict") == "ok") & F.coalesce(F.col("well_formed"), F.lit(False))
    vf = F.when(F.col("W").isNotNull(),
                F.coalesce(F.col("valid_px"), F.lit(0)) / (F.col("W") * F.col("H")).cast("double"))
    band_means = F.map_from_arrays(
        F.array(*[F.lit(b) for b in OPTICAL_BANDS]),
        F.array(*[F.col("bm")[b] for b in OPTICAL_BANDS]))
    return j.select(
        "product_name",
        F.when(success, "success").otherwise("failed_permanent").alias("status"),
        F.col("res_m"),
        F.when(F.col("well_formed"), F.col("offsets")).alias("offsets"),
        F.when(F.col("well_formed"), F.col("baseline")).alias("baseline"),
        vf.alias("valid_fraction"), (F.lit(1.0) - vf).alias("invalid_fraction"),
        F.when(success, band_means).alias("band_means"),
    )


def with_window(pairs: DataFrame, res: float = 10.0) -> DataFrame:
    """Add the pixel window (row0, col0, height_px, width_px) of each pair's ``aoi_bbox`` in its grid, and two verdicts.

    ``pairs`` also has the grid's epsg, origin_x, origin_y, width and height. ``inside`` tells whether the whole window lies
    in the grid, ``meets`` whether they share a pixel.
    """
    from orbitlake.functions import geo

    b0, b1, b2, b3 = geo.box_parts(F.col("aoi_bbox"))
    corners = [geo.lonlat_to_utm(x, y, F.col("epsg")) for x, y in ((b0, b1), (b2, b1), (b2, b3), (b0, b3))]
    es = [F.round(c["easting"], 3) for c in corners]
    ns = [F.round(c["northing"], 3) for c in corners]
    col0 = F.floor((F.least(*es) - F.col("origin_x")) / res).cast("int")
    col1 = F.floor((F.greatest(*es) - F.col("origin_x")) / res).cast("int")
    row0 = F.floor((F.col("origin_y") - F.greatest(*ns)) / res).cast("int")
    row1 = F.floor((F.col("origin_y") - F.least(*ns)) / res).cast("int")
    w = pairs.select("*", col0.alias("col0"), col1.alias("_col1"), row0.alias("row0"), row1.alias("_row1"))
    return w.withColumns({
        "height_px": F.col("_row1") - F.col("row0") + 1, "width_px": F.col("_col1") - F.col("col0") + 1,
        "inside": (F.col("col0") >= 0) & (F.col("_col1") < F.col("width")) & (F.col("row0") >= 0) & (F.col("_row1") < F.col("height")),
        "meets": (F.col("_col1") >= 0) & (F.col("col0") < F.col("width")) & (F.col("_row1") >= 0) & (F.col("row0") < F.col("height")),
    }).drop("_col1", "_row1")


def aoi_window(pairs: DataFrame, grids: DataFrame, res: float = 10.0) -> DataFrame:
    """The 10 m pixel window of each (area, product) pair's box in the product's UTM grid.

    ``pairs`` carries aoi_id, product_name and the area box ``aoi_bbox``.
    """
    placed = with_window(pairs.select("aoi_id", "product_name", "aoi_bbox").join(b04_grids(grids), "product_name"), res)
    return placed.select("aoi_id", "product_name", F.when(F.col("inside"), "ok").otherwise("failed_permanent").alias("status"),
                         "row0", "col0", "height_px", "width_px")


def at_ten_metres(blocks: DataFrame, pixels: str) -> DataFrame:
    """Blocks with an array column ``pixels`` on the 10 m grid: each 20 m pixel becomes 2 x 2 equal ones."""
    coarse = F.col("res_m") == 20
    # Pixels first, in a step of their own: inside a lambda, Spark takes a name for the new column of the same step.
    up = blocks.withColumn(pixels, F.when(coarse, rf.upsample2(F.col(pixels), F.col("height"), F.col("width")))
                           .otherwise(F.col(pixels)))
    return up.withColumns({**{c: F.when(coarse, F.col(c) * 2).otherwise(F.col(c)) for c in ("height", "width")},
                           "res_m": F.lit(10)})


def crop(blocks: DataFrame, windows: DataFrame, pixels: str) -> DataFrame:
    """The pixels of 10 m blocks that lie inside each area's window, and no others.

    ``windows`` has aoi_id, product_name, row0, col0, height_px and width_px. Returns one row per area and block that
    meet: the block's columns with ``pixels``, height and width cut to the window, and window_row and window_col, the
    place of the piece's first pixel in the window.
    """
    step = BLOCK_GROUND_M // 10

    def met(start: str, size: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(start) / step).cast("int"),
                                    F.floor((F.col(start) + F.col(size) - 1) / step).cast("int")))

    cells = (windows.select("aoi_id", "product_name", "row0", "col0", "height_px", "width_px")
             .withColumn("block_row", met("row0", "height_px")).withColumn("block_col", met("col0", "width_px")))
    top = F.greatest(F.col("row0") - F.col("block_row") * step, F.lit(0))
    left = F.greatest(F.col("col0") - F.col("block_col") * step, F.lit(0))
    bottom = F.least(F.col("row0") + F.col("height_px") - F.col("block_row") * step, F.col("height"))
    right = F.least(F.col("col0") + F.col("width_px") - F.col("block_col") * step, F.col("width"))
    met_blocks = (blocks.join(cells, ["product_name", "block_row", "block_col"])
                  .withColumns({"_top": top, "_left": left, "_bottom": bottom, "_right": right})
                  .where("_bottom > _top and _right > _left"))
    kept = F.flatten(F.transform(F.sequence(F.col("_top"), F.col("_bottom") - 1), lambda r: F.slice(
        F.col(pixels), r * F.col("width") + F.col("_left") + 1, F.col("_right") - F.col("_left"))))
    return met_blocks.withColumn(pixels, kept).select(
        "aoi_id", *[c for c in blocks.columns if c not in ("height", "width")],
        (F.col("_bottom") - F.col("_top")).alias("height"), (F.col("_right") - F.col("_left")).alias("width"),
        (F.col("block_row") * step + F.col("_top") - F.col("row0")).alias("window_row"),
        (F.col("block_col") * step + F.col("_left") - F.col("col0")).alias("window_col"))
