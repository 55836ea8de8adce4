"""Scene selection and catalogue reports built on the catalogue rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlake.functions import geo, names, paths, times
from orbitlake.operators import catalog
from orbitlake.operators.joins import box_cells


def with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", times.utc_date(F.col("acquisition_time")))


def row_counts(log: DataFrame, rows: DataFrame, default_max: float = catalog.DEFAULT_MAX_CLOUD) -> DataFrame:
    """One summary row: log rows, catalogue rows, fetched scenes and pending rows.

    Each count is a global aggregate; they are combined by tagging and pivoting one
    small union, so no join of the inputs is needed.
    """
    parts = [
        log.agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.lit("log_rows")),
        rows.agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.lit("catalog_rows")),
        catalog.ingested_set(log).agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.lit("fetched_scenes")),
        catalog.pending_scenes(rows, log, default_max).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("k", F.lit("pending_rows")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    keys = ["log_rows", "catalog_rows", "fetched_scenes", "pending_rows"]
    return u.agg(*[F.coalesce(F.sum(F.when(F.col("k") == k, F.col("n"))), F.lit(0)).cast("long").alias(k)
                   for k in keys])


def aoi_scene_inventory(areas: DataFrame, rows: DataFrame, log: DataFrame,
                        default_max: float = catalog.DEFAULT_MAX_CLOUD) -> DataFrame:
    """Per area (all of them): catalogued, within the cloud limit, pending and fetched scenes."""
    done = catalog.ingested_set(log).withColumn("fetched", F.lit(True))
    within = F.col("cloud_cover") <= catalog.cloud_limit(F.col("max_cloud_pct"), default_max)
    j = rows.join(done, "id", "left")
    g = j.groupBy("aoi_id").agg(
        F.count(F.lit(1)).alias("catalog_rows"),
        F.count_if(within).alias("within_cloud"),
        F.count_if(within & F.col("fetched").isNull()).alias("pending"),
    )
    out = areas.select("aoi_id").join(g, "aoi_id", "left")
    z = F.lit(0).cast("long")
    return out.select("aoi_id", *[F.coalesce(F.col(c), z).alias(c) for c in
                                  ["catalog_rows", "within_cloud", "pending"]]) \
        .withColumn("fetched", F.col("within_cloud") - F.col("pending"))


def monthly_revisit(rows: DataFrame, clear_max: float = 20.0) -> DataFrame:
    r = with_day(rows)
    return r.groupBy("aoi_id", times.year_month(F.col("day")).alias("month")).agg(
        F.count_distinct("day").alias("days"), F.count(F.lit(1)).alias("scenes"),
        F.count_if(F.col("cloud_cover") <= F.lit(float(clear_max))).alias("clear"))


def acquisition_gaps(rows: DataFrame) -> DataFrame:
    """Per area with two or more acquisition dates, the longest stretch between consecutive dates.

    Dates are made distinct first (map-side partial aggregation), so the window per area
    holds at most one row per calendar day, however many scenes an area has.
    """
    days = with_day(rows).select("aoi_id", "day").distinct()
    w = Window.partitionBy("aoi_id").orderBy("day")
    gaps = days.withColumn("prev", F.lag("day").over(w))
    g = gaps.groupBy("aoi_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max_by(F.struct(F.datediff("day", "prev").alias("gap"), F.col("prev")),
                 F.struct(F.datediff("day", "prev"), F.unix_date(F.col("prev")) * -1)).alias("m"))
    return g.filter(F.col("n_days") >= 2).select(
        "aoi_id", "n_days", F.col("m.gap").cast("int").alias("max_gap_days"), F.col("m.prev").alias("gap_start"))


def approx_tiles_per_aoi(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tiles per area (repeats never change it)."""
    return rows.groupBy("aoi_id").agg(
        F.approx_count_distinct(names.mgrs_tile(F.col("id")), rsd).cast("long").alias("tiles_estimate"))


def approx_cloud_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx(F.col("cloud_cover"), [0.5, 0.9], accuracy)
    return (rows.filter(F.col("cloud_cover").isNotNull()).groupBy("aoi_id")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
            .select("aoi_id", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def dedup_overlaps(rows: DataFrame) -> DataFrame:
    """One scene per (area, tile, UTC day): least cloud (NULL last), then newest, then smallest id."""
    r = with_day(rows).withColumn("tile_id", names.mgrs_tile(F.col("id"))) \
        .filter(F.col("tile_id").isNotNull() & F.col("acquisition_time").isNotNull())
    order = F.struct(F.col("cloud_cover").isNull(), F.col("cloud_cover"),
                     -F.unix_micros(F.col("acquisition_time")), F.col("id"))
    g = r.groupBy("aoi_id", "tile_id", F.col("day").alias("acquisition_day")).agg(
        F.min_by(F.struct("id", "cloud_cover"), order).alias("k"), F.count(F.lit(1)).alias("n_candidates"))
    return g.select("aoi_id", "tile_id", "acquisition_day", "k.id", "k.cloud_cover", "n_candidates")


def aoi_coverage(rows: DataFrame, min_ratio: float) -> DataFrame:
    """Catalogue rows whose box covers at least ``min_ratio`` of their area (polygon or box)."""
    poly = geo.polygon_ring(F.col("polygon"))
    shape = F.when(F.col("polygon").isNotNull(), poly).otherwise(geo.box_ring(F.col("aoi_bbox")))
    r = rows.withColumn("_shape", shape).withColumn("_area", geo.ring_area(F.col("_shape")))
    inter = F.when(F.col("polygon").isNull(), geo.box_overlap_area(F.col("bbox"), F.col("aoi_bbox"))) \
        .otherwise(geo.ring_area(geo.clip_ring_to_box(F.col("_shape"), F.col("bbox"))))
    cov = F.least(F.greatest(inter / F.col("_area"), F.lit(0.0)), F.lit(1.0))
    return (r.filter(F.col("_area") > 0).select("aoi_id", "id", cov.alias("coverage"))
            .filter(F.col("coverage") >= F.lit(float(min_ratio))))


def scene_overlap_pairs(rows: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Same-area, same-day scene pairs whose boxes overlap with positive area.

    A spatial join: both sides are keyed by (area, day, grid cell) and a pair is kept
    only in the cell holding the lower-left corner of the overlap, so each pair is
    produced once and scenes far apart are never compared.
    """
    r = with_day(rows).filter(F.size("bbox") == 4).select("aoi_id", "id", "bbox", "day")
    r = r.withColumn("cell", F.explode(box_cells(F.col("bbox"), cell_deg)))
    a = r.alias("a")
    b = r.alias("b")
    lx = F.greatest(F.get(F.col("a.bbox"), 0), F.get(F.col("b.bbox"), 0))
    ly = F.greatest(F.get(F.col("a.bbox"), 1), F.get(F.col("b.bbox"), 1))
    owner = (F.col("a.cell.cx") == F.floor(lx / cell_deg)) & (F.col("a.cell.cy") == F.floor(ly / cell_deg))
    area = geo.box_overlap_area(F.col("a.bbox"), F.col("b.bbox"))
    j = a.join(b, (F.col("a.aoi_id") == F.col("b.aoi_id")) & (F.col("a.day") == F.col("b.day"))
               & (F.col("a.cell") == F.col("b.cell")) & (F.col("a.id") < F.col("b.id")))
    return j.filter(owner & (area > 0)).select(
        F.col("a.aoi_id").alias("aoi_id"), F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
        F.col("a.day").alias("acquisition_day"), area.alias("overlap_deg2"))


def silver_pending(rows: DataFrame, log: DataFrame, runs: DataFrame, config_hash) -> DataFrame:
    """Fetched catalogue rows not yet processed successfully under ``config_hash`` for that area.

    ``config_hash`` is a literal string or a one-row DataFrame with a ``config_hash`` column.
    """
    fetched = rows.join(catalog.ingested_set(log), "id", "left_semi")
    ok = runs.filter(F.col("status") == "success")
    if isinstance(config_hash, DataFrame):
        ok = ok.join(config_hash.select("config_hash"), "config_hash", "left_semi")
    else:
        ok = ok.filter(F.col("config_hash") == F.lit(config_hash))
    done = ok.select("aoi_id", F.col("product_name").alias("id"))
    return fetched.join(done, ["aoi_id", "id"], "left_anti").select("aoi_id", F.col("id").alias("product_name"))


def skip_stored(rows: DataFrame, stored_paths: DataFrame, root: str = paths.DEFAULT_STORAGE_ROOT,
                default_max: float = catalog.DEFAULT_MAX_CLOUD) -> DataFrame:
    """Within-limit catalogue rows whose expected archive path is not among ``stored_paths.path``."""
    within = catalog.filter_aoi_cloud(rows, default_max)
    d = paths.storage_directory(root, names.mgrs_tile(F.col("id")),
                                times.underscore_date(F.col("acquisition_time")), F.col("id"))
    r = within.select("aoi_id", F.col("id").alias("product_name"),
                      paths.archive_path(d, F.col("id")).alias("expected_path"))
    stored = stored_paths.select(F.col("path").alias("expected_path")).filter(F.col("expected_path").isNotNull())
    return r.join(stored, "expected_path", "left_anti").select("aoi_id", "product_name", "expected_path")


def mosaic_days(rows: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Per area and UTC day: the number of scenes, and the share of the area's box that they cover together.

    Ground under several scenes counts once. The part of the area that each scene covers is cut along a grid, so that a day's
    scenes meet in small groups. In each cell a line sweeps from west to east: between two neighbouring edges, the covered length is that of the
    union of the intervals, found from the highest end so far. Areas without extent are left out.
    """
    a0, a1, a2, a3 = geo.box_parts(F.col("aoi_bbox"))
    b0, b1, b2, b3 = geo.box_parts(F.col("bbox"))
    day = ["aoi_id", "acquisition_day"]
    scenes = rows.withColumns({
        "acquisition_day": times.utc_date(F.col("acquisition_time")), "area": (a2 - a0) * (a3 - a1),
        "part": F.struct(F.greatest(a0, b0).alias("x0"), F.greatest(a1, b1).alias("y0"), F.least(a2, b2).alias("x1"), F.least(a3, b3).alias("y1"))}).where("area > 0")
    share = F.greatest(F.col("part.x1") - F.col("part.x0"), F.lit(0.0)) * F.greatest(F.col("part.y1") - F.col("part.y0"), F.lit(0.0)) / F.col("area")
    counted = scenes.groupBy(*day).agg(F.count(F.lit(1)).alias("n_scenes"), F.first("area").alias("area"),
                                       F.max(share).alias("largest"), F.sum(share).alias("together"))

    def steps(start: str, end: str) -> Column:
        return F.sequence(F.floor(F.col(start) / cell_deg), F.ceil(F.col(end) / cell_deg) - 1)

    parts = scenes.select(*day, "part.*").distinct().where("x1 > x0 and y1 > y0")
    cut = parts.withColumn("cx", F.explode(steps("x0", "x1"))).withColumn("cy", F.explode(steps("y0", "y1"))).withColumns({
        "x0": F.greatest("x0", F.col("cx") * cell_deg), "x1": F.least("x1", (F.col("cx") + 1) * cell_deg),
        "y0": F.greatest("y0", F.col("cy") * cell_deg), "y1": F.least("y1", (F.col("cy") + 1) * cell_deg)}).where("x1 > x0 and y1 > y0").distinct()
    cell = [*day, "cx", "cy"]
    edges = cut.select(*cell, F.explode(F.array("x0", "x1")).alias("left")).distinct()
    strips = edges.withColumn("right", F.lead("left").over(Window.partitionBy(*cell).orderBy("left"))).where("right is not null")
    within = cut.join(strips, cell).where("x0 <= left and right <= x1")
    before = Window.partitionBy(*cell, "left").orderBy("y0", "y1").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("y1") - F.greatest("y0", F.coalesce(F.max("y1").over(before), F.col("y0"))), F.lit(0.0))
    covered = within.withColumn("new", new * (F.col("right") - F.col("left"))).groupBy(*day).agg(F.sum("new").alias("covered"))
    # The limits only take away what rounding adds.
    coverage = F.greatest("largest", F.least(F.coalesce("covered", F.lit(0.0)) / F.col("area"), "together"))
    return counted.join(covered, day, "left").select(*day, "n_scenes", F.least(coverage, F.lit(1.0)).alias("coverage"))
