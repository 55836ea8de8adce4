"""Jobs that read product archives: pixel blocks, training patches and finished rasters per area."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake.functions import geo, names, times
from orbitlake.functions.raster import DEFAULT_INVALID_CLASSES
from orbitlake.operators import lineage, patches, raster
from orbitlake.operators.joins import box_join
from orbitlake.session import new_run_dir, shared_dir
from orbitlake.sources import archives
from orbitlake.sources.tables import Tables, read_or_empty

#: Degrees by which a raster's box is widened, as its edges bend between the corners.
BENT_EDGES = 0.01


def _scene_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).scene_archives.select("product_name", F.col("payload").alias("archive"))


def read_band_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The needed bands of every stored archive as pixel blocks with their grids; what can't be read is reported in ``problem``."""
    t = Tables(spark, data_dir)
    fetched = t.archives.join(t.odata_products.select("product_id", "name"), "product_id", "left").select(
        F.coalesce(names.strip_safe(F.col("name")), F.col("product_id")).alias("product_name"), F.col("payload").alias("archive"))
    return archives.read_blocks(fetched.unionByName(_scene_archives(spark, data_dir)))


# ---------------------------------------------------------------- training dataset

def build_dataset(stored_archives: DataFrame, out_dir: str, run_id: str, size: int = patches.DEFAULT_PATCH_SIZE,
                  max_invalid: float = 0.2, cell_m: float = 10000.0, ratios=patches.SPLIT_RATIOS) -> DataFrame:
    """Cut archives into patches, store the good ones split by ground cell, and record which scenes fed the run.

    Under ``out_dir``, ``dataset/<run>/kind=patches`` gets the patches, partitioned by tile and month, and ``kind=unusable`` a row with the
    problem for every archive that couldn't be used; ``scenes`` and ``builds`` get the lineage. A repeated run replaces all of these. Each archive is
    read by one task, which writes its patches itself: no pixels are shuffled. Returns the patches as stored.
    """
    spark, folder = stored_archives.sparkSession, lineage.run_folder(out_dir, "dataset", run_id)
    placed = patches.with_split(archives.read_patches(stored_archives, size, max_invalid), size, cell_m, ratios).where("within_cell or problem is not null")
    rows = placed.withColumns({
        "kind": F.when(F.col("problem").isNull(), "patches").otherwise("unusable"), "tile_id": names.mgrs_tile(F.col("product_name")),
        "acquisition_date": names.sensing_date(F.col("product_name"))}).withColumn("year_month", times.year_month(F.col("acquisition_date")))
    rows.write.mode("overwrite").partitionBy("kind", "tile_id", "year_month").parquet(folder)
    stored = spark.read.schema(rows.schema).parquet(folder).where("kind = 'patches'").drop("kind", "problem", "within_cell")
    settings = {"patch_size": size, "max_invalid": max_invalid, "cell_m": cell_m, "split_ratios": list(ratios), "invalid_classes": list(DEFAULT_INVALID_CLASSES)}
    lineage.record_build(stored, run_id, settings, out_dir)
    return stored


def unusable_archives(spark: SparkSession, out_dir: str, run_id: str) -> DataFrame:
    """The archives that a run couldn't use, with the problem of each."""
    schema = "product_name string, problem string, kind string"
    return spark.read.schema(schema).parquet(lineage.run_folder(out_dir, "dataset", run_id)).where("kind = 'unusable'").drop("kind")


def dataset_from_archives(spark: SparkSession, data_dir: str, run_id: str = "interactive", out_dir: str | None = None) -> DataFrame:
    """Build a training dataset straight from stored archives; a row per stored patch, without its pixels."""
    stored = build_dataset(_scene_archives(spark, data_dir), out_dir or new_run_dir(spark, "dataset_from_archives"), run_id)
    return stored.select("product_name", "tile_id", "acquisition_date", "patch_row", "patch_col", "split", "n_invalid",
                         "mean_b04", "mean_b08", "mean_b11", "mean_b12")


# ---------------------------------------------------------------- finished rasters per area

def area_windows(grids: DataFrame, areas: DataFrame) -> DataFrame:
    """Pairs of areas and products whose dates fit and whose pixels meet, with the area's window and whether it lies inside the grid."""
    right, lower = F.col("origin_x") + F.col("width") * 10.0, F.col("origin_y") - F.col("height") * 10.0
    corners = [geo.utm_to_lonlat(x, y, F.col("epsg")) for x in (F.col("origin_x"), right) for y in (F.col("origin_y"), lower)]
    box = F.array(*(limit(*(c[axis] for c in corners)) + margin for limit, margin in ((F.least, -BENT_EDGES), (F.greatest, BENT_EDGES)) for axis in ("lon", "lat")))
    placed = grids.withColumns({"product_box": box, "day": names.sensing_date(F.col("product_name"))})
    wanted = areas.where(geo.box_is_proper(F.col("bbox"))).select("aoi_id", F.col("bbox").alias("aoi_bbox"), "start_date", "end_date")

    def fits(product, area):
        return (geo.boxes_meet(product["product_box"], area["aoi_bbox"]) & (product["day"] >= area["start_date"])
                & (area["end_date"].isNull() | (product["day"] <= area["end_date"])))

    return raster.with_window(box_join(placed, wanted, "product_box", "aoi_bbox", fits)).where("meets").select(
        "aoi_id", "product_name", "row0", "col0", "height_px", "width_px", "inside")


RASTERS = (
    "aoi_id string, product_name string, row0 int, col0 int, height_px int, width_px int, "
    "b04 array<float>, b08 array<float>, b11 array<float>, b12 array<float>, invalid array<boolean>, problem string, version string")
ATTEMPTS = "aoi_id string, product_name string, config string, status string, problem string, valid_fraction double, processed_at timestamp"


def process_areas(stored_archives: DataFrame, areas: DataFrame, out_dir: str, invalid_classes=DEFAULT_INVALID_CLASSES) -> DataFrame:
    """Crop, calibrate and flag every archive for each area that it meets; store the rasters and a quality row per attempt.

    Areas and archives are matched by the archives' small metadata. Then only archives with a window are decoded, each once for all its areas.
    ``rasters`` is partitioned by configuration, area and product, and ``attempts`` is appended afterwards, so a run that broke off repeats what it
    hadn't recorded. Pairs that succeeded under the same configuration aren't processed again. Returns a row per pair: its status, window and pixels.
    """
    shared_dir(stored_archives.sparkSession)
    spark, config = stored_archives.sparkSession, json.dumps({"invalid_classes": sorted(invalid_classes), "res_m": 10})
    version = F.sha2(F.lit(config), 256).substr(1, 16)
    pairs = area_windows(archives.read_grids(stored_archives).where("problem is null"), areas).checkpoint()
    key, log = ["aoi_id", "product_name"], os.path.join(out_dir, "attempts")
    done = read_or_empty(spark, log, spark.createDataFrame([], ATTEMPTS).schema).where((F.col("config") == config) & (F.col("status") == "success")).select(*key)
    to_do = pairs.join(done, key, "left_anti").checkpoint()
    windows = to_do.where("inside").groupBy("product_name").agg(F.array_sort(F.collect_list(F.struct("aoi_id", "row0", "col0", "height_px", "width_px"))).alias("windows"))
    made = archives.read_windows(stored_archives.join(windows, "product_name"), invalid_classes).withColumn("version", version)
    folder = os.path.join(out_dir, "rasters")
    made.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version", *key).parquet(folder)
    stored = spark.read.schema(RASTERS).parquet(folder).where(F.col("version") == version).withColumn("usable", F.col("problem").isNull())
    share = 1 - F.size(F.filter("invalid", lambda x: x)) / F.size("invalid")
    outcome = to_do.join(stored.select(*key, "usable", "problem", share.alias("valid_fraction")), key, "left").select(
        *key, F.lit(config).alias("config"), F.when(F.col("usable"), "success").otherwise("failed_permanent").alias("status"),
        F.when(~F.col("inside"), "the window leaves the grid").otherwise(F.col("problem")).alias("problem"), "valid_fraction", F.current_timestamp().alias("processed_at"))
    outcome.write.mode("append").parquet(log)
    pixels = stored.where("usable").select(*key, "b04", "b08", "b11", "b12", "invalid", "usable")
    return pairs.join(pixels, key, "left").select(
        *key, F.when(F.col("usable"), "success").otherwise("failed_permanent").alias("status"), "row0", "col0", "height_px", "width_px",
        "b04", "b08", "b11", "b12", "invalid")


def aoi_rasters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each area's finished rasters, straight from the stored archives."""
    return process_areas(_scene_archives(spark, data_dir), Tables(spark, data_dir).search_areas, out_dir or new_run_dir(spark, "aoi_rasters"))
