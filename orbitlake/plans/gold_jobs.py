"""Gold-layer jobs: training patches, their quality, geographic split and dataset reports."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake.functions.raster import DEFAULT_INVALID_CLASSES
from orbitlake.operators import lineage, patches
from orbitlake.session import new_run_dir
from orbitlake.sources.tables import Tables

SIZE = patches.DEFAULT_PATCH_SIZE


def _assembled(spark, data_dir, size, with_arrays):
    t = Tables(spark, data_dir)
    return patches.assemble_patches(t.band_blocks, t.band_grids, t.product_xml, size, with_arrays)


def make_patches(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Fixed-size square patches of every usable product with stacked bands and classes."""
    return patches.make_patches(_assembled(spark, data_dir, size, True), size)


def patch_quality(spark: SparkSession, data_dir: str, size: int = SIZE,
                  nodata_tolerance: float | None = None) -> DataFrame:
    """Cloud and valid shares per patch and whether it is kept."""
    return patches.patch_quality(_assembled(spark, data_dir, size, False), size, nodata_tolerance)


def kept_patches(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    a = _assembled(spark, data_dir, size, False)
    q = patches.patch_quality(a, size).filter("kept").select(*patches.PATCH_KEY)
    return a.join(q, patches.PATCH_KEY, "left_semi")


def spatial_split(spark: SparkSession, data_dir: str, size: int = SIZE, cell_m: float = 10000.0) -> DataFrame:
    """Train / val / test assignment of kept patches by coarse ground cell."""
    return patches.spatial_split(kept_patches(spark, data_dir, size), size, cell_m)


def overlap_groups(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Groups of kept patches linked by overlapping footprints."""
    return patches.overlap_groups(kept_patches(spark, data_dir, size), size)


def dataset_metrics(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Dataset size, drop rate, month coverage and per-band mean and spread."""
    return patches.dataset_metrics(_assembled(spark, data_dir, size, False), size)


def tile_coverage(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Tiles contributing patches, with patch and kept counts."""
    return patches.tile_coverage(patch_quality(spark, data_dir, size))


# ---------------------------------------------------------------- writes

def write_patches(split_patches: DataFrame, out_path: str, run_id: str) -> DataFrame:
    """Write split patches partitioned by run, tile and month, replacing what the same run wrote before.

    A retried run so leaves each patch once. Rows are dealt out by tile, month and product, so a
    heavy tile is written by several tasks, and sorted by split, product and position so that
    Parquet statistics let readers skip row groups.
    """
    rows = split_patches.withColumn("year_month", F.date_format("acquisition_date", "yyyy-MM"))
    run_path = f"{out_path.rstrip('/')}/run_id={quote(run_id, safe='')}"
    (rows.repartition("tile_id", "year_month", "product_name")
     .sortWithinPartitions("tile_id", "year_month", "split", "product_name", "patch_row", "patch_col")
     .write.mode("overwrite").partitionBy("tile_id", "year_month").parquet(run_path))
    return rows.sparkSession.read.schema(rows.schema).parquet(run_path).withColumn("run_id", F.lit(run_id))


def _split_with_bands(spark, data_dir, size, cell_m):
    t = Tables(spark, data_dir)
    return patches.kept_and_split(patches.assemble_patches(t.band_blocks, t.band_grids, t.product_xml, size, True), size, cell_m)


def patch_write(spark: SparkSession, data_dir: str, size: int = SIZE, cell_m: float = 10000.0,
                run_id: str = "interactive", out_path: str | None = None) -> DataFrame:
    """Write kept, split patches by tile and month; report patches per (tile, month, split)."""
    import os

    path = out_path or os.path.join(new_run_dir(spark, "patch_write"), "patches")
    written = write_patches(_split_with_bands(spark, data_dir, size, cell_m), path, run_id)
    return written.groupBy("tile_id", "year_month", "split").agg(F.count(F.lit(1)).alias("n_patches"))


def gold_patch_dataset(spark: SparkSession, data_dir: str, size: int = SIZE, cell_m: float = 10000.0,
                       run_id: str = "interactive", out_path: str | None = None) -> DataFrame:
    """Training dataset: patches of catalogued, fetched scenes that pass quality, split by ground cell.

    Only products that some area catalogues and that were fetched successfully feed the
    dataset; the written rows (partitioned by tile and month, stamped with the run id) are
    returned with the areas each patch's scene serves.
    """
    from orbitlake.operators import catalog
    import os

    t = Tables(spark, data_dir)
    rows = catalog.catalogue_rows(catalog.parse_items(t.stac_items), t.search_areas)
    fetched = rows.join(catalog.ingested_set(t.ingestion_log), "id", "left_semi")
    areas = fetched.groupBy(F.col("id").alias("product_name")).agg(F.array_sort(F.collect_set("aoi_id")).alias("aoi_ids"))
    ds = _split_with_bands(spark, data_dir, size, cell_m).join(areas, "product_name")
    path = out_path or os.path.join(new_run_dir(spark, "gold_patch_dataset"), "patches")
    return write_patches(ds, path, run_id)


def dataset_lineage(spark: SparkSession, data_dir: str, run_id: str = "interactive", size: int = 24, cell_m: float = 10000.0,
                    out_path: str | None = None) -> DataFrame:
    """Build a dataset of patches one block in size, record it, and answer which scenes, dates and thresholds fed it.

    The scenes are those whose patches were stored, each with its number of patches and the configuration of its latest successful
    processing run. Builds that agree in settings and stored patches share a version.
    """
    out = out_path or new_run_dir(spark, "dataset_lineage")
    written = write_patches(_split_with_bands(spark, data_dir, size, cell_m), f"{out}/patches", run_id)
    settings = {"patch_size": size, "max_invalid": 0.2, "cell_m": cell_m, "split_ratios": list(patches.SPLIT_RATIOS), "invalid_classes": list(DEFAULT_INVALID_CLASSES)}
    runs = Tables(spark, data_dir).silver_runs.where("status = 'success'").groupBy("product_name").agg(
        F.max_by("config_hash", "processed_at").alias("config_hash"), F.max("processed_at").alias("processed_at"))
    return lineage.record_build(written, run_id, settings, out).join(runs, "product_name", "left")
