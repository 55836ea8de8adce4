"""What each dataset build was made from, taken from the patches that it stored."""

from __future__ import annotations

import json
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_folder(base: str, name: str, run_id: str) -> str:
    """The folder of one run's rows; a repeated run replaces them."""
    return f"{base.rstrip('/')}/{name}/{quote(run_id, safe='')}"


def record_build(stored_patches: DataFrame, run_id: str, settings: dict, base: str) -> DataFrame:
    """Record the scenes whose patches a build stored, with its settings, date span and version, and return its scenes.

    ``stored_patches`` is read from storage, so that scenes without a stored patch are left out. ``scenes`` gets a row per scene, ``builds``
    one for the build. The version is a digest of the settings and of the scenes with their numbers of patches: builds that agree in
    these share it.
    """
    spark = stored_patches.sparkSession
    folder = run_folder(base, "scenes", run_id)
    (stored_patches.groupBy("product_name", "tile_id", "acquisition_date").agg(F.count(F.lit(1)).alias("n_patches"))
     .withColumn("run_id", F.lit(run_id)).write.mode("overwrite").parquet(folder))
    scenes = spark.read.parquet(folder)
    text = json.dumps(settings, sort_keys=True)
    build = scenes.agg(F.count(F.lit(1)).alias("n_scenes"), F.coalesce(F.sum("n_patches"), F.lit(0)).alias("n_patches"),
                       F.min("acquisition_date").alias("first_date"), F.max("acquisition_date").alias("last_date"),
                       F.bit_xor(F.xxhash64("product_name", "n_patches")).alias("digest"))
    build = build.select(F.lit(run_id).alias("run_id"), F.lit(text).alias("settings"),
                         F.sha2(F.concat_ws("|", F.lit(text), F.col("n_scenes").cast("string"), F.col("digest").cast("string")), 256).alias("dataset_version"),
                         "n_scenes", "n_patches", "first_date", "last_date", F.current_timestamp().alias("built_at"))
    folder = run_folder(base, "builds", run_id)
    build.write.mode("overwrite").parquet(folder)
    return scenes.join(spark.read.parquet(folder).select("run_id", "dataset_version", "settings"), "run_id")
