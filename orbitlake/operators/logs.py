"""Ingestion-log reports: current state per scene, retry backlog, failures, runs and storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.functions import names, outcomes, times


def _scene(log: DataFrame) -> DataFrame:
    return log.withColumn("scene", names.strip_safe(F.col("product_name")))


def _status_rank(status: Column) -> Column:
    """Tie-break among rows started at the same instant: success, then permanent, then retryable."""
    return (F.when(status == outcomes.SUCCESS, 3)
            .when(status == outcomes.FAILED_PERMANENT, 2)
            .when(status == outcomes.FAILED_RETRYABLE, 1)
            .otherwise(0))


def distinct_aois(log: DataFrame) -> DataFrame:
    """Distinct aoi_id values of the log, NULL included as its own row."""
    return log.select("aoi_id").distinct()


def status_summary(log: DataFrame) -> DataFrame:
    """Rows per (aoi_id, status), ordered by both ascending with NULL first."""
    return (log.groupBy("aoi_id", "status").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("aoi_id").asc_nulls_first(), F.col("status").asc_nulls_first()))


def latest_state(log: DataFrame) -> DataFrame:
    """Per scene, the state given by its most recent log row."""
    order = F.struct(F.col("ingestion_started_at"), _status_rank(F.col("status")),
                     F.col("ingestion_completed_at"))
    latest = F.max_by(F.struct("status", "error_message", "ingestion_started_at"), order)
    return (_scene(log).groupBy(F.col("scene").alias("product_name"))
            .agg(latest.alias("l"), F.count(F.lit(1)).alias("log_rows"),
                 F.max((F.col("status") == F.lit(outcomes.SUCCESS)).cast("int")).alias("ok"))
            .select("product_name", F.col("l.status").alias("latest_status"),
                    F.col("l.error_message").alias("latest_error"),
                    F.col("l.ingestion_started_at").alias("last_started_at"),
                    "log_rows", (F.col("ok") == 1).alias("ever_succeeded")))


def retry_backlog(log: DataFrame) -> DataFrame:
    """Scenes never fetched successfully whose latest attempt failed retryably."""
    rank = F.when(F.col("status") == outcomes.FAILED_PERMANENT, 2) \
        .when(F.col("status") == outcomes.FAILED_RETRYABLE, 1).otherwise(0)
    order = F.struct(F.col("ingestion_started_at"), rank)
    g = (_scene(log).groupBy(F.col("scene").alias("product_name"))
         .agg(F.count(F.lit(1)).alias("failures"),
              F.max("ingestion_started_at").alias("last_started_at"),
              F.max_by(F.col("status"), order).alias("latest_status"),
              F.count_if(F.col("status") == outcomes.SUCCESS).alias("successes"),
              F.array_sort(F.collect_set("aoi_id")).alias("aoi_ids")))
    return (g.filter((F.col("successes") == 0) & (F.col("latest_status") == outcomes.FAILED_RETRYABLE))
            .select("product_name", "failures", "last_started_at", "aoi_ids"))


# Reason categories of failed outcomes, matched as message prefixes in this order.
FAILURE_REASON_PREFIXES = [
    "Product not found", "Unable to extract tile_id", "Size mismatch", "Checksum mismatch",
    "OData query", "Download", "unexpected",
]


def failure_reason(message: Column) -> Column:
    expr = None
    for p in FAILURE_REASON_PREFIXES:
        cond = message.startswith(p)
        expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
    return expr.otherwise(F.lit("other"))


def failure_reasons(log: DataFrame) -> DataFrame:
    """Failed rows per (status, reason category): rows and distinct scenes."""
    failed = _scene(log).filter(~F.col("status").eqNullSafe(F.lit(outcomes.SUCCESS)))
    return (failed.groupBy("status", failure_reason(F.col("error_message")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("scene").alias("n_scenes")))


def run_summary(log: DataFrame) -> DataFrame:
    """Per run: rows, outcome counts, time span and mean duration in seconds."""
    st = F.col("status")
    return log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(st == outcomes.SUCCESS).alias("successes"),
        F.count_if(st == outcomes.FAILED_PERMANENT).alias("permanent"),
        F.count_if(st == outcomes.FAILED_RETRYABLE).alias("retryable"),
        F.min("ingestion_started_at").alias("first_started"),
        F.max("ingestion_completed_at").alias("last_completed"),
        F.avg(times.seconds_between(F.col("ingestion_started_at"), F.col("ingestion_completed_at")))
        .alias("mean_seconds"),
    )


def storage_usage(log: DataFrame) -> DataFrame:
    """Stored bytes and scenes per tile and acquisition month, from each scene's latest success."""
    ok = _scene(log).filter(F.col("status") == outcomes.SUCCESS)
    per_scene = ok.groupBy("scene").agg(F.max_by(
        F.struct("tile_id", "acquisition_date", "file_size_bytes"),
        F.struct(F.col("ingestion_started_at"), F.col("file_size_bytes"))).alias("s"))
    month = F.replace(F.substring(F.col("s.acquisition_date"), 1, 7), F.lit("_"), F.lit("-"))
    return (per_scene.groupBy(F.col("s.tile_id").alias("tile_id"), month.alias("month"))
            .agg(F.count(F.lit(1)).alias("scenes"),
                 F.sum(F.coalesce(F.col("s.file_size_bytes"), F.lit(0))).cast("long").alias("bytes")))


def repeat_downloads(log: DataFrame) -> DataFrame:
    """Scenes with two or more successful downloads: the bytes that all but the first cost, and signs of the cause.

    Rows equal in every column are one download that was logged twice. ``mixed_names`` tells that some were logged with '.SAFE' and
    some without, which hides an earlier success from a comparison of names.
    """
    size = F.coalesce("file_size_bytes", F.lit(0))
    with_suffix = F.col("product_name").contains(names.SAFE_SUFFIX)
    g = _scene(log.where(F.col("status") == outcomes.SUCCESS).distinct()).groupBy("scene").agg(
        F.count(F.lit(1)).alias("n_downloads"),
        (F.sum(size) - F.min(F.struct("ingestion_completed_at", size.alias("size")))["size"]).alias("wasted_bytes"),
        F.count_distinct("aoi_id").alias("n_areas"), F.count_distinct("run_id").alias("n_runs"),
        (F.max(with_suffix) & ~F.min(with_suffix)).alias("mixed_names"),
        F.min("ingestion_completed_at").alias("first_completed"), F.max("ingestion_completed_at").alias("last_completed"))
    return g.where("n_downloads > 1").withColumnRenamed("scene", "product_name")
