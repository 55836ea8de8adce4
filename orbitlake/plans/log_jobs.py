"""Reports over the ingestion log, the download registry and the archive store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitlake.operators import logs, registry
from orbitlake.sources.tables import Tables


def distinct_aois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of interest present in the ingestion log."""
    return logs.distinct_aois(Tables(spark, data_dir).ingestion_log)


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per area and status, sorted by both."""
    return logs.status_summary(Tables(spark, data_dir).ingestion_log)


def log_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged scene's current state from its most recent row."""
    return logs.latest_state(Tables(spark, data_dir).ingestion_log)


def retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes never fetched whose latest attempt failed retryably."""
    return logs.retry_backlog(Tables(spark, data_dir).ingestion_log)


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed outcomes by status and reason category."""
    return logs.failure_reasons(Tables(spark, data_dir).ingestion_log)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, outcomes and time span of each ingestion run."""
    return logs.run_summary(Tables(spark, data_dir).ingestion_log)


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bytes and scenes per tile and acquisition month."""
    return logs.storage_usage(Tables(spark, data_dir).ingestion_log)


def resolve_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued scene name matched to its registry entry."""
    t = Tables(spark, data_dir)
    return registry.resolve_products(registry.scene_names(t.stac_items), t.odata_products)


def verify_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and MD5 verdict for every registry entry against its stored object."""
    t = Tables(spark, data_dir)
    return registry.verify_archives(t.odata_products, t.archives)


def registry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry names with more than one entry and the entry chosen."""
    return registry.registry_duplicates(Tables(spark, data_dir).odata_products)


def retry_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, backoff and final status of each archive fetch."""
    return registry.retry_outcome(Tables(spark, data_dir).archives)


# ---------------------------------------------------------------- reference SQL (DuckDB)
_SCENE = "replace(product_name, '.SAFE', '')"

DISTINCT_AOIS_SQL = "SELECT DISTINCT aoi_id FROM ingestion_log"

STATUS_SUMMARY_SQL = """
SELECT aoi_id, status, count(*) AS n FROM ingestion_log GROUP BY ALL ORDER BY aoi_id NULLS FIRST, status NULLS FIRST
"""

LOG_LATEST_STATE_SQL = f"""
WITH r AS (
  SELECT *, {_SCENE} AS scene,
         row_number() OVER (PARTITION BY {_SCENE} ORDER BY ingestion_started_at DESC,
           CASE status WHEN 'success' THEN 3 WHEN 'failed_permanent' THEN 2 WHEN 'failed_retryable' THEN 1 ELSE 0 END DESC,
           ingestion_completed_at DESC) AS rn,
         count(*) OVER (PARTITION BY {_SCENE}) AS log_rows,
         bool_or(status = 'success') OVER (PARTITION BY {_SCENE}) AS ever_succeeded
  FROM ingestion_log)
SELECT scene AS product_name, status AS latest_status, error_message AS latest_error,
       ingestion_started_at AS last_started_at, log_rows, ever_succeeded FROM r WHERE rn = 1
"""

RETRY_BACKLOG_SQL = f"""
WITH r AS (
  SELECT *, {_SCENE} AS scene,
         row_number() OVER (PARTITION BY {_SCENE} ORDER BY ingestion_started_at DESC,
           CASE status WHEN 'failed_permanent' THEN 2 WHEN 'failed_retryable' THEN 1 ELSE 0 END DESC) AS rn
  FROM ingestion_log),
g AS (SELECT scene, count(*) AS failures, max(ingestion_started_at) AS last_started_at,
             count(*) FILTER (WHERE status = 'success') AS ok,
             list_sort(list_distinct(list(aoi_id) FILTER (WHERE aoi_id IS NOT NULL))) AS aoi_ids
      FROM r GROUP BY scene)
SELECT g.scene AS product_name, failures, last_started_at, coalesce(aoi_ids, []) AS aoi_ids
FROM g JOIN r ON r.scene = g.scene AND r.rn = 1
WHERE g.ok = 0 AND r.status = 'failed_retryable'
"""

FAILURE_REASONS_SQL = f"""
SELECT status,
  CASE WHEN starts_with(error_message, 'Product not found') THEN 'Product not found'
       WHEN starts_with(error_message, 'Unable to extract tile_id') THEN 'Unable to extract tile_id'
       WHEN starts_with(error_message, 'Size mismatch') THEN 'Size mismatch'
       WHEN starts_with(error_message, 'Checksum mismatch') THEN 'Checksum mismatch'
       WHEN starts_with(error_message, 'OData query') THEN 'OData query'
       WHEN starts_with(error_message, 'Download') THEN 'Download'
       WHEN starts_with(error_message, 'unexpected') THEN 'unexpected'
       ELSE 'other' END AS reason,
  count(*) AS n_rows, count(DISTINCT {_SCENE}) AS n_scenes
FROM ingestion_log WHERE status IS DISTINCT FROM 'success' GROUP BY ALL
"""

RUN_SUMMARY_SQL = """
SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status = 'failed_permanent') AS permanent,
       count(*) FILTER (WHERE status = 'failed_retryable') AS retryable,
       min(ingestion_started_at) AS first_started, max(ingestion_completed_at) AS last_completed,
       avg(epoch_us(ingestion_completed_at) - epoch_us(ingestion_started_at)) / 1e6 AS mean_seconds
FROM ingestion_log GROUP BY run_id
"""

STORAGE_USAGE_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY {_SCENE} ORDER BY ingestion_started_at DESC,
                                file_size_bytes DESC NULLS LAST) AS rn
  FROM ingestion_log WHERE status = 'success')
SELECT tile_id, replace(acquisition_date[1:7], '_', '-') AS month, count(*) AS scenes,
       CAST(sum(coalesce(file_size_bytes, 0)) AS BIGINT) AS bytes
FROM r WHERE rn = 1 GROUP BY ALL
"""

_MD5 = """CASE WHEN len(list_filter(checksums, lambda c: upper(c.algorithm) = 'MD5')) > 0
  THEN coalesce(lower(list_filter(checksums, lambda c: upper(c.algorithm) = 'MD5')[1].value), '') END"""

RESOLVE_PRODUCTS_SQL = f"""
WITH s AS (SELECT DISTINCT replace(id, '.SAFE', '') AS product_name FROM stac_items),
r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY product_id) AS rn,
             count(*) OVER (PARTITION BY name) AS entries FROM odata_products)
SELECT s.product_name, r.product_id, r.content_length, {_MD5} AS expected_md5,
       coalesce(r.entries, 0) AS entries
FROM s LEFT JOIN r ON r.name = s.product_name || '.SAFE' AND r.rn = 1
"""

VERIFY_ARCHIVES_SQL = f"""
WITH j AS (
  SELECT o.product_id, o.name, o.content_length, {_MD5} AS expected_md5,
         CAST(octet_length(a.payload) AS BIGINT) AS actual_bytes, md5(a.payload) AS actual_md5,
         a.product_id IS NOT NULL AS has_object
  FROM odata_products o LEFT JOIN archives a ON a.product_id = o.product_id),
v AS (
  SELECT *, CASE WHEN NOT has_object THEN 'missing'
                 WHEN content_length IS NOT NULL AND content_length <> actual_bytes THEN 'size_mismatch'
                 WHEN expected_md5 IS NOT NULL AND expected_md5 <> actual_md5 THEN 'checksum_mismatch'
                 ELSE 'pass' END AS verdict FROM j)
SELECT product_id, name, actual_bytes, actual_md5, expected_md5, verdict,
       verdict IN ('pass', 'checksum_mismatch') AND expected_md5 IS NOT NULL AS md5_checked
FROM v
"""

REGISTRY_DUPLICATES_SQL = """
SELECT name, count(*) AS n_entries, list_sort(list(product_id)) AS product_ids, min(product_id) AS chosen,
       count(DISTINCT content_length) > 1 AS lengths_differ
FROM odata_products GROUP BY name HAVING count(*) >= 2
"""

RETRY_OUTCOME_SQL = """
SELECT product_id, CAST(least(transient_failures + 1, 3) AS INTEGER) AS attempts,
       CAST(5 * (pow(2, least(transient_failures + 1, 3) - 1) - 1) AS INTEGER) AS total_wait_s,
       CASE WHEN transient_failures >= 3 THEN 'failed_retryable' ELSE 'success' END AS status,
       CAST(CASE WHEN transient_failures >= 3 THEN failure_status END AS INTEGER) AS last_http_status
FROM archives
"""


def repeat_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes that were downloaded more than once, with the bytes wasted."""
    return logs.repeat_downloads(Tables(spark, data_dir).ingestion_log)


REPEAT_DOWNLOADS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ingestion_log WHERE status = 'success'),
s AS (SELECT replace(product_name, '.SAFE', '') AS scene, *, row_number() OVER (
        PARTITION BY replace(product_name, '.SAFE', '') ORDER BY ingestion_completed_at, coalesce(file_size_bytes, 0)) AS k FROM d)
SELECT scene AS product_name, count(*) AS n_downloads, CAST(sum(CASE WHEN k > 1 THEN coalesce(file_size_bytes, 0) ELSE 0 END) AS BIGINT) AS wasted_bytes,
       count(DISTINCT aoi_id) AS n_areas, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT product_name LIKE '%.SAFE%') > 1 AS mixed_names, min(ingestion_completed_at) AS first_completed, max(ingestion_completed_at) AS last_completed
FROM s GROUP BY scene HAVING count(*) > 1
"""
