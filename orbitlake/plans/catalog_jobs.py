"""Catalogue jobs over the harvested items, the areas of interest and the ingestion log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake.operators import catalog, selection

log = logging.getLogger(__name__)
from orbitlake.sources.tables import Tables


def _catalogue_rows(t: Tables) -> DataFrame:
    return catalog.catalogue_rows(catalog.parse_items(t.stac_items), t.search_areas)


def pending_scenes(spark: SparkSession, data_dir: str, default_max_cloud: float = 90.0) -> DataFrame:
    """Work list: per area, catalogued scenes within the cloud limit never fetched successfully."""
    t = Tables(spark, data_dir)
    rows = catalog.pending_scenes(_catalogue_rows(t), t.ingestion_log, default_max_cloud)
    return rows.select("aoi_id", F.col("id").alias("product_name"), "acquisition_time", "cloud_cover")


def filter_aoi_cloud(spark: SparkSession, data_dir: str, default_max_cloud: float = 90.0) -> DataFrame:
    """Catalogued scenes of each area whose cloud cover is within that area's limit."""
    t = Tables(spark, data_dir)
    rows = catalog.filter_aoi_cloud(_catalogue_rows(t), default_max_cloud)
    return rows.select("aoi_id", "id", "acquisition_time", "cloud_cover")


def ingested_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes ever fetched successfully, across all areas and runs."""
    return catalog.ingested_set(Tables(spark, data_dir).ingestion_log)


def normalize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw items under the fixed schema with typed acquisition time and cloud cover."""
    return catalog.normalize_items(Tables(spark, data_dir).stac_items)


def catalog_search(spark: SparkSession, data_dir: str,
                   collection: str = catalog.DEFAULT_COLLECTION, report_missing: bool = True) -> DataFrame:
    """Per area, distinct raw item ids of ``collection`` whose box meets the area in its dates.

    Every area the search finds nothing for is reported as an error in the job log; the
    other areas' results are still returned.
    """
    t = Tables(spark, data_dir)
    found = catalog.catalog_search(catalog.parse_items(t.stac_items), t.search_areas, collection)
    if report_missing:
        found = found.persist()
        for row in catalog.areas_without_match(t.search_areas, found).collect():
            log.error("catalogue search found no %s item for area %s", collection, row["aoi_id"])
    return found


def catalog_preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` catalogue rows ordered by id, then aoi_id."""
    rows = _catalogue_rows(Tables(spark, data_dir))
    return rows.select("aoi_id", "id", "acquisition_time", "cloud_cover").orderBy("id", "aoi_id").limit(n)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The catalogue as common table expressions: items matched to areas by collection, touching
# boxes and inclusive UTC dates, one row per (aoi_id, scene) from the earliest harvested copy.
CATALOGUE_CTE_SQL = r"""
items_parsed AS (
  SELECT i.*, replace(i.id, '.SAFE', '') AS scene_id,
         TRY_CAST(CASE WHEN json_valid(i.properties) THEN json_extract_string(i.properties, '$.datetime') END AS TIMESTAMPTZ) AS acquisition_time,
         CASE WHEN json_valid(i.properties) THEN trim(json_extract_string(i.properties, '$."eo:cloud_cover"')) END AS cc_text
  FROM stac_items i),
items_typed AS (
  SELECT *, CASE WHEN regexp_full_match(cc_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(cc_text AS DOUBLE) END AS cloud_cover
  FROM items_parsed),
areas_ok AS (
  SELECT * FROM search_areas WHERE len(bbox) = 4 AND bbox[1] <= bbox[3] AND bbox[2] <= bbox[4]),
matched AS (
  SELECT a.aoi_id, a.max_cloud_pct, a.bbox AS aoi_bbox, a.polygon, t.*
  FROM items_typed t JOIN areas_ok a ON t.collection = a.collection
   AND t.bbox IS NOT NULL AND len(t.bbox) = 4 AND t.acquisition_time IS NOT NULL
   AND t.bbox[1] <= a.bbox[3] AND a.bbox[1] <= t.bbox[3] AND t.bbox[2] <= a.bbox[4] AND a.bbox[2] <= t.bbox[4]
   AND CAST(timezone('UTC', t.acquisition_time) AS DATE) >= a.start_date
   AND (a.end_date IS NULL OR CAST(timezone('UTC', t.acquisition_time) AS DATE) <= a.end_date)),
cat AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY aoi_id, scene_id
                                 ORDER BY harvested_at, id, properties NULLS LAST) AS rn
    FROM matched) WHERE rn = 1),
succeeded AS (
  SELECT DISTINCT replace(product_name, '.SAFE', '') AS name FROM ingestion_log WHERE status = 'success')
"""

PENDING_SCENES_SQL = "WITH " + CATALOGUE_CTE_SQL + """
SELECT aoi_id, scene_id AS product_name, acquisition_time, cloud_cover FROM cat
WHERE cloud_cover <= coalesce(max_cloud_pct, 90)
  AND NOT EXISTS (SELECT 1 FROM succeeded s WHERE s.name = cat.scene_id)
"""

FILTER_AOI_CLOUD_SQL = "WITH " + CATALOGUE_CTE_SQL + """
SELECT aoi_id, scene_id AS id, acquisition_time, cloud_cover FROM cat
WHERE cloud_cover <= coalesce(max_cloud_pct, 90)
"""

INGESTED_SET_SQL = """
SELECT DISTINCT replace(product_name, '.SAFE', '') AS id FROM ingestion_log WHERE status = 'success'
"""

CATALOG_SEARCH_SQL = "WITH " + CATALOGUE_CTE_SQL.replace(
    "ON t.collection = a.collection", "ON t.collection = 'sentinel-2-l2a'") + """
SELECT aoi_id, id, count(*) AS n_copies FROM matched GROUP BY aoi_id, id
"""

CATALOG_PREVIEW_SQL = "WITH " + CATALOGUE_CTE_SQL + """
SELECT aoi_id, scene_id AS id, acquisition_time, cloud_cover FROM cat ORDER BY id, aoi_id LIMIT 3
"""


# ---------------------------------------------------------------- catalogue reports

def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: log rows, catalogue rows, fetched scenes and pending work."""
    t = Tables(spark, data_dir)
    return selection.row_counts(t.ingestion_log, _catalogue_rows(t))


def aoi_scene_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: catalogued, within cloud limit, pending and fetched scene counts."""
    t = Tables(spark, data_dir)
    return selection.aoi_scene_inventory(t.search_areas, _catalogue_rows(t), t.ingestion_log)


def monthly_revisit(spark: SparkSession, data_dir: str, clear_max: float = 20.0) -> DataFrame:
    """Per area and month: acquisition days, scenes and clear scenes."""
    return selection.monthly_revisit(_catalogue_rows(Tables(spark, data_dir)), clear_max)


def acquisition_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the longest stretch without acquisitions."""
    return selection.acquisition_gaps(_catalogue_rows(Tables(spark, data_dir)))


def mosaic_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and day, how much of the area that day's scenes cover together."""
    return selection.mosaic_days(_catalogue_rows(Tables(spark, data_dir)))


def approx_tiles_per_aoi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tiles contributing scenes to each area."""
    return selection.approx_tiles_per_aoi(_catalogue_rows(Tables(spark, data_dir)))


def approx_cloud_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of cloud cover per area."""
    return selection.approx_cloud_quantiles(_catalogue_rows(Tables(spark, data_dir)))


def dedup_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scene per area, tile and acquisition day."""
    return selection.dedup_overlaps(_catalogue_rows(Tables(spark, data_dir)))


DEFAULT_MIN_COVERAGE = 0.5


def aoi_coverage(spark: SparkSession, data_dir: str, min_ratio: float = DEFAULT_MIN_COVERAGE) -> DataFrame:
    """Catalogue rows whose footprint box covers at least ``min_ratio`` of the area's shape."""
    return selection.aoi_coverage(_catalogue_rows(Tables(spark, data_dir)), min_ratio)


def scene_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-area, same-day scene pairs with overlapping footprints."""
    return selection.scene_overlap_pairs(_catalogue_rows(Tables(spark, data_dir)))


def silver_pending(spark: SparkSession, data_dir: str, config_hash: str | None = None) -> DataFrame:
    """Fetched scenes per area not yet processed successfully under ``config_hash``.

    Without a hash, the configuration of the most recent processing run is current.
    """
    t = Tables(spark, data_dir)
    runs = t.silver_runs
    current = config_hash if config_hash is not None else \
        runs.orderBy(F.col("processed_at").desc(), F.col("config_hash").desc()).limit(1)
    return selection.silver_pending(_catalogue_rows(t), t.ingestion_log, runs, current)


def skip_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-limit catalogue rows whose archive is not yet in storage.

    The storage listing is the set of paths logged by successful fetches.
    """
    t = Tables(spark, data_dir)
    stored = t.ingestion_log.filter(F.col("status") == "success").select(F.col("storage_path").alias("path"))
    return selection.skip_stored(_catalogue_rows(t), stored)


ROW_COUNTS_SQL = "WITH " + CATALOGUE_CTE_SQL + """
SELECT (SELECT count(*) FROM ingestion_log) AS log_rows,
       (SELECT count(*) FROM cat) AS catalog_rows,
       (SELECT count(*) FROM succeeded) AS fetched_scenes,
       (SELECT count(*) FROM cat WHERE cloud_cover <= coalesce(max_cloud_pct, 90)
          AND scene_id NOT IN (SELECT name FROM succeeded)) AS pending_rows
"""

AOI_SCENE_INVENTORY_SQL = "WITH " + CATALOGUE_CTE_SQL + """,
per AS (
  SELECT aoi_id, count(*) AS catalog_rows,
         count(*) FILTER (WHERE cloud_cover <= coalesce(max_cloud_pct, 90)) AS within_cloud,
         count(*) FILTER (WHERE cloud_cover <= coalesce(max_cloud_pct, 90)
                          AND scene_id NOT IN (SELECT name FROM succeeded)) AS pending
  FROM cat GROUP BY aoi_id)
SELECT a.aoi_id, coalesce(catalog_rows, 0) AS catalog_rows, coalesce(within_cloud, 0) AS within_cloud,
       coalesce(pending, 0) AS pending, coalesce(within_cloud, 0) - coalesce(pending, 0) AS fetched
FROM search_areas a LEFT JOIN per USING (aoi_id)
"""

MONTHLY_REVISIT_SQL = "WITH " + CATALOGUE_CTE_SQL + """
SELECT aoi_id, strftime(CAST(timezone('UTC', acquisition_time) AS DATE), '%Y-%m') AS month,
       count(DISTINCT CAST(timezone('UTC', acquisition_time) AS DATE)) AS days, count(*) AS scenes,
       count(*) FILTER (WHERE cloud_cover <= 20) AS clear
FROM cat GROUP BY ALL
"""

ACQUISITION_GAPS_SQL = "WITH " + CATALOGUE_CTE_SQL + """,
d AS (SELECT DISTINCT aoi_id, CAST(timezone('UTC', acquisition_time) AS DATE) AS day FROM cat),
g AS (SELECT aoi_id, day, lag(day) OVER (PARTITION BY aoi_id ORDER BY day) AS prev FROM d),
r AS (SELECT aoi_id, CAST(day - prev AS INTEGER) AS gap, prev,
             row_number() OVER (PARTITION BY aoi_id ORDER BY day - prev DESC, prev) AS rn
      FROM g WHERE prev IS NOT NULL)
SELECT r.aoi_id, (SELECT count(*) FROM d WHERE d.aoi_id = r.aoi_id) AS n_days,
       r.gap AS max_gap_days, r.prev AS gap_start
FROM r WHERE rn = 1
"""

DEDUP_OVERLAPS_SQL = "WITH " + CATALOGUE_CTE_SQL + """,
t AS (SELECT *, list_filter(string_split(scene_id, '_'), lambda x: x LIKE 'T%' AND length(x) = 6)[1] AS tile_id,
             CAST(timezone('UTC', acquisition_time) AS DATE) AS acquisition_day FROM cat),
r AS (SELECT *, row_number() OVER (PARTITION BY aoi_id, tile_id, acquisition_day
                                   ORDER BY cloud_cover NULLS LAST, acquisition_time DESC, scene_id) AS rn,
             count(*) OVER (PARTITION BY aoi_id, tile_id, acquisition_day) AS n_candidates
      FROM t WHERE tile_id IS NOT NULL)
SELECT aoi_id, tile_id, acquisition_day, scene_id AS id, cloud_cover, n_candidates FROM r WHERE rn = 1
"""

SCENE_OVERLAP_PAIRS_SQL = "WITH " + CATALOGUE_CTE_SQL + """,
d AS (SELECT aoi_id, scene_id, bbox, CAST(timezone('UTC', acquisition_time) AS DATE) AS day FROM cat)
SELECT a.aoi_id, a.scene_id AS id_a, b.scene_id AS id_b, a.day AS acquisition_day,
       (least(a.bbox[3], b.bbox[3]) - greatest(a.bbox[1], b.bbox[1]))
     * (least(a.bbox[4], b.bbox[4]) - greatest(a.bbox[2], b.bbox[2])) AS overlap_deg2
FROM d a JOIN d b ON a.aoi_id = b.aoi_id AND a.day = b.day AND a.scene_id < b.scene_id
WHERE least(a.bbox[3], b.bbox[3]) > greatest(a.bbox[1], b.bbox[1])
  AND least(a.bbox[4], b.bbox[4]) > greatest(a.bbox[2], b.bbox[2])
"""

SILVER_PENDING_SQL = "WITH " + CATALOGUE_CTE_SQL + """,
cur AS (SELECT config_hash FROM silver_runs ORDER BY processed_at DESC, config_hash DESC LIMIT 1)
SELECT aoi_id, scene_id AS product_name FROM cat
WHERE scene_id IN (SELECT name FROM succeeded)
  AND NOT EXISTS (SELECT 1 FROM silver_runs s WHERE s.product_name = cat.scene_id AND s.aoi_id = cat.aoi_id
                  AND s.status = 'success' AND s.config_hash = (SELECT config_hash FROM cur))
"""

SKIP_STORED_SQL = "WITH " + CATALOGUE_CTE_SQL + """,
e AS (SELECT aoi_id, scene_id AS product_name,
             '/mnt/raw/optical_l2/' || list_filter(string_split(scene_id, '_'), lambda x: x LIKE 'T%' AND length(x) = 6)[1]
             || '/' || strftime(timezone('UTC', acquisition_time), '%Y_%m_%d') || '/' || scene_id || '/' || scene_id || '.zip'
             AS expected_path
      FROM cat WHERE cloud_cover <= coalesce(max_cloud_pct, 90))
SELECT * FROM e WHERE expected_path IS NULL
   OR expected_path NOT IN (SELECT storage_path FROM ingestion_log WHERE status = 'success' AND storage_path IS NOT NULL)
"""
