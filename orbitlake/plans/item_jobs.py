"""Per-scene reports over the harvested items, plus the area-of-interest geometry helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitlake.operators import catalog, scenes
from orbitlake.sources.tables import Tables


def _parsed(spark, data_dir):
    return catalog.parse_items(Tables(spark, data_dir).stac_items)


def asset_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset names each scene offers."""
    return scenes.asset_keys(Tables(spark, data_dir).stac_items)


def band_hrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud cover and the red, NIR, SWIR and classification links of each scene."""
    return scenes.band_hrefs(_parsed(spark, data_dir))


def product_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile token of each raw item id checked against its tile property."""
    return scenes.product_tiles(_parsed(spark, data_dir))


def storage_paths(spark: SparkSession, data_dir: str, root: str = "/mnt/raw/optical_l2") -> DataFrame:
    """Storage directory, archive and sidecar path of each scene."""
    return scenes.storage_paths(_parsed(spark, data_dir), root)


def tile_cloud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud cover summary per grid tile."""
    return scenes.tile_cloud_stats(_parsed(spark, data_dir))


def cloud_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Scenes per cloud-cover bin."""
    return scenes.cloud_histogram(_parsed(spark, data_dir), bins)


def late_items(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Scenes first harvested more than ``days`` after acquisition."""
    return scenes.late_items(_parsed(spark, data_dir), days)


def item_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes whose harvested copies disagree on cloud cover."""
    return scenes.item_revisions(_parsed(spark, data_dir))


def select_bands(spark: SparkSession, data_dir: str, bands=scenes.DEFAULT_BANDS) -> DataFrame:
    """Finest available resolution and link of each configured band and SCL per scene."""
    return scenes.select_bands(_parsed(spark, data_dir), bands)


def collection_filter(spark: SparkSession, data_dir: str, word: str = "sentinel-2") -> DataFrame:
    """Collections whose id contains ``word``, ignoring case."""
    return scenes.collection_filter(Tables(spark, data_dir).eo_collections, word)


def padded_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded map extent [west, east, south, north] around each area's box."""
    return scenes.padded_extent(Tables(spark, data_dir).search_areas)


def bbox_ring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed five-point ring of each area's box."""
    return scenes.bbox_ring(Tables(spark, data_dir).search_areas)


# ---------------------------------------------------------------- reference SQL (DuckDB)
ITEMS_CTE_SQL = r"""
items_parsed AS (
  SELECT i.*, replace(i.id, '.SAFE', '') AS scene_id,
         TRY_CAST(CASE WHEN json_valid(i.properties) THEN json_extract_string(i.properties, '$.datetime') END AS TIMESTAMPTZ) AS acquisition_time,
         CASE WHEN json_valid(i.properties) THEN trim(json_extract_string(i.properties, '$."eo:cloud_cover"')) END AS cc_text,
         CASE WHEN json_valid(i.properties) THEN json_extract_string(i.properties, '$."s2:mgrs_tile"') END AS property_tile
  FROM stac_items i),
items_typed AS (
  SELECT *, CASE WHEN regexp_full_match(cc_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(cc_text AS DOUBLE) END AS cloud_cover
  FROM items_parsed),
win AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY scene_id ORDER BY harvested_at, id, properties NULLS LAST) AS rn
    FROM items_typed) WHERE rn = 1)
"""

_TILE = "list_filter(string_split(scene_id, '_'), lambda x: x LIKE 'T%' AND length(x) = 6)[1]"

ASSET_KEYS_SQL = """
WITH k AS (SELECT replace(id, '.SAFE', '') AS id, unnest(coalesce(assets, [])).key AS key FROM stac_items),
ids AS (SELECT DISTINCT replace(id, '.SAFE', '') AS id FROM stac_items),
g AS (SELECT id, list_sort(list(DISTINCT key) FILTER (WHERE key IS NOT NULL)) AS ks FROM k GROUP BY id)
SELECT ids.id, coalesce(g.ks, []) AS asset_keys, CAST(len(coalesce(g.ks, [])) AS INTEGER) AS n_assets
FROM ids LEFT JOIN g USING (id)
"""

BAND_HREFS_SQL = "WITH " + ITEMS_CTE_SQL + """
SELECT scene_id AS id, cloud_cover,
  list_filter(assets, lambda a: a.key = 'B04_10m')[1].href AS b04,
  list_filter(assets, lambda a: a.key = 'B08_10m')[1].href AS b08,
  list_filter(assets, lambda a: a.key = 'B11_20m')[1].href AS b11,
  list_filter(assets, lambda a: a.key = 'B12_20m')[1].href AS b12,
  list_filter(assets, lambda a: a.key = 'SCL_20m')[1].href AS scl
FROM win
"""

PRODUCT_TILES_SQL = "WITH " + ITEMS_CTE_SQL + f""",
r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY harvested_at,
        properties NULLS LAST) AS rn FROM items_typed) WHERE rn = 1)
SELECT id, {_TILE} AS tile_id, property_tile, {_TILE} = 'T' || property_tile AS agrees FROM r
"""

STORAGE_PATHS_SQL = "WITH " + ITEMS_CTE_SQL + f""",
p AS (SELECT scene_id AS name, {_TILE} AS tile_id, strftime(timezone('UTC', acquisition_time), '%Y_%m_%d') AS acquisition_date FROM win)
SELECT name, tile_id, acquisition_date,
  '/mnt/raw/optical_l2/' || tile_id || '/' || acquisition_date || '/' || name AS directory,
  '/mnt/raw/optical_l2/' || tile_id || '/' || acquisition_date || '/' || name || '/' || name || '.zip' AS archive_path,
  '/mnt/raw/optical_l2/' || tile_id || '/' || acquisition_date || '/' || name || '/metadata.json' AS sidecar_path
FROM p
"""

TILE_CLOUD_STATS_SQL = "WITH " + ITEMS_CTE_SQL + f"""
SELECT {_TILE} AS tile_id, count(*) AS scenes, count(cloud_cover) AS with_cloud, avg(cloud_cover) AS mean_cloud,
       count(*) FILTER (WHERE cloud_cover <= 10) AS clear
FROM win WHERE {_TILE} IS NOT NULL GROUP BY ALL
"""

CLOUD_HISTOGRAM_SQL = "WITH " + ITEMS_CTE_SQL + """,
b AS (SELECT CASE WHEN cloud_cover BETWEEN 0 AND 100 THEN CAST(least(floor(cloud_cover * 10 / 100), 9) AS INTEGER) END AS bin FROM win)
SELECT bin, bin * 100.0 / 10 AS lower, bin * 100.0 / 10 + 10.0 AS upper, count(*) AS n_scenes FROM b GROUP BY bin
"""

LATE_ITEMS_SQL = "WITH " + ITEMS_CTE_SQL + """,
r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY scene_id ORDER BY harvested_at,
        properties NULLS LAST) AS rn FROM items_typed) WHERE rn = 1),
d AS (SELECT scene_id AS id, acquisition_time, harvested_at AS first_harvested,
             (epoch_us(harvested_at) - epoch_us(acquisition_time)) / 3600e6 AS delay_hours
      FROM r WHERE acquisition_time IS NOT NULL)
SELECT * FROM d WHERE delay_hours > 7 * 24
"""

ITEM_REVISIONS_SQL = "WITH " + ITEMS_CTE_SQL + """,
g AS (SELECT scene_id AS id, count(*) AS n_copies, count(DISTINCT cloud_cover) AS n_values,
             min(cloud_cover) AS min_cloud, max(cloud_cover) AS max_cloud,
             max(harvested_at) AS last_h
      FROM items_typed GROUP BY scene_id),
l AS (SELECT scene_id, max(cloud_cover) AS latest_cloud FROM items_typed i
      WHERE harvested_at = (SELECT last_h FROM g WHERE g.id = i.scene_id) GROUP BY scene_id)
SELECT g.id, n_copies, n_values, min_cloud, max_cloud, l.latest_cloud
FROM g JOIN l ON l.scene_id = g.id WHERE n_values >= 2
"""

SELECT_BANDS_SQL = "WITH " + ITEMS_CTE_SQL + r""",
a AS (SELECT scene_id AS id, unnest(assets) AS a FROM win),
p AS (SELECT id, regexp_extract(a.key, '^(.+)_(\d+)m$', 1) AS band,
             TRY_CAST(regexp_extract(a.key, '^(.+)_(\d+)m$', 2) AS INTEGER) AS res_m, a.href AS href FROM a)
SELECT id, band, min(res_m) AS res_m, arg_min(href, res_m) AS href FROM p
WHERE band IN ('B04', 'B08', 'B11', 'B12', 'SCL') AND res_m IS NOT NULL GROUP BY id, band
"""

COLLECTION_FILTER_SQL = """
SELECT collection_id, title FROM eo_collections WHERE contains(lower(collection_id), 'sentinel-2')
"""

PADDED_EXTENT_SQL = """
SELECT aoi_id, [bbox[1] - greatest(2 * (bbox[3] - bbox[1]), 0.5), bbox[3] + greatest(2 * (bbox[3] - bbox[1]), 0.5),
                bbox[2] - greatest(2 * (bbox[4] - bbox[2]), 0.5), bbox[4] + greatest(2 * (bbox[4] - bbox[2]), 0.5)] AS extent
FROM search_areas
"""

BBOX_RING_SQL = """
SELECT aoi_id, [{'lon': bbox[1], 'lat': bbox[2]}, {'lon': bbox[3], 'lat': bbox[2]}, {'lon': bbox[3], 'lat': bbox[4]},
                {'lon': bbox[1], 'lat': bbox[4]}, {'lon': bbox[1], 'lat': bbox[2]}] AS ring
FROM search_areas
"""
