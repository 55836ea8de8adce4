"""Silver-layer jobs: calibration, grid checks, pixel operators, statistics and quality rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake.operators import catalog, persistence, raster
from orbitlake.plans.catalog_jobs import CATALOGUE_CTE_SQL
from orbitlake.sources.tables import Tables

log = logging.getLogger(__name__)


def product_metadata(spark: SparkSession, data_dir: str, report_unparsable: bool = True) -> DataFrame:
    """Calibration per product and optical band read from each metadata document.

    Products whose document is not well-formed XML give no rows; their number is
    reported in the job log, and ``unparsable_metadata`` lists them.
    """
    xml = Tables(spark, data_dir).product_xml
    if report_unparsable:
        bad = raster.unparsable_documents(xml)
        n = bad.count()
        if n:
            log.error("%d product metadata documents cannot be parsed; unparsable_metadata lists them", n)
    return raster.product_metadata(xml)


def unparsable_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose metadata document cannot be parsed."""
    return raster.unparsable_documents(Tables(spark, data_dir).product_xml)


def validate_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, whether its bands share CRS, origin and a size per resolution."""
    return raster.validate_grids(Tables(spark, data_dir).band_grids)


def reflectance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optical-band blocks as surface reflectance."""
    t = Tables(spark, data_dir)
    return raster.reflectance(t.band_blocks, raster.product_metadata(t.product_xml))


def resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bands on the 10 m grid by nearest neighbour."""
    return raster.resample(Tables(spark, data_dir).band_blocks)


def scl_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid-pixel flags at 10 m from the classification layer."""
    return raster.scl_mask(Tables(spark, data_dir).band_blocks)


def band_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, range, mean and spread of valid DN per product and optical band."""
    return raster.band_statistics(Tables(spark, data_dir).band_blocks)


def scl_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels per classification class and product."""
    return raster.scl_class_distribution(Tables(spark, data_dir).band_blocks)


def approx_dn_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 98th percentile of valid DN per product and optical band."""
    return raster.approx_dn_quantiles(Tables(spark, data_dir).band_blocks)


def ndvi(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDVI per 10 m block."""
    t = Tables(spark, data_dir)
    return raster.ndvi(t.band_blocks, raster.product_metadata(t.product_xml))


def ndvi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NDVI over validly classified pixels per tile and month."""
    t = Tables(spark, data_dir)
    return raster.ndvi_monthly(t.band_blocks, raster.product_metadata(t.product_xml))


def temporal_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pixel quarterly mean reflectance per grid, ignoring masked and missing pixels."""
    t = Tables(spark, data_dir)
    return raster.temporal_composite(t.band_blocks, t.band_grids, t.product_xml)


def baseline_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reflectance differences of the same ground between processing baselines, a check of the calibration."""
    t = Tables(spark, data_dir)
    return raster.baseline_shift(t.band_blocks, t.band_grids, t.product_xml)


def scene_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality row per product."""
    t = Tables(spark, data_dir)
    return raster.scene_qa(t.band_blocks, t.band_grids, t.product_xml)


def qa_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing outcomes and mean valid share per area and status."""
    t = Tables(spark, data_dir)
    rows = catalog.catalogue_rows(catalog.parse_items(t.stac_items), t.search_areas)
    qa = raster.scene_qa(t.band_blocks, t.band_grids, t.product_xml)
    pairs = rows.select("aoi_id", F.col("id").alias("product_name")).join(qa, "product_name")
    return pairs.groupBy("aoi_id", "status").agg(
        F.count(F.lit(1)).alias("n_products"), F.avg("valid_fraction").alias("mean_valid_fraction"))


def aoi_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 m pixel window of each area's box in each catalogued product's grid."""
    t = Tables(spark, data_dir)
    rows = catalog.catalogue_rows(catalog.parse_items(t.stac_items), t.search_areas)
    pairs = rows.select("aoi_id", F.col("id").alias("product_name"), "aoi_bbox")
    return raster.aoi_window(pairs, t.band_grids)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Calibration read with patterns; a document counts as well-formed when it closes its root.
CALIBRATION_CTE_SQL = r"""
docs AS (
  SELECT product_name, xml FROM product_xml WHERE contains(xml, '</n1:Level-2A_User_Product>')),
bands AS (SELECT * FROM (VALUES ('B04', '3'), ('B08', '7'), ('B11', '11'), ('B12', '12')) v(band, band_id)),
cal AS (
  SELECT d.product_name, b.band,
    TRY_CAST(regexp_extract(d.xml, '<BOA_QUANTIFICATION_VALUE[^>]*>\s*([^<]+?)\s*<', 1) AS DOUBLE) AS quantification,
    coalesce(TRY_CAST(regexp_extract(d.xml, '<BOA_ADD_OFFSET band_id="' || b.band_id || '">\s*(-?\d+)\s*<', 1) AS INTEGER), 0) AS add_offset,
    TRY_CAST(regexp_extract(d.xml, '<SPECIAL_VALUE_TEXT>NODATA</SPECIAL_VALUE_TEXT><SPECIAL_VALUE_INDEX>(\d+)<', 1) AS INTEGER) AS nodata,
    TRY_CAST(regexp_extract(d.xml, '<SPECIAL_VALUE_TEXT>SATURATED</SPECIAL_VALUE_TEXT><SPECIAL_VALUE_INDEX>(\d+)<', 1) AS INTEGER) AS saturated,
    nullif(trim(regexp_extract(d.xml, '<PROCESSING_BASELINE>([^<]*)<', 1)), '') AS baseline
  FROM docs d CROSS JOIN bands b),
blk AS (SELECT DISTINCT ON (product_name, band, block_row, block_col) * FROM band_blocks)
"""

PRODUCT_METADATA_SQL = "WITH " + CALIBRATION_CTE_SQL + "SELECT * FROM cal"

VALIDATE_GRIDS_SQL = """
WITH g AS (SELECT product_name, count(DISTINCT band) AS n_bands, count(DISTINCT epsg) AS ne,
                  count(DISTINCT origin_x) AS nx, count(DISTINCT origin_y) AS ny,
                  count(DISTINCT res_m) AS nr, count(DISTINCT (res_m, width, height)) AS ns
           FROM band_grids GROUP BY product_name),
r AS (SELECT *, CASE WHEN ne > 1 THEN 'crs' WHEN nx > 1 OR ny > 1 THEN 'origin' WHEN ns > nr THEN 'size' END AS reason FROM g)
SELECT product_name, n_bands, CASE WHEN reason IS NULL THEN 'ok' ELSE 'failed_permanent' END AS verdict, reason FROM r
"""

REFLECTANCE_SQL = "WITH " + CALIBRATION_CTE_SQL + """
SELECT b.product_name, b.band, b.res_m, b.block_row, b.block_col, b.height, b.width,
  list_transform(b.dn, lambda x: CASE WHEN x = c.nodata OR x = c.saturated THEN NULL
                                 ELSE CAST((x + c.add_offset) / c.quantification AS FLOAT) END) AS reflectance
FROM blk b JOIN cal c USING (product_name, band) WHERE b.dn IS NOT NULL
"""

RESAMPLE_SQL = """
WITH blk AS (SELECT DISTINCT ON (product_name, band, block_row, block_col) * FROM band_blocks)
SELECT product_name, band, res_m, block_row, block_col, height, width, dn FROM blk WHERE res_m = 10
UNION ALL
SELECT product_name, band, 10, block_row, block_col, h2, w2, up FROM (
  SELECT *, height * 2 AS h2, width * 2 AS w2,
    list_transform(range(height * width * 4), lambda k: dn[(k // (width * 2) // 2) * width + (k % (width * 2)) // 2 + 1]) AS up
  FROM blk WHERE res_m = 20 AND dn IS NOT NULL)
"""

SCL_MASK_SQL = """
WITH blk AS (SELECT DISTINCT ON (product_name, band, block_row, block_col) * FROM band_blocks),
u AS (SELECT product_name, block_row, block_col, height AS h, width AS w,
        list_transform(range(height * width * 4),
          lambda k: coalesce(dn[(k // (width * 2) // 2) * width + (k % (width * 2)) // 2 + 1] IN (0, 1, 2, 3, 7, 8, 9, 10, 11), false)) AS invalid
      FROM blk WHERE band = 'SCL' AND dn IS NOT NULL)
SELECT product_name, block_row, block_col, h * 2 AS height, w * 2 AS width, invalid,
       CAST(len(list_filter(invalid, lambda v: v)) AS INTEGER) AS n_invalid FROM u
"""

BAND_STATISTICS_SQL = """
WITH blk AS (SELECT DISTINCT ON (product_name, band, block_row, block_col) * FROM band_blocks
             WHERE band IN ('B04', 'B08', 'B11', 'B12')),
px AS (SELECT product_name, band, unnest(coalesce(dn, [NULL])) AS v FROM blk)
SELECT product_name, band,
  count(*) FILTER (WHERE v NOT IN (0, 65535)) AS n_valid,
  count(*) FILTER (WHERE v = 0) AS n_nodata, count(*) FILTER (WHERE v = 65535) AS n_saturated,
  min(v) FILTER (WHERE v NOT IN (0, 65535)) AS min_dn, max(v) FILTER (WHERE v NOT IN (0, 65535)) AS max_dn,
  avg(v) FILTER (WHERE v NOT IN (0, 65535)) AS mean_dn, stddev_pop(v) FILTER (WHERE v NOT IN (0, 65535)) AS std_dn
FROM px GROUP BY ALL
"""

SCL_CLASS_DISTRIBUTION_SQL = """
WITH blk AS (SELECT DISTINCT ON (product_name, band, block_row, block_col) * FROM band_blocks
             WHERE band = 'SCL' AND res_m = 20),
px AS (SELECT product_name, unnest(dn) AS v FROM blk),
g AS (SELECT product_name, CAST(v AS INTEGER) AS class, count(*) AS n_pixels FROM px WHERE v IS NOT NULL GROUP BY ALL)
SELECT *, n_pixels / sum(n_pixels) OVER (PARTITION BY product_name) AS share FROM g
"""

NDVI_SQL = "WITH " + CALIBRATION_CTE_SQL + """,
r AS (SELECT b.product_name, b.band, b.block_row, b.block_col, b.height, b.width,
        list_transform(b.dn, lambda x: CASE WHEN x = c.nodata OR x = c.saturated THEN NULL
                                       ELSE (x + c.add_offset) / c.quantification END) AS v
      FROM blk b JOIN cal c USING (product_name, band) WHERE b.dn IS NOT NULL)
SELECT a.product_name, a.block_row, a.block_col, a.height, a.width,
  list_transform(range(len(a.v)), lambda k: CASE WHEN a.v[k + 1] + n.v[k + 1] <> 0
     THEN CAST((n.v[k + 1] - a.v[k + 1]) / (a.v[k + 1] + n.v[k + 1]) AS FLOAT) END) AS ndvi
FROM r a JOIN r n ON a.product_name = n.product_name AND a.block_row = n.block_row AND a.block_col = n.block_col
 AND a.band = 'B04' AND n.band = 'B08' AND a.height = n.height AND a.width = n.width
"""

_TILE_OF_PRODUCT = "list_filter(string_split(replace(product_name, '.SAFE', ''), '_'), lambda x: x LIKE 'T%' AND length(x) = 6)[1]"
_SENSING_DATE = r"CAST(strptime(regexp_extract(product_name, '(\d{8})T\d{6}', 1), '%Y%m%d') AS DATE)"
_INVALID = "(0, 1, 2, 3, 7, 8, 9, 10, 11)"


NDVI_MONTHLY_SQL = "WITH " + CALIBRATION_CTE_SQL + f""",
r AS (SELECT b.*, c.add_offset, c.quantification, c.nodata, c.saturated
      FROM blk b JOIN cal c USING (product_name, band) WHERE b.dn IS NOT NULL),
s AS (SELECT product_name, block_row, block_col, width AS sw, dn AS scl FROM blk WHERE band = 'SCL' AND dn IS NOT NULL),
pairs AS (
  SELECT a.product_name, a.width, a.dn AS adn, a.add_offset AS ao, a.quantification AS aq, a.nodata AS an, a.saturated AS asat,
         n.dn AS ndn, n.add_offset AS no_, n.quantification AS nq, n.nodata AS nn, n.saturated AS nsat, s.sw, s.scl
  FROM r a JOIN r n ON a.product_name = n.product_name AND a.block_row = n.block_row AND a.block_col = n.block_col
   AND a.band = 'B04' AND n.band = 'B08' AND a.height = n.height AND a.width = n.width
  JOIN s ON s.product_name = a.product_name AND s.block_row = a.block_row AND s.block_col = a.block_col),
px AS (
  SELECT product_name, k,
    CASE WHEN adn[k + 1] = an OR adn[k + 1] = asat THEN NULL ELSE (adn[k + 1] + ao) / aq END AS red,
    CASE WHEN ndn[k + 1] = nn OR ndn[k + 1] = nsat THEN NULL ELSE (ndn[k + 1] + no_) / nq END AS nir,
    scl[((k // width) // 2) * sw + (k % width) // 2 + 1] AS cls
  FROM (SELECT *, unnest(range(len(adn))) AS k FROM pairs)),
v AS (SELECT product_name, CASE WHEN red + nir <> 0 THEN (nir - red) / (red + nir) END AS ndvi, cls FROM px)
SELECT {_TILE_OF_PRODUCT} AS tile_id, strftime({_SENSING_DATE}, '%Y-%m') AS month,
       count(*) AS n_pixels, avg(ndvi) AS mean_ndvi, count(DISTINCT product_name) AS products
FROM v WHERE ndvi IS NOT NULL AND cls IS NOT NULL AND cls NOT IN {_INVALID}
GROUP BY ALL
"""

_USABLE_CTE_SQL = f""",
vg AS ({VALIDATE_GRIDS_SQL}),
ok AS (SELECT product_name FROM vg WHERE verdict = 'ok' AND product_name IN (SELECT product_name FROM docs)),
g04 AS (SELECT DISTINCT ON (product_name) product_name, epsg, origin_x, origin_y, width, height
        FROM band_grids WHERE band = 'B04')
"""

TEMPORAL_COMPOSITE_SQL = "WITH " + CALIBRATION_CTE_SQL + _USABLE_CTE_SQL + f""",
r AS (SELECT b.*, c.add_offset, c.quantification, c.nodata, c.saturated
      FROM blk b JOIN cal c USING (product_name, band) WHERE b.dn IS NOT NULL AND b.product_name IN (SELECT product_name FROM ok)),
s AS (SELECT product_name, block_row, block_col, width AS sw, dn AS scl FROM blk WHERE band = 'SCL' AND dn IS NOT NULL),
px AS (
  SELECT r.product_name, r.band, r.block_row, r.block_col, k,
    CASE WHEN r.dn[k + 1] = r.nodata OR r.dn[k + 1] = r.saturated THEN NULL
         ELSE (r.dn[k + 1] + r.add_offset) / r.quantification END AS refl,
    CASE WHEN r.band IN ('B04', 'B08') THEN s.scl[((k // r.width) // 2) * s.sw + (k % r.width) // 2 + 1]
         ELSE s.scl[k + 1] END AS cls
  FROM (SELECT *, unnest(range(len(dn))) AS k FROM r) r
  LEFT JOIN s ON s.product_name = r.product_name AND s.block_row = r.block_row AND s.block_col = r.block_col),
u AS (SELECT g.epsg, g.origin_x, g.origin_y, g.width, g.height,
             year({_SENSING_DATE.replace('product_name', 'px.product_name')}) || '-Q' || quarter({_SENSING_DATE.replace('product_name', 'px.product_name')}) AS quarter,
             px.band, px.block_row, px.block_col, px.k,
             CASE WHEN cls IS NOT NULL AND cls NOT IN {_INVALID} THEN refl END AS v
      FROM px JOIN g04 g ON g.product_name = px.product_name),
per AS (SELECT epsg, origin_x, origin_y, width, height, quarter, band, block_row, block_col, k,
               CAST(count(v) AS INTEGER) AS n, CAST(avg(v) AS FLOAT) AS m
        FROM u GROUP BY ALL)
SELECT epsg, origin_x, origin_y, quarter, band, block_row, block_col,
       list(n ORDER BY k) AS n_used, list(m ORDER BY k) AS mean
FROM per GROUP BY epsg, origin_x, origin_y, width, height, quarter, band, block_row, block_col
"""

SCENE_QA_CTE_SQL = CALIBRATION_CTE_SQL + _USABLE_CTE_SQL + f""",
products AS (SELECT DISTINCT product_name FROM band_grids),
meta AS (SELECT product_name,
           nullif(trim(regexp_extract(xml, '<PROCESSING_BASELINE>([^<]*)<', 1)), '') AS baseline FROM docs),
offs AS (SELECT product_name, map_from_entries(list({{'key': band, 'value': add_offset}})) AS offsets FROM cal GROUP BY product_name),
sclpx AS (
  SELECT b.product_name, b.res_m, b.block_row, b.block_col, b.width, k, b.dn[k + 1] AS cls, g.width AS W, g.height AS H
  FROM (SELECT *, unnest(range(len(dn))) AS k FROM blk WHERE band = 'SCL' AND dn IS NOT NULL) b
  JOIN g04 g ON g.product_name = b.product_name),
valid AS (
  SELECT product_name, sum(
    greatest(least(((block_row * (240 // res_m) + k // width) * (res_m // 10)) + res_m // 10, H)
             - (block_row * (240 // res_m) + k // width) * (res_m // 10), 0)
  * greatest(least(((block_col * (240 // res_m) + k % width) * (res_m // 10)) + res_m // 10, W)
             - (block_col * (240 // res_m) + k % width) * (res_m // 10), 0)) AS valid_px
  FROM sclpx WHERE cls IS NOT NULL AND cls NOT IN {_INVALID} GROUP BY product_name),
bstat AS (
  SELECT product_name, band, avg(v) FILTER (WHERE v NOT IN (0, 65535)) AS mean_dn
  FROM (SELECT product_name, band, unnest(dn) AS v FROM blk WHERE band IN ('B04', 'B08', 'B11', 'B12') AND dn IS NOT NULL)
  GROUP BY ALL),
means AS (SELECT s.product_name, map_from_entries(list({{'key': s.band, 'value': (s.mean_dn + c.add_offset) / c.quantification}})) AS bm
          FROM bstat s JOIN cal c USING (product_name, band) GROUP BY s.product_name),
qa AS (
  SELECT p.product_name,
    CASE WHEN vg.verdict = 'ok' AND m.product_name IS NOT NULL THEN 'success' ELSE 'failed_permanent' END AS status,
    (SELECT any_value(res_m) FROM band_grids x WHERE x.product_name = p.product_name AND x.band = 'B04') AS res_m,
    o.offsets, m.baseline,
    CASE WHEN g.width IS NOT NULL THEN coalesce(v.valid_px, 0) / (g.width * g.height) END AS valid_fraction,
    means.bm
  FROM products p LEFT JOIN vg USING (product_name) LEFT JOIN meta m USING (product_name)
  LEFT JOIN offs o USING (product_name) LEFT JOIN g04 g USING (product_name)
  LEFT JOIN valid v USING (product_name) LEFT JOIN means USING (product_name))
"""

SCENE_QA_SQL = "WITH " + SCENE_QA_CTE_SQL + """
SELECT product_name, status, res_m, offsets, baseline, valid_fraction, 1 - valid_fraction AS invalid_fraction,
       CASE WHEN status = 'success' THEN MAP(['B04', 'B08', 'B11', 'B12'], [bm['B04'], bm['B08'], bm['B11'], bm['B12']]) END AS band_means
FROM qa
"""

QA_SUMMARY_SQL = "WITH " + SCENE_QA_CTE_SQL + ",\n" + CATALOGUE_CTE_SQL + """
SELECT c.aoi_id, q.status, count(*) AS n_products, avg(q.valid_fraction) AS mean_valid_fraction
FROM cat c JOIN qa q ON q.product_name = c.scene_id GROUP BY ALL
"""


def _utm_forward_sql(lon: str, lat: str, epsg: str) -> tuple[str, str]:
    """Easting and northing SQL of the UTM projection, with sinh/atanh written via exp/ln."""
    from orbitlake.functions import geo

    e = repr(geo._E)

    def sinh(x):
        return f"((exp({x}) - exp(-({x}))) / 2)"

    def cosh(x):
        return f"((exp({x}) + exp(-({x}))) / 2)"

    def atanh(x):
        return f"(0.5 * ln((1 + ({x})) / (1 - ({x}))))"

    lam = f"(radians({lon}) - radians(({epsg} - CASE WHEN {epsg} >= 32701 THEN 32700 ELSE 32600 END) * 6 - 183))"
    sphi = f"sin(radians({lat}))"
    t = sinh(f"{atanh(sphi)} - {e} * {atanh(f'{e} * {sphi}')}")
    xi_p = f"atan2({t}, cos({lam}))"
    eta_p = atanh(f"sin({lam}) / sqrt(1 + ({t}) * ({t}))")
    xi = xi_p
    eta = eta_p
    for j, a in enumerate(geo._ALPHA, start=1):
        xi += f" + {a!r} * sin({2 * j} * {xi_p}) * {cosh(f'{2 * j} * {eta_p}')}"
        eta += f" + {a!r} * cos({2 * j} * {xi_p}) * {sinh(f'{2 * j} * {eta_p}')}"
    k = repr(geo.UTM_K0 * geo._A_RECT)
    easting = f"(500000.0 + {k} * ({eta}))"
    northing = f"(CASE WHEN {epsg} >= 32701 THEN 10000000.0 ELSE 0.0 END + {k} * ({xi}))"
    return easting, northing


def _aoi_window_sql() -> str:
    corners = {"a": ("aoi_bbox[1]", "aoi_bbox[2]"), "b": ("aoi_bbox[3]", "aoi_bbox[2]"),
               "c": ("aoi_bbox[3]", "aoi_bbox[4]"), "d": ("aoi_bbox[1]", "aoi_bbox[4]")}
    cols = []
    for name, (lon, lat) in corners.items():
        e, n = _utm_forward_sql(lon, lat, "g.epsg")
        cols.append(f"round({e}, 3) AS e_{name}, round({n}, 3) AS n_{name}")
    return "WITH " + CATALOGUE_CTE_SQL + f""",
g04 AS (SELECT DISTINCT ON (product_name) * FROM band_grids WHERE band = 'B04'),
p AS (SELECT c.aoi_id, c.scene_id AS product_name, g.origin_x, g.origin_y, g.width, g.height, {", ".join(cols)}
      FROM cat c JOIN g04 g ON g.product_name = c.scene_id),
w AS (SELECT aoi_id, product_name, width, height,
        CAST(floor((least(e_a, e_b, e_c, e_d) - origin_x) / 10) AS INTEGER) AS col0,
        CAST(floor((greatest(e_a, e_b, e_c, e_d) - origin_x) / 10) AS INTEGER) AS col1,
        CAST(floor((origin_y - greatest(n_a, n_b, n_c, n_d)) / 10) AS INTEGER) AS row0,
        CAST(floor((origin_y - least(n_a, n_b, n_c, n_d)) / 10) AS INTEGER) AS row1 FROM p)
SELECT aoi_id, product_name,
  CASE WHEN col0 >= 0 AND col1 < width AND row0 >= 0 AND row1 < height THEN 'ok' ELSE 'failed_permanent' END AS status,
  row0, col0, row1 - row0 + 1 AS height_px, col1 - col0 + 1 AS width_px
FROM w
"""


AOI_WINDOW_SQL = _aoi_window_sql()


def masked_reflectance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optical reflectance blocks with pixels over invalid classification classes set to NULL."""
    t = Tables(spark, data_dir)
    refl = raster.reflectance(t.band_blocks, raster.product_metadata(t.product_xml))
    return raster.blank_invalid(refl, t.band_blocks)


UNPARSABLE_METADATA_SQL = """
SELECT product_name FROM product_xml WHERE NOT contains(xml, '</n1:Level-2A_User_Product>')
"""


def class_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground pixels per grid by how often they were seen and how often they had each scene class."""
    t = Tables(spark, data_dir)
    return persistence.class_persistence(t.band_blocks, t.band_grids)


CLASS_PERSISTENCE_SQL = """
WITH blk AS (SELECT DISTINCT ON (product_name, block_row, block_col) * FROM band_blocks WHERE band = 'SCL' AND dn IS NOT NULL),
g AS (SELECT DISTINCT product_name, epsg, origin_x, origin_y, width, height FROM band_grids WHERE band = 'SCL'),
px AS (SELECT product_name, block_row, block_col, unnest(dn) AS class, unnest(range(len(dn))) AS k FROM blk),
held AS (SELECT epsg, origin_x, origin_y, width, height, block_row, block_col, k, class, count(*) AS n_held
         FROM px JOIN g USING (product_name) WHERE class <> 0 GROUP BY ALL),
seen AS (SELECT *, sum(n_held) OVER (PARTITION BY epsg, origin_x, origin_y, width, height, block_row, block_col, k) AS n_seen FROM held)
SELECT epsg, origin_x, origin_y, width, height, CAST(class AS INTEGER) AS class, CAST(n_seen AS BIGINT) AS n_seen, n_held, count(*) AS n_pixels
FROM seen GROUP BY ALL
"""
