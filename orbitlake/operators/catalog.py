"""Scene catalogue operators: item normalisation, area search, indexing and work lists.

The catalogue holds one row per (area of interest, scene). A scene is a catalogue
item whose id has every '.SAFE' removed; among the item copies that match an area,
the earliest harvested copy wins (ties: smallest raw id, then smallest properties text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.functions import geo, items as itemf, names, times
from orbitlake.operators.joins import box_join

DEFAULT_MAX_CLOUD = 90.0
DEFAULT_COLLECTION = "sentinel-2-l2a"

CATALOGUE_COLUMNS = ["aoi_id", "id", "collection", "bbox", "acquisition_time", "cloud_cover",
                     "harvested_at"]


def parse_items(items: DataFrame) -> DataFrame:
    """Raw items plus scene_id, acquisition_time, cloud_cover and property_tile, one JSON parse each."""
    props = itemf.promoted(F.col("properties"))
    return items.withColumn("_props", props).select(
        *items.columns,
        names.strip_safe(F.col("id")).alias("scene_id"),
        itemf.acquisition_time(F.col("_props")).alias("acquisition_time"),
        itemf.cloud_cover(F.col("_props")).alias("cloud_cover"),
        F.col("_props")["s2:mgrs_tile"].alias("property_tile"),
    )


def normalize_items(items: DataFrame) -> DataFrame:
    """One row per item row under the fixed catalogue schema, with typed promotions.

    bbox NULL becomes an empty array; properties become a string map; assets become a
    map of (href, type, title, roles). Nothing fails the load.
    """
    parsed = parse_items(items)
    return parsed.select(
        "id", "type", "stac_version", "collection",
        F.coalesce(F.col("bbox"), F.array().cast("array<double>")).alias("bbox"),
        "geometry",
        itemf.properties_map(F.col("properties")).alias("properties"),
        itemf.assets_map(F.col("assets")).alias("assets"),
        "acquisition_time", "cloud_cover", "harvested_at",
    )


def copy_order(harvested_at: Column, raw_id: Column, properties: Column) -> Column:
    """Sort key choosing the winning copy: earliest harvest, smallest raw id, smallest properties."""
    return F.struct(
        harvested_at.isNull(), harvested_at, raw_id.isNull(), raw_id,
        properties.isNull(), properties,
    )


def _area_columns(areas: DataFrame) -> DataFrame:
    """Area rows with a proper box, and their date range as UTC calendar dates."""
    return areas.filter(geo.box_is_proper(F.col("bbox"))).select(
        "aoi_id", F.col("bbox").alias("aoi_bbox"), "start_date", "end_date",
        F.col("collection").alias("aoi_collection"), "max_cloud_pct", "polygon",
    )


def _date_match(day: Column, start: Column, end: Column) -> Column:
    """start 00:00 <= t < end + 1 day, UTC, expressed on the UTC calendar date of t."""
    return (day >= start) & (end.isNull() | (day <= end))


def match_items(parsed: DataFrame, areas: DataFrame, collection: str | None = None) -> DataFrame:
    """Item copies joined to every area they match (box meets, date in range, collection).

    With ``collection`` given, items of that collection match every area; otherwise an
    item must share the area's own collection. Items without box or time match nothing.
    """
    cand = parsed.filter(F.col("bbox").isNotNull() & F.col("acquisition_time").isNotNull())
    if collection is not None:
        cand = cand.filter(F.col("collection") == F.lit(collection))
    cand = cand.withColumn("_day", times.utc_date(F.col("acquisition_time")))
    a = _area_columns(areas)

    def cond(l, r):
        return (F.size(l["bbox"]) == 4) & geo.boxes_meet(l["bbox"], r["aoi_bbox"]) \
            & _date_match(l["_day"], r["start_date"], r["end_date"])

    equi = None if collection is not None else [("collection", "aoi_collection")]
    return box_join(cand, a, "bbox", "aoi_bbox", cond, equi=equi).drop("_day")


def catalogue_rows(parsed: DataFrame, areas: DataFrame) -> DataFrame:
    """The catalogue: one row per matching (aoi_id, scene), from the winning copy.

    Keeps the area's cloud limit, box and polygon for the selection operators.
    Aggregation is partial on the map side (min_by), so repeated copies never shuffle whole.
    """
    matched = match_items(parsed, areas)
    payload = F.struct(
        F.col("collection"), F.col("bbox"), F.col("acquisition_time"), F.col("cloud_cover"),
        F.col("harvested_at"), F.col("id").alias("raw_id"), F.col("properties"),
        F.col("property_tile"),
    )
    win = (matched.groupBy("aoi_id", F.col("scene_id").alias("id"))
           .agg(F.min_by(payload, copy_order(F.col("harvested_at"), F.col("id"),
                                             F.col("properties"))).alias("w"),
                F.first("max_cloud_pct").alias("max_cloud_pct"),
                F.first("aoi_bbox").alias("aoi_bbox"),
                F.first("polygon").alias("polygon")))
    return win.select("aoi_id", "id", "w.*", "max_cloud_pct", "aoi_bbox", "polygon")


def catalogue(parsed: DataFrame, areas: DataFrame) -> DataFrame:
    """Catalogue rows with the catalogue's public columns."""
    return catalogue_rows(parsed, areas).select(*CATALOGUE_COLUMNS)


def cloud_limit(max_cloud_pct: Column, default: float = DEFAULT_MAX_CLOUD) -> Column:
    return F.coalesce(max_cloud_pct, F.lit(float(default)))


def filter_aoi_cloud(rows: DataFrame, default_max: float = DEFAULT_MAX_CLOUD) -> DataFrame:
    """Catalogue rows whose cloud cover is within their area's limit (inclusive; NULL dropped)."""
    return rows.filter(F.col("cloud_cover") <= cloud_limit(F.col("max_cloud_pct"), default_max))


def ingested_set(log: DataFrame) -> DataFrame:
    """Distinct scene names with a 'success' log row, '.SAFE' removed, any area or run."""
    return (log.filter(F.col("status") == F.lit("success"))
            .select(names.strip_safe(F.col("product_name")).alias("id"))
            .distinct())


def pending_scenes(rows: DataFrame, log: DataFrame, default_max: float = DEFAULT_MAX_CLOUD) -> DataFrame:
    """Catalogue rows within the cloud limit whose scene was never fetched successfully."""
    within = filter_aoi_cloud(rows, default_max)
    done = ingested_set(log)
    return within.join(done, "id", "left_anti")


def catalog_search(parsed: DataFrame, areas: DataFrame,
                   collection: str = DEFAULT_COLLECTION) -> DataFrame:
    """Distinct (aoi_id, raw id) of items of ``collection`` meeting each area; n_copies item rows."""
    matched = match_items(parsed, areas, collection=collection)
    return matched.groupBy("aoi_id", "id").agg(F.count(F.lit(1)).alias("n_copies"))


def areas_without_match(areas: DataFrame, found: DataFrame) -> DataFrame:
    """Area ids for which a search found nothing (each is an error for the caller to report)."""
    return areas.select("aoi_id").join(found.select("aoi_id").distinct(), "aoi_id", "left_anti")


def new_pairs(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidate catalogue rows whose (aoi_id, id) is not yet in ``existing``."""
    return candidates.join(existing.select("aoi_id", "id"), ["aoi_id", "id"], "left_anti")
