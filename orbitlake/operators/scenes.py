"""Per-scene reports over the harvested items (a scene is an item id with '.SAFE' removed)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.functions import geo, items as itemf, names, paths, times
from orbitlake.operators.catalog import copy_order


def winning_copies(parsed: DataFrame, *columns: str) -> DataFrame:
    """The ``columns`` of each scene's earliest harvested copy (ties: smallest raw id, then properties).

    Only the named columns are read and shuffled, besides those that order the copies.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    return (parsed.groupBy("scene_id")
            .agg(F.min_by(payload, copy_order(F.col("harvested_at"), F.col("id"), F.col("properties")))
                 .alias("w"))
            .select("scene_id", "w.*"))


def asset_keys(items: DataFrame) -> DataFrame:
    """Per scene, the sorted distinct asset keys over all its copies.

    Keys are exploded and de-duplicated per scene first (partially on the map side), so a
    scene harvested very many times contributes each key once to its group.
    """
    pairs = items.select(names.strip_safe(F.col("id")).alias("id"),
                         F.explode_outer(F.transform("assets", lambda a: a["key"])).alias("key")).distinct()
    g = pairs.groupBy("id").agg(F.array_sort(F.collect_list("key")).alias("asset_keys"))
    return g.select("id", "asset_keys", F.size("asset_keys").cast("int").alias("n_assets"))


# Asset keys of the red, near-infrared, two short-wave infrared and classification links.
BAND_HREF_KEYS = {"b04": "B04_10m", "b08": "B08_10m", "b11": "B11_20m", "b12": "B12_20m",
                  "scl": "SCL_20m"}


def band_hrefs(parsed: DataFrame) -> DataFrame:
    w = winning_copies(parsed, "cloud_cover", "assets")
    return w.select(F.col("scene_id").alias("id"), "cloud_cover",
                    *[itemf.asset_href(F.col("assets"), k).alias(c) for c, k in BAND_HREF_KEYS.items()])


def product_tiles(parsed: DataFrame) -> DataFrame:
    """Per raw id: the tile token of the name against the item's own 's2:mgrs_tile' property."""
    order = F.struct(F.col("harvested_at"), F.col("properties").isNull(), F.col("properties"))
    g = parsed.groupBy("id").agg(F.min_by(F.col("property_tile"), order).alias("property_tile"))
    tile = names.mgrs_tile(F.col("id"))
    return g.select("id", tile.alias("tile_id"), "property_tile",
                    (tile == F.concat(F.lit("T"), F.col("property_tile"))).alias("agrees"))


def storage_paths(parsed: DataFrame, root: str = paths.DEFAULT_STORAGE_ROOT) -> DataFrame:
    w = winning_copies(parsed, "acquisition_time")
    tile = names.mgrs_tile(F.col("scene_id"))
    date = times.underscore_date(F.col("acquisition_time"))
    d = paths.storage_directory(root, F.col("tile_id"), F.col("acquisition_date"), F.col("name"))
    return (w.select(F.col("scene_id").alias("name"), tile.alias("tile_id"), date.alias("acquisition_date"))
            .withColumn("directory", d)
            .withColumn("archive_path", paths.archive_path(F.col("directory"), F.col("name")))
            .withColumn("sidecar_path", paths.sidecar_path(F.col("directory"))))


def tile_cloud_stats(parsed: DataFrame, clear_max: float = 10.0) -> DataFrame:
    w = winning_copies(parsed, "cloud_cover").withColumn("tile_id", names.mgrs_tile(F.col("scene_id")))
    return (w.filter(F.col("tile_id").isNotNull()).groupBy("tile_id")
            .agg(F.count(F.lit(1)).alias("scenes"), F.count("cloud_cover").alias("with_cloud"),
                 F.avg("cloud_cover").alias("mean_cloud"),
                 F.count_if(F.col("cloud_cover") <= F.lit(clear_max)).alias("clear")))


def cloud_histogram(parsed: DataFrame, bins: int = 10) -> DataFrame:
    """Scenes per cloud-cover bin over [0, 100]; 100 falls in the last bin, others in bin NULL."""
    w = winning_copies(parsed, "cloud_cover")
    cc = F.col("cloud_cover")
    b = F.when((cc >= 0) & (cc <= 100), F.least(F.floor(cc * bins / 100), F.lit(bins - 1))).cast("int")
    g = w.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n_scenes"))
    lower = F.col("bin") * F.lit(100.0) / F.lit(float(bins))
    return g.select("bin", lower.alias("lower"), (lower + F.lit(100.0 / bins)).alias("upper"), "n_scenes")


def late_items(parsed: DataFrame, days: int = 7) -> DataFrame:
    order = F.struct(F.col("harvested_at"), F.col("properties").isNull(), F.col("properties"))
    g = parsed.groupBy(F.col("scene_id").alias("id")).agg(
        F.min("harvested_at").alias("first_harvested"),
        F.min_by(F.col("acquisition_time"), order).alias("acquisition_time"))
    delay = times.seconds_between(F.col("acquisition_time"), F.col("first_harvested")) / F.lit(3600.0)
    return (g.filter(F.col("acquisition_time").isNotNull())
            .select("id", "acquisition_time", "first_harvested", delay.alias("delay_hours"))
            .filter(F.col("delay_hours") > F.lit(float(days * 24))))


def item_revisions(parsed: DataFrame) -> DataFrame:
    cc = F.col("cloud_cover")
    g = parsed.groupBy(F.col("scene_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_copies"), F.count_distinct(cc).alias("n_values"),
        F.min(cc).alias("min_cloud"), F.max(cc).alias("max_cloud"),
        F.max_by(cc, F.struct(F.col("harvested_at"), cc)).alias("latest_cloud"))
    return g.filter(F.col("n_values") >= 2)


DEFAULT_BANDS = ("B04", "B08", "B11", "B12")


def select_bands(parsed: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """Per scene and wanted band (SCL always added), the finest resolution offered and its link."""
    wanted = list(dict.fromkeys([*bands, "SCL"]))
    w = winning_copies(parsed, "assets").select(F.col("scene_id").alias("id"), F.explode("assets").alias("a"))
    key = F.col("a.key")
    parsed_key = w.select(
        "id", F.regexp_extract(key, r"^(.+)_(\d+)m$", 1).alias("band"),
        F.regexp_extract(key, r"^(.+)_(\d+)m$", 2).alias("res"), F.col("a.href").alias("href"))
    sel = parsed_key.filter(F.col("band").isin(wanted) & (F.col("res") != ""))
    sel = sel.withColumn("res_m", F.col("res").try_cast("int"))
    return (sel.filter(F.col("res_m").isNotNull()).groupBy("id", "band")
            .agg(F.min("res_m").alias("res_m"), F.min_by("href", F.col("res_m")).alias("href")))


def collection_filter(collections: DataFrame, word: str = "sentinel-2") -> DataFrame:
    return collections.filter(F.lower(F.col("collection_id")).contains(word.lower())) \
        .select("collection_id", "title")


def padded_extent(areas: DataFrame) -> DataFrame:
    return areas.select("aoi_id", geo.padded_extent(F.col("bbox")).alias("extent"))


def bbox_ring(areas: DataFrame) -> DataFrame:
    return areas.select("aoi_id", geo.bbox_ring(F.col("bbox")).alias("ring"))
