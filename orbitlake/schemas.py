"""Declared schemas for every table the library reads or writes.

Tables are always read under these schemas, never inferred, so a new or
missing column in a file cannot silently change a job's types.
"""

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampType()

SEARCH_AREAS = T.StructType([
    T.StructField("aoi_id", _S),
    T.StructField("label", _S),
    T.StructField("bbox", T.ArrayType(_D)),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("collection", _S),
    T.StructField("max_cloud_pct", _D),
    T.StructField("polygon", _S),
])

EO_COLLECTIONS = T.StructType([
    T.StructField("collection_id", _S),
    T.StructField("title", _S),
])

ITEM_ASSET = T.StructType([
    T.StructField("key", _S),
    T.StructField("href", _S),
    T.StructField("type", _S),
    T.StructField("title", _S),
    T.StructField("roles", T.ArrayType(_S)),
    T.StructField("file_size", _L),
])

STAC_ITEMS = T.StructType([
    T.StructField("id", _S),
    T.StructField("type", _S),
    T.StructField("stac_version", _S),
    T.StructField("collection", _S),
    T.StructField("bbox", T.ArrayType(_D)),
    T.StructField("geometry", _S),
    T.StructField("properties", _S),
    T.StructField("assets", T.ArrayType(ITEM_ASSET)),
    T.StructField("harvested_at", _TS),
])

CHECKSUM = T.StructType([
    T.StructField("algorithm", _S),
    T.StructField("value", _S),
])

ODATA_PRODUCTS = T.StructType([
    T.StructField("product_id", _S),
    T.StructField("name", _S),
    T.StructField("content_length", _L),
    T.StructField("checksums", T.ArrayType(CHECKSUM)),
    T.StructField("publication_date", _TS),
    T.StructField("online", T.BooleanType()),
])

ARCHIVES = T.StructType([
    T.StructField("product_id", _S),
    T.StructField("href", _S),
    T.StructField("payload", T.BinaryType()),
    T.StructField("transient_failures", _I),
    T.StructField("failure_status", _I),
])

INGESTION_LOG = T.StructType([
    T.StructField("product_name", _S),
    T.StructField("checksum", _S),
    T.StructField("tile_id", _S),
    T.StructField("acquisition_date", _S),
    T.StructField("status", _S),
    T.StructField("error_message", _S),
    T.StructField("file_size_bytes", _L),
    T.StructField("storage_path", _S),
    T.StructField("ingestion_started_at", _TS),
    T.StructField("ingestion_completed_at", _TS),
    T.StructField("aoi_id", _S),
    T.StructField("run_id", _S),
])

BAND_GRIDS = T.StructType([
    T.StructField("product_name", _S),
    T.StructField("band", _S),
    T.StructField("epsg", _I),
    T.StructField("origin_x", _D),
    T.StructField("origin_y", _D),
    T.StructField("res_m", _I),
    T.StructField("width", _I),
    T.StructField("height", _I),
])

BAND_BLOCKS = T.StructType([
    T.StructField("product_name", _S),
    T.StructField("band", _S),
    T.StructField("res_m", _I),
    T.StructField("block_row", _I),
    T.StructField("block_col", _I),
    T.StructField("height", _I),
    T.StructField("width", _I),
    T.StructField("dn", T.ArrayType(_I)),
])

PRODUCT_XML = T.StructType([
    T.StructField("product_name", _S),
    T.StructField("xml", _S),
])

SCENE_ARCHIVES = T.StructType([
    T.StructField("product_name", _S),
    T.StructField("payload", T.BinaryType()),
])

SILVER_RUNS = T.StructType([
    T.StructField("product_name", _S),
    T.StructField("aoi_id", _S),
    T.StructField("config_hash", _S),
    T.StructField("status", _S),
    T.StructField("processed_at", _TS),
])

# The scene catalogue written by the indexing jobs (partitioned by collection).
CATALOGUE = T.StructType([
    T.StructField("aoi_id", _S),
    T.StructField("id", _S),
    T.StructField("collection", _S),
    T.StructField("bbox", T.ArrayType(_D)),
    T.StructField("acquisition_time", _TS),
    T.StructField("cloud_cover", _D),
    T.StructField("harvested_at", _TS),
    T.StructField("ingested_at", _TS),
])

TABLES = {
    "search_areas": SEARCH_AREAS,
    "eo_collections": EO_COLLECTIONS,
    "stac_items": STAC_ITEMS,
    "odata_products": ODATA_PRODUCTS,
    "archives": ARCHIVES,
    "ingestion_log": INGESTION_LOG,
    "band_grids": BAND_GRIDS,
    "band_blocks": BAND_BLOCKS,
    "product_xml": PRODUCT_XML,
    "silver_runs": SILVER_RUNS,
    "scene_archives": SCENE_ARCHIVES,
}
