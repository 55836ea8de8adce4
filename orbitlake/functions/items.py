"""Catalogue item fields: JSON properties, typed promotions and asset maps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake.functions.times import parse_utc_timestamp

# The few properties promoted to columns; every value is read as its JSON text.
PROMOTED_PROPERTIES = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("eo:cloud_cover", T.StringType()),
    T.StructField("s2:mgrs_tile", T.StringType()),
])

ASSET_VALUE = T.StructType([
    T.StructField("href", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("roles", T.ArrayType(T.StringType())),
])


def promoted(properties: Column) -> Column:
    """Parse the properties JSON text once into the promoted fields (NULL text: NULL fields)."""
    return F.from_json(properties, PROMOTED_PROPERTIES)


def acquisition_time(props: Column) -> Column:
    """'datetime' as a UTC timestamp; NULL if absent or unparsable."""
    return parse_utc_timestamp(props["datetime"])


def cloud_cover(props: Column) -> Column:
    """'eo:cloud_cover' as double when a JSON number or numeric text, else NULL ('n/a', null, absent)."""
    text = F.trim(props["eo:cloud_cover"])
    numeric = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return F.when(numeric, text.try_cast("double"))


def properties_map(properties: Column) -> Column:
    """Map of each top-level key to its value as text; strings unquoted, others as JSON text.

    JSON null gives a NULL value; NULL or unparsable text gives an empty map.
    """
    parsed = F.from_json(properties, T.MapType(T.StringType(), T.StringType()))
    return F.coalesce(parsed, F.create_map().cast(T.MapType(T.StringType(), T.StringType())))


def assets_map(assets: Column) -> Column:
    """Asset list to a map from key to (href, type, title, roles); NULL gives an empty map.

    A key listed twice keeps its last entry.
    """
    keyed = F.filter(assets, lambda a: a["key"].isNotNull())
    # keep only the last entry of a repeated key, so building the map never fails
    last = F.filter(keyed, lambda a, i: ~F.exists(F.slice(keyed, i + 2, F.size(keyed) + 1),
                                                 lambda o: o["key"] == a["key"]))
    entries = F.transform(
        last,
        lambda a: F.struct(
            a["key"].alias("key"),
            F.struct(a["href"].alias("href"), a["type"].alias("type"),
                     a["title"].alias("title"), a["roles"].alias("roles")).alias("value"),
        ),
    )
    empty = F.create_map().cast(T.MapType(T.StringType(), ASSET_VALUE))
    return F.coalesce(F.map_from_entries(entries), empty)


def asset_href(assets: Column, key: str) -> Column:
    """Link of the asset whose key is exactly ``key``; NULL when absent."""
    return F.get(F.filter(assets, lambda a: a["key"] == F.lit(key)), 0)["href"]
