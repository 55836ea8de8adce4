"""Product-name handling: the '.SAFE' suffix, the grid tile token and the sensing date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SAFE_SUFFIX = ".SAFE"


def strip_safe(name: Column) -> Column:
    """Scene name as logged: every '.SAFE' removed."""
    return F.replace(name, F.lit(SAFE_SUFFIX), F.lit(""))


def registry_name(name: Column) -> Column:
    """Name under which the download registry lists a scene: with one '.SAFE' at the end."""
    return F.when(name.endswith(SAFE_SUFFIX), name).otherwise(F.concat(name, F.lit(SAFE_SUFFIX)))


def mgrs_tile(name: Column) -> Column:
    """First '_' token of the name that starts with upper-case 'T' and has 6 characters, else NULL.

    'A_T1234_T19JAB_T20JCD' gives 'T19JAB'; 'A_T19JAB.SAFE' gives 'T19JAB'; 'A_t19jab' gives NULL.
    """
    tokens = F.split(strip_safe(name), "_")
    return F.get(F.filter(tokens, lambda t: t.startswith("T") & (F.length(t) == 6)), 0)


def sensing_date(name: Column) -> Column:
    """UTC date of the first 'YYYYMMDDTHHMMSS' timestamp in a product name."""
    digits = F.regexp_extract(name, r"(\d{8})T\d{6}", 1)
    return F.to_date(F.try_to_timestamp(F.nullif(digits, F.lit("")), F.lit("yyyyMMdd")))
