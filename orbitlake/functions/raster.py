"""Element-wise kernels over row-major pixel blocks, as JVM-side higher-order functions.

A block holds ``height * width`` values in row-major order. All bands' blocks cover
the same 240 m of ground, so a 20 m block is half the size of the matching 10 m block.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NODATA_DN = 0
SATURATED_DN = 65535

# Scene-classification classes treated as invalid by default: no data, saturated or
# defective, dark area, cloud shadow, unclassified, cloud (medium, high), thin cirrus, snow.
DEFAULT_INVALID_CLASSES = (0, 1, 2, 3, 7, 8, 9, 10, 11)
# Cloud classes: medium and high probability cloud, thin cirrus.
CLOUD_CLASSES = (8, 9, 10)


def upsample2(values: Column, height: Column, width: Column) -> Column:
    """Nearest-neighbour 2x upsampling: out[R, C] = in[R div 2, C div 2], row-major."""

    def doubled_row(r: Column) -> Column:
        pairs = F.transform(F.sequence(r * width, (r + 1) * width - 1), lambda k: F.array_repeat(F.get(values, k), 2))
        return F.flatten(F.array_repeat(F.flatten(pairs), 2))

    return F.flatten(F.transform(F.sequence(F.lit(0), height - 1), doubled_row))


def calibrate(dn: Column, offset: Column, quantification: Column,
              nodata: Column, saturated: Column) -> Column:
    """(dn + offset) / quantification as float; NULL for no-data and saturated values."""
    return F.transform(dn, lambda x: F.when((x == nodata) | (x == saturated), F.lit(None))
                       .otherwise(((x + offset).cast("double") / quantification).cast("float")))


def is_valid_dn(x: Column) -> Column:
    return x.isNotNull() & (x != NODATA_DN) & (x != SATURATED_DN)


def class_is_valid(x: Column, invalid_classes=DEFAULT_INVALID_CLASSES) -> Column:
    """A classification value that is present and not in the invalid set."""
    return x.isNotNull() & ~x.isin(list(invalid_classes))
