"""DataFrame size estimation for broadcasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, octet_length, struct
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# Minimum size of a value, and per-row overhead in a broadcast hash table.
_SLOT_BYTES, _ROW_BYTES = 8, 48
_VARIABLE_WIDTH_TYPES = ArrayType | BinaryType | StringType | StructType


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory broadcast size of ``df``. Triggers a scan, so persist it first."""
    return df.select(F.sum(estimate_row_bytes(df))).first()[0] or 0


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return the per-row size that ``estimate_size_bytes`` sums, for use in other aggregations."""
    return _ROW_BYTES + _bytes(struct("*"), df.schema)


def _bytes(value: Column, data_type: DataType) -> Column:
    slot_size = lit(_SLOT_BYTES).cast("bigint")
    match data_type:
        case StructType():
            varlen_fields = [
                f for f in data_type if isinstance(f.dataType, _VARIABLE_WIDTH_TYPES)
            ]
            sizes = (_bytes(value[f.name], f.dataType) for f in varlen_fields)
            return sum(sizes, slot_size * (len(data_type) - len(varlen_fields)))
        case ArrayType(elementType=element_type):
            size = aggregate(
                value, slot_size, lambda acc, x: acc + _bytes(x, element_type)
            )
            return coalesce(size, slot_size)
        case StringType() | BinaryType():
            return coalesce(slot_size + octet_length(value), slot_size)
    return slot_size
