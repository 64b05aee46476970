"""Column name and schema helpers. Names come from CSV headers and may contain any character."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col

type Columns = Mapping[str, str]
"""A schema as an ordered mapping of column names to SQL types."""

# Type aliases that Spark accepts, mapped to the canonical names it reports.
_TYPE_ALIASES = {
    "byte": "tinyint",
    "short": "smallint",
    "integer": "int",
    "long": "bigint",
}


def quoted(name: str) -> str:
    """Quote a name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains a dot."""
    return col(quoted(name))


def to_ddl(columns: Columns) -> str:
    """Format a schema as a DDL string for readers and CREATE TABLE."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())


def normalize_schema(columns: Columns) -> dict[str, str]:
    """Normalize type names to Spark's canonical form so they can be compared as strings."""
    normalized = {
        name: sql_type.lower().replace(", ", ",") for name, sql_type in columns.items()
    }
    return {
        name: _TYPE_ALIASES.get(sql_type, sql_type)
        for name, sql_type in normalized.items()
    }
