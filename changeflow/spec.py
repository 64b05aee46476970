"""Configuration for a change feed and the current-state table built from it."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from changeflow.functions.csv import TIMESTAMP_FORMAT
from changeflow.functions.names import Columns, normalize_schema

INGESTION_TIME = "_ingestion_time"
SOURCE_FILE = "_source_file"
LINEAGE = {INGESTION_TIME: "timestamp_ntz", SOURCE_FILE: "string"}

# The CDC operation column and its valid codes.
OPERATION = "operation_type"
INSERT, UPDATE, DELETE = OPERATION_CODES = ("I", "U", "D")


def version_order(
    columns: Iterable[str], keys: Sequence[str], sequence: str
) -> list[str]:
    """Return sort columns for a key's versions: sequence, lineage, then the rest in schema order.

    Only identical rows can tie, so the latest record is deterministic regardless of how Spark
    partitions the data, and reprocessing a batch gives the same result.
    """
    names_by_lowercase = {name.lower(): name for name in columns}
    excluded = {name.lower() for name in (*keys, sequence)}
    tie_breakers = [
        name
        for name in dict.fromkeys([*LINEAGE, *names_by_lowercase])
        if name not in excluded
    ]
    return [
        sequence,
        *(
            names_by_lowercase[name]
            for name in tie_breakers
            if name in names_by_lowercase
        ),
    ]


@dataclass(frozen=True)
class TableSpec:
    """The schema, keys and CDC settings for a table.

    Attributes:
        columns: The change record schema: lowercase column names mapped to source types.
        keys: The primary key columns of the target.
        sequence: The column that orders the versions of a key; null sorts as oldest.
        tie_breakers: Columns that order versions with the same sequence value. Defaults to the
            lineage columns, then all others. Values are compared before ``casts`` are applied.
        casts: Columns to cast to a different type in the target. Invalid values become null.
        except_columns: Change record columns to exclude from the target.
        operation: The operation code column (I, U or D), used by the strict merge.
        delete_when: SQL predicate that identifies deletes for the sequenced merge. Defaults to
            checking that ``operation`` is D.
        expectations: Named SQL predicates. The declarative flow drops rows that fail any of them.
        comment: A description stored with the target.
        timestamp_format: The Spark datetime pattern for timestamps in the feed's CSV files.
    """

    columns: Columns
    keys: Sequence[str]
    sequence: str
    tie_breakers: Sequence[str] | None = None
    casts: Columns = field(default_factory=dict)
    except_columns: Sequence[str] = ()
    operation: str = OPERATION
    delete_when: str | None = None
    expectations: Mapping[str, str] = field(default_factory=dict)
    comment: str = ""
    timestamp_format: str = TIMESTAMP_FORMAT

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", normalize_schema(self.columns))
        object.__setattr__(self, "casts", normalize_schema(self.casts))
        if not self.keys:
            raise ValueError("a table needs at least one key column")
        if non_lowercase := [name for name in self.columns if name != name.lower()]:
            raise ValueError(
                f"column names must be lower case: {', '.join(non_lowercase)}"
            )
        required = {*self.keys, self.sequence}
        referenced = {
            *required,
            *(self.tie_breakers or ()),
            *self.casts,
            *self.except_columns,
        }
        if unknown := sorted(referenced - set(self.columns)):
            raise ValueError(f"not among the table's columns: {', '.join(unknown)}")
        if altered := sorted(required & {*self.casts, *self.except_columns}):
            raise ValueError(
                f"keys and sequence must be stored as sent: {', '.join(altered)}"
            )

    def with_columns(self, new_columns: Columns) -> Self:
        """Return a copy with columns appended to the change record and target schemas."""
        lowercase_columns = {
            name.lower(): sql_type for name, sql_type in new_columns.items()
        }
        return replace(self, columns={**self.columns, **lowercase_columns})

    @property
    def order(self) -> list[str]:
        """The columns that sort a key's changes from oldest to latest, nulls first."""
        if self.tie_breakers is None:
            return version_order(self.columns, self.keys, self.sequence)
        return [self.sequence, *self.tie_breakers]

    @property
    def target_columns(self) -> dict[str, str]:
        """The schema of the current-state table."""
        return {
            name: self.casts.get(name, sql_type)
            for name, sql_type in self.columns.items()
            if name not in self.except_columns
        }

    @property
    def view_columns(self) -> dict[str, str]:
        """The schema of the change view: the target columns, then the excluded columns."""
        return self.target_columns | {
            name: self.columns[name] for name in self.except_columns
        }

    @property
    def delete_predicate(self) -> str:
        """The SQL predicate for deletes: ``delete_when`` if set, otherwise ``operation`` = D."""
        return self.delete_when or f"{self.operation} = '{DELETE}'"
