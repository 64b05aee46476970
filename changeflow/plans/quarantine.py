"""Split a change log into clean and quarantined rows using data quality rules."""

from pyspark.sql import DataFrame

from changeflow.operators.expectations import (
    Rules,
    expect_or_drop,
    get_quarantined_rows,
)
from changeflow.sources.versions import SnapshotTable


def quarantine_invalid_rows(
    changes: DataFrame, rules: Rules, clean: SnapshotTable, quarantine: SnapshotTable
) -> None:
    """Write valid rows to ``clean``, and invalid rows with their failed rules to ``quarantine``."""
    quarantine.overwrite(get_quarantined_rows(changes, rules))
    clean.overwrite(expect_or_drop(changes, rules))
