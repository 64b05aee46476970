"""Export datasets as CSV change feeds, ready for ingestion from a landing folder."""

import logging
import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count, count_if

from changeflow.functions.csv import TIMESTAMP_FORMAT
from changeflow.functions.names import Columns, column, to_ddl
from changeflow.operators.conform import as_insert_feed
from changeflow.sources.files import FileSystemClient
from changeflow.sources.landing import readable_name
from changeflow.sources.versions import ConcurrentWriteError

logger = logging.getLogger(__name__)

_ROWS_PER_FILE = 1_000_000
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


class ExportedFeed(NamedTuple):
    """A folder of CSV files, each with a header.

    ``multiline_rows`` counts the rows with a line break in a value. They are valid CSV, but
    ingestion treats each line as a separate record.
    """

    name: str
    path: str
    columns: Columns
    row_count: int
    multiline_rows: int

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(to_ddl(self.columns)).options(
            **_CSV_OPTIONS, multiLine=True
        )
        return reader.csv(self.path)


def export_feeds(datasets: Mapping[str, DataFrame], root: str) -> list[ExportedFeed]:
    """Write each dataset to a folder under ``root``, using its trimmed, lowercased name.

    A dataset without operation codes is a snapshot, and its rows are marked as inserts. Once the
    new export is complete, it fully replaces any previous export of that name, which is archived
    in the hidden folder ``_replaced``. Nothing else under ``root`` is modified.
    """
    names = [name.strip().lower() for name in datasets]
    if len(set(names)) < len(names):
        raise ValueError("dataset names must differ by more than case and padding")
    return [
        _export_feed(df, name, root)
        for name, df in zip(names, datasets.values(), strict=True)
    ]


def _export_feed(df: DataFrame, name: str, root: str) -> ExportedFeed:
    feed = as_insert_feed(df)
    path = f"{root}/{readable_name(name)}"
    observation = Observation()
    row_text = concat_ws(
        "", *(column(field) for field, dtype in feed.dtypes if dtype == "string")
    )
    metrics = count("*").alias("rows"), count_if(row_text.contains("\n")).alias(
        "multiline"
    )
    fs = FileSystemClient(df.sparkSession, root)
    run_id = uuid.uuid4().hex
    writer = feed.observe(observation, *metrics).write.options(
        **_CSV_OPTIONS, emptyValue=""
    )
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(f"{root}/_staging-{run_id}")
    if fs.exists(path):
        fs.make_folder(f"{root}/_replaced")
        fs.claim(path, f"{root}/_replaced/{readable_name(name)}-{run_id}")
    if not fs.claim(f"{root}/_staging-{run_id}", path):
        raise ConcurrentWriteError(f"another export wrote {path} first")
    row_count = observation.get["rows"]
    multiline_rows = observation.get["multiline"]
    logger.info("exported %d rows to %s", row_count, path)
    if multiline_rows:
        logger.warning(
            "%s: ingestion would split %d rows that span lines", path, multiline_rows
        )
    return ExportedFeed(name, path, dict(feed.dtypes), row_count, multiline_rows)
