"""Tests for landing-to-bronze ingestion. The CSV data is synthetic and sometimes malformed on purpose."""

import gzip
import io
import pickle
from datetime import datetime

import pytest

from changeflow.analytics.landing import infer_schemas
from changeflow.queries.inputs import TABLES
from changeflow.queries.landing import ingest_all_feeds, ingest_landing_to_bronze
from changeflow.sources.csv_feed import export_feeds
from tests.support import BRONZE, collect_multiset, make_df


def loaded(lake, *columns):
    return collect_multiset(lake.log(BRONZE).read(), *columns)


def archive(spark, texts_by_path):
    rows = [
        (path, BRONZE.table, datetime(2025, 4, 7), text)
        for path, text in texts_by_path.items()
    ]
    return make_df(spark, rows, TABLES["landing_files"])


def test_ingests_each_archived_file_once_regardless_of_name_or_column_count(
    spark, tmp_path
):
    wide_csv = (
        "SLIP_SEQ_ID" + "".join(f",c{i}" for i in range(1_001)) + "\n" + "1," * 1_001
    )
    file_names = [
        "_x.csv",
        ".y.csv",
        "_dir/../z.csv.gz",
        "~~a:b*%41+é.csv",
        "later.csv",
    ]
    sales_files = [("wide.csv", "sales_fact", datetime(2025, 4, 7), wide_csv)]
    sales_files += [
        (name, "sales_fact", datetime(2025, 4, 8), "SLIP_SEQ_ID\n1\n")
        for name in file_names
    ]
    other_files = [
        (f"{feed}.csv", feed, datetime(2025, 4, 7), "ID\n1\n")
        for feed in ("_feed", "a/[b]")
    ]
    for subdir, files in {"sales": sales_files, "others": other_files}.items():
        archive_df = make_df(spark, files, TABLES["landing_files"])
        archive_df.write.parquet(f"{tmp_path}/{subdir}/landing_files.parquet")

    bronze_df = ingest_landing_to_bronze(spark, f"{tmp_path}/sales")
    assert collect_multiset(bronze_df, "_source_file", "slip_seq_id") == {
        (row[0], 1): 1 for row in sales_files
    }
    report_df = ingest_all_feeds(spark, f"{tmp_path}/others")
    assert collect_multiset(report_df, "file_path", "feed", "row_count") == {
        (*row[:2], 1): 1 for row in other_files
    }


def test_export_reports_multiline_rows(spark, lake, caplog):
    notes_df = make_df(
        spark, [("one line",), ("two\nlines",), (None,)], {"note": "string"}
    )
    (feed,) = export_feeds({"notes": notes_df}, lake.landing)
    assert (feed.row_count, feed.multiline_rows) == (3, 1)
    assert "would split 1 rows" in caplog.text
    assert collect_multiset(feed.read(spark), "note") == collect_multiset(notes_df)


def test_export_overwrites_only_its_own_output_and_only_on_success(spark, lake):
    (other_feed,) = export_feeds({"other": spark.range(1)}, lake.landing)
    for count in (5, 0, 3):
        (feed,) = export_feeds({"Ids": spark.range(count)}, lake.landing)
        assert feed.row_count == feed.read(spark).count() == count
    with pytest.raises(Exception, match="broken"):
        export_feeds(
            {"ids": spark.range(9).filter("raise_error('broken') IS NULL")},
            lake.landing,
        )
    assert (feed.read(spark).count(), other_feed.read(spark).count()) == (3, 1)


def test_export_rejects_feeds_with_same_output_directory(spark, lake):
    with pytest.raises(ValueError, match="must differ"):
        export_feeds({"a": spark.range(1), " A": spark.range(1)}, lake.landing)
