"""Queries that validate CSV landing files, ingest them into bronze and merge them into silver."""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, zeroifnull

from changeflow.analytics import landing
from changeflow.analytics.deliveries import count_parse_failures
from changeflow.feeds import SALES, SLIP_COLUMNS, SLIP_FEED_COLUMNS, TENDERS
from changeflow.functions.names import Columns
from changeflow.operators.conform import empty_dataframe, add_missing_columns
from changeflow.operators.records import conform_bronze
from changeflow.plans.chain import Chain, SilverJob
from changeflow.plans.targets import StrictOptions, StrictTarget
from changeflow.queries.inputs import (
    BRONZE,
    ENVIRONMENT,
    SALES_FEED,
    SCHEMA,
    land_files_by_day,
    create_empty_lake,
    read_changes,
    read_feed_files,
    read_table,
    write_and_read_back,
    with_relative_source_paths,
)
from changeflow.session import materialize
from changeflow.sources.csv_feed import export_feeds
from changeflow.sources.lakehouse import Lakehouse, TableName
from changeflow.sources.landing import original_name
from changeflow.sources.replay import land_files
from changeflow.spec import (
    DELETE,
    INGESTION_TIME,
    LINEAGE,
    OPERATION,
    SOURCE_FILE,
    TableSpec,
)
from changeflow.streaming.ingest import ingest_feed, ingest_feeds

TILL_COLUMN = {"till_no": "int"}
TILL_COLUMN_DAY = date(2025, 4, 10)


def ingest_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each sales file exactly once, day by day, and return the bronze rows with their source file."""
    return _ingest_sales(spark, data_dir, SLIP_FEED_COLUMNS | {SOURCE_FILE: "string"})


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after schema evolution. New columns are null for rows from files that lack them."""
    initial_columns = (
        SOURCE_FILE,
        "slip_seq_id",
        "creation_date",
        "duration",
        OPERATION,
    )
    added_columns = {"till_no": "int", "cashier_note": "string"}
    return _ingest_sales(
        spark,
        data_dir,
        {name: SALES.columns[name] for name in initial_columns} | added_columns,
    )


def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed into its own bronze table and return row, slip and delete counts per file."""
    lake = create_empty_lake(spark)
    land_files(read_table(spark, data_dir, "landing_files"), lake.landing)
    columns = {SOURCE_FILE: "string", "slip_seq_id": "bigint", OPERATION: "string"}
    ingested = empty_dataframe(spark, columns | {"feed": "string"})
    for bronze in ingest_feeds(lake, BRONZE.layer, SCHEMA):
        df = _read_bronze(lake, bronze, columns)
        ingested = ingested.union(
            df.withColumn("feed", lit(original_name(bronze.table)))
        )
    return ingested.groupBy(col(SOURCE_FILE).alias("file_path"), "feed").agg(
        count("*").alias("row_count"),
        count_distinct("slip_seq_id").alias("distinct_slips"),
        count_if(col(OPERATION) == DELETE).alias("delete_rows"),
    )


def bronze_unfit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales columns with parse failures during ingestion, with an example value for each."""
    lake = create_empty_lake(spark)
    land_files(read_feed_files(spark, data_dir), lake.landing)
    ingest_feed(lake, BRONZE, declared=SLIP_FEED_COLUMNS)
    return count_parse_failures(lake.log(BRONZE).read(), [*SLIP_FEED_COLUMNS])


def landing_to_silver_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after ingesting each day's files and streaming them through the strict merge."""
    return _run_pipeline(spark, data_dir, SALES_FEED, SALES, SilverJob.STREAMING)


def landing_to_silver_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after ingesting each day's files and merging them with the watermark-based batch job."""
    return _run_pipeline(spark, data_dir, SALES_FEED, SALES, SilverJob.BATCH)


def landing_to_silver_declarative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after ingesting each day's files and applying them with the declarative flow."""
    return _run_pipeline(spark, data_dir, SALES_FEED, SALES, SilverJob.DECLARATIVE)


def composite_key_feed_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current tenders, using the same pipeline configured with a two-column composite key."""
    return _run_pipeline(spark, data_dir, "tender_fact", TENDERS, SilverJob.DECLARATIVE)


def silver_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after adding ``till_no`` between runs. The column is null for rows written earlier."""
    pipeline = Chain(create_empty_lake(spark), ENVIRONMENT, SCHEMA, SALES_FEED, SALES)
    job = SilverJob.STREAMING
    silver = StrictTarget(pipeline.lake, pipeline.silver(job), SALES)
    for day in land_files_by_day(pipeline.lake, data_dir):
        if day and day >= TILL_COLUMN_DAY:
            silver.add_columns(TILL_COLUMN)
        pipeline.run(job)
    silver.add_columns(TILL_COLUMN)
    return _read_silver(pipeline, job)


def concurrent_ingest_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three silver jobs concurrently with ingestion and union their tables, labeled by ``job``.

    The strict jobs merge each load separately, so the results are deterministic regardless of timing.
    """
    lake = create_empty_lake(spark)
    strict_options = StrictOptions(load_by_load=True)
    pipeline = Chain(lake, ENVIRONMENT, SCHEMA, SALES_FEED, SALES, strict_options)
    pipeline.run_side_by_side(land_files_by_day(lake, data_dir))
    tables = [
        _read_silver(pipeline, job).select(lit(job.value).alias("job"), "*")
        for job in SilverJob
    ]
    return reduce(DataFrame.unionByName, tables)


def export_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the extract and the change log as CSV feeds and read them back."""
    feeds = export_feeds(
        _read_export_datasets(spark, data_dir), create_empty_lake(spark).landing
    )
    outputs = [
        feed.read(spark).select(lit(feed.name).alias("dataset"), "*") for feed in feeds
    ]
    return reduce(DataFrame.unionByName, outputs)


def refresh_exported_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feeds after an initial export and after each of two overwrites of the slips feed."""
    initial_datasets = {
        "Slips": read_table(spark, data_dir, "slip_state").select(*SLIP_COLUMNS),
        "Changes": read_changes(spark, data_dir).drop(*LINEAGE),
    }
    refresh_datasets = {" SLIPS ": read_table(spark, data_dir, "slip_extract")}
    report_columns = OPERATION, "slip_seq_id", "item_count"
    folder, feeds, reports = create_empty_lake(spark).landing, {}, []
    for export_no, datasets in enumerate(
        [initial_datasets, refresh_datasets, refresh_datasets], start=1
    ):
        feeds |= {feed.name: feed for feed in export_feeds(datasets, folder)}
        outputs = [
            feed.read(spark).select(lit(name).alias("dataset"), *report_columns)
            for name, feed in feeds.items()
        ]
        metrics = (
            reduce(DataFrame.union, outputs)
            .groupBy("dataset", OPERATION)
            .agg(
                count("*").alias("row_count"),
                count_distinct("slip_seq_id").alias("slip_count"),
                zeroifnull(F.sum("item_count")).alias("item_total"),
            )
        )
        reports.append(
            materialize(metrics.select(lit(export_no).alias("export_no"), "*"))
        )
    return reduce(DataFrame.union, reports)


def exported_feed_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after bootstrapping it from the exported extract and applying the exported change log."""
    # Rows are assigned to exported files nondeterministically, so the file name must not be a tie-breaker.
    tie_breakers = [name for name in SALES.order[1:] if name != SOURCE_FILE]
    spec = replace(SALES, tie_breakers=tie_breakers)
    pipeline = Chain(create_empty_lake(spark), ENVIRONMENT, SCHEMA, SALES_FEED, spec)
    for name, df in _read_export_datasets(spark, data_dir).items():
        export_feeds({name: df}, pipeline.lake.landing_path(pipeline.bronze))
        pipeline.run(SilverJob.STREAMING)
    return pipeline.read(SilverJob.STREAMING).drop(*LINEAGE)


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the initial and overall type of each feed's columns and persist them for later runs."""
    schemas = landing.infer_schemas(read_table(spark, data_dir, "landing_files"))
    return write_and_read_back(
        schemas, TableName(BRONZE.layer, SCHEMA, "landing_schemas")
    )


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each sales file's header and the ten expected feed columns."""
    required_columns = [*SALES.keys, SALES.sequence, SALES.operation]
    return landing.detect_header_drift(
        read_feed_files(spark, data_dir), [*SLIP_FEED_COLUMNS], required_columns
    )


def landing_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed sales records and return them with their file path, line number and raw text."""
    bad_records = landing.bad_records(
        read_feed_files(spark, data_dir), SLIP_FEED_COLUMNS
    )
    return write_and_read_back(bad_records, BRONZE.companion("bad_records"))


def landing_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file under a new name, whose data would be ingested twice."""
    return landing.find_redelivered_files(read_table(spark, data_dir, "landing_files"))


def _read_export_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        " Slip_Extract ": read_table(spark, data_dir, "slip_extract"),
        "Slip_Changes": read_changes(spark, data_dir).drop(*LINEAGE),
    }


def _ingest_sales(
    spark: SparkSession, data_dir: str, output_columns: Columns
) -> DataFrame:
    lake = create_empty_lake(spark)
    for _ in land_files_by_day(lake, data_dir):
        ingest_feed(lake, BRONZE)
    return _read_bronze(lake, BRONZE, output_columns)


def _read_bronze(lake: Lakehouse, name: TableName, columns: Columns) -> DataFrame:
    df = add_missing_columns(lake.log(name).read(), columns)
    return with_relative_source_paths(conform_bronze(df, columns), lake, name)


def _run_pipeline(
    spark: SparkSession, data_dir: str, feed: str, spec: TableSpec, job: SilverJob
) -> DataFrame:
    pipeline = Chain(create_empty_lake(spark), ENVIRONMENT, SCHEMA, feed, spec)
    for _ in land_files_by_day(pipeline.lake, data_dir, feed):
        pipeline.run(job)
    return _read_silver(pipeline, job)


def _read_silver(pipeline: Chain, job: SilverJob) -> DataFrame:
    return with_relative_source_paths(
        pipeline.read(job).drop(INGESTION_TIME), pipeline.lake, pipeline.bronze
    )
