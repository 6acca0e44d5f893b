"""Incremental loads for newly downloaded hourly reports and late-arriving flight records.

Both jobs rewrite only the affected airport-year partitions. They are idempotent, produce the same table
regardless of how the rows are batched, and can be rerun after an interruption at any point.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from gatelag.functions.parsing import parse_date
from gatelag.operators.partitions import merge_into_table
from gatelag.plans.airport_hours import select_hour_columns
from gatelag.plans.flights import select_departures
from gatelag.schemas import (
    AIRPORT_HOURS,
    CLEANED_HOURS,
    DATASET_KEY,
    FLIGHTS,
    HOUR_METRICS,
    REPORT_PAGES,
    STATIONS,
)
from gatelag.sources.report_pages import FAILURE_COLUMNS, explode_hours, read_reports
from gatelag.workspace import (
    StoragePath,
    broadcast_if_small,
    checkpoint,
    removing_intermediates,
    new_scratch_path,
    repartition_for_parallelism,
)

HOUR_KEY = ["airport", "report_date", "report_hour"]
HOUR_PARTITIONS = ["airport", "report_year"]
# Lineage columns that rank an hour's versions, in order of precedence. Initial load rows have only `src_seq`.
HOUR_VERSION = ["saved_at", "file_path", "row_no", "src_seq"]
CURRENT_HOURS = StructType(
    [
        *[CLEANED_HOURS[name] for name in [*HOUR_KEY, *HOUR_METRICS]],
        *[
            REPORT_PAGES["saved_at"],
            REPORT_PAGES["file_path"],
            StructField("row_no", IntegerType()),
        ],
        *[CLEANED_HOURS["src_seq"], StructField("report_year", IntegerType())],
    ]
)


def get_latest_hours(versions: DataFrame) -> DataFrame:
    """Return the latest whole record per airport-hour. Nulls sort first, so any page supersedes the initial load.

    `src_seq` is preserved from the initial load even when superseded, to distinguish updates from inserts.
    """
    latest = F.max_by(
        F.struct(*HOUR_METRICS, "saved_at", "file_path", "row_no"),
        F.struct(*HOUR_VERSION),
    )
    return (
        versions.groupBy(*HOUR_KEY)
        .agg(latest.alias("newest"), F.max("src_seq").alias("src_seq"))
        .select(
            *HOUR_KEY, "newest.*", "src_seq", F.year("report_date").alias("report_year")
        )
    )


def load_initial_hours(raw_hours: DataFrame, output_dir: str) -> None:
    """Load `current_hours` from earlier downloads, and quarantine rows that lack a parseable date or an hour."""
    hours = select_hour_columns(raw_hours)
    report_date = parse_date(F.col("report_date"))
    has_key = report_date.isNotNull() & F.isnotnull("report_hour")
    hours.filter(~has_key).write.mode("overwrite").parquet(
        f"{output_dir}/quarantine/stored_hours"
    )

    versions = hours.filter(has_key).withColumns(
        {
            "airport": F.col("ds_airport"),
            "report_date": report_date,
            "saved_at": F.lit(None).cast("timestamp_ntz"),
            "file_path": F.lit(None).cast("string"),
            "row_no": F.lit(None).cast("int"),
        }
    )
    (
        get_latest_hours(versions)
        .hint("rebalance", *HOUR_PARTITIONS)
        .write.mode("overwrite")
        .partitionBy(*HOUR_PARTITIONS)
        .parquet(f"{output_dir}/current_hours")
    )


def ensure_initial_hours(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Load `current_hours` from `airport_hours`, unless the initial load has already completed in `output_dir`."""
    initial_load_marker = StoragePath(spark, f"{output_dir}/finished/initial_hours")
    if not initial_load_marker.exists():
        load_initial_hours(
            spark.read.schema(AIRPORT_HOURS).parquet(
                f"{input_dir}/airport_hours.parquet"
            ),
            output_dir,
        )
        initial_load_marker.touch()


def read_hours(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read `current_hours`: one row per airport-hour, with lineage to its page or source row."""
    return spark.read.schema(CURRENT_HOURS).parquet(f"{output_dir}/current_hours")


@removing_intermediates()
def apply_report_pages(pages: DataFrame, output_dir: str, delivery: str) -> DataFrame:
    """Upsert a batch of pages into `current_hours` and return that table.

    Failed pages and rows without an hour are quarantined in the partition named by `delivery`.
    """
    reports = checkpoint(read_reports(pages))
    failures = reports.filter(F.isnotnull("error")).select(*FAILURE_COLUMNS)
    failures.write.mode("overwrite").parquet(
        f"{output_dir}/quarantine/pages/delivery={delivery}"
    )

    hours = explode_hours(reports).select(
        *HOUR_KEY, *HOUR_METRICS, "saved_at", "file_path", "row_no"
    )
    null_key_rows = hours.filter(F.isnull("report_hour"))
    null_key_rows.write.mode("overwrite").parquet(
        f"{output_dir}/quarantine/page_hours/delivery={delivery}"
    )

    updates = hours.filter(F.isnotnull("report_hour")).withColumns(
        {"src_seq": F.lit(None).cast("long"), "report_year": F.year("report_date")}
    )
    path = f"{output_dir}/current_hours"
    merge_into_table(
        updates,
        path,
        HOUR_PARTITIONS,
        lambda stored, new: get_latest_hours(stored.unionByName(new)),
    )
    return read_hours(pages.sparkSession, output_dir)


def upsert_airport_hours(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delivery: str = "latest",
) -> DataFrame:
    """Upsert newly downloaded report pages into the hourly table, keeping the latest version of each airport-hour.

    The first run on an output directory loads the table from `airport_hours`; later runs only apply pages.
    """
    output_dir = output_dir or new_scratch_path(spark, "upsert_airport_hours")
    ensure_initial_hours(spark, input_dir, output_dir)
    pages = spark.read.schema(REPORT_PAGES).parquet(f"{input_dir}/report_pages.parquet")
    current_hours = apply_report_pages(
        repartition_for_parallelism(pages), output_dir, delivery
    )
    action = (
        F.when(F.isnull("file_path"), "kept")
        .when(F.isnull("src_seq"), "inserted")
        .otherwise("updated")
    )
    return current_hours.select(
        *HOUR_KEY, *HOUR_METRICS, "file_path", action.alias("action")
    )


def flag_late_departures(departures: DataFrame) -> DataFrame:
    """Add `is_late`, true if a departure with a later date precedes the row in its airport-year's source order.

    Only each day's minimum `src_seq` is needed, so the window runs over daily aggregates rather than flights.
    """
    later_days = (
        Window.partitionBy(*DATASET_KEY)
        .orderBy(F.desc("flight_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoffs = (
        departures.groupBy(*DATASET_KEY, "flight_date")
        .agg(F.min("src_seq").alias("first_seq"))
        .select(
            *DATASET_KEY,
            "flight_date",
            F.min("first_seq").over(later_days).alias("deadline"),
        )
    )
    is_late = F.coalesce(F.col("src_seq") > F.col("deadline"), F.lit(False))
    with_cutoff = departures.join(
        broadcast_if_small(cutoffs), [*DATASET_KEY, "flight_date"]
    )
    return with_cutoff.select(*departures.columns, is_late.alias("is_late"))


def insert_new_departures(incoming: DataFrame, path: str) -> None:
    """Insert departures not yet stored. The key is `src_seq`, so a correction is stored alongside its original."""

    def append_new(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return stored.unionByName(
            updates.join(stored.hint("merge"), "src_seq", "left_anti")
        )

    # Filter out existing records first to avoid rewriting airport-years with no new rows.
    stored_keys = (
        incoming.sparkSession.read.schema(incoming.schema)
        .parquet(path)
        .select("src_seq")
    )
    merge_into_table(
        checkpoint(incoming.join(stored_keys.hint("merge"), "src_seq", "left_anti")),
        path,
        DATASET_KEY,
        append_new,
    )


def backfill_late_flights(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the departures received in date order, then backfill late records into only the affected airport-years.

    Returns the initial, late-arriving and final row counts per airport-year.
    Subsequent runs insert all new source records, late or not, so the table matches a full load.
    """
    output_dir = output_dir or new_scratch_path(spark, "backfill_late_flights")
    flights = spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    departures = select_departures(flights, stations)
    flagged = flag_late_departures(departures)

    path = f"{output_dir}/departures"
    counts_path = f"{output_dir}/audits/all/first_load"
    initial_load_marker = StoragePath(spark, f"{output_dir}/finished/first_departures")
    if not initial_load_marker.exists():
        in_order = flagged.filter(~F.col("is_late")).drop("is_late")
        in_order.hint("rebalance", *DATASET_KEY).write.mode("overwrite").partitionBy(
            *DATASET_KEY
        ).parquet(path)
        stored = spark.read.schema(departures.schema).parquet(path)
        stored.groupBy(*DATASET_KEY).agg(F.count("*").alias("first_rows")).write.mode(
            "overwrite"
        ).parquet(counts_path)
        initial_load_marker.touch()

    insert_new_departures(departures, path)

    late_records = flagged.filter(F.col("is_late"))
    final = spark.read.schema(departures.schema).parquet(path)
    return (
        final.groupBy(*DATASET_KEY)
        .agg(
            F.count("*").alias("final_rows"),
            F.count_if(F.col("dep_del15") == 1).alias("final_delayed"),
        )
        .join(spark.read.parquet(counts_path), DATASET_KEY, "left")
        .join(
            late_records.groupBy(*DATASET_KEY).agg(F.count("*").alias("late_rows")),
            DATASET_KEY,
            "left",
        )
        .fillna(0)
        .select(*DATASET_KEY, "first_rows", "late_rows", "final_rows", "final_delayed")
        .withColumn("rebuilt", F.col("late_rows") > 0)
    )
