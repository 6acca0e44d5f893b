"""Streaming jobs that each maintain a summary of one source: pages, daily delays, latest weather and duplicate keys.

A streaming source path must be a directory or a glob. The braces in `{flights.parquet}` make it a glob,
so a table can be either a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.functions.measures import delay_rates
from gatelag.functions.parsing import parse_date, parse_time
from gatelag.operators.partitions import PartitionedTable, merge_into_table
from gatelag.plans.flights import select_departures
from gatelag.plans.weather import decode_reports, filter_hourly_reports
from gatelag.schemas import (
    FLIGHT_KEY,
    FLIGHTS,
    HOURLY_FIELDS,
    REPORT_PAGES,
    STATIONS,
    WEATHER_FLAGS,
    WEATHER_OBS,
)
from gatelag.sources.report_pages import (
    FAILURE_COLUMNS,
    HOUR_ROW_COLUMNS,
    explode_hours,
    read_reports,
)
from gatelag.streaming import FILES_PER_BATCH
from gatelag.workspace import (
    StoragePath,
    checkpoint,
    removing_intermediates,
    run_concurrently,
    new_scratch_path,
    repartition_for_parallelism,
)

PAGE_TOTALS = (
    "file_path string, saved_at timestamp_ntz, airport string, report_date date, "
    "n_rows long, total_departures long, total_arrivals long"
)
# Flights without a parseable date are distributed across this many days' worth of shards.
UNDATED_DAYS = 16
REPEATED_KEYS = (
    "first_seq long, last_seq long, n_rows long, "
    "flight_date string, airline string, flight_number int, origin string, dest string, crs_dep_time double"
)


def stream_report_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest report pages incrementally and return the latest valid report for each airport and day.

    Each micro-batch adds a partition to the `hours`, `failures` and `pages` tables. Writes are
    idempotent: a replayed batch overwrites its own partitions, so each page is stored exactly once.
    """
    stream_dir = f"{output_dir or new_scratch_path(spark, 'stream_report_pages')}/streams/report_pages"
    page_reader = spark.readStream.schema(REPORT_PAGES).option(
        "maxFilesPerTrigger", files_per_batch
    )

    @removing_intermediates()
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        reports = checkpoint(read_reports(repartition_for_parallelism(batch_df)))
        hours = explode_hours(reports)
        totals = hours.groupBy("file_path").agg(
            F.count("*").alias("n_rows"),
            F.sum("scheduled_departures").alias("total_departures"),
            F.sum("scheduled_arrivals").alias("total_arrivals"),
        )
        valid_pages = reports.filter(F.isnull("error")).select(
            "file_path", "saved_at", "airport", "report_date"
        )
        tables = {
            "hours": hours.select(*HOUR_ROW_COLUMNS),
            "failures": reports.filter(F.isnotnull("error")).select(*FAILURE_COLUMNS),
            "pages": valid_pages.join(totals, "file_path", "left").fillna(0),
        }

        def write_table(name: str) -> None:
            tables[name].write.mode("overwrite").parquet(
                f"{stream_dir}/{name}/batch_id={batch_id}"
            )

        run_concurrently(spark, write_table, tables)

    StoragePath(spark, f"{stream_dir}/pages").make_folder()
    (
        page_reader.parquet(f"{input_dir}/{{report_pages.parquet}}")
        .writeStream.foreachBatch(ingest_batch)
        .option("checkpointLocation", f"{stream_dir}/progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )

    metric_cols = ["n_rows", "total_departures", "total_arrivals"]
    return (
        spark.read.schema(PAGE_TOTALS)
        .parquet(f"{stream_dir}/pages")
        .groupBy("airport", "report_date")
        .agg(
            F.count("*").alias("n_pages"),
            F.max(F.struct("saved_at", "file_path", *metric_cols)).alias("newest"),
        )
        .select(
            "airport",
            "report_date",
            "newest.file_path",
            "n_pages",
            *[f"newest.{name}" for name in metric_cols],
        )
    )


def stream_daily_delays(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update daily departure counts and delay rates per airport as flight records arrive.

    The state holds one row per airport and day. Each micro-batch rewrites only the month partitions it affects.
    """
    stream_dir = f"{output_dir or new_scratch_path(spark, 'stream_daily_delays')}/streams/daily_delays"
    flights = (
        spark.readStream.schema(FLIGHTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{input_dir}/{{flights.parquet}}")
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    daily_delays = (
        select_departures(flights, stations)
        .groupBy("ds_airport", F.col("sched_dep").cast("date").alias("dep_day"))
        .agg(*delay_rates())
        .withColumn("dep_month", F.trunc("dep_day", "month"))
    )

    def keep_latest_version(existing: DataFrame, updates: DataFrame) -> DataFrame:
        # Daily counts increase monotonically, so the version with the most flights is the latest.
        agg_exprs = [
            F.max_by(name, "n_flights").alias(name)
            for name in ["n_flights", "dep_rate", "arr_rate"]
        ]
        return (
            existing.unionByName(updates)
            .groupBy("ds_airport", "dep_day", "dep_month")
            .agg(*agg_exprs)
        )

    @removing_intermediates()
    def upsert_daily_delays(batch_df: DataFrame, _batch_id: int) -> None:
        merge_into_table(
            checkpoint(batch_df),
            f"{stream_dir}/days",
            ["dep_month"],
            keep_latest_version,
        )

    StoragePath(spark, f"{stream_dir}/days").make_folder()
    (
        daily_delays.writeStream.outputMode("update")
        .foreachBatch(upsert_daily_delays)
        .option("checkpointLocation", f"{stream_dir}/progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return (
        spark.read.schema(daily_delays.schema)
        .parquet(f"{stream_dir}/days")
        .drop("dep_month")
    )


def stream_latest_weather(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest weather report per airport by event time, so an older report never overwrites it.

    The state holds one row per airport in `stations`. Observations with an unknown station or an
    unparseable timestamp are appended to `quarantine`.
    """
    stream_dir = f"{output_dir or new_scratch_path(spark, 'stream_latest_weather')}/streams/latest_weather"
    observations = (
        spark.readStream.schema(WEATHER_OBS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{input_dir}/{{weather_obs.parquet}}")
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")

    adverse_weather = F.greatest(*WEATHER_FLAGS).alias("adverse_weather")
    report = F.struct(
        "obs_time", "src_seq", "visibility", "wind_speed", adverse_weather
    )
    latest_weather = (
        decode_reports(filter_hourly_reports(observations, stations))
        .filter(F.isnotnull("obs_time"))
        .groupBy("ds_airport")
        .agg(F.count("*").alias("n_reports"), F.max(report).alias("latest"))
        .select("ds_airport", "n_reports", "latest.*")
        .select(
            "ds_airport",
            "n_reports",
            "src_seq",
            "obs_time",
            "visibility",
            "wind_speed",
            "adverse_weather",
        )
    )
    has_invalid_time = parse_time(F.col("obs_time")).isNull()
    reason = F.when(F.isnull("airport"), "unlisted station").when(
        has_invalid_time, "unreadable time"
    )
    rejected = (
        observations.join(stations, "station", "left")
        .select(
            "src_seq",
            "station",
            "ds_year",
            "obs_time",
            *HOURLY_FIELDS,
            reason.alias("reason"),
        )
        .filter(F.isnotnull("reason"))
    )

    StoragePath(spark, f"{stream_dir}/current").make_folder()
    (
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", f"{stream_dir}/quarantine_progress")
        .trigger(availableNow=True)
        .start(f"{stream_dir}/quarantine")
        .awaitTermination()
    )
    (
        latest_weather.writeStream.outputMode("complete")
        .foreachBatch(
            lambda batch_df, _batch_id: batch_df.write.mode("overwrite").parquet(
                f"{stream_dir}/current"
            )
        )
        .option("checkpointLocation", f"{stream_dir}/progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(latest_weather.schema).parquet(f"{stream_dir}/current")


def stream_repeated_flight_keys(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    shards_per_day: int = 1,
) -> DataFrame:
    """Detect duplicate flight keys in the stream, regardless of how far apart the records arrive.

    Almost every key is unique, so the cardinality is too high for a state store without eviction.
    Instead, running counts are stored in the `keys` table and duplicates in `repeats`, both partitioned by
    flight date and key hash. Each micro-batch rewrites only the partitions containing its keys. Increase
    `shards_per_day` for high daily volumes, and keep it fixed for the lifetime of the tables.
    """
    stream_dir = f"{output_dir or new_scratch_path(spark, 'stream_repeated_flight_keys')}/streams/repeated_flight_keys"
    flights = (
        spark.readStream.schema(FLIGHTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{input_dir}/{{flights.parquet}}")
    )
    partition_cols = ["day", "shard"]
    day = parse_date(F.col("flight_date")).cast("string")
    n_shards = F.when(day.isNull(), UNDATED_DAYS).otherwise(1) * shards_per_day
    flight_keys = flights.withColumn(
        "crs_dep_time", F.nanvl("crs_dep_time", F.lit(None))
    ).select(
        "src_seq",
        *FLIGHT_KEY,
        F.coalesce(day, F.lit("undated")).alias("day"),
        F.pmod(F.hash(*FLIGHT_KEY), n_shards).alias("shard"),
    )

    def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        # Each key stores its last batch ID and its first `src_seq` in that batch, which makes replays idempotent.
        return (
            existing.unionByName(
                updates.join(
                    existing.hint("merge"), ["last_batch", "batch_seq"], "left_anti"
                )
            )
            .groupBy(*partition_cols, *FLIGHT_KEY)
            .agg(
                F.min("first_seq").alias("first_seq"),
                F.max("last_seq").alias("last_seq"),
                F.sum("n_rows").alias("n_rows"),
                F.max("last_batch").alias("last_batch"),
                F.max_by("batch_seq", "last_batch").alias("batch_seq"),
            )
        )

    @removing_intermediates()
    def update_duplicate_keys(batch_df: DataFrame, batch_id: int) -> None:
        counts = checkpoint(
            batch_df.groupBy(*partition_cols, *FLIGHT_KEY)
            .agg(
                F.min("src_seq").alias("first_seq"),
                F.max("src_seq").alias("last_seq"),
                F.count("*").alias("n_rows"),
            )
            .withColumns(
                {
                    "last_batch": F.lit(batch_id).cast("long"),
                    "batch_seq": F.col("first_seq"),
                }
            )
        )
        merge_into_table(counts, f"{stream_dir}/keys", partition_cols, merge_counts)

        # A duplicate key stays a duplicate, so the dynamic overwrite never needs to clear a partition of `repeats`.
        (
            PartitionedTable(spark, f"{stream_dir}/keys", counts.schema, partition_cols)
            .read_touched(counts)
            .filter(F.col("n_rows") > 1)
            .select(*partition_cols, *FLIGHT_KEY, "first_seq", "last_seq", "n_rows")
            .hint("rebalance", *partition_cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(f"{stream_dir}/repeats")
        )

    StoragePath(spark, f"{stream_dir}/repeats").make_folder()
    (
        flight_keys.writeStream.foreachBatch(update_duplicate_keys)
        .option("checkpointLocation", f"{stream_dir}/progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return (
        spark.read.schema(REPEATED_KEYS)
        .parquet(f"{stream_dir}/repeats")
        .drop(*partition_cols)
    )
