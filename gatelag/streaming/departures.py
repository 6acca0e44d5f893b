"""Streaming jobs that enrich incoming departures with congestion metrics, weather and delay warnings.

A streaming source path must be a directory or a glob. The braces in `{flights.parquet}` make it a glob,
so a table can be either a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.models.datasets import FIRST_TEST_YEAR, cut_dataset, derive_features
from gatelag.models.training import score_with_saved_model, train_and_save
from gatelag.operators.ordering import build_validity_spans
from gatelag.operators.partitions import PartitionedTable, merge_into_table
from gatelag.plans.airport_hours import select_hour_columns, with_hour_start
from gatelag.plans.flights import select_departures
from gatelag.plans.merge import (
    WEATHER_TOLERANCE,
    attach_latest_weather,
    attach_previous_hour,
    index_airport_hours,
    with_analysis_columns,
)
from gatelag.plans.weather import (
    decode_reports,
    fill_weather_gaps,
    filter_hourly_reports,
)
from gatelag.schemas import AIRPORT_HOURS, DATASET_KEY, FLIGHTS, STATIONS, WEATHER_OBS
from gatelag.streaming import FILES_PER_BATCH
from gatelag.workspace import (
    StoragePath,
    checkpoint,
    removing_intermediates,
    new_scratch_path,
)

WEATHER_MATCHES = (
    "ds_airport string, ds_year int, src_seq long, sched_dep timestamp_ntz, "
    "obs_seq long, obs_time timestamp_ntz, obs_age_minutes double"
)
# Partitions per week in the weather stream, regardless of the number of airports. Changing it changes the table layout.
AIRPORT_SHARDS = 4
WARNINGS = "ds_airport string, src_seq long, sched_dep timestamp_ntz, probability double, warned boolean"


def stream_departure_congestion(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Enrich streaming departures with the previous hour's airport traffic and taxi delay."""
    stream_dir = f"{output_dir or new_scratch_path(spark, 'stream_departure_congestion')}/streams/departure_congestion"
    flights = (
        spark.readStream.schema(FLIGHTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{input_dir}/{{flights.parquet}}")
    )
    hours = spark.read.schema(AIRPORT_HOURS).parquet(
        f"{input_dir}/airport_hours.parquet"
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")

    # Materialize the index so it isn't recomputed per batch and Spark picks the join strategy from its actual size.
    index_path = new_scratch_path(spark, "hour_index")
    index_airport_hours(with_hour_start(select_hour_columns(hours))).write.parquet(
        index_path
    )
    with_hours = attach_previous_hour(
        select_departures(flights, stations), spark.read.parquet(index_path)
    )
    congestion = with_analysis_columns(with_hours).select(
        *DATASET_KEY,
        "src_seq",
        "sched_dep",
        "lookup_hour",
        "total_traffic",
        "apt_avg_taxi_out_delay",
        "apt_age_minutes",
    )
    (
        congestion.hint("rebalance", *DATASET_KEY)
        .writeStream.format("parquet")
        .partitionBy(*DATASET_KEY)
        .option("checkpointLocation", f"{stream_dir}/progress")
        .trigger(availableNow=True)
        .start(f"{stream_dir}/departures")
        .awaitTermination()
    )
    return (
        spark.read.schema(congestion.schema)
        .parquet(f"{stream_dir}/departures")
        .select(*congestion.columns)
    )


def stream_departure_weather(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """As-of join streaming departures to the latest prior weather report, updating matches as late reports arrive.

    A stream-stream join can neither select the latest report nor retract a match, so state is stored in the
    `reports` and `matches` tables, partitioned by week and airport shard. Each micro-batch joins new departures
    to stored reports and new reports to stored departures, then rewrites only the partitions with inserted or
    updated rows. Files for other weeks are never listed. The result is independent of arrival order.
    """
    stream_dir = f"{output_dir or new_scratch_path(spark, 'stream_departure_weather')}/streams/departure_weather"
    flights = (
        spark.readStream.schema(FLIGHTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{input_dir}/{{flights.parquet}}")
    )
    observations = (
        spark.readStream.schema(WEATHER_OBS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{input_dir}/{{weather_obs.parquet}}")
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")

    partition_cols = ["week", "shard"]
    shard = F.pmod(F.hash("ds_airport"), F.lit(AIRPORT_SHARDS)).alias("shard")
    departures = select_departures(flights, stations).select(
        *DATASET_KEY,
        "src_seq",
        "sched_dep",
        F.trunc("sched_dep", "week").alias("week"),
        shard,
    )
    # A report from late Sunday can also match the first departures of the following week.
    valid_until = F.col("obs_time") + WEATHER_TOLERANCE
    valid_weeks = F.array_distinct(
        F.array(F.trunc("obs_time", "week"), F.trunc(valid_until, "week"))
    )
    reports = (
        decode_reports(filter_hourly_reports(observations, stations))
        .filter(F.isnotnull("obs_time"))
        .withColumns({"obs_seq": F.col("src_seq"), "week": F.explode(valid_weeks)})
        .select(*DATASET_KEY, "src_seq", "obs_seq", "obs_time", "week", shard)
    )
    recency = F.struct("obs_time", "obs_seq")

    def keep_latest_match(existing: DataFrame, updates: DataFrame) -> DataFrame:
        latest = F.max(F.struct("obs_time", "obs_seq", "obs_age_minutes")).alias("best")
        return (
            existing.unionByName(updates)
            .groupBy(departures.columns)
            .agg(latest)
            .select(*departures.columns, "best.*")
        )

    @removing_intermediates()
    def upsert_matches(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        new_reports = batch_df.filter(F.isnotnull("obs_time")).select(reports.columns)
        new_departures = batch_df.filter(F.isnotnull("sched_dep")).select(
            departures.columns
        )
        merge_into_table(
            new_reports,
            f"{stream_dir}/reports",
            partition_cols,
            lambda existing, updates: existing.unionByName(updates).distinct(),
        )

        candidate_reports = PartitionedTable(
            spark, f"{stream_dir}/reports", reports.schema, partition_cols
        ).read_touched(new_departures)
        candidate_spans, new_spans = (
            build_validity_spans(
                df.drop(*partition_cols), DATASET_KEY, "obs_time", WEATHER_TOLERANCE
            )
            for df in (candidate_reports, new_reports)
        )
        new_matches = attach_latest_weather(new_departures, candidate_spans)
        updated_matches = (
            PartitionedTable(
                spark, f"{stream_dir}/matches", new_matches.schema, partition_cols
            )
            .read_touched(new_reports)
            .select(*departures.columns, recency.alias("stored_recency"))
            .transform(attach_latest_weather, new_spans)
            .filter(recency > F.col("stored_recency"))
            .drop("stored_recency")
        )
        merge_into_table(
            checkpoint(new_matches.unionByName(updated_matches)),
            f"{stream_dir}/matches",
            partition_cols,
            keep_latest_match,
        )

    (
        departures.unionByName(reports, allowMissingColumns=True)
        .writeStream.foreachBatch(upsert_matches)
        .option("checkpointLocation", f"{stream_dir}/progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    StoragePath(spark, f"{stream_dir}/matches").make_folder()
    matches = spark.read.schema(WEATHER_MATCHES).parquet(f"{stream_dir}/matches")
    return matches.select(
        *DATASET_KEY, "src_seq", "sched_dep", "obs_seq", "obs_time", "obs_age_minutes"
    )


def stream_delay_warnings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming departures from 2024 onward with a saved model and flag likely delays before pushback.

    The first run trains the model on the available earlier flights and saves it. Later runs only load it,
    so scores are stable across restarts. Returns an empty DataFrame if no model can be trained.
    """
    stream_dir = f"{output_dir or new_scratch_path(spark, 'stream_delay_warnings')}/streams/delay_warnings"
    hours = spark.read.schema(AIRPORT_HOURS).parquet(
        f"{input_dir}/airport_hours.parquet"
    )
    observations = spark.read.schema(WEATHER_OBS).parquet(
        f"{input_dir}/weather_obs.parquet"
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")

    # Materialize the lookups so they aren't recomputed for training or per batch, and Spark knows their actual size.
    lookup_dir = new_scratch_path(spark, "conditions")
    weather = fill_weather_gaps(
        decode_reports(filter_hourly_reports(observations, stations))
    )
    index_airport_hours(with_hour_start(select_hour_columns(hours))).write.parquet(
        f"{lookup_dir}/hours"
    )
    build_validity_spans(
        weather, DATASET_KEY, "obs_time", WEATHER_TOLERANCE
    ).write.parquet(f"{lookup_dir}/weather")
    hour_index = spark.read.parquet(f"{lookup_dir}/hours")
    weather_spans = spark.read.parquet(f"{lookup_dir}/weather")

    def build_features(flights: DataFrame) -> DataFrame:
        with_hours = attach_previous_hour(
            select_departures(flights, stations), hour_index
        )
        return derive_features(
            with_analysis_columns(attach_latest_weather(with_hours, weather_spans))
        )

    in_scoring_period = F.year("sched_dep") >= FIRST_TEST_YEAR
    model_path = f"{stream_dir}/model"
    model_marker = StoragePath(spark, f"{stream_dir}/finished/model")
    if not model_marker.exists():
        history = build_features(
            spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
        ).filter(~in_scoring_period)
        if not train_and_save(checkpoint(cut_dataset(history, "m1")), model_path):
            return spark.createDataFrame([], WARNINGS)
        model_marker.touch()

    flight_stream = (
        spark.readStream.schema(FLIGHTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{input_dir}/{{flights.parquet}}")
    )
    (
        score_with_saved_model(
            build_features(flight_stream).filter(in_scoring_period), model_path
        )
        .select("ds_airport", "src_seq", "sched_dep", "probability", "warned")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{stream_dir}/progress")
        .trigger(availableNow=True)
        .start(f"{stream_dir}/scores")
        .awaitTermination()
    )
    return spark.read.schema(WARNINGS).parquet(f"{stream_dir}/scores")
