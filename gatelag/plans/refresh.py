"""Incremental refresh of the stored merged departures when new report pages arrive.

A refresh does not need raw flights or weather: it rejoins an airport-year's stored rows to their previous
hour. Stale airport-years are detected by comparing a checksum of their rows in the hourly table with the
checksum from the last refresh. Pages can therefore arrive out of order or more than once, and the next
refresh completes any interrupted one, regardless of which pages it receives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.functions.scope import build_partition_glob
from gatelag.operators.time_blocks import plan_time_blocks
from gatelag.operators.unknown_columns import pack_unknown_columns, stored_schema
from gatelag.plans.flights import (
    assign_to_airports,
    filter_completed_flights,
    with_scheduled_departure,
)
from gatelag.plans.incremental import (
    HOUR_KEY,
    HOUR_VERSION,
    apply_report_pages,
    ensure_initial_hours,
    read_hours,
)
from gatelag.plans.merge import (
    MERGED_ORDER,
    audit_stored_merge,
    count_departures,
    match_hours_in_blocks,
    merged_table,
    select_merged_columns,
    store_merge,
)
from gatelag.plans.weather import (
    decode_reports,
    fill_weather_gaps,
    filter_hourly_reports,
)
from gatelag.schemas import (
    DATASET_KEY,
    FLIGHTS,
    HOUR_METRICS,
    MERGED,
    REPORT_PAGES,
    STATIONS,
    WEATHER_OBS,
)
from gatelag.workspace import (
    StoragePath,
    broadcast_if_small,
    checkpoint,
    removing_intermediates,
    new_scratch_path,
    repartition_for_parallelism,
)

MATCHED_FIGURES = [f"apt_{name}" for name in HOUR_METRICS]
HOUR_MATCH = [
    "lookup_hour",
    *[name for name in MERGED.names if name.startswith("apt_")],
]


def as_cleaned_hours(current_hours: DataFrame) -> DataFrame:
    """Add the merge's join keys to the hourly table, using the report date's year and the unadjusted report hour."""
    hour_start = F.timestamp_add(
        "HOUR", "report_hour", F.col("report_date").cast("timestamp_ntz")
    )
    key_columns = {"ds_airport": F.col("airport"), "ds_year": F.col("report_year")}
    return current_hours.withColumns({**key_columns, "hour_start": hour_start})


@removing_intermediates()
def refresh_hour_matches(spark: SparkSession, store_dir: str, delivery: str) -> None:
    """Rebuild and audit the `merged` partitions whose hours were changed by report pages since the last refresh.

    Only the `HOUR_MATCH` columns are updated, and files in other airport-year partitions are not rewritten.
    """
    hours = as_cleaned_hours(read_hours(spark, store_dir))
    checksum = F.bit_xor(F.xxhash64(*HOUR_KEY, *HOUR_VERSION, *HOUR_METRICS)).alias(
        "checksum"
    )
    current_state = checkpoint(
        hours.filter(F.isnotnull("file_path")).groupBy(*DATASET_KEY).agg(checksum)
    )
    state_path = f"{store_dir}/finished/refreshed_hours"
    StoragePath(spark, state_path).make_folder()
    previous_state = spark.read.schema(current_state.schema).parquet(state_path)
    stale_partitions = broadcast_if_small(
        current_state.join(previous_state, current_state.columns, "left_anti").select(
            *DATASET_KEY
        )
    )

    # Only one key per stale airport-year is collected to the driver.
    partition_glob = build_partition_glob(stale_partitions.collect())
    table = merged_table(
        spark,
        store_dir,
        stored_schema(spark, f"{store_dir}/merged", MERGED, partition_glob),
    )
    affected_hours = hours.join(stale_partitions, DATASET_KEY, "left_semi")
    expected_counts = []

    def rejoin_hours(stored: DataFrame) -> DataFrame:
        expected_counts.append(checkpoint(count_departures(stored)))
        departures = pack_unknown_columns(stored, MERGED.names).drop(*HOUR_MATCH)
        blocks = plan_time_blocks(departures, DATASET_KEY, "sched_dep")
        return select_merged_columns(
            match_hours_in_blocks(departures, affected_hours, blocks)
        )

    table.rebuild(stale_partitions, rejoin_hours, MERGED_ORDER, in_blocks=True)
    audit_stored_merge(
        expected_counts[0],
        table.read(partition_glob),
        f"{store_dir}/audits/refresh/delivery={delivery}",
    )
    current_state.coalesce(1).write.mode("overwrite").parquet(state_path)


@removing_intermediates()
def refresh_with_pages(
    pages: DataFrame, store_dir: str, delivery: str = "latest"
) -> DataFrame:
    """Apply a delivery of pages to `current_hours` and `merged` in `store_dir`, and return each departure's hour match.

    `match_change` compares it with the baseline from before the first refresh: 'gained', 'lost', 'revised' or 'same'.
    """
    spark = pages.sparkSession
    baseline_path = f"{store_dir}/first_hour_matches"
    # Departures in the same hour share a match, so the baseline snapshot needs only one row per matched hour.
    baseline_marker = StoragePath(spark, f"{store_dir}/finished/first_hour_matches")
    if not baseline_marker.exists():
        matched = (
            merged_table(spark, store_dir).read().filter(F.isnotnull("apt_hour_start"))
        )
        baseline_metrics = F.min(F.struct(*MATCHED_FIGURES)).alias("first_figures")
        matched.groupBy(*DATASET_KEY, "lookup_hour").agg(baseline_metrics).write.mode(
            "overwrite"
        ).parquet(baseline_path)
        baseline_marker.touch()

    apply_report_pages(pages, store_dir, delivery)
    refresh_hour_matches(spark, store_dir, delivery)

    was_matched = F.isnotnull("first_figures")
    is_matched = F.isnotnull("apt_hour_start")
    change_type = (
        F.when(is_matched & ~was_matched, "gained")
        .when(was_matched & ~is_matched, "lost")
        .when(
            is_matched & (F.col("first_figures") != F.struct(*MATCHED_FIGURES)),
            "revised",
        )
        .otherwise("same")
    )
    return (
        merged_table(spark, store_dir)
        .read()
        .join(spark.read.parquet(baseline_path), [*DATASET_KEY, "lookup_hour"], "left")
        .select(
            *DATASET_KEY,
            "src_seq",
            "sched_dep",
            "apt_hour_start",
            *MATCHED_FIGURES,
            change_type.alias("match_change"),
        )
    )


def refresh_merged_departures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delivery: str = "latest",
) -> DataFrame:
    """Refresh the stored merged departures from `report_pages` and report which matches have changed.

    The first run for an output directory initializes `current_hours` from `airport_hours`, then builds `merged`
    from that table and the raw flights and weather. Later runs read only the pages from `input_dir`.
    """
    output_dir = output_dir or new_scratch_path(spark, "refresh_merged_departures")
    ensure_initial_hours(spark, input_dir, output_dir)
    initial_merge_marker = StoragePath(spark, f"{output_dir}/finished/first_merge")
    if not initial_merge_marker.exists():
        flights = spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
        observations = spark.read.schema(WEATHER_OBS).parquet(
            f"{input_dir}/weather_obs.parquet"
        )
        stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
        store_merge(
            with_scheduled_departure(
                filter_completed_flights(assign_to_airports(flights, stations))
            ),
            as_cleaned_hours(read_hours(spark, output_dir)),
            lambda: fill_weather_gaps(
                decode_reports(filter_hourly_reports(observations, stations))
            ),
            output_dir,
        )
        initial_merge_marker.touch()

    pages = spark.read.schema(REPORT_PAGES).parquet(f"{input_dir}/report_pages.parquet")
    return refresh_with_pages(repartition_for_parallelism(pages), output_dir, delivery)
