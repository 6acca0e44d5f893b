"""Join flights to precomputed, bucketed lookup tables of airport hours and weather.

Flights are ingested and corrected far more often than the other two sources, so the hour index and the weather
spans can be computed once. Both are bucketed by airport-year and the time slot of the departures they
match. A merge then shuffles the departures once for both joins and never shuffles the lookups. Including
the slot in the key spreads a hub airport across all buckets, which limits skew.
"""

from datetime import timedelta
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.functions.scope import ALL, Scope
from gatelag.operators.ordering import join_spans, time_slot
from gatelag.plans.airport_hours import ONE_HOUR, select_hour_columns, with_hour_start
from gatelag.plans.flights import select_departures
from gatelag.plans.merge import (
    MERGED_ORDER,
    WEATHER_TOLERANCE,
    age_minutes,
    audit_stored_merge,
    count_departures,
    index_airport_hours,
    index_weather,
    merged_table,
    previous_hour,
    select_merged_columns,
)
from gatelag.plans.weather import (
    decode_reports,
    fill_weather_gaps,
    filter_hourly_reports,
)
from gatelag.schemas import (
    AIRPORT_HOURS,
    DATASET_KEY,
    FLIGHTS,
    MERGED,
    STATIONS,
    WEATHER_OBS,
)
from gatelag.workspace import (
    StoragePath,
    broadcast_if_small,
    checkpoint,
    computed_once,
    removing_intermediates,
    run_concurrently,
    new_scratch_path,
)

BUCKET_KEY = [*DATASET_KEY, "slot"]
# Minimum skew threshold: one task can handle a slot with fewer departures, whatever its share of the total.
MIN_CROWDED_ROWS = 100_000


class Lookups(NamedTuple):
    """The hour index and the weather spans, each with a `slot` column, and the settings used to write them."""

    hours: DataFrame
    weather: DataFrame
    n_buckets: int
    tolerance: timedelta


@removing_intermediates()
def store_lookups(
    hours: DataFrame,
    weather: DataFrame,
    folder: str,
    n_buckets: int,
    tolerance: timedelta = WEATHER_TOLERANCE,
) -> None:
    """Overwrite the lookups in `folder` from cleaned hours and weather, writing one sorted file per bucket."""
    spark = hours.sparkSession
    hour_index = index_airport_hours(hours).drop("lookup_hour")
    lookups = {
        "hours": hour_index.withColumn(
            "slot", time_slot(F.col("apt_hour_start") + ONE_HOUR)
        ),
        "weather": index_weather(weather, tolerance),
    }

    def write_lookup(name: str) -> None:
        # Bucketed writes require a catalog table. This one is external, so dropping it keeps its files.
        table = f"gatelag_{uuid4().hex}"
        writer = (
            lookups[name]
            .repartition(n_buckets, *BUCKET_KEY)
            .write.bucketBy(n_buckets, *BUCKET_KEY)
        )
        writer.sortBy(*BUCKET_KEY).saveAsTable(
            table, "parquet", "overwrite", path=f"{folder}/{name}"
        )
        spark.sql(f"DROP TABLE {table}")

    # The settings row is a commit marker. Clear it first so partially overwritten lookups can't be opened.
    settings = (
        spark.range(1, numPartitions=1)
        .select(F.lit(n_buckets), F.lit(tolerance))
        .toDF("n_buckets", "tolerance")
    )
    settings.limit(0).write.mode("overwrite").parquet(f"{folder}/settings")
    run_concurrently(spark, write_lookup, lookups)
    settings.write.mode("overwrite").parquet(f"{folder}/settings")


def open_lookups(spark: SparkSession, folder: str) -> Lookups | None:
    """Open the lookups in `folder` as bucketed scans from any session. Return None if missing or incomplete."""
    has_settings = StoragePath(spark, f"{folder}/settings").exists()
    settings = spark.read.schema("n_buckets int, tolerance interval day to second")
    if not has_settings or not (
        settings := settings.parquet(f"{folder}/settings").first()
    ):
        return None

    def read_lookup(name: str) -> DataFrame:
        table = f"gatelag_{uuid4().hex}"
        keys = ", ".join(BUCKET_KEY)
        path = f"{folder}/{name}"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table} ({spark.read.parquet(path).schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {settings.n_buckets} BUCKETS LOCATION '{location}'"
        )
        lookup = spark.table(table)
        spark.sql(f"DROP TABLE {table}")
        return lookup

    return Lookups(read_lookup("hours"), read_lookup("weather"), *settings)


def _join_by_slot(
    departures: DataFrame, hours: DataFrame, weather: DataFrame
) -> DataFrame:
    hour_keys = {key: f"hour_{key}" for key in BUCKET_KEY}
    same_slot = [F.col(key) == F.col(hour_key) for key, hour_key in hour_keys.items()]
    # An equality would make the hour an equi-join key, so the join keys would no longer match the bucket columns.
    same_hour = F.col("lookup_hour").between(
        F.col("apt_hour_start"), F.col("apt_hour_start")
    )
    with_hours = departures.join(
        hours.withColumnsRenamed(hour_keys), [*same_slot, same_hour], "left"
    )
    matched = join_spans(with_hours, weather, DATASET_KEY, "sched_dep", "obs_time")
    age_columns = {
        "apt_age_minutes": age_minutes("apt_hour_start"),
        "obs_age_minutes": age_minutes("obs_time"),
    }
    return select_merged_columns(matched.withColumns(age_columns))


def merge_with_lookups(
    departures: DataFrame, lookups: Lookups, min_crowded_rows: int = MIN_CROWDED_ROWS
) -> DataFrame:
    """Join departures to the lookups, returning the same rows as `merge_sources`. Reads `departures` more than once.

    Adaptive query execution can't split a bucket. Departures in skewed slots (those larger than the average
    bucket) are therefore broadcast-joined to their few matching hours and reports instead of being shuffled.
    """
    with_slot = departures.withColumns(
        {"slot": time_slot(F.col("sched_dep")), "lookup_hour": previous_hour()}
    )
    skew_threshold = max(min_crowded_rows, departures.count() // lookups.n_buckets)
    # Fewer than `n_buckets` slots can exceed the threshold.
    hot_keys = checkpoint(
        with_slot.groupBy(*BUCKET_KEY)
        .count()
        .filter(F.col("count") > skew_threshold)
        .drop("count")
    )
    if hot_keys.isEmpty():
        return _join_by_slot(with_slot, lookups.hours, lookups.weather)

    hot_keys = F.broadcast(hot_keys)
    hot_lookups = [
        broadcast_if_small(df.join(hot_keys, BUCKET_KEY, "left_semi"))
        for df in [lookups.hours, lookups.weather]
    ]
    non_skewed = _join_by_slot(
        with_slot.join(hot_keys, BUCKET_KEY, "left_anti"),
        lookups.hours,
        lookups.weather,
    )
    return non_skewed.unionByName(
        _join_by_slot(with_slot.join(hot_keys, BUCKET_KEY, "left_semi"), *hot_lookups)
    )


@removing_intermediates()
def merge_from_lookups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scope: Scope = ALL,
    run_id: str = "initial",
    tolerance: timedelta = WEATHER_TOLERANCE,
) -> DataFrame:
    """Join the flights in scope to bucketed hour and weather lookups, which are built only on the first run.

    Overwrites and audits the in-scope airport-years in `merged`, like `merge_departures` without its quality gate.
    The lookups cover all airports and years, are stored in `lookups/<run_id>` and have one bucket per shuffle
    partition. Changing `run_id` or `tolerance` rebuilds them, e.g. to pick up new hourly or weather data.
    """
    output_dir = output_dir or new_scratch_path(spark, "merge_from_lookups")
    flights = spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")

    lookup_dir = f"{output_dir}/lookups/{run_id}"
    lookups = open_lookups(spark, lookup_dir)
    if lookups is None or lookups.tolerance != tolerance:
        raw_hours = spark.read.schema(AIRPORT_HOURS).parquet(
            f"{input_dir}/airport_hours.parquet"
        )
        observations = spark.read.schema(WEATHER_OBS).parquet(
            f"{input_dir}/weather_obs.parquet"
        )
        weather = fill_weather_gaps(
            decode_reports(filter_hourly_reports(observations, stations))
        )
        n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        store_lookups(
            with_hour_start(select_hour_columns(raw_hours)),
            weather,
            lookup_dir,
            n_buckets,
            tolerance,
        )
        lookups = open_lookups(spark, lookup_dir)

    with computed_once(select_departures(flights, stations, scope)) as departures:
        expected_counts = checkpoint(count_departures(departures))
        merged = merge_with_lookups(departures, lookups).hint("rebalance", *DATASET_KEY)
        merged = merged.sortWithinPartitions(*DATASET_KEY, *MERGED_ORDER)
        audit_dir = f"{output_dir}/audits/{scope.name}/merge_from_lookups"
        audit = partial(
            audit_stored_merge,
            expected_counts,
            audit_dir=audit_dir,
            tolerance=tolerance,
        )
        return (
            merged_table(spark, output_dir)
            .replace(merged, scope.folders(), audit)
            .select(*MERGED.names)
        )
