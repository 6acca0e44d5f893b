"""The point-in-time merge of departures with airport hours and weather, and the run that leads up to it.

Every departure gets what was known before it left: the airport's figures for the previous clock
hour, and the latest weather report that is at most 90 minutes old. Both come from the departure's
own airport-year. A departure without a match stays, with nulls, so the merge never loses a row.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatelag.functions.measures import (
    DELAYED,
    ON_TIME,
    TIMES_OF_DAY,
    VISIBILITY_BANDS,
    bucketize,
    count_conditions,
    round_float_noise,
)
from gatelag.functions.parsing import quoted
from gatelag.functions.scope import ALL, Scope
from gatelag.operators.distributions import count_values, describe
from gatelag.operators.ordering import (
    asof_join,
    build_validity_spans,
    with_nearest_non_null,
)
from gatelag.operators.partitions import PartitionedTable
from gatelag.operators.time_blocks import TIME_BLOCK, TimeBlocks, plan_time_blocks
from gatelag.operators.unknown_columns import (
    UNKNOWN_STRUCT,
    unknown_column_names,
    drop_empty_unknown,
    read_source,
    read_stage,
    unpack_unknown_columns,
)
from gatelag.plans.airport_hours import (
    HOUR_PREFIX,
    ONE_HOUR,
    UNUSED_HOUR_COLUMNS,
    select_hour_columns,
    process_airport_hours,
    run_hour_cleaning,
    with_hour_start,
)
from gatelag.plans.flights import (
    FLIGHT_PREFIX,
    UNUSED_FLIGHT_COLUMNS,
    assign_to_airports,
    filter_completed_flights,
    process_flights,
    run_flight_cleaning,
    select_departures,
    with_scheduled_departure,
)
from gatelag.plans.weather import (
    UNUSED_WEATHER_COLUMNS,
    WEATHER_PREFIX,
    decode_reports,
    fill_weather_gaps,
    filter_hourly_reports,
    process_weather,
    run_weather_cleaning,
)
from gatelag.schemas import (
    AIRPORT_HOURS,
    CLEANED_FLIGHTS,
    CLEANED_HOURS,
    CLEANED_WEATHER,
    DATASET_KEY,
    FLIGHT_KEY,
    FLIGHTS,
    HOUR_METRICS,
    MATCH_AGES,
    MERGED,
    PROCESSED_FLIGHTS,
    PROCESSED_HOURS,
    PROCESSED_WEATHER,
    STATIONS,
    WEATHER_COLUMNS,
    WEATHER_FLAGS,
    WEATHER_MEASURES,
    WEATHER_OBS,
)
from gatelag.workspace import (
    StoragePath,
    checkpoint,
    computed_once,
    removing_intermediates,
    run_concurrently,
    new_scratch_path,
)

logger = logging.getLogger(__name__)

WEATHER_TOLERANCE = timedelta(minutes=90)
PHASES = ["process", "clean", "merge"]
STAGE_TABLES = {
    "processed/flights": PROCESSED_FLIGHTS,
    "processed/airport_hours": PROCESSED_HOURS,
    "processed/weather": PROCESSED_WEATHER,
    "cleaned/flights": CLEANED_FLIGHTS,
    "cleaned/airport_hours": CLEANED_HOURS,
    "cleaned/weather": CLEANED_WEATHER,
    "merged": MERGED,
}
MERGED_ORDER = ["sched_dep", "src_seq"]
IN_BLOCK = [*DATASET_KEY, TIME_BLOCK]
MERGE_KEYS = {
    "flights": ["sched_dep", "flight_date", "origin", "dest"],
    "airport hours": ["hour_start", "airport", "report_date", "report_hour"],
    "weather": ["obs_time"],
}


def index_airport_hours(hours: DataFrame, by: Sequence[str] = DATASET_KEY) -> DataFrame:
    """The cleaned hours that a departure can match, one per `lookup_hour`, with their columns prefixed `apt_`.

    A row counts only under its own airport's exact code. An hour that a file holds more than once
    is left out, since nothing says which version is right.
    """
    values = [
        "report_date",
        "report_hour",
        *HOUR_METRICS,
        *[UNKNOWN_STRUCT] * (UNKNOWN_STRUCT in hours.columns),
    ]
    # Outside time blocks, grouping by `airport` too makes the later join shuffle this side again. Adaptive
    # execution splits an hour that holds too many departures only when both sides come straight from a shuffle.
    return (
        hours.filter(
            (F.col("airport") == F.col("ds_airport")) & F.isnotnull("hour_start")
        )
        .groupBy(
            *by,
            F.col("airport").alias("apt_airport"),
            F.col("hour_start").alias("apt_hour_start"),
        )
        .agg(
            F.count("*").alias("n_versions"),
            *[F.first(name).alias(f"apt_{name}") for name in values],
        )
        .filter(F.col("n_versions") == 1)
        .withColumn("lookup_hour", F.col("apt_hour_start"))
        .drop("n_versions")
    )


def previous_hour() -> Column:
    """The start of the last clock hour that is complete at scheduled departure: 13:00 for 14:35."""
    # date_trunc would pass through the session's zone and move the hour that daylight saving skips.
    midnight = F.col("sched_dep").cast("date").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour("sched_dep") - 1, midnight)


def age_minutes(time: str) -> Column:
    """How long before scheduled departure a matched time lies."""
    return (F.col("sched_dep") - F.col(time)).cast("long") / 60


def attach_previous_hour(
    departures: DataFrame, hour_index: DataFrame, by: Sequence[str] = DATASET_KEY
) -> DataFrame:
    """Add the figures of the `previous_hour`. An older hour never stands in."""
    return (
        departures.withColumn("lookup_hour", previous_hour())
        .join(hour_index, [*by, "lookup_hour"], "left")
        .withColumn("apt_age_minutes", age_minutes("apt_hour_start"))
    )


def attach_latest_weather(
    departures: DataFrame, weather_spans: DataFrame, by: Sequence[str] = DATASET_KEY
) -> DataFrame:
    """Add the whole report that is valid at scheduled departure, and its age; see `validity_spans`."""
    matched = asof_join(departures, weather_spans, by, "sched_dep", "obs_time")
    return matched.withColumn("obs_age_minutes", age_minutes("obs_time"))


def index_weather(
    weather: DataFrame,
    tolerance: timedelta = WEATHER_TOLERANCE,
    by: Sequence[str] = DATASET_KEY,
) -> DataFrame:
    """The cleaned reports that a departure can match, each with the span in which it is valid."""
    reports = weather.drop("position").withColumnRenamed(
        UNKNOWN_STRUCT, WEATHER_PREFIX + UNKNOWN_STRUCT
    )
    return build_validity_spans(reports, by, "obs_time", tolerance)


def select_merged_columns(matched: DataFrame) -> DataFrame:
    """A row's identity and those of the 59 columns that were loaded, then any unknown columns of the three sources.

    Those of the airport hours get their prefix, and the others theirs only where a name is taken.
    """
    packed = {
        UNKNOWN_STRUCT: FLIGHT_PREFIX,
        HOUR_PREFIX + UNKNOWN_STRUCT: HOUR_PREFIX,
        WEATHER_PREFIX + UNKNOWN_STRUCT: WEATHER_PREFIX,
    }
    loaded = set(matched.columns)
    merged = matched.select(
        *[name for name in [*MERGED.names, *packed] if name in loaded]
    )
    for struct, prefix in packed.items():
        if struct in loaded:
            merged = unpack_unknown_columns(
                merged, prefix, struct, always_prefix=prefix == HOUR_PREFIX
            )
    return merged


def match_hours_in_blocks(
    departures: DataFrame, hours: DataFrame, blocks: TimeBlocks
) -> DataFrame:
    """Deal departures and cleaned hours into `blocks`, and `attach_previous_hour` there."""
    hour_index = index_airport_hours(
        blocks.deal_lookup(hours, "hour_start", ONE_HOUR, ONE_HOUR), IN_BLOCK
    )
    return attach_previous_hour(
        blocks.deal_events(departures, "sched_dep"),
        hour_index.hint("shuffle_hash"),
        IN_BLOCK,
    )


def merge_sources(
    departures: DataFrame,
    hours: DataFrame,
    weather: DataFrame,
    tolerance: timedelta = WEATHER_TOLERANCE,
) -> DataFrame:
    """The merged table from cleaned departures, hours and weather: a row's identity and 59 columns.

    The departures' times are counted first, and then each source is shuffled once. A partition of the result is a
    bounded stretch of time in one or a few airport-years, so it can be sorted and written without another shuffle.
    """
    blocks = plan_time_blocks(departures, DATASET_KEY, "sched_dep")
    spans = index_weather(
        blocks.deal_lookup(weather, "obs_time", timedelta(0), tolerance),
        tolerance,
        IN_BLOCK,
    )
    with_hours = match_hours_in_blocks(departures, hours, blocks)
    return select_merged_columns(
        attach_latest_weather(with_hours, spans.hint("shuffle_hash"), IN_BLOCK)
    )


def merged_table(
    spark: SparkSession, output_dir: str, schema: StructType = MERGED
) -> PartitionedTable:
    """The table `merged` in the output folder of a merge."""
    return PartitionedTable(spark, f"{output_dir}/merged", schema, DATASET_KEY)


def with_analysis_columns(merged: DataFrame) -> DataFrame:
    """Add the eleven descriptive columns that reports share. One whose inputs weren't loaded is skipped."""
    loaded = set(merged.columns)
    helpers = {}
    if "sched_dep" in loaded:
        day = F.col("sched_dep").cast("date")
        hour = F.hour("sched_dep")
        helpers["dep_hour"] = hour
        helpers["dep_month"] = F.month(day)
        helpers["month_name"] = F.monthname(day)
        helpers["day_name"] = F.dayname(day)
        helpers["time_of_day"] = bucketize(hour, TIMES_OF_DAY)
    if {"apt_scheduled_departures", "apt_scheduled_arrivals"} <= loaded:
        helpers["total_traffic"] = F.try_add(
            "apt_scheduled_departures", "apt_scheduled_arrivals"
        )
    if flags := [flag for flag in WEATHER_FLAGS if flag in loaded]:
        helpers["condition_count"] = count_conditions(flags)
        helpers["adverse_weather"] = (helpers["condition_count"] > 0).cast("int")
    if "visibility" in loaded:
        helpers["visibility_band"] = bucketize(
            round_float_noise(F.col("visibility")), VISIBILITY_BANDS
        )
    for target, label in [("dep_del15", "dep_label"), ("arr_del15", "arr_label")]:
        if target in loaded:
            helpers[label] = F.when(F.col(target) == 0, ON_TIME).when(
                F.col(target) == 1, DELAYED
            )
    return merged.withColumns(helpers)


def full_analysis_view(
    spark: SparkSession,
    input_dir: str,
    scope: Scope = ALL,
    from_merged: bool = False,
    weather_columns: Sequence[str] = WEATHER_COLUMNS,
) -> DataFrame:
    """Every merged column and the eleven helpers, which is what reports and models start from.

    The four raw tables are cleaned and merged here, without storing a stage. Filling gaps is the dearest
    step of that, so a job that uses few `weather_columns` names just those. With `from_merged`, here and
    in every job that takes it, `input_dir` is instead the output folder of a merge, whose table is read.
    """
    if from_merged:
        if not StoragePath(spark, f"{input_dir}/merged").exists():
            raise FileNotFoundError(f"{input_dir} holds no merged table")
        return with_analysis_columns(
            merged_table(spark, input_dir).read(scope.folders()).select(*MERGED.names)
        )

    flights = spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
    raw_hours = spark.read.schema(AIRPORT_HOURS).parquet(
        f"{input_dir}/airport_hours.parquet"
    )
    observations = spark.read.schema(WEATHER_OBS).parquet(
        f"{input_dir}/weather_obs.parquet"
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")

    departures = select_departures(flights, stations, scope)
    hours = with_hour_start(select_hour_columns(raw_hours)).filter(scope.condition)
    weather = fill_weather_gaps(
        decode_reports(filter_hourly_reports(observations, stations, scope)),
        weather_columns,
    )
    return with_analysis_columns(merge_sources(departures, hours, weather))


def analysis_view(
    spark: SparkSession, input_dir: str, scope: Scope = ALL, from_merged: bool = False
) -> DataFrame:
    """Give every merged departure the eleven descriptive helper columns; `full_analysis_view` keeps the rest too."""
    view = full_analysis_view(
        spark,
        input_dir,
        scope,
        from_merged,
        weather_columns=["visibility", *WEATHER_FLAGS],
    )
    return view.select(
        *DATASET_KEY,
        "src_seq",
        *[name for name in view.columns if name not in MERGED.names],
    )


@removing_intermediates()
def merge_departures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scope: Scope = ALL,
    strict: bool = False,
    tolerance: timedelta = WEATHER_TOLERANCE,
    keep_unknown: bool = False,
) -> DataFrame:
    """Attach the previous airport hour and the latest weather report within `tolerance` to every departure.

    Goes from the raw tables straight to `merged`; `raw_to_merged_run` gives the same rows but also stores
    and audits every stage. With `strict`, absent sources, null times or repeated hours stop it unwritten.
    With `keep_unknown`, source columns that no drop list names follow the 59, unless they are wholly null.
    """
    output_dir = output_dir or new_scratch_path(spark, "merge_departures")
    flights = read_source(spark, f"{input_dir}/flights.parquet", FLIGHTS, keep_unknown)
    raw_hours = read_source(
        spark, f"{input_dir}/airport_hours.parquet", AIRPORT_HOURS, keep_unknown
    )
    observations = read_source(
        spark, f"{input_dir}/weather_obs.parquet", WEATHER_OBS, keep_unknown
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")

    audit_dir = f"{output_dir}/audits/{scope.name}/merge_departures"
    assigned = drop_empty_unknown(
        assign_to_airports(flights, stations, scope), f"{audit_dir}/flights"
    )
    hours = drop_empty_unknown(
        select_hour_columns(raw_hours).filter(scope.condition),
        f"{audit_dir}/airport_hours",
    )
    reports = drop_empty_unknown(
        filter_hourly_reports(observations, stations, scope), f"{audit_dir}/weather"
    )
    completed = with_scheduled_departure(filter_completed_flights(assigned))
    weather = partial(fill_weather_gaps, decode_reports(reports))
    return store_merge(
        completed, with_hour_start(hours), weather, output_dir, scope, strict, tolerance
    )


def _is_departure() -> Column:
    return (F.col("origin") == F.col("ds_airport")) & F.isnotnull("sched_dep")


@removing_intermediates()
def store_merge(
    flights: DataFrame,
    hours: DataFrame,
    load_weather: Callable[[], DataFrame],
    output_dir: str,
    scope: Scope = ALL,
    strict: bool = False,
    tolerance: timedelta = WEATHER_TOLERANCE,
    from_stored: bool = False,
) -> DataFrame:
    """Gate and merge cleaned sources, replace the scope's airport-years in `merged`, and return them.

    The gate, the matches and their ages go under `audits`. The flights are scanned once for all of that,
    while `load_weather` runs. The scan keeps each departure, and of any other flight only what the gate counts.
    Flights that come straight `from_stored` Parquet are not copied like that: each count reads just its few columns.
    """
    spark = flights.sparkSession
    audit_dir = f"{output_dir}/audits/{scope.name}/merge_departures"
    require_keys(flights, "flights")
    departure = F.when(
        _is_departure(),
        F.struct(*flights.drop(*DATASET_KEY, "sched_dep", "position").columns),
    )
    marks = {
        "is_untimed": F.isnull("sched_dep"),
        "is_departure": _is_departure(),
        "departure": departure,
    }
    marked = flights.withColumns(marks).select(*DATASET_KEY, "sched_dep", *marks)
    with nullcontext(marked) if from_stored else computed_once(marked) as scanned:
        steps = [lambda: checkpoint(aggregate_flight_counts(scanned)), load_weather]
        tally, weather = run_concurrently(spark, lambda step: step(), steps)
        gate = check_merge_readiness(tally, hours, weather, strict)
        expected = tally.select(*DATASET_KEY, "departure_rows").filter(
            F.col("departure_rows") > 0
        )
        audit = partial(
            audit_stored_merge, expected, audit_dir=audit_dir, tolerance=tolerance
        )

        def store_rows() -> DataFrame:
            if from_stored:
                departures = flights.filter(_is_departure()).drop("position")
            else:
                departures = scanned.filter("is_departure").select(
                    *DATASET_KEY, "sched_dep", "departure.*"
                )
            rows = merge_sources(
                departures, hours, weather, tolerance
            ).sortWithinPartitions(*DATASET_KEY, *MERGED_ORDER)
            stored = merged_table(spark, output_dir, rows.schema).replace(
                rows, scope.folders(), audit
            )
            return stored.select(*map(quoted, rows.columns))

        steps = [
            store_rows,
            lambda: gate.write.mode("overwrite").parquet(f"{audit_dir}/keys"),
        ]
        return run_concurrently(spark, lambda step: step(), steps)[0]


def audit_stored_merge(
    expected: DataFrame,
    merged: DataFrame,
    audit_dir: str,
    tolerance: timedelta = WEATHER_TOLERANCE,
) -> None:
    """Write `matches`, as `check_merged` gives it for the `expected` counts, and the statistics of the `match_ages`."""
    merged, quartiles = merged.select(*MERGED.names), {
        "p25": 0.25,
        "p50": 0.5,
        "p75": 0.75,
    }
    audits = {
        "matches": lambda: _check_against_counts(expected, merged, tolerance),
        "match_ages": lambda: describe(
            count_values(merged, DATASET_KEY, MATCH_AGES),
            [*DATASET_KEY, "measure"],
            quartiles,
        ),
    }

    def write(name: str) -> None:
        audits[name]().write.mode("overwrite").parquet(f"{audit_dir}/{name}")

    run_concurrently(merged.sparkSession, write, audits)


def require_keys(cleaned: DataFrame, source: str) -> None:
    """Refuse a cleaned table that lacks a column which the merge joins on."""
    if absent := [
        key for key in [*DATASET_KEY, *MERGE_KEYS[source]] if key not in cleaned.columns
    ]:
        raise ValueError(
            f"The cleaned {source} table lacks the key columns {', '.join(absent)}"
        )


def aggregate_flight_counts(marked: DataFrame) -> DataFrame:
    """Per airport-year, all that the gate and the audit need to know of the flights."""
    return marked.groupBy(*DATASET_KEY).agg(
        F.count("*").alias("flight_rows"),
        F.count_if("is_untimed").alias("null_flight_times"),
        F.count_if("is_departure").alias("departure_rows"),
    )


def check_merge_keys(
    flights: DataFrame, hours: DataFrame, weather: DataFrame, strict: bool = False
) -> DataFrame:
    """Per airport-year, whether the cleaned sources are all there, fully timed and free of repeated hours.

    An absent key column is always an error. With `strict`, so is any verdict but 'ok'.
    """
    require_keys(flights, "flights")
    marked = flights.withColumns(
        {"is_untimed": F.isnull("sched_dep"), "is_departure": _is_departure()}
    )
    return check_merge_readiness(
        aggregate_flight_counts(marked), hours, weather, strict
    )


def check_merge_readiness(
    flight_counts: DataFrame, hours: DataFrame, weather: DataFrame, strict: bool
) -> DataFrame:
    """`check_merge_keys` with the flights already tallied."""
    require_keys(hours, "airport hours")
    require_keys(weather, "weather")

    def count_times(
        table: DataFrame, name: str, time: str, *other_keys: str
    ) -> DataFrame:
        count = F.col("count")
        copies = table.groupBy(*DATASET_KEY, time, *other_keys).count()
        return copies.groupBy(*DATASET_KEY).agg(
            F.sum(count).alias(f"{name}_rows"),
            F.sum(F.when(F.isnull(time), count)).alias(f"null_{name}_times"),
            F.sum(F.when(F.isnotnull(time) & (count > 1), count)).alias(
                f"repeated_{name}_rows"
            ),
        )

    sizes = ["flight_rows", "hour_rows", "weather_rows"]
    null_times = ["null_flight_times", "null_hour_times", "null_weather_times"]
    verdict = (
        F.when(F.least(*sizes) == 0, "missing input")
        .when(F.greatest(*null_times) > 0, "null times")
        .when(F.col("repeated_hour_rows") > 0, "repeated hours")
        .otherwise("ok")
    )
    gate = (
        flight_counts.join(
            count_times(hours, "hour", "hour_start", "airport"), DATASET_KEY, "full"
        )
        .join(count_times(weather, "weather", "obs_time"), DATASET_KEY, "full")
        .fillna(0)
        .select(
            *DATASET_KEY,
            *sizes,
            *null_times,
            "repeated_hour_rows",
            "repeated_weather_rows",
            verdict.alias("verdict"),
        )
    )
    if strict:
        gate = checkpoint(gate)
        if (
            failed := gate.filter(F.col("verdict") != "ok")
            .orderBy(*DATASET_KEY)
            .collect()
        ):
            names = ", ".join(
                f"{row.ds_airport} {row.ds_year} ({row.verdict})" for row in failed
            )
            raise ValueError(f"Unfit for a strict merge: {names}")
    return gate


def merge_key_gate(
    spark: SparkSession, input_dir: str, scope: Scope = ALL, strict: bool = False
) -> DataFrame:
    """Decide for each airport-year whether its three cleaned sources are fit for a strict merge."""
    flights = spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
    raw_hours = spark.read.schema(AIRPORT_HOURS).parquet(
        f"{input_dir}/airport_hours.parquet"
    )
    observations = spark.read.schema(WEATHER_OBS).parquet(
        f"{input_dir}/weather_obs.parquet"
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    return check_merge_keys(
        with_scheduled_departure(
            filter_completed_flights(assign_to_airports(flights, stations, scope))
        ),
        with_hour_start(raw_hours).filter(scope.condition),
        decode_reports(filter_hourly_reports(observations, stations, scope)),
        strict,
    )


def count_departures(departures: DataFrame) -> DataFrame:
    """Per airport-year, the `departure_rows` that go into a merge."""
    return departures.groupBy(*DATASET_KEY).agg(F.count("*").alias("departure_rows"))


def check_merged(
    departures: DataFrame, merged: DataFrame, tolerance: timedelta = WEATHER_TOLERANCE
) -> DataFrame:
    """Per airport-year: rows before and after merging, missing, wrong, future and stale matches, and repeated keys."""
    return _check_against_counts(count_departures(departures), merged, tolerance)


def _check_against_counts(
    expected: DataFrame, merged: DataFrame, tolerance: timedelta
) -> DataFrame:
    findings = {
        "no_hour": F.isnull("apt_hour_start"),
        "wrong_hour": F.col("apt_hour_start") != F.col("lookup_hour"),
        "no_weather": F.isnull("obs_time"),
        "future_weather": F.col("obs_time") > F.col("sched_dep"),
        "stale_weather": F.col("obs_age_minutes") > tolerance / timedelta(minutes=1),
    }
    # Counting per flight key first lets one pass over the merged rows also find the repeated keys.
    n_rows = F.col("n_rows")
    measured = (
        merged.groupBy(*DATASET_KEY, *FLIGHT_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            *[F.count_if(found).alias(name) for name, found in findings.items()],
        )
        .groupBy(*DATASET_KEY)
        .agg(
            F.sum(n_rows).alias("merged_rows"),
            *[F.sum(name).alias(name) for name in findings],
            F.sum(F.when(n_rows > 1, n_rows)).alias("repeated_key_rows"),
        )
    )
    difference = (F.col("merged_rows") - F.col("departure_rows")).alias(
        "row_difference"
    )
    return (
        expected.join(measured, DATASET_KEY, "full")
        .fillna(0)
        .select(
            *DATASET_KEY,
            "departure_rows",
            "merged_rows",
            difference,
            *findings,
            "repeated_key_rows",
        )
    )


def audit_merged(spark: SparkSession, input_dir: str, scope: Scope = ALL) -> DataFrame:
    """Prove that merging kept every departure and matched nothing from the future, and count what went unmatched."""
    flights = spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    departures = select_departures(flights, stations, scope)
    return check_merged(
        departures, full_analysis_view(spark, input_dir, scope, weather_columns=[])
    )


def weather_leakage_audit(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """Count departures whose matched weather value was filled from a report made after their scheduled time."""
    flights = spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
    observations = spark.read.schema(WEATHER_OBS).parquet(
        f"{input_dir}/weather_obs.parquet"
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")

    # Stand each known value's report time in for the value. The struct tells "known, untimed" from "unknown".
    reports = decode_reports(filter_hourly_reports(observations, stations, scope))
    known_at = [
        F.when(F.isnotnull(name), F.struct("obs_time")).alias(name)
        for name in WEATHER_MEASURES
    ]
    report_times = reports.select(*DATASET_KEY, "src_seq", "obs_time", *known_at)
    neighbours = with_nearest_non_null(report_times, DATASET_KEY, WEATHER_MEASURES)

    provenance, findings = [], []
    for name in WEATHER_MEASURES:
        was_filled = (
            F.isnull(name)
            & F.coalesce(f"{name}_before.value", f"{name}_after.value").isNotNull()
        )
        provenance += [
            was_filled.alias(f"{name}_filled"),
            F.col(f"{name}_after.value.obs_time").alias(f"{name}_next"),
        ]
        leaks = F.col(f"{name}_filled") & (F.col(f"{name}_next") > F.col("sched_dep"))
        findings.append(
            F.struct(
                F.lit(name).alias("measure"),
                F.count("obs_time").alias("n_matched"),
                F.count_if(f"{name}_filled").alias("n_filled"),
                F.count_if(leaks).alias("n_leaking"),
            )
        )
    traced = neighbours.select(*DATASET_KEY, "src_seq", "obs_time", *provenance)
    spans = build_validity_spans(traced, DATASET_KEY, "obs_time", WEATHER_TOLERANCE)
    matched = attach_latest_weather(select_departures(flights, stations, scope), spans)
    return (
        matched.groupBy(*DATASET_KEY)
        .agg(F.array(*findings).alias("findings"))
        .select(*DATASET_KEY, F.inline("findings"))
    )


def validate_sources(spark: SparkSession, input_dir: str) -> None:
    """Compare the stored columns and types of the raw tables with the declared ones. Unused columns may be absent."""
    sources = {
        "flights": (FLIGHTS, set(UNUSED_FLIGHT_COLUMNS) - {"cancelled", "diverted"}),
        "airport_hours": (AIRPORT_HOURS, UNUSED_HOUR_COLUMNS),
        "weather_obs": (WEATHER_OBS, UNUSED_WEATHER_COLUMNS),
        "stations": (STATIONS, []),
    }
    problems = []
    for table, (schema, optional) in sources.items():
        stored = dict(spark.read.parquet(f"{input_dir}/{table}.parquet").dtypes)
        for field in schema:
            declared = field.dataType.simpleString()
            found = stored.get(
                field.name, declared if field.name in optional else "missing"
            )
            if found != declared:
                problems.append(f"{table}.{field.name} is {found}, expected {declared}")
    if problems:
        raise ValueError("; ".join(problems))


def run_stages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    scope: Scope = ALL,
    stop_after: str = "merge",
    run_id: str = "initial",
    strict: bool = False,
    tolerance: timedelta = WEATHER_TOLERANCE,
    keep_unknown: bool = False,
) -> list[str]:
    """Run the unfinished stages up to the phase `stop_after`, and return the names of those that ran.

    A stage leaves a marker once its table and audits are complete, and a phase starts only when
    the one before has all its markers. So a restart skips finished work, rewrites a stage that was
    cut short and never reads half of one. A new `run_id` starts over, as after new raw data.
    """
    validate_sources(spark, input_dir)

    def read(table: str) -> DataFrame:
        return read_stage(
            spark, f"{output_dir}/{table}", STAGE_TABLES[table], scope, keep_unknown
        )

    def clean(
        run_cleaning: Callable, table: str, source: str, declared: StructType
    ) -> None:
        processed, found = (
            read(table),
            spark.read.parquet(f"{input_dir}/{source}.parquet").columns,
        )
        if keep_unknown:
            found = [
                *[name for name in found if name in declared.names],
                *unknown_column_names(processed),
            ]
        run_cleaning(processed, found, output_dir, scope)

    def run_merge() -> None:
        flights = read("cleaned/flights")
        hours = read("cleaned/airport_hours")
        load_weather = partial(read, "cleaned/weather")
        store_merge(
            flights,
            hours,
            load_weather,
            output_dir,
            scope,
            strict,
            tolerance,
            from_stored=True,
        )

    phases = {
        "process": {
            job.__name__: partial(
                job, spark, input_dir, output_dir, scope, keep_unknown
            )
            for job in [process_flights, process_airport_hours, process_weather]
        },
        "clean": {
            "clean_flights": lambda: clean(
                run_flight_cleaning, "processed/flights", "flights", FLIGHTS
            ),
            "clean_airport_hours": lambda: run_hour_cleaning(
                read("processed/airport_hours"), output_dir, scope
            ),
            "clean_weather": lambda: clean(
                run_weather_cleaning, "processed/weather", "weather_obs", WEATHER_OBS
            ),
        },
        "merge": {"merge_departures": run_merge},
    }
    stages = {name: stage for phase in phases.values() for name, stage in phase.items()}
    markers = {
        name: StoragePath(spark, f"{output_dir}/finished/{run_id}/{scope.name}/{name}")
        for name in stages
    }

    def run_stage(name: str) -> None:
        stages[name]()
        markers[name].touch()
        logger.info("Finished %s for %s", name, scope.name)

    ran = []
    for phase in PHASES[: PHASES.index(stop_after) + 1]:
        unfinished = [name for name in phases[phase] if not markers[name].exists()]
        run_concurrently(spark, run_stage, unfinished)
        ran += unfinished
    return ran


def raw_to_merged_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scope: Scope = ALL,
    run_id: str = "initial",
    strict: bool = False,
    tolerance: timedelta = WEATHER_TOLERANCE,
    keep_unknown: bool = False,
) -> DataFrame:
    """Process, clean and merge all sources, storing and auditing each stage, and return a manifest of what is stored.

    The run stops after cleaning and takes up the merge as a restart, from nothing but the stored
    tables and markers. Calling it again on the same folder resumes wherever it was cut short.
    With `keep_unknown`, source columns that no drop list names pass through every stage unchanged.
    """
    output_dir = output_dir or new_scratch_path(spark, "raw_to_merged_run")
    for phase in ["clean", "merge"]:
        run_stages(
            spark,
            input_dir,
            output_dir,
            scope,
            phase,
            run_id,
            strict,
            tolerance,
            keep_unknown,
        )

    sizes = {
        "cleaned/flights": "flight_rows",
        "cleaned/airport_hours": "hour_rows",
        "cleaned/weather": "weather_rows",
    }
    counts = [
        F.sum(F.when(F.col("table_name") == table, F.col("n_rows"))).alias(name)
        for table, name in sizes.items()
    ]
    cleaned = stored_datasets(spark, output_dir, scope).filter(
        F.col("table_name").isin(*sizes)
    )
    merged = merged_table(spark, output_dir).read(scope.folders())
    matches = merged.groupBy(*DATASET_KEY).agg(
        F.count("*").alias("merged_rows"),
        F.count("apt_hour_start").alias("with_hour"),
        F.count("obs_time").alias("with_weather"),
    )
    return (
        cleaned.groupBy(*DATASET_KEY)
        .agg(*counts)
        .join(matches, DATASET_KEY, "left")
        .fillna(0)
    )


def stored_datasets(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """List the airport-years in each stage's table of an output folder, with their rows, from the manifests alone."""
    manifests = [
        PartitionedTable(spark, f"{input_dir}/{table}", schema, DATASET_KEY)
        .manifest()
        .select(F.lit(table).alias("table_name"), *DATASET_KEY, "n_rows")
        for table, schema in STAGE_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, manifests).filter(scope.condition)
