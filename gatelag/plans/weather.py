"""Parse raw weather observations, impute missing values and audit each stage.

Cleaning interpolates between the reports before and after a gap, so an imputed value can leak
future data. `point_in_time_weather` is the forward-fill alternative that avoids this leakage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelag.functions.measures import snap_to_zero, round_float_noise
from gatelag.functions.parsing import parse_number, parse_time
from gatelag.functions.scope import ALL, Scope
from gatelag.operators.audits import audit_columns, count_duplicates, find_empty_columns
from gatelag.operators.distributions import count_values, describe
from gatelag.operators.ordering import (
    check_source_order,
    interpolate,
    sort_into_blocks,
    with_position,
)
from gatelag.operators.unknown_columns import (
    UNKNOWN_STRUCT,
    drop_empty_unknown,
    read_source,
    write_stage,
)
from gatelag.schemas import (
    CLEANED_WEATHER,
    DATASET_KEY,
    HOURLY_FIELDS,
    PROCESSED_WEATHER,
    STATIONS,
    WEATHER_COLUMNS,
    WEATHER_FLAGS,
    WEATHER_MEASURES,
    WEATHER_OBS,
)
from gatelag.workspace import removing_intermediates, new_scratch_path, write_tables

# Station metadata, daily and monthly values, remarks and unused hourly fields.
UNUSED_WEATHER_COLUMNS = [
    name
    for name in WEATHER_OBS.names
    if name not in [*PROCESSED_WEATHER.names, "station"]
]
WEATHER_PREFIX = "obs_"

# Raw markers for trace precipitation, and the amount in inches substituted for them.
TRACE_TEXTS = ["T", "0.00T"]
TRACE_INCHES = 0.001

# Maps each condition flag to its present-weather code.
CONDITION_CODES = {
    "rain": "RA",
    "drizzle": "DZ",
    "snow": "SN",
    "fog": "FG",
    "mist": "BR",
    "thunderstorm": "TS",
    "freezing_precip": "FZ",
    "showers": "SH",
}

# Maps each derived column to the raw fields it is computed from.
SOURCE_FIELDS = {
    **dict.fromkeys(WEATHER_FLAGS, ["weather_type"]),
    "precip_occurred": ["precipitation", "weather_type"],
    "wind_x": ["wind_speed", "wind_direction"],
    "wind_y": ["wind_speed", "wind_direction"],
}

# Interpolating midway between opposite winds gives a zero-length vector, whose direction is undefined.
MIN_HEADING_LENGTH = 1e-12
# Tolerance, in miles per hour, between the wind vector's magnitude and the wind speed.
MAX_WIND_GAP = 0.001
COMMONEST_INTERVALS = 10


def filter_hourly_reports(
    observations: DataFrame, stations: DataFrame, scope: Scope = ALL
) -> DataFrame:
    """Keep observations from known stations that have any hourly value and add their airport. Supports streaming."""
    return (
        observations.dropna(how="all", subset=HOURLY_FIELDS)
        .join(
            stations.select("station", F.col("airport").alias("ds_airport")), "station"
        )
        .filter(scope.condition)
        .drop("station", *UNUSED_WEATHER_COLUMNS)
    )


def decode_reports(processed: DataFrame) -> DataFrame:
    """Parse each report's text into a timestamp, numeric measures and condition flags, without interpolating.

    Codes match only as whole words, so 'TSRA' sets no flag; FZ is a prefix and matches anywhere.
    `amount` is the precipitation as reported, while `precipitation` defaults a null amount to 0
    when no rain, snow or drizzle is flagged.
    """
    conditions = F.upper("weather_type")
    flags = {}
    for flag, code in CONDITION_CODES.items():
        pattern = (
            code
            if flag == "freezing_precip"
            else rf"(?<![\p{{L}}\p{{N}}_]){code}(?![\p{{L}}\p{{N}}_])"
        )
        # Few reports contain the code, so a cheap substring check skips the regex for most rows.
        flags[flag] = F.when(
            conditions.contains(code), conditions.rlike(pattern).cast("int")
        ).otherwise(0)

    numeric_columns = [
        "dew_point",
        "dry_bulb",
        "humidity",
        "visibility",
        "wind_speed",
        "wind_direction",
    ]
    amount_text = F.col("precipitation")
    has_precip = (F.col("amount") > 0) | (F.greatest("rain", "snow", "drizzle") == 1)
    return (
        processed.withColumns(
            {
                "obs_time": parse_time(F.col("obs_time")),
                "amount": F.when(amount_text.isin(TRACE_TEXTS), TRACE_INCHES).otherwise(
                    parse_number(amount_text)
                ),
                **{name: parse_number(F.col(name)) for name in numeric_columns},
                **flags,
            }
        )
        .withColumn("precip_occurred", F.when(has_precip, 1).otherwise(0))
        .withColumn(
            "precipitation",
            F.coalesce("amount", F.when(F.col("precip_occurred") == 0, 0.0)),
        )
        .drop("weather_type")
    )


def fill_weather_gaps(
    decoded: DataFrame, columns: Sequence[str] = WEATHER_COLUMNS
) -> DataFrame:
    """Return the requested weather columns, interpolating missing measures per airport-year in source order.

    Wind direction is interpolated as a downwind unit vector, so the midpoint of 350 and 10 degrees
    is north rather than south. Scaling that vector by the wind speed gives `wind_x` and `wind_y`.
    """
    measures = [name for name in WEATHER_MEASURES if name in columns]
    output_exprs = {name: F.col(name) for name in measures}
    if "wind_x" in columns or "wind_y" in columns:
        angle = F.radians("wind_direction")
        east = F.col("east")
        north = F.col("north")
        decoded = decoded.withColumns({"east": -F.sin(angle), "north": -F.cos(angle)})
        measures = list(dict.fromkeys([*measures, "wind_speed", "east", "north"]))
        norm = F.sqrt(east * east + north * north)
        scale_factor = F.when(norm >= MIN_HEADING_LENGTH, F.col("wind_speed") / norm)
        output_exprs |= {"wind_x": east * scale_factor, "wind_y": north * scale_factor}
    output_columns = [
        *DATASET_KEY,
        "src_seq",
        "obs_time",
        *columns,
        *[UNKNOWN_STRUCT] * (UNKNOWN_STRUCT in decoded.columns),
    ]
    return (
        interpolate(
            decoded.select(
                [
                    name
                    for name in decoded.columns
                    if name in [*output_columns, *measures]
                ]
            ),
            DATASET_KEY,
            measures,
        )
        .withColumns({name: snap_to_zero(expr) for name, expr in output_exprs.items()})
        .select(*output_columns)
    )


def process_weather(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scope: Scope = ALL,
    keep_unknown: bool = False,
) -> DataFrame:
    """Map raw weather observations to airports, select the hourly fields and drop rows where all of them are null.

    Writes `processed/weather`, overwriting the airport-year partitions in scope; `src_seq` preserves
    the source order. Audits of all-null columns, rows without an hourly value and stations without
    an airport are written under `audits`. See `process_flights` for `keep_unknown`.
    """
    output_dir = output_dir or new_scratch_path(spark, "process_weather")
    observations = read_source(
        spark, f"{input_dir}/weather_obs.parquet", WEATHER_OBS, keep_unknown
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")

    matched = observations.join(
        stations.withColumnRenamed("airport", "ds_airport"), "station"
    ).filter(scope.condition)
    unmatched = observations.filter(Scope(years=scope.years).condition).join(
        stations, "station", "left_anti"
    )
    audits = {
        "empty_columns": find_empty_columns(matched.drop(UNKNOWN_STRUCT), DATASET_KEY),
        "empty_rows": matched.groupBy(*DATASET_KEY).agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.coalesce(*HOURLY_FIELDS).isNull()).alias("no_hourly_value"),
        ),
        "unlisted_stations": unmatched.groupBy("station", "ds_year").agg(
            F.count("*").alias("n_rows")
        ),
    }
    audit_dir = f"{output_dir}/audits/{scope.name}/process_weather"
    write_tables(audits, audit_dir)

    reports = drop_empty_unknown(
        filter_hourly_reports(observations, stations, scope), audit_dir
    )
    path = f"{output_dir}/processed/weather"
    return write_stage(
        reports.hint("rebalance", *DATASET_KEY),
        path,
        PROCESSED_WEATHER,
        scope,
        WEATHER_PREFIX,
    )


def clean_weather(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scope: Scope = ALL,
) -> DataFrame:
    """Clean raw weather into interpolated measures, condition flags and wind components, audited and sorted by time."""
    output_dir = output_dir or new_scratch_path(spark, "clean_weather")
    observations = spark.read.schema(WEATHER_OBS).parquet(
        f"{input_dir}/weather_obs.parquet"
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    stored_columns = spark.read.parquet(f"{input_dir}/weather_obs.parquet").columns
    return run_weather_cleaning(
        filter_hourly_reports(observations, stations), stored_columns, output_dir, scope
    )


@removing_intermediates()
def run_weather_cleaning(
    processed: DataFrame, stored_columns: list[str], output_dir: str, scope: Scope
) -> DataFrame:
    """Write `cleaned/weather` in position order from processed reports, audit the filled values and return them.

    A declared schema hides absent and surplus columns, so they are judged from `stored_columns`, the
    names that the source files really hold. A derived column is missing if one of its sources is.
    """
    expected_columns = ["obs_time", *WEATHER_COLUMNS]
    actual_columns = [
        name
        for name in expected_columns
        if set(SOURCE_FIELDS.get(name, [name])) <= set(stored_columns)
    ]
    actual_columns += [
        name
        for name in stored_columns
        if name not in [*WEATHER_OBS.names, *actual_columns]
    ]

    def write_audits(stage_output: DataFrame) -> None:
        cleaned = stage_output.select(*CLEANED_WEATHER.names)
        audits = {
            **audit_columns(cleaned, DATASET_KEY, expected_columns, actual_columns),
            "times": check_weather_times(cleaned),
            "intervals": rank_intervals(cleaned),
            "values": check_weather_values(cleaned),
            "summary": summarize_weather(cleaned),
        }
        write_tables(audits, f"{output_dir}/audits/{scope.name}/clean_weather")

    filled = fill_weather_gaps(decode_reports(processed.filter(scope.condition)))
    ordered = with_position(
        filled, DATASET_KEY, ["obs_time", "src_seq"]
    ).sortWithinPartitions(*DATASET_KEY, "position")
    return write_stage(
        ordered,
        f"{output_dir}/cleaned/weather",
        CLEANED_WEATHER,
        scope,
        WEATHER_PREFIX,
        write_audits,
    )


def weather_condition_flags(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """Decode present-weather text and trace amounts into condition flags."""
    observations = spark.read.schema(WEATHER_OBS).parquet(
        f"{input_dir}/weather_obs.parquet"
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    decoded = decode_reports(filter_hourly_reports(observations, stations, scope))
    return decoded.select(
        *DATASET_KEY, "src_seq", "amount", *WEATHER_FLAGS, "precip_occurred"
    )


def wind_components(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """Interpolate wind speed and direction, handling 360-degree wraparound, and return east and north components."""
    observations = spark.read.schema(WEATHER_OBS).parquet(
        f"{input_dir}/weather_obs.parquet"
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    decoded = decode_reports(filter_hourly_reports(observations, stations, scope))
    return fill_weather_gaps(decoded, ["wind_speed", "wind_x", "wind_y"]).drop(
        "obs_time"
    )


def point_in_time_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forward-fill missing weather values per airport, so that no value leaks future data.

    The sorted reports are split into evenly sized blocks to distribute one airport's history across
    many tasks. A null takes the last non-null value in its block, falling back to the preceding blocks.
    """
    observations = spark.read.schema(WEATHER_OBS).parquet(
        f"{input_dir}/weather_obs.parquet"
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    measures = [*WEATHER_MEASURES, "wind_direction"]
    reports = (
        decode_reports(filter_hourly_reports(observations, stations))
        .filter(F.isnotnull("obs_time"))
        .select(*DATASET_KEY, "src_seq", "obs_time", *measures)
    )
    sorted_reports = sort_into_blocks(reports, ["ds_airport", "obs_time", "src_seq"])

    block_key = ["ds_airport", "block"]
    prev_blocks_window = (
        Window.partitionBy("ds_airport")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallback_values = (
        sorted_reports.groupBy(*block_key)
        .agg(
            *[
                F.max_by(name, F.when(F.isnotnull(name), F.col("row_id"))).alias(name)
                for name in measures
            ]
        )
        .select(
            *block_key,
            *[
                F.last(name, True).over(prev_blocks_window).alias(f"earlier_{name}")
                for name in measures
            ],
        )
    )
    ffill_window = (
        Window.partitionBy(*block_key)
        .orderBy("row_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ffill_exprs = [
        F.coalesce(F.last(name, True).over(ffill_window), f"earlier_{name}").alias(name)
        for name in measures
    ]
    return sorted_reports.join(fallback_values, block_key).select(
        *DATASET_KEY, "src_seq", "obs_time", *ffill_exprs
    )


def summarize_weather(cleaned: DataFrame) -> DataFrame:
    """Compute exact summary statistics for every numeric column, per airport-year."""
    counts = count_values(cleaned, DATASET_KEY, WEATHER_COLUMNS)
    return describe(
        counts, [*DATASET_KEY, "measure"], {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )


def check_weather_times(cleaned: DataFrame) -> DataFrame:
    """Count null, out-of-year and duplicate timestamps and duplicate rows per airport-year, and check source order."""
    time_stats = cleaned.groupBy(*DATASET_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("obs_time")).alias("null_times"),
        F.count_if(F.year("obs_time") != F.col("ds_year")).alias("outside_year"),
        F.min("obs_time").alias("first_time"),
        F.max("obs_time").alias("last_time"),
    )
    interpolated_columns = [*WEATHER_MEASURES, "wind_x", "wind_y"]
    rounded = cleaned.withColumns(
        {name: round_float_noise(F.col(name)) for name in interpolated_columns}
    )
    duplicate_counts = count_duplicates(
        rounded, DATASET_KEY, ["obs_time"], WEATHER_COLUMNS
    ).select(
        *DATASET_KEY,
        F.col("repeated_key_rows").alias("repeated_time_rows"),
        "surplus_rows",
    )
    return (
        time_stats.join(duplicate_counts, DATASET_KEY)
        .join(check_source_order(cleaned, DATASET_KEY, ["obs_time"]), DATASET_KEY)
        .withColumn("in_order", F.col("in_order") & (F.col("null_times") == 0))
    )


def audit_weather_times(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """Check each airport-year's weather reports for unparseable, out-of-year, duplicate and out-of-order timestamps."""
    observations = spark.read.schema(WEATHER_OBS).parquet(
        f"{input_dir}/weather_obs.parquet"
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    return check_weather_times(
        fill_weather_gaps(
            decode_reports(filter_hourly_reports(observations, stations, scope))
        )
    )


def check_weather_values(cleaned: DataFrame) -> DataFrame:
    """Count out-of-range measurements and derived values inconsistent with their sources, per airport-year."""
    n_rows = F.count("*")
    flags = [*WEATHER_FLAGS, "precip_occurred"]
    n_valid_flags = sum(F.count_if(F.col(flag).isin(0, 1)) for flag in flags)
    has_precip = (
        (F.col("precipitation") > 0)
        | (F.col("rain") == 1)
        | (F.col("snow") == 1)
        | (F.col("drizzle") == 1)
    )
    wind_speed_error = F.abs(F.hypot("wind_x", "wind_y") - F.col("wind_speed"))
    return cleaned.groupBy(*DATASET_KEY).agg(
        n_rows.alias("n_rows"),
        F.count_if(F.col("precipitation") < 0).alias("negative_precipitation"),
        F.count_if(F.col("visibility") < 0).alias("negative_visibility"),
        F.count_if(F.col("wind_speed") < 0).alias("negative_wind"),
        (
            n_rows - F.count_if(round_float_noise(F.col("humidity")).between(0, 100))
        ).alias("bad_humidity"),
        (n_rows * len(flags) - n_valid_flags).alias("bad_flags"),
        F.count_if(
            F.col("precip_occurred") != F.when(has_precip, 1).otherwise(0)
        ).alias("precip_mismatches"),
        F.count_if(wind_speed_error > MAX_WIND_GAP).alias("wind_mismatches"),
        snap_to_zero(F.max(wind_speed_error)).alias("max_wind_gap"),
    )


def audit_weather_values(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """Check cleaned weather for out-of-range measurements and derived features inconsistent with their sources."""
    observations = spark.read.schema(WEATHER_OBS).parquet(
        f"{input_dir}/weather_obs.parquet"
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    return check_weather_values(
        fill_weather_gaps(
            decode_reports(filter_hourly_reports(observations, stations, scope))
        )
    )


def rank_intervals(reports: DataFrame) -> DataFrame:
    """Return the ten most frequent intervals between consecutive distinct report timestamps per airport-year.

    Intervals within a day and between days are computed separately, which limits each window
    partition to one day's distinct timestamps or one airport-year's days.
    """
    times = (
        reports.select(*DATASET_KEY, "obs_time")
        .dropna()
        .distinct()
        .withColumn("day", F.col("obs_time").cast("date"))
    )
    prev_time_in_day = F.lag("obs_time").over(
        Window.partitionBy(*DATASET_KEY, "day").orderBy("obs_time")
    )
    prev_day_end = F.lag("day_end").over(
        Window.partitionBy(*DATASET_KEY).orderBy("day")
    )
    within_days = times.select(
        *DATASET_KEY, "obs_time", prev_time_in_day.alias("previous")
    )
    between_days = (
        times.groupBy(*DATASET_KEY, "day")
        .agg(F.min("obs_time").alias("obs_time"), F.max("obs_time").alias("day_end"))
        .select(*DATASET_KEY, "obs_time", prev_day_end.alias("previous"))
    )
    rank_window = Window.partitionBy(*DATASET_KEY).orderBy(
        F.desc("n_gaps"), "gap_seconds"
    )
    return (
        within_days.unionByName(between_days)
        .filter(F.isnotnull("previous"))
        .groupBy(
            *DATASET_KEY,
            (F.col("obs_time") - F.col("previous")).cast("long").alias("gap_seconds"),
        )
        .agg(F.count("*").alias("n_gaps"))
        .select(
            *DATASET_KEY,
            F.row_number().over(rank_window).alias("position"),
            "gap_seconds",
            "n_gaps",
        )
        .filter(F.col("position") <= COMMONEST_INTERVALS)
    )


def weather_interval_frequencies(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """Find the ten most frequent intervals between consecutive weather reports per airport-year."""
    observations = spark.read.schema(WEATHER_OBS).parquet(
        f"{input_dir}/weather_obs.parquet"
    )
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    return rank_intervals(
        decode_reports(filter_hourly_reports(observations, stations, scope))
    )
