"""Schemas for the source tables and the intermediate tables passed between pipeline stages.

All timestamps are wall-clock values without a time zone. `src_seq` is a row's sequence number, unique
within its source. A *dataset* is one airport and year, the unit in which tables are stored and audited.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FLIGHTS = StructType(
    [
        StructField("src_seq", LongType()),
        StructField("flight_year", IntegerType()),
        StructField("flight_quarter", IntegerType()),
        StructField("flight_month", IntegerType()),
        StructField("day_of_month", IntegerType()),
        StructField("day_of_week", IntegerType()),
        StructField("flight_date", StringType()),
        StructField("airline", StringType()),
        StructField("tail_number", StringType()),
        StructField("flight_number", IntegerType()),
        StructField("origin_airport_id", LongType()),
        StructField("origin", StringType()),
        StructField("origin_city_name", StringType()),
        StructField("origin_state", StringType()),
        StructField("dest_airport_id", LongType()),
        StructField("dest", StringType()),
        StructField("dest_city_name", StringType()),
        StructField("dest_state", StringType()),
        StructField("crs_dep_time", DoubleType()),
        StructField("dep_time", DoubleType()),
        StructField("dep_delay", DoubleType()),
        StructField("dep_delay_minutes", DoubleType()),
        StructField("dep_del15", DoubleType()),
        StructField("departure_delay_groups", DoubleType()),
        StructField("dep_time_blk", StringType()),
        StructField("taxi_out", DoubleType()),
        StructField("wheels_off", DoubleType()),
        StructField("taxi_in", DoubleType()),
        StructField("crs_arr_time", DoubleType()),
        StructField("arr_delay", DoubleType()),
        StructField("arr_del15", DoubleType()),
        StructField("arrival_delay_groups", DoubleType()),
        StructField("cancelled", DoubleType()),
        StructField("cancellation_code", StringType()),
        StructField("diverted", DoubleType()),
        StructField("crs_elapsed_time", DoubleType()),
        StructField("distance", DoubleType()),
        StructField("distance_group", IntegerType()),
        StructField("carrier_delay", DoubleType()),
        StructField("weather_delay", DoubleType()),
        StructField("div1_airport", StringType()),
        StructField("div2_airport", StringType()),
    ]
)

AIRPORT_HOURS = StructType(
    [
        StructField("src_seq", LongType()),
        StructField("ds_airport", StringType()),
        StructField("ds_year", IntegerType()),
        StructField("airport", StringType()),
        StructField("report_date", StringType()),
        StructField("report_hour", IntegerType()),
        StructField("scheduled_departures", IntegerType()),
        StructField("scheduled_arrivals", IntegerType()),
        StructField("metric_departures", IntegerType()),
        StructField("metric_arrivals", IntegerType()),
        StructField("pct_on_time_gate_departures", DoubleType()),
        StructField("pct_on_time_airport_departures", DoubleType()),
        StructField("pct_on_time_gate_arrivals", DoubleType()),
        StructField("avg_gate_departure_delay", DoubleType()),
        StructField("avg_taxi_out_time", DoubleType()),
        StructField("avg_taxi_out_delay", DoubleType()),
        StructField("avg_airport_departure_delay", DoubleType()),
        StructField("avg_airborne_delay", DoubleType()),
        StructField("avg_taxi_in_delay", DoubleType()),
        StructField("avg_block_delay", DoubleType()),
        StructField("avg_gate_arrival_delay", DoubleType()),
    ]
)

WEATHER_OBS = StructType(
    [
        StructField("src_seq", LongType()),
        StructField("station", StringType()),
        StructField("ds_year", IntegerType()),
        StructField("obs_time", StringType()),
        StructField("report_type", StringType()),
        StructField("dew_point", StringType()),
        StructField("dry_bulb", StringType()),
        StructField("precipitation", StringType()),
        StructField("weather_type", StringType()),
        StructField("humidity", StringType()),
        StructField("visibility", StringType()),
        StructField("wind_direction", StringType()),
        StructField("wind_speed", StringType()),
        StructField("wind_gust", StringType()),
        StructField("altimeter", StringType()),
        StructField("sky_conditions", StringType()),
        StructField("daily_max_temp", StringType()),
        StructField("monthly_mean_temp", StringType()),
        StructField("backup_name", StringType()),
        StructField("remarks", StringType()),
    ]
)

STATIONS = StructType(
    [StructField("station", StringType()), StructField("airport", StringType())]
)

FLIGHT_FILES = StructType(
    [StructField("file_path", StringType()), StructField("csv_text", StringType())]
)
WEATHER_FILES = FLIGHT_FILES

REPORT_PAGES = StructType(
    [
        StructField("file_path", StringType()),
        StructField("saved_at", TimestampNTZType()),
        StructField("html", StringType()),
    ]
)

REPORT_RUNS = StructType(
    [
        StructField("run_name", StringType()),
        StructField("airport", StringType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("continue_on_error", BooleanType()),
    ]
)

DATASET_KEY = ["ds_airport", "ds_year"]

# Flight columns used in analysis, the natural key of a flight, and the two delay targets.
FLIGHT_COLUMNS = [
    "flight_year",
    "flight_quarter",
    "flight_month",
    "day_of_month",
    "day_of_week",
    "flight_date",
    "airline",
    "tail_number",
    "flight_number",
    "origin",
    "origin_state",
    "dest",
    "dest_state",
    "crs_dep_time",
    "dep_time",
    "dep_delay",
    "dep_delay_minutes",
    "dep_del15",
    "departure_delay_groups",
    "taxi_out",
    "wheels_off",
    "crs_arr_time",
    "arr_del15",
    "arrival_delay_groups",
    "crs_elapsed_time",
    "distance",
    "distance_group",
]
FLIGHT_KEY = [
    "flight_date",
    "airline",
    "flight_number",
    "origin",
    "dest",
    "crs_dep_time",
]
TARGETS = ["dep_del15", "arr_del15"]

# Hourly airport columns used in analysis.
HOUR_COUNTS = ["scheduled_departures", "scheduled_arrivals"]
HOUR_AVERAGES = [
    "avg_taxi_out_time",
    "avg_taxi_out_delay",
    "avg_airborne_delay",
    "avg_taxi_in_delay",
]
HOUR_METRICS = [*HOUR_COUNTS, *HOUR_AVERAGES]
HOUR_COLUMNS = ["airport", "report_date", "report_hour", *HOUR_METRICS]

# Raw string fields of an hourly weather report, and the numeric columns derived from them during cleaning.
HOURLY_FIELDS = [
    "dew_point",
    "dry_bulb",
    "precipitation",
    "weather_type",
    "humidity",
    "visibility",
    "wind_direction",
    "wind_speed",
]
WEATHER_MEASURES = [
    "dew_point",
    "dry_bulb",
    "precipitation",
    "humidity",
    "visibility",
    "wind_speed",
]
WEATHER_FLAGS = [
    "rain",
    "drizzle",
    "snow",
    "fog",
    "mist",
    "thunderstorm",
    "freezing_precip",
    "showers",
]
WEATHER_COLUMNS = [
    *WEATHER_MEASURES,
    *WEATHER_FLAGS,
    "precip_occurred",
    "wind_x",
    "wind_y",
]

# Age of the matched hourly airport record and weather report at scheduled departure.
MATCH_AGES = ["apt_age_minutes", "obs_age_minutes"]

_ROW_ID = [AIRPORT_HOURS[name] for name in [*DATASET_KEY, "src_seq"]]
_POSITION = StructField("position", LongType())
_TYPED_FLIGHT = [
    *(
        StructField(name, DateType()) if name == "flight_date" else FLIGHTS[name]
        for name in FLIGHT_COLUMNS
    ),
    StructField("sched_dep", TimestampNTZType()),
]
_TYPED_HOUR = [
    *(
        StructField(name, DateType()) if name == "report_date" else AIRPORT_HOURS[name]
        for name in HOUR_COLUMNS
    ),
    StructField("hour_start", TimestampNTZType()),
]
_TYPED_WEATHER = [
    StructField("obs_time", TimestampNTZType()),
    *(StructField(name, DoubleType()) for name in WEATHER_MEASURES),
    *(StructField(name, IntegerType()) for name in [*WEATHER_FLAGS, "precip_occurred"]),
    StructField("wind_x", DoubleType()),
    StructField("wind_y", DoubleType()),
]

PROCESSED_FLIGHTS = StructType([*_ROW_ID, *(FLIGHTS[name] for name in FLIGHT_COLUMNS)])
PROCESSED_HOURS = StructType(
    [*_ROW_ID, *(AIRPORT_HOURS[name] for name in HOUR_COLUMNS)]
)
PROCESSED_WEATHER = StructType(
    [*_ROW_ID, *(WEATHER_OBS[name] for name in ["obs_time", *HOURLY_FIELDS])]
)

CLEANED_FLIGHTS = StructType([*_ROW_ID, _POSITION, *_TYPED_FLIGHT])
CLEANED_HOURS = StructType([*_ROW_ID, _POSITION, *_TYPED_HOUR])
CLEANED_WEATHER = StructType([*_ROW_ID, _POSITION, *_TYPED_WEATHER])

MERGED = StructType(
    [
        *_ROW_ID,
        *_TYPED_FLIGHT,
        StructField("lookup_hour", TimestampNTZType()),
        *(StructField(f"apt_{field.name}", field.dataType) for field in _TYPED_HOUR),
        StructField("apt_age_minutes", DoubleType()),
        *_TYPED_WEATHER,
        StructField("obs_age_minutes", DoubleType()),
    ]
)
