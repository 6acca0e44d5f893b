"""Process, clean and audit raw flight records.

A flight belongs to the dataset of every listed airport that is its origin or destination. Processing keeps
the completed flights and the columns used downstream; cleaning parses the date, adds the scheduled
departure and sorts the rows. Invalid values and duplicates are retained and counted by the audits.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gatelag.functions.measures import TOLERANCE
from gatelag.functions.parsing import normalize_code, parse_date
from gatelag.functions.scope import ALL, Scope
from gatelag.operators.audits import audit_columns, count_duplicates, empty_column_names
from gatelag.operators.ordering import with_position
from gatelag.operators.unknown_columns import (
    count_unknown,
    drop_empty_unknown,
    read_source,
    write_stage,
)
from gatelag.schemas import (
    CLEANED_FLIGHTS,
    DATASET_KEY,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHTS,
    PROCESSED_FLIGHTS,
    STATIONS,
)
from gatelag.workspace import (
    checkpoint,
    removing_intermediates,
    new_scratch_path,
    write_tables,
)

# Identifiers redundant with the airport codes, and details known only after a flight ends.
UNUSED_FLIGHT_COLUMNS = [
    name for name in FLIGHTS.names if name not in PROCESSED_FLIGHTS.names
]
FLIGHT_ORDER = ["flight_date", "crs_dep_time", "airline", "flight_number", "src_seq"]
# Prefix for unknown columns whose names collide with a stage's columns.
FLIGHT_PREFIX = "flight_"
CLOCK_COLUMNS = ["crs_dep_time", "dep_time", "wheels_off", "crs_arr_time"]
# Two billion hours in HHMM format. Much larger values overflow a timestamp.
MAX_CLOCK = 2e11


def assign_to_airports(
    flights: DataFrame, stations: DataFrame, scope: Scope = ALL
) -> DataFrame:
    """Return one row per raw flight and listed, in-scope airport that exactly matches its origin or destination."""
    if scope.airports:
        # A filter on the exploded column alone wouldn't be pushed down to the scan.
        flights = flights.filter(
            F.col("origin").isin(scope.airports) | F.col("dest").isin(scope.airports)
        )
    return (
        flights.filter(F.isnotnull("flight_year"))
        .withColumn(
            "ds_airport", F.explode(F.array("origin", F.nullif("dest", "origin")))
        )
        .join(
            stations.select(F.col("airport").alias("ds_airport")),
            "ds_airport",
            "left_semi",
        )
        .withColumn("ds_year", F.col("flight_year"))
        .filter(scope.condition)
    )


def filter_completed_flights(assigned: DataFrame) -> DataFrame:
    """Drop cancelled and diverted flights and the unused columns. Rows with null flags are kept; NaN becomes null."""
    null = F.lit(None)
    double_columns = [
        name for name in FLIGHT_COLUMNS if FLIGHTS[name].dataType == DoubleType()
    ]
    return (
        assigned.filter(
            ~F.col("cancelled").eqNullSafe(1) & ~F.col("diverted").eqNullSafe(1)
        )
        .drop(*UNUSED_FLIGHT_COLUMNS)
        .withColumns({name: F.nanvl(name, null) for name in double_columns})
    )


def scheduled_departure(flight_date: Column) -> Column:
    """Build a timestamp from the date and the HHMM `crs_dep_time`: 1275 is 13:15 and 2400 is the next midnight."""
    hhmm = F.when(
        F.abs("crs_dep_time") <= MAX_CLOCK, F.col("crs_dep_time").try_cast("long")
    )
    minutes = F.floor(hhmm / 100) * 60 + F.pmod(hhmm, F.lit(100))
    return F.timestamp_add("MINUTE", minutes, flight_date.cast("timestamp_ntz"))


def with_scheduled_departure(flights: DataFrame) -> DataFrame:
    """Parse `flight_date` and add `sched_dep`."""
    parsed = flights.withColumn("flight_date", parse_date(F.col("flight_date")))
    return parsed.withColumn("sched_dep", scheduled_departure(F.col("flight_date")))


def select_departures(
    flights: DataFrame, stations: DataFrame, scope: Scope = ALL
) -> DataFrame:
    """Select completed departures from listed airports with a parseable time. Accepts raw batch or streaming rows."""
    outbound = flights.withColumns(
        {"ds_airport": F.col("origin"), "ds_year": F.col("flight_year")}
    )
    return (
        with_scheduled_departure(filter_completed_flights(outbound))
        .filter(
            F.isnotnull("ds_year")
            & F.isnotnull("flight_date")
            & (F.abs("crs_dep_time") <= MAX_CLOCK)
        )
        .join(
            stations.select(F.col("airport").alias("ds_airport")),
            "ds_airport",
            "left_semi",
        )
        .filter(scope.condition)
    )


@removing_intermediates()
def process_flights(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scope: Scope = ALL,
    keep_unknown: bool = False,
) -> DataFrame:
    """Reduce each airport-year's raw flights to completed flights and the 27 columns used downstream.

    Writes `processed/flights`, overwriting the airport-years in scope, and records the all-null columns
    and the totals of cancelled and diverted flights under `audits`. With `keep_unknown`, columns that are
    neither used nor on the drop list pass through unchanged, unless they are null in every row.
    """
    output_dir = output_dir or new_scratch_path(spark, "process_flights")
    flights = read_source(spark, f"{input_dir}/flights.parquet", FLIGHTS, keep_unknown)
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    assigned = assign_to_airports(flights, stations, scope)

    audit_dir = f"{output_dir}/audits/{scope.name}/process_flights"
    empty_columns = empty_column_names(FLIGHTS).alias("empty")
    unknown_counts = count_unknown(assigned).alias("unknown")
    totals = checkpoint(
        assigned.groupBy(*DATASET_KEY).agg(
            *attrition_counts(), empty_columns, unknown_counts
        )
    )
    totals.drop("empty", "unknown").write.mode("overwrite").parquet(
        f"{audit_dir}/attrition"
    )
    (
        totals.select(
            *DATASET_KEY,
            F.explode("empty").alias("column_name"),
            F.col("n_extracted").alias("n_rows"),
        )
        .write.mode("overwrite")
        .parquet(f"{audit_dir}/empty_columns")
    )

    pruned = drop_empty_unknown(assigned, audit_dir, totals.select("unknown"))
    completed = filter_completed_flights(pruned).hint("rebalance", *DATASET_KEY)
    return write_stage(
        completed,
        f"{output_dir}/processed/flights",
        PROCESSED_FLIGHTS,
        scope,
        FLIGHT_PREFIX,
    )


def clean_flights(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scope: Scope = ALL,
) -> DataFrame:
    """Parse, audit and sort the completed flights, and add the scheduled departure timestamp."""
    output_dir = output_dir or new_scratch_path(spark, "clean_flights")
    flights = spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    stored_columns = spark.read.parquet(f"{input_dir}/flights.parquet").columns
    processed = filter_completed_flights(assign_to_airports(flights, stations, scope))
    return run_flight_cleaning(processed, stored_columns, output_dir, scope)


@removing_intermediates()
def run_flight_cleaning(
    processed: DataFrame, stored_columns: list[str], output_dir: str, scope: Scope
) -> DataFrame:
    """Write `cleaned/flights` in position order from processed flights, audit it and return it.

    A declared schema hides absent and surplus columns, so they are judged from `stored_columns`,
    the names that the source files really hold.
    """
    actual_columns = [
        name
        for name in stored_columns
        if name not in [*UNUSED_FLIGHT_COLUMNS, "src_seq"]
    ]

    def write_audits(stored: DataFrame) -> None:
        cleaned = stored.select(*CLEANED_FLIGHTS.names)
        audits = {
            **audit_columns(cleaned, DATASET_KEY, FLIGHT_COLUMNS, actual_columns),
            "dates": check_dates(cleaned),
            "repeats": count_duplicates(
                cleaned, DATASET_KEY, FLIGHT_KEY, FLIGHT_COLUMNS
            ),
            "clocks": check_clocks(cleaned),
            "values": cleaned.groupBy(*DATASET_KEY).agg(
                *range_checks(), *code_checks(), *label_checks()
            ),
        }
        write_tables(audits, f"{output_dir}/audits/{scope.name}/clean_flights")

    with_sched_dep = with_scheduled_departure(processed.filter(scope.condition))
    ordered = with_position(
        with_sched_dep, DATASET_KEY, FLIGHT_ORDER
    ).sortWithinPartitions(*DATASET_KEY, "position")
    return write_stage(
        ordered,
        f"{output_dir}/cleaned/flights",
        CLEANED_FLIGHTS,
        scope,
        FLIGHT_PREFIX,
        write_audits,
    )


def attrition_counts() -> list[Column]:
    """Build counts of raw flights that are cancelled, diverted, inbound, missing a time or kept as departures."""
    is_completed = ~F.col("cancelled").eqNullSafe(1) & ~F.col("diverted").eqNullSafe(1)
    is_outbound = F.col("origin").eqNullSafe(F.col("ds_airport"))
    has_sched_dep = scheduled_departure(parse_date(F.col("flight_date"))).isNotNull()
    flags = {
        name: F.nanvl(F.coalesce(name, F.lit(0.0)), F.lit(0.0))
        for name in ["cancelled", "diverted"]
    }
    return [
        F.count("*").alias("n_extracted"),
        *[F.sum(flag).alias(f"{name}_total") for name, flag in flags.items()],
        F.count_if(is_completed).alias("n_completed"),
        F.count_if(is_completed & ~is_outbound).alias("n_inbound"),
        F.count_if(is_completed & is_outbound & ~has_sched_dep).alias("n_untimed"),
        F.count_if(is_completed & is_outbound & has_sched_dep).alias("n_departures"),
    ]


def flight_attrition(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """Count the flights dropped and retained between extraction and the merged table."""
    flights = spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    return (
        assign_to_airports(flights, stations, scope)
        .groupBy(*DATASET_KEY)
        .agg(*attrition_counts())
    )


def check_dates(cleaned: DataFrame) -> DataFrame:
    """Check each airport-year for unparseable or out-of-year dates, calendar field mismatches and source order.

    Dates are in order if and only if each day's rows all follow those of the previous day, so the
    order check needs only one summary row per day, not a sort of the flights.
    """
    flight_date = F.col("flight_date")
    n_rows = F.col("n_rows")
    validity_checks = {
        "year_mismatches": F.col("flight_year") == F.year(flight_date),
        "quarter_mismatches": F.col("flight_quarter") == F.quarter(flight_date),
        "month_mismatches": F.col("flight_month") == F.month(flight_date),
        "day_mismatches": F.col("day_of_month") == F.dayofmonth(flight_date),
        "bad_weekdays": F.col("day_of_week").between(1, 7),
    }
    daily_stats = cleaned.groupBy(*DATASET_KEY, flight_date).agg(
        F.count("*").alias("n_rows"),
        F.min("src_seq").alias("first_seq"),
        F.max("src_seq").alias("last_seq"),
        *[
            (F.count("*") - F.count_if(condition)).alias(name)
            for name, condition in validity_checks.items()
        ],
    )
    previous_last_seq = F.lag("last_seq").over(
        Window.partitionBy(*DATASET_KEY).orderBy(flight_date)
    )
    return (
        daily_stats.withColumn(
            "out_of_order",
            flight_date.isNull() | (previous_last_seq > F.col("first_seq")),
        )
        .groupBy(*DATASET_KEY)
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(F.when(flight_date.isNull(), n_rows).otherwise(0)).alias("bad_dates"),
            F.sum(
                F.when(F.year(flight_date) != F.col("ds_year"), n_rows).otherwise(0)
            ).alias("outside_year"),
            F.min(flight_date).alias("first_date"),
            F.max(flight_date).alias("last_date"),
            *[F.sum(name).alias(name) for name in validity_checks],
            (F.count_if("out_of_order") == 0).alias("in_order"),
        )
    )


def audit_flight_dates(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """Check each airport-year's flight dates, stored calendar fields and source order."""
    flights = spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    parsed = flights.withColumn("flight_date", parse_date(F.col("flight_date")))
    return check_dates(
        filter_completed_flights(assign_to_airports(parsed, stations, scope))
    )


def audit_flight_duplicates(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """Count duplicate rows and duplicate flight keys per airport-year; unparseable dates compare as equal."""
    flights = spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    parsed = flights.withColumn("flight_date", parse_date(F.col("flight_date")))
    completed = filter_completed_flights(assign_to_airports(parsed, stations, scope))
    return count_duplicates(completed, DATASET_KEY, FLIGHT_KEY, FLIGHT_COLUMNS)


def check_clocks(flights: DataFrame) -> DataFrame:
    """Count missing, fractional and invalid times per airport-year and HHMM column. 2400 is valid (midnight)."""
    findings = []
    for name in CLOCK_COLUMNS:
        hhmm = F.col(name)
        is_invalid = (hhmm < 0) | (
            (hhmm != 2400) & ((hhmm > 2359) | (hhmm % 100 >= 60))
        )
        findings.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(hhmm.isNull()).alias("n_missing"),
                F.count_if(hhmm != F.rint(hhmm)).alias("n_fractional"),
                F.count_if(is_invalid).alias("n_invalid"),
            )
        )
    return (
        flights.groupBy(*DATASET_KEY)
        .agg(F.array(*findings).alias("findings"))
        .select(*DATASET_KEY, F.inline("findings"))
    )


def audit_flight_clocks(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """Check the four HHMM columns for missing, fractional and invalid times."""
    flights = spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    return check_clocks(
        filter_completed_flights(assign_to_airports(flights, stations, scope))
    )


def range_checks() -> list[Column]:
    """Build counts of out-of-range values. A null duration or distance passes, but a null target fails."""
    return [
        F.count_if(F.col("dep_delay_minutes") < 0).alias("negative_delay_minutes"),
        F.count_if(F.col("taxi_out") < 0).alias("negative_taxi_out"),
        F.count_if(F.col("crs_elapsed_time") <= 0).alias("nonpositive_elapsed"),
        F.count_if(F.col("distance") <= 0).alias("nonpositive_distance"),
        (F.count("*") - F.count_if(F.col("dep_del15").isin(0, 1))).alias(
            "bad_dep_del15"
        ),
        (F.count("*") - F.count_if(F.col("arr_del15").isin(0, 1))).alias(
            "bad_arr_del15"
        ),
    ]


def audit_flight_ranges(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """Count out-of-range durations, distances and delay flags per airport-year."""
    flights = spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    completed = filter_completed_flights(assign_to_airports(flights, stations, scope))
    return completed.groupBy(*DATASET_KEY).agg(
        F.count("*").alias("n_rows"), *range_checks()
    )


def code_checks() -> list[Column]:
    """Build counts of malformed airport codes, unnormalized airline codes and rows assigned to the wrong airport."""
    origin = F.col("origin")
    dest = F.col("dest")
    airline = F.col("airline")
    airport = F.col("ds_airport")
    airport_code_pattern = r"^[A-Z]{3}\z"
    return [
        (F.count("*") - F.count_if(origin.rlike(airport_code_pattern))).alias(
            "bad_origins"
        ),
        (F.count("*") - F.count_if(dest.rlike(airport_code_pattern))).alias(
            "bad_dests"
        ),
        F.count_if(airline != normalize_code(airline)).alias("untidy_airlines"),
        F.count_if((origin != airport) & (dest != airport)).alias("foreign_rows"),
    ]


def audit_flight_codes(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """Count malformed airport codes and unnormalized airline codes; fail if a row is assigned to the wrong airport."""
    flights = spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    completed = filter_completed_flights(assign_to_airports(flights, stations, scope))
    findings = completed.groupBy(*DATASET_KEY).agg(
        F.count("*").alias("n_rows"), *code_checks()
    )
    error_message = F.format_string(
        "%s %d holds %d flights of other airports", *DATASET_KEY, "foreign_rows"
    )
    return findings.filter(
        F.assert_true(F.col("foreign_rows") == 0, error_message).isNull()
    ).drop("foreign_rows")


def label_checks() -> list[Column]:
    """Build counts of rows with inconsistent delay columns; each check skips rows where either value is null."""
    dep_label = F.col("dep_del15")
    arr_label = F.col("arr_del15")
    minutes = F.col("dep_delay_minutes")
    delay = F.col("dep_delay")
    return [
        F.count_if(dep_label != (minutes >= 15).cast("int")).alias(
            "dep_label_vs_minutes"
        ),
        F.count_if(
            dep_label != (F.col("departure_delay_groups") > 0).cast("int")
        ).alias("dep_label_vs_group"),
        F.count_if(arr_label != (F.col("arrival_delay_groups") > 0).cast("int")).alias(
            "arr_label_vs_group"
        ),
        F.count_if(
            F.abs(minutes - F.when(delay < 0, 0).otherwise(delay)) > TOLERANCE
        ).alias("minutes_vs_delay"),
    ]


def audit_delay_labels(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """Check that the two delay targets agree with the delay minutes and delay groups they are derived from."""
    flights = spark.read.schema(FLIGHTS).parquet(f"{input_dir}/flights.parquet")
    stations = spark.read.schema(STATIONS).parquet(f"{input_dir}/stations.parquet")
    completed = filter_completed_flights(assign_to_airports(flights, stations, scope))
    return completed.groupBy(*DATASET_KEY).agg(
        F.count("*").alias("n_rows"), *label_checks()
    )
