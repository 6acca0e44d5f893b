"""Process, clean and audit hourly airport metrics.

A *file* is one airport-year of the raw table. Most files number hours from 0 to 23, but some use
1 to 24. The audits normalize this through `audit_time`; the stored `hour_start`, which is the join
key for flights, always uses the hour as reported.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelag.functions.parsing import normalize_code, parse_date
from gatelag.functions.scope import ALL, Scope
from gatelag.operators.audits import audit_columns, count_duplicates, find_empty_columns
from gatelag.operators.distributions import count_values, describe
from gatelag.operators.ordering import check_source_order, with_position
from gatelag.operators.unknown_columns import (
    UNKNOWN_STRUCT,
    drop_empty_unknown,
    read_source,
    write_stage,
)
from gatelag.schemas import (
    AIRPORT_HOURS,
    CLEANED_HOURS,
    DATASET_KEY,
    HOUR_AVERAGES,
    HOUR_COLUMNS,
    HOUR_METRICS,
    PROCESSED_HOURS,
)
from gatelag.workspace import (
    broadcast_if_small,
    removing_intermediates,
    run_concurrently,
    new_scratch_path,
)

# The metrics' underlying counts, on-time percentages, and the gate, airport-departure and block delays.
UNUSED_HOUR_COLUMNS = [
    name for name in AIRPORT_HOURS.names if name not in PROCESSED_HOURS.names
]
HOUR_PREFIX = "apt_"
ONE_HOUR = timedelta(hours=1)


def select_hour_columns(raw_hours: DataFrame) -> DataFrame:
    """Drop any unused columns that are present and replace NaN averages with null."""
    null = F.lit(None)
    return raw_hours.drop(*UNUSED_HOUR_COLUMNS).withColumns(
        {name: F.nanvl(name, null) for name in HOUR_AVERAGES}
    )


def with_hour_start(processed: DataFrame) -> DataFrame:
    """Parse `report_date` and add `hour_start`, that date plus `report_hour` hours; hour 24 is the next midnight."""
    parsed_df = processed.withColumn("report_date", parse_date(F.col("report_date")))
    midnight = F.col("report_date").cast("timestamp_ntz")
    return parsed_df.withColumn(
        "hour_start", F.timestamp_add("HOUR", "report_hour", midnight)
    )


def with_audit_time(processed: DataFrame) -> DataFrame:
    """Add `audit_time`, the start of the hour under its file's hour convention, or null if that is invalid or mixed."""
    conventions = check_hour_convention(processed).select(*DATASET_KEY, "convention")
    hour = F.col("report_hour")
    convention = F.col("convention")
    hours_since_midnight = F.when(convention == "0-23", hour).when(
        convention == "1-24", hour - 1
    )
    midnight = parse_date(F.col("report_date")).cast("timestamp_ntz")
    return (
        processed.join(broadcast_if_small(conventions), DATASET_KEY)
        .withColumn(
            "audit_time", F.timestamp_add("HOUR", hours_since_midnight, midnight)
        )
        .drop("convention")
    )


def process_airport_hours(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scope: Scope = ALL,
    keep_unknown: bool = False,
) -> DataFrame:
    """Select the nine hourly airport columns used downstream and write them partitioned by airport-year.

    Writes `processed/airport_hours`, overwriting the partitions in `scope`, and reports all-null columns
    under `audits`. No rows are filtered or repaired. See `process_flights` for `keep_unknown`.
    """
    output_dir = output_dir or new_scratch_path(spark, "process_airport_hours")
    hours = read_source(
        spark, f"{input_dir}/airport_hours.parquet", AIRPORT_HOURS, keep_unknown
    ).filter(scope.condition)

    audit_dir = f"{output_dir}/audits/{scope.name}/process_airport_hours"
    find_empty_columns(hours.drop(UNKNOWN_STRUCT), DATASET_KEY).write.mode(
        "overwrite"
    ).parquet(f"{audit_dir}/empty_columns")

    processed = select_hour_columns(drop_empty_unknown(hours, audit_dir)).hint(
        "rebalance", *DATASET_KEY
    )
    return write_stage(
        processed,
        f"{output_dir}/processed/airport_hours",
        PROCESSED_HOURS,
        scope,
        HOUR_PREFIX,
    )


def clean_airport_hours(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scope: Scope = ALL,
) -> DataFrame:
    """Audit and sort the hourly airport metrics, and add the timestamp used as the join key for flights."""
    output_dir = output_dir or new_scratch_path(spark, "clean_airport_hours")
    hours = spark.read.schema(AIRPORT_HOURS).parquet(
        f"{input_dir}/airport_hours.parquet"
    )
    return run_hour_cleaning(select_hour_columns(hours), output_dir, scope)


@removing_intermediates()
def run_hour_cleaning(processed: DataFrame, output_dir: str, scope: Scope) -> DataFrame:
    """Audit processed hours as they are, then write `cleaned/airport_hours` in position order and return it."""
    spark = processed.sparkSession
    processed = processed.filter(scope.condition)
    timestamped_df = with_audit_time(processed)

    audits = {
        "convention": check_hour_convention(processed),
        "rows": check_hour_rows(timestamped_df),
        "coverage": measure_coverage(timestamped_df),
        "gaps": find_gaps(timestamped_df),
        "codes": count_codes(processed),
        **audit_columns(processed, DATASET_KEY, HOUR_COLUMNS),
        "summary": summarize_hours(processed),
    }
    audit_dir = f"{output_dir}/audits/{scope.name}/clean_airport_hours"
    run_concurrently(
        spark,
        lambda name: audits[name]
        .write.mode("overwrite")
        .parquet(f"{audit_dir}/{name}"),
        audits,
    )

    # `audit_time` is null for every row of a file with mixed hour conventions, so such a file keeps its source order.
    path = f"{output_dir}/cleaned/airport_hours"
    sort_keys = [normalize_code(F.col("airport")), "audit_time", "src_seq"]
    sorted_df = with_position(
        with_hour_start(timestamped_df), DATASET_KEY, sort_keys
    ).sortWithinPartitions(*DATASET_KEY, "position")
    return write_stage(sorted_df, path, CLEANED_HOURS, scope, HOUR_PREFIX)


def summarize_hours(processed: DataFrame) -> DataFrame:
    """Compute exact summary statistics for every numeric column, per airport-year."""
    counts = count_values(processed, DATASET_KEY, ["report_hour", *HOUR_METRICS])
    return describe(
        counts, [*DATASET_KEY, "measure"], {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )


def check_hour_convention(hours: DataFrame) -> DataFrame:
    """Detect each file's hour convention (0-23 if all hours fit, else 1-24, else neither) and validate its dates."""
    day = F.col("day")
    file_stats = (
        hours.withColumn("day", parse_date(F.col("report_date")))
        .groupBy(*DATASET_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("report_hour")).alias("null_hours"),
            F.min("report_hour").alias("min_hour"),
            F.max("report_hour").alias("max_hour"),
            F.count_if(day.isNull()).alias("bad_dates"),
            F.count_if(F.year(day) != F.col("ds_year")).alias("outside_year"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )
    )
    no_null_hours = F.col("null_hours") == 0
    min_hour = F.col("min_hour")
    max_hour = F.col("max_hour")
    convention = (
        F.when(no_null_hours & (min_hour >= 0) & (max_hour <= 23), "0-23")
        .when(no_null_hours & (min_hour >= 1) & (max_hour <= 24), "1-24")
        .otherwise("invalid or mixed")
    )
    hour_stat_cols = [
        "n_rows",
        "null_hours",
        "min_hour",
        "max_hour",
        convention.alias("convention"),
    ]
    return file_stats.select(
        *DATASET_KEY,
        *hour_stat_cols,
        "bad_dates",
        "outside_year",
        "first_date",
        "last_date",
    )


def audit_hour_convention(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """Report whether each hourly file numbers hours 0 to 23 or 1 to 24, and validate its dates."""
    hours = (
        spark.read.schema(AIRPORT_HOURS)
        .parquet(f"{input_dir}/airport_hours.parquet")
        .filter(scope.condition)
    )
    return check_hour_convention(hours)


def measure_coverage(timestamped_df: DataFrame) -> DataFrame:
    """Count observed and expected hours for each time series, identified by file and raw airport code."""
    expected_hours = (F.col("last_hour") - F.col("first_hour")).cast(
        "interval hour"
    ).cast("long") + 1
    return (
        timestamped_df.dropna(subset=["airport", "audit_time"])
        .groupBy(*DATASET_KEY, "airport")
        .agg(
            F.min("audit_time").alias("first_hour"),
            F.max("audit_time").alias("last_hour"),
            F.count_distinct("audit_time").alias("observed_hours"),
        )
        .withColumns(
            {
                "expected_hours": expected_hours,
                "missing_hours": expected_hours - F.col("observed_hours"),
            }
        )
    )


def audit_hourly_coverage(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """Compare observed with expected hours for each airport in each hourly file."""
    hours = (
        spark.read.schema(AIRPORT_HOURS)
        .parquet(f"{input_dir}/airport_hours.parquet")
        .filter(scope.condition)
    )
    return measure_coverage(with_audit_time(hours))


def find_gaps(timestamped_df: DataFrame) -> DataFrame:
    """Find every range of consecutive missing hours between the first and last hour of each time series.

    Hours are deduplicated first, so the window size is bounded by the date range regardless of duplicate rows.
    """
    series_keys = [*DATASET_KEY, "airport"]
    observed_hours = (
        timestamped_df.select(*series_keys, "audit_time").dropna().distinct()
    )
    # timestamp_diff would convert through the session time zone and shift the hour skipped by daylight saving time.
    hours_to_next = (
        (F.col("next_time") - F.col("audit_time")).cast("interval hour").cast("long")
    )
    return (
        observed_hours.withColumn(
            "next_time",
            F.lead("audit_time").over(
                Window.partitionBy(*series_keys).orderBy("audit_time")
            ),
        )
        .select(
            *series_keys,
            (F.col("audit_time") + ONE_HOUR).alias("gap_start"),
            (F.col("next_time") - ONE_HOUR).alias("gap_end"),
            (hours_to_next - 1).alias("n_hours"),
        )
        .filter(F.col("n_hours") > 0)
    )


def airport_hour_gaps(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """List every range of missing hours in each airport's hourly time series."""
    hours = (
        spark.read.schema(AIRPORT_HOURS)
        .parquet(f"{input_dir}/airport_hours.parquet")
        .filter(scope.condition)
    )
    return find_gaps(with_audit_time(hours))


def count_codes(hours: DataFrame) -> DataFrame:
    """Count rows per raw airport code in each file, including null, in descending order of frequency."""
    code_counts = hours.groupBy(*DATASET_KEY, "airport").agg(
        F.count("*").alias("n_rows")
    )
    return code_counts.orderBy(*DATASET_KEY, F.desc("n_rows"), "airport")


def check_hour_rows(timestamped_df: DataFrame) -> DataFrame:
    """Check each file for duplicates, negative counts, null, unnormalized or mismatched codes, and source order."""
    normalized_df = timestamped_df.withColumn("code", normalize_code(F.col("airport")))
    code = F.col("code")
    duplicate_counts = count_duplicates(
        timestamped_df,
        DATASET_KEY,
        ["airport", "report_date", "report_hour"],
        HOUR_COLUMNS,
    )
    value_checks = normalized_df.groupBy(*DATASET_KEY).agg(
        F.count_if(F.col("scheduled_departures") < 0).alias("negative_departures"),
        F.count_if(F.col("scheduled_arrivals") < 0).alias("negative_arrivals"),
        F.count_if(code.isNull()).alias("null_codes"),
        F.count_distinct(code).alias("distinct_codes"),
        F.count_if(code != F.col("airport")).alias("untidy_codes"),
        F.count_if(code != F.col("ds_airport")).alias("foreign_codes"),
        F.count_if(F.isnull("audit_time")).alias("null_times"),
    )
    order_checks = check_source_order(
        normalized_df, DATASET_KEY, ["code", "audit_time"]
    )
    return (
        duplicate_counts.select(*DATASET_KEY, "surplus_rows", "repeated_key_rows")
        .join(value_checks, DATASET_KEY)
        .join(order_checks, DATASET_KEY)
    )


def audit_airport_hour_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scope: Scope = ALL,
) -> DataFrame:
    """Check each hourly file for duplicates, negative counts, unexpected airport codes and source order.

    Also writes each file's code frequencies to help identify the unexpected codes.
    """
    output_dir = output_dir or new_scratch_path(spark, "audit_airport_hour_rows")
    hours = (
        spark.read.schema(AIRPORT_HOURS)
        .parquet(f"{input_dir}/airport_hours.parquet")
        .filter(scope.condition)
    )
    count_codes(hours).write.mode("overwrite").parquet(
        f"{output_dir}/audits/{scope.name}/airport_codes"
    )
    return check_hour_rows(with_audit_time(select_hour_columns(hours)))
