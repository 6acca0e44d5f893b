"""Reconcile a run's stored tables with their manifests and each other, and rebuild damaged partitions.

A completed run is never repeated, so a file that is later lost, truncated or added would silently change
every report. So would rerunning a stage without its downstream stages. The check reads the Parquet
footers and two columns of the cleaned flights, and a repair rewrites only the affected airport-years.
"""

import logging
from datetime import timedelta
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.functions.scope import ALL, Scope
from gatelag.operators.partitions import PartitionedTable
from gatelag.plans.merge import STAGE_TABLES, WEATHER_TOLERANCE, run_stages
from gatelag.schemas import DATASET_KEY
from gatelag.workspace import checkpoint, removing_intermediates, new_scratch_path

logger = logging.getLogger(__name__)

ENTRY_KEY = ["table_name", *DATASET_KEY]
# Maps each processed table to its cleaned table, which has one row per upstream row.
CLEANED_FROM = {
    f"processed/{source}": f"cleaned/{source}"
    for source in ["flights", "airport_hours", "weather"]
}
DAMAGED = ["missing", "changed", "stale"]


def audit_stored_datasets(
    spark: SparkSession, input_dir: str, scope: Scope = ALL
) -> DataFrame:
    """Validate each airport-year partition of every stage table in an output directory and assign it a `status`.

    `listed_rows` comes from the manifest, `found_rows` from the readable files, and `expected_rows` from the
    upstream stage (null for processed tables). The status is the first of these that applies:

    - 'missing': the partition is in the manifest but has no readable rows.
    - 'unlisted': it has rows, but the manifest records none.
    - 'changed': its row count or first file differs from the manifest.
    - 'stale': it is unchanged or was never written, but the upstream stage now implies a different row count.
    - 'intact'. Values are not compared, so an edit that preserves all file names and counts goes undetected.
    """
    tables = {
        name: PartitionedTable(
            spark, f"{input_dir}/{name}", schema, DATASET_KEY, ignoreCorruptFiles=True
        )
        for name, schema in STAGE_TABLES.items()
    }
    manifest_checks = [
        table.verify(scope.folders()).withColumn("table_name", F.lit(name))
        for name, table in tables.items()
    ]
    partition_stats = checkpoint(
        reduce(DataFrame.unionByName, manifest_checks).filter(scope.condition)
    )

    listed_rows = F.col("listed_rows")
    found_rows = F.col("found_rows")
    expected_rows = F.col("expected_rows")
    expected_cleaned = (
        partition_stats.filter(
            F.col("table_name").isin(*CLEANED_FROM) & (found_rows > 0)
        )
        .replace(CLEANED_FROM, subset="table_name")
        .select(*ENTRY_KEY, found_rows.alias("expected_rows"))
    )
    expected_merged = (
        tables["cleaned/flights"]
        .read(scope.folders())
        .filter((F.col("origin") == F.col("ds_airport")) & F.isnotnull("sched_dep"))
        .groupBy(F.lit("merged").alias("table_name"), *DATASET_KEY)
        .agg(F.count("*").alias("expected_rows"))
    )
    status = (
        F.when((listed_rows > 0) & (found_rows == 0), "missing")
        .when((listed_rows == 0) & (found_rows > 0), "unlisted")
        .when((listed_rows != found_rows) | F.col("is_rewritten"), "changed")
        .when(found_rows != expected_rows, "stale")
        .otherwise("intact")
    )
    return (
        partition_stats.join(
            expected_cleaned.unionByName(expected_merged), ENTRY_KEY, "full"
        )
        .fillna(0, ["listed_rows", "found_rows", "expected_rows"])
        .withColumn(
            "expected_rows",
            F.when(~F.col("table_name").isin(*CLEANED_FROM), expected_rows),
        )
        .select(
            *ENTRY_KEY, listed_rows, found_rows, expected_rows, status.alias("status")
        )
    )


def plan_repairs(findings: DataFrame) -> list[Scope]:
    """Return one scope per year for the airports damaged in any table. Collects one code per airport-year.

    If any of a year's codes is invalid in a scope, such as a lowercase code, the whole year is rebuilt.
    """
    damaged_by_year = (
        findings.filter(F.col("status").isin(DAMAGED))
        .groupBy("ds_year")
        .agg(F.collect_set("ds_airport"))
    )
    return [
        Scope(
            (
                airports
                if all(code.isalnum() and code == code.upper() for code in airports)
                else ()
            ),
            [year],
        )
        for year, airports in sorted(damaged_by_year.collect())
    ]


def _write_findings(findings: DataFrame, path: str) -> DataFrame:
    findings.hint("rebalance").write.mode("overwrite").parquet(path)
    return findings.sparkSession.read.schema(findings.schema).parquet(path)


@removing_intermediates()
def dataset_inventory(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scope: Scope = ALL,
) -> DataFrame:
    """Run any incomplete stages, then list and validate every airport-year of every stored table."""
    output_dir = output_dir or new_scratch_path(spark, "dataset_inventory")
    run_stages(spark, input_dir, output_dir, scope)
    findings = audit_stored_datasets(spark, output_dir, scope)
    return _write_findings(
        findings, f"{output_dir}/audits/{scope.name}/dataset_inventory"
    )


@removing_intermediates()
def repair_stored_datasets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    scope: Scope = ALL,
    tolerance: timedelta = WEATHER_TOLERANCE,
    keep_unknown: bool = False,
) -> DataFrame:
    """Rebuild the damaged airport-years in `output_dir` from the source tables, leaving all other files unchanged.

    `tolerance` and `keep_unknown` must match the original run. Returns each table's airport-years with their
    `found_rows` and `status` before the repair, and `rows_after` and `status_after`; either pair is null if that
    audit had no entry. Unlisted airport-years are only reported, and those no longer in the sources stay missing.
    """
    before = checkpoint(audit_stored_datasets(spark, output_dir, scope))
    run_id = f"repair-{uuid4().hex}"
    for repair_scope in plan_repairs(before):
        logger.info("Rebuilding %s", repair_scope.name)
        run_stages(
            spark,
            input_dir,
            output_dir,
            repair_scope,
            run_id=run_id,
            tolerance=tolerance,
            keep_unknown=keep_unknown,
        )

    after = audit_stored_datasets(spark, output_dir, scope).select(
        *ENTRY_KEY,
        F.col("found_rows").alias("rows_after"),
        F.col("status").alias("status_after"),
    )
    findings = before.select(*ENTRY_KEY, "found_rows", "status").join(
        after, ENTRY_KEY, "full"
    )
    return _write_findings(
        findings, f"{output_dir}/audits/{scope.name}/repair_stored_datasets"
    )
