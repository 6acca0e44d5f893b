"""CLI entry point: run `python -m gatelag JOB --input FOLDER --output FOLDER`, or pass this file to spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gatelag.functions.scope import Scope
from gatelag.models import airports, datasets, explanation, selection, training
from gatelag.plans import (
    airport_hours,
    flights,
    incremental,
    inventory,
    lookups,
    merge,
    merged_csv,
    refresh,
    weather,
)
from gatelag.reports import comparison, conditions, delay_patterns, quality
from gatelag.sources import downloads, flight_files, merged_files, report_pages
from gatelag.streaming import departures, monitors
from gatelag.workspace import removing_intermediates

JOB_MODULES = [
    *[downloads, flight_files, report_pages, merged_files],
    *[
        flights,
        airport_hours,
        weather,
        merge,
        lookups,
        merged_csv,
        incremental,
        refresh,
        inventory,
    ],
    *[quality, delay_patterns, conditions, comparison],
    *[datasets, training, selection, airports, explanation],
    *[monitors, departures],
]

# CLI options passed unchanged to the job parameter of the same name.
PASSTHROUGH_OPTIONS = [
    *["strict", "run_id", "delivery", "from_merged", "keep_unknown"],
    *["stations", "sources", "stages", "baseline_year", "tuned_dir"],
]

# Performance and cleanup settings only; they do not affect job results.
SESSION_SETTINGS = {
    # Hub airports can skew joins, and splitting the skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a call site for every column expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Delete the checkpoints backing a lazy result once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single report exceeds the default cache size of 100 generated classes, and its sections reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def discover_jobs() -> dict[str, Callable]:
    """Return the functions in `JOB_MODULES` whose first two parameters are `spark` and `input_dir`, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


@removing_intermediates()
def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and preview its result. Also save the result if the job writes no output of its own."""
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="gatelag",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}\n      {job.__doc__.splitlines()[0]}"
            for name, job in jobs.items()
        ),
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with the source tables, or with downloaded files",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder below which the job writes its tables",
    )
    parser.add_argument("--airports", nargs="+", default=[], help="only these airports")
    parser.add_argument(
        "--years", nargs="+", default=[], type=int, help="only these years"
    )
    parser.add_argument(
        "--stations", nargs="+", help="only these stations' weather files"
    )
    parser.add_argument(
        "--sources",
        nargs="+",
        help="export only these of flights, airport_hours and weather",
    )
    parser.add_argument(
        "--stages", nargs="+", help="export only these of processed and cleaned"
    )
    parser.add_argument(
        "--baseline-year", type=int, help="the year that drift is measured from"
    )
    parser.add_argument(
        "--tuned-dir",
        help="the output folder of tune_delay_models, whose settings to use",
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop on bad headers or merge keys"
    )
    parser.add_argument(
        "--from-merged",
        action="store_true",
        help="start from the merged table in the input folder",
    )
    parser.add_argument(
        "--keep-unknown",
        action="store_true",
        help="carry source columns that no drop list names",
    )
    parser.add_argument(
        "--delivery",
        help="the name under which a delivery of pages is quarantined and audited",
    )
    parser.add_argument(
        "--tolerance",
        type=float,
        help="the oldest weather report to match, in minutes; 90 by default",
    )
    parser.add_argument(
        "--run-id",
        help="the name under which a resumable run records its finished stages",
    )
    parser.add_argument(
        "--save-result",
        action="store_true",
        help="save the returned rows as results/JOB in any case",
    )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: getattr(args, name) for name in PASSTHROUGH_OPTIONS if getattr(args, name)
    }
    if args.tolerance is not None:
        options["tolerance"] = timedelta(minutes=args.tolerance)
    if "years" in job_params and not args.airports:
        options["years"] = args.years
    elif args.airports or args.years or "scope" in job_params:
        options["scope"] = Scope(args.airports, args.years)
    if unsupported := [name for name in options if name not in job_params]:
        parser.error(f"{args.job} takes no {' and no '.join(unsupported)}")
    if "output_dir" in job_params:
        options["output_dir"] = args.output

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("gatelag").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"gatelag {args.job}")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    result = job(spark, args.input, **options)
    if isinstance(result, DataFrame):
        if args.save_result or "output_dir" not in job_params:
            path = f"{args.output}/results/{args.job}"
            result.write.mode("overwrite").parquet(path)
            result = spark.read.parquet(path)
        result.show(truncate=False)


if __name__ == "__main__":
    main()
