"""CLI entry point: run `python -m gatelag.llm JOB --input FOLDER --output FOLDER`, or spark-submit this file."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gatelag.llm.byte_bpe import token_round_trips
from gatelag.llm.divergence import source_divergence
from gatelag.llm.fingerprints import document_fingerprints
from gatelag.llm.language import language_predictions
from gatelag.llm.lines import deduplicated_lines
from gatelag.llm.mixing import source_mix
from gatelag.llm.near_duplicates import near_duplicate_classes
from gatelag.llm.packing import packed_pieces
from gatelag.llm.periodic_runs import periodic_runs
from gatelag.llm.quality_classifier import quality_scores
from gatelag.llm.quality_rules import quality_verdicts
from gatelag.llm.tokens import token_counts
from gatelag.llm.toxicity import toxicity_scores

JOBS = [
    *[quality_verdicts, quality_scores, language_predictions, toxicity_scores],
    *[deduplicated_lines, near_duplicate_classes, document_fingerprints, periodic_runs],
    *[source_divergence, token_counts, token_round_trips, source_mix, packed_pieces],
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result as Parquet to a directory named after the job, and show the first rows."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="gatelag.llm",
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
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder below which the result is written"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"gatelag {args.job}").getOrCreate()
    path = f"{args.output}/{args.job}"
    jobs[args.job](spark, args.input).write.mode("overwrite").parquet(path)
    spark.read.parquet(path).show()


if __name__ == "__main__":
    main()
