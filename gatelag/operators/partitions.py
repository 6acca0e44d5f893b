"""Overwrite selected partitions of a table without touching the files of the others. Assumes one writer per table."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatelag.functions.parsing import relative_path
from gatelag.workspace import (
    StoragePath,
    checkpoint,
    removing_intermediates,
    run_concurrently,
)

EVERY_PARTITION = "*"
# Characters that Spark percent-encodes in partition folder names, and its placeholder for a null or empty value.
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _partition_folder_name(column: str, key: str | None) -> str:
    """Return the folder name Spark uses for a partition column and its value, given as a string."""
    return f"{column}={PARTITION_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', key or NULL_PARTITION_VALUE)}"


class PartitionedTable:
    """A partitioned table with a *manifest*: a small Parquet table listing its non-empty partitions.

    Each entry holds the partition keys, `folder`, `n_rows` and the name of the `first_file`. A folder does not
    imply data, since a truncated partition keeps its folder. The manifest is stored in `_manifest`, which table
    readers ignore. It is only a cache of row counts: if it is missing, or a write has started but not finished,
    the entries are recomputed from the data files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        file_format: str = "parquet",
        **options,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.options = options
        self._root = StoragePath(spark, path)
        self._manifest_path = f"{path}/_manifest/entries"
        # Rewriting the manifest clears both markers.
        self._finished, self._begun = (
            StoragePath(spark, f"{self._manifest_path}/_{name}")
            for name in ["OK", "BEGUN"]
        )

    def read(self, partition_glob: str = EVERY_PARTITION) -> DataFrame:
        """Read the partitions whose folders match `partition_glob`, without listing any other folder."""
        # A glob without brace alternatives matches the whole table, which Spark lists faster from the root.
        return self._load(
            self._root.glob(partition_glob)
            if "{" in partition_glob
            else [self.path] * self._root.exists()
        )

    def read_touched(self, updates: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions affected by `updates`, at a cost independent of table size.

        Filtering the whole table would require a full file listing. Folder paths are built from the partition keys
        instead, so only those keys are collected to the driver and micro-batches don't slow down as the table grows.
        """
        if not self._root.exists():
            return self._load([])
        keys = updates.select(
            *[
                F.col(name).cast(self.schema[name].dataType)
                for name in self.partition_by
            ]
        ).distinct()
        string_keys = keys.select(
            *[F.col(name).cast("string") for name in self.partition_by]
        ).collect()
        folders = sorted(
            {
                "/".join(map(_partition_folder_name, self.partition_by, key))
                for key in string_keys
            }
        )
        return self._load(
            [f"{self.path}/{folder}" for folder in folders if self._root.exists(folder)]
        )

    def _load(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(**self.options)
        if self.file_format == "csv":
            reader = reader.option("multiLine", True)
        return reader.load(
            folders, self.file_format, **({"basePath": self.path} if folders else {})
        )

    def manifest(self) -> DataFrame:
        """Return one entry per non-empty partition, or no entries if the table does not exist."""
        if self._finished.exists() and not self._begun.exists():
            schema = StructType([self.schema[key] for key in self.partition_by])
            schema = (
                schema.add("folder", "string")
                .add("n_rows", "long")
                .add("first_file", "string")
            )
            return self.spark.read.schema(schema).parquet(self._manifest_path)
        return self._count(self.read())

    def verify(self, partition_glob: str = EVERY_PARTITION) -> DataFrame:
        """Compare each partition's `listed_rows` in the manifest with its `found_rows` under `partition_glob`.

        A missing count is 0. When both sides have rows, `is_rewritten` indicates whether the first file differs.
        """
        columns = [*self.partition_by, "n_rows", "first_file"]
        expected = (
            self.manifest()
            .select(columns)
            .toDF(*self.partition_by, "listed_rows", "listed_file")
        )
        actual = (
            self._count(self.read(partition_glob))
            .select(columns)
            .toDF(*self.partition_by, "found_rows", "found_file")
        )
        is_rewritten = (F.col("listed_file") != F.col("found_file")).alias(
            "is_rewritten"
        )
        comparison = expected.join(actual, self.partition_by, "full").fillna(
            0, ["listed_rows", "found_rows"]
        )
        return comparison.select(
            *self.partition_by, "listed_rows", "found_rows", is_rewritten
        )

    def _count(self, df: DataFrame) -> DataFrame:
        # Pre-aggregate per file so that the aggregation over all rows stays in whole-stage codegen.
        file_counts = df.groupBy(
            *self.partition_by, F.col("_metadata.file_path").alias("uri")
        ).count()
        folder = F.regexp_replace(
            relative_path(F.col("uri"), self._root.absolute()), "/[^/]*$", ""
        )
        return file_counts.groupBy(*self.partition_by, folder.alias("folder")).agg(
            F.sum("count").alias("n_rows"),
            F.min(F.substring_index("uri", "/", -1)).alias("first_file"),
        )

    def _overwrite(self, df: DataFrame) -> DataFrame | None:
        """Overwrite the partitions present in `df`. Return the previous manifest entries, or None for a new table."""
        previous_entries = (
            checkpoint(self.manifest()) if self._root.count_entries() else None
        )
        self._begun.touch()
        options = {**self.options, "partitionOverwriteMode": "dynamic"}
        df.write.save(
            self.path, self.file_format, "overwrite", self.partition_by, **options
        )
        return previous_entries

    def _record(self, entries: DataFrame) -> None:
        entries.coalesce(1).write.mode("overwrite").parquet(self._manifest_path)
        self._finished.touch()

    @removing_intermediates()
    def replace(
        self,
        df: DataFrame,
        partition_glob: str = EVERY_PARTITION,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace all partitions matching `partition_glob` with `df`, and read them back.

        Dynamic partition overwrite skips partitions with no incoming rows, leaving stale data behind. Spark uses
        new file names on every write, so a stale partition is detected by its unchanged entry. It is overwritten
        with an empty dataset and removed from the manifest, so later runs don't truncate it again.

        `audit` is called on the data read back, concurrently with the manifest write.
        """
        previous_entries = self._overwrite(df)
        stored_df = self.read(partition_glob)
        entries = self._count(stored_df)
        if previous_entries is not None:
            current_entries = checkpoint(entries)
            written_entries = current_entries.join(
                previous_entries, ["folder", "first_file"], "left_anti"
            )
            entries = previous_entries.join(
                current_entries, "folder", "left_anti"
            ).unionByName(written_entries)
            if (
                stale_entries := current_entries.join(
                    written_entries, "folder", "left_anti"
                )
                .select("folder")
                .collect()
            ):
                empty_df = df.drop(*self.partition_by).limit(0)

                def truncate_partition(entry) -> None:
                    empty_df.write.save(
                        f"{self.path}/{entry.folder}",
                        self.file_format,
                        "overwrite",
                        **self.options,
                    )

                run_concurrently(self.spark, truncate_partition, stale_entries)
                stored_df = self.read(partition_glob)

        tasks = [lambda: self._record(entries), lambda: audit and audit(stored_df)]
        run_concurrently(self.spark, lambda task: task(), tasks)
        return stored_df

    def rebuild(
        self,
        affected_keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        sort_by: Sequence[str] = (),
        in_blocks: bool = False,
    ) -> None:
        """Rewrite the partitions in `affected_keys` by applying `transform` to their rows and sorting by `sort_by`.

        Swapping partition folders isn't atomic, so a failure midway could lose existing rows. The rebuilt
        partitions are therefore fully staged next to the table first. A journal records one entry after staging
        and one after applying. An odd entry count means an interrupted rebuild, which is completed first.

        The rebuilt rows are shuffled by partition key, unless `in_blocks` indicates that they are already
        clustered in blocks spanning few partitions each.
        """
        spark = self.spark
        staging_dir = f"{self.path}_staging"
        journal = StoragePath(spark, f"{staging_dir}/journal")

        def append_journal_entry(status: str) -> None:
            StoragePath(
                spark, f"{staging_dir}/journal/{journal.count_entries():09d}_{status}"
            ).touch()

        @removing_intermediates()
        def apply_staged() -> None:
            staged_df = spark.read.schema(self.schema).parquet(f"{staging_dir}/rows")
            sorted_df = staged_df.sortWithinPartitions(*self.partition_by, *sort_by)
            if self._finished.exists() or self._begun.exists():
                previous_entries = self._overwrite(sorted_df)
                written_entries = self._count(self.read_touched(staged_df))
                self._record(
                    previous_entries.join(
                        written_entries, "folder", "left_anti"
                    ).unionByName(written_entries)
                )
            else:
                sorted_df.write.save(
                    self.path,
                    "parquet",
                    "overwrite",
                    self.partition_by,
                    partitionOverwriteMode="dynamic",
                )
            append_journal_entry("applied")

        if journal.count_entries() % 2 == 1:
            apply_staged()

        rebuilt_df = transform(self.read_touched(affected_keys))
        rebuilt_df = (
            rebuilt_df
            if in_blocks
            else rebuilt_df.hint("rebalance", *self.partition_by)
        )
        rebuilt_df.write.mode("overwrite").parquet(f"{staging_dir}/rows")
        append_journal_entry("staged")
        apply_staged()


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    partition_glob: str,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Call `PartitionedTable.replace` on the table at `path`, using the schema of `df`."""
    table = PartitionedTable(
        df.sparkSession, path, df.schema, partition_by, file_format, **options
    )
    return table.replace(df, partition_glob)


def merge_into_table(
    updates: DataFrame,
    path: str,
    partition_by: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Rewrite the partitions affected by `updates` as `merge_fn(existing_df, updates)`.

    `updates` must have the table's schema and is read more than once. `merge_fn` must be
    idempotent for replayed updates, which makes reruns safe.
    """
    table = PartitionedTable(updates.sparkSession, path, updates.schema, partition_by)
    table.rebuild(updates, lambda existing_df: merge_fn(existing_df, updates))
