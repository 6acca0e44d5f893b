"""Cluster utilities for shared storage, broadcast limits and parallelism.

Intermediate results are written to `spark.checkpoint.dir`, which every executor can access,
so they survive executor loss. Use `removing_intermediates` to delete them at the end of
a block or job.
"""

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup rows hold a key and a few numbers, so this limit corresponds to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
MAX_CONCURRENT_ACTIONS = 9

# Paths created by `checkpoint` and `store_intermediate` in the innermost `removing_intermediates` scope.
_intermediate_paths: ContextVar[list["StoragePath"] | None] = ContextVar(
    "intermediates", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, use a temporary directory in local mode and raise otherwise."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gatelag-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, e.g. for a job with no output directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


@contextmanager
def removing_intermediates() -> Iterator[None]:
    """On exit, delete the checkpoints and intermediate tables created in this block or decorated job.

    Output directories and all other paths are left intact. Any DataFrame used after exit must therefore
    be read from an output, like those returned by the jobs that persist their results.
    """
    tracked_paths = []
    token = _intermediate_paths.set(tracked_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in tracked_paths:
            path._file_system.delete(path._path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage. Raises if the cluster has no checkpoint directory."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (tracked_paths := _intermediate_paths.get()) is not None:
        tracked_paths.append(
            StoragePath(
                df.sparkSession,
                checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
            )
        )
    return checkpointed_df


def store_intermediate(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize `df` as Parquet. Prefer this to `checkpoint` for large data when each reader needs only a subset."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path, mode="errorifexists", partitionBy=list(partition_by))
    if (tracked_paths := _intermediate_paths.get()) is not None:
        tracked_paths.append(StoragePath(spark, path))
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` to disk so actions in this block share one scan. Partitions on a lost executor are recomputed."""
    try:
        yield df.persist(StorageLevel.DISK_ONLY)
    finally:
        df.unpersist()


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a derived lookup and broadcast it if it has at most `max_rows` rows; larger ones use a shuffle join.

    Spark can't estimate the size of an aggregate, and would shuffle the large side before finding out.
    """
    lookup = checkpoint(lookup)
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def repartition_for_parallelism(documents: DataFrame) -> DataFrame:
    """Repartition documents that compress into too few file splits, so parsing uses every core.

    Input with more splits than cores is returned unchanged, so at most one split per core is shuffled.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents
        if documents.rdd.getNumPartitions() > parallelism
        else documents.repartition(parallelism)
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable,
    items: Iterable,
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Call `action` on each item in a thread pool, so independent Spark jobs run concurrently.

    Threads inherit the caller's job group, scheduler pool and cleanup scope. Results are returned in input order.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def write_tables(tables: dict[str, DataFrame], output_dir: str) -> None:
    """Concurrently overwrite each named Parquet table under `output_dir`."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        lambda name: tables[name]
        .write.mode("overwrite")
        .parquet(f"{output_dir}/{name}"),
        tables,
    )


class StoragePath:
    """A Hadoop FileSystem path wrapper for managing marker files and directories that Spark writers don't create."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._file_system.makeQualified(self._path).toUri().getPath()

    def store(self) -> tuple[str, str]:
        """Return the URI scheme and authority (host or bucket)."""
        uri = self._file_system.makeQualified(self._path).toUri()
        return uri.getScheme(), uri.getAuthority() or ""

    def exists(self, child: str | None = None) -> bool:
        """Return whether this path exists, or whether `child` exists under it if given."""
        return self._file_system.exists(
            self._new_path(self._path, child) if child else self._path
        )

    def count_entries(self) -> int:
        """Return the number of direct children of this directory, or 0 if it doesn't exist."""
        return len(self._file_system.listStatus(self._path)) if self.exists() else 0

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match `pattern`, or an empty list if the directory is missing."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self._path.toString())
        matches = (
            self._file_system.globStatus(self._new_path(f"{escaped_path}/{pattern}"))
            or []
        )
        return [match.getPath().toString() for match in matches]

    def touch(self) -> None:
        """Create an empty file, such as a completion marker."""
        self._file_system.createNewFile(self._path)

    def make_folder(self) -> None:
        """Create the directory if missing. Given an explicit schema, Spark reads an empty one as an empty table."""
        self._file_system.mkdirs(self._path)
