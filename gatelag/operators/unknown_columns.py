"""Pass columns that no schema declares through the pipeline stages, regardless of their names and types.

Within a job they are packed into one struct, so transformations cannot read or modify them, or collide with
their names. They are unpacked only on write and packed again on read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatelag.functions.parsing import quoted
from gatelag.functions.scope import ALL, Scope
from gatelag.operators.partitions import PartitionedTable
from gatelag.schemas import DATASET_KEY
from gatelag.workspace import StoragePath

UNKNOWN_STRUCT = "carried"


def merge_schemas(declared_schema: StructType, file_schema: StructType) -> StructType:
    """Append the undeclared fields of `file_schema` to `declared_schema`. Names are case-insensitive, as in Spark."""
    declared_names = {name.lower() for name in declared_schema.names}
    return StructType(
        [
            *declared_schema,
            *[
                field
                for field in file_schema
                if field.name.lower() not in declared_names
            ],
        ]
    )


def pack_unknown_columns(df: DataFrame, known_cols: Sequence[str]) -> DataFrame:
    """Select the known columns and pack the others, if any, into the `UNKNOWN_STRUCT` column."""
    unknown_cols = [quoted(name) for name in df.columns if name not in known_cols]
    return df.select(
        *known_cols,
        *([F.struct(*unknown_cols).alias(UNKNOWN_STRUCT)] if unknown_cols else []),
    )


def unknown_column_names(df: DataFrame, struct_col: str = UNKNOWN_STRUCT) -> list[str]:
    return df.schema[struct_col].dataType.names if struct_col in df.columns else []


def unpack_unknown_columns(
    df: DataFrame,
    prefix: str,
    struct_col: str = UNKNOWN_STRUCT,
    always_prefix: bool = False,
) -> DataFrame:
    """Flatten a struct into top-level columns, prepending `prefix` to a colliding name until it is unique."""
    other_cols = [name for name in df.columns if name != struct_col]
    used_names = {name.lower() for name in other_cols}
    fields = []
    for field in unknown_column_names(df, struct_col):
        name = prefix + field if always_prefix else field
        while name.lower() in used_names:
            name = prefix + name
        used_names.add(name.lower())
        fields.append(F.col(struct_col)[field].alias(name))
    return df.select(*map(quoted, other_cols), *fields)


def read_source(
    spark: SparkSession,
    path: str,
    declared_schema: StructType,
    keep_unknown: bool = False,
) -> DataFrame:
    """Read a source table with its declared schema. With `keep_unknown`, also pack extra columns from any file."""
    if not keep_unknown:
        return spark.read.schema(declared_schema).parquet(path)
    file_schema = spark.read.parquet(path, mergeSchema=True).schema
    return pack_unknown_columns(
        spark.read.schema(merge_schemas(declared_schema, file_schema)).parquet(path),
        declared_schema.names,
    )


def stored_schema(
    spark: SparkSession,
    path: str,
    declared_schema: StructType,
    partition_glob: str = ALL.folders(),
) -> StructType:
    """Return a stage table's declared schema plus the unknown fields in any folder matching `partition_glob`."""
    folders = StoragePath(spark, path).glob(partition_glob)
    return (
        merge_schemas(
            declared_schema, spark.read.parquet(*folders, mergeSchema=True).schema
        )
        if folders
        else declared_schema
    )


def read_stage(
    spark: SparkSession,
    path: str,
    declared_schema: StructType,
    scope: Scope,
    keep_unknown: bool = False,
) -> DataFrame:
    """Read a stage table's airport-year partitions in `scope`. With `keep_unknown`, also pack its unknown columns."""
    schema = (
        stored_schema(spark, path, declared_schema, scope.folders())
        if keep_unknown
        else declared_schema
    )
    return pack_unknown_columns(
        PartitionedTable(spark, path, schema, DATASET_KEY).read(scope.folders()),
        declared_schema.names,
    )


def write_stage(
    df: DataFrame,
    path: str,
    declared_schema: StructType,
    scope: Scope,
    prefix: str,
    audit: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite a stage table's airport-year partitions in `scope` and read them back with unknown columns unpacked."""
    df = unpack_unknown_columns(
        df.select(
            *declared_schema.names, *[UNKNOWN_STRUCT] * (UNKNOWN_STRUCT in df.columns)
        ),
        prefix,
    )
    stored_df = PartitionedTable(df.sparkSession, path, df.schema, DATASET_KEY).replace(
        df, scope.folders(), audit
    )
    return stored_df.select(*map(quoted, df.columns))


def count_unknown(df: DataFrame) -> Column:
    """Return an aggregate expression yielding an array of non-null counts, one per packed column."""
    return F.array(
        *[F.count(F.col(UNKNOWN_STRUCT)[name]) for name in unknown_column_names(df)]
    )


def drop_empty_unknown(
    df: DataFrame, audit_dir: str, counts_df: DataFrame | None = None
) -> DataFrame:
    """Write each packed column's type and non-null count to the `unknown_columns` audit, then drop the all-null ones.

    A caller that already aggregates `df` can avoid a scan by passing `count_unknown` as the only column of `counts_df`.
    """
    if not (names := unknown_column_names(df)):
        return df
    fields = [F.col(UNKNOWN_STRUCT)[name] for name in names]
    counts_df = (df.agg(count_unknown(df)) if counts_df is None else counts_df).toDF(
        "counts"
    )
    non_null_counts = counts_df.agg(
        *[F.coalesce(F.sum(F.get("counts", i)), F.lit(0)) for i in range(len(names))]
    ).first()
    types = [
        field.dataType.simpleString() for field in df.schema[UNKNOWN_STRUCT].dataType
    ]
    column_stats = F.arrays_zip(
        F.lit(names), F.lit(types), F.lit(list(non_null_counts)).cast("array<long>")
    )
    report = df.sparkSession.range(1, numPartitions=1).select(F.inline(column_stats))
    report = report.toDF("column_name", "data_type", "n_filled").withColumn(
        "kept", F.col("n_filled") > 0
    )
    report.write.mode("overwrite").parquet(f"{audit_dir}/unknown_columns")

    populated_fields = [
        field.alias(name)
        for field, name, count in zip(fields, names, non_null_counts)
        if count
    ]
    return (
        df.withColumn(UNKNOWN_STRUCT, F.struct(*populated_fields))
        if populated_fields
        else df.drop(UNKNOWN_STRUCT)
    )
