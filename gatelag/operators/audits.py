"""Generic data quality checks for column names, missing values, infinite values and duplicates.

Audits report problems without modifying the data. Each uses partial aggregation before its shuffle, so neither
skew towards one airport nor a row with millions of duplicates overloads a task.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType

from gatelag.functions.measures import round_float_noise
from gatelag.workspace import MAX_BROADCAST_ROWS, checkpoint

# Number of Arrow batches that a task combines when counting values.
COUNTED_BATCHES = 4


def compare_columns(
    df: DataFrame, by: Sequence[str], actual: Sequence[str], expected: Sequence[str]
) -> DataFrame:
    """Return each group's row count and the column names that are missing from or unexpected in `actual`."""
    return _report_column_diff(
        df.groupBy(*by).agg(F.count("*").alias("n_rows")), by, actual, expected
    )


def _report_column_diff(
    totals: DataFrame, by: Sequence[str], actual: Sequence[str], expected: Sequence[str]
) -> DataFrame:
    return totals.select(
        *by,
        "n_rows",
        F.lit(len(actual)).alias("n_columns"),
        F.lit(sorted(set(expected) - set(actual)))
        .cast("array<string>")
        .alias("missing_columns"),
        F.lit(sorted(set(actual) - set(expected)))
        .cast("array<string>")
        .alias("unexpected_columns"),
    )


def count_missing(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per group and column, with the group's `n_rows` and the column's `n_missing` and `missing_pct`."""
    return _unpivot_missing_counts(df.groupBy(*by).agg(*_non_null_counts(columns)), by)


def _non_null_counts(columns: Sequence[str]) -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.struct(*[F.count(name).alias(name) for name in columns]).alias("filled"),
    ]


def _unpivot_missing_counts(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    n_missing = F.col("n_rows") - F.col("n_filled")
    return (
        totals.select(*by, "n_rows", "filled.*")
        .unpivot([*by, "n_rows"], None, "column_name", "n_filled")
        .select(
            *by,
            "column_name",
            "n_rows",
            n_missing.alias("n_missing"),
            (n_missing * 100 / F.col("n_rows")).alias("missing_pct"),
        )
    )


def empty_column_names(schema: StructType) -> Column:
    """Return an aggregate expression listing the schema's columns that are null or NaN in every row."""
    values = {
        field.name: (
            F.nanvl(field.name, F.lit(None))
            if field.dataType == DoubleType()
            else F.col(field.name)
        )
        for field in schema
    }
    return F.array_compact(
        F.array(*[F.when(F.count(value) == 0, name) for name, value in values.items()])
    )


def find_empty_columns(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and raw column that is null or NaN in all of the group's `n_rows` rows."""
    groups = df.groupBy(*by).agg(
        empty_column_names(df.drop(*by).schema).alias("empty"),
        F.count("*").alias("n_rows"),
    )
    return groups.select(*by, F.explode("empty").alias("column_name"), "n_rows")


def count_infinite(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count infinite values, returning one row per group and numeric column in `columns`."""
    return _unpivot_infinite_counts(
        df.groupBy(*by).agg(_infinite_counts(df.schema, columns)), by
    )


def _infinite_counts(schema: StructType, columns: Sequence[str]) -> Column:
    def build_count_expr(name: str) -> Column:
        is_floating_point = isinstance(schema[name].dataType, (FloatType, DoubleType))
        return (
            F.count_if(F.abs(name) == float("inf"))
            if is_floating_point
            else F.lit(0).cast("long")
        )

    numeric_columns = [
        name for name in columns if isinstance(schema[name].dataType, NumericType)
    ]
    return F.struct(
        *[build_count_expr(name).alias(name) for name in numeric_columns]
    ).alias("infinite")


def _unpivot_infinite_counts(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    return totals.select(*by, "infinite.*").unpivot(
        list(by), None, "column_name", "n_infinite"
    )


def audit_columns(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    actual: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Compute `count_missing`, `count_infinite` and, if `actual` names are given, `compare_columns` in one pass."""
    totals = checkpoint(
        df.groupBy(*by).agg(
            *_non_null_counts(columns), _infinite_counts(df.schema, columns)
        )
    )
    audits = {
        "missing_values": _unpivot_missing_counts(totals, by),
        "numbers": _unpivot_infinite_counts(totals, by),
    }
    return (
        audits
        if actual is None
        else audits | {"columns": _report_column_diff(totals, by, actual, columns)}
    )


def count_duplicates(
    df: DataFrame, by: Sequence[str], key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count duplicate rows and duplicate keys per group, treating nulls as equal.

    Three rows that match on `key` and all `columns` count as 2 `surplus_rows`, 1 `repeated_keys`
    and 3 `repeated_key_rows`.

    The first pass counts key hashes. Only rows that share a hash are then compared in full, so each task holds
    few full rows and hash collisions don't affect the counts. `df` is read twice and must be deterministic.
    """
    n_rows = F.col("n_rows")
    key_hash = F.xxhash64(*by, *(key or columns))
    hash_counts = checkpoint(
        df.groupBy(*by, key_hash.alias("key_hash"))
        .count()
        .groupBy(
            *by, F.when(F.col("count") > 1, F.col("key_hash")).alias("shared_hash")
        )
        .agg(F.sum("count").alias("n_rows"))
    )
    shared_hashes = hash_counts.select("shared_hash").dropna()
    # Both join strategies avoid sorting the full rows.
    shared_hashes = shared_hashes.hint(
        "broadcast" if shared_hashes.count() <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )
    candidates = df.join(shared_hashes, key_hash == F.col("shared_hash"), "left_semi")

    row_counts = candidates.groupBy(
        *by, *key, *[column for column in columns if column not in key]
    ).count()
    key_counts = row_counts.groupBy(*by, *key).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_versions")
    )
    is_duplicate = (n_rows > 1).cast("long")
    key_metrics = {
        "repeated_keys": is_duplicate,
        "repeated_key_rows": is_duplicate * n_rows,
    }
    metrics = {"surplus_rows": n_rows - F.col("n_versions"), **key_metrics}
    totals = (
        key_counts.withColumns(metrics)
        .select(*by, *metrics)
        .unionByName(hash_counts.drop("shared_hash"), allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ["n_rows", *metrics]
            ]
        )
    )
    # Without key columns, all rows of a group have the same key.
    return totals if key else totals.withColumns(key_metrics)


def _dictionary_encode(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return the dictionary indices and the distinct values, encoding null as a value."""
    encoded = values.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy(), encoded.dictionary


def _count_batch_values(
    batches: Iterator[pa.RecordBatch], n_keys: int
) -> Iterator[pa.RecordBatch]:
    """Count each column's values (`text` or `number`) per chunk of batches, grouped by the first `n_keys` columns."""
    batches = filter(len, batches)
    while chunk := list(islice(batches, COUNTED_BATCHES)):
        table = pa.Table.from_batches(chunk)
        groups, first_rows = np.zeros(len(table), np.int64), [0]
        for codes, distinct in map(_dictionary_encode, table.columns[:n_keys]):
            _, first_rows, groups = np.unique(
                groups * len(distinct) + codes, return_index=True, return_inverse=True
            )
        keys = {
            name: table[name].take(first_rows).combine_chunks()
            for name in table.column_names[:n_keys]
        }

        count_batches = []
        for column_no, (codes, distinct) in enumerate(
            map(_dictionary_encode, table.columns[n_keys:])
        ):
            pairs, counts = (
                pa.array(groups * len(distinct) + codes).value_counts().flatten()
            )
            group, code = np.divmod(pairs.to_numpy(), len(distinct))
            values = distinct.take(code)
            arrays = {
                "text": pa.nulls(len(values), pa.string()),
                "number": pa.nulls(len(values), pa.float64()),
            }
            if pa.types.is_temporal(values.type):
                values = values.view(f"int{values.type.bit_width}")
            value_column = (
                "text" if values.type in (pa.string(), pa.large_string()) else "number"
            )
            arrays[value_column] = values.cast(arrays[value_column].type, safe=False)
            arrays |= {
                "column_no": np.full(len(values), column_no, np.int32),
                "count": counts,
            }
            count_batches.append(
                pa.record_batch(
                    {name: key.take(group) for name, key in keys.items()} | arrays
                )
            )
        yield from pa.Table.from_batches(count_batches).combine_chunks().to_batches()


def count_distinct_values(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the data type and exact non-null, null and distinct counts for each group and column.

    Each task pre-aggregates value counts per column and emits them in long format, as either text or a number,
    so that one aggregation covers all columns. Numbers are compared to nine decimal places.
    """
    dtypes = dict(df.dtypes)
    names = list(columns)
    value_fields = (
        StructType()
        .add("text", "string")
        .add("number", "double")
        .add("column_no", "integer")
    )
    partial_counts = df.select(
        *by, *[F.col(name).alias(f"cell_{i}") for i, name in enumerate(names)]
    ).mapInArrow(
        partial(_count_batch_values, n_keys=len(by)),
        StructType([*df.select(*by).schema, *value_fields]).add("count", "long"),
    )

    is_not_null = F.isnotnull("text") | F.isnotnull("number")
    count = F.col("count")
    return (
        partial_counts.groupBy(
            *by, "column_no", "text", round_float_noise(F.col("number")).alias("number")
        )
        .agg(F.sum(count).alias("count"))
        .groupBy(*by, "column_no")
        .agg(
            F.get(F.lit(names), "column_no").alias("column_name"),
            F.get(F.lit([dtypes[name] for name in names]), "column_no").alias(
                "data_type"
            ),
            F.sum(F.when(is_not_null, count).otherwise(0)).alias("n_filled"),
            F.sum(F.when(is_not_null, 0).otherwise(count)).alias("n_missing"),
            F.count_if(is_not_null).alias("n_distinct"),
        )
        .drop("column_no")
    )
