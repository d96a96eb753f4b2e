"""Table profiling: shapes, schemas, cardinalities, frequencies, missing values.

Each profile is a global or grouped aggregate, so it runs as partial
aggregates on every partition with one small shuffle; nothing but the few
result rows reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shape(df: DataFrame, name: str, extra: dict[str, F.Column] | None = None) -> DataFrame:
    """(table_name, row_count, column_count) of one table, plus any `extra`
    aggregates computed in the same pass."""
    extra = extra or {}
    return df.agg(F.count(F.lit(1)).alias("row_count"), *[c.alias(n) for n, c in extra.items()]).select(
        F.lit(name).alias("table_name"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        *extra,
    )


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """One shape row per named table."""
    return reduce(DataFrame.unionByName, [shape(df, name) for name, df in tables.items()])


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """(position, column_name, data_type) for each column, counting from 1."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def cardinality(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Distinct non-null values per column, as one row; `columns` maps output name to column."""
    return df.agg(*[F.count_distinct(F.col(c)).alias(name) for name, c in columns.items()])


def distinct_with_null(column: str) -> F.Column:
    """Distinct values of a column, a null counting as one more value."""
    has_null = F.coalesce(F.max(F.col(column).isNull().cast("long")), F.lit(0))
    return F.count_distinct(F.col(column)) + has_null


def key_coverage(df: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Distinct keys in one pass; a null key counts as one value."""
    return df.agg(distinct_with_null(key).alias("distinct_enrollment_ids"))


def frequencies(df: DataFrame, column: str, drop_nulls: bool = False, sort: bool = True) -> DataFrame:
    """Rows per exact value of `column`; the null group is kept unless `drop_nulls`.

    Sorted by count descending, then value ascending with null last. An absent
    column raises an error that lists the columns there are.
    """
    if column not in df.columns:
        raise ValueError(f"no column {column!r}; columns are {', '.join(df.columns)}")
    src = df.where(F.col(column).isNotNull()) if drop_nulls else df
    out = src.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    if sort:
        out = out.orderBy(F.desc("count"), F.asc_nulls_last(column))
    return out


def class_shares(df: DataFrame, label: str = "dropout") -> DataFrame:
    """Rows and share of each non-null label value among rows with a label.

    The window runs over the grouped result, one row per label value.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", (F.col("rows") / total).alias("share"))


def time_range(df: DataFrame, column: str = "time") -> DataFrame:
    return df.agg(F.min(column).alias("min_time"), F.max(column).alias("max_time"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, as (column_name, missing) rows in column order.

    Floating-point columns count NaN as missing too. One aggregate, then an
    unpivot of its single row.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*aggs)
    return wide.unpivot([], list(df.columns), "column_name", "missing")


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first `n` rows; repeatable when `order_by` is given (ascending, nulls first).

    Spark runs this as a per-partition top-n and a merge of those, never a full sort.
    """
    if order_by:
        df = df.orderBy(*[F.asc_nulls_first(c) for c in order_by])
    return df.limit(n)


def log_profile(log: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """One row: rows, columns, distinct keys (null counts as one), distinct exact
    event and source values, and the time range."""
    return log.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(log.columns)).cast("int").alias("column_count"),
        distinct_with_null(key).alias("distinct_enrollment_ids"),
        F.count_distinct("event").alias("distinct_event_values"),
        F.count_distinct("source").alias("distinct_source_values"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )
