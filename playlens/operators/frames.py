"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnull,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlens.schemas import Schema, to_ddl


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small local relation, which needs no Python worker and has a known size."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_if_small(df: DataFrame, max_rows: int) -> DataFrame | None:
    """Eagerly collect `df` into a local relation, or return `None` if it exceeds `max_rows`."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return None
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_count(df: DataFrame) -> Column:
    """Return the row count of `df` as a scalar subquery."""
    return df.agg(count("*")).scalar()


def checksum(df: DataFrame) -> Column:
    """Return a checksum of `df`, independent of row order, as a scalar subquery."""
    row_hash = xxhash64(
        *(expr for name in df.columns for expr in (isnull(name), col(name)))
    )
    return df.agg(F.sum(row_hash.cast("decimal(20)"))).scalar()


def create_single_row_frame(
    spark: SparkSession, values: Mapping[str, Column]
) -> DataFrame:
    """Create a single-row DataFrame from named literals or scalar subqueries."""
    return spark.range(0, 1, numPartitions=1).withColumns(dict(values)).select(*values)


def with_scalars(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of `scalars_df`, which must have at most one row and is evaluated once."""
    packed = df.withColumn("_scalars", scalars_df.select(struct("*")).scalar())
    return packed.select(*df.columns, "_scalars.*")


def rows_as_array(small_df: DataFrame) -> Column:
    """Collect a small report into a sorted array of structs, for a section of a JSON document."""
    return small_df.coalesce(1).agg(sort_array(collect_list(struct("*")))).scalar()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, so expensive work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
