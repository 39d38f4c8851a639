"""DataFrame utilities for reshaping and for size-limited collects and broadcasts."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, lit, posexplode, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from riskloom.functions.names import quoted_col, double_array, quoted
from riskloom.functions.numeric import nan_to_null

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
FLOAT_TYPES = (DoubleType, FloatType)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the plan, so scanning it runs no job."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return ``None`` if there are more than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model; raise ``ValueError`` above ``max_rows`` rows."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast the DataFrame if it fits the row and byte limits; otherwise return it unchanged."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return df
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name: str = "field",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` to long format so that one job can process any number of them."""
    if not columns:
        null_string = lit(None).cast("string")
        return df.select(
            *id_columns, null_string.alias(name), null_string.alias(value)
        ).limit(0)
    return df.unpivot(list(id_columns), list(map(quoted, columns)), name, value)


def melt_numeric(
    df: DataFrame, columns: Sequence[str], name: str = "field"
) -> DataFrame:
    """Unpivot to rows of index in ``columns`` and ``value``, replacing NaN with null."""
    long_df = df.select(posexplode(double_array(columns)).alias(name, "value"))
    return long_df.withColumn("value", nan_to_null("value"))


def columns_of_type(df: DataFrame, *dtypes: type[DataType]) -> list[str]:
    """Return the names of columns with the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, dtypes)]


def _replace_nan_with_null(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        fields = [
            _replace_nan_with_null(value[f.name], f.dataType).alias(f.name)
            for f in dtype
        ]
        return when(value.isNotNull(), struct(*fields))
    return nan_to_null(value) if isinstance(dtype, FLOAT_TYPES) else value


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, including nested struct fields."""
    names = columns_of_type(df, StructType, *FLOAT_TYPES)
    return df.withColumns(
        {
            name: _replace_nan_with_null(quoted_col(name), df.schema[name].dataType)
            for name in names
        }
    )


def get_parallelism(df: DataFrame) -> int:
    """Return a partition count that keeps the cluster busy during a compute-heavy stage."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)
