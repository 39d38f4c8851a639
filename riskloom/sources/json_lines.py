"""Read and write event logs in JSON Lines format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType

from riskloom.frames import local_frame, replace_nan_with_null
from riskloom.functions.json_text import parse_json_object
from riskloom.sources.workspace import exists

CORRUPT_RECORD = "torn_line"
LOG_OPTIONS = {
    "ignoreNullFields": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Maps column names to the alternative JSON keys used by the online service.
_SERVICE_KEYS = {"ts": "timestamp"}


def write_log(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write one UTF-8 JSON object per row. Null fields are kept, and NaN is written as null."""
    replace_nan_with_null(df).write.mode(mode).options(**LOG_OPTIONS).json(path)


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a log written by :func:`write_log`, failing on corrupt records.

    Returns an empty DataFrame if the path does not exist.
    """
    if not exists(spark, path):
        return local_frame(spark, [], schema)
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def _parse_as_type(text: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, StructType):
        return text.try_cast(data_type)

    def to_struct(json_map: Column) -> Column:
        def get_field(name: str) -> Column:
            return coalesce(json_map[name], json_map[name.upper()])

        values = [
            _parse_as_type(get_field(f.name), f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(json_map.isNotNull(), struct(*values))

    return transform(array(from_json(text, "map<string, string>")), to_struct)[0]


def read_service_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a live service's log, which may contain truncated records, as one row per line.

    Lines that are not exactly one JSON object keep only their raw text, in ``torn_line``. Accepts
    ``timestamp`` as an alias for ``ts``, and uppercase nested field names. Values that cannot be
    cast to their column type become null. Returns an empty DataFrame if the path does not exist.
    """
    lines = local_frame(spark, [], "value string")
    if exists(spark, path):
        lines = spark.read.text(path, recursiveFileLookup=True)
    keys = [*schema.names, *_SERVICE_KEYS.values()]
    parsed_df = lines.select(
        "value", parse_json_object(col("value"), keys).alias("members")
    )

    def get_field(name: str) -> Column:
        return coalesce(f"members.{name}", f"members.{_SERVICE_KEYS.get(name, name)}")

    columns = [
        _parse_as_type(get_field(f.name), f.dataType).alias(f.name) for f in schema
    ]
    corrupt_record = when(col("members").isNull(), col("value")).alias(CORRUPT_RECORD)
    return replace_nan_with_null(parsed_df.select(*columns, corrupt_record))
