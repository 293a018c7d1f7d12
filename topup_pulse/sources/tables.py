"""Parquet tables in a folder, one file or folder per table, read with a checked schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("log_time", T.TimestampType()),
    ]
)

PROVINCE_SCHEMA = T.StructType(
    [T.StructField("province_code", T.StringType()), T.StructField("province", T.StringType())]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("until_offset", T.LongType()),
    ]
)

SQL_OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("groupId", T.StringType()),
    ]
)

KPI_STORE_SCHEMA = T.StructType(
    [
        T.StructField("redis_key", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

SCHEMAS = {
    "notify_log": MESSAGE_SCHEMA,
    "province_map": PROVINCE_SCHEMA,
    "offset_ledger": LEDGER_SCHEMA,
    "sql_offsets": SQL_OFFSETS_SCHEMA,
    "kpi_store": KPI_STORE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Raise when a column of ``expected`` is missing or has another type; extra columns are allowed."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = [
        f"{f.name}: expected {f.dataType.simpleString()}, found "
        + (actual[f.name].simpleString() if f.name in actual else "nothing")
        for f in expected.fields
        if actual.get(f.name) != f.dataType
    ]
    if problems:
        raise ValueError(f"{what} does not have the expected schema: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` and check it against its known schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return check_schema(df, SCHEMAS[name], name)
