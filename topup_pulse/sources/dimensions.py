"""The region dimension and the stored offsets and KPI store images the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_pulse.sources.tables import read_table


def read_province_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region code to name, both as stored (``province_code``, ``province``)."""
    return read_table(spark, tables_dir, "province_map")


def read_offset_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next offset to read per consumer group, topic and partition (the monitor's store)."""
    return read_table(spark, tables_dir, "offset_ledger")


def read_sql_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest job's relational offset table ``(topic, part, offset, groupId)``."""
    return read_table(spark, tables_dir, "sql_offsets")


def read_kpi_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image of the key-value KPI store: ``(redis_key, kind, field, value)`` with the value as text."""
    return read_table(spark, tables_dir, "kpi_store")


def group_offsets(sql_offsets: DataFrame, group: str) -> DataFrame:
    """One consumer group's stored next offsets from the relational offset table (exact, case-sensitive match)."""
    return sql_offsets.where(F.col("groupId") == F.lit(group)).select(
        "topic",
        F.col("part").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("next_offset"),
    )
