"""Bounded, repeatable samples to fit models on, and tables kept for several passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_pulse.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later passes read the files, so losing an executor never repeats the work before them.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, those whose hashed ``key`` is smallest; the same rows on every run."""
    order = F.xxhash64(F.lit("sample"), F.col(key))
    return df.orderBy(order, F.col(key)).limit(rows)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents.

    ``labels`` holds ``doc_id`` and the 0/1 column ``label``; other values, and null, are left out.
    Only the chosen ids and labels, ``rows`` at most, are sent to the tasks that read the texts.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = sample_by_key(known.select("doc_id", F.col(label).cast("int").alias("label")), "doc_id", rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
