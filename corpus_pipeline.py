"""A training corpus from raw documents: filter, de-duplicate, decontaminate, anonymise and mix.

``run(spark, tables_dir)`` applies the stages to the table ``documents``.  Each stage reads what the one
before it wrote, so a lost executor or a restart never repeats an earlier stage.

Stages take null and empty texts, repeated rows, further columns of any name and empty tables.  Of
rows that are equal in id and text, one stays; null and empty texts are near copies of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_pulse.llm import decontamination, mixing, pii, queries, simhash, toxicity
from topup_pulse.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below 0.3; null and empty texts stay."""
    model = queries.toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    kept = toxicity.score_toxicity(docs, model, "__toxicity").where((F.col("__toxicity") < 0.3) | (F.coalesce("text", F.lit("")) == ""))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; rows without an id can't be grouped and stay.

    Documents are told apart by id and text, so unrelated texts that share an id both stay.
    """
    known = docs.where(F.col("doc_id").isNotNull()).withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(known.select(F.col("__row").alias("doc_id"), "text"), words=4, most=4)
    groups = groups.select(F.col("doc_id").alias("__row"), "component_id").distinct()
    first = known.select("doc_id", "__row").join(groups, "__row").groupBy("component_id").agg(F.min(F.struct("doc_id", "__row")).alias("first"))
    kept = known.join(first.select("first.*"), ["doc_id", "__row"], "left_semi").dropDuplicates(["doc_id", "__row"]).select(*docs.columns)
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth comes from benchmark questions and answers."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    searched = docs.withColumn("__all", F.struct(*docs.columns))
    return decontamination.find_items(searched, items).where(~F.col("contaminated")).select("__all.*")


def replace_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by surrogates and their length in characters, if they state it, brought up to date."""
    replaced = pii.replace_personal_data(docs, queries.SURROGATE_KEY, "__replaced")
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.when(F.col("__replaced") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return replaced.select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A row for each time that training reads a document, in that order, with its ``position`` from 0 to 1."""
    mixed = mixing.mix_sources(docs, queries.source_schedules(docs), share=1.5, most=2.0)
    return mixing.in_training_order(mixed)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_private),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the training mix."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
