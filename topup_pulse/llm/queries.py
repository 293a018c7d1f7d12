"""The operators applied to whole tables in a folder, with production parameters."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topup_pulse.llm import ann, decontamination, lexical, licenses, mixing, part_codes, pii, quality, samples, setsketch, simhash, toxicity, warc
from topup_pulse.session import run_dir

#: Labelled and unlabelled documents that a classifier is fitted on, at most.
TRAINING_ROWS = 40_000
#: Key of the surrogates; set your own, and keep it secret, so that nobody can redraw them.
SURROGATE_KEY = "set-your-own-key"
#: Fixed phrases that name a licence.
LICENSE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(doc_id: Column | str = "doc_id") -> Column:
    """A quarter of all documents, whose labels no classifier may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality, learned from trusted good documents and unlabelled ones."""
    documents = _table(spark, tables_dir, "documents")
    trusted = _table(spark, tables_dir, "labels").where(~_held_out() & (F.col("quality") == 1))
    positives = samples.labelled_texts(documents, trusted, "quality", TRAINING_ROWS)
    anything = documents.where(~_held_out()).select("doc_id", F.lit(0).alias("any"))
    unlabelled = samples.labelled_texts(documents, anything, "any", TRAINING_ROWS)
    scored = quality.score_quality(documents, quality.fit(positives, unlabelled))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity classifier fitted on labelled documents that are not held out."""
    return toxicity.fit(samples.labelled_texts(documents, labels.where(~_held_out()), "toxic", TRAINING_ROWS))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    documents = _table(spark, tables_dir, "documents")
    scored = toxicity.score_toxicity(documents, toxicity_model(documents, _table(spark, tables_dir, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_surrogates(spark: SparkSession, tables_dir: str, key: str = SURROGATE_KEY) -> DataFrame:
    """Every document with its personal data replaced by surrogates drawn with ``key``."""
    return pii.replace_personal_data(_table(spark, tables_dir, "documents"), key).select("doc_id", "text", "replaced")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back in chunks and describe each record."""
    folder = f"{run_dir(spark, 'warc-archives')}/archives"
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    parts = warc.write_archives(warc.mark_revisits(pages), folder, f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    page_id = lambda record: F.regexp_extract(record, r"(-?\d+)$", 1).try_cast("long")
    return warc.read_chunks(parts, folder).where("last").select(
        page_id("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", page_id("refers_to").alias("refers_to")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document holds of the benchmark's questions and answers."""
    found = decontamination.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    ids = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), ids.alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and its group of near copies."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), words=4, most=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names."""
    found = licenses.scan_licenses(_table(spark, tables_dir, "documents"), LICENSE_PHRASES)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    score = F.greatest(F.coalesce(F.array_max("notices.score"), F.lit(0.0)), F.when(F.size("places") > 0, 0.5).otherwise(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "notices.label")).alias("labels"),
        score.alias("score"),
    )


def source_schedules(documents: DataFrame) -> DataFrame:
    """Weight schedules by the sources' order: heavy ones first fade out, light ones grow; null is last.

    The schedules' integrals are 5, 2 and 1, repeating.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) % 3
    weights = F.when(place == 1, F.array(F.lit(7.0), F.lit(3.0))).when(place == 2, F.array(F.lit(2.0), F.lit(2.0))).otherwise(F.array(F.lit(0.5), F.lit(1.5)))
    return documents.select("source").distinct().select("source", weights.alias("weights"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a training mix of all sources takes of each document, sorted by when it is first read."""
    documents = _table(spark, tables_dir, "documents")
    mixed = mixing.mix_sources(documents, source_schedules(documents), share=1.5, most=2.0)
    first = F.array_min("positions").alias("position")
    return mixed.select("doc_id", "size", "source_size", "target", "taken", first).orderBy("position", "doc_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return ann.search(vectors, vectors.where(F.col("vec_id") % 20 == 0), neighbours=20)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of distinct three-word shingles and its group of similar documents."""
    found = setsketch.near_duplicate_sets(_table(spark, tables_dir, "documents"), words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical.search_text(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), most=50)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as a code of four bytes, with its error and that of all vectors with its label."""
    coded, codebooks = part_codes.compress(_table(spark, tables_dir, "embeddings"))
    coded = samples.stored(coded, "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("code", lambda i: F.lpad(F.hex(i), 2, "0")), ""))
    rows = coded.join(errors, F.col("label").eqNullSafe(F.col("of")))
    return rows.select("vec_id", code.alias("code"), "error", "label_error", F.lit(part_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"))
