"""The text operators applied to a folder of tables, with the parameters of production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import decontamination, exact_dedup, licenses, line_dedup, near_dedup, quality, segmentation, token_counts, toxicity, url_filters, warc

#: verdict, host, path
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: A text counts as good from this quality score on, and as toxic from this toxicity score on.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str) -> F.Column:
    """A fixed fifth of the ids, whose labels no model sees."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def training_labels(spark: SparkSession, base: str, label: str) -> DataFrame:
    labels = table(spark, base, "labels")
    return labels.where(~held_out("doc_id")).select(F.col("doc_id").alias("id"), F.col(label).alias("label"))


def repeated_lines_removed(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the later copies of repeated line runs cut out."""
    cleaned = line_dedup.remove_repeated_lines(table(spark, base, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "removed_runs")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    judged = url_filters.judge_urls(table(spark, base, "pages"), url_filters.rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score and decision for every document."""
    scores = quality.quality_scores(table(spark, base, "documents"), training_labels(spark, base, "quality"))
    return scores.select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    scores = toxicity.toxicity_scores(table(spark, base, "documents"), training_labels(spark, base, "toxic"))
    return scores.select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )


def sampled_encodings(spark: SparkSession, base: str) -> DataFrame:
    """Two distinct sampled SentencePiece encodings of every document."""
    docs = table(spark, base, "documents")
    return segmentation.sampled_segmentations(docs, tokenizer_file("piece_bpe_32k.model")).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    folder = warc.new_archive_folder(spark)
    warc.write_archives(table(spark, base, "pages"), folder)
    records = warc.read_archives(spark, folder).where("problem is null")
    response = F.col("record_type") == "response"
    number = lambda name: F.when(F.col(name) != "", F.col(name)).cast("long")
    return records.select(
        number("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 512."""
    counts = token_counts.token_counts(table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumnRenamed("id", "doc_id")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which document stays."""
    return exact_dedup.duplicate_groups(table(spark, base, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark passage, whole or edited."""
    found = decontamination.benchmark_matches(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_dedup.near_duplicates(table(spark, base, "documents")).withColumnRenamed("id", "doc_id")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Which licences every document names or quotes, where it names them, and how whole the best find is."""
    found = licenses.license_spans(table(spark, base, "documents"))
    names = F.filter("spans", lambda span: span["named"])
    starts = F.transform(names, lambda span: span["first_word"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda span: span["cover"])), F.lit(0.0)).alias("score"),
    )
