"""The operators over a folder of corpus tables, each as a function of (spark, tables_dir).

They run with production parameters over the whole table.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.llm.common import shared_dir
from stationwise.llm.edited_copies import fingerprint_edits
from stationwise.llm.license_scan import scan_licenses
from stationwise.llm.line_dedup import dedup_lines
from stationwise.llm.mixing import mix
from stationwise.llm.near_duplicates import near_duplicate_groups
from stationwise.llm.neighbour_graph import nearest_neighbours
from stationwise.llm.packing import pack, token_pieces
from stationwise.llm.quality_classifier import LABELLED_ROWS, score_quality, train_classifier
from stationwise.llm.quality_rules import COUNTS, judge_quality, labelled_sample, train_quality_model
from stationwise.llm.token_files import ids_crc32, read_token_files, with_starts, write_token_files
from stationwise.llm.tokens import default_tokenizer
from stationwise.llm.url_filter import DEFAULT_RULES, UrlRule, judge_urls

SITE_RULES = (
    UrlRule("||net/", "block"),
    UrlRule("||example.net/en/", "allow"),
    UrlRule("||example.com/de/", "block"),
    UrlRule("||org/fr/", "allow"),
)
GOOD_FROM = 0.7


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other: a fingerprint and a group for each."""
    groups = near_duplicate_groups(_documents(spark, tables_dir), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fingerprints hold up when half of a document is replaced."""
    return fingerprint_edits(_documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2048."""
    pieces = token_pieces(_documents(spark, tables_dir), default_tokenizer(), capacity=2048)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that repeat earlier ones."""
    return dedup_lines(_documents(spark, tables_dir).select("doc_id", "text"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to crawl or keep by their URL; ``rule`` names the site rule that decided."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    judged = judge_urls(pages, [*SITE_RULES, *DEFAULT_RULES])
    site_rule = F.when(F.col("pattern").startswith("||"), F.expr("substring(pattern, 3)"))
    return judged.select("page_id", "host", "path", site_rule.alias("rule"), "verdict")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that they go by."""
    docs = _documents(spark, tables_dir)
    judged = judge_quality(docs, train_quality_model(docs, _labels(spark, tables_dir)))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "quality")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document names or carries a notice of."""

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    found = scan_licenses(_documents(spark, tables_dir))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "notices")).alias("labels"),
        "score",
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus written as token ids and read back: a place, a count and a checksum for each document."""
    path = f"{shared_dir(spark)}/tokens-{uuid4().hex}"
    write_token_files(_documents(spark, tables_dir), path, default_tokenizer())
    counts = read_token_files(spark, path).select("doc_id", "n_tokens", ids_crc32("tokens").alias("ids_crc32"))
    return with_starts(counts).select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document; a quarter of the ids is held out from training."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    docs = _documents(spark, tables_dir).withColumn("held_out", held_out)
    model = train_classifier(labelled_sample(docs.where("NOT held_out"), _labels(spark, tables_dir), LABELLED_ROWS))
    scored = score_quality(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document goes into a mix in which sources weigh 5, 2 and 1 in turn."""
    mixed = mix(_documents(spark, tables_dir), weights=(5, 2, 1), share=1.5)
    taken = (F.col("size") * F.size("shards")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "shards")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings to each hundredth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)
