"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept, written as Parquet in the session's checkpoint
directory, and returns rows with the columns of ``documents``; the last returns the tokens and their places.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.llm.common import WORD, fresh, shared_dir
from stationwise.llm.line_dedup import dedup_lines
from stationwise.llm.mixing import mixed_documents
from stationwise.llm.near_duplicates import drop_near_duplicates
from stationwise.llm.packing import pack_with_ids, token_pieces
from stationwise.llm.quality_rules import judge_quality, train_quality_model
from stationwise.llm.tokens import default_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(docs, model).where("kept").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that repeat earlier ones, and drops documents of which no word is left."""
    cut, removed = dedup_lines(docs), F.col(fresh(docs, "removed_lines"))
    cut = cut.where((removed == 0) | F.col("text").rlike(WORD))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(removed > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return cut.select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents until each source has its share; a document can come twice."""
    return mixed_documents(docs, weights=(5, 2, 1), share=1.5)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048: each piece's ids, their checksum and their place."""
    packed = pack_with_ids(token_pieces(docs, default_tokenizer(), capacity=2048), capacity=2048)
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_copy),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; returns the packed pieces with their token ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = f"{shared_dir(spark)}/stage-{uuid4().hex}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
