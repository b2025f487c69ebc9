"""How well fingerprints tell an edited copy of a document from an unrelated one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.llm.common import checkpointed
from stationwise.llm.fingerprints import as_hex, fingerprint_texts, likeness, within_radius
from stationwise.llm.next_document import in_ring


def fingerprint_edits(docs: DataFrame, radius: int = 3, every: int = 50) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and their likeness.

    In the edited copy, the text's last half gives way to as many characters from the start of
    the next document's. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next (likeness to the edited copy and to the next
    document), and near_documents: for documents whose id is a multiple of ``every``, how many
    documents have a fingerprint within ``radius`` bits, itself included; otherwise null.

    A null text counts as empty. A lone document is its own follower.
    """
    ahead = Window.partitionBy("range").orderBy("place")
    half = F.expr("char_length(text) div 2")
    rows = in_ring(docs).withColumn("next_text", F.lead("text").over(ahead))
    rows = rows.select(
        "range", "place", "guest", "doc_id", "text", F.length("text").cast("long").alias("n_chars"),
        F.concat(F.expr("substring(text, 1, char_length(text) - char_length(text) div 2)"),
                 F.coalesce(F.substring("next_text", F.lit(1), half), F.lit(""))).alias("edited_text"),
    )
    own = F.struct(F.lit(False).alias("edited"), F.col("text"), F.lit("").alias("sha"))
    edited = F.struct(F.lit(True).alias("edited"), F.col("edited_text").alias("text"), F.sha2("edited_text", 256).alias("sha"))
    texts = F.when(F.col("guest"), F.array(own)).otherwise(F.array(own, edited))
    keys = ["range", "place", "guest", "doc_id", "n_chars"]
    bodies = rows.select(*keys, F.explode(texts).alias("body")).select(*keys, "body.*")
    prints = fingerprint_texts(bodies, "text", [*keys, "edited", "sha"])

    def of(column: str, edited: bool):
        return F.max(F.when(F.col("edited") == edited, F.col(column)))

    both = prints.groupBy(*keys).agg(
        of("sha", True).alias("edited_sha256"),
        of("high", False).alias("high"),
        of("low", False).alias("low"),
        of("high", True).alias("edited_high"),
        of("low", True).alias("edited_low"),
    )
    both = both.withColumn("next_high", F.lead("high").over(ahead)).withColumn("next_low", F.lead("low").over(ahead))
    both = checkpointed(both.where("NOT guest").drop("range", "place", "guest"))

    copies = both.groupBy("high", "low").agg(F.count("*").alias("copies"))
    asked = both.where(F.col("doc_id") % every == 0).select("high", "low").distinct()
    found = within_radius(asked, copies, radius).join(copies, ["high", "low"])
    found = found.groupBy(F.col("query_high").alias("high"), F.col("query_low").alias("low")).agg(
        F.sum("copies").alias("near_documents")
    )
    return both.join(found, ["high", "low"], "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_hex(F.col("high"), F.col("low")).alias("fingerprint"),
        as_hex(F.col("edited_high"), F.col("edited_low")).alias("edited_fingerprint"),
        likeness(*map(F.col, ("high", "low", "edited_high", "edited_low"))).alias("near_edited"),
        likeness(*map(F.col, ("high", "low", "next_high", "next_low"))).alias("near_next"),
        F.when(F.col("doc_id") % every == 0, F.col("near_documents")).alias("near_documents"),
    )
