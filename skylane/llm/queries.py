"""The corpus operators over whole tables, with production settings.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.llm import fill_in_middle, line_dedup, minhash, mixing, packing, page_text, personal_data, quality, secrets, sharding, spelling, vectors, warc
from skylane.llm.common import table
from skylane.session import shared_dir

SHARD_BYTES = 64 << 20


def extendible_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document, each shard at most 64 MiB of text and columns."""
    docs = table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", sharding.row_bytes(docs).alias("n_bytes"))
    return sharding.shard(sized, SHARD_BYTES, n_bytes=F.col("n_bytes"))


def length_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length bucket and batch of every document, for batches of 65,536 padded tokens."""
    docs = table(spark, tables_dir, "documents")
    return packing.pack(docs.select("doc_id", "text")).drop("text")


def domain_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain posteriors and mixture rate of every document."""
    return mixing.mixture_rates(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), keep=["doc_id"])


def lines_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its repeated lines removed."""
    return line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    return quality.judge(table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source"), keep=["doc_id"])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one that stays."""
    return minhash.near_duplicates(table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label."""
    return vectors.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload and record type of every page, written to web archives and read back."""
    path = f"{shared_dir(spark)}/skylane/archives/{uuid.uuid4().hex}"
    warc.write_pages(table(spark, tables_dir, "pages"), path)
    found = warc.captures(warc.read_records(spark, path, with_payload=False))
    return found.select(
        F.col("metadata")[0]["fields"]["page-id"].try_cast("long").alias("page_id"),
        F.col("response.payload_bytes"),
        F.col("response.payload_digest"),
        F.col("response.type").alias("record_type"),
        F.col("first")[0]["fields"]["page-id"].try_cast("long").alias("refers_to"),
    )


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.main_text(table(spark, tables_dir, "pages"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, by fixed patterns and by the trained field."""
    return secrets.find_secrets(table(spark, tables_dir, "documents"))


def middle_filled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuts, form and digests of the fill-in-the-middle output of every document and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(table(spark, tables_dir, "documents").select("doc_id", "text"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def spelling_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent word of the documents with its more common spelling."""
    return spelling.spelling_variants(table(spark, tables_dir, "documents"))


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the exact formats, and all spans."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
    spans = F.col("personal")
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    exact = F.filter(spans, lambda s: s["rank"] <= len(personal_data.EXACT_KINDS))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.EXACT_KINDS), F.sha2(listed(exact), 256).alias("base_sha256"), listed(spans).alias("spans"))
