"""From raw documents to training batches, in five stages.

Each stage takes the documents that the one before kept and returns the columns of ``documents``; the
last adds batches. Results are written between stages, so a lost executor never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.llm import line_dedup, minhash, mixing, packing, quality
from skylane.llm.common import broadcast_if_few, staged, table, word_count

# Documents at least this likely to be good stay whatever their rate.
SURELY_GOOD = 0.5


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the base limits or lie far outside those of their language and source."""
    return quality.judge(docs).where("kept").select(*docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document or line has; documents without any words left go."""
    cut = line_dedup.drop_repeated_lines(docs)
    return cut.where((F.col("n_dropped_lines") == 0) | (word_count(F.col("text")) > 0)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    gone = staged(minhash.near_duplicates(docs).where("NOT kept").select("doc_id"), "near-duplicates")
    return docs.join(broadcast_if_few(gone), "doc_id", "left_anti").select(*docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that each domain's tokens match its target weight; good documents always stay.

    Keeping them all makes their share a little larger than its target, and the others smaller or larger by as much.
    """
    rates = mixing.mixture_rates(docs, table(spark, sf_dir, "labels"))
    good = F.get("posterior", F.lit(mixing.DOMAINS.index("good"))) >= SURELY_GOOD
    rates = rates.withColumn("rate", F.when(good, F.greatest("rate", F.lit(1.0))).otherwise(F.col("rate")))
    return mixing.draw(rates).select(*docs.columns)


def length_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Group the documents into token-budget batches of similar lengths."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near-duplicates", near_duplicates),
    ("mixing", mixture),
    ("packing", length_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
