"""Pipeline from raw documents to packed training sequences, persisting each stage's output.

Each stage takes a SparkSession, the previous stage's documents, and the input table directory.
All stages except the last preserve the input columns, including any extra ones, and all return an
empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from gridlake.llm import queries
from gridlake.llm.jaccard_join import drop_near_duplicates
from gridlake.llm.quality import drop_low_quality
from gridlake.llm.substring_dedup import remove_repeated_passages
from gridlake.llm.toxicity import drop_toxic
from gridlake.storage.scratch import passing_stages, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and blank texts. IDs are ignored; duplicates are treated the same."""
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the confirmed labels in `sf_dir`.

    Null and empty texts are kept. If no document is confirmed as toxic, all rows are kept.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_toxic(docs, queries.train_toxicity_model(docs, labels))


def merge_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller ID, and recompute `n_chars`.

    All rows are kept, even if their entire text is removed. Null texts remain null.
    """
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("doc"))
    )
    doc = col("doc").withField("text", col("text"))
    doc = doc.withField("n_chars", length("text").cast("bigint"))
    return deduplicated.select(doc.alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a sequence position. A null text yields only the EOS token."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", merge_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all `STAGES` on the documents in `sf_dir` and return the final stage's output.

    Each stage writes Parquet to a new directory `target/STAGE`, which the next stage reads.
    `target` defaults to a scratch path.
    """
    target = target or new_scratch_path(spark, "corpus")
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with passing_stages(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
