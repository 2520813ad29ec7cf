"""Queries that run the corpus operators with production parameters on a directory of tables.

The directory contains `documents.parquet`, `labels.parquet` and `embeddings.parquet`. Texts and
token ids are reported as counts and digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, crc32, octet_length, sha2, size

from gridlake.llm import packing, quality, sentence_pieces, toxicity
from gridlake.llm.batches import empty_if_null
from gridlake.llm.jaccard_join import jaccard_join
from gridlake.llm.neighbours import find_nearest_neighbours
from gridlake.llm.spans import total_span_length
from gridlake.llm.substring_dedup import remove_repeated_passages, normalize_whitespace
from gridlake.llm.suffix_dedup import remove_repeated_bytes
from gridlake.llm.token_ids import count_ids, resolve_vocabulary_path
from gridlake.operators.joins import KeyFilter
from gridlake.operators.partitioning import ensure_parallelism

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, partitioned to use all cores even if they are stored in one file."""
    return ensure_parallelism(
        spark.read.parquet(f"{data_dir}/documents.parquet"), col("doc_id")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `build_packing_manifest` on all documents."""
    return build_packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's checksum and position in the packed 2048-token sequences."""
    vocabulary_path = resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    pieces = packing.tokenize_and_split(docs, vocabulary_path, END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and `keep` flag from a model fitted without labels."""
    classified = quality.classify_quality(read_documents(spark, data_dir))
    return classified.select("doc_id", "quality_score", "keep")


def compute_sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    round_trip_col = sentence_pieces.round_trip(
        "text", resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    documents = read_documents(spark, data_dir).select(
        "doc_id", round_trip_col.alias("coded")
    )
    return documents.select(
        "doc_id",
        count_ids("coded.ids").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def find_near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count at 0.8 Jaccard similarity on 5-word shingles."""
    return jaccard_join(read_documents(spark, data_dir))


def build_repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings that occurred earlier."""
    return remove_repeated_bytes(read_documents(spark, data_dir), length=100).select(
        "doc_id",
        octet_length(empty_if_null("text")).cast("bigint").alias("n_bytes"),
        total_span_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 13-word windows found in an earlier document."""
    return remove_repeated_passages(read_documents(spark, data_dir), window=13).select(
        "doc_id",
        "n_words",
        total_span_length("removed").alias("n_removed"),
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    classified = toxicity.classify_toxicity(docs, model)
    return classified.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model on the 80% of `docs` that are not held out.

    Documents labelled toxic are the positive examples, and all training documents form the
    unlabelled set. Labels of 0 are used only to estimate the class prior.
    """
    train_docs = docs.filter(~_is_held_out())
    train_labels = labels.filter(~_is_held_out())
    prior = train_labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    positive_filter = KeyFilter(train_labels.filter("toxic = 1").select("doc_id"))
    texts = train_docs.select("doc_id", "text")
    return toxicity.fit_toxicity_model(positive_filter.keep(texts), texts, prior)


def _is_held_out() -> Column:
    """Flag 20% of ids as held out, based on their checksum. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
