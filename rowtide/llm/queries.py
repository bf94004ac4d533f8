"""Preconfigured queries that run the operators on a directory of corpus tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.decontamination import find_contamination
from rowtide.llm.embeddings import find_near_duplicate_vectors
from rowtide.llm.jaccard import JaccardJoin
from rowtide.llm.language import fit_languages
from rowtide.llm.main_text import main_text
from rowtide.llm.piece_encoding import PieceTokenizer
from rowtide.llm.piece_model import PieceModel, resolve_tokenizer_path
from rowtide.llm.repeats import remove_repeats
from rowtide.llm.token_counts import token_counts
from rowtide.llm.token_shards import write_token_shards
from rowtide.llm.toxicity import fit_toxicity
from rowtide.scratch import new_location

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of documents that are held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    documents = table(spark, sf_dir, "documents")
    model = fit_toxicity(
        documents, table(spark, sf_dir, "labels").where(~is_held_out())
    )
    scored = documents.select(
        "doc_id", is_held_out(), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, flagging it as rejected if even the best match is poor."""
    documents = table(spark, sf_dir, "documents")
    prediction = fit_languages(documents.where(~is_held_out())).identify(spark, "text")
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        is_held_out(),
        F.col("verdict.language").alias("lang_pred"),
        "verdict.score",
        "verdict.cross_entropy",
        "verdict.rejected",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    documents, benchmark = (
        table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        documents.select("doc_id", "text"), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = table(spark, sf_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity >= 0.85 on four-word shingles."""
    return JaccardJoin(
        table(spark, sf_dir, "documents"), width=4, threshold=0.85
    ).components()


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster vectors connected by a cosine similarity >= 0.95 and mark one per cluster to keep."""
    return find_near_duplicate_vectors(
        table(spark, sf_dir, "embeddings"), threshold=0.95
    )


def with_piece_ids(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, the SentencePiece ``ids``, the token count and a round-trip flag."""
    tokenizer = PieceTokenizer(
        documents.sparkSession, PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    )
    encoded = documents.select(
        "doc_id", tokenizer.encode_checked("text").alias("encoded")
    )
    n_tokens = F.size("encoded.ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "encoded.ids", n_tokens, "encoded.round_trips")


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and check whether it round-trips."""
    return with_piece_ids(table(spark, sf_dir, "documents"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    counts = token_counts(
        spark, PieceModel.load(resolve_tokenizer_path(PIECE_MODEL)), "text"
    )
    document_counts = table(spark, sf_dir, "documents").select(
        "doc_id", counts.alias("counts")
    )
    return document_counts.select("doc_id", "counts.*")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token shards, read them back, and report each document's start, length and checksum."""
    documents = table(spark, sf_dir, "documents")
    location = new_location(spark, "tokens")
    stored = write_token_shards(
        documents, location, resolve_tokenizer_path(BYTE_BPE), end_id=0
    ).read()
    return stored.select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and report per-document statistics."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeats(documents, length=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
