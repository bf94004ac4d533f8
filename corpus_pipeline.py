"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes a session, the previous stage's output, and the directory of the corpus tables.
All but the last preserve their input columns. Documents with null or empty text pass through every
stage and get no token ids, duplicate rows are removed, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.decontamination import drop_contaminated
from rowtide.llm.jaccard import JaccardJoin
from rowtide.llm.queries import is_held_out, table, with_piece_ids
from rowtide.llm.repeats import without_repeats
from rowtide.llm.toxicity import fit_toxicity
from rowtide.scratch import materialize

# Approximate lower bound on the size of 50 words of prose.
MIN_REPEAT_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled corpus."""
    train_labels = table(spark, sf_dir, "labels").where(~is_held_out())
    return fit_toxicity(table(spark, sf_dir, "documents"), train_labels).drop_toxic(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    with JaccardJoin(docs, width=5, threshold=0.8) as join:
        return join.deduplicated()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, dropping documents that become empty."""
    deduped_df = without_repeats(docs, MIN_REPEAT_BYTES)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"), window=10)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into SentencePiece ids and verify them by decoding."""
    return with_piece_ids(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
