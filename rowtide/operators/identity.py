"""Which ids belong to the same row or the same person. Ids are single integer columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.text import normalize_text
from rowtide.model import DELETE, INSERT
from rowtide.operators.graphs import connected_components, resolve_chains
from rowtide.operators.skew import with_group_aggregates
from rowtide.operators.timeline import Timeline, next_non_null
from rowtide.scratch import materialize


def find_duplicate_rows(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Find ids whose string ``columns`` match another id's, ignoring case and surrounding spaces.

    Each id is returned with its group's minimum id and size. Nulls and empty strings never match.
    """
    normalized_df = df.select(
        key, *(F.nullif(normalize_text(F.col(c)), F.lit("")).alias(c) for c in columns)
    )
    aggregates = F.min(key).alias("first_id"), F.count("*").alias("group_size")
    grouped_df = with_group_aggregates(
        materialize(normalized_df).dropna(), columns, *aggregates
    )
    return grouped_df.where(F.col("group_size") > 1).select(
        key, "first_id", "group_size"
    )


def identity_clusters(log: DataFrame, key: str, link_column: str) -> DataFrame:
    """Cluster ids that have ever shared a value of ``link_column``, directly or transitively.

    Every id is returned with ``cluster_id`` (its cluster's minimum id) and ``cluster_size``. An id
    is linked only to the minimum id for each value, so a frequent value adds just one edge per id.
    """
    value = F.nullif(normalize_text(F.col(link_column)), F.lit("")).alias("value")
    id_value_pairs = materialize(
        log.select(F.col(key).alias("a"), value).dropna(subset="a").distinct()
    )
    edges = with_group_aggregates(
        id_value_pairs.dropna(), ["value"], F.min("a").alias("b")
    )
    components = connected_components(edges.where(F.col("a") != F.col("b")))
    aggregates = F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    clusters = with_group_aggregates(components, ["component"], *aggregates)
    return (
        id_value_pairs.select(F.col("a").alias("node"))
        .distinct()
        .join(clusters, "node", "left")
        .select(
            F.col("node").alias(key),
            F.coalesce("cluster_id", "node").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def key_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return ``lsn``, ``old_id`` and ``new_id`` for each primary key change.

    A key change is captured as a delete of one id and an insert of one other id at the same LSN.
    """

    def get_unique_id(op: str) -> Column:
        ids = F.when(F.col("op") == op, F.col(key))
        return F.when(F.min(ids) == F.max(ids), F.min(ids))

    return (
        changes.where(F.col("lsn").isNotNull() & F.col("op").isin(DELETE, INSERT))
        .groupBy("lsn")
        .agg(
            get_unique_id(DELETE).alias("old_id"), get_unique_id(INSERT).alias("new_id")
        )
        .where(F.col("old_id") != F.col("new_id"))
    )


def key_change_chains(changes: DataFrame, key: str) -> DataFrame:
    """Return each key change with the row's ``final_id`` and the number of ``hops`` to reach it."""
    # Unpivot each change by old and new id. Its successor is the next change from its new id.
    endpoints = F.stack(F.lit(2), "old_id", F.lit(False), "new_id", F.lit(True))
    unpivoted_df = materialize(key_changes(changes, key)).select(
        "*", endpoints.alias("at_id", "arrives")
    )
    is_new_id = F.col("arrives")
    links = (
        Timeline.of(unpivoted_df, ["at_id"], ["lsn"])
        .scan(next=next_non_null(F.when(~is_new_id, F.col("lsn"))))
        .rows.where(is_new_id)
        .select(F.col("lsn").alias("node"), "old_id", "new_id", "next")
        .withColumn("last", F.col("new_id"))
    )
    return resolve_chains(links).withColumnsRenamed({"node": "lsn", "last": "final_id"})
