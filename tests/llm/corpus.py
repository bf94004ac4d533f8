"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!?",
    "x",
    "Åß 岚🌱\0 ▁   é",
    "repeated row",
    "repeated row",
]
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    """_key _found _more _score key node cell task row id size model count gram score
    n_words item_ids kept_bytes vector print_1 ids odd.name odd`name""".split()
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu re sa ti vo ze pu"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"edit{rng.randrange(10**6)}"]
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Build a multi-partition DataFrame of texts plus conflicting columns. Default IDs start at 0."""
    df = frame(
        spark, zip(ids or range(len(texts)), texts), "doc_id bigint, text string"
    )
    return with_conflicting_columns(df.repartition(2))


def collect_ordered_by_id(df: DataFrame, *columns) -> list:
    """Collect one column as values, or several as tuples, sorted by the first column of ``df``."""
    table = df.select(F.col(df.columns[0]).alias("_order"), *columns).toArrow()
    values = [column.to_pylist() for column in table.sort_by("_order").columns[1:]]
    return values[0] if len(values) == 1 else list(zip(*values))
