"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "doc",
    "row",
    "node",
    "score",
    "label",
    "bucket",
    "words",
    "kept",
    "rank",
    "ids",
    "cell",
    "a.b",
)


def random_text(n_words: int, seed: int) -> str:
    """Generate a line of random words. Different seeds are unlikely to share any words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, by: str = "other") -> str:
    """Replace the word at each given position with `by` followed by the position."""
    return " ".join(
        f"{by}{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def tokenize(text: str | None) -> list[str]:
    """Split text into lowercase alphanumeric tokens."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def documents(spark: SparkSession, rows, partitions: int = 2) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add the clashing columns."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
            partitions
        )
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


LONG_TEXT = random_text(120_000, seed=0)

# Covers null and empty texts, a text with no letters, a null ID, a duplicate row, a duplicate ID and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " ?! \n\n"),
    (None, "A text without an id."),
    (4, "A row that comes twice."),
    (4, "A row that comes twice."),
    (5, "One id,"),
    (5, "two texts."),
    (6, LONG_TEXT),
]
