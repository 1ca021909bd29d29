"""Synthetic documents and simple reference implementations for testing the operators."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Null, empty and blank texts, one very long word, and non-ASCII scripts and whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x" * 70_000,
    "Ünï ÇØDE 文字 🙂 a\u00a0b\x00c",
    "one",
]


def prose(num_words: int, seed: object) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    syllables = "ba ke li mo nu pra sto vel wi zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, num_edits: int, seed: object) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_LOWER))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal and output columns."""
    conflicting_names = dict.fromkeys(
        ["row", "key", "id", "size", "lane", "_place", "_base", *names]
    )
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in conflicting_names), "map(1, 2) AS `a.b`"
    )
