"""Synthetic text generators, edge-case documents and helpers for inspecting results."""

import re
from collections import Counter
from random import Random

from pyspark.sql import DataFrame

# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row key kept words bytes ids first digest rank document word bits _key _hashed _WORD part host a.b".split()

EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "Ünï 😀 çödé\x00 nul\u00a0space\u2028line 日本語"),
    (9006, "twice the same row"),
    (9006, "twice the same row"),
    (9007, "one id"),
    (9007, "with two texts"),
    (None, "no id at all"),
    (None, None),
]

_SYLLABLES = "ba co di fe gu ha jo ki lu me no pa ra si tu ve wo xi yu ze".split()
_FUNCTION_WORDS = "the of and to in is that for".split()


def random_words(rng: Random, count: int) -> list[str]:
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def prose(seed: int, word_count: int = 120) -> str:
    """Generate seeded random text with twelve words per sentence and five sentences per line."""
    words = random_words(Random(seed), word_count)
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, word_count, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 5]) for i in range(0, len(sentences), 5)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def projected_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_input_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that column names and types match the input and that no conflicting column was overwritten."""
    assert result_df.dtypes == input_df.dtypes
    assert set(
        projected_row_counts(result_df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    ) <= {("mine",) * len(CONFLICTING_COLUMNS)}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
