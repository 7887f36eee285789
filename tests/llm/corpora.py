"""Helpers for building small synthetic corpora with edge-case rows."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import frame

SYLLABLES = "ba ko ri mu te zé ño ßa ven lo pi dar".split()
FUNCTION_WORDS = "the of and to in".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id start size digest anchor matches shard slot keep epoch runs label".split()
)
CONFLICTING_COLUMNS += ["_salt", "_range"]

Rows = list[tuple[int | None, str | None]]


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic prose that shares no long substring with text from another seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions with `word`."""
    return " ".join(
        word if i in positions else original for i, original in enumerate(text.split())
    )


def with_edge_case_rows(texts: Iterable[str]) -> Rows:
    """Assign IDs and append edge cases: null, empty, blank and long texts, duplicates, a null ID."""
    edge_cases = [
        None,
        "",
        "",
        " \t\r\n",
        "one",
        "one",
        "a\x00b c\x0bd 🙂",
        generate_text(7_000, 30_000),
    ]
    rows = [(3 * i - 5, text) for i, text in enumerate([*texts, *edge_cases])]
    return [
        *rows,
        *[(2**62, generate_text(8_000, 90))] * 2,
        (None, generate_text(9_000, 90)),
    ]


def make_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with internal names."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    return (
        frame(spark, rows, "doc_id long, text string")
        .repartition(4)
        .withColumns(extra_columns)
    )


def encode_valid_rows(rows: Rows) -> list[tuple[int, bytes]]:
    """Drop rows with a null ID and encode each text as UTF-8, treating null text as empty."""
    return [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
