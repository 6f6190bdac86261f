"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import table

Document = tuple[int | None, str | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket component count end gram group hash kept line marks n_rows n_tokens n_words pool position shard site"
    " size slot spans start template words"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` random words with tokens unique to the seed and position."""
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_document_rows(
    texts: Iterable[str | None], first_id: int = 0
) -> list[Document]:
    return [
        (doc_id, text, f"site{doc_id % 13}")
        for doc_id, text in enumerate(texts, first_id)
    ]


def create_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with internal column names."""
    docs = table(spark, "doc_id long, text string, source string", rows).repartition(
        3, "text"
    )
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


_LONG_TEXT = generate_text(1, 60_000)
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one two three four",
    "one  two\nthree\tfour ",
    "ÉCOLE école Kelvin İstanbul no break   😀😀 nul\x00byte " * 4,
    "école ÉCOLE kelvin istanbul no break 😀😀 nul byte " * 4,
    "a" * 70_000,
    "a" * 49,
    "a" * 50,
    "ab " * 4000,
    "line\n" * 300,
    "\n\nline\r\nline\n\n",
    _LONG_TEXT,
    replace_random_words(_LONG_TEXT, 2, 40),
]
# Edge-case texts, a duplicate row, a null id, a null source, and the minimum and maximum 64-bit ids.
EDGE_CASE_DOCUMENTS: list[Document] = [
    *make_document_rows(EDGE_CASE_TEXTS, 9000),
    *[(9100, generate_text(3, 80), "site1")] * 2,
    (None, generate_text(3, 80), "site2"),
    (9101, generate_text(4, 80), None),
    (-(2**63), generate_text(5, 60), "site3"),
    (2**63 - 1, generate_text(5, 60), "site4"),
]


def texts_by_id(rows: Iterable[Sequence]) -> dict[int, str]:
    return {row[0]: row[1] or "" for row in rows if row[0] is not None}
