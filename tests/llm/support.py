"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "count",
    "size",
    "spans",
    "row",
    "score",
    "class_id",
    "chosen",
    "seed",
    "ids",
    "rest",
)

_SYLLABLES = "ba ke li mo nu ra se ti vo wu da fe gi ho ju é ñu zö".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, a very long text, and duplicate rows, IDs and texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, generate_text(60, "no id")),
        (4, generate_text(120_000, "long")),
        (5, generate_text(60, "twice")),
        (5, generate_text(60, "twice")),
        (6, "a " + generate_text(60, "one")),
        (6, "z " + generate_text(60, "other")),
        (7, generate_text(60, "tie")),
        (-8, generate_text(60, "tie")),
        (2**62, "\x00 日本語のテキスト 🙂 <|endoftext|>"),
    ]


def make_edge_case_documents(spark):
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return create_df(
        spark,
        [
            (*row, *[None, "x"] * (len(CONFLICTING_COLUMNS) // 2))
            for row in make_edge_case_rows()
        ],
        schema,
    )


def deduplicate_by_id(rows) -> dict[int, str]:
    """Return one text per non-null ID in ``rows``, as the document comparison operators do."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
