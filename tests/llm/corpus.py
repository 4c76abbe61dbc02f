"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random

from kith.runtime.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def generate_text(seed, num_words):
    """Generate sentences of synthetic words, where a few words are frequent and most are rare."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


EDGE_CASE_ROWS = [
    (9001, None, "web"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c ", "web"),
    (9004, "Twice the very same row.", "books"),
    (9004, "Twice the very same row.", "books"),
    (None, "A row without an id.", "web"),
    (-9005, "Größe 😀 naïve\u00a0text \u2003 中文 \x00 end", None),
    (9006, generate_text("long", 60_000), "web"),
]


def make_documents_df(spark, rows):
    """Create a DataFrame from ``doc_id, text`` or ``doc_id, text, source`` rows."""
    return create_small_dataframe(
        spark, [(*row, "web")[:3] for row in rows], DOCUMENT_SCHEMA
    )


def add_conflicting_columns(df, *names):
    """Add columns that collide with output or intermediate columns, and one that needs quoting."""
    conflicts = [
        name for name in (*names, "row", "size", "_draw") if name not in df.columns
    ]
    return df.selectExpr(
        "*", *{f"'mine' AS {name}" for name in conflicts}, "1 AS `a.b c`"
    )
