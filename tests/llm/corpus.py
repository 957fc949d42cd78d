"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two WORDS",
    "a a a a a a",
    "line\n\nline\n \n \nline \nline",
    "Ünïcödé\u00a0blanks\u2003stay\u0085inside \u3000 words  \u2028 \x1c "
    "ΟΔΟΣ İstanbul e\u0301 \u0301",
    "emoji 🙂🙂 and 漢字かな, nul \x00 and it's 1234.5 <|endoftext|>x <|ENDOFTEXT|> #*$%&|<>",
    "x" * 3000,
]


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate text from synthetic words, of which a few are common and most are rare."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu va ze".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        words[start : start + line_words] for start in range(0, n_words, line_words)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


# Exceeds the chunk size that tasks use to process text.
LONG_TEXT = generate_text(0, 200_000)


def documents(spark, texts, source: str | None = "host") -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return frame(
        spark,
        [(index, text, source) for index, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of multiple columns, sorted by ``doc_id``."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
