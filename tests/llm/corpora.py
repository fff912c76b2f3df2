"""Small synthetic corpora for tests."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lapsewatch.llm.columns import WORD_PATTERN
from lapsewatch.operators.reshape import create_small_dataframe

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally, included to test for name collisions.
CLASHING_COLUMNS = (
    "row",
    "count",
    "kept",
    "n_words",
    "spans",
    "fingerprint",
    "score",
    "toxic",
    "ids",
    "shard",
    "first",
    "cuts",
    "block",
    "_salt",
    "a.b",
)

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words that are unique within and across seeds with high probability."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(5, 11)))
        for _ in range(count)
    ]


def generate_prose(seed: int, count: int) -> str:
    """Format the output of `generate_words` as ten-word sentences, three per line."""
    words = generate_words(seed, count)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def lower_words(text: str | None) -> list[str]:
    """Tokenize text into words, lowercasing ASCII letters only."""
    return re.findall(WORD_PATTERN, (text or "").translate(_LOWERCASE_TABLE))


def documents(spark, rows: Rows) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and all `CLASHING_COLUMNS`."""
    extra_cols = [lit("extra").alias(name) for name in CLASHING_COLUMNS]
    return create_small_dataframe(spark, rows, "doc_id bigint, text string").select(
        "*", *extra_cols
    )


EDGE_CASE_ROWS: Rows = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "One"),
    (-5, "  ÑANDÚ\u00a0🙂 e\u0301\x00 \x1f \u2003 it's <|endoftext|>\r\n\n"),
    (-6, generate_prose(-600, 30_000)),
    (-7, "x" * 20_000),
    (-8, "same " * 3_000),
    (-9, generate_prose(-900, 70)),
    (-9, generate_prose(-900, 70)),
    (None, generate_prose(-1000, 70)),
    (None, None),
]
