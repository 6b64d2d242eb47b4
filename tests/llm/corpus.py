"""Small synthetic corpora for the tests."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka ki ko ma mi mo ta to".split(),
    "bb": "ber ster schul wer nuch pfel".split(),
    "cc": "ла ли ра ро ну ве".split(),
}
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row key digest label node group mask word ids length piece score spans count kept held_out shard claim id a.b"
).split()

Row = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows(long_text_words: int = 30_000) -> list[Row]:
    """Return rows with nulls, empty, blank and very long texts, duplicate rows and IDs, and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, generate_text(4, long_text_words)),
        (5, generate_text(5, 30)),
        (5, generate_text(5, 30)),
        (6, generate_text(6, 20)),
        (6, generate_text(7, 20)),
        (None, generate_text(8, 25)),
        (None, None),
        (
            -7,
            "It's 12.5°C\u00a0 in  Köln…\n\n\r\n 日本語 🙂 <|endoftext|> we'll\x00see \u2003 a\x1c b\x85 \x0b c  ",
        ),
        (2**40, "x" * 5000),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to three partitions, with all ``CONFLICTING_COLUMNS`` added."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def lower_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def sort_null_safe(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows by ``repr`` so that rows containing nulls can be compared."""
    return sorted(map(tuple, rows), key=repr)
