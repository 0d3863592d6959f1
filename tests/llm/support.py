"""Synthetic corpora for testing the corpus operators."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = {
    "north": "ka ri to mu sen pa lo vi ne dur äk ös".split(),
    "south": "que ble zón gui ña cho fe xi ju yé".split(),
    "east": "да ны ко ве ми ст ра бо жи лу".split(),
}
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "doc_rank doc_hash node row key spans score found start term group buckets".split()
)
COLLIDING_COLUMNS += (
    "normal facts block place name identity run word a_ids pair".split()
)


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    """Generate synthetic text. Different seeds share at most a few consecutive words."""
    rng = Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_every_nth_word(text: str, step: int, start: int = 0) -> str:
    """Replace every ``step``-th word, beginning at word index ``start``."""
    words = text.split(" ")
    for i in range(start, len(words), step):
        words[i] = f"changed{i}"
    return " ".join(words)


def plain_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a corpus DataFrame with extra columns that collide with internal column names."""
    docs_df = make_df(spark, rows, "doc_id long, text string")
    return docs_df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def make_edge_case_rows(
    long_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return edge cases: nulls, empty and long texts, duplicate rows and IDs, unusual characters."""
    return [
        (-5, None),
        (1, ""),
        (2, " \n\t "),
        (3, "!!! ??? 123"),
        (4, generate_text("twice", 80)),
        (4, generate_text("twice", 80)),
        (5, generate_text("first of two", 70)),
        (5, generate_text("second of two", 70)),
        (None, generate_text("twice", 80)),
        (None, None),
        (6, generate_text("long", long_words)),
        (7, "\0" * 130 + " 😀 日本語 テキスト\r\n" + "y" * 3000),
        (2**62, "one"),
    ]
