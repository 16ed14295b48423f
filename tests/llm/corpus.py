"""Small test corpora. All text, including corrupted text derived from it, is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.build import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = (
    "ba be co da el fi gu ho in ju ka lo mé nu or pa qui ro su tü ve wa".split()
)
_FUNCTION_WORDS = "the of and to a in is that it for".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, length: int) -> str:
    """Generate sentences of function words and pseudowords, `length` words in total."""
    words = []
    for i in range(length):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else pseudoword
        separator = rng.choice([". ", ".\n"]) if i % 11 == 10 else " "
        words.append((word.capitalize() if i % 11 == 0 else word) + separator)
    return "".join(words).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions, insertions or deletions to the text."""
    words = split_words(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"w{rng.random()}"], [words[pos], "also"]]
        )
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of the texts with sequential IDs starting at 0."""
    return create_df(spark, DOCS_SCHEMA, list(enumerate(texts))).repartition(
        3, "doc_id"
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "One\n",
    "two words",
    "  two   words\n\n",
    "no\u00a0break \u2003 wide\u3000 \x85 \x1c spaces\u00a0 x",
    "İstanbul ΣΟΦΟΣ Straße e\u0301 \u212b ½² 日本語のテキスト 🙂🙂 \x00 \U000323b0x",
    "it's we'LL 'd '' don't 'tis 1234 3.14",
    "a  <|endoftext|> b<|startoftext|><|ENDOFTEXT|><|endoftext",
    "a" * 5001,
    "spam " * 3000,
    "# *line* | <b>\n\n# *line* | <b>\n \n \n# *line* | <b> \n# *line* | <b>",
    prose(random.Random(0), 30_000),
]
