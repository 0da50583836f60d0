"""Small test corpora. All text is synthetic."""

import random
import re

from slotcast.sources.small import create_small_dataframe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

SYLLABLES = {
    "aa": ["th", "er", "ing", "ou", "st", "an"],
    "bb": ["sch", "ung", "ü", "ei", "keit", "an"],
    "cc": ["é", "eau", "oi", "que", "ment", "an"],
    "dd": ["ка", "ли", "но", "ст", "ор"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "12 34 ... !!",
    "It's naïve, isn't it?  Ünïcode × ÷, ΟΔΟΣ. e\u0301 \u0301, İ.\n\n 漢字 かな 😀.\u00a0 x\u2003 y",
    "nul\x00 inside <|endoftext|> and <|startoftext|>. Trailing   ",
    "x" * 3000 + " " + "é" * 1000,
]


def generate_sentence(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate a sentence of random words built from the language's syllables."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def documents(spark, rows, extra_columns=()):
    """Create a (doc_id, text) DataFrame with any extra columns, coalesced to three partitions."""
    padded_rows = [(*row, *["extra"] * len(extra_columns)) for row in rows]
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return create_small_dataframe(spark, padded_rows, schema).coalesce(3)


def lower_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing only ASCII letters."""
    return WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
