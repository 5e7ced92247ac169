"""Test data and helpers for the text operators. All texts are synthetic."""

import hashlib
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Covers null and blank texts, duplicate rows, duplicate and null IDs, and non-ASCII letters that must keep their case.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "Once"),
    (9005, "The same row twice"),
    (9005, "The same row twice"),
    (9005, "but here its id has another text\n\nand a blank line\n"),
    (None, "A text without an id"),
    (None, "Another one, of some length, that lacks it too"),
    (None, None),
    (-7, "ÉCOLE école İstanbul Kelvin no break \x1c\x85 日本語 🙂🙂 a\x00b"),
]


def make_corpus(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    return spark.createDataFrame(
        rows, f"doc_id bigint, text string{extra_schema}"
    ).coalesce(3)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a heavily skewed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` random word substitutions, insertions or deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def sha256_hex(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
