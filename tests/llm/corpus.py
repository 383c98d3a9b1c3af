"""Synthetic documents and pure-Python reference helpers shared across tests."""

import random
import re
import string

from tests.support.frames import make_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key",
    "text_key",
    "spans",
    "words",
    "prediction",
    "redacted",
    "score",
    "node",
    "block",
    "count",
    "start",
    "held_out",
    "token_ids",
    "n_tokens",
    "tokenizer",
    "draw",
    "a.b",
)
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def random_words(seed, num_words, alphabet=string.ascii_lowercase):
    """Return a list of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


# Nulls, empty and very long texts, unusual characters, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "ÉCOLE école İstanbul ǅ 漢字かな 🙂🙂 a\u00a0b c \x00 \x1c\x85 \ufeff end"),
    (6, "the same few words in the same order"),
    (6, "the same few words in the same order"),
    (7, "The SAME few\nwords in  the same order"),
    (7, "another text under an id that is taken"),
    (None, "a text without an id of its own"),
    (None, None),
    (-(2**62), "12345 678 !!!"),
    (2**62 + 1, " ".join(random_words("long", 30_000))),
    (9, "x" * 70_000),
]


def make_documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding conflicting columns."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    full_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None, *CONFLICTING_COLUMNS)
        for row in rows
    ]
    return make_df(spark, f"{DOCUMENT_SCHEMA}, {extra_schema}", *full_rows)


def with_doc_ids(texts):
    return list(enumerate(texts))
