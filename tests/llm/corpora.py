"""Synthetic test documents: regular prose, duplicate clusters and edge cases."""

from __future__ import annotations

import random
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Edge cases for text splitting and normalization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One",
    "  two\twords \n",
    "no\u00a0break \u00a0 space\u2003 \u2028x\x85  y\x1c z\u3000",
    "nul\x00byte and\x7f bell\x07",
    "ÉCOLE école e\u0301cole İstanbul ΟΔΟΣ ΣΟΣ. Straße ǅ \u1100\u1161",
    "it's I'LL 'twas don't ''s 12345 3.14 ½ Ⅷ",
    "<|endoftext|>a  <|endoftext|> <|startoftext|><|ENDOFTEXT|> </w> x</w>",
    "日本語のテキスト 😀😀 👩‍🔬 \U0001e4d0\U00010d50 \ufffd",
    "a" * 3001,
    "ab" * 700 + " " * 300 + "!" * 257 + "\n" * 65,
    "ha " * 400,
]

_FUNCTION_WORDS = {
    "en": "the of and to in is that for",
    "de": "der die und den von zu das mit",
    "fr": "le la et les des une pour dans",
}
_SYLLABLES = {
    "en": "th ing er wh ou sh ly ed",
    "de": "sch ung ein ü ach keit pf ver",
    "fr": "eau é oi que eux ç ment è",
}


def generate_prose(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate text that a model identifies as ``language`` and that passes the quality rules."""
    function_words = _FUNCTION_WORDS[language].split()
    syllables = _SYLLABLES[language].split()
    content_words = ["".join(parts) for parts in product(syllables, repeat=3)]
    words = (
        rng.choice(function_words if rng.random() < 0.3 else content_words)
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 18 + [". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with unique tokens."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def generate_corpus_with_duplicates(seed: int) -> list[str | None]:
    """Mix clean and edge-case texts with exact and near duplicates, edit chains and shared passages."""
    rng = random.Random(seed)
    texts = [
        generate_prose(rng, rng.randrange(1, 200)) for _ in range(30)
    ] + EDGE_CASE_TEXTS * 2
    original, passage, revision = (
        generate_prose(rng, 120),
        generate_prose(rng, 70),
        generate_prose(rng, 100),
    )
    texts += [original] * 15 + [original.upper()]
    texts += [
        replace_random_words(rng, original, rng.randrange(1, 6)) for _ in range(50)
    ]
    texts += [
        f"{generate_prose(rng, n % 9)} {passage} {generate_prose(rng, n)}"
        for n in range(40)
    ]
    texts += [revision := replace_random_words(rng, revision, 2) for _ in range(15)]
    long_text = generate_prose(rng, 30_000)
    texts += [
        long_text,
        replace_random_words(rng, long_text, 200),
        f"{passage} {passage} {passage}",
    ]
    rng.shuffle(texts)
    return texts


def documents(spark, texts, ids=None, **columns) -> DataFrame:
    """Build a three-partition DataFrame with one row per text. ``columns`` holds per-row values."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        | {name: values[i] for name, values in columns.items()}
        for i, (doc_id, text) in enumerate(zip(ids, texts, strict=True))
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to "mine" whose names collide with an operator's output or temporary columns."""
    return df.withColumns(dict.fromkeys(names, F.lit("mine")))
