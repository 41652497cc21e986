"""Small made-up corpora with the odd rows that real ones have."""

from __future__ import annotations

LONG = "Grüße aus dem langen Text, it's 2024!  " * 4_000  # 156,000 characters

TEXTS = [None, "", " ", "\n\n", "Hello World", "hello world", "HELLO WORLD", "Größe", "GRÖßE", "größe", LONG, LONG.upper(), LONG,
         "a" * 70_000, "日本語のテキスト" * 9_000, "one two three", "one two three four five", "'s 't don't DON'T  x\t\r\n y", "🙂🙃 ok",
         "The quick brown fox jumps over the lazy dog and runs away", "The quick brown fox jumps over the lazy dog and runs off"]

SCHEMA = "doc_id long, text string, source string, lang string, kept boolean, keep_id string, _id int, shard string, n_tokens string"


def documents(spark, texts=TEXTS):
    """One document per text, a repeated row, a row without an id, and columns named like results."""
    rows = [(i, t, None if i % 4 == 0 else "s", None if i % 5 == 0 else "en", None, "x", 7, "s", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[5:6], (None, "no id", None, None, True, None, None, None, None)][: len(rows) + 2 if texts else 0], SCHEMA)
