"""Rows made up for the tests, with nulls, empty and long texts, repeats and clashing column names."""

from __future__ import annotations

import re

ODD_TEXTS = [
    (None, "a b"), (1, None), (1, ""), (2, " \n  it's <|endoftext|> y\n\n"), (3, "İstanbul ΣΑΣ <|startoftext|>é é ½ '' ''s 'sally"),
    (3, "İstanbul ΣΑΣ <|startoftext|>é é ½ '' ''s 'sally"), (2**60 + 1, "\n"), (5, " " * 50 + "日本語 " * 5000), (6, "under the MIT license, under the MIT License"),
]


def odd_documents(spark):
    """The odd texts, with columns that operators use as names of their own."""
    rows = [(i, t, "x", 7, None) for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, N_Tokens int, block long")


def no_documents(spark):
    return odd_documents(spark).limit(0)


def plain(df, *columns):
    return sorted(map(str, (tuple(r) for r in df.select(*columns).collect())))


def words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
