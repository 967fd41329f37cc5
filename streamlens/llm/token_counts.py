"""Token counts without merging most words.

Before the texts are read, every string of the vocabulary is encoded alone;
those that come back as one token are proven whole tokens.  A word of a text
that is such a string counts one; only the other distinct words are merged.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlens.llm.pretokens import chunks, pretokens, unassigned
from streamlens.llm.rows import column, opened, sealed

#: Characters cut into words at once.
BLOCK_CHARS = 8_000_000


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(definition)


def lengths(definition: str, words: list[str]) -> list[int]:
    """How many tokens each word alone becomes."""
    return [len(e) for e in tokenizer(definition).encode_batch_fast(words, add_special_tokens=False)]


def whole_tokens(definition: str) -> frozenset[str]:
    """The strings of the vocabulary that encode alone as one token."""
    own = tokenizer(definition)
    suffix, bytes_of = own.model.end_of_word_suffix or "", tokenizers.decoders.ByteLevel()
    strings = sorted({bytes_of.decode([t.removesuffix(suffix)]) for t in own.get_vocab(with_added_tokens=False) if t.endswith(suffix)} - {""})
    return frozenset(w for w, n in zip(strings, lengths(definition, strings), strict=True) if n == 1)


@lru_cache(maxsize=1)
def unknown_character() -> re.Pattern:
    """Finds a character that Python can't compose or put in lower case, as its Unicode tables don't know it."""
    codes = unassigned()
    first = np.flatnonzero(np.diff(codes, prepend=-2) != 1)
    last = np.append(first[1:], len(codes)) - 1
    return re.compile("[%s]" % "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(codes[first].tolist(), codes[last].tolist(), strict=True)))


def normalized(text: str) -> str:
    """Composed and in lower case, each character by itself."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def count_tokens(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``: what the word tokenizer in the JSON file ``path`` makes of each whole text.

    No begin or end tokens are added; strings of special tokens inside a text
    count as those tokens.  A null or empty text has none.  Rows come out one
    for one, whatever repeats.
    """
    definition = Path(path).read_text(encoding="utf-8")
    whole = whole_tokens(definition)
    special = [t.content for t in tokenizer(definition).get_added_tokens_decoder().values()]
    source = sealed(docs)
    body = column(docs, text)

    def counted(texts: list[str]) -> np.ndarray:
        found = pretokens([normalized(t) for t in texts], keep_space=False)
        sizes = np.ones(len(found.words) + 1, np.int64)
        rest = [i for i, w in enumerate(found.words) if w not in whole]
        sizes[rest] = lengths(definition, [found.words[i] for i in rest])
        total = np.concatenate([[0], np.cumsum(sizes[found.codes])])
        out = np.diff(total[found.starts])
        for i, t in enumerate(texts):
            if any(s in t for s in special) or not t.isascii() and unknown_character().search(t):
                out[i] = lengths(definition, [t])[0]
        return out

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = [counted(part) for part in chunks(frame[body].fillna("").tolist(), BLOCK_CHARS)]
            yield frame.drop(columns=body).assign(n_tokens=np.concatenate([np.zeros(0, np.int64), *parts]))

    kept = [f for f in source.schema.fields if f.name != body]
    return opened(source.mapInPandas(counts, StructType([*kept, *StructType.fromDDL("n_tokens long").fields])), docs, ["n_tokens"])


def length_report(docs: DataFrame, path: str, limit: int = 2048) -> DataFrame:
    """Per document: doc_id, bytes, tokens, and whether it is over ``limit`` tokens."""
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(sized, path).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
