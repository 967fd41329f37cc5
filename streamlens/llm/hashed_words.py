"""The words of many texts as 64-bit hashes, cut and hashed at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

from streamlens.llm.pretokens import BASE, mixed, span_hashes

#: Bytes handled at once, unless one text is longer.
CHUNK_BYTES = 1_000_000
#: Bytes that part words: white space alone, or all ASCII characters but letters and digits.
BLANKS = [*range(0x09, 0x0E), 0x20]
NOT_LETTERS = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]


@lru_cache(maxsize=1)
def byte_hashes() -> np.ndarray:
    """A random number for each byte, the same for A-Z and a-z."""
    lower = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
    return mixed((lower + np.uint64(1)) * np.uint64(BASE))


def word_hashes(texts: Sequence[bytes], parting: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and where each text's words start (and their total)."""
    inside = np.ones(256, bool)
    inside[parting] = False
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    word = inside[data]
    edges = np.flatnonzero(np.diff(word, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return span_hashes(byte_hashes()[data], starts, ends - starts), np.searchsorted(starts, begins)


def hashed(texts: Sequence[str | None], parting: Sequence[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of the texts: number of the first text, word hashes, and where each text's words start."""
    chunk: list[bytes] = []
    first = size = 0
    for i, text in enumerate(texts):
        data = text.encode() if isinstance(text, str) else b""
        if chunk and size + len(data) > CHUNK_BYTES:
            yield first, *word_hashes(chunk, parting)
            chunk, first, size = [], i, 0
        chunk.append(data)
        size += len(data) + 1
    if chunk:
        yield first, *word_hashes(chunk, parting)
