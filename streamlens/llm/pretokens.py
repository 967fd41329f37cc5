"""Splitting texts into pre-tokens (the pieces a BPE tokenizer merges alone) with numpy.

A byte-level tokenizer first cuts a text with the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and a word tokenizer with the same contractions, runs of letters, single
numbers and runs of other characters, dropping white space.  Both are decided
by the classes of neighbouring characters, so whole batches are cut at once.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

OTHER, LETTER, NUMBER, SPACE, END = range(5)
#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: The highest planes, from here on, hold no letters or numbers.
SPARSE_PLANES = 0x40000
#: Stands between texts; one past the last Unicode character.
BETWEEN = 0x110000
#: Characters handled at once, unless one text is longer.
CHUNK_CHARS = 500_000
#: Odd multiplier of the polynomial word hash.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Pretokens(NamedTuple):
    """The distinct pre-tokens of some texts, and each text as codes into them."""

    words: list[str]
    codes: np.ndarray  # int32, of all texts one after another
    starts: np.ndarray  # where each text's codes start, and their total


def mixed(x: np.ndarray) -> np.ndarray:
    """The 64-bit finalizer of splitmix: spreads every bit over all others."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def unassigned() -> np.ndarray:
    """Characters that Python's Unicode tables don't know; the tokenizer libraries may have newer ones."""
    return np.array([c for c in range(SPARSE_PLANES) if unicodedata.category(chr(c)) == "Cn"])


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of each character, as the tokenizer libraries see it."""
    first = np.frombuffer("".join(unicodedata.category(chr(c))[0] for c in range(BETWEEN)).encode(), np.uint8)
    classes = np.zeros(BETWEEN + 1, np.uint8)
    classes[:-1] = np.where(first == ord("L"), LETTER, np.where(first == ord("N"), NUMBER, OTHER))
    fresh = "".join(map(chr, unassigned().tolist()))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        inside = np.ones(len(fresh), bool)
        for _, (a, b) in Split(Regex(pattern), "removed").pre_tokenize_str(fresh):
            inside[a:b] = False
        classes[unassigned()[inside]] = kind
    classes[WHITE_SPACE] = SPACE
    classes[BETWEEN] = END
    return classes


@lru_cache(maxsize=1)
def character_hashes() -> np.ndarray:
    return mixed(np.arange(1, BETWEEN + 2, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=4)
def powers(n: int, base: int = BASE) -> np.ndarray:
    """``base`` to the power 0 to n - 1, modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values in each span, wherever it lies.

    One running sum of value * BASE^place serves all spans: the difference of
    two sums, divided by BASE^start, depends on the span's values alone.
    """
    room = 1 << max(20, len(values).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(room)[: len(values)], out=sums[1:])
    return mixed((sums[starts + lengths] - sums[starts]) * powers(room, INVERSE)[starts] + lengths.astype(np.uint64))


def cut_marks(codes: np.ndarray, keep_space: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where pre-tokens start, and the class of each character."""
    kind = character_classes()[codes]
    before = np.concatenate([np.array([END], np.uint8), kind[:-1]])
    run = kind != before
    space = kind == SPACE
    if keep_space:
        after_blank = np.concatenate([[False], codes[:-1] == 32])
        last_space = space & np.concatenate([(kind[1:] != SPACE) & (kind[1:] != END), [False]])
        cut = (run & ~(after_blank & ~space & (kind != END))) | last_space
    else:
        cut = run | (kind == NUMBER)
    quote = np.flatnonzero(cut & (codes == 39))
    quote = quote[kind[np.minimum(quote + 1, len(kind) - 1)] == LETTER]
    if len(quote):
        padded = np.concatenate([codes, np.full(3, BETWEEN, codes.dtype)])
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
        cut[quote[short | long] + 1] = False
        ends = np.concatenate([quote[short] + 2, quote[long] + 3])
        cut[ends[kind[ends] == LETTER]] = True
    return cut, kind


def chunks(texts: Sequence[str], most: int = CHUNK_CHARS) -> Iterator[Sequence[str]]:
    """Slices of about ``most`` characters, and of one text at least."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield texts[begin:i]
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield texts[begin:]


class Words(NamedTuple):
    """The distinct words of some texts by hash, where each first stands, and the texts as codes into them."""

    text: str
    hashes: np.ndarray  # ascending
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    counts: np.ndarray  # words of each text

    def spelled(self, some: np.ndarray | slice = slice(None)) -> list[str]:
        return [self.text[a:b] for a, b in zip(self.starts[some].tolist(), self.ends[some].tolist(), strict=True)]


def distinct_words(texts: Sequence[str], marks: Callable, keep_space: bool = True) -> Words:
    """The words of ``texts`` as ``marks`` cuts them; equal ones are found by a 64-bit hash."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).copy()
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    codes[ends] = BETWEEN
    cut, kind = marks(codes)
    starts = np.flatnonzero(cut)
    lengths = np.diff(np.append(starts, len(codes)))
    hashes = span_hashes(character_hashes()[codes], starts, lengths)
    wanted = kind[starts] != END
    if not keep_space:
        wanted &= kind[starts] != SPACE
    starts, lengths, hashes = starts[wanted], lengths[wanted], hashes[wanted]
    distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
    counts = np.diff(np.concatenate([[0], np.searchsorted(starts, ends)]))
    return Words(joined, distinct, starts[first], starts[first] + lengths[first], back.astype(np.int32), counts)


def pretokens(texts: Sequence[str], keep_space: bool = True) -> Pretokens:
    """The pre-tokens of ``texts``; null counts as empty.

    keep_space: white space belongs to the pre-tokens, as in byte-level
    tokenizers; otherwise it is dropped and numbers stand alone.
    Equal pre-tokens are found by a 64-bit hash.
    """
    texts = [t if isinstance(t, str) else "" for t in texts]
    parts = [distinct_words(chunk, lambda codes: cut_marks(codes, keep_space), keep_space) for chunk in chunks(texts)]
    if not parts:
        return Pretokens([], np.zeros(0, np.int32), np.zeros(1, np.int64))
    _, first, back = np.unique(np.concatenate([p.hashes for p in parts]), return_index=True, return_inverse=True)
    every = [w for p in parts for w in p.spelled()]
    shift = np.cumsum([0, *(len(p.hashes) for p in parts)])
    codes = np.concatenate([back[s + p.codes] for s, p in zip(shift[:-1], parts, strict=True)]).astype(np.int32)
    return Pretokens([every[i] for i in first.tolist()], codes, np.concatenate([[0], np.cumsum(np.concatenate([p.counts for p in parts]))]))


def joined(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Token lists one after another, and where each starts."""
    starts = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)]).astype(np.int64)
    return np.fromiter((i for x in lists for i in x), np.uint32, int(starts[-1])), starts
