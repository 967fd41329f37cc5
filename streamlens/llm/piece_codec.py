"""Encoding and decoding with a SentencePiece model whose pieces were merged pair by pair (BPE).

Merging need not be replayed.  Every prefix of a word has one last token: the piece
that ends its encoding.  An automaton finds all pieces that end at each place; of
these the last token is the one that fits the last token of the prefix before it.
With the last token of every prefix in a table, the word's ids are read from its end.

Texts are cut into words between characters that stand side by side in no piece, since
no token reaches across.  Each distinct word is encoded once.

Two tokens fit if no merge across their seam comes before the merges that made them.
A token's right edge holds the symbols that ever stood at its right end, each with the
merge that consumed it; its left edge likewise.  A merge of two such symbols breaks the
seam if it comes before both are consumed; of equal merges the left one comes first.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlens.llm.pretokens import BETWEEN, END, OTHER, chunks
from streamlens.llm.rows import column, opened, sealed
from streamlens.llm.word_ids import WordIds

#: How pieces spell a blank.
BLANK = "▁"
#: Characters cut into words at once.
BLOCK_CHARS = 2_000_000
#: Characters below this have their neighbours looked up in a table.
COMMON = 0x250
#: Pairs of tokens whose fit a worker remembers.
KEPT_PAIRS = 300_000


class Pieces:
    """The pieces of a model, ready for the prefix table; the model must spell unknown characters as bytes."""

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(own.get_piece_size())
        self.bytes = {int(own.id_to_piece(i)[3:5], 16): i for i in every if own.is_byte(i)}
        named = {own.id_to_piece(i): i for i in every if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i))}
        if len(self.bytes) < 256:
            raise ValueError("the model must spell unknown characters as bytes")
        self.spelled = {i: piece.replace(BLANK, " ").encode() for piece, i in named.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.merge = {}  # for each piece of several characters, the place of its merge in the order of merges
        self.left = {piece: [(piece, inf)] for piece in named if len(piece) == 1}
        self.right = dict(self.left)
        for piece in sorted((p for p in named if len(p) > 1), key=lambda p: (-own.get_score(named[p]), len(p))):
            self._add(piece, -own.get_score(named[piece]))
        self.automaton = ahocorasick.Automaton()
        for piece in self.left:
            self.automaton.add_word(piece, (len(piece), piece, {None: True}))  # the last: which tokens it fits after
        self.automaton.make_automaton()
        self.ids = {piece: named[piece] for piece in self.left}
        pairs = {x + y for piece in self.left for x, y in pairwise(piece)}
        self.neighbours = np.array(sorted((ord(x) << 32) + ord(y) for x, y in pairs), np.uint64)
        self.common = np.zeros((COMMON, COMMON), bool)
        for x, y in pairs:
            if max(x, y) < chr(COMMON):
                self.common[ord(x), ord(y)] = True
        self.room = KEPT_PAIRS
        self.words = WordIds(lambda words: [self.encode(w) for w in words], self.cuts)

    def _add(self, piece: str, merge: float) -> None:
        """Add a piece merged from two earlier ones; one that merging never reaches is left out."""
        for cut in range(1, len(piece)):
            a, b = piece[:cut], piece[cut:]
            if a in self.left and b in self.left and self.fits(a, b):
                self.left[piece] = [(piece, inf), *((s, min(gone, merge)) for s, gone in self.left[a])]
                self.right[piece] = [(piece, inf), *((s, min(gone, merge)) for s, gone in self.right[b])]
                self.merge[piece] = merge
                return

    def fits(self, a: str, b: str) -> bool:
        """Whether token b can follow token a."""
        for x, gone_x in self.right[a]:
            for y, gone_y in self.left[b]:
                merge = self.merge.get(x + y)
                if merge is not None and merge < gone_x and merge <= gone_y:
                    return False
        return True

    def cuts(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words start, and whether each character ends a text."""
        x, y = codes[:-1], codes[1:]
        together = self.common[np.minimum(x, COMMON - 1), np.minimum(y, COMMON - 1)]
        rare = np.flatnonzero((x >= COMMON - 1) | (y >= COMMON - 1))
        pair = x[rare].astype(np.uint64) << np.uint64(32) | y[rare]
        together[rare] = self.neighbours[np.minimum(np.searchsorted(self.neighbours, pair), len(self.neighbours) - 1)] == pair
        return np.append(True, ~together), np.where(codes == BETWEEN, END, OTHER)

    def encode(self, word: str) -> array:
        """The ids of a word."""
        last: list[str | None] = [None] * (len(word) + 1)  # None: the start, or a character that no piece holds
        for end, (size, piece, known) in self.automaton.iter(word):
            if last[end + 1] is None:
                before = last[end + 1 - size]
                if (fit := known.get(before)) is None:
                    fit = self.fits(before, piece)
                    if self.room:
                        known[before] = fit
                        self.room -= 1
                if fit:
                    last[end + 1] = piece
        ids, end = array("I"), len(word)
        while end:
            if piece := last[end]:
                ids.append(self.ids[piece])
                end -= len(piece)
            else:
                end -= 1
                ids.extend(self.bytes[b] for b in reversed(word[end].encode()))
        ids.reverse()
        return ids

    def decode(self, ids: Sequence[int]) -> str:
        """The text of some ids; control ids stand for nothing, and the blank before the first word goes."""
        data = b"".join([self.spelled.get(i, b"") for i in ids])
        starts_blank = len(ids) and data[:1] == b" " and ids[0] != self.bytes[32]
        return data[int(starts_blank) :].decode(errors="replace")


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


def text_ids(texts: Sequence[str], model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after another, and where each text's ids start."""
    return pieces(model).words.of([BLANK + t.replace(" ", BLANK) if t else "" for t in texts])


def read_model(path: str) -> bytes:
    return Path(path).read_bytes()


def encode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_tokens`` and ``piece_ids``: the ids that the library gives each whole text.

    No begin or end ids are added.  A null or empty text has no ids.  Rows come out
    one for one, whatever repeats; a column named like a new one gives way to it.
    """
    source = sealed(docs)
    body = column(docs, text)

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = 0
            for part in chunks(frame[body].fillna("").tolist(), BLOCK_CHARS):
                ids, starts = text_ids(part, model)
                out = frame.iloc[at : at + len(part)].drop(columns=body)
                yield out.assign(n_tokens=np.diff(starts), piece_ids=[ids[a:b].astype(np.int32) for a, b in zip(starts[:-1], starts[1:], strict=True)])
                at += len(part)

    kept = [f for f in source.schema.fields if f.name != body]
    new = StructType.fromDDL("n_tokens long, piece_ids array<int>").fields
    return opened(source.mapInPandas(encoded, StructType([*kept, *new])), docs, [f.name for f in new])


def decode(encoded: DataFrame, model: bytes, ids: str = "piece_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ids; null ids give an empty one."""
    source = sealed(encoded)
    own = column(encoded, ids)

    def spelled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(decoded=[pieces(model).decode([] if x is None else x.tolist()) for x in frame[own]])

    return opened(source.mapInPandas(spelled, StructType([*source.schema.fields, *StructType.fromDDL("decoded string").fields])), encoded, ["decoded"])


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: doc_id, number of ids, digest of the ids as decimals joined by commas, and digest of the decoded text."""
    return decode(encode(docs.select("doc_id", "text"), model), model).select(
        "doc_id", "n_tokens", F.sha2(F.array_join("piece_ids", ",").cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
