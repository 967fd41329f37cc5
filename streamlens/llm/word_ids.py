"""Token ids of whole texts from those of their distinct words, which a worker remembers in flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from streamlens.llm.pretokens import chunks, distinct_words

#: Words that a worker remembers; with more, it starts afresh.
MOST_WORDS = 1_500_000


class WordIds:
    """``encode`` gives the ids of each of some words; ``marks`` cuts texts into words, as in :func:`pretokens.pretokens`."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], marks: Callable, most: int = MOST_WORDS):
        self.encode, self.marks, self.most = encode, marks, most
        self.forget()

    def forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begins, self.sizes = np.zeros((2, 0), np.int32)

    def of(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids start."""
        parts = [self._of(part) for part in chunks(texts)]
        return np.concatenate([np.zeros(0, np.uint32), *(ids for ids, _ in parts)]), np.cumsum(np.concatenate([[0], *(n for _, n in parts)]))

    def _of(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        words = distinct_words(texts, self.marks)
        if len(self.hashes) > self.most:
            self.forget()
        at = np.searchsorted(self.hashes, words.hashes)
        fresh = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != words.hashes) if len(self.hashes) else np.arange(len(at))
        if len(fresh):
            lists = self.encode(words.spelled(fresh))
            sizes = np.array([len(x) for x in lists], np.int32)
            new = np.fromiter((i for x in lists for i in x), np.uint32, int(sizes.sum()))
            self.begins = np.insert(self.begins, at[fresh], len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes, self.ids = np.insert(self.sizes, at[fresh], sizes), np.concatenate([self.ids, new])
            self.hashes = np.insert(self.hashes, at[fresh], words.hashes[fresh])
            at = np.searchsorted(self.hashes, words.hashes)
        place = at[words.codes]
        sizes = self.sizes[place].astype(np.int64)
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.begins[place] - ends[:-1], sizes)]
        return ids, np.diff(ends[np.append(0, np.cumsum(words.counts))])
