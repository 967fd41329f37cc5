"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits standing for letters become plain letters.  An Aho-Corasick automaton then
finds all lexicon entries at word starts in one pass; entries inside exception
phrases don't count.  The weights found are divided by the text's length.

The lexicon starts from common insults.  Words and word beginnings that labelled
toxic texts hold far more often than others join it, each with its log odds, so
inflected forms in any language are learned from the labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlens.llm.rows import column, opened, sealed

#: Insults known before any label is seen.
INSULTS = ["asshole", "bastard", "bitch", "clown", "cretin", "cunt", "dickhead", "disgusting", "dumbass", "fucker", "fucking", "idiot", "idiotic", "imbecile", "loser", "moron", "moronic", "motherfucker", "pathetic", "scum", "shithead", "stupid", "trash", "vermin", "whore", "worthless"]
#: Harmless phrases that hold an entry.
EXCEPTIONS = ["circus clown", "clown fish", "clown nose", "class clown", "disgusting smell", "pathetic fallacy", "pond scum", "soap scum", "stupid question", "trash can", "trash bag", "trash collection", "trash bin", "take out the trash", "sore loser", "idiot light"]
#: Letters of other scripts, and what they look like.
LOOKALIKES = str.maketrans("авеікмнорсстухѕјԁɡοαερνικτυ", "abeikmhopcctyxsjdgoaepviktu")
#: Digits and signs that stand for letters inside a word.
STAND_INS = str.maketrans("013457@$!", "oieastasi")
MIXED_SCRIPT = re.compile(r"\b(?=\w*[a-z])(?=\w*[авеікмнорстухѕјԁɡοαερνικτυ])\w+")
WITH_STAND_INS = re.compile(r"(?<![\w@$!])\w*[013457@$!][\w@$!]*")
ODD_LETTER = re.compile("[авеікмнорстухѕјԁɡοαερνικτυ]")
STAND_IN = re.compile("[013457@$!]")
LETTER = re.compile(r"[^\W\d_]")
WORD = re.compile(r"[^\W_]+")

#: Labelled documents that the lexicon is learned from, at most.
LEARN_FROM = 20_000
#: Lengths of the word beginnings weighed while learning.
BEGINNINGS = range(4, 9)
#: Words added to every text's length, so that short texts don't score by chance.
LEAST_WORDS = 20


class Lexicon(NamedTuple):
    weights: dict[str, float]  # an entry ending in a blank is a whole word, else a beginning
    half: float  # the weight for each word at which the score is one half


def plain_letters(found: re.Match) -> str:
    """A word with letters for its digits and signs, if it has a letter; signs at its end and a last digit are what they are."""
    word = found[0].rstrip("@$!")
    if not LETTER.search(word) or not STAND_IN.search(word, 0, len(word) - 1):
        return found[0]
    return word.translate(STAND_INS) + found[0][len(word):]


def fold(text: str | None) -> str:
    """Lower case, with look-alike letters and digits inside words as plain letters."""
    text = (text or "").lower()
    if ODD_LETTER.search(text):
        text = MIXED_SCRIPT.sub(lambda m: m[0].translate(LOOKALIKES), text)
    if STAND_IN.search(text):
        text = WITH_STAND_INS.sub(plain_letters, text)
    return text


def entries_of(text: str) -> set[str]:
    """The entries that a folded text could match: its words and their beginnings."""
    words = set(WORD.findall(text))
    return {w + " " for w in words if len(w) > 2} | {w[:k] for w in words for k in BEGINNINGS if len(w) > k}


def automaton(weights: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    kinds: dict[str, list] = {}
    for entry, weight in weights.items():
        kinds.setdefault(entry.strip(), [0.0, 0.0])[entry.endswith(" ")] = weight
    for phrase in EXCEPTIONS:
        kinds.setdefault(phrase, [0.0, 0.0]).append(True)
    for entry, kind in kinds.items():
        found.add_word(entry, (len(entry), *kind[:2], len(kind) > 2))
    found.make_automaton()
    return found


def weight_in(text: str, found: ahocorasick.Automaton) -> float:
    """The summed weight of the entries in a folded text; each word counts its weightiest once."""
    best: dict[int, float] = {}
    harmless: list[tuple[int, int]] = []
    for end, (size, beginning, whole, exception) in found.iter(text):
        start = end + 1 - size
        if start and text[start - 1].isalnum():
            continue
        ends = end + 1 == len(text) or not text[end + 1].isalnum()
        if exception and ends:
            harmless.append((start, end))
        if weight := max(beginning, whole if ends else 0.0):
            best[start] = max(best.get(start, 0.0), weight)
    if harmless and best:
        covered = np.zeros(len(text) + 1, np.int32)
        for start, end in harmless:
            covered[start] += 1
            covered[end + 1] -= 1
        covered = np.cumsum(covered)
        best = {s: w for s, w in best.items() if not covered[s]}
    return sum(best.values())


def density(text: str | None, found: ahocorasick.Automaton) -> float:
    folded = fold(text)
    weight = weight_in(folded, found)
    return weight / (len(folded.split()) + LEAST_WORDS) if weight else 0.0


def held_out(key: Column) -> Column:
    """Whether a document's label is kept for testing: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """A lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1), held-out rows left aside.

    At most LEARN_FROM labelled documents are read, chosen by the hash of their
    id.  Without labels the lexicon is the list of known insults.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_FROM)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")  # LEARN_FROM rows at most

    def count(wanted: frozenset[str] | None):
        def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            toxic, clean = Counter(), Counter()
            for frame in frames:
                for text, label in zip(frame["text"], frame["toxic"], strict=True):
                    own = entries_of(fold(text))
                    (toxic if label else clean).update(own if wanted is None else own & wanted)
                    (toxic if label else clean)[""] += 1
            every = list(toxic | clean)
            yield pd.DataFrame({"entry": np.array(every, dtype=object), "toxic": [toxic[e] for e in every], "clean": [clean[e] for e in every]})

        return counts

    def summed(rows: DataFrame, wanted: frozenset[str] | None) -> DataFrame:
        return rows.mapInPandas(count(wanted), "entry string, toxic long, clean long").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))

    weights = {w + " ": 4.0 for w in INSULTS}
    often = summed(sample.where("toxic = 1"), None).where("toxic >= 4").select("entry").toPandas()["entry"]  # of LEARN_FROM texts at most
    if len(often):
        table = summed(sample, frozenset(often)).where("toxic >= 4").toPandas()
        total = table[table["entry"] == ""]
        n_toxic, n_clean = int(total["toxic"].sum()), int(total["clean"].sum())
        weights |= chosen_entries(table[table["entry"] != ""], n_toxic, n_clean)

    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = automaton(weights)
        for frame in frames:
            values = np.array([density(t, found) for t in frame["text"]])
            yield pd.DataFrame({"step": np.round(8 * np.log2(np.maximum(values, 2.0**-20))).astype(np.int64), "toxic": frame["toxic"].astype("int64")})

    steps = sample.mapInPandas(measured, "step long, toxic long").groupBy("step").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy("step").toPandas()
    return Lexicon(weights, best_cut(steps))


def chosen_entries(table: pd.DataFrame, n_toxic: int, n_clean: int) -> dict[str, float]:
    """Entries too frequent in toxic texts to be so by chance, with their log odds.

    Of a beginning and a longer entry in nearly the same texts the longer one stays.
    """
    share = max(n_toxic, 1) / max(n_toxic + n_clean, 1)
    both = table["toxic"] + table["clean"]
    rate = table["toxic"] / both
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = table["toxic"] * np.log(rate / share) + np.where(table["clean"] > 0, table["clean"] * np.log((1 - rate) / (1 - share)), 0)
    odds = np.log((table["toxic"] + 0.1) / (table["clean"] + 0.1) * max(n_clean, 1) / max(n_toxic, 1))
    good = table.assign(odds=odds, surprise=surprise)[(rate > 0.8) & (surprise > math.log(len(table) + 1) + 1)]
    good = good.sort_values(["surprise", "entry"], ascending=[False, True])
    uses = dict(zip(good["entry"], good["toxic"], strict=True))
    longer: dict[str, int] = {}
    for entry, n in uses.items():
        for k in range(BEGINNINGS[0], len(entry)):
            longer[entry[:k]] = max(longer.get(entry[:k], 0), n)
    return {e: float(o) for e, o in zip(good["entry"], good["odds"], strict=True) if longer.get(e, 0) < 0.95 * uses[e]}


def best_cut(steps: pd.DataFrame) -> float:
    """The density with the fewest labelled texts on the wrong side, between the two nearest steps."""
    if not len(steps) or not steps["toxic"].sum():
        return 0.01
    toxic_below = np.concatenate([[0], np.cumsum(steps["toxic"])])
    clean_below = np.concatenate([[0], np.cumsum(steps["n"] - steps["toxic"])])
    wrong = toxic_below + clean_below[-1] - clean_below
    best = int(np.flatnonzero(wrong == wrong.min())[0])
    at = steps["step"].to_numpy()
    low = at[best - 1] if best else at[0] - 8
    high = at[best] if best < len(at) else at[-1] + 8
    return float(2.0 ** (max(low, high - 32) / 16 + high / 16))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1; one half and more is toxic.

    Null and empty texts score 0.  Rows come out one for one, whatever repeats.
    """
    source = sealed(docs)
    body = column(docs, text)

    def scores(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = automaton(lexicon.weights)
        for frame in frames:
            values = np.array([density(t, found) for t in frame[body]])
            yield frame.assign(toxicity=values / (values + lexicon.half))

    return opened(source.mapInPandas(scores, StructType([*source.schema.fields, *StructType.fromDDL("toxicity double").fields])), docs, ["toxicity"])


def label_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, whether its label was held out, score, and 1 if it is predicted toxic."""
    slim = docs.select("doc_id", "text")
    scored = score_toxicity(slim, learn(slim, labels)).withColumnRenamed("toxicity", "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
