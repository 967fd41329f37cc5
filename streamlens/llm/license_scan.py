"""Licences named or quoted in documents, found by ordered signature rules.

Texts are reduced to lower-case words with one space between them.  Hundreds of
regular expressions look for ways to name a licence, others for sentences of the
licence texts and notices themselves; a rule runs only where its keyword occurs.  Each rule has a priority, and a find that lies within one of
higher priority (or a longer one of the same) is suppressed, so that "apache
license version 2" isn't also reported as some Apache licence.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from streamlens.llm.rows import column, opened, sealed

#: Phrases that always count, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Licence, keyword that every mention holds, and its names as words; the first is its SPDX form.
LICENSES = [
    ("mit", "mit", ["mit", "mit x11", "expat"]),
    ("mit-0", "mit", ["mit 0", "mit no attribution"]),
    ("apache-2", "apache", ["apache 2 0", "apache (?:software )?license (?:version |v)?2(?: 0)?", "apache v?2(?: 0)?", "asl 2(?: 0)?"]),
    ("apache-1", "apache", ["apache 1 1", "apache (?:software )?license (?:version |v)?1 [01]"]),
    ("apache", "apache", ["apache", "apache software"]),
    ("bsd-2-clause", "bsd", ["bsd 2 clause", "simplified bsd", "freebsd", "two clause bsd"]),
    ("bsd-3-clause", "bsd", ["bsd 3 clause", "(?:new|modified|revised) bsd", "three clause bsd"]),
    ("bsd-4-clause", "bsd", ["bsd 4 clause", "original bsd", "four clause bsd"]),
    ("bsd", "bsd", ["bsd", "bsd style"]),
    ("isc", "isc", ["isc"]),
    ("gpl-3", "g", ["gpl 3 0(?: or later| only)?", "gnu general public license (?:version |v)?3", "gplv3", "gpl (?:version |v)?3"]),
    ("gpl-2", "g", ["gpl 2 0(?: or later| only)?", "gnu general public license (?:version |v)?2", "gplv2", "gpl (?:version |v)?2"]),
    ("gpl", "g", ["gpl", "gnu gpl", "gnu general public"]),
    ("lgpl-3", "l", ["lgpl 3 0(?: or later| only)?", "gnu lesser general public license (?:version |v)?3", "lgplv3"]),
    ("lgpl-2", "l", ["lgpl 2 [01](?: or later| only)?", "gnu (?:lesser|library) general public license (?:version |v)?2", "lgplv2"]),
    ("lgpl", "l", ["lgpl", "gnu lgpl", "gnu (?:lesser|library) general public"]),
    ("agpl-3", "a", ["agpl 3 0(?: or later| only)?", "gnu affero general public license (?:version |v)?3", "agplv3"]),
    ("agpl", "a", ["agpl", "gnu affero general public"]),
    ("mpl-2", "m", ["mpl 2 0", "mozilla public license (?:version |v)?2(?: 0)?"]),
    ("mpl", "m", ["mpl", "mozilla public"]),
    ("epl-2", "e", ["epl 2 0", "eclipse public license (?:version |v)?2(?: 0)?"]),
    ("epl-1", "e", ["epl 1 0", "eclipse public license (?:version |v)?1(?: 0)?"]),
    ("cddl", "cddl", ["cddl 1 [01]", "cddl"]),
    ("cc0", "cc0", ["cc0 1 0", "cc0"]),
    ("cc-by-nc-nd", "nd", ["cc by nc nd(?: [1-4] 0)?", "creative commons attribution non ?commercial no ?derivati?v?e?s"]),
    ("cc-by-nc-sa", "sa", ["cc by nc sa(?: [1-4] 0)?", "creative commons attribution non ?commercial share ?alike"]),
    ("cc-by-nc", "nc", ["cc by nc(?: [1-4] 0)?"]),
    ("cc-by-nc", "commercial", ["creative commons attribution non ?commercial"]),
    ("cc-by-nd", "nd", ["cc by nd(?: [1-4] 0)?"]),
    ("cc-by-sa", "sa", ["cc by sa(?: [1-4] 0)?", "creative commons attribution share ?alike"]),
    ("cc-by", "c", ["cc by(?: [1-4] 0)?", "creative commons attribution"]),
    ("unlicense", "unlicense", ["unlicense"]),
    ("zlib", "zlib", ["zlib", "zlib libpng"]),
    ("boost", "b", ["bsl 1 0", "boost software"]),
    ("artistic-2", "artistic", ["artistic 2 0", "artistic license (?:version |v)?2(?: 0)?"]),
    ("artistic", "artistic", ["artistic", "perl artistic"]),
    ("wtfpl", "wtfpl", ["wtfpl"]),
    ("ofl", "o", ["ofl 1 1", "sil open font"]),
    ("psf", "p", ["psf 2 0", "python software foundation"]),
    ("odbl", "o", ["odbl 1 0", "open database"]),
    ("postgresql", "postgresql", ["postgresql"]),
    ("eupl", "e", ["eupl 1 [012]", "european union public"]),
]
#: How a licence is named: the words around its name, a word they hold, priority and confidence.
MENTIONS = [
    ("spdx license identifier {}", "spdx", 5, 1.0),
    ("(?:licensed|released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?{}(?: licen[cs]e)?", "under", 4, 0.95),
    ("licen[cs]e {}(?: licen[cs]e)?", "licen", 3, 0.8),
    ("subject to (?:the )?(?:terms of (?:the )?)?{}(?: licen[cs]e)?", "subject", 4, 0.9),
    ("under (?:the )?{}(?: licen[cs]e)", "under", 3, 0.85),
    ("{} licen[cs]ed?", "licen", 2, 0.7),
]
GRANTED = "permission is hereby granted free of charge"
COPY = f"{GRANTED} to any person obtaining a copy of"
USE = "permission to use copy modify and (?:or )?distribute this software"
FORMS = "redistribution and use in source and binary forms"
#: The words of a BSD-like text after its first sentence, up to the next such text or a clause on advertising.
CLAUSES = rf"(?:(?! {FORMS}| all advertising materials) \S+){{0,250}}?"
#: Sentences that tell a licence text or notice: licence, keyword, words, priority and confidence.
#: A longer text that begins like another has the higher priority.
TEXTS = [
    ("mit", "hereby granted", GRANTED, 5, 0.8),
    ("mit", "hereby granted", rf"{COPY} this software and associated documentation files", 6, 1.0),
    ("mit-0", "hereby granted", rf"{COPY} this software and associated documentation files(?: \S+){{30,50}}? is furnished to do so the software is provided", 7, 1.0),
    ("boost", "hereby granted", f"{GRANTED} to any person or organization obtaining a copy of the software", 6, 1.0),
    ("ofl", "hereby granted", f"{COPY} the font software", 6, 1.0),
    ("unicode", "hereby granted", f"{COPY} (?:the unicode )?data files", 6, 1.0),
    ("isc", "hereby granted", f"{USE} for any purpose with or without fee is hereby granted", 6, 1.0),
    ("0bsd", "hereby granted", f"{USE} for any purpose with or without fee is hereby granted the software is provided", 7, 1.0),
    ("postgresql", "hereby granted", f"{USE} and its documentation for any purpose without fee and without a written agreement is hereby granted", 6, 1.0),
    ("hpnd", "hereby granted", f"{USE} and its documentation for any purpose (?:and )?(?:with or )?(?:without fee )?is hereby granted", 6, 0.9),
    ("bsd", FORMS, FORMS, 5, 0.9),
    ("bsd-2-clause", FORMS, f"{FORMS}{CLAUSES} provided with the distribution this software is provided", 6, 1.0),
    ("bsd-3-clause", FORMS, rf"{FORMS}{CLAUSES} (?:neither the names? of|names?(?: \S+){{1,12}}? may not be used to endorse)", 6, 1.0),
    ("bsd-4-clause", FORMS, f"{FORMS}{CLAUSES} all advertising materials mentioning features", 6, 1.0),
    ("apache-1", FORMS, f"{FORMS}{CLAUSES} the end user documentation included with the redistribution", 7, 1.0),
    ("apache-2", "each contributor hereby grants", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable", 6, 1.0),
    ("mpl-2", "mozilla public", "(?:subject to the terms of the )?mozilla public license v 2 0", 6, 1.0),
    ("epl-2", "eclipse public", "(?:(?:available )?under the terms of the )?eclipse public license v 2 0", 6, 1.0),
    ("cddl", "common development and", "common development and distribution license", 6, 1.0),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", 6, 1.0),
    ("cc0", "waived all copyright", "waived all copyright and related or neighboring rights", 6, 1.0),
    ("zlib", "granted to anyone", "permission is granted to anyone to use this software for any purpose including commercial applications", 6, 1.0),
    ("artistic", "intent of this document", "the intent of this document is to state the conditions under which a package may be copied", 6, 1.0),
    ("psf", "psf hereby grants", "psf hereby grants licensee a nonexclusive royalty free world wide license", 6, 1.0),
    ("wtfpl", "what the fuck", "do what the fuck you want to public license", 6, 1.0),
]
#: GNU licences whose notices give the version apart from the name: licence, name and version.
GNU = [
    ("gpl-2", "general", "2"), ("gpl-3", "general", "3"), ("lgpl-2", "(?:lesser|library) general", "2(?: [01])?"),
    ("lgpl-3", "lesser general", "3"), ("agpl-3", "affero general", "3"),
]
#: Such a notice, with the later sentences that name the licence again.
GNU_NOTICE = (
    r"(?:(?:\S+ )?under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?)?"
    r"(?:gnu {0} public licen[cs]e (?:version |v ?)?{1}|version {1} of the gnu {0} public licen[cs]e"
    r"|gnu {0} public licen[cs]e (?:\S+ )?as published by the free software foundation (?:inc )?(?:either )?version {1})"
    r"(?:(?:(?! gnu) \S+){{0,80}} gnu {0} public licen[cs]e for more details(?: you should have received a copy of the gnu {0} public licen[cs]e)?)?")
PHRASE_PRIORITY = 9

LOWER_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


class Rule(NamedTuple):
    label: str
    keywords: tuple[bytes, ...]
    find: re.Pattern[bytes]
    priority: int
    confidence: float


@lru_cache(maxsize=1)
def text_rules() -> list[Rule]:
    """The sentences of licence texts and notices."""
    notices = [(label, "gnu", GNU_NOTICE.format(name, version), 6, 1.0) for label, name, version in GNU]
    return [Rule(label, (keyword.encode(),), re.compile(f" (?:{words})(?= )".encode()), priority, confidence) for label, keyword, words, priority, confidence in TEXTS + notices]


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """Every mention of every name and every sentence; the most telling come first."""
    made = [Rule(label, (keyword.encode(), word.encode()), re.compile(f" {mention.format(f'(?:{name})')}(?= )".encode()), priority, confidence)
            for label, keyword, names in LICENSES for name in names for mention, word, priority, confidence in MENTIONS]
    return sorted(made + text_rules(), key=lambda r: -r.priority)


class Finding(NamedTuple):
    priority: int
    start: int
    end: int
    label: str
    confidence: float


def unsuppressed(found: list[Finding]) -> list[Finding]:
    """The findings that no other one of higher priority, or equal priority and more length, contains."""
    kept: list[Finding] = []
    for priority in sorted({f.priority for f in found}, reverse=True):
        kept.sort(key=lambda f: f.start)
        starts, reach = [f.start for f in kept], np.maximum.accumulate([f.end for f in kept] or [0])
        at_start, furthest = -1, -1
        for f in sorted((f for f in found if f.priority == priority), key=lambda f: (f.start, -f.end, f.label)):
            i = bisect_right(starts, f.start)
            if (i and reach[i - 1] >= f.end) or furthest >= f.end and (at_start, furthest) != (f.start, f.end):
                continue
            kept.append(f)
            if f.end > furthest:
                at_start, furthest = f.start, f.end
    return kept


def scan(text: str | None) -> tuple:
    """Words, places of the fixed phrases with the first and last of them, labels and score of one text."""
    words = (text or "").encode().translate(LOWER_WORDS).split()
    line = b" " + b" ".join(words) + b" "
    found = [Finding(PHRASE_PRIORITY, m.start(), m.end(), label, 1.0)
             for phrase, label in PHRASES.items() if phrase.encode() in line for m in re.finditer(f" {phrase}(?= )".encode(), line)]
    base = sorted(f.start for f in found)
    labels = {f.label for f in found}
    named = b"licen" in line or b" under " in line or b"spdx" in line or b"subject" in line
    there: dict[bytes, bool] = {}
    for rule in rules() if named else text_rules():
        if all(there[k] if k in there else there.setdefault(k, k in line) for k in rule.keywords):
            found += [Finding(rule.priority, m.start(), m.end(), rule.label, rule.confidence) for m in rule.find.finditer(line)]
    left = unsuppressed(found)
    first, last = (line.count(b" ", 0, base[0]), line.count(b" ", 0, base[-1])) if base else (None, None)
    return (len(words), len(base), first, last, ",".join(sorted(labels)), ",".join(sorted(labels | {f.label for f in left})), max((f.confidence for f in left), default=0.0))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row's columns but the text, with what :func:`scan` finds in the whole text.

    New columns: n_words; n_base, first_word and last_word (places of the fixed
    phrases, their first and last start counted in words, null without any);
    base_labels and labels (distinct, sorted, comma-joined); score, the highest
    confidence found (0 without any).  A null text has no words.
    """
    source = sealed(docs)
    body = column(docs, text)
    new = StructType.fromDDL("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")

    def scanned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = frame.drop(columns=body)
            for field, values in zip(new.names, zip(*map(scan, frame[body]), strict=True), strict=True):
                out[field] = pd.array(values, "Int64") if field in ("first_word", "last_word") else list(values)
            yield out

    kept = [f for f in source.schema.fields if f.name != body]
    return opened(source.mapInPandas(scanned, StructType([*kept, *new.fields])), docs, new.names)
