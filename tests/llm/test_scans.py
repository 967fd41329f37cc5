"""Licences, benchmark passages, toxicity and shards on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np

from streamlens.llm import decontamination, license_scan, sharding, toxicity
from tests.llm.rows import ODD_TEXTS, no_documents, odd_documents, plain, words

LETTERS = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_licenses(spark):
    assert license_scan.scan("Released under the MIT License. Apache License, Version 2.0; CC BY-NC 4.0")[1:6] == (3, 1, 10, "apache-2,cc-by-nc,mit", "apache-2,cc-by-nc,mit")
    assert license_scan.scan("SPDX-License-Identifier: GPL-3.0-or-later")[4:6] == ("", "gpl-3")
    assert license_scan.scan(None) == (0, 0, None, None, "", "", 0.0)
    assert license_scan.scan_licenses(odd_documents(spark)).count() == len(ODD_TEXTS)
    assert license_scan.scan_licenses(no_documents(spark)).count() == 0


#: Excerpts of licence texts and notices, and the licences that they tell.
EXCERPTS = [
    ("Permission is hereby granted, free of charge, to any person", "mit"),
    ("# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files (the “Software”), to deal", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the "
     "Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
     "and to permit persons to whom the Software is furnished to do so.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\"", "mit-0"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software", "boost"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software", "ofl"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that", "isc"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\nTHE SOFTWARE IS PROVIDED", "0bsd"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("Redistribution and use in source and binary forms are permitted: 2. Redistributions in binary form must reproduce the notice in the materials provided with the "
     "distribution.\n\nTHIS SOFTWARE IS PROVIDED BY", "bsd-2-clause"),
    (" * Redistribution and use in source and binary forms are permitted:\n * 3. Neither the name of the holder nor the names of its contributors", "bsd-3-clause"),
    ("Redistribution and use in source and binary forms are permitted: 3. All advertising materials mentioning features or use of this software must display this. "
     "4. Neither the name of the holder", "bsd-4-clause"),
    ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the "
     "License, or (at your option) any later version.\n\nThis program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY. See the GNU General Public "
     "License for more details.\n\nYou should have received a copy of the GNU General Public License along with this program.", "gpl-3"),
    ("distributed under the terms of the GNU General Public License version 2 as published by the Free Software Foundation", "gpl-2"),
    ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License", "lgpl-2"),
    ("GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License", "agpl-3"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2"),
    ("made available under the terms of the Eclipse Public License v. 2.0 which is available at", "epl-2"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("Permission is granted to anyone to use this software for any purpose, including commercial applications", "zlib"),
    ("Permission was granted to use the hall; the redistribution of seats is free of charge", ""),
]


def test_licence_texts_without_a_name():
    assert [license_scan.scan(text)[5] for text, _ in EXCERPTS] == [label for _, label in EXCERPTS]
    assert {license_scan.scan(text)[4] for text, _ in EXCERPTS} == {""}


def passages(docs: list, items: list) -> list:
    windows: dict = {}
    for item, text in items:
        own = words(text, LETTERS)
        for s in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[s : s + 10]), set()).add(item)
    out = []
    for key, text in docs:
        own, hit, found = words(text, LETTERS), set(), set()
        for size in {len(w) for w in windows}:
            for s in range(len(own) - size + 1):
                if same := windows.get(tuple(own[s : s + size])):
                    hit.update(range(s, s + size))
                    found |= same
        out.append((key, len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit)))
    return out


def test_benchmark_passages(spark):
    rng = random.Random(3)
    docs = [(rng.choice([None, 1, i]), " ".join(rng.choices("a b c d E".split(), k=rng.randrange(90)))) for i in range(200)] + ODD_TEXTS
    items = [(i, " ".join(rng.choices("a b c d e".split(), k=rng.choice([0, 2, 4, 9, 10, 14])))) for i in range(40)] + [(40, None), (41, docs[5][1])]
    got = decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert plain(got, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(map(str, passages(docs, items)))


def test_toxicity_learns_inflected_words(spark):
    rng = random.Random(1)
    filler = ["".join(rng.choices("aeioumnrst", k=rng.randrange(3, 9))) for _ in range(500)]
    docs, labels = [], []
    for i in range(1500):
        own, toxic = rng.choices(filler, k=60), int(i % 8 == 0)
        if toxic:
            own[rng.randrange(60)] = rng.choice(["idiot", "1d1ot", "zworg" + rng.choice(["en", "ish", "um", "a"])])
        docs.append((i, " ".join(own)))
        labels.append((i, toxic))
    scored = toxicity.label_documents(spark.createDataFrame(docs + ODD_TEXTS[:3], "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    held = {r.doc_id: r.predicted for r in scored.where("held_out").collect()}
    assert np.mean([held[i] == t for i, t in labels if i in held]) > 0.98
    empty = toxicity.learn(no_documents(spark), spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.toxicity >= 0.5 for r in toxicity.score_toxicity(spark.createDataFrame([(1, "You IDIOT"), (2, "put it in the trash can"), (3, None)], "doc_id long, text string"), empty).orderBy("doc_id").collect()] == [True, False, False]


def test_signs_and_digits_for_letters():
    texts = {"1d1ot": "idiot", "$tup1d!!!": "stupid!!!", "route 66": "route 66", "b2b abc1 x": "b2b abc1 x", "!!!": "!!!", "(a$$hole)": "(asshole)"}
    assert {t: toxicity.fold(t) for t in texts} == texts
    started = time.monotonic()
    for long in ("!" * 1_000_000, "a!" * 500_000, "1" * 1_000_000, "x" * 1_000_000 + "1", "@ " * 500_000):
        toxicity.fold(long)
    assert time.monotonic() - started < 10  # a pattern that tries every start against every end takes hours


def test_shards_have_near_equal_bytes(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, "x" * rng.randrange(2000)) for i in range(3000)] + ODD_TEXTS[:5], "doc_id long, text string")
    rows = sharding.shard_documents(docs).toPandas()
    loads = rows.groupby("shard")["size"].sum()
    assert len(loads) == 8 and loads.max() - loads.min() < 0.01 * loads.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert sharding.shard_documents(no_documents(spark)).count() == 0


def test_rebalancing_moves_few_slots():
    sizes = np.full(sharding.SLOTS, 100)
    before = np.arange(sharding.SLOTS) % 8
    sizes[before == 3] += 1
    after = sharding.edited(before, sizes, 8)
    assert (before != after).sum() < 20
