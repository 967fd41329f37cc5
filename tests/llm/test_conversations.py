"""Repairs of conversations equal those of a brute-force search.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from streamlens.llm import conversation_repair
from tests.llm.rows import plain

AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns: list) -> tuple:
    """Faults, cost, audit and repaired turns by trying every edit everywhere."""
    seen, faults = set(), []
    for role, text in turns:
        mark = text.rstrip(" \t\n\r\v\f")[-1:]
        faults.append("blank" if not mark else "duplicate" if (role, text) in seen else "" if mark in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def best(i: int, last: str, inserts: int) -> tuple:
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        for initial, role in (("u", "user"), ("a", "assistant")):
            if (last, initial) in AFTER and inserts:
                cost, audit, rest = best(i, initial, inserts - 1)
                found.append((cost + 5, "I" + audit, ((role, ""), *rest)))
            if i < len(turns) and (last, initial) in AFTER and faults[i] in ("", "truncated"):
                cost, audit, rest = best(i + 1, initial, 2)
                found.append((cost + 1 + 5 * (faults[i] != ""), "R" + audit, ((role, turns[i][1]), *rest)))
        if i < len(turns):
            cost, audit, rest = best(i + 1, last, 2)
            found.append((cost + 2, "D" + audit, rest))
            if (last, turns[i][0][:1]) in AFTER and faults[i] in ("", "truncated"):
                cost, audit, rest = best(i + 1, turns[i][0][0], 2)
                found.append((cost + 5 * (faults[i] != ""), "K" + audit, (turns[i], *rest)))
        return min(found, default=(1 << 40, "", ()))

    return faults, *best(0, "", 2)


@pytest.mark.parametrize("batch", [10_000, 3])
def test_cheapest_repairs(spark, batch):
    """In small batches conversations are cut, and their pieces must still add up."""
    rng, rows, expected = random.Random(3), [], []
    roles = ["system", "user", "assistant", "user", "assistant", None, "tool"]
    texts = ["Yes.", "no", "Why?  ", " \n", "", None, "ok!", "a . b", "c?", "d.", "e.", "f.", "g!"]
    for conv in range(120):
        own = [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.choice([1, 2, 4, 7, 12]))]
        if conv == 7:
            own = [(i, roles[1 + i % 2], f"{i}.") for i in range(60)]
        rows += [(conv, *x) for x in own]
        own = sorted(((t, r or " ", " " if x is None else x) for t, r, x in own), key=lambda x: (x[0] is not None, *x) if x[0] is not None else (False, -1, *x[1:]))
        faults, cost, audit, repaired = cheapest([x[1:] for x in own])
        known = [t for t, _, _ in own if t is not None]
        illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        expected.append((conv, max(known) - min(known) + 1 - len(set(known)) if known else 0, *(faults.count(x) for x in ("blank", "duplicate", "truncated")),
                         illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest()))
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        assert plain(conversation_repair.report(frame), "*") == sorted(map(str, expected))
        assert conversation_repair.report(frame.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
