"""The corpus pipeline on documents made up for the test: what should go goes, and clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("aeioubdgklmnprst", k=rng.randrange(3, 9))) for _ in range(3000)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    docs = {i: prose(120) + "\n" + prose(60) for i in range(60)}
    line, passage = prose(55), prose(30)
    docs[100], docs[101] = f"{prose(80)}\n{line}\n{prose(80)}", f"{prose(70)}\n{line}\n{prose(90)}"
    docs[102] = line
    docs[110] = docs[5]
    docs[111] = "\n".join(" ".join(["indeed" if i == 30 else w for i, w in enumerate(x.split())]) for x in docs[6].split("\n"))  # no line is the same
    docs[120] = f"{prose(60)} {passage} {prose(60)}"
    docs[130] = "you idiot moron, stupid pathetic idiot"
    docs |= {140: "", 141: None}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 0, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(docs) - set(kept) == {102, 110, 111, 120, 130}
    assert kept[100].text == docs[100]
    assert kept[101].text == docs[101].replace(line + "\n", "")
    assert kept[101].n_chars == len(kept[101].text)
    assert all(kept[i].text == docs[i] and kept[i].n_tokens > 0 for i in range(60))
