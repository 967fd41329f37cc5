"""Token ids and counts equal those of the tokenizer libraries on whole texts."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
import regex
import sentencepiece
import tokenizers

from streamlens.llm import bpe_codec, piece_codec, token_alignment, token_counts, token_files
from streamlens.llm.pretokens import LETTER, NUMBER, character_classes, pretokens
from tests.llm.rows import ODD_TEXTS, no_documents, odd_documents, plain

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pretokens_equal_the_pattern():
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(list("a's tremvldl'' \n\t1½²é!?_  日"), rng.integers(0, 30))) for _ in range(5000)]
    for keep, pattern in ((True, bpe_codec.PATTERN), (False, r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")):
        found = pretokens(texts, keep)
        for i, text in enumerate(texts):
            assert [found.words[c] for c in found.codes[found.starts[i] : found.starts[i + 1]]] == regex.findall(pattern, text)


def test_bpe_round_trip(spark):
    ranks = bpe_codec.read_ranks(RANKS)
    own, expected = bpe_codec.encoding(ranks), []
    for doc_id, text in ODD_TEXTS:
        ids = own.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    got = bpe_codec.round_trip(odd_documents(spark), ranks)
    assert plain(got, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(map(str, expected))
    assert bpe_codec.encode(odd_documents(spark), ranks).columns == ["doc_id", "word", "block", "n_tokens", "token_ids"]
    assert bpe_codec.round_trip(no_documents(spark), ranks).count() == 0


@pytest.mark.parametrize("block", [40, 3000])
def test_blocks_do_not_depend_on_batches(spark, monkeypatch, tmp_path, block):
    """The two reads of the documents differ in their columns, and so in how many rows a batch holds."""
    texts = [f"word{i % 37} and {'x' * (i % 90)} end" for i in range(400)]
    spark.createDataFrame([(i, t, "wide " * 200) for i, t in enumerate(texts)], "doc_id long, text string, other string").coalesce(1).write.parquet(f"{tmp_path}/docs")
    monkeypatch.setattr(bpe_codec, "BLOCK_CHARS", block)
    monkeypatch.setattr("streamlens.llm.rows.small_batches", lambda spark: spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "9000"))
    ranks = bpe_codec.read_ranks(RANKS)
    got = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in bpe_codec.encode(spark.read.parquet(f"{tmp_path}/docs"), ranks).collect()}
    assert [got[i] for i in range(len(texts))] == bpe_codec.encoding(ranks).encode_ordinary_batch(texts)


def test_encoding_moves_no_documents(spark):
    docs = odd_documents(spark)
    plan = bpe_codec.round_trip(docs, bpe_codec.read_ranks(RANKS))._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "Exchange" not in plan


def test_token_counts(spark):
    own = tokenizers.Tokenizer.from_file(WORDS)
    expected = [(i, len((t or "").encode()), n := len(own.encode(t or "", add_special_tokens=False).ids), n > 2048) for i, t in ODD_TEXTS]
    got = token_counts.length_report(odd_documents(spark), WORDS)
    assert plain(got, "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(map(str, expected))
    assert token_counts.count_tokens(no_documents(spark), WORDS).count() == 0


@pytest.mark.parametrize("n", [0, 1, 5, 4001])
def test_coded_ranks_come_back(n):
    ranks = np.random.default_rng(n).integers(0, 2 ** np.random.default_rng(n).integers(1, 32, n), n).astype(np.uint32)
    assert np.array_equal(token_files.decoded(*token_files.coded(ranks), n), ranks)


def test_word_ids_are_the_same_from_memory(monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_WORDS", 3)
    token_files.kept_words.cache_clear()
    with open(BYTES, encoding="utf-8") as file:
        definition = file.read()
    own = tokenizers.Tokenizer.from_str(definition)
    for words in ([" one", "two", "x" * 100, " Größe", "日本"], [], ["日本", " one", " more", "two"]):
        ids, starts = token_files.word_ids(words, definition)
        assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == [own.encode(w, add_special_tokens=False).ids for w in words]
    assert len(token_files.kept_words(definition)) == 3
    token_files.kept_words.cache_clear()


def test_words_are_merged_once_by_a_worker(monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_WORDS", 0)
    token_files.kept_words.cache_clear()
    token_files.text_words.cache_clear()
    with open(BYTES, encoding="utf-8") as file:
        definition = file.read()
    own, merged = token_files.word_ids, []
    monkeypatch.setattr(token_files, "word_ids", lambda words, definition: merged.extend(words) or own(words, definition))
    texts = ["one two  Größe\n", "", "日本 two one\x00\xad½", "one two  Größe\n"]
    expected = [e.ids for e in tokenizers.Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        ids, starts = token_files.text_words(definition).of(texts)
        assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == expected
    assert len(merged) == len(set(merged)) > 5
    token_files.kept_words.cache_clear()
    token_files.text_words.cache_clear()


def test_token_files(spark):
    own, at, expected = tokenizers.Tokenizer.from_file(BYTES), 0, []
    for doc_id, text in sorted({(i, t or "") for i, t in ODD_TEXTS if i not in (1, 2, 3)}, key=lambda x: (x[0] is not None, x[0])):
        ids = [*own.encode(text, add_special_tokens=False).ids, 0]
        expected.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    rows = odd_documents(spark).where("doc_id is null or doc_id not in (1, 2, 3)")
    assert plain(token_files.stored_ids(rows, BYTES), "doc_id", "start", "n_tokens", "ids_crc32") == sorted(map(str, expected))
    assert token_files.stored_ids(no_documents(spark), BYTES).count() == 0


def test_letters_and_numbers_are_those_of_the_libraries(spark):
    """Python's Unicode tables may be older than the libraries'."""
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    own = character_classes()[np.array([ord(c) for c in every])]
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        gaps = tokenizers.pre_tokenizers.Split(tokenizers.Regex(pattern), "removed").pre_tokenize_str(every)
        inside = np.ones(len(every), bool)
        for _, (a, b) in gaps:
            inside[a:b] = False
        assert np.array_equal(inside, own == kind)
    rng = np.random.default_rng(4)
    rare = [chr(c) for c in (0x1C89, 0xA7CB, 0xA7DC, 0x10D40, 0x10D50, 0x105C0, 0x16D40, 0x1CCF0, 0x0378, 0x2FFFF)]
    texts = ["".join(rng.choice(["-", "s", "é", "t", " ", "Σ", "1", *rare], rng.integers(1, 12))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ranks = bpe_codec.read_ranks(RANKS)
    got = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in bpe_codec.encode(docs, ranks).collect()}
    assert [got[i] for i in range(len(texts))] == bpe_codec.encoding(ranks).encode_ordinary_batch(texts)
    words = tokenizers.Tokenizer.from_file(WORDS)
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, WORDS).collect()}
    assert [counts[i] for i in range(len(texts))] == [len(e) for e in words.encode_batch(texts, add_special_tokens=False)]


def test_piece_ids_equal_the_library():
    model = piece_codec.read_model(PIECES)
    own, library = piece_codec.pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng, vocabulary = np.random.default_rng(2), [p.replace("▁", " ") for p in own.ids]
    texts = ["".join(rng.choice(list("aab  ▁ehtn\n.,1é日ꙮ\0"), rng.integers(0, 40))) for _ in range(3000)]
    texts += ["".join(rng.choice(vocabulary, rng.integers(0, 12))) for _ in range(3000)] + [" " * 77 + "the" + " " * 33, "x" * 5000]
    ids, starts = piece_codec.text_ids(texts, model)
    for text, a, b in zip(texts, starts[:-1], starts[1:], strict=True):
        assert ids[a:b].tolist() == library.encode(text)
        assert own.decode(ids[a:b].tolist()) == library.decode(library.encode(text))


def test_piece_round_trip(spark):
    model = piece_codec.read_model(PIECES)
    library, expected = sentencepiece.SentencePieceProcessor(model_proto=model), []
    for doc_id, text in ODD_TEXTS:
        ids = library.encode(text or "")
        expected.append((doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    assert plain(piece_codec.round_trip(odd_documents(spark), model), "*") == sorted(map(str, expected))
    assert piece_codec.encode(odd_documents(spark), model).columns == ["doc_id", "word", "block", "n_tokens", "piece_ids"]
    assert piece_codec.round_trip(no_documents(spark), model).count() == 0


def alignments(rows: list) -> list:
    """What :func:`token_alignment.report` should give, by comparing all byte ranges."""
    first, second = tokenizers.Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    sides = []
    for _, text in rows:
        a = [(i, len(first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())) for i in second.encode(text)] if text else []
        sides.append(([], []) if text and "▁" in text else (a, b))
    links, counts = [], {}
    for a, b in sides:
        ranges = [[(i, e - n, e) for (i, n), e in zip(side, np.cumsum([n for _, n in side]).tolist(), strict=True)] for side in (a, b)]
        own = [(i, j) for i, x, y in ranges[0] for j, s, t in ranges[1] if x < t and s < y]
        shared = sorted({y for _, _, y in ranges[0]} & {t for _, _, t in ranges[1]})
        groups = ["|".join(",".join(str(i) for i, _, y in side if low < y <= high) for side in ranges) for low, high in zip([0, *shared], shared)]
        links.append((own, groups))
        for pair in set(own):
            counts[pair] = counts.get(pair, 0) + 1
    most = {i: max(n for (k, _), n in counts.items() if k == i) for i, _ in counts}
    return [(doc_id, len(a), len(b), len(groups), len(own), sum(counts[p] == most[p[0]] for p in own), sum(counts[p] for p in own),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for (doc_id, _), (a, b), (own, groups) in zip(rows, sides, links, strict=True)]


def test_token_alignment(spark):
    rng = np.random.default_rng(6)
    some = list("aabc  the ing tion.,1é日本ꙮ\n")
    rows = [(i, t if i != 5 else "ab" * 200) for i, t in ODD_TEXTS] + [(100 + i, "".join(rng.choice(some, rng.integers(0, 60)))) for i in range(150)] + [(7, "a ▁b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    with open(BYTES, encoding="utf-8") as file:
        definition = file.read()
    model = piece_codec.read_model(PIECES)
    assert plain(token_alignment.report(docs, definition, model), "*") == sorted(map(str, alignments(rows)))
    assert token_alignment.align(odd_documents(spark), definition, model).select("word", "N_Tokens", "block", "groups").count() == len(ODD_TEXTS)
    assert token_alignment.report(no_documents(spark), definition, model).count() == 0
