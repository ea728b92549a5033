"""Alignment of two tokenizers against a token-by-token version on both libraries' own encodings."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsflow.llm import align
from newsflow.llm.tokens import byte_characters, read_vocabulary

# made up for this test: control strings, odd blanks, other scripts and a text that one side alters
TEXTS = [None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "one\ntwo three\n\n four\t\tfive ", "x<|endoftext|> y </s><s> <0x41> z", "日本語 ½² 12ab é",
         "tok▁en here", "a\x00b c\x1cd", "don't I'LL; (x) {\r\n y", "word " * 3000, "a" * 3000, " " * 50 + "x", "ok 🙂 🙂🙂", "the the the"]


def expected(rows):
    """Per text n_a, n_b, n_groups, n_links, n_best, count_sum and the digest of its groups; overlaps by all pairs."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    back = {c: b for b, c in byte_characters().items()}
    found, links = {}, Counter()
    for i, text in rows:
        a, b = a_side.encode(" " + text, add_special_tokens=False).ids if text else [], b_side.encode(text) if text else []
        a_bytes = [bytes(back[c] for c in a_side.id_to_token(x)) for x in a]
        b_bytes = [bytes([int(b_side.id_to_piece(x)[3:5], 16)]) if b_side.is_byte(x) else b_side.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found[i] = ([], [], [])
            continue
        a_ends, b_ends = ([sum(map(len, x[:k + 1])) for k in range(len(x))] if len(x) < 500 else running(x) for x in (a_bytes, b_bytes))
        groups, p, q = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            r, s = a_ends.index(end, p) + 1, b_ends.index(end, q) + 1
            groups.append((a[p:r], b[q:s]))
            p, q = r, s
        found[i] = (a, b, groups)
        links.update((g[-1], h[-1]) for g, h in groups)
    most = {}
    for (_, b), n in links.items():
        most[b] = max(most.get(b, 0), n)
    out = {}
    for i, (a, b, groups) in found.items():
        pairs = [(g[-1], h[-1]) for g, h in groups]
        text = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        out[i] = (len(a), len(b), len(groups), len(pairs), sum(links[p] == most[p[1]] for p in pairs), sum(links[p] for p in pairs),
                  hashlib.sha256(text.encode()).hexdigest() if a else "")
    return out


def running(parts):
    total, out = 0, []
    for p in parts:
        total += len(p)
        out.append(total)
    return out


@pytest.fixture(scope="module")
def docs(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    odd = spark.createDataFrame([(10_000_000 + i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    return spark.read.parquet(path).select("doc_id", "text").unionByName(odd).withColumn("n_a", F.lit("clash")).repartition(3).cache()


@pytest.mark.parametrize("known", [align.KNOWN, 300])
def test_statistics_equal_those_of_single_tokens(docs, known, monkeypatch):
    monkeypatch.setattr(align, "KNOWN", known)
    found = {r["doc_id"]: tuple(r)[1:] for r in align.alignment_statistics(docs).collect()}
    assert found == expected([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_slices_of_long_texts_give_the_same_groups(monkeypatch):
    both = align.aligner(read_vocabulary("byte_bpe_50k.json"), align.read_model("piece_bpe_32k.model"))
    text = "some words, and  more\nof them; again and again " * 40
    whole = list(both.slices([text, "b", text]))
    monkeypatch.setattr(align, "SLICE", 100)
    parts = list(both.slices([text, "b", text]))
    assert len(whole) == 1 and len(parts) > 20
    for name in ("a_ids", "b_ids"):
        assert [*getattr(whole[0], name)] == [i for p in parts for i in getattr(p, name)]
    assert whole[0].joint.shape[1] == sum(p.joint.shape[1] for p in parts)


def test_overlaps_are_all_pairs_that_share_bytes(spark):
    definition, model = read_vocabulary("byte_bpe_50k.json"), align.read_model("piece_bpe_32k.model")
    both = align.aligner(definition, model)
    rows = [(1, "Donaudampfschiff, unübersetzbar 🙂!"), (1, "Donaudampfschiff, unübersetzbar 🙂!"), (None, "x"), (2, None), (3, "tok▁en")]
    found = align.align_tokens(spark.createDataFrame(rows, "doc_id int, text string"), definition, model).collect()
    assert sorted(len(r["a_ids"]) > 0 for r in found) == [False, False, True, True, True]
    for r in found:
        a, b = running([[0] * both.a_size[i] for i in r["a_ids"]]), running([[0] * both.b_size[i] for i in r["b_ids"]])
        meet = {(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if min(x, y) > max(a[i - 1] if i else 0, b[j - 1] if j else 0)}
        assert [(p["a"], p["b"]) for p in r["overlaps"]] == sorted(meet)
        assert [(p["a"], p["b"]) for p in r["groups"]] == [(i, b.index(x)) for i, x in enumerate(a) if x in b]


def test_empty_table(spark):
    assert align.alignment_statistics(spark.createDataFrame([], "doc_id long, text string")).count() == 0
