"""Text operators against plain Python versions, on every small document and on odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsflow.llm import chat, jobs, notices, packing, quality, tokens, urls, warc

# made up for these tests: texts with odd blanks, control strings, repeats and other scripts
TEXTS = [None, "", " ", "one", "a  b\n\n c\t", "x<|endoftext|> y", "ΣΑΣ İ ǅ ﬁ", "a\x1cb\x00c\x85d", "日本語 ½² 12ab", "don't I'LL",
         "word " * 3000, "a" * 5000, "line one two\nline one two\n\nline one two", "MIT License", "the mit license and the mit license",
         "gnu general publik license", "apache licence 2.0", "cc by cc by", "cc-by", "|" * 80 + " x", "to be to be to be to be", "ß<|im_end|>\\"]


@pytest.fixture(scope="module")
def docs(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    odd = spark.createDataFrame([(10_000_000 + i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (None, "no id")], "doc_id long, text string")
    return spark.read.parquet(path).select("doc_id", "text").unionByName(odd).withColumn("n_words", F.lit("clash")).cache()


def test_word_encoding_equals_the_tokenizers_library(docs):
    name = "word_bpe_49k.json"
    definition = tokens.read_vocabulary(name)
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rows = tokens.decode(tokens.encode(docs, definition).withColumnRenamed("text", "_t"), definition).join(
        docs.select("doc_id", F.col("text").alias("original")), "doc_id").collect()
    assert len(rows) == docs.filter("doc_id is not null").count()
    for r in rows:
        ids = reference.encode(r["original"] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids
        assert r["text"] == reference.decode(ids, skip_special_tokens=False)


def test_packing_keeps_every_token_in_place(docs):
    name = "byte_bpe_50k.json"
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = [r["text"] for r in docs.collect()]
    pieces = packing.token_pieces(docs, tokens.read_vocabulary(name)).cache()
    packed = packing.pack(pieces, order=("doc_id", "piece", "ids")).collect()
    expected = Counter(tuple([*e.ids, 2]) for e in reference.encode_batch([t or "" for t in texts], add_special_tokens=False))
    found, by_doc, null_docs = Counter(), {}, Counter()
    for r in packed:
        assert r["length"] == len(r["ids"]) // 4 and r["length"] <= 1024
        if r["doc_id"] is None:
            null_docs[bytes(r["ids"])] += 1
        else:
            by_doc.setdefault(r["doc_id"], []).append(r)
    for parts in by_doc.values():
        parts.sort(key=lambda r: r["piece"])
        assert [p["start"] for p in parts] == [sum(q["length"] for q in parts[:i]) for i in range(len(parts))]
        assert all(p["length"] == 1024 for p in parts[1:])
        whole = b"".join(p["ids"] for p in parts)
        found[tuple(int.from_bytes(whole[i:i + 4], "little") for i in range(0, len(whole), 4))] += 1
    for raw, n in null_docs.items():
        found[tuple(int.from_bytes(raw[i:i + 4], "little") for i in range(0, len(raw), 4))] += n
    assert found == expected
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(r["length"] for r in packed)
    assert len(by_sequence) <= 1.08 * total / 1024 + 2
    assert packing.sequences(packing.pack(pieces)).agg(F.sum("n_tokens")).first()[0] == total


def test_packing_nothing(spark, docs):
    pieces = packing.token_pieces(docs.limit(0), tokens.read_vocabulary("byte_bpe_50k.json"))
    assert packing.pack(pieces).count() == 0


def test_plan_for_many_copies_of_a_length():
    runs = packing.plan({700: 1_000_000, 300: 1_000_000, 24: 999_999, 1: 5}, 1024)
    assert sum(r.count for r in runs) == 1_000_000
    assert sum(r.count * r.used for r in runs) == 1_000_000_000 + 24 * 999_999 + 5


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def measures(text):
    words, text = words_of(text), text or ""
    lines = [x for x in text.split("\n") if words_of(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_measures(docs):
    rows = quality.measure(docs.withColumn("original", F.col("text"))).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert tuple(r[c] for c in quality.MEASURES) == measures(r["original"]), (r["original"] or "")[:80]


def test_binomial_tail_is_exact(spark):
    from math import comb
    cases = [(0, 10), (0, 400), (3, 400), (19, 1000), (40, 1000), (0, 0), (7, 5000)]
    for p in (0.02, 0.3):
        df = spark.createDataFrame(cases, "k long, n long").withColumn("p", quality.binomial_tail(F.col("k"), F.col("n"), p))
        for r in df.collect():
            exact = sum(comb(r["n"], i) * p**i * (1 - p) ** (r["n"] - i) for i in range(r["k"] + 1)) if r["k"] < r["n"] * p else 1
            assert r["p"] == pytest.approx(exact, rel=1e-9)


def test_cutoffs_need_enough_labels_and_lose_few_good_documents(spark):
    rows = [("en", i % 10 > 0, 1.8 if i % 10 == 0 else 0.12 if i % 50 == 1 else 0.0, 0.0, 0.0) for i in range(6000)]
    rows += [("de", i % 10 > 0, 1.8 if i % 10 == 0 else 0.0, 0.0, 0.0) for i in range(60)]
    chosen = quality.choose_cutoffs(spark.createDataFrame(rows, "stratum string, good boolean, symbols_per_word double, repeated_lines double, repeated_words double")).collect()
    assert [(r["stratum"], r["rule"], r["good"], r["bad"]) for r in chosen] == [("en", "symbols_per_word", 0, 600)]


def test_notices(docs):
    rows = notices.find_notices(docs.withColumn("original", F.col("text"))).collect()
    for r in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), r["original"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        assert r["n_words"] == len(words)
        exact = sorted((i, label) for phrase, label in notices.LICENCES.items() for i in range(len(words))
                       if words[i:i + len(phrase.split())] == phrase.split())
        assert sorted((n["word"], n["label"]) for n in r["notices"] if n["edits"] == 0) == exact
        for n in r["notices"]:
            assert r["original"][n["start"]:n["end"]] == n["text"]
    near = {r["original"]: {(n["label"], n["edits"]) for n in r["notices"]} for r in rows}
    assert near["gnu general publik license"] == {("gpl", 1)}
    assert near["apache licence 2.0"] == {("apache", 1)}


def test_archives_round_trip(spark, scratch):
    # made up for this test: payloads that hold record marks, repeats, nulls and other scripts
    html = ["<p>a</p>", "<p>a</p>", None, "", "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", "é" * 9, "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_pages(pages, f"{scratch}/archives")
    rows = warc.assemble_captures(warc.read_records(spark, f"{scratch}/archives")).collect()
    found = {int(r["metadata"]["fields"]["page-id"]): r for r in rows}
    assert sorted(found) == list(range(len(html)))
    for i, h in enumerate(html):
        last = max(j for j, x in enumerate(html) if (x or "") == (h or ""))
        r, payload = found[i], (h or "").encode()
        assert r["response"]["payload_bytes"] == len(payload) and r["request"]["target_uri"] == f"http://h.example/{i}"
        assert r["response"]["payload_digest"] == __import__("base64").b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["response"]["record_type"], r["revisited_page"]) == (("response", None) if i == last else ("revisit", str(last)))
        assert r["response"]["payload"] == (payload if i == last else None)


def test_url_rules_and_list(spark):
    rows = [("http://A.Example.org/es/1?x", "example.org/es/", "block"), ("https://example.org/en/12", "example.org/en/1", "block"),
            ("https://example.org/en/2", "org/", "allow"), ("http://notorg", None, "allow"), ("http://x.com/fr/", "com/fr/", "allow"),
            (None, None, "allow"), ("no scheme", None, "allow"), ("https://www.bad.net/a/?utm_source=f#t", None, "block"), ("http://bad.net/b", None, "allow"),
            ("http://x.com/de/9", "com/de/", "block"), ("http://org", None, "allow")]
    pages = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "page_id long, url string").withColumn("rule", F.lit(1))
    listed = spark.createDataFrame([("http://bad.net/a",), ("http://bad.net/a",), (None,)], "url string")
    out = {r["page_id"]: (r["rule"], r["verdict"]) for r in urls.judge_urls(pages, listed).collect()}
    assert out == {i: r[1:] for i, r in enumerate(rows)}
    assert {r["verdict"] for r in urls.judge_urls(pages, listed.limit(0)).filter("rule is null").collect()} == {"allow"}


def test_chat_turns_are_read_back(spark):
    # made up for this test: turns that hold the template's own marks, repeated and null turns
    turns = [(1, 0, "user", t) for t in ("<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>")] + [
        (1, 1, "assistant", "<|im_end|>"), (1, 2, None, None), (1, 3, "assistant", "b\n"), (None, 0, "assistant", "x"), (2, 0, "user", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(df)
    rows = {r["conv_id"]: r for r in chat.digest_conversations(formatted).collect()}
    ordered = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == 1)
    assert rows[1]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in ordered).encode()).hexdigest()
    assert rows[1]["loss_sha256"] == hashlib.sha256(b"<|im_end|>b\n").hexdigest() and rows[1]["loss_chars"] == 12
    assert (rows[None]["n_turns"], rows[2]["loss_chars"]) == (1, 0)


def test_templates_that_rewrite_history_are_found():
    def last_only(turns):  # hides the text of all but the last turn
        return "".join(f"[{t['role']}]{t['text'] if t is turns[-1] else '...'}" for t in turns)

    turns = [{"role": "user", "text": "hello"}, {"role": "assistant", "text": "yes"}]
    assert chat.locate(last_only, turns)[2]
    formatted, spans, rewrites = chat.locate(chat.marked_turns, turns)
    assert not rewrites and [formatted[a:b] for _, _, a, b in spans] == ["hello", "yes"]


def test_jobs_on_small_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    n = spark.read.parquet(f"{tables}/documents.parquet").count()
    for job in (jobs.find_licences, jobs.encode_documents, jobs.judge_documents):
        assert job(spark, tables).count() == n
    packed = jobs.pack_documents(spark, tables)
    assert packed.select("doc_id").distinct().count() == n
    first = packed.filter("piece = 0 and length < 1024").first()
    text = spark.read.parquet(f"{tables}/documents.parquet").filter(F.col("doc_id") == first["doc_id"]).first()["text"]
    ids = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    raw = b"".join(i.to_bytes(4, "little") for i in [*ids, 2][:first["length"]])
    assert first["ids_crc32"] == zlib.crc32(raw)
    assert jobs.archive_pages(spark, tables).count() == spark.read.parquet(f"{tables}/pages.parquet").count()
