"""Corpus operations against brute-force versions on small tables with odd rows.

All texts are made up for the tests, the credentials among them too.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import bpe_automaton, length_buckets, near_duplicates, quality_ledger, repeated_passages
from tidemark.llm import secret_scan, token_shards, top_products, warc
from tidemark.llm.wavelet import WaveletMatrix

SCHEMA = "doc_id long, text string, n_words string, bucket string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeéñ漢", k=rng.randint(1, 7))) for _ in range(words)]


def rows() -> list[tuple[int | None, str | None]]:
    long = prose(1, 300)
    near = [*long[:150], "changed", *long[151:]]
    passage = prose(2, 60)
    return [
        (5, " ".join(long)),
        (3, " ".join(long)),
        (9, "\n".join(near)),
        (4, None),
        (6, ""),
        (7, " \t\n "),
        (10, " ".join(prose(3, 80) + passage + prose(4, 30))),
        (11, " ".join(passage + prose(5, 40)) + "\n"),
        (12, "echo " * 100),
        (13, "one two"),
        (14, "one  two"),
        (15, "don't stop  now <|endoftext|>  12,5 \U0001f600"),
        (16, "x" * 20_000),
        (None, " ".join(long)),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "other", "other") for i, t in rows()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def test_repeated_passages(spark, docs):
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeated_passages.remove_repeats(docs).collect()}
    seen = set()
    for doc_id, text in sorted((r for r in rows() if r[0] is not None), key=lambda r: r[0]):
        words, cut = WORD.findall(text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                cut.update(range(at, at + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in cut)
        assert got[doc_id] == (kept, len(words), len(cut))
    assert got[None][2] == 0
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_texts_sharing_less_than_a_window_lose_nothing(spark):
    shared = prose(40, 19)
    texts = [" ".join(["first", *shared, "one"]), " ".join(["second", *shared, "two"])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in repeated_passages.remove_repeats(table).collect()}
    assert got == {i: (t, 0) for i, t in enumerate(texts)}


def test_near_duplicates(spark, docs, tmp_path):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs, str(tmp_path / "a")).collect()}
    expected = {i: i for i, _ in rows()} | {5: 3, 9: 3, 14: 13}
    assert got == expected
    assert near_duplicates.near_duplicates(docs.limit(0), str(tmp_path / "b")).count() == 0


def test_edited_copies_are_found(spark, tmp_path):
    """Recall against exact comparison of all pairs; texts are copies with ever more words changed."""
    rng, texts = random.Random(11), {}
    for k in range(60):
        words = prose(500 + k, 150)
        texts[2 * k] = list(words)
        for at in rng.sample(range(150), k % 12):
            words[at] = "changed"
        texts[2 * k + 1] = words
    grams = lambda words: Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    alike = lambda a, b: 2 * (grams(a) & grams(b)).total() / (grams(a).total() + grams(b).total())
    expected = {k for k in range(0, 120, 2) if alike(texts[k], texts[k + 1]) >= 0.8}
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    got = {r.class_id for r in near_duplicates.near_duplicates(table, str(tmp_path / "e")).where("doc_id != class_id").collect()}
    assert 20 < len(expected) < 55
    assert got <= expected and len(got) >= 0.95 * len(expected)


def test_chains_of_near_duplicates_are_one_class(spark, tmp_path, monkeypatch):
    """Each text is close to the next but not to the first; buckets span several blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    words = prose(6, 400)
    order = random.Random(7).sample(range(20), 20)
    chain = [(i, " ".join(words[10 * k : 10 * k + 200]), "", "") for k, i in enumerate(order)]
    table = spark.createDataFrame([*chain, (99, " ".join(prose(8, 200)), "", "")], SCHEMA)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(table, str(tmp_path / "c")).collect()}
    assert got == {i: 0 for i in range(20)} | {99: 99}


def test_signatures_estimate_weighted_overlap():
    rng = np.random.default_rng(3)
    a = rng.integers(1, 40, 300)
    b = np.maximum(1, a + rng.integers(-9, 10, 300))
    keys = np.tile(near_duplicates.mix(np.arange(300, dtype=np.uint64)), 2)
    signature = near_duplicates.signatures(np.repeat([0, 1], 300), keys, np.concatenate((a, b)), 2, 4096)
    assert abs((signature[0] == signature[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_token_shards(spark, docs, tokenizer, tokenizer_file, tmp_path):
    manifest = token_shards.write_token_shards(docs, str(tmp_path / "s"), tokenizer_file, shard_tokens=500)
    got = sorted((tuple(r) for r in token_shards.read_token_documents(spark, manifest).collect()), key=lambda r: r[1])
    start, expected = 0, []
    for doc_id, text in sorted(rows(), key=lambda r: (r[0] is not None, r[0])):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == expected


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(0).zipf(1.3, 5000) % 700
    matrix, extra = WaveletMatrix.from_bytes(b"".join(WaveletMatrix.build(ids).to_bytes(b"more")))
    assert extra == b"more" and (matrix.to_array() == ids).all()
    assert (matrix.access(np.arange(5000)) == ids).all()
    for token in (0, 1, 699, 9999):
        assert (matrix.locate(token) == np.flatnonzero(ids == token)).all()
        assert matrix.count(token, 777) == (ids[:777] == token).sum()
    assert len(WaveletMatrix.build(ids[:0]).to_array()) == 0


def test_automaton_round_trip(docs, tokenizer, tokenizer_file):
    encoded = bpe_automaton.encode_documents(docs, tokenizer_file)
    got = {r.doc_id: (list(r.ids), r.text) for r in bpe_automaton.decode_documents(encoded, tokenizer_file).collect()}
    for doc_id, text in rows():
        assert got[doc_id] == (tokenizer.encode(text or "", add_special_tokens=False).ids, text or "")


def test_quality_ledger(docs):
    got = {r.doc_id: r for r in quality_ledger.measure(docs).collect()}
    for doc_id, text in rows():
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    ledger = quality_ledger.measure(docs)
    cut = {r.rule: (r.rejected, r.rejected_alone) for r in quality_ledger.ablations(ledger, quality_ledger.BASE_POLICY).collect()}
    assert cut == {"few_words": (7, 7), "repeated_words": (1, 1)}
    assert quality_ledger.apply_policy(ledger, quality_ledger.CORPUS_POLICY).where("kept").count() == 6


def test_secrets_are_linked_and_redacted(spark):
    key = "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dE3fG5hJ7k"  # made up
    texts = [
        (1, f"é id AKIA{'A1' * 8} then {key} end"),
        (2, f"a lone {key} end"),
        (3, f"id AKIA{'A1' * 8} {'word ' * 200}{key}"),
        (4, 'token="abcdef0123456789abcdef0123" api_key: xyz'),
        (4, 'token="abcdef0123456789abcdef0123" api_key: xyz'),
        (None, None),
    ]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = secret_scan.scan_secrets(table)
    got = sorted((r[0] or 0, r[1]) for r in found.select("doc_id", secret_scan.spans_text(found["spans"])).collect())
    both = "assign:0:33,hex:7:33"
    assert got == [(0, ""), (1, "access:5:25,opaque:31:71"), (2, ""), (3, "access:3:23"), (4, both), (4, both)]
    clean = sorted(r.text or "" for r in secret_scan.redact(table).collect())
    assert clean.count("[secret] api_key: xyz".replace("[secret] ", '[secret]" ')) == 2
    assert "é id [secret] then [secret] end" in clean


def test_secrets_assigned_without_a_space(spark):
    """Settings files and connection strings; all names and keys are made up."""
    key = "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dE3fG5hJ7k"
    url_safe, long = "x_" + key[:20] + "-" + key[20:], key * 3
    page = "https://example.org/wiki/List_of_the_2019_World_Championships_in_Rowing"
    texts = [
        (1, f"AWS_ACCESS_KEY_ID=AKIA{'A1' * 8}\nAWS_SECRET_ACCESS_KEY={key}\n"),
        (2, f"Protocol=https;AccountName=shop;AccountKey={long[:86]}==;Suffix=example.org"),
        (3, f"CLIENT_ID=shop\nSIGNING={long}\nSESSION='{url_safe}'"),
        (4, f"see sb://bus.example.org with {url_safe}"),
        (5, f"SIGNING={key}"),
        (6, page),
    ]
    clean = {r.doc_id: r.text for r in secret_scan.redact(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert clean == {
        1: "AWS_[secret]\nAWS_SECRET_ACCESS_KEY=[secret]\n",
        2: "Protocol=https;[secret];AccountKey=[secret]==;Suffix=example.org",
        3: "[secret]\nSIGNING=[secret]\nSESSION='[secret]'",
        4: "see sb://bus.example.org with [secret]",
        5: f"SIGNING={key}",
        6: page,
    }


def test_plain_words_and_addresses_stay(spark):
    text = "The secret: ingredients are fresh. Read https://example.org/recipes/soup today. password: hunter2x"
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert secret_scan.redact(table).first().text == text.replace("password: hunter2x", "[secret]")


def test_archives_are_valid_and_linked(spark, tmp_path):
    """Every record has the headers that the format demands, and a revisit names the id of its response."""
    big = "é" * 600
    pages = [(1, "http://a/", big), (2, None, big), (2, "u", "other " * 300), (3, "u", None), (3, "u", "x"), (None, "u", big)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "v"))
    assert index.count() == len(pages)
    records = []
    for place in index.collect():
        with open(place.file.removeprefix("file:"), "rb") as archive:
            archive.seek(place.offset)
            records.append(warc.parse_record(archive.read(place.length)))
    headers = [r["headers"] for r in records]
    for h in headers:
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(h)
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", h["WARC-Date"])
    by_id = {h["WARC-Record-ID"]: h for h in headers}
    assert len(by_id) == len(pages)
    revisits = [h for h in headers if h["WARC-Type"] == "revisit"]
    assert len(revisits) == 1
    for h in revisits:
        held = by_id[h["WARC-Refers-To"]]
        assert held["WARC-Type"] == "response" and held["WARC-Payload-Digest"] == h["WARC-Payload-Digest"]


def test_archives(spark, tmp_path):
    big = "é" * 600
    pages = [(1, "http://a/1 x", big), (2, None, big), (8, "u", big), (3, "u", None), (4, "u", "small"), (5, "u", "small")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.read_archives(index).collect()}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.refers_to == (8 if page_id in (1, 2) else None)
        assert row.payload == (None if page_id in (1, 2) else payload)


def test_top_products(spark, tmp_path):
    vectors = np.random.default_rng(5).integers(-9, 9, (400, 8)).astype(float)
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8), (902, [1.0])]
    frame = spark.createDataFrame(table, "id long, v array<double>").repartition(5)
    usable = top_products.usable_vectors(frame, "id", "v")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products.top_products(usable, usable, 3, str(tmp_path / "t")).collect()}
    scores = vectors @ vectors.T
    for q in range(400):
        best = [i for i in np.lexsort((np.arange(400), -scores[q])) if i != q][:3]
        assert [got[q, k + 1] for k in range(3)] == [(i, scores[q, i]) for i in best]


def test_queries_with_one_id_have_their_own_results(spark, tmp_path):
    table = [(i, [float(i), float(9 - i)]) for i in range(10)] + [(50, [1.0, 0.0]), (50, [0.0, 1.0]), (50, [0.0, 1.0])]
    usable = top_products.usable_vectors(spark.createDataFrame(table, "id long, v array<double>"), "id", "v")
    found = top_products.top_products(usable.where("id = 50"), usable, 3, str(tmp_path / "t")).collect()
    up, down = [(1, 9, 9.0), (2, 8, 8.0), (3, 7, 7.0)], [(1, 0, 9.0), (2, 1, 8.0), (3, 2, 7.0)]
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == sorted(up + down + down)


def test_bounds_have_least_padding():
    lengths, counts = np.array([1, 2, 5, 9, 10]), np.array([5, 1, 4, 1, 7])
    assert length_buckets.choose_bounds(lengths, counts, 2) == [5, 10]
    assert length_buckets.choose_bounds(lengths, counts, 9) == [1, 2, 5, 9, 10]


def test_batches_fit_their_budget(spark, docs, tokenizer_file, tmp_path):
    length_buckets.token_lengths(docs, tokenizer_file).write.parquet(str(tmp_path / "l"))
    packed = length_buckets.pack_batches(spark.read.parquet(str(tmp_path / "l")), 4, 2000).collect()
    assert len(packed) == len(rows())
    sizes = Counter((r.bucket, r.batch, r.padded_length) for r in packed)
    assert all(n == 1 or n * padded <= 2000 for (_, _, padded), n in sizes.items())
    assert all(r.n_tokens <= r.padded_length for r in packed)
