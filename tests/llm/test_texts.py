"""Operators that work on one text at a time. All texts, addresses, numbers and secrets here are
made up for the tests."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from civicmart.llm import bpe, language, personal, quality, secrets, token_counts
from tests.llm import brute_force

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TEXTS = [
    None, "", " \t", "one", "w " * 30, "a b c d e f g h " * 4, "x\ny\nx\n \n \ny", "é 😀 a@b.co 4041894974608795",
    "a@b.c_d@e.f x@y@z.com", "1.2.3.4.5.6.7.8 1.2.3.999", "4111 1111 1111 1111 4111-1111-1111-1112", "+49 30 1234567 8-",
    "a" * 20000 + "@", "1 " * 8000, "+1" + "(" * 5000,
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")


def test_quality_measurements_match_brute_force(rows):
    for r in quality.measure(rows).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_force.quality(TEXTS[r.doc_id])


def test_policies_and_ablation_read_the_ledger(spark):
    good = " ".join(f"word{i}" for i in range(50))
    texts = [good, "short text", "same " * 40, " ".join(f"W{i}|" for i in range(40))]
    ledger = quality.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kept = {r.doc_id for r in ledger.filter(quality.passes("prose-1")).collect()}
    assert kept == {0}
    only = {r.rule: (r.n_failed, r.n_only) for r in quality.ablation(ledger, "base-1").collect()}
    assert only == {"few_words": (1, 1), "repeated_windows": (1, 1)}


def test_personal_data_matches_brute_force(rows):
    for r in personal.find(rows).collect():
        assert sorted((s.start, s.stop, s.kind) for s in r.base_spans) == brute_force.personal(TEXTS[r.doc_id])


def test_very_long_texts_take_time_in_proportion(spark):
    addresses = spark.range(1).select("id", F.repeat(F.lit("10.20.30.40 "), F.lit(30_000)).alias("text"))
    last = personal.find(addresses).select(F.size("base_spans"), F.element_at("base_spans", -1)["stop"]).first()
    assert tuple(last) == (30_000, 359_999)
    assert secrets.scan("eyJ" * 400_000 + " " + "eyJ" * 400_000 + ".") == []


def test_reliable_labelers_decide_on_further_spans():
    belief = personal.estimate({(1, 1, 1, 1): 500, (-1, 0, -1, -1): 500, (1, 0, 1, 1): 50})
    assert belief[1, 0, 1, 1] > 0.9 and belief[-1, 0, -1, -1] < 0.1


def test_secrets_are_confirmed_by_structure():
    header = "eyJhbGciOiJIUzI1NiJ9.e30.c2ln"  # {"alg":"HS256"}
    der = bytes([0x30, 44, 2, 1, 0, 4, 39]) + bytes(39)
    key = base64.b64encode(der).decode()
    text = f"é {header} eyJub3QianNvbg.e30.x {key} password=abcdefgh token: 'short' AKIAABCDEFGHIJKL"
    found = {(kind, text[a:b]) for kind, a, b in secrets.scan(text)}
    assert found == {("signed_token", header), ("key", key), ("assign", "password=abcdefgh"), ("access", "AKIAABCDEFGHIJKL")}
    assert secrets.scan("") == []


def _made_up_key(size: int) -> str:
    """A DER sequence of `size` bytes in base64, with zeros for the key; made up for the test."""
    return base64.b64encode(bytes([0x30, size - 2, 2, 1, 0, 4, size - 7]) + bytes(size - 7)).decode()


def test_keys_end_where_their_lengths_say():
    one, two = _made_up_key(48), _made_up_key(45)
    wrapped = _made_up_key(114)
    wrapped = f"{wrapped[:64]}\n{wrapped[64:]}"
    blob = base64.b64encode(b"\0\0\0\x0bssh-ed25519\0\0\0\x20" + bytes(32)).decode()
    mark = "MIIB"  # other text of the page
    for text, keys in [
        (f"{mark}\n-----BEGIN PRIVATE KEY-----\n{one}\n-----END PRIVATE KEY-----\n", [one]),
        (f"{mark} {wrapped}\n-----END PRIVATE KEY-----", [wrapped]),
        (f"{mark} {one}\nnext words", [one]),
        (f"{mark} {one}\n{two}\n{wrapped}\nx", [one, two, wrapped]),
        (f"ssh-ed25519 {blob}\nssh-ed25519 {blob}\n", [blob, blob]),
    ]:
        assert [text[a:b] for kind, a, b in secrets.scan(text) if kind == "key"] == keys


def test_keys_of_every_size_and_in_capital_hexadecimal():
    for size in range(40, 120):
        key = _made_up_key(size)
        capitals = base64.b64decode(key).hex().upper()
        for text in (key, capitals, capitals.lower()):
            assert ("key", 2, 2 + len(text)) in secrets.scan(f"= {text} .")


def test_encoding_equals_the_public_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        merger = bpe.merger(file.read())
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=merger.ranks, special_tokens={})
    draw = random.Random(1)
    signs = list("   \n\t'''''srtvemdlx1 2²½.,!é中😀　\xa0\x1c\x85٣ßA")
    texts = ["".join(draw.choices(signs, k=draw.randrange(30))) for _ in range(5000)] + ["ab" * 3000 + "'s", " " * 3000, ""]
    for text, ids in zip(texts, merger.encode(pa.array(texts))):
        assert np.frombuffer(ids, "<u4").tolist() == public.encode_ordinary(text)
        assert merger.decode(ids).decode() == text


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).filter("lang is not null and text is not null")
    share = language.identify(docs).filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert share > 0.97


def test_language_of_texts_without_letters(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "12 3", None), (3, "abc", "en")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in language.identify(docs).collect()} == {1: "und", 2: "und", 3: "en"}


def test_token_files_are_counted_across_blocks(spark, tmp_path):
    draw, expected = random.Random(2), []
    for name, n in enumerate([0, 1, 50, 300, 64]):
        ids = [5 if name == 2 else draw.choice([9, 9, 5, 6]) for _ in range(n)]
        (tmp_path / f"{name}.bin").write_bytes(np.array(ids, "<u2").tobytes())
        start = document = 0
        for i, token in enumerate(ids):
            if token == 9:
                expected.append((name, document, start, i - start, True))
                start, document = i + 1, document + 1
        if start < n:
            expected.append((name, document, start, n - start, False))
    got = token_counts.count(spark, f"file://{tmp_path}", 9, block=16).collect()
    assert sorted((int(r.file[-5]), r.document, r.start, r.n_tokens, r.ended) for r in got) == sorted(expected)
