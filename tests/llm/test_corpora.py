"""Operators that compare or weigh documents with each other. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from civicmart.llm import embeddings, lines, mixing, ngram_join
from tests.llm import brute_force


def test_similar_documents_match_brute_force(spark):
    draw = random.Random(5)
    bases = [[str(draw.randrange(500)) for _ in range(n)] for n in (3, 5, 8, 40, 100)]
    texts: list[str | None] = [None, "", " \t", "A b", "a B"]
    for _ in range(300):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 2, 4])):
            words[draw.randrange(len(words))] = str(draw.randrange(9))
        texts.append(" ".join(words))
    sets = [brute_force.shingles(t) for t in texts]
    got = ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, brute_force.components(sets)))]


def test_linked_embeddings_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    vectors = (centres[draw.integers(0, 6, 300)] + 0.25 * draw.normal(size=(300, 8))).astype(np.float32)
    vectors[10:14] = vectors[10]
    labels = draw.integers(0, 2, 300)
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, labels))]
    odd = [(300, None, 0), (301, [0.0] * 8, 0), (302, [float("nan")] * 8, 0), (303, rows[0][1], None)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), block=32).collect()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    root = np.arange(300)
    for _ in range(300):
        root = np.minimum(root, np.where(linked, root, 300).min(axis=1))
    expected = [(i, int(linked[i].sum()), int(root[i]), root[i] == i) for i in range(300)] + [(i, 0, i, True) for i in range(300, 304)]
    assert sorted(map(tuple, found)) == expected


def test_mix_meets_targets_and_limits(spark):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randrange(30), f"s{min(i % 7, 4)}" if i % 50 else None) for i in range(4000)] + [(9000, None, "s0")]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    total = 0.0
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"), F.first("source_size").alias("s"), F.first("target").alias("target")).collect():
        assert r["size"] == r.s and r.target <= 2 * r.s + 1e-6
        assert abs(r.taken - r.target) <= 0.03 * r.target + 60
        total += r.target
    assert abs(total - 1.5 * mixed.agg(F.sum("size")).first()[0]) < 1e-3
    assert mixed.filter("taken > 2 * size or exists(positions, p -> p < 0 or p > 1)").count() == 0


def test_repeated_lines_keep_their_first_place(spark):
    line = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma"
    near = line.replace("kappa", "kappb")
    other = "something else entirely stands on this line of the second document"
    docs = spark.createDataFrame([(1, f"{line}\n\nx"), (2, f"{other}\n{near}\n{line}"), (3, None), (4, "x")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.deduplicate(docs).collect()}
    assert got == {1: (f"{line}\n\nx", 0), 2: (other, 2), 3: (None, 0), 4: ("", 1)}


def _shingles(line: str) -> set[str]:
    return {line[i : i + 6] for i in range(len(line) - 5)}


def test_only_lines_with_candidates_are_stored_as_text(spark, monkeypatch):
    """Made-up lines, of which two are near copies."""
    stored, written = [], lines.written
    monkeypatch.setattr(lines, "written", lambda df: stored.append(written(df)) or stored[-1])
    near = [f"The harbour office opens at nine and closes at five on all working days of the year 202{i}" for i in range(2)]
    texts = [*near, "Nothing else here reads like this", "A line of its own about pears and plums"]
    removed = lines.deduplicate(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).filter("n_removed > 0").collect()
    assert [r.doc_id for r in removed] == [1]
    assert {r.line for table in stored if "line" in table.columns for r in table.collect()} == set(near)


def test_lines_with_and_without_spaces_find_their_near_copies(spark):
    """Edited copies of made-up sentences, addresses and Chinese signs, all with one beginning."""
    draw = random.Random(6)
    kinds = [("all of these lines begin alike ", "abcdefghij klmnop qrstu vwxyz "), ("https://www.shop.example/", "abcdefghijklmnopqrstuvwxyz0123456789/-"), ("\u4e2d\u6587", "".join(map(chr, range(0x4E00, 0x4F00))))]
    texts = []
    for start, signs in kinds:
        for _ in range(60):
            line = start + "".join(draw.choices(signs, k=draw.randint(50, 90)))
            texts.append(line)
            for _ in range(3):
                at = draw.randrange(len(line))
                texts.append(line[:at] + "~" + line[at + 1 :])
    draw.shuffle(texts)
    sets = [_shingles(t) for t in texts]
    removed = {r.doc_id for r in lines.deduplicate(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect() if r.n_removed}
    component = brute_force.components([frozenset(s) for s in sets])
    expected = {i for i, c in enumerate(component) if c != i}
    assert removed <= expected and len(removed) >= 0.97 * len(expected) and len(expected) > 400


def test_near_copies_among_many_lines_with_one_passage_are_found(spark):
    """Made-up lines that share most of their text, but too little to be alike; some have a copy with two edits."""
    draw = random.Random(7)
    passage = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=90))
    ends = ["".join(chr(draw.randrange(0x4E00, 0x9E00)) for _ in range(12)) for _ in range(400)]
    ends += [f"{e[:3]}~{e[4:9]}~{e[10:]}" for e in ends[:60]]
    texts = [passage + e for e in ends]
    component = brute_force.components([frozenset(_shingles(t)) for t in texts])
    found = lines.deduplicate(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).filter("n_removed > 0").collect()
    assert {r.doc_id for r in found} == {i for i, c in enumerate(component) if c != i} == set(range(400, 460))


def test_mixing_keeps_columns_of_any_name(spark):
    rows = [(i, "two words", "a", i, -i, "x") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight long, _class long, n string")
    assert sorted(tuple(r)[:6] for r in mixing.mix(docs).collect()) == rows


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert [ngram_join.similar_documents(docs).count(), lines.deduplicate(docs).count(), mixing.mix(docs).count(), embeddings.near_duplicates(vectors).count()] == [0] * 4


def test_lines_compare_as_their_sets_of_shingles_do(spark):
    draw = random.Random(3)
    pairs = [("", ""), ("abc", "abc"), ("abcdef", "abcdeg"), ("é" * 300, "é" * 299), ("\U0001f600 smile " * 9, "smile " * 9)]
    for _ in range(300):
        a = "".join(draw.choices("ab", k=draw.randint(6, 400)))
        at = draw.randrange(len(a))
        pairs.append((a, a[:at] + draw.choice("abc") + a[at + draw.randint(0, 9) :]))
    got = lines.alike(pa.array([a for a, _ in pairs]), pa.array([b for _, b in pairs]))
    sets = [(_shingles(a) or {a}, _shingles(b) or {b}) for a, b in pairs]
    assert got.tolist() == [5 * len(a & b) >= 4 * len(a | b) for a, b in sets]
