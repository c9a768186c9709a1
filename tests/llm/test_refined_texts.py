"""Exact copies, periodic runs and conversation repair against plain versions. All texts,
roles and chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from civicmart.llm import conversations, exact_copies, periodic_runs


def test_exact_copies_match_grouping_by_text(spark):
    draw = random.Random(8)
    long = "same beginning " * 20
    texts = [None, "", " ", "a", "A", "é", "é", long, long + "x", long + "y", "b" * 300_000]
    rows = [(i, draw.choice(texts[: 1 + i % len(texts)]), f"s{i % 3}", "clash", i) for i in draw.sample(range(2000), 600)]
    rows += [(5000 + i, "hot copy", None, None, None) for i in range(900)] + [(None, "only without id", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, n long")
    groups: dict[str, list] = {}
    for row in rows:
        groups.setdefault(row[1] or "", []).append(row[0])
    expected = []
    for row in rows:
        ids = groups[row[1] or ""]
        keep = max((i for i in ids if i is not None), default=None)
        expected.append((row[0], row[3], row[4], keep, len(ids), row[0] == keep))
    found = exact_copies.find(docs, also=["size", "n"]).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_exact_copies_of_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "x"), (2, "x"), (2, "x"), (3, "y")], "doc_id long, text string")
    assert sorted(map(tuple, exact_copies.find(docs).collect())) == [(1, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True), (3, 3, 1, True)]
    assert exact_copies.find(docs.limit(0)).count() == 0


def _all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch of every period, kept where no smaller period holds for it."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            stretch = words[start:end]
            smaller = any(all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, q))
            if end - start >= max(6, 4 * q) and not smaller:
                found.append((start, end - start, q))
            start = max(end - q + 1, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_brute_force():
    draw = random.Random(11)
    for _ in range(3000):
        words = draw.choices([b"a", b"b", b"c"][: draw.randint(1, 3)], k=draw.randrange(12))
        for _ in range(draw.randrange(4)):
            words += draw.choices([b"a", b"b", b"c"], k=draw.randint(1, 9)) * draw.randint(1, 7)
            words += words[-draw.randint(1, 5) :][: draw.randrange(4)]
        assert periodic_runs.runs(words) == _all_runs(words)


def test_periodic_runs_of_long_and_empty_texts(spark):
    loop = " ".join(f"w{i}" for i in range(5000))
    texts = [None, "", " \t", "a " * 100_000, f"x {loop}\n{loop} {loop}  {loop} y", "a b " * 6, "one two"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.text) for r in periodic_runs.find(docs).collect()}
    assert got == {
        0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([(0, 100_000, 1)], "a"), 4: ([(1, 20_000, 5000)], f"x {loop} y"),
        5: ([(0, 6, 1)], "a b"), 6: ([], "one two"),
    }
    digest = {r.doc_id: r for r in periodic_runs.digest(docs).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(digest[4]) == (4, 1, 1, 20_000, 5000, 4000, sha("1,20000,5000\n"), sha(f"x {loop} y"))
    assert tuple(digest[1]) == (1, 0, None, None, None, None, sha(""), sha(""))
    assert periodic_runs.digest(docs.limit(0)).count() == 0


def _cheapest_by_trial(turns: conversations.Turns) -> tuple[int, str]:
    """The best of all edit strings, by cost and then as text."""
    best = (10**9, "")
    for inserts in range(3):
        for letters in set(itertools.product("DKR", repeat=len(turns.faults))):
            for places in itertools.combinations(range(len(letters) + inserts), inserts):
                rest = iter(letters)
                audit = ["I" if i in places else next(rest) for i in range(len(letters) + inserts)]
                cost, roles, at = 0, "", 0
                for letter in audit:
                    cost += {"D": 2, "I": 5, "K": 0, "R": 1}[letter]
                    if letter != "I":
                        fault, initial = turns.faults[at], turns.initials[at]
                        at += 1
                        cost += (fault == "t" and letter != "D") * 5 + (fault in "bd" and letter != "D") * 10**6
                    if letter != "D":
                        roles += initial if letter == "K" else "a" if roles.endswith("u") else "u"
                if re.fullmatch("(s?(ua)+)?", roles):
                    best = min(best, (cost, "".join(audit)))
    return best


def test_repairs_are_the_cheapest_and_first_in_the_alphabet():
    draw = random.Random(3)
    for n in (0, 1, 2, 3, 4, 5):
        for _ in range(40):
            turns = conversations.Turns("".join(draw.choices("suax ", [2, 5, 5, 1, 1], k=n)), "".join(draw.choices("bdt-", [1, 1, 2, 5], k=n)))
            assert conversations.cheapest(turns) == _cheapest_by_trial(turns), turns


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello."), (1, 4, "user", " \t"),
        (2, 5, "assistant", "Second."), (2, None, "user", "First."), (2, 6, "assistant", "Second."),
        (3, None, None, None), (4, 0, "user", "One."), (4, 1, "user", "Two."),
    ]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    got = {r.conv_id: tuple(r)[1:7] + (r.audit, "\n".join(f"{t.role}:{t.text}" for t in r.turns)) for r in conversations.repair(docs).collect()}
    assert got == {
        1: (1, 1, 0, 0, 0, 2, "KKKD", "system:Be kind.\nuser:Hi!\nassistant:Hello."),
        2: (0, 0, 1, 0, 1, 2, "KKD", "user:First.\nassistant:Second."),
        3: (0, 1, 0, 0, 0, 2, "D", ""),
        4: (0, 0, 0, 0, 1, 1, "KR", "user:One.\nassistant:Two."),
    }
    assert conversations.digest(conversations.repair(docs.limit(0))).count() == 0


def test_a_very_long_conversation_is_repaired():
    turns = conversations.Turns("ua" * 20_000 + "u", "-" * 40_001)
    assert conversations.cheapest(turns) == (2, "K" * 40_000 + "D")
