"""Similarity join, hard negatives and conversation repair against plain versions. All rows are made up for the tests."""

import hashlib
import heapq
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelstat.llm.conversations import repair_report, repaired_conversations
from parcelstat.llm.hard_negatives import hard_negatives
from parcelstat.llm.jaccard_join import chosen_prefix, linked_documents


def plain_groups(texts: dict, shingle: int, percent: int) -> dict:
    """id -> (set size, smallest id reachable), by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set()
    root = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if root[b] < root[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    root[a], changed = root[b], True
    return {i: (len(sets[i]), root[i]) for i in texts}


@pytest.mark.parametrize("percent", [60, 85])
def test_linked_documents_match_all_pairs(spark, percent):
    pick = random.Random(percent)
    texts = {0: None, 1: "", 2: " \n ", 3: "One two", 4: "one TWO", 5: "one two three", 6: "word " * 5000}
    passage = [f"p{k}" for k in range(60)]
    for i in range(7, 120):
        words = [f"w{pick.randrange(40)}" for _ in range(pick.randrange(1, 60))]
        if i % 3 == 0:
            words = list(passage)
            for _ in range(pick.randrange(5)):
                words[pick.randrange(60)] = f"x{pick.randrange(1000)}"
        if i % 7 == 0:
            words = (texts[i - 1] or "").split() + ["end"]
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, node string, size int")
    found = linked_documents(docs, shingle=3, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(texts, 3, percent)


def test_linked_documents_without_ids_and_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    found = sorted(map(tuple, linked_documents(docs).collect()), key=str)
    assert found == [(1, 2, 1), (2, 2, 1), (2, 2, 1), (None, 2, None)]
    assert linked_documents(docs.limit(0)).count() == 0


def test_crowded_sequences_lengthen_the_prefix():
    assert chosen_prefix(np.zeros(100), 85) == (16, 1)
    length, matches = chosen_prefix(np.full(100, 50.0), 85)
    assert matches > 1 and length == 15 + matches


def plain_negatives(rows, k=5):
    rows = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows]
    for anchor, label, vector in (r for r in rows if r[0] % 10 == 0):
        ranked = sorted((-int(v @ vector), i, other) for i, other, v in rows if i != anchor)
        for right, positive, _ in [r for r in ranked if r[2] == label][:k]:
            wrong = [(i, -s) for s, i, other in ranked if other != label and -80 * right <= -100 * s <= -100 * right]
            yield from ((anchor, positive, n + 1, i, -right, s) for n, (i, s) in enumerate(wrong[:k]))


def test_hard_negatives_match_all_scores(spark):
    numbers = np.random.RandomState(5)
    centres = numbers.normal(size=(4, 12))
    rows = [(i, i % 4, [float(x) for x in np.round(centres[i % 3] + numbers.normal(size=12), 1)]) for i in range(300)]
    rows += [(1000 + i, (i + 1) % 4, rows[i][2]) for i in range(0, 300, 9)]  # equal scores
    odd = [(2000, None, [1.0] * 12), (2010, 1, None), (2020, 1, [None] + [1.0] * 11), (2030, 1, [float("nan")] * 12), (2040, 2, [float("inf")] * 12), (None, 1, [1.0] * 12)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, score string")
    found = hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows))
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_repeated_ids_and_zero_vectors(spark):
    table = spark.createDataFrame([(0, 1, [0.0, 0.0]), (0, 1, [0.0, 0.0]), (1, 1, [1.0]), (2, 2, [1.0, 2.0]), (3, 2, [])], "vec_id long, label int, embedding array<double>")
    found = hard_negatives(table, F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 0, 0), (0, 1, 2, 3, 0, 0)]


AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def plain_repair(turns):
    """Cost, edits and digest of the cheapest repair, by a search over all edits in order of cost and letters."""
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    ways, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, i, state, made = heapq.heappop(ways)
        if i == len(turns) and state in (0, 3):
            return cost, edits, hashlib.sha256("\n".join(made).encode()).hexdigest(), faults
        if (i, state) in done:
            continue
        done.add((i, state))
        for role in ("user", "assistant"):
            if (state, role[0]) in AFTER:
                heapq.heappush(ways, (cost + 2, edits + "I", i, AFTER[state, role[0]], (*made, f"{role}:")))
        if i < len(turns):
            _, own, text = turns[i]
            heapq.heappush(ways, (cost + 3, edits + "D", i + 1, state, made))
            if faults[i] in ("", "truncated"):
                for edit, role, price in (("K", own, 0), ("R", "user", 2), ("R", "assistant", 2)):
                    if (state, role[:1]) in AFTER:
                        heapq.heappush(ways, (cost + price + (faults[i] != ""), edits + edit, i + 1, AFTER[state, role[:1]], (*made, f"{role}:{text}")))


def test_repairs_match_a_full_search(spark):
    pick = random.Random(3)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why?", "One. two", "Done. "]
    talks = {c: [(t, pick.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), pick.choice(texts) if pick.random() < 0.4 else f"{t}.")
                 for t in range(pick.randrange(1, 12))] for c in range(150)}
    talks[500] = [(t, pick.choice(["user", "assistant"]), f"Turn {t}" + "." * pick.randrange(2)) for t in range(2300)]  # more than one block
    rows = [(c, t, role, text, 7) for c, turns in talks.items() for t, role, text in turns]
    pick.shuffle(rows)
    found = repair_report(repaired_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int")))
    for row in found.collect():
        cost, edits, digest, faults = plain_repair(talks[row.conv_id])
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, edits, digest), row.conv_id
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
    assert found.count() == len(talks)


def test_repair_of_odd_conversations(spark):
    rows = [(1, None, "user", "Hi."), (1, 4, "assistant", "Hello."), (1, 7, None, None), (None, 1, "user", "Anyone?"), (2, 0, "system", "Be kind.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired = repaired_conversations(turns)
    found = {r.conv_id: r for r in repair_report(repaired).collect()}
    assert (found[1].gaps, found[1].blank, found[1].illegal, found[1].audit, found[1].cost) == (2, 1, 1, "KKD", 3)
    assert (found[None].audit, found[None].cost) == ("KI", 2)
    assert (found[2].audit, found[2].repaired_sha256) == ("D", hashlib.sha256(b"").hexdigest())
    assert [r.role for r in repaired.where("conv_id is null").orderBy("position").collect()] == ["user", "assistant"]
    assert repair_report(repaired_conversations(turns.limit(0))).count() == 0
