"""Text measures, archive records and mixing targets against plain versions. All rows are made up for the tests."""

import hashlib
import random
import re

import pytest

from parcelstat.llm.mixing import mixed_sources
from parcelstat.llm.quality_rules import quality_verdicts
from parcelstat.llm.warc import capture_index, captures, read_records, write_captures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_text(pick: random.Random) -> str | None:
    if pick.random() < 0.05:
        return None
    signs = ["a", "b", "é", "#1", "$$", "Ünd", "<b>", "x y", "😀"]
    between = [" ", " ", "\n", "\t", "  \n", "\r\n", "\x0b"]
    return "".join(pick.choice(signs) + pick.choice(between) for _ in range(pick.randrange(60))) + pick.choice(["", " ", "end"])


def plain_measures(text: str | None) -> tuple:
    words, seen, again = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        again += WORD.search(line) is not None and line in seen
        seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in "".join(words)), again, len(covered), failed


def test_text_measures(spark):
    pick = random.Random(11)
    texts = {i: made_up_text(pick) for i in range(400)} | {400: "one two three four five " * 9, 401: "a b c d e f a b c d e g h i j k l m n o p q r s t u v w x y z "}
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in texts.items()], "doc_id long, text string, lang string, source string")
    for row in quality_verdicts(docs).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == plain_measures(texts[row.doc_id]), texts[row.doc_id]
        assert not (row.base_failed and row.kept)


def test_archive_records(spark, tmp_path):
    pick = random.Random(4)
    payloads = [None, "", "short", "é" * 600, "long " * 300, "long " * 300 + "."]
    pages = {i: pick.choice(payloads) for i in range(60)}
    write_captures(spark.createDataFrame([(i, f"http://a.b/{i}", html) for i, html in pages.items()], "page_id long, url string, html string"), str(tmp_path / "warc"))
    data = {i: (html or "").encode() for i, html in pages.items()}
    last = {payload: i for i, payload in data.items() if len(payload) >= 1000}
    expected = {(i, len(d), hashlib.sha1(d).hexdigest(), *(("response", None) if last.get(d, i) == i else ("revisit", last[d]))) for i, d in data.items()}
    found = capture_index(captures(read_records(spark, str(tmp_path / "warc"))))
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found.collect()} == expected


def plain_targets(sizes: dict, weights: tuple, most: int) -> dict:
    """Words that each source gets: shares by weight, what exceeds a limit shared again among the others."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        shared = sum(weight[s] for s in sizes if s not in full)
        targets = {s: most * sizes[s] if s in full else rest * weight[s] / shared for s in sizes}
        over = {s for s in sizes if s not in full and targets[s] > most * sizes[s]}
        if not over:
            return targets
        full |= over


def test_mixing_targets(spark):
    pick = random.Random(8)
    rows = [(i, "word " * pick.randrange(1, 9), pick.choices(["b", "a", "é", "Z", None], [50, 3, 20, 1, 10])[0]) for i in range(900)]
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    targets, taken = plain_targets(sizes, (5, 2, 1), 3), dict.fromkeys(sizes, 0)
    sources = {i: source for i, _, source in rows}
    for row in mixed_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(5, 2, 1), share=1.0, most=3).collect():
        source = sources[row.doc_id]
        assert row.source_size == sizes[source] and row.target == pytest.approx(targets[source]) and row.taken <= 3 * row["size"]
        taken[source] += row.taken
    assert all(abs(taken[s] - targets[s]) <= max(16, 0.1 * targets[s]) for s in sizes), (taken, targets)
