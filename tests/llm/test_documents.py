"""Corpus operators on small made-up documents, with brute-force results beside them."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelstat.llm import search
from parcelstat.llm.components import components
from parcelstat.llm.language_id import fit_languages, predicted_languages
from parcelstat.llm.mixing import mixed_documents, mixed_sources
from parcelstat.llm.near_dedup import distinct_documents, near_duplicates
from parcelstat.llm.quality_classifier import fit_neighbours, good_documents, quality_scores
from parcelstat.llm.quality_rules import passing_documents, quality_verdicts
from parcelstat.llm.search import top_documents

SCHEMA = "doc_id long, text string, lang string, source string, size string, row string"


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, copied, repeated, null, blank and idless rows, with columns whose names clash with the operators' own."""
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(1, base, "en", "a"), (2, base, "en", "a"), (3, base.replace("w59", "other"), "en", None), (4, " ".join(f"v{i}" for i in range(60)), "de", "b"),
            (5, None, None, "b"), (6, " \n\t ", "en", "b"), (7, "short text", "en", "a"), (8, "again and again " * 30, "en", "a"),
            (None, " ".join(f"u{i}" for i in range(40)), "en", "a"), (9, "x" * 30_000, "en", None), (4, " ".join(f"v{i}" for i in range(60)), "de", "b")]
    return spark.createDataFrame([(*row, "s", "r") for row in rows], SCHEMA)


def _groups(rows, percent=80, size=5):
    sets = {}
    for r in rows:
        found = (r.text or "").lower().split()
        if r.doc_id is not None:
            sets[r.doc_id] = {tuple(found[i:i + size]) for i in range(max(len(found) - size + 1, 1))} if found else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.permutations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_match_brute_force(docs):
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    expected = _groups(docs.collect())
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert all(r.kept for r in found if r.doc_id is None)
    left = distinct_documents(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 4, 5, 6, 7, 8, 9]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 1) for i in range(2, 61)}


def test_mix_keeps_targets_and_limits(docs):
    found = mixed_sources(docs).collect()
    assert len(found) == docs.count()
    assert all(0 <= r.taken <= 3 * r.size for r in found)
    assert sum(r.taken for r in found) <= sum(r.size for r in found)
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in found)
    assert sum(r.taken // r.size for r in found if r.size) == mixed_documents(docs).count()


def test_quality_rules(docs):
    found = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert found[8].n_words == found[8].n_repeat_words == 90 and found[8].base_failed
    assert found[5].n_words == 0 and not found[5].kept and found[7].base_failed and found[1].kept
    kept = passing_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, None}


def test_classifier_and_languages_on_unseen_texts(spark):
    rows = [(i, ("plain words in calm lines %d " % i) * 5 if i % 2 else ("$$$ !!! BUY%d ### " % i) * 9, "en" if i % 2 else "xx") for i in range(40)]
    table = spark.createDataFrame([*rows, (90, None, None), (91, "", None)], "doc_id long, text string, lang string")
    labels = table.where("doc_id < 30").select(F.col("doc_id").alias("id"), (F.col("doc_id") % 2).alias("label"))
    model = fit_neighbours(table.select(F.col("doc_id").alias("id"), "text"), labels)
    scores = {r.doc_id: r.score for r in quality_scores(table, model).collect()}
    assert all((scores[i] >= 0.7) == bool(i % 2) for i in range(30, 40)) and scores[90] == scores[91] == 0
    assert good_documents(table, model).count() == 20
    langs = {r.doc_id: r.lang_pred for r in predicted_languages(table, fit_languages(table.where("doc_id < 30"))).collect()}
    assert all(langs[i] == ("en" if i % 2 else "xx") for i in range(30, 40)) and langs[90] == langs[91] == "und"


def test_search_finds_shared_words(docs):
    found = defaultdict(list)
    for r in top_documents(docs, docs.where("doc_id = 3"), k=2).collect():
        found[r.query_id].append((r["rank"], r.doc_id))
    assert {i for _, i in found[3]} <= {1, 2, 3} and len(found[3]) == 2


def test_search_scores_every_word(spark):
    """Common words, and words that only one document has, count as much as their BM25 weight says."""
    common = [f"c{i}" for i in range(30)]
    texts = {i: " ".join([*common[i % 7:i % 7 + 12 + i % 5], *(f"r{i % 9}x{j}" for j in range(i % 4)), f"own{i}"]) for i in range(60)}
    asked = {100: " ".join([*common, "own17", "unheard"]), 101: texts[5], 102: "own44 own3"}
    expected = {}
    held = {i: text.split() for i, text in texts.items()}
    mean = sum(map(len, held.values())) / len(held)
    for query, text in asked.items():
        scores = dict.fromkeys(held, 0.0)
        for term in set(text.split()):
            having = [i for i in held if term in held[i]]
            for i in having:
                scores[i] += math.log(1 + (60 - len(having) + 0.5) / (len(having) + 0.5)) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * len(held[i]) / mean))
        expected[query] = sorted(((-round(score, 8), i) for i, score in scores.items() if score))[:10]
    found = defaultdict(list)
    table = lambda rows: spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    for r in top_documents(table(texts), table(asked)).orderBy("query_id", "rank").collect():
        found[r.query_id].append((-r.score, r.doc_id))
    assert {q: [i for _, i in rows] for q, rows in found.items()} == {q: [i for _, i in rows] for q, rows in expected.items()}
    assert all(a[0] == pytest.approx(b[0], abs=1e-6) for q in asked for a, b in zip(found[q], expected[q]))


def test_search_merges_small_indexes_without_shuffling_them(spark, monkeypatch):
    """Many indexes and query blocks find what one of each finds; only queries and results are shuffled."""
    texts = spark.createDataFrame([(i, " ".join(f"w{i * j % 37}" for j in range(1, 4 + i % 9))) for i in range(90)], "doc_id long, text string")
    rows = lambda found: sorted(map(tuple, found.collect()))
    whole = rows(top_documents(texts, texts, k=4))
    for name, value in {"INDEXED_DOCS": 3, "ASKED_AT_ONCE": 20, "HASHED_AT_ONCE": 2, "MOST_PARTS": 2}.items():
        monkeypatch.setattr(search, name, value)
    found = top_documents(texts, texts, k=4)
    assert rows(found) == whole and len(whole) > 300
    assert found._jdf.queryExecution().sparkPlan().toString().count("Scan parquet") == 2
    assert found._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[-1].count("Exchange ") == 2


def test_search_passes_python_one_index_at_a_time(spark, monkeypatch):
    """Indexes and query blocks are large, so a batch of several would take much memory."""
    def alone(names, batch, row, arrays=search._arrays):
        assert "places" not in names or batch.num_rows == 1
        return arrays(names, batch, row)

    texts = spark.createDataFrame([(i, f"all w{i % 7}") for i in range(40)], "doc_id long, text string").coalesce(1)
    for name, value in {"INDEXED_DOCS": 3, "ASKED_AT_ONCE": 20, "MOST_PARTS": 2, "_arrays": alone}.items():
        monkeypatch.setattr(search, name, value)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")  # less than opening a file counts, so each is read by itself
    try:
        assert top_documents(texts, texts, k=4).count() == 160
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_search_compares_small_rows(spark):
    """What a comparison is given holds each term of many queries once, and numbers in few bytes."""
    terms = list(range(200))
    asked = spark.createDataFrame([(i, terms, [0.5] * 200) for i in range(50)], "query long, terms array<long>, idf array<double>")
    block = search.query_blocks(asked.coalesce(1)).toArrow().to_batches()[0]
    assert sum(column.nbytes for column in block.columns) < 50 * 200 * 6
    texts = spark.createDataFrame([(i, " ".join(f"w{j}" for j in terms)) for i in range(50)], "doc long, text string")
    every = np.full(search.FILTER_BITS // 8, 255, np.uint8)
    index = search.document_indexes(texts.coalesce(1), every).toArrow().to_batches()[0]
    assert sum(column.nbytes for column in index.columns) < 50 * 200 * 5
    often = search.document_indexes(texts.selectExpr("doc", "repeat('word ', 300) text").coalesce(1), every).toArrow().to_batches()[0]
    assert search._arrays(search.INDEX, often, 0)[-1].tolist() == [300] * 50


def test_empty_tables(docs):
    none = docs.limit(0)
    for operator in (near_duplicates, mixed_sources, quality_verdicts):
        assert operator(none).count() == 0
    assert top_documents(none, none).count() == 0
