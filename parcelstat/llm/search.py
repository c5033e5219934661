"""Exact top-k search by BM25 over small inverted indexes.

Every index is compared with every block of queries. Indexes and blocks are stored once and read
for the comparison, which shuffles no copies of the indexes. Each partition compares what Spark reads
as one partition of files from either table, so that Python is passed few pairs at a time (one or two
where `spark.sql.files.maxPartitionBytes` is 16 MB); a task goes through many such partitions and
merges what they find. All distinct words of a query text count. Words
that many documents have are scored for many queries at once as a matrix product, the others from
their postings. Document frequencies and the mean length are those of all documents, so the
indexes' results merge exactly. Bounds on scores are not used: in queries as long as documents the
common words alone lift every bound above the best scores, so that nothing could be skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstat.llm import words
from parcelstat.llm.bitmaps import members, membership_bitmap
from parcelstat.llm.storage import stored

K1, B = 1.2, 0.75
INDEXED_DOCS, INDEXED_TERMS = 4096, 1 << 21  # an index ends at so many documents, or terms of documents
HASHED_AT_ONCE = 512  # texts
ASKED_AT_ONCE = 2048  # queries in a stored block
MOST_PARTS = 8  # tasks that share the indexes; each returns its k best documents for a query
MERGED = 128  # full indexes whose matches one task merges; beyond that, more tasks share them
DENSE = 0.08  # share of an index's documents from which a term is a row of the matrix
BLOCK = 128  # queries scored at once
GROUPS = 128  # of an index's documents, whose best scores show how high the k best must be
FILTER_BITS = 1 << 27
# Each pair of an index and a block is passed to Python as a row, so numbers take no more bytes than they need.
INDEX = {"docs": np.int64, "words": np.int64, "terms": np.int64, "sizes": np.int16, "places": np.int16, "uses": None}
ASKED = {"queries": np.int64, "lengths": np.int32, "asked": np.int32, "heard": np.int64, "idf": np.float64}
MATCHES = {"queries": np.int64, "docs": np.int64, "scores": np.float64}


def _term_counts(texts: pa.Array):
    """For each text: its distinct words' hashes, how often each occurs, and the number of words."""
    for at in range(0, len(texts), HASHED_AT_ONCE):
        hashes, _, firsts = words.word_hashes(*words.text_bytes(texts.slice(at, HASHED_AT_ONCE)))
        for start, end in zip(firsts[:-1], firsts[1:]):
            terms, counts = np.unique(hashes[start:end], return_counts=True)
            yield terms.view(np.int64), counts, end - start


def term_statistics(docs: DataFrame) -> DataFrame:
    """(term, docs, uses) over all documents (text): how many have a term and how often it occurs."""

    def make(batches):
        for batch in batches:
            found = list(_term_counts(batch.column(0)))
            if found:
                terms, places = np.unique(np.concatenate([t for t, _, _ in found]), return_inverse=True)
                uses = np.bincount(places, weights=np.concatenate([c for _, c, _ in found]), minlength=len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(np.bincount(places, minlength=len(terms))), pa.array(uses)], names=["term", "docs", "uses"])

    counted = docs.select("text").mapInArrow(make, "term long, docs long, uses long")
    return counted.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"))


def query_terms(queries: DataFrame, statistics: DataFrame, n_docs: int) -> DataFrame:
    """(query, term, idf): every distinct term of each query text (query, text) that some document has."""

    def make(batches):
        for batch in batches:
            found = [terms for terms, _, _ in _term_counts(batch.column(1))]
            sizes = [len(terms) for terms in found]
            if sum(sizes):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))), pa.array(np.concatenate(found))],
                                                 names=["query", "term"])

    used = queries.select("query", "text").mapInArrow(make, "query long, term long").distinct()
    idf = F.log(1 + (n_docs - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    return used.join(statistics.select("term", idf.alias("idf")), "term").select("query", "term", "idf")


def _row(names: dict[str, type], values: list[np.ndarray]) -> pa.RecordBatch:
    """One row with the bytes of an array in each column: Spark passes them on as they are."""
    return pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in values], names=list(names))


def _arrays(names: dict[str, type], batch: pa.RecordBatch, row: int) -> list[np.ndarray]:
    """The arrays that `_row` has stored. One without a type has as many numbers as the one before it."""
    found = []
    for name, kind in names.items():
        held = batch.column(name)[row].as_buffer()
        found.append(np.frombuffer(held, kind or f"u{held.size // max(len(found[-1]), 1) or 1}"))
    return found


def document_indexes(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(docs, words, terms, sizes, places, uses): inverted indexes of the documents (doc, text).

    Each has its documents' ids and numbers of words, its distinct terms in the bitmap `wanted`, and
    for each term in turn `sizes` postings: a place in `docs` and how often the term occurs there,
    in the smallest unsigned type that holds the largest of these numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def index(held):
        docs, lengths, terms, uses = zip(*held)
        term = np.concatenate(terms)
        order = np.argsort(term, kind="stable")
        places = np.repeat(np.arange(len(docs), dtype=np.int16), [len(t) for t in terms])
        own, sizes = np.unique(term, return_counts=True)
        uses = np.concatenate(uses)[order]
        return _row(INDEX, [np.array(docs), np.array(lengths), own, sizes.astype(np.int16), places[order], uses.astype(np.min_scalar_type(uses.max()))])

    def make(batches):
        held, size = [], 0
        for batch in batches:
            for doc, (terms, counts, length) in zip(batch.column(0).to_numpy(), _term_counts(batch.column(1))):
                hit = members(shared.value, terms & (FILTER_BITS - 1))
                if hit.any():
                    held.append((doc, length, terms[hit], counts[hit].astype(np.uint32)))
                    size += len(held[-1][2])
                if len(held) == INDEXED_DOCS or size >= INDEXED_TERMS:
                    yield index(held)
                    held, size = [], 0
        if held:
            yield index(held)

    return docs.select("doc", "text").mapInArrow(make, ", ".join(f"{name} binary" for name in INDEX))


def query_blocks(asked: DataFrame) -> DataFrame:
    """(queries, lengths, asked, heard, idf): the terms of many queries (query, terms, idf) in one row.

    `heard` has each term once, in order, with its `idf`; `asked` has the places there of each
    query's terms in turn, `lengths` of them.
    """

    def make(batches):
        held = [batch for batch in batches if batch.num_rows]
        table = pa.Table.from_batches(held).combine_chunks() if held else []
        for start in range(0, len(table), ASKED_AT_ONCE):
            query, terms, idf = (c.combine_chunks() for c in table.slice(start, ASKED_AT_ONCE).columns)
            heard, firsts, places = np.unique(terms.flatten().to_numpy(), return_index=True, return_inverse=True)
            yield _row(ASKED, [query.to_numpy(), terms.value_lengths().to_numpy(), places.astype(np.int32), heard, idf.flatten().to_numpy()[firsts]])

    return asked.select("query", "terms", "idf").mapInArrow(make, ", ".join(f"{name} binary" for name in ASKED))


def best_matches(index: list[np.ndarray], block: list[np.ndarray], mean_words: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query of a block, the k best documents of an index and their scores; the smaller id wins a tie.

    Both have a row for each query. Where fewer documents match, the other scores are 0.
    """
    doc, length, terms, sizes, place, count = index
    query, lengths, asked, heard, idf = block
    sizes = sizes.astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    at = np.minimum(np.searchsorted(terms, heard), len(terms) - 1)
    known = terms[at] == heard
    gain = np.zeros(len(terms))
    gain[at[known]] = idf[known] * (K1 + 1)
    weight = (K1 * (1 - B + B * length / mean_words))[place]
    weight += count
    np.divide(count, weight, out=weight)
    weight *= np.repeat(gain, sizes)
    at = np.where(known, at, -1)[asked]

    common = np.flatnonzero(sizes > DENSE * len(doc))
    row = np.full(len(terms), -1)
    row[common] = np.arange(len(common))
    width = -(-len(doc) // GROUPS) * GROUPS
    matrix = np.zeros((len(common), width))
    for own, begin, size in zip(matrix, begins[common], sizes[common]):
        own[place[begin:begin + size]] = weight[begin:begin + size]

    docs, best = np.zeros((len(query), k), np.int64), np.zeros((len(query), k))
    ends, steps = np.concatenate([[0], np.cumsum(lengths)]), np.arange(len(place))
    for start in range(0, len(query), BLOCK):
        stop = min(start + BLOCK, len(query))
        term, number = at[ends[start]:ends[stop]], np.repeat(np.arange(stop - start), lengths[start:stop])
        term, number = term[term >= 0], number[term >= 0]
        dense = row[term] >= 0
        factors = np.zeros((stop - start, len(common)))
        factors[number[dense], row[term[dense]]] = 1
        scores = factors @ matrix
        term, cuts = term[~dense], np.searchsorted(number[~dense], np.arange(stop - start + 1))
        for own, first, last in zip(scores, cuts[:-1], cuts[1:]):
            size = sizes[term[first:last]]
            posting = np.repeat(begins[term[first:last]] - np.cumsum(size) + size, size)
            posting += steps[:len(posting)]
            own += np.bincount(place.take(posting), weight.take(posting), width)
        _keep_best(scores, doc, docs[start:stop], best[start:stop])
    return docs, best


def _keep_best(scores: np.ndarray, doc: np.ndarray, docs: np.ndarray, best: np.ndarray) -> None:
    """Fill each row of `docs` and `best` with the ids and scores of the best documents in that row of `scores`."""
    k, least = best.shape[1], np.zeros(len(scores))
    if k < GROUPS:  # k groups have a document with this score or more
        least = np.partition(scores.reshape(len(scores), -1, GROUPS).max(axis=1), GROUPS - k, axis=1)[:, GROUPS - k]
    number, place = np.nonzero(scores >= np.maximum(least - 1e-6, np.finfo(float).tiny)[:, None])
    found, own = scores[number, place].round(8), doc[place]  # sums in another order differ in the last digits
    order = np.lexsort((own, -found, number))
    rank = np.arange(len(order)) - np.searchsorted(number, number)
    order, number, rank = order[rank < k], number[rank < k], rank[rank < k]
    docs[number, rank], best[number, rank] = own[order], found[order]


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The k documents that match each query text best: query_id, rank, `id_col` and score.

    Both tables have `id_col` and `text_col`. Every distinct word of a query text counts, and
    the result equals scoring every document. Words count as written, but for A-Z. A text
    without shared words finds nothing. Rows without an id aren't searched.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text")).where("doc is not null")
    queries = queries.select(F.col(id_col).cast("long").alias("query"), F.col(text_col).cast("string").alias("text")).where("query is not null")
    statistics = stored(term_statistics(docs), "terms")
    n_docs, uses = docs.count(), statistics.agg(F.sum("uses")).first()[0] or 0
    mean_words = max(uses / max(n_docs, 1), 1.0)
    asked = stored(query_terms(queries, statistics, n_docs), "queries")
    wanted = membership_bitmap(asked.select(F.pmod("term", F.lit(FILTER_BITS)).alias("slot")), FILTER_BITS)
    parts = max(1, -(-queries.count() // ASKED_AT_ONCE))
    found = asked.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("term", "idf"))).alias("found"))
    blocks = stored(query_blocks(found.select("query", F.col("found.term").alias("terms"), F.col("found.idf").alias("idf")).repartition(parts)), "queries", maxRecordsPerFile=1)
    # An index to a file, as it is: readers hold all rows of a file that fit a batch, and unpack them whole.
    indexes = stored(document_indexes(docs, wanted), "indexes", maxRecordsPerFile=1, compression="none")

    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                block = _arrays(ASKED, batch, i)
                yield _row(MATCHES, [block[0], *best_matches(_arrays(INDEX, batch, i), block, mean_words, k)])

    def merged(batches):
        best = {}
        for batch in batches:
            for i in range(batch.num_rows):
                query, docs, scores = _arrays(MATCHES, batch, i)
                docs, scores = docs.reshape(-1, k), scores.reshape(-1, k)
                if query[0] in best:
                    docs, scores = (np.hstack(both) for both in zip(best[query[0]][1:], (docs, scores)))
                    first = np.lexsort((docs, -scores), axis=1)[:, :k]
                    docs, scores = np.take_along_axis(docs, first, 1), np.take_along_axis(scores, first, 1)
                best[query[0]] = query.copy(), docs.copy(), scores.copy()
        yield from best.values()

    def merge(batches):
        for found in merged(batches):
            yield _row(MATCHES, found)

    def unpack(batches):
        for query, docs, scores in merged(batches):
            row, column = np.nonzero(scores)
            yield pa.RecordBatch.from_arrays([pa.array(query[row]), pa.array(docs[row, column]), pa.array(scores[row, column])], names=["query", "doc", "score"])

    # The pairs of a block follow each other, so a task merges those of one block, or of few.
    tasks, packed = parts * max(MOST_PARTS, n_docs // (MERGED * INDEXED_DOCS)), ", ".join(f"{name} binary" for name in MATCHES)
    best = (blocks.crossJoin(indexes.hint("shuffle_replicate_nl")).mapInArrow(compare, packed)
            .coalesce(tasks).mapInArrow(merge, packed)
            .repartition(parts, "queries").mapInArrow(unpack, "query long, doc long, score double"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", F.col("doc").alias(id_col), "score"))
