"""Language identification: known words first, then ever shorter character n-grams.

A known word adds its log frequency in each language. An unseen word adds the mean log
frequency of its longest known n-grams.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 5
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    words: dict[str, int]  # place of the word's row in the table
    ngrams: dict[str, np.ndarray]
    table: np.ndarray  # log frequency by word and language
    most_cached: int = 300_000
    cache: dict[str, int] = field(default_factory=dict)

    def unseen(self, word: str) -> np.ndarray:
        marked = f" {word} "
        for n in range(min(LONGEST, len(marked)), 0, -1):
            found = [self.ngrams[g] for g in (marked[i:i + n] for i in range(len(marked) - n + 1)) if g in self.ngrams]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))

    def place(self, word: str) -> int:
        at = self.words.get(word)
        if at is None:
            at = self.cache.get(word)
        if at is None:
            if not self.cache:  # room for the rows of unseen words, which are kept until it is full
                self.rows = np.concatenate([self.table, np.zeros((self.most_cached, len(self.languages)))])
            at = self.cache[word] = len(self.words) + len(self.cache)
            self.rows[at] = self.unseen(word)
        return at

    def predict(self, text: str | None) -> tuple[str, float]:
        found = Counter(WORD.findall((text or "").lower()))
        if not any(c.isalpha() for word in found for c in word) or not self.languages:
            return UNKNOWN, 0.0
        total, items = np.zeros(len(self.languages)), list(found.items())
        for at in range(0, len(items), 100_000):
            part = items[at:at + 100_000]
            if len(self.cache) + len(part) > self.most_cached:
                self.cache.clear()
            places = [self.place(word) for word, _ in part]
            total += np.array([n for _, n in part], dtype=float) @ (self.rows if self.cache else self.table)[places]
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _log_shares(counts: dict[str, Counter], languages: list[str]) -> dict[str, np.ndarray]:
    """Log relative frequency of each key in every language, with half a count for the missing."""
    keys = {key for lang in languages for key in counts[lang]}
    totals = [sum(counts[lang].values()) + 0.5 * len(keys) for lang in languages]
    return {key: np.array([log((counts[lang][key] + 0.5) / total) for lang, total in zip(languages, totals)]) for key in keys}


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", documents: int = 2000, most_words: int = 20_000) -> LanguageModel:
    """Learn from about `documents` texts per language and its `most_words` most frequent words.

    Rows without a language or text are ignored. The words and counts that reach the driver
    are bounded by `most_words` for each language.
    """
    docs = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).where("lang is not null and text is not null")
    shares = docs.groupBy("lang").agg((F.lit(float(documents)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    sample = docs.join(F.broadcast(shares), "lang").where(draw < F.col("share"))
    split = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word")
    counts = sample.select("lang", split).groupBy("lang", "word").agg(F.count("*").alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))).where(F.col("rank") <= most_words)
    words, ngrams = defaultdict(Counter), defaultdict(Counter)
    for lang, word, n, _ in ranked.collect():
        words[lang][word] = n
        marked = f" {word} "
        for size in range(1, LONGEST + 1):
            for i in range(len(marked) - size + 1):
                ngrams[lang][marked[i:i + size]] += n
    languages = sorted(words)
    known = _log_shares({lang: Counter({w: n for w, n in words[lang].items() if n > 1}) for lang in languages}, languages)
    frequent = {lang: Counter({g: n for g, n in ngrams[lang].items() if n > 3}) for lang in languages}
    table = np.array(list(known.values())) if known else np.zeros((0, len(languages)))
    return LanguageModel(languages, {word: i for i, word in enumerate(known)}, _log_shares(frequent, languages), table.reshape(-1, len(languages)))


def predicted_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, lang_pred and score (the posterior probability, 0 to 1) for every whole text.

    A text that is null or has no letter is `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make(batches):
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                                             names=[id_col, "lang_pred", "score"])

    narrow = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(make, f"`{id_col}` long, lang_pred string, score double")
