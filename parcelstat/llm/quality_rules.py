"""Quality rules with thresholds that follow the data.

Each document gets a few measures. Quantile sketches of every measure, one for each language
and source, say what is usual there; documents far beyond it are rejected, as are those that
fail two fixed base rules. Sketches of small groups are merged into one for all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstat.llm.storage import stored
from parcelstat.llm.text import SPACES

# Measures per document, each with the least spread that counts as usual variation.
LEAST_SPREAD = {"symbols": 0.01, "capitals": 0.05, "repeated_lines": 0.1, "repeated_words": 0.05}
SYMBOLS = "#*$%&|<>"


def repeated_window_words(words: Column, windows: Column, size: int = 5) -> Column:
    """Number of words in windows of `size` words that occur twice or more in the text.

    `windows` are the hashes of all windows in order. Only texts with a repeated hash are
    sorted. Each repeated window adds the words that the one before it doesn't cover.
    """
    numbered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def again(rows: Column) -> Column:
        same = lambda row, k: F.coalesce(F.get(rows, k)["h"] == row["h"], F.lit(False))
        return F.filter(rows, lambda row, k: F.when(k > 0, same(row, k - 1)).otherwise(False) | same(row, k + 1))

    found = F.transform(F.array(numbered), again)[0]
    places = F.array_sort(F.transform(found, lambda row: row["i"]))
    start = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("total"))
    covered = F.aggregate(places, start, lambda seen, i: F.struct(i.alias("last"), (seen["total"] + F.least(F.lit(size), i - seen["last"])).alias("total")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered["total"]).otherwise(F.lit(0))


def text_measures(docs: DataFrame, text: Column) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_capitals to `docs`."""
    inner = F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(SPACES))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(F.coalesce(text.cast("string"), F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    following = lambda i: [F.get(F.col("words"), i + k) for k in range(1, 5)]
    return (docs.withColumns({"words": words, "lines": lines, "inner": inner})
            .withColumn("windows", F.when(F.size("words") >= 5, F.slice(F.transform("words", lambda w, i: F.xxhash64(w, *following(i))), F.lit(1), F.size("words") - 4))
                        .otherwise(F.array().cast("array<bigint>")))
            .withColumns({
                "n_words": F.size("words").cast("long"),
                "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
                "n_symbols": F.char_length(F.regexp_replace("inner", f"[^{SYMBOLS}]+", "")).cast("long"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                "n_lines": F.size("lines"),
                "n_repeat_words": repeated_window_words(F.col("words"), F.col("windows")).cast("long"),
                "n_capitals": F.char_length(F.regexp_replace("inner", r"[^\p{Lu}]+", "")),
            }).drop("words", "lines", "inner", "windows"))


def group_thresholds(measured: DataFrame, spreads: float = 4.0, least_rows: int = 200) -> DataFrame:
    """(lang, source, limits): the highest usual value of each measure per language and source.

    The limit is the upper quartile plus `spreads` times the distance between the quartiles.
    Groups of fewer than `least_rows` documents take the limits of all documents together.
    """
    sketches = measured.groupBy("lang", "source").agg(F.count("*").alias("rows"), *(F.kll_sketch_agg_double(m).alias(m) for m in LEAST_SPREAD))
    sketches = stored(sketches, "sketches")

    def limits(frame: DataFrame) -> Column:
        at = lambda m, q: F.kll_sketch_get_quantile_double(F.col(m), F.lit(q))
        return F.struct(*((at(m, 0.75) + spreads * F.greatest(at(m, 0.75) - at(m, 0.25), F.lit(least))).alias(m) for m, least in LEAST_SPREAD.items()))

    merged = sketches.agg(*(F.kll_merge_agg_double(m).alias(m) for m in LEAST_SPREAD))
    overall = None if sketches.isEmpty() else merged.select(limits(merged).alias("limits")).first()
    overall = F.struct(*(F.lit(overall.limits[m] if overall else None).cast("double").alias(m) for m in LEAST_SPREAD))
    return stored(sketches.select("lang", "source", F.when(F.col("rows") >= least_rows, limits(sketches)).otherwise(overall).alias("limits")), "limits")


def _row_key(*columns: str):
    return F.xxhash64(*(F.col(c).cast("string") for c in columns)).alias("row_key")


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     source_col: str = "source", with_key: bool = False) -> DataFrame:
    """Measures and verdict of every document.

    Returns `id_col`, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    and kept; `with_key` adds row_key, a hash of text, language and source. A null or blank
    text has no words and fails the base rules. Rows without language or source form groups
    of their own.
    """
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
    rows = docs.select(F.col(id_col), F.col(lang_col).cast("string").alias("lang"), F.col(source_col).cast("string").alias("source"),
                       F.col(text_col).cast("string").alias("text"), _row_key(text_col, lang_col, source_col))
    measured = stored(text_measures(rows, F.col("text")).drop("text").withColumns({
        "symbols": share("n_symbols", "word_chars"), "capitals": share("n_capitals", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"), "repeated_words": share("n_repeat_words", "n_words")}), "measures")
    limits = group_thresholds(measured).select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits")
    usual = F.lit(True)
    for m in LEAST_SPREAD:
        usual = usual & (F.col(m) <= F.col("limits")[m])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")))
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & usual).alias("kept"), *["row_key"] * with_key))


def passing_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of `docs` that `quality_verdicts` keeps, unchanged."""
    columns = id_col, text_col, lang_col, source_col
    rejected = stored(quality_verdicts(docs, *columns, with_key=True).where("not kept").select(F.col(id_col).alias("rejected_id"), "row_key").distinct(), "rejected")
    same = F.col(id_col).eqNullSafe(F.col("rejected_id")) & (_row_key(text_col, lang_col, source_col) == F.col("row_key"))
    return docs.join(rejected.hint("merge"), same, "left_anti")  # rejected rows grow with the documents: never broadcast
