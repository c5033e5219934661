"""Judge web addresses by a list of host and path rules, and by rules mined from them.

Addresses that the list decides are the labelled ones; the others say nothing about what to
block. FP-growth finds combinations of address tokens that occur often enough and nearly only
in blocked addresses. A combination whose addresses nearly all fall under one listed rule only
restates that rule, and would spread it to addresses that its author left out; what several
listed rules have in common is taken as a reason to block. Tokens that occur in exactly the same
addresses are mined as one, so a long address doesn't multiply the combinations. An inverted
index from each rule's rarest token finds the addresses that a rule matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstat.llm.storage import stored

BLOCKED = "label=block"
LISTED = "listed="
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits columns host and path, as struct(rule, verdict); null if none does.

    `rules`: (verdict, host/path). A rule fits its host and all subdomains, for paths that
    start with its path. The list is part of the query; it is meant for hand-written rules.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def address_tokens() -> Column:
    """The distinct parts of host and path; digits count as one sign."""
    parts = lambda column, mark: F.transform(F.regexp_extract_all(F.regexp_replace(column, r"\d+", "0"), F.lit(r"([^\W_]+)"), F.lit(1)), lambda t: F.concat(F.lit(mark), t))
    return F.array_sort(F.array_distinct(F.concat(parts("host", "host="), parts("path", "path="))))


def merged_tokens(addresses: DataFrame) -> DataFrame:
    """(tokens, items): each distinct token set with the tokens that always occur together joined to one item."""
    sets = stored(addresses.select("tokens").distinct(), "token_sets")
    posted = sets.select("tokens", F.explode("tokens").alias("token"))
    where = posted.groupBy("token").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("tokens")).alias("x"), F.bit_xor(F.xxhash64("tokens", F.lit(1))).alias("y"))
    together = where.groupBy("n", "x", "y").agg(F.array_sort(F.collect_list("token")).alias("same"))
    items = together.select(F.array_join("same", " ").alias("item"), F.explode("same").alias("token"))
    return posted.join(items, "token").groupBy("tokens").agg(F.collect_set("item").alias("items"))


def mined_rules(addresses: DataFrame, support: float = 0.0005, confidence: float = 0.95) -> DataFrame:
    """(tokens, confidence, support): token combinations that blocked addresses of several listed rules share.

    `addresses`: tokens, and the rule and verdict of the list. A combination that contains a
    shorter rule is left out. One that occurs in a single address can't rest on several rules, so
    the support is that of two addresses at least.
    """
    marks = F.array(F.lit(BLOCKED), F.concat(F.lit(LISTED), "rule"))
    marked = addresses.join(merged_tokens(addresses), "tokens")
    items = marked.select(F.when(F.col("verdict") == "block", F.concat("items", marks)).otherwise(F.col("items")).alias("items"))
    least = min(1.0, max(support, 1.5 / max(1, addresses.count())))
    model = FPGrowth(itemsCol="items", minSupport=least, minConfidence=confidence).fit(items)
    plain = ~F.exists("antecedent", lambda t: (t == BLOCKED) | t.startswith(LISTED))
    found = stored(model.associationRules.where(plain)
                   .select(F.array_sort("antecedent").alias("tokens"), F.element_at("consequent", 1).alias("mark"), "confidence", "support")
                   .where((F.col("mark") == BLOCKED) | F.col("mark").startswith(LISTED)), "rules")
    restated = found.where(F.col("mark") != BLOCKED).select("tokens").distinct()
    rules = found.where(F.col("mark") == BLOCKED).drop("mark").join(restated, "tokens", "left_anti")
    part = F.concat(F.transform("tokens", lambda t: F.array(t)), F.transform("tokens", lambda t: F.array_remove(F.col("tokens"), t)))
    longer = rules.where(F.size("tokens") > 1).select("tokens", F.explode(part).alias("part"))
    covered = longer.join(rules.select(F.col("tokens").alias("part")), "part").select("tokens").distinct()
    return (rules.join(covered, "tokens", "left_anti")
            .withColumn("tokens", F.array_sort(F.flatten(F.transform("tokens", lambda t: F.split(t, " "))))))


def matched_tokens(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct token sets of `tokens` that contain all tokens of some rule."""
    sets = tokens.select("tokens").distinct()
    use = sets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    ranked = rules.select(F.col("tokens").alias("rule"), F.explode("tokens").alias("token")).join(use, "token")
    index = ranked.groupBy("rule").agg(F.min(F.struct("count", "token"))["token"].alias("token"))
    posted = sets.select("tokens", F.explode("tokens").alias("token"))
    return posted.join(index, "token").where(F.size(F.array_except("rule", "tokens")) == 0).select("tokens").distinct()


def judged_addresses(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", **mining) -> DataFrame:
    """`id_col`, host, path, rule and verdict (allow or block) of every address.

    A listed rule decides where one fits. Otherwise a mined rule blocks and all else is allowed.
    """
    rows = pages.select(F.col(id_col), F.col(url_col).cast("string").alias("url"))
    host, path = host_and_path(F.col("url"))
    rows = stored(rows.select(id_col, host.alias("host"), path.alias("path")).withColumn("listed", listed_rule(rules)).withColumn("tokens", address_tokens()), "addresses")
    found = mined_rules(rows.where("listed is not null and size(tokens) > 0").select("tokens", "listed.rule", "listed.verdict"), **mining)
    hits = matched_tokens(rows.where("listed is null"), found).withColumn("hit", F.lit(True))
    return (rows.join(hits, "tokens", "left")
            .select(id_col, "host", "path", F.col("listed.rule").alias("rule"),
                    F.coalesce("listed.verdict", F.when(F.col("hit"), "block"), F.lit("allow")).alias("verdict")))
