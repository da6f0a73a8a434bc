"""Quality rules that vote, and a model of how far each vote can be trusted.

Each rule looks at one trait of a text and votes good, votes bad or abstains.  No labels are
needed: expectation-maximisation over the vote patterns of the whole corpus estimates how
often each rule is right about good and about bad texts, and from that how likely a text is
good.  A text goes if that is improbable, not because a single rule failed it.

All of it is column expressions; only one row per vote pattern (at most 3 to the number of
rules) takes part in the estimation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carescore.session import shared_dir

WHITE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5
ITERATIONS = 25
#: Estimates stay in these ranges.  There are many kinds of bad text and each rule sees few of
#: them, but good texts seldom fail a rule; so no vote ever counts against its own sense.
ON_BAD_RANGE, ON_GOOD_RANGE = (0.1, 0.995), (0.9, 0.995)
GOOD_RANGE = (0.5, 0.99)
RULES = ("symbols", "repetition", "duplicate_lines", "capitals", "marks", "letters", "word_length")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_other")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs more than once.

    Windows become numbers: a hash in the high bits, their position in the low ones.  Once
    sorted, equal windows are neighbours.
    """

    def count(words: Column) -> Column:
        n = F.size(words)
        span = F.expr("1L") * F.pow(F.lit(2), F.ceil(F.log2(n))).cast("long")  # over every position

        def from_keys(keys: Column, span: Column) -> Column:
            alike = lambda x, i: F.coalesce(F.get(keys, i).bitwiseXOR(x).between(F.lit(0), span - 1), F.lit(False))
            repeats = F.filter(keys, lambda x, i: alike(x, i - 1) | alike(x, i + 1))
            places = F.sort_array(F.transform(repeats, lambda x: x.bitwiseAND(span - 1)))
            start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
            step = lambda a, x: F.struct(x.alias("last"), (a["n"] + F.least(F.lit(3), x - a["last"])).alias("n"))
            return F.aggregate(places, start, step, lambda a: a["n"])

        window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        keys = lambda span: F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), lambda i: window(i).bitwiseAND(-span).bitwiseOR(i.cast("long"))))
        counted = _let(span, lambda span: _let(keys(span), lambda k: from_keys(k, span)))
        return F.when(n < 4, F.lit(0).cast("long")).otherwise(counted)

    return _let(words, count)


def measures(text: Column) -> list[Column]:
    """The traits that the rules look at. A null text is empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"{WHITE}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).alias("n_repeat_words")))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    return [of_words.alias("of_words"), of_lines.alias("of_lines"), count(SYMBOLS).alias("n_symbols"), count(r"\p{Lu}").alias("n_capitals"), count("[!?]").alias("n_marks"), count(r"[^\p{L}\p{N}\s]").alias("n_other")]


def measured(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The columns named in ``keep`` and one struct ``measures`` per row."""
    parts = measures(F.col(text_col))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.struct(*parts).alias("parts"))
    found = {name: F.col(f"parts.{name}") for name in ("n_symbols", "n_capitals", "n_marks", "n_other")}
    found |= {name: F.col(f"parts.of_words.{name}") for name in ("n_words", "word_chars", "n_repeat_words")}
    found |= {name: F.col(f"parts.of_lines.{name}") for name in ("n_lines", "n_dup_lines")}
    return rows.select("row", F.struct(*[found[name].alias(name) for name in MEASURES]).alias("measures"))


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> Column:
    """The rules' votes on the column ``measures``, in the order of ``RULES``: 1 good, -1 bad, 0 none."""
    m = {name: F.col(f"measures.{name}") for name in MEASURES}
    n, chars = m["n_words"], m["word_chars"]
    by_rule = {
        "symbols": _vote(10 * m["n_symbols"] > n, 100 * m["n_symbols"] <= n),
        "repetition": _vote(5 * m["n_repeat_words"] > n, 50 * m["n_repeat_words"] <= n),
        "duplicate_lines": _vote(5 * m["n_dup_lines"] > m["n_lines"], (m["n_dup_lines"] == 0) & (m["n_lines"] > 2)),
        "capitals": _vote(10 * m["n_capitals"] > 3 * chars, 10 * m["n_capitals"] <= chars),
        "marks": _vote(5 * m["n_marks"] > n, 50 * m["n_marks"] <= n),
        "letters": _vote(7 * m["n_other"] > chars, 20 * m["n_other"] <= chars),
        "word_length": _vote((chars < 2 * n) | (chars > 12 * n), (chars >= 3 * n) & (chars <= 9 * n)),
    }
    return F.array(*[by_rule[rule] for rule in RULES])


def base_failed() -> Column:
    """Too short a text, or one that mostly repeats itself."""
    n = F.col("measures.n_words")
    return (n < MIN_WORDS) | (100 * F.col("measures.n_repeat_words") > MAX_REPEAT_PERCENT * n)


@dataclass
class RuleModel:
    """good: share of good texts; on_bad, on_good: how often each rule's votes are right on such texts."""

    good: float
    on_bad: list[float]
    on_good: list[float]

    def column(self) -> Column:
        return F.struct(F.lit(self.good).alias("good"), F.array(*map(F.lit, self.on_bad)).alias("on_bad"), F.array(*map(F.lit, self.on_good)).alias("on_good"))


def probability(model: Column, vote: Column) -> Column:
    """How likely a text with these votes is good."""

    def odds(total: Column, i: Column) -> Column:
        on_bad, on_good, v = model["on_bad"][i], model["on_good"][i], vote[i]
        return total + F.when(v == 1, F.log(on_good / (1 - on_bad))).when(v == -1, F.log((1 - on_good) / on_bad)).otherwise(0.0)

    prior = F.log(model["good"] / (1 - model["good"]))
    return 1 / (1 + F.exp(-F.aggregate(F.sequence(F.lit(0), F.lit(len(RULES) - 1)), prior, odds)))


def _improved(model: Column, patterns: Column) -> Column:
    """One round: how many texts of each pattern are good by this model, and the model that fits that best."""

    def refit(rows: Column) -> Column:
        total = lambda value: F.aggregate(rows, F.lit(0.0), lambda a, r: a + value(r))
        within = lambda x, low, high: F.least(F.lit(high), F.greatest(F.lit(low), x))
        share = lambda part, whole: (total(part) + 1) / (total(whole) + 2)
        of = lambda held, value: F.when(held, value).otherwise(0.0)
        rules = F.sequence(F.lit(0), F.lit(len(RULES) - 1))
        found = lambda i: share(lambda r: of(r["votes"][i] == -1, r["n"] - r["good"]), lambda r: of(r["votes"][i] != 0, r["n"] - r["good"]))
        passed = lambda i: share(lambda r: of(r["votes"][i] == 1, r["good"]), lambda r: of(r["votes"][i] != 0, r["good"]))
        return F.struct(
            within(share(lambda r: r["good"], lambda r: r["n"]), *GOOD_RANGE).alias("good"),
            F.transform(rules, lambda i: within(found(i), *ON_BAD_RANGE)).alias("on_bad"),
            F.transform(rules, lambda i: within(passed(i), *ON_GOOD_RANGE)).alias("on_good"),
        )

    return _let(F.transform(patterns, lambda p: F.struct(p["votes"].alias("votes"), p["n"].alias("n"), (p["n"] * probability(model, p["votes"])).alias("good"))), refit)


def fit_rules(found: DataFrame) -> RuleModel:
    """Estimates the model from the votes on all rows of a table with ``measures``."""
    patterns = found.groupBy(votes().alias("votes")).agg(F.count("*").cast("double").alias("n"))
    listed = patterns.agg(F.sort_array(F.collect_list(F.struct("votes", "n"))).alias("patterns"))
    start = RuleModel(0.8, [0.3] * len(RULES), [0.98] * len(RULES)).column()
    rounds = F.aggregate(F.sequence(F.lit(1), F.lit(ITERATIONS)), start, lambda model, _: _improved(model, F.col("patterns")))
    return RuleModel(*listed.select(rounds.alias("model")).select("model.*").first())


def judged(found: DataFrame, model: RuleModel, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Adds ``base_failed``, ``probability`` and ``kept`` to a table with ``measures``."""
    scored = found.withColumn("base_failed", base_failed()).withColumn("probability", probability(model.column(), votes()))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= min_probability))


def keep_good_texts(docs: DataFrame, text_col: str = "text", min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The rows whose text passes, with all their columns.

    Null and empty texts have no words and go; repeated rows are judged alike and all stay
    or all go; an empty table stays empty.
    """
    # Written once, or the optimizer would repeat the measures in every rule.
    shared_dir(docs.sparkSession)
    found = measured(docs, text_col, docs.columns).checkpoint()
    return judged(found, fit_rules(found), min_probability).where("kept").select("row.*")


def judged_documents(spark, base_dir: str) -> DataFrame:
    """The measures, the base rules' result and the verdict for all documents."""
    shared_dir(spark)
    found = measured(spark.read.parquet(f"{base_dir}/documents.parquet"), "text", ["doc_id"]).checkpoint()
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged(found, fit_rules(found)).select("row.doc_id", *[f"measures.{m}" for m in shown], "base_failed", "kept", "probability")
