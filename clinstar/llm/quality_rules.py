"""Quality rules under weak supervision, in Spark's own functions only.

Two base rules reject texts with too few words, or with too many words in repeated passages.  On the
others, each further rule votes for or against a text, or abstains.  Nobody says which rules are right:
expectation-maximisation estimates from all these votes how often each rule votes which way on good and
on bad texts.  A text stays when the posterior probability that it is good is at least ``KEEP``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.sources.shared import keep

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of words
KEEP = 0.5
ANCHOR = 20  # the first guess of all rates counts like so many texts, which steadies small corpora
STEPS = 25

# For each rule: its measure, votes against a text above the first bound, votes for it up to the second.
RULES = {
    "symbols": (lambda m: m["n_symbols"] / m["n_words"], 0.3, 0.1),
    "symbol_words": (lambda m: m["n_symbol_runs"] / m["n_words"], 0.3, 0.1),
    "capitals": (lambda m: m["n_capitals"] / m["word_chars"], 0.4, 0.2),
    "repeated_words": (lambda m: m["n_repeat_words"] / m["n_words"], 0.3, 0.15),
    "repeated_lines": (lambda m: m["n_dup_lines"] / m["n_lines"], 0.5, 0.35),
    # Long texts repeat more words, so distinct words are held against a square root beyond 100 words.
    "few_distinct_words": (lambda m: 1 - m["n_distinct"] / F.sqrt(m["n_words"] * F.least(m["n_words"], F.lit(100))), 0.7, 0.35),
    "long_words": (lambda m: m["word_chars"] / m["n_words"], 15.0, 10.0),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more in the text."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.coalesce(F.least(F.get(places, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def found(ordered: Column) -> Column:
        def twice(x: Column, i: Column) -> Column:
            before = (i > 0) & (F.get(ordered, i - 1)["window"] == x["window"])
            return before | F.coalesce(F.get(ordered, i + 1)["window"] == x["window"], F.lit(False))

        return _let(F.sort_array(F.filter(ordered, twice)["place"]), covered)

    def windows(hashes: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1)
        return F.transform(places, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("window"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(placed, found))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, _let(_let(hashes, windows), count)).otherwise(0)


def measures(text: Column) -> Column:
    """The counts that the rules use, as one struct; a null text counts as an empty one."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column, lines: Column) -> Column:
        found = {
            "n_words": F.size(words),
            "word_chars": F.char_length(F.array_join(words, "")),
            "n_distinct": F.size(F.array_distinct(words)),
            "n_repeat_words": _repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_symbol_runs": F.regexp_count(text, F.lit(f"{SYMBOLS}+")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(*(value.cast("bigint").alias(name) for name, value in found.items()))

    return _let(words, lambda w: _let(lines, lambda full: counts(w, full)))


def base_failed(m: Column, least_words: int) -> Column:
    return (m["n_words"] < least_words) | (100 * m["n_repeat_words"] > MOST_REPEATED * m["n_words"])


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote: -1 against, 1 for, 0 between the bounds or for a text without words."""

    def vote(value: Column, against: float, for_: float) -> Column:
        return F.when(m["n_words"] == 0, 0).when(value > against, -1).when(value <= for_, 1).otherwise(0)

    return {name: vote(value(m), against, for_) for name, (value, against, for_) in RULES.items()}


def _posterior(votes: dict[str, Column], prior: float, rates: dict) -> Column:
    """Probability that a text with these votes is good."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for name, vote in votes.items():
        good, bad = rates[name]
        log_ratio = {v: math.log(good[v] / bad[v]) for v in (-1, 0, 1)}
        odds += F.when(vote == -1, log_ratio[-1]).when(vote == 1, log_ratio[1]).otherwise(log_ratio[0])
    return 1 / (1 + F.exp(-odds))


def estimate(patterns: DataFrame, steps: int = STEPS) -> tuple[float, dict]:
    """The share of good texts, and each rule's rates of votes on good and on bad texts.

    ``patterns`` has one row per pattern of votes and its count ``n``, at most 3 ** rules rows.
    """
    names = list(RULES)
    # At first a single vote against a text outweighs the others: kinds of bad texts rarely overlap.
    first, guess = 0.8, ({-1: 0.002, 0: 0.05, 1: 0.948}, {-1: 0.25, 0: 0.1, 1: 0.65})
    prior, rates = first, {name: guess for name in names}
    for _ in range(steps):
        quality = _posterior({name: F.col(name) for name in names}, prior, rates)
        good = patterns.withColumn("good", F.col("n") * quality).withColumn("bad", F.col("n") - F.col("good"))
        sums = [F.sum(F.when(F.col(name) == v, F.col(side)).otherwise(0.0)) for name in names for side in ("good", "bad") for v in (-1, 0, 1)]
        total_good, total_bad, *found = good.agg(F.sum("good"), F.sum("bad"), *sums).first()
        if total_good is None:
            break
        before = prior
        prior = (total_good + 1 + ANCHOR * first) / (total_good + total_bad + 2 + ANCHOR)
        values = iter(found)
        # One vote each way is added, so that no rule ever becomes certain.
        rates = {name: tuple({v: (next(values) + 1 + ANCHOR * own[v]) / (total + 3 + ANCHOR) for v in (-1, 0, 1)} for total, own in zip((total_good, total_bad), guess, strict=True)) for name in names}
        if abs(prior - before) < 1e-6:
            break
    return prior, rates


def _learn(voted: DataFrame) -> tuple[float, dict]:
    return estimate(keep(voted.where("not base_failed").groupBy(*RULES).agg(F.count("*").alias("n"))))


def _voted(documents: DataFrame, least_words: int) -> DataFrame:
    measured = documents.select(F.col("doc_id").cast("bigint"), measures(F.col("text")).alias("m"))
    return keep(measured.select("doc_id", *(f"m.{name}" for name in COUNTS), base_failed(F.col("m"), least_words).alias("base_failed"), *(v.alias(k) for k, v in votes(F.col("m")).items())))


def judge(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Judge every row of ``documents`` (doc_id, text) and add the counts behind the verdict.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    quality (the posterior probability).  Empty and null texts have no words and fail the base rules.
    """
    voted = _voted(documents, least_words)
    quality = _posterior({name: F.col(name) for name in RULES}, *_learn(voted))
    return voted.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (quality >= KEEP)).alias("kept"), quality.alias("quality"))


def good_documents(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``documents`` that :func:`judge` keeps, with all their columns."""
    prior, rates = _learn(_voted(documents, least_words))
    return documents.where(_let(measures(F.col("text")), lambda m: ~base_failed(m, least_words) & (_posterior(votes(m), prior, rates) >= KEEP)))
