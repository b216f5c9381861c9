"""Document quality by weak supervision: rules vote, a fitted model weighs them.

Every rule looks at one statistic of a document and votes good, votes bad or
abstains. No rule decides alone. Expectation-maximisation over all documents
estimates how often each rule is right about good and about bad documents,
without any labels; a document's posterior probability of being good then
decides. Only two hard limits stand before the vote: too few words, and too
many repeated five-word windows. The model is fitted on what passes them.

All per-document work is built-in Spark expressions. The model is fitted on
the counts of vote patterns, a table of at most 3**rules rows however many
documents there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, written

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_POSTERIOR = 0.5


@dataclass(frozen=True)
class Rule:
    """Votes good up to `good`, bad from `bad` on, and abstains between."""

    name: str
    value: str
    good: float
    bad: float


#: Shares that speak against running prose. Ratios are per word or per letter.
RULES = (
    Rule("symbols", "n_symbols / n_words", 0.05, 0.3),
    Rule("punctuation", "n_punctuation / n_words", 0.4, 0.8),
    Rule("capitals", "n_capitals / greatest(word_chars, 1)", 0.12, 0.5),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.05, 0.3),
    Rule("repeated_words", "n_repeat_words / n_words", 0.02, 0.1),
    Rule("unfinished_lines", "1 - n_sentence_ends / n_lines", 0.35, 0.9),
    Rule("word_length", "abs(word_chars / n_words - 6) / 6", 0.6, 1.2),
    Rule("digits", "n_digits / greatest(word_chars, 1)", 0.08, 0.3),
)


def _let(value: Column, body) -> Column:
    """`body` of `value`, with `value` computed once rather than at each mention."""
    return F.transform(F.array(value), body)[0]


def _removed(text: Column, chars: str) -> Column:
    """How many characters of `text` are among `chars`."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _repeated_words(words: Column) -> Column:
    """Words covered by a five-word window that occurs at least twice."""

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*(w[i + k] for k in range(WINDOW))))

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def starts(p: Column) -> Column:
            again = lambda x, k: ((k > 0) & (F.get(p, k - 1)["h"] == x["h"])) | (F.get(p, k + 1)["h"] == x["h"])
            return F.sort_array(F.transform(F.filter(p, again), lambda x: x["i"]))

        def words_in(s: Column) -> Column:
            steps = F.transform(s, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

        return _let(placed, lambda p: _let(starts(p), words_in))

    some = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long"))
    return _let(words, lambda w: F.when(F.size(w) > WINDOW, _let(windows(w), some)).otherwise(F.lit(0).cast("long")))


def text_statistics(docs: DataFrame) -> DataFrame:
    """The columns of `docs`, and per document what the rules look at."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    line_stats = _let(
        lines,
        lambda a: F.struct(
            F.size(a).cast("long").alias("n_lines"),
            (F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
            F.size(F.filter(a, lambda x: F.rtrim(x).rlike(r"[.!?:;\"')]$"))).cast("long").alias("n_sentence_ends"),
        ),
    )
    word_stats = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    return (
        docs.withColumn("w", word_stats)
        .withColumn("l", line_stats)
        .withColumn("word_chars", F.length(F.translate(text, SPACES, "")).cast("long"))
        .withColumn("n_symbols", _removed(text, SYMBOLS).cast("long"))
        .withColumn("n_punctuation", _removed(text, PUNCTUATION).cast("long"))
        .withColumn("n_capitals", _removed(text, capitals).cast("long"))
        .withColumn("n_digits", _removed(text, "0123456789").cast("long"))
        .select(
            *docs.columns,
            "w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words",
            "l.n_lines", "l.n_sentence_ends", "n_punctuation", "n_capitals", "n_digits",
        )
    )


def _vote(rule: Rule) -> Column:
    value = F.expr(rule.value)
    return F.when(value <= rule.good, 1).when(value >= rule.bad, -1).otherwise(0)


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over counted vote patterns.

    Returns the log odds that a document is good before any vote, and for
    each rule the log odds that each of its votes adds; an abstention adds
    nothing. Starts from what the rules are made for: a defect found is strong
    evidence, its absence is weak. Counts are smoothed by one vote, so a rule
    that never errs keeps finite weight.
    """
    rules = len(patterns[0][0]) if patterns else 0
    prior, weights = math.log(9.0), [{1: 0.2, -1: -5.0, 0: 0.0} for _ in range(rules)]
    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        good = 0.0
        seen = [{1: [1.0, 0.5], -1: [0.5, 1.0]} for _ in range(rules)]
        for votes, n in patterns:
            odds = prior + sum(w[v] for w, v in zip(weights, votes, strict=True))
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            good += p * n
            for k, v in enumerate(votes):
                if v:
                    seen[k][v][0] += p * n
                    seen[k][v][1] += (1 - p) * n
        prior = math.log((good + 1) / (total - good + 1))
        for k, s in enumerate(seen):
            of_good, of_bad = s[1][0] + s[-1][0], s[1][1] + s[-1][1]
            # A vote may not count against its own meaning: rules are at least as good as chance.
            weights[k] = {
                1: max(0.0, math.log(s[1][0] / of_good) - math.log(s[1][1] / of_bad)),
                -1: min(0.0, math.log(s[-1][0] / of_good) - math.log(s[-1][1] / of_bad)),
                0: 0.0,
            }
    return prior, weights


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The columns of `docs` but text, its statistics, base_failed, posterior and kept, one row per row.

    A null text counts as empty; it has no words and fails the base limits,
    as does every text of fewer than 10 words. Repeated rows are judged alike.
    Columns of `docs` named like a result are dropped. An empty table gives
    an empty result.
    """
    added = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_sentence_ends"}
    added |= {"n_punctuation", "n_capitals", "n_digits", "base_failed", "posterior", "kept", "w", "l", "votes"}
    docs = docs.select(*(f"`{c}`" for c in docs.columns if c not in added))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    stats = text_statistics(docs).withColumn("base_failed", failed)
    stats = written(stats.drop("text"), "quality")
    votes = [_vote(r) for r in RULES]
    counted = stats.filter("not base_failed").groupBy(F.array(*votes).alias("votes")).count().collect()
    patterns = sorted((tuple(r["votes"]), r["count"]) for r in counted)
    prior, weights = fit_votes(patterns)
    odds = F.lit(prior)
    for vote, w in zip(votes, weights, strict=False):
        odds = odds + F.when(vote == 1, w[1]).when(vote == -1, w[-1]).otherwise(0.0)
    posterior = F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-odds))).otherwise(0.0)
    return stats.withColumn("posterior", posterior).withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= MIN_POSTERIOR))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that are kept, with all their columns, whatever these are named."""
    whole = F.struct(*(f"`{c}`" for c in docs.columns)).alias("document")
    return quality_verdicts(docs.select(whole, "text")).filter("kept").select("document.*")


def run_quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    verdicts = quality_verdicts(read_table(spark, tables, "documents").select("doc_id", "text"))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior"
    )
