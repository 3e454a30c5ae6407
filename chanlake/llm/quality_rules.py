"""Text quality from rules of thumb that vote.

Each rule looks at one statistic of a text and votes good or bad, or abstains
where the statistic tells nothing. No rule can reject a text alone. How far each
one is to be trusted is estimated without labels, by expectation-maximisation over
the votes of all texts, and a text stays if its probability of being good is one
half or more.

Statistics and votes are column expressions; only the number of texts per vote
pattern, 2,187 at most, is brought together for the estimate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake import session

BLANKS = r"[ \t\n\x0B\f\r]"
WINDOW = 8


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and counts, all long. A null text is an empty one.

    n_words; word_chars: letters in words; n_symbols: characters of ``#*$%&|<>``; n_dup_lines: lines with a
    word that equal an earlier one; n_repeat_words: words in eight-word runs that the text has more than once;
    n_capitals and n_shouts: capitals A-Z and exclamation marks; n_marks: characters in words other than letters and
    digits. Repeated rows are counted each.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.filter(F.split(text, f"{BLANKS}+"), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.translate(x, " \t\x0b\f\r", "") != "")
    without = lambda letters: F.length("text") - F.length(F.regexp_replace("text", letters, ""))
    docs = docs.select(
        "doc_id", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        without(r"[#*$%&|<>]+").alias("n_symbols"), without("[A-Z]+").alias("n_capitals"), without("!+").alias("n_shouts"),
        F.length(F.regexp_replace("text", r"[\p{L}\p{M}\p{Nd} \t\n\x0B\f\r]+", "")).alias("n_marks"),
        lines.alias("lines"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    run = F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.col("n_words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))))
    docs = docs.withColumn("runs", run).withColumn("n_dup_lines", F.size("lines") - F.size(F.array_distinct("lines"))).drop("lines", "hashes")
    # Most texts repeat no run; only the others are sorted.
    repeats = F.size("runs") > F.size(F.array_distinct("runs"))
    docs = docs.withColumn("runs", F.when(repeats, F.array_sort(F.transform("runs", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))))
    same = lambda x, i: (x["run"] == F.get("runs", i - 1)["run"]) | (x["run"] == F.get("runs", i + 1)["run"])
    docs = docs.withColumn("runs", F.array_sort(F.transform(F.filter("runs", lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"])))
    covered = F.transform("runs", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("runs", i + 1) - at, F.lit(WINDOW))))
    docs = docs.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0))).drop("runs")
    return docs.select("doc_id", *(F.col(c).cast("long") for c in docs.columns[1:]))


def share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, Column]:
    """The vote of each rule on a row of ``text_statistics``."""
    between = lambda value, good, bad: F.when(value >= bad, 0).when(value < good, 2).otherwise(1)
    length = share("word_chars", "n_words")
    return {
        "symbols": between(share("n_symbols", "n_words"), 0.05, 0.2),
        "capitals": between(share("n_capitals", "word_chars"), 0.15, 0.4),
        "shouts": between(share("n_shouts", "n_words"), 0.05, 0.3),
        "word length": F.when((length < 2) | (length > 15), 0).when((length >= 3) & (length <= 10), 2).otherwise(1),
        "repeated words": between(share("n_repeat_words", "n_words"), 0.1, 0.3),
        "repeated lines": between(share("n_dup_lines", "n_words"), 0.01, 0.05),
        "marks": between(share("n_marks", "word_chars"), 0.06, 0.1),
    }


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of a good text for each vote pattern, from (pattern, texts), by expectation-maximisation.

    It starts from the rules' agreement: a text that two rules find bad is taken to be bad, one that a single rule
    finds bad is left open. So a rule gains weight by agreeing with others, and loses it by voting alone.
    """
    good = {p: (0.95, 0.5, 0.05)[min(p.count(0), 2)] for p, _ in patterns}
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        part = (sum(n * good[p] for p, n in patterns) + 1) / (total + 2)
        rates = []
        for j in range(len(patterns[0][0]) if patterns else 0):
            seen = [[1.0] * 3, [1.0] * 3]  # votes on good and on bad texts
            for p, n in patterns:
                seen[0][p[j]] += n * good[p]
                seen[1][p[j]] += n * (1 - good[p])
            rates.append([math.log(seen[0][v] / sum(seen[0]) / (seen[1][v] / sum(seen[1]))) for v in range(3)])
        for p, _ in patterns:
            odds = math.log(part / (1 - part)) + sum(r[v] for r, v in zip(rates, p, strict=True))
            good[p] = 1 / (1 + math.exp(-max(-500, min(500, odds))))
    return good


def judge_quality(docs: DataFrame) -> DataFrame:
    """``text_statistics`` of every row of ``docs``, with ``quality``, the probability of a good text."""
    stats = session.materialize_once(text_statistics(docs), "text-statistics")
    votes = list(rules().values())
    code = sum((v * 3 ** i for i, v in enumerate(votes)), F.lit(0))
    counts = stats.groupBy(code.alias("code")).count().collect()  # one row per vote pattern
    pattern = lambda c: tuple(c // 3 ** i % 3 for i in range(len(votes)))
    good = estimate([(pattern(r.code), r["count"]) for r in sorted(counts)])
    table = F.create_map(*(F.lit(x) for r in counts for x in (r.code, good[pattern(r.code)]))) if counts else F.lit(None).cast("map<int,double>")
    return stats.withColumn("quality", F.element_at(table, code))
