"""Weakly supervised quality rules.

Each rule votes a document good (1) or bad (-1), or abstains (0). No rule is trusted as such:
expectation-maximisation over the vote patterns of the whole corpus estimates how often each
rule is right, and a document is kept by the posterior probability that it is good. All work
on texts uses built-in functions, inside one pass without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import bind

SPACE = r"[ \t-\r]+"
WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Measure, then the ratio at or below which the rule votes good and above which it votes bad.
#: Between the two it abstains. Ratios are per word, or per character where the name says so.
RULES: dict[str, tuple[float, float]] = {
    "symbols_per_word": (0.02, 0.2),
    "repeated_windows": (0.02, 0.3),
    "duplicate_lines": (0.1, 0.5),
    "repeated_neighbours": (0.03, 0.2),
    "capital_words": (0.1, 0.5),
    "exclamations_per_word": (0.05, 0.3),
    "symbol_endings": (0.02, 0.2),
}
#: Too few words to judge the ratios; the length rule votes bad below the first, good from the second.
FEW_WORDS, ENOUGH_WORDS = 20, 50


def _windows(words: Column) -> Column:
    """Hash of each run of WINDOW consecutive words, from the hashes of the words."""
    return F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    ).otherwise(F.array().cast("array<bigint>"))


def _covered(hashes: Column) -> Column:
    """Words inside windows that occur at least twice in a text."""
    # In hash order a repeated window has an equal neighbour; back in text order, each repeated
    # window adds the words up to the next one, WINDOW at most.
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = bind(placed, lambda p: F.array_sort(F.filter(F.transform(p, lambda x, k: F.when(
        (x.h == F.get(p, k - 1).h) | (x.h == F.get(p, k + 1).h), x.i)), lambda i: i.isNotNull())))
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda s, i: F.struct(
        (s.n + F.least(i - s.last, F.lit(WINDOW))).alias("n"), i.alias("last")), lambda s: s.n)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures and votes of ``text`` (replaced if present); null has no words.

    ``n_words`` (runs without ASCII white space), ``word_chars`` (their code points),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in 8-word windows found twice or more) and ``votes``, an
    array with the vote of each rule and, last, that of the length.
    """
    text_ = F.coalesce(F.col(text), F.lit(""))
    kept = docs.drop("_words", "_ratios", "votes", *MEASURES)
    words = F.filter(F.split(text_, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text_, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    df = kept.withColumn("_words", words)
    hashes = F.transform("_words", lambda w: F.xxhash64(w))
    n = F.size("_words")
    repeated = bind(hashes, lambda h: bind(_windows(h), lambda x: F.when(
        F.size(F.array_distinct(x)) == F.size(x), 0).otherwise(_covered(x))))
    neighbours = bind(hashes, lambda h: F.size(F.filter(
        F.sequence(F.lit(0), F.size(h)), lambda i: F.get(h, i) == F.get(h, i - 1))))
    df = df.withColumns({
        "n_words": n.cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count(text_, F.lit(r"[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
        "n_repeat_words": repeated.cast("bigint"),
        "_ratios": F.struct(
            neighbours.alias("neighbours"), F.size(lines).alias("lines"),
            F.regexp_count(text_, F.lit(r"\b\p{Lu}{2,}\b")).alias("capitals"),
            F.regexp_count(text_, F.lit("!")).alias("exclamations"),
            F.regexp_count(text_, F.lit(r"[#*$%&|<>](?=\s|$)")).alias("endings")),
    })
    per_word = lambda c: c / F.greatest(F.col("n_words"), F.lit(1))
    ratios = {
        "symbols_per_word": per_word(F.col("n_symbols")),
        "repeated_windows": per_word(F.col("n_repeat_words")),
        "duplicate_lines": F.col("n_dup_lines") / F.greatest(F.col("_ratios.lines"), F.lit(1)),
        "repeated_neighbours": per_word(F.col("_ratios.neighbours")),
        "capital_words": per_word(F.col("_ratios.capitals")),
        "exclamations_per_word": per_word(F.col("_ratios.exclamations")),
        "symbol_endings": per_word(F.col("_ratios.endings")),
    }
    votes = [F.when(ratios[name] <= good, 1).when(ratios[name] > bad, -1).otherwise(0) for name, (good, bad) in RULES.items()]
    votes.append(F.when(F.col("n_words") < FEW_WORDS, -1).when(F.col("n_words") >= ENOUGH_WORDS, 1).otherwise(0))
    return df.withColumn("votes", F.array(*votes)).drop("_words", "_ratios")


@dataclass
class VoteModel:
    """Share of good documents, and per rule the chance of each vote given a bad or good document."""

    prior: float
    chances: list[dict[int, tuple[float, float]]]

    def posterior(self, votes: tuple[int, ...]) -> float:
        """Probability that a document with these votes is good."""
        odds = math.log(self.prior / (1 - self.prior))
        for vote, chance in zip(votes, self.chances):
            if vote:
                bad, good = chance[vote]
                odds += math.log(good / bad)
        return 1 / (1 + math.exp(-max(-500, min(500, odds))))


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> VoteModel:
    """Expectation-maximisation from the number of documents with each vote pattern.

    Starts from the share of good votes. Rules that abstain say nothing. The counts are
    smoothed, so no vote is ever taken as certain.
    """
    rules = len(next(iter(patterns), ()))
    total = sum(patterns.values())
    belief = {v: (1 + 0.98 * sum(x > 0 for x in v)) / (2 + sum(x != 0 for x in v)) if min(v) >= 0 else 0.1 for v in patterns}
    model = VoteModel(0.5, [])
    for _ in range(rounds):
        good = sum(n * belief[v] for v, n in patterns.items())
        chances = []
        for k in range(rules):
            seen = {-1: [0.5, 0.05], 1: [0.5, 1.0]}
            for v, n in patterns.items():
                if v[k]:
                    seen[v[k]][0] += n * (1 - belief[v])
                    seen[v[k]][1] += n * belief[v]
            sums = [seen[-1][i] + seen[1][i] for i in (0, 1)]
            chances.append({vote: (seen[vote][0] / sums[0], seen[vote][1] / sums[1]) for vote in (-1, 1)})
        model = VoteModel((good + 1) / (total + 2), chances)
        now = {v: model.posterior(v) for v in patterns}
        moved = max((abs(now[v] - belief[v]) for v in patterns), default=0)
        belief = now
        if moved < 1e-6:
            break
    return model


def judge(measured: DataFrame, threshold: float = 0.5) -> tuple[DataFrame, VoteModel]:
    """Measured documents with ``quality_probability`` and ``is_good``, and the fitted model.

    The patterns of a handful of three-way votes are counted over all rows; only those counts
    reach the driver. Pass a written table, since it is read twice. An empty table gives no rows.
    """
    patterns = {tuple(r.votes): r["count"] for r in measured.groupBy("votes").count().collect()}
    model = estimate(patterns)
    odds = F.lit(math.log(model.prior / (1 - model.prior)))
    for k, chance in enumerate(model.chances):
        vote = F.get("votes", F.lit(k))
        odds = odds + F.when(vote == 1, math.log(chance[1][1] / chance[1][0])).when(vote == -1, math.log(chance[-1][1] / chance[-1][0])).otherwise(0.0)
    probability = 1 / (1 + F.exp(-odds))
    return measured.withColumn("quality_probability", probability).withColumn("is_good", F.col("quality_probability") >= threshold), model
