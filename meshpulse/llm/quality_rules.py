"""Quality filtering by weak supervision.

Each rule looks at one statistic of a text and votes for good, for bad, or
abstains. Expectation-maximisation over the vote patterns of all documents
estimates how often each rule votes which way on good and on bad texts, without
labels. A document's posterior probability of being good then decides, in
place of a rule that all tests must pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshpulse.llm.frames import boxed, documents, pin

SYMBOLS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]

#: Rule: (statistic, good up to, bad from); between the two limits, and without words, it abstains.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.05, 0.15),
    "duplicate_lines": ("try_divide(n_dup_lines - 1, n_lines)", 0.1, 0.3),
    "repetition": ("try_divide(n_repeat_words, n_words)", 0.15, 0.4),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.1, 0.3),
    "word_length": ("abs(try_divide(word_chars, n_words) - 5.5)", 2.0, 5.0),
    "shortness": ("try_divide(50, n_words)", 0.5, 1.0),
}
GOOD, ABSTAIN, BAD = 1, 0, -1
#: Expected votes (good, abstain, bad) of a rule on good and on bad texts before any data is seen. A bad text
#: usually fails one rule and passes the others, so a vote for bad is rare on either side and tells more.
PRIOR = {True: (0.94, 0.059, 0.001), False: (0.7, 0.05, 0.25)}
PRIOR_GOOD = 0.85
#: Weight of these expectations, as a share of all documents.
PRIOR_WEIGHT = 0.1
ROUNDS = 50
#: Least posterior probability of good that a document needs to stay.
THRESHOLD = 0.85


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[ \t-\r]+"), "")


def _count(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _following(array: str, by: int) -> Column:
    """``array`` without its first ``by`` elements."""
    return F.slice(array, F.lit(by + 1), F.greatest(F.size(array), F.lit(1)))


def add_statistics(df: DataFrame, text: Column) -> DataFrame:
    """``df`` with the columns STATISTICS of ``text``, without any shuffle.

    ``n_repeat_words`` hashes a text's 3-word windows. Only if some are equal are
    they sorted, so that equal ones are neighbours; the words in those count.
    """
    text = F.coalesce(text, F.lit(""))
    mixed = lambda a, b: F.xxhash64(a, b)
    pairs = F.zip_with("_words", _following("_words", 1), mixed)
    windows = F.slice(F.zip_with(pairs, _following("_words", 2), mixed), F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))
    placed = F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    equal_next = F.zip_with("_sorted", _following("_sorted", 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    covered = F.array_distinct(F.concat("_starts", F.transform("_starts", lambda i: i + 1), F.transform("_starts", lambda i: i + 2)))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    steps = (
        df.withColumns({"_text": text, "_listed": words(text)})
        .withColumns({
            "_words": F.transform("_listed", lambda w: F.xxhash64(w)), "_lines": lines, "_chars": F.length(F.array_join("_listed", "")),
            "_symbols": _count(F.col("_text"), SYMBOLS), "_capitals": _count(F.col("_text"), "A-Z"),
        }).drop("_text", "_listed")
        .withColumn("_hashes", windows)
        .withColumn("_sorted", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(placed)))
        .withColumn("_starts", F.coalesce(F.flatten(F.array_compact(equal_next)), F.array().cast("array<int>")))
    )
    return steps.withColumns({name: value.cast("long") for name, value in {
        "n_words": F.size("_words"),
        "word_chars": F.col("_chars"),
        "n_symbols": F.col("_symbols"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.size(covered),
        "n_lines": F.size("_lines"),
        "n_capitals": F.col("_capitals"),
    }.items()}).drop("_words", "_chars", "_symbols", "_capitals", "_hashes", "_sorted", "_starts", "_lines")


def votes() -> dict[str, Column]:
    """Each rule's vote on a row with STATISTICS."""
    return {
        name: F.when(F.expr(value) <= good, GOOD).when(F.expr(value) >= bad, BAD).otherwise(ABSTAIN)
        for name, (value, good, bad) in RULES.items()
    }


def fit_votes(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of good before any vote, and what each vote of each rule adds.

    ``patterns`` holds the distinct vote patterns with their numbers of
    documents: at most three to the power of the number of rules.
    """
    total = sum(n for _, n in patterns) or 1
    rules = len(RULES)
    rates = {side: [dict(zip((GOOD, ABSTAIN, BAD), PRIOR[side]))] * rules for side in PRIOR}
    good_share = PRIOR_GOOD

    def evidence() -> tuple[float, list[dict[int, float]]]:
        return math.log(good_share / (1 - good_share)), [
            {v: math.log(rates[True][r][v] / rates[False][r][v]) for v in (GOOD, ABSTAIN, BAD)} for r in range(rules)
        ]

    for _ in range(ROUNDS):
        base, weights = evidence()
        mass = {side: PRIOR_WEIGHT * total * (PRIOR_GOOD if side else 1 - PRIOR_GOOD) for side in PRIOR}
        sums = {side: [{v: mass[side] * p for v, p in zip((GOOD, ABSTAIN, BAD), PRIOR[side])} for _ in range(rules)] for side in PRIOR}
        for pattern, n in patterns:
            good = 1 / (1 + math.exp(-base - sum(weights[r][v] for r, v in enumerate(pattern))))
            for side, share in ((True, good), (False, 1 - good)):
                mass[side] += share * n
                for r, v in enumerate(pattern):
                    sums[side][r][v] += share * n
        rates = {side: [{v: x / mass[side] for v, x in rule.items()} for rule in sums[side]] for side in PRIOR}
        good_share = mass[True] / (mass[True] + mass[False])
    return evidence()


def quality(counts: DataFrame) -> Column:
    """Posterior probability of good for rows that have STATISTICS, estimated from all of ``counts``."""
    cast = votes()
    found = counts.select(*[v.alias(k) for k, v in cast.items()]).groupBy(*cast).count().collect()
    base, weights = fit_votes([(tuple(row[k] for k in cast), row["count"]) for row in found])
    log_odds = F.lit(base)
    for rule, vote in zip(weights, cast.values()):
        log_odds = log_odds + F.when(vote == GOOD, rule[GOOD]).when(vote == BAD, rule[BAD]).otherwise(rule[ABSTAIN])
    return 1 / (1 + F.exp(-log_odds))


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def keep_good(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` (with a ``text`` column) that pass, all columns unchanged.

    A row goes when it fails the base test or its quality is under
    ``threshold``. NULL texts count as empty and go; NULLs elsewhere, repeated
    rows and extra columns do not matter. An empty table stays empty.
    """
    described = add_statistics(boxed(docs), F.col("row.text"))
    good = quality(pin(described.select(*STATISTICS))) >= threshold
    # Testing the row number too keeps the filter above the statistics; pushed below, it would compute them once per mention.
    numbered = described.withColumn("_row", F.monotonically_increasing_id())
    return numbered.where((F.col("_row") >= 0) & ~base_failed() & good).select("row.*")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics, estimated quality and verdict for every document."""
    described = pin(add_statistics(documents(spark, tables_dir, "doc_id", "text"), F.col("text")).drop("text"))
    good = quality(described)
    return described.select(
        "doc_id", *STATISTICS[:5], base_failed().alias("base_failed"),
        (~base_failed() & (good >= THRESHOLD)).alias("kept"), good.alias("quality"),
    )
