"""Quality filtering by weak supervision.

Two plain limits come first and always reject.  For the rest, each rule looks at
one statistic of a text and votes good, votes bad or abstains.  How far each rule
can be trusted is not set by hand: expectation-maximisation estimates it from how
the rules agree over all these documents, and a document stays if the resulting
probability of good quality is at least one half.  Every way of going bad shows in
two statistics or more, so rules confirm each other, and one that is alone with its
bad vote can be outvoted.

Everything that touches a document is a built-in column expression.  Only
the number of documents per combination of votes, at most 3 to the power of
the number of rules, reaches the caller's process.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.session import ensure_checkpoint_dir

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5  # words
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Change of every probability below which the estimate is final.
SETTLED = 1e-7
#: Statistic, bound up to which a rule votes good, bound from which it votes bad.
RULES = [
    ("symbols_per_word", 0.02, 0.10),
    ("set_off_symbols_per_word", 0.01, 0.05),
    ("other_character_share", 0.08, 0.12),
    ("duplicate_line_share", 0.30, 0.50),
    ("repeated_word_share", 0.10, 0.20),
    ("capital_share", 0.15, 0.40),
    ("capital_word_share", 0.10, 0.40),
    ("word_length_off", 2.5, 5.0),
]


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five found twice or more in the text.

    Windows are sorted as 64-bit numbers: a hash above, the place below, in
    as many bits as the text needs.  Neighbours with equal hashes are repeats.
    """
    def count(windows: Column) -> Column:
        bits = F.ceil(F.log2(F.size(windows) + F.lit(2.0))).cast("int")
        keyed = F.transform(windows, lambda h, i: F.call_function(
            "shiftleft", h, bits).bitwiseOR(i.cast("long")))
        return _with(F.struct(F.sort_array(keyed).alias("k"), bits.alias("b")), repeated)

    def repeated(s: Column) -> Column:
        hashed = lambda key: F.call_function("shiftright", key, s["b"])
        same = lambda key, i: (
            (F.coalesce(hashed(F.get(s["k"], i - 1)) == hashed(key), F.lit(False)))
            | (F.coalesce(hashed(F.get(s["k"], i + 1)) == hashed(key), F.lit(False))))
        place = lambda key: key - F.call_function("shiftleft", hashed(key), s["b"])
        return _with(F.sort_array(F.transform(F.filter(s["k"], same), place)), covered)

    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda a, x: a + x)

    def windows(h: Column) -> Column:
        return F.transform(F.slice(h, 1, F.size(h) - (WINDOW - 1)), lambda first, i: F.xxhash64(
            first, *(F.get(h, i + k) for k in range(1, WINDOW))))

    none = F.lit(0).cast("long")
    return F.when(F.size(words) > WINDOW, _with(
        _with(F.transform(words, lambda w: F.xxhash64(w)), windows),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), none).otherwise(
            _with(w, count)))).otherwise(none)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the struct ``quality`` with the counts and shares the rules use.

    Null text counts as empty; every statistic of an empty text is 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")

    def counts(s: Column) -> Column:
        return F.struct(
            F.size(s["w"]).cast("long").alias("n_words"),
            F.length(F.array_join(s["w"], "")).cast("long").alias("word_chars"),
            count(r"[#*$%&|<>]").alias("n_symbols"),
            (F.size(s["l"]) - F.size(F.array_distinct(s["l"]))).cast("long").alias("n_dup_lines"),
            _repeated_words(s["w"]).alias("n_repeat_words"),
            F.size(s["l"]).cast("long").alias("n_lines"),
            count("[A-ZÀ-ÖØ-Þ]").alias("n_capitals"),
            count(r"(?<!\p{L})\p{Lu}{2,}+(?!\p{L})").alias("n_capital_words"),
            count(r"[#*$%&|<>]{2,}+|(?<=\s)[#*$%&|<>](?=\s)").alias("n_set_off_symbols"),
            count(r"[^\p{L}\p{M}\s]").alias("n_other_characters"))

    return docs.withColumn("quality", _with(F.struct(words.alias("w"), lines.alias("l")), counts))


def _shares(q: Column) -> dict[str, Column]:
    part = lambda a, b: F.coalesce(F.try_divide(q[a], q[b]), F.lit(0.0))
    return {
        "symbols_per_word": part("n_symbols", "n_words"),
        "set_off_symbols_per_word": part("n_set_off_symbols", "n_words"),
        "other_character_share": part("n_other_characters", "word_chars"),
        "duplicate_line_share": part("n_dup_lines", "n_lines"),
        "repeated_word_share": part("n_repeat_words", "n_words"),
        "capital_share": part("n_capitals", "word_chars"),
        "capital_word_share": part("n_capital_words", "n_words"),
        "word_length_off": F.abs(part("word_chars", "n_words") - 5.5),
    }


def votes(q: Column) -> Column:
    """Votes of all rules: 1 good, -1 bad, 0 abstains."""
    shares = _shares(q)
    return F.array(*(F.when(shares[name] <= good, 1).when(shares[name] >= bad, -1).otherwise(0)
                     for name, good, bad in RULES))


def estimate(patterns: list[tuple[list[int], int]], rounds: int = 2000) -> list[dict[int, float]]:
    """What each vote of each rule says about quality, as log odds.

    ``patterns`` holds combinations of votes with their number of documents.  Most
    rules have nothing against most texts, so in the first guess a bad vote weighs as
    much as half of the rules' good ones; from there on only agreement counts.  Both
    classes start with one imaginary document for every vote, so no vote is ever
    certain.  The last entry holds the log odds of good quality before any vote.
    """
    chance = lambda odds: 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
    good = [chance(v.count(1) - v.count(-1) * len(RULES) / 2) for v, _ in patterns]
    total = sum(n for _, n in patterns)
    odds: list[dict[int, float]] = []
    for _ in range(rounds):
        weight = sum(p * n for p, (_, n) in zip(good, patterns, strict=True))
        odds = []
        for rule in range(len(RULES)):
            among_good, among_all = dict.fromkeys((-1, 0, 1), 0.0), dict.fromkeys((-1, 0, 1), 0)
            for p, (v, n) in zip(good, patterns, strict=True):
                among_good[v[rule]] += p * n
                among_all[v[rule]] += n
            odds.append({vote: math.log((a + 1) / (weight + 3)) - math.log(
                (among_all[vote] - a + 1) / (total - weight + 3)) for vote, a in among_good.items()})
        odds.append({0: math.log((weight + 1) / (total - weight + 1))})
        before, good = good, [
            chance(odds[-1][0] + sum(o[x] for o, x in zip(odds, v, strict=False))) for v, _ in patterns]
        if max(abs(p - q) for p, q in zip(good, before, strict=True)) < SETTLED:
            break
    return odds


def judge(docs: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Rate every row of ``docs``.

    Adds the struct ``quality`` (counts), ``base_failed`` (fewer than ten
    words, or over a fifth of the words in repeated windows), ``good``
    (probability of good quality) and ``kept``.  Every row stays, repeated
    rows and rows with nulls too; null and empty texts fail.  An empty table
    gives an empty result.  Without ``keep_text`` the text column goes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rated = measure(docs, text_col).withColumn("_votes", votes(F.col("quality")))
    q = F.col("quality")
    rated = rated.withColumn("base_failed", (q["n_words"] < MIN_WORDS) | (
        100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])).drop(
        *(() if keep_text else (text_col,))).checkpoint()
    # Rejected documents, such as those of a few words, would say little about the rules.
    patterns = rated.where("NOT base_failed").groupBy("_votes").count().collect()
    odds = estimate([(r["_votes"], r["count"]) for r in patterns]) if patterns else [{0: 0.0}] * (
        len(RULES) + 1)
    total = F.lit(odds[-1][0])
    for rule, entry in enumerate(odds[:-1]):
        vote = F.element_at("_votes", rule + 1)
        total = total + F.when(vote == 1, entry.get(1, 0.0)).when(
            vote == -1, entry.get(-1, 0.0)).otherwise(entry[0])
    return rated.withColumn("good", 1 / (1 + F.exp(-total))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good") >= 0.5)).drop("_votes")
