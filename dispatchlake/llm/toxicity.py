"""Toxicity scores from two Kneser-Ney language models.

One model is estimated from toxic texts and one from ordinary texts.  As in
Kneser-Ney smoothing, a word counts by the number of different words it follows,
so a passage that is copied a thousand times weighs no more than once.  Both
models discount what they have seen and pass the rest on to a distribution they
share.  Where the classes differ by no more than chance or a small factor, the
shared counts stand for both, so rare expressions and the mix of languages say
nothing.  Where a word follows few different words, the number of texts that hold
it, copies counted once, stands in for them.  A text's evidence is the difference of its log-likelihoods under both
models per word, and a logistic curve, fitted on labelled texts the models have
not seen, turns it into a probability.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.batches import row_slices
from dispatchlake.llm.samples import bounded_sample, one_of_each
from dispatchlake.session import sized_broadcast

#: Labelled texts that the logistic curve is fitted on; more are sampled down to about this number.
MAX_SAMPLE = 20_000
#: Different words a word must follow for them to be its evidence; below that, texts are.
MIN_CONTEXTS = 4
DISCOUNT = 0.75
#: Standard deviations and factor by which the classes must differ on a word.
CHANCE, FACTOR = 4.0, 3.0
WORD = re.compile(r"[^\W\d_]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with the word before each, every pair once per class and slice; and,
    without a word before, each word with the shares of the texts that hold it."""
    for part in row_slices(batches):
        pairs, texts = set(), defaultdict(float)
        for toxic, text, share in zip(*(c.to_pylist() for c in part.columns), strict=True):
            words = _words(text)
            pairs.update(zip(repeat(toxic), words, ["", *words]))
            for word in set(words):
                texts[toxic, word, None] += share
        if texts:
            # Sorted, equal words lie side by side in the shuffle and shrink when it is compressed.
            toxic, word, before = zip(*sorted(pairs), *texts, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(toxic, pa.int32()), pa.array(word, pa.string()), pa.array(before, pa.string()),
                 pa.array([0.0] * len(pairs) + [*texts.values()])], ["toxic", "word", "before", "texts"])


class TwoModels:
    """Log-likelihood ratio of every word on which the models differ, and the logistic curve."""

    def __init__(self, ratios: dict[str, float]):
        self.ratios, self.slope, self.base = ratios, 0.0, 0.0

    def evidence(self, text: str | None) -> float:
        """Difference of the log-likelihoods per word; 0 for a text without words."""
        words = _words(text)
        known = self.ratios.keys() & set(words)
        return sum(self.ratios[w] for w in words if w in known) / len(words) if known else 0.0

    @staticmethod
    def _bent(evidence: np.ndarray) -> np.ndarray:
        """Signed square roots: one strong word in a long text still shows."""
        return np.sign(evidence) * np.sqrt(np.abs(evidence))

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.base + self.slope * self._bent(evidence), -50, 50)))

    def calibrate(self, evidence: np.ndarray, labels: np.ndarray) -> None:
        """Fit the logistic curve by Newton's method, with a slight pull to flat."""
        bent = self._bent(evidence)
        spread = max(float(bent.std()), 1e-9)
        x = np.stack([np.ones(len(bent)), bent / spread], axis=1)
        w = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (labels - p) - 0.1 * w
            w += np.linalg.solve((x * (p * (1 - p) + 1e-3)[:, None]).T @ x + 0.1 * np.eye(2), slope)
        self.base, self.slope = float(w[0]), float(w[1]) / spread


def log_ratio(counts: list[Column], sizes: list[Column]) -> Column:
    """Logarithm of how much likelier a word is among toxic texts than among
    ordinary ones, by Kneser-Ney estimates; 0 where the classes do not differ.

    ``counts`` are the word's, ordinary and toxic; ``sizes`` their sums over all words.
    """
    shared = (counts[0] + counts[1]) / (sizes[0] + sizes[1])
    expected = shared * sizes[1]
    # One or two uses are never beyond chance, however few were expected.
    beyond = F.abs(counts[1] - expected) >= CHANCE * F.sqrt(F.greatest(expected, F.lit(0.25)))
    ordinary, toxic = (F.greatest(n - DISCOUNT, F.lit(0.0)) / size
                       + DISCOUNT / size * F.least(F.lit(1.0), shared * size)
                       for n, size in zip(counts, sizes, strict=True))
    ratio = F.log(toxic) - F.log(ordinary)
    return F.when(beyond & (F.abs(ratio) >= log(FACTOR)), ratio).otherwise(0.0)


def train_toxicity(rows: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   max_rows: int = MAX_SAMPLE) -> TwoModels:
    """Learn from all rows with a text and the label 0 or 1.

    Four fifths give the counts; of the last fifth about ``max_rows`` distinct
    texts at most give the logistic curve.  Without labelled rows every text
    scores one half.
    """
    rows = rows.where(F.col(label_col).isin(0, 1) & F.col(text_col).isNotNull()).select(
        F.col(label_col).cast("int").alias("toxic"), F.col(text_col).alias("text"))
    apart = F.pmod(F.xxhash64(F.lit("curve"), "text"), F.lit(5)) == 0
    learnt = rows.where(~apart).withColumn("id", F.xxhash64("text"))
    copies = learnt.groupBy("id", "toxic").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    uses = learnt.join(sized_broadcast(copies), ["id", "toxic"], "left").select(
        "toxic", "text", (1 / F.coalesce("n", F.lit(1))).alias("share")).mapInArrow(
        _uses, "toxic int, word string, before string, texts double")
    uses = uses.groupBy("toxic", "word", "before").agg(F.sum("texts").alias("texts"))
    label, pair = F.col("toxic"), F.col("before").isNotNull()
    words = uses.groupBy("word").agg(
        *(F.count_if(pair & (label == c)).alias(f"contexts{c}") for c in (0, 1)),
        *(F.round(F.sum(F.when(label == c, F.col("texts")).otherwise(0.0)), 3).alias(f"texts{c}")
          for c in (0, 1))).checkpoint()
    sizes = words.agg(*(F.sum(c).alias(c) for c in words.columns[1:])).first()
    few = F.col("contexts0") + F.col("contexts1") < MIN_CONTEXTS
    either = lambda of: [F.when(few, of(f"texts{c}")).otherwise(of(f"contexts{c}")) for c in (0, 1)]
    ratio = log_ratio(either(F.col), either(lambda name: F.lit(float(max(1, sizes[name] or 0)))))
    models = TwoModels(dict(words.select("word", ratio.alias("ratio")).where("ratio <> 0").collect()))
    curve = one_of_each(rate_toxicity(bounded_sample(rows.where(apart), max_rows), models).select(
        "_text_id", "_evidence", "toxic")).toPandas()
    if len(curve):
        models.calibrate(curve["_evidence"].to_numpy(), curve["toxic"].to_numpy(float))
    return models


def rate_toxicity(docs: DataFrame, models: TwoModels, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``_evidence`` and ``score`` (probability that the text is toxic).

    Null, empty and wordless texts have no evidence and get the score that goes
    with that.  Rows that repeat score alike; an empty table gives an empty result.
    """
    rest = [c for c in docs.columns if c not in (text_col, "_evidence", "score")]
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches):
            evidence = np.array([sent.value.evidence(t) for t in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*part.columns[2:], pa.array(evidence), pa.array(sent.value.score(evidence))],
                [*rest, "_evidence", "score"])

    schema = docs.select(*rest).schema.add("_evidence", "double").add("score", "double")
    return docs.select(F.lit(0).alias("_"), F.col(text_col).alias("_text"), *rest).mapInArrow(run, schema)
