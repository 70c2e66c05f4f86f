"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a fixed-length window; the
strongest response of each filter in the window goes into a softmax layer.  The
network is trained in numpy on a bounded sample of labelled windows.  To
predict, every text is cut into windows from beginning to end, and the
predictions of its windows are averaged.

A filter's response to a pair of neighbouring bytes takes one of 65,536 values,
so after training the filters become tables by byte pair, and a response is a
sum of one to three table rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.batches import row_slices
from dispatchlake.llm.samples import bounded_sample, one_of_each

WINDOW = 256  # bytes
WIDTHS = (2, 4, 6)
FILTERS = 16  # of each width
EMBEDDING = 8
MAX_SAMPLE = 6000
#: Texts at least, as far as there are any, from each language in the sample.
LEAST_OF_EACH = 200
LETTER = regex.compile(r"\p{L}")


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode(), np.uint8)


class ByteNetwork:
    """The network's weights; ``classes`` are the languages it knows."""

    def __init__(self, classes: list[str], seed: int = 0):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.classes, self.random = classes, random
        self.weights = {"bytes": draw(256, EMBEDDING) * 16, "out": draw(len(WIDTHS) * FILTERS, len(classes)),
                        "bias": np.zeros(len(classes), np.float32)}
        self.weights |= {w: draw(w * EMBEDDING, FILTERS) for w in WIDTHS}

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64,
              rate: float = 0.003) -> None:
        """Fit by Adam; the gradient of a maximum flows to the place it came from."""
        w = self.weights
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = self.random.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                step += 1
                for name, slope in self._slopes(windows[rows], labels[rows]).items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.001 * (slope**2 - square[name])
                    w[name] -= rate * mean[name] / (1 - 0.9**step) / (
                        np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> dict:
        w, n = self.weights, len(x)
        embedded = w["bytes"][x]
        pooled, inputs = [], []
        for width in WIDTHS:
            spans = np.lib.stride_tricks.sliding_window_view(x, width, axis=1)
            patches = np.concatenate(
                [embedded[:, i:i + spans.shape[1]] for i in range(width)], axis=2)
            response = patches @ w[width]
            best = response.argmax(axis=1)
            rows = np.arange(n)[:, None]
            inputs.append((patches[rows, best], spans[rows, best]))
            pooled.append(np.take_along_axis(response, best[:, None], axis=1)[:, 0])
        features = np.maximum(np.concatenate(pooled, axis=1), 0)
        error = self._softmax(features @ w["out"] + w["bias"])
        error[np.arange(n), y] -= 1
        error /= n
        slopes = {"out": features.T @ error, "bias": error.sum(axis=0), "bytes": np.zeros_like(w["bytes"])}
        back = (error @ w["out"].T) * (features > 0)
        for i, width in enumerate(WIDTHS):
            part, (patch, span) = back[:, i * FILTERS:(i + 1) * FILTERS], inputs[i]
            slopes[width] = np.einsum("nfe,nf->ef", patch, part)
            to_bytes = np.einsum("nf,ef->nfe", part, w[width]).reshape(n, FILTERS, width, EMBEDDING)
            np.add.at(slopes["bytes"], span, to_bytes)
        return slopes

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)

    def tables(self) -> dict[int, list[np.ndarray]]:
        """Response of each filter to every pair of bytes at places 0 and 1, 2 and 3, ..."""
        w = self.weights
        found = {}
        for width in WIDTHS:
            by_place = [w["bytes"] @ w[width][i * EMBEDDING:(i + 1) * EMBEDDING] for i in range(width)]
            found[width] = [(b[:, None] + a[None, :]).reshape(1 << 16, FILTERS)
                            for a, b in zip(by_place[::2], by_place[1::2], strict=True)]
        return found

    def predict(self, tables: dict[int, list[np.ndarray]], texts: list[str]) -> np.ndarray:
        """Probability of each language for each text, over all of its windows."""
        data = [_bytes(t) for t in texts]
        windows = np.array([len(d) // WINDOW + 1 for d in data])
        flat = np.full(windows.sum() * WINDOW, 32, np.uint8)
        for start, d in zip((np.cumsum(windows) - windows) * WINDOW, data, strict=True):
            flat[start:start + len(d)] = d
        sums = np.zeros((len(texts), len(self.classes)))
        owner = np.repeat(np.arange(len(texts)), windows)
        filled = np.add.reduceat(flat != 32, np.arange(0, len(flat), WINDOW))
        step = 64  # windows that fit the processor's cache
        for at in range(0, len(owner), step):
            part = flat[at * WINDOW:(at + step) * WINDOW].reshape(-1, WINDOW)
            pairs = part[:, :-1].astype(np.uint16) | part[:, 1:].astype(np.uint16) << 8
            pooled = []
            for width in WIDTHS:
                last = WINDOW - width + 1
                response = tables[width][0][pairs[:, :last]]
                for i, table in enumerate(tables[width][1:], 1):
                    response += table[pairs[:, 2 * i:2 * i + last]]
                pooled.append(response.max(axis=1))
            features = np.maximum(np.concatenate(pooled, axis=1), 0)
            chance = self._softmax(features @ self.weights["out"] + self.weights["bias"])
            np.add.at(sums, owner[at:at + step], chance * filled[at:at + step, None])
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-12)


def train_languages(rows: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    max_rows: int = MAX_SAMPLE) -> ByteNetwork | None:
    """Train on one window from each of about ``max_rows`` distinct labelled texts at most,
    and ``LEAST_OF_EACH`` more for each language too rare to be among them.

    The window starts at a place drawn from the text's hash; every fourth is cut
    short, as many texts are.  Rows without language or letters are left out.
    Returns nothing if no row is left.
    """
    rows = rows.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    rows = bounded_sample(rows.select(text_col, lang_col), max_rows, text_col, lang_col, LEAST_OF_EACH)
    size = F.length(text_col)
    start = F.pmod(F.xxhash64(text_col), F.greatest(size - WINDOW, F.lit(1))).cast("int") + 1
    sample = sorted(tuple(r) for r in one_of_each(rows.select(
        "_text_id", F.substring(text_col, start, F.lit(WINDOW)).alias("window"),
        F.col(lang_col).alias("lang"))).collect())
    if not sample:
        return None
    classes = sorted({lang for _, lang in sample})
    windows = np.full((len(sample), WINDOW), 32, np.uint8)
    random = np.random.default_rng(1)
    for row, (text, _) in zip(windows, sample, strict=True):
        data = _bytes(text)[:WINDOW if random.random() > 0.25 else random.integers(16, WINDOW)]
        row[:len(data)] = data
    network = ByteNetwork(classes)
    network.train(windows, np.array([classes.index(lang) for _, lang in sample]))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to every row.

    Texts that are null or have no letter get ``und`` with score 0, as do all
    texts if there is no network.  Rows that repeat are rated alike; an empty
    table gives an empty result.
    """
    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    place = rest.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network and network.tables()
        for part in row_slices(batches, place):
            texts = [t or "" for t in part.column(place).to_pylist()]
            named, score = ["und"] * len(texts), np.zeros(len(texts))
            on = [i for i, t in enumerate(texts) if network and LETTER.search(t)]
            if on:
                chance = network.predict(tables, [texts[i] for i in on])
                score[on] = chance.max(axis=1)
                for i, best in zip(on, chance.argmax(axis=1).tolist(), strict=True):
                    named[i] = network.classes[best]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(named), pa.array(score)],
                                             [*rest, "lang_pred", "score"])

    schema = docs.select(*rest).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*rest).mapInArrow(run, schema)
