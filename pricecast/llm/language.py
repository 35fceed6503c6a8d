"""Language identification with a small convolutional network over bytes.

Filters of two, three and four bytes slide over fixed-length windows of the text; the
strongest response of each filter in a window feeds a softmax.  Because a filter over two
neighbouring bytes can only take 65,536 values, its responses are looked up in tables, and a
prediction costs two look-ups per byte for all filters together.  The network is trained in numpy on a bounded
sample of labelled texts and then applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecast.llm.documents import saved
from pricecast.llm.tokens import slices, text_buffers
from pricecast.session import broadcast_if_small

WINDOW = 128  # bytes
FILTERS = 8  # of each width
TRAIN_TEXTS = 1500  # labelled texts per language used for training
HASH_STEPS = 64  # classes of hashes for each doubling of their size
TRAIN_WINDOWS = 4  # windows taken from each of them
EPOCHS, BATCH, RATE = 12, 128, 0.01
SEED = 11
UNKNOWN = "und"


@dataclass
class Network:
    """One table per byte position of each filter width, and the softmax layer."""

    languages: list[str]
    bytes_: dict[tuple[int, int], np.ndarray]  # (width, position) -> 256 x FILTERS
    bias: np.ndarray
    weights: np.ndarray

    WIDTHS = (2, 3, 4)
    PLACES = WINDOW - 3  # where every filter fits into a window

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to a pair of bytes at the start of each filter, and two bytes further on."""
        both = lambda a, b: (a[:, None] + b[None]).reshape(65536, FILTERS)
        silent = np.zeros((256, FILTERS))
        start = [both(self.bytes_[w, 0], self.bytes_[w, 1]) for w in self.WIDTHS]
        further = [both(self.bytes_[3, 2], silent), both(self.bytes_[4, 2], self.bytes_[4, 3])]
        return np.concatenate(start, 1).astype(np.float32), np.concatenate(further, 1).astype(np.float32)


def _windows(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, zero-padded at the end of a text, and the row of each."""
    lengths = np.diff(offsets)
    count = -(-lengths // WINDOW)
    row = np.repeat(np.arange(len(lengths)), count)
    out = np.zeros((len(row), WINDOW), np.uint8)
    to = np.repeat((np.cumsum(count) - count) * WINDOW - offsets[:-1], lengths) + np.arange(len(data))
    out.ravel()[to] = data
    return out, row


def train(windows: np.ndarray, label: np.ndarray, languages: list[str]) -> Network:
    """Fit the network to labelled windows with Adam on the cross-entropy."""
    rng = np.random.default_rng(SEED)
    net = Network(languages, {(w, k): rng.normal(0, 0.1, (256, FILTERS)) for w in Network.WIDTHS for k in range(w)},
                  np.zeros(len(languages)), rng.normal(0, 0.1, (FILTERS * len(Network.WIDTHS), len(languages))))
    values = [*net.bytes_.values(), net.bias, net.weights]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for low in range(0, len(order), BATCH):
            x, y = windows[order[low : low + BATCH]], label[order[low : low + BATCH]]
            n, best, pooled = len(x), [], []
            for w in net.WIDTHS:
                response = sum(net.bytes_[w, k][x[:, k : k + net.PLACES]] for k in range(w))
                best.append(response.argmax(1))
                pooled.append(np.take_along_axis(response, best[-1][:, None], 1)[:, 0])
            hidden = np.concatenate(pooled, 1)
            active = np.maximum(hidden, 0)
            error = _softmax(active @ net.weights + net.bias)
            error[np.arange(n), y] -= 1
            error /= n
            back = (error @ net.weights.T) * (hidden > 0)
            gradients = [np.zeros((256, FILTERS)) for _ in net.bytes_] + [error.sum(0), active.T @ error]
            columns = np.arange(FILTERS)
            for g, (w, k) in zip(gradients, net.bytes_, strict=False):
                i = net.WIDTHS.index(w)
                seen = np.take_along_axis(x, best[i] + k, 1)
                np.add.at(g, (seen, columns[None]), back[:, i * FILTERS : (i + 1) * FILTERS])
            step += 1
            for v, g, m, s in zip(values, gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def predict(net: Network, tables: tuple[np.ndarray, np.ndarray], offsets: np.ndarray, data: np.ndarray, rows_at_once: int = 512) -> np.ndarray:
    """Mean log-probability of each language over the windows of each text (0 for an empty text)."""
    windows, row = _windows(offsets, data)
    start, further = tables
    pooled = np.empty((len(windows), start.shape[1]), np.float32)
    for low in range(0, len(windows), rows_at_once):
        x = windows[low : low + rows_at_once].astype(np.intp)
        pair = x[:, :-1] * 256 + x[:, 1:]
        response = start.take(pair[:, : net.PLACES], axis=0, mode="clip")
        response[:, :, FILTERS:] += further.take(pair[:, 2:], axis=0, mode="clip")
        left = net.PLACES
        while left > 1:  # halving keeps the maximum on long contiguous runs
            half = left // 2
            np.maximum(response[:, :half], response[:, left - half : left], out=response[:, :half])
            left -= half
        pooled[low : low + rows_at_once] = response[:, 0]
    z = np.maximum(pooled, 0) @ net.weights + net.bias
    z = z - z.max(1, keepdims=True)
    total = np.zeros((len(offsets) - 1, len(net.languages)))
    np.add.at(total, row, z - np.log(np.exp(z).sum(1, keepdims=True)))
    return total / np.maximum(np.bincount(row, minlength=len(total)), 1)[:, None]


def fit_languages(labelled: DataFrame, text_column: str = "text", label_column: str = "lang") -> Network | None:
    """Train on at most ``TRAIN_TEXTS`` texts of each language, chosen by a hash of the text.

    At most ``TRAIN_WINDOWS`` windows of each chosen text, evenly spread over it, are read.
    Null or blank texts and null labels teach nothing; without any label there is no network.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("string").alias("label")).where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    size, n = F.length("text"), F.lit(TRAIN_WINDOWS)
    pieces = F.transform(F.sequence(F.lit(0), n - 1), lambda k: F.substring("text", F.floor(k * size / n).cast("int") + 1, F.lit(WINDOW)))
    h = F.xxhash64("text")
    # counts by size of hash tell below which size a label has enough texts; only those are compared
    step = F.floor(HASH_STEPS * F.log2(h.cast("double") + 2.0**63 + 1))
    sizes = rows.groupBy("label", step.alias("step")).agg(F.count(F.lit(1)).alias("n"))
    lower = Window.partitionBy("label").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    wanted = sizes.withColumn("lower", F.coalesce(F.sum("n").over(lower), F.lit(0))).where(F.col("lower") < TRAIN_TEXTS)
    limits = wanted.groupBy(F.col("label").alias("of")).agg(F.max("step").alias("most"))
    few = rows.join(broadcast_if_small(saved(limits, "label-limits")), (F.col("label") == F.col("of")) & (step <= F.col("most")))
    few = few.groupBy("label", h.alias("h"), F.array_distinct(pieces).alias("pieces")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("label").orderBy("h", "pieces").rowsBetween(Window.unboundedPreceding, -1)
    few = few.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where(F.col("before") < TRAIN_TEXTS)
    copies = F.array_repeat("pieces", F.least("n", TRAIN_TEXTS - F.col("before")).cast("int"))
    sample = few.select("label", F.explode(F.flatten(copies)).alias("piece")).orderBy("label", F.xxhash64("piece")).toArrow()
    if not sample.num_rows:
        return None
    label = np.array(sample["label"].to_pylist())
    languages, y = np.unique(label, return_inverse=True)
    encoded = [p.encode()[:WINDOW] for p in sample["piece"].to_pylist()]
    windows = np.frombuffer(b"".join(p.ljust(WINDOW, b"\0") for p in encoded), np.uint8).reshape(-1, WINDOW)
    return train(windows, y, languages.tolist())


def identify_language(docs: DataFrame, net: Network | None, keep: list[str], text_column: str = "text") -> DataFrame:
    """Columns ``keep`` plus ``lang_pred`` and ``score`` (0 to 1) from every byte of each text.

    Null texts and texts without a letter, and all texts if there is no network, get
    ``und`` with score 0.  Repeated rows are judged alike.
    """
    source = docs.select(*keep, F.col(text_column).alias("_text"),
                         F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    tables = net.pairs() if net else ()
    shared = docs.sparkSession.sparkContext.broadcast((net, tables))  # a few megabytes, whatever the corpus

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, lookup = shared.value
        for batch in slices(batches, "_text"):
            letters = batch["_letters"].to_numpy(zero_copy_only=False) & (fitted is not None)
            language, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if letters.any():
                probability = _softmax(predict(fitted, lookup, *text_buffers(batch["_text"])))
                best = probability.argmax(1)
                language[letters] = np.array(fitted.languages, object)[best[letters]]
                score[letters] = probability.max(1)[letters]
            yield pa.RecordBatch.from_arrays(
                [*(batch[k] for k in keep), pa.array(language, pa.string()), pa.array(score)], names=[*keep, "lang_pred", "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema), "lang_pred string, score double"])
    return source.mapInArrow(judge, schema)
