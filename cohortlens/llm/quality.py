"""Scoring text quality with a byte-level convolutional network in numpy.

A text's bytes are embedded and passed through learned filters. The filter
outputs are max-pooled over chunks that together cover the whole text (each
window reaches into the next chunk, so chunks overlap), and the chunk values
are combined by their mean and their maximum into one probability.

The network is fitted where the job is planned, on a sample of labelled texts
of bounded number and size; its few thousand weights travel to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTH, CHUNK = 8, 256
#: Bytes of text that are scored at once; a longer text is scored alone.
BATCH_BYTES = 1 << 16


def chunked(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each padded with zeros to whole chunks; first chunk of each.

    At least ``WIDTH - 1`` zeros follow each text, so no window spans two.
    """
    sizes = np.array([-(-(len(t) + WIDTH - 1) // CHUNK) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(starts[-1] * CHUNK + WIDTH - 1, np.uint8)
    for text, start in zip(texts, starts, strict=False):
        out[start * CHUNK:start * CHUNK + len(text)] = np.frombuffer(text, np.uint8)
    return out, starts[:-1]


@dataclass
class ByteCnn:
    embedding: np.ndarray  # 256 x channels
    filters: np.ndarray    # WIDTH x channels x filters
    offsets: np.ndarray    # filters
    combine: np.ndarray    # 2 x filters: for the mean and the maximum over chunks
    bias: np.ndarray       # 1

    @classmethod
    def random(cls, channels: int = 8, filters: int = 16, seed: int = 5) -> ByteCnn:
        rng = np.random.default_rng(seed)

        def draw(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(draw(0.5, 256, channels), draw((WIDTH * channels) ** -0.5, WIDTH, channels, filters),
                   np.zeros(filters, np.float32), draw(0.1, 2, filters), np.zeros(1, np.float32))

    def _windows(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embedded bytes, and filter outputs by chunk, place in the chunk and filter."""
        embedded = self.embedding[data]
        n = len(data) - WIDTH + 1
        out = embedded[:n] @ self.filters[0]
        part = np.empty_like(out)
        for k in range(1, WIDTH):
            out += np.matmul(embedded[k:k + n], self.filters[k], out=part)
        return embedded, out.reshape(-1, CHUNK, out.shape[1])

    def _combined(self, pooled: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        counts = np.diff(np.append(starts, len(pooled)))[:, None]
        mean = np.add.reduceat(pooled, starts) / counts
        top = np.maximum.reduceat(pooled, starts)
        logit = mean @ self.combine[0] + top @ self.combine[1] + self.bias[0]
        return counts, mean, top, 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        data, starts = chunked(texts)
        pooled = []
        step = BATCH_BYTES // CHUNK  # a long text passes through in parts
        for first in range(0, len(data) // CHUNK, step):
            _, out = self._windows(data[first * CHUNK:(first + step) * CHUNK + WIDTH - 1])
            pooled.append(np.maximum(out.max(axis=1) + self.offsets, 0))
        return self._combined(np.concatenate(pooled), starts)[-1]

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, in the order of the fields."""
        data, starts = chunked(texts)
        embedded, out = self._windows(data)
        at = out.argmax(axis=1)
        raw = np.take_along_axis(out, at[:, None], 1)[:, 0] + self.offsets
        pooled = np.maximum(raw, 0)
        counts, mean, top, p = self._combined(pooled, starts)
        error = ((p - labels) / len(texts)).astype(np.float32)
        owner = np.repeat(np.arange(len(starts)), counts[:, 0])
        by_chunk = error[owner, None] * (
            self.combine[0] / counts[owner] + self.combine[1] * (pooled == top[owner]))
        by_chunk = (by_chunk * (raw > 0)).astype(np.float32)
        places = (at + CHUNK * np.arange(len(at))[:, None])[..., None] + np.arange(WIDTH)
        filters = np.einsum("cf,cfke->kef", by_chunk, embedded[places], optimize=True)
        by_byte = np.einsum("cf,kef->cfke", by_chunk, self.filters, optimize=True)
        bytes_of = data[places].ravel()
        embedding = np.stack([np.bincount(bytes_of, column, 256) for column in
                              by_byte.reshape(-1, by_byte.shape[-1]).T], 1)
        return [embedding, filters, by_chunk.sum(0), np.stack([error @ mean, error @ top]),
                error.sum(keepdims=True)]


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 16,
        rate: float = 0.01, seed: int = 5) -> ByteCnn:
    """Fit a network with Adam; without texts of both labels it stays near its start."""
    net, rng = ByteCnn.random(seed=seed), np.random.default_rng(seed)
    weights = [getattr(net, f.name) for f in fields(net)]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    steps, step = max(1, epochs * -(-len(texts) // batch)), 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), batch):
            step += 1
            chosen = order[i:i + batch]
            now = rate * (1 - step / (steps + 1))
            for w, m, v, g in zip(weights, first, second, net.gradients(
                    [texts[j] for j in chosen], labels[chosen]), strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return net


def labelled_sample(labelled: DataFrame, rows: int, size: int, text: str = "text",
                    label: str = "label") -> tuple[list[bytes], np.ndarray]:
    """A seeded sample of at most ``rows`` labelled texts and ``size`` bytes in total."""
    known = (labelled.filter(F.col(text).isNotNull() & F.col(label).isNotNull())
             .select(F.encode(text, "UTF-8").alias("t"), F.col(label).cast("double").alias("y"),
                     F.xxhash64(text).alias("draw"))
             .filter(F.octet_length("t") <= size // 100))
    # draw about as many as wanted before sorting, so that few texts meet in one task
    share = min(1.0, 1.2 * rows / max(labelled.filter(F.col(label).isNotNull()).count(), 1))
    known = known.filter(F.pmod("draw", F.lit(1_000_000)) < 1_000_000 * share)
    sample = known.orderBy("draw", "y").limit(rows)
    total = F.sum(F.octet_length("t")).over(
        Window.orderBy("draw", "y").rowsBetween(Window.unboundedPreceding, 0))
    found = sample.withColumn("total", total).filter(F.col("total") <= size).collect()
    return [bytes(r.t) for r in found], np.array([r.y for r in found])


def quality_model(labelled: DataFrame, sample_rows: int = 4000,
                  sample_bytes: int = 24 << 20) -> ByteCnn:
    """Fit on ``labelled`` (``text``, ``label`` 0 or 1): a sample within the two bounds."""
    return fit(*labelled_sample(labelled, sample_rows, sample_bytes))


def quality_score(net: ByteCnn, text: Column | str = "text") -> Column:
    """Probability that a text is good, from all its bytes; NULL texts score as empty ones."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, waiting, size = [], [], 0
            for text in texts:
                data = (text.as_py() or "").encode("utf-8")
                if waiting and size + len(data) > BATCH_BYTES:
                    found.append(net.scores(waiting))
                    waiting, size = [], 0
                waiting.append(data)
                size += len(data) + CHUNK
            if waiting:
                found.append(net.scores(waiting))
            yield pa.array(np.concatenate(found or [np.empty(0)]), pa.float64())

    return score(text)
