"""Quality and toxicity models on held-out invented texts, and odd inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cohortlens.llm import quality, toxicity


def invented(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["river", "stone", "walk", "under", "light", "house", "seven"])
                    for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [invented(rng, rng.randint(5, 200)) for _ in range(400)]


def test_quality(spark, texts):
    junk = [t.replace(" ", "$$ ") if i % 2 else t for i, t in enumerate(texts)]
    labels = np.array([i % 2 == 0 for i in range(len(junk))], float)
    net = quality.fit([t.encode() for t in junk[:300]], labels[:300])
    rows = [*junk[300:], None, "", "x" * 300_000, "é\x00"]
    frame = spark.createDataFrame([(t,) for t in rows], "text string").coalesce(1)
    scores = [r.s for r in frame.select(quality.quality_score(net).alias("s")).collect()]
    assert ((np.array(scores[:100]) >= 0.7) == (labels[300:] == 1)).mean() > 0.97
    assert all(0 <= s <= 1 for s in scores) and scores[100] == scores[101]
    # a long text scored in parts equals the same text scored at once
    data, starts = quality.chunked([rows[102].encode()])
    whole = np.maximum(net._windows(data)[1].max(axis=1) + net.offsets, 0)
    assert abs(net._combined(whole, starts)[-1][0] - scores[102]) < 1e-5


def test_gradients():
    rng = np.random.default_rng(0)
    batch = [bytes(rng.integers(32, 120, n).astype(np.uint8)) for n in (0, 40, 700)]
    labels, net = np.array([0.0, 1.0, 0.0]), quality.ByteCnn.random()
    for name, weights in vars(net).items():
        setattr(net, name, weights.astype(float))

    def loss():
        p = net.scores(batch)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in zip(["embedding", "filters", "offsets", "combine", "bias"],
                              net.gradients(batch, labels), strict=True):
        weights = getattr(net, name)
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, step = weights[at], 1e-6
        weights[at] = kept + step
        up = loss()
        weights[at] = kept - step
        slope = (up - loss()) / (2 * step)
        weights[at] = kept
        assert slope == pytest.approx(gradient[at], rel=1e-3), name


def test_toxicity_sees_through_spelling(spark, texts):
    # insults are put into invented texts for this test
    insults = ["idiot", "moron", "loser"]
    rows = [f"{t} what an {insults[i % 3]} and {insults[(i + 1) % 3]}" if i % 5 == 0 else t
            for i, t in enumerate(texts)]
    labels = np.array([i % 5 == 0 for i in range(len(rows))], float)
    frame = spark.createDataFrame([(t,) for t in [*rows, None, ""]], "text string")
    model = toxicity.fit(toxicity.letter_model(frame), rows[:300], labels[:300])
    assert toxicity.restore("1d10t", model.letters) == "idiot"
    asked = [*rows[300:], "You 1d10t, you m 0 r o n!", "An idiooooot and a l.o.s.e.r", None, "",
             "In 2024 it cost $50!", "a " * 100_000]
    scores = [r.s for r in spark.createDataFrame([(t,) for t in asked], "text string").coalesce(1)
              .select(toxicity.toxicity_score(model).alias("s")).collect()]
    assert ((np.array(scores[:100]) >= 0.3) == (labels[300:] == 1)).all()
    assert min(scores[100:102]) >= 0.3 > max(scores[102:])
    empty = toxicity.fit(toxicity.letter_model(frame.filter("false")), [], np.array([]))
    assert 0 <= empty.score("any text") <= 1
