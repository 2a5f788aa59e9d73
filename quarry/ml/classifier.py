"""Binary text classifiers on padded token ids, trained data-parallel on Spark.

The network: a (vocabulary x 64) embedding whose vectors are averaged over a
text's padded id sequence (padding id 0 included), ReLU hidden layers, and a
sigmoid output giving the probability of class 1.

Training is parameter averaging: each round broadcasts the current weights,
every shard takes mini-batch Adam steps on its own rows with NumPy, in whole
passes so that every row counts, and Spark averages the returned weights (weighted by rows).  Rows are
dealt to a fixed number of shards by id, so the model depends on the data and
not on the cluster.  A shard is held in memory: callers bound the training rows.
The rounds are the learning curve's checkpoints.  Only the weights (a bounded vector) cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMBEDDING = 64
SMALL = (32, 16)
LARGE = (256, 128, 64, 32, 16)
EPS = 1e-7
SCORED_ROWS = 512  # texts scored at once: each takes a row as wide as the vocabulary


@dataclass
class NetShape:
    vocab: int
    embedding: int
    hidden: tuple[int, ...]

    def sizes(self) -> list[tuple[int, ...]]:
        dims = [self.embedding, *self.hidden, 1]
        out = [(self.vocab, self.embedding)]
        for a, b in zip(dims[:-1], dims[1:], strict=True):
            out += [(a, b), (b,)]
        return out

    def count(self) -> int:
        return sum(int(np.prod(s)) for s in self.sizes())

    def unpack(self, flat: np.ndarray) -> list[np.ndarray]:
        out, at = [], 0
        for s in self.sizes():
            k = int(np.prod(s))
            out.append(flat[at:at + k].reshape(s))
            at += k
        return out


def init_weights(shape: NetShape, seed: int) -> np.ndarray:
    """Uniform embedding in [-0.05, 0.05] and Glorot-uniform dense layers, zero biases."""
    rng = np.random.default_rng(seed)
    parts = []
    for s in shape.sizes():
        if len(s) == 1:
            parts.append(np.zeros(s))
        elif s == (shape.vocab, shape.embedding):
            parts.append(rng.uniform(-0.05, 0.05, size=s))
        else:
            lim = np.sqrt(6.0 / (s[0] + s[1]))
            parts.append(rng.uniform(-lim, lim, size=s))
    return np.concatenate([p.ravel() for p in parts])


def id_counts(ids: np.ndarray, vocab: int) -> np.ndarray:
    """(rows x vocab) length-normalised id counts; pooling is then one matrix product."""
    n, length = ids.shape
    counts = np.zeros((n, vocab))
    np.add.at(counts, (np.repeat(np.arange(n), length), ids.ravel()), 1.0 / length)
    return counts


def forward(shape: NetShape, params: list[np.ndarray], ids: np.ndarray, counts: np.ndarray | None = None):
    """Probabilities and the activations needed for the backward pass."""
    counts = id_counts(ids, shape.vocab) if counts is None else counts
    pooled = counts @ params[0]
    acts = [pooled]
    h = pooled
    layers = params[1:]
    for i in range(0, len(layers) - 2, 2):
        h = np.maximum(h @ layers[i] + layers[i + 1], 0.0)
        acts.append(h)
    z = (h @ layers[-2] + layers[-1]).ravel()
    p = 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))
    return p, acts


def gradients(shape: NetShape, params: list[np.ndarray], ids: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy for one mini-batch."""
    counts = id_counts(ids, shape.vocab)
    p, acts = forward(shape, params, ids, counts)
    n = ids.shape[0]
    layers = params[1:]
    grads = [None] * len(params)
    dz = ((p - y) / n)[:, None]
    grads[-2] = acts[-1].T @ dz
    grads[-1] = dz.sum(axis=0)
    delta = dz @ layers[-2].T
    for i in range(len(layers) - 4, -1, -2):
        h_out = acts[i // 2 + 1]
        delta = delta * (h_out > 0)
        grads[1 + i] = acts[i // 2].T @ delta
        grads[2 + i] = delta.sum(axis=0)
        delta = delta @ layers[i].T
    grads[0] = counts.T @ delta
    return grads


def _local_training(shape: NetShape, weights: np.ndarray, steps: int, batch: int, lr: float, seed: int):
    import pandas as pd

    def train(batches):
        frames = [pdf for pdf in batches]
        if not frames:
            return
        pdf = pd.concat(frames).sort_values("id")
        ids = np.stack(pdf["ids"].to_numpy()).astype(np.int64)
        y = pdf["label"].to_numpy(dtype=float)
        params = shape.unpack(weights.copy())
        m = [np.zeros_like(p) for p in params]
        v = [np.zeros_like(p) for p in params]
        rng = np.random.default_rng([seed, int(pdf["id"].min())])
        passes = -(-steps // -(-len(y) // batch))
        chosen = [order[at:at + batch] for order in (rng.permutation(len(y)) for _ in range(passes)) for at in range(0, len(y), batch)]
        for step, idx in enumerate(chosen, 1):
            for k, g in enumerate(gradients(shape, params, ids[idx], y[idx])):
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.999 * v[k] + 0.001 * g * g
                mh = m[k] / (1 - 0.9 ** step)
                vh = v[k] / (1 - 0.999 ** step)
                params[k] -= lr * mh / (np.sqrt(vh) + 1e-7)
        flat = np.concatenate([p.ravel() for p in params])
        yield pd.DataFrame({"w": [flat.tolist()], "n": [float(len(y))]})

    return train


@dataclass
class Checkpoint:
    step: int
    weights: np.ndarray


def train_rounds(train: DataFrame, shape: NetShape, rounds: int = 5, steps: int = 100, batch: int = 64,
                 lr: float = 1e-3, seed: int = 0, shards: int = 4) -> list[Checkpoint]:
    """Parameter-averaged training; ``train`` has columns id, ids (padded array<int>), label.

    In each round a shard passes over its rows as often as it takes to make ``steps`` steps, and at least once.
    """
    data = train.select("id", "ids", "label").repartition(shards, "id")
    weights = init_weights(shape, seed)
    out = []
    for r in range(1, rounds + 1):
        fn = _local_training(shape, weights, steps, batch, lr, seed * 1000 + r)
        locals_ = data.mapInPandas(fn, "w array<double>, n double")
        avg = locals_.agg(Summarizer.mean(array_to_vector("w"), F.col("n")).alias("w")).first()["w"]
        weights = avg.toArray()
        out.append(Checkpoint(r, weights.copy()))
    return out


def _scorer(shape: NetShape, weight_sets: list[np.ndarray]):
    def score(batches):
        unpacked = [shape.unpack(w) for w in weight_sets]
        for pdf in (batch[at:at + SCORED_ROWS] for batch in batches for at in range(0, len(batch), SCORED_ROWS)):
            ids = np.stack(pdf["ids"].to_numpy()).astype(np.int64)
            counts = id_counts(ids, shape.vocab)
            added = {f"p{k}": forward(shape, params, ids, counts)[0] for k, params in enumerate(unpacked)}
            yield pdf.drop(columns="ids").assign(**added)

    return score


def score_checkpoints(df: DataFrame, shape: NetShape, checkpoints: Sequence[Checkpoint]) -> DataFrame:
    """``df`` with ``ids`` replaced by p0, p1, ...: the probability of class 1 under each checkpoint."""
    added = [T.StructField(f"p{k}", T.DoubleType()) for k in range(len(checkpoints))]
    schema = T.StructType([*df.drop("ids").schema.fields, *added])
    return df.mapInPandas(_scorer(shape, [c.weights for c in checkpoints]), schema)


def pooled_embedding(df: DataFrame, shape: NetShape, weights: np.ndarray) -> DataFrame:
    """(id, embedding): the average of the token vectors of each padded id sequence."""
    import pandas as pd

    emb = shape.unpack(weights)[0]

    def pool(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            ids = np.stack(pdf["ids"].to_numpy()).astype(np.int64)
            yield pd.DataFrame({"id": pdf["id"].to_numpy(), "embedding": list(emb[ids].mean(axis=1))})

    return df.select("id", "ids").mapInPandas(pool, "id bigint, embedding array<double>")


def loss_and_accuracy(p: Column, y: Column) -> list[Column]:
    """Row count, mean clipped cross-entropy and accuracy at 0.5, as aggregate columns."""
    pc = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    ce = -(y * F.log(pc) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - pc))
    correct = F.when((p >= 0.5) == (y >= 0.5), F.lit(1.0)).otherwise(F.lit(0.0))
    return [F.count(F.lit(1)), F.avg(ce), F.avg(correct)]
