"""Quality of texts by logistic regression on hashed word n-grams.

Every run of one or two words has a slot, chosen by its hash. So have runs of
up to three word shapes, which keep case, digits and marks but not letters, and
words that follow themselves, so that words never seen before tell something
too. A text is a sparse vector of the square roots of its slots' shares.

The weights are learned by follow-the-regularised-leader updates. Labelled
texts are dealt into shards of bounded size, every shard continues from the
common state in a task of its own, and the states are averaged after each pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.samples import bounded_sample
from meridian.llm.storage import stored
from meridian.llm.words import BASE, mixed, word_hashes

SLOT_BITS = 16
BIAS = 1 << SLOT_BITS     # a slot of its own, on in every text
MAX_LABELLED = 20_000
SHARD_ROWS = 4_000
PASSES = 5
ALPHA, BETA = 1.0, 1.0    # learning rate and how late it falls
L1, L2 = 0.01, 0.02
STEP = 2.0 ** -24         # states are averaged in whole steps, so that no order of summing matters

#: Classes of bytes in a word's shape: 0 small or non-ASCII letter, 1 capital, 2 digit; marks stay.
SHAPE = bytes(49 if 65 <= b <= 90 else 50 if 48 <= b <= 57 else 48 if b >= 128 or 97 <= b <= 122 else b
              for b in range(256))
RUNS = re.compile(rb"0+|1+|2+")


def _shape(text: str | None) -> str:
    return RUNS.sub(lambda run: run[0][:1], (text or "").encode("utf-8", "replace").translate(SHAPE)).decode("ascii")


def _grams(items: np.ndarray, most: int, salt: int) -> Iterator[np.ndarray]:
    """Hashes of the runs of one to ``most`` items."""
    total = np.full(len(items), salt, np.uint64)
    for n in range(most):
        total = total[:max(0, len(items) - n)] * np.uint64(BASE) + items[n:]
        yield mixed(total + np.uint64(n))


def features(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ascending slots and their values for each text; none for a text without words."""
    for words, shapes in zip(word_hashes(texts), word_hashes([_shape(t) for t in texts])):
        repeated = np.full(np.count_nonzero(words[1:] == words[:-1]), BASE, np.uint64)
        found = np.concatenate([*_grams(words, 2, 1), *_grams(shapes, 3, 2), repeated]) >> np.uint64(64 - SLOT_BITS)
        slots, counts = np.unique(found.astype(np.int32), return_counts=True)
        yield slots, np.sqrt(counts / max(1, len(found)))


@dataclass
class Learner:
    """State of the follow-the-regularised-leader updates: ``z`` and summed squared gradients ``n`` by slot."""

    z: np.ndarray
    n: np.ndarray

    def weights(self, slots) -> np.ndarray:
        z = self.z[slots]
        pull = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -pull / ((BETA + np.sqrt(self.n[slots])) / ALPHA + L2)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(slots)
        gradient = (_probability(w @ values) - label) * values
        n = self.n[slots]
        self.z[slots] += gradient - (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / ALPHA * w
        self.n[slots] = n + gradient ** 2


def _probability(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [(np.append(s, np.int32(BIAS)), np.append(v, 1.0)) for s, v in features(pdf["text"])]
        yield pdf[["key", "quality"]].assign(slots=[s for s, _ in rows], values=[v for _, v in rows])


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> np.ndarray:
    """Learn the weight of every slot from the texts that ``labels`` (doc_id, quality 0 or 1) covers.

    Rows without an id, a text or a label are left out, repeated texts count
    once, and of several labels of one id or text the largest holds. At most
    about ``max_labelled`` labelled rows are used, chosen by a hash of their
    id. Without any labelled text all weights are 0 and every score is 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.max("quality").cast("int").alias("quality"))
    # The sample is bounded by max_labelled, so it can be sent to every task.
    chosen = F.broadcast(bounded_sample(known, "doc_id", max_labelled))
    texts = (docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")
             .groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), F.max("quality").alias("quality")))
    rows = stored(texts.mapInPandas(_featured, "key long, quality int, slots array<int>, values array<double>"), "labelled")
    shards = -(-rows.count() // SHARD_ROWS)
    learner = Learner(np.zeros(BIAS + 1), np.zeros(BIAS + 1))
    if not shards:
        return learner.z
    dealt = stored(rows.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int")), "shards")
    for turn in range(PASSES):
        learner = _one_pass(dealt, learner, shards, turn)
    return learner.weights(slice(None))


def _one_pass(rows: DataFrame, learner: Learner, shards: int, turn: int) -> Learner:
    """Every shard goes on from ``learner``, in an order of its own for this turn; the mean of what they reach."""
    shared = rows.sparkSession.sparkContext.broadcast(learner)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Learner(shared.value.z.copy(), shared.value.n.copy())
        for pdf in batches:
            for slots, values, label in zip(pdf["slots"], pdf["values"], pdf["quality"]):
                own.learn(slots, values, label)
        z, n = (np.round((mine - common) / STEP).astype(np.int64) for mine, common in
                ((own.z, shared.value.z), (own.n, shared.value.n)))
        changed = np.flatnonzero((z != 0) | (n != 0))
        yield pd.DataFrame({"slot": changed, "z": z[changed], "n": n[changed]})

    # Sorted, so that reruns learn in the same order.
    steps = (rows.repartition(shards, "shard").sortWithinPartitions("shard", F.xxhash64("key", F.lit(turn)), "key")
             .groupBy("shard").applyInPandas(run, "slot int, z long, n long")
             .groupBy("slot").agg(F.sum("z").alias("z"), F.sum("n").alias("n")).toArrow())
    slots = steps["slot"].to_numpy()
    mean = Learner(learner.z.copy(), learner.n.copy())
    mean.z[slots] += steps["z"].to_numpy() * (STEP / shards)
    mean.n[slots] += steps["n"].to_numpy() * (STEP / shards)
    return mean


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, to every row of ``docs``.

    Null and empty texts get the score of a text without any word. An existing
    column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for batch in texts:
            yield pd.Series([_probability(w[slots] @ values + w[BIAS]) for slots, values in features(batch)], dtype=float)

    scored.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn("quality_score", F.pandas_udf(scored, "double")("text"))
