"""Toxic passages as maximal-scoring segments of token log-odds.

Fitting compares how many toxic and how many other labelled texts hold a
token. Dirichlet priors, set by the token's share of all labelled texts, keep
rare tokens from getting large log-odds by chance, and tokens whose log-odds
are not significant count as ordinary ones. The first letters of a word are a token
too, which stands in for forms of it that the labelled texts lack. Every ordinary token costs a
little, so the best segments of a text are dense runs of toxic tokens. A
linear-time scan finds all of them. Their scores are judged by the
extreme-value law of the best segment of a text of that length, and the
surprise of a text's segments is turned into a probability on the labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.samples import bounded_sample
from meridian.llm.storage import stored

TOKEN = re.compile(r"[^\W\d_]+")
STEM = 4                  # letters shared by the forms of a word
PRIOR = 1.0               # weight of the prior, in texts for a token of average spread
SIGNIFICANT = 2.5         # standard errors by which log-odds must differ from 0
LEAST_ODDS = 2.0          # weaker tokens follow the length or the topic of texts
COST = 0.05               # what an ordinary token takes from a segment
MAX_LABELLED = 20_000


@dataclass
class ToxicityModel:
    odds: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0                    # lambda of the extreme-value law
    spread: float = 1.0                   # K of the extreme-value law
    slope: float = 1.0
    offset: float = -2.0

    def segments(self, text: str | None) -> tuple[list[tuple[float, int, int]], int]:
        """All maximal-scoring segments (score, first token, end token) and the number of tokens."""
        tokens = TOKEN.findall((text or "").lower())
        odds = self.odds
        hits = [(i, odds[t] if t in odds else odds["^" + t[:STEM]]) for i, t in enumerate(tokens)
                if t in odds or "^" + t[:STEM] in odds]
        return maximal_segments(hits, COST), len(tokens)

    def surprise(self, segments: list[tuple[float, int, int]], n: int) -> float:
        """How unlikely it is that an ordinary text of ``n`` tokens has such segments, as -ln of the chance.

        The count of segments scoring s or more by chance follows a Poisson
        law with mean K n exp(-lambda s). Segments that an ordinary text of
        this length has anyway add nothing; each other one adds its own part.
        """
        total = 0.0
        for score, _, _ in segments:
            log_mean = math.log(self.spread * max(n, 1)) - self.decay * score
            total += max(0.0, -log_mean)
        return total

    def probability(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * surprise + self.offset))))


def maximal_segments(hits: list[tuple[int, float]], cost: float) -> list[tuple[float, int, int]]:
    """Disjoint segments that no extension or cut improves, in text order.

    ``hits`` are (position, score) of the tokens with a score of their own;
    every other token scores ``-cost``. One pass with a stack of candidates
    that remember the running total before and after them, and the nearest
    earlier candidate that starts from a lower total. Searches follow these
    links, so candidates that were passed over once are never looked at again.
    """
    stack: list[tuple[float, float, int, int, int]] = []
    total, next_token = 0.0, 0
    for at, score in hits:
        total -= cost * (at - next_token)
        next_token = at + 1
        before, total = total, total + score
        if score <= 0:
            continue
        left, right, first, end = before, total, at, at + 1
        lower = len(stack) - 1
        while True:
            while lower >= 0 and stack[lower][0] >= left:
                lower = stack[lower][4]
            if lower < 0 or stack[lower][1] >= right:
                break
            left, _, first, _, before_it = stack[lower]
            del stack[lower:]
            lower = before_it
        stack.append((left, right, first, end, lower))
    return [(right - left, first, end) for left, right, first, end, _ in stack]


def _spread_of_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for pdf in batches:
        for text, toxic in zip(pdf["text"], pdf["toxic"]):
            tokens = set(TOKEN.findall((text or "").lower()))
            counts[int(toxic)].update(tokens | {"^" + t[:STEM] for t in tokens if len(t) > STEM})
    for toxic, c in counts.items():
        yield pd.DataFrame({"token": list(c.keys()), "toxic": toxic, "n": list(c.values())})


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a slightly damped logistic fit, by Newton steps."""
    design = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2),
                               design.T @ (y - p) - 1e-3 * beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, toxic 0 or 1) covers.

    Rows without an id, a text or a label are left out, repeated texts count
    once, and of several labels of one id the largest holds. At most about
    ``max_labelled`` labelled rows are used, chosen by a hash of their id. If
    only one label occurs, every text is judged ordinary.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    # The sample is bounded by max_labelled, so it can be sent to every task.
    chosen = bounded_sample(known, "doc_id", max_labelled)
    rows = stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
                  .groupBy(F.xxhash64("text").alias("k")).agg(F.max_by("text", "doc_id").alias("text"),
                                                              F.max("toxic").alias("toxic")), "labelled")
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    model = ToxicityModel()
    if not bad or not good:
        model.offset = -5.0
        return model
    counts = (rows.select("text", "toxic").mapInPandas(_spread_of_tokens, "token string, toxic int, n long")
              .groupBy("token").agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
                                    F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))
              .where("bad + good >= 4").toPandas())
    share = (counts["bad"] + counts["good"]) / (bad + good)
    prior = PRIOR * (0.5 + share)
    a, b = counts["bad"] + prior, counts["good"] + prior
    odds = np.log(a / (bad + 2 * PRIOR - a).clip(lower=0.5)) - np.log(b / (good + 2 * PRIOR - b).clip(lower=0.5))
    sure = odds.abs() / np.sqrt(1 / a + 1 / b) >= SIGNIFICANT
    toxic = sure & (odds >= LEAST_ODDS)
    model.odds = {t: float(o) for t, o in zip(counts["token"][toxic], odds[toxic])}
    if not model.odds:
        model.offset = -5.0
        return model
    _fit_law(model, counts["good"][toxic].to_numpy(), odds[toxic].to_numpy(), rows)
    return model


def _fit_law(model: ToxicityModel, good_counts: np.ndarray, odds: np.ndarray, rows: DataFrame) -> None:
    """Fit the extreme-value law on ordinary texts and the final probability on all labelled ones."""
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [model.segments(t) for t in pdf["text"]]
            yield pd.DataFrame({"toxic": pdf["toxic"], "n": [n for _, n in found],
                                "scores": [[s for s, _, _ in segments] for segments, _ in found]})

    seen = rows.select("text", "toxic").mapInPandas(best, "toxic int, n long, scores array<double>").toPandas()
    ordinary = seen[seen["toxic"] == 0]
    tokens = max(1, int(ordinary["n"].sum()))
    chance = (good_counts + 0.5) / tokens
    low, high = 1e-3, 5.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = float((chance * np.exp(middle * odds)).sum()) + (1 - chance.sum()) * math.exp(-middle * COST)
        low, high = (middle, high) if mean < 1 else (low, middle)
    model.decay = low
    scores = np.concatenate([np.asarray(s, float) for s in ordinary["scores"]] + [np.empty(0)])
    # K makes the expected number of segments above the least log-odds the observed one.
    model.spread = max(0.5, len(scores)) / tokens * math.exp(model.decay * float(odds.min()))
    x = np.array([model.surprise([(s, 0, 0) for s in scores], n)
                  for scores, n in zip(seen["scores"], seen["n"])])
    model.slope, model.offset = _logistic(x, seen["toxic"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_passages`` to every row of ``docs``.

    A passage has ``first`` and ``end`` (token numbers) and ``score``. Null and
    empty texts have no passages and the score of an ordinary text. Existing
    columns of these names are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("toxicity double, passages array<struct<first:int,end:int,score:double>>")
    def judged(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for batch in texts:
            found = [m.segments(t) for t in batch]
            yield pd.DataFrame({
                "toxicity": [m.probability(m.surprise(s, n)) for s, n in found],
                "passages": [[{"first": a, "end": b, "score": s} for s, a, b in segments] for segments, _ in found]})

    return (docs.withColumn("_judged", judged("text"))
            .withColumn("toxicity", F.col("_judged.toxicity"))
            .withColumn("toxic_passages", F.col("_judged.passages")).drop("_judged"))
