"""Score documents for toxicity by their toxic passages.

Training counts in how many toxic and clean documents each word and each word
beginning occurs, so that a new form of a known insult is recognised.  A unit's
weight is its log-odds of toxicity under a Dirichlet prior, less its standard
error: what was seen seldom weighs little.  A word weighs as much as the
strongest unit it holds.

Scoring runs once over a document's weights and finds every maximal-scoring
segment, a passage that no extension or cut improves.  The best segment of clean
text follows an extreme-value distribution, which tells how many segments as
good as a given one clean text of the same length has.  The inverses of these
numbers are added up, and a logistic curve fitted on labelled documents that the
weights have not seen turns the sum's logarithm into a probability.

A null or empty text has no passages.  Without labels of both kinds there is
nothing to learn and every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.config import ship_package
from blotter.llm.batches import map_texts, slices

#: Labelled documents of each kind that training reads at most.
TRAINING_DOCS = 20_000
#: Words and beginnings count from so many documents.
MIN_DOCS = 3
PREFIXES = range(3, 9)
PRIOR_DOCS = 2.0
#: Taken from each weight, so that passages end where toxic words do.
DRIFT = 2.0
_NOT_WORD = re.compile(r"[\W_]+")


def _units(word: str) -> Iterator[str]:
    """A word and its beginnings, longest first; a beginning ends in *."""
    yield word
    for length in reversed(PREFIXES):
        if length <= len(word):
            yield word[:length] + "*"


class Weights(dict):
    """The weight of each token, worked out when it is first seen."""

    def __init__(self, units: dict[str, float]):
        super().__init__()
        self.units = units

    def __missing__(self, token: str) -> float:
        word = _NOT_WORD.sub("", token.casefold())
        weight = max((self.units.get(u, 0.0) for u in _units(word)), key=abs) - DRIFT
        if len(self) > 500_000:
            self.clear()
        self[token] = weight
        return weight


def segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (start, end, score), in linear time."""
    total = np.concatenate([[0.0], np.cumsum(weights)])
    found: list[tuple[int, int, float, float]] = []  # start, end, total before, total after
    for i in np.flatnonzero(weights > 0).tolist():
        start, end, low, high = i, i + 1, total[i], total[i + 1]
        j = len(found) - 1
        while j >= 0:
            if found[j][2] >= low:
                j -= 1
            elif found[j][3] >= high:
                break
            else:
                start, low = found[j][0], found[j][2]
                del found[j:]
                j -= 1
        found.append((start, end, low, high))
    return [(start, end, float(high - low)) for start, end, low, high in found]


def _scored(weights: Weights, tokens: list[str]) -> list[tuple[int, int, float]]:
    return segments(np.fromiter(map(weights.__getitem__, tokens), np.float64, len(tokens)))


@dataclass
class ToxicityModel:
    """Weights of words and beginnings, the extreme-value fit, and the curve."""

    units: dict[str, float]
    decay: float = 1.0
    size: float = 1.0
    offset: float = -5.0
    slope: float = 1.0

    def passages(self, weights: Weights, text: str) -> list[tuple[int, int, float]]:
        """All segments; the score is minus the logarithm of how many as good clean text has."""
        tokens = text.split()
        return [(start, end, self.surprise(score, len(tokens))) for start, end, score in _scored(weights, tokens)]

    def surprise(self, score: float, tokens: int) -> float:
        return self.decay * score - math.log(self.size * max(tokens, 1))

    def probability(self, surprises: list[float]) -> float:
        """The probability that a document with these passages is toxic."""
        return 1 / (1 + math.exp(-self.offset - self.slope * evidence(surprises)))


def evidence(surprises: list[float]) -> float:
    """The logarithm of the sum of the passages' inverse numbers, plus one."""
    return math.log1p(sum(math.exp(min(s, 20.0)) for s in surprises))


def _extremes(best: np.ndarray, tokens: np.ndarray) -> tuple[float, float]:
    """Decay and size of the extreme-value distribution of clean documents' best segments."""
    decay, length = 1.0, np.log(np.maximum(tokens, 1))
    for _ in range(20):
        spread = (best - length / decay).std()
        decay = float(np.clip(math.pi / math.sqrt(6) / max(spread, 1e-3), 0.2, 2.0))
    return decay, float(np.exp(np.clip(decay * (best - length / decay).mean() - np.euler_gamma, -20, 20)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve, by Newton's method with a small penalty."""
    design, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        curvature = design.T @ (design * (p * (1 - p))[:, None]) + 0.05 * np.eye(2)
        beta += np.clip(np.linalg.solve(curvature, design.T @ (y - p) - 0.05 * beta), -2, 2)
    return float(beta[0]), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from labelled documents: ``labels`` has ``key`` and ``toxic`` (0 or 1).

    Of each kind, ``TRAINING_DOCS`` labels are used at most, chosen by a hash of
    their key.  One document in four only serves to fit the curve.
    """
    ship_package(docs.sparkSession)
    chosen = [labels.where(F.col("toxic") == kind).select(key, "toxic").distinct()
              .orderBy(F.xxhash64(key), key).limit(TRAINING_DOCS) for kind in (0, 1)]
    examples = (docs.select(key, F.col(text).alias("text")).where("text IS NOT NULL")
                .join(F.broadcast(chosen[0].unionByName(chosen[1])), key)
                .withColumn("spare", F.pmod(F.xxhash64(F.lit("spare"), key), F.lit(4)) == 0)
                .select("text", F.col("toxic").cast("int").alias("toxic"), "spare")
                .persist(StorageLevel.DISK_ONLY))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 4096):
            seen = (Counter(), Counter())
            for content, toxic in zip(*(c.to_pylist() for c in part.columns)):
                found = {_NOT_WORD.sub("", token) for token in set(content.casefold().split())}
                seen[toxic].update({u for word in found if word for u in _units(word)})
            units = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(units, pa.string()), *(pa.array([s[u] for u in units], pa.int64()) for s in seen)],
                ["unit", "clean", "toxic"])

    # A text that was copied many times teaches as much as one copy.
    learn = examples.where("NOT spare").dropDuplicates(["text"])
    totals = {r["toxic"]: r["count"] for r in learn.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel({}, offset=-math.inf)
    counted = (learn.select("text", "toxic").mapInArrow(count, "unit string, clean long, toxic long")
               .groupBy("unit").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .where(F.col("clean") + F.col("toxic") >= MIN_DOCS))
    weight = _log_odds(F.col("clean"), F.col("toxic"), totals[1] / (totals[0] + totals[1]))
    # Most units are as usual in toxic documents as in clean ones and stay behind.
    known = counted.select("unit", weight.alias("weight")).where("weight != 0").collect()
    model = ToxicityModel({r["unit"]: r["weight"] for r in known})
    model = _calibrate(model, examples.where("spare"))
    examples.unpersist()
    return model


def _log_odds(clean: Column, toxic: Column, share: float) -> Column:
    """A unit's log-odds relative to those of all documents, less their standard error; 0 if that is larger."""
    toxic, clean = toxic + PRIOR_DOCS * share, clean + PRIOR_DOCS * (1 - share)
    odds = F.log(toxic / clean) - math.log(share / (1 - share))
    return F.signum(odds) * F.greatest(F.abs(odds) - F.sqrt(1 / toxic + 1 / clean), F.lit(0.0))


def _measured(examples: DataFrame, model: ToxicityModel,
              measure: Callable[[ToxicityModel, Weights, str], float]) -> np.ndarray:
    """Whether it is toxic, its tokens and one measure of each text, as three rows."""
    shared = examples.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights = Weights(model.units)
        for part in slices(batches):
            texts, toxic = (c.to_pylist() for c in part.columns)
            yield pa.RecordBatch.from_arrays(
                [pa.array(toxic, pa.int32()), pa.array([len(t.split()) for t in texts], pa.int64()),
                 pa.array([measure(model, weights, t) for t in texts], pa.float64())],
                ["toxic", "tokens", "measure"])

    # Three numbers for each of a bounded number of training documents.
    rows = examples.select("text", "toxic").mapInArrow(run, "toxic int, tokens long, measure double").collect()
    return np.array(rows, np.float64).reshape(-1, 3).T


def _best(model: ToxicityModel, weights: Weights, text: str) -> float:
    return max((score for _, _, score in _scored(weights, text.split())), default=0.0)


def _evidence(model: ToxicityModel, weights: Weights, text: str) -> float:
    return evidence([surprise for _, _, surprise in model.passages(weights, text)])


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the extreme values to the best passages, then the curve to the evidence of all passages."""
    toxic, tokens, best = _measured(examples, model, _best)
    if len(set(toxic)) < 2:
        return model
    decay, size = _extremes(best[toxic == 0], tokens[toxic == 0])
    model = replace(model, decay=decay, size=size)
    toxic, _, known = _measured(examples, model, _evidence)
    offset, slope = _logistic(known, toxic)
    return replace(model, offset=offset, slope=slope)


_PASSAGE = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                         T.StructField("score", T.DoubleType())])


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``passages``, one row per input row.

    Passages are the significant ones: token range and score above 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        weights = Weights(model.units)

        def run(texts):
            found = [model.passages(weights, t) for t in texts]
            return ([model.probability([s for _, _, s in f]) for f in found],
                    [[{"start": a, "end": b, "score": s} for a, b, s in f if s > 0] for f in found])
        return run

    return map_texts(docs, [key], text, make,
                     [T.StructField("score", T.DoubleType()), T.StructField("passages", T.ArrayType(_PASSAGE))])


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, text: str = "text") -> DataFrame:
    """The rows whose text scores below the threshold, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights = Weights(model.units)
        for part in slices(batches):
            found = [model.passages(weights, t or "") for t in part.column(place).to_pylist()]
            clean = [model.probability([s for _, _, s in f]) < threshold for f in found]
            yield part.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
