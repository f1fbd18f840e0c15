"""Quality scores by pairwise ranking (Bradley-Terry).

Each pair of a preferred and a rejected document is a comparison that the
preferred one wins with probability sigmoid(score difference). Weights of the
text measures are fitted by logistic loss on feature differences. The cut
between good and bad is a quantile of the training scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm.labelled import MAX_LABELLED, labelled_statistics, ratios
from tracewise.llm.text import statistics


@dataclass(frozen=True)
class Ranking:
    """A linear score over ``ratios``, shifted so that ``cut_score`` falls on the chosen quantile."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    weights: tuple[float, ...]
    shift: float

    def score(self, s: Column) -> Column:
        values = ratios(s)
        total = F.lit(self.shift)
        for name, mean, weight in zip(self.names, self.means, self.weights, strict=True):
            total = total + (F.log1p(values[name]) - mean) * weight
        return 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), total))))


def fit(names: list[str], x: np.ndarray, y: np.ndarray, cut_score: float = 0.3, pairs: int = 100_000,
        penalty: float = 1e-3, seed: int = 7) -> Ranking:
    """Fit weights by Newton steps on ``pairs`` drawn (good, bad) comparisons.

    With labels of one kind only there is nothing to compare: every text then
    scores on that label's side of the cut.
    """
    x = np.log1p(x)
    mean, scale = (x.mean(0), x.std(0) + 1e-9) if len(x) else (np.zeros(len(names)), np.ones(len(names)))
    z = (x - mean) / scale
    good, bad = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    middle = float(np.log(cut_score / (1 - cut_score)))
    if not len(good) or not len(bad):
        return Ranking(tuple(names), tuple(mean.tolist()), (0.0,) * len(names), middle + (-1.0 if len(bad) else 1.0))
    draw = np.random.default_rng(seed)
    difference = z[draw.choice(good, pairs)] - z[draw.choice(bad, pairs)]
    w = np.zeros(len(names))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(difference @ w, -500, 500)))
        slope = difference.T @ (1 - p) / pairs - penalty * w
        curve = (difference * (p * (1 - p))[:, None]).T @ difference / pairs + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    raw = z @ w
    # The quantile of all training scores that parts the labels best.
    cuts = np.quantile(raw, np.linspace(0.005, 0.995, 199))
    parted = [(raw[good] >= c).mean() + (raw[bad] < c).mean() for c in cuts]
    best = np.flatnonzero(np.isclose(parted, max(parted)))
    return Ranking(tuple(names), tuple(mean.tolist()), tuple((w / scale).tolist()), middle - float(cuts[best].mean()))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, cut_score: float = 0.3) -> Ranking:
    """Fit on at most ``max_labelled`` labelled documents outside the held-out fold."""
    rows = labelled_statistics(docs, labels.where(~held_out(F.col("doc_id"))), max_labelled=max_labelled)
    names = [c for c in rows.columns if c not in ("doc_id", "label")]
    sample = rows.orderBy("doc_id").toPandas()
    return fit(names, sample[names].to_numpy(float), sample["label"].to_numpy(), cut_score)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, and whether it passes the cut of 0.3.

    Null and empty texts are scored from measures of 0. Repeated rows get equal
    scores. A null id belongs to no held-out fold.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ranking = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), statistics(F.col("text")).alias("s"))
    return (scored.select("doc_id", "held_out", ranking.score(F.col("s")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
