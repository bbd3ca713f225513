"""A bounded sample of labelled documents, and logistic regression on it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str = "doc_id",
                    keep: Column | None = None) -> DataFrame:
    """``(id, text, label)`` of about ``most`` labelled documents, all of them if
    there are fewer. Ids are drawn by hash, so each run draws the same; ``keep``
    may rule out ids. The drawn ids are few enough to broadcast, so texts are
    not shuffled."""
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
    if keep is not None:
        known = known.where(keep)
    share = min(1.0, most / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20))) \
        .groupBy(id_col).agg(F.max(label).cast("int").alias("label"))
    return docs.select(id_col, F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), id_col) \
        .select(F.col(id_col).alias("id"), "text", "label")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the intercept first, by Newton's
    method. Without both classes only the intercept is fitted."""
    x = np.column_stack((np.ones(len(y)), x)).astype(float)
    weights = np.zeros(x.shape[1])
    rate = (y.sum() + 0.5) / (len(y) + 1)
    weights[0] = np.log(rate / (1 - rate))
    if len(np.unique(y)) < 2:
        return weights
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-6

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - y * z).sum() + (penalty * w * w).sum() / 2)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * weights)
        while np.abs(step).max() > 1e-6 and loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights
