"""Small linear models, fitted on the driver from bounded samples of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_labelled(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Whole texts to learn from: at most ``rows`` for each label, the same in every run.

    docs has doc_id and text, labels doc_id and label. The documents are drawn by a hash of their ids: first about
    half as many again as are needed, of which those with the smallest hashes stay. Returns doc_id, label and
    text; null labels and null texts are left out.
    """
    labels = labels.where("label IS NOT NULL").select("doc_id", "label", F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(17)), 1).alias("draw"))
    shares = labels.groupBy("label").agg(((1.5 * rows + 100) / F.count("*") * 2.0**63).alias("below"))
    drawn = labels.join(F.broadcast(shares), "label").where("draw < below")
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", "doc_id"))
    # At most ``rows`` ids for each label, so they fit every executor.
    chosen = drawn.withColumn("place", place).where(F.col("place") <= rows).select("doc_id", "label")
    return docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")


def remainder(column: str, parts: int) -> Column:
    """A fixed split of rows: the CRC-32 of the value as text, modulo the number of parts."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights and, last, the intercept of a ridge logistic regression (Newton's method)."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, ridge = np.zeros(x.shape[1]), penalty * len(x) * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(50):
        p = logistic(x @ weights)
        slope = x.T @ (p - labels) + ridge @ weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_svm(rows: np.ndarray, signs: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights and, last, the bias of a linear support vector machine with squared hinge loss.

    Accelerated gradient descent; rows should have about unit length, signs are -1 or 1. Both classes
    weigh the same.
    """
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())).astype(np.float32)
    weights, bias = np.zeros(rows.shape[1], np.float32), 0.0
    ahead, ahead_bias, rate = weights, bias, 0.25
    for k in range(steps):
        gap = np.maximum(0, 1 - signs * (rows @ ahead + ahead_bias)) * share * signs
        new, new_bias = ahead + rate * (2 * gap @ rows - penalty * ahead), ahead_bias + rate * 2 * gap.sum()
        speed = k / (k + 3)
        ahead, ahead_bias = new + speed * (new - weights), new_bias + speed * (new_bias - bias)
        weights, bias = new, new_bias
    return np.append(weights, bias)
