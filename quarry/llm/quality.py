"""Text classifier: naive Bayes support vectors over hashed n-gram indicators.

Every n-gram indicator is scaled by the log ratio of its counts in the two
classes; a linear hinge-loss model is then fitted on the scaled indicators by
dual coordinate descent, and its margins are turned into probabilities.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.config import ship_by_value
from quarry.llm.staging import text_or_empty

#: Labelled rows that a model is fitted on at most, taken in order of a hash of their id.
MAX_TRAINING_ROWS = 8_000
#: Literal and shape n-grams take a half of the table each.
HALF = 1 << 13
#: Indicators for the share of words that repeat the word before them.
REPEAT_SHARES = (0.0, 0.02, 0.1, 0.3, 0.6)
FEATURES = 2 * HALF + len(REPEAT_SHARES)
PART_BYTES = 1 << 20


def _shapes() -> np.ndarray:
    """A byte's shape: one for lower case and letters beyond ASCII, one for upper case, one for digits."""
    shape = np.arange(256, dtype=np.uint32)
    shape[128:] = shape[97:123] = ord("a")
    shape[65:91], shape[48:58] = ord("A"), ord("0")
    return shape


def indicators(text: str, shape: np.ndarray) -> np.ndarray:
    """The n-gram indicators that are on in a text: byte 3-grams, shape 4-grams, repeated words."""
    data = text.encode("utf-8", "surrogatepass")
    seen = np.zeros(FEATURES, bool)
    raw = np.frombuffer(b" " + data + b"  ", np.uint8)
    for start in range(0, len(raw) - 3, PART_BYTES):
        part = raw[start:start + PART_BYTES + 3]
        b, s = part.astype(np.uint32), shape[part]
        literal = (b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(2_654_435_761)
        shapes = (s[:-3] | s[1:-2] << 8 | s[2:-1] << 16 | s[3:] << 24) * np.uint32(2_246_822_519)
        seen[literal >> 19] = True
        seen[(shapes >> 19) + HALF] = True
    words = data.split()
    share = sum(map(eq, words, words[1:])) / max(1, len(words))
    seen[2 * HALF + sum(share > s for s in REPEAT_SHARES[1:])] = True
    return np.flatnonzero(seen)


@dataclass(frozen=True)
class TextModel:
    """Weights per indicator, and the line that turns a margin into log odds."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, on: np.ndarray) -> float:
        return float(self.weights[on].sum() / np.sqrt(len(on)) + self.bias)

    def probability(self, on: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(on) + self.offset, -30, 30))))


def _log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    counts = np.ones((2, FEATURES))
    for on, label in zip(rows, labels, strict=True):
        counts[label, on] += 1
    shares = counts / (np.bincount(labels, minlength=2)[:, None] + 2)
    return np.log(shares[1] / shares[0])


def _dual_coordinate_descent(rows, signs, scale, cost=1.0, passes=30, tolerance=1e-3):
    """Weights and bias of the linear model with the least hinge loss and L2 norm."""
    weights, bias, alphas = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    scaled = [scale[on] / np.sqrt(len(on)) for on in rows]
    norms = np.array([x @ x + 1 for x in scaled])
    order = np.random.default_rng(0)
    for _ in range(passes):
        largest = 0.0
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ scaled[i] + bias) - 1
            alpha = min(max(alphas[i] - gradient / norms[i], 0.0), cost)
            if step := (alpha - alphas[i]) * signs[i]:
                weights[rows[i]] += step * scaled[i]
                bias += step
                largest = max(largest, abs(step))
            alphas[i] = alpha
        if largest < tolerance:
            break
    return weights * scale, bias


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through (margin, label), by Newton steps."""
    x, line = np.stack((margins, np.ones_like(margins))), np.array([1.0, 0.0])
    target = np.where(labels == 1, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)) @ x.T + 1e-3 * np.eye(2)
        line = line - np.linalg.solve(hessian, x @ (p - target) + 1e-3 * line)
    return max(float(line[0]), 1e-3), float(line[1])


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
        max_rows: int = MAX_TRAINING_ROWS) -> TextModel:
    """Fit the model on at most ``max_rows`` labelled documents; every fifth one sets the probabilities.

    Rows of ``labels`` with a null id or label are passed over. Without both
    classes the model gives every text the share of the class it has seen (a
    half without any rows).
    """
    ship_by_value(sys.modules[__name__])
    shape = _shapes()

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([indicators(t, shape).astype(np.int32).tobytes() for t in texts])

    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").select("id", "label", packed("text").alias("on")).collect())
    rows.sort(key=lambda r: (r.id, r.label, r.on))
    on, y = [np.frombuffer(r.on, np.int32) for r in rows], np.array([r.label for r in rows], int)
    if len(set(y.tolist())) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return TextModel(np.zeros(FEATURES, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
    held = np.arange(len(y)) % 5 == 4
    if len(set(y[held].tolist())) < 2 or len(set(y[~held].tolist())) < 2:
        held[:] = True
        fitted = held
    else:
        fitted = ~held
    train = [x for x, f in zip(on, fitted, strict=True) if f]
    weights, bias = _dual_coordinate_descent(train, np.where(y[fitted] == 1, 1.0, -1.0),
                                             _log_count_ratios(train, y[fitted]))
    model = TextModel(weights.astype(np.float32), bias, 1.0, 0.0)
    slope, offset = _calibrate(np.array([model.margin(x) for x, h in zip(on, held, strict=True) if h]), y[held])
    return TextModel(model.weights, bias, slope, offset)


def probability(model: TextModel, text_col: str = "text") -> Column:
    """The probability of label 1 for a text (null counts as empty), over its whole length."""
    ship_by_value(sys.modules[__name__])
    shape = _shapes()

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.probability(indicators(t, shape)) for t in texts], dtype="float64")

    return scored(text_or_empty(text_col))
