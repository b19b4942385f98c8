"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The weights are learned with FTRL-proximal updates: each coordinate has its own
learning rate, and the L1 penalty leaves most weights at exactly zero, so the
model that every task receives is a short list of (feature, weight).

Nulls and empty texts have no features and score the model's base rate. A
feature counts once per text, however often it is repeated. A model that has
seen no labelled text takes every text for harmless.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.sampling import bounded_sample
from cartwheel.llm.words import alphanumeric_lower, mix, word_hashes

#: Texts scoring at least this much are toxic.
THRESHOLD = 0.3
#: Most labelled documents that one training run reads.
TRAINING_DOCUMENTS = 12_000
#: Features are hashed into 2**FEATURE_BITS slots, which also bounds the size of a model.
FEATURE_BITS = 20
#: Word pairs at these distances are features: neighbours, and pairs that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)


def text_features(text: str | None) -> np.ndarray:
    """Slots of the text's words and word pairs; a slot may repeat."""
    words = word_hashes(alphanumeric_lower(text))
    shift = np.uint64(64 - FEATURE_BITS)
    found = [words >> shift]
    for distance in PAIR_DISTANCES:
        if len(words) > distance:
            pairs = words[:-distance] * np.uint64(2 * distance + 1) + words[distance:]
            found.append(mix(pairs) >> shift)
    return np.concatenate(found).astype(np.int64)


@dataclass
class ToxicityModel:
    """Non-zero weights by feature slot, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.slots] = self.weights
        return table

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_table"}

    def score(self, text: str | None) -> float:
        features = text_features(text)
        active = np.unique(features[self._table[features] != 0])
        return 1 / (1 + np.exp(-np.clip(self.intercept + float(self._table[active].sum()), -30, 30)))


def train(
    examples: list[tuple[np.ndarray, int]],
    passes: int = 2,
    alpha: float = 1.5,
    beta: float = 1.0,
    l1: float = 4.0,
    l2: float = 0.1,
) -> ToxicityModel:
    """FTRL-proximal over (distinct feature slots, label 0 or 1), in the given order."""
    if not examples:
        return ToxicityModel(np.zeros(0, int), np.zeros(0, np.float32), -np.inf)
    z = np.zeros((1 << FEATURE_BITS) + 1)
    squares = np.zeros_like(z)
    bias = len(z) - 1  # not penalised by l1

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * np.where(at == bias, 0.0, l1)
        shrunk = np.where((np.abs(z[at]) <= l1) & (at != bias), 0.0, z[at] - pull)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2)

    for _ in range(passes):
        for slots, label in examples:
            at = np.append(slots, bias)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            grown = np.sqrt(squares[at] + error * error)
            z[at] += error - (grown - np.sqrt(squares[at])) / alpha * w
            squares[at] += error * error
    learned = weights(np.arange(len(z)))
    kept = np.flatnonzero(learned[:-1])
    return ToxicityModel(kept, learned[kept].astype(np.float32), float(learned[-1]))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    training_documents: int = TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Learn from at most ``training_documents`` labelled documents; unlabelled rows are left out.

    Only feature slots come to the driver, never texts.
    """
    labelled = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label")
    )
    sample = F.broadcast(bounded_sample(labelled, training_documents, "_id"))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.unique(text_features(text)).astype(np.int32).tobytes())

    rows = (
        docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
        .join(sample, "_id")
        .select("_id", "_label", features("_text").alias("slots"))
        .toPandas()
        .sort_values("_id")
        .sample(frac=1.0, random_state=11)
    )
    return train([(np.frombuffer(s, np.int32), y) for s, y in zip(rows["slots"], rows["_label"], strict=True)])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability, from 0 to 1, that each text is toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.score).astype("float64")

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    return docs.where(toxicity_score(model, F.col(text_column)) < THRESHOLD)
