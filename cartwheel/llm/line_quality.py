"""Document quality from its lines: a linear-chain conditional random field labels each line good or bad.

A line is described by its own make-up (symbols, capitals, digits, repeated
words, length) and by that of the lines beside it, and its label depends on the
label of the line before. A document's quality comes from the mean of its lines'
probabilities of being good, weighted by their length, moved so that 0.5 parts
good documents from bad ones best.

Training needs labels of documents only, which their lines inherit.

Null, empty and blank texts have no lines and quality 0. A model that has seen
no labelled text gives every other text 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import binary_tree
from cartwheel.llm.binary_tree import BinaryTreeModel
from cartwheel.llm.sampling import bounded_sample
from cartwheel.llm.words import spaced, utf8, word_hashes, word_spans

#: Most labelled documents that one training run reads, and most lines of each that it learns from at once.
TRAINING_DOCUMENTS = 4_000
TRAINING_LINES = 200
_KINDS = [
    np.array([chr(b).isupper() and b < 128 for b in range(256)]),
    np.array([chr(b).isdigit() and b < 128 for b in range(256)]),
    np.array([b < 128 and not chr(b).isalnum() and not chr(b).isspace() and chr(b) not in ".,;:'\"-()?" for b in range(256)]),
]


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The features of every line that isn't blank, and its length in bytes."""
    raw = np.frombuffer(utf8(text), np.uint8)
    breaks = np.flatnonzero(raw == 10)
    starts, ends = np.r_[0, breaks + 1], np.r_[breaks, len(raw)]
    data = spaced(text)
    words, (word_starts, _) = word_hashes(data), word_spans(data)
    line = np.searchsorted(starts, word_starts, "right") - 1
    n_words = np.bincount(line, minlength=len(starts))
    again = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    repeated = np.bincount(line[1:][again], minlength=len(starts))
    length = ends - starts
    shares = []
    for kind in _KINDS:
        sums = np.r_[0, np.cumsum(kind[raw], dtype=np.int64)]
        shares.append((sums[ends] - sums[starts]) / np.maximum(length, 1))
    kept = np.flatnonzero(n_words)
    own = np.column_stack([*shares, repeated / np.maximum(n_words, 1)])[kept] ** 0.5
    beside = np.zeros_like(own)
    if len(own) > 1:
        beside[1:] += own[:-1] / 2
        beside[:-1] += own[1:] / 2
    size = np.log1p(length[kept]) / 8
    word_size = np.minimum(length[kept] / np.maximum(n_words[kept], 1), 30) / 10
    return np.column_stack([own, beside, size, word_size, np.ones(len(kept))]), length[kept]


@dataclass
class QualityModel:
    """The model of lines, and the mean (as log odds) that parts good documents from bad ones."""

    lines: BinaryTreeModel
    middle: float = 0.0

    def line_scores(self, features: np.ndarray) -> np.ndarray:
        """The probability that each line is good."""
        return self.lines.marginals((features @ self.lines.weights).tolist(), list(range(-1, len(features) - 1)))

    def odds(self, features: np.ndarray, lengths: np.ndarray) -> float:
        """Log odds of the weighted mean of the lines."""
        mean = np.clip(np.average(self.line_scores(features), weights=lengths), 1e-9, 1 - 1e-9)
        return float(np.log(mean / (1 - mean)))

    def score(self, text: str | None) -> float:
        features, lengths = line_features(text)
        return float(1 / (1 + np.exp(self.middle - self.odds(features, lengths)))) if len(features) else 0.0


def train(documents: list[tuple[np.ndarray, np.ndarray, int]]) -> QualityModel:
    """Learn from the line features, line lengths and label of each document."""
    if not documents:
        return QualityModel(BinaryTreeModel(np.zeros(line_features("")[0].shape[1]), np.zeros((2, 2))))
    chains = [
        (part := features[at : at + TRAINING_LINES], list(range(-1, len(part) - 1)), np.full(len(part), label))
        for features, _, label in documents
        for at in range(0, len(features), TRAINING_LINES)
    ]
    model = QualityModel(binary_tree.train(chains))
    labels = np.array([label for _, _, label in documents])
    if len(set(labels)) == 2:
        odds = np.array([model.odds(features, lengths) for features, lengths, _ in documents])
        order = np.argsort(odds)
        # Mistakes if the documents up to each are taken for bad, less those if none are.
        best = int(np.cumsum(2 * labels[order] - 1)[:-1].argmin())
        model.middle = float(odds[order[best : best + 2]].mean())
    return model


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    training_documents: int = TRAINING_DOCUMENTS,
) -> QualityModel:
    """Learn from at most ``training_documents`` labelled documents. Only line features come to the driver."""
    labelled = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label")
    )
    sample = F.broadcast(bounded_sample(labelled, training_documents, "_id"))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.column_stack(line_features(text)).astype(np.float32).tobytes())

    rows = (
        docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
        .join(sample, "_id")
        .select("_id", "_label", features("_text").alias("features"))
        .toPandas()
        .sort_values("_id")
        .sample(frac=1.0, random_state=11)
    )
    width = line_features("")[0].shape[1] + 1
    read = [np.frombuffer(f, np.float32).reshape(-1, width).astype(float) for f in rows["features"]]
    return train([(f[:, :-1], f[:, -1], label) for f, label in zip(read, rows["_label"], strict=True) if len(f)])


def quality_score(model: QualityModel, text: Column) -> Column:
    """The quality of each text, from 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.score).astype("float64")

    return score(text)
