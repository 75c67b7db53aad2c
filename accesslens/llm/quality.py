"""Text quality by a linear-chain conditional random field over lines.

Every line of a text is good or bad. The field scores a line by features of
its own and of its neighbouring lines, and a pair of adjacent lines by
whether they are alike. Forward-backward gives each line's probability of
being good; a text's quality is their mean, weighted by line length.

The model learns from a bounded sample of labelled texts whose lines all take
the text's label. It is a few dozen numbers, so it travels with each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.words import in_parts

#: Characters counted by kind, as bytes of the text in UTF-8.
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"#$%&*+/<=>@[\\]^_`{|}~")
_KIND_OF = np.zeros(256, np.uint8)
for _i, _chars in enumerate(_KINDS, 1):
    _KIND_OF[np.frombuffer(_chars, np.uint8)] = _i
N_FEATURES = 3 * (len(_KINDS) + 3)


@dataclass
class Lines:
    """The non-blank lines of several texts: features, lengths, and each text's number of lines."""

    features: np.ndarray
    length: np.ndarray
    per_text: np.ndarray


def _own_features(line: bytes) -> list[float]:
    words = line.split()
    n = len(words)
    return [len(set(words)) / n, min(len(line) / n, 40) / 10, np.log1p(n) / 4]


def read_lines(texts: list[str | None]) -> Lines:
    lines = [[x for x in (t or "").encode("utf-8", "replace").splitlines() if x.strip()] for t in texts]
    per_text = np.array([len(x) for x in lines], np.int64)
    flat = [x for of_text in lines for x in of_text]
    if not flat:
        return Lines(np.zeros((0, N_FEATURES)), np.zeros(0), per_text)
    length = np.array([len(x) for x in flat], np.int64)
    kind = _KIND_OF[np.frombuffer(b"".join(flat), np.uint8)]
    starts = np.cumsum(length) - length
    shares = [np.add.reduceat(kind == k, starts, dtype=np.int64) / length for k in range(1, len(_KINDS) + 1)]
    own = np.column_stack([*shares, np.array([_own_features(x) for x in flat])])
    text_of = np.repeat(np.arange(len(texts)), per_text)
    same = (text_of[1:] == text_of[:-1])[:, None]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    return Lines(np.hstack([own, before, after]), length, per_text)


def _steps(per_text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row numbers of each text's t-th line, for every t, with the longest texts first."""
    order = np.argsort(-per_text, kind="stable")
    first = (np.cumsum(per_text) - per_text)[order]
    alive = np.searchsorted(-per_text[order], -np.arange(per_text.max(initial=0)), "left")
    return order, [first[:n] + t for t, n in enumerate(alive)]


def marginals(score: np.ndarray, alike: float, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and that of being like the line before it in the same text.

    ``score`` is the log-odds of good by features alone; ``alike`` is added
    for adjacent lines with the same label.
    """
    _, steps = _steps(per_text)
    ahead, back = np.zeros_like(score), np.zeros_like(score)

    def across(x):  # log-odds that a neighbour's log-odds x send through the pair score
        return np.logaddexp(x + alike, 0) - np.logaddexp(x, alike)

    for last, now in zip(steps, steps[1:]):
        ahead[now] = across(ahead[last[:len(now)]] + score[last[:len(now)]])
    for last, now in zip(steps[-2::-1], steps[:0:-1]):
        back[last[:len(now)]] = across(back[now] + score[now])
    good = 1 / (1 + np.exp(-np.clip(score + ahead + back, -500, 500)))
    same = np.zeros_like(score)
    for last, now in zip(steps, steps[1:]):
        x = ahead[last[:len(now)]] + score[last[:len(now)]]
        y = back[now] + score[now]
        both = np.logaddexp(x + y + alike, alike)
        same[now] = 1 / (1 + np.exp(np.clip(np.logaddexp(x, y) - both, -500, 500)))
    return good, same


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    alike: float

    def line_scores(self, lines: Lines) -> np.ndarray:
        return (lines.features - self.mean) / self.scale @ self.weights + self.bias

    def text_scores(self, texts: list[str | None]) -> np.ndarray:
        """Quality from 0 to 1; a text without words gets 0."""
        lines = read_lines(texts)
        good, _ = marginals(self.line_scores(lines), self.alike, lines.per_text)
        text_of = np.repeat(np.arange(len(texts)), lines.per_text)
        weight = np.bincount(text_of, lines.length, len(texts))
        return np.bincount(text_of, lines.length * good, len(texts)) / np.maximum(weight, 1)


def fit_lines(texts: list[str | None], labels: np.ndarray, *, rounds: int = 150, rate: float = 0.1,
              penalty: float = 1e-3) -> QualityModel:
    """Fit by gradient ascent on the likelihood of the line labels, each text counting once."""
    lines = read_lines(texts)
    truth = np.repeat(labels.astype(float), lines.per_text)
    share = np.repeat(1 / np.maximum(lines.per_text, 1), lines.per_text) / max(len(texts), 1)
    model = QualityModel(lines.features.mean(axis=0) if len(truth) else np.zeros(N_FEATURES),
                         lines.features.std(axis=0) + 1e-6 if len(truth) else np.ones(N_FEATURES),
                         np.zeros(N_FEATURES), 0.0, 0.0)
    if not len(truth):
        return model
    x = (lines.features - model.mean) / model.scale
    follows = np.ones(len(truth), bool)
    follows[(np.cumsum(lines.per_text) - lines.per_text)[lines.per_text > 0]] = False
    at, speed, size = np.zeros(N_FEATURES + 2), np.zeros(N_FEATURES + 2), np.zeros(N_FEATURES + 2)
    for i in range(1, rounds + 1):
        good, same = marginals(x @ at[:-2] + at[-2], at[-1], lines.per_text)
        miss = (truth - good) * share
        step = np.append(x.T @ miss, [miss.sum(), ((1 - same) * share)[follows].sum()]) - penalty * at
        speed, size = 0.9 * speed + 0.1 * step, 0.99 * size + 0.01 * step ** 2
        at = at + rate * speed / (1 - 0.9 ** i) / (np.sqrt(size / (1 - 0.99 ** i)) + 1e-9)
    model.weights, model.bias, model.alike = at[:-2], float(at[-2]), float(at[-1])
    return model


def fit_quality(labelled: DataFrame, *, text: str = "text", label: str = "label", doc_id: str = "doc_id",
                sample: int = 4000) -> QualityModel:
    """Fit on at most about ``sample`` labelled texts, chosen by a hash of their ids.

    Rows with a null text or label are not used. Without labelled texts the
    model scores every line 0.5.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    part = min(1.0, sample / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64(F.lit(3), F.col(doc_id)), F.lit(1 << 20)) < int(part * (1 << 20)))
    got = chosen.select(text, F.col(label).cast("double"), doc_id).orderBy(doc_id).toPandas()
    return fit_lines(list(got.iloc[:, 0]), got.iloc[:, 1].to_numpy())


def quality_score(text: Column, model: QualityModel) -> Column:
    """Quality of a text column, from 0 to 1; null, empty and blank texts get 0."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([model.text_scores(part) for part in in_parts(texts)]))
    return score(text)
