"""Document quality from a linear-chain conditional random field over lines.

Every line is good (1) or bad (0). A line's own features and those of the lines
beside it give its log-odds, four weights tie neighbouring labels together, and
the forward-backward marginals, weighted by line length, average to the score of
the document.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.llm.tables import returning_memory, sampled

#: Labelled documents that a model learns from, and neighbouring lines of each: the most
#: there can be. Scoring has no such bounds.
TRAINING_DOCS = 4000
TRAINING_LINES = 250
STEPS = 200

FEATURES = 9


def byte_kinds() -> bytes:
    """Translation of bytes to their kind: upper and lower case letters, digits,
    blanks, punctuation of plain prose, other marks. Line ends stay."""
    kinds = bytearray(b"m" * 256)
    for kind, members in {
        b"u": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"l": bytes([*b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)]),
        b"d": b"0123456789",
        b"b": b" \t\r\v\f",
        b"s": b".,;:'-" + b'"',
    }.items():
        for byte in members:
            kinds[byte] = kind[0]
    kinds[10] = 10
    return bytes(kinds)


KINDS = byte_kinds()


def line_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Eight counts of every line, its length in bytes first, and each text's number of lines."""
    rows, counts = [], []
    for text in texts:
        lines = text.split("\n")
        counts.append(len(lines))
        for line, kinds in zip(lines, text.encode().translate(KINDS).split(b"\n")):
            words = line.split()
            rows.append(
                (
                    len(kinds) + 1,
                    len(words) or 1,
                    sum(map(eq, words, islice(words, 1, None))),
                    kinds.count(b"u"),
                    kinds.count(b"l"),
                    kinds.count(b"d"),
                    kinds.count(b"s"),
                    kinds.count(b"m"),
                )
            )
    return np.array(rows, float).reshape(-1, 8), np.array(counts, int)


def line_features(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Features of all lines, with those of the lines beside them, from `line_counts`."""
    length, words, repeats, upper, lower, digits, stops, marks = rows.T
    letters = np.maximum(upper + lower, 1)
    own = np.stack(
        [
            np.ones(len(length)),
            upper / letters,
            digits / length,
            stops / length,
            np.minimum(marks / words, 3),
            marks > 0,
            repeats / words,
            np.log1p(length) / 8,
            letters / words / 10,
        ],
        1,
    )
    first = np.cumsum(counts) - counts
    last = first + counts - 1
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first], after[last] = 0, 0
    return np.hstack([own, before, after])


@dataclass
class Chain:
    """Weights of the line features, and of each pair of neighbouring labels."""

    weights: np.ndarray
    ties: np.ndarray
    #: Score of a text without any character: the share of good documents.
    empty: float

    def messages(self, odds: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each line's label from the lines up to it, and from those after it."""
        order = np.argsort(-counts, kind="stable")
        starts, left = (np.cumsum(counts) - counts)[order], -counts[order]
        t, forth, back = self.ties, odds.copy(), np.zeros(len(odds))
        alive = np.searchsorted(left, -np.arange(1, counts.max(initial=0)), side="left")
        for i, n in enumerate(alive, 1):
            at = starts[:n] + i
            m = forth[at - 1]
            forth[at] += np.logaddexp(t[0, 1], m + t[1, 1]) - np.logaddexp(t[0, 0], m + t[1, 0])
        for i, n in zip(range(len(alive), 0, -1), alive[::-1]):
            at = starts[:n] + i
            m = odds[at] + back[at]
            back[at - 1] = np.logaddexp(t[1, 0], m + t[1, 1]) - np.logaddexp(t[0, 0], m + t[0, 1])
        return forth, back

    def scores(self, texts: list[str]) -> np.ndarray:
        rows, counts = line_counts(texts)
        length = rows[:, 0]
        forth, back = self.messages(line_features(rows, counts) @ self.weights, counts)
        good = 1 / (1 + np.exp(-np.clip(forth + back, -500, 500)))
        starts = np.cumsum(counts) - counts
        score = np.add.reduceat(good * length, starts) / np.add.reduceat(length, starts)
        return np.where([t != "" for t in texts], score, self.empty)


def learn(examples: list[np.ndarray], labels: list[int]) -> Chain:
    """Fit a chain by gradient ascent to the `line_counts` of documents; a line's label is
    that of its document."""
    if not examples:
        return Chain(np.zeros(3 * FEATURES), np.zeros((2, 2)), 0.5)
    counts = np.array([len(e) for e in examples])
    features = line_features(np.concatenate(examples), counts)
    y = np.repeat(np.array(labels, float), counts)
    starts = np.cumsum(counts) - counts
    inner = np.setdiff1d(np.arange(len(y)), starts)  # lines with one before them
    each = np.repeat(1 / counts, counts) / len(examples)  # every document counts alike
    chain = Chain(np.zeros(3 * FEATURES), np.zeros((2, 2)), float(np.mean(labels)))
    theta = np.zeros(3 * FEATURES + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        chain.weights, chain.ties = theta[:-4], theta[-4:].reshape(2, 2)
        odds = features @ chain.weights
        forth, back = chain.messages(odds, counts)
        good = 1 / (1 + np.exp(-np.clip(forth + back, -500, 500)))
        a, b = forth[inner - 1], odds[inner] + back[inner]
        t = chain.ties
        joint = np.stack([np.full(len(inner), t[0, 0]), t[0, 1] + b, t[1, 0] + a, t[1, 1] + a + b], 1)
        joint = np.exp(joint - joint.max(1, initial=-np.inf, keepdims=True))
        joint /= joint.sum(1, keepdims=True)
        seen = np.eye(4)[(3 * y[inner]).astype(int)]
        slope = np.concatenate([features.T @ ((y - good) * each), ((seen - joint) * each[inner, None]).sum(0)]) - 1e-4 * theta
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    chain.weights, chain.ties = theta[:-4], theta[-4:].reshape(2, 2)
    return chain


def held_out(doc_id: Column) -> Column:
    """Documents kept from learning: a third, fixed by the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


@returning_memory
def example_lines(texts: pd.Series) -> pd.Series:
    """The counts of a text's lines: of `TRAINING_LINES` in a row if there are more, from a
    place that depends on the text."""
    found = []
    for text in texts:
        rows, _ = line_counts([text])
        start = len(text) * 7919 % max(len(rows) - TRAINING_LINES + 1, 1)
        found.append(rows[start : start + TRAINING_LINES].astype("<f4").tobytes())
    return pd.Series(found, dtype=object)


def fit(docs: DataFrame, labels: DataFrame) -> Chain:
    """Learn from at most `TRAINING_DOCS` labelled documents that are not held out.

    Texts may be of any length: only the counts of their lines reach the driver. Rows
    without id, text or quality are no examples; without any example, every score is 0.5.
    """
    known = F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))
    chosen = sampled(labels.where(known).select("doc_id", "quality"), "doc_id", TRAINING_DOCS)
    rows = (
        docs.select("doc_id", "text")
        .where(F.octet_length("text") > 0)
        .join(F.broadcast(chosen), "doc_id")  # at most TRAINING_DOCS rows
        .select("doc_id", "quality", F.pandas_udf(example_lines, "binary")("text").alias("lines"))
        .orderBy(F.xxhash64("doc_id"), "lines", "quality")
        .limit(TRAINING_DOCS)
        .collect()
    )
    return learn([np.frombuffer(r.lines, "<f4").reshape(-1, 8).astype(float) for r in rows], [r.quality for r in rows])


def score(docs: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """`docs` with `score` (0 to 1, higher for better) and `predicted` (1 from 0.5 on).

    A null or empty text gets the share of good documents among the examples. Every
    row stays, repeated ones too; columns named `score` or `predicted` are replaced.
    """

    @F.pandas_udf("double")
    @returning_memory
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series(chain.scores([t or "" for t in texts]), dtype=float)

    rated = docs.withColumn("score", of_text(F.col(text_col)))
    return rated.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
