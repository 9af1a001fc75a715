"""Removal of passages that repeat across or within documents.

Winnowing: every stretch of `GRAM_WORDS` words has a hash, and of the stretches that
start inside each window of `WINDOW` words the one of least hash is a fingerprint, as are
the first and the last stretch of a text. Two places that share a run of `SURE_WORDS`
words therefore share a fingerprint, wherever the run stands in its lines; nothing
shorter than `GRAM_WORDS` words can match. Each fingerprint is joined with its first place
only, never with all others.

Fingerprints overlap or touch, so those of a repeated run cover it but for a few words at
its ends, even if each has its first place in another document. The ends are compared
word by word with what stands around the first place.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from callmart.llm.tables import returning_memory, stored

#: Shorter repeated runs are ordinary phrases and stay.
GRAM_WORDS = 25
#: Every repeated run of so many words is found.
SURE_WORDS = 50
#: No wider than a stretch, so that no word lies between two fingerprints.
WINDOW = min(GRAM_WORDS, SURE_WORDS - GRAM_WORDS + 1)

#: An odd multiplier and its inverse, modulo 2**64, and a number for each byte.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTES = np.random.default_rng(0).integers(0, 1 << 64, 256, np.uint64)

KEY = ["doc_id", "copy"]


def powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of `base`, modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def least(values: np.ndarray, width: int) -> np.ndarray:
    """Places of the first least value of each window, without repetition."""
    at, wide = np.arange(len(values)), 1
    while wide < width:
        step = min(wide, width - wide)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        wide += step
    return at[np.flatnonzero(np.diff(at, prepend=-1))]


def fingerprints(text: str, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of the fingerprints of a text, the numbers of their first words, and the last
    of these numbers.

    `up` and `down` are powers of `BASE` and of its inverse, for each byte of the text.
    """
    words = text.split()
    if len(words) < SURE_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int32), 0
    data = np.frombuffer((" ".join(words) + " ").encode(), np.uint8)
    bounds = np.concatenate([[0], np.flatnonzero(data == 32) + 1])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * up[: len(data)])])[bounds]
    # Shifted back to power 0, equal stretches have equal sums wherever they are.
    grams = (sums[GRAM_WORDS:] - sums[:-GRAM_WORDS]) * down[bounds[:-GRAM_WORDS]]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    values, last = grams.view(np.int64), len(grams) - 1
    places = least(values, WINDOW)
    places = np.concatenate([[0] if places[0] else [], places, [last] if places[-1] < last else []]).astype(np.int32)
    return values[places], places, last


@returning_memory
def text_index(texts: pd.Series) -> pd.DataFrame:
    """The fingerprints of each text with their places, and the last place."""
    most = 4 * int(texts.str.len().max()) + 2 if len(texts) else 0
    up, down = powers(BASE, most), powers(BASE_INVERSE, most)
    return pd.DataFrame([fingerprints(t, up, down) for t in texts], columns=["grams", "places", "last"])


@returning_memory
def surroundings(texts: pd.Series, places: pd.Series) -> pd.Series:
    """The words before and after the fingerprint at each place, as far as a run can reach
    beyond its last fingerprint."""
    rows = []
    for text, starts in zip(texts, places):
        words = text.split()
        ends = starts + GRAM_WORDS
        rows.append([
            {"before": " ".join(words[max(a - GRAM_WORDS, 0) : a]), "after": " ".join(words[b : b + GRAM_WORDS])}
            for a, b in zip(starts.tolist(), ends.tolist())
        ])
    return pd.Series(rows, dtype=object)


def shared(a: list[str], b: list[str]) -> int:
    """How many words two lists have in common at their start."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def without(text: str, runs: list[tuple[int, str, str]]) -> tuple[str, int]:
    """`text` without the `runs` (place, words before and after), and how many lines that
    changed. A line that goes as a whole takes the blank lines after it along."""
    words = text.split()
    gone = np.zeros(len(words), bool)
    for start, before, after in runs:
        end = start + GRAM_WORDS
        if before:
            start -= shared(words[max(start - GRAM_WORDS, 0) : start][::-1], before.split()[::-1])
        if after:
            end += shared(words[end : end + GRAM_WORDS], after.split())
        gone[start:end] = True
    lines = text.split("\n")
    if gone.all():
        return "", len(lines)
    kept, changed, at, whole = [], 0, 0, False
    for line in lines:
        parts = re.findall(r"\s*\S+", line)
        lost = gone[at : at + len(parts)]
        at += len(parts)
        whole = bool(lost.all()) if parts else whole
        changed += whole or bool(lost.any())
        if not whole:
            rest = "".join(p for p, out in zip(parts, lost) if not out)
            kept.append(line if not lost.any() else rest.lstrip() if lost[0] else rest)
    return "\n".join(kept), changed


@returning_memory
def shortened(texts: pd.Series, places: pd.Series, before: pd.Series, after: pd.Series) -> pd.DataFrame:
    """Each text without its runs, and the number of changed lines; null without runs."""
    rows = [(None, 0) if p is None else without(t, list(zip(p.tolist(), b, a))) for t, p, b, a in zip(texts, places, before, after)]
    return pd.DataFrame(rows, columns=["text", "lines"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """`doc_id`, `copy` (hash of the text) and `runs`: places of the fingerprints that have an
    earlier place, and at the ends of a run the words around that earlier place."""
    indexed = F.pandas_udf(text_index, "grams array<long>, places array<int>, last int")
    around = F.pandas_udf(surroundings, "array<struct<before:string,after:string>>")
    texts = docs.where(F.col("doc_id").isNotNull() & (F.length("text") > 0)).select(
        "doc_id", F.xxhash64("text").alias("copy"), "text"
    )
    index = stored(
        texts.withColumn("index", indexed("text")).select(*KEY, "index.*").where(F.size("grams") > 0), "text-index"
    )
    prints = index.select(*KEY, "last", F.inline(F.arrays_zip("grams", "places")))
    prints = prints.withColumnsRenamed({"grams": "gram", "places": "place"})
    place = F.struct(*KEY, "place")
    firsts = prints.groupBy("gram").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    order = W.partitionBy(*KEY).orderBy("place")
    starts = (F.col("place") > 0) & F.coalesce(F.col("place") - F.lag("place").over(order) > GRAM_WORDS, F.lit(True))
    ends = (F.col("place") < F.col("last")) & F.coalesce(F.lead("place").over(order) - F.col("place") > GRAM_WORDS, F.lit(True))
    found = stored(
        prints.join(firsts, "gram")
        .where(place != F.col("first"))
        .withColumn("end", starts | ends)
        .select(*KEY, "place", F.when(F.col("end"), F.col("gram")).alias("gram"), F.when(F.col("end"), F.col("first")).alias("first")),
        "repeated-places",
    )
    wanted = (
        found.where(F.col("gram").isNotNull())
        .groupBy("gram")
        .agg(F.min("first").alias("first"))
        .groupBy("first.doc_id", "first.copy")
        .agg(F.collect_list(F.struct("gram", "first.place")).alias("at"))
    )
    words = stored(
        texts.join(wanted, KEY)
        .select("at.gram", around("text", "at.place").alias("words"))
        .select(F.inline(F.arrays_zip("gram", "words")))
        .select("gram", "words.*")
        .dropDuplicates(["gram"]),
        "words-around",
    )
    inner = found.where(F.col("gram").isNull()).select(*KEY, "place", F.lit("").alias("before"), F.lit("").alias("after"))
    outer = found.join(words, "gram").select(*KEY, "place", "before", "after")
    return inner.unionAll(outer).groupBy(*KEY).agg(F.collect_list(F.struct("place", "before", "after")).alias("runs"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with `text` freed of later repeated runs of words, and `lines_removed`: how
    many lines went as a whole or in part.

    A run may start and end within lines, and differ in blanks and line ends. It stays
    where it comes first, by `doc_id` and then by place. Rows without `doc_id` or text
    stay as they are. Rows that repeat both id and text count as one document and all get
    the same result; rows that repeat only the id are ordered by a hash of their text. A
    text whose words all go becomes empty. Other columns stay, except that one named
    `lines_removed` is replaced.
    """
    # The whole row travels as one value, so that no column of it can clash.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("copy"))
    joined = rows.join(repeated_runs(docs), KEY, "left")
    cut = F.pandas_udf(shortened, "text string, lines int")
    repeats = F.col("runs").isNotNull()
    joined = joined.withColumn("left", cut(F.when(repeats, F.col("row.text")), "runs.place", "runs.before", "runs.after"))
    text = F.when(repeats, F.col("left.text")).otherwise(F.col("row.text")).alias("text")
    return joined.select(
        *[text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "lines_removed"],
        F.col("left.lines").alias("lines_removed"),
    )
