"""Language identification in two steps.

Linear support vector machines over hashed letter trigrams first choose a language
family. One machine for each pair of the family's languages then decides between
them; the language that wins most pairs is predicted.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Families by language code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "uz"],
    "uralic": ["et", "fi", "hu"],
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}

#: Documents of each language that a model learns from, about, and languages that it learns:
#: the most frequent ones. Prediction has no such bounds.
TRAINING_DOCS = 800
MOST_LANGUAGES = 200
STEPS = 80
#: Counters for hashed trigrams.
BUCKETS = 4096
#: Bytes of text counted at once.
CHUNK = 1 << 20

#: ASCII letters and all bytes of other characters stay, the rest is a blank.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def trigrams(text: str) -> np.ndarray:
    """Square roots of the trigram counts of the whole text, scaled to length 1."""
    data = np.frombuffer(b" " + text.lower().encode().translate(LETTERS) + b" ", np.uint8)
    counts = np.zeros(BUCKETS)
    for at in range(0, len(data) - 2, CHUNK):
        x = data[at : at + CHUNK + 2].astype(np.uint32)
        code = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(0x9E3779B1) >> np.uint32(20)
        code = code[(x[1:-1] != 32)]
        counts += np.bincount(code, minlength=BUCKETS)
    counts = np.sqrt(counts)
    return counts / (np.linalg.norm(counts) or 1)


@dataclass
class Languages:
    """Weights (with a last one for the offset) of each family and each pair."""

    families: dict[str, list[str]] = field(default_factory=dict)
    family_weights: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS + 1, 0)))
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence; `und` and 0 without a letter or a model."""
        if not text or not self.families or not any(map(str.isalpha, text)):
            return "und", 0.0
        x = np.append(trigrams(text), 1.0)
        margins = x @ self.family_weights
        best = int(np.argmax(margins))
        sure = 1.0
        if len(margins) > 1:
            sure = 1 / (1 + np.exp(np.delete(margins, best).max() - margins[best]))
        langs = list(self.families.values())[best]
        wins = dict.fromkeys(langs, 0)
        least = dict.fromkeys(langs, np.inf)
        for pair in combinations(langs, 2):
            margin = float(x @ self.pairs[pair])
            for lang, m in zip(pair, (margin, -margin)):
                wins[lang] += m > 0
                least[lang] = min(least[lang], m)
        lang = max(langs, key=lambda l: (wins[l], least[l]))
        return lang, float(sure / (1 + np.exp(-2 * least[lang])))


def machines(x: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Linear machines, one for each column of `sides` (1, -1, or 0: no example), by
    descent on the squared hinge loss."""
    each = 1 / np.maximum(np.stack([(sides == s).sum(0) for s in (-1, 1)]), 1)
    share = np.where(sides > 0, each[1], each[0]) * (sides != 0)
    w = np.zeros((x.shape[1], sides.shape[1]), np.float32)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        short = np.maximum(0, 1 - sides * (x @ w)) * sides * share
        slope = x.T @ short.astype(np.float32) - 1e-4 * w
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        w = w + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return w


def learn(examples: list[np.ndarray], langs: list[str]) -> Languages:
    """Fit the machines of both steps to the `trigrams` of texts."""
    if not examples:
        return Languages()
    x = np.array([np.append(e, 1.0) for e in examples], np.float32)
    families: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        families.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    lang_of = np.array(langs)
    family_of = np.array([FAMILY_OF.get(lang, lang) for lang in langs])
    pairs = [pair for members in families.values() for pair in combinations(members, 2)]
    sides = [np.where(family_of == f, 1, -1) for f in families]
    sides += [(lang_of == a).astype(int) - (lang_of == b) for a, b in pairs]
    w = machines(x, np.stack(sides, 1))
    n = len(families)
    return Languages(families, w[:, :n], {pair: w[:, n + i] for i, pair in enumerate(pairs)})


def held_out(doc_id: Column) -> Column:
    """Documents kept from learning: a quarter, fixed by the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def packed_trigrams(texts: pd.Series) -> pd.Series:
    """The trigrams of whole texts, packed."""
    return pd.Series([zlib.compress(trigrams(t).astype("<f2").tobytes(), 1) for t in texts], dtype=object)


def fit(docs: DataFrame) -> Languages:
    """Learn from about `TRAINING_DOCS` documents of each language that are not held out.

    They are chosen by a hash where they are read, so neither the rows of a frequent
    language nor long texts meet in one task, and only trigram counts reach the driver.
    Rows without id, text or language are no examples; of an id that a language has
    several times, one is.
    """
    known = F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & (F.octet_length("text") > 0) & ~held_out(F.col("doc_id"))
    rows = docs.where(known).select("doc_id", "lang", "text")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = (
        rows.join(F.broadcast(sizes), "lang")  # MOST_LANGUAGES rows at most
        .where(place * F.col("n") < TRAINING_DOCS)
        .select("doc_id", "lang", F.pandas_udf(packed_trigrams, "binary")("text").alias("counts"))
        .groupBy("doc_id", "lang")
        .agg(F.min("counts").alias("counts"))
        .collect()
    )
    chosen.sort(key=lambda r: (r.doc_id, r.lang))
    return learn([np.frombuffer(zlib.decompress(r.counts), "<f2") for r in chosen], [r.lang for r in chosen])


def identify(docs: DataFrame, model: Languages, text_col: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `score` (0 to 1).

    Null texts and texts without a letter are `und` with score 0. Every row stays,
    repeated ones too; columns named `lang_pred` or `score` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # some 16 kB a machine

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    found = F.pandas_udf(predict, "lang_pred string, score double")(F.col(text_col))
    return kept.select(F.struct("*").alias("row"), found.alias("found")).select("row.*", "found.*")
