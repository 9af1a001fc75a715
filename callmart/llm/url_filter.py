"""Allow and block URLs by rules for hosts and paths, and by a list of single URLs.

The list may be far larger than memory. A blocked Bloom filter of its canonical URLs
tells for almost every URL that it is not listed; only the possible hits are joined
with the list itself, which removes false positives. So few URLs are shuffled, and the
verdicts are exact.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.llm.bitmaps import bitmap, words_for
from callmart.llm.tables import stored

ALLOW, BLOCK = "allow", "block"
#: Filter bits for each listed URL, as long as the filter has room.
BITS_PER_URL = 16
#: Words of one block of the filter. A URL sets two bits in each word of its block.
LANES = 4
#: Query parameters that only tell where a visitor came from.
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)"


class Rule(NamedTuple):
    """A verdict for the URLs of `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased;
    empty for null and for text without `://`."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One text for all spellings of a URL; null if it has no host.

    Scheme, `www.`, default port, fragment, tracking parameters, the order of the other
    parameters and a slash at the end of the path make no difference.
    """
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)?$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), F.lit("?"), F.array_join(kept, "&")))


def fitting_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The longest of the rules that fit, as a struct of `rule` (host and path) and
    `verdict`; null if none does. Of rules of one length, that with the longer host wins,
    then the one that blocks."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK)):
        fits = ((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found.cast("struct<rule:string,verdict:string>")


def places(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of each hash's block, and the bits that it sets in them."""
    block = (hashes.view(np.uint64) >> np.uint64(40)).astype(np.int64) % (n_words // LANES)
    lanes = np.arange(LANES)
    one, two = ((hashes[:, None] >> (5 * lanes + first)) & 63 for first in (0, 20))
    return block[:, None] * LANES + lanes, (np.int64(1) << one) | (np.int64(1) << two)


def filter_of(urls: DataFrame, n_words: int) -> np.ndarray:
    """The filter of all `url` of a table."""

    def spread(hashes: pd.Series) -> pd.Series:
        words, bits = places(hashes.to_numpy(np.int64), n_words)
        return pd.Series([[{"word": w, "bits": b} for w, b in zip(*both)] for both in zip(words.tolist(), bits.tolist())])

    spread_by = F.pandas_udf(spread, "array<struct<word:long,bits:long>>")
    return bitmap(urls.select(F.inline(spread_by(F.xxhash64("url")))), n_words)


def judge(pages: DataFrame, listed: DataFrame, rules: Iterable[Rule] = (), url: str = "url") -> DataFrame:
    """`pages` with `host`, `path`, `rule` and `verdict` (these replace columns of their names).

    The longest rule that fits decides. Where none fits, a URL is blocked if `listed`, a
    table with a column `url`, has it in any spelling, and allowed otherwise. Null URLs and
    text without `://` have an empty host and path and fit no rule, so they are allowed.
    Every row of `pages` stays, repeated ones too; rows of `listed` may repeat or be null.
    """
    known = stored(listed.select(canonical(F.col("url")).alias("url")).where("url is not null").distinct(), "listed-urls")
    n_words = words_for(BITS_PER_URL * known.count())
    bits = pages.sparkSession.sparkContext.broadcast(filter_of(known, n_words))  # 32 MB at most

    def maybe(hashes: pd.Series) -> pd.Series:
        words, wanted = places(hashes.to_numpy(np.int64), n_words)
        return pd.Series(((bits.value[words] & wanted) == wanted).all(1))

    given = F.col("row")[url]
    judged = pages.select(F.struct("*").alias("row")).select(
        "row", url_host(given).alias("host"), url_path(given).alias("path"), canonical(given).alias("url")
    )
    judged = judged.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("maybe", F.pandas_udf(maybe, "boolean")(F.xxhash64("url")))
    open_case = F.col("found").isNull() & F.col("url").isNotNull() & F.col("maybe")
    hits = judged.where(open_case).join(known.withColumn("listed", F.lit(True)), "url", "left")
    rest = judged.where(~open_case).withColumn("listed", F.lit(None).cast("boolean"))
    verdict = F.coalesce("found.verdict", F.when(F.col("listed"), BLOCK), F.lit(ALLOW))
    own = [F.col("row")[c].alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return rest.unionByName(hits).select(*own, "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
