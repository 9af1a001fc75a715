"""Groups of near-duplicate documents by exact Jaccard similarity of word shingles.

A token-group matrix keeps the search exact without comparing all documents:
similar documents are put into groups, the tokens of each group are united, and only
pairs of groups whose overlap can reach the threshold are opened. Inside, documents
first have to reach it against the other group's union, and only those that do are
compared one by one. Equal shingle sets count as one document from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmart.llm.bitmaps import bitmap, words_for
from callmart.llm.components import components, smallest_ids
from callmart.llm.tables import return_memory, returning_memory, stored

#: Shingle length in words, and similarity in percent from which documents link.
WORDS = 5
PERCENT = 80
#: Tokens that two documents must share among their rarest ones to be compared: a part of
#: the larger set, and so many at least. From LEAST_PERCENT on, similar sets that differ
#: share so many at any size. Long texts with one passage in common do not.
SHARED = 3
SHARED_PART = 25
LEAST_PERCENT = 75
#: Counters of the frequency sketch, as a power of two, and rows it is sent in.
SKETCH_BITS = 20
SKETCH_ROWS = 64
#: Tokens of the documents that are compared in one block.
BLOCK_TOKENS = 200_000
#: Bytes of text hashed at once.
CHUNK = 1 << 20

FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BASE = 0x9E3779B97F4A7C15
U = np.uint64


@lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, U)
    factors[0] = 1
    return np.cumprod(factors)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of each word, in pieces that end at white space."""
    hashes, places, at = [np.zeros(0, U)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = min(at + CHUNK, len(data))
        while end < len(data) and data[end - 1 : end].strip():
            end += 1
        piece = np.frombuffer(data, np.uint8, end - at, at)
        size = 1 << max(20, (len(piece)).bit_length())
        inside = (piece != 32) & ((piece < 9) | (piece > 13))
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(piece) + 1, U)
        np.cumsum((piece.astype(U) + U(1)) * powers(BASE, size)[: len(piece)], out=sums[1:])
        hashes.append(mixed((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), size)[starts]))
        places.append(starts + at)
        at = end
    return np.concatenate(hashes), np.concatenate(places)


def shingle_lists(texts: list[str | None], words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of all shingles of each text in order, and those of its words."""
    data = [(t or "").encode().translate(FOLD) for t in texts]
    hashes, places = word_hashes(b"\n".join(data))
    tokens = hashes[: max(len(hashes) - words + 1, 0)].copy()
    for i in range(1, words):
        tokens = mixed(tokens + U(i)) + hashes[i : len(tokens) + i]
    tokens = mixed(tokens)
    bounds = np.searchsorted(places, np.cumsum([0, *(len(d) + 1 for d in data)])).tolist()
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= words:
            yield tokens[a : b - words + 1], hashes[a:b]
        elif b > a:
            yield np.array([xxhash.xxh3_64_intdigest(hashes[a:b].tobytes())], U), hashes[a:b]
        else:
            yield np.zeros(0, U), hashes[a:b]


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes."""
    return (np.unique(tokens) for tokens, _ in shingle_lists(texts, words))


def counters(hashes: np.ndarray) -> np.ndarray:
    """The sketch counter of each hash."""
    return (hashes >> U(64 - SKETCH_BITS)).astype(np.int64)


def frequency_levels(texts: DataFrame, words: int) -> np.ndarray:
    """How frequent the shingles (first row) and the words (second row) of each sketch
    counter are, over all texts; 2 MB whatever the input.

    Many rare shingles share a counter in a large input, so their levels are doublings
    above the usual count. Words are far fewer, and have four levels for each doubling.
    """
    width = (2 << SKETCH_BITS) // SKETCH_ROWS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << SKETCH_BITS), np.int64)
        for batch in filter(len, batches):
            lists = list(shingle_lists(batch.column(0).to_pylist(), words))
            for row, parts in zip(total, ([np.unique(t) for t, _ in lists], [w for _, w in lists])):
                row += np.bincount(counters(np.concatenate(parts)), minlength=len(row))
        return_memory()
        if total.any():
            yield pa.RecordBatch.from_pydict(
                {"part": list(range(SKETCH_ROWS)), "counts": [p.tobytes() for p in total.reshape(SKETCH_ROWS, width)]}
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        if sums:
            yield pa.RecordBatch.from_pydict({"part": list(sums), "counts": [c.tobytes() for c in sums.values()]})

    schema = "part long, counts binary"
    total = np.zeros((SKETCH_ROWS, width), np.int64)
    for row in texts.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        total[row.part] += np.frombuffer(row.counts, np.int64)
    shingles, single = total.reshape(2, -1)
    usual = max(np.median(shingles), 1)
    return np.stack([np.round(np.log2(np.maximum(shingles / usual, 1))), np.round(4 * np.log2(single + 1))]).astype(np.uint8)


def must_share(size: int) -> int:
    """Tokens that sets of `size` or more must share among their rarest ones."""
    return max(SHARED, size // SHARED_PART)


def rarest(tokens: np.ndarray, order_by: np.ndarray, percent: int) -> np.ndarray:
    """The tokens of a set that any similar set must share some of.

    Similar sets share `percent` of the larger one at least, so of its rarest tokens,
    in one order for all sets, only so many can be missing. Each set has `must_share` of
    its size more than that; of two, the smaller number is shared. Sets of a size at which
    none but an equal set is similar need none.
    """
    n = len(tokens)
    least = -(-percent * n // 100)
    if least == n == 100 * n // percent:
        return tokens[:0]
    order = np.lexsort((tokens, order_by))
    return tokens[order[: n - least + must_share(n)]]


def commonness(tokens: np.ndarray, starts: np.ndarray, hashes: np.ndarray, levels: np.ndarray, words: int) -> np.ndarray:
    """A number for each token that is the same in all texts and grows with its frequency.

    Shingles that are not clearly frequent themselves are told apart by the frequency of
    their words. `starts` are the places of their first words in `hashes`.
    """
    single = levels[1][counters(hashes)].astype(np.int64)
    sums = sum(single[np.minimum(starts + i, len(single) - 1)] for i in range(words))
    return (levels[0][counters(tokens)].astype(np.int64) << 32) + sums


def linked(block: list[tuple[bytes, bytes]], other: list[tuple[bytes, bytes]], percent: int) -> list[tuple[bytes, bytes]]:
    """Links that join all sets of two blocks which the similar pairs between them join.

    A set is a key and its packed tokens. Sets that do not reach the threshold
    against the union of the other block are left out before any pair is compared.
    """
    keys = [k for k, _ in block], [k for k, _ in other]
    sets = [np.frombuffer(t, U) for _, t in block], [np.frombuffer(t, U) for _, t in other]
    common = np.intersect1d(np.unique(np.concatenate(sets[0])), np.unique(np.concatenate(sets[1])), assume_unique=True)
    kept, rows = [], []
    for side in sets:
        found = [np.searchsorted(common, s[np.isin(s, common, assume_unique=True)]) for s in side]
        able = [i for i, s in enumerate(side) if 100 * len(found[i]) >= percent * len(s)]
        kept.append(able)
        rows.append([found[i] for i in able])
    if not kept[0] or not kept[1]:
        return []
    shared = np.zeros((len(kept[0]), len(kept[1])), np.int64)
    for at in range(0, len(common), 4096):  # a slice of the tokens at a time bounds the matrices
        a, b = (np.zeros((len(side), min(4096, len(common) - at)), np.float32) for side in rows)
        for matrix, side in ((a, rows[0]), (b, rows[1])):
            for i, tokens in enumerate(side):
                matrix[i, tokens[np.searchsorted(tokens, at) : np.searchsorted(tokens, at + 4096)] - at] = 1
        shared += (a @ b.T).astype(np.int64)
    sizes = [np.array([len(side[i]) for i in able]) for side, able in zip(sets, kept)]
    links = 100 * shared >= percent * (sizes[0][:, None] + sizes[1] - shared)
    # Of all links, one from each set to the first set that it reaches is enough.
    left, right = np.arange(links.shape[0]), np.full(links.shape[1], links.shape[0])
    while True:
        reached = np.where(links, left[:, None], links.shape[0]).min(0)
        back = np.minimum(left, np.where(links, reached, links.shape[0]).min(1))
        if (back == left).all() and (reached == right).all():
            break
        left, right = back, reached
    pairs = [(keys[0][kept[0][i]], keys[0][kept[0][r]]) for i, r in enumerate(left.tolist()) if i != r]
    pairs += [(keys[1][kept[1][j]], keys[0][kept[0][r]]) for j, r in enumerate(right.tolist()) if r < links.shape[0]]
    return [p for p in pairs if p[0] != p[1]]


def described(docs: DataFrame, levels: np.ndarray, words: int, percent: int) -> DataFrame:
    """`doc_id`, `n_shingles`, `set_key` (the same for equal sets) and the rarest tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)  # 2 MB, whatever the input

    @returning_memory
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for shingles, hashes in shingle_lists(texts.tolist(), words):
            tokens, starts = np.unique(shingles, return_index=True)
            key = xxhash.xxh3_128_digest(tokens.tobytes()) if len(tokens) else None
            order = commonness(tokens, starts, hashes, shared.value, words) if len(tokens) else tokens
            rows.append((len(tokens), key, rarest(tokens, order, percent).view(np.int64)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "tokens"])

    described_by = F.pandas_udf(describe, "n_shingles long, set_key binary, tokens array<long>")
    return docs.select("doc_id", described_by("text").alias("s")).select("doc_id", "s.*")


def enough(size: Column, percent: int) -> Column:
    """Tokens that a set of `size` shares with any similar set, which may be smaller."""
    return F.greatest(F.lit(SHARED), F.floor(F.floor(size * percent / 100) / SHARED_PART))


def grouped(sets: DataFrame, percent: int) -> DataFrame:
    """The sets to compare for each pair of groups to open (`g`, `h`), with their `side`.

    A set joins the group of the set that comes first at most of its tokens. The
    matrix of tokens and groups then tells which other groups share enough. It also has
    the smallest and largest set with each token in each group: groups meet at a token
    only if sets of such sizes can be similar, and must meet at more tokens the larger these
    sets are. Of such groups, only the sets that have enough of the common tokens are opened:
    `side` 0 of `g`, 1 of `h`. A group of several sets is opened against itself.
    """
    tokens = sets.select("set_key", F.col("n_shingles").alias("size"), F.explode("tokens").alias("token"))
    # One pass over the tokens tells which ones several sets have, and moves them only once.
    same = Window.partitionBy("token")
    ends = tokens.withColumns({"first": F.min("set_key").over(same), "last": F.max("set_key").over(same)})
    shared = stored(ends.where(F.col("first") != F.col("last")).drop("last"), "shared-tokens")
    chosen = (
        shared.groupBy("set_key", "size", "first")
        .count()
        .groupBy("set_key", "size")
        .agg(F.max(F.struct("count", "first")).alias("best"))
    )
    joins = F.col("best.count") >= enough(F.col("size"), percent)
    members = stored(
        chosen.select("set_key", "size", F.when(joins, F.col("best.first")).otherwise(F.col("set_key")).alias("grp")), "text-groups"
    )
    matrix = (
        shared.select("token", "set_key")
        .join(members, "set_key")
        .groupBy("token", "grp")
        .agg(F.min("size").alias("least"), F.max("size").alias("most"))
    )
    met = (
        matrix.toDF("token", "g", "g_least", "g_most")
        .join(matrix.toDF("token", "h", "h_least", "h_most"), "token")
        .where(F.col("g") < F.col("h"))
        .where((100 * F.col("g_most") >= percent * F.col("h_least")) & (100 * F.col("h_most") >= percent * F.col("g_least")))
        .groupBy("g", "h")
        .agg(F.count("*").alias("count"), F.min(F.least("g_least", "h_least")).alias("least"), F.collect_list("token").alias("common"))
    )
    pairs = stored(met.where(F.col("count") >= enough(F.col("least"), percent)).select("g", "h", "common"), "group-pairs")
    sides = F.explode(F.array(F.struct(F.col("g").alias("grp"), F.lit(0).alias("side")), F.struct(F.col("h").alias("grp"), F.lit(1).alias("side"))))
    across = pairs.select("g", "h", "common", sides.alias("s")).select("g", "h", "common", "s.*")
    own = members.groupBy("grp").count().where("count > 1").select(F.col("grp").alias("g"), F.col("grp").alias("h"), "grp", F.lit(0).alias("side"))
    opened = members.select("set_key", "grp").join(across.unionByName(own, allowMissingColumns=True), "grp")
    reaches = F.size(F.array_intersect("tokens", "common")) >= enough(F.col("n_shingles"), percent)
    opened = opened.join(sets.select("set_key", "doc_id", "n_shingles", "tokens"), "set_key")
    return opened.where(F.col("common").isNull() | reaches).select("set_key", "doc_id", "n_shingles", "g", "h", "side")


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`docs` of the given ids. A bitmap keeps most other texts out of the shuffle."""
    n_words = words_for(8 * ids.count())
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(64 * n_words))
    bits = ids.select(cell.alias("c")).selectExpr("shiftright(c, 6) AS word", "shiftleft(1L, cast(c & 63 as int)) AS bits")
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(bits, n_words))  # 32 MB at most

    def maybe(cells: pd.Series) -> pd.Series:
        at = cells.to_numpy(np.int64)
        return pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return docs.where(F.pandas_udf(maybe, "boolean")(cell)).join(ids, "doc_id")


def blocks_of(docs: DataFrame, opened: DataFrame, words: int) -> DataFrame:
    """The full sets to compare, dealt into blocks of bounded size for each `g`, `h` and `side`."""
    opened = stored(opened, "opened-sets")
    spread = opened.groupBy("g", "h", "side").agg(F.ceil(F.sum("n_shingles") / BLOCK_TOKENS).cast("int").alias("n_blocks"))

    @returning_memory
    def pack(texts: pd.Series) -> pd.Series:
        return pd.Series([tokens.tobytes() for tokens in shingle_sets(texts.tolist(), words)], dtype=object)

    # Each text is packed once, whatever the number of pairs that it is opened for.
    texts = with_ids(docs, opened.select("doc_id", "set_key").distinct()).select("set_key", F.pandas_udf(pack, "binary")("text").alias("tokens"))
    return (
        opened.select("set_key", "g", "h", "side")
        .join(spread, ["g", "h", "side"])
        .join(texts, "set_key")
        .withColumn("block", F.pmod(F.xxhash64("set_key"), "n_blocks").cast("int"))
        .groupBy("g", "h", "side", "block", "n_blocks")
        .agg(F.collect_list(F.struct("set_key", "tokens")).alias("sets"))
    )


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles, component_id, kept.

    Only A-Z are lower-cased; words end at ASCII white space. Texts of fewer than
    `words` words are one shingle. Null, empty and blank texts have none and link with
    nothing, nor do rows without `doc_id`. `component_id` is the smallest `doc_id` that
    links lead to, the own one included; `kept` marks the document that has it. Rows
    that repeat an id each have their own set and row, and are linked only if the texts
    are alike. Other columns of `docs` are not looked at.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be {LEAST_PERCENT} or more")
    docs = docs.select("doc_id", "text")
    levels = frequency_levels(docs.select("text"), words)
    rows = stored(described(docs, levels, words, percent), "shingles")
    sets = (
        rows.where(F.col("doc_id").isNotNull() & (F.size("tokens") > 0))
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"))
    )
    blocks = stored(blocks_of(docs, grouped(sets, percent), words), "text-blocks")
    found = components(links_between(blocks, percent))
    result = smallest_ids(rows.select("doc_id", "n_shingles", "set_key"), found, "set_key", "doc_id")
    return result.select("doc_id", "n_shingles", "component_id", "kept")


def links_between(blocks: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the sets of all pairs of blocks that are opened together."""

    @returning_memory
    def compare(sets: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series(
            [
                linked(*([(x["set_key"], x["tokens"]) for x in side] for side in both), percent)
                for both in zip(sets, others)
            ],
            dtype=object,
        )

    # Of a group against itself, both sides are the same blocks, each pair of them once.
    alone = F.col("g") == F.col("h")
    right = blocks.where(alone | (F.col("side") == 1)).select("g", "h", "block", F.col("sets").alias("others"))
    sizes = blocks.where(alone | (F.col("side") == 1)).groupBy("g", "h").agg(F.max("n_blocks").alias("n"))
    left = blocks.where("side = 0").join(sizes, ["g", "h"]).select(
        "g", "h", "sets", F.explode(F.sequence(F.when(alone, F.col("block")).otherwise(0), F.col("n") - 1)).alias("block")
    )
    links = F.pandas_udf(compare, "array<struct<a:binary,b:binary>>")
    return left.join(right, ["g", "h", "block"]).select(F.inline(links("sets", "others")))


def one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """`docs` with one document of each group of near-duplicates, the one of smallest id.

    Documents alike nothing stay, also those without text or id.
    """
    gone = near_duplicates(docs, words, percent).where(~F.col("kept")).select("doc_id").distinct()
    # Once stored, their size is known: few enough are sent to the documents, which then stay in place.
    gone = stored(gone, "similar-texts")
    return docs.join(gone, "doc_id", "left_anti")
