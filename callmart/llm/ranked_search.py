"""The best documents for each of many search texts, by an exact integer BM25 score.

Of a document only the terms that any search text has matter. So documents shrink to the
counts of those terms, many shrink to the same, and each such class is scored once: rows
are sorted by a hash of the counts, neighbours are compared to be sure, and only the
smallest ids of a class are kept, as no others can be among the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmart.llm.tables import stored

#: Results for each search text.
TOP = 20
#: Numbers in a table of search texts and terms, and in one of documents and terms.
TABLE_SIZE = 1 << 22
#: Bytes of a text that are split into terms at once.
PIECE = 1 << 20
#: Lower case for A-Z; a space for all ASCII characters that no term has.
FOLD = bytes(
    b if b > 127 or chr(b).isdigit() or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size: runs of ASCII letters, digits and all
    other characters outside ASCII."""
    folded, at = (text or b"").translate(FOLD), 0
    while at < len(folded):
        end = folded.find(b" ", at + PIECE)
        end = len(folded) if end < 0 else end
        yield folded[at:end].split()
        at = end


def item_blocks(items: DataFrame) -> Iterator[dict[object, Counter]]:
    """Search texts as counts of their terms by `item_id`, as many at once as fit a table."""
    block, terms = {}, set()
    for row in items.toLocalIterator():
        counts = Counter(t for piece in terms_of(row.text) for t in piece)
        if block and len(terms | counts.keys()) * (len(block) + 1) > TABLE_SIZE:
            yield block
            block, terms = {}, set()
        if counts:
            block[row.item_id] = counts
            terms |= counts.keys()
    if block:
        yield block


def bags(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """`n` (terms), `terms` (places in the vocabulary, ascending), `counts` and `ids` (up to
    `TOP` smallest) of the classes of equal documents in each batch, and their `size`."""
    known = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})  # within TABLE_SIZE

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes: dict[tuple, list] = {}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n, counts = 0, Counter()
                for piece in terms_of(text.as_py()):
                    n += len(piece)
                    counts.update(filter(known.value.__contains__, piece))
                found = sorted((known.value[t], c) for t, c in counts.items())
                classes.setdefault((n, tuple(t for t, _ in found), tuple(c for _, c in found)), []).append(doc_id)
            rows = [(*key, sorted(i for i in ids if i is not None)[:TOP], len(ids)) for key, ids in classes.items()]
            names = ["n", "terms", "counts", "ids", "size"]
            kinds = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        shrink, "n long, terms array<int>, counts array<long>, ids array<long>, size long"
    )


def length_factor(n_docs: int, n_terms: int) -> Column:
    """A document's m: 100 for one of mean length, of which a quarter follows the length."""
    share = F.expr(f"cast((25 * cast(n as decimal(19,0)) * {n_docs}) div {max(n_terms, 1)} as long)")
    return (F.lit(75) + share).alias("m")


def best_of(scores: np.ndarray, first_ids: np.ndarray) -> list[np.ndarray]:
    """For each column of `scores`, the rows of its `TOP` highest above 0; ties go to the smaller id."""
    best = []
    for column in scores.T:
        rows = np.flatnonzero(column > 0)
        if len(rows) > TOP:
            least = np.partition(column[rows], -TOP)[-TOP]
            rows = rows[column[rows] >= least]
        best.append(rows[np.lexsort((first_ids[rows], -column[rows]))][:TOP])
    return best


def scored(classes: DataFrame, items: np.ndarray, weights: np.ndarray) -> DataFrame:
    """`item` (column of `items`), `score` and `doc_id` of the best documents of each task.

    `items` counts each term (row) in each search text. `classes` are sorted, so that equal
    ones follow each other.
    """
    shared = classes.sparkSession.sparkContext.broadcast((items, weights))
    step = max(1, TABLE_SIZE // len(weights))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        last, ids = None, []
        for batch in batches:
            for at in range(0, len(batch), step):
                for *key, more in zip(*(c.to_pylist() for c in batch.slice(at, step).columns)):
                    if key != last:
                        if ids:
                            yield *last, ids
                        last, ids = key, []
                    ids = sorted(ids + more)[:TOP]
        if ids:
            yield *last, ids

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, weight = shared.value
        # Sums of whole numbers below 2**53 are exact as doubles, whatever their order.
        exact = np.float64 if counts.sum(0).max() * weight.max() * 10**6 < 2**53 else np.int64
        counts = counts.astype(exact)
        best: list[list[tuple]] = [[] for _ in range(counts.shape[1])]
        chunk: list[tuple] = []

        def close() -> None:
            table = np.zeros((len(chunk), len(weight)), exact)
            for row, (_, m, terms, tf, _) in zip(table, chunk):
                tf, terms = np.array(tf, np.int64), np.array(terms, np.int64)
                row[terms] = weight[terms] * (10**9 * tf // (1000 * tf + 12 * m))
            scores = table @ counts
            for item, rows in enumerate(best_of(scores, np.array([c[-1][0] for c in chunk]))):
                new = [(-int(scores[r, item]), i) for r in rows for i in chunk[r][-1]]
                best[item] = sorted(best[item] + new)[:TOP]
            chunk.clear()

        for row in merged(batches):
            chunk.append(row)
            if len(chunk) == step:
                close()
        if chunk:
            close()
        rows = [(item, -score, i) for item, found in enumerate(best) for score, i in found]
        columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.int32(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["item", "score", "doc_id"])

    return classes.mapInArrow(score, "item int, score long, doc_id long")


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`item_id`, `rank` (from 1), `doc_id` and `score` of the 20 best documents of each item.

    A term's weight is floor(1000 * ln((2N + 2) / (2df + 1))) for N documents with any term,
    df of which have this one. Scores of 0 are left out, so an item may have fewer; null,
    empty and unknown search texts have none. Texts that share an `item_id` are searched as
    one, repeated rows once. Equal scores go by ascending `doc_id`. Rows of `docs` without
    text have no term; those without an id count in the statistics only, and those
    that repeat one each have their own place.
    """
    docs = docs.select("doc_id", "text")
    texts = items.groupBy("item_id").agg(F.concat_ws(" ", F.sort_array(F.collect_set("text"))).cast("binary").alias("text"))
    names = docs.sparkSession.createDataFrame([], items.select("item_id").schema)
    best = names.select("item_id", *[F.lit(0).cast(kind).alias(c) for c, kind in (("rank", "int"), ("doc_id", "long"), ("score", "long"))])
    for block in item_blocks(texts):
        best = best.union(best_of_block(docs, block, items))
    return best


def best_of_block(docs: DataFrame, block: dict[object, Counter], items: DataFrame) -> DataFrame:
    """The result of `search` for some search texts."""
    spark = docs.sparkSession
    vocabulary = sorted(set().union(*block.values()))
    place = {t: i for i, t in enumerate(vocabulary)}
    table = np.zeros((len(vocabulary), len(block)), np.int64)
    for column, counts in enumerate(block.values()):
        for term, count in counts.items():
            table[place[term], column] = count

    rows = stored(bags(docs, vocabulary), "term-counts")
    n_docs, n_terms = rows.agg(F.sum(F.when(F.col("n") > 0, F.col("size"))), F.sum(F.col("n") * F.col("size"))).first()
    having = np.zeros(len(vocabulary), np.int64)
    for row in rows.select(F.explode("terms").alias("term"), "size").groupBy("term").agg(F.sum("size").alias("df")).collect():
        having[row.term] = row.df
    weights = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * df + 1))) for df in having.tolist()])

    classes = (
        rows.where(F.size("terms") > 0)
        .select(F.xxhash64("terms", "counts").alias("hash"), length_factor(n_docs or 0, n_terms or 0), "terms", "counts", "ids")
        .repartition("hash", "m")
        .sortWithinPartitions("hash", "m", "terms", "counts")
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = scored(classes, table, weights).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    ids = spark.createDataFrame(list(enumerate(block)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")
