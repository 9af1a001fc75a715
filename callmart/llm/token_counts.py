"""Token counts of documents that are edited.

Every document keeps a tree over its pre-tokens: the leaves are short runs of
pre-tokens, every node has the characters and tokens below it. An edit re-encodes only
the leaves that it touches, with as much text beside them as pre-token boundaries depend
on, and updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from callmart.llm.byte_pairs import Merger, merger_of, read_ranks, split_texts

#: Pre-tokens in a new leaf, and the most of them that an edit may leave in one.
LEAF = 16
FULL_LEAF = 48
#: A boundary depends on so many characters from it on.
CONTEXT = 3

TREE = [
    T.StructField("tree_chars", T.ArrayType(T.LongType())),
    T.StructField("tree_tokens", T.ArrayType(T.LongType())),
]
COUNTS = [
    T.StructField("n_tokens", T.LongType()),
    T.StructField("encoded_chars", T.LongType()),
]


def summed(leaves: list[int]) -> list[int]:
    """A tree as an array: node i has the children 2i and 2i + 1, the root is node 1."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    level = np.zeros(width, np.int64)
    level[: len(leaves)] = leaves
    levels = [level]
    while len(level) > 1:
        level = level.reshape(-1, 2).sum(1)
        levels.append(level)
    return [0, *np.concatenate(levels[::-1]).tolist()]


class CountTree:
    """The tree of one document, and its text."""

    def __init__(self, text: str, chars: list[int], tokens: list[int]):
        self.text, self.chars, self.tokens = text, chars, tokens
        self.width = len(chars) // 2

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character (the last one for the end), and where it starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.width
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def replace(self, first: int, last: int, chars: list[int], tokens: list[int]) -> None:
        """Put new leaves in the place of the leaves `first` to `last`, and drop empty ones.
        The sums are computed anew, but no text is encoded."""
        chars = [*self.chars[self.width :][:first], *chars, *self.chars[self.width + last + 1 :]]
        tokens = [*self.tokens[self.width :][:first], *tokens, *self.tokens[self.width + last + 1 :]]
        filled = [(c, t) for c, t in zip(chars, tokens) if c]
        self.chars, self.tokens = summed([c for c, _ in filled]), summed([t for _, t in filled])
        self.width = len(self.chars) // 2


class Change:
    """One edit under way: the part of the new text between two leaf boundaries."""

    def __init__(self, tree: CountTree, at: int, removed: int, inserted: str):
        size = len(tree.text)
        at = min(max(at, 0), size)
        end = min(at + max(removed, 0), size)
        self.tree = tree
        # Far enough before the edit that the boundary there can't depend on it.
        self.first, self.start = tree.leaf_at(max(at - CONTEXT, 0))
        self.last, start = tree.leaf_at(end)
        self.end = start + tree.chars[self.last + tree.width]
        self.shift = len(inserted) - (end - at)
        tree.text = tree.text[:at] + inserted + tree.text[end:]

    def part(self) -> str:
        return self.tree.text[self.start : self.end + self.shift + CONTEXT]

    def settle(self, pieces: list[str], merger: Merger) -> int | None:
        """Store the new leaves; None if the part must first grow by a leaf."""
        tree, size = self.tree, self.end + self.shift - self.start
        ends = np.cumsum([len(p) for p in pieces])
        n = int(np.searchsorted(ends, size))
        if size and ends[n] != size:
            while True:  # leaves that earlier edits emptied hold no boundary
                self.last += 1
                if more := tree.chars[self.last + tree.width]:
                    self.end += more
                    return None
        pieces = pieces[: n + 1] if size else []
        slots = self.last - self.first + 1
        full = len(pieces) > FULL_LEAF * slots
        parts = -(-len(pieces) // LEAF) if full else slots
        runs = [pieces[len(pieces) * i // parts : len(pieces) * (i + 1) // parts] for i in range(parts)]
        chars = [sum(map(len, own)) for own in runs]
        tokens = [sum(len(merger[p]) // 4 for p in own) for own in runs]
        if full:
            tree.replace(self.first, self.last, chars, tokens)
        else:
            for i in range(slots):
                tree.put(self.first + i, chars[i], tokens[i])
        return size


def edited(trees: list[CountTree], edits: list[list[dict]], merger: Merger) -> list[int]:
    """Apply each document's edits in order; characters encoded again for each."""
    encoded = [0] * len(trees)
    for turn in range(max(map(len, edits), default=0)):
        open_changes = {
            i: Change(trees[i], e["at"] or 0, e["removed"] or 0, e["inserted"] or "")
            for i, own in enumerate(edits)
            if turn < len(own) and (e := own[turn]) is not None
        }
        while open_changes:
            pieces = list(split_texts([c.part() for c in open_changes.values()]))
            merger.learn(set().union(*pieces))
            grown = {}
            for (i, change), own in zip(open_changes.items(), pieces):
                size = change.settle(own, merger)
                if size is None:
                    grown[i] = change
                else:
                    encoded[i] += size
            open_changes = grown
    return encoded


def with_trees(docs: DataFrame, ranks_path: str) -> DataFrame:
    """`docs` (with `text`) and the tree of each text: `tree_chars` and `tree_tokens`.

    The second entry of `tree_tokens` is the count of the whole text: 0 for null and
    empty texts. Every row stays; columns of these names are replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))  # a vocabulary: under 1 MB
    kept = docs.drop(*[f.name for f in TREE])
    names, place = [*kept.columns, *[f.name for f in TREE]], kept.columns.index("text")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = merger_of(ranks)
        for batch in batches:
            chars, tokens = [], []
            pieces = list(split_texts([t or "" for t in batch.column(place).to_pylist()]))
            merger.learn(set().union(*pieces))
            for own in pieces:
                starts = range(0, len(own) or 1, LEAF)
                chars.append(summed([len("".join(own[i : i + LEAF])) for i in starts]))
                tokens.append(summed([len(b"".join(map(merger.__getitem__, own[i : i + LEAF]))) // 4 for i in starts]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(chars, pa.list_(pa.int64())), pa.array(tokens, pa.list_(pa.int64()))],
                names,
            )

    return kept.mapInArrow(build, T.StructType([*kept.schema.fields, *TREE]))


def apply_edits(kept: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of `with_trees` after their `edits`, applied one after the other.

    `edits` is an array of structs (at, removed, inserted): so many characters go at a
    place, and a text takes theirs. Places beyond the text mean its end. `text` and the
    tree are brought up to date; `n_tokens` has the new count and `encoded_chars` how
    many characters were encoded for it. Null edits, texts and values count as empty.
    """
    ranks = kept.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))  # a vocabulary: under 1 MB
    kept = kept.drop(*[f.name for f in COUNTS])
    names = [*kept.columns, *[f.name for f in COUNTS]]
    text, edits, chars, tokens = (kept.columns.index(c) for c in ("text", "edits", "tree_chars", "tree_tokens"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = merger_of(ranks)
        for batch in batches:
            read = lambda i: batch.column(i).to_pylist()
            trees = [CountTree(t or "", c, n) for t, c, n in zip(read(text), read(chars), read(tokens))]
            encoded = edited(trees, [e or [] for e in read(edits)], merger)
            columns = list(batch.columns)
            columns[text] = pa.array([t.text for t in trees], pa.string())
            columns[chars] = pa.array([t.chars for t in trees], pa.list_(pa.int64()))
            columns[tokens] = pa.array([t.tokens for t in trees], pa.list_(pa.int64()))
            columns += [pa.array([t.tokens[1] for t in trees], pa.int64()), pa.array(encoded, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)

    return kept.mapInArrow(apply, T.StructType([*kept.schema.fields, *COUNTS]))
