"""Byte-level byte-pair encoding and decoding of whole documents.

Pre-token boundaries are found without a regular expression. Every character
gets a class, every class is a transition function over a small set of states,
and composing those functions is associative, so all stretches of a text are
scanned at once and joined afterwards. The slices between boundaries go through
a merge routine whose results are cached.

The boundaries are those of the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callmart.llm.tables import return_memory

#: Characters of the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Character classes. The first four depend on the character alone; the others
# also on the one to three characters after it.
LETTER, NUMBER, OTHER, SPACE, SHORT_SUFFIX, LONG_SUFFIX, LAST_BLANK, LAST_SPACE, TEXT_END = range(9)

# States: the kind of pre-token that is open after a character. GLUE is a blank
# that joins whatever follows; SUFFIX_n is an apostrophe suffix with n letters to
# come; CLOSED means that the next character starts a pre-token.
IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, GLUE, SUFFIX_1, SUFFIX_2, CLOSED = range(8)

#: Class -> (state after it when it starts a pre-token, {state before it, in
#: which it continues the open one: state after it}).
TRANSITIONS = {
    LETTER: (IN_LETTERS, {IN_LETTERS: IN_LETTERS, GLUE: IN_LETTERS, SUFFIX_2: SUFFIX_1, SUFFIX_1: CLOSED}),
    NUMBER: (IN_NUMBERS, {IN_NUMBERS: IN_NUMBERS, GLUE: IN_NUMBERS}),
    OTHER: (IN_OTHER, {IN_OTHER: IN_OTHER, GLUE: IN_OTHER}),
    SPACE: (IN_SPACE, {IN_SPACE: IN_SPACE}),
    SHORT_SUFFIX: (SUFFIX_1, {IN_OTHER: IN_OTHER, GLUE: IN_OTHER}),
    LONG_SUFFIX: (SUFFIX_2, {IN_OTHER: IN_OTHER, GLUE: IN_OTHER}),
    LAST_BLANK: (GLUE, {}),
    LAST_SPACE: (CLOSED, {}),
    TEXT_END: (CLOSED, {}),
}

#: Characters per stretch of the scan.
STRETCH = 512
#: Characters scanned at once; a longer text is scanned alone.
SCAN_CHARS = 2_000_000
#: Pre-tokens whose ids a worker remembers.
CACHE_PIECES = 100_000

ENCODED = [
    T.StructField("n_tokens", T.LongType()),
    T.StructField("token_ids", T.BinaryType()),
    T.StructField("token_ends", T.BinaryType()),
]


@lru_cache(maxsize=1)
def class_table() -> np.ndarray:
    """The class of every code point, as far as it depends on nothing else."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000
    )
    table[WHITE_SPACE] = SPACE
    return table


@lru_cache(maxsize=1)
def transition_tables() -> tuple[np.ndarray, np.ndarray]:
    """State after each (class, state), and whether a pre-token starts there."""
    after, starts = np.zeros((len(TRANSITIONS), 8), np.uint8), np.ones((len(TRANSITIONS), 8), bool)
    for kind, (fresh, going_on) in TRANSITIONS.items():
        after[kind] = fresh
        for state, then in going_on.items():
            after[kind, state], starts[kind, state] = then, False
    return after.ravel(), starts.ravel()


def classes(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Class of each character; `ends` are the places of the marks between texts."""
    kind = class_table()[codes]
    kind[ends] = TEXT_END
    nxt = np.append(kind[1:], TEXT_END)
    last = np.flatnonzero((kind == SPACE) & (nxt != SPACE) & (nxt != TEXT_END))
    quotes = np.flatnonzero(codes == ord("'"))
    padded = np.append(codes, [0, 0])
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    kind[quotes[short]] = SHORT_SUFFIX
    kind[quotes[long]] = LONG_SUFFIX
    kind[last] = np.where(codes[last] == 0x20, LAST_BLANK, LAST_SPACE)
    return kind


def piece_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places where a pre-token starts; the marks between texts count as one each."""
    after, starts = transition_tables()
    n = len(codes)
    rows = -(-n // STRETCH)
    kind = np.full(rows * STRETCH, TEXT_END, np.uint8)
    kind[:n] = classes(codes, ends)
    steps = np.ascontiguousarray(kind.reshape(rows, STRETCH).T).astype(np.uint16) * 8
    # Each stretch as one function: the state it leads to from every state.
    image = np.tile(np.arange(8, dtype=np.uint16), (rows, 1))
    for step in steps:
        image = after[step[:, None] + image]
        if image.shape[1] > 1 and (image == image[:, :1]).all():
            image = image[:, :1]  # every state has led to the same one: one path is left
    state, before = CLOSED, np.empty(rows, np.uint16)
    for i, to in enumerate(np.broadcast_to(image, (rows, 8)).tolist()):
        before[i] = state
        state = to[state]
    found = np.empty((STRETCH, rows), bool)
    for i, step in enumerate(steps):
        at = step + before
        found[i] = starts[at]
        before = after[at]
    return np.flatnonzero(found.T.ravel()[:n])


class Merger(dict):
    """Packed token ids of each pre-token, merged once and remembered.

    In a pre-token, the adjacent pair of lowest rank merges first, the leftmost
    one on ties. `learn` merges many pre-tokens side by side.
    """

    NONE = 1 << 30

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.keys_of_pairs = np.array(sorted(pairs), np.int64)
        self.ranks_of_pairs = np.array([pairs[k] for k in self.keys_of_pairs.tolist()], np.int64)
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def __missing__(self, piece: str) -> bytes:
        ids = self.merge(piece.encode())
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def learn(self, pieces: set[str]) -> None:
        """Remember the ids of all short ones among `pieces`."""
        new = [p for p in pieces if p not in self and len(p) <= 64]
        if len(self) + len(new) > CACHE_PIECES:
            self.clear()
            new = [p for p in pieces if len(p) <= 64]
        data = [p.encode() for p in new]
        rest = []
        for i, d in enumerate(data):
            if (whole := self.ranks.get(d)) is None:
                rest.append(i)
            else:
                self[new[i]] = whole.to_bytes(4, "little")
        for i, ids in zip(rest, self.merge_all([data[i] for i in rest])):
            self[new[i]] = ids

    def pair_ranks(self, ids: np.ndarray, piece: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each place, NONE where none does."""
        nxt = np.minimum(at + 1, len(ids) - 1)
        keys = ids[at] << 32 | ids[nxt]
        found = np.minimum(np.searchsorted(self.keys_of_pairs, keys), len(self.keys_of_pairs) - 1)
        known = (self.keys_of_pairs[found] == keys) & (piece[at] == piece[nxt]) & (nxt > at)
        return np.where(known, self.ranks_of_pairs[found], self.NONE)

    def merge_all(self, data: list[bytes]) -> list[bytes]:
        """Packed ids of each of `data`: each round merges one pair in every piece."""
        if not data:
            return []
        ids = self.letters[np.frombuffer(b"".join(data), np.uint8)]
        piece = np.repeat(np.arange(len(data)), [len(d) for d in data])
        ranks = self.pair_ranks(ids, piece, np.arange(len(ids)))
        done_ids, done_pieces = [], []
        while len(ids):
            firsts = np.flatnonzero(np.diff(piece, prepend=-1))
            least = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), firsts)
            over = least >= self.NONE << 32
            at = least[~over] & 0xFFFFFFFF
            ids[at] = ranks[at]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ended = np.repeat(over, np.diff(firsts, append=len(ids)))
            done_ids.append(ids[ended])
            done_pieces.append(piece[ended])
            keep &= ~ended
            at = (np.cumsum(keep) - 1)[at]
            ids, piece, ranks = ids[keep], piece[keep], ranks[keep]
            if len(ids):
                changed = np.concatenate([at, at[at > 0] - 1])
                ranks[changed] = self.pair_ranks(ids, piece, changed)
        piece = np.concatenate(done_pieces)
        packed = np.concatenate(done_ids)[np.argsort(piece, kind="stable")].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(piece, minlength=len(data)) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def merge(self, data: bytes) -> bytes:
        """Packed ids of one pre-token of any length, through a heap of pairs."""
        ranks = self.ranks
        if (whole := ranks.get(data)) is not None:
            return whole.to_bytes(4, "little")
        parts: list[bytes | None] = [data[i : i + 1] for i in range(len(data))]
        n = len(parts)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := ranks.get(a + b)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = right[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j] = a + b, None
            right[i] = right[j]
            if right[i] < n:
                left[right[i]] = i
            for p in (left[i], i):
                if p >= 0 and (q := right[p]) < n and (r := ranks.get(parts[p] + parts[q])) is not None:
                    heapq.heappush(heap, (r, p, parts[p], parts[q]))
        return np.array([ranks[p] for p in parts if p is not None], "<u4").tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 text and a number a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_mergers: list[Merger] = []


def merger_of(ranks: Broadcast) -> Merger:
    """This worker's merger, kept from one task to the next."""
    if not _mergers or _mergers[0].ranks is not ranks.value:
        _mergers[:] = [Merger(ranks.value)]
    return _mergers[0]


def split_texts(texts: list[str]) -> Iterator[list[str]]:
    """The pre-tokens of each text."""
    at = 0
    while at < len(texts):
        upto, chars = at, 0
        while upto < len(texts) and (upto == at or chars + len(texts[upto]) <= SCAN_CHARS):
            chars += len(texts[upto]) + 1
            upto += 1
        joined = "\0".join(texts[at:upto]) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        ends = np.cumsum([len(t) + 1 for t in texts[at:upto]]) - 1
        starts = piece_starts(codes, ends)
        bounds = starts.tolist()
        first = 0
        for last in np.searchsorted(starts, ends).tolist():
            yield [joined[a:b] for a, b in zip(bounds[first:last], bounds[first + 1 : last + 1])]
            first = last + 1
        at = upto


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """`docs` with the tokens of each whole text.

    Adds `n_tokens`, `token_ids` (little-endian unsigned 32-bit integers, one
    after the other) and `token_ends` (packed alike: the byte of the text at which
    each token ends). A null or empty text has no tokens and empty binaries.
    Columns of `docs` that have one of these names are replaced; all rows stay,
    repeated ones too.
    """
    ranks = read_ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary: under 1 MB, whatever the input
    widths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        widths[rank] = len(token)
    added = [f.name for f in ENCODED]
    kept = docs.drop(*added)
    schema = T.StructType([*kept.schema.fields, *ENCODED])
    names, place = [*kept.columns, *added], kept.columns.index(text_col)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = merger_of(shared)
        for batch in batches:
            texts = [t or "" for t in batch.column(place).to_pylist()]
            pieces = list(split_texts(texts))
            merger.learn(set().union(*pieces))
            ids = [b"".join(map(merger.__getitem__, p)) for p in pieces]
            ends = [np.cumsum(widths[np.frombuffer(x, "<u4")]).astype("<u4").tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(ends, pa.binary())],
                names,
            )
        return_memory()

    return kept.mapInArrow(tokens, schema)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """`encoded` with `decoded`, the bytes that its `token_ids` stand for.

    `token_ends` tells where each token's bytes go, so that all of a batch are laid
    out in one step. Rows without tokens (null or empty ids) decode to no bytes.
    """
    ranks = read_ranks(ranks_path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    offsets = np.cumsum([0, *map(len, tokens)])[:-1]
    letters = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8), offsets))
    kept = encoded.drop("decoded")
    names = [*kept.columns, "decoded"]
    ids_at, ends_at = kept.columns.index("token_ids"), kept.columns.index("token_ends")

    def lay_out(ids: bytes | None, ends: bytes | None) -> bytes:
        if not ids or not ends:
            return b""
        alphabet, begin = letters.value
        ends = np.frombuffer(ends, "<u4").astype(np.int64)
        widths = np.diff(ends, prepend=0)
        return alphabet[np.repeat(begin[np.frombuffer(ids, "<u4")] - ends + widths, widths) + np.arange(ends[-1])].tobytes()

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [lay_out(i, e) for i, e in zip(batch.column(ids_at).to_pylist(), batch.column(ends_at).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], names)

    return kept.mapInArrow(texts, T.StructType([*kept.schema.fields, T.StructField("decoded", T.BinaryType())]))


def digests(decoded: DataFrame) -> DataFrame:
    """Token count and SHA-256 digests of ids and decoded bytes, per document."""
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
