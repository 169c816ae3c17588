"""Byte-level BPE encoding and decoding of text columns.

The merge ranks are compiled into a finite-state transducer whose states are made when first
reached.  It rests on a property of BPE: a token sequence is the encoding of its bytes exactly if
every token encodes to itself and every two neighbours, merged on their own, stay apart.  So every
prefix has one last token, and reading a byte adds one position to a tree of prefixes.  A token is
emitted once all positions that later tokens may start from agree on it, which needs a lookahead of
a few bytes only; looking for agreement starts at ``patience`` pending bytes.  States are forgotten
after an emission once there are too many, so one endless word needs no more memory than many short ones.

Decoding looks the bytes of each token up and feeds them, block by block, to an incremental UTF-8
decoder, which carries a character that is cut between two blocks.

Null texts encode as empty ones, to no ids; null ids decode to an empty text.  Bytes that are not
UTF-8 decode to U+FFFD.  Other columns are left alone.
"""

from __future__ import annotations

import codecs
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import compiled, segments, shipped

# How rank files of this family split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SINGLE = [bytes([b]) for b in range(256)]


class Transducer:
    """Turns the bytes of one piece of text into token ids in one pass."""

    def __init__(self, ranks: dict[bytes, int], most_states: int = 200_000, patience: int = 20):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks the bytes {missing[:5]}")
        self.ranks, self.most_states, self.patience = ranks, most_states, patience
        self.longest = max(map(len, ranks))
        self.starts = {token[:i] for token in ranks for i in range(1, len(token))}
        self.grown: dict[bytes, tuple | None] = {}
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states but the first, which stands between pieces.

        A state is a number.  It knows the bytes since the last certain token, that token, and for each
        prefix of those bytes the length of the last token of its encoding.
        """
        self.pending, self.before, self.last = [b""], [b""], [()]
        self.states = {(b"", b""): 0}  # those entered by emitting tokens; others have one way in
        self.moves: dict[int, int] = {}  # by state and byte
        self.certain: dict[int, tuple[int, ...]] = {}  # ids that a move emits

    def restart(self, state: int) -> int:
        """Forget all states but the first and this one; returns its new number."""
        pending, before, last = self.pending[state], self.before[state], self.last[state]
        self.reset()
        self.pending.append(pending)
        self.before.append(before)
        self.last.append(last)
        self.states[before, pending] = 1
        return 1

    def merged(self, text: bytes) -> tuple[list[bytes], list[tuple[int, bytes]], list[tuple[int, bytes]]]:
        """The encoding of a short text by its definition: merge the pair of lowest rank until none is left.

        Also returns how its first and its last part grew: each form with the highest rank merged so far.
        """
        parts, rank = [text[i : i + 1] for i in range(len(text))], -1
        first, last = [(rank, parts[0])], [(rank, parts[-1])]
        while len(parts) > 1:
            lowest, i = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i) for i in range(len(parts) - 1))
            if lowest == len(self.ranks):
                break
            rank = max(rank, lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if i == 0:
                first.append((rank, parts[0]))
            if i == len(parts) - 1:
                last.append((rank, parts[-1]))
        return parts, first, last

    def growth(self, text: bytes) -> tuple | None:
        """How the first and the last part of a token grew, or None for what isn't a token that encodes to itself."""
        if text not in self.grown:
            parts, first, last = self.merged(text) if text in self.ranks else ([], [], [])
            self.grown[text] = ([*first, (len(self.ranks), b"")], [*last, (len(self.ranks), b"")]) if parts == [text] else None
        return self.grown[text]

    def may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` encodes to itself and stays apart from the token before it, if there is one.

        Two tokens stay apart if no pair across their border comes first in the order of merging.
        """
        grown = self.growth(right)
        if len(self.apart) > 500_000:
            self.apart.clear()
        self.apart[left, right] = apart = grown is not None and (not left or self.stay_apart(self.growth(left)[1], grown[0]))
        return apart

    def stay_apart(self, left: list[tuple[int, bytes]], right: list[tuple[int, bytes]]) -> bool:
        i = j = 0
        while left[i][1] and right[j][1]:
            across = self.ranks.get(left[i][1] + right[j][1], len(self.ranks))
            next_left, next_right = left[i + 1][0], right[j + 1][0]
            if across < next_left and across <= next_right and across < len(self.ranks):
                return False  # of equal ranks, the leftmost pair is merged first
            if next_left <= next_right:
                i += 1
            else:
                j += 1
        return True

    def path(self, last: tuple[int, ...], end: int) -> list[int]:
        """The positions at which the tokens of ``pending[:end]`` end."""
        ends = []
        while end:
            ends.append(end)
            end -= last[end - 1]
        return ends[::-1]

    def move(self, state: int, byte: int) -> int:
        """Make the move of a state on a byte."""
        before, last, ranks, apart = self.before[state], self.last[state], self.ranks, self.apart
        pending = self.pending[state] + SINGLE[byte]
        n = len(pending)
        start = max(0, n - self.longest)
        while True:  # the longest token first; at the latest, a single byte fits
            token = pending[start:]
            if token in ranks:
                left = pending[start - last[start - 1] : start] if start else before
                fits = apart.get((left, token))
                if fits or fits is None and self.may_follow(left, token):
                    break
            start += 1
        last = (*last, n - start)
        if n >= self.patience:
            shared = self.path(last, n)
            for i in range(max(0, n - self.longest), n):
                if pending[i:] in self.starts:
                    ends = set(self.path(last, i))
                    shared = [end for end in shared if end in ends]
            if shared:
                tokens = [pending[a:b] for a, b in zip([0, *shared], shared)]
                self.certain[state << 8 | byte] = tuple(self.ranks[token] for token in tokens)
                before, pending, last = tokens[-1], pending[shared[-1] :], last[shared[-1] :]
                found = self.states.setdefault((before, pending), len(self.pending))
                self.moves[state << 8 | byte] = found
                if found < len(self.pending):
                    return found
        self.moves[state << 8 | byte] = found = len(self.pending)
        self.pending.append(pending)
        self.before.append(before)
        self.last.append(last)
        return found

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.pending) > self.most_states:
            self.reset()
        state, ids, moves, certain = 0, [], self.moves, self.certain
        for byte in piece:
            key = state << 8 | byte
            state = moves[key] if key in moves else self.move(state, byte)
            if key in certain:
                ids.extend(certain[key])
                if len(self.pending) > self.most_states:
                    state = self.restart(state)
                    moves, certain = self.moves, self.certain
        pending, done = self.pending[state], 0
        for end in self.path(self.last[state], len(pending)):
            ids.append(self.ranks[pending[done:end]])
            done = end
        return ids


class Pieces(dict):
    """The ids, as packed 32-bit integers, of pieces of text met before; holds a bounded number of short ones."""

    def __init__(self, ranks: dict[bytes, int], most: int = 600_000, longest: int = 48):
        self.transducer, self.most, self.longest = Transducer(ranks), most, longest

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.transducer.encode(piece.encode())).tobytes()
        if len(piece) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[piece] = ids
        return ids


class Encoder:
    def __init__(self, vocabulary: dict):
        self.pieces = Pieces(vocabulary["ranks"])
        self.split = regex.compile(vocabulary["pattern"]).findall

    def __call__(self, text: str) -> bytes:
        return b"".join(b"".join(map(self.pieces.__getitem__, self.split(part))) for part in segments(text))


class Decoder:
    def __init__(self, vocabulary: dict, block: int = 1 << 16):
        tokens = {rank: token for token, rank in vocabulary["ranks"].items()}
        self.block = block
        self.size = np.zeros(max(tokens) + 1, dtype=np.int64)
        for rank, token in tokens.items():
            self.size[rank] = len(token)
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(tokens[rank] for rank in sorted(tokens)), dtype=np.uint8)

    def raw(self, ids: np.ndarray) -> bytes:
        size = self.size[ids]
        if not size.all():
            raise ValueError(f"not in the vocabulary: {ids[size == 0][:5].tolist()}")
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        return self.bytes[np.repeat(self.start[ids], size) + within].tobytes()

    def __call__(self, ids: np.ndarray) -> str:
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        text = [machine.decode(self.raw(ids[i : i + self.block])) for i in range(0, len(ids), self.block)]
        return "".join(text) + machine.decode(b"", final=True)


def encoded(encode: Encoder, texts: pa.Array) -> pa.Array:
    found = [encode(text.as_py()) for text in texts]
    offsets = np.cumsum([0, *map(len, found)]) // 4
    ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(found))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def decoded(decode: Decoder, lists: pa.Array) -> pa.Array:
    return pa.array([decode(x.values.to_numpy(zero_copy_only=False)) for x in lists], pa.string())


class ByteBPE:
    """A byte-level BPE vocabulary, ready for use in DataFrame expressions."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = PATTERN):
        vocabulary = {"ranks": ranks, "pattern": pattern}
        self.encoder, self.decoder = shipped(spark, vocabulary), shipped(spark, dict(vocabulary))

    def encode(self, text: Column) -> Column:
        """The token ids of ``text`` as an array of integers."""
        shared = self.encoder
        return F.arrow_udf(lambda texts: encoded(compiled(shared, Encoder), texts), "array<int>")(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The text of an array of token ids."""
        shared = self.decoder
        return F.arrow_udf(lambda lists: decoded(compiled(shared, Decoder), lists), "string")(F.coalesce(ids, F.array().cast("array<int>")))

    def round_trip(self, text: Column) -> Column:
        """A struct of the token ids of ``text`` and the ``text`` that they decode to.

        Both steps share one Python worker, so the ids don't go back to it and the vocabulary is held once.
        """
        encoder, decoder = self.encoder, self.decoder

        def both(texts: pa.Array) -> pa.Array:
            ids = encoded(compiled(encoder, Encoder), texts)
            return pa.StructArray.from_arrays([ids, decoded(compiled(decoder, Decoder), ids)], ["ids", "text"])

        return F.arrow_udf(both, "ids array<int>, text string")(F.coalesce(text, F.lit("")))


def with_ids(docs: DataFrame, bpe: ByteBPE, text: str = "text", output: str = "ids") -> DataFrame:
    """``docs`` with the token ids of its texts; ``output`` replaces a column of that name."""
    return docs.withColumn(output, bpe.encode(F.col(text)))
