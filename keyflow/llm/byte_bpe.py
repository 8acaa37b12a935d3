"""Byte-level BPE: encodes texts to token ids and decodes ids to text.

Most pieces of text are short words. Their bytes are merged one pair at a time,
lowest rank first, and the ids of recent pieces are kept.

That would take time with the square of a piece's length, so the merges of long
pieces are run as a finite-state transducer. Read left to right, a piece of text
may still be split into tokens in several ways; a transducer state is the
set of splits that are possible so far, each with its last whole token, the
bytes of the token it has begun and the tokens not written yet. A token is
written as soon as all remaining splits agree on it, a few bytes later at most.
States are worked out when a text first reaches them and then kept. Both stores
have a fixed size, which bounds the memory of a Python worker however much it
encodes.

Ids are packed as little-endian unsigned 32-bit integers in one binary value
per text: the layout of token files that trainers map into memory.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections.abc import Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.text import read_table, whole_text

#: How byte-level vocabularies cut text into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The rank file used when no other path is given, in the folder TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: States that are kept (about 1 KB each with their transitions), and pieces whose ids are kept (about 200 bytes each).
MAX_STATES = 30_000
MAX_PIECES = 120_000
#: Longer pieces, in bytes, are rare. They go through the transducer and are not kept.
MAX_PIECE = 64
DECODE_BLOCK = 1 << 16


BYTES = [bytes((byte,)) for byte in range(256)]


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the contents of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def merge(piece: bytes, ranks: dict[bytes, int], least: int = 1) -> list[bytes]:
    """The tokens of a short piece: its bytes, merged by lowest rank first, then leftmost, while more than ``least`` are left."""
    parts = [BYTES[byte] for byte in piece]
    none = len(ranks)
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while len(parts) > least and (rank := min(pairs)) < none:
        at = pairs.index(rank)
        parts[at] += parts.pop(at + 1)
        del pairs[at]
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
    return parts


class State(dict):
    """A set of possible splits: ``(right edge of the last token, bytes begun, tokens not written)`` each.

    Holds for each byte read so far the next state and the tokens that are certain by then."""

    __slots__ = ("splits",)

    def __init__(self, splits: tuple):
        self.splits = splits


class Transducer:
    """Encodes pieces of text with the merges that ``ranks`` implies."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        none = len(ranks)
        #: The beginnings of tokens, each with the token it is itself, if any, and the lowest rank of a longer token.
        self.begun: dict[bytes, tuple[bytes, int | None, int]] = {token: (token, rank, none) for token, rank in ranks.items()}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            for n in range(len(token) - 1, 0, -1):
                start, own, longer = self.begun.get(token[:n]) or (token[:n], None, none)
                if longer < none:
                    break
                self.begun[start] = start, own, rank
        self.spines: dict[int, tuple[list, list] | None] = {}
        self.edges: dict[int, int | None] = {}
        #: The right edges of tokens and their numbers. Before the first token, nothing can merge.
        self.parts: list[tuple] = [()]
        self.numbers: dict[tuple, int] = {(): 0}
        self.forget()

    def forget(self) -> None:
        self.start = State(((0, b"", ()),))
        self.states = {self.start.splits: self.start}
        self.kept = 0

    def spine(self, token: int) -> tuple[list, list] | None:
        """The parts that stand at the token's left and right edge while it is merged, each with the ranks of the merges
        that make it and use it up. None if merging never makes the token."""
        if token not in self.spines:
            data = self.tokens[token]
            left, right, made = [], [], -1
            if len(data) > 1:
                parts = merge(data, self.ranks, 2)
                ends = [self.spine(self.ranks[p]) for p in (parts[0], parts[-1])]
                if len(parts) > 2 or None in ends:
                    self.spines[token] = None
                    return None
                left, right = ([*side[:-1], (*side[-1][:2], token)] for side in (ends[0][0], ends[1][1]))
                made = token
            whole = (data, made, len(self.ranks))
            self.spines[token] = [*left, whole], [*right, whole]
        return self.spines[token]

    def edge(self, token: int) -> int | None:
        """A number for how the token can merge with what follows it. Tokens that differ only in parts no merge can
        extend share it, and so share states. None if merging never makes the token."""
        if token not in self.edges:
            spine = self.spine(token)
            parts = spine and tuple(part for part in spine[1] if self.begun[part[0]][2] < part[2])
            self.edges[token] = None if parts is None else self.numbers.setdefault(parts, len(self.numbers))
            if len(self.numbers) > len(self.parts):
                self.parts.append(parts)
        return self.edges[token]

    def follows(self, edge: int, token: int) -> bool:
        """Whether merging leaves a boundary between a token with this right edge and the next token. A split is right
        when all its neighbours fit.

        A merge across the boundary needs two parts that exist at the same time. It comes before a merge of the same
        rank inside the right token, and after one inside the left token."""
        for left, left_made, left_until in self.parts[edge]:
            for right, right_made, right_until in self.spines[token][0]:
                if left_made <= right_until and right_made < left_until:
                    across = self.ranks.get(left + right)
                    if across is not None and across < left_until and across <= right_until:
                        return False
        return True

    def step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """The state after ``byte`` and the tokens that are certain by then."""
        splits, one, none, begun_of, edges = [], BYTES[byte], len(self.ranks), self.begun.get, self.edges
        for last, begun, waiting in state.splits:
            known = begun_of(begun + one)
            if known is None:
                continue
            begun, token, longer = known
            if longer < none:
                splits.append((last, begun, waiting))
            if token is not None:
                edge = edges[token] if token in edges else self.edge(token)
                if edge is not None and self.follows(last, token):
                    splits.append((edge, b"", (*waiting, token)))
        sure = splits[0][2]
        if sure:
            if len(splits) > 1:
                sure = tuple(os.path.commonprefix([waiting for _, _, waiting in splits]))
            splits = [(last, begun, waiting[len(sure) :]) for last, begun, waiting in splits]
        key = tuple(splits)
        after = self.states.get(key)
        if after is None:
            if self.kept >= MAX_STATES:
                self.forget()
            after = self.states[key] = State(key)
            self.kept += 1
        found = state[byte] = after, sure
        return found

    def encode(self, piece: bytes) -> list[int]:
        state, ids = self.start, []
        for byte in piece:
            if byte in state:
                state, sure = state[byte]
            else:
                state, sure = self.step(state, byte)
            if sure:
                ids += sure
        for _, begun, waiting in state.splits:
            if not begun:
                ids += waiting
                break
        return ids


class Encoder(dict):
    """Encodes whole texts: cuts them into pieces and encodes each.

    Holds the packed ids of recent pieces. Once half the store is new, pieces
    that were not used since its last half filled are dropped."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        super().__init__()
        self.cut = regex.compile(SPLIT_PATTERN).findall
        self.ranks = ranks
        self.older: dict[str, bytes] = {}

    @cached_property
    def transducer(self) -> Transducer:
        return Transducer(self.ranks)

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            data = piece.encode()
            if len(data) > MAX_PIECE:
                ids = self.transducer.encode(data)
                return struct.pack(f"<{len(ids)}I", *ids)
            ids = [self.ranks[token] for token in merge(data, self.ranks)]
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if 2 * len(self) >= MAX_PIECES:
            self.older = dict(self)
            self.clear()
        self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.cut(text)))


def stream_text(ids: memoryview, tokens: dict[int, bytes]) -> Iterator[str]:
    """The text of packed ids, block by block.

    A character's bytes may be spread over tokens and blocks; the incremental
    decoder keeps the unfinished ones. Bytes that are no UTF-8 give U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    ids = ids.cast("B").cast("I")
    for start in range(0, len(ids), DECODE_BLOCK):
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids[start : start + DECODE_BLOCK])))
    yield decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def encoder(data: bytes) -> Encoder:
    """One encoder per Python worker and vocabulary."""
    return Encoder(read_ranks(data))


@lru_cache(maxsize=2)
def vocabulary(data: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(data).items()}


class ByteBpe:
    """Column functions for one vocabulary. The rank file (about 1 MB) is read here and sent to the executors once."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
            data = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            encode_one = encoder(data.value).encode
            return pa.array((encode_one(x.as_py()) for x in texts), pa.binary())

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            tokens = vocabulary(data.value)
            return pa.array(("".join(stream_text(memoryview(x.as_py()), tokens)) for x in ids), pa.string())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        """Packed ids of a text, without special tokens. A null text counts as empty and has no ids."""
        return self._encode(whole_text(text))

    def decode(self, ids: Column | str) -> Column:
        """The text of packed ids. Null ids give the empty text; an id outside the vocabulary is an error."""
        return self._decode(F.coalesce(F.col(ids) if isinstance(ids, str) else ids, F.lit(b"")))


def encode_documents(docs: DataFrame, path: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``ids`` (packed) and ``n_tokens``, which replace columns of those names.

    Each row is encoded by itself, so repeated rows, null ids and an empty
    table need no special care."""
    ids = ByteBpe(docs.sparkSession, path).encode(text_col)
    return docs.withColumn("ids", ids).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def round_trip(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts of each text, with digests of its packed ids and of the text decoded from them."""
    encoded = encode_documents(docs.select(id_col, text_col), path, text_col)
    decoded = ByteBpe(docs.sparkSession, path).decode("ids")
    return encoded.select(id_col, "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decoded, 256).alias("decoded_sha256"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes and decodes every document of the folder."""
    return round_trip(read_table(spark, tables, "documents"))
