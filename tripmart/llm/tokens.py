"""Byte-level BPE by a finite-state transducer, and streaming decoding.

A word's tokens are found from left to right.  A state holds every way to read
the bytes so far that may still turn out right: tokens decided but not yet
certain, and a place in the tree of all tokens.  Two tokens may follow each other
if encoding their joined bytes gives these two again.  What all ways of a state
have in common is emitted, so output lags by the length of a few tokens at
most.  States and their transitions are made when first needed and then reused.
"""

from __future__ import annotations

import base64
import gc
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Splits a text into the stretches that are encoded on their own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same for texts of Latin characters only, in terms that Python's own, faster engine knows.
_LATIN_LETTERS = r"[A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f]+"
_LATIN_PATTERN = rf"""{_LATIN_LETTERS}| {_LATIN_LETTERS}|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
_beyond_latin = re.compile("[^\t-\r -~\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]").search
_split_latin, _split_any = re.compile(_LATIN_PATTERN).findall, regex.compile(SPLIT_PATTERN).findall


def split(text: str) -> list[str]:
    """The stretches of a text that are encoded on their own."""
    return _split_any(text) if _beyond_latin(text) else _split_latin(text)


#: States and words remembered at a time; beyond that, all are forgotten and made anew.
MOST_STATES, MOST_WORDS = 220_000, 600_000


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token ranks from lines that each hold a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line.strip())}


class State(dict):
    """The next state and the tokens certain by then, for each byte met here so far."""

    __slots__ = ("rest", "transducer", "ways")

    def __init__(self, transducer: Transducer, ways: tuple[tuple[int, tuple[int, ...], int], ...]) -> None:
        self.transducer, self.ways = transducer, ways
        #: The tokens still to come if the stretch ends here.
        self.rest = next((waiting for _, waiting, node in ways if node == 0), ())

    def __missing__(self, byte: int) -> tuple[State, tuple[int, ...]]:
        move = self[byte] = self.transducer.move(self.ways, byte)
        return move


class Transducer:
    """Encodes single stretches of bytes; the ranks must hold all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.follows: dict[tuple[int, int], bool] = {}
        self.parts: dict[int, tuple[int, int] | None] = {}
        #: Nodes of the tree of tokens by 256 times the node above plus a byte.
        self.below: dict[int, int] = {}
        self.token_at = [-1]
        inner = {0}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                inner.add(node)
                after = self.below.get(node << 8 | byte)
                if after is None:
                    after = self.below[node << 8 | byte] = len(self.token_at)
                    self.token_at.append(-1)
                node = after
            self.token_at[node] = rank
        self.states: dict[tuple[tuple[int, tuple[int, ...], int], ...], State] = {}
        self.goes_on = [node in inner for node in range(len(self.token_at))]
        self.forget()

    def forget(self) -> None:
        """Drop all states but the first."""
        for state in self.states.values():
            state.clear()  # states lead to each other in circles, which would keep them in memory
        ways = ((-1, (), 0),)
        self.start = State(self, ways)
        self.states = {ways: self.start}

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that are joined last when this one is encoded; itself twice for a single byte, None if encoding gives others.

        Encoding joins the pair of lowest rank, the leftmost first, as long as any can be joined.
        """
        if token not in self.parts:
            whole = self.bytes_of[token]
            parts, known = [whole[i : i + 1] for i in range(len(whole))], self.ranks
            two = (token, token)
            while len(parts) > 1:
                rank, at = min((known.get(parts[i] + parts[i + 1], 1 << 40), i) for i in range(len(parts) - 1))
                if rank == 1 << 40:
                    two = None
                    break
                two = known[parts[at]], known[parts[at + 1]]
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.parts[token] = two
        return self.parts[token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether encoding the joined bytes of two tokens gives the same two.

        It doesn't if something is joined across their border.  Going back in
        time, the later of the two joins next to the border is undone; the pair
        at the border then existed up to that join, and must not have come first.
        """
        if left < 0:
            return self.halves(right) is not None
        if self.halves(right) is None:
            return False
        first, second = left, right
        join, names = self.ranks.get, self.bytes_of
        before = 1 << 40
        while join(names[first] + names[second], 1 << 40) >= before:
            a, b = self.halves(first), self.halves(second)
            if second >= first and b[0] != second:
                before, second = second + 1, b[0]  # of equal joins the left one comes first
            elif a[1] != first:
                before, first = first, a[1]
            elif b[0] != second:
                before, second = second + 1, b[0]
            else:
                return True
        return False

    def move(self, ways: tuple[tuple[int, tuple[int, ...], int], ...], byte: int) -> tuple[State, tuple[int, ...]]:
        """The state after one more byte, and the tokens that are certain by then."""
        after, complete = [], None
        below, token_at, goes_on, follows = self.below, self.token_at, self.goes_on, self.follows
        for last, waiting, node in ways:
            node = below.get(node << 8 | byte)
            if node is None:
                continue
            if goes_on[node]:
                after.append((last, waiting, node))
            if complete is None and (token := token_at[node]) >= 0:  # only one way can be complete at a time
                pair = last, token
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self.may_follow(last, token)
                if fits:
                    complete = token, (*waiting, token), 0
        if complete is not None:
            after.append(complete)
        waits = [way[1] for way in after]
        least, most = min(waits), max(waits)
        common = 0
        for a, b in zip(least, most, strict=False):  # what these two begin with, all begin with
            if a != b:
                break
            common += 1
        if common:
            after = [(last, waiting[common:], node) for last, waiting, node in after]
        key = tuple(after)
        state = self.states.get(key)
        if state is None:
            state = self.states[key] = State(self, key)
        return state, least[:common]

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of a stretch; one that is itself a token is encoded as that."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.states) > MOST_STATES:
            self.forget()
        out: list[int] = []
        state = self.start
        for byte in piece:
            state, certain = state[byte]
            if certain:
                out += certain
        out += state.rest
        return out


class Words(dict):
    """The ids of each stretch of text met so far, as little-endian 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.transducer = Transducer(ranks)

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("i", self.transducer.encode(word.encode())).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > MOST_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, split(text)))


@lru_cache(maxsize=2)
def _words(content: bytes) -> Words:
    return Words(parse_ranks(content))


class TokenBytes:
    """The bytes of all tokens in one array, to join those of many tokens at once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def join(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        if (lengths == 0).any() or (len(ids) and ids.min() < 0):
            raise ValueError("an id has no token")
        ends = np.cumsum(lengths)
        return self.data[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


@lru_cache(maxsize=2)
def _token_bytes(content: bytes) -> TokenBytes:
    return TokenBytes(parse_ranks(content))


class Utf8Stream:
    """Turns bytes that arrive in pieces into text, keeping a character's first bytes until the others come."""

    def __init__(self) -> None:
        self.held = b""

    def push(self, data: bytes) -> str:
        data = self.held + data
        end = len(data)
        for back in range(1, min(3, end) + 1):  # the last character is cut if its first byte asks for more than there is
            byte = data[end - back]
            if byte >= 0xC0:
                if back < (2 if byte < 0xE0 else 3 if byte < 0xF0 else 4):
                    end -= back
                break
            if byte < 0x80:
                break
        self.held = data[end:]
        return data[:end].decode("utf-8", errors="replace")

    def close(self) -> str:
        rest, self.held = self.held, b""
        return rest.decode("utf-8", errors="replace")


def decode_stream(ids: np.ndarray, tokens: TokenBytes, step: int = 1 << 16) -> Iterator[str]:
    """Text for token ids, a piece for every ``step`` of them."""
    stream = Utf8Stream()
    for at in range(0, len(ids), step):
        yield stream.push(tokens.join(ids[at : at + step]))
    yield stream.close()


def encode(text: Column | str, ranks: bytes) -> Column:
    """Token ids of a text, ``array<int>``, for the content of a rank file; none for a null or empty text.

    Strings that name special tokens are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        words = _words(ranks)
        collecting = gc.isenabled()
        gc.disable()  # the many small objects of states and words form no cycles
        try:
            rows = [words.encode(t.as_py() or "") for t in texts]
        finally:
            if collecting:
                gc.enable()
        offsets = np.cumsum([0] + [len(r) // 4 for r in rows], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), dtype="<i4")))

    return of(text)


def decode(ids: Column | str, ranks: bytes) -> Column:
    """The text of token ids; empty for null.  Bytes that are no UTF-8 become U+FFFD, an id without a token fails."""

    @F.arrow_udf("string")
    def of(rows: pa.Array) -> pa.Array:
        tokens, flat = _token_bytes(ranks), rows.flatten().to_numpy()
        ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy()).tolist()
        return pa.array(["".join(decode_stream(flat[a:b], tokens)) for a, b in zip([0, *ends], ends, strict=False)], pa.string())

    return of(ids)
