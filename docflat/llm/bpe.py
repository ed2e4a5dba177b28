"""Byte-level BPE as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes exactly when every two
neighbours in it stay apart when their bytes are merged on their own.  So the
encoding can be read off from left to right by a transducer whose
non-deterministic runs are *(tokens not emitted yet, position in the
vocabulary's trie)*.  ``Transducer`` builds the deterministic states as the
input asks for them; tokens on which all runs agree are emitted, which bounds
the lookahead by the longest token.

Decoding looks up each id's bytes and passes them through an incremental
UTF-8 decoder, so an id stream can be cut anywhere.

Null texts encode like empty ones, to no tokens.  Rows are independent, so
repeated rows, ties and skew have no effect, and the whole text is encoded.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import re
import threading
import time
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Unicode white space.  A chunk is a run of other characters with at most one space before it, or
# white space; SPLIT never matches across the border of two chunks, and most chunks recur.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")

def merge(piece: bytes, ranks: dict[bytes, int], down_to: int = 1) -> list[bytes]:
    """The encoding by definition: merge the neighbours of lowest rank until none (or few parts) is left."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > down_to:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1))
        if rank == len(ranks):
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Transducer:
    """Bytes in, token ids out.

    A deterministic move is built once it was asked for ``build_after`` times; until then the runs
    are followed one by one.  All states are dropped when there are more than ``max_states``.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 50_000, build_after: int = 32):
        self.ranks, self.max_states, self.build_after = ranks, max_states, build_after
        self.token = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        # The trie's node of a token has the token's id; the root and other inner nodes have higher numbers.
        self.root = root = max(ranks.values()) + 1
        self.child: dict[int, int] = {}
        nodes = {b"": root, **ranks}
        for text in ranks:
            for end in range(len(text)):
                node = nodes.setdefault(text[:end], root + len(nodes))
                self.child[node << 8 | text[end]] = nodes.setdefault(text[:end + 1], root + len(nodes))
        self.edges: dict[tuple[int, int], list[tuple[bytes, float]]] = {}
        self.follows: dict[tuple[int, int], bool] = {}
        self._reset()

    def _reset(self) -> None:
        start = (-1, (((), self.root),))
        self.states, self.number = [start], {start: 0}
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.asked: dict[int, int] = {}

    def _edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """What stands at the token's first (0) or last (-1) place while it is merged, and the rank that ends it."""
        if (known := self.edges.get((token, side))) is None:
            part, ended, known = self.token[token], float("inf"), []
            while True:
                known.insert(0, (part, ended))
                if len(part) == 1:
                    break
                ended, part = self.ranks[part], merge(part, self.ranks, down_to=2)[side]
            self.edges[token, side] = known
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left`` (-1: start of the piece) in an encoding.

        It may if, at every time in their merging, what meets at the border merges later than
        it is taken up by its own side.
        """
        if left < 0:
            return merge(self.token[right], self.ranks) == [self.token[right]]
        a, b = self._edge(left, -1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            rank = self.ranks.get(x + y, float("inf"))
            if rank < x_ends and rank <= y_ends and rank != float("inf"):
                return False
            if x_ends == y_ends == float("inf"):
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _may_follow(self, left: int, right: int) -> bool:
        """``_stay_apart``, remembered."""
        if (known := self.follows.get(key := (left, right))) is None:
            if len(self.follows) >= 1_000_000:
                self.follows.clear()
            known = self.follows[key] = self._stay_apart(left, right)
        return known

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]] | None:
        """Build the deterministic move, if it is wanted often enough."""
        key = state << 8 | byte
        self.asked[key] = asked = self.asked.get(key, 0) + 1
        if asked < self.build_after:
            return None
        before, runs = self.states[state]
        after = []
        for pending, node in runs:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            after.append((pending, node))
            if node < self.root and self._may_follow(pending[-1] if pending else before, node):
                after.append(((*pending, node), self.root))
        agreed = 0
        shortest = min(len(pending) for pending, _ in after)
        while agreed < shortest and len({pending[agreed] for pending, _ in after}) == 1:
            agreed += 1
        emitted = after[0][0][:agreed]
        target = (emitted[-1] if emitted else before, tuple(sorted((p[agreed:], node) for p, node in after)))
        if target not in self.number:
            self.number[target] = len(self.states)
            self.states.append(target)
        self.moves[key] = found = (self.number[target], emitted)
        return found

    def _follow_runs(self, piece: bytes) -> list[int]:
        """The same encoding without deterministic states: follow the run with the longest tokens first.

        Only one run reaches any place in the piece, so a place from which it ends is never tried again.
        """
        child, root, size, token = self.child.get, self.root, len(piece), self.token
        out, others, dead, at, before = [], [], set(), 0, -1
        while at < size:
            node, options = root, []
            for byte in piece[at:at + self.longest]:
                node = child(node << 8 | byte)
                if node is None:
                    break
                if node < root:
                    options.append(node)
            while True:
                while options:
                    found = options.pop()
                    end = at + len(token[found])
                    if end not in dead and self._may_follow(before, found):
                        break
                else:
                    dead.add(at)
                    at -= len(token[out.pop()])
                    options, before = others.pop(), out[-1] if out else -1
                    continue
                break
            out.append(found)
            others.append(options)
            at, before = end, found
        return out

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.states) > self.max_states or len(self.asked) > 20 * self.max_states:
            self._reset()
        state, out, moves = 0, [], self.moves
        for byte in piece:
            found = moves.get(state << 8 | byte) or self._move(state, byte)
            if found is None:
                return self._follow_runs(piece)
            state, emitted = found
            if emitted:
                out += emitted
        out += next(pending for pending, node in self.states[state][1] if node == self.root)
        return out


class Remembered(dict):
    """Maps a text to its ids as packed little-endian 32-bit integers; remembers recent short ones."""

    def __init__(self, encode: Callable[[str], bytes], at_most: int = 1_000_000):
        super().__init__()
        self.encode_new, self.at_most = encode, at_most

    def __missing__(self, text: str) -> bytes:
        packed = self.encode_new(text)
        if len(text) <= 64:
            if len(self) >= self.at_most:
                self.clear()
            self[text] = packed
        return packed


class Encoder:
    """Encodes texts; the same word often stands in different chunks, so its piece is remembered apart from them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.pieces = Remembered(lambda piece: array("I", self.transducer.encode(piece.encode("utf-8", "replace"))).tobytes())
        self.chunks = Remembered(lambda chunk: b"".join(map(self.pieces.__getitem__, SPLIT.findall(chunk))))

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.chunks.__getitem__, CHUNKS.findall(text or "")))


def decode_stream(ids: Iterable[bytes], vocabulary: list[bytes]) -> Iterator[str]:
    """Text of packed ids that arrive in parts; a character cut by a part's end waits for the next."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for part in ids:
        yield decoder.decode(b"".join(map(vocabulary.__getitem__, array("I", part))))
    yield decoder.decode(b"", final=True)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


# Seconds without a text after which a Python worker gives up its encoder, whose memory other steps can then use.
IDLE = 15
_encoders: dict[str, tuple[Encoder, list[bytes]]] = {}
_used: dict[str, float] = {}


def _drop_when_idle(name: str) -> None:
    while (left := _used[name] + IDLE - time.monotonic()) > 0:
        time.sleep(left)
    del _encoders[name]
    gc.collect()


def _loaded(name: str) -> tuple[Encoder, list[bytes]]:
    """One encoder per Python worker, from the rank file that Spark has sent to this machine."""
    _used[name] = time.monotonic()
    if (known := _encoders.get(name)) is None:
        with open(SparkFiles.get(name), "rb") as file:
            ranks = parse_ranks(file.read())
        vocabulary = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            vocabulary[i] = token
        known = _encoders[name] = Encoder(ranks), vocabulary
        # Loading takes a while and is no idle time.
        _used[name] = time.monotonic()
        threading.Thread(target=_drop_when_idle, args=(name,), daemon=True).start()
    return known


def _ship(docs: DataFrame, rank_file: str) -> str:
    docs.sparkSession.sparkContext.addFile(rank_file)
    return rank_file.rstrip("/").rpartition("/")[2]


def _over_texts(docs: DataFrame, schema: str, row: Callable[[str | None], tuple]) -> DataFrame:
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                made = list(zip(*map(row, (text.as_py() for text in part.column(1)))))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, made)], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, {schema}")


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, ids)`` with the ids of each whole text as packed little-endian 32-bit integers."""
    name = _ship(docs, rank_file)
    return _over_texts(docs, "ids binary", lambda text: (_loaded(name)[0].encode(text),))


def round_trip(docs: DataFrame, rank_file: str, part_bytes: int = 65_536) -> DataFrame:
    """Encode every text, decode the ids as a stream, and return a digest of both.

    ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``, one row for each row of ``docs``.
    """
    name = _ship(docs, rank_file)

    def row(text: str | None) -> tuple:
        encoder, vocabulary = _loaded(name)
        ids = encoder.encode(text)
        decoded = hashlib.sha256()
        for piece in decode_stream((ids[i:i + part_bytes] for i in range(0, len(ids), part_bytes)), vocabulary):
            decoded.update(piece.encode())
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded.hexdigest()

    return _over_texts(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", row)
