"""Byte-level pair encoding of whole texts, and decoding of any part of them.

A text is first cut into pieces: a word with the space before it, a number,
a run of marks, white space, or an English contraction.  No regular
expression does this.  An array gives each code point's kind, each kind is a
function from the state of a small automaton to the next state, and since
functions compose associatively, a scan over blocks finds all states at
once.  Each distinct piece is then merged by the ranks of its pairs and
remembered.  The ids keep the byte at which each of them ends, so a reader
can decode a passage without the rest of its text.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from lakeprep.llm.shared import in_batches

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Pieces remembered by a process, about 100 MB; when there are more, it starts anew.
MAX_PIECES = 500_000
#: Texts are cut into pieces in groups of about this many characters, longer ones section by section.
GROUP_CHARS = 1_000_000
#: Longer pieces are merged with a heap of their pairs.
SHORT_PIECE = 48

#: Kinds of code points.  Some letters stand apart because they can end a contraction: 's 't 'm 'd, 're 've, 'll.
LETTER, STMD, RV, E, L, NUMBER, MARK, QUOTE, SPACE, WHITE, END = KINDS = range(11)
#: States: what the current piece is.  BEGUN and BEGUN_L are a quote with r or v, or with l, behind it;
#: BLANK and GAP are white space that ends in a space, or in another character.
NEW, LETTERS, NUMBERS, MARKS, QUOTED, BEGUN, BEGUN_L, BLANK, GAP = STATES = range(9)

ENCODED = "doc_id long, ids array<int>, ends array<int>"

#: The state that each kind begins.
GROUPS = {LETTER: LETTERS, STMD: LETTERS, RV: LETTERS, E: LETTERS, L: LETTERS, NUMBER: NUMBERS, MARK: MARKS, QUOTE: QUOTED, SPACE: BLANK, WHITE: GAP, END: NEW}


def _step(state: int, kind: int) -> tuple[int, bool, bool]:
    """(next state, whether a piece starts here, whether one started at the character before)."""
    if state == QUOTED and kind in (STMD, RV, L):
        return {STMD: NEW, RV: BEGUN, L: BEGUN_L}[kind], False, False
    if (state, kind) in ((BEGUN, E), (BEGUN_L, L)):
        return NEW, False, False
    back = state in (BEGUN, BEGUN_L)
    state = LETTERS if back else MARKS if state == QUOTED else state
    after = GROUPS[kind]
    if state in (BLANK, GAP) and kind != END:
        if after in (BLANK, GAP):
            return after, False, False
        # The last space belongs to what follows; any other white character stands alone.
        return (MARKS if state == BLANK and after == QUOTED else after), state == GAP, True
    if state == MARKS and after == QUOTED:
        return MARKS, False, back
    return after, state != after or state == NEW, back


_STEPS = np.array([[_step(s, k) for k in KINDS] for s in STATES])
_STARTS_HERE, _STARTED_BEFORE = _STEPS[:, :, 1].astype(bool), _STEPS[:, :, 2].astype(bool)


def _compositions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions between states that texts can give, numbered.

    Returns the number of each kind's function, the table of compositions
    (first, then second) and what each function makes of NEW.  Function 0
    changes nothing.
    """
    kinds = [tuple(int(s) for s in _STEPS[:, k, 0]) for k in KINDS]
    numbers = {tuple(STATES): 0}
    found = list(numbers)
    for first in found:
        for second in kinds:
            both = tuple(second[s] for s in first)
            if both not in numbers:
                numbers[both] = len(found)
                found.append(both)
    table = [[numbers[tuple(b[s] for s in a)] for b in found] for a in found]
    return np.array([numbers[k] for k in kinds], dtype=np.uint16), np.array(table, dtype=np.uint16), np.array([f[NEW] for f in found])


_FUNCTION_OF, _THEN, _FROM_NEW = _compositions()


def _scan(functions: np.ndarray, width: int = 64) -> np.ndarray:
    """The composition of all functions up to each position, by blocks of ``width``."""
    if len(functions) <= width:
        out = functions.copy()
        for k in range(1, len(out)):
            out[k] = _THEN[out[k - 1], out[k]]
        return out
    n_blocks = -(-len(functions) // width)
    blocks = np.zeros(n_blocks * width, dtype=functions.dtype)
    blocks[: len(functions)] = functions
    blocks = blocks.reshape(n_blocks, width).T.copy()
    for k in range(1, width):
        blocks[k] = _THEN[blocks[k - 1], blocks[k]]
    before = np.r_[functions.dtype.type(0), _scan(blocks[-1], width)[:-1]]
    return _THEN[before, blocks].T.reshape(-1)[: len(functions)]


def ranks_text(folder: str | None = None) -> bytes:
    """The rank file's content; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def read_ranks(text: bytes) -> dict[bytes, int]:
    """The rank of each token's bytes."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, text.splitlines())}


@lru_cache(maxsize=1)
def code_point_kinds() -> np.ndarray:
    """The kind of each code point; letters, numbers and white space are those of the installed tiktoken library."""
    import tiktoken

    single = {bytes([b]): b for b in range(256)}
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, MARK, dtype=np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", WHITE)):
        library = tiktoken.Encoding("kind", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        kinds[np.frombuffer(bytes(library.encode_ordinary(points)).decode().encode("utf-32-le"), dtype="<u4")] = kind
    for characters, kind in (("stmd", STMD), ("rv", RV), ("e", E), ("l", L), ("'", QUOTE), (" ", SPACE)):
        kinds[[ord(c) for c in characters]] = kind
    return kinds


def cut_pieces(texts: list[str], kind_of: np.ndarray) -> Iterator[list[str]]:
    """The pieces of each text, in order."""
    joined = "\0".join(texts) + "\0"
    kinds = kind_of[np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")]
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds[ends] = END
    states = np.r_[NEW, _FROM_NEW[_scan(_FUNCTION_OF[kinds])[:-1]]]
    starts = _STARTS_HERE[states, kinds]
    starts[:-1] |= _STARTED_BEFORE[states, kinds][1:]
    starts[ends] = True
    at = np.flatnonzero(starts)
    stops = np.searchsorted(at, ends)
    at, first = at.tolist(), 0
    for stop in stops.tolist():
        yield [joined[a:b] for a, b in zip(at[first:stop], at[first + 1 : stop + 1])]
        first = stop + 1


def sections(text: str, most: int = GROUP_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``most`` characters, cut where white space follows a word, which never joins pieces."""
    start = 0
    while len(text) - start > most:
        cut = start + most
        while cut < len(text) and (text[cut] not in " \n" or text[cut - 1].isspace()):
            cut += 1
        yield text[start:cut]
        start = cut
    yield text[start:]


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece: the adjacent pair of lowest rank, the first of equals, is merged until none has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > SHORT_PIECE:
        return _merge_long(piece, ranks)
    parts = [piece[k : k + 1] for k in range(len(piece))]
    none = len(ranks) + 1
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (low := min(pairs)) < none:
        k = pairs.index(low)
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
        del pairs[k]
        if k:
            pairs[k - 1] = ranks.get(parts[k - 1] + parts[k], none)
        if k < len(pairs):
            pairs[k] = ranks.get(parts[k] + parts[k + 1], none)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """``merge`` in n log n steps: parts are linked, and a heap holds their pairs, outdated ones included."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(a: int) -> None:
        if 0 <= a and end[a] < n:
            stop = end[end[a]]
            rank = ranks.get(piece[a:stop])
            if rank is not None:
                heapq.heappush(heap, (rank, a, stop))

    for k in range(n):
        offer(k)
    while heap:
        _, a, stop = heapq.heappop(heap)
        middle = end[a]
        if middle <= a or middle >= n or end[middle] != stop:
            continue
        end[a], end[middle] = stop, -1
        if stop < n:
            before[stop] = a
        offer(a)
        offer(before[a])
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at : end[at]]])
        at = end[at]
    return out


class PairEncoder:
    """Encodes texts by the ranks of their pairs, remembering each piece's ids."""

    def __init__(self, ranks: dict[bytes, int], kind_of: np.ndarray):
        self.ranks, self.kind_of = ranks, kind_of
        self.lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int32)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.known: dict[str, bytes] = {}

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        pieces = list(cut_pieces(texts, self.kind_of))
        if len(self.known) > MAX_PIECES:
            self.known.clear()
        for piece in set().union(*pieces).difference(self.known):
            self.known[piece] = np.array(merge(piece.encode(), self.ranks), dtype="<i4").tobytes()
        for found in pieces:
            yield b"".join(map(self.known.__getitem__, found))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        group, size = [], 0
        for text in texts:
            text = text or ""
            if size and size + len(text) > GROUP_CHARS:
                yield from (np.frombuffer(ids, dtype="<i4") for ids in self._group(group))
                group, size = [], 0
            if len(text) > GROUP_CHARS:
                yield np.frombuffer(b"".join(ids for part in sections(text) for ids in self._group([part])), dtype="<i4")
            else:
                group.append(text)
                size += len(text) + 1
        if group:
            yield from (np.frombuffer(ids, dtype="<i4") for ids in self._group(group))


@lru_cache(maxsize=1)
def pair_encoder(ranks: bytes, kinds: bytes) -> PairEncoder:
    """One encoder for each worker process, which keeps its pieces from task to task."""
    return PairEncoder(read_ranks(ranks), np.frombuffer(kinds, dtype=np.uint8))


def encode(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """(doc_id, ids, ends) of every whole text; ``ends`` is the byte of the text at which each id ends.

    A null or empty text has no ids.  Rows with the same or no doc_id are
    encoded each for itself; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks_text(tokenizer_folder), code_point_kinds().tobytes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                found = list(encoder.encode(part.column(1).to_pylist()))
                places = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                ends = [np.cumsum(encoder.lengths[ids], dtype=np.int32) for ids in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.ListArray.from_arrays(places, pa.array(np.concatenate(x), pa.int32())) for x in (found, ends))],
                    ["doc_id", "ids", "ends"],
                )

    return in_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, ENCODED)


def decode(encoded: DataFrame, tokenizer_folder: str | None = None, start: int = 0, stop: int | None = None) -> DataFrame:
    """``encoded`` (ids, ends and any other columns) with ``bytes``: those from ``start`` to ``stop`` of each text.

    Only the ids that hold these bytes are looked up, found by where they end.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in read_ranks(ranks_text(tokenizer_folder)).items()})
    encoded = encoded.drop("bytes")

    def text(ids: np.ndarray, ends: np.ndarray) -> bytes:
        first = int(np.searchsorted(ends, start, side="right"))
        last = len(ids) if stop is None else int(np.searchsorted(ends, stop)) + 1
        held = b"".join(map(shared.value.__getitem__, ids[first:last].tolist()))
        skipped = start - (int(ends[first - 1]) if first else 0)
        return held[skipped : None if stop is None else skipped + max(0, stop - start)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                texts = [text(i.values.to_numpy(), e.values.to_numpy()) for i, e in zip(part.column("ids"), part.column("ends"))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "bytes"])

    return in_batches(encoded, run, StructType([*encoded.schema, StructField("bytes", BinaryType())]))
