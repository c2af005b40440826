"""Encoding whole texts with the tokenizers library, each different word once."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "byte_bpe_50k.json"
#: A process that remembers more words, about 10 MB, forgets them all and starts anew.
MAX_WORDS = 200_000
#: New words encoded in one text; longer texts take more time for each word.
LINES = 24
#: Up to this many marks behind a word are encoded apart from it.
MARKS = r"""!"#$%&()*+,-./:;<=>?@[\]^_`{|}~"""
MAX_MARKS = 3
#: What lies behind these letters may be no letter in the version of Unicode that a tokenizer follows.
NEW_LETTERS = r"[^\x00-\x{527}]"


def tokenizer_text(folder: str | None = None) -> str:
    """The tokenizer's definition; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary of a byte-level tokenizer."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordTokenizer:
    """Gives the ids of the tokenizer itself, several times faster on natural text.

    A byte-level tokenizer never joins a word to the white space after it, so
    a text is cut before single spaces and newlines and each word is encoded
    once.  White space in longer runs is not independent of its neighbours, and
    an added token such as an end mark is found before words are: a text with
    either is encoded in one piece, as is every text when the tokenizer is of
    another kind.

    The tokenizer cuts a text into letters, digits and marks before it merges
    bytes.  A word of letters alone stays whole, so it goes straight to the
    merges, which takes less than half the time.
    """

    def __init__(self, definition: str):
        from tokenizers import Regex, Tokenizer
        from tokenizers.pre_tokenizers import Split

        self.tokenizer = Tokenizer.from_str(definition)
        kind = json.loads(definition)
        before = kind.get("pre_tokenizer") or {}
        self.by_word = (
            before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
            and not kind.get("normalizer")
        )
        self.added = [token["content"] for token in kind.get("added_tokens") or []]
        self.line_end = self._encode(["\r"])[0] if self.by_word else b""
        self.by_word = self.by_word and len(self.line_end) == 4
        if self.by_word:
            self.letters = byte_letters()
            self.merges = Tokenizer.from_str(json.dumps(kind | {"pre_tokenizer": None, "post_processor": None, "added_tokens": []}))
            self.merges.pre_tokenizer = Split(Regex(f"[{self.letters[10]}{self.letters[13]}]"), "isolated")
        #: Words that recur, without marks behind them, and their ids.
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _encode_letters(self, lines: pa.Array) -> pa.Array:
        """The ids of lines that each hold a space or newline and a word of letters, encoded several at a time."""
        starts = pa.array([*range(0, len(lines), LINES), len(lines)], pa.int64())
        texts = pc.binary_join(pa.LargeListArray.from_arrays(starts, lines), pa.scalar("\r", pa.large_string())).to_pylist()
        spelled = "\0".join(texts).encode().decode("latin-1").translate(self.letters | {0: "\0"}).split("\0")
        found = self.merges.encode_batch_fast(spelled, add_special_tokens=False)
        ids = np.frombuffer(self.line_end.join(np.array(e.ids, dtype="<u4").tobytes() for e in found), dtype="<u4")
        between = ids == np.frombuffer(self.line_end, dtype="<u4")[0]
        ends = np.flatnonzero(between)
        kept = ids[~between]
        offsets = 4 * np.r_[0, ends - np.arange(len(ends)), len(kept)].astype("<i8")
        return pa.Array.from_buffers(pa.large_binary(), len(lines), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])

    def _learn(self, words: pa.Array) -> pa.Array:
        """The ids of each word after a space, or with the newline that it begins with.

        They are null for a word that ends in white space, as they depend on what follows.
        """
        space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        lines = pc.if_else(pc.starts_with(words, "\n"), words, pc.binary_join_element_wise(space, words, nothing))
        plain = pc.and_not(pc.match_substring_regex(words, r"^\n?\pL+$"), pc.match_substring_regex(words, NEW_LETTERS))
        others = [None if line[-1].isspace() else line for line in lines.filter(pc.invert(plain)).to_pylist()]
        found = iter(self._encode([line for line in others if line]))
        ids = pa.array([line and next(found) for line in others], pa.large_binary())
        if pc.any(plain).as_py():
            ids = pa.concat_arrays([self._encode_letters(lines.filter(plain)), ids])
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        place = np.empty(len(words), dtype=np.int64)
        place[order] = np.arange(len(words))
        return ids.take(pa.array(place))

    def _encode_words(self, words: pa.Array, counts: np.ndarray) -> pa.Array:
        """The ids of different words, as ``_learn`` gives them; those that come more than once are remembered."""
        cores = pc.utf8_rtrim(words, characters=MARKS)
        n_marks = pc.subtract(pc.utf8_length(words), pc.utf8_length(cores)).to_numpy()
        n_marks = np.where((n_marks <= MAX_MARKS) & pc.match_substring_regex(cores, r"\pL$").to_numpy(zero_copy_only=False), n_marks, 0)
        # Marks behind a letter never join it, so that "word," needs no encoding beside "word".
        coded = pc.if_else(pa.array(n_marks > 0), cores, words).dictionary_encode()
        at, cores = coded.indices.to_numpy(), coded.dictionary
        known = pc.index_in(cores, value_set=self.words)
        new = cores.filter(known.is_null())
        learned = self._learn(new)
        place = pc.fill_null(known, -1).to_numpy().copy()
        place[place < 0] = len(self.ids) + np.arange(len(new))
        ids = pa.concat_arrays([self.ids, learned])
        self._remember(new, learned, (np.bincount(at, counts, len(cores)) > 1)[known.is_null().to_numpy(zero_copy_only=False)])
        parts, order = [ids.take(pa.array(place[at[n_marks == 0]]))], [np.flatnonzero(n_marks == 0)]
        for n in range(1, MAX_MARKS + 1):
            marked = np.flatnonzero(n_marks == n)
            marks = pc.utf8_slice_codeunits(words.take(pa.array(marked)), -n).dictionary_encode()
            ends = pa.array(self._encode(marks.dictionary.to_pylist()), pa.large_binary()).take(marks.indices)
            parts.append(pc.binary_join_element_wise(ids.take(pa.array(place[at[marked]])), ends, pa.scalar(b"", pa.large_binary())))
            order.append(marked)
        back = np.empty(len(words), dtype=np.int64)
        back[np.concatenate(order)] = np.arange(len(words))
        return pa.concat_arrays(parts).take(pa.array(back))

    def _remember(self, words: pa.Array, ids: pa.Array, recurs: np.ndarray) -> None:
        if len(self.words) > MAX_WORDS:
            self.words, self.ids = self.words[:0], self.ids[:0]
        chosen = pc.and_(pa.array(recurs), ids.is_valid())
        self.words = pa.concat_arrays([self.words, words.filter(chosen)])
        self.ids = pa.concat_arrays([self.ids, ids.filter(chosen)])

    def encode(self, texts: Sequence[str | None] | pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        given = texts.cast(pa.large_string()) if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        given = pc.fill_null(given, "")
        if not self.by_word or not len(given):
            return self._encode(given.to_pylist())
        # The first word follows no space, as if it began a line.
        newline, nothing = (pa.scalar(x, pa.large_string()) for x in ("\n", ""))
        cut = pc.split_pattern(pc.binary_join_element_wise(newline, pc.replace_substring(given, "\n", " \n"), nothing), " ")
        bounds = cut.offsets.to_numpy()
        coded = cut.flatten().dictionary_encode()
        at = coded.indices.to_numpy()
        ids = self._encode_words(coded.dictionary, np.bincount(at))
        whole = np.zeros(len(given), dtype=bool)
        for token in self.added:
            whole |= pc.match_substring(given, token).to_numpy(zero_copy_only=False)
        if ids.null_count:
            whole |= np.add.reduceat(ids.is_null().to_numpy(zero_copy_only=False)[at], bounds[:-1], dtype=np.int64) > 0
        joined = ids.take(coded.indices)
        ends = np.frombuffer(joined.buffers()[1], dtype="<i8")[bounds].tolist()
        data = memoryview(joined.buffers()[2])
        out = [bytes(data[start + 4 : end]) for start, end in zip(ends, ends[1:])]
        again = np.flatnonzero(whole)
        for k, found in zip(again.tolist(), self._encode(given.take(pa.array(again)).to_pylist())):
            out[k] = found
        return out


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each worker process, which keeps its words from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(definition)
