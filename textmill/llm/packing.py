"""Pack tokenised texts into sequences of equal size by sum of squares.

Each text ends with ``end_id``. Whole windows are cut off its front; what is left over goes to
the open window whose choice keeps the number of open windows at each fill level evenly small:
of all levels that have room, the one where the sum of squared level counts falls most (or
rises least). The counts are one array, so a text costs a few vector operations. Windows that
stay open at the end of a task (or beyond ``MAX_OPEN``) are joined and cut anew, so they are
filled too, and the very last tokens become sequences whose sizes are powers of two. No sequence
needs padding then. A task packs what it reads: nothing is shuffled.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from textmill.llm.words import chunks

#: The split of byte-level BPE vocabularies of 50k ids: contractions, letters, digits, other signs, blanks.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Strings that are one token of these vocabularies wherever a text holds them.
SPECIAL = {"<|endoftext|>": 50256}
#: Runs of blanks of which ``tiktoken`` would use up the stack; such a text goes to ``tokenizers``, which is slower.
LONG_BLANKS = re.compile(r"\s{100000}")
MAX_OPEN = 4096
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@functools.cache
def tokenizer(rank_file: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from lines of ``base64 rank``, with the tokens of SPECIAL."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@functools.cache
def _slow_tokenizer(rank_file: str, special: bool) -> Tokenizer:
    """The same vocabulary from the ``.json`` file beside the rank file."""
    found = Tokenizer.from_file(rank_file.removesuffix(".tiktoken") + ".json")
    found.encode_special_tokens = not special
    return found


def _has_long_blanks(text: str) -> bool:
    return len(text) >= 100_000 and LONG_BLANKS.search(text) is not None


def encode_special(rank_file: str, text: str) -> list[int]:
    """Ids of a text in which the strings of SPECIAL are one token each."""
    if _has_long_blanks(text):
        return _slow_tokenizer(rank_file, True).encode(text, add_special_tokens=False).ids
    return tokenizer(rank_file).encode(text, allowed_special="all")


def encode_plain(rank_file: str, text: str) -> list[int]:
    """Ids of a text in which the strings of SPECIAL are ordinary text."""
    if _has_long_blanks(text):
        return _slow_tokenizer(rank_file, False).encode(text, add_special_tokens=False).ids
    return tokenizer(rank_file).encode_ordinary(text)


class LevelPacker:
    """Windows of one task. A piece is (text, first token, ids); closed windows go to ``closed``."""

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size, np.int64)
        self.open: list[list[list]] = [[] for _ in range(size)]
        self.n_open = 0
        self.closed: list[list] = []

    def add(self, text: object, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self.closed.append([(text, start, ids[start : start + self.size])])
        if whole < len(ids):
            self._place((text, whole, ids[whole:]))
            if self.n_open >= MAX_OPEN:
                self.flush(last=False)

    def _place(self, piece: tuple) -> None:
        n = len(piece[2])
        room = self.size - n
        # Moving a window from level h to h + n changes the sum by 2 * (count[h + n] - count[h] + 1);
        # a full window leaves the array, a new one only enters it.
        change = 2 * (1 - self.levels[: room + 1])
        change[:room] += 2 * self.levels[n:]
        change[room] -= 1
        change[self.levels[: room + 1] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.levels[n] + 1
        level = int(change.argmin())
        if level:
            window = self.open[level].pop()
            self.levels[level] -= 1
            self.n_open -= 1
        else:
            window = []
        window.append(piece)
        if level + n == self.size:
            self.closed.append(window)
        else:
            self.open[level + n].append(window)
            self.levels[level + n] += 1
            self.n_open += 1

    def flush(self, last: bool = True) -> None:
        """Join all open windows, fullest first, and cut them into full ones."""
        pieces = [piece for level in reversed(self.open) for window in level for piece in window]
        left = sum(len(piece[2]) for piece in pieces)
        self.levels[:] = 0
        self.open, self.n_open = [[] for _ in range(self.size)], 0
        window, room = [], self.size
        for text, start, ids in pieces:
            while len(ids):
                if not window:
                    if left < self.size and not last:
                        self._place((text, start, ids))
                        left -= len(ids)
                        break
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                cut = ids[:room]
                window.append((text, start, cut))
                ids, start, room, left = ids[len(cut) :], start + len(cut), room - len(cut), left - len(cut)
                if not room:
                    self.closed.append(window)
                    window = []

    def take(self) -> list[list]:
        closed, self.closed = self.closed, []
        return closed


def _pack(rank_file: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = LevelPacker(size)
        sequence = TaskContext.get().partitionId() << 33

        def rows(windows: list[list]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for window in windows:
                offset = 0
                for (doc_id, total), start, ids in window:
                    out.append((doc_id, start, len(ids), ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1
            names = [x.split()[0] for x in PIECES.split(", ")]
            kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], names)

        for batch in chunks(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encode_special(rank_file, text or ""), end_id], "<u4")
                packer.add((doc_id, len(ids)), ids)
            if windows := packer.take():
                yield rows(windows)
        packer.flush()
        if windows := packer.take():
            yield rows(windows)

    return run


def pack_texts(docs: DataFrame, rank_file: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack every text of ``docs`` (``doc_id``, ``text``) into sequences of ``size`` tokens.

    ``rank_file`` is a tokenizer's rank file, which every executor can read. Returns a row for
    each piece of a text: ``doc_id``, ``start`` (its first token in the text), ``length``,
    ``ids`` (little-endian 32-bit numbers), ``doc_tokens`` (of the whole text with its end),
    ``sequence_id`` and ``offset`` in that sequence. A null text is empty and has only its end.
    Repeated rows are packed each; other columns are ignored; no rows give no sequences.
    """
    return docs.select("doc_id", "text").mapInArrow(_pack(rank_file, size, end_id), PIECES)
