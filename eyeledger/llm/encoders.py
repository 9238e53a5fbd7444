"""Token ids and token counts of whole texts, one tokenizer call per distinct piece of text.

A text is cut in front of blanks and line ends into pieces whose tokens do not depend on their
neighbours; joined again, the pieces give the text, and their tokens give its tokens. Words repeat,
so nearly all pieces come from a bounded cache that lives as long as the worker process.
"""

from __future__ import annotations

import ctypes
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode white space, as a character class.
SPACE = "\t-\r \u0085   -     　"
SLICE_BYTES = 16 << 20
CACHED_PIECES = 400_000
CACHED_LENGTH = 64


@dataclass(frozen=True)
class Cuts:
    """Where a tokenizer's texts may be cut.

    ``close`` finds texts with neighbouring blanks, which a plain cut in front of each blank would
    change; ``runs`` cuts those texts. Without ``close`` every plain cut is right.
    """

    close: str = ""
    runs: re.Pattern | None = None


ANY_BLANK = Cuts()
SINGLE_BLANKS = Cuts(f"[{SPACE}][{SPACE}]", re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"))
SINGLE_SPACES = Cuts("  ", re.compile(r" +[^ \n]*|\n[^ \n]*|[^ \n]+"))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of about ``most`` bytes and 65,536 rows at most, with their first row.

    A longer text is a part of its own.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = min(at + (1 << 16), max(at + 1, int(np.searchsorted(ends, done + most, side="right"))))
        yield at, texts.slice(at, to - at)
        at = to


def release_memory() -> None:
    """Hand freed memory back to the machine at the end of a task.

    A Python worker waits for its next task beside an executor that may need the memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it, other C libraries may not
    if trim:
        trim(0)


def pieces(texts: pa.Array, cuts: Cuts) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pieces, the piece number of every piece in order, and where each text's pieces begin."""
    marks = ("\0", *map(chr, range(0xF0000, 0x10FFFE)))
    mark = next(m for m in marks if not pc.any(pc.match_substring(texts, m)).as_py())
    marked = pc.replace_substring(pc.replace_substring(texts, " ", f"{mark} "), "\n", f"{mark}\n")
    if cuts.close:
        close = pc.match_substring_regex(texts, cuts.close)
        if pc.any(close).as_py():
            again = pa.array([mark.join(cuts.runs.findall(t)) for t in texts.filter(close).to_pylist()], pa.string())
            marked = pc.replace_with_mask(marked, close, again)
    lists = pc.split_pattern(marked, mark)
    coded = lists.flatten().dictionary_encode()
    begins = lists.offsets.to_numpy().astype(np.int64)
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), begins - begins[0]


class Cached:
    """Values of pieces by a function of one piece, remembered for short pieces.

    When the newer half of the memory is full it replaces the older half, so pieces in use stay.
    """

    def __init__(self, value: Callable[[str], object]):
        self.value = value
        self.newer: dict[str, object] = {}
        self.older: dict[str, object] = {}

    def __call__(self, wanted: list[str]) -> list:
        if len(self.newer) > CACHED_PIECES:
            self.older, self.newer = self.newer, {}
        found = list(map(self.newer.get, wanted))
        for at, value in enumerate(found):
            if value is None:
                found[at] = self.one(wanted[at])
        return found

    def one(self, piece: str) -> object:
        value = self.newer.get(piece)
        if value is None:
            value = self.older.get(piece)
            if value is None:
                value = self.value(piece)
            if len(piece) <= CACHED_LENGTH:
                self.newer[piece] = value
        return value


class IdEncoder:
    """Ids of whole texts by a ``tokenizers`` file, without added special tokens."""

    WORD = re.compile(r"( ?)([A-Za-z]+)([.,!?;:|]*)")

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # A tokenizer that drops white space is indifferent to where it is cut.
        self.cuts = SINGLE_BLANKS if tokenizer.encode("  ", add_special_tokens=False).ids else ANY_BLANK
        self.ids = Cached(self._ids)
        self.tokenizer, self.model = tokenizer, tokenizer.model
        # What the model is given for the blank in front of a word, and whether it sees lower case.
        self.blank = tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self.lower = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
        self.special = [t.content.lower() for t in tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, piece: str) -> bytes:
        """A plain word goes straight to the model, its closing marks apart; the rest takes the full way."""
        if plain := self.WORD.fullmatch(piece):
            blank, word, marks = plain.groups()
            if marks:
                return self.ids.one(blank + word) + self.ids.one(marks)
            if self.lower and not word.islower():
                return self.ids.one(blank + word.lower())
            ids = [t.id for t in self.model.tokenize((self.blank if blank else "") + word)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return array(self.dtype.char, ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids begin (one more entry than texts)."""
        if self.lower:
            # Lower case leaves fewer distinct pieces, but must not turn text into a special token.
            low = pc.ascii_lower(texts)
            if not any(pc.any(pc.match_substring(low, s)).as_py() for s in self.special):
                texts = low
        distinct, order, begins = pieces(texts, self.cuts)
        found = self.ids(distinct)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(np.frombuffer(b"".join(found), self.dtype))
        )
        ends = np.concatenate(([0], np.cumsum(sizes[order])))
        return lists.take(pa.array(order)).flatten().to_numpy(), ends[begins]


class PieceCounter:
    """Token counts of whole texts by a ``sentencepiece`` model that puts a blank in front of each text.

    ``frequent`` holds the counts of common pieces; others are encoded once per worker.
    """

    def __init__(self, path: str, frequent: dict[str, int] | None = None):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)

        def count(piece: str) -> int:
            if piece in ("", " "):
                return len(piece)
            # The model adds one blank: it stands for the piece's own, or is one token too many.
            return len(model.encode(piece[1:])) if piece[0] == " " else len(model.encode(piece)) - 1

        self.rare = Cached(count)
        self.frequent = frequent or {}

    @staticmethod
    def pieces(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        blanked = pc.replace_substring(texts, "▁", " ")  # the model's own sign for a blank
        led = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", blanked, ""))
        return pieces(led, SINGLE_SPACES)

    def count(self, texts: pa.Array) -> np.ndarray:
        distinct, order, begins = self.pieces(texts)
        sizes = np.fromiter((self.frequent.get(p, -1) for p in distinct), np.int64, len(distinct))
        missed = np.flatnonzero(sizes < 0)
        sizes[missed] = self.rare([distinct[i] for i in missed])
        return np.diff(np.concatenate(([0], np.cumsum(sizes[order])))[begins])


@lru_cache(maxsize=4)
def id_encoder(path: str) -> IdEncoder:
    """The worker's encoder for a file; its cache serves all later tasks."""
    return IdEncoder(path)


@lru_cache(maxsize=4)
def piece_counter(path: str) -> PieceCounter:
    """The worker's counter for a model; what it has encoded serves all later tasks."""
    return PieceCounter(path)
