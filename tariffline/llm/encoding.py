"""Token ids of whole texts by a public tokenizer, quick through a cache of short pieces."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

from tariffline.llm.blocks import EXACT, TextBlock, spans

CACHED_PIECES = 2_000_000
_CALL_BYTES = 1 << 16  # the library needs about a hundred times as much for its answer
_ENDING_MARKS = ".,;:!?*$%&#)\"-=/_@"
# First bytes of the non-ASCII white space characters in UTF-8; no cut is made beside such characters.
_WIDE_SPACE_LEADS = np.zeros(256, bool)
_WIDE_SPACE_LEADS[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_ASCII_LETTERS = np.zeros(256, bool)
_ASCII_LETTERS[65:91] = _ASCII_LETTERS[97:123] = True


def tokenizer_json(path: str) -> str:
    """The tokenizer's definition, read once by the caller and sent to the executors with the task."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, so that its cache outlives a task."""
    return TextEncoder(definition)


class TextEncoder:
    """Encodes the texts of a block as the ``tokenizers`` library does, without added special tokens.

    Texts are cut before single spaces and line ends that stand between two other characters, and
    between a letter and a mark after it. Byte-level and word-level BPE never merge across such
    places, so the ids of the pieces, put together, are the ids of the text. Each distinct piece is
    encoded once and kept. A tokenizer that merges across spaces must not be used here.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer

        special = "".join(t["content"] for t in json.loads(definition).get("added_tokens") or [])
        if " " in special or "\n" in special:
            raise ValueError("special strings with spaces can't be kept whole")
        self._marks = np.zeros(256, bool)
        self._marks[[ord(c) for c in _ENDING_MARKS if c not in special]] = True
        self._tokenizer = Tokenizer.from_str(definition)
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(0, np.uint64)  # sorted; the next two arrays follow this order
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._pool = np.zeros(4096, np.uint32)
        self._used = 0

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block in order (uint32), and the number of ids before each text."""
        slots, before = self._piece_slots(block)
        lengths = self._lengths[slots]
        return self._pool[spans(self._starts[slots], lengths)], self._token_offsets(lengths, before)

    def count(self, block: TextBlock) -> np.ndarray:
        """The number of ids of each text."""
        slots, before = self._piece_slots(block)
        return np.diff(self._token_offsets(self._lengths[slots], before))

    @staticmethod
    def _token_offsets(lengths: np.ndarray, before: np.ndarray) -> np.ndarray:
        total = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=total[1:])
        return total[before]

    def _piece_slots(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        if len(self._keys) > CACHED_PIECES:
            self._clear()
        starts, ends = piece_bounds(block, self._marks)
        keys, first, which = np.unique(block.hashes(starts, ends, EXACT), return_index=True, return_inverse=True)
        places = np.searchsorted(self._keys, keys)
        known = places < len(self._keys)
        known[known] = self._keys[places[known]] == keys[known]
        if not known.all():
            fresh = first[~known]
            self._store(keys[~known], places[~known], *self._encode_pieces(block, starts[fresh], ends[fresh]))
            places = np.searchsorted(self._keys, keys)
        return places[which], np.searchsorted(starts, block.offsets)

    def _encode_pieces(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each given byte range, and all their ids, encoded in calls of equal bytes."""
        sizes, at = np.cumsum(ends - starts), 0
        lengths, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        while at < len(starts):
            stop = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + _CALL_BYTES, "right")))
            texts = [block.data[s:e].tobytes().decode("utf-8", "replace")
                     for s, e in zip(starts[at:stop].tolist(), ends[at:stop].tolist())]
            found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter((i for x in found for i in x), np.uint32, int(lengths[-1].sum())))
            at = stop
        return np.concatenate(lengths), np.concatenate(ids)

    def _store(self, keys: np.ndarray, places: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        total = len(ids)
        if self._used + total > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros(len(self._pool) + total, np.uint32)])
        self._pool[self._used:self._used + total] = ids
        self._starts = np.insert(self._starts, places, self._used + np.cumsum(lengths) - lengths)
        self._lengths = np.insert(self._lengths, places, lengths)
        self._keys = np.insert(self._keys, places, keys)
        self._used += total


def piece_bounds(block: TextBlock, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the pieces that a text can be encoded in; ``marks`` are bytes that end a word."""
    data = block.data
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        plain = data > 32
        cut[1:-2] = ((data[1:-1] == 32) | (data[1:-1] == 10)) & plain[:-2] & plain[2:] & ~_WIDE_SPACE_LEADS[data[2:]]
        after_wide = np.zeros(len(data), bool)  # the character before may be wide white space
        after_wide[2:] = (data[1:-1] >= 128) & (data[:-2] == 0xC2)
        after_wide[3:] |= (data[2:-1] >= 128) & (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3)
        cut[:-1] &= ~after_wide
        letter = _ASCII_LETTERS[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # À to ÿ without × and ÷
        cut[1:-1] |= letter[:-1] & marks[data[1:]]
    cut[block.offsets] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data)) if len(starts) else starts
