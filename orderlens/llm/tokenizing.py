"""Token ids of whole texts through a byte-level tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from orderlens.llm.words import IS_SPACE, texts_of

#: Texts are cut into pieces in slices of about this many bytes.
SLICE_BYTES = 1 << 22
#: Pieces that the tokenizer gets in one call, which takes far more memory than their ids.
CODED_AT_ONCE = 10_000
#: Second last bytes of the characters beyond ASCII that the tokenizer takes for white space.
BEFORE_LAST = np.zeros(256, bool)
BEFORE_LAST[[0xC2, 0x80, 0x81, 0x9A]] = True
ALNUM = np.array([chr(i).isalnum() and i < 128 for i in range(256)])
MARK = np.array([32 < i < 127 and not chr(i).isalnum() for i in range(256)])


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Marks each white space after another character, and each ASCII mark after a letter or digit.

    Byte-level splitting never joins these with what stands before them, so the pieces
    between get the ids they have within the text.
    """
    marks = np.zeros(len(data), bool)
    marks[1:] = (IS_SPACE[data[1:]] & (data[:-1] > 32)) | (MARK[data[1:]] & ALNUM[data[:-1]])
    after = np.flatnonzero(marks[2:] & (data[1:-1] >= 0x80)) + 2
    marks[after[BEFORE_LAST[data[after - 2]]]] = False
    return marks


class TextEncoder:
    """Encodes each different piece of the texts once and remembers up to ``memory`` of them.

    Most pieces of a corpus recur, which makes this several times faster than encoding
    each text afresh, with the same ids.
    """

    def __init__(self, path: str, memory: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added)).encode() or b"(?!)")
        self.memory = memory
        self.known: dict[bytes, bytes] = {}

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of different pieces, as 32-bit integers."""
        if len(self.known) > self.memory:
            self.known.clear()
        known = self.known
        unknown = [p for p in pieces if p not in known]
        for low in range(0, len(unknown), CODED_AT_ONCE):
            new = unknown[low : low + CODED_AT_ONCE]
            coded = self.tokenizer.encode([p.decode() for p in new], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(coded.ids, np.uint32).tobytes()
            ends = (4 * np.searchsorted(np.array(coded.word_ids), np.arange(1, len(new) + 1))).tolist()
            known.update(zip(new, map(ids.__getitem__, map(slice, [0, *ends], ends))))
        return [known[p] for p in pieces]

    def _slices(self, texts: pa.Array | list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
        """Per slice of texts: where each text's ids end, each piece's number and size, and the ids by number."""
        data, at = texts_of(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        low = 0
        while low < len(at) - 1:
            high = max(low + 1, int(np.searchsorted(at, at[low] + SLICE_BYTES, "right")) - 1)
            part, offsets = data[at[low] : at[high]], at[low : high + 1] - at[low]
            marks = np.append(piece_starts(part), True)
            for token in self.added.finditer(part):
                marks[token.start() + 1 : token.end()] = False
            marks[offsets] = True
            bounds = np.flatnonzero(marks)
            buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(part))]
            pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).dictionary_encode()
            ids = self._ids(pieces.dictionary.to_pylist())
            number = pieces.indices.to_numpy()
            size = np.fromiter(map(len, ids), np.int64, len(ids))[number] // 4
            ends = np.append(0, np.cumsum(size))[np.searchsorted(bounds, offsets[1:])]
            yield ends, number, size, ids
            low = high

    def lengths(self, texts: pa.Array | list[str | None]) -> np.ndarray:
        """How many ids each text has."""
        return np.concatenate([np.zeros(0, np.int64), *(np.diff(ends, prepend=0) for ends, *_ in self._slices(texts))])

    def encode(self, texts: pa.Array | list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text, without special tokens added; null counts as empty."""
        for ends, number, size, ids in self._slices(texts):
            joined = np.frombuffer(b"".join(ids), np.uint32)
            first = np.cumsum([0, *map(len, ids)])[number] // 4
            place = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            yield from np.split(joined[place], ends[:-1])


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
