"""Token ids of whole columns of texts, with every distinct word encoded once.

No token of a byte-level tokenizer reaches over the space between two words,
and a piece tokenizer's only do so in runs of spaces. So texts are cut before
such spaces, each distinct part is encoded once, and the ids of all texts are
put together from those of their parts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.words import text_buffer

#: Bytes that may begin a white-space character, so that a space before them is no place to cut.
_MAYBE_BLANK = np.array([c <= 32 or c in (0xC2, 0xE1, 0xE2, 0xE3) for c in range(256)])
_WORD = np.array([chr(c).isalnum() and c < 128 for c in range(256)])
#: ASCII marks but the apostrophe, which may begin a token that holds letters.
_MARK = np.array([32 < c < 127 and not chr(c).isalnum() and c != 39 for c in range(256)])
_PRINTED = np.array([32 < c < 127 for c in range(256)])
#: Parts that are encoded as one text, and parts whose ids a tokenizer remembers for the next texts.
_JOINED, _REMEMBERED = 1000, 500_000


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All of first[i] .. first[i] + count[i] - 1, one range after another."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


class Parts:
    """Texts cut before single spaces: ``distinct`` parts, the ``code`` of every part, ``counts`` of parts by text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, whole: tuple[str, ...] = (), finer: bool = False):
        """Texts that hold one of the strings ``whole`` stay in one part.

        ``finer`` also cuts between a word and the mark after it, and after single line ends: byte-level tokenizers
        have no tokens over these places either.
        """
        data, at = text_buffer(texts)
        part, offsets = data[at[0]:at[-1]], at - at[0]
        cut = np.zeros(len(part) + 1, bool)
        if len(part) > 2:
            cut[1:-2] = (part[1:-1] == 32) & ~_MAYBE_BLANK[part[2:]] & (part[:-2] != 32)
            cut[offsets[1:] - 1] = False  # a text's last byte has nothing after it
            if finer:
                cut[1:-1] |= _WORD[part[:-1]] & _MARK[part[1:]]
                cut[2:-1] |= _PRINTED[part[:-2]] & (part[1:-1] == 10) & _PRINTED[part[2:]]
        for special in whole:
            for i in np.flatnonzero(pc.match_substring(texts, special).fill_null(False).to_numpy(zero_copy_only=False)):
                cut[offsets[i]:offsets[i + 1]] = False
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut[:-1])
        parts = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(part))), pa.py_buffer(np.ascontiguousarray(part)))
        coded = parts.dictionary_encode()
        self.distinct: pa.Array = coded.dictionary
        self.code = coded.indices.to_numpy()
        self.counts = np.diff(np.searchsorted(starts, offsets))


class Encoded:
    """Flat ``ids`` of distinct parts, ``first`` position and ``count`` of ids of each."""

    def __init__(self, ids: np.ndarray, count: np.ndarray):
        self.ids, self.count = ids, count
        self.first = np.cumsum(count) - count

    def followed_by(self, other: Encoded) -> Encoded:
        return Encoded(np.concatenate([self.ids, other.ids]), np.concatenate([self.count, other.count]))

    def take(self, at: np.ndarray) -> Encoded:
        return Encoded(self.ids[spread(self.first[at], self.count[at])], self.count[at])

    def of_texts(self, parts: Parts) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, number of ids of each text)."""
        count = self.count[parts.code]
        ends = np.append(0, np.cumsum(count))[np.append(0, np.cumsum(parts.counts))]
        return self.ids[spread(self.first[parts.code], count)], np.diff(ends)


class PartTokenizer:
    """Encodes each distinct part of texts once. ``opens`` flags tokens that begin with a space.

    A part whose only space is its first character has one such token, its
    first, so many of these parts are encoded as one text and told apart again.
    """

    opens: np.ndarray
    special: tuple[str, ...] = ()
    finer = False

    def __init__(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.known_ids = Encoded(np.zeros(0, np.uint32), np.zeros(0, np.int64))

    def ids_of(self, texts: list[str]) -> list[np.ndarray]:
        raise NotImplementedError

    def joinable(self, parts: pa.Array) -> np.ndarray:
        data, at = text_buffer(parts)
        spaces = np.append(0, np.cumsum(data == 32))
        joined = (np.diff(spaces[at]) == 1) & (np.diff(at) > 1)
        joined[joined] = (data[at[:-1][joined]] == 32) & ~_MAYBE_BLANK[data[at[:-1][joined] + 1]]
        return joined

    def encode_parts(self, parts: pa.Array) -> Encoded:
        """Ids of each part. Those of the first parts that it meets are remembered, up to a fixed number."""
        at = pc.index_in(parts, self.known)
        new = parts.filter(at.is_null())
        ids = self.known_ids.followed_by(self._encode(new))
        place = at.fill_null(0).to_numpy().astype(np.int64)
        place[at.is_null().to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(new))
        if len(self.known) < _REMEMBERED:
            self.known, self.known_ids = pa.concat_arrays([self.known, new]), ids
        return ids.take(place)

    def _encode(self, parts: pa.Array) -> Encoded:
        joined, texts = self.joinable(parts), parts.to_pylist()
        words = [texts[i] for i in np.flatnonzero(joined)]
        ids = self.ids_of(["".join(words[i:i + _JOINED]) for i in range(0, len(words), _JOINED)])
        flat = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
        alone = self.ids_of([texts[i] for i in np.flatnonzero(~joined)])
        count, first = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        count[joined] = np.diff(np.append(np.flatnonzero(self.opens[flat]), len(flat)))
        count[~joined] = [len(x) for x in alone]
        first[joined] = np.cumsum(count[joined]) - count[joined]
        first[~joined] = len(flat) + np.cumsum(count[~joined]) - count[~joined]
        return Encoded(np.concatenate([flat, *alone])[spread(first, count)], count)

    def __call__(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, number of ids of each text); null texts are empty."""
        parts = Parts(texts, self.special, self.finer)
        return self.encode_parts(parts.distinct).of_texts(parts)


class ByteTokenizer(PartTokenizer):
    """A byte-level tokenizer file of the tokenizers library; ``plain`` reads special tokens' strings as text."""

    finer = True

    def __init__(self, path: str, plain: bool = False):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.special = () if plain else tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.opens = np.array([t.startswith("\u0120") for t in self._tokens()])

    def _tokens(self) -> list[str]:
        return [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]

    def token_bytes(self) -> list[bytes]:
        """Bytes that each token stands for; printable bytes are themselves, the others follow from U+0100 on."""
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        return [bytes(byte.get(c, 0) for c in token) for token in self._tokens()]

    def ids_of(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class PieceTokenizer(PartTokenizer):
    """A model file of the sentencepiece library that puts a space before each text; texts must begin with that space."""

    def __init__(self, path: str):
        super().__init__()
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("\u2581" in p.lstrip("\u2581") for p in self.pieces):
            raise ValueError("pieces that reach over the space between words are not supported")
        self.opens = np.array([p.startswith("\u2581") for p in self.pieces])

    def token_bytes(self) -> list[bytes]:
        return [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("\u2581", " ").encode()
                for i, p in enumerate(self.pieces)]

    def joinable(self, parts: pa.Array) -> np.ndarray:
        return super().joinable(parts) & ~pc.match_substring(parts, "\u2581").to_numpy(zero_copy_only=False)

    def ids_of(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x, np.uint32) for x in self.model.encode([t[1:] for t in texts], num_threads=1)]


_kept: dict[tuple, object] = {}


def kept_by_worker(make: Callable[..., object], *args: object) -> object:
    """``make(*args)``, loaded once in a Python worker; for tokenizers, whose size is that of their file."""
    key = (make, *args)
    if key not in _kept:
        _kept[key] = make(*args)
    return _kept[key]
