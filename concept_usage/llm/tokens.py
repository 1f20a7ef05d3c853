"""Token ids of texts in bulk, with a byte-level file of the ``tokenizers`` library.

A byte-level tokenizer cuts a text into words, numbers, punctuation and white
space before it looks for tokens, and no token crosses a cut. So a text's ids
are the ids of such pieces, one after another, and each distinct piece of a
batch needs to be encoded only once. Pieces are told apart by a 64-bit hash.
Added tokens, such as the end of a text, have one id wherever a text spells them
out. Each is a piece of its own, and what stands around it is cut like other texts.
Options by which added tokens take in white space or need whole words are not followed.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from concept_usage.llm.byte_text import byte_class, ragged, running_hash, span_hash, text_bytes

#: Distinct pieces a worker remembers before it starts afresh; bounds its memory.
MEMO_PIECES = 2_000_000
#: New words that are handed to the tokenizer as one text, which is faster than one by one.
WORDS_TOGETHER = 100

_LETTER = byte_class((65, 90), (97, 122))
_ASCII = byte_class((0, 127))
_OTHER_ASCII = _ASCII & ~_LETTER
_SPACE = byte_class((0x09, 0x0D), (0x1C, 0x20))
#: First two bytes of the white space beyond ASCII, and of some punctuation.
_WIDE_SPACE = np.zeros((256, 256), bool)
_WIDE_SPACE[0xC2, [0x85, 0xA0]] = True
_WIDE_SPACE[0xE1, 0x9A] = True
_WIDE_SPACE[0xE2, [0x80, 0x81]] = True
_WIDE_SPACE[0xE3, 0x80] = True
_tokenizers: dict[int, "BulkTokenizer"] = {}


def tokenizer_spec(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the 50k byte-level one in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class BulkTokenizer:
    """Encodes batches of texts to the ids that the library gives for each text."""

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(spec)
        vocabulary = self.library.get_vocab(with_added_tokens=False)
        added = {i: token.content.encode() for i, token in self.library.get_added_tokens_decoder().items()}
        self.n_bytes = np.zeros(max(*vocabulary.values(), *added) + 1, np.int64)  # of each token
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]  # a character for each byte
        self.n_bytes[list(added)] = [len(token) for token in added.values()]
        self.added = sorted(added.values(), key=len, reverse=True)
        self.any_added = re.compile(b"|".join(map(re.escape, self.added)))
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of the pieces, ascending
        self.places = np.zeros((2, 0), np.int64)  # of each: where its ids start, and how many
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        """Encode pieces and remember their ids. Words behind a single space can share a text in any order."""
        texts = [piece.decode() for piece in pieces]
        alone = np.fromiter((t[0] != " " or t[1:].split() != [t[1:]] for t in texts), bool, len(texts))
        order = np.argsort(alone, kind="stable").tolist()
        texts, n_words = [texts[i] for i in order], len(texts) - int(alone.sum())
        groups = [texts[i : min(i + WORDS_TOGETHER, n_words)] for i in range(0, n_words, WORDS_TOGETHER)]
        encoded = self.library.encode_batch_fast(["".join(g) for g in groups] + texts[n_words:], add_special_tokens=False)
        flat = np.concatenate([np.array(e.ids, np.uint32) for e in encoded])
        piece_ends = np.cumsum([len(pieces[i]) for i in order])
        ends = np.searchsorted(np.cumsum(self.n_bytes[flat]), piece_ends) + 1
        places = np.stack([len(self.ids) + np.append(0, ends[:-1]), np.diff(ends, prepend=0)])
        self.ids = np.concatenate([self.ids, flat])
        hashes = hashes[order]
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.places = np.insert(self.places, at, places[:, order], axis=1)

    def _places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the memo keeps the ids of each piece, after encoding those it lacks."""
        hashes = span_hash(running_hash(data), starts, ends) ^ (ends - starts).astype(np.uint64)
        coded = pa.array(hashes).dictionary_encode()
        distinct, codes = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        order = np.argsort(distinct)  # lookups in ascending order stay within the processor's cache
        ascending = distinct[order]
        at = np.searchsorted(self.known, ascending)
        new = at == len(self.known)
        new[~new] = self.known[at[~new]] != ascending[~new]
        if new.any():
            example = np.zeros(len(distinct), np.int64)
            example[codes] = np.arange(len(codes))
            raw, example = data.tobytes(), example[order[new]]
            self._learn(ascending[new], [raw[i:j] for i, j in zip(starts[example].tolist(), ends[example].tolist())])
            at = np.searchsorted(self.known, ascending)
        places = np.empty((2, len(distinct)), np.int64)
        places[:, order] = self.places[:, at]
        return places[:, codes]

    def _added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Start and end of each added token that a text spells out, in a row each."""
        raw = data.tobytes()
        if not any(token in raw for token in self.added):
            return np.zeros((0, 2), np.int64)
        ends = offsets.tolist()
        spans = [m.span() for i, j in zip(ends, ends[1:]) for m in self.any_added.finditer(raw, i, j)]
        return np.array(spans, np.int64).reshape(-1, 2)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the len + 1 offsets of each text's ids. A null text is empty.

        ``end_id`` is appended to the ids of every text.
        """
        if len(self.known) > MEMO_PIECES:
            self._forget()
        data, offsets = text_bytes(texts)
        added = self._added_tokens(data, offsets)
        cuts = piece_starts(data, np.sort(np.concatenate([offsets, added.ravel()])) if len(added) else offsets)
        if len(added):
            token = np.searchsorted(added[:, 0], cuts) - 1  # the last one that starts before the cut
            cuts = cuts[(token < 0) | (cuts >= added[token, 1])]
        starts, lengths = self._places(data, cuts, np.append(cuts[1:], len(data))[: len(cuts)])
        ids = self.ids[ragged(starts, lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(cuts, offsets)]
        if end_id is not None:
            ids = np.insert(ids, ends[1:], end_id)
            ends = ends + np.arange(len(ends))
        return ids, ends


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut a batch of texts so that no token of any text crosses a cut.

    Cuts fall at each text's start, after the last ASCII letter of a word, at a
    single space between other characters, and between a single line break and
    a letter. Runs of white space stay whole, with what follows them.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(2, np.uint8)])
    letter, space = _LETTER[padded], _SPACE[padded]
    here, before = slice(3, -2), slice(2, -3)
    cut = letter[before] & _OTHER_ASCII[data]
    cut |= letter[here] & (padded[before] == 0x0A) & (_ASCII & ~_SPACE)[padded[1:-4]]
    single = np.flatnonzero((data == 0x20) & ~space[before] & ~space[4:-1]) + 3
    wide = _WIDE_SPACE[padded[single - 2], padded[single - 1]] | _WIDE_SPACE[padded[single - 3], padded[single - 2]]
    wide |= _WIDE_SPACE[padded[single + 1], padded[single + 2]]
    cut[single[~wide] - 3] = True
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


def bulk_tokenizer(spec: str) -> BulkTokenizer:
    """This worker's tokenizer for ``spec``, with what it remembers from earlier tasks."""
    key = hash(spec)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = BulkTokenizer(spec)
    return _tokenizers[key]
