"""Public tokenizers as functions from an Arrow array of texts to lists of ids, with the bytes that each id spells.

Most tokenizers never merge across the start of a word. For those, a task encodes each distinct word once
and remembers it, which spares the libraries about four fifths of their work.
"""

import json
import os
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vigilist.llm.arrays import (
    to_binary_array,
    to_list_array,
    blob_bytes,
    blob_lengths,
    flat,
    list_lengths,
    start_offsets,
)

# The character that stands for a space in the pieces of a SentencePiece model.
_SPACE_MARKER = "▁"
# The bytes that stand for themselves in the entries of a byte-level vocabulary.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The last two bytes of each white space character beyond ASCII.
_WHITESPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

_SPACE = ord(" ")
_MAX_CACHE_BYTES = 4 << 20
_WORDS_PER_CALL = 32


class TokenizerFile(NamedTuple):
    """The content of a tokenizer's file, so that executors need not see the file."""

    is_byte_level: bool
    content: bytes


def read_tokenizer(path: str) -> TokenizerFile:
    """Read a byte-level tokenizer (``.json``) or a SentencePiece model (any other name) from a local file."""
    return TokenizerFile(path.endswith(".json"), Path(path).read_bytes())


class _TokenizerBackend(NamedTuple):
    encode: Callable[[list[str]], list[list[int]]]
    """Takes texts that begin with a space, and adds no special tokens."""
    surfaces: list[bytes]
    keeps_words_apart: bool


def _load_byte_level_backend(content: bytes) -> _TokenizerBackend:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    byte_of = dict(
        enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), start=0x100)
    )
    entries = (
        tokenizer.id_to_token(number) or ""
        for number in range(tokenizer.get_vocab_size())
    )
    splitter = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    return _TokenizerBackend(
        lambda texts: [
            found.ids
            for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        [entry.translate(byte_of).encode("latin-1", "replace") for entry in entries],
        tokenizer.normalizer is None
        and splitter.get("use_regex", False)
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        ),
    )


def _load_sentencepiece_backend(content: bytes) -> _TokenizerBackend:
    model = SentencePieceProcessor(model_proto=content)
    pieces = [
        model.id_to_piece(number).replace(_SPACE_MARKER, " ")
        for number in range(model.get_piece_size())
    ]
    added = int(model.normalize("a").startswith(_SPACE_MARKER))
    return _TokenizerBackend(
        lambda texts: model.encode([text[added:] for text in texts], num_threads=1),
        [
            bytes.fromhex(piece[3:5]) if model.is_byte(number) else piece.encode()
            for number, piece in enumerate(pieces)
        ],
        not any(" " in piece.lstrip(" ") for piece in pieces),
    )


def _follows_whitespace(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    last_two = data[places - 2].astype(np.uint16) << 8 | data[places - 1]
    return (data[places - 1] <= _SPACE) | np.isin(last_two, _WHITESPACE_SUFFIXES)


def _split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return to_binary_array(np.diff(starts, append=len(data)), data)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut before every space that follows something other than white space, and how many parts each has."""
    data = blob_bytes(texts)
    text_starts = start_offsets(blob_lengths(texts))
    begins_word = np.zeros(len(data), bool)
    spaces = np.flatnonzero(data == _SPACE)
    begins_word[spaces] = ~_follows_whitespace(data, spaces)
    # A last space on its own would reach a SentencePiece model as an empty text.
    begins_word[text_starts - 1] = False
    begins_word[text_starts] = True
    starts = np.flatnonzero(begins_word)
    return _split_at_offsets(data, starts), np.diff(
        np.searchsorted(starts, text_starts), append=len(starts)
    )


class _SpanEncoder:
    """A loaded tokenizer that gives a span of text its ids, or none if they do not spell it."""

    def __init__(self, file: TokenizerFile):
        self.library = (
            _load_byte_level_backend
            if file.is_byte_level
            else _load_sentencepiece_backend
        )(file.content)
        self._surfaces = pa.array(self.library.surfaces)
        self._id_type = np.uint16 if len(self._surfaces) <= 2**16 else np.uint32
        self.token_lengths = pc.binary_length(self._surfaces).cast(pa.int64())

    def spans(self, spans: pa.Array) -> pa.ListArray:
        found = self.library.encode(
            spans.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        lengths = np.fromiter(map(len, found), int)
        ids = np.fromiter(chain.from_iterable(found), self._id_type)
        is_spelt = np.asarray(
            pc.equal(
                pc.binary_join(to_list_array(lengths, self._surfaces.take(ids)), b""),
                spans,
            )
        )
        return to_list_array(lengths * is_spelt, ids[np.repeat(is_spelt, lengths)])

    def words(self, words: pa.Array) -> pa.ListArray:
        """Like ``spans``, but the library gets several words at a time, as each call has its cost."""
        data = blob_bytes(words)
        starts = start_offsets(blob_lengths(words))
        begins_call = (
            np.arange(len(words)) % _WORDS_PER_CALL == 0
        ) | _follows_whitespace(data, starts)
        found = self.spans(_split_at_offsets(data, starts[begins_call]))
        if not list_lengths(found).all():
            return self.spans(words)
        token_starts = start_offsets(self.token_lengths.to_numpy()[flat(found)])
        return to_list_array(
            np.diff(np.searchsorted(token_starts, starts), append=len(token_starts)),
            flat(found),
        )


class Encoder:
    """Several tokenizers that encode the same texts. A task keeps one encoder for all its batches."""

    def __init__(self, files: Iterable[TokenizerFile]):
        self._spellers = [_SpanEncoder(file) for file in files]
        self._known_words = pa.array([], pa.binary())
        self._known_ids = [
            speller.spans(self._known_words) for speller in self._spellers
        ]
        self.token_lengths = [speller.token_lengths for speller in self._spellers]

    def _remembered(self, words: pa.DictionaryArray) -> list[pa.ListArray]:
        places = (
            pc.index_in(words.dictionary, self._known_words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        new = words.dictionary.filter(places < 0)
        places[places < 0] = len(self._known_words) + np.arange(len(new))
        ids = [
            pa.concat_arrays([known, one.words(new)])
            for one, known in zip(self._spellers, self._known_ids)
        ]
        if self._known_words.nbytes < _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new]),
                ids,
            )
        return [of_one.take(places[words.indices.to_numpy()]) for of_one in ids]

    def __call__(self, texts: pa.Array) -> list[pa.ListArray]:
        """Each tokenizer's ids of a space followed by each text.

        A text has none if it is null or empty, or if the ids of any of the tokenizers do not spell it.
        """
        present = np.flatnonzero(blob_lengths(texts))
        spaced = pc.utf8_replace_slice(texts.take(present), 0, 0, " ").cast(pa.binary())
        if all(speller.library.keeps_words_apart for speller in self._spellers):
            words, counts = _split_into_words(spaced)
            found, text = self._remembered(words.dictionary_encode()), np.repeat(
                present, counts
            )
        else:
            found, text = [speller.spans(spaced) for speller in self._spellers], present

        is_spelt = np.ones(len(texts), bool)
        for ids in found:
            is_spelt[text[list_lengths(ids) == 0]] = False
        sizes = [
            np.bincount(text, list_lengths(ids), len(texts)).astype(int)
            for ids in found
        ]
        return [
            to_list_array(size * is_spelt, flat(ids)[np.repeat(is_spelt, size)])
            for size, ids in zip(sizes, found)
        ]
