"""SentencePiece encoding and decoding with seeded merge dropout (BPE-dropout).

Without dropout, the token ids match SentencePiece's output. With dropout, the same word is segmented
differently across occurrences, which regularises a model trained on the output. Every
segmentation decodes to exactly the original text.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull, lit, when, xxhash64
from sentencepiece import SentencePieceProcessor

from vigilist.llm.arrays import (
    to_list_array,
    list_lengths,
    concat_ranges,
    mix64,
    slices_by_size,
    start_offsets,
    text_slices,
)
from vigilist.llm.frames import pack_rows, document_key, unpack_rows
from vigilist.llm.merge_dropout import TOMBSTONE, MergeTable, merge_runs, pair_key

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "▁"

_ENCODING_BYTES = 1 << 18
_DECODING_IDS = 1 << 18
_CODE_POINTS = 0x110000

Seed = int | Column


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a SentencePiece model, a few megabytes in total."""

    surfaces: list[bytes]
    """The decoded bytes for each token id."""
    characters: dict[int, int]
    """Maps code points to token ids for single-character pieces."""
    byte_ids: np.ndarray
    """The byte-fallback token id for each byte value, used for out-of-vocabulary characters."""
    merges: np.ndarray
    """BPE merge rules as four rows: left id, right id, merged id and rank."""
    neighbours: np.ndarray
    """The keys of all character pairs that are adjacent in at least one piece."""
    unknown_id: int
    prefix: str
    """The dummy prefix prepended to every text, so that the first word is tokenized like any other."""


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load a SentencePiece BPE model from a local file, which need not be accessible to executors.

    The model must have byte fallback so that it can encode any text. Its normalisation rules, if
    any, are not applied because they are irreversible.
    """
    model = SentencePieceProcessor(model_file=model_path)
    all_ids = range(model.get_piece_size())
    byte_ids = np.array([model.piece_to_id(f"<0x{value:02X}>") for value in range(256)])
    if not all(map(model.is_byte, byte_ids.tolist())):
        raise ValueError(f"{model_path} has no byte fallback")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = {
        model.id_to_piece(i).replace(_SPACE_MARK, " "): i
        for i in all_ids
        if not any(check(i) for check in special_checks)
    }

    surfaces = {i: piece.encode() for piece, i in ids.items()}
    surfaces |= {i: bytes([value]) for value, i in enumerate(byte_ids.tolist())}
    ranks = np.unique([-model.get_score(i) for i in all_ids], return_inverse=True)[1]
    splits = [
        (piece[:pos], piece[pos:], i)
        for piece, i in ids.items()
        for pos in range(1, len(piece))
    ]
    merges = [
        (ids[left], ids[right], i, ranks[i])
        for left, right, i in splits
        if left in ids and right in ids
    ]
    bigram_keys = {
        pair_key(ids[a], ids[b])
        for piece in ids
        for a, b in pairwise(piece)
        if a in ids and b in ids
    }
    return Vocabulary(
        surfaces=[surfaces.get(i, b"") for i in all_ids],
        characters={ord(piece): i for piece, i in ids.items() if len(piece) == 1},
        byte_ids=byte_ids,
        merges=np.array(merges).T,
        neighbours=np.array(sorted(bigram_keys)),
        unknown_id=model.unk_id(),
        prefix=" " if model.normalize("a").startswith(_SPACE_MARK) else "",
    )


class _Encoder:
    """Encodes batches of text using lookup tables that each task builds from the vocabulary."""

    def __init__(self, vocabulary: Vocabulary, dropout: float):
        self._vocabulary = vocabulary
        self._dropout = dropout
        self._merges = MergeTable.of(*vocabulary.merges)
        self._neighbours = pd.Index(vocabulary.neighbours)
        self._character_ids = np.full(_CODE_POINTS, vocabulary.unknown_id)
        self._character_ids[list(vocabulary.characters)] = list(
            vocabulary.characters.values()
        )

    def __call__(self, texts: pa.Array, text_keys: np.ndarray) -> pa.ListArray:
        prefixed = [
            self._vocabulary.prefix + text if text else "" for text in texts.to_pylist()
        ]
        lengths = np.array([len(text) for text in prefixed])
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), np.uint32)
        symbols = self._character_ids[code_points]

        is_run_start = np.ones(len(symbols), bool)
        is_run_start[1:] = (
            self._neighbours.get_indexer(pair_key(symbols[:-1], symbols[1:])) < 0
        )
        is_run_start[start_offsets(lengths)[lengths > 0]] = True
        position_keys = mix64(concat_ranges(text_keys, lengths).view(np.uint64))
        pieces = merge_runs(
            symbols,
            position_keys,
            np.flatnonzero(is_run_start),
            self._merges,
            self._dropout,
        )

        positions = np.flatnonzero(pieces != TOMBSTONE)
        positions, ids = self._with_byte_fallback(
            positions, pieces[positions], code_points
        )
        return to_list_array(
            np.diff(np.searchsorted(positions, np.cumsum(lengths)), prepend=0),
            ids.astype(np.int32),
        )

    def _with_byte_fallback(
        self, positions: np.ndarray, ids: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids with each unknown character replaced by its UTF-8 byte tokens."""
        unknown_idx = np.flatnonzero(ids == self._vocabulary.unknown_id)
        unknown_chars = code_points[positions[unknown_idx]]
        token_counts = np.ones(len(ids), np.int64)
        token_counts[unknown_idx] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, side="right"
        )
        utf8 = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        expanded_ids = np.repeat(ids, token_counts)
        expanded_ids[expanded_ids == self._vocabulary.unknown_id] = (
            self._vocabulary.byte_ids[utf8]
        )
        return np.repeat(positions, token_counts), expanded_ids


class _Decoder:
    """Decodes token ids using an id-to-bytes lookup array, with a final empty entry for null and out-of-range ids."""

    def __init__(self, surfaces: list[bytes], prefix: str):
        self._surfaces = pa.array([*surfaces, b""])
        self._prefix = prefix

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        sentinel_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(sentinel_id).to_numpy()
        pieces = self._surfaces.take(
            np.where((ids >= 0) & (ids < sentinel_id), ids, sentinel_id)
        )
        texts = pc.binary_join(
            to_list_array(list_lengths(id_lists), pieces), b""
        ).to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(self._prefix)
                for text in texts
            ],
            pa.string(),
        )


def add_occurrence_index(docs: DataFrame) -> DataFrame:
    """Add ``use``, a 0-based occurrence index among rows with the same id and text, like a per-document epoch."""
    row_number = F.row_number().over(
        Window.partitionBy(*document_key().values()).orderBy("doc_id")
    )
    return docs.withColumn("use", row_number - 1)


def _seeded_text_hash(seed: Seed) -> Column:
    return xxhash64(lit(seed).cast("bigint"), col("doc_id").cast("bigint"), "text")


def _validate_dropout(dropout: float) -> None:
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: Seed = 0
) -> DataFrame:
    """Add ``piece_ids`` by encoding the full ``text``, skipping each candidate merge with probability ``dropout``.

    Dropout is deterministic given the seed, id and text, so reruns, task retries and duplicate rows produce the
    same ids. Use a different seed per epoch, or a column such as the one from ``add_occurrence_index``. Null
    text returns null and empty text returns an empty array. A literal U+2581, which SentencePiece would convert
    to a space, is encoded with byte fallback.
    """
    _validate_dropout(dropout)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(asdict(vocabulary))

    @arrow_udf("array<int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = _Encoder(Vocabulary(**broadcast_vocab.value), dropout)
        for texts, keys in batches:
            yield from (
                encoder(texts[chunk], keys[chunk].to_numpy())
                for chunk in text_slices(texts, _ENCODING_BYTES)
            )

    return docs.withColumn(
        "piece_ids", when(isnotnull("text"), encode("text", _seeded_text_hash(seed)))
    )


def decode_pieces(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text decoded from ``piece_ids``, or null if ``piece_ids`` is null.

    Control ids, null ids and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes are
    replaced with U+FFFD.
    """
    broadcast_surfaces = df.sparkSession.sparkContext.broadcast(vocabulary.surfaces)
    prefix = vocabulary.prefix

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(broadcast_surfaces.value, prefix)
        for batch in batches:
            yield from (
                decoder(batch[chunk])
                for chunk in slices_by_size(list_lengths(batch), _DECODING_IDS)
            )

    return df.withColumn("decoded", when(isnotnull("piece_ids"), decode("piece_ids")))


def encode_and_verify(
    docs: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: Seed = 0
) -> DataFrame:
    """Add ``piece_ids`` as in ``encode_pieces``, and ``lossless``, which is true if the text round-trips or is null.

    Encoding and decoding in a single UDF uses one Python worker per task, whereas chaining the steps uses two.
    """
    _validate_dropout(dropout)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(asdict(vocabulary))

    @arrow_udf("struct<piece_ids: array<int>, lossless: boolean>")
    def round_trip(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        local_vocab = Vocabulary(**broadcast_vocab.value)
        encoder = _Encoder(local_vocab, dropout)
        decoder = _Decoder(local_vocab.surfaces, local_vocab.prefix)
        for texts, keys in batches:
            for chunk in text_slices(texts, _ENCODING_BYTES):
                ids = encoder(texts[chunk], keys[chunk].to_numpy())
                lossless = pc.equal(decoder(ids), texts[chunk]).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, lossless], ["piece_ids", "lossless"]
                )

    encoded = pack_rows(
        docs, {"trip": round_trip.asNondeterministic()("text", _seeded_text_hash(seed))}
    )
    piece_ids = when(isnotnull("row.text"), col("trip.piece_ids"))
    return unpack_rows(
        encoded, {"piece_ids": piece_ids, "lossless": col("trip.lossless")}
    )
