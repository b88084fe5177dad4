"""Byte-pair encoding and decoding of whole columns.

Texts of a corpus repeat their words.  An Arrow batch of texts is therefore cut at
plain spaces and line ends into pieces, each distinct piece is encoded once by the
``tokenizers`` library's model, and the pieces' ids are put together again by index.
Cuts lie only where the split pattern of the tokenizer has a boundary as well, so the
ids are those of the whole text.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import os
import unicodedata
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, models

from vitrina.llm.common import slices, text_column

BYTE_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Pieces and words that a worker keeps between batches, and their most characters: text without spaces has long ones.
# Full tables are emptied, so with fewer entries than a corpus has common words these are encoded again and again.
KEPT_PIECES = 400_000
KEPT_LENGTH = 32


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    """
    own = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    spare = iter(range(256, 512))
    return [chr(b) if own[b] else chr(next(spare)) for b in range(256)]


BYTE_CHARACTERS = byte_characters()
_TO_CHARACTERS = dict(enumerate(BYTE_CHARACTERS))


def as_characters(raw: bytes) -> str:
    return raw.decode("latin-1").translate(_TO_CHARACTERS)


def read_ranks(raw: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: lines of a base64 token and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, raw.splitlines()) if token}


def model_from_ranks(ranks: dict[bytes, int]) -> models.BPE:
    """A model that merges any two neighbours whose bytes together are a token, lowest id first."""
    merges = []
    for token, _ in sorted(ranks.items(), key=lambda x: x[1]):
        halves = [(token[:i], token[i:]) for i in range(1, len(token))]
        merges += sorted((x for x in halves if x[0] in ranks and x[1] in ranks),
                         key=lambda x: (ranks[x[0]], ranks[x[1]]))
    return models.BPE(vocab={as_characters(t): r for t, r in ranks.items()},
                      merges=[(as_characters(a), as_characters(b)) for a, b in merges])


def cut_points(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where pieces start: at each text, and at a lone space or line end between two words.

    The neighbours must be ASCII or two-byte characters from U+00C0 on, as other
    characters may be white space too.
    """
    at = np.flatnonzero((data == 32) | (data == 10))
    at = at[(at > 0) & (at < len(data) - 1)]
    before, after = data[at - 1], data[at + 1]
    plain = (before > 32) & (before < 127)
    letter = (before >= 128) & (data[np.maximum(at - 2, 0)] >= 0xC3) & (data[np.maximum(at - 2, 0)] <= 0xDF)
    follows = ((after > 32) & (after < 127)) | ((after >= 0xC3) & (after <= 0xDF))
    cut = np.zeros(len(data), bool)
    cut[at[(plain | letter) & follows]] = True
    cut[starts[starts < len(data)]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts through the distinct pieces they consist of."""

    def __init__(self, model, pattern: str, folds: bool):
        """``folds``: letters are composed and lower-cased, white space is dropped."""
        self.model, self.pattern, self.folds = model, regex.compile(pattern), folds
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def split(self, piece: str) -> list[str]:
        if self.folds:
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower().strip(" \n")
        elif piece[:1] == "\n" and piece[1:].isalpha():
            return ["\n", piece[1:]]
        bare = piece[1:] if piece[:1] == " " else piece
        if bare.isalpha():
            return [piece]
        if bare[:-1].isalpha() and bare[-1] in ".,!":
            return [piece[:-1], piece[-1]]
        return self.pattern.findall(piece)

    def piece_ids(self, piece: str) -> tuple[int, ...]:
        """Tuples of numbers, as the garbage collector does not follow those."""
        found: tuple[int, ...] = ()
        for word in self.split(piece):
            ids = self.words.get(word)
            if ids is None:
                ids = tuple([x.id for x in self.model.tokenize(as_characters(word.encode()))])
                if len(word) <= KEPT_LENGTH:
                    self.words[word] = ids
            found += ids
        return found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        offsets, first = offsets - offsets[0], offsets[0]
        if not offsets[-1]:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[first:first + offsets[-1]]
        cuts = cut_points(data, offsets[:-1])
        pieces = pa.LargeStringArray.from_buffers(
            len(cuts), pa.py_buffer(np.append(cuts, len(data)).astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
        if len(self.pieces) > KEPT_PIECES:
            self.pieces.clear()
        if len(self.words) > KEPT_PIECES:
            self.words.clear()
        known, each = self.pieces, []
        for piece in pieces.dictionary.to_numpy(zero_copy_only=False).tolist():
            ids = known.get(piece)
            if ids is None:
                ids = self.piece_ids(piece)
                if len(piece) <= KEPT_LENGTH:
                    known[piece] = ids
            each.append(ids)
        sizes = np.fromiter(map(len, each), np.int64, len(each))
        flat = np.fromiter(chain.from_iterable(each), np.int32, int(sizes.sum()))
        index = pieces.indices.to_numpy()
        ends = np.cumsum(sizes[index])
        # Piece i takes flat[begin[i]:begin[i] + size[i]]; the jumps between pieces are undone by a shift.
        shift = (np.cumsum(sizes) - sizes)[index] - (ends - sizes[index])
        ids = flat[np.repeat(shift, sizes[index]) + np.arange(ends[-1])]
        last = np.searchsorted(cuts, offsets[1:], "left")  # pieces before each text's end
        return ids, np.append(0, ends)[last]

    def rest(self) -> None:
        """Give back the memory of the tables: a Python worker outlives its task, beside work that needs it."""
        self.pieces, self.words = {}, {}
        gc.collect()  # also drops the spare objects that keep Python from returning memory
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=4)
def _encoder(kind: str, digest: str, raw: bytes) -> PieceEncoder:
    if kind == "ranks":
        return PieceEncoder(model_from_ranks(read_ranks(raw)), BYTE_PATTERN, folds=False)
    return PieceEncoder(Tokenizer.from_str(raw.decode()).model, WORD_PATTERN, folds=True)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Encoding:
    """A tokenizer that tasks can load: its file travels as a broadcast of a few MB."""

    def __init__(self, kind: str, raw: Broadcast):
        self.kind, self.raw = kind, raw

    @contextmanager
    def encoder(self) -> Iterator[PieceEncoder]:
        """The worker's encoder, for one task."""
        raw = self.raw.value
        found = _encoder(self.kind, hashlib.md5(raw).hexdigest(), raw)
        try:
            yield found
        finally:
            found.rest()


def encoded_batches(batches: Iterator[pa.RecordBatch], encoding: Encoding) -> Iterator[pa.RecordBatch]:
    """Batches of key and text as key, ids and ends."""
    lengths = token_lengths(encoding.raw.value)
    with encoding.encoder() as encoder:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                ids, ends = encoder(part.column("text"))
                bounds = np.append(0, ends)
                total = np.append(0, np.cumsum(lengths[ids], dtype=np.int64))
                at = (total[1:] - np.repeat(total[bounds[:-1]], np.diff(bounds))).astype(np.int32)
                offsets = pa.array(bounds, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.ListArray.from_arrays(offsets, pa.array(ids)),
                     pa.ListArray.from_arrays(offsets, pa.array(at))], ["key", "ids", "ends"])


def decoded_texts(ids: pa.ListArray, raw: bytes) -> pa.Array:
    """The bytes that each list of ids stands for."""
    token = _token_bytes(raw).__getitem__
    return pa.array([b"".join(map(token, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in ids], pa.binary())


def keyed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(docs[key].alias("key"), text_column(docs, text).alias("text"))


def encode_texts(docs: DataFrame, raw: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of each whole text under a byte-level rank file.

    Returns key, ids (array of int), ends (byte offset at which each token ends).  A
    null or empty text has no ids.  Rows with equal keys are encoded one by one.
    """
    encoding = Encoding("ranks", docs.sparkSession.sparkContext.broadcast(raw))
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("ends", T.ArrayType(T.IntegerType()))])
    return keyed_texts(docs, key, text).mapInArrow(
        lambda batches: encoded_batches(batches, encoding), schema).withColumnRenamed("key", key)


def round_trip(docs: DataFrame, raw: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each whole text encoded and decoded again: key, ids (array of int), decoded (bytes).

    The results are those of ``encode_texts`` and ``decode_ids``, but one Python worker
    does both, so a task holds one set of tables and the ids are moved once.
    """
    encoding = Encoding("ranks", docs.sparkSession.sparkContext.broadcast(raw))

    def there_and_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in encoded_batches(batches, encoding):
            ids = part.column("ids")
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), ids, decoded_texts(ids, encoding.raw.value)], ["key", "ids", "decoded"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.BinaryType())])
    return keyed_texts(docs, key, text).mapInArrow(there_and_back, schema).withColumnRenamed("key", key)


@lru_cache(maxsize=2)
def _token_bytes(raw: bytes) -> list[bytes]:
    ranks = read_ranks(raw)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


@lru_cache(maxsize=2)
def token_lengths(raw: bytes) -> np.ndarray:
    return np.array([len(x) for x in _token_bytes(raw)], np.int32)


def decode_ids(encoded: DataFrame, raw: bytes, ids: str = "ids") -> DataFrame:
    """``encoded`` with the column ``ids`` replaced by ``decoded``, the bytes the ids stand for.

    Bytes are joined before anything is read as a character, so a character that is
    split over several tokens comes back whole.  No or null ids give empty bytes.
    """
    file = encoded.sparkSession.sparkContext.broadcast(raw)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(ids)
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                arrays = [decoded_texts(c, file.value) if i == at else c for i, c in enumerate(part.columns)]
                yield pa.RecordBatch.from_arrays(arrays, ["decoded" if n == ids else n for n in part.schema.names])

    fields = [T.StructField("decoded", T.BinaryType()) if f.name == ids else f for f in encoded.schema]
    return encoded.mapInArrow(decode, T.StructType(fields))


def token_pieces(docs: DataFrame, raw: bytes, capacity: int = 2048, end_id: int = 0,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's word-level ids and a closing ``end_id``, cut into pieces of ``capacity`` tokens.

    Returns key, piece (from 0), start (ids before it), length, ids (little-endian
    unsigned 32-bit numbers).  Only documents longer than ``capacity`` have several
    pieces; a null or empty text is the closing id alone.
    """
    encoding = Encoding("tokenizer", docs.sparkSession.sparkContext.broadcast(raw))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoding.encoder() as encoder:
            for batch in batches:
                for part in slices(batch, "text", 4 << 20):
                    ids, ends = encoder(part.column("text"))
                    ids = np.insert(ids, ends, end_id).astype("<u4")
                    ends = ends + np.arange(1, len(ends) + 1)
                    sizes = np.diff(ends, prepend=0)
                    count = -(-sizes // capacity)
                    row = np.repeat(np.arange(len(sizes)), count)
                    piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                    start = piece * capacity
                    length = np.minimum(sizes[row] - start, capacity)
                    offsets = np.append(0, np.cumsum(length)) * 4
                    yield pa.RecordBatch.from_arrays(
                        [part.column("key").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                         pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int32)),
                                                                             pa.py_buffer(ids)])],
                        ["key", "piece", "start", "length", "ids"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    rows = docs.select(docs[key].alias("key"), text_column(docs, text).alias("text"))
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)
