"""SentencePiece encoding and decoding as weighted finite-state transduction.

A BPE piece model is compiled into three transducers: the normaliser (spaces become
``▁``, one goes in front), the pieces with byte fallback for characters they lack, and
an acceptor over neighbouring pieces whose weight is 0 where the model's merges keep the
two pieces apart and infinite where they would join them otherwise. Composed with a
text, exactly one path has a finite weight, which is the shortest path in the tropical
semiring and the encoding of the library. Texts are cut between neighbours that no piece
holds side by side, such as before a space, and each distinct part of a slice of texts
is composed once.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from .subwords import default_path
from .tables import documents
from .words import slices

SPACE = "▁"
NORMAL, BYTE = 1, 6
#: Texts are encoded in slices of about this many bytes: fewer parts recur than in small ones.
SLICE_BYTES = 2_000_000


class PieceTransducer(dict):
    """Maps a part of a normalised text to the ids on its shortest path."""

    def __init__(self, model: bytes, most_parts: int = 150_000):
        proto = model_pb2.ModelProto()
        proto.ParseFromString(model)
        normaliser = proto.normalizer_spec
        if (proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback
                or normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces):
            raise ValueError("only BPE models with byte fallback and plain normalisation are supported")
        self.spaced = normaliser.add_dummy_prefix
        self.ids = {p.piece: np.int32(i).tobytes() for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.score = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.bytes = [np.int32(i).tobytes() for i, p in enumerate(proto.pieces) if p.type == BYTE]
        texts = [p.piece.encode() if p.type == NORMAL else b"" for p in proto.pieces]
        for value, i in enumerate(i for i, p in enumerate(proto.pieces) if p.type == BYTE):
            texts[i] = bytes([value])
        self.texts = pa.array(texts, pa.large_binary())
        spelled = np.frombuffer(b"\0".join(p.replace(SPACE, " ").encode() for p in self.ids), np.uint8)
        self.joined = np.zeros((256, 256), bool)
        self.joined[spelled[:-1], spelled[1:]] = True
        self.joined[:, 0b10000000:0b11000000] = True  # bytes within a character
        self.arcs = ahocorasick.Automaton()
        for piece in self.ids:
            self.arcs.add_word(piece, (piece, len(piece)))
        self.arcs.make_automaton()
        self.apart: dict[tuple[str, str], bool] = {}
        self.most_parts = most_parts

    def merged(self, text: str) -> list[str]:
        """Join the neighbours whose union is the best piece until none is left."""
        symbols = list(text)
        while True:
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
                        if a + b in self.score), default=None)
            if best is None:
                return symbols
            i = -best[1]
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]

    def weight_is_finite(self, left: str, right: str) -> bool:
        """The acceptor's arc between two neighbouring pieces."""
        key = (left, right)
        if key not in self.apart:
            if len(self.apart) >= 4 * self.most_parts:
                self.apart.clear()
            self.apart[key] = self.merged(left + right) == [p for p in key if p]
        return self.apart[key]

    def shortest_path(self, part: str) -> list[str]:
        """The pieces of ``part``.

        All arcs of the composed graph are visited by their end. The path of finite
        weight to a position is unique, so the first one found is final. A position that
        no piece reaches follows a character for the byte fallback.
        """
        apart = self.apart
        last = [None] * len(part) + [""]  # the start is found at -1
        for at, (piece, length) in self.arcs.iter(part):
            if last[at] is None:
                before = last[at - length]
                if before is None:
                    before = last[at - length] = part[at - length]
                pair = before, piece
                if apart[pair] if pair in apart else self.weight_is_finite(*pair):
                    last[at] = piece
        path, at = [], len(part) - 1
        while at >= 0:
            path.append(last[at] or part[at])
            at -= len(path[-1])
        return path[::-1]

    def __missing__(self, part: str) -> bytes:
        pieces = self.shortest_path(part.replace(" ", SPACE))
        ids = b"".join([self.ids.get(piece) or self.fallback(piece) for piece in pieces])
        if len(part) < 40:
            if len(self) >= self.most_parts:
                self.clear()
            self[part] = ids
        return ids

    def fallback(self, character: str) -> bytes:
        """The ids of the bytes of a character that no piece holds."""
        return b"".join(self.bytes[b] for b in character.encode())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """One list of ids per text of a column without nulls; each distinct part is composed once."""
        texts = pc.replace_substring(texts.cast(pa.large_string()), SPACE, " ")
        if self.spaced:
            texts = pc.if_else(pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " "))
        parts, first = separate_parts(texts, self.joined)
        parts = parts.dictionary_encode()
        ids = id_lists([self[part] for part in parts.dictionary.to_pylist()]).take(parts.indices)
        return pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[first]), ids.values)

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list; spaces come back from their marks, without the one in front."""
        spelled = self.texts.take(lists.flatten())
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_numpy()])
        ends = bounds(spelled)[ends]
        data = memoryview(spelled.buffers()[2] or b"")
        texts = [str(data[a:b], "utf8", "replace").replace(SPACE, " ") for a, b in zip(ends, ends[1:])]
        return pa.array([t[1:] if self.spaced and t.startswith(" ") else t for t in texts], pa.string())


def bounds(values: pa.Array) -> np.ndarray:
    """Byte positions of the values of a large string or binary column, with the end of the last."""
    return np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]


def separate_parts(texts: pa.Array, joined: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All texts cut between bytes that are not ``joined``, and per text the number of its first part.

    The numbers have one more entry at the end; an empty text has no parts.
    """
    if pc.all(pc.equal(texts, "")).as_py():
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64)
    ends = bounds(texts)
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[:ends[-1]]
    cut = np.ones(len(raw), bool)
    cut[1:] = ~joined[raw[:-1], raw[1:]]
    cut[ends[:-1][np.diff(ends) > 0]] = True
    at = np.append(np.flatnonzero(cut), ends[-1])
    parts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), texts.buffers()[2])
    return parts, np.searchsorted(at, ends)


_transducers: dict[int, PieceTransducer] = {}


def transducer(model: bytes) -> PieceTransducer:
    """The compiled transducer of this Python process for a model."""
    key = hash(model)
    if key not in _transducers:
        _transducers[key] = PieceTransducer(model)
    return _transducers[key]


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """One list of ids per text."""
    ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def encode_pieces(text: Column, model: bytes) -> Column:
    """``ids array<int>, round_trip boolean`` of each text; a missing or empty text has no ids.

    ``round_trip`` tells whether the ids decode to the same text, where a literal space
    mark counts as a space.
    """
    result = pa.struct({"ids": pa.list_(pa.int32()), "round_trip": pa.bool_()})

    def encode(texts: pa.Array) -> pa.Array:
        run = transducer(model)
        encoded = []
        for part in slices(pa.record_batch({"text": pc.fill_null(texts, "")}), size=SLICE_BYTES):
            ids = run.encode(part["text"])
            same = pc.equal(run.decode(ids), pc.replace_substring(part["text"], SPACE, " "))
            encoded.append(pa.StructArray.from_arrays([ids, same], fields=list(result)))
        return pa.concat_arrays(encoded) if encoded else pa.array([], result)
    # Deterministic functions are repeated inside each expression that uses their result.
    return F.arrow_udf(encode, "struct<ids: array<int>, round_trip: boolean>").asNondeterministic()(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of each array of piece ids; missing ids give the empty text."""
    def decode(lists: pa.Array) -> pa.Array:
        return transducer(model).decode(lists)
    return F.arrow_udf(decode, "string")(ids)


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, ids, n_ids, round_trip`` for all documents.

    Repeated rows and missing document ids stay as they are.
    """
    with open(default_path("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = documents(spark, folder)
    return (docs.select("doc_id", encode_pieces(docs["text"], model).alias("encoded"))
            .select("doc_id", "encoded.ids", F.size("encoded.ids").alias("n_ids"), "encoded.round_trip"))
