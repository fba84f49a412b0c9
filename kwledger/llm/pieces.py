"""SentencePiece encoding with every piece traced back to the original bytes.

The text is normalised by the model's own compiled character map, taking the
longest matching prefix at each position, and each step records how many
original bytes became how many normalised bytes. The model's user-defined symbols
stay as they are. The pieces tile the normalised text, so their ends project
through that record to byte spans of the original, which cover all of it.

A null text is treated as empty. Empty texts encode to the end id alone.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwledger.session import ship_package

SPACE_MARK = "▁".encode()
ENCODED_ROWS = 64


class CharacterMap:
    """The model's normalisation rules: a double-array trie of prefixes and their replacements."""

    def __init__(self, blob: bytes):
        (trie_bytes,) = struct.unpack_from("<I", blob)
        self.units = np.frombuffer(blob, "<u4", trie_bytes // 4, 4).tolist()
        self.replacements = blob[4 + trie_bytes :]

    def longest_prefix(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest rule that matches at `start`."""
        units, best = self.units, None
        node = self._children(0, units[0])
        for at in range(start, len(data)):
            byte = data[at]
            node ^= byte
            unit = units[node]
            if unit & 0x800000FF != byte:
                break
            node = self._children(node, unit)
            if unit >> 8 & 1:
                best = at + 1 - start, units[node] & 0x7FFFFFFF
        if best is None:
            return None
        length, at = best
        return length, self.replacements[at : self.replacements.index(b"\0", at)]

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << (unit >> 6 & 8))


class PieceEncoder:
    """Encodes texts with a SentencePiece model and aligns the pieces to the source."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.processor = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.spec = proto.normalizer_spec
        self.space_last = proto.trainer_spec.treat_whitespace_as_suffix
        self.space = SPACE_MARK if self.spec.escape_whitespaces else b" "
        self.rules = CharacterMap(self.spec.precompiled_charsmap) if self.spec.precompiled_charsmap else None
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        symbols = sorted((p.piece.encode() for p in proto.pieces if p.type == kind.USER_DEFINED), key=len, reverse=True)
        self.symbols = re.compile(b"|".join(map(re.escape, symbols))) if symbols else None
        no_text = {kind.CONTROL: 0, kind.BYTE: 1}
        self.lengths = np.array([no_text.get(p.type, len(p.piece.encode())) for p in proto.pieces])
        self.made = np.ones(256, np.uint8)  # normalised bytes for each byte, if there are no rules
        self.made[32] = len(self.space)
        self.names = list(map(str, range(len(proto.pieces))))

    def encode(self, text: str) -> list[int]:
        return self.processor.encode(text, add_eos=True)

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)

    def alignment(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Running ends of each normalisation step, in normalised and in original bytes."""
        data = text.encode()
        if self.rules is None and not self.spec.remove_extra_whitespaces:
            made, used = self.made[np.frombuffer(data, np.uint8)], np.ones(len(data), np.uint8)
        else:
            made, used = self._steps(data)
        if self.spec.add_dummy_prefix and (made.any() or len(made) and not self.spec.remove_extra_whitespaces):
            mark = np.array([[len(self.space)], [0]], made.dtype)
            pair = ((made, mark[0]), (used, mark[1])) if self.space_last else ((mark[0], made), (mark[1], used))
            made, used = (np.concatenate(p) for p in pair)
        return np.cumsum(made, dtype=np.int64), np.cumsum(used, dtype=np.int64)

    def _normalised(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Length of the next step and what becomes of it."""
        symbol = self.symbols.match(data, at) if self.symbols else None
        if symbol:
            return len(symbol[0]), symbol[0]
        rule = self.rules.longest_prefix(data, at) if self.rules else None
        if rule:
            return rule
        first = data[at]
        length = 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)
        return length, data[at : at + length]

    def _steps(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        made, used, at = [], [], 0
        squeeze = self.spec.remove_extra_whitespaces
        after_space = squeeze
        while at < len(data):
            length, new = self._normalised(data, at)
            if after_space:
                new = new.lstrip(b" ")
            if new:
                after_space = squeeze and new.endswith(b" ")
            made.append(new.replace(b" ", self.space))
            used.append(length)
            at += length
        last = len(made) - 1 if squeeze else -1
        while last >= 0 and (not made[last] or made[last].endswith(self.space)):
            # The white space that ends the text is dropped.
            if made[last]:
                made[last] = made[last][: -len(self.space)]
            else:
                last -= 1
        return np.array([len(m) for m in made], np.int64), np.array(used, np.int64)

    def spans(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of each piece in the bytes of `text`; the end id is empty.

        The mark put before the text has no source, so its piece begins at 0. A
        piece that ends inside one normalisation step takes the whole step. What
        normalisation drops belongs to the piece before it, at the text's start to
        the first piece, and to the end id if nothing is left.
        """
        lengths = self.lengths[np.array(ids)]
        if self.processor.unk_id() in ids:
            pieces = self.processor.encode(text, out_type=str)
            lengths = np.array([*map(len, map(str.encode, pieces)), 0])
            known = np.array(ids) != self.processor.unk_id()
            lengths[known] = self.lengths[np.array(ids)[known]]
        made, used = self.alignment(text)
        ends = np.cumsum(lengths)
        made, used = np.append(0, made), np.append(0, used)
        at = np.searchsorted(made, ends, "right") - 1  # the last step that ends no later than the piece
        stop = used[np.minimum(at + (made[at] < ends), len(used) - 1)]
        start = np.append(0, used[at[:-1]])
        return np.minimum(start, stop), stop


_ENCODERS: dict[bytes, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for each model in a Python worker."""
    key = hashlib.sha256(model).digest()
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(model)
    return _ENCODERS[key]


def _encode_batches(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    """Encodings of batches of doc_id and text, in smaller batches: they take several times the texts' memory."""
    encoder, numbers = _encoder(model), pa.list_(pa.int32())
    for batch in batches:
        for at in range(0, batch.num_rows, ENCODED_ROWS):
            part, rows, decoded = batch.slice(at, ENCODED_ROWS), [], []
            for text in part.column(1).to_pylist():
                ids = encoder.encode(text or "")
                rows.append([x.astype(np.int32) for x in (np.array(ids), *encoder.spans(text or "", ids))])
                decoded.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            columns = [pa.array(list(c), numbers) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *columns, pa.array(decoded, pa.string())], ["doc_id", "ids", "begins", "ends", "decoded_sha256"]
            )


def digest_pieces(text: Column, model: bytes) -> Column:
    """Struct column of the encoding's token count and digests.

    `aligned` says that the pieces' spans cover the text from its first byte to
    its last without a gap.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, aligned boolean")
    def digest(texts: pd.Series) -> pd.DataFrame:
        encoder, rows = _encoder(model), []
        for value in texts:
            value = value or ""
            ids = encoder.encode(value)
            begins, ends = encoder.spans(value, ids)
            whole = ends[-1] == len(value.encode()) and bool((begins[1:] <= ends[:-1]).all())
            joined, decoded = " ".join(map(encoder.names.__getitem__, ids)), encoder.decode(ids)
            rows.append((len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (joined, decoded)), whole))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "aligned"])

    return digest(text)


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id with the token count and digests of each document's encoding."""
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as f:
        model = f.read()
    return docs.select("doc_id", digest_pieces(F.col("text"), model).alias("e")).select("doc_id", "e.*")


def encoded_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id with `ids`, and `begins` and `ends` in bytes, of each document's pieces.

    `decoded_sha256` is the digest of the text that the ids decode to.
    """
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as f:
        model = f.read()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encode_batches(batches, model),
        f"doc_id {id_type}, ids array<int>, begins array<int>, ends array<int>, decoded_sha256 string",
    )
