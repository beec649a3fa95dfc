"""SentencePiece encoding that keeps, for every piece, its byte span in the original text.

The text is normalised here, by the longest matching prefix of the model's
compiled character map, and every normalised byte remembers the source byte it
came from.  The model then splits the normalised text into pieces, and each
piece is projected back to the source bytes it stands for.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
_BPE, _USER_DEFINED, _BYTE = 2, 4, 6


class CharacterMap:
    """The replacement rules of a compiled character map.

    The map is a double-array trie over the UTF-8 bytes of the source strings,
    followed by the NUL-terminated replacements that its leaves point to.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self._texts = compiled[4 + size:]
        self._first = {byte for byte in range(256) if self._units and self._step(self._root(), byte) is not None}

    def __bool__(self) -> bool:
        return bool(self._units)

    def _root(self) -> int:
        return self._jump(0, self._units[0])

    @staticmethod
    def _jump(at: int, unit: int) -> int:
        return at ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def _step(self, at: int, byte: int) -> tuple[int, int | None] | None:
        """The node below ``at`` for a byte, with the leaf value it holds."""
        child = at ^ byte
        if child >= len(self._units) or self._units[child] & 0x800000FF != byte:
            return None
        unit = self._units[child]
        below = self._jump(child, unit)
        return below, self._units[below] & 0x7FFFFFFF if unit & 0x100 else None

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """End and replacement of the longest source string that begins at ``start``."""
        if data[start] not in self._first:
            return None
        at, found = self._root(), None
        for position in range(start, len(data)):
            step = self._step(at, data[position])
            if step is None:
                break
            at, leaf = step
            if leaf is not None:
                found = position + 1, self._texts[leaf:self._texts.index(b"\0", leaf)]
        return found


class SpanEncoder:
    """Encodes texts with one SentencePiece BPE model, given as the bytes of its file.

    Ids equal those of the library's own ``encode`` without begin and end ids.
    Models of another type, with user-defined pieces, or with spaces at the end
    of pieces are refused with ValueError.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        pieces = [(piece.piece, piece.type) for piece in proto.pieces]
        if (proto.trainer_spec.model_type != _BPE or proto.trainer_spec.treat_whitespace_as_suffix
                or any(kind == _USER_DEFINED for _, kind in pieces)):
            raise ValueError("only BPE models with leading spaces and no user-defined pieces are supported")
        rules = proto.normalizer_spec
        self._map = CharacterMap(rules.precompiled_charsmap)
        self._prefix, self._squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self._space = SPACE if rules.escape_whitespaces else " "
        self.decode = SentencePieceProcessor(model_proto=model).decode

        rules.precompiled_charsmap, rules.name = b"", "identity"
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self._split = SentencePieceProcessor(model_proto=proto.SerializeToString()).encode
        self._decimals = [str(i) for i in range(len(pieces))]
        self._sizes = np.array([1 if kind == _BYTE else len(text.encode()) for text, kind in pieces], np.int64)
        self._unknown = next((i for i, (_, kind) in enumerate(pieces) if kind == 2), -1)
        self._bytes_known = any(kind == _BYTE for _, kind in pieces)

    def normalise(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text; offsets in its bytes; the source byte at each of these offsets."""
        data = text.encode()
        if self._map or self._squeeze:
            return self._rewrite(data)
        widths = np.where(np.frombuffer(data, np.uint8) == 32, len(self._space.encode()), 1)
        lead = self._space if self._prefix and data else ""
        targets = np.concatenate([[0], np.cumsum(widths)]) + len(lead.encode())
        return lead + text.replace(" ", self._space), targets, np.arange(len(data) + 1)

    def _rewrite(self, data: bytes) -> tuple[str, np.ndarray, np.ndarray]:
        """Apply the character map and the space rules, noting where each copied or replaced unit began."""
        units: list[tuple[bytes, int]] = []
        at = 0
        while at < len(data):
            found = self._map.longest(data, at) if self._map else None
            if found:
                end, new = found
                units += [(char.encode(), at) for char in new.decode()]
            else:
                end = at + 1
                while end < len(data) and data[end] & 0xC0 == 0x80:
                    end += 1
                units.append((data[at:end], at))
            at = end
        stop, space = len(data), self._space.encode()
        if self._squeeze:
            units = [unit for i, unit in enumerate(units)
                     if unit[0] != b" " or i and units[i - 1][0] != b" "]
            while units and units[-1][0] in (b" ", space):
                stop = units.pop()[1]
        if self._prefix and units:
            units.insert(0, (b" ", units[0][1]))
        out = [space if unit == b" " else unit for unit, _ in units]
        sizes = np.fromiter(map(len, out), np.int64, len(out))
        sources = np.array([source for _, source in units] + [stop], np.int64)
        return b"".join(out).decode(), np.concatenate([[0], np.cumsum(sizes)]), sources

    def decimals(self, ids: list[int]) -> str:
        """Decimal ids joined by commas."""
        return ",".join(map(self._decimals.__getitem__, ids))

    def encode(self, text: str) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Ids of a text, and the first and end byte of each piece in it.

        A piece that only marks the start of the text is empty; one that splits a
        replaced character has that character's start.
        """
        normalised, targets, sources = self.normalise(text)
        ids = self._split(normalised)
        if not self._bytes_known and self._unknown in ids:
            sizes = np.array([len(piece.surface.encode()) for piece in
                              self._split(normalised, out_type="immutable_proto").pieces], np.int64)
        else:
            sizes = self._sizes[np.array(ids, np.int32)]
        at = np.maximum(np.searchsorted(targets, np.concatenate([[0], np.cumsum(sizes)]), side="right") - 1, 0)
        bounds = sources[at]
        return ids, bounds[:-1], bounds[1:]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> SpanEncoder:
    return SpanEncoder(model)


def encode_spans(text: Column, model: bytes) -> Column:
    """Struct of ``ids``, ``begins`` and ``ends`` (bytes of the text) for every text.

    Null and empty texts have empty arrays.
    """
    @F.arrow_udf("struct<ids:array<int>,begins:array<int>,ends:array<int>>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        rows = [encoder.encode(value.as_py() or "") for value in texts]
        columns = [pa.array([row[k] for row in rows], pa.list_(pa.int32())) for k in range(3)]
        return pa.StructArray.from_arrays(columns, ["ids", "begins", "ends"])

    return encode(text)


def decode_ids(ids: Column, model: bytes) -> Column:
    """The text that an array of ids stands for; empty for null and empty arrays."""
    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        return pa.array([encoder.decode(value.as_py() or []) or "" for value in arrays], pa.string())

    return decode(ids)


def encoding_digest(text: Column, model: bytes) -> Column:
    """What a round trip through ids gives, small enough to compare whole corpora.

    Struct of ``n_tokens``; ``ids_sha256``, of the decimal ids joined by commas;
    ``decoded_sha256``, of the text decoded from the ids; and ``spanned_bytes``, how
    many bytes of the text the pieces cover.  Null texts count as empty.
    """
    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string,spanned_bytes:bigint>")
    def digest(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        rows = []
        for value in texts:
            ids, begins, ends = encoder.encode(value.as_py() or "")
            decoded = encoder.decode(ids) if ids else ""
            rows.append((len(ids), hashlib.sha256(encoder.decimals(ids).encode()).hexdigest(),
                         hashlib.sha256(decoded.encode()).hexdigest(), int((ends - begins).sum())))
        n_tokens, ids_hash, decoded_hash, covered = zip(*rows) if rows else ((),) * 4
        return pa.StructArray.from_arrays(
            [pa.array(n_tokens, pa.int64()), pa.array(ids_hash, pa.string()),
             pa.array(decoded_hash, pa.string()), pa.array(covered, pa.int64())],
            ["n_tokens", "ids_sha256", "decoded_sha256", "spanned_bytes"])

    return digest(text)
