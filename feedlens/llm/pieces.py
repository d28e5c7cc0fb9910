"""SentencePiece ids with the source bytes of every piece.

The text is normalised by the longest matching prefixes of the model's
compiled character map, keeping for each normalised byte the source byte it
comes from.  Piece lengths then project onto source spans.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from feedlens.llm.frames import text_of, with_workers

CACHED_RUNS = 400_000
TEXTS_AT_ONCE = 500
_MARK = "▁"
_RUNS = re.compile(f"{_MARK}+[^{_MARK}]*|[^{_MARK}]+")


class CharacterMap:
    """A compiled map from source prefixes to replacements: a double-array trie and a pool of texts."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.pool = compiled[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``source`` from ``at``."""
        units, found = self.units, None

        def offset(unit: int) -> int:
            return (unit >> 10) << ((unit & 0x200) >> 6)

        node = offset(units[0]) if units else 0
        for i in range(at, len(source) if units else at):
            node ^= source[i]
            unit = units[node]
            if unit & 0x800000FF != source[i]:
                break
            node ^= offset(unit)
            if unit & 0x100:
                start = units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.pool[start:self.pool.index(b"\0", start)]
        return found


class OffsetEncoder:
    """Encodes texts as the library does and gives each piece's span in the source's UTF-8 bytes."""

    def __init__(self, proto: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        spec = sentencepiece_model_pb2.ModelProto.FromString(proto)
        self.rules = spec.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        names = [p.piece for p in spec.pieces]
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in spec.pieces])
        # If no piece goes on past the start of a word, words can be encoded one by one and kept.
        self.by_run = (spec.trainer_spec.model_type == 2 and spec.trainer_spec.byte_fallback and not self.map.units
                       and self.rules.add_dummy_prefix and not self.rules.remove_extra_whitespaces
                       and self.rules.escape_whitespaces and not spec.trainer_spec.treat_whitespace_as_suffix
                       and not any(p.type == p.USER_DEFINED for p in spec.pieces)
                       and all(_MARK not in n.lstrip(_MARK) for n in names))
        # A single mark on its own is what the library makes of no text at all, so its id is looked up.
        self.lone = array("i", [self.model.piece_to_id(_MARK)]).tobytes()
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source byte where it starts."""
        source = text.encode()
        if self.map.units:
            out, begins, at = [], [], 0
            while at < len(source):
                step, new = self.map.longest(source, at) or (0, b"")
                if not step:
                    step = 1 + sum(source[at] >= x for x in (0xC0, 0xE0, 0xF0))
                    new = source[at:at + step]
                out.append(new)
                begins += [at] * len(new)
                at += step
            done, begin = b"".join(out), np.array([*begins, len(source)])
        else:
            done, begin = source, np.arange(len(source) + 1)
        plain = np.frombuffer(done, np.uint8)
        blank = plain == 32
        keep = np.ones(len(plain), bool)
        if self.rules.remove_extra_whitespaces and len(plain):
            keep = ~(blank & np.concatenate([[True], blank[:-1]]))
            if keep.any():
                last = int(np.flatnonzero(keep)[-1])
                keep[last] &= not blank[last]
        end = int(begin[np.flatnonzero(keep)[-1] + 1]) if keep.any() else 0
        if self.rules.remove_extra_whitespaces:
            done = plain[keep].tobytes()
        if not done:
            return b"", np.array([end])
        begin = begin[:-1][keep]
        first = self.rules.add_dummy_prefix
        if self.rules.escape_whitespaces:
            begin = np.repeat(begin, np.where(blank[keep], 3, 1))
            done = done.replace(b" ", _MARK.encode())
        mark = _MARK.encode() if self.rules.escape_whitespaces else b" "
        return mark * first + done, np.concatenate([np.repeat(begin[:1], len(mark) * first), begin, [end]])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, equal to the library's."""
        if not self.by_run:
            return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]
        runs = [_RUNS.findall(_MARK + t.replace(" ", _MARK)) if t else [] for t in texts]
        new = list({r for some in runs for r in some} - self.known.keys())
        if len(self.known) + len(new) > CACHED_RUNS:
            self.known, new = {}, list({r for some in runs for r in some})
        # The library puts the first mark of a run there by itself.  Ids are kept as bytes, which join fastest.
        ids = self.model.encode([r[1:] for r in new], num_threads=1)
        self.known.update((r, array("i", i).tobytes()) for r, i in zip(new, ids, strict=True))
        self.known[_MARK] = self.lone
        return [np.frombuffer(b"".join(map(self.known.__getitem__, some)), np.int32) for some in runs]

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every piece in the source's UTF-8 bytes."""
        normal, begin = self.normalise(text)
        lengths = self.lengths[ids]
        if lengths.sum() != len(normal):
            # Unknown pieces have no length of their own; the library tells their wording.
            lengths = np.array([1 if self.model.is_byte(int(i)) else len(p.encode()) for i, p in zip(
                ids, self.model.encode(text, out_type=str), strict=True)], np.int64)
        ends = np.cumsum(lengths)
        return begin[ends - lengths], begin[ends]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, starts, ends, decoded) for every row; starts and ends are source bytes, the end exclusive.

    Null texts count as empty, and empty texts have no pieces.  Repeated rows
    come back as often as they are given; other columns are ignored.
    """
    with open(model_path, "rb") as f:
        proto = f.read()
    rows = with_workers(docs).select("doc_id", text_of().alias("text"))
    schema = T.StructType([rows.schema["doc_id"], *[T.StructField(n, T.ArrayType(T.IntegerType())) for n in (
        "ids", "starts", "ends")], T.StructField("decoded", T.StringType())])

    def listed(parts: list[np.ndarray]) -> pa.ListArray:
        offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(parts).astype(np.int32, copy=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = OffsetEncoder(proto)
        for batch in batches:
            # Pieces take several times the room of the text, so they leave in small batches.
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                texts = some.column(1).to_pylist()
                ids = encoder.encode(texts)
                spans = [encoder.spans(t, i) for t, i in zip(texts, ids, strict=True)]
                decoded = encoder.model.decode([i.tolist() for i in ids], num_threads=1)
                yield pa.RecordBatch.from_arrays([
                    some.column(0), listed(ids), listed([s for s, _ in spans]), listed([e for _, e in spans]),
                    pa.array(decoded, pa.string())], names=schema.names)

    return rows.mapInArrow(run, schema)
