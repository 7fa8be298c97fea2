"""Subword pieces of texts, each with the bytes of the original text that it stands for.

Texts are normalised here, by the longest matching entries of the model's
compiled character map, and every normalised byte remembers where it came
from. The model then only merges pieces; their lengths lead back through that
alignment to spans of the original text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm.textscan import slices
from vireo.sources import table_path

#: Stands for a blank inside pieces.
BLANK = "\u2581".encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a serialised protocol buffer."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            at += size
            yield number, message[at - size : at]


@dataclass
class Normalizer:
    """How a model rewrites text before it looks for pieces."""

    trie: np.ndarray
    replacements: bytes
    prefix: bool
    trim: bool
    mark_blanks: bool

    @classmethod
    def of_model(cls, model: bytes) -> "Normalizer":
        # Field 3 of a model is its normaliser: 2 character map, 3 blank in
        # front, 4 extra blanks removed, 5 blanks marked; 3 to 5 default to yes.
        spec = dict(_fields(dict(_fields(model)).get(3, b"")))
        table = spec.get(2, b"")
        size = int.from_bytes(table[:4], "little")
        trie = np.frombuffer(table[4 : 4 + size], dtype="<u4")
        return cls(trie, table[4 + size :], *(bool(spec.get(i, 1)) for i in (3, 4, 5)))

    def longest_entry(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry of the map that the text has at ``at``."""
        node, found = 0, None
        unit = int(self.trie[0])
        node ^= (unit >> 10) << ((unit & 512) >> 6)
        for i in range(at, len(text)):
            node ^= text[i]
            unit = int(self.trie[node])
            if unit & 0x800000FF != text[i]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                value = int(self.trie[node]) & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[value : self.replacements.index(0, value)]
        return found

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the place in ``text``."""
        if not len(self.trie) and not self.trim:
            return self._same_characters(text)
        out, source = bytearray(), []
        blank = BLANK if self.mark_blanks else b" "
        at, after_blank = 0, self.trim
        while at < len(text):
            found = self.longest_entry(text, at) if len(self.trie) else None
            if found is None:
                size = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
                found = size, text[at : at + size]
            for byte in found[1]:
                if byte == 0x20:
                    if after_blank and self.trim:
                        continue
                    out += blank
                    source += [at] * len(blank)
                else:
                    out.append(byte)
                    source.append(at)
                after_blank = byte == 0x20
            at += found[0]
        end = len(text)
        while self.trim and out.endswith(blank):
            del out[-len(blank) :]
            end = source[-len(blank)]
            del source[-len(blank) :]
        if self.prefix and out:
            out[:0] = blank
            source[:0] = [source[0]] * len(blank)
        return bytes(out), np.array([*source, end], dtype=np.int64)

    def _same_characters(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Only blanks change, so whole texts are rewritten at once."""
        blank = BLANK if self.mark_blanks else b" "
        data = np.frombuffer(text, dtype=np.uint8)
        sizes = np.where(data == 0x20, len(blank), 1)
        front = len(blank) if self.prefix and text else 0
        source = np.concatenate((np.zeros(front, dtype=np.int64), np.repeat(np.arange(len(data)), sizes), [len(data)]))
        return blank[:front] + text.replace(b" ", blank), source


class PieceEncoder:
    """Encodes with a model's pieces and keeps the span of every piece."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.normalize = Normalizer.of_model(model)
        self.whole = SentencePieceProcessor(model_proto=model)
        # The texts that this one gets are normalised already. A field that
        # follows the model overrides its own, here with an empty map and
        # nothing done to blanks.
        self.merge = SentencePieceProcessor(model_proto=model + b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00")
        ids = range(self.whole.get_piece_size())
        if not any(map(self.whole.is_byte, ids)):
            raise ValueError("the model has no byte pieces, so pieces for unknown characters have no length")
        self.sizes = np.array([1 if self.whole.is_byte(i) else len(self.whole.id_to_piece(i).encode()) for i in ids])

    def encode(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, str]]:
        """For each text the ids, where each piece starts and ends in it, and the decoded text."""
        normal = [self.normalize(t) for t in texts]
        found = self.merge.encode([n.decode() for n, _ in normal], num_threads=1)
        for ids, (_, source), decoded in zip(found, normal, self.whole.decode(found, num_threads=1)):
            ids = np.array(ids, dtype=np.int32)
            bounds = source[np.concatenate(([0], np.cumsum(self.sizes[ids])))]
            yield ids, bounds[:-1], bounds[1:], decoded


def model_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """Path of a model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode every text and decode it again.

    Returns per input row ``doc_id``, ``ids``, ``starts`` and ``ends`` (the
    bytes of the text that each piece stands for; a piece for part of a
    character has the span of the whole character where the map changed it)
    and ``decoded``. No begin or end ids are added. A null text is empty and
    has no ids. Other columns are not read.
    """
    with open(model_path or model_file(), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value)
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                data = data.tobytes()
                rows = list(encoder.encode([data[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]))
                bounds = pa.array(np.concatenate(([0], np.cumsum([len(r[0]) for r in rows]))).astype(np.int32))
                lists = [
                    pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([r[i] for r in rows]).astype(np.int32)))
                    for i in range(3)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(rows)), *lists, pa.array([r[3] for r in rows], pa.string())],
                    ["doc_id", "ids", "starts", "ends", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string"
    )


def encoded_documents(spark, data_dir: str) -> DataFrame:
    """Digests of the pieces of every one of the ``documents`` and of their decoded texts."""
    encoded = encode_pieces(spark.read.parquet(table_path(data_dir, "documents")))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
