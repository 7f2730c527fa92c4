"""Token ids of whole documents, stored as compressed byte planes.

Documents are sorted by id, encoded and written in segments of whole documents. A segment holds
its ids as little-endian 32-bit integers, cut into blocks of a fixed number of ids. In each block
the ids are transposed: plane k holds byte k of every id, so the rarely used high bytes become long
runs that zstandard stores in a few bytes. Layout of a segment::

    magic "BPL1", ids per block, number of ids, number of blocks      4 + 3 x uint32
    chunk index: end offset of each of the 4 planes of each block     blocks x 4 x uint32
    the planes

Segments are rows of a Parquet table, with the ids and lengths of their documents beside them,
so any store that Spark can write keeps them and a lost task is simply written again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekit.llm import words
from candlekit.llm.storage import stored

MAGIC = b"BPL1"
PLANES = 4
BLOCK_IDS = 1 << 15
#: A segment is closed when it holds this many ids; a longer document makes one of its own.
SEGMENT_IDS = 1 << 20
#: Texts are encoded in groups of about this many bytes, and distinct pieces in strings of so many.
GROUP_BYTES = 6 << 20
JOINED_BYTES = 4000
#: Pieces whose ids a worker keeps for later texts, about 25 bytes each.
KNOWN_PIECES = 1_000_000
END_ID = 0


def pack(ids: np.ndarray) -> bytes:
    """One segment from unsigned 32-bit ids."""
    ids = np.ascontiguousarray(ids, "<u4")
    squeeze, planes, ends = zstandard.ZstdCompressor(level=1), [], []
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start:start + BLOCK_IDS]
        for plane in np.ascontiguousarray(block.view(np.uint8).reshape(-1, PLANES).T):
            planes.append(squeeze.compress(plane))
            ends.append(len(planes[-1]))
    head = np.array([BLOCK_IDS, len(ids), -(-len(ids) // BLOCK_IDS)], "<u4")
    return b"".join([MAGIC, head.tobytes(), np.cumsum(ends, dtype="<u4").tobytes(), *planes])


def unpack(segment: bytes) -> np.ndarray:
    """The ids of a segment; raises ValueError if it is not one."""
    if segment[:4] != MAGIC:
        raise ValueError("not a bit-plane segment")
    size, total, blocks = np.frombuffer(segment, "<u4", 3, 4).tolist()
    ends = np.frombuffer(segment, "<u4", blocks * PLANES, 16).astype(np.int64) + 16 + 4 * blocks * PLANES
    starts = np.concatenate([[16 + 4 * blocks * PLANES], ends[:-1]]) if blocks else ends
    restore, out = zstandard.ZstdDecompressor(), np.empty(total, "<u4")
    for b in range(blocks):
        n = min(size, total - b * size)
        planes = [np.frombuffer(restore.decompress(segment[s:e]), np.uint8)
                  for s, e in zip(starts[b * PLANES:(b + 1) * PLANES], ends[b * PLANES:(b + 1) * PLANES])]
        out[b * size:b * size + n] = np.stack(planes, axis=1).reshape(n, PLANES).view("<u4")[:, 0]
    return out


class Encoder:
    """Encodes whole texts with a byte-level BPE file, each distinct piece once.

    A single space between two other characters always begins a new token (words carry the space
    in front of them), so texts are cut there. The ids of pieces are kept by 64-bit hash for the
    next texts. Texts with other white space beside a space are encoded as they are.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        # a byte-level vocabulary writes each byte of a token as one character
        self.width = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)], np.int64)
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u2" if size <= 1 << 16 else "<u4")
        self.start, self.end = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, each with a space before it, and where each piece's ids begin."""
        ends = np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        if not len(ends):
            return np.zeros(0, "<u4"), np.zeros(1, np.int64)
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1], JOINED_BYTES)))
        names = pieces.to_pylist()
        joined = [" " + " ".join(names[a:b]) for a, b in zip(cuts, [*cuts[1:], len(names)])]
        ids = np.concatenate(self._plain(joined))
        return ids, np.concatenate([[0], np.searchsorted(np.cumsum(self.width[ids]), ends) + 1])

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where the ids of each piece begin and end; encodes only pieces not met before."""
        keys = words.string_hashes(pieces)
        at = np.searchsorted(self.known, keys)
        old = self.known[np.minimum(at, len(self.known) - 1)] == keys if len(self.known) else np.zeros(len(keys), bool)
        new = np.flatnonzero(~old)
        ids, first = self._encode(pieces.take(pa.array(new)))
        base = len(self.ids)
        starts, ends = np.empty(len(keys), np.int32), np.empty(len(keys), np.int32)
        starts[old], ends[old] = self.start[at[old]], self.end[at[old]]
        starts[new], ends[new] = first[:-1] + base, first[1:] + base
        both = np.concatenate([self.ids, ids.astype(self.ids.dtype)])
        if len(self.known) + len(new) <= KNOWN_PIECES:
            known = np.concatenate([self.known, keys[new]])
            order = np.argsort(known)
            self.known, self.ids = known[order], both
            self.start = np.concatenate([self.start, starts[new]])[order]
            self.end = np.concatenate([self.end, ends[new]])[order]
        return both, starts, ends

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text of a string column without NULLs."""
        split = pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy().astype(np.int64)
        coded = split.values.dictionary_encode()
        codes, pieces = coded.indices.to_numpy()[:bounds[-1]], coded.dictionary
        bad = pc.or_(pc.equal(pc.binary_length(pieces), 0), pc.not_equal(pc.utf8_trim_whitespace(pieces), pieces))
        bad = bad.to_numpy(zero_copy_only=False)
        unclean = np.concatenate([[0], np.cumsum(bad[codes])])
        unclean = unclean[bounds[1:]] > unclean[bounds[:-1]]
        ids, start, end = self._pieces(pc.if_else(pa.array(bad), pa.scalar("x", pieces.type), pieces))
        whole = iter(self._plain(texts.filter(pa.array(unclean)).to_pylist()))
        heads = self._plain(split.values.take(pa.array(np.minimum(bounds[:-1], max(len(split.values) - 1, 0)))).to_pylist())
        out = []
        for odd, head, a, b in zip(unclean, heads, bounds[:-1], bounds[1:]):
            if odd:
                out.append(next(whole))
                continue
            own = codes[a + 1:b]
            sizes = end[own] - start[own]
            ends = np.cumsum(sizes, dtype=np.int64)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start[own] - ends + sizes, sizes)
            out.append(np.concatenate([head, ids[at]]))
        return out


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def write_token_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode, sort and store documents; returns the stored segments.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can open. Reads
    ``doc_id`` and ``text`` and ignores other columns; a NULL or empty text has only the end
    id. Rows of a repeated id stand beside each other in the order of their texts. Columns:
    ``part`` and ``segment`` (the order of the segments), ``doc_ids``, ``lengths`` and ``data``.
    """
    end = np.array([END_ID], "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ids, parts, total, segment = _encoder(tokenizer), [], [], 0, 0

        def close() -> pa.RecordBatch:
            return pa.record_batch([
                pa.array([segment], pa.int32()), pa.array([ids], pa.list_(pa.int64())),
                pa.array([[len(p) for p in parts]], pa.list_(pa.int64())),
                pa.array([pack(np.concatenate(parts))], pa.binary())],
                names=["segment", "doc_ids", "lengths", "data"])

        for batch in batches:
            for start, stop, _ in words.slices(batch.column(1), GROUP_BYTES):
                texts = batch.column(1).slice(start, stop - start).fill_null("")
                for i, own in zip(batch.column(0).slice(start, stop - start).to_pylist(), encoder(texts)):
                    parts.append(np.concatenate([own, end]))
                    ids.append(i)
                    total += len(parts[-1])
                    if total >= SEGMENT_IDS:
                        yield close()
                        ids, parts, total, segment = [], [], 0, segment + 1
        if ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", "text")
    segments = ordered.mapInArrow(encode, "segment int, doc_ids array<long>, lengths array<long>, data binary")
    return stored(segments.withColumn("part", F.spark_partition_id()), "token-ids")


def read_token_ids(segments: DataFrame) -> DataFrame:
    """Per document its place in the id stream, from the stored segments.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the end id,
    and ``ids_crc32`` is the CRC-32 of those ids as little-endian 32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, sizes = unpack(row["data"]), np.array(row["lengths"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(ends - sizes + row["before"]),
                                       pa.array(sizes), pa.array(sums, pa.int64())],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])

    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = segments.select("part", "segment", total.alias("n"))  # one short row for a million ids
    before = sizes.withColumn("before", F.sum("n").over(Window.orderBy("part", "segment")) - F.col("n")).drop("n")
    return segments.join(before, ["part", "segment"]).select("doc_ids", "lengths", "data", "before").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
