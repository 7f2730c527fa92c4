"""Packs documents into training sequences of a fixed number of words.

Best fit under conflicts: bins are kept by the room they have left, and each carries one bitmap of
the sources and one of the duplicate clusters inside it. A document goes to the fullest bin that it
fits and whose bitmaps it doesn't meet: the search goes on to the next larger room until one is
found, or opens a bin. Documents are dealt to shards of bounded size by a hash, and each shard is
packed on its own, longest documents first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.llm.source_mixing import word_count
from candlekit.llm.storage import stored

CAPACITY = 4096
#: A sequence holds at most this many documents of one source.
PER_SOURCE = 8
SHARD_ROWS = 20_000


class Bins:
    """Open bins by free room, with the best-fitting compatible one found first."""

    def __init__(self, capacity: int):
        self.capacity, self.rooms, self.count = capacity, 0, 0
        self.by_room: list[list[tuple[int, int, int]]] = [[] for _ in range(capacity + 1)]

    def place(self, size: int, source_bit: int, cluster_bit: int) -> tuple[int, int]:
        """The bin for a document and the position at which it begins there."""
        rooms = self.rooms >> size << size
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            level = self.by_room[room]
            for i, (number, sources, clusters) in enumerate(level):
                if not sources & source_bit and not clusters & cluster_bit:
                    level[i] = level[-1]
                    level.pop()
                    if not level:
                        self.rooms &= ~(1 << room)
                    return self._keep(number, room, size, sources | source_bit, clusters | cluster_bit)
            rooms &= rooms - 1
        self.count += 1
        return self._keep(self.count - 1, self.capacity, size, source_bit, cluster_bit)

    def _keep(self, number: int, room: int, size: int, sources: int, clusters: int) -> tuple[int, int]:
        if room > size:
            self.by_room[room - size].append((number, sources, clusters))
            self.rooms |= 1 << (room - size)
        return number, self.capacity - room


def pack_rows(sizes: list[int], sources: list, clusters: list, capacity: int = CAPACITY,
              per_source: int = PER_SOURCE) -> list[tuple[int, int, int, int, int]]:
    """(row, piece, bin, position, words) of every piece.

    A row longer than a bin is cut: whole bins first, the rest is packed like a document.
    """
    bins, out, seen = Bins(capacity), [], {}
    source_at, cluster_at = ({k: i for i, k in enumerate(dict.fromkeys(x))} for x in (sources, clusters))
    rest = []
    for i, size in enumerate(sizes):
        whole = size // capacity
        out += [(i, p, *bins.place(capacity, 0, 0), capacity) for p in range(whole)]
        if size % capacity:
            rest.append((size % capacity, i, whole))
    for size, i, piece in sorted(rest, key=lambda r: (-r[0], r[1])):
        s = sources[i]
        lane = seen[s] = (seen.get(s, -1) + 1) % per_source
        bits = 1 << (source_at[s] * per_source + lane), 1 << cluster_at[clusters[i]]
        out.append((i, piece, *bins.place(size, *bits), size))
    return out


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each document stands in the packed sequences.

    Reads ``doc_id``, ``text`` and ``source`` and ignores other columns. One row per piece:
    ``doc_id``, ``piece`` (0 for the first), ``sequence``, ``position`` (word at which it begins)
    and ``n_words``. Only documents longer than a sequence have several pieces. Equal texts (A-Z
    lower-cased) are one duplicate cluster and never share a sequence, nor do more than
    ``PER_SOURCE`` documents of a source, NULL being one. Texts without words get one row with
    NULL ``sequence`` and ``position``; repeated rows are packed as often; no rows give no rows.
    """
    sized = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.xxhash64(F.lower("text")).alias("cluster"), word_count(F.col("text")).alias("n_words")), "lengths")
    shards = max(1, -(-sized.count() // SHARD_ROWS))
    dealt = sized.where("n_words > 0").withColumn(
        "shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "cluster"], ignore_index=True)
        at = np.array(pack_rows(rows.n_words.tolist(), rows.source.fillna("\0").tolist(), rows.cluster.tolist()))
        return pd.DataFrame({"doc_id": rows.doc_id.to_numpy()[at[:, 0]], "piece": at[:, 1],
                             "sequence": at[:, 2] + (int(rows.shard[0]) << 32), "position": at[:, 3], "n_words": at[:, 4]})

    fields = "doc_id long, piece long, sequence long, position long, n_words long"
    empty = sized.where("n_words = 0").select("doc_id", F.lit(0).cast("long").alias("piece"), F.lit(None).cast(
        "long").alias("sequence"), F.lit(None).cast("long").alias("position"), "n_words")
    return dealt.groupBy("shard").applyInPandas(pack, fields).unionByName(empty)
