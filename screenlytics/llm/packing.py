"""Documents packed into training sequences, in their order, by dynamic programming.

The documents' ids follow one another in one stream, which is cut into windows of at most
``capacity`` ids. The cuts minimise the padding that the windows need plus a penalty for
each cut inside a document, lower where a sentence ends. The best last window before a cut is the
minimum over a sliding range of earlier cuts, kept in a monotone queue, so the work grows
with the number of places where a cut may lie.
"""

from __future__ import annotations

import functools
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlytics.llm.encode import encoder, vocabulary_path

# Penalties, in ids of padding, for a cut at the end of a sentence and elsewhere.
SENTENCE_CUT, OTHER_CUT = 1, 9
# Cuts elsewhere may only lie at multiples of this, which divides the capacity.
GRID = 64
# A task decides on so many ids at a time.
IDS_AT_ONCE = 1 << 20
DOCS_PER_BATCH = 500
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@functools.cache
def _sentence_ends(vocabulary: str) -> np.ndarray:
    """For each id, whether its text ends a sentence or a line."""
    tokenizer = encoder(vocabulary).tokenizer
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    return np.array([t.rstrip("\"')")[-1:] in tuple(".!?\n。！？") and t != "" for t in texts])


def best_cuts(places: np.ndarray, penalties: np.ndarray, capacity: int) -> list[int]:
    """The cheapest cuts of a stream into windows of at most ``capacity`` ids.

    ``places`` ascend from 0 to the stream's end, no further apart than ``capacity``. A
    window is padded to the capacity, unless its length is a half or a quarter of it.
    """
    at, penalty = places.tolist(), penalties.tolist()
    shorter = []
    for length in (capacity // 2, capacity // 4):
        i = np.searchsorted(places, places - length)
        shorter.append(np.where(places[i] == places - length, i, -1).tolist())
    half, quarter = shorter
    cost, before = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0)])  # (cost plus place, index), ascending in both
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - capacity:
            queue.popleft()
        least, i = queue[0]
        least += capacity - here
        # Shorter windows cost a little, so that they aren't used without need.
        if half[j] >= 0 and cost[half[j]] + 4 < least:
            least, i = cost[half[j]] + 4, half[j]
        if quarter[j] >= 0 and cost[quarter[j]] + 8 < least:
            least, i = cost[quarter[j]] + 8, quarter[j]
        cost[j], before[j] = least + penalty[j], i
        key = cost[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = before[j]
    return [0, *reversed(cuts)]


def _last_windows(start: int, end: int) -> list[int]:
    """Cuts of the last ids into windows whose lengths are powers of two, which need no padding."""
    cuts = []
    while start < end:
        start += 1 << (end - start).bit_length() - 1
        cuts.append(start)
    return cuts


class _Stream:
    """The ids of a task's documents that aren't in a sequence yet."""

    def __init__(self, capacity: int, sentence_ends: np.ndarray):
        self.capacity, self.sentence_ends = capacity, sentence_ends
        self.ids = np.empty(0, "<u4")
        self.docs = np.empty((0, 3), "i8")  # document id, where it begins (before 0 if some of it is packed), its length
        self.sequences = TaskContext.get().partitionId() << 32

    def add(self, doc_ids: list[int], encoded: list[bytes]) -> None:
        sizes = np.array([len(x) // 4 for x in encoded])
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.docs = np.concatenate([self.docs, np.column_stack([doc_ids, begins, sizes])])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(encoded), "<u4")])

    def pack(self, last: bool) -> pa.RecordBatch:
        """The pieces of all sequences that are decided; the last window stays open unless ``last``."""
        ids, begins, end = self.ids, self.docs[:, 1], len(self.ids)
        penalties = np.full(end + 1, -1, "i8")
        penalties[:: min(GRID, self.capacity)] = OTHER_CUT
        penalties[1:][self.sentence_ends[ids]] = SENTENCE_CUT
        penalties[np.append(begins[begins >= 0], end)] = 0
        places = np.flatnonzero(penalties >= 0)
        cuts = best_cuts(places, penalties[places], self.capacity)
        if end and (end - cuts[-2]).bit_count() != 1 or not last:
            cuts.pop()
            cuts += _last_windows(cuts[-1], end) if last else []
        cuts = np.array(cuts)
        done = cuts[-1]
        edges = np.unique(np.concatenate([cuts, begins[(begins > 0) & (begins < done)]]))
        starts, lengths = edges[:-1], np.diff(edges)
        doc = np.searchsorted(begins, starts, "right") - 1
        sequence = np.searchsorted(cuts, starts, "right") - 1
        sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(starts, lengths)]
        columns = [self.docs[doc, 0], starts - begins[doc], lengths, sums, self.docs[doc, 2], self.sequences + sequence, starts - cuts[sequence]]
        self.sequences += len(cuts) - 1
        self.ids = ids[done:].copy()
        open_docs = self.docs[begins + self.docs[:, 2] > done]
        self.docs = open_docs - [0, done, 0]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in PIECE_SCHEMA.split(", ")])


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 0, vocabulary: str | None = None) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    Returns one row per piece of a document: its place in the document and length, a checksum of its ids, the
    document's ids in all, and its sequence and place there. ``end_id`` ends each document. Each id lies
    in exactly one piece. Documents stand in order of doc_id, nulls left out of no sequence (they
    count as id -1); a null or empty text has only its end id. Rows that repeat an id
    are packed each. Other columns are ignored. ``capacity`` is a power of two.
    """
    vocabulary = vocabulary_path(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, stream = encoder(vocabulary).encode, _Stream(capacity, _sentence_ends(vocabulary))
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_PER_BATCH):
                some = batch.slice(at, DOCS_PER_BATCH)
                stream.add(some.column("doc_id").to_pylist(), [encode(text) + end for text in some.column("text").to_pylist()])
                if len(stream.ids) >= IDS_AT_ONCE:
                    yield stream.pack(last=False)
        if len(stream.ids):
            yield stream.pack(last=True)

    return (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(packed, PIECE_SCHEMA)
    )
