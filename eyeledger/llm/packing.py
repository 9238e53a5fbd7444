"""Documents packed into training sequences of equal attention cost.

A sequence costs its tokens plus the squares of its pieces' lengths, since attention works within
a piece. Documents are cut at the sequence length; full cuts are sequences of their own. The rest
is packed pool by pool: longest first, each into the cheapest sequence that has room. What fits
nowhere is cut into the room that is left, so a pool wastes less than one sequence.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eyeledger.llm.encoders import id_encoder, release_memory, slices

PIECES = "doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def assign(lengths: list[int], capacity: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Places for pieces of at most ``capacity`` tokens: (piece, first token, tokens, sequence, offset).

    There are as many sequences as all tokens need. ``cheapest[r]`` is the lowest cost among
    sequences with room for exactly ``r`` more tokens. Ties go to the earlier piece and sequence.
    """
    count = -(-sum(lengths) // capacity)
    rooms: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]
    rooms[capacity] = [(0.0, s) for s in range(count)]
    cheapest = np.full(capacity + 1, np.inf)
    cheapest[capacity] = 0.0
    placed, left = [], []

    def put(piece: int, start: int, size: int, room: int) -> None:
        cost, sequence = heapq.heappop(rooms[room])
        cheapest[room] = rooms[room][0][0] if rooms[room] else np.inf
        placed.append((piece, start, size, sequence, capacity - room))
        if size < room:
            heapq.heappush(rooms[room - size], (cost + size + quadratic * size * size, sequence))
            cheapest[room - size] = rooms[room - size][0][0]

    for piece in sorted(range(len(lengths)), key=lambda p: (-lengths[p], p)):
        size = lengths[piece]
        room = size + int(np.argmin(cheapest[size:]))
        if cheapest[room] < np.inf:
            put(piece, 0, size, room)
        else:
            left.append(piece)
    for piece in left:
        start = 0
        while start < lengths[piece]:
            room = int(np.flatnonzero(cheapest < np.inf)[-1])
            size = min(room, lengths[piece] - start)
            put(piece, start, size, room)
            start += size
    return placed


def pack(
    documents: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    capacity: int = 1024,
    quadratic: float = 1 / 4608,
    pool: int = 8192,
) -> DataFrame:
    """Pieces of all ``documents`` (doc_id, text) with their place in a sequence.

    ``tokenizer`` is a ``tokenizers`` file that every executor can open. A document's ids end with
    ``end_id``; a null or empty text has that id alone. ``ids`` holds a piece's ids as little-endian
    32-bit integers. ``quadratic`` is the cost of a squared token against one token (1 / (6 x model
    width)). Repeated rows are packed as often as they occur; other columns are left out. Each
    partition packs its own rows, ``pool`` pieces at a time, so nothing is shuffled, and a repeated
    task packs the same rows the same way.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, waiting = id_encoder(tokenizer), []
        sequence = TaskContext.get().partitionId() << 33

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = [list(c) for c in zip(*rows, strict=True)] or [[]] * len(schema)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        def release() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            places = assign([len(w[3]) // 4 for w in waiting], capacity, quadratic)
            for at in range(0, len(places), 4096):
                yield packed(
                    [
                        (waiting[p][0], waiting[p][1] + start, size, waiting[p][2], sequence + s, offset, waiting[p][3][4 * start : 4 * (start + size)])
                        for p, start, size, s, offset in places[at : at + 4096]
                    ]
                )
            sequence += 1 + max(p[3] for p in places)
            waiting.clear()

        for batch in batches:
            schema = pa.schema(
                [("doc_id", batch.schema.field(0).type)]
                + [(n, pa.int64()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")]
                + [("ids", pa.binary())]
            )
            for first, texts in slices(pc.fill_null(batch.column(1), "")):
                ids, begins = encoder.encode(texts)
                full = []
                for at, doc in enumerate(batch.column(0).slice(first, len(texts)).to_pylist()):
                    own = np.append(ids[begins[at] : begins[at + 1]], end_id).astype("<u4").tobytes()
                    total = len(own) // 4
                    whole = total // capacity * capacity
                    for start in range(0, whole, capacity):
                        full.append((doc, start, capacity, total, sequence, 0, own[4 * start : 4 * (start + capacity)]))
                        sequence += 1
                    if whole < total:
                        waiting.append((doc, whole, total, own[4 * whole :]))
                    if len(full) >= 4096:
                        yield packed(full)
                        full = []
                    if len(waiting) >= pool:
                        yield from release()
                yield packed(full)
        if waiting:
            yield from release()
        release_memory()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(run, PIECES.format(id_type=id_type))
