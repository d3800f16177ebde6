"""Benchmark passages inside documents, found by the q-gram lemma and confirmed by banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.tables import WORD, read_table
from ferry.llm.textbytes import LOWER, SpanHash, code_points, find_words, text_slices

Q = 12
EDIT_RATE = 0.05
SHORTEST = 40
BLOCK_BYTES = 8 << 20
MATCHES = "doc_id long, item_id long, start int, end int, edits int"


class PassageIndex:
    """Sorted q-grams of a block of passages, each with its edit budget and the q-grams any match must share.

    Passages under ``shortest`` bytes follow the others in ``ids``; ``lines`` has their sorted hashes.
    """

    def __init__(self, ids: list[int], texts: list[str], q: int, edit_rate: float, shortest: int = 0):
        passages = [(i, LOWER[np.frombuffer(t.encode(), np.uint8)]) for i, t in zip(ids, texts, strict=True)]
        short = [(i, b) for i, b in passages if len(b) < max(shortest, q)]
        passages = [(i, b) for i, b in passages if len(b) >= max(shortest, q)]
        hashed = [(h, i) for i, b in short for h in _line_hashes(b, np.array([0, len(b)]))[0][:1]]
        hashed.sort()
        self.lines = np.array([h for h, _ in hashed], np.uint64)
        self.q, self.ids = q, np.array([i for i, _ in [*passages, *((i, h) for h, i in hashed)]], np.int64)
        self.bytes = [b for _, b in passages]
        self.length = np.array([len(b) for b in self.bytes], np.int64)
        self.edits = np.minimum((self.length * edit_rate).astype(np.int64), (self.length - q) // q)
        self.needed = self.length - q + 1 - q * self.edits
        data = np.concatenate([np.zeros(0, np.uint8), *self.bytes])
        begin = np.concatenate([[0], np.cumsum(self.length)])
        at = np.arange(max(0, len(data) - q + 1))
        item = np.searchsorted(begin, at, "right") - 1
        at, item = at[at + q <= begin[item + 1]], item[at + q <= begin[item + 1]]
        grams = SpanHash(data)(at, at + q)
        order = np.argsort(grams, kind="stable")
        self.grams, self.item, self.place = grams[order], item[order], (at - begin[item])[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[grams & np.uint64((1 << 22) - 1)] = True


def _line_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row, start and end of every line of a slice, without the white space around it; blank lines are left out."""
    words = find_words(data, offsets)
    breaks = np.union1d(np.flatnonzero(data == ord("\n")), offsets[1:])
    line = np.searchsorted(breaks, words.start, "right")
    first = np.flatnonzero(np.diff(line, prepend=-1))
    last = np.append(first[1:], len(line))[: len(first)] - 1
    start, end = words.start[first], words.end[last]
    return SpanHash(data)(start, end), words.row[first], start, end


def find_lines(index: PassageIndex, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Short passages that are a whole line of a row, as :func:`find_passages` returns matches."""
    if not len(index.lines):
        return []
    hashes, row, start, end = _line_hashes(data, offsets)
    low, high = (np.searchsorted(index.lines, hashes, side) for side in ("left", "right"))
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for at in np.flatnonzero(high > low).tolist():
        for item in range(int(low[at]), int(high[at])):
            found.setdefault((int(row[at]), len(index.bytes) + item), (int(start[at]), int(end[at])))
    return [(r, i, *span, 0) for (r, i), span in found.items()]


def find_passages(index: PassageIndex, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(row, item, start, end, edits) of the best match of each passage in each row of a slice, in bytes."""
    q, lines = index.q, find_lines(index, data, offsets)
    at = np.arange(max(0, len(data) - q + 1))
    grams = SpanHash(data)(at, at + q)
    at = at[index.seen[grams & np.uint64((1 << 22) - 1)]]
    low, high = np.searchsorted(index.grams, grams[at], "left"), np.searchsorted(index.grams, grams[at], "right")
    row = np.searchsorted(offsets, at, "right") - 1
    fits = (high > low) & (at + q <= offsets[row + 1])
    at, row, low, count = at[fits], row[fits], low[fits], (high - low)[fits]
    if not len(at):
        return lines
    entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    at, row, item, place = np.repeat(at, count), np.repeat(row, count), index.item[entry], index.place[entry]
    # Bands of diagonals twice as wide as the drift that the edits allow, each overlapping the next by half.
    width = index.edits[item] + 1
    band = (at - place + index.length[item]) // width
    keys = np.concatenate([np.stack([row, item, band]), np.stack([row, item, band - 1])], axis=1)
    grams_seen = np.concatenate([place, place])
    order = np.lexsort((grams_seen, keys[2], keys[1], keys[0]))
    keys, grams_seen = keys[:, order], grams_seen[order]
    new = np.ones(len(order), bool)
    new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    distinct = new.copy()
    distinct[1:] |= grams_seen[1:] != grams_seen[:-1]
    first = np.flatnonzero(new)
    shared = np.add.reduceat(distinct.astype(np.int64), first)
    row, item, band = keys[:, first[shared >= index.needed[keys[1, first]]]]
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for r, i, b in zip(row.tolist(), item.tolist(), band.tolist(), strict=True):
        budget, length = int(index.edits[i]), int(index.length[i])
        diagonal = b * (budget + 1) - length
        begin = max(int(offsets[r]), diagonal - budget)
        end = min(int(offsets[r + 1]), diagonal + 2 * budget + 2 + length + budget)
        match = align(index.bytes[i], LOWER[data[begin:end]], budget)
        if match and ((r, i) not in found or match[2] < found[r, i][2]):
            found[r, i] = (begin + match[0], begin + match[1], match[2])
    return lines + [(r, i, *match) for (r, i), match in found.items()]


def align(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """(start, end, edits) of the closest match of a whole passage within a region, or None beyond the budget.

    The region is only a few budgets longer than the passage, so the matrix is a
    band: row by row, column c of row i stands for region position i + c. Bytes missing
    from the start of a region put it behind the passage, so c begins at -budget.
    """
    exact = region.tobytes().find(passage.tobytes())
    if exact >= 0:
        return exact, exact + len(passage), 0
    if len(region) < len(passage) - budget:
        return None
    slots, far = np.arange(-budget, len(region) - len(passage) + budget + 2), 1 << 20
    cost = np.where((slots >= 0) & (slots <= len(region)), 0, far)
    origin = slots.copy()
    padded = np.concatenate([np.full(budget, -1), region.astype(np.int64), np.full(len(passage) + len(slots), -1)])
    for i, byte in enumerate(passage.tolist()):
        same = cost + (padded[i : i + len(slots)] != byte)
        skipped = np.append(cost[1:], far) + 1
        best = np.minimum(same, skipped)
        came = np.where(same <= skipped, origin, np.append(origin[1:], 0))
        slack = best - slots
        lowest = np.minimum.accumulate(slack)
        source = np.maximum.accumulate(np.where(slack == lowest, np.arange(len(slots)), 0))
        cost, origin = lowest + slots, came[source]
        if cost.min() > budget:
            return None
    cost = np.where(slots + len(passage) <= len(region), cost, far)
    end = int(cost.argmin())
    return (int(origin[end]), int(slots[end]) + len(passage), int(cost[end])) if cost[end] <= budget else None


def match_passages(
    documents: DataFrame, benchmark: DataFrame, q: int = Q, edit_rate: float = EDIT_RATE, shortest: int = SHORTEST,
    key: str = "doc_id", text: str = "text", item: str = "item_id", passage: str = "text",
) -> DataFrame:
    """One row per document and benchmark passage that it holds, whole, within ``edit_rate`` edits per byte.

    ``edits`` counts changed, added and missing bytes after lower-casing A-Z; ``start``
    and ``end`` are code points of the document. A passage of m bytes with k edits
    keeps at least m - q + 1 - q * k of its q-grams near one diagonal, so no match
    within the budget is missed. The passages are the query set: they are sent in
    blocks of ``BLOCK_BYTES``, and every document is read whole against each block.

    Passages under ``shortest`` bytes may be phrases of everyday text, so they count where
    they are a whole line, or the whole document. NULL and blank passages match nothing. A NULL text or an empty table gives no rows. Repeated passages each
    match, repeated documents each give their rows; a document that holds a passage
    several times gives its closest match. A passage without an id is named -1. Other columns are left out.
    """
    result = documents.sparkSession.createDataFrame([], MATCHES)
    for index in _passage_blocks(benchmark.select(F.col(item).cast("long").alias("item_id"), F.col(passage).alias("passage")), q, edit_rate, shortest):

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = index.value
            for batch in batches:
                ids = batch.column(0)
                for part in text_slices(batch.column(1)):
                    found = np.array(find_passages(known, part.data, part.offsets), np.int64).reshape(-1, 5).T
                    rows = found[0]
                    yield pa.RecordBatch.from_arrays([
                        ids.take(pa.array(rows + part.first)).cast(pa.int64()), pa.array(known.ids[found[1]]),
                        *(pa.array(code_points(part.data, part.offsets, rows, at), pa.int32()) for at in found[2:4]), pa.array(found[4], pa.int32()),
                    ], names=["doc_id", "item_id", "start", "end", "edits"])

        result = result.union(documents.select(key, text).mapInArrow(search, MATCHES))
    return result


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, q: int = Q, edit_rate: float = EDIT_RATE, shortest: int = SHORTEST,
    text: str = "text", item: str = "item_id", passage: str = "text",
) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage by the rule of :func:`match_passages`. No row is moved."""
    for index in _passage_blocks(benchmark.select(F.col(item).cast("long").alias("item_id"), F.col(passage).alias("passage")), q, edit_rate, shortest):

        def keep(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for part in text_slices(batch.column(text)):
                    clean[[part.first + match[0] for match in find_passages(index.value, part.data, part.offsets)]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents


def _passage_blocks(passages: DataFrame, q: int, edit_rate: float, shortest: int) -> Iterator[Broadcast]:
    """The passages as broadcast indexes of about ``BLOCK_BYTES`` each."""
    passages = passages.where(F.col("passage").rlike(WORD))
    blocks = max(1, -(-(passages.agg(F.sum(F.octet_length("passage").cast("long"))).first()[0] or 0) // BLOCK_BYTES))
    for block in range(blocks):
        chosen = passages.where(F.pmod(F.xxhash64("item_id", "passage"), F.lit(blocks)) == block).collect()
        if chosen:
            index = PassageIndex([-1 if r.item_id is None else r.item_id for r in chosen], [r.passage for r in chosen], q, edit_rate, shortest)
            yield passages.sparkSession.sparkContext.broadcast(index)


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage held by a document of the corpus."""
    return match_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
