"""Byte strings that repeat across documents, removed by merging sorted runs of suffixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.ngram_join import row_key
from ferry.llm.tables import read_table
from ferry.llm.textbytes import Slice, SpanHash, mix, text_slices

LENGTH = 50
GRAM = 25
WINDOW = LENGTH - GRAM + 1
BUCKET_BYTES = 12 << 20
RUNS = "bucket int, common binary, rest binary, ids binary, rows binary, places binary, room binary"
CLEANED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


class Anchors(NamedTuple):
    """Grams that are the smallest of some 50-byte string of a row: place and row, hash of the gram, bytes of the row
    before it and from it on as far as such strings reach, and a hash of all those bytes.
    """

    at: np.ndarray
    row: np.ndarray
    gram: np.ndarray
    before: np.ndarray
    after: np.ndarray
    context: np.ndarray


def anchors(part: Slice) -> Anchors:
    """Anchors of a slice. Equal strings have equal smallest grams, so wherever a string repeats, its anchor does too.

    About one position in thirteen is an anchor.
    """
    count = len(part.data) - GRAM + 1
    if count < WINDOW:
        none = np.zeros(0, np.int64)
        return Anchors(none, none, none.astype(np.uint64), none, none, none)
    at, hashes = np.arange(count), SpanHash(part.data, lower=False)
    grams = hashes(at, at + GRAM)
    least = _sliding(grams, np.minimum)
    fits = np.zeros(len(part.data) + 1, np.int8)
    long = np.diff(part.offsets) >= LENGTH
    np.add.at(fits, part.offsets[:-1][long], 1)
    np.add.at(fits, part.offsets[1:][long] - LENGTH + 1, -1)
    least[np.cumsum(fits[: len(least)], dtype=np.int8) == 0] = 0
    padded = np.zeros(count + WINDOW - 1, np.uint64)
    padded[WINDOW - 1 : WINDOW - 1 + len(least)] = least
    chosen = np.flatnonzero((_sliding(padded, np.maximum) == grams) & (grams > 0))
    row = np.searchsorted(part.offsets, chosen, "right") - 1
    before, after = np.minimum(chosen - part.offsets[row], GRAM), np.minimum(part.offsets[row + 1] - chosen, LENGTH)
    context = mix(hashes(chosen - before, chosen + after) + before.astype(np.uint64)).view(np.int64)
    return Anchors(chosen, row, mix(grams[chosen] + np.uint64(1)), before, after, context)


def _sliding(values: np.ndarray, best) -> np.ndarray:
    """Smallest or largest of every WINDOW values in a row, by doubling."""
    reach = 1
    while reach * 2 <= WINDOW:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[: len(values) - (WINDOW - reach)], values[WINDOW - reach :]) if reach < WINDOW else values


def _codes(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each hash, and the 32 bits that tell hashes of one bucket apart (rarely not, which the merge finds out)."""
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _ends(bucket: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of equal values in a sorted array."""
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    return list(zip(first.tolist(), [*first[1:].tolist(), len(bucket)], strict=True))


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(-1).to_numpy(zero_copy_only=False)


def pack_anchors(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Anchors of each text, packed per bucket."""
    for batch in batches:
        for part in text_slices(batch.column(1), 4 << 20):
            found = anchors(part)
            bucket, code = _codes(found.gram, buckets)
            order = np.argsort(bucket, kind="stable")
            spans = _ends(bucket[order])
            columns = (code[order], found.context[order], _ids(batch.column(0))[part.first + found.row[order]])
            yield pa.RecordBatch.from_arrays([
                pa.array([bucket[order[a]] for a, _ in spans], pa.int32()), *(pa.array([c[a:b].tobytes() for a, b in spans], pa.binary()) for c in columns),
            ], names=["bucket", "codes", "contexts", "ids"])


def repeated_anchors(table: pa.Table) -> pa.Table:
    """What to do about the anchors of a bucket: (document, context, whether an earlier document holds the same context).

    If one does, all strings around the anchor are repeats. Of documents with one
    context only the first can lend text to others, and has to be compared with
    them only where one gram stands in several contexts.
    """
    codes, contexts, ids = (np.frombuffer(b"".join(table.column(n).to_pylist()), t) for n, t in (("codes", np.uint32), ("contexts", np.int64), ("ids", np.int64)))
    order = np.lexsort((ids, contexts, codes))
    codes, contexts, ids = codes[order].astype(np.int64), contexts[order], ids[order]
    gram = np.diff(codes, prepend=-1) != 0
    fresh = gram.copy()
    fresh[1:] |= contexts[1:] != contexts[:-1]
    first = np.flatnonzero(fresh)
    least = np.repeat(ids[first], np.diff(np.append(first, len(ids))))
    group = np.cumsum(gram) - 1
    several = np.bincount(group, fresh)[group] > 1 if len(ids) else gram
    repeats = ids > least
    chosen = repeats | (fresh & several)
    chosen[1:] &= fresh[1:] | (ids[1:] != ids[:-1])
    return pa.table({"doc_id": ids[chosen], "context": contexts[chosen], "repeats": repeats[chosen]})


def _listed(found: Anchors, contexts: pa.Array) -> np.ndarray:
    """Which anchors have a context that is listed for their row."""
    owner = np.repeat(np.arange(len(contexts)), contexts.value_lengths().fill_null(0).to_numpy())
    wanted = contexts.flatten().to_numpy()
    return np.isin(mix(found.context.view(np.uint64) + mix(found.row)), mix(wanted.view(np.uint64) + mix(owner)))


def suffix_runs(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """One sorted, front-coded run per bucket of the suffixes that begin at repeated anchors.

    A suffix is cut after 50 bytes and followed by the 25 bytes before it, backwards.
    Only the bytes that differ from the suffix before it are sent.
    """
    for batch in batches:
        for part in text_slices(batch.column(1)):
            found = anchors(part)
            keep = _listed(found, batch.column(2).slice(part.first, part.last - part.first))
            at, row, before, after = found.at[keep], found.row[keep], found.before[keep], found.after[keep]
            bucket = _codes(found.gram[keep], buckets)[0]
            if not len(at):
                continue
            reach = np.concatenate([np.arange(LENGTH), -1 - np.arange(GRAM)])
            strings = part.data[np.clip(at[:, None] + reach, 0, len(part.data) - 1)]
            strings[:, :LENGTH][np.arange(LENGTH) >= after[:, None]] = 0
            strings[:, LENGTH:][np.arange(GRAM) >= before[:, None]] = 0
            order = np.argsort(strings.view(f"S{LENGTH + GRAM}").ravel(), kind="stable")
            order = order[np.argsort(bucket[order], kind="stable")]
            strings, bucket = strings[order], bucket[order]
            differs = np.ones((len(order), LENGTH + GRAM + 1), bool)
            differs[1:, :-1] = strings[1:] != strings[:-1]
            common = differs.argmax(axis=1)
            spans = _ends(bucket)
            common[[a for a, _ in spans]] = 0
            rest = np.arange(LENGTH + GRAM) >= common[:, None]
            ids, room = _ids(batch.column(0))[part.first + row[order]], np.stack([before, after], axis=1)[order].astype(np.uint8)
            rows = batch.column(3).to_numpy()[part.first + row[order]]
            places, common = (at - part.offsets[row])[order].astype(np.uint32), common.astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                pa.array([bucket[a] for a, _ in spans], pa.int32()), pa.array([common[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([strings[a:b][rest[a:b]].tobytes() for a, b in spans], pa.binary()),
                *(pa.array([values[a:b].tobytes() for a, b in spans], pa.binary()) for values in (ids, rows, places, room)),
            ], names=["bucket", "common", "rest", "ids", "rows", "places", "room"])


class Merged(NamedTuple):
    """Suffixes of all runs in order: number among all inputs, and bytes shared with the suffix before."""

    number: np.ndarray
    common: np.ndarray


def merge_runs(runs: list[tuple[bytes, bytes]]) -> Merged:
    """Merge front-coded runs with a loser tree that never compares a known common prefix again.

    Each waiting suffix knows how many bytes it shares with the last one put out. The
    one that shares more comes first, without a look at the text; only at a tie are
    the bytes after the common ones compared.
    """
    total = LENGTH + GRAM
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [None] * leaves
    shared, place, offset = [-1] * leaves, [0] * leaves, [0] * leaves
    numbers = np.concatenate([[0], np.cumsum([len(c) for c, _ in runs])]).tolist()
    for run, (_, rest) in enumerate(runs):
        heads[run], shared[run], offset[run] = rest[:total], 0, total

    def loses(a: int, b: int) -> bool:
        """Whether a comes after b; the loser then knows what it shares with the winner."""
        if shared[a] != shared[b]:
            return shared[a] < shared[b]
        if shared[a] < 0:
            return True
        one, two = heads[a][shared[a]:], heads[b][shared[a]:]
        if one == two:
            shared[a] = total
            return True
        same = total - (int.from_bytes(one) ^ int.from_bytes(two)).bit_length() / 8
        if one > two:
            shared[a] = int(same)
            return True
        shared[b] = int(same)
        return False

    losers = [0] * leaves
    level = list(range(leaves))
    width = leaves
    while width > 1:
        width //= 2
        ahead = []
        for k in range(width):
            a, b = level[2 * k], level[2 * k + 1]
            lost = loses(a, b)
            losers[width + k] = a if lost else b
            ahead.append(b if lost else a)
        level = ahead
    winner, order, common = level[0], [], []
    for _ in range(numbers[-1]):
        order.append(numbers[winner] + place[winner])
        common.append(shared[winner])
        place[winner] += 1
        lengths, rest = runs[winner]
        if place[winner] < len(lengths):
            known = lengths[place[winner]]
            end = offset[winner] + total - known
            heads[winner] = heads[winner][:known] + rest[offset[winner] : end]
            offset[winner], shared[winner] = end, known
        else:
            heads[winner], shared[winner] = None, -1
        node = (winner + leaves) // 2
        while node:
            other = losers[node]
            mine, theirs = shared[winner], shared[other]
            if mine < theirs or (mine == theirs and loses(winner, other)):
                losers[node], winner = winner, other
            node //= 2
    return Merged(np.array(order, np.int64), np.array(common, np.int64))


def repeated_windows(table: pa.Table) -> pa.Table:
    """(document, row, anchor place and 26 bits): bit o is set if the string from o bytes before the anchor is in a document with a smaller id."""
    columns = {name: table.column(name).to_pylist() for name in ("common", "rest", "ids", "rows", "places", "room")}
    number, common = merge_runs(list(zip(columns["common"], columns["rest"], strict=True)))
    strings = _decode(columns["common"], columns["rest"])[number]
    ids = np.frombuffer(b"".join(columns["ids"]), np.int64)[number]
    row_keys = np.frombuffer(b"".join(columns["rows"]), np.int64)[number]
    places = np.frombuffer(b"".join(columns["places"]), np.uint32)[number].astype(np.int64)
    before, after = np.frombuffer(b"".join(columns["room"]), np.uint8).reshape(-1, 2)[number].T
    by_id = np.argsort(ids, kind="stable")
    left, bits = np.full(len(ids), len(ids) + (1 << 40), np.uint64), np.zeros(len(ids), np.int64)
    for back in range(WINDOW):
        if back:
            left = mix(left + strings[:, LENGTH + back - 1] + np.uint64(1))
        group = mix(mix(np.cumsum(common < LENGTH - back)) + left)
        rows = by_id[((back <= before) & (LENGTH - back <= after))[by_id]]
        rows = rows[np.argsort(group[rows], kind="stable")]
        if len(rows):
            first = np.flatnonzero(np.append(True, group[rows[1:]] != group[rows[:-1]]))
            least = np.repeat(ids[rows[first]], np.diff(np.append(first, len(rows))))
            bits[rows[least < ids[rows]]] |= 1 << back
    found = bits > 0
    return pa.table({"doc_id": ids[found], "row_key": row_keys[found], "window": places[found] << WINDOW | bits[found]})


def _decode(common: list[bytes], rest: list[bytes]) -> np.ndarray:
    """Whole suffixes of front-coded runs: a byte not sent is that of the last suffix that sent one in its place."""
    known = np.frombuffer(b"".join(common), np.uint8)
    sent = np.arange(LENGTH + GRAM) >= known[:, None]
    strings = np.zeros(sent.shape, np.uint8)
    strings[sent] = np.frombuffer(b"".join(rest), np.uint8)
    source = np.maximum.accumulate(np.where(sent, np.arange(len(known))[:, None], 0), axis=0)
    return np.take_along_axis(strings, source, axis=0)


def cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the listed strings from each text and describe what is left."""
    for batch in batches:
        for part in text_slices(batch.column(1)):
            rows = part.last - part.first
            windows = batch.column(2).slice(part.first, rows)
            owner = np.repeat(np.arange(rows), windows.value_lengths().fill_null(0).to_numpy())
            packed = windows.flatten().to_numpy()
            which, back = np.nonzero(packed[:, None] >> np.arange(WINDOW) & 1)
            start = part.offsets[owner[which]] + (packed[which] >> WINDOW) - back
            repeats = batch.column(3).slice(part.first, rows)
            if repeats.null_count < rows:
                found = anchors(part)
                at, back = np.nonzero((np.arange(WINDOW) <= found.before[:, None]) & (LENGTH - np.arange(WINDOW) <= found.after[:, None]) & _listed(found, repeats)[:, None])
                start = np.append(start, found.at[at] - back)
            size = len(part.data) + 1
            cover = np.cumsum(np.bincount(start, minlength=size) - np.bincount(start + LENGTH, minlength=size))[:-1] > 0
            gone = np.concatenate([[0], np.cumsum(cover)])[part.offsets]
            begins = cover.copy()
            begins[1:] &= ~cover[:-1]
            inner = part.offsets[:-1][part.offsets[:-1] < len(cover)]
            begins[inner] = cover[inner]
            spans = np.concatenate([[0], np.cumsum(begins)])[part.offsets]
            kept, ends = part.data[~cover].tobytes(), (part.offsets - gone).tolist()
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(part.first, rows), pa.array(np.diff(part.offsets)), pa.array(np.diff(gone)), pa.array(np.diff(spans)),
                pa.array([hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(ends, ends[1:], strict=False)]),
            ], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of every text without the 50-byte strings that a document with a smaller key also holds.

    Overlapping strings count, and all are judged on the texts as they came. Sorting
    every suffix of a corpus would move fifty times its size, so only suffixes at
    anchors are sorted: each 50-byte string has one, in the same place in every copy.
    Anchors that one document alone holds drop out first, as do those with the same
    bytes all around in an earlier document. The suffixes at the others are sorted
    where they are read, exchanged as front-coded runs and merged.

    A NULL text is empty. Rows that share a key are parts of one document: none is earlier
    than another, and each loses what documents with smaller keys hold. A
    document with a NULL key neither loses text nor marks that of others as repeated.
    An empty table gives no rows; other columns are left out.
    """
    source = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    keyed = source.where("doc_id IS NOT NULL")
    buckets = 8 + (source.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // BUCKET_BYTES
    packed = keyed.mapInArrow(lambda b: pack_anchors(b, buckets), "bucket int, codes binary, contexts binary, ids binary")
    shared = packed.groupBy("bucket").applyInArrow(repeated_anchors, "doc_id long, context long, repeats boolean")
    # One list for both joins, and no union above the texts before they are cut: so both read one shuffle of each side.
    shared = shared.groupBy("doc_id").agg(F.collect_list(F.struct("context", "repeats")).alias("marks"))
    compared = F.expr("transform(filter(marks, m -> NOT m.repeats), m -> m.context)").alias("compared")
    repeats = F.expr("transform(filter(marks, m -> m.repeats), m -> m.context)").alias("repeats")
    # Places hold for one text only, while rows that share a key may differ in text.
    this_row = row_key(F.col("doc_id"), F.col("text"))
    runs = keyed.join(shared, "doc_id").select("doc_id", "text", compared, this_row.alias("row_key")).mapInArrow(lambda b: suffix_runs(b, buckets), RUNS)
    windows = runs.groupBy("bucket").applyInArrow(repeated_windows, "doc_id long, row_key long, window long")
    windows = windows.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("row_key", "window")).alias("windows"))
    own = F.transform(F.filter("windows", lambda w: w["row_key"] == this_row), lambda w: w["window"]).alias("windows")
    cut = keyed.join(shared, "doc_id", "left").join(windows, "doc_id", "left").select("doc_id", "text", own, repeats)
    nothing = F.lit(None).cast("array<long>")
    whole = source.where("doc_id IS NULL").select("doc_id", "text", nothing.alias("windows"), nothing.alias("repeats"))
    return cut.mapInArrow(cut_windows, CLEANED).union(whole.mapInArrow(cut_windows, CLEANED))


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without text that an earlier document holds."""
    return remove_repeats(read_table(spark, folder, "documents"))
