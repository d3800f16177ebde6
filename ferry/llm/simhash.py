"""Near copies of texts by SimHash fingerprints, which meet under keys of the Golay code."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from itertools import chain, combinations
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.components import connected_components
from ferry.llm.tables import read_table, written

SHINGLE = 4
SEED = 42
DISTANCE = 4
PIECE_BYTES = 1 << 20
_GAP = re.compile(rb"[\x20\x09-\x0D]")

# The binary Golay code of 23 bits and 12 data bits: every 23-bit word lies within three bits of exactly one codeword.
GENERATOR = 0b110001110101
CODE_BITS, CHECK_BITS = 23, 11
# Width and position of the fingerprint's three segments, each read as a 23-bit word with leading zeros.
SEGMENTS = ((22, 42), (21, 21), (21, 0))

BLOCK = 20_000
FEW = 32


def _tally(hashes: Iterable[int]) -> np.ndarray:
    """How many of the hashes there are, and how many have each bit, the highest first."""
    values = np.fromiter(hashes, np.uint64)
    bits = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.append(len(values), bits.sum(axis=0, dtype=np.int64))


def text_fingerprint(text: bytes) -> int:
    """The 64 bits that more than half of a text's word shingles have in their XXH64 hash; 0 without words.

    Words are lower-cased (A-Z); fewer than four count as one shingle. The text is
    read in pieces, each with the last three words of the one before.
    """
    tally, words, at = np.zeros(65, np.int64), [], 0
    while at < len(text):
        gap = _GAP.search(text, at + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        words = words[1 - SHINGLE :] + text[at:end].lower().split()
        runs = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE)), strict=False))
        tally += _tally(xxhash.xxh64_intdigest(run, SEED) for run in runs)
        at = end
    if words and not tally[0]:
        tally = _tally([xxhash.xxh64_intdigest(b" ".join(words), SEED)])
    return int.from_bytes(np.packbits(tally[1:] * 2 > tally[0]).tobytes(), "big")


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every row; a NULL text counts as empty. Bits are kept in a signed long."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": prints.view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(rows, f"doc_id {kind}, fingerprint long")


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """The remainder each single bit leaves, and for each remainder the three bits or fewer that cause it."""
    left = []
    for bit in range(CODE_BITS):
        value = 1 << bit
        for high in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
            if value >> high & 1:
                value ^= GENERATOR << (high - CHECK_BITS)
        left.append(value)
    errors = np.zeros(1 << CHECK_BITS, np.int64)
    for count in range(4):
        for bits in combinations(range(CODE_BITS), count):
            errors[reduce(xor, (left[b] for b in bits), 0)] = sum(1 << b for b in bits)
    return np.array(left), errors


def codewords_near(words: np.ndarray, width: int) -> np.ndarray:
    """For each word, the index of its codeword, then those of the words with one of the lowest ``width`` bits flipped."""
    left, errors = _golay()
    remainder = np.zeros(len(words), np.int64)
    for bit, value in enumerate(left[:width]):
        remainder ^= np.where(words >> bit & 1, value, 0)
    flips = np.append(0, 1 << np.arange(width))
    flipped = words[:, None] ^ flips
    return (flipped ^ errors[remainder[:, None] ^ np.append(0, left[:width])]) >> CHECK_BITS


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints, with the place of each key's fingerprint; two within four bits share a key.

    Of three segments, some pair differs in two bits at most. Flipping one of these in
    one fingerprint and the other in the other one makes the pair equal, so each
    fingerprint gives the codewords of its pair with up to one bit flipped: about
    eleven of 24 bits for each of the three pairs.
    """
    near = [codewords_near((prints >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1), width) for width, at in SEGMENTS]
    keys = []
    for number, (a, b) in enumerate(combinations(near, 2)):
        keys += [number << 24 | a << 12 | b[:, :1], number << 24 | a[:, :1] << 12 | b]
    keys = np.sort(np.concatenate(keys, axis=1), axis=1)
    row, column = np.nonzero(np.diff(keys, axis=1, prepend=-1))
    return keys[row, column], row


def chains(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints with the first one that chains of close fingerprints join them to: one link each, not one a pair."""
    rest = prints
    while len(rest):
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                reached.extend(found)
                yield found, np.full(len(found), first)


def links_within(cells: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of a cell that close ones connect; rows are sorted by cell."""
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    sizes = np.diff(starts, append=len(cells))
    few = np.repeat(sizes <= FEW, sizes)
    for step in range(1, min(FEW, sizes.max(initial=0))):
        near = few[step:] & (cells[step:] == cells[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= distance)
        yield prints[step:][near], prints[:-step][near]
    for at in np.flatnonzero(sizes > FEW):
        yield from chains(prints[starts[at] : starts[at] + sizes[at]], distance)


def near_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect every two distinct fingerprints within ``distance`` bits, at most four.

    A key that more than 20,000 fingerprints share is cut into blocks by hash, and every
    two blocks meet in a cell of their own, so no task holds a large group.
    """
    if not 0 <= distance <= DISTANCE:
        raise ValueError(f"the keys find differences of up to {DISTANCE} bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch["fingerprint"].to_numpy()
            keys, rows = fuzzy_keys(held.view(np.uint64))
            yield pa.record_batch({"key": keys, "fingerprint": held[rows]})

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            last = len(cells)
            if batch is not None:  # the last cell may go on in the next batch
                cells = np.concatenate([cells, batch["cell"].to_numpy()])
                held = np.concatenate([held, batch["fingerprint"].to_numpy().view(np.uint64)])
                last = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            for a, b in links_within(cells[:last], held[:last], distance):
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})
            cells, held = cells[last:], held[last:]

    keys = prints.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long")
    large = keys.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    large = written(large, "large-keys").withColumnRenamed("key", "large")
    own = F.pmod(F.xxhash64("fingerprint"), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    cells = keys.join(large, F.col("key") == F.col("large"), "left").select("key", "fingerprint", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
    cell = F.col("key") * (1 << 36) + F.least("own", "other") * (1 << 18) + F.greatest("own", "other")
    cells = cells.select(cell.alias("cell"), "fingerprint").repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(linked, "a long, b long")


def group_near_copies(docs: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that links reach.

    Fingerprints link when they differ in ``distance`` bits or fewer; texts without words
    have fingerprint zero and link like others. Only distinct fingerprints are
    compared. Repeated ids keep a row each; a group whose ids are all NULL has none.
    """
    prints = written(fingerprint_texts(docs), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(distinct, distance), "fingerprint-links")
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "low", F.coalesce("component", "fingerprint").alias("component"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    named = named.join(lowest, "component").select(F.col("fingerprint").alias("named"), "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(named, F.col("fingerprint") == F.col("named")).select("doc_id", digits.alias("fingerprint"), "component_id")


def link_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, to keep one of each."""
    return group_near_copies(read_table(spark, folder, "documents"))
