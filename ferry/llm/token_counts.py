"""Tokens per document for a public tokenizer, through tables of word lengths instead of encoding every text."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ferry.llm.tables import read_table
from ferry.llm.textbytes import SpanHash, find_words, text_slices

FREQUENT = 10_000
LIMIT = 2048
CACHE_BITS = 21
SKETCHES = 16
COUNTED = "doc_id long, n_bytes long, n_tokens long"


class LengthTable:
    """Token counts by word hash in a table of fixed size; a new word takes the place of an older one in its slot."""

    def __init__(self, bits: int):
        self.mask = np.uint64((1 << bits) - 1)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.lengths = np.zeros(1 << bits, np.int32)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        slots, last = np.unique((hashes & self.mask)[::-1], return_index=True)
        last = len(hashes) - 1 - last
        self.keys[slots], self.lengths[slots] = hashes[last], lengths[last]

    def get(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lengths, and which of the words are known."""
        slots = hashes & self.mask
        return self.lengths[slots], self.keys[slots] == hashes


_CACHES: dict[str, tuple[Tokenizer, LengthTable]] = {}


def _worker_cache(name: str, definition: str) -> tuple[Tokenizer, LengthTable]:
    """The tokenizer and the words met so far in this Python worker."""
    if name not in _CACHES:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _CACHES.clear()
        _CACHES[name] = (tokenizer, LengthTable(CACHE_BITS))
    return _CACHES[name]


def encoded_lengths(tokenizer: Tokenizer, words: list[str]) -> np.ndarray:
    """Tokens of each word on its own."""
    return np.array([len(e) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], np.int32)


def count_tokens(documents: DataFrame, tokenizer_file: str, frequent: int = FREQUENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every whole text.

    For tokenizers that split at white space and drop it, so that a text has as many
    tokens as its words have together. The lengths of the most frequent words (found
    over all documents with mergeable sketches, one for each share of the words) are broadcast as one small table.
    Other words are encoded once and remembered by each worker. No word is shuffled,
    and what a table does not hold is encoded, so counts never depend on the tables.

    Special tokens written out in a text count as the library counts them by default;
    none are added. A NULL text is empty, with 0 bytes and 0 tokens. Repeated rows are
    counted each; an empty table gives no rows; other columns are left out.
    """
    session = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    words = documents.select(F.explode(F.split(F.col(text), r"[\x20\x09-\x0D]+")).alias("word")).where("word != ''")
    groups = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(SKETCHES)).alias("part"))
    found = groups.agg(F.expr(f"approx_top_k(word, {2 * frequent // SKETCHES}, {20 * frequent // SKETCHES})").alias("top")).collect()
    top = sorted((item for row in found for item in row["top"]), key=lambda item: (-item["count"], item["item"]))[:frequent]
    known = LengthTable(17)
    if top:
        items = [row["item"] for row in top][::-1]
        raw = [w.encode() for w in items]
        ends = np.cumsum([len(w) for w in raw])
        hashes = SpanHash(np.frombuffer(b"".join(raw), np.uint8), lower=False)(ends - [len(w) for w in raw], ends)
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        known.put(hashes, encoded_lengths(tokenizer, items))
    shared = session.sparkContext.broadcast((definition, known))
    name = f"{tokenizer_file}:{hash(definition)}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, frequent_words = shared.value
        tokenizer, met = _worker_cache(name, definition)
        for batch in batches:
            for part in text_slices(batch.column(1)):
                found = find_words(part.data, part.offsets)
                hashes = SpanHash(part.data, lower=False)(found.start, found.end)
                lengths, hit = frequent_words.get(hashes)
                rest = np.flatnonzero(~hit)
                lengths[rest], hit = met.get(hashes[rest])
                rest = rest[~hit]
                if len(rest):
                    new, first, back = np.unique(hashes[rest], return_index=True, return_inverse=True)
                    data = part.data.tobytes()
                    spans = zip(found.start[rest[first]].tolist(), found.end[rest[first]].tolist(), strict=True)
                    encoded = encoded_lengths(tokenizer, [data[a:b].decode() for a, b in spans])
                    met.put(new, encoded)
                    lengths[rest] = encoded[back]
                size = part.last - part.first
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, size), pa.array(np.diff(part.offsets)),
                    pa.array(np.bincount(found.row, lengths, size).astype(np.int64)),
                ], names=["doc_id", "n_bytes", "n_tokens"])

    return documents.select(F.col(key).cast("long"), text).mapInArrow(count, COUNTED)


def count_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of all documents under the word-level BPE of 49 thousand entries, and whether they exceed ``LIMIT``."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, folder, "documents"), path).withColumn("over_limit", F.col("n_tokens") > LIMIT)
