"""A hashed maximum-entropy language model with class-factored softmax."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.tables import fold, read_table, written
from ferry.llm.textbytes import Slice, find_words, mix, text_slices, word_hashes

FREQUENT = 1 << 15
CLASSES = 24
SHAPES = 4
BUCKETS = 1 << 14
FEATURES = 3
ROUNDS = 2
PRIOR = 5.0
SCORED = "row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, base double, score double, rare array<long>"
_END = np.uint64(1)
_CLOSING = np.zeros(256, bool)
_CLOSING[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


class Tokens(NamedTuple):
    """Words of a slice with an end after each row: hash, row and shape."""

    word: np.ndarray
    row: np.ndarray
    shape: np.ndarray


class Vocabulary(NamedTuple):
    """The frequent words by hash: count and class. Rarer words of one shape form a class of their own."""

    word: np.ndarray
    count: np.ndarray
    group: np.ndarray

    def find(self, words: np.ndarray) -> np.ndarray:
        """Index of each word, or -1."""
        at = np.minimum(np.searchsorted(self.word, words), len(self.word) - 1)
        return np.where(self.word[at] == words, at, -1)


def tokenize(part: Slice) -> Tokens:
    """Words and ends of a slice. A word's shape tells non-ASCII letters and a closing mark apart."""
    words, rows = find_words(part.data, part.offsets), part.last - part.first
    high = np.concatenate([[0], np.cumsum(part.data > 127)])
    shape = (high[words.end] > high[words.start]) * 2 + _CLOSING[part.data[words.end - 1]]
    total = len(words.row) + rows
    at = np.arange(len(words.row)) + words.row
    result = Tokens(np.full(total, _END), np.zeros(total, np.int64), np.zeros(total, np.int64))
    result.word[at], result.row[at], result.shape[at] = word_hashes(part.data, words), words.row, shape
    ends = np.cumsum(np.bincount(words.row, minlength=rows) + 1) - 1
    result.row[ends] = np.arange(rows)
    return result


def histories(tokens: Tokens) -> np.ndarray:
    """Feature buckets of what stands before each token: the last word, the last two, and the last but one alone."""
    def back(n: int) -> np.ndarray:
        before = np.zeros(len(tokens.word), np.uint64)
        before[n:] = np.where(tokens.row[n:] == tokens.row[:-n], tokens.word[:-n], 0)
        return before

    one, two = back(1), back(2)
    return (np.stack([mix(one + np.uint64(7)), mix(one ^ mix(two)), mix(two + np.uint64(13))]) % np.uint64(BUCKETS)).astype(np.int64)


def class_chances(weights: np.ndarray, bias: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Softmax over the classes for each history."""
    scores = weights[buckets[0]] + bias
    for kind in buckets[1:]:
        scores += weights[kind]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _summed(documents: DataFrame, text: str, shape: tuple[int, ...], add) -> np.ndarray:
    """Sum over all texts of the array that ``add(total, tokens)`` fills: one array per task, added up as a tree."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = np.zeros(shape, np.float32)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                add(result, tokenize(part))
        yield pa.RecordBatch.from_arrays([pa.array([result.tobytes()], pa.binary())], names=["total"])

    parts = documents.select(text).mapInArrow(total, "total binary").rdd.map(lambda r: np.frombuffer(r.total, np.float32))
    return parts.treeReduce(lambda a, b: a + b, 2 if parts.getNumPartitions() < 1000 else 3).reshape(shape).astype(np.float64)


def choose_classes(contexts: np.ndarray, counts: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Group words that stand next to the same very frequent words, by k-means on the roots of their shares."""
    shares = np.sqrt((contexts + 0.5 * contexts.sum(axis=0) / contexts.sum()) / (contexts.sum(axis=1, keepdims=True) + 0.5))
    centres = [shares[int(counts.argmax())]]
    while len(centres) < min(classes, len(shares)):
        gap = np.min([((shares - c) ** 2).sum(axis=1) for c in centres], axis=0)
        centres.append(shares[int((gap * np.sqrt(counts)).argmax())])
    centres = np.array(centres)
    for _ in range(12):
        group = (shares @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)
        for c in np.unique(group):
            centres[c] = np.average(shares[group == c], axis=0, weights=counts[group == c])
    return group


def score_texts(documents: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """log10 probability of every whole text, under unigrams and under the model.

    Learns from the documents that are not held out, all of them:

    1. Words (A-Z lower-cased, with one end per text) are counted over the corpus.
    2. The ``FREQUENT`` most frequent ones are put into classes by their neighbours.
       All others are classed by shape.
    3. The chance of the next word's class given the words before it is a softmax over
       hashed n-gram and skip features. Each round, every task sums the gradient of its
       texts, and one update follows from the total.
    4. A word's chance is that of its class times its share of the class. Counts of rare
       words are joined, never broadcast; a word not seen in training counts one half.

    A NULL text is empty and holds only its end. Repeated rows are scored each; an
    empty table gives no rows; other columns are left out. Without any training text
    all words are unseen.
    """
    session = documents.sparkSession
    training = documents.where(~held_out).select(text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [tokenize(part) for part in text_slices(batch.column(0))]
            if parts:
                word, first, n = np.unique(np.concatenate([p.word for p in parts]), return_index=True, return_counts=True)
                shape = np.concatenate([p.shape for p in parts])[first]
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(shape, pa.int32()), pa.array(n)], names=["word", "shape", "n"])

    counts = written(training.mapInArrow(count, "word long, shape int, n long").groupBy("word", "shape").agg(F.sum("n").alias("n")), "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    hashes, often = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy().astype(np.float64)
    if not len(hashes):
        hashes, often = np.array([_END]), np.array([0.5])
    seeds = hashes[:32]
    order = np.argsort(hashes)
    words = Vocabulary(hashes[order], often[order], np.zeros(len(order), np.int64))
    seed_of = np.full(len(order), -1)
    seed_of[words.find(seeds)] = np.arange(len(seeds))

    def neighbours(total: np.ndarray, tokens: Tokens, known: Vocabulary = words) -> None:
        at = known.find(tokens.word)
        seed = np.where(at >= 0, seed_of[at], -1)
        flat = total.reshape(-1)
        for gap in (1, 2):
            near = tokens.row[gap:] == tokens.row[:-gap]
            for word, by in ((at[gap:], seed[:-gap]), (at[:-gap], seed[gap:])):
                pair = (word * 32 + by)[near & (word >= 0) & (by >= 0)]
                flat += np.bincount(pair, minlength=len(flat)).astype(np.float32)

    by_shape = {r["shape"]: r for r in counts.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    everything, distinct = sum(r["n"] for r in by_shape.values()), sum(r["v"] for r in by_shape.values())
    top_shape = np.zeros(len(hashes), np.int64) if not top.num_rows else top.column("shape").to_numpy()
    rare_count, rare_words = np.zeros(SHAPES), np.zeros(SHAPES)
    for shape, row in by_shape.items():
        rare_count[shape], rare_words[shape] = row["n"] - often[top_shape == shape].sum(), row["v"] - (top_shape == shape).sum()
    words = words._replace(group=choose_classes(_summed(training, text, (len(order), 32), neighbours), words.count) if top.num_rows else words.group)
    groups = CLASSES + SHAPES
    totals = np.append(np.bincount(words.group, words.count, CLASSES), rare_count)
    bias = np.log((totals + 0.5) / (totals + 0.5).sum())

    def classes_of(tokens: Tokens, known: Vocabulary = words) -> tuple[np.ndarray, np.ndarray]:
        at = known.find(tokens.word)
        return at, np.where(at >= 0, known.group[at], CLASSES + tokens.shape)

    def seen(total: np.ndarray, tokens: Tokens) -> None:
        group = classes_of(tokens)[1]
        for kind in histories(tokens):
            total += np.bincount(kind * groups + group, minlength=total.size).reshape(total.shape).astype(np.float32)

    observed = _summed(training, text, (BUCKETS, groups), seen) if top.num_rows else np.zeros((BUCKETS, groups))
    prior = PRIOR * np.exp(bias)
    weights = 0.5 * (np.log((observed + prior) / (observed.sum(axis=1, keepdims=True) + PRIOR)) - bias)
    for _ in range(ROUNDS if top.num_rows else 0):
        shared = session.sparkContext.broadcast((weights.astype(np.float32), bias.astype(np.float32)))

        def expected(total: np.ndarray, tokens: Tokens, shared=shared) -> None:
            buckets = histories(tokens)
            chances = class_chances(*shared.value, buckets)
            for kind in buckets:
                by = np.argsort(kind.astype(np.uint16), kind="stable")
                first = np.flatnonzero(np.diff(kind[by], prepend=-1))
                total[kind[by[first]]] += np.add.reduceat(chances[by], first, axis=0)

        gradient = observed - (forecast := _summed(training, text, (BUCKETS, groups), expected))
        weights += 1.5 / FEATURES * gradient / (np.maximum(observed, forecast) + PRIOR)
    shared = session.sparkContext.broadcast((words, weights.astype(np.float32), bias.astype(np.float32)))
    inside = np.log10(words.count) - np.log10(np.bincount(words.group, words.count, CLASSES))[words.group]
    outside = -np.log10(rare_count + 0.5 * (rare_words + 1))
    unigram = np.log10(everything + 0.5 * (distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table, base = shared.value
        done = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in text_slices(batch.column(2)):
                tokens, rows = tokenize(part), part.last - part.first
                at, group = classes_of(tokens, known)
                chance = class_chances(table, base, histories(tokens))[np.arange(len(group)), group]
                frequent = at >= 0
                value = np.log10(chance.astype(np.float64)) + np.where(frequent, inside[at], outside[tokens.shape])
                count = np.where(frequent, np.log10(known.count[at] + 0.5), 0.0)
                rare = np.bincount(tokens.row[~frequent], minlength=rows)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)]), pa.int32()), pa.array(tokens.word[~frequent].view(np.int64)))
                size = np.bincount(tokens.row, minlength=rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(done, done + rows)), batch.column(0).slice(part.first, rows), batch.column(1).slice(part.first, rows), pa.array(size),
                    pa.array(size - rare), pa.array(np.bincount(tokens.row, count, rows) - size * unigram), pa.array(np.bincount(tokens.row, value, rows)), lists,
                ], names=["row", "doc_id", "held_out", "n_tokens", "n_frequent", "base", "score", "rare"])
                done += rows

    scored = written(documents.select(F.col(key).cast("long").alias("doc_id"), held_out.alias("held_out"), text).mapInArrow(score, SCORED), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    rare = rare.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("met")
    )
    more, met = F.coalesce("more", F.lit(0.0)), F.coalesce("met", F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.when(F.lit(bool(top.num_rows)), F.col("n_frequent")).otherwise(0) + met).cast("long").alias("n_known"),
        F.lit(everything).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; one fifth is held out from training."""
    return score_texts(read_table(spark, folder, "documents"), fold(F.col("doc_id")) == 1)
