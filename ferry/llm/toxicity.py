"""Toxic spans tagged by a linear-chain conditional random field, summed up per document."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.tables import fold, read_table
from ferry.llm.textbytes import Slice, SpanHash, Words, code_points, find_words, mix, text_slices

BUCKETS = 1 << 18
PREFIXES = (4, 5, 6)
TOXIC_SAMPLE, CLEAN_SAMPLE = 1000, 3000
SAMPLE_BYTES = 1 << 20
STEPS = 20
QUIET = -12.0
SCORED = "doc_id long, held_out boolean, score double, predicted int, spans string"
_MARK = np.zeros(256, bool)
_MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


class ChainModel(NamedTuple):
    """Weights of hashed token features, start and transition potentials, and how a document's strongest token becomes its score."""

    weights: np.ndarray
    start: float
    moves: np.ndarray
    slope: float
    shift: float


QUIET_MODEL = ChainModel(np.full(BUCKETS, -3.0, np.float32), 0.0, np.zeros((2, 2)), 1.0, 0.0)


def token_features(data: np.ndarray, words: Words) -> np.ndarray:
    """Hashed features of each word, one row per kind: the word without closing marks, and its first bytes."""
    hashes, end = SpanHash(data), words.end.copy()
    for _ in range(3):
        end -= (end - words.start > 1) & _MARK[data[end - 1]]
    kinds = [hashes(words.start, end)] + [hashes(words.start, np.minimum(words.start + n, end)) + np.uint64(n) for n in PREFIXES]
    return np.stack(kinds)


def _buckets(features: np.ndarray) -> np.ndarray:
    return (features & np.uint64(BUCKETS - 1)).astype(np.int32)


def _scan(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """r[t] = (a[t] r[t-1] + b[t]) / (c[t] r[t-1] + d[t]) from r = 1.

    The sequence is laid out as columns of equal length. All columns first compose
    their maps in step, the values between columns follow from those, and then all
    columns run in step again from their true first value.
    """
    count = len(a)
    side = max(1, int(count**0.5))
    columns = -(-count // side)
    maps = np.zeros((4, side, columns))
    maps[0] = maps[3] = 1.0
    for kind, values in enumerate((a, b, c, d)):
        padded = np.full(side * columns, 1.0 if kind in (0, 3) else 0.0)
        padded[:count] = values
        maps[kind] = padded.reshape(columns, side).T
    wa, wb, wc, wd = np.ones(columns), np.zeros(columns), np.zeros(columns), np.ones(columns)
    for ma, mb, mc, md in zip(*maps, strict=True):
        wa, wb, wc, wd = ma * wa + mb * wc, ma * wb + mb * wd, mc * wa + md * wc, mc * wb + md * wd
        size = wa + wb + wc + wd
        wa, wb, wc, wd = wa / size, wb / size, wc / size, wd / size
    ratio = np.ones(columns)
    for k in range(1, columns):
        ratio[k] = (wa[k - 1] * ratio[k - 1] + wb[k - 1]) / (wc[k - 1] * ratio[k - 1] + wd[k - 1])
    out = np.empty((side, columns))
    for t, (ma, mb, mc, md) in enumerate(zip(*maps, strict=True)):
        ratio = (ma * ratio + mb) / (mc * ratio + md)
        out[t] = ratio
    return out.T.ravel()[:count]


def marginals(emission: np.ndarray, first: np.ndarray, start: float, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once: log odds of "toxic" per token, with the forward and backward ratios.

    ``first`` marks the first token of each chain, whose value does not depend on the
    token before it; so any number of chains of any length run as one sequence.
    """
    x, m = np.exp(np.clip(emission, -30, 30)), np.exp(moves)
    forward = _scan(np.where(first, 0, x * m[1, 1]), np.where(first, x * np.exp(start), x * m[0, 1]), np.where(first, 0, m[1, 0]), np.where(first, 1, m[0, 0]))
    after, cut = np.append(x[1:], 1.0), np.append(first[1:], True)
    backward = _scan(*[v[::-1] for v in (np.where(cut, 0, after * m[1, 1]), np.where(cut, 1, m[1, 0]), np.where(cut, 0, after * m[0, 1]), np.where(cut, 1, m[0, 0]))])[::-1]
    return np.log(forward) + np.log(backward), forward, backward


def label_tokens(features: list[np.ndarray], toxic: list[np.ndarray], share: float) -> list[np.ndarray]:
    """Which tokens of toxic documents are themselves toxic, slice by slice; ``share`` of the documents are toxic.

    A feature counts as toxic if it stands after so many different words in toxic
    documents, and so rarely in clean ones, that chance explains no feature of the
    sample. Counting neighbours, not documents, keeps copies of a toxic text from
    marking all its words.
    """
    before = np.concatenate([np.append(np.uint64(0), f[0, :-1])[t] for f, t in zip(features, toxic, strict=True)])
    labels = [np.zeros(len(t), bool) for t in toxic]
    if not len(before):
        return labels
    for n in range(1 + len(PREFIXES)):
        words = np.concatenate([f[n][t] for f, t in zip(features, toxic, strict=True)])
        places = np.unique(mix(words ^ mix(before)), return_index=True)[1]
        names, contexts = np.unique(words[places], return_counts=True)
        seen = np.zeros(len(names))
        for f, t in zip(features, toxic, strict=True):
            clean = f[n][~t]
            at = np.minimum(np.searchsorted(names, clean), len(names) - 1)
            seen += np.bincount(at[names[at] == clean], minlength=len(names))
        needed = np.log(100.0 * max(2, len(names))) / -np.log(min(max(share, 1e-9), 0.9))
        marked = contexts - 10 * seen * share / (1 - min(share, 0.9)) >= needed
        for f, t, known in zip(features, toxic, labels, strict=True):
            known[t] |= marked[np.searchsorted(names, f[n][t])]
    return labels


def _gradient(weights: np.ndarray, edges: np.ndarray, buckets: np.ndarray, first: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope of the log likelihood of some labelled chains, for the feature weights and for moves and start."""
    moves = edges[:4].reshape(2, 2)
    emission = weights[buckets].sum(axis=0)
    odds, forward, backward = marginals(emission, first, edges[4], moves)
    miss = labels - 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    follows = ~first[1:]
    x, m = np.exp(np.clip(emission[1:], -30, 30))[follows], np.exp(moves)
    f, b = forward[:-1][follows], backward[1:][follows] * x
    joint = np.stack([m[0, 0] + 0 * f, m[0, 1] * b, m[1, 0] * f, m[1, 1] * f * b])
    seen = np.bincount(labels[:-1][follows] * 2 + labels[1:][follows], minlength=4)
    moved = seen - (joint / joint.sum(axis=0)).sum(axis=1)
    return sum(np.bincount(kind, miss, BUCKETS) for kind in buckets), np.append(moved, miss[first].sum())


def train_chain(texts: pa.Array, toxic: np.ndarray) -> ChainModel:
    """Fit the model to labelled documents; without both kinds of them it scores everything as clean."""
    if toxic.all() or not toxic.any():
        return QUIET_MODEL
    features, rows = [], []
    for part in text_slices(texts):
        words = find_words(part.data, part.offsets)
        if len(words.row):
            features.append(token_features(part.data, words))
            rows.append((words.row + part.first).astype(np.int32))
    if not rows:
        return QUIET_MODEL
    labels = label_tokens(features, [toxic[r] for r in rows], toxic.mean())
    slices = [(_buckets(features.pop(0)), np.diff(r, prepend=-1) > 0, y) for r, y in zip(rows, labels, strict=True)]
    weights, squares = np.full(BUCKETS, -1.0), np.full(BUCKETS, 1e-6)
    edges, edge_squares = np.zeros(5), np.full(5, 1e-6)  # four moves, then the start
    for _ in range(STEPS):
        slope, push = -0.01 * weights, -0.01 * edges
        for buckets, first, known in slices:
            more, moved = _gradient(weights, edges, buckets, first, known)
            slope += more
            push += moved
        squares += slope**2
        weights += slope / np.sqrt(squares)
        edge_squares += push**2
        edges += 0.5 * push / np.sqrt(edge_squares)
    moves, start = edges[:4].reshape(2, 2), float(edges[4])
    strongest = np.full(len(toxic), QUIET)
    for (buckets, first, _), row in zip(slices, rows, strict=True):
        odds = marginals(weights[buckets].sum(axis=0), first, start, moves)[0]
        np.maximum.at(strongest, row, np.clip(odds, QUIET, -QUIET))
    slope, shift = 1.0, 0.0
    for _ in range(50):  # logistic regression on one value, by damped Newton steps
        chance = 1 / (1 + np.exp(-(slope * strongest + shift)))
        spread = chance * (1 - chance) + 1e-6
        gradient = np.array([((toxic - chance) * strongest).sum() - slope, (toxic - chance).sum()])
        curve = np.array([[(spread * strongest**2).sum() + 1, (spread * strongest).sum()], [(spread * strongest).sum(), spread.sum() + 1e-3]])
        step = np.clip(np.linalg.solve(curve, gradient), -0.5, 0.5)
        slope, shift = slope + step[0], shift + step[1]
    return ChainModel(weights.astype(np.float32), start, moves, slope, shift)


def learn_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ChainModel:
    """Fit the model on at most ``TOXIC_SAMPLE`` toxic and ``CLEAN_SAMPLE`` clean labelled documents, chosen by a hash of their key.

    Of rows that share a key the smallest text counts; texts over ``SAMPLE_BYTES`` are not learned from.
    """
    known = labels.select(F.col(key).alias("labelled"), F.col(label).cast("int").alias("mark"))
    known = known.select("labelled", "mark", F.xxhash64("labelled").alias("turn"))
    sample = known.where("mark = 1").orderBy("turn", "labelled").limit(TOXIC_SAMPLE).union(known.where("mark = 0").orderBy("turn", "labelled").limit(CLEAN_SAMPLE))
    rows = documents.select(F.col(key).alias("labelled"), F.coalesce(F.col(text), F.lit("")).alias("body")).join(F.broadcast(sample), "labelled")
    rows = rows.where(F.octet_length("body") <= SAMPLE_BYTES).groupBy("labelled", "mark").agg(F.min("body").alias("body"))
    rows = rows.select("labelled", "body", "mark").toArrow().sort_by("labelled")
    body = rows.column("body").combine_chunks()
    body = body.chunk(0) if isinstance(body, pa.ChunkedArray) else body
    return train_chain(body, rows.column("mark").to_numpy().astype(bool))


def score_toxicity(documents: DataFrame, model: ChainModel, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score from 0 to 1, verdict and toxic spans of every document, in its whole text.

    The score rises with the most surely toxic token; ``spans`` lists ``start:end`` in
    code points of all tokens that are more likely toxic than not. NULL, empty and
    blank texts have no token and get the lowest score. Repeated rows are scored each;
    an empty table gives no rows; other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(2)):
                value, row, start, end = rate_slice(shared.value, part)
                spans = [""] * len(value)
                for r, a, b in zip(row.tolist(), start.tolist(), end.tolist(), strict=True):
                    spans[r] += f"{',' if spans[r] else ''}{a}:{b}"
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, len(value)), batch.column(1).slice(part.first, len(value)),
                    pa.array(value), pa.array((value >= 0.5).astype(np.int32)), pa.array(spans, pa.string()),
                ], names=["doc_id", "held_out", "score", "predicted", "spans"])

    return documents.select(F.col(key).cast("long"), held_out, text).mapInArrow(score, SCORED)


def rate_slice(model: ChainModel, part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Score of each row of a slice; then row, start and end (code points) of its toxic tokens."""
    words, strongest = find_words(part.data, part.offsets), np.full(part.last - part.first, QUIET)
    hit = np.zeros(0, np.int64)
    if len(words.row):
        emission = model.weights[_buckets(token_features(part.data, words))].sum(axis=0, dtype=np.float64)
        first = np.diff(words.row, prepend=-1) > 0
        odds = marginals(emission, first, model.start, model.moves)[0]
        begin = np.flatnonzero(first)
        strongest[words.row[begin]] = np.clip(np.maximum.reduceat(odds, begin), QUIET, -QUIET)
        hit = np.flatnonzero(odds > 0)
    row = words.row[hit]
    places = (code_points(part.data, part.offsets, row, at[hit]) for at in (words.start, words.end))
    return 1 / (1 + np.exp(-(model.slope * strongest + model.shift))), row, *places


def drop_toxic(documents: DataFrame, model: ChainModel, text: str = "text") -> DataFrame:
    """The documents, with all their columns, that score below 0.5. No row is moved.

    NULL, empty and blank texts get the lowest score, so they stay; an empty table stays empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [rate_slice(shared.value, part)[0] for part in text_slices(batch.column(text))]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) < 0.5))

    return documents.mapInArrow(keep, documents.schema)


def rate_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from four fifths of the labelled documents and score all documents; the last fifth is held out."""
    held_out = fold(F.col("doc_id")) == 0
    return score_toxicity(documents, learn_toxicity(documents, labels.where(~held_out)), held_out)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents."""
    return rate_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
