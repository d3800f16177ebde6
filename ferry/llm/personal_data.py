"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for spans that they miss."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 1000
SAMPLE_CHARACTERS, SAMPLE_RUNS, SAMPLE_WORDS = 20_000, 2000, 40
LONGEST = 5
BUCKETS = 1 << 14
EPOCHS = 6
MARGIN = 2.0
FOUND = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

# The last part of an address; its first part is read backwards from the @, so long runs without one cost nothing.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGE = "\"'([{<>}]).,;:!?"


class Span(NamedTuple):
    """A piece of personal data: kind by number, and code points."""

    kind: int
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that do not overlap, without those that fail their check."""
    spans, last = [], 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            spans.append(Span(0, start, match.end()))
            last = match.end()
    spans += [Span(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(Span(2, *match.span()))
    return spans + [Span(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def islands(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words around digits and @, each word without enclosing marks. All other words are surely outside."""
    run: list[tuple[int, int]] = []
    before, gap = None, 2
    for match in _WORD.finditer(text):
        start, end = match.span()
        while end - start > 1 and text[end - 1] in _EDGE:
            end -= 1
        while end - start > 1 and text[start] in _EDGE:
            start += 1
        if "@" in match[0] or any(c in "0123456789" for c in match[0]):
            if gap > 1:
                if run:
                    yield run
                run = [before] if before else []
            run.append((start, end))
            gap = 0
        else:
            gap += 1
            if gap == 1:
                run.append((start, end))
        before = (start, end) if gap != 1 else None
    if run:
        yield run


def _shape(piece: str) -> str:
    """Characters by class, runs of letters shortened to one, so that spans of one form look alike."""
    classes = "".join("9" if c in "0123456789" else "a" if c.isalpha() else " " if c.isspace() else c for c in piece)
    return re.sub("a+", "a", classes)


def span_features(text: str, start: int, end: int, words: int) -> list[int]:
    """Hashed features of a whole candidate span."""
    piece = text[start:end]
    shape = _shape(piece)
    digits = sum(c in "0123456789" for c in piece)
    names = (
        f"shape {shape}", f"runs {re.sub('9+', '9', shape)}", f"digits {min(digits, 20)}", f"words {words}",
        f"first {shape[:1]} last {shape[-1:]}", f"at {piece.count('@')} {'.' in piece}", f"marks {''.join(sorted(set(shape) - {'9', 'a'}))}",
        f"plus {piece[:1] == '+'} {min(digits, 20)}", f"luhn {digits >= 12 and luhn(''.join(c for c in piece if c in '0123456789'))}",
    )
    return [int.from_bytes(hashlib.blake2b(n.encode(), digest_size=4).digest()) % BUCKETS for n in names]


class SpanModel:
    """Weights per kind (the last kind is "outside") of span features and of neighbouring kinds."""

    def __init__(self):
        self.weights = np.zeros((BUCKETS, len(KINDS) + 1))
        self.moves = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def scores(self, features: list[list[list[int]]]) -> list[np.ndarray]:
        """Score of every candidate that ends at each word, by length and kind; only one word at a time is outside."""
        result = []
        for ending in features:
            table = np.stack([self.weights[f].sum(axis=0) for f in ending])
            table[1:, -1] = -np.inf
            result.append(table)
        return result

    def best(self, features: Iterable[list[list[int]]]) -> list[tuple[int, int, int]]:
        """(first word, last word, kind) of the best segmentation: boundaries and kinds are chosen together.

        Features are read one word at a time, so that a long run never holds all of them.
        """
        best, back = [np.zeros(len(self.moves))], []
        best[0][:-1] = -np.inf
        for end, ending in enumerate(features):
            table = self.scores([ending])[0]
            options = np.stack([(best[end - n][:, None] + self.moves).max(axis=0) + table[n] for n in range(len(table))])
            back.append(options.argmax(axis=0))
            best.append(options.max(axis=0))
        segments, end, kind = [], len(back), int(best[-1].argmax())
        while end > 0:
            length = int(back[end - 1][kind]) + 1
            segments.append((end - length, end - 1, kind))
            end -= length
            kind = int((best[end] + self.moves[:, kind]).argmax())
        return segments[::-1]

    def learn(self, features: list[list[list[int]]], gold: list[tuple[int, int, int]], rate: float) -> None:
        """One gradient step on the log likelihood of a labelled run, from forward and backward sums over all segmentations."""
        tables, size = self.scores(features), len(features)
        outside = len(self.moves) - 1
        forward, backward = np.full((size + 1, outside + 1), -np.inf), np.full((size + 1, outside + 1), -np.inf)
        forward[0, outside], backward[size] = 0.0, 0.0
        entered = np.full((size, outside + 1), -np.inf)
        for end in range(size):
            entered[end] = np.logaddexp.reduce(forward[end][:, None] + self.moves, axis=0)
            forward[end + 1] = np.logaddexp.reduce([entered[end - n] + t for n, t in enumerate(tables[end])], axis=0)
        for start in range(size - 1, -1, -1):
            after = np.logaddexp.reduce([tables[start + n][n] + backward[start + n + 1] for n in range(min(LONGEST, size - start))], axis=0)
            backward[start] = np.logaddexp.reduce(self.moves + after, axis=1)
        total = np.logaddexp.reduce(forward[size])
        for end, table in enumerate(tables):
            for n, scores in enumerate(table):
                chance = np.exp(entered[end - n] + scores + backward[end + 1] - total)
                np.subtract.at(self.weights, features[end][n], rate * chance)
        before = outside
        for first, last, kind in gold:
            np.add.at(self.weights, (features[last][last - first], kind), rate)
            self.moves[before, kind] += 0.1 * rate
            best = int(forward[first].argmax())
            self.moves[best, kind] -= 0.1 * rate
            before = kind


def _candidates(text: str, run: list[tuple[int, int]]) -> Iterator[list[list[int]]]:
    """For each word, the features of all spans that end there."""
    for end in range(len(run)):
        yield [span_features(text, run[end - n][0], run[end][1], n + 1) for n in range(min(LONGEST, end + 1))]


def train_spans(texts: list[str]) -> SpanModel:
    """Fit the model to texts whose spans the patterns have labelled."""
    examples = []
    for text in texts:
        known = {(s.start, s.end): s.kind for s in pattern_spans(text)}
        for run in islands(text):
            gold, word = [], 0
            while word < min(len(run), SAMPLE_WORDS):
                hit = next((n for n in range(min(LONGEST, len(run) - word)) if (run[word][0], run[word + n][1]) in known), None)
                gold.append((word, word + (hit or 0), len(KINDS) if hit is None else known[run[word][0], run[word + hit][1]]))
                word += 1 + (hit or 0)
            examples.append((list(_candidates(text, run[:word])), gold))
    model = SpanModel()
    for epoch in range(EPOCHS):
        for features, gold in examples[:SAMPLE_RUNS]:
            model.learn(features, gold, 0.3 / (1 + epoch))
    return model


def model_spans(model: SpanModel, text: str, known: list[Span]) -> list[Span]:
    """Spans that only the model finds: clearly better than "outside", and clear of the known ones."""
    found = []
    for run in islands(text):
        if all(any(s.start < end and start < s.end for s in known) or not any(c in "@0123456789" for c in text[start:end]) for start, end in run):
            continue
        for first, last, kind in model.best(_candidates(text, run)):
            start, end = run[first][0], run[last][1]
            if kind < len(KINDS) and not any(s.start < end and start < s.end for s in known):
                inside = model.weights[span_features(text, start, end, last - first + 1), kind].sum()
                outside = sum(model.weights[span_features(text, *word, 1), -1].sum() for word in run[first : last + 1])
                if inside - outside > MARGIN:
                    found.append(Span(kind, start, end))
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in sorted(spans))


def find_personal_data(documents: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Email and IP addresses, card and phone numbers of every whole text.

    Counts and ``base_sha256`` describe the spans that the patterns find; ``spans`` adds
    those that only the model finds, such as numbers written in an unusual form. The
    model scores whole spans of up to ``LONGEST`` words and picks boundaries and kinds
    together. It is fitted to the pattern spans of at most ``sample`` documents of less than
    ``SAMPLE_CHARACTERS`` that hold digits or an @, chosen by a hash: to the first
    ``SAMPLE_WORDS`` words of their first ``SAMPLE_RUNS`` runs. Every document is searched whole.

    Spans are ``kind:start:end`` in code points, by kind and start. NULL and empty
    texts have none. Repeated rows are searched each; an empty table gives no rows;
    other columns are left out.
    """
    session = documents.sparkSession
    marked = documents.where(F.col(text).rlike(r"@[A-Za-z0-9]|[0-9]{3}") & (F.length(text) < SAMPLE_CHARACTERS)).select(F.xxhash64(key, text).alias("turn"), F.col(text).alias("body"))
    turns = marked.select("turn").distinct().orderBy("turn").limit(sample)  # hashes first, so that only the chosen texts move
    chosen = marked.join(F.broadcast(turns), "turn").dropDuplicates(["turn"]).orderBy("turn").collect()
    shared = session.sparkContext.broadcast(train_spans([row["body"] for row in chosen]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        nothing = (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            rows = [nothing] * len(texts)
            for i in np.flatnonzero(pc.match_substring_regex(texts, "[@0-9]").to_numpy(zero_copy_only=False)).tolist():
                body = texts[i].as_py()
                base = pattern_spans(body)
                counts = [sum(s.kind == k for s in base) for k in range(len(KINDS))]
                rows[i] = (*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(base + model_spans(model, body, base)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.string()] * 2, strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return documents.select(F.col(key).cast("long"), text).mapInArrow(find, FOUND)


def find_document_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all documents."""
    return find_personal_data(read_table(spark, folder, "documents"))
