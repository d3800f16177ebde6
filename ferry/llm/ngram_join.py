"""Documents joined by the Jaccard similarity of their word n-grams, through T-occurrence search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.components import connected_components
from ferry.llm.tables import read_table, written
from ferry.llm.textbytes import Slice, find_words, mix, text_slices, word_hashes

WORDS = 5
PERCENT = 75
COMMON = 1 << 20
UNIT_SHINGLES = 2_000_000
LONG_LISTS = 0.5
SHORT_LIST = 12
LEAST_PARTS = 16
RAREST = COMMON.bit_length() + 1


def shingle_sets(part: Slice, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct word n-grams of every row of a slice, sorted; a row with fewer words has one, all its words."""
    found = find_words(part.data, part.offsets)
    hashes = word_hashes(part.data, found)
    count = np.bincount(found.row, minlength=part.last - part.first)
    first = np.cumsum(count) - count
    size = np.minimum(count, words)[found.row]
    full = np.arange(len(hashes)) + size <= (first + count)[found.row]
    at, size = np.flatnonzero(full), size[full].astype(np.uint64)
    value = size.copy()
    for k in range(words):
        inside = k < size
        value = np.where(inside, mix(value * np.uint64(31) + hashes[np.minimum(at + k, len(hashes) - 1)]), value)
    order = np.lexsort((value, found.row[at]))
    row, value = found.row[at][order], value[order]
    keep = np.ones(len(row), bool)
    keep[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[keep], value[keep]


def row_key(key: Column, text: Column) -> Column:
    """Hash that tells rows apart even where their key is repeated or missing."""
    return F.xxhash64(key, text)


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size and set signature of each document, then the shingles that several documents of a batch hold."""
    for batch in batches:
        held = []
        for part in text_slices(batch.column(1)):
            row, value = shingle_sets(part, words)
            size = np.bincount(row, minlength=part.last - part.first)
            sums = np.zeros(len(row) + 1, np.uint64)
            np.cumsum(mix(value + np.uint64(1)), out=sums[1:])
            end = np.cumsum(size)
            held.append(value)
            node = mix(sums[end] - sums[end - size] + size.astype(np.uint64)).view(np.int64)
            yield _rows(*(batch.column(i).slice(part.first, part.last - part.first) for i in (0, 2)), size, node)
        if held:
            value, count = np.unique(np.concatenate(held), return_counts=True)
            often = count >= 2
            nothing = pa.nulls(int(often.sum()), pa.int64())
            yield _rows(nothing, nothing, -count[often], value[often].view(np.int64))


def _rows(ids: pa.Array, keys: pa.Array, size: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, keys, pa.array(size, pa.int64()), pa.array(node)], names=["doc_id", "row_key", "size", "node"])


def most_apart(total: int | np.ndarray | str, percent: int) -> int | np.ndarray | str:
    """How many n-grams at most only one of two linked sets holds, given the sum of their sizes; SQL for SQL."""
    if isinstance(total, str):
        return f"(({total}) * {100 - percent}L div {100 + percent})"
    return total * (100 - percent) // (100 + percent)


def level_parts(level: int, percent: int) -> int:
    """Parts of a set at a level: more than two linked sets of that level can differ in, and few of them empty."""
    times = max(1, -(-200 * (100 - percent) // percent**2))
    return max(LEAST_PARTS * times, (5 * times << level) // 4)


def part_keys(row: np.ndarray, value: np.ndarray, weight: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of the parts by which linked sets find each other; ``row`` and ``value`` are sorted, ``weight`` is higher for rarer n-grams.

    Sets of like size, those of a level, are cut into equally many parts by the leading
    bits of their n-grams. An n-gram that only one of two sets holds changes one part,
    so linked sets have all parts but a few in common. Each set keeps the heaviest
    parts, one more than can differ: two linked sets then keep a common one. As a part
    mostly holds several n-grams, sets seldom share one by chance.
    """
    size = np.bincount(row)
    level = np.frexp(size)[1] - 1
    lowest = np.frexp(-(-size * percent // 100))[1] - 1
    keep = most_apart(size + size * 100 // percent, percent) + 1
    sums = np.zeros(len(row) + 1, np.uint64)
    np.cumsum(mix(value + np.uint64(1)), out=sums[1:])
    rows, keys = [], []
    for at in range(max(int(lowest[size > 0].min()), 0), int(level.max()) + 1):
        chosen = np.flatnonzero(((lowest <= at) & (at <= level))[row])
        if not len(chosen):
            continue
        parts, salt = level_parts(at, percent), mix(np.array([at + 1], np.uint64))
        place = ((value[chosen] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        cell = row[chosen] * parts + place
        start = np.flatnonzero(np.diff(cell, prepend=-1))
        end = chosen[np.append(start[1:], len(chosen)) - 1] + 1
        key = mix((sums[end] - sums[chosen[start]]) ^ salt)
        heavy = np.add.reduceat(weight[chosen], start)
        owner = row[chosen[start]]
        order = np.argsort(owner * (int(heavy.max()) + 1) + heavy.max() - heavy, kind="stable")
        count = np.bincount(owner, minlength=len(size))
        first = np.cumsum(count) - count
        kept = order[np.arange(len(owner)) - first[owner] < keep[owner]]
        rows.append(owner[kept])
        keys.append(key[kept])
        for short in np.flatnonzero((count > 0) & (count < keep)).tolist():  # empty parts are the lightest
            held = cell[start[first[short] : first[short] + count[short]]] - short * parts
            empty = np.setdiff1d(np.arange(parts), held)[: keep[short] - count[short]]
            rows.append(np.full(len(empty), short))
            keys.append(mix(empty.astype(np.uint64) ^ mix(salt)))
    return np.concatenate(rows), np.concatenate(keys)


def _parts(batches: Iterator[pa.RecordBatch], words: int, percent: int, common: np.ndarray, weight: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The parts of each document by which linked ones find each other; once per batch for copies."""
    for batch in batches:
        met: set[int] = set()
        for part in text_slices(batch.column(0)):
            row, value = shingle_sets(part, words)
            size = np.bincount(row, minlength=part.last - part.first)
            sums = np.zeros(len(row) + 1, np.uint64)
            np.cumsum(mix(value + np.uint64(1)), out=sums[1:])
            end = np.cumsum(size)
            node = mix(sums[end] - sums[end - size] + size.astype(np.uint64)).view(np.int64)
            new = np.array([n not in met and not met.add(n) for n in node.tolist()], bool)[row]
            row, value = row[new], value[new]
            if not len(row):
                continue
            heavy = np.full(len(value), RAREST)
            if len(common):
                at = np.minimum(np.searchsorted(common, value), len(common) - 1)
                heavy = np.where(common[at] == value, weight[at], RAREST)
            owner, key = part_keys(row, value, heavy, percent)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(size[owner], pa.int32()), pa.array(node[owner])], names=["part", "size", "node"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The whole shingle set of each document, packed."""
    for batch in batches:
        for part in text_slices(batch.column(1)):
            row, value = shingle_sets(part, words)
            size = np.bincount(row, minlength=part.last - part.first)
            offsets = np.concatenate([[0], np.cumsum(size * 8)]).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(value.tobytes())])
            keys = [batch.column(i).slice(part.first, part.last - part.first) for i in (0, 2)]
            yield pa.RecordBatch.from_arrays([*keys, packed], names=["node", "unit", "shingles"])


def occurrence_links(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Group number of each set after joining all pairs with 100 * overlap >= percent * union.

    Sets are searched from small to large against the smaller ones. A match must occur
    in T of a set's inverted lists. The longest lists are set aside: the short ones are
    merged, sets that occur often enough to still reach T are looked up in the long
    lists by binary search. Sets already in the searched set's group are not looked up.
    """
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    size = size[order]
    tokens, owner = np.concatenate([sets[i] for i in order]), np.repeat(np.arange(len(order)), size)
    by_token = np.argsort(tokens, kind="stable")
    lists = owner[by_token]
    names, start, inverse, length = np.unique(tokens[by_token], return_index=True, return_inverse=True, return_counts=True)
    of_token = np.empty(len(tokens), np.int64)
    of_token[by_token] = inverse
    # Place of each entry in its own list: the entries before it belong to smaller sets.
    before = np.empty(len(tokens), np.int64)
    before[by_token] = np.arange(len(tokens)) - start[inverse]
    ends = np.cumsum(size)
    group, members = np.arange(len(size)), {}
    for x in np.flatnonzero(np.maximum.reduceat(before, ends - size) > 0).tolist():
        span = slice(ends[x] - size[x], ends[x])
        earlier, begin = before[span], start[of_token[span]]
        needed = -(-percent * int(size[x]) // 100)
        if np.count_nonzero(earlier) < needed:
            continue
        ranked = np.argsort(-earlier, kind="stable")
        aside = min(int(needed * LONG_LISTS), needed - 1)
        long, short = ranked[:aside], ranked[aside:]
        short = short[earlier[short] > 0]
        counts = earlier[short]
        entries = np.repeat(begin[short] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        found, occurs = np.unique(lists[entries], return_counts=True)
        keep = (occurs >= needed - aside) & (size[found] * 100 >= percent * size[x]) & (group[found] != group[x])
        found, occurs = found[keep], occurs[keep]
        for at, count in zip(begin[long].tolist(), earlier[long].tolist(), strict=True):
            if not len(found):
                break
            entries = lists[at : at + count]
            place = np.minimum(np.searchsorted(entries, found), count - 1) if count else 0
            occurs = occurs + (entries[place] == found if count else 0)
        for y in found[occurs * 100 >= percent * (size[found] + size[x] - occurs)].tolist():
            a, b = int(group[x]), int(group[y])
            if a != b:
                one, two = members.pop(a, [a]), members.pop(b, [b])
                (a, one), (b, two) = sorted(((a, one), (b, two)), key=lambda g: -len(g[1]))
                group[two] = a
                members[a] = one + two
    result = np.empty(len(order), np.int64)
    result[order] = order[group]
    return result


def join_similar(
    documents: DataFrame, words: int = WORDS, percent: int = PERCENT, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Size of every document's n-gram set, and the smallest key it reaches through links.

    Two documents link when ``100 * intersection >= percent * union`` of their distinct
    word n-grams (A-Z lower-cased). No link is lost and no pairs are listed:

    1. Equal sets become one node, so copies cost one row each.
    2. Nodes that share enough of their parts (:func:`part_keys`), and are close enough in size,
       may link. Components of such nodes form cells; linked nodes always lie in one cell.
    3. Each cell is searched by :func:`occurrence_links`. A cell with more n-grams than
       a task should hold is cut into blocks by size, and every two blocks that can
       hold a link are searched together.

    ``row_key`` names each row by :func:`row_key`, and ``kept_key`` is that of the one row
    that stands for its group: the one with the smallest key.

    Texts that are NULL, empty or blank have size 0 and link with nothing, not even
    with each other. Repeated rows are copies of each other. Rows that share a key but
    not the text, or have a NULL key, are compared like all others; a group without any
    key has a NULL ``component_id``. An empty table gives no rows; other columns are
    left out.
    """
    session = documents.sparkSession
    source = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), row_key(F.col(key).cast("long"), F.col(text)).alias("row_key"))
    first = written(source.mapInArrow(lambda b: _signatures(b, words), "doc_id long, row_key long, size long, node long"), "ngram-nodes")
    nodes = first.where("size >= 0")
    often = first.where("size < 0").groupBy("node").agg(F.sum("size").alias("size")).orderBy("size", "node").limit(COMMON).toArrow()
    common = often.column("node").to_numpy().astype(np.int64).view(np.uint64)
    by_value = np.argsort(common)
    weight = np.frexp(by_value + 1)[1]  # 1 for the most frequent of them
    frequent = session.sparkContext.broadcast((common[by_value], weight))

    parts = source.select("text").mapInArrow(lambda b: _parts(b, words, percent, *frequent.value), "part long, size int, node long")
    cells = connected_components(_candidates(parts, percent), "ngram-cells")
    smallest_row = F.coalesce(F.min_by("row_key", "doc_id"), F.min("row_key"))
    representatives = nodes.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), smallest_row.alias("row_key"), F.first("size").alias("size"))
    placed = written(_units(cells.join(representatives, "node"), percent), "ngram-units")
    texts = source.join(placed.hint("merge"), "row_key").select("node", "text", "unit")
    sets = texts.mapInArrow(lambda b: _sets(b, words), "node long, unit string, shingles binary")

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("node").to_numpy()
        kept = np.unique(ids, return_index=True)[1]
        packed = table.column("shingles").to_pylist()
        group = occurrence_links([np.frombuffer(packed[i], np.uint64) for i in kept], percent)
        ids = ids[kept]
        return pa.table({"a": ids, "b": ids[group]})

    links = sets.groupBy("unit").applyInArrow(search, "a long, b long")
    joined = connected_components(links, "ngram-links").withColumnRenamed("node", "member")
    members = representatives.join(joined, F.col("node") == F.col("member"), "left").select("node", "doc_id", "row_key", F.coalesce("component", "node").alias("component"))
    smallest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"), smallest_row.alias("kept_key"))
    named = members.join(smallest, "component").select(F.col("node").alias("member"), "component_id", "kept_key")
    return nodes.join(named, (F.col("node") == F.col("member")) & (F.col("size") > 0), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        "row_key", F.coalesce("kept_key", "row_key").alias("kept_key"),
    )


def _candidates(parts: DataFrame, percent: int) -> DataFrame:
    """Edges whose components hold every two nodes that may link.

    Nodes of a and b n-grams that link differ in ``most_apart(a + b)`` parts at most. The
    smaller one keeps more parts than that when b is not the largest size it can link
    with, so the nodes share the rest of them. Short lists count this for each pair. The
    nodes of a long list are all tied to its smallest one instead, which keeps its pairs
    together and needs few rounds to find the components.
    """
    ordered = Window.partitionBy("part").orderBy("size", "node")
    whole = Window.partitionBy("part")
    lists = parts.withColumn("copy", F.lag("node").over(ordered)).where("copy IS NULL OR copy != node")
    lists = lists.withColumns({"length": F.count("*").over(whole), "least": F.min("node").over(whole)}).where("length > 1")
    earlier = F.collect_list(F.struct(F.col("node").alias("b"), F.col("size").alias("smaller"))).over(ordered.rowsBetween(1 - SHORT_LIST, -1))
    tie = F.array(F.struct(F.col("least").alias("b"), F.col("size").alias("smaller")))
    earlier = F.when(F.col("length") > SHORT_LIST, tie).otherwise(earlier)
    pairs = (
        lists.withColumn("earlier", earlier).where("size(earlier) > 0")
        .select(F.col("node").alias("a"), "size", (F.col("length") > SHORT_LIST).alias("tied"), F.inline("earlier"))
        .where(f"smaller * 100L >= size * {percent}L")
    )
    kept = most_apart(f"smaller + smaller * 100L div {percent}", percent)
    return (
        pairs.groupBy("a", "b", "size", "smaller").agg(F.count("*").alias("shared"), F.max("tied").alias("tied"))
        .where(f"tied OR shared > {kept} - {most_apart('size + smaller', percent)}").select("a", "b")
    )


def _units(cells: DataFrame, percent: int) -> DataFrame:
    """Search units: small cells are dealt together, large ones cut into pairs of blocks by size."""
    upto = Window.partitionBy("component").orderBy("size", "node").rowsBetween(Window.unboundedPreceding, 0)
    blocks = cells.withColumn("block", F.floor(F.sum("size").over(upto) / UNIT_SHINGLES).cast("long"))
    spans = blocks.groupBy("component", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"), F.sum("size").alias("shingles"))
    total = spans.agg(F.sum("shingles")).first()[0] or 0
    units = max(1, 4 * total // UNIT_SHINGLES)
    large = spans.where("block > 0").select("component").distinct().withColumn("large", F.lit(True))
    marked = blocks.join(large, "component", "left")
    dealt = F.concat(F.lit("dealt-"), F.pmod(F.xxhash64("component"), F.lit(units)))
    small = marked.where("large IS NULL").select("row_key", "node", dealt.alias("unit"))
    spans = spans.join(large, "component")
    pairs = spans.select("component", F.col("block").alias("one"), "high").join(
        spans.select(F.col("component").alias("in"), F.col("block").alias("two"), "low"),
        (F.col("component") == F.col("in")) & (F.col("one") <= F.col("two")) & (F.col("high") * 100 >= F.col("low") * percent),
    )
    unit = F.concat_ws("-", "component", "one", "two")
    pairs = pairs.select("component", unit.alias("unit"), F.explode(F.array_distinct(F.array("one", "two"))).alias("block"))
    return small.union(marked.where("large").join(pairs, ["component", "block"]).select("row_key", "node", "unit"))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the class of near copies they belong to: 5-word shingles, Jaccard similarity of 0.75 or more."""
    return join_similar(read_table(spark, folder, "documents"))
