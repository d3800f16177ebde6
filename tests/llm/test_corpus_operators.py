"""The corpus operators against plain Python versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ferry.llm import ngram_join, textbytes
from ferry.llm.components import connected_components
from ferry.llm.decontamination import drop_contaminated, match_passages
from ferry.llm.language_model import score_texts
from ferry.llm.mixing import mix_sources
from ferry.llm.ngram_join import join_similar, occurrence_links, part_keys
from ferry.llm.personal_data import SpanModel, find_personal_data, model_spans, pattern_spans, span_features
from ferry.llm.repeated_text import merge_runs, remove_repeats
from ferry.llm.sharding import assign_shards
from ferry.llm.token_counts import count_tokens
from ferry.llm.toxicity import drop_toxic, learn_toxicity, marginals, rate_toxicity
from ferry.llm.vector_search import nearest_vectors

WORDS = [f"{a}{b}" for a in ("ba", "ce", "di", "fo", "gu", "ha", "ki", "lo") for b in ("n", "r", "st", "ll", "mé", "p", "t")]


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Prose, copies, edited copies, shared passages; NULL, empty, blank and long texts; a NULL source; a clashing extra column."""
    shared = prose(99, 20)
    texts = [prose(i, 60) for i in range(30)] + [prose(3, 60), prose(3, 60).upper(), prose(4, 60) + " new", f"{prose(40, 9)} {shared}", f"{shared} {prose(41, 30)}"]
    texts += [None, "", " \n ", "one two", "one two", prose(7, 5000), "x" * 3000]
    rows = [(i, t, "en", None if i % 9 == 4 else f"s{i % 3}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int").repartition(3).cache()


def texts_of(df) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in df.collect()}


def test_a_slice_without_bytes_in_a_fresh_worker(monkeypatch):
    """The first texts that a worker meets may all be NULL or empty."""
    monkeypatch.setattr(textbytes, "_POWERS", {})
    for part in textbytes.text_slices(pa.array([None, "", None])):
        assert not len(textbytes.word_hashes(part.data, textbytes.find_words(part.data, part.offsets)))


def test_join_similar_finds_every_link(documents):
    sets = {}
    for key, text in texts_of(documents).items():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in join_similar(documents).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}


def test_rows_with_repeated_or_missing_keys_are_compared_like_others(spark):
    bridge = prose(1, 60).split()
    texts = [(1, prose(2, 60)), (1, prose(3, 60)), (5, prose(3, 60) + " new"), (None, " ".join(bridge)), (7, " ".join(bridge[4:])), (8, " ".join(bridge[:-4])), (None, prose(4, 40)), (9, None), (9, None)]
    df = spark.createDataFrame([(k, t, "en", "s", 0) for k, t in texts], "doc_id long, text string, lang string, source string, row_key int")
    rows = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in join_similar(df).collect()}
    assert rows == {(1, 56, 1), (5, 57, 1), (None, 56, 7), (7, 52, 7), (8, 52, 7), (None, 36, None), (9, 0, 9)}
    kept = corpus_pipeline.remove_near_copies(spark, df, "")
    assert kept.columns == df.columns
    assert sorted(((r["doc_id"] or 0, r["text"] or "") for r in kept.collect())) == sorted([(1, prose(2, 60)), (1, prose(3, 60)), (7, " ".join(bridge[4:])), (0, prose(4, 40)), (9, "")])


def test_occurrence_links_match_all_pairs():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 25))).astype(np.uint64) for _ in range(120)]
    found = occurrence_links(sets, 50)
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 2 * len(np.intersect1d(sets[a], sets[b])) >= len(np.union1d(sets[a], sets[b])):
                group = [group[a] if g == group[b] else g for g in group]
    assert len({(g, f) for g, f in zip(group, found.tolist(), strict=True)}) == len(set(group)) == len(set(found.tolist()))


@pytest.mark.parametrize("percent", [50, 75, 90])
def test_linked_sets_always_share_a_part(percent):
    rng = np.random.default_rng(percent)
    for common in [*range(1, 70), 127, 128, 170, 171, 500, 1400]:
        apart = common * (100 - percent) // percent  # the most that two linked sets may not share
        for one in {0, apart // 3, apart // 2, apart}:
            drawn = rng.integers(0, 1 << 64, common + apart, np.uint64)
            sets = [np.sort(s) for s in (drawn[: common + one], np.concatenate([drawn[:common], drawn[common + one :]]))]
            value = np.concatenate(sets)
            row, key = part_keys(np.repeat([0, 1], [len(s) for s in sets]), value, 1 + (value % np.uint64(7)).astype(np.int64), percent)
            assert np.isin(key[row == 0], key[row == 1]).any(), (common, apart, one)


def test_documents_that_share_only_short_phrases_are_not_searched_together(spark, monkeypatch):
    chosen = random.Random(3)
    phrases = [prose(1000 + i, 5) for i in range(600)]
    rows = [(i, " ".join(chosen.sample(phrases, 80))) for i in range(150)]  # each phrase lies in about 20 documents
    found = []
    monkeypatch.setattr(ngram_join, "COMMON", 1)  # as in a corpus with far more repeated phrases than are counted
    monkeypatch.setattr(ngram_join, "connected_components", lambda edges, label: found.append(edges.count()) or connected_components(edges, label))
    assert {r["component_id"] for r in join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == set(range(150))
    assert found == [0, 0]


def test_repeats_are_removed_byte_by_byte(documents):
    texts, first = {k: t.encode() for k, t in texts_of(documents).items()}, {}
    for key in sorted(texts):
        for i in range(len(texts[key]) - 49):
            first.setdefault(texts[key][i : i + 50], key)
    for row in remove_repeats(documents).collect():
        body = texts[row["doc_id"]]
        gone = set()
        for i in range(len(body) - 49):
            if first[body[i : i + 50]] < row["doc_id"]:
                gone.update(range(i, i + 50))
        kept = bytes(b for i, b in enumerate(body) if i not in gone)
        assert (row["n_removed"], row["kept_sha256"]) == (len(gone), hashlib.sha256(kept).hexdigest())
        assert row["n_spans"] == sum(i - 1 not in gone for i in gone)


def test_repeats_are_removed_from_each_row_that_shares_a_key(spark):
    shared, other = prose(50, 30), prose(51, 30)
    texts = [(1, f"{shared} one"), (2, f"two {other}"), (7, f"{prose(52, 90)} {shared[9:-9]} {prose(53, 5)}"), (7, f"{other[5:-20]} end"), (7, prose(54, 12)), (7, f"{prose(52, 90)} last"), (9, prose(55, 40))]
    df = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    expected = []
    for key, text in texts:
        body, gone = text.encode(), set()
        for i in range(len(body) - 49):
            if any(k < key and body[i : i + 50] in t.encode() for k, t in texts):
                gone.update(range(i, i + 50))
        expected.append((key, len(body), len(gone), hashlib.sha256(bytes(b for i, b in enumerate(body) if i not in gone)).hexdigest()))
    assert sum(e[2] > 0 for e in expected) == 2
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in remove_repeats(df).collect()) == sorted(expected)


def test_merged_runs_are_sorted():
    rng = np.random.default_rng(2)
    strings = [sorted(bytes(rng.integers(97, 99, 75).tolist()) for _ in range(rng.integers(1, 40))) for _ in range(5)]
    strings[2] = sorted(strings[2] + strings[0][:3])
    runs = []
    for run in strings:
        common = [0] + [next((i for i in range(75) if a[i] != b[i]), 75) for a, b in zip(run, run[1:], strict=False)]
        runs.append((bytes(common), b"".join(s[c:] for s, c in zip(run, common, strict=True))))
    merged, flat = merge_runs(runs), [s for run in strings for s in run]
    result = [flat[i] for i in merged.number]
    assert result == sorted(flat)
    assert merged.common.tolist()[1:] == [next((i for i in range(75) if a[i] != b[i]), 75) for a, b in zip(result, result[1:], strict=False)]


def test_passages_are_found_within_the_edit_budget(spark, documents):
    passage = prose(5, 60)[20:160]
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, "one two"), (4, passage[:60] + "X" + passage[62:])], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in match_passages(documents, benchmark).collect()}
    assert set(found) == {(5, 1), (5, 4), (38, 3), (39, 3)}  # a short passage counts as a whole text or line
    assert found[5, 1]["edits"] == 0 and found[5, 4]["edits"] <= 2
    assert texts_of(documents)[5][found[5, 1]["start"] : found[5, 1]["end"]] == passage
    assert set(texts_of(documents)) - set(texts_of(drop_contaminated(documents, benchmark))) == {5, 38, 39}


def fewest_edits(passage: str, text: str) -> int:
    """Least edits that turn a whole passage into any part of a text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        before, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(before[j - 1] + (c != d), before[j] + 1, row[-1] + 1))
    return min(row)


def test_passages_match_plain_edit_distances(spark):
    """Passages with a few bytes changed, added or removed, at either end of a text or inside; short ones only as whole lines."""
    chosen = random.Random(8)
    passages = [prose(60 + i, 12) for i in range(4)]
    texts = []
    for i in range(60):
        body = list(passages[i % 4])
        for _ in range(chosen.randrange(7)):
            at = chosen.randrange(len(body))
            body[at : at + 1] = chosen.choice([[], ["#"], [body[at], "+"]])
        texts.append(prose(70 + i, i % 3 * 2) + "".join(body) + prose(170 + i, i % 2 * 9))
    texts += ["Are  you here?", "well,\n  are you HERE? \nyes", "so are you here? yes", "are you here?\nare you here?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([*enumerate(passages), (9, " Are you here?"), (10, "  "), (11, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in match_passages(docs, benchmark).collect()}
    want = {(61, 9): 0, (63, 9): 0}
    for i, text in enumerate(texts[:60]):
        for j, passage in enumerate(passages):
            edits, length = fewest_edits(passage, text), len(passage.encode())
            if edits <= min(int(length * 0.05), (length - 12) // 12):
                want[i, j] = edits
    assert found == want and len(want) > 20


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizers given")
def test_token_counts_match_whole_texts(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    want = {k: (len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False))) for k, t in texts_of(documents).items()}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents, path, frequent=64).collect()} == want


def test_mix_matches_plain_queues(spark):
    """Sources, weights and sizes made up for the test; many rows have no id."""
    chosen = random.Random(9)
    rows = [(None if i % 3 else i, prose(i, chosen.randrange(1, 40)), chosen.choice(["a", "b", "b", "b", None])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("origin", F.col("source")).repartition(4)
    turns = [(r.turn, len(r.text.split()), r.source) for r in docs.withColumn("turn", F.xxhash64("doc_id", "text", F.lit(7))).collect()]
    mixed = mix_sources(docs, carry=("origin",)).collect()
    got = sorted((r.origin or "~", r.size, r.taken) for r in mixed)
    target = {r.origin: r.target for r in mixed}
    queue = []
    for source in target:
        own = sorted(t for t in turns if t[2] == source)
        upto = 0
        for turn, size, _ in own * 2:
            upto += size
            queue.append((upto / target[source], source is None, source or "", turn, size))
    taken, left = Counter(), sum(target.values())
    for _, _, source, turn, size in sorted(queue):
        left -= size
        if left < 0:
            break
        taken[source, turn] += size
    assert got == sorted((source or "~", size, taken[source or "", turn]) for turn, size, source in turns)


def test_passages_that_lack_bytes_are_found_at_the_start_of_a_text(spark):
    passage = prose(5, 60)[20:160]
    texts = [passage[:at] + passage[at + 1 :] + more for at in (0, 3, 70, 139) for more in ("", " " + prose(6, 40))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    found = {r["doc_id"]: (r["start"], r["edits"]) for r in match_passages(df, benchmark).collect()}
    assert found == {i: (0, 1) for i in range(len(texts))}
    assert drop_contaminated(df, benchmark).count() == 0


def test_shards_are_stable_and_gapless(documents):
    rows = assign_shards(documents, 4).collect()
    assert len(rows) == documents.count()
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows)
    grown = {r["doc_id"]: r["shard"] for r in assign_shards(documents, 5).collect()}
    assert grown == {r["doc_id"]: r["grown_shard"] for r in rows}


def test_mix_meets_targets(documents):
    rows = mix_sources(documents).collect()
    sizes = {k: len(t.split()) for k, t in texts_of(documents).items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    targets = {r["source_size"]: r["target"] for r in rows}
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()))
    assert all(target <= 2 * size + 1e-6 for size, target in targets.items())
    assert sorted(rows) == sorted(mix_sources(documents.repartition(2)).collect())


def test_mixed_rows_with_repeated_or_missing_ids_come_as_often_as_taken(spark):
    rows = [(None if i % 3 == 0 else i // 8, prose(i, 5 + i % 7), "en", f"s{i % 2}") for i in range(90)]
    rows += [(500, prose(500, 9), "en", "s2")] * 7 + [(None, None, "en", "s2")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    asked = Counter()
    for row in mix_sources(df).collect():
        asked[row["doc_id"], row["size"]] += row["taken"]
    given = Counter()
    for row in (mixed := corpus_pipeline.mix(spark, df, "")).collect():
        given[row["doc_id"], len(row["text"].split())] += len(row["text"].split())
    assert mixed.columns == df.columns
    assert any(key is None for key, _ in given)
    assert given == +asked


def test_language_model_baseline_and_gain(documents):
    rows = score_texts(documents, F.col("doc_id") % 5 == 1).collect()
    tokens = {k: [*re.sub("[A-Z]", lambda m: m[0].lower(), t).split(), None] for k, t in texts_of(documents).items()}
    counts = Counter(w for k, words in tokens.items() if k % 5 != 1 for w in words)
    total = sum(counts.values())
    for row in rows:
        words = tokens[row["doc_id"]]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
    assert sum(r["score"] for r in rows if not r["held_out"]) > sum(r["base_score"] for r in rows if not r["held_out"])


def test_personal_data_patterns():
    text = "to a.b@c.example.org, 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111 and +1 (202) 555-0101."  # made up for the test
    assert [(s.kind, text[s.start : s.end]) for s in sorted(pattern_spans(text))] == [
        (0, "a.b@c.example.org"), (1, "10.0.0.255"), (2, "4111 1111 1111 1111"), (3, "+1 (202) 555-0101"),
    ]
    assert pattern_spans("@" * 50_000) == pattern_spans("1" * 50_000) == []


def test_model_adds_what_patterns_drop(spark):
    numbers = [f"call +1 (202) 555-{n:04d} now" for n in range(60)]  # made up for the test
    joined = "call +1 (202) 555-0199 4111111111111111 now"
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*numbers, joined, None, ""])], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in find_personal_data(df).collect()}
    assert rows[0]["spans"] == "phone:5:22" and rows[0]["n_phone"] == 1
    assert rows[60]["n_phone"] == 0 and "phone:5:22" in rows[60]["spans"]
    assert rows[61]["spans"] == rows[62]["spans"] == ""


def test_long_runs_are_searched_whole(monkeypatch):
    """A model that knows one form finds it anywhere in a run of numbers, at any place and length."""
    text = " ".join(["12"] * 498 + ["#5#5#5#"] + ["12"] * 40 + ["#" + "5" * 200 + "#5#5#5#"])
    model = SpanModel()
    for form in ("#5#5#5#", "#" + "5" * 200 + "#5#5#5#"):
        model.weights[span_features(form, 0, len(form), 1), 2] = 5
    found = {text[s.start : s.end] for s in model_spans(model, text, [])}
    assert {"#5#5#5#", "#" + "5" * 200 + "#5#5#5#"} <= found


def test_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    emission, moves = rng.normal(size=6), rng.normal(size=(2, 2))
    weight = np.zeros((6, 2))
    for code in range(64):
        y = [code >> i & 1 for i in range(6)]
        value = math.exp(0.3 * y[0] + sum(e * v for e, v in zip(emission, y, strict=True)) + sum(moves[a, b] for a, b in zip(y, y[1:], strict=False)))
        for i, v in enumerate(y):
            weight[i, v] += value
    twice = marginals(np.tile(emission, 2), np.arange(12) % 6 == 0, 0.3, moves)[0]
    assert np.allclose(twice, np.tile(np.log(weight[:, 1] / weight[:, 0]), 2))


def test_toxic_words_are_learned(spark):
    rows = [(i, f"{prose(i, 30)} {'badword' if i % 4 == 0 else 'fine'} {prose(i + 500, 10)}" if i else None, int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = rate_toxicity(df.drop("toxic"), df.select("doc_id", "toxic")).collect()
    held = [r for r in scored if r["held_out"] and r["doc_id"]]
    assert sum(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in held) >= 0.95 * len(held)
    assert drop_toxic(df, learn_toxicity(df.drop("toxic"), df)).where("toxic = 1").count() <= 3


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(3)
    vectors = [rng.normal(size=6).tolist() for _ in range(200)] + [[1.0] * 6] * 3 + [None, [float("nan")] * 6]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in enumerate(vectors[:203])}
    for query in (0, 100, 200):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        found = nearest_vectors(df, "vec_id % 100 = 0").where(F.col("query_id") == query).orderBy("rank").collect()
        assert [(-r["score"], r["vec_id"]) for r in found] == best


def test_a_very_large_component_changes_no_other_match(spark):
    rng = np.random.default_rng(6)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(300, 8)).tolist())]
    large = [*rows, (999, [4_000_000.0] + [0.0] * 7)]
    found = [{tuple(r) for r in nearest_vectors(spark.createDataFrame(r, "vec_id long, embedding array<double>"), "vec_id % 10 = 0", 400).where("vec_id <> 999").select(
        "query_id", "vec_id", "score").collect()} for r in (rows, large)]
    assert found[0] == found[1] and len(found[0]) == 30 * 299


def test_nearest_vectors_are_exact_over_many_index_files(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(1500, 3)), [4, 0, 0] + rng.normal(size=(2500, 3))])
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = {(r["query_id"], r["rank"]): (r["score"], r["vec_id"]) for r in nearest_vectors(df, "vec_id % 100 = 0").collect()}
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    whole = np.floor(vectors * 1024).astype(int)
    for query in range(0, len(whole), 100):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(len(whole)), -scores)).tolist() if i != query][:10]
        assert [found[query, rank] for rank in range(1, 11)] == [(scores[i], i) for i in best]


def test_empty_tables_give_no_rows(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        join_similar(none), remove_repeats(none), match_passages(none, benchmark), match_passages(documents, benchmark), assign_shards(none), mix_sources(none),
        score_texts(none, F.col("doc_id") % 5 == 1), find_personal_data(none), rate_toxicity(none, labels), nearest_vectors(vectors, "vec_id % 100 = 0"),
    ]
    assert [r.count() for r in results] == [0] * len(results)
