"""Exact duplicates, near duplicates, repeated passages and benchmark items, against brute force."""

import hashlib
import itertools
import random
import re
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import benchmark_search, digest_index, line_winnowing, ngram_join
from tidewater.operators.graph import component_roots


def grams(text):
    words = re.findall(r"[a-z0-9]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a, b):
    return len(a & b) / len(a | b)


def edited(text, *places):
    words = text.split()
    for place in places:
        words[place % len(words)] = "changed"
    return " ".join(words)


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_components_of_chains_loops_and_repeats(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (200, 200), (100, 101), (None, 3)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert len({roots[i] for i in range(41)}) == 1
    assert roots[100] == roots[101] != roots[0]
    assert set(roots) == {*range(41), 100, 101, 200}
    assert component_roots(spark.createDataFrame([], "a int, b int")).count() == 0


def test_digest_index_keeps_the_largest_id_and_remembers_batches(spark, docs):
    index = f"digests_{uuid.uuid4().hex}"
    rows = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (None, "c"), (7, "d"), (7, "d")]
    found = digest_index.deduplicate(docs(rows).withColumn("digest", F.lit("clash")), index).collect()
    assert len(found) == len(rows)
    first = {r.doc_id: r for r in found if r.kept}
    assert set(first) == {2, 3, 5, None, 7}
    assert [r.kept for r in found if r.doc_id == 7].count(True) == 1
    assert {(r.keep_id, r.group_size) for r in found if r.doc_id in (1, 2)} == {(2, 2)}
    assert first[2].text_sha256 == hashlib.sha256(b"a").hexdigest()
    later = by_id(digest_index.deduplicate(docs([(9, "a"), (10, "new")]), index))
    assert (later[9].kept, later[9].keep_id, later[10].kept) == (False, 2, True)
    again = by_id(digest_index.deduplicate(docs([(9, "a"), (10, "new")]), index))
    assert again[10].kept and spark.table(index).count() == 6
    assert digest_index.deduplicate(docs([]), f"digests_{uuid.uuid4().hex}").count() == 0


def test_a_second_folder_is_deduplicated_against_the_first(spark, docs, tmp_path):
    index = f"digests_{uuid.uuid4().hex}"
    for name, rows in (("one", [(1, "a"), (2, "b")]), ("two", [(3, "b"), (4, "c"), (5, "c")])):
        docs(rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    first, second = (by_id(digest_index.deduplicate_documents(spark, f"{tmp_path}/{name}", index, buckets=3)) for name in ("one", "two"))
    assert all(r.kept for r in first.values())
    assert {i: (r.kept, r.keep_id) for i, r in second.items()} == {3: (False, 2), 4: (False, 5), 5: (True, 5)}
    assert spark.table(index).count() == 3


def test_near_duplicates_equal_brute_force(docs, prose, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 7)  # so that one bucket is dealt out over several cells
    base = prose(1, 120)
    texts = [base, *(edited(base, 9 * i) for i in range(12)), *(edited(base, 9 * i, 50) for i in range(12)), *(prose(s, 90) for s in range(20, 50))]
    rows = list(enumerate(texts)) + [(900, base), (901, None), (902, ""), (903, "two words"), (904, "two  words!")]
    found = by_id(ngram_join.near_duplicates(docs(rows).withColumn("class_id", F.lit(0))))
    sets = {i: grams(t or "") for i, t in rows}
    distinct = {t or "": i for i, t in reversed(rows)}.values()
    label = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)
    for a, b in itertools.combinations(distinct, 2):
        if sets[a] and sets[b] and jaccard(sets[a], sets[b]) >= 0.8:
            links[a] += 1
            links[b] += 1
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    for i in distinct:
        assert (found[i].class_id, found[i].n_links) == (label[i], links[i])
    assert found[900].class_id == 0 and found[900].n_copies == 2
    assert found[902].class_id == 901
    assert found[904].class_id == 903


def test_one_document_of_each_class_stays_with_all_columns(spark, docs, prose):
    base = prose(2, 100)
    frame = docs([(3, base), (5, edited(base, 4)), (4, base), (8, prose(3, 50)), (8, prose(3, 50)), (None, "alone here"), (9, None)])
    frame = frame.withColumns({"text_key": F.lit("kept"), "id": F.col("doc_id") * 2})
    kept = ngram_join.without_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 8, 9]
    assert ngram_join.without_near_duplicates(frame.limit(0)).count() == 0


def test_repeated_passages_are_deleted_where_they_come_later(docs, prose):
    passage, own = prose(5, 60), [prose(s, 40) for s in range(60, 66)]
    rows = [
        (1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]}\nlower case start {passage} {own[3]}"), (3, own[4]), (4, f"{own[5]} {' '.join(passage.split('. ')[:2])}."),
        (5, None), (6, ""), (None, own[4][:50]), (7, f"{own[4]}\n{prose(70, 50)}\n{prose(70, 50)}"),
    ]
    found = by_id(line_winnowing.delete_repeats(docs(rows).withColumn("hash", F.lit(1))))
    assert found[1].removed_words == found[3].removed_words == found[4].removed_words == 0
    assert found[1].text == rows[0][1]
    assert found[2].text == f"{own[2]}\nlower case start {own[3]}" and found[2].repeats_id == 1
    assert found[5].text == found[6].text == ""
    assert found[7].text.strip() == prose(70, 50) and found[7].repeats_id == 3
    kept = line_winnowing.without_repeats(docs([(1, passage), (1, passage), (2, passage), (3, None)]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 1, 3]
    assert line_winnowing.delete_repeats(docs([])).count() == 0


def test_a_repeated_long_sentence_is_deleted_whatever_follows_it(docs, prose):
    sentences = [prose(300 + i, 55).replace(".", "").lower().capitalize() + "." for i in range(16)]
    rows = [(100 * copy + i, f"{prose(1000 + 100 * copy + i, 30)}\n{s}\n{prose(2000 + 100 * copy + i, 5)}\n{prose(3000 + 100 * copy + i, 30)}") for copy in range(2) for i, s in enumerate(sentences)]
    found = by_id(line_winnowing.delete_repeats(docs(rows)))
    assert [found[i].removed_words for i in range(16)] == [0] * 16
    assert [(found[100 + i].removed_words, found[100 + i].repeats_id) for i in range(16)] == [(55, i) for i in range(16)]


def test_passages_are_found_in_text_without_marks_and_cut_anywhere(docs, prose):
    plain = lambda seed, words: prose(seed, words).replace(".", "").lower()
    passages = [plain(300 + i, 40 + i) for i in range(21)]
    rows = [(100 * copy + i, f"{plain(1000 + 100 * copy + i, 90)} begins{copy} {p} ends{copy} {plain(2000 + 100 * copy + i, 90)}") for copy in range(2) for i, p in enumerate(passages)]
    rows += [(300, f"{prose(5000, 30)} {prose(5001, 90)}"), (301, f"{prose(5002, 30)} {' '.join(prose(5001, 90).split()[17:68])} {prose(5003, 30)}")]
    found = by_id(line_winnowing.delete_repeats(docs(rows)))
    for i, passage in enumerate(passages):
        assert found[i].removed_words == 0
        assert (found[100 + i].text, found[100 + i].removed_words) == (dict(rows)[100 + i].replace(f"{passage} ", ""), 40 + i)
    assert found[301].text == f"{prose(5002, 30)} {prose(5003, 30)}" and found[301].repeats_id == 300


def test_every_long_repeat_equals_brute_force(docs):
    """Passages of 25 to 70 words from a small vocabulary, in random texts and up to three times in one text."""
    chance = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    write = lambda n: chance.choices(words, k=n)
    passages, rows = [write(25 + i) for i in range(46)], []
    for i in range(120):
        parts = [write(chance.randrange(60))]
        for passage in chance.choices(passages, k=chance.randrange(4)):
            parts += [passage, [f"end{i}-{len(parts)}"], write(chance.randrange(40))]
        rows.append((i, " ".join(itertools.chain(*parts))))
    found, seen = by_id(line_winnowing.delete_repeats(docs(rows))), set()
    for i, text in rows:
        own, repeated = text.split(), set()
        for at in range(len(own) - 39):
            run = tuple(own[at : at + 40])
            repeated |= set(range(at, at + 40)) if run in seen else set()
            seen.add(run)
        assert found[i].text.split() == [w for at, w in enumerate(own) if at not in repeated]
        assert found[i].removed_words == len(repeated)


@pytest.mark.parametrize("threshold", [0.5, 0.65, 0.8, 0.9])
def test_benchmark_items_are_found_by_similarity(spark, docs, prose, threshold):
    items = [(i, prose(100 + i, 20 + 5 * i)) for i in range(6)] + [(50, "too short"), (51, None)]
    other = [prose(s, 70) for s in range(200, 206)]
    texts = [f"{other[i]} {items[i][1]} {other[i]}" for i in range(6)] + [f"{other[0]} {edited(items[5][1], 3)}", f"{other[1]} {edited(items[5][1], 8, 20, 33)}", other[2], None, ""]
    frame = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_search.search_items(docs(list(enumerate(texts))), frame, threshold).collect()}
    for (doc, text), (item, wanted) in itertools.product(enumerate(texts), items[:6]):
        words, size = re.findall(r"\w+", (text or "").lower()), len(re.findall(r"\w+", wanted))
        best = max((jaccard(grams(" ".join(words[i : i + size])), grams(wanted)) for i in range(len(words) - size + 1)), default=0)
        assert ((doc, item) in found) == (best >= threshold)
        assert abs(found.get((doc, item), best) - best) < 1e-9 or best < threshold
    clean = benchmark_search.without_items(docs(list(enumerate(texts))).withColumn("item_id", F.lit(1)), frame, threshold)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {doc for doc, _ in found}
    assert benchmark_search.search_items(docs([(1, "a")]), frame.limit(0)).count() == 0


def test_a_benchmark_item_cut_short_is_found(spark, docs, prose):
    item = prose(400, 42)
    words = item.split()
    texts = [" ".join(words[:40]), " ".join(words[4:]), " ".join(words[:30]), " ".join(words[:3])]
    frame = spark.createDataFrame([(1, item), (2, prose(401, 90))], "item_id bigint, text string")
    found = {r.doc_id: r for r in benchmark_search.search_items(docs(list(enumerate(texts))), frame).collect()}
    assert {i: (r.item_id, r.first_word, r.words, round(r.similarity, 6)) for i, r in found.items()} == {0: (1, 0, 40, round(36 / 38, 6)), 1: (1, 0, 38, round(34 / 38, 6))}
    assert sorted(r.doc_id for r in benchmark_search.without_items(docs(list(enumerate(texts))), frame).collect()) == [2, 3]


def test_recall_of_the_search_radius():
    """Fingerprints of random bags of shingles that share a given part, for every threshold from 0.5 to 0.9."""
    chance = np.random.default_rng(5)
    for threshold in (0.5, 0.6, 0.7, 0.8, 0.9):
        size, radius, near = 60, benchmark_search.radius_for(threshold), 0
        same = round(2 * threshold * size / (1 + threshold))
        for _ in range(400):
            a, b = chance.integers(0, np.iinfo(np.uint64).max, (2, size), np.uint64)
            b[:same] = a[:same]
            prints = [benchmark_search.simhashes(x, np.zeros(1, np.int64), size)[0] for x in (a, b)]
            near += int(np.bitwise_count(prints[0] ^ prints[1])) <= radius
        assert near >= 0.99 * 400


def test_items_in_a_very_long_text(prose, monkeypatch):
    monkeypatch.setattr(benchmark_search, "SLICE", 100)
    items = [(i, prose(500 + i, 40)) for i in range(3)]
    text = " ".join([prose(600, 3000), items[0][1], prose(601, 5000), items[1][1], items[2][1], prose(602, 900)])
    index = benchmark_search.ItemIndex(items, 0.8)
    (found,) = index.search_all(pa.array([text]))
    assert [(n, start, round(s, 6)) for n, start, _, s in found] == [(0, 3000, 1.0), (1, 8040, 1.0), (2, 8080, 1.0)]
