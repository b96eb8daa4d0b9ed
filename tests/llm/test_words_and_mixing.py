"""Spelling variants, collocations and source mixes against plain Python over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.llm import hash_filter, phrase_mining, source_mixing, spelling_variants

LETTERS = "abcdeéßstuvz"


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[at + (len(a) == len(b)) :] == long[at + 1 :]


@pytest.mark.parametrize("symbols", [1, 3, 8])
def test_variants_equal_brute_force(spark, symbols):
    chance = random.Random(symbols)
    words = {"".join(chance.choices(LETTERS, k=chance.randrange(5, 8))) for _ in range(150)} | {"aaaaa", "aaaaaa", "aaaaaaa", "baaaaa"}
    for w in list(words):
        at = chance.randrange(len(w))
        words |= {w[:at] + w[at + 1 :], w[:at] + chance.choice(LETTERS) + w[at:], w[:at] + chance.choice(LETTERS) + w[at + 1 :]}
    counts = {w: chance.choice([3, 4, 6, 8, 20, 60]) for w in sorted(words)}
    found = {r.word: r for r in spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"), symbols=symbols).collect()}
    assert set(found) == words
    forms = {}
    for w in words:
        near = [x for x in words if one_edit(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
        assert (found[w].n, found[w].n_near, found[w].form, found[w].form_n) == (counts[w], len(near), forms[w], counts.get(forms[w]))
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert found[w].root == root


def test_vocabulary_of_odd_texts(spark, docs):
    rows = [(1, "Straße ÉCOLES naïve abcd abcd abcd"), (1, "Straße ÉCOLES naïve"), (2, "straße,ÉcOLES/naïve×"), (3, None), (4, ""), (5, "longer" * 20000)]
    runs = spelling_variants.letter_runs(docs(rows).withColumns({"word": F.lit("clash"), "n": F.lit(1)}))
    assert {r.word: r.n for r in spelling_variants.vocabulary(runs).collect()} == {"straße": 3, "Écoles": 3}
    assert {r.word: r.n for r in spelling_variants.vocabulary(runs, 2).collect()} == {"straße": 3, "Écoles": 3, "naïve": 2}
    long = spark.createDataFrame([("longer" * 20000, 9), ("longer" * 20000 + "s", 3)], "word string, n bigint")
    assert {r.n: r.n_near for r in spelling_variants.group_variants(long).collect()} == {9: 1, 3: 1}
    assert spelling_variants.group_variants(long.limit(0)).count() == 0


def test_sources_reach_their_targets(spark):
    chance = random.Random(8)
    sizes = [(i, chance.randrange(1, 9), "hot" if i % 3 == 0 else f"s{i % 5}") for i in range(3000)]
    rows = [(i, " \n".join(["word"] * n), s) for i, n, s in sizes] + [(None, "a b", None), (None, "a b", None), (7000, None, "hot"), (7001, "", "empty"), (7002, "a " * 5, "small")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumns({"size": F.lit("clash"), "row": F.lit(1)})
    weights = {r.source: r.weight for r in source_mixing.rotating_weights(frame).collect()}
    assert [weights[s] for s in ("empty", "hot", "s0", "s1", "s2", "s3", "s4", "small", None)] == [1, 2, 3, 1, 2, 3, 1, 2, 3]
    mix = lambda: source_mixing.mix_sources(frame, source_mixing.rotating_weights(frame)).collect()
    found = mix()
    assert Counter(found) == Counter(mix()) and len(found) == len(rows)
    own = {i: s for i, _, s in rows}
    groups = defaultdict(list)
    for r in found:
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
        groups[own[r.doc_id]].append(r)
    total, full = sum(r.size for r in found), set()
    limit = {s: 3 * sum(r.size for r in g) for s, g in groups.items()}
    while True:
        level = (total - sum(limit[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        over = {s for s, w in weights.items() if s not in full and w * level >= limit[s]}
        if not over:
            break
        full |= over
    for s, group in groups.items():
        assert {r.source_size for r in group} == {limit[s] // 3}
        assert group[0].target == pytest.approx(limit[s] if s in full else weights[s] * level)
        assert abs(sum(r.taken for r in group) - group[0].target) <= max(r.size for r in group)
    assert full >= {None, "small", "empty"}
    assert source_mixing.mix_sources(frame.limit(0), source_mixing.rotating_weights(frame)).count() == 0


def plain_collocations(rows, min_count, top):
    """The same by counting all phrases in dictionaries."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent, ranked = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}, []
        for p, a in frequent.items():
            score, _, left, right = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and b >= a and inside(q) for q, b in frequent.items()):
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return out


@pytest.mark.parametrize("bits", [27, 7])
def test_collocations_equal_brute_force(spark, monkeypatch, bits):
    monkeypatch.setattr(hash_filter, "MAP_BITS", bits)  # with few bits nearly everything passes for frequent
    chance = random.Random(bits)
    words = ["New", "york", "CITY", "a", "a", "b", "École", "x y", "of", "the", "rare", "red\x00"]
    joins = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", " ;", " - "]
    text = lambda: "".join(chance.choice(words) + chance.choice(joins) for _ in range(chance.randrange(60)))
    rows = [(i, text() + "new york city hall " * (i % 3), ["aa", "bb", None][i % 3]) for i in range(240)]
    rows += [(900, None, "aa"), (901, "", "cc"), (902, "only once", "dd"), (7, "same row " * 9, "aa"), (7, "same row " * 9, "aa"), (None, "no id", None), (903, "word " * 30000, "ee")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumns({"phrase": F.lit("clash"), "n": F.lit(1)})
    found = phrase_mining.collocations(frame, min_count=12, top=40).collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations(rows, 12, 40))
    assert {r.lang for r in found} == {"aa", "bb", "und", "ee"}
    assert phrase_mining.collocations(frame.limit(0)).count() == 0
