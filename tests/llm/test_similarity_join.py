"""The similarity join against a comparison of all pairs, on made-up texts."""

import random
import re

import numpy as np
import pytest

from eyeledger.llm.similarity_join import join_similar, part_keys

SCHEMA = "doc_id long, text string, prefix string"


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def plain_components(rows, words, percent):
    sets = {d: shingles(t, words) for d, t in rows}
    smallest = {d: d for d in sets}

    def find(d):
        while smallest[d] != d:
            d = smallest[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                smallest[high] = low
    return {(d, len(sets[d]), find(d)) for d in ids}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(2000)]

    def text(n):
        return [draw.choice(vocabulary) for _ in range(n)]

    passage, found = text(60), [None, "", " \n", "one", "One", "two words", "Two words"]
    for n in (8, 9, 10, 11, 40, 150, 400):  # edited copies around the least similarity, some of them of copies
        base = text(n)
        for _ in range(25):
            copy = list(draw.choice((base, found[-1].split()))) if len(found) > 7 and draw.random() < 0.3 else list(base)
            for _ in range(draw.randint(0, max(1, n // 30))):
                at = draw.randrange(len(copy))
                copy[at : at + 1] = draw.choice([[], [draw.choice(vocabulary)], [copy[at], "new"]])
            found.append(" ".join(copy))
    for _ in range(60):  # a common passage in otherwise different texts
        found.append(" ".join(text(draw.randint(5, 300)) + passage + text(draw.randint(0, 20))))
    draw.shuffle(found)
    return [(3 * i - 100, t) for i, t in enumerate(found)]


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (2, 80)])
def test_components_equal_those_of_all_pairs(spark, rows, words, percent):
    table = spark.createDataFrame([(*r, "clash") for r in [*rows, *rows[:3]]], SCHEMA).repartition(4)
    assert {tuple(r) for r in join_similar(table, words, percent).collect()} == plain_components(rows, words, percent)


def test_rows_without_doc_id_and_no_rows(spark):
    table = spark.createDataFrame([(None, "a b c d", None), (5, "a b c d", None), (None, "x", None)], SCHEMA)
    assert sorted(map(tuple, join_similar(table, 3, 90).collect()), key=str) == [(5, 2, 5), (None, 1, None), (None, 2, 5)]
    assert join_similar(table.where("false")).collect() == []


def test_similar_sets_share_a_part_and_quotes_do_not():
    draw = np.random.default_rng(6)

    def keys(sets):
        found, lengths = part_keys(np.concatenate([np.sort(s) for s in sets]), np.repeat(np.arange(len(sets)), list(map(len, sets))), len(sets), 90)
        return [set(k.tolist()) for k in np.split(found, np.cumsum(lengths)[:-1])]

    def hashes(n):
        return draw.integers(0, 1 << 48, n, dtype=np.uint64)

    for size in [*range(9, 60), 134, 135, 150, 181, 182, 1000, 5000]:
        for _ in range(20):
            base = hashes(size)
            lost = draw.integers(0, size // 10 + 1)
            gained = max(0, (100 * (size - lost) - 90 * size) // 90)  # as many as a link allows
            one, other = keys([base, np.concatenate([base[lost:], hashes(gained)])])
            assert one & other
    passage = hashes(100)
    quotes = keys([np.concatenate([passage, hashes(100)]) for _ in range(200)])
    assert sum(bool(a & b) for i, a in enumerate(quotes) for b in quotes[:i]) < 200  # of 19,900 pairs
