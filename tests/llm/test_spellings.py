"""Spelling variants against an edit distance of all pairs, on made-up words."""

import random
import re
from collections import Counter

from eyeledger.llm.spellings import group_spellings, one_edit_apart

SCHEMA = "word long, text string"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_spellings(texts, least_count=5):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= least_count}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(xs, key=lambda x: (-counts[x], x)) if xs else None for w, xs in near.items()}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_scan_finds_all_pairs_one_edit_apart():
    draw = random.Random(3)
    words = sorted({"".join(draw.choice("abć") for _ in range(draw.randint(0, 5))) for _ in range(150)})
    found = [(words[a], words[b]) for a, b in one_edit_apart(words)]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if one_edit(a, b)}


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(4)
    texts = [None, "", "12 -- ", "short words do not count at all", "x" * 100_000]
    for length in (6, 7, 8, 9, 12):
        word = "".join(draw.choice("abcdéÉ") for _ in range(length))
        for n in (700, 120, 20, 5, 5, 4):  # each variant is one edit from the one before
            texts += [f"{word.upper() if n == 20 and word.isascii() else word}, " * n]
            at = draw.randrange(length - 1)
            word = draw.choice([word[:at] + "z" + word[at:], word[:at] + "q" + word[at + 1 :], word[:at] + word[at + 1 :] if len(word) > 6 else word + "s"])
    for _ in range(400):
        texts.append(" ".join(["".join(draw.choice("ab") for _ in range(draw.randint(6, 8)))] * draw.choice([1, 5, 30])))
    table = spark.createDataFrame([(1, t) for t in texts], SCHEMA).repartition(4)
    assert {tuple(r) for r in group_spellings(table).collect()} == plain_spellings(texts)


def test_no_texts_have_no_words(spark):
    assert group_spellings(spark.createDataFrame([], SCHEMA)).collect() == []
