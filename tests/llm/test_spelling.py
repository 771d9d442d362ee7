"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from redeemscope.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {word: [other for other in counts if one_edit_apart(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, form, root, counts[word], len(near[word]), counts.get(form)))
    return rows


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CHUNK", 5)  # most blocks are cut into chunks
    rng = random.Random(4)
    counts = Counter()
    for _ in range(500):
        counts["".join(rng.choice("aab") for _ in range(rng.choice((1, 2, 5, 7, 8, 9))))] += rng.choice((1, 1, 15, 300))
    counts |= {"é" * 9: 4000, "é" * 8: 40, "é" * 7: 1, "x" * 3000: 50, "x" * 2999: 2, "": 1}
    rows = [(word, n, "clash") for word, n in counts.items()] + [(None, 5, "clash")]
    repeated = [("a" * 30, 1, "c"), ("a" * 30, 2, "c")]
    df = spark.createDataFrame(rows + repeated, "word string, n long, root string").repartition(6)
    got = [tuple(row) for row in spelling.group_spellings(df).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_groups({**counts, "a" * 30: 3}, spelling.RATIO)
    assert spelling.group_spellings(df.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    texts = [None, "", "Wonderful WONDERFUL wonder-ful", "xÄrzteblattx1Ärzteblatt", "short\nwonderful漢字wonderful", "abcdefg" * 20_000]
    df = spark.createDataFrame([(text, 1) for text in texts], "text string, word int")
    found = {row["word"]: row["n"] for row in spelling.count_words(df, "text").collect()}
    assert found == {"wonderful": 4, "xÄrzteblattx": 1, "Ärzteblatt": 1, "abcdefg" * 20_000: 1}
