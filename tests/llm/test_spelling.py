"""Spelling variants against a plain version, on words made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

from revlens.llm import spelling


def apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up(seed, n):
    draw = random.Random(seed)
    known = {"".join(draw.choice("abé") for _ in range(draw.randint(7, 9))) for _ in range(n)}
    return sorted(known | {"a" * 40, "a" * 41, "a" * 42, "b" * 31 + "a" * 9, "b" * 32 + "a" * 9, "zzzzzzz"})


@pytest.mark.parametrize("range_words", [30_000, 60])
def test_variants_equal_a_plain_version(spark, range_words):
    draw = random.Random(4)
    counts = {word: draw.choice([2, 3, 20, 30, 300, 3000]) for word in made_up(4, 500)}
    near = {a: [b for b in counts if apart(a, b)] for a in counts}
    form = {a: min(b, key=lambda w: (-counts[w], w)) for a, b in near.items() if b}
    form = {a: b for a, b in form.items() if counts[b] >= 10 * counts[a]}
    assert len(form) > 50

    def root(word):
        return root(form[word]) if word in form else word

    table = spark.createDataFrame([*counts.items()], "word string, n bigint")
    rows = spelling.variant_groups(table, range_words=range_words).collect()
    assert {tuple(r) for r in rows} == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w)))
                                        for w, n in counts.items()}
    assert len(rows) == len(counts)


def test_search_reaches_leaves_within_the_budget():
    letters = spelling.Letters(["aaaaaaa", "aaaaaab", "aaaaaa", "aaaaabb"])
    rows, leaves = spelling.search(letters.counts[:1], np.unique(letters.leaves))
    assert set(rows) == {0} and set(leaves) == set(letters.leaves[:3])


def test_word_counts_equal_a_plain_version(spark):
    texts = [None, "", "Ça va: ÉTRANGEMENT étrangement", "x" * 5000 + " ABCdefgh abcdefgh, abcdefgh1abcdefgh", "naïveté×÷ łabcdefgł",
             "漢字abcdefgh漢字", "abcdef abcdefg", "x" * 5000]
    want = collections.Counter(word for text in texts for word in re.findall(
        "[a-zÀ-ÿ]+", (text or "").translate({c: c + 32 for c in range(65, 91)})) if len(word) >= 7)
    table = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string")
    found = {r.word: r.n for r in spelling.word_counts(table, min_count=1).collect()}
    assert found == want
    assert {r.word for r in spelling.word_counts(table).collect()} == {w for w, n in want.items() if n > 1}


def test_no_words_give_no_variants(spark):
    table = spark.createDataFrame([], "text string")
    assert spelling.variant_groups(spelling.word_counts(table)).collect() == []
