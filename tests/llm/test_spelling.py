"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import numpy as np

from equiscan.llm.spelling import Cell, Tree, count_words, letter_counts, letters_of, neighbours, spelling_variants


def one_apart(a, b):
    """By trying each edit."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def some_words(count, seed=0):
    rng = random.Random(seed)
    letters = "abcéÿ"
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(5, 8))) for _ in range(count)})


def test_cell_finds_all_pairs():
    words = [w.encode("latin-1") for w in some_words(900)]
    six = [w for w in words if len(w) == 6]
    cell = Cell(six, leaf=20)
    assert len(cell.tree.leaves) > 5
    for length in (5, 6, 7):
        others = [w for w in words if len(w) == length]
        found = sorted(zip(*(x.tolist() for x in cell.near(others))))
        assert found == [(i, j) for i, a in enumerate(six) for j, b in enumerate(others) if one_apart(a, b)]


def test_tree_reaches_every_point_within_the_edits():
    points = letter_counts(letters_of([w.encode("latin-1") for w in some_words(900) if len(w) == 7]))
    tree = Tree(points, 10)
    home = {int(i): leaf for leaf, own in enumerate(tree.leaves) for i in own}
    reached = {(leaf, int(i)) for leaf, own in tree.reach(points, 1, 1) for i in own}
    step = points[:, None].astype(int) - points[None]
    near = np.argwhere((np.maximum(step, 0).sum(2) <= 1) & (np.maximum(-step, 0).sum(2) <= 1))
    assert all((home[a], b) in reached for a, b in near.tolist())
    assert len(reached) < len(tree.leaves) * len(points) / 2


def test_neighbours_over_many_cells(spark):
    words = some_words(700, 1)
    n = {w: 3 + i * 7919 % 40 for i, w in enumerate(words)}
    found = neighbours(spark.createDataFrame(list(n.items()), "word string, n long"), cell=30, sample=300).collect()
    near = {w: [o for o in words if one_apart(w, o)] for w in words}
    best = {w: min(near[w], key=lambda o: (-n[o], o)) if near[w] else None for w in words}
    assert {r["word"]: (r["n"], r["n_near"], r["near"]) for r in found} == {w: (n[w], len(near[w]), best[w]) for w in words}


def test_forms_and_roots(spark):
    texts = ["colour " * 20 + "Colour, " * 4 + "color " * 8 + "colr0 colors " * 3, "coloor " * 4, "COLOUR été", None, "",
             "x" * 50_000 + " " + "Straße " * 3 + "strabe " * 7, "coloor"]
    docs = spark.createDataFrame([(t, "extra") for t in texts], "text string, word string")
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == {
        "colour": (None, "colour", 25, 2, None), "color": ("colour", "colour", 8, 3, 25),
        "coloor": ("colour", "colour", 5, 2, 25), "colors": ("color", "colour", 3, 1, 8),
        "straße": ("strabe", "strabe", 3, 1, 7), "strabe": (None, "strabe", 7, 1, None)}
    counted = Counter({r["word"]: r["n"] for r in count_words(docs, shortest=3, fewest=1).collect()})
    assert counted["été"] == 1 and counted["x" * 50_000] == 1 and counted["colr"] == 3


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
