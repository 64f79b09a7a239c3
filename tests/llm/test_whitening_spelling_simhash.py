"""Whitening, spelling variants and SimHash on small invented rows, against plain calculations."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import xxhash

from landgrid.llm import embedding_whitening, simhash, spelling_variants

VECTORS = "vec_id long, embedding array<float>, component string, n long"


def whitened(rows):
    found = {}
    for r in rows:
        found.setdefault(r.vec_id, {})[r.component] = r
    return found


def test_whitening_equals_a_plain_eigenvalue_decomposition(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) + 5).astype(np.float32)
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(vectors)]
    found = whitened(embedding_whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(5)).collect())
    whole = np.floor(vectors.astype(float) * 1024)
    centred = whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    exact = [[int(x) for x in row] for row in whole]
    sums = [sum(column) for column in zip(*exact)]
    for k in range(6):
        expected = centred @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        got = np.array([found[i][k + 1].whitened for i in range(300)])
        assert np.allclose(got * np.sign(got @ expected), expected, atol=1e-9)
        assert found[0][k + 1].explained == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9)
    assert all(found[i][1].deviation == sum((300 * x - s) ** 2 for x, s in zip(exact[i], sums)) for i in range(300))
    assert found[0][1].n == 300 and found[0][1].identity_error < 1e-9


def test_whitening_of_odd_vectors(spark):
    """Nulls, infinities, other lengths and repeated rows; equal variances, and a direction without any."""
    cross = [[3.0, 0.0, 1.0], [-3.0, 0.0, 1.0], [0.0, 3.0, 1.0], [0.0, -3.0, 1.0]]
    rows = [(i, v, None, 0) for i, v in enumerate(cross * 2)]
    rows += [(100, None, None, 0), (101, [1.0, None, 2.0], None, 0), (102, [float("nan")] * 3, None, 0), (103, [float("inf"), 1.0, 1.0], None, 0),
             (104, [], None, 0), (105, [1.0], None, 0)]
    found = whitened(embedding_whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect())
    assert set(found) == set(range(8)) and all(len(v) == 3 for v in found.values())
    table = np.array([[found[i][k].whitened for k in (1, 2)] for i in range(8)])
    assert np.allclose(table.T @ table / 8, np.eye(2)) and found[0][3].whitened is None and found[0][3].explained == 0
    assert [found[0][k].explained for k in (1, 2)] == [0.5, 0.5]
    assert embedding_whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
    one = embedding_whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], None, 0)], VECTORS)).collect()
    assert [(r.whitened, r.explained, r.deviation, r.identity_error) for r in one] == [(None, 0.0, 0, None)] * 2
    large = whitened(embedding_whitening.whiten(spark.createDataFrame([(i, [1e15 * i, 1.0 * (i % 2)], None, 0) for i in range(4)], VECTORS)).collect())
    assert large[0][1].deviation is None and large[3][1].whitened == pytest.approx(3 / 5**0.5 * np.sign(large[3][1].whitened))


def test_scatter_is_exact_for_large_entries():
    entries = np.random.default_rng(1).integers(-2**62, 2**62, (50, 2))
    limbs = embedding_whitening._limbs(entries)
    total = sum((int((a.T @ b)[0, 1]) << 20 * (i + j)) for i, a in enumerate(limbs) for j, b in enumerate(limbs))
    assert total == sum(int(x) * int(y) for x, y in entries)


def test_characteristic_polynomial_and_roots(spark):
    """A matrix with known eigenvalues: 0, 2, 2 and 7 times 36."""
    axes = [[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]]
    matrix = [[sum(9 * e * v[i] * v[j] for e, v in zip((0, 2, 2, 7), axes)) for j in range(4)] for i in range(4)]
    polynomial = embedding_whitening.characteristic_polynomial(spark, matrix)
    expected = [1]
    for root in (0, 72, 72, 252):
        expected = [a - root * b for a, b in zip([0] + expected, expected + [0])]
    assert polynomial == expected
    assert [Fraction(r, 2**64) for r in embedding_whitening.greatest_roots(polynomial, 4)] == [252, 72, 72, 0]


def edits(word: str):
    """The word with each letter removed, and with each letter blanked out."""
    return {word[:i] + word[i + 1:] for i in range(len(word))}, {word[:i] + "*" + word[i + 1:] for i in range(len(word))}


def plain_forms(words: list[str]) -> set:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if v != w and (w in edits(v)[0] or v in edits(w)[0] or edits(v)[1] & edits(w)[1])] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("tile_words", [4096, 7])
def test_spelling_forms_equal_brute_force(spark, tile_words):
    draw, words = random.Random(8), ["a" * 3000 + "b"] * 2 + ["a" * 3000] * 30
    for _ in range(25):
        word, n = "".join(draw.choice("aeintrsàé") for _ in range(draw.randint(7, 10))), 2000
        while n >= 2:  # each word less frequent than the one before, and one edit away from it
            words += [word] * n
            i, n = draw.randrange(len(word)), n // draw.choice((3, 12, 15))
            word = draw.choice((word[:i] + word[i + 1:], word[:i] + draw.choice("aeá") + word[i + 1:], word[:i] + "n" + word[i:]))
    words += ["once" * 3, "short", "short", "", None, None]
    found = spelling_variants.spelling_forms(spark.createDataFrame([(w, i, 0) for i, w in enumerate(words)], "word string, n long, block long"), tile_words=tile_words)
    rows = [tuple(r) for r in found.collect()]
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert len(rows) == len(set(rows)) and set(rows) == plain_forms([w for w in words if w])


def test_words_are_whole_runs_of_letters(spark):
    texts = [(1, "ABCdefgÄß x straßenbahn,Überfluß7kürzer déjàvuÀ"), (None, None), (2, ""), (3, "x" * 100_000)]
    found = spelling_variants.find_words(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, "abcdefgÄß"), (1, "straßenbahn"), (1, "Überfluß"), (1, "déjàvuÀ"), (3, "x" * 100_000)]
    assert spelling_variants.spelling_forms(spark.createDataFrame([], "word string")).count() == 0


def plain_fingerprint(text: str) -> int:
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i: i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("long_list", [4096, 5])
def test_simhash_components_equal_brute_force(spark, long_list):
    draw, texts = random.Random(2), [None, "", " \n", "One", "one", "one TWO", "É\x85a b c", "a b c d " * 300]
    for _ in range(12):
        words = [str(draw.random()) for _ in range(draw.choice((30, 400)))]
        for _ in range(12):
            texts.append(" ".join(words))
            words[draw.randrange(len(words))] = "New"
    rows = [(1000 - i, t, 0) for i, t in enumerate(texts)] + [(None, texts[20], 0), (None, "alone here", 0)]
    found = simhash.simhash_components(spark.createDataFrame(rows, "doc_id long, text string, fingerprint long"), long_list).collect()
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    names = [r[0] for r in rows]
    for _ in rows:
        before = list(names)
        for i, a in enumerate(prints):
            near = [names[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3 and names[j] is not None]
            names[i] = min(near, default=None)
        if names == before:
            break
    key = lambda row: tuple(str(v) for v in row)
    assert sorted(map(tuple, found), key=key) == sorted([(r[0], f"{p:016x}", n) for r, p, n in zip(rows, prints, names)], key=key)
    assert simhash.simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprints_three_bits_apart_are_linked_however_long_the_lists(spark):
    draw = random.Random(6)
    numbers = {0}
    while len(numbers) < 400:
        numbers.add(draw.choice(sorted(numbers)) ^ sum(1 << b for b in draw.sample(range(63), draw.choice((3, 4)))))
    table = spark.createDataFrame([(n,) for n in numbers], "number long")
    pairs = {(r.a, r.b) for r in simhash.linked_fingerprints(table, 4096).collect()}
    assert pairs == {(a, b) for a in numbers for b in numbers if a < b and (a ^ b).bit_count() <= 3}
    roots = [{(r.node, r.root) for r in simhash.connected_components(simhash.linked_fingerprints(table, n)).collect()} for n in (4096, 3)]
    assert roots[0] == roots[1]
