"""Exact, near and substring dedup against brute-force versions over small made-up documents."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from provena.llm.exact_dedup import exact_duplicate_groups
from provena.llm.near_dedup import near_duplicate_groups
from provena.llm.substring_dedup import recompress, remove_repeated_passages
from provena.llm.words import words_of
from tests.llm.texts import SCHEMA, made_up_documents

BLANK = "[\x20\x09-\x0d]"


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_exact_groups(docs, rows):
    plain = [re.sub(BLANK, "", t or "") for _, t, *_ in rows]
    sizes = Counter(plain)
    keep = {}
    for (i, t, *_), p in sorted(zip(rows, plain), key=lambda x: (-len(x[0][1] or ""), x[0][0] is None, x[0][0])):
        keep.setdefault(p, i)
    expected = Counter(
        (i, keep[p] if sizes[p] > 1 else i, sizes[p], i == keep[p], hashlib.sha256(p.encode()).hexdigest())
        for (i, *_), p in zip(rows, plain)
    )
    assert Counter(map(tuple, exact_duplicate_groups(docs).collect())) == expected


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def components(known):
    """The smallest id that each of the (id, shingle set) pairs reaches."""
    parent = {i: i for i, _ in known}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in known:
        for j, b in known:
            if i < j and a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i, _ in known}


def test_near_duplicate_groups(docs, rows):
    known = [(i, shingles(t)) for i, t, *_ in rows if i is not None]
    first = components(known)
    got = near_duplicate_groups(docs).where("doc_id is not null").collect()
    assert len(got) == len(known)
    expected = {i: (len(s), first[i], first[i] == i) for i, s in known}
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected


def test_large_group_of_near_copies_is_one_component(spark):
    words = [f"t{i}" for i in range(150)]
    rows = [(i, " ".join([*words[: i % 150], f"u{i}", *words[i % 150 :]]), "", "") for i in range(700)]
    rows += [(i, " ".join(f"v{i}x{k}" for k in range(20)), "", "") for i in range(700, 760)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert {r.component_id for r in got if r.doc_id < 700} == {0}
    assert all(r.component_id == r.doc_id for r in got if r.doc_id >= 700)


def test_no_link_is_lost_in_nodes_too_large_to_compare_exhaustively(spark):
    """Shortened and edited copies: some are close to a pivot while their partners are not."""
    rng, rows = random.Random(3), []
    for _ in range(12):
        base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
        for _ in range(40):
            words = base[rng.choice([0, 0, rng.randint(0, 60)]) : rng.choice([150, rng.randint(90, 150)])]
            for _ in range(rng.randint(0, 6)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(words), "", ""))
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(4), node=8).collect()
    assert {r.doc_id: r.component_id for r in got} == components([(i, shingles(t)) for i, t, *_ in rows])


def test_loose_chain_is_followed_to_its_end(spark):
    """Each text shares four fifths with the next one; the ends share nothing."""
    rows = [(i, " ".join(f"c{k}" for k in range(i * 12, i * 12 + 124)), "", "") for i in range(100)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component_id for r in got} == {0}


def test_repeated_passages(docs, rows):
    first = {}
    split = [(i, re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t, *_ in rows]
    for i, words in split:
        for k in range(len(words) - 49) if i is not None else ():
            window = tuple(words[k : k + 50])
            first[window] = min(i, first.get(window, i))
    expected = Counter()
    for (i, words), (_, text, *_) in zip(split, rows):
        gone = set()
        for k in range(len(words) - 49) if i is not None else ():
            if first[tuple(words[k : k + 50])] < i:
                gone.update(range(k, k + 50))
        left = " ".join(w for k, w in enumerate(words) if k not in gone) if gone else text
        expected[i, len(words), len(gone), left] += 1
    got = remove_repeated_passages(docs).collect()
    assert Counter(map(tuple, got)) == expected
    assert any(r.n_removed for r in got)


def test_symbols_inside_a_window_do_not_depend_on_its_surroundings():
    rng = np.random.default_rng(0)
    for trial in range(300):
        letters = rng.choice([1, 2, 3, 30])
        window = rng.integers(0, letters, 50)
        found = []
        for _ in range(2):
            before, after = rng.integers(0, letters, rng.integers(0, 9)), rng.integers(0, letters, rng.integers(0, 9))
            words = words_of([" ".join(map(str, [*before, *window, *after])).encode()])
            name, start = recompress(words)
            inner = (start >= len(before) + 12) & (start < len(before) + 35)
            found.append(list(zip(name[inner], start[inner] - len(before))))
        assert found[0] == found[1] and found[0], trial


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (exact_duplicate_groups, near_duplicate_groups, remove_repeated_passages):
        assert operator(empty).count() == 0


def test_word_hashes_depend_on_the_word_only():
    a, b = words_of([b"one two", b"", b"two  three\n"]), words_of([b"x" * 5000 + b" three two one"])
    assert a.bounds.tolist() == [0, 2, 2, 4]
    assert a.hashes[1] == a.hashes[2] == b.hashes[2] and a.hashes[0] == b.hashes[3] and a.hashes[3] == b.hashes[1]
    assert len(defaultdict(int, dict.fromkeys(a.hashes.tolist()))) == 3
