"""Benchmark passages in documents against a plain search; documents and items are made up for the test."""

import random
import re

from provena.llm import decontamination
from provena.llm.decontamination import benchmark_matches, without_benchmark

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def expected(docs, items):
    out = []
    for doc_id, text, *_ in docs:
        doc, hit, found = words(text), set(), set()
        for item, passage in items:
            item_words = words(passage)
            n = min(10, len(item_words))
            for k in range(len(item_words) - n + 1 if n else 0):
                for at in range(len(doc) - n + 1):
                    if doc[at:at + n] == item_words[k:k + n]:
                        hit.update(range(at, at + n))
                        found.add(str(item) if item is not None else "")
        out.append((doc_id, len(doc), len(hit), tuple(sorted(found))))
    return sorted(out, key=repr)


def made_up(seed):
    rng = random.Random(seed)

    def prose(n):
        return " ".join(rng.choice(["Ab", "ab", "cd", "é", "x1", "the", "Of"]) + rng.choice(["", "", ",", "."])
                        for _ in range(n))

    items = [(i, prose(rng.choice([2, 5, 9, 10, 11, 25]))) for i in range(12)]
    items += [(12, ""), (13, None), (14, "ab"), (3, prose(12)), (None, prose(14)), (15, "Zz zz"), items[4]]
    docs = []
    for i in range(60):
        parts = [prose(rng.randrange(25)) for _ in range(2)] + ["unique" + str(i)]
        if i % 3 == 0:
            parts.insert(1, rng.choice(items)[1] or "")
        docs.append((i, " ".join(parts), "s", "c"))
    docs += [(60, None, "s", "c"), (61, "", "s", "c"), (62, " .,\n", "s", "c"), docs[3], (None, docs[3][1], "s", "c"),
             (63, "word " * 40_000 + (items[5][1] or ""), "s", "c")]
    return docs, items


DOCS = "doc_id long, text string, items string, n_words string"


def found(spark, docs, items, **kwargs):
    rows = benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"),
                             **kwargs).collect()
    return sorted(((r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), tuple(r["items"])) for r in rows),
                  key=repr)


def test_matches_equal_a_plain_search(spark):
    for seed in (1, 2):
        docs, items = made_up(seed)
        assert found(spark, docs, items) == expected(docs, items)


def test_long_items_only(spark):
    docs, items = made_up(3)
    items = [i for i in items if len(words(i[1])) >= 10]
    assert found(spark, docs, items) == expected(docs, items)


def test_blocks_of_items_add_up(spark):
    docs, items = made_up(4)
    assert found(spark, docs[:30], items, block_words=8) == expected(docs[:30], items)


def test_empty_tables(spark):
    docs, items = made_up(5)
    assert found(spark, [], items) == []
    assert {r[2:] for r in found(spark, docs, [])} == {(0, ())}


def test_suffixes_are_sorted_by_words():
    rng = random.Random(7)
    import numpy as np

    numbers = np.array([rng.randrange(4) for _ in range(300)] + [0] * decontamination.WINDOW)
    begins = np.flatnonzero(numbers)

    def key(i):
        run = list(numbers[i:i + decontamination.WINDOW])
        return run[:run.index(0)] if 0 in run else run

    order = decontamination.suffix_array(numbers, begins)
    assert [key(i) for i in order] == sorted(key(i) for i in begins)


def test_affected_documents_are_removed(spark):
    docs, items = made_up(6)
    frame = spark.createDataFrame(docs, DOCS)
    left = without_benchmark(frame, spark.createDataFrame(items, "item_id long, text string"))
    bad = {d for d, _, hit, _ in expected(docs, items) if hit} - {None}
    assert left.columns == frame.columns
    assert sorted(map(repr, left.collect())) == sorted(repr(r) for r in frame.collect() if r.doc_id not in bad)
