"""Phrases against plain counting; the texts are made up for the test."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from provena.llm import collocations as collocations_module
from provena.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n string, f string"


def expected(docs, support, listed):
    f, n = Counter(), Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    best = {}
    longer = {key: c for key, c in f.items() if len(key[1]) > 2 and c >= support}
    for (lang, p), a in f.items():
        if a < support or len(p) < 2:
            continue
        inside = [c for (other, q), c in longer.items() if other == lang and len(q) > len(p)
                  and any(q[i:i + len(p)] == p for i in range(len(q)))]
        if any(100 * c >= 80 * a for c in inside):
            continue
        score, _, left, right = min((2_000_000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]])
                                    for k in range(1, len(p)))
        best.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return sorted((lang, rank + 1, p.decode(), -a, left, right, n[lang], -score) for lang, rows in best.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:listed]))


def made_up(seed, n=300):
    rng = random.Random(seed)
    fixed = ["new york city hall", "of the", "à la carte", "red\tcar", "ab ab ab ab ab"]
    docs = []
    for i in range(n):
        words = []
        for _ in range(rng.randrange(12)):
            words.append(rng.choice(fixed) if rng.random() < 0.3 else f"{rng.choice('abcdefgH')}{rng.choice('xyzé')}")
            words.append(rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r", "? "]))
        docs.append((i, "".join(words), rng.choice(["en", "en", "en", "fr", "und", None, ""]), "p", "n", "f"))
    docs += [(n, None, "en", "p", "n", "f"), (n, "", None, "p", "n", "f"), docs[0], docs[0],
             (n + 1, "New York City Hall " * 5000, "en", "p", "n", "f"), (None, "word " * 9, "de", "p", "n", "f")]
    return docs


def found(spark, docs, parts, **kwargs):
    return sorted(map(tuple, collocations(spark.createDataFrame(docs, SCHEMA).repartition(parts), **kwargs).collect()))


def test_phrases_equal_plain_counting(spark):
    docs = made_up(1)
    for parts, support, listed in ((3, 8, 2000), (12, 5, 10)):
        assert found(spark, docs, parts, support=support, listed=listed) == expected(docs, support, listed)


def test_counts_that_leave_a_task_early_add_up(monkeypatch):
    batches = [collocations_module._counted("en", pa.array([f"p{i % 7}", f"q{i}"]), 1, np.array([1, 2])) for i in range(50)]
    for held in (3, 20, 1000):
        monkeypatch.setattr(collocations_module, "HELD", held)
        total = Counter()
        for batch in collocations_module._summed(batches):
            for row in batch.to_pylist():
                total[row["phrase"]] += row["f"]
        assert total == Counter({f"q{i}": 2 for i in range(50)}) + Counter(f"p{i % 7}" for i in range(50))


def test_exact_counts_leave_a_task_in_few_rows_however_many_phrases_it_has(monkeypatch):
    every = SimpleNamespace(value=np.full(1 << 17, 255, np.uint8))
    texts = [" ".join(f"w{i * k % 5003}" for i in range(5000)).encode() for k in (1, 1, 2)]
    rows = []
    for text in texts:
        task = [pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text])], ["lang", "text"])]
        left = [row for batch in collocations_module._count(every, every)(task) for row in batch.to_pylist()]
        assert len(left) <= collocations_module.PARCELS
        rows += left
    words = [text.decode().split() for text in texts]
    f = Counter(" ".join(w[i:i + n]) for w in words for n in (2, 3, 4) for i in range(len(w) - n + 1))
    rows.sort(key=lambda row: row["parcel"])
    for held in (10, 1_000_000):
        monkeypatch.setattr(collocations_module, "HELD", held)
        batches = pa.Table.from_pylist(rows, collocations_module._PARCEL).to_batches(100)
        got = [row for batch in collocations_module._frequent(2)(batches) for row in batch.to_pylist()]
        assert len(got) > 10_000 and {row["phrase"]: row["f"] for row in got} == {p: n for p, n in f.items() if n >= 2}


def test_many_shards_lose_nothing(spark):
    docs = made_up(2, 120)
    assert found(spark, docs, 60, support=4) == expected(docs, 4, 2000)


def test_an_empty_table(spark):
    assert found(spark, [], 1) == []


def test_rare_phrases_stay_out_of_the_last_pass_however_many_there_are(monkeypatch):
    rng = np.random.default_rng(3)
    rare = rng.integers(0, 1 << 63, 2_000_000, dtype=np.uint64) * np.uint64(2)
    common = rng.integers(0, 1 << 63, 1000, dtype=np.uint64) * np.uint64(2)
    monkeypatch.setattr(collocations_module, "HELD_HASHES", 300_000)
    rows = []
    for shard in range(4):
        found = [(part, np.full(len(part), 7)) for part in (*np.array_split(rare[shard::4], 5), common)]
        for batch in collocations_module._hash_counts(shard, found):
            rows += batch.to_pylist()
    rows.sort(key=lambda row: row["block"])
    batches = pa.Table.from_pylist(rows, collocations_module._BLOCK).to_batches(1000)
    kept = sum(b.column("n")[0].as_py() for b in collocations_module._kept(7, 28)(batches))
    assert kept == len(common)
