"""Packing, vectors, toxicity, archives, pieces, token totals, lines and the pipeline on small made-up tables."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from provena.llm import line_dedup, packing, token_counts, toxicity, unigram, vector_dedup, warc
from provena.sources.sinks import cut_lineage
from tests.llm.texts import SCHEMA, made_up_documents

FILES = os.environ["TOKENIZER_DIR"]
BPE = os.path.join(FILES, "byte_bpe_50k.json")
MODEL = os.path.join(FILES, "piece_bpe_32k.model")
TEXTS = ["", " ", "a  b", " a   b \n c ", "don't <|endoftext|> stop", "naïve 漢字 🙂  x", "tab\t \tend ", "x" * 3000]


def test_text_without_spaces_is_not_remembered():
    from provena.llm.bpe import BytePairEncoder

    encode = BytePairEncoder(BPE)
    for i in range(20):
        encode.ids(chr(0x4E00 + i) * 5000 + " short")
    distance = toxicity.CompressionDistance(b"a bad word " * 20, b"a good word " * 20)
    distance.of(("漢" * 5000).encode())
    pieces = unigram.UnigramEncoder(unigram.load_pieces(MODEL))
    pieces.encode(["漢字" * 5000 + " short"])
    assert max(sum(map(len, kept)) for kept in (encode, distance, pieces)) < 100


def test_pieces_hold_the_ids_of_the_tokenizer_and_fill_sequences_without_gaps(spark):
    rows = made_up_documents() + [(1000 + i, t, "", "") for i, t in enumerate(TEXTS)]
    got = packing.pack(spark.createDataFrame(rows, SCHEMA).repartition(4), BPE).collect()
    tokenizer = Tokenizer.from_file(BPE)
    expected = Counter()
    for doc, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        first = (len(ids) - 1) % 1024 + 1
        for piece, stop in enumerate(range(first, len(ids) + 1, 1024)):
            start = max(0, stop - 1024) if piece else 0
            expected[doc, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in got) == expected
    held = defaultdict(list)
    for r in got:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


@pytest.mark.parametrize("n", [0, 1, 50, 5000])
def test_plan_holds_every_piece_in_few_sequences(n):
    counts = np.bincount(np.random.default_rng(n).integers(1, 1025, n), minlength=1025)
    plan = packing.plan_sequences(counts)
    held = Counter()
    for times, lengths in plan:
        assert sum(lengths) <= 1024
        held.update({k: v * times for k, v in Counter(lengths).items()})
    assert held == Counter({i: int(c) for i, c in enumerate(counts) if c})
    least = max(-(-int(counts @ np.arange(1025)) // 1024), int(counts[513:].sum()))
    assert sum(times for times, _ in plan) <= 1.02 * least + 1


@pytest.mark.parametrize(
    "pieces, least",
    [
        ({40: 1000}, 40),
        ({40: 1001}, 41),
        ({300: 1000, 730: 900, 1000: 1100}, 2000 + 334),
        ({511: 100, 513: 150, 5: 10}, 150),
    ],
)
def test_common_lengths_share_sequences(pieces, least):
    counts = np.zeros(1025, np.int64)
    counts[list(pieces)] = list(pieces.values())
    plan = packing.plan_sequences(counts)
    assert sum(times for times, _ in plan) == least
    assert sum(times * sum(lengths) for times, lengths in plan) == counts @ np.arange(1025)


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL", 60)  # several cells and blocks on few rows
    monkeypatch.setattr(vector_dedup, "BLOCK", 25)
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 8))
    rows = []
    for i in range(400):
        v = base[rng.integers(40)] * rng.uniform(0.5, 3) + rng.normal(size=8) * rng.choice([0, 0.08, 0.2])
        rows.append((i, [float(x) for x in v], int(rng.integers(2))))
    rows += [(400 + i, rows[0][1], rows[0][2]) for i in range(80)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8]
    rows += [(500 + i, v, 0) for i, v in enumerate(odd)] + [(510, rows[0][1], None)]
    got = {r.vec_id: r for r in vector_dedup.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    x, labels = np.array([r[1] for r in rows[:480]]), np.array([r[2] for r in rows[:480]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    group = np.arange(480)
    for _ in range(480):
        group = np.where(linked, group, 480).min(1)
    assert len(got) == len(rows)
    for i in range(480):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum() - 1, group[i], group[i] == i)
    for i in [*range(500, 506), 510]:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_toxicity_of_held_out_documents(spark):
    """Made-up prose; the insults are ordinary words that stand for a class."""
    rng = random.Random(4)
    syllables = ["ta", "ren", "mo", "li", "sha", "ver", "qui", "ost"]
    insults = ["blockhead", "dimwit", "oaf"]
    rows, labels = [], []
    for i in range(900):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(60)]
        if toxic := i % 4 == 0:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(insults) + rng.choice(["", ",", "!"])
        rows.append((i, " ".join(words), "", ""))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs, marks.where(~toxicity.held_out()))
    out = toxicity.with_toxicity(docs, model).where(toxicity.held_out()).join(marks, "doc_id").collect()
    assert len(out) > 100
    assert sum((r.toxicity >= 0.5) == r.toxic for r in out) >= 0.97 * len(out)
    odd = toxicity.with_toxicity(spark.createDataFrame([(None, None, None, None), (1, "", "", "")], SCHEMA), model)
    assert all(0 <= r.toxicity < 0.5 for r in odd.collect())
    nothing = toxicity.train(docs.limit(0), marks)
    assert toxicity.with_toxicity(docs, nothing).where("toxicity >= 0.5").count() == 0


def test_archives_give_back_every_payload(spark, scratch):
    record = f"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n"
    html = ["<p>é</p>" * 40, "<p>é</p>" * 40, "short", "short", "", None, record, record * 2, "x" * 99, "y\r\n\r\n" * 30]
    pages = [(i, f"http://example.org/{i}\r\n", h) for i, h in enumerate(html)] + [(20, None, "z" * 200_000)]
    path = warc.write_archives(
        spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), os.path.join(scratch, "a")
    )
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert sorted(got) == [p[0] for p in pages]
    assert (got[1].record_type, got[1].refers_to, got[1].payload_bytes) == ("revisit", 0, 0)
    contents = {(r.file, r.start): r.payload for r in warc.payloads(spark, path).collect()}
    for i, _, h in pages:
        data = (h or "").encode()
        assert got[i].digest == hashlib.sha256(data).hexdigest()
        if i != 1:
            assert (got[i].record_type, got[i].refers_to) == ("response", None)
            assert (got[i].payload_bytes, got[i].payload_sha256) == (len(data), got[i].digest)
            assert contents[got[i].file, got[i].start] == (h or "")
    nothing = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(spark, warc.write_archives(nothing, os.path.join(scratch, "b"))).count() == 0


def test_pieces_equal_those_of_the_library_and_decode_to_the_text(spark, tmp_path):
    """The library segments by the same scores once the model file says that they are log probabilities."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(MODEL, "rb") as file:
        proto.ParseFromString(file.read())
    known = unigram.load_pieces(MODEL).scores
    for piece in proto.pieces:
        if piece.piece.encode() in known:
            piece.score = known[piece.piece.encode()][0]
    proto.trainer_spec.model_type = 1
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices("theandring ion,é漢\n", k=60)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate([*texts, None])], SCHEMA)
    got = {r.doc_id: r for r in unigram.with_pieces(docs, MODEL).collect()}
    scores = {i: s for s, i in known.values()}
    for i, text in enumerate(texts):
        assert got[i].decoded == text
        ids = library.encode(text)
        if got[i].ids != ids:  # only where two segmentations are equally likely
            total = [sum(scores.get(k, 0) for k in x) for x in (got[i].ids, ids)]
            assert abs(total[0] - total[1]) < 1e-3
    assert got[len(texts)].ids == []


def test_token_totals_follow_inserts_revisions_and_deletes(spark, scratch):
    tokenizer = Tokenizer.from_file(BPE)
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    shape = "before struct<source:string,lang:string,text:string>, after struct<source:string,lang:string,text:string>"
    a, b, c = ("s1", "en", "first words here"), ("s1", "en", "second"), (None, "de", None)
    batches = [[(None, a), (None, b), (None, c)], [(a, ("s2", "en", "moved and longer now")), (b, None)]]
    rollup = os.path.join(scratch, "totals")
    for k in (0, 0, 1, 1, 0):  # a batch may be sent again
        token_counts.commit(spark.createDataFrame(batches[k], shape), {"v1": BPE}, rollup, f"b{k}")
    got = {tuple(r) for r in token_counts.totals(spark, rollup).collect()}
    assert got == {(None, "de", "v1", 1, 0), ("s2", "en", "v1", 1, size("moved and longer now"))}


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(8)
    pool = ["".join(rng.choices("abcde ", k=rng.choice([5, 19, 21, 30, 45]))) for _ in range(40)]
    rows = []
    for i in range(60):
        lines = []
        for _ in range(rng.randint(0, 6)):
            line = list(rng.choice(pool))
            for _ in range(rng.choice([0, 1, 2, 3])):
                at = rng.randrange(len(line))
                line[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
            lines.append("".join(line))
        rows.append((i, "\n".join(lines), "", ""))
    rows += [(60, None, "", ""), (None, rows[3][1], "", "")]

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    seen, expected = [], {}
    for i, text, *_ in rows[:61]:
        gone = []
        for k, line in enumerate(text.split("\n") if text is not None else []):
            if line.strip(" "):
                alike = lambda o: o == line or (
                    abs(len(o) - len(line)) <= 2 and max(len(o), len(line)) >= 20 and edits(o, line) <= 2)
                if any(alike(o) for o in seen):
                    gone.append(k)
                seen.append(line)
        expected[i] = gone
    got = {r.doc_id: r.removed_lines for r in line_dedup.repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.pop(None) == [] and got == expected


def test_lines_that_only_share_a_segment_make_no_pairs(spark, monkeypatch):
    """Made-up lines: one beginning and end, with a word of its own in each."""
    rng = random.Random(4)
    lines = [f"the same beginning of every line {''.join(rng.sample('abcdefghijklmnopqrst', 12))} and the same end" for _ in range(400)]
    lines.append(lines[7].replace("every", "avery"))
    written = []

    def counted(df, label):
        written.append(cut_lineage(df, label))
        return written[-1]

    monkeypatch.setattr(line_dedup, "cut_lineage", counted)
    docs = spark.createDataFrame([(i, line, "", "") for i, line in enumerate(lines)], SCHEMA)
    removed = {r.doc_id for r in line_dedup.repeated_lines(docs).collect() if r.removed_lines}
    assert removed == {400}
    assert max(df.count() for df in written) <= 12 * len(lines)


def test_pipeline_keeps_clean_documents_and_packs_them(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.dtypes == docs.dtypes
        docs = spark.createDataFrame(out.collect(), docs.schema)
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and 0.5 * sizes[0] < sizes[-1] < sizes[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
    assert re.fullmatch("near dedup", corpus_pipeline.STAGES[2][0])


def test_pipeline_decides_on_rows_that_share_an_id_one_by_one(spark):
    """Made-up texts: each letter is a document of 60 words of its own."""
    text = {c: " ".join(f"{c}{i}" for i in range(60)) for c in "abcde"}
    near = text["a"] + " end"
    rows = [(1, "a"), (1, "a"), (1, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "d"), (5, "e"), (None, "d"), (None, "e")]
    rows = [(i, text[c], "en", c, len(text[c])) for i, c in rows] + [(5, near, "en", "near", len(near))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    expected = [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]
    for stage, more in (
        (corpus_pipeline.drop_copies, [(5, "near")]),
        (corpus_pipeline.drop_near_copies, []),
        (corpus_pipeline.drop_repeated_passages, []),
    ):
        out = stage(spark, docs, "").collect()
        assert sorted((r.doc_id, r.source) for r in out) == sorted(expected + more)
        assert all(r.text == (near if r.source == "near" else text[r.source]) for r in out)
        docs = spark.createDataFrame(out, docs.schema)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert packing.pack(docs, BPE).count() == 0
    assert unigram.with_pieces(docs, MODEL).count() == 0
    assert line_dedup.repeated_lines(docs).count() == 0
    assert vector_dedup.similar_vectors(
        spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_pipeline_stages_keep_columns_of_any_name(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    schema = "doc_id long, text string, n_chars long, toxicity string, shared string, row_id string"
    rows = [(i, f"A made-up text number {i} on nothing at all", 40, "t", "s", f"r{i}") for i in (1, 2, 2)]
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == [c.split()[0] for c in schema.split(", ")]
    assert {(r.toxicity, r.shared, r.row_id) for r in docs.collect()} <= {("t", "s", "r1"), ("t", "s", "r2")}
