"""Document operators against plain versions of the same rules, on small rows made up for the tests."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import mixing, packing, quotations, repeated_passages, simhash
from quarry.llm.grading import fit_grades, grade_documents
from quarry.llm.personal_data import find_personal_data, fixed_spans, mask_personal_data
from quarry.llm.token_files import default_tokenizer, read_token_files, write_token_files
from quarry.llm.tokens import encoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, id string, chunk int, row_key int, size long"
ODD_TEXTS = [None, "", "  \n", "one", "L'été: I'LL go, <|endoftext|> ½ 日本\u0085x á", "word " * 9000, "same text here\tnow", "same text here\tnow"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, near copies and a passage that several texts share; with columns whose names operators use inside."""
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(random.choice(words, 50))
    texts = [*ODD_TEXTS]
    for i in range(40):
        own = random.choice(words, random.integers(5, 300)).tolist()
        texts.append(" ".join([*own, passage, *own[:3]] if i % 3 == 0 else own))
    texts += [texts[-1] + " end", texts[-1]]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "x", 1, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def as_dict(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def test_encoder_equals_whole_text_encoding(docs):
    texts = [r.text for r in docs.collect()]
    file = default_tokenizer("word_bpe_49k.json")
    ids, offsets = encoder(file).encode(pa.array(texts, pa.string()))
    whole = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        assert ids[offsets[i]:offsets[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, tmp_path):
    file = default_tokenizer("word_bpe_49k.json")
    write_token_files(docs, str(tmp_path / "ids"), file, end_id=1)
    read, whole, start = as_dict(read_token_files(spark, str(tmp_path / "ids"))), Tokenizer.from_file(file), 0
    for row in sorted(docs.collect()):
        ids = [*whole.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert (read[row.doc_id].start, bytes(read[row.doc_id].ids)) == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)
    write_token_files(docs.limit(0), str(tmp_path / "none"), file, end_id=1)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_piece_without_gaps(docs):
    file = default_tokenizer("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, file, end_id=0, length=256).toPandas()
    whole = Tokenizer.from_file(file)
    for row in docs.collect():
        ids = [*whole.encode(row.text or "", add_special_tokens=False).ids, 0]
        own = pieces[pieces.doc_id == row.doc_id].sort_values("piece")
        assert own.start.tolist() == list(range(0, len(ids), 256))
        assert own.ids_crc32.tolist() == [zlib.crc32(np.array(ids[a:a + 256], "<u4").tobytes()) for a in own.start]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256
    first_fit = []  # room left in each sequence when pieces go, by falling length, where they first fit
    for size in sorted(pieces.length, reverse=True):
        at = next((i for i, room in enumerate(first_fit) if room >= size), None)
        first_fit = first_fit + [256 - size] if at is None else [r - size * (i == at) for i, r in enumerate(first_fit)]
    assert pieces.sequence_id.nunique() <= len(first_fit)


def test_exchanges_empty_a_bin_that_best_fit_leaves():
    sizes = [6, 5, 5, 4, 4, 3, 3]  # best fit opens 4 bins of 10
    bins = packing.fill_bins(sizes, 10)
    assert len(set(bins.tolist())) == 3 and np.bincount(bins, weights=sizes).max() <= 10


@pytest.mark.parametrize("slice_bytes", [2000, 4 << 20])
def test_repeated_passages(docs, monkeypatch, slice_bytes):
    monkeypatch.setattr(repeated_passages, "_SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(repeated_passages, "_BUCKET_BYTES", 10_000)
    found = as_dict(repeated_passages.without_repeated_passages(docs, 35))
    words = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    seen = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    for doc, w in words.items():
        stays = np.ones(len(w), bool)
        for i in range(len(w) - 34):
            if seen[tuple(w[i:i + 35])] > 1:
                stays[i:i + 35] = False
        assert (found[doc].n_words, found[doc].n_removed) == (len(w), int((~stays).sum()))
        assert found[doc].kept_text == " ".join(x for x, s in zip(w, stays) if s)


def test_many_small_buckets_find_the_same_passages(docs, monkeypatch):
    expected = sorted(map(repr, repeated_passages.without_repeated_passages(docs, 35).collect()))
    monkeypatch.setattr(repeated_passages, "_BUCKET_BYTES", 200)
    assert sorted(map(repr, repeated_passages.without_repeated_passages(docs, 35).collect())) == expected


def test_simhash_classes(docs):
    def sketch(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        votes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))

    found = as_dict(simhash.near_duplicates(docs))
    prints = {r.doc_id: sketch(r.text) for r in docs.collect()}
    label = {d: d for d in prints}
    for _ in prints:
        label = {d: min(label[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 3) for d in prints}
    assert {d: (r.fingerprint % 2**64, r.component_id) for d, r in found.items()} == {d: (prints[d], label[d]) for d in prints}
    assert label[7] == 6 and label[1] == 0


@pytest.mark.parametrize("salt_rows", [20, 50_000])
def test_fingerprint_links_join_dense_groups(spark, monkeypatch, salt_rows):
    monkeypatch.setattr(simhash, "_SALT_ROWS", salt_rows)
    centre = 0x1234567890ABCDEF
    values = sorted({centre ^ (1 << i) ^ (1 << j) for i in range(64) for j in range(0, 64, 9)} | {0, 15, 7 << 40, (7 << 40) | 1})
    signed = [v - 2**64 if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    label = {v: v for v in signed}
    for _ in range(8):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    classes = Counter(label.values())
    assert sorted(classes.values()) == [1, 1, 2, len(values) - 4] or sorted(classes.values()) == [1, 3, len(values) - 4]


def test_mixture_meets_targets(docs):
    mixed = as_dict(mixing.mix_sizes(docs))
    rows = {r.doc_id: (r.source, len(WORD.findall(r.text or ""))) for r in docs.collect()}
    size, taken, target = Counter(), Counter(), {}
    for doc, (source, words) in rows.items():
        assert mixed[doc]["size"] == words and mixed[doc].taken <= 2 * words
        size[source] += words
        taken[source] += mixed[doc].taken
        target[source] = mixed[doc].target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 for s in size)
    assert mixed == as_dict(mixing.mix_sizes(docs.repartition(3)))
    for share in (1.5, 0.4):
        planned = {d: r.copies for d, r in as_dict(mixing.mix_sizes(docs, share=share)).items()}
        assert share > 1 or 0 in planned.values()
        result = mixing.mixed_documents(docs, share=share)
        assert result.columns == docs.columns
        assert Counter(r.doc_id for r in result.collect()) == Counter({d: n for d, n in planned.items() if n})


def test_mixture_recomputed(spark):
    # Word counts made up for the test: one source so small that its target is capped, a null source and null ids.
    random = np.random.default_rng(9)
    rows = [(i if i % 3 else None, f"w{i} " * int(n), s) for s, count in (("a", 900), ("b", 300), ("c", 8), (None, 200))
            for i, n in enumerate(random.integers(1, 60, count))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    size = Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    weight, target, left = {"a": 5, "b": 2, "c": 1, None: 5}, {}, 1.5 * size.total()
    while True:  # share by weight, stop sources at twice their size and share the rest again
        open_ones = [s for s in size if s not in target]
        over = [s for s in open_ones if weight[s] * left / sum(weight[x] for x in open_ones) > 2 * size[s]]
        if not over:
            target |= {s: weight[s] * left / sum(weight[x] for x in open_ones) for s in open_ones}
            break
        for s in over:
            target[s], left = 2.0 * size[s], left - 2 * size[s]
    taken, without_id = Counter(), set()
    sources = {(r.doc_id, r.size, r.source_size): r for r in mixing.mix_sizes(docs).collect()}
    assert {r.source_size: round(r.target, 6) for r in sources.values()} == {size[s]: round(t, 6) for s, t in target.items()}
    for r in mixing.mixed_documents(docs).collect():
        taken[r.source] += len(r.text.split())
    for r in mixing.mix_sizes(docs).filter("doc_id is null").collect():
        without_id.add((r.source_size, r.copies))
    assert all(abs(taken[s] - target[s]) <= 60 for s in size) and len(without_id) > len(size)


def test_fixed_spans_follow_plain_patterns():
    random = np.random.default_rng(2)
    for _ in range(3000):
        text = "".join(random.choice(list("a1.@-+ 0 4(5)é%_,2"), 50))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [(a, b) for kind, a, b in fixed_spans(text) if kind == "email"] == emails
    assert fixed_spans("4111 1111 1111 1111 and 10.0.0.256, 10.0.0.25") == [("ip", 36, 45), ("card", 0, 19)]


def test_cues_lead_to_identifiers_of_other_forms(spark):
    # Invented numbers; the last three have a form that no fixed pattern knows.
    rows = [(i, f"please ring me on +44 123 456 {i:04d} now, version 2.0.1") for i in range(9)]
    rows += [(10 + i, f"so ring me on 0044-{i}77{i}1234 today") for i in range(3)] + [(20, None), (21, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = as_dict(find_personal_data(docs))
    assert len(found) == len(rows) and [s.kind for s in found[3].fixed] == ["phone"] and not found[3].learned
    assert [(s.kind, s.start, s.end) for s in found[11].learned] == [("phone", 14, 27)]
    masked = as_dict(mask_personal_data(docs))
    assert masked[11].text == "so ring me on <phone> today" and masked[20].text is None


def test_cues_lead_to_spaced_bracketed_and_spelled_identifiers(spark):
    # Invented numbers and addresses.
    rows = [(i, f"please ring me on +44 123 456 {i:04d} now, Tel: +44 123 457 {i:04d}") for i in range(9)]
    rows += [(20 + i, f"or write to me: jane{i}@example.org soon") for i in range(9)]
    others = {40: ("so ring me on ", "020 7946 0958"), 41: ("so ring me on ", "(555) 123-4567"), 42: ("Tel:", "0044-1234567"),
              43: ("Tel: \"", "0044-7654321"), 44: ("write to me: ", "jane at example dot org")}
    rows += [(k, f"{before}{name}\" today") for k, (before, name) in others.items()]
    found = as_dict(find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {k: [(s.kind, s.start, s.end) for s in found[k].learned] for k in others} == {
        k: [("email" if k == 44 else "phone", len(before), len(before + name))] for k, (before, name) in others.items()}


def test_grades_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("documents", "labels"))
    grades = labels.select("doc_id", F.col("quality").alias("grade"))
    held_out = F.pmod(F.col("doc_id"), F.lit(4)) == 0
    graded = grade_documents(docs, fit_grades(docs, grades.filter(~held_out)))
    rows = graded.join(grades.filter(held_out), "doc_id").select("grade", "expected_grade").collect()
    assert np.mean([(r.expected_grade >= 0.5) == r.grade for r in rows]) > 0.9


def test_grades_of_odd_rows(spark, docs):
    grades = spark.createDataFrame([(3, 0), (5, 2), (6, None), (6, 1)], "doc_id long, grade int")
    assert grade_documents(docs, fit_grades(docs, grades)).count() == docs.count()
    untrained = grade_documents(docs, fit_grades(docs, grades.limit(0))).select("expected_grade").distinct().collect()
    assert [r[0] for r in untrained] == [0.5]


def test_conversations_are_rebuilt_from_quotes(spark):
    # A made-up exchange: a reply with two quote levels, a second branch, a stranger and rows without text or time.
    rows = [(1, 1, "ann", "Shall we meet on Monday?\nThe usual place."),
            (2, 2, "bob", "On Friday ann wrote:\n> Shall we meet on  monday\n> The usual place.\n\nMonday suits me."),
            (3, 3, "ann", "> Monday suits me.\n>> Shall we meet on Monday?\nSee you then."),
            (4, 4, "cat", "> The usual place.\nWhere is that?"), (5, 5, "dan", "> Never written\nHello"), (6, 6, "eve", None),
            (7, None, "eve", "> Monday suits me.\nlate")]
    found = as_dict(quotations.conversations(spark.createDataFrame(rows, "message_id int, sent int, role string, text string")), "message_id")
    assert {k: (r.conversation_id, r.turn, r.parent_id) for k, r in found.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, 0, None), 6: (6, 0, None), 7: (7, 0, None)}
    assert found[2].text == "Monday suits me." and found[3].text == "See you then." and found[6].text is None


def test_repeated_texts_stay_in_their_conversations(spark):
    # Made-up exchanges: one is copied word for word, two running at once share a short answer, one repeats a turn.
    talk = ["Is the hall free?", "> Is the hall free?\nYes, it is.", "> Yes, it is.\n>> Is the hall free?\nGood."]
    rows = [(10 * copy + i, 10 * copy + i, "x", text) for copy in range(30) for i, text in enumerate(talk)]
    rows += [(1000, 1000, "x", "The red one is sold."), (1001, 1001, "x", "The blue one is sold."),
             (1002, 1002, "x", "> The red one is sold.\nThanks."), (1003, 1003, "x", "> The blue one is sold.\nThanks."),
             (1004, 1004, "x", "Thanks.\nAnd a stranger's list."), (1005, 1005, "x", "> Thanks.\n>> The red one is sold.\nBye."),
             (1006, 1006, "x", "> Thanks.\nAt last."), (1007, 1007, "x", "> At last.\nThanks."), (1008, 1008, "x", "> Thanks.\nOver.")]
    found = as_dict(quotations.conversations(spark.createDataFrame(rows, "message_id int, sent int, role string, text string")), "message_id")
    assert all((found[k].conversation_id, found[k].turn) == (k // 10 * 10, k % 10) for k in found if k < 1000)
    assert {k: found[k].parent_id for k in range(1000, 1009)} == {
        1000: None, 1001: None, 1002: 1000, 1003: 1001, 1004: None, 1005: 1002, 1006: 1003, 1007: 1006, 1008: 1007}


def test_empty_tables(docs, spark):
    none, file = docs.limit(0), default_tokenizer("word_bpe_49k.json")
    for operator in (simhash.near_duplicates, repeated_passages.without_repeated_passages, mixing.mix_sizes,
                     mixing.mixed_documents, find_personal_data, mask_personal_data,
                     lambda d: packing.pack_documents(d, file, 0)):
        assert operator(none).count() == 0
