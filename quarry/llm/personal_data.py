"""Personal data in texts: fixed patterns find seeds, and the words before seeds lead to identifiers of other forms."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import find_words, range_hashes, text_slices, word_hashes
from quarry.session import run_dir

KINDS = ("email", "ip", "card", "phone")

_SLICE_BYTES = 1 << 20
_FILTER_BITS = 24
_HELD_CUES = 1 << 20  # counts that a task gathers before it hands them on
_CUE_REACH = 200  # characters before a mention in which its cue words must begin
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NAME_END = re.compile(r"[A-Za-z0-9._/-]*+")
_SPELLED = re.compile(r"[ (\[]{1,2}(?:at|At|AT)[ )\]]{1,2}[A-Za-z0-9-]++(?:(?:[ (\[]{1,2}(?:dot|Dot|DOT)[ )\]]{1,2}|\.)[A-Za-z0-9-]++)++")
_GAP = re.compile(r"[ ()]{1,3}")
_ENCLOSING = "()[]{}<>\"'«»“”‘’„"
_LABEL_ENDS = ":=#"
_APART = str.maketrans({**dict.fromkeys(_ENCLOSING, " "), **{c: c + " " for c in _LABEL_ENDS}})
_SPAN = "struct<kind:string,start:int,end:int>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; looks back from each @, so a long run of letters is read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _passes_luhn(digits: str) -> bool:
    """Whether the digits, every second one from the right doubled and its digits summed, add up to a multiple of 10."""
    doubled = "".join(str(2 * int(d)) for d in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Emails, IPv4 addresses, card numbers (13 to 19 digits, Luhn) and phone numbers (+, 9 to 15 digits), by kind."""
    spans = [("email", a, b) for a, b in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or _passes_luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def _spelled_emails(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Addresses with their signs as words, such as ``jane at example dot org``, outside the sorted spans ``taken``."""
    done, k = 0, 0
    for found in _SPELLED.finditer(text):
        start = found.start()
        while k < len(taken) and taken[k][1] <= start:
            done, k = max(done, taken[k][1]), k + 1
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start() and (k == len(taken) or taken[k][0] >= found.end()):
            done = found.end()
            yield start, done


def _numbered(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Names with a digit, from left to right, outside the sorted spans ``taken``."""
    found, k = _DIGIT.search(text), 0
    while found:
        start = found.start()
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k < len(taken) and taken[k][0] <= start:
            end = taken[k][1]
        else:
            low = taken[k - 1][1] if k else 0
            end = min(_NAME_END.match(text, start).end(), taken[k][0] if k < len(taken) else len(text))
            while start > low and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._/-"):
                start -= 1
            name = text[start:end].strip("._/-")
            start = text.index(name, start)
            yield start, start + len(name)
        found = _DIGIT.search(text, max(end, found.end()))


def _names(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """What an unknown identifier may look like, outside ``spans``.

    These are spelled-out addresses, and runs of names with a digit, with spaces and round brackets between them and at
    least five letters or digits in all.
    """
    taken = sorted((a, b) for _, a, b in spans)
    spelled = list(_spelled_emails(text, taken))
    yield from spelled
    run = None
    for start, end in [*_numbered(text, sorted(taken + spelled)), (len(text) + 1, 0)]:
        if run and _GAP.fullmatch(text, run[1], start):
            run = run[0], end
            continue
        if run and sum(map(str.isalnum, text[run[0]:run[1]])) >= 5:
            opened = text[run[0] - 1:run[0]] == "(" and ")" in text[run[0]:run[1]]
            yield run[0] - opened, run[1]
        run = start, end


def _cues(text: str, start: int) -> list[bytes]:
    """Up to two words right before ``start``, the nearest first; none if it is part of a longer word.

    Brackets and quotation marks count as spaces, and a colon, equals or number sign ends a word.
    """
    low = max(0, start - _CUE_REACH)
    before = text[low:start].translate(_APART).encode()
    if not before or before[-1:].strip():
        return []
    words = before.split()[1 if low else 0:]
    return words[:-3:-1]


def _words_apart(texts: pa.Array) -> pa.Array:
    """Texts in which words end where they do for ``_cues``."""
    spaced = pc.replace_substring_regex(texts, f"[{re.escape(_ENCLOSING)}]", " ")
    return pc.replace_substring_regex(spaced, f"([{_LABEL_ENDS}])", r"\1 ")


def _mentions(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its fixed spans, and all mentions (fixed spans and other names) with hashes of their cues."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, mentions, words = [], [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                fixed = fixed_spans(text)
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in fixed])
                mentions.append([])
                for kind, a, b in [*fixed, *((None, a, b) for a, b in _names(text, fixed))]:
                    cues = _cues(text, a)
                    mentions[-1].append({"kind": kind, "start": a, "end": b, "name": text[a:b], "cues": (len(words), len(cues))})
                    words += reversed(cues)
            hashes = word_hashes(find_words(pa.array([w.decode(errors="replace") for w in words], pa.string())))
            starts = np.arange(max(0, len(hashes) - 1))
            pairs = range_hashes(hashes, starts, starts + 2).view(np.int64)
            hashes = hashes.view(np.int64)
            for mention in (m for row in mentions for m in row):
                at, count = mention["cues"]
                mention["cues"] = [*hashes[at:at + count][-1:].tolist(), *(pairs[at:at + 1].tolist() if count > 1 else [])]
            yield pa.record_batch({"id": batch.column("id"), "row_key": batch.column("row_key"), "spans": spans_array(spans),
                                   "mentions": pa.array(mentions, mention_type)})

    def spans_array(rows: list) -> pa.Array:
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    mention_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                       ("name", pa.string()), ("cues", pa.list_(pa.int64()))]))
    return docs.mapInArrow(scan, f"id long, row_key long, spans array<{_SPAN}>, mentions array<struct<kind:string,"
                                 "start:int,end:int,name:string,cues:array<long>>>")


def _cue_counts(docs: DataFrame, cues: DataFrame) -> DataFrame:
    """How often each of ``cues`` occurs in all texts: ``cue`` and ``total``.

    A bit map of fixed size, made of the cues' leading bits, lets tasks leave out nearly all other words early; the join
    then decides.
    """
    lead = F.shiftrightunsigned("cue", 64 - _FILTER_BITS)
    rows = (cues.groupBy(F.shiftright(lead, 5).alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(cue, {64 - _FILTER_BITS}) & 31 as int))")).alias("bits"))
            .toPandas())
    words = np.zeros(2 ** (_FILTER_BITS - 5), np.uint32)
    words[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint32)

    def summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        cue, at = np.unique(np.concatenate([c for c, _ in held]), return_inverse=True)
        return cue, np.bincount(at, np.concatenate([t for _, t in held]), len(cue)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                found = find_words(_words_apart(part.column("text")))
                hashes = word_hashes(found)
                starts = np.setdiff1d(np.arange(max(0, len(hashes) - 1)), found.first[1:] - 1)
                both = np.concatenate([hashes, range_hashes(hashes, starts, starts + 2)])
                lead = both >> np.uint64(64 - _FILTER_BITS)
                both = both[(words[lead >> np.uint64(5)] >> (lead & np.uint64(31)).astype(np.uint32)) & 1 > 0]
                held.append(np.unique(both, return_counts=True))
                if sum(len(c) for c, _ in held) > _HELD_CUES:
                    held = [summed(held)]
                    if len(held[0][0]) > _HELD_CUES // 2:
                        yield pa.record_batch({"cue": held[0][0].view(np.int64), "total": held[0][1]})
                        held = []
        if held:
            cue, total = summed(held)
            yield pa.record_batch({"cue": cue.view(np.int64), "total": total})

    return (docs.select("text").mapInArrow(count, "cue long, total long").groupBy("cue").agg(F.sum("total").alias("total"))
            .join(cues, "cue", "left_semi"))


def _trusted_names(mentions: DataFrame, totals: DataFrame, folder: str, confidence: float, support: int) -> DataFrame:
    """Names that reliable cues introduce, with their kind, found by scoring cues and names in turn.

    A cue's score for a kind is the share of all its occurrences that trusted names of that kind follow; it counts from
    ``support`` different names and ``confidence`` on.  A name that such a cue introduces becomes trusted, which may lift
    further cues.  Trust is never withdrawn, so the rounds end when none is added.
    """
    spark = mentions.sparkSession
    edges = (mentions.select("kind", "name", F.explode("cues").alias("cue")).groupBy("cue", "name", "kind")
             .agg(F.count("*").alias("times")).join(totals, "cue"))
    edges.write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    unknown = edges.filter("kind is null").drop("kind")
    seeds = edges.filter("kind is not null")
    learned, known, rounds = spark.createDataFrame([], "name string, kind string"), 0, 0
    while True:
        cues = (seeds.unionByName(unknown.join(learned, "name")).groupBy("cue", "kind")
                .agg((F.sum("times") / F.max("total")).alias("share"), F.count("*").alias("names"))
                .filter((F.col("share") >= confidence) & (F.col("names") >= support)))
        (unknown.join(cues, "cue").groupBy("name").agg(F.max_by("kind", F.struct("share", "kind")).alias("kind"))
         .join(learned.select("name"), "name", "left_anti").unionByName(learned).write.parquet(f"{folder}/names-{rounds}"))
        learned = spark.read.parquet(f"{folder}/names-{rounds}")
        before, known, rounds = known, learned.count(), rounds + 1
        if known == before:
            return learned


def find_personal_data(docs: DataFrame, confidence: float = 0.5, support: int = 3, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Spans of personal data in every whole text, in code points with the end exclusive.

    Returns ``doc_id``, ``row_key`` (a hash of id and text), ``fixed``: what fixed patterns find, and ``learned``: names of
    other forms that reliable cues introduce.  A cue is the word, or the two words, before a mention; its reliability is
    counted over all texts.  A null text is empty.  One row for each different pair of id and text.
    """
    folder = run_dir(docs.sparkSession, "personal_data")
    rows = _keyed(docs, id_column, text_column)
    _mentions(rows).write.parquet(f"{folder}/mentions")
    per_doc = docs.sparkSession.read.parquet(f"{folder}/mentions")
    mentions = per_doc.select("id", "row_key", F.explode("mentions").alias("m")).select("id", "row_key", "m.*")
    cues = (mentions.select("name", F.explode("cues").alias("cue")).distinct().groupBy("cue").count()
            .filter(F.col("count") >= support).select("cue"))
    _cue_counts(rows, cues).write.parquet(f"{folder}/totals")
    names = _trusted_names(mentions, docs.sparkSession.read.parquet(f"{folder}/totals"), folder, confidence, support)
    learned = (mentions.filter("kind is null").drop("kind").join(names, "name").groupBy("id", "row_key")
               .agg(F.collect_set(F.struct("kind", "start", "end")).alias("learned"))
               .toDF("learned_id", "learned_key", "learned"))
    same_row = F.col("id").eqNullSafe(F.col("learned_id")) & (F.col("row_key") == F.col("learned_key"))
    return (per_doc.select("id", "row_key", F.col("spans").alias("fixed")).join(learned, same_row, "left")
            .drop("learned_id", "learned_key").withColumn("learned", F.coalesce("learned", F.array().cast(f"array<{_SPAN}>")))
            .withColumnRenamed("id", "doc_id"))


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(id_column, text_column).alias("row_key"),
                       F.col(text_column).alias("text"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind in the order of ``KINDS``, then start, joined by commas."""
    order = F.array(*map(F.lit, KINDS))
    placed = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]).alias("place"), s["start"], s["end"], s["kind"])))
    return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets; other columns stay.

    Where spans of several kinds overlap, the text from the first start to the last end gets the first one's kind.
    """
    found = (find_personal_data(docs, id_column=id_column, text_column=text_column, **options)
             .select("row_key", F.concat("fixed", "learned").alias("spans")).filter(F.size("spans") > 0)
             .dropDuplicates(["row_key"]).toDF("masked_key", "masked_spans"))
    joined = docs.join(found, F.xxhash64(docs[id_column], docs[text_column]) == found["masked_key"], "left").drop("masked_key")
    position = docs.columns.index(text_column)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_masked(t, s) if s else t for t, s in zip(batch.column(position).to_pylist(), batch.column(batch.num_columns - 1).to_pylist())]
            columns = batch.columns[:-1]
            columns[position] = pa.array(texts, columns[position].type)
            yield pa.record_batch(columns, names=batch.schema.names[:-1])

    return joined.mapInArrow(mask, docs.schema)


def _masked(text: str, spans: list[dict]) -> str:
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            out += [text[done:span["start"]], f"<{span['kind']}>"]
        done = max(done, span["end"])
    return "".join([*out, text[done:]])
