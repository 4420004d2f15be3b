"""Infilling examples, repeated passages and the audit of sources against plain versions of each."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from citylake.llm import infilling, jobs
from citylake.llm.repeated_passages import remove_repeated_passages
from citylake.llm.source_divergence import audit_sources

DOCS = "doc_id long, text string"
# Made up: repeats within and across texts, short and long ones, and signs of several bytes.
PASSAGE = "".join(f"{k * k % 97} kites rise over the {k}th hill; " for k in range(9))
TEXTS = [
    (7, "Préface. " + PASSAGE + "End."), (3, PASSAGE[20:180] + "ü" * 130), (9, PASSAGE), (9, PASSAGE), (12, None), (13, ""),
    (14, "short"), (20, "ab" * 200), (21, "x" + PASSAGE[:99]), (22, "y" + PASSAGE[:100] + "z"), (None, PASSAGE[50:200]),
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def without_repeats(rows: list[tuple], length: int) -> dict:
    first, kept = {}, {}
    for key, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - length + 1):
            if first.setdefault(raw[at:at + length], (key, at)) != (key, at):
                gone[at:at + length] = b"x" * length
        kept[key] = (len(raw), len(re.findall(b"x+", gone)), bytes(b for b, g in zip(raw, gone) if not g))
    return kept


@pytest.mark.parametrize("length", [40, 100])
def test_repeated_passages_equal_a_search_of_every_string(spark, length):
    found = remove_repeated_passages(spark.createDataFrame(TEXTS, DOCS).repartition(3), length).collect()
    wanted = without_repeats(TEXTS, length)
    assert len(found) == len(TEXTS)
    assert {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in found} == wanted


def test_repeated_passages_of_all_documents(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    found = jobs.documents_without_repeated_passages(spark, small_dir).collect()
    assert {r.doc_id: (r.n_bytes, r.n_spans, r.kept_sha256) for r in found} == {
        k: (n, spans, hashlib.sha256(kept).hexdigest()) for k, (n, spans, kept) in without_repeats(rows, 100).items()}


def test_repeated_passages_of_a_very_long_text_and_an_empty_table(spark):
    # Made up: over two million bytes without repeats, then a copy of some of them.
    long_text = " ".join(str(k * 7919) for k in range(250_000))
    docs = spark.createDataFrame([(1, long_text, "a"), (2, long_text[1_048_000:1_049_500], "b")], DOCS + ", kept string")
    first, second = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert (first.n_removed, second.n_removed, bytes(second.kept)) == (0, 1500, b"")
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def infilled(key: int, text: str) -> tuple:
    code = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    one, other, third, fourth = (int(code[8 * k:8 * k + 8], 16) for k in range(4))
    n = len(text)
    a, b = sorted((one % (n + 1), other % (n + 1)))
    if not text or re.search("<[PSM]>", text) or third % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if fourth % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_follows_the_hash_and_can_be_undone(spark):
    # Made up: marks in parts, whole marks, signs beyond the basic plane and a text of many blocks.
    texts = ["", "a", "<P", "S><M", "say <S> twice", "🙂🙃" * 40, "line\n" * 30_000, None, "<" * 50 + "P>"]
    rows = [(k, texts[k % len(texts)]) for k in range(200)]
    docs = spark.createDataFrame([(*r, "kept", 5) for r in rows], DOCS + ", row string, form int")
    found = infilling.rearrange(docs).withColumn("again", infilling.restore(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found} == {k: infilled(k, t or "") for k, t in rows}
    assert all(r.again == (r.text or "") and r.row == "kept" for r in found)
    assert infilling.rearrange(docs.limit(0)).count() == 0


def test_infilling_job(spark, small_dir):
    rows = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in jobs.infilling_examples(spark, small_dir).collect():
        *facts, output = infilled(r.doc_id, rows[r.doc_id])
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == facts
        assert (r.output_sha256, r.restored_sha256) == (digest(output), digest(rows[r.doc_id]))


def test_cuts_fall_between_words():
    # Made up: words shorter and longer than a block.
    text = " ".join("w" * (k * 37 % 300 + 1) for k in range(400)) + " " + "v" * 10_000 + " end"
    word = re.compile(r"\w+")
    tree = infilling.BlockTree(text, word)
    ends = [0, *(m.end() for m in word.finditer(text))]
    assert [tree.cut_after(k) for k in range(len(ends))] == ends


def audited(rows: list[tuple]) -> dict:
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    for text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = {}
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        own = {s: c for (g, s), c in counts.items() if g == lang}
        share = {}
        for source, c in [*own.items(), (None, sum(own.values(), Counter()))]:
            total = sum(c[t] for t in kept) + len(kept)
            share[source] = {t: 1 + 1_000_000_000 * (c[t] + 1) // total for t in kept}
        apart = lambda a, b, t: (share[a][t] - share[b][t]) ** 2 // share[b][t]
        for s, c in own.items():
            parts = {"pair": [(sum(apart(s, o, t) for t in kept), o) for o in own if o != s],
                     "term": [(apart(s, None, t), t) for t in kept if c[t] and share[s][t] > share[None][t]]}
            for part, values in parts.items():
                values.sort(key=lambda v: (-v[0], v[1].encode()))
                found |= {(lang, s, part, i): (v, k) for k, (v, i) in enumerate(values, 1) if part == "pair" or k <= 200}
    return found


def test_source_audit_equals_exact_sums_over_all_terms(spark, small_dir):
    # Made up: a language without a kept term, sources without any text, and nulls.
    odd = [("Über über ÜBER a1b", "xx", "s"), (None, "xx", None), ("one two", None, "s"), ("one", None, "t"), ("One", None, "t"), ("", None, "u")]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("text", "lang", "source")
    for table in (docs, spark.createDataFrame(odd, "text string, lang string, source string")):
        found = {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in audit_sources(table).collect()}
        assert found == audited([tuple(r) for r in table.collect()])
    assert audit_sources(docs.limit(0)).count() == 0
