"""Near duplicates, repeated lines and fingerprints against brute force."""

import random

from pyspark.sql import functions as F

from citylake.llm import line_dedup, near_duplicates, simhash


def words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randrange(500)) for _ in range(n)]


def test_near_duplicate_classes(spark):
    rng, texts = random.Random(3), []
    for _ in range(40):
        source = words(rng, rng.choice([60, 200]))
        texts.append(" ".join(source))
        for edits in range(rng.randrange(5)):
            copy = list(source)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    rows = [(k, t, "x") for k, t in enumerate([*texts, None, "", "!!", "one", "One"])] + [(0, texts[0], "y"), (None, "no id", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert set(got) == set(range(len(texts) + 5))

    idf = near_duplicates.inverse_frequencies(docs)
    sets = {k: (h, near_duplicates.weights(h, n, idf)) for k, t, _ in rows[:-2] for h, n in [near_duplicates.shingles(t)]}
    parent = {k: k for k in sets}

    def find(k):
        return k if parent[k] == k else find(parent[k])

    for a in sets:
        for b in range(a):
            if (rows[a][1] or "") == (rows[b][1] or "") or near_duplicates.weighted_jaccard(sets[a], sets[b]) >= 0.8:
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    assert got == {k: find(k) for k in sets}

    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {find(k) for k in sets} | {None}


def test_edited_copies_without_their_source(spark, monkeypatch):
    rng = random.Random(6)
    source, texts = words(rng, 100), []
    for _ in range(400):
        copy = list(source)
        for at in rng.sample(range(100), 2):
            copy[at] = words(rng, 1)[0]
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    idf = near_duplicates.inverse_frequencies(docs)
    sets = [(h, near_duplicates.weights(h, n, idf)) for h, n in map(near_duplicates.shingles, texts)]
    smallest = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if smallest[a] != smallest[b] and near_duplicates.weighted_jaccard(sets[a], sets[b]) >= 0.8:
                x, y = sorted((smallest[a], smallest[b]))
                smallest = [x if c == y else c for c in smallest]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs, exact=True).collect()}
    assert got == dict(enumerate(smallest))
    assert got == {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    # With blocks of a few texts, each pair of blocks is compared.
    monkeypatch.setattr(near_duplicates, "BLOCK", 20_000)
    assert got == {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    # The quick way may part some of them, but joins none that are apart.
    quick = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs, exact=False).collect()}
    together = lambda classes: {(a, b) for a in classes for b in range(a) if classes[a] == classes[b]}
    assert together(quick) <= together(got)
    assert together(quick)


def test_texts_are_sampled_once(spark, monkeypatch, capfd):
    docs = spark.createDataFrame([(1, "some words"), (2, "some words"), (3, None)], "doc_id long, text string")
    stored, plans = type(docs).checkpoint, []

    def checkpoint(rows, *args, **options):
        rows.explain()
        plans.append(capfd.readouterr().out)
        return stored(rows, *args, **options)

    monkeypatch.setattr(type(docs), "checkpoint", checkpoint)
    assert {(r.doc_id, r.class_id) for r in near_duplicates.near_duplicate_classes(docs).collect()} == {(1, 1), (2, 1), (3, 3)}
    # A second sampling of the same texts would take a second Python worker for every task.
    assert sum(plan.count("ArrowEvalPython") for plan in plans) == 1


def test_words_of_a_very_long_text():
    # Made up: several pieces, with one word longer than a piece.
    parts = ["word%d" % (k % 1000) for k in range(300_000)] + ["x" * 2_500_000, "last"]
    found = near_duplicates.word_hashes(" ".join(parts))
    assert len(found) == len(parts)
    assert (found[:1000] == found[1000:2000]).all() and found[-1] == near_duplicates.word_hashes("last")[0]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert line_dedup.dedup_lines(none).count() == 0
    assert simhash.fingerprints(none, ["doc_id"]).count() == 0


def test_repeated_lines(spark):
    rng = random.Random(4)
    lines = ["A shared line of text", " a SHARED line of text\t", "short", "Übergröße im Text", "übergröße im Text", "", "\x0bonly here %d"]
    rows = [(k, None if k == 7 else "\n".join(rng.choice(lines).replace("%d", str(k)) for _ in range(rng.randrange(12)))) for k in range(60)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string").withColumn("pos", F.lit("extra"))
    upper, lower = line_dedup.UPPER, line_dedup.LOWER
    key = lambda line: line.strip(line_dedup.WHITE).translate(str.maketrans(upper, lower))
    owner = {}
    for k, t in rows:
        for line in (t or "").split("\n"):
            owner.setdefault(key(line), k)
    want = {}
    for k, t in rows:
        every = (t or "").split("\n")
        kept = [x for x in every if len(key(x)) < 10 or owner[key(x)] == k]
        want[k] = ("\n".join(kept), len(every), len(every) - len(kept), "extra")
    got = line_dedup.dedup_lines(docs, batches=4).select("doc_id", "text", "n_lines", "n_dropped", "pos").collect()
    assert len(got) == 61 and all(tuple(r)[1:] == want[r.doc_id] for r in got)


def test_fingerprints_and_search(spark):
    rng = random.Random(5)
    rows = [(k, " ".join(words(rng, 30))) for k in range(20)] + [(20, None), (21, ""), (22, "...")]
    prints = {r.id: r.fingerprint for r in simhash.fingerprints(
        spark.createDataFrame([*rows, (23, rows[0][1])], "id int, text string"), ["id"]).collect()}
    assert prints[0] == prints[23] and len(set(prints.values())) == 21 and prints[20] == prints[21] == prints[22] == 0

    base = [rng.getrandbits(64) for _ in range(5)]
    near = [b ^ sum(1 << i for i in rng.sample(range(64), rng.randrange(6))) for b in base for _ in range(30)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = lambda values: spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    found = [tuple(r) for r in simhash.near_fingerprints(table(base), table(near), radius=3).collect()]
    want = {(signed(a), signed(b)) for a in base for b in near if (a ^ b).bit_count() <= 3}
    assert len(found) == len(set(found)) and set(found) == want
