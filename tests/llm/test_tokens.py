"""Token counting, encoding and decoding against the tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citylake.llm import bpe_automaton, token_counts
from citylake.llm.jobs import vocabulary_path
from citylake.llm.vocabulary import Vocabulary, read_vocabulary, vocabulary_text

# Texts made up to hold special strings, odd white space and many scripts.
ODD = ["", " ", "\n\n x", "a<|endoftext|>b", "<|endoftext|>" * 2, "it's WE'LL 12½ ²", "é" * 300, "-" * 700, "漢字 😀　 x",
       "\x00\x1c\x85\xa0 y", "the the  the\t\r\n"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def made_up_texts():
    rng = random.Random(5)
    return ODD + ["".join(rng.choice("abcdeinrst ABé'1.\n") for _ in range(rng.randrange(80))) for _ in range(2000)]


def test_words_match_the_library(library):
    with open(vocabulary_path(), encoding="utf-8") as f:
        vocabulary = read_vocabulary(f.read())
    counter, automaton = token_counts.PairCounter(vocabulary), bpe_automaton.TokenAutomaton(vocabulary)
    for text in made_up_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert counter.count(text) == len(ids)
        assert np.frombuffer(automaton.encode(text), "<u4").tolist() == ids
        assert automaton.decode(automaton.encode(text)) == text


def merged(tokens, merges):
    """Merge pairs rank by rank, from left to right."""
    for u, v, w in merges:
        at = 0
        while at < len(tokens) - 1:
            if tokens[at : at + 2] == [u, v]:
                tokens[at : at + 2] = [w]
            at += 1
    return tokens


def test_arcs_are_the_pairs_that_merging_leaves():
    rng = random.Random(3)
    for _ in range(60):
        pieces, merges = {0: b"a", 1: b"b", 2: b"c"}, []
        while len(merges) < 25:
            u, v = rng.choice(list(pieces)), rng.choice(list(pieces))
            if pieces[u] + pieces[v] not in pieces.values():
                merges.append((u, v, len(pieces)))
                pieces[len(pieces)] = pieces[u] + pieces[v]
        spell = lambda t: [b - 97 for b in pieces[t]]
        arcs = bpe_automaton.ArcTable(Vocabulary(pieces, merges, [0, 1, 2], {}))
        assert arcs.tokens == {t for t in pieces if merged(spell(t), merges) == [t]}
        for p in arcs.tokens:
            for t in arcs.tokens:
                assert arcs.follows(p, t) == (merged(spell(p) + spell(t), merges) == [p, t])


def test_full_memory_keeps_words_in_use():
    made = []
    memory = bpe_automaton.WordMemory(lambda w: made.append(w) or w.encode(), 8)
    for k in range(40):
        assert memory["often"] == b"often"
        assert memory[f"once {k}"] == f"once {k}".encode()
        assert len(memory) <= 4
    assert made.count("often") == 1


def test_columns(spark, library):
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate([*ODD, ODD[3], None])], "id int, text string, n_tokens string")
    path = vocabulary_path(os.environ["TOKENIZER_DIR"])
    coded = bpe_automaton.decode_tokens(bpe_automaton.encode_texts(docs, path), path)
    counted = {r.id: r for r in token_counts.count_tokens(docs, path, limit=2).collect()}
    at_once = bpe_automaton.encode_and_decode(docs.withColumn("_both", F.lit(1)), path)
    assert at_once.columns == ["id", "text", "n_tokens", "_both", "token_ids", "decoded"]
    assert sorted(at_once.drop("_both").select(coded.columns).collect(), key=str) == sorted(coded.collect(), key=str)
    assert bpe_automaton.encode_and_decode(docs.limit(0), path).count() == 0
    for r in coded.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.decoded) == (len(ids), r.text or "")
        assert (counted[r.id].n_tokens, counted[r.id].over_limit) == (len(ids), len(ids) > 2)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_results_leave_a_few_texts_at_a_time():
    texts = [None if k % 100 == 0 else f"text {k}" for k in range(2 * bpe_automaton.TEXTS_AT_ONCE + 1)]
    automaton = bpe_automaton.TokenAutomaton(read_vocabulary(vocabulary_text(None, vocabulary_path())))
    pieces = list(bpe_automaton.coded_pieces(automaton, iter([pa.array(texts), pa.array([], pa.string()), pa.array(["last"])])))
    assert max(map(len, pieces)) == bpe_automaton.TEXTS_AT_ONCE
    assert [r["decoded"] for piece in pieces for r in piece.to_pylist()] == [t or "" for t in [*texts, "last"]]


def test_other_kinds_of_vocabulary_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        read_vocabulary(f.read())
