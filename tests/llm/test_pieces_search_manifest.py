"""Subword pieces, ranked search and Merkle manifests against plain versions, on
small rows made up here."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderhouse.llm import merkle_manifest, ranked_search, subword_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
DOCS = "doc_id long, text string, lang string, n_chars int, ids string, node string, score string"
# Made-up texts, among them odd ones.
TEXTS = [
    None, "", " ", "  two  spaces ", "plain words of a plain text", "plain words of a plain text", "ALL CAPS words",
    "\tline\nbreaks\r\n", "日本語 と words", "é́ combining ▁ signs ▁▁", "😀 0123 9.5%", "\x00 zero", "a" * 3000, " " * 700,
    "word " * 20_000, "x1y2 " * 300 + "plain",
]


def table(spark, texts=TEXTS, repeat=2):
    rows = [(i // repeat, t, [None, "de", "", "en"][i % 4], i, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([(None, "plain without id", "en", None, "x", "y", "z"), *rows], DOCS)


# -- pieces ------------------------------------------------------------------------------------


def test_pieces_are_those_of_the_library(spark):
    library = subword_pieces.PieceEncoder(MODEL).library
    docs = table(spark, repeat=1)
    got = subword_pieces.decode_ids(subword_pieces.encode_texts(docs, MODEL), MODEL).collect()
    expected = Counter()
    for row in docs.collect():
        ids = library.encode(row.text or "")
        expected[row.doc_id, tuple(ids), library.decode(ids)] += 1
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in got) == expected
    assert subword_pieces.encode_texts(docs.limit(0), MODEL).collect() == []


def test_pieces_of_random_texts_and_of_sliced_ones(monkeypatch):
    encoder, draw = subword_pieces.PieceEncoder(MODEL), random.Random(3)
    texts = ["".join(draw.choices("ab  ▁\n\té日😀ztheing019.,'", k=draw.randint(0, 400))) for _ in range(800)]
    expected = [encoder.library.encode(t) for t in texts]
    assert [encoder.encode(t).tolist() for t in texts] == expected
    monkeypatch.setattr(subword_pieces, "SLICE", 20)
    assert [encoder.encode(t).tolist() for t in texts] == expected
    encoder.check()
    word = f"{subword_pieces.SPACE}the"
    encoder[word] = (1, 2)
    encoder.fresh.append(word)
    with pytest.raises(ValueError, match="the"):
        encoder.check()


def test_new_words_are_merged_together(monkeypatch):
    encoder, rounds = subword_pieces.PieceEncoder(MODEL), []
    merge = encoder._merge_rows
    monkeypatch.setattr(encoder, "_merge_rows", lambda symbols: rounds.append(len(symbols)) or merge(symbols))
    texts = [f"made up word{i} été{i}, 日{i}" for i in range(500)]
    assert [ids.tolist() for ids in encoder.encode_all(texts)] == encoder.library.encode(texts)
    assert rounds == [1502]  # every different word once, all in one array


# -- search ------------------------------------------------------------------------------------

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plain_search(docs, queries, top):
    counted = [(r.doc_id, Counter(TERM.findall((r.text or "").translate(LOWER)))) for r in docs]
    counted = [(key, c, sum(c.values())) for key, c in counted if c]
    holding, total = Counter(t for _, c, _ in counted for t in c), sum(n for *_, n in counted)
    asked, rows = {}, []
    for r in queries:
        asked.setdefault(r.query_id, set()).update(TERM.findall((r.text or "").translate(LOWER)))
    for query, terms in asked.items():
        scored = []
        for key, c, n in counted:
            m = 50 + 50 * n * len(counted) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in terms if t in c
            )
            if score:
                scored.append((-score, key is not None, key))
        rows += [(query, rank, key, -s) for rank, (s, _, key) in enumerate(sorted(scored, key=str_key)[:top], 1)]
    return Counter(rows)


def str_key(found):
    return found[0], found[1], found[2] or 0


def test_search_ranks_like_a_full_comparison(spark, monkeypatch):
    draw = random.Random(11)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(400)] + ["plain", "é", "Wörter"]
    texts = TEXTS + [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(700)]
    docs = table(spark, texts).repartition(3)
    asked = [(i % 30, " ".join(draw.choices(words, k=8)), "x") for i in range(40)] + [(None, "PLAIN", ""), (50, None, "")]
    queries = spark.createDataFrame(asked, "query_id long, text string, rank string")
    expected = plain_search(docs.collect(), queries.collect(), 7)
    assert Counter(map(tuple, ranked_search.search(docs, queries, 7).collect())) == expected
    monkeypatch.setattr(ranked_search, "QUERIES", 9)
    assert Counter(map(tuple, ranked_search.search(docs, queries, 7).collect())) == expected
    assert ranked_search.search(docs.limit(0), queries).collect() == []
    assert ranked_search.search(docs, queries.limit(0)).collect() == []


def test_small_indexes_and_summaries_skip_nothing_needed(monkeypatch):
    import numpy as np

    draw = np.random.default_rng(5)
    sizes = draw.integers(1, 12, 3000)
    terms = np.concatenate([np.sort(draw.choice(40, n, replace=False)) for n in sizes])
    weights = draw.integers(1, 30, len(terms))
    monkeypatch.setattr(ranked_search, "SUMMARY_CELLS", 5000)
    index = ranked_search.BlockedIndex(np.arange(3000), sizes, terms, weights, 40)
    rows = np.repeat(np.arange(3000), sizes)
    for _ in range(60):
        asked = draw.choice(40, 5, replace=False)
        scores = np.bincount(rows, weights * np.isin(terms, asked), 3000).astype(int)
        order = np.lexsort((np.arange(3000), -scores))[:10]
        got = index.search(asked, 10, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
        assert (got[0].tolist(), got[1].tolist()) == (scores[order].tolist(), order.tolist())


# -- manifest ----------------------------------------------------------------------------------


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, fanout):
    """The root, and of each node the nodes beside it on its way up."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + fanout, len(nodes))) for a in range(0, len(nodes), fanout)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    proofs[leaf].append((own - run[0], "".join(nodes[i] for i in run if i != own)))
        nodes, below = [digest(*[nodes[i] for i in run]) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout,group", [(2, 1024), (2, 4), (3, 9)])
def test_manifest_is_the_plain_tree(spark, monkeypatch, fanout, group):
    monkeypatch.setattr(merkle_manifest, "LEAVES_PER_GROUP", group)
    docs = table(spark, TEXTS * 3, repeat=3)
    leaves = docs.withColumn("leaf", merkle_manifest.leaf_hash("doc_id", "lang", "text"))
    got = merkle_manifest.with_proofs(leaves, "lang", "doc_id", fanout=fanout)
    got = got.withColumn("again", merkle_manifest.folded(F.col("leaf"), F.col("path"))).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    runs = {}
    for r in docs.collect():
        leaf = digest(field(r.doc_id), field(r.lang), field(r.text))
        runs.setdefault(r.lang, []).append((-1 if r.doc_id is None else r.doc_id, leaf))
    names = sorted(runs, key=lambda lang: (lang is not None, lang or ""))
    trees = {name: plain_tree([leaf for _, leaf in sorted(runs[name])], fanout) for name in names}
    root, onward = plain_tree([trees[name][0] for name in names], fanout)
    expected = Counter(
        (leaf, trees[name][0], root, tuple(proof + onward[at]))
        for at, name in enumerate(names)
        for (_, leaf), proof in zip(sorted(runs[name]), trees[name][1])
    )
    assert Counter((r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in got) == expected
    assert {r.again for r in got} == {root} and got[0].node == "y"


def test_manifest_shows_changes_and_takes_tiny_tables(spark):
    docs = table(spark).withColumn("leaf", merkle_manifest.leaf_hash("text"))
    proofs = merkle_manifest.with_proofs(docs, "lang", "doc_id")
    changed = merkle_manifest.folded(merkle_manifest.leaf_hash(F.concat("text", F.lit("."))), F.col("path"))
    assert proofs.where(F.col("text").isNotNull() & (changed == F.col("root"))).count() == 0
    one = merkle_manifest.with_proofs(docs.limit(1), "lang", "doc_id").first()
    assert one.leaf == one.subroot == one.root and one.path == []
    assert merkle_manifest.with_proofs(docs.limit(0), "lang", "doc_id").collect() == []
