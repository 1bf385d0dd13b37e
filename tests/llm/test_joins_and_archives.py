"""Similarity join, vector search, archives, threads and the pipeline against
plain Python versions.  All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from orderhouse.llm import quote_threads, term_search, warc_archive


def plain_classes(rows, width, percent):
    sets = {}
    for doc_id, value in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (value or "").lower())
        last = max(len(words) - width + 1, 1 if words else 0)
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(last)}
    head = {i: i for i in sets}

    def find(i):
        return i if head[i] == i else find(head[i])

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((find(a), find(b)))
                head[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_search_is_exhaustive_with_ties(spark, monkeypatch):
    monkeypatch.setattr(term_search, "CANDIDATE_BLOCK", 40)
    numbers = random.Random(4)
    rows = [(i, [numbers.choice((-0.5, 0.0, 0.02, 0.7)) for _ in range(5)]) for i in range(150)]
    odd = [(200, None), (220, [1.0, None]), (240, [math.nan]), (260, [math.inf]), (280, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    weights = term_search.integer_weights(vectors)
    found = term_search.top_matches(weights, weights.where("vec_id % 20 = 0"), 7).collect()
    usable = {r.vec_id: r.weights for r in weights.collect()}
    assert set(usable) == {*range(150), 280}
    expected = []
    for query in (i for i in usable if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[query], w)), i) for i, w in usable.items() if i != query)
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:7])]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_archives_are_repeatable_and_read_back(spark, scratch):
    rows = [(i, f"http://site{i}.example/ä b", f"<p>{i % 7}</p>" * 300) for i in range(-3, 40)]
    rows += [(50, None, None), (51, "", ""), (52, "u", "short"), (53, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = []
    for run in "ab":
        folder = f"{scratch}/archive-{run}"
        given = pages.repartition(3 if run == "a" else 5)
        manifest = warc_archive.write_archive(given, folder, shard_bytes=50_000, file_bytes=900)
        names = sorted(r.file for r in manifest.collect())
        files.append({n: hashlib.sha1(open(f"{folder}/{n}", "rb").read()).hexdigest() for n in names})
    assert files[0] == files[1] and len(files[0]) > 3
    found = {r.page_id: r for r in warc_archive.read_archive(spark, folder).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        last = max(i for i, _, other in rows if other == html)
        revisit = len(payload) >= 1000 and page_id != last
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", last) if revisit else ("response", None))
    warc_archive.write_archive(pages.limit(0), f"{scratch}/archive-empty")
    assert warc_archive.read_archive(spark, f"{scratch}/archive-empty").count() == 0


def test_shards_follow_bytes_however_ids_are_spread(spark, scratch):
    """Ids over the whole range of long numbers, most of them close together."""
    ids = [-(2**63), -(2**62), *range(200), 2**62, 2**63 - 1]
    pages = spark.createDataFrame([(i, "u", f"{i} " * 100) for i in ids], "page_id long, url string, html string")
    folder = f"{scratch}/archive-spread"
    shards = {r.file[5:11] for r in warc_archive.write_archive(pages, folder, shard_bytes=20_000).collect()}
    assert 8 <= len(shards) <= 12
    assert sorted(r.page_id for r in warc_archive.read_archive(spark, folder).collect()) == ids


def test_archives_keep_repeated_and_missing_ids(spark, scratch):
    first, second = "a" * 1500, "b" * 1500
    rows = [(1, "u", first), (1, "u", first), (1, "v", second), (2, "w", first), (None, "x", first), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("other"))
    folder = f"{scratch}/archive-odd"
    warc_archive.write_archive(pages, folder)
    found = sorted(map(str, (tuple(r) for r in warc_archive.read_archive(spark, folder).collect())))
    one, two, none = (hashlib.sha1(x.encode()).hexdigest() for x in (first, second, ""))
    expected = [(1, 1500, one, "revisit", 2)] * 2 + [(1, 1500, two, "response", None), (2, 1500, one, "response", None)]
    expected += [(None, 1500, one, "response", None), (None, 0, none, "response", None)]
    assert found == sorted(map(str, expected))


def test_threads_follow_quotes(spark):
    rows = [
        (1, "Shall we meet on Monday?\nBring the plans."),
        (2, "Monday is fine.\nOn Friday A wrote:\n> Shall we meet on  monday?\n> Bring the plans."),
        (3, "See you then.\n> Monday is fine.\n> > Shall we meet on Monday?"),
        (4, "Another matter"),
        (5, None),
        (6, "> unknown words"),
    ]
    found = quote_threads.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    got = {r.message_id: (r.conversation_id, r.parent_id, r.depth) for r in found}
    assert got == {1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, None, 0), 5: (5, None, 0), 6: (6, None, 0)}
    assert [r.text for r in found if r.message_id == 3] == ["See you then."]


def test_threads_keep_authors_lines_and_give_positions(spark):
    # All messages are made up for the test.
    rows = [
        (1, "On this point Darwin wrote:\nnothing at all."),
        (2, "I doubt it.\nOn Friday A wrote:\n\n> On this point Darwin wrote:\n> nothing at all."),
        (3, "So do I.\n> On this point Darwin wrote:\n> nothing at all."),
        (4, "Why?\n> I doubt it.\n> On Friday A wrote:\n> > On this point Darwin wrote:\n> > nothing at all."),
        (5, "On Sunday B wrote:"),
    ]
    messages = spark.createDataFrame([(*r, 0, 0) for r in rows], "message_id long, text string, depth int, top int")
    found = {r.message_id: r for r in quote_threads.conversations(messages).collect()}
    assert {i: (r.conversation_id, r.position, r.parent_id, r.depth) for i, r in found.items()} == {
        1: (1, 1, None, 0),
        2: (1, 2, 1, 1),
        3: (1, 4, 1, 1),
        4: (1, 3, 2, 2),
        5: (5, 1, None, 0),
    }
    assert [found[i].text for i in range(1, 6)] == [rows[0][1], "I doubt it.", "So do I.", "Why?", rows[4][1]]
    assert quote_threads.conversations(messages.limit(0)).count() == 0


def test_threads_keep_repeated_messages_apart(spark):
    first = [(1, "Lunch?"), (2, "Thanks!\n> Lunch?"), (3, "Welcome\n> Thanks!\n> > Lunch?")]
    other = [(4, "Dinner?"), (5, "Thanks!\n> Dinner?"), (7, "Welcome\n> Thanks!\n> > Dinner?")]
    late = [(6, "Thanks!\n> Lunch?"), (8, "Any time\n> Welcome\n> > Thanks!")]
    copied = [(i + 10, t) for i, t in first]
    many = [(100 + i, "Hello") if i % 2 == 0 else (100 + i, "Yes\n> Hello") for i in range(400)]
    rows = spark.createDataFrame([*first, *other, *late, *copied, *many], "message_id long, text string")
    parents = {r.message_id: r.parent_id for r in quote_threads.conversations(rows).collect()}
    expected = {1: None, 2: 1, 3: 2, 4: None, 5: 4, 7: 5, 6: 1, 8: 7, 11: None, 12: 11, 13: 12}
    assert parents == expected | {100 + i: 99 + i if i % 2 else None for i in range(400)}


def test_threads_follow_every_branch_to_its_end(spark):
    """Random trees of made-up messages against a plain walk; some quote only part of a
    message, in lines of other lengths, or answer one that is missing."""
    numbers = random.Random(4)
    word = lambda: "".join(numbers.choice("abcdefgh") for _ in range(7))
    texts, parents, rows, lost = {}, {}, [], set(range(50, 1_200, 97))
    for i in range(1_200):
        near = numbers.choice([i - 1, numbers.randrange(max(i - 30, 0), i), 7]) if i > 7 else i - 1
        parent = None if i % 150 == 0 else near
        texts[i], parents[i] = [" ".join(word() for _ in range(4)) for _ in range(3)], parent
        quoted, above, marks = [], parent, "> "
        while above is not None and len(marks) < 8:
            lines = texts[above]
            if marks == "> " and i % 5 == 0 and above not in lost:
                lines = lines[:2]
            elif i % 3 == 0:
                lines = " ".join(lines).split(" ", 5)
            quoted += [marks + line for line in lines]
            above, marks = parents[above], "> " + marks
        rows.append((i * 10**15, "\n".join([*texts[i], *quoted])))
    for i in range(1_200):
        while parents[i] in lost:
            parents[i] = parents[parents[i]]
    replies, expected = {}, {}
    for i in sorted(set(parents) - lost, reverse=True):
        replies.setdefault(parents[i], []).append(i)
    waiting = [(i, i, 0) for i in replies[None]]
    sizes = dict.fromkeys(replies[None], 0)
    while waiting:
        i, top, depth = waiting.pop()
        sizes[top] += 1
        expected[i] = (top, sizes[top], parents[i], depth)
        waiting += [(reply, top, depth + 1) for reply in replies.get(i, [])]
    messages = spark.createDataFrame([r for r in rows if r[0] // 10**15 not in lost], "message_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    found = quote_threads.conversations(messages).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    number = lambda i: None if i is None else i // 10**15
    assert {number(r.message_id): (number(r.conversation_id), r.position, number(r.parent_id), r.depth) for r in found} == expected
    assert all(r.text == "\n".join(texts[number(r.message_id)]) for r in found)


def test_pipeline_keeps_different_texts_with_one_id(spark, scratch):
    numbers = random.Random(9)
    texts = [" ".join(f"{numbers.choice('abcdef')}{numbers.randrange(900)}" for _ in range(40)) for _ in range(5)]
    item = "how many of the green apples did the old farmer sell at the market"
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[3]), (3, texts[3]), (4, item), (4, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/one-id/benchmark.parquet")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == sorted({*rows} - {(2, texts[0])})
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, f"{scratch}/one-id")
    assert sorted(map(tuple, clean.collect())) == sorted({*rows} - {(2, texts[0]), (4, item)})


def test_pipeline_stages_keep_columns_and_handle_odd_rows(spark, odd_dir, scratch):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns
        kept.write.parquet(f"{scratch}/stage-{number}")
        before, docs = docs.count(), spark.read.parquet(f"{scratch}/stage-{number}")
        assert 0.8 * before < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
