"""Operators on whole texts against plain Python versions.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderhouse.llm import chunk_dedup, decontamination, language_id, language_model, packing, personal_data, wordarrays

WORDS = {
    "aa": "the of and with from that this there which water".split(),
    "bb": "der die und nicht mit eine wir schule wasser zeit".split(),
}


def text(lang: str, seed: int, count: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], count))


def table(spark, rows):
    """Documents with an extra column named like a result."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")


ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "?! 12"), (904, "w" * 50_000), (905, "é ß 漢字   x")]


def plain_spans(value: str) -> list[str]:
    found = []
    for place, (kind, pattern) in enumerate(
        {
            "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
        }.items()
    ):
        for match in re.finditer(pattern, value):
            digits = [int(c) for c in match[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
            good = {
                "email": True,
                "ip": all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in match[0].split(".") if kind == "ip"),
                "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((match.start(), place, f"{kind}:{match.start()}:{match.end()}"))
    return [name for _, _, name in sorted(found)]


def test_personal_data_equals_plain_search(spark):
    rows = [
        (1, "a@b.c x@y.com_z@q.com. 1.2.3.4 999.1.1.1 01.002.3.255"),
        (2, "+1 (555) 123-4567 call 4111 1111 1111 1111, 4111111111111112"),
        (3, "ü@ü a.b@c-d.e-f.g +44 20 7946 0958. 1.2.3.4.5.6.7.8 +12-+34567890123"),
        (4, "a@" + "b." * 5_000 + "c " + "1" * 20_000),
        *ODD,
    ]
    found = personal_data.find_personal_data(table(spark, rows))
    got = {r.doc_id: r.spans for r in found.collect()}
    for doc_id, value in rows:
        names = [f"{personal_data.KINDS[s.kind]}:{s['from']}:{s.to}" for s in got[doc_id]]
        assert names == plain_spans(value or ""), doc_id


def test_bank_accounts_need_a_right_remainder_and_masks_hide_all(spark):
    rows = [(1, "to DE89 3704 0044 0532 0130 00 or DE88370400440532013000"), (2, "me@site.org, +1 2345678 9"), *ODD]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table(spark, rows)).collect()}
    assert masked[1] == "to <iban> or DE88370400440532013000"
    assert masked[2] == "<email>, <phone>"
    assert all(masked[i] == t for i, t in ODD)


def test_languages_of_held_out_and_mixed_texts(spark):
    train = [(text(lang, i, 40), lang) for i in range(30) for lang in WORDS] + [(None, "aa"), ("x", None)]
    model = language_id.train(spark.createDataFrame(train, "text string, lang string"))
    rows = [(i, text(lang, 100 + i, 8)) for i in range(10) for lang in [("aa", "bb")[i % 2]]]
    rows += [(50, text("aa", 1, 60) + " " + text("bb", 2, 30)), *ODD]
    found = {r.doc_id: r for r in language_id.identify(table(spark, rows), model).collect()}
    assert all(found[i].lang_pred == ("aa", "bb")[i % 2] for i in range(10))
    assert found[50].lang_pred == "aa" and abs(found[50].proportions["bb"] - 1 / 3) < 0.1
    assert {found[i].lang_pred for i in (900, 901, 902, 903)} == {"und"}
    none = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language_id.identify(table(spark, rows), none).collect()} == {"und"}


def test_personal_data_in_texts_with_very_many_matches(spark):
    # Made-up addresses; their number is a multiple of no block size.
    value = "write to " + " and ".join(f"user{i}@mail.example.com" for i in range(1_100))
    found = personal_data.find_personal_data(table(spark, [(1, value)])).first().spans
    expected = [(m.start(), 0, m.end()) for m in re.finditer(r"user\d+@mail\.example\.com", value)]
    assert [tuple(s)[:3] for s in found] == expected
    assert (found[0].score, found[1].score) == (1.0, 0.7)


def test_language_model_counts_exactly_and_adds_up(spark):
    rows = [(i, text("aa", i, 30) + f" rare{i}") for i in range(60)] + ODD
    docs = table(spark, rows)
    counts = language_model.count_words(docs).checkpoint()
    vocabulary = language_model.Vocabulary(counts)
    model = language_model.train(docs, vocabulary)
    extra = docs.unionByName(table(spark, [(1000, "Never SEEN water")]))
    found = {r.doc_id: r for r in language_model.score_texts(extra, counts, vocabulary, model).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t.lower() if t and t.isascii() else t or ""), None] for i, t in rows}
    total = Counter(w for words in tokens.values() for w in words)
    below = sum(total.values()) + len(total) + 1
    assert vocabulary.total == sum(total.values())
    for i, words in [*tokens.items(), (1000, ["never", "seen", "water", None])]:
        assert found[i].n_tokens == len(words)
        assert found[i].n_known == sum(total[w] > 0 for w in words)
        assert found[i].base_score == pytest.approx(sum(math.log10((total[w] + 1) / below) for w in words))
        assert found[i].score < 0


def test_language_model_scores_as_word_by_word(spark):
    rows = [(i, text("aa", i, 30) + f" rare{i} word{i} also{i}") for i in range(200)] + ODD
    docs = table(spark, rows)
    counts = language_model.count_words(docs).checkpoint()
    vocabulary = language_model.Vocabulary(counts)
    model = language_model.train(docs, vocabulary)
    leaves, size = len(vocabulary.leaves), language_model.SIZE
    number = {r.word: r.n for r in counts.collect()}
    assert 1 < len(vocabulary.words) < len(number)

    def chances(one, two):
        """Probabilities of all leaves, class by class."""
        context = model.rows[one, :size].astype(float) + model.rows[two, :size][::-1]
        scores = model.rows[:, :size] @ context + model.rows[:, size]
        groups = np.exp(scores[model.groups :])
        words = np.exp(scores[model.targets : model.groups])
        inside = np.bincount(vocabulary.classes, words)
        return groups[vocabulary.classes] / groups.sum() * words / inside[vocabulary.classes]

    assert chances(3, 5).sum() == pytest.approx(1)
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, counts, vocabulary, model).collect()}
    for i, value in rows[:5]:
        chunk = next(language_model.wa.chunks(pa.array([value])))
        one = two = leaves
        expected = 0.0
        for word in language_model._tokens(chunk)[0].tolist():
            own = np.flatnonzero(vocabulary.words == word)
            ending = word % language_model.ENDINGS
            leaf = vocabulary.leaves[own[0] if len(own) else len(vocabulary.words) + ending]
            share = 1 if len(own) else (number[word] + 1) / vocabulary.rest[ending]
            expected += math.log10(chances(one, two)[leaf] * share)
            one, two = leaf, one
        assert found[i] == pytest.approx(expected, rel=1e-4)


def test_language_model_learns_word_order_and_takes_empty_tables(spark):
    docs = table(spark, [(i, "red fox sees blue owl " * 10_000) for i in range(16)])
    counts = language_model.count_words(docs).checkpoint()
    vocabulary = language_model.Vocabulary(counts)
    model = language_model.train(docs, vocabulary)
    pair = table(spark, [(1, "red fox sees blue owl " * 5), (2, "fox red owl blue sees " * 5), (2, "fox red owl blue sees " * 5)])
    scores = [r.score for r in language_model.score_texts(pair, counts, vocabulary, model).orderBy("doc_id").collect()]
    assert len(scores) == 3 and scores[1] == scores[2] and scores[0] > scores[1] + 5
    none = docs.limit(0)
    counts = language_model.count_words(none).checkpoint()
    vocabulary = language_model.Vocabulary(counts)
    model = language_model.train(none, vocabulary)
    assert language_model.score_texts(none, counts, vocabulary, model).count() == 0
    unseen = language_model.score_texts(pair, counts, vocabulary, model).collect()
    assert all(r.n_known == 0 and r.score < 0 and r.base_score == 0 for r in unseen)


def test_packed_pieces_hold_all_tokens(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(i, text("bb", i, 1 + 37 * i % 300) + ", it's I'll <|endoftext|>x a.b Straße,.") for i in range(80)] + ODD + ODD[:2]
    placed = packing.pack_documents(table(spark, rows), path, capacity=256).toPandas()
    for doc_id, value in dict(rows).items():
        ids = np.array([*tokenizer.encode(value or "", add_special_tokens=False).ids, 1], "<u4")
        own = placed[placed.doc_id == doc_id].drop_duplicates("piece").sort_values("piece")
        assert own.length.tolist() == [len(ids[a : a + 256]) for a in range(0, len(ids), 256)]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a : a + 256].tobytes()) for a in range(0, len(ids), 256)]
    ordered = placed.sort_values(["sequence_id", "offset"])
    before = ordered.groupby("sequence_id").length.cumsum() - ordered.length
    assert (before == ordered.offset).all()
    used = ordered.groupby("sequence_id").length.sum()
    assert used.max() <= 256 and len(used) <= -(-used.sum() // 256) + 1


def test_packing_splits_words_as_the_tokenizer_does(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), packing.WordEncoder(path)
    for value in ("one\x1ctwo \x1d three\x1e\x1f", "\x1f", "in İstanbul, İzmir.", "a\x85b\xa0c\u2003d\u3000e \x1c"):
        ids = tokenizer.encode(value, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(value), "<u4").tolist() == ids, value


def test_repeated_passages_survive_insertions(spark):
    numbers = np.random.default_rng(3)
    words = ["".join(numbers.choice(list("abcdefgh"), 6)) for _ in range(4_000)]
    passage = " ".join(words[:60])
    rows = [(i, " ".join(words[100 * i + 100 : 100 * i + 190])) for i in range(10)]
    rows += [(20, f"{rows[0][1]} new {passage}"), (21, f"shifted text here {passage} {words[3999]}"), *ODD]
    found = chunk_dedup.repeated_passages(table(spark, rows)).collect()
    assert {r.doc_id for r in found} == {20, 21, 904}  # a very long run of one letter repeats itself
    assert {r.first_doc_id for r in found} == {0, 20, 904}
    texts = dict(rows)
    assert all(texts[r.first_doc_id][r.first_start :].startswith(texts[r.doc_id][r.start : r.stop][:16]) for r in found)


def test_every_passage_of_the_least_length_is_found_whole(spark):
    numbers = np.random.default_rng(8)
    letters = np.array(list("abcdefghijklmnop"))
    make = lambda size: "".join(numbers.choice(letters, size))
    rows, expected = [], set()
    for i in range(200):
        passage = make(120 + i % 60)
        rows += [(i, f"{make(150)}Q{passage}R"), (1000 + i, f"{make(i)}S{passage}T{make(90)}")]
        expected.add((1000 + i, i + 1, i + 1 + len(passage), i, 151))
    repeated = make(400)
    rows += [(3000, repeated)] * 3 + [(3000, make(400)), (3001, make(119)), (3002, "x")] + ODD[:4]
    expected.add((3000, 0, 400, 3000, 0))
    found = [tuple(r) for r in chunk_dedup.repeated_passages(table(spark, rows)).collect()]
    assert set(found) == expected and len(found) == len(expected) + 1


def test_short_repeats_side_by_side_are_no_passage(spark):
    """Two pieces of 75 bytes from two documents; longer ones stand where they are said to."""
    draw = np.random.default_rng(8)
    line = lambda n: "".join(draw.choice(list("abcdefghij klm"), n))
    texts = {i: line(600) for i in range(60)}
    for i in range(0, 20):
        texts[100 + i] = line(200) + texts[i][100:175] + texts[i + 20][300:375] + line(200)
        texts[200 + i] = line(90) + texts[i][50:250] + texts[i + 20][300:500] + line(90)
    found = chunk_dedup.repeated_passages(table(spark, texts.items())).collect()
    assert {r.doc_id for r in found} == set(range(200, 220)) and len(found) == 40
    for r in found:
        assert texts[r.doc_id][r.start : r.stop] == texts[r.first_doc_id][r.first_start :][: r.stop - r.start]


def test_templates_find_changed_numbers_and_names_only_if_consistent(spark):
    items = [(7, "The train leaves at 15 miles from Berlin and then Tom ate 15 apples there today"), (8, None), (9, "y z")]
    rows = [
        (1, "Now the train leaves at 12 km from Paris and then Bob ate 12 apples there today"),
        (2, "Now the train leaves at 12 km from Paris and then Bob ate 13 apples there today"),
        (3, "said: " + items[0][1]),
        (4, text("aa", 5, 200)),
        *ODD,
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r.changed_slots for r in decontamination.leaked_items(table(spark, rows), benchmark).collect()}
    assert set(found) == {1, 3} and found[1] > 0 and found[3] == 0


def test_copies_in_other_capitals_or_with_one_changed_name_are_found(spark):
    item = (
        "Yesterday evening Natalia sold clips to 48 of her friends, and later Natalia gave half as many to "
        "Robert. How many clips did Natalia have left after Robert had taken his share home?"
    )
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    other = "Yesterday evening Robert went home early, and later he gave his friends half of the old books that he had left."
    rows = [(1, item.lower()), (2, item.upper()), (3, item.replace("Natalia", "Natalia Perez", 1)), (4, f"So: {item}"), (5, other)]
    rows.append((6, item.replace("Natalia", "Olga").replace("48", "52")))
    found = {r.doc_id for r in decontamination.leaked_items(table(spark, rows), benchmark).collect()}
    assert found == {1, 2, 3, 4, 6}


def test_questions_of_numbers_and_short_ones_are_found(spark):
    items = [
        (1, "What is 12 plus 7?"),
        (2, "Solve 3x + 4y = 12 and 2x - y = 5 for x"),
        (3, "Name the largest river of Africa"),
        (4, "Tom sold 12 apples, 15 pears, 18 plums, 21 figs to Ann, Bob, Eve, Joe, Kim, Lea, Max and then went home on his old bike"),
        (5, "Why do cats purr"),
    ]
    rows = [(i, f"They asked us: {t} Nobody knew.") for i, t in items] + [(10 + i, f"they asked {t} nobody knew") for i, t in items]
    rows += [(20, "they asked What is 12 plus 8? nobody knew"), (21, "Solve 3x + 4y = 12 and 2x - y = 6 for x"), *ODD]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.leaked_items(table(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i + more, i) for i, _ in items for more in (0, 10)}
    assert {r.changed_slots for r in found} == {0}


def test_empty_tables(spark):
    docs = table(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert personal_data.find_personal_data(docs).count() == 0
    assert chunk_dedup.repeated_passages(docs).count() == 0
    assert decontamination.leaked_items(docs, benchmark).count() == 0
    assert packing.pack_documents(docs).count() == 0


def test_templates_of_many_texts_take_little_memory():
    texts = pa.array(["How many red apples are in 12 boxes of Anna? " * 50] * 3000)  # 7 MB, made up
    tracemalloc.start()
    for chunk in wordarrays.chunks(texts, lower=False):
        decontamination._template(chunk)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6
