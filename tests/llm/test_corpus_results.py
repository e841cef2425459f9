"""Corpus operators against brute force, exact round trips and held-out labels.
All texts, addresses and numbers are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skirmish.llm import bpe, decontaminate, language, line_dedup, near_duplicates
from skirmish.llm import personal_data, quality_model, quality_rules, warc
from skirmish.llm.components import components
from skirmish.llm.stages import sample_by_label

VOCABULARY = [a + b + c for a in "bdklmnrst" for b in "aeiou" for c in ("", "n", "st", "ra")]


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(VOCABULARY) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def shingles(text: str) -> frozenset:
    words = text.lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def test_near_duplicates_match_brute_force(spark):
    texts = []
    for family in range(12):
        base = prose(family, 80 + 10 * family)
        for copy in range(8):
            words = list(base)
            for at in random.Random(copy).sample(range(len(words)), copy % 4):
                words[at] = f"new{copy}"
            texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.near_duplicates(spark, frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_one_of_each_is_kept_from_four_fifths_similarity(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join("new" if i in changed else w for i, w in enumerate(words)) for changed in ((), (30, 60), (20, 40, 60))]
    assert [round(len(shingles(texts[0]) & shingles(t)) / len(shingles(texts[0]) | shingles(t)), 2) for t in texts] == [1, 0.81, 0.73]
    kept = near_duplicates.keep_one_of_each(spark, frame(spark, texts), "").collect()
    assert {r.doc_id for r in kept} == {0, 2}


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(200), 200)
    edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)) + [(300, 301)], "a long, b long")
    found = {r.node: r.component for r in components(spark, edges).collect()}
    assert found == {i: 0 for i in range(1, 200)} | {301: 300}


def test_lines_within_one_edit_are_dropped(spark):
    line = prose(1, 12)
    other = " ".join(line[:4] + ["changed"] + line[5:])
    texts = [" ".join(line) + "\nsingle", other + "\nsingle", " ".join(line[:6] + ["added"] + line[6:]),
             " ".join(line[1:]), " ".join(["x", *line[:4], "y", *line[4:]]), " ".join(line[::-1])]
    found = line_dedup.drop_repeated_lines(spark, frame(spark, texts), ["doc_id"]).select("row.doc_id", "left").collect()
    assert dict(map(tuple, found)) == {0: texts[0], 1: "", 2: "", 3: "", 4: texts[4], 5: texts[5]}


def test_line_dedup_matches_brute_force(spark):
    """Lines of few different words, with reordered, cut and extended versions of each other."""
    draw = random.Random(5)
    lines = []
    for _ in range(700):
        line = list(draw.choice(lines)) if lines and draw.random() < 0.8 else [draw.choice("abc,") for _ in range(draw.randint(0, 12))]
        for _ in range(draw.choice([0, 1, 1, 2])):
            at, change = draw.randint(0, len(line)), draw.random()
            line[at:at + (change < 0.6)] = [draw.choice("abcde,")] * (change > 0.3)
        if draw.random() < 0.2:
            draw.shuffle(line)
        lines.append(line)

    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return len(a) >= 8 and (a[same:] == b[same + 1:] or a[same + 1:] == b[same + 1:])

    kept = [line for i, line in enumerate(lines) if not line or not any(
        line == x or one_edit(line, x) for x in lines[:i])]
    texts = ["\n".join(map(" ".join, lines[i:i + 7])) for i in range(0, len(lines), 7)]
    found = line_dedup.drop_repeated_lines(spark, frame(spark, texts), ["doc_id"]).select("row.doc_id", "left", "lines_removed").collect()
    assert [x.split() for r in sorted(found) for x in r.left.split("\n") if x.strip()] == [x for x in kept if x]
    assert sum(r.lines_removed for r in found) == len(lines) - len(kept)


def test_lines_repeat_whatever_separates_their_words(spark):
    lines = ["id\tname\tcity", "今天天气很好我们去公园", "https://example.org/a/long/path", "two words\r"]
    texts = ["\n".join(lines), "\n".join([*lines[:3], "two\twords", "new line"])]
    found = line_dedup.drop_repeated_lines(spark, frame(spark, texts), ["doc_id"]).select("row.doc_id", "left").collect()
    assert dict(map(tuple, found)) == {0: texts[0], 1: "new line"}


def test_quality_measures_match_brute_force(spark):
    texts = ["a b c a b c", "x\n\nx\ny x y x y", "# $ <p> x", " ".join(prose(3, 60)), "é\tü é ü é ü", "a a a a a"]
    rows = frame(spark, texts).select(quality_rules.measure_text(F.col("text")).alias("m")).collect()
    for text, row in zip(texts, rows, strict=True):
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert tuple(row.m) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                len(lines) - len(set(lines)), len(covered))


def test_a_failing_host_is_rejected_whole(spark):
    good, bad = " ".join(prose(1, 70)), "too short"
    rows = [(i, good, "good") for i in range(30)] + [(100 + i, good if i == 0 else bad, "bad") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality_rules.keep_good_documents(spark, docs, "").collect()}
    assert kept == set(range(30))


def test_leaks_match_brute_force(spark):
    """Every window of an item's size is compared with it, short items included."""
    draw = random.Random(5)
    items = [(i, prose(900 + i, 1 + i % 4 if i < 8 else 12 + i)) for i in range(20)]
    items.append((19, prose(990, 20)))  # an id with two texts
    texts = []
    for i in range(60):
        words = prose(i, 40)
        for _, item in draw.sample(items, 2):
            held = list(item)
            if len(held) > 5 and i % 3 == 0:
                held[-1] = "changed"
            at = draw.randrange(len(words))
            words[at:at] = held
        texts.append(words)
    texts.append([])

    def alike(a, b):
        width = min(5, len(b))
        x, y = (Counter(tuple(t[k:k + width]) for k in range(len(t) - width + 1)) for t in (a, b))
        return (x & y).total() / (x | y).total()

    expected = {}
    for d, words in enumerate(texts):
        for i, item in items:
            for at in range(len(words) - len(item) + 1):
                score = alike(words[at:at + len(item)], item)
                if score >= 0.8:
                    expected.setdefault((d, i), {})[at] = score
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in items], "item_id long, text string")
    found = decontaminate.find_leaks(spark, frame(spark, [" ".join(x) for x in texts]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == set(expected)
    # A window one word off can be as similar as the one that lines up.
    assert all(r.similarity == expected[r.doc_id, r.item_id][r.start_word] == max(expected[r.doc_id, r.item_id].values())
               for r in found)


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a/ b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (4, "u", ""), (5, "u", "\r\n\r\nx")]
    index = warc.write_archives(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    rows = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), 5: ("response", None)}
    for page_id, _, html in pages:
        data, row = (html or "").encode(), rows[page_id]
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.payload is None if row.refers_to else bytes(row.payload) == data
    assert [r.page_id for r in warc.read_records(index.where("page_id = 5")).collect()] == [5]


PARTS = ["a", "B", " ", "  ", "\n", "'s", "é", "1", "½", "!!", "<|endoftext|>", "　", "\x1c", "中", "\U0001f600", "_"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join) | st.text(max_size=20))
def test_tokens_equal_the_tokenizers_library(text):
    table, tokenizer = _tokenizers()
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert table.encode(text).tolist() == ids
    assert table.decode(table.encode(text)) == tokenizer.decode(ids, skip_special_tokens=False)


def _tokenizers(made=[]):
    if not made:
        from tokenizers import Tokenizer

        with open(bpe.default_tokenizer(), encoding="utf-8") as f:
            content = f.read()
        made += [bpe.WordTable(content), Tokenizer.from_str(content)]
    return made


def test_personal_data_is_confirmed_by_checks_and_context():
    text = ("mail a.b@x.example.org, card 4111 1111 1111 1111 not 4111 1111 1111 1112, host 10.0.0.1 not 10.0.0.256, "
            "+1 (555) 010-9999, IBAN GB82 WEST 1234 5698 7654 32, phone 0555 123 4567 and 0555 123 4567890123")
    found = [(s.kind, text[s.start:s.end]) for s in personal_data.find_spans(text)]
    assert found == [("email", "a.b@x.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("local_phone", "0555 123 4567")]
    assert personal_data.find_spans("code 0555 123 4567") == []


def test_languages_of_mixed_texts(spark):
    english, german = "the and with from that this have", "der und mit von dass diese haben"
    draw = random.Random(2)
    some = lambda words: " ".join(draw.choice(words.split()) for _ in range(20))
    docs = spark.createDataFrame([(i, some(english if i % 2 else german), "en" if i % 2 else "de") for i in range(60)],
                                 "doc_id long, text string, lang string")
    field = language.train_on(docs)
    mixed = spark.createDataFrame([(1, some(english)), (2, some(german)), (3, some(english) + " " + some(german)), (4, "12 —")],
                                  "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify(mixed, field, ["doc_id"]).collect()}
    assert [found[i].lang_pred for i in (1, 2, 4)] == ["en", "de", "und"]
    assert 0.35 < found[3].shares["en"] < 0.65


def test_languages_are_learned_from_whole_texts(spark):
    """The words that tell the languages apart stand at the end of long texts."""
    same = " ".join(prose(1, 400))
    ends = {"en": "the and with from that this have", "de": "der und mit von dass diese haben"}
    docs = spark.createDataFrame([(i, f"{same} {ends[lang]}", lang) for i in range(20) for lang in ends],
                                 "doc_id long, text string, lang string")
    unseen = spark.createDataFrame([(i, text) for i, text in enumerate(ends.values())], "doc_id long, text string")
    found = language.identify(unseen, language.train_on(docs), ["doc_id"]).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == list(ends)


def test_the_sample_holds_the_lowest_hashes_of_each_label(spark):
    rows = spark.range(3000).select("id", (F.col("id") % 3 == 0).alias("label"), F.xxhash64("id").alias("hash"))
    expected = {r.id for label in (True, False) for r in rows.where(F.col("label") == label).orderBy("hash").limit(40).collect()}
    assert {r.id for r in sample_by_label(rows, "label", "id", 40).collect()} == expected


def test_forward_backward_matches_the_plain_recursion():
    draw = np.random.default_rng(0)
    scores, moves = draw.normal(size=(57, 3)) * 3, draw.normal(size=(3, 3))
    starts = np.array([0, 1, 20])
    found, _ = language.word_probabilities(scores, moves, starts)
    for a, b in zip(starts, [*starts[1:], 57], strict=True):
        local, move = np.exp(scores[a:b]), np.exp(moves)
        forward, backward = [local[0]], [np.ones(3)]
        for t in range(1, b - a):
            forward.append(forward[-1] @ move * local[t])
            backward.append(move @ (local[b - a - t] * backward[-1]))
        exact = np.array(forward) * np.array(backward[::-1])
        assert np.allclose(found[a:b], exact / exact.sum(1, keepdims=True), atol=1e-6)


def test_quality_scores_hold_for_unseen_documents(spark):
    text = lambda i: " ".join(prose(i, 150)) if i % 2 else " ".join(prose(i, 80) + ["BUY!!"] * 70)
    docs = frame(spark, [text(i) for i in range(160)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    model = quality_model.train_on(docs, labels)
    unseen = quality_model.score_documents(docs.where("doc_id >= 100"), model, ["doc_id"]).collect()
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in unseen]) > 0.95
