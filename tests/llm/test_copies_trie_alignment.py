"""Exact copies, the conversation trie and token alignment against plain versions.
All texts and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from compare import data_dir
from skirmish.llm import conversation_trie, exact_copies, token_alignment

SHA = lambda text: hashlib.sha256(text.encode()).hexdigest()
ODD_TEXTS = [None, "", " ", "  ", "a", " a", "a ", "a  b", "\n a\n b \n", "x\ty z", "é½漢😀 naïve café", "▁a b", "a\0b", "<s> hi </s>",
             "<|endoftext|> it's we'll", "don't  stop\r\n now", "1234 5678,9", "   x", "𝔘𝔫𝔦 ñ ß", "a" * 5000, "word " * 700]


# Exact copies

def plain_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for doc_id, text in rows:
        body = re.sub(r"[ \t-\r]", "", text or "")
        keep = min(groups[body])[2]
        out.append((doc_id, keep, len(groups[body]), doc_id == keep, SHA(body)))
    return Counter(out)


def test_exact_copies_match_plain_grouping(spark):
    draw = random.Random(1)
    texts = [*ODD_TEXTS, *("".join(draw.choice("ab ") for _ in range(draw.randint(0, 7))) for _ in range(400))]
    rows = list(enumerate(texts)) + [(7, "a b"), (7, "a b"), (None, "a  b       "), (None, "only without an id")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS keep_id", "1 AS copies", "2 AS body")
    found = exact_copies.exact_copies(spark, frame.repartition(5))
    assert Counter(map(tuple, found.collect())) == plain_copies(rows)
    assert exact_copies.exact_copies(spark, frame.limit(0)).collect() == []


@settings(max_examples=150, deadline=None)
@given(st.lists(st.binary(max_size=6) | st.text("ab", max_size=9).map(str.encode), max_size=60), st.sampled_from([0, 2000, 1 << 20]))
def test_tries_merge_equal_strings_only(bodies, trie_bytes):
    rows = sorted(({"n_bytes": len(b), "content_hash": zlib.crc32(b) % 3, "text_sha256": "", "copies": 1, "n_chars": i % 4,
                    "keep_id": i, "body": b} for i, b in enumerate(bodies)), key=lambda r: (r["n_bytes"], r["content_hash"]))
    batches = [pa.RecordBatch.from_pylist(rows[i:i + 7], exact_copies.OWNER) for i in range(0, len(rows), 7)]
    partly = [b for b in exact_copies.merge_copies(False, trie_bytes)(iter(batches))]
    sure = sorted((r for b in partly for r in b.to_pylist()), key=lambda r: (r["n_bytes"], r["content_hash"]))
    whole = exact_copies.merge_copies(True, trie_bytes)(iter([pa.RecordBatch.from_pylist(sure, exact_copies.OWNER)]))
    found = [r for b in whole for r in b.to_pylist()]
    best = {}
    for r in rows:
        best.setdefault(r["body"], []).append((-r["n_chars"], r["keep_id"]))
    assert {(r["body"], r["keep_id"], r["copies"]) for r in found} == {(b, min(x)[1], len(x)) for b, x in best.items()}
    assert len(found) == len(best)


# The conversation trie

def plain_trie(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    built = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        built[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
    members = defaultdict(list)
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(set)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].add(prefix)
    leaves, saved = Counter(), Counter()
    for prefix, convs in members.items():
        for d in range(len(prefix) + 1):
            leaves[prefix[:d]] += not children[prefix]
            saved[prefix[:d]] += (len(convs) - 1) * len(prefix[-1][1]) if prefix else 0
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
             SHA(",".join(str(c) for c in sorted(m) if len(built[c]) == len(p)))) for p, m in members.items()}


def found_trie(spark, rows, folder):
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    frame.selectExpr("*", "'x' AS name1", "1 AS depth").repartition(3).write.parquet(f"{folder}/conversations.parquet")
    found = conversation_trie.shared_turns(spark, folder).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    return set(map(tuple, found))


def test_trie_matches_plain_trie(spark, scratch):
    draw = random.Random(2)
    rows = []
    for c in [*range(0, 60), *range(100, 130), 205, 206]:
        # Few different texts, so that many conversations share their first turns.
        for turn in range(draw.choice([1, 2, 3, 6, 9, 40])):
            rows.append((c, turn, "user" if turn % 2 else "assistant", draw.choice(["hi", "ho", "é😀"]) if turn > 2 else "hello"))
    rows += [(5, None, None, "first"), (5, None, None, None), (6, 1, "user", "tie"), (6, 1, "user", "tie"), (None, 1, "user", "x")]
    assert found_trie(spark, rows, scratch) == plain_trie(rows)


def test_trie_of_copies_long_talk_and_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_A_CHUNK", 7)
    rows = [(c, t, "user", f"t{t}") for c in range(300, 360) for t in range(7)]
    rows += [(399, t, "user", f"t{t % 5}") for t in range(300)]
    assert found_trie(spark, rows, scratch) == plain_trie(rows)
    assert found_trie(spark, [], f"{scratch}/none") == set()


# Token alignment

@lru_cache
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_side = Tokenizer.from_file(token_alignment.default_tokenizer())
    a_side.encode_special_tokens = True
    return a_side, SentencePieceProcessor(model_file=token_alignment.default_pieces())


def plain_alignment(texts):
    """Whole texts encoded at once, and every pair of tokens compared."""
    a_side, b_side = tokenizers()
    table = token_alignment.byte_characters()

    def ranges(parts):
        at = 0
        for part in parts:
            yield at, at + len(part)
            at += len(part)

    docs = []
    for text in texts:
        whole = b" " + (text or "").encode()
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_side.encode(text or "")
        a_parts = [bytes(table[c] for c in a_side.id_to_token(i)) for i in a]
        b_parts = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, b_side.id_to_piece(i)) for i in b)]
        if not text or b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            docs.append(None)
            continue
        a, b = list(zip(a, ranges(a_parts))), list(zip(b, ranges(b_parts)))
        cuts = sorted({e for _, (_, e) in a} & {e for _, (_, e) in b})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, (s, _) in side if start <= s < cut) for side in (a, b)))
            start = cut
        links = [(i, j) for i, (s, e) in a for j, (t, f) in b if s < f and t < e]
        docs.append((len(a), len(b), len(groups), links, ";".join(groups)))
    counts = Counter(link for doc in docs if doc for link in doc[3])
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [(0, 0, 0, 0, 0, 0, "") if doc is None else
            (*doc[:3], len(doc[3]), sum(counts[x] == highest[x[1]] for x in doc[3]), sum(counts[x] for x in doc[3]), SHA(doc[4]))
            for doc in docs]


def test_alignment_matches_whole_texts(spark):
    texts = [*ODD_TEXTS, "x" * 3000 + " y", ODD_TEXTS[11], "same text", "same text"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS row", "1 AS pairs")
    found = token_alignment.aligned_tokens(spark, frame.repartition(3), token_alignment.default_tokenizer(),
                                           token_alignment.default_pieces())
    assert [tuple(r)[1:] for r in sorted(found.collect())] == plain_alignment(texts)


def test_alignment_of_a_real_table(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).orderBy("doc_id").limit(60)
    rows = docs.select("doc_id", "text").collect()
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = token_alignment.aligned_tokens(spark, frame, token_alignment.default_tokenizer(), token_alignment.default_pieces())
    assert [tuple(r)[1:] for r in sorted(found.collect())] == plain_alignment([r.text for r in rows])


@pytest.fixture(scope="module")
def aligner():
    with open(token_alignment.default_tokenizer(), encoding="utf-8") as a, open(token_alignment.default_pieces(), "rb") as b:
        return token_alignment.Aligner(a.read(), b.read())


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("ab' \n\t\r  .,1é漢😀▁\x1c\x85<>s") | st.characters(exclude_categories=["Cs"]), max_size=25))
def test_words_are_encoded_like_whole_texts(aligner, text):
    n_a, n_b, n_groups, digest, links = aligner.document(text)
    want = plain_alignment([text])[0]
    assert (n_a, n_b, n_groups, len(links), digest) == (*want[:4], want[6])
