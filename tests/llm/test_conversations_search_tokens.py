"""Conversation repair, ranked search and byte-pair encoding on small rows.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from trendspark.llm import bpe_codec, conversation_repair, jobs, lexical_search
from trendspark.llm.conversation_repair import apply_repairs, plan_repairs

TURNS = "conv_id long, turn long, role string, text string, audit string, repeated string"
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
WORD_FILE = "word_bpe_49k.json"


def turns(spark, conversations):
    """Rows with two further columns whose names the operator uses itself."""
    return spark.createDataFrame([(c, *turn, "own", "own") for c, rows in conversations.items() for turn in rows], TURNS)


def cheapest(rows):
    """Cost, edits and lines of the best repair, from all edits that use no
    more insertions than the turns could need."""
    found, seen = [], set()
    faults = []
    for role, text in rows:
        visible = (text or "").strip(" \t\n\v\f\r")
        faults.append("gone" if not visible or (role, text) in seen else "cut" if visible[-1] not in ".!?" else "")
        seen.add((role, text))

    def walk(at, roles, cost, edits, lines, inserted):
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits, lines))
        if inserted < 3:
            for name in ("user", "assistant"):
                walk(at, roles + name[0], cost + 3, edits + "I", [*lines, name + ":"], inserted + 1)
        if at < len(rows):
            role, text = rows[at]
            walk(at + 1, roles, cost + 4, edits + "D", lines, inserted)
            if faults[at] != "gone":
                more = 3 * (faults[at] == "cut")
                walk(at + 1, roles + (role or " ")[0], cost + more, edits + "K", [*lines, f"{role}:{text}"], inserted)
                for name in ("user", "assistant"):
                    walk(at + 1, roles + name[0], cost + 3 + more, edits + "R", [*lines, f"{name}:{text}"], inserted)

    walk(0, "", 0, "", [], 0)
    return min(found)


def test_repairs_equal_all_possible_edits(spark):
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why", "", " \n", None, "Well.", "Go on?"]
    conversations = {c: [(t, rng.choice(["user", "assistant", "system", None]), rng.choice(texts)) for t in range(rng.randint(1, 4))] for c in range(60)}
    given = turns(spark, conversations)
    plans = plan_repairs(given)
    lines = {}
    for row in sorted(apply_repairs(given, plans).collect()):
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    for row in plans.collect():
        cost, audit, want = cheapest([turn[1:] for turn in conversations[row.conv_id]])
        assert (row.cost, row.audit) == (cost, audit), conversations[row.conv_id]
        assert lines.get(row.conv_id, []) == want
        assert row.repaired_sha256 == hashlib.sha256("\n".join(want).encode()).hexdigest()


def test_faults_are_counted_once_and_turns_are_ordered(spark):
    given = turns(spark, {
        7: [(9, "assistant", "B."), (None, "user", "A."), (2**60, "user", "cut"), (9, "assistant", "B."), (5, None, None)],
        8: [(None, "user", "x"), (None, "user", "y")],
    })
    got = {r.conv_id: r for r in plan_repairs(given).collect()}
    # 7 by turn: user A. | no role, blank | assistant B. | the same again | user, cut
    assert tuple(got[7])[1:8] == (2**60 - 5 + 1 - 3, 1, 1, 1, 3, 12, "KDKDD")
    assert (got[8].gaps, got[8].truncated, got[8].illegal, got[8].cost) == (0, 2, 1, 8)
    assert plan_repairs(given.where("conv_id < 0")).count() == 0


def test_back_pointers_on_disk_give_the_same_edits(spark, monkeypatch):
    rows = [(i, "user" if i % 3 else "assistant", f"Turn {i}.") for i in range(1000)]
    def repair():
        conversation = conversation_repair.Conversation(1)
        for turn in rows:
            conversation.add(*turn, False)
        return conversation.finish()
    whole = repair()
    monkeypatch.setattr(conversation_repair, "HELD_BYTES", 64)
    assert repair() == whole and len(whole[7].replace("I", "")) == 1000


def brute_search(documents, query, size):
    words = lambda t: re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    counts = {i: Counter(words(t)) for i, t in documents}
    n = sum(1 for c in counts.values() if c)
    total = sum(sum(c.values()) for c in counts.values())
    found = []
    for i, held in counts.items():
        score = 0
        for term in set(words(query)) & set(held):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for c in counts.values()) + 1)))
            length = 100 - 50 + 50 * sum(held.values()) * n // total
            score += weight * (10**9 * held[term] // (1000 * held[term] + 20 * length))
        found.append((-score, i))
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(f for f in found if f[0] < 0)[:size], 1)]


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 60)  # several blocks
    rng = random.Random(4)
    common, rare = "the of and to in is".split(), [f"Wort{i}é" for i in range(80)]
    texts = [" ".join(rng.choice(common if rng.random() < 0.7 else rare) for _ in range(rng.randint(1, 60))) for _ in range(700)]
    texts += [None, "", " .,", "the", "the", "THE", "x" * 100_000, "and " * 20_000]
    documents = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    queries = [(1, "the Wort3é of wort4é"), (2, "is in"), (3, None), (4, ""), (5, "unknown"), (6, "WORT5é wort6É x-ray Wort7é"), (6, "and"), (7, "the")]
    given = spark.createDataFrame([(i, t, "own", 1) for i, t in documents], "doc_id long, text string, query string, score int").repartition(3)
    got = {}
    for row in lexical_search.search_documents(given, spark.createDataFrame(queries, "item_id long, text string"), 10).collect():
        got.setdefault(row.item_id, []).append((row["rank"], row.doc_id, row.score))
    joined = {}
    for item, text in queries:
        joined[item] = joined.get(item, "") + " " + (text or "")
    want = {item: brute_search(documents, text, 10) for item, text in joined.items()}
    assert {i: sorted(rows) for i, rows in got.items()} == {i: rows for i, rows in want.items() if rows}


def test_skipping_changes_no_result():
    import numpy as np

    rng = np.random.default_rng(1)
    held = [np.sort(rng.choice(60, rng.integers(1, 12), replace=False)) for _ in range(5000)]
    ends = np.concatenate([[0], np.cumsum([len(h) for h in held])])
    found = np.concatenate(held)
    counts = rng.integers(1, 9, len(found))
    segment = lexical_search.Segment(np.arange(5000), np.full(5000, 20), ends, found, counts, np.arange(1, 61) * 100, (5000, 100_000))
    for query in ([1, 2, 59], [40], list(range(60))):
        best = lexical_search.Best(10)
        lexical_search.search_segment(segment, query, best, {})
        total = np.zeros(5000, np.int64)
        for term in query:
            docs, scores = segment.postings(term)
            total[docs] += scores
        assert best.ids.tolist() == np.lexsort((np.arange(5000), -total))[:10].tolist()


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.search_documents(none, queries).count() == 0
    assert lexical_search.search_documents(none, queries.where("item_id = 0")).columns == ["item_id", "rank", "doc_id", "score"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE), encoding="utf-8") as file:
        return file.read()


def test_tokens_equal_merging_by_rank(spark, definition):
    rng = random.Random(6)
    parts = [" ", "\n", "\x1c", "\x85", "　", "é", "İ", "Σ", "ß", "<|endoftext|>", "<|end", "'s", "'LL", "aaa", "x", "12", "!!", "漢", "👍🏽", "\0", "ing", "Nation", "ﬁ"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(1500)]
    texts += ["".join(rng.choice("aabcdeinorst") for _ in range(rng.randint(1, 30))) for _ in range(1500)]
    texts += ["", " ", "x" * 50_000 + "ab" * 20_000, "word " * 30_000, None, None]
    given = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = bpe_codec.encode_documents(given, definition)
    tokenizer = Tokenizer.from_str(definition)
    for row in bpe_codec.decode_documents(encoded, definition).collect():
        text = texts[row.doc_id]
        ids = None if text is None else tokenizer.encode(text, add_special_tokens=False).ids
        assert row.ids == ids
        assert row.text == (None if ids is None else tokenizer.decode(ids, skip_special_tokens=False))
    assert bpe_codec.encode_documents(given.where("doc_id < 0"), definition).count() == 0


def test_unsuitable_tokenizer_files_are_refused(definition):
    with pytest.raises(ValueError, match="plain byte-pair"):
        bpe_codec.Codec(definition.replace('"byte_fallback":false', '"byte_fallback":true').replace('"byte_fallback": false', '"byte_fallback": true'))


def test_jobs_over_a_data_folder(spark, sf0001, definition):
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    tokenizer = Tokenizer.from_str(definition)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = set()
    for doc_id, text in documents:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.add((doc_id, len(ids), digest(" ".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False))))
    assert set(map(tuple, jobs.word_tokens(spark, sf0001).collect())) == want

    items = spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()
    found = {}
    for row in jobs.benchmark_search(spark, sf0001).collect():
        found.setdefault(row.item_id, []).append((row["rank"], row.doc_id, row.score))
    for item in items[:5]:
        assert sorted(found[item.item_id]) == brute_search(documents, item.text, 50)
