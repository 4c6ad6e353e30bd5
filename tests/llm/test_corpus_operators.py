"""Corpus operators on small built rows: brute force, round trips, odd rows.

All texts, credentials and chat turns here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendspark.llm import decontamination, near_duplicates, quality_classifier, quality_rules, secret_scan
from trendspark.llm import sentencepiece_codec, sharding, toxicity, warc_archive
from trendspark.llm.components import connected_components
from trendspark.llm.quotation_linking import link_quotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, label string, band string, grp int"
ODD = [None, "", "  \n\t", "one", "one two", "x" * 70_000, "word " * 3000]


def documents(spark, texts, lang="en", source="web"):
    """Rows with ids from 0, and extra columns whose names the operators use."""
    rows = [(i, t, lang, source, len(t or ""), "l", "b", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(rng, n):
    return " ".join(rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz lorem ipsum dolor".split()) + str(rng.randint(0, 30)) for _ in range(n))


def test_components_join_chains_and_rings(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 200)]
    got = dict(connected_components(spark.createDataFrame(edges, "x long, y long")).collect())
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100, 102: 100}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = list(ODD) + ["one", None, "ONE  two"]
    for _ in range(12):
        base = prose(rng, rng.randint(6, 120)).split()
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_shared_counts_equal_set_intersections():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 9000, rng.integers(1, 6000), dtype=np.uint64)) for _ in range(12)]
    want = [[len(np.intersect1d(a, b)) for b in sets[5:]] for a in sets[:5]]
    assert near_duplicates.shared_counts(sets, 5).tolist() == want


def test_every_operator_takes_an_empty_table(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert decontamination.find_benchmark_text(none, items).count() == 0
    assert secret_scan.find_secrets(none).count() == 0
    assert quality_rules.judge_quality(none).count() == 0
    assert sharding.assign_shards(none, 100).count() == 0
    assert link_quotations(spark.createDataFrame([], "message_id long, role string, text string")).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels, F.lit(True))).count() == 0
    assert quality_classifier.score_quality(none, quality_classifier.fit_quality(none, labels, F.lit(True))).count() == 0


def edit_distance(item, text):
    """Smallest distance of ``item`` to any part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(200):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, 70))) for _ in range(2))
        assert decontamination.best_match(item, text)[0] == edit_distance(item, text)


def test_benchmark_text_is_found_despite_edits(spark):
    rng = random.Random(3)
    item = prose(rng, 40)
    few, many = list(item), list(item)
    for at in rng.sample(range(len(item)), len(item) // decontamination.CHARS_PER_EDIT):
        few[at] = "#"
    for at in rng.sample(range(len(item)), len(item) // 4):
        many[at] = "#"
    texts = [*ODD, f"before {item.upper()} after", "".join(few), "".join(many), item[: len(item) // 2]]
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = decontamination.find_benchmark_text(documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(len(ODD), 7), (len(ODD) + 1, 7)]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_chunked_encoding_equals_whole_encoding(spark, model):
    rng = random.Random(4)
    words = "the quick internationalization été 東京都 привет aaaa \n\n zz!! 1234 🙂 ononon".split(" ")
    texts = [*ODD[:5], "x" * 500, "word " * 300]
    texts += [rng.choice(["", " ", "  "]).join(rng.choice(words) for _ in range(60)) for _ in range(60)]
    coded = sentencepiece_codec.encode_documents(documents(spark, texts), model, chunk_chars=50, run_chunks=3)
    got = {r.doc_id: r for r in sentencepiece_codec.decode_documents(coded, model).collect()}
    together = sentencepiece_codec.encode_documents(documents(spark, texts), model, chunk_chars=50, decoded=True)
    assert {r.doc_id: r for r in together.collect()} == got
    whole = sentencepiece_codec.Codec(model).model
    for i, text in enumerate(texts):
        assert got[i].ids == (None if text is None else whole.encode(text))
        assert got[i].text == text


def test_shards_fit_their_limit(spark):
    rng = random.Random(6)
    rows = documents(spark, [prose(rng, 20) for _ in range(300)] + [None, "y" * 5000])
    repeated = rows.union(rows.where("doc_id = 3").crossJoin(spark.range(100)).drop("id"))
    shards = sharding.assign_shards(repeated, 2000).collect()
    assert len(shards) == repeated.count()
    sizes = defaultdict(int)
    for r in shards:
        sizes[r.shard] += r.n_bytes
    assert all(sizes[r.shard] == r.shard_bytes for r in shards)
    assert [n for n in sizes.values() if n > 2000] == [5000]
    plain = {s.split("+")[0] for s in sizes}
    assert not any(a != b and b.startswith(a) for a in plain for b in plain)  # a directory: no shard inside another


def test_secrets_have_their_places(spark):
    token = "aB3xK9mQ2vL7pR5tY8wZ1cD4"
    texts = [*ODD, f"é password = 'abcdefghijkl12' and {'0a' * 10}", "AKIA" + "Z" * 14, "token: token: abcdefghijklmn", f"use {token} now"]
    found = secret_scan.find_secrets(documents(spark, texts)).withColumn("all", secret_scan.span_list("spans"))
    got = {r.doc_id: r["all"] for r in found.select("doc_id", "all").collect()}
    n = len(ODD)
    assert [got[i] for i in range(n)] == [""] * n
    assert got[n] == "assign:2:28,hex:34:54" and got[n + 1] == "access:0:18"
    assert got[n + 2] == "" and got[n + 3] == "entropy:4:28"
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(documents(spark, texts)).collect()}
    assert masked[n] == "é [SECRET]' and [SECRET]" and masked[n + 3] == "use [SECRET] now" and masked[0] is None


def test_harmless_parts_excuse_only_themselves(spark):
    """The credentials are made up for the test."""
    token = "aB3xK9mQ2vL7pR5tY8wZ1cD4"
    secret = [f"com/services/T024BE7LD/B024BE7LE/{token}", f"2024-05-17-{token}", f"example_{token}", "aB3xK9mQ2v/L7pR5tY8wZ1c/D4eF6gH7jK8n", f"usr/lib/{token}"]
    harmless = [
        "/usr/lib/python3/dist-packages/setuptools/command2", "2024-05-17-nightly-build-report-12", "your-api-key-example-0000xxxxxxxx",
        "com/services/T024BE7LD/XXXXXXXXXXXXXXXXXXXXXXXX", "src/getElementById/v2/testCase17",
    ]
    rows = secret_scan.find_secrets(documents(spark, secret + harmless)).collect()
    assert {r.doc_id for r in rows if r.spans} == set(range(len(secret)))


def test_incremental_entropy_equals_counting(spark):
    rng = random.Random(8)
    values = ["".join(rng.choice("abcdef0123") for _ in range(rng.randint(20, 90))) for _ in range(50)]

    def entropy(text):
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(text).values())

    want = [max(entropy(v[i : i + 20]) for i in range(len(v) - 19)) for v in values]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(secret_scan.max_entropy(F.col("v"))).collect()
    assert np.allclose([r[0] for r in got], want)


def labelled(spark, bad):
    rng = random.Random(9)
    texts = [bad(prose(rng, 40).split()) if i % 3 == 0 else prose(rng, 40) for i in range(240)]
    labels = [(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(240)] + [(1, 0, 1), (None, 1, 0), (5, None, None)]
    return documents(spark, [*texts, *ODD]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_of_held_out_texts(spark):
    docs, labels = labelled(spark, lambda words: "!! ".join(words).upper())
    fitted = quality_classifier.fit_quality(docs, labels, F.col("doc_id") < 160)
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(docs, fitted).collect()}
    assert all((scores[i] > 0.5) == (i % 3 != 0) for i in range(160, 240))
    assert len(scores) == 240 + len(ODD) and all(0 <= s <= 1 for s in scores.values())


def test_toxicity_of_held_out_texts(spark):
    docs, labels = labelled(spark, lambda words: " ".join([*words[:20], "grumblebad", "nastyword", *words[20:]]))
    fitted = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 160)
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, fitted).collect()}
    assert all((rows[i].score > 0.5) == (i % 3 == 0) for i in range(160, 240))
    assert all(rows[240 + k].score < 0.5 for k in range(len(ODD)))


def test_segments_equal_repeated_maximum_search():
    def search(values, low, high):
        """All maximal segments, by taking the best one and searching beside it."""
        best = max(((sum(values[a:b]), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        return search(values, low, a) + [(best[0], a, b - 1)] + search(values, b, high)

    rng = random.Random(10)
    for _ in range(100):
        scores = [rng.choice([0, 0, 0, 0, rng.uniform(0.1, 3)]) for _ in range(25)]
        places = [i for i, s in enumerate(scores) if s]
        got = toxicity.segments([scores[i] for i in places], places, 0.7)
        want = search([s or -0.7 for s in scores], 0, 25)
        assert [g[1:] for g in got] == [w[1:] for w in want]
        assert np.allclose([g[0] for g in got], [w[0] for w in want])


def test_quality_rules_count_and_reject_outliers(spark):
    rng = random.Random(11)
    texts = [prose(rng, rng.randint(60, 140)) for _ in range(300)]
    strange = " ".join(w + "$$$" for w in prose(rng, 100).split())
    again = "same line here\n" * 40
    rows = {r.doc_id: r for r in quality_rules.judge_quality(documents(spark, [*texts, strange, again, *ODD])).collect()}
    assert sum(rows[i].kept for i in range(300)) >= 299
    assert not rows[300].kept and not rows[300].base_failed and rows[300].n_symbols == 300
    assert rows[301].base_failed and (rows[301].n_dup_lines, rows[301].n_repeat_words) == (39, 120)
    assert all(rows[302 + k].base_failed for k in range(len(ODD)))
    few = quality_rules.judge_quality(documents(spark, [strange, strange], lang=None, source=None)).collect()
    assert all(r.kept and r.distance is None for r in few)


def test_small_groups_are_judged_by_wider_ones(spark):
    rng = random.Random(13)
    usual = [prose(rng, rng.randint(60, 300)) for _ in range(304)]
    strange = " ".join("#$#$#" for _ in range(100)) + usual[0]
    rows = documents(spark, usual[:300])
    for at, (lang, source) in enumerate([("en", "rare"), ("xx", "web"), (None, None)], 1):
        rows = rows.union(documents(spark, [usual[300 + at], strange], lang, source).withColumn("doc_id", F.col("doc_id") + 1000 * at))
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(rows).collect()}
    assert [kept[1000 * at + k] for at in (1, 2, 3) for k in (0, 1)] == [True, False] * 3


def test_one_repeated_line_does_not_reject_a_short_text(spark):
    rng = random.Random(12)
    texts = [prose(rng, rng.randint(60, 140)) for _ in range(300)]
    line = prose(rng, 13)
    short = "\n".join([line, prose(rng, 36), line])
    rows = {r.doc_id: r for r in quality_rules.judge_quality(documents(spark, [*texts, short])).collect()}
    assert rows[300].kept and (rows[300].n_dup_lines, rows[300].n_repeat_words) == (1, 26)


def test_normal_texts_are_rejected_once_in_a_million():
    x = quality_rules.FAR
    beyond = math.erfc(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2) * (1 + x / 3)
    assert len(quality_rules.LEAST_SPREAD) == 5 and math.isclose(beyond, 1e-6, rel_tol=0.01)


def test_archives_return_what_was_written(spark, workdir):
    html = ["<p>é</p>", None, "", "<p>é</p>", "a\r\n\r\nb" * 500, *(f"<html>{i} {'text ' * 50}</html>" for i in range(40))]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://example.com/ü {i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    names = warc_archive.write_archives(pages, workdir)
    rows = {r.record_id: r for r in warc_archive.read_archives(spark, workdir, names).collect()}
    assert len(rows) == len(html) and not any(r.problem for r in rows.values())
    first = {}
    for i, text in enumerate(html):
        payload, row = (text or "").encode(), rows[f"urn:page:{i}"]
        said = first.setdefault(payload, i)
        assert row.payload_bytes == len(payload) and row.payload_digest == warc_archive.sha1_base32(payload)
        assert row.refers_to == (None if said == i else f"urn:page:{said}")
        assert (row.payload is None) == (said != i) and (said != i or bytes(row.payload) == payload)


def test_damaged_records_are_reported():
    record = warc_archive.record_bytes(1, "http://example.com", b"hello", 1, "2020-01-01T00:00:00Z")
    assert warc_archive.parse_record(record)["problem"] is None
    assert "digest" in warc_archive.parse_record(record.replace(b"hello", b"jello"))["problem"]
    assert "Content-Length" in warc_archive.parse_record(record[:-6])["problem"]
    assert "version" in warc_archive.parse_record(b"\x00" + record)["problem"]


def test_conversations_are_rebuilt_from_quotes(spark):
    messages = [
        (1, "user", "Hello there"),
        (2, "user", "Hello there"),
        (3, "assistant", "On Monday, someone wrote:\n> hello   THERE\n\nGood day"),
        (5, None, ">> Hello there\n> Good day\nAnd now?"),
        (6, "user", "> never written\nAlone"),
        (7, "user", None),
        (None, "user", "> Hello there\nno id"),
    ]
    rows = link_quotations(spark.createDataFrame(messages, "message_id long, role string, text string"), ids_per_range=2).collect()
    got = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.content) for r in rows}
    assert got == {
        1: (1, 0, None, "Hello there"), 2: (2, 0, None, "Hello there"), 3: (2, 1, 2, "Good day"), 5: (2, 2, 3, "And now?"),
        6: (6, 0, None, "Alone"), 7: (7, 0, None, ""), None: (None, 0, None, "no id"),
    }
    assert {r.turn for r in rows if r.message_id == 5} == {"<|im_start|>user\nAnd now?<|im_end|>"}


def test_replies_may_quote_parts_and_answer_in_between(spark):
    """The messages are made up for the test."""
    messages = [
        (1, "Hi all,\nthe first line is here\nand a second one\n\nA paragraph\nof two lines\n\nThanks"),
        (2, "Hi all,\n\nThanks"),
        (3, "> and a second one\none line"),
        (4, "> A paragraph of\n> two lines\na paragraph, wrapped anew"),
        (5, "> the first line is here\nyes\n> Thanks\nwelcome"),
        (6, "> Hi all,\n> this came from somewhere else\nno known message"),
        (7, "> yes\n>\n> welcome\nwhole answers"),
    ]
    rows = link_quotations(spark.createDataFrame([(i, "user", t) for i, t in messages], "message_id long, role string, text string")).collect()
    assert {r.message_id: r.parent_id for r in rows} == {1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: None, 7: 5}
    assert {r.content for r in rows if r.message_id == 5} == {"yes\nwelcome"}


def test_messages_keep_all_their_own_lines(spark):
    """The messages are made up for the test."""
    code = "On Linux, run the following:\n\n    make\n\n\n    make install\n"
    messages = [
        (1, code, code),
        (2, "On Monday, someone wrote:\n\n> make\n\nOn Linux, too:\n\n  yes\n\n> make install\n\n", "On Linux, too:\n\n  yes"),
        (3, "> On Linux, run the following:\nwhere?", "where?"),
        (4, "\n> make\n\n", ""),
    ]
    rows = link_quotations(spark.createDataFrame([(i, "user", t) for i, t, _ in messages], "message_id long, role string, text string")).collect()
    assert {r.message_id: r.content for r in rows} == {i: content for i, _, content in messages}
    assert {r.message_id: r.parent_id for r in rows} == {1: None, 2: 1, 3: 1, 4: 1}


def test_unwanted_texts_are_filtered_before_any_shuffle(spark):
    texts = documents(spark, [f"text {i}" for i in range(200)] + [None]).select("doc_id", "text")
    wanted = spark.createDataFrame([(3,), (3,), (77,), (None,), (999,)], "doc_id long")
    with_null = texts.union(spark.createDataFrame([(None, "no id")], "doc_id long, text string"))
    found = near_duplicates._texts_of(with_null, wanted)
    assert Counter(r.text for r in found.collect()) == {"text 3": 1, "text 77": 1, "no id": 1}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") < plan.index("Join Inner")


def test_full_buckets_split_on_the_hash_alone(spark, monkeypatch):
    """With a tiny directory most shards need further bits; a rerun over other
    partitions gives the same ones."""
    monkeypatch.setattr(sharding, "DIRECTORY_BITS", 2)
    given = documents(spark, ["x" * (i % 90) for i in range(600)])
    runs = [{r.doc_id: r.shard for r in sharding.assign_shards(given.repartition(n), 700).collect()} for n in (2, 7)]
    assert runs[0] == runs[1] and len(runs[0]) == 600
    assert not any("+" in shard for shard in runs[0].values()) and max(map(len, runs[0].values())) > 2


def test_short_benchmark_items_match_whole_words(spark):
    items = spark.createDataFrame([(1, "Blue whale"), (2, "largest ocean mammal"), (3, " ")], "item_id long, text string")
    texts = ["a blue  WHALE.", "blue whales", "the largest ocaen mammal", "the largest ocea mammal!", "enlargest ocean mammals", "blue whale", None]
    found = decontamination.find_benchmark_text(documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(0, 1, 0), (3, 2, 1), (5, 1, 0)]


def test_common_phrases_are_no_leaks(spark):
    items = spark.createDataFrame([(1, "blue whale"), (2, "red fox"), (3, "a passage that is long enough to tell a copy")], "item_id long, text string")
    given = documents(spark, ["a blue whale"] * 11 + ["a red fox"] + ["a passage that is long enough to tell a copy"] * 12)
    leaked = decontamination.leaked_documents(decontamination.find_benchmark_text(given, items), given)
    assert sorted(r.doc_id for r in leaked.collect()) == list(range(11, 24))


def test_masking_leaves_other_columns_alone(spark):
    row = spark.createDataFrame([("password: abcdefghijkl0123", "mine", "too", 1)], "text string, base string, spans string, _cut int")
    assert tuple(secret_scan.mask_secrets(row).first()) == ("[SECRET]", "mine", "too", 1)


def test_passages_of_long_texts_take_linear_time():
    import time

    def seconds(n):
        began = time.perf_counter()
        toxicity.segments([3.0] * n, list(range(0, 100 * n, 100)), 0.05)
        return time.perf_counter() - began

    seconds(1000)
    assert seconds(80_000) < 40 * seconds(8_000)
