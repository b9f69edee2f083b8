"""Each corpus job against a plain version on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest

from tillroll.llm import decontamination, exact_dedup, jaccard_join, katz, mixing, quality, revisits, sanitise, suffix_dedup

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, source string, row int"


def lower(text):
    return (text or "").translate(UPPER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def made_up_texts():
    """Random texts with exact copies, near copies, repeated words, a very long, an empty and a null text."""
    draw = np.random.default_rng(5)
    vocabulary = [f"w{k}é" if k % 7 == 0 else f"W{k}" for k in range(300)]
    texts = [" ".join(draw.choice(vocabulary, draw.integers(30, 120))) for _ in range(40)]
    texts += [texts[0], texts[0].upper(), texts[1] + " tail", "x " + texts[2], "ab " * 200, "ab " * 90, "", None, None, "one two", " ".join(texts[:20])]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, f"s{k % 3}" if k % 11 else None, k) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs):
    texts = {k: lower(t) for k, t in enumerate(made_up_texts())}
    groups = Counter(texts.values())
    found = exact_dedup.find_exact_duplicates(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        keep = max(k for k, t in texts.items() if t == texts[r.doc_id])
        assert (r.keep_id, r.group_size, r.kept) == (keep, groups[texts[r.doc_id]], keep == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_exact_duplicates_with_repeated_rows_and_null_ids(spark):
    rows = [(1, "a", "s", 1), (1, "a", "s", 1), (None, "A", "s", 1), (None, "b", None, 2)]
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("row", "digest")
    assert sum(r.kept for r in exact_dedup.find_exact_duplicates(df).collect()) == 2
    left = exact_dedup.drop_exact_duplicates(df)
    assert left.columns == df.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "b"), (1, "a")]


def test_perfect_hash_is_minimal_and_finds_no_stranger():
    digests = np.random.default_rng(1).integers(0, 2**64, (1000, 4), np.uint64)
    sizes, bits, slots = exact_dedup.perfect_hash(digests[:800])
    assert sorted(slots) == list(range(800))
    assert (exact_dedup.find_slots(digests[:800], sizes, bits) == slots).all()


def test_near_duplicates(docs):
    sets = {}
    for k, t in enumerate(made_up_texts()):
        w = words(t)
        sets[k] = {tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set()
    links = {a: [b for b in sets if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])] for a in sets}
    for r in jaccard_join.near_duplicate_components(docs).collect():
        reached, todo = {r.doc_id}, [r.doc_id]
        while todo:
            new = set(links[todo.pop()]) - reached
            reached |= new
            todo += new
        assert (r.n_shingles, r.component_id, r.n_links) == (len(sets[r.doc_id]), min(reached), len(links[r.doc_id]))


def test_decontamination(spark, docs):
    texts = made_up_texts()
    items = [(1, " ".join(texts[3].split()[5:25])), (2, "one, TWO"), (3, None), (4, "?!"), (5, " ".join(texts[4].split()[:13]))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {(str(i), tuple(w[k : k + 13])) for i, t in items if (w := split(t)) for k in range(max(1, len(w) - 12))}
    for r in decontamination.mark_contamination(docs.select("doc_id", "text"), benchmark).collect():
        own, hit, named = split(texts[r.doc_id]), set(), set()
        for item, window in windows:
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    named.add(item)
        assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(named))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_repeated_passages(docs):
    check_repeats(made_up_texts(), suffix_dedup.remove_repeats(docs))


def test_passage_between_different_texts(spark):
    draw = np.random.default_rng(7)
    some = lambda n: "".join(draw.choice(list("abcdefgh "), n))
    passage, tails = some(180), [some(60) for _ in range(5)]
    texts = [some(90) + passage + tails[k % 5][: 10 + k] + some(90) for k in range(50)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    check_repeats(texts, suffix_dedup.remove_repeats(df, together=4))


def test_contexts_of_a_frequent_anchor_are_dealt_out(spark):
    places = spark.range(20_000).selectExpr("id doc_id", "id text_key", "0 start", "if(id < 10000, 1, id) anchor")
    sizes = [r["count"] for r in suffix_dedup.dealt(places, places, 64, together=100).where("anchor = 1").groupBy("group").count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 1500


def check_repeats(texts, result):
    seen = set()
    found = {r.doc_id: r for r in result.collect()}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        assert bytes(found[k].kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert found[k].n_removed == gone.sum()


@pytest.mark.parametrize("cut", [{}, {"split": 20, "part_bytes": 2000}, {"order": 2}])
def test_language_model_is_normalised_backoff(docs, cut):
    texts = {k: [*words(t), None] for k, t in enumerate(made_up_texts())}
    train = [t for k, t in texts.items() if k % 4 != 1]
    uses = Counter(w for t in train for w in t)
    total = sum(uses.values()) + len(uses) + 1

    def context(text, at, size):
        return ("<s>", *text[:at])[-size:]

    tables = {}
    for size in range(1, cut.get("order", 3)):
        counts = Counter((context(t, k, size), w) for t in train for k, w in enumerate(t))
        after = {}
        for (c, w), n in counts.items():
            after.setdefault(c, {})[w] = n
        tables[size] = after, katz.good_turing(np.bincount(np.minimum(list(counts.values()), 7), minlength=8))

    @cache
    def alpha(c, size):
        after, factor = tables[size]
        seen = sum(factor[min(n, 6)] * n for n in after[c].values()) / (sum(after[c].values()) + 1)
        return (1 - seen) / (1 - sum(chance(w, c, size - 1) for w in after[c]))

    @cache
    def chance(word, c, size):
        if size == 0:
            return (uses[word] + 1) / total
        own = c[-size:]
        after, factor = tables[size]
        if own not in after:
            return chance(word, c, size - 1)
        n = after[own].get(word, 0)
        return factor[min(n, 6)] * n / (sum(after[own].values()) + 1) if n else alpha(own, size) * chance(word, c, size - 1)

    a_context = context(train[3], 9, 2)
    assert sum(chance(w, a_context, max(tables)) for w in [*uses, "never met"]) == pytest.approx(1)
    for r in katz.score_texts(docs.withColumn("learn", docs.doc_id % 4 != 1), **cut).collect():
        own = texts[r.doc_id]
        assert r.score == pytest.approx(sum(math.log10(chance(w, context(own, k, max(tables)), max(tables))) for k, w in enumerate(own)), abs=1e-6)
        assert r.base_score == pytest.approx(sum(math.log10((uses[w] + 1) / total) for w in own))
        assert (r.n_tokens, r.n_known) == (len(own), sum(uses[w] > 0 for w in own))


def test_contexts_and_words_are_numbered_in_ascending_order():
    distinct, places = katz._numbered([np.array([7, 3], np.uint64), np.array([], np.uint64), np.array([3, 9, 3], np.uint64)])
    assert distinct.tolist() == [3, 7, 9]
    assert [x.tolist() for x in places] == [[1, 0], [], [0, 2, 0]]


@pytest.mark.parametrize("cut", [{}, {"split": 2, "part_bytes": 5}])
def test_language_model_of_repeated_and_missing_rows(spark, cut):
    rows = [(1, "a b a b c", True), (1, "a b a b c", True), (None, "a b a b c", True), (2, None, True), (None, "", False), (3, " b\tc a ", False)]
    found = katz.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean"), **cut).collect()
    kept = Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known) for r in found)
    assert kept == {(1, False, 6, 6): 2, (None, False, 6, 6): 1, (2, False, 1, 1): 1, (None, True, 1, 1): 1, (3, True, 4, 4): 1}
    assert len({round(r.score, 9) for r in found if r.n_tokens == 6}) == len({round(r.score, 9) for r in found if r.n_tokens == 1}) == 1


def test_language_model_leaves_texts_where_they_are(docs):
    plan = katz.score_texts(docs.selectExpr("*", "true learn"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1  # only the answers move


def test_mixing_meets_targets(docs):
    rows = mixing.document_copies(docs).collect()
    assert sum(r.target for r in {r.source: r for r in rows}.values()) == pytest.approx(1.5 * sum(len(words(t)) for t in made_up_texts()))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert all(0 <= r.copies <= 2 * r.rows for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1
    assert sorted(mixing.document_copies(docs).collect(), key=str) == sorted(rows, key=str)


def test_personal_data(spark):
    # Made-up contact data for this test.
    texts = ["mail a.b+c@x.example.org, or d@e; 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 é +1 (206) 555-0100.", "", None, "a@b.c@d.e 1.2.3.4.5"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [((t := texts[r.doc_id])[s.start : s.end], s.kind) for s in r.spans] for r in sanitise.find_personal_data(df).collect()}
    assert found[0] == [("a.b+c@x.example.org", 0), ("10.0.0.255", 1)]
    assert found[1] == [("4111 1111 1111 1111", 2), ("+1 (206) 555-0100", 3)]
    assert found[2] == found[3] == []
    assert found[4] == [("a@b.c", 0), ("1.2.3.4", 1)]
    clean = {r.doc_id: r.text for r in sanitise.sanitise(df).collect()}
    assert clean[1] == "card [card] é [phone]." and clean[3] is None


def test_words_that_disclose_an_entity(spark):
    # Made-up: one name stands beside one address in different texts.
    rows = [(k, f"note {'abcdefgh'[k]}x about Quill at q@x.example.org") for k in range(8)] + [(k, f"note about nothing {k}") for k in range(8, 400)]
    found = sanitise.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert all([r.text[s.start : s.end] for s in r.spans if s.kind == 4] == (["Quill"] if r.doc_id < 8 else []) for r in found)


def test_copies_of_texts_do_not_hide_a_telling_word(spark):
    # Made-up: the texts with the name and the address have 20 copies each.
    rows = [(k, f"note {'abcdefgh'[k % 8]}x about Quill at q@x.example.org") for k in range(160)] + [(k, f"note about nothing {k}") for k in range(160, 560)]
    found = sanitise.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert all([r.text[s.start : s.end] for s in r.spans if s.kind == 4] == (["Quill"] if r.doc_id < 160 else []) for r in found)


@pytest.mark.parametrize(("texts", "name"), [(2, "Ng"), (3, "李明"), (4, "Quill")])
def test_names_beside_rare_entities(spark, texts, name):
    # Made-up: a name stands beside an address in a few texts, among texts with other addresses.
    rows = [(k, f"note {'abcd'[k]}x about {name}, at q@x.example.org") for k in range(texts)] + [(k, f"note about nothing {k}, at x{k}@x.example.org") for k in range(texts, 3000)]
    found = sanitise.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert all([r.text[s.start : s.end] for s in r.spans if s.kind == 4] == ([name] if r.doc_id < texts else []) for r in found)


def test_revisits(spark):
    rows = [
        (1, "http://www.a.example/x", 100, False, {"ETag": "1", "Content-Type": "t", "Date": "d1"}, "old"),
        (2, "https://a.example/x/#f", 900_000, True, {"etag": "W/1", "content-type": "u", "date": "d2"}, None),
        (3, "http://a.example/x?utm_source=s", 950_000, True, {"etag": "2"}, None),
        (4, "http://a.example/x", 50, True, None, None),
        (5, None, None, True, {}, None),
    ]
    df = spark.createDataFrame(rows, "record_id int, url string, at long, revisit boolean, headers map<string,string>, body string").selectExpr("*", "timestamp_seconds(at) fetched_at")
    found = {r.record_id: r for r in revisits.resolve_revisits(df).collect()}
    assert {k: r.response_id for k, r in found.items()} == {2: 1, 3: None, 4: None, 5: None}
    assert found[2].body == "old" and found[2].headers == {"etag": "W/1", "content-type": "t", "date": "d2"}


def test_quality_on_held_out_texts(spark):
    draw = np.random.default_rng(3)
    good = lambda: " ".join(draw.choice(["river", "stone", "light", "paper", "cloud"], 30))
    bad = lambda: " ".join(draw.choice(["$$", "||", "zzz", "qqq"], 30))
    df = spark.createDataFrame([(k, good() if k % 2 else bad()) for k in range(400)] + [(400, None), (401, "")], "doc_id int, text string")
    labels = df.selectExpr("doc_id", "doc_id % 2 quality").where("doc_id < 300")
    scores = {r.doc_id: r.score for r in quality.score(df, quality.train(df, labels)).collect()}
    assert all((scores[k] > 0.5) == bool(k % 2) for k in range(300, 400))
    assert 0 <= scores[400] == scores[401] <= 1


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    benchmark = spark.createDataFrame([], "item_id int, text string")
    results = [
        exact_dedup.find_exact_duplicates(nothing), exact_dedup.drop_exact_duplicates(nothing), jaccard_join.keep_one_of_each(nothing),
        decontamination.drop_contaminated(nothing, benchmark), mixing.mix(nothing), sanitise.sanitise(nothing), suffix_dedup.remove_repeats(nothing),
        katz.score_texts(nothing.selectExpr("*", "true learn")), quality.drop_low_quality(nothing, nothing, labels),
    ]
    assert all(r.count() == 0 for r in results)
