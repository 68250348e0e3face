"""Operators on documents, against plain versions and on odd rows made up for the tests."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from repolens.llm import merkle, mixing, packing, pii, quality, secrets, simhash, suffix_tree

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, personal int"
PROSE = "The quick brown fox jumps over the lazy dog near the old river bank. It then rests, and sleeps until noon.\n"


def _text(i: int) -> str:
    """Text number ``i``: a sentence, then words in an order of its own."""
    words = np.random.default_rng(i).permutation(PROSE.lower().replace(".", "").replace(",", "").split() * 6)
    return f"{PROSE}{' '.join(words)}. Text {i}."


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, copies, a repeated row, nulls, empty and very long texts, and columns that operators might add."""
    texts = [_text(i) for i in range(30)]
    rows = [(i, t, "en", f"s{i % 3}", len(t), "x", 1) for i, t in enumerate(texts)]
    rows += [(100, texts[3], "en", "s0", 1, None, None), (100, texts[3], "en", "s0", 1, None, None)]
    rows += [(101, texts[4] + " more", None, None, 1, "x", 1), (None, texts[5], "en", "s1", 1, "x", 1)]
    rows += [(102, None, "en", "s0", None, "x", 1), (103, "", "en", "s0", 0, "x", 1), (104, " \n\t", "de", "s0", 3, "x", 1)]
    rows += [(105, "wort " * 50_000, "de", "s1", 1, "x", 1), (106, "ünï 😀 one", "de", "s1", 1, "x", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _roots(numbers: set[int], distance: int) -> dict[int, int]:
    """Smallest number reachable, by comparing all pairs."""
    root = {n: n for n in numbers}
    changed = True
    while changed:
        changed = False
        for a in numbers:
            for b in numbers:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_links_join_the_same_fingerprints_as_all_pairs(spark, distance):
    rng = np.random.default_rng(distance)
    numbers = {0, -1}
    for centre in rng.integers(-(1 << 62), 1 << 62, 12).tolist():
        for _ in range(6):
            centre ^= sum(1 << int(b) for b in rng.choice(62, int(rng.integers(0, 6)), replace=False))
            numbers.add(centre)
    table = spark.createDataFrame([(n,) for n in numbers] + [(None,)], "fingerprint long")
    links = simhash.fingerprint_links(table, distance)
    found = {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    assert {n: found.get(n, n) for n in numbers} == _roots(numbers, distance)


def test_near_duplicates_of_odd_rows(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    by = defaultdict(set)
    for row in found:
        by[row["doc_id"]].add(row["component_id"])
    assert by[100] == {3} and by[None] == {5} and by[102] == by[103] == by[104] == {102}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r["component_id"] for r in found})
    assert simhash.near_duplicates(empty).count() == simhash.keep_one_of_each_group(empty).count() == 0


def test_one_of_each_group_stays_when_the_input_is_split_anew(spark, tmp_folder):
    rows = [(i, _text(i % 20)) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(8).write.parquet(f"{tmp_folder}/docs")
    kept = simhash.keep_one_of_each_group(spark.read.parquet(f"{tmp_folder}/docs"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(20))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_quality_rules_keep_prose_and_drop_symbols(spark, docs, empty):
    junk = spark.createDataFrame([(200 + i, " ".join(f"{w}%%%" for w in _text(i).split()), "en", "s", 1, "x", 1) for i in range(9)], SCHEMA)
    both = docs.union(junk)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)] + [(i, 1, 0) for i in range(3)] + [(None, 1, 0)], "doc_id long, quality int, toxic int")
    kept = quality.keep_good_documents(both, labels)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert set(range(30)) <= ids and not ids & set(range(102, 300))
    assert quality.keep_good_documents(empty, labels).count() == 0
    assert quality.keep_good_documents(docs, labels.limit(0)).count() > 0


def test_personal_data_and_redaction(spark, docs, empty):
    # Made-up addresses and numbers.
    text = "Ana <ana@mail.example.com> 10.0.0.256, 10.0.0.25, 4111 1111 1111 1111 +1 (555) 010-0199 a@b 😀 x@y.z"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    weights = pii.fit_span_classifier(rows)
    found = {r["doc_id"]: r["personal"]["strict"] for r in pii.with_personal_spans(rows, weights).collect()}
    assert [text[s["start"] : s["end"]] for s in found[1]] == [
        "ana@mail.example.com", "x@y.z", "10.0.0.25", "4111 1111 1111 1111", "+1 (555) 010-0199",
    ]
    assert found[2] == found[3] == []
    # Leading zeros don't count towards a part's value, however many there are.
    assert [s[0] for s in pii.strict_spans(f"{'0' * 5000}1.2.3.4 1.2.3.0400")] == [1]
    clean = {r["doc_id"]: r["text"] for r in pii.redact_documents(rows).collect()}
    assert clean[2] is None and clean[1].startswith("Ana <<EMAIL>> 10.0.0.256, <IP>, <CARD> <PHONE>")
    assert pii.redact_documents(docs).count() == docs.count() and pii.redact_documents(empty).count() == 0


def test_estimated_reliability_finds_the_better_labeler():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.4
    votes = np.column_stack([np.where(rng.random(4000) < p, truth, ~truth) * 2 - 1 for p in (0.95, 0.9, 0.8)])
    belief = pii.estimate_reliability(votes, np.ones(4000), np.zeros(4000, bool))
    assert ((belief > 0.5) == truth).mean() > 0.94


def test_raking_meets_all_targets(spark, docs, empty):
    cells = mixing.pd.DataFrame(
        [(s, g, t, 10 + 7 * i) for i, (s, g, t) in enumerate((s, g, t) for s in "abc" for g in "xy" for t in "12")],
        columns=["source", "lang", "topic", "tokens"],
    )
    targets = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "lang": {"x": 0.6, "y": 0.4}, "topic": {"1": 0.5, "2": 0.5}}
    factors = mixing.rake(cells, targets)
    weighted = cells["tokens"] * np.prod([cells[d].map(factors[d]) for d in mixing.DIMENSIONS], axis=0)
    for name, wanted in targets.items():
        shares = weighted.groupby(cells[name]).sum() / weighted.sum()
        assert shares.to_dict() == pytest.approx(wanted)
    mixed = mixing.mix_documents(docs, keep=0.5)
    assert mixed.columns == docs.columns and 0 < mixed.count() < docs.count()
    assert mixing.mix_documents(empty).count() == 0


@pytest.mark.parametrize("explicit", [False, True])
def test_the_sample_has_the_target_shares(spark, explicit):
    draw = np.random.default_rng(5)
    langs, sources = draw.choice(["en", "de", "fr"], 6000, p=[0.8, 0.15, 0.05]), draw.choice(["web", "books", "rare"], 6000, p=[0.7, 0.27, 0.03])
    rows = [(i, f"{_text(i % 50)} {i}", str(lang), str(source)) for i, (lang, source) in enumerate(zip(langs, sources))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4).checkpoint()
    targets = {"source": {"web": 0.4, "books": 0.4, "rare": 0.2}, "lang": {"en": 0.5, "de": 0.3, "fr": 0.2}, "topic": {}} if explicit else None
    # With room for one value only, explicit targets are still met one by one.
    mix = mixing.fit_mix(table, 1.0, targets, topics=2, most_values=1 if explicit else 1_000, repeats=100)
    drawn = mixing.sampled(mixing.with_mix(table, mix)).select("source", "lang", "mix.topic", "mix.tokens", "copies").toPandas()
    for name in mixing.DIMENSIONS:
        tokens = drawn.groupby(name)["tokens"].sum()
        taken = (drawn["tokens"] * drawn["copies"]).groupby(drawn[name]).sum()
        expected = pd.Series(targets[name]) if explicit else (tokens / tokens.sum()) ** 0.7
        if len(expected):
            assert np.allclose(taken / taken.sum(), (expected / expected.sum())[taken.index], atol=0.015), name
    assert abs((drawn["tokens"] * drawn["copies"]).sum() / drawn["tokens"].sum() - 1) < 0.03



def test_topics_are_fitted_on_every_document(spark):
    rows = [(i, _text(i % 50), "rare" if i % 300 == 7 else "en", "s") for i in range(3000)]
    mix = mixing.fit_topics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    for lang in ("rare", "en"):
        mean = np.mean([mixing._profile(text) for _, text, own, _ in rows if own == lang], axis=0)
        assert np.allclose(mix.means[lang], mean, rtol=0, atol=1e-4 * mean.max())


def test_packing_gives_back_every_document(docs, empty):
    words, pieces = packing.WordIds(), defaultdict(list)
    lengths = Counter()
    for row in packing.pack_documents(docs).collect():
        pieces[row["doc_id"]].append(row)
        lengths[row["sequence_id"]] += row["length"]
    assert max(lengths.values()) <= 2048
    for row in docs.where("doc_id IS NOT NULL AND doc_id != 100").collect():
        ids = [*words.tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[row["doc_id"]], key=lambda p: p["start"])
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == ids
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    assert packing.pack_documents(empty).count() == 0


def test_packing_remembers_frequent_words_in_bounded_memory():
    words = packing.WordIds(limit=100)
    assert packing.WordIds().limit <= 100_000
    for i in range(40):  # Two frequent words, and made-up ones that never come again.
        text = " ".join(["the", "river", *(f"w{i}x{j}" for j in range(9))])
        ids = np.frombuffer(b"".join(packing.sentence_ids(text, words)), "<u4").tolist()
        assert ids == words.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(words.ids) <= 100 and b"the" in words.ids
        words.learn([b"later"])
    assert min(map(list(words.ids).index, (b"the", b"river"))) < 2  # They were never forgotten.


def test_stages_hand_few_documents_at_once_to_python(spark):
    before = spark.conf.get(corpus_pipeline.BATCH)
    try:
        docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text")).coalesce(1)
        assert corpus_pipeline.packed(spark, docs, "").agg(F.sum("length")).first()[0] == 9_000
        sizes = docs.mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n long")
        assert [r["n"] for r in sizes.collect()] == [1_000] * 3
        spark.conf.set(corpus_pipeline.BATCH, 10)
        corpus_pipeline.packed(spark, docs, "")
        assert spark.conf.get(corpus_pipeline.BATCH) == "10"
    finally:
        spark.conf.set(corpus_pipeline.BATCH, before)


def test_cuts_cost_no_more_than_any_others():
    places, penalties = [0, 3, 7, 8, 12, 15, 17, 23, 26], [0, 1, 0, 2, 0, 1, 3, 0, 0]

    def cost(ends):
        sizes = [b - a for a, b in zip([0, *ends], ends)]
        if max(sizes) > 8:
            return math.inf
        return sum(0 if n in (8, 4, 2, 1) else 8 - n for n in sizes) + sum(penalties[places.index(e)] for e in ends)

    inner = places[1:-1]
    every = [[p for i, p in enumerate(inner) if mask >> i & 1] + [26] for mask in range(1 << len(inner))]
    assert cost(packing.choose_cuts(places, penalties, 8)) == min(map(cost, every))


def test_language_model_counts_and_scores(spark, docs):
    words = suffix_tree.fit_vocabulary(docs, often=20, frequent=50)
    encoded = suffix_tree.encode(docs, words)
    scored = suffix_tree.score(encoded, words, suffix_tree.fit_tree(encoded, words)).select("row.doc_id", "*").collect()
    tokens = {r["doc_id"]: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")] + [None] for r in docs.collect()}
    counts = Counter(t for r in docs.collect() for t in tokens[r["doc_id"]])
    total = math.log10(sum(counts.values()) + len(counts) + 1)
    for row in scored:
        own = tokens[row["doc_id"]]
        assert row["n_tokens"] == row["n_known"] == len(own)
        assert row["base_score"] == pytest.approx(sum(math.log10(counts[t] + 1) - total for t in own))
    assert sum(r["score"] for r in scored) > sum(r["base_score"] for r in scored)


def test_secrets_are_found_by_pattern_and_by_format(spark, empty):
    # Made-up keys.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(400)]
    rows = [(i, f"set token = '{k}' then continue with internationalization of {'abcdefgh' * 2}") for i, k in enumerate(keys)]
    rows += [(1000, f"use {keys[0].upper()} now"), (1001, None), (1002, "password=abc api_key: abcdef")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    formats = secrets.fit_formats(table)
    found = {r["doc_id"]: r["secrets"] for r in secrets.with_secret_spans(table, formats).collect()}
    assert [s["kind"] for s in found[0]["spans"]] == ["assign", "hex"]
    assert found[1001]["spans"] == [] and [(s["kind"], s["start"]) for s in found[1002]["spans"]] == [("assign", 13)]
    assert formats.score(keys[5][:36]) > 0 > formats.score("internationalization")
    assert secrets.with_secret_spans(empty, secrets.fit_formats(empty)).count() == 0


def test_trees_tell_equal_texts_and_find_edits(spark):
    a = "one line here\nsecond line of text\n\nthird paragraph stands here"
    rows = [(a, a), (a, a.replace("second", "other")), (None, ""), (a, None)]
    table = spark.createDataFrame(rows, "a string, b string").select(
        merkle.merkle_tree(F.col("a")).alias("a"), merkle.merkle_tree(F.col("b")).alias("b")
    )
    got = table.select(
        (merkle.fingerprint(F.col("a")) == merkle.fingerprint(F.col("b"))).alias("same"),
        merkle.likeness(F.col("a"), F.col("b")).alias("near"), merkle.edited_paragraphs(F.col("a"), F.col("b")).alias("edits"),
    ).collect()
    assert [r["same"] for r in got] == [True, False, True, False]
    assert got[0]["near"] == got[2]["near"] == 1.0 and 0 < got[1]["near"] < 1 and got[3]["near"] == 0.0
    assert [tuple(e) for e in got[1]["edits"]] == [(0, 1)] and got[0]["edits"] == []


def test_packing_learns_words_once_however_they_are_written():
    words, text = packing.WordIds(), 'The THE the, end. a?! "b" x1 don\'t É -'
    ids = np.frombuffer(b"".join(packing.sentence_ids(text, words)), "<u4").tolist()
    assert ids == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert b"the" in words.ids and b"The" not in words.ids and b"THE" not in words.ids
