"""Each operator against a plain version over small rows, odd ones included. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlab.llm import contamination, fingerprints, language, lines, near_duplicates, packing, passages, quality, sharding, toxicity, warc, words

DOCS = "doc_id long, text string, line string"


def _texts(seed=1, n=40, words=120, vocabulary=400):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(words))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Shared passages, repeated rows, null and empty texts, a row without id, and a column with a clashing name."""
    texts = _texts()
    shared = " ".join(f"s{k}" for k in range(70))
    texts[3] = f"{texts[3]} {shared} end"
    texts[7] = f"start {shared}"
    texts[9] = texts[8]
    texts[11] = "same\nSame \n\nother\n" + texts[11]
    texts[12] = "SAME\nÉcole\nécole"
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(100, None, None), (101, "", None), (102, "\n", "x"), (None, shared, "x"), (7, texts[7], "x")]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("length", [5, 50])
def test_passages_match_plain_search(odd, length):
    rows = [(r.doc_id, (r.text or "").split()) for r in odd.collect()]
    first = {}
    for doc, words in rows:
        for k in range(len(words) - length + 1) if doc is not None else ():
            key = tuple(words[k : k + length])
            first[key] = min(doc, first.get(key, doc))
    want = []
    for doc, words in rows:
        gone = {k + j for k in range(len(words) - length + 1) if doc is not None and first[tuple(words[k : k + length])] < doc for j in range(length)}
        want.append((doc, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in passages.remove_repeated_passages(odd, length).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(r[2] for r in got)


def test_surroundings_that_agree_in_half_their_hash_stay_apart():
    block = words.Words(0, np.array([0, 1, 2]), np.zeros(2, np.uint64))
    window, around = np.full(2, 1 << 50, np.uint64), np.array([5, 5 + (1 << 32)], np.uint64)
    rows = passages._keyed(block, np.array([1, 2]), np.array([0, 1]), window, around).to_pylist()
    assert rows[0]["first"] == rows[1]["first"] and rows[0]["second"] != rows[1]["second"]


def test_shared_lines_go_and_case_of_other_letters_counts(odd):
    got = {r.doc_id: r for r in lines.remove_shared_lines(odd, min_documents=2).collect()}
    assert got[12].text == "École\nécole" and got[12].n_dropped == 1
    assert got[11].text.startswith("\nother\n") and got[11].n_dropped == 2
    assert (got[100].n_lines, got[101].n_lines, got[102].n_lines) == (1, 1, 2)
    first = {r.doc_id: r.text for r in lines.remove_shared_lines(odd, min_documents=2, keep_first=True).collect()}
    assert first[11].startswith("same\n\nother") and first[12] == "École\nécole"


def test_a_text_with_many_copies_stays_once(spark):
    rows = [(k, "one line\n\nanother line", 22) for k in range(5, 17)] + [(1, "alone", 5), (2, "one line\nown", 12), (3, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_shared_lines(spark, docs, "").collect()}
    assert {k: got.pop(k) for k in (1, 2, 3)} == {1: ("alone", 5), 2: ("one line\nown", 12), 3: ("", 0)}
    assert got == {5: ("\nanother line", 13)}


def test_stages_keep_columns_whose_names_they_use_themselves(spark):
    words = {"en": "the cat sat on the mat and slept ", "de": "der hund lief durch den wald und schlief "}
    rows = [(k, words[lang] * (3 + k % 7), lang, 10, 0.5, 7, "x") for k, lang in enumerate(["en", "de"] * 40)] + [(99, None, "en", 0, 0.5, 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, score double, n_dropped int, lang_pred string")
    told = corpus_pipeline.identify_language(spark, docs, "")
    assert told.columns == docs.columns and told.count() == 80
    left = corpus_pipeline.drop_shared_lines(spark, docs.where("doc_id < 6 or doc_id = 99"), "")
    assert left.columns == docs.columns and {(r.score, r.n_dropped, r.lang_pred) for r in left.collect()} == {(0.5, 7, "x")}


def test_benchmark_windows_match_plain_search(spark, odd):
    source = [r.text for r in odd.where("doc_id in (1, 3, 5)").orderBy("doc_id").collect()]
    items = [(1, " ".join(source[0].split()[5:30]).upper()), (2, "s1, s2. S3"), (3, None), (4, "..."), (None, " ".join(source[2].split()[:12]))]
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for row in odd.collect():
        text, hit, found = words(row.text), set(), set()
        for item, t in items:
            w = words(t)
            size = min(10, len(w))
            for a in range(len(w) - size + 1 if size else 0):
                for k in range(len(text) - size + 1):
                    if text[k : k + size] == w[a : a + size]:
                        hit.update(range(k, k + size))
                        found.add("" if item is None else str(item))
        want.append((row.doc_id, len(text), len(hit), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (1 << 20, 20):  # one pass, and one for each item
        report = contamination.contamination_report(contamination.find_benchmark_text(odd, benchmark, part_bytes=part_bytes))
        got = [(r.doc_id, r.n_words, r.n_hit, r.items_sha256, r.contaminated) for r in report.collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_shards_are_even_and_gapless(odd):
    rows = sharding.shuffle_into_shards(odd, 4).collect()
    slots = {k: sorted(r.slot for r in rows if r.shard == k) for k in range(4)}
    assert len(rows) == odd.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(s == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(odd.limit(0), 4).count() == 0


def test_hypergeometric_draws_have_the_right_mean():
    rng = random.Random(3)
    assert np.mean([sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]) == pytest.approx(6, abs=0.15)


def test_near_copies_form_groups_and_others_stay_alone(spark):
    base = [f"w{k}" for k in range(200)]
    edited = [*base[:50], "new", *base[51:]]
    rows = [(5, " ".join(base), ""), (3, " ".join(edited), ""), (9, " ".join(base), ""), (4, "alone here", ""), (6, None, ""), (7, "", ""), (8, "", ""), (None, " ".join(base), "")]
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 4: 4, 6: 6, 7: 7, 8: 8, None: None}


def test_near_copies_are_found_among_texts_of_one_template(spark):
    rng = random.Random(4)
    template, rows = [f"t{k}" for k in range(340)], []
    for k in range(600):
        own = [f"o{k}x{j}" for j in range(60)]
        rows.append((k, " ".join(template + own)))
        if k < 60:  # A copy with two words of the template and half of its own words changed.
            edited = template + own[:30] + [f"e{k}x{j}" for j in range(30)]
            for place in rng.sample(range(340), 2):
                edited[place] = f"e{k}y{place}"
            rows.append((1000 + k, " ".join(edited)))
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {doc: doc % 1000 for doc, _ in rows}


def test_packing_fills_bins_and_keeps_every_token(odd):
    rng = np.random.default_rng(0)
    lengths = np.concatenate([np.diff([0, *np.sort(rng.choice(np.arange(1, 1000), 4, replace=False)), 1000]) for _ in range(100)])
    fill = np.bincount(packing.pack(lengths, 1000), lengths)  # 100 full bins, cut into pieces
    assert fill.max() <= 1000 and fill.sum() == 100_000 and (fill > 0).sum() <= 102
    rows = packing.pack_documents(odd, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=64).toPandas()
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 64 and set(rows["doc_id"].dropna()) == {r.doc_id for r in odd.collect()} - {None}


def test_words_learnt_together_have_the_ids_of_whole_texts(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up texts with accents that come apart, marks, numbers, other scripts and a special token.
    texts = ["İstanbul क़लम x.", "a.b,c!! 12.5, it's. don't! 's ... ,, é. É. ٣. x́.", "", None, " \n", "<|endoftext|> A.", "ﬁ ß. ǅ, AB,CD; ok?!", "日本語。 日本, 한국어!", "²³. ½, Ⅷ."]
    plain = [[*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1] for text in texts]
    rows = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, capacity=8).collect()
    assert {(r.doc_id, r.start): r.ids_crc32 for r in rows} == {
        (k, at): zlib.crc32(np.array(ids[at : at + 8], "<u4").tobytes()) for k, ids in enumerate(plain) for at in range(0, len(ids), 8)
    }


def test_archives_round_trip_over_any_split(spark, tmp_path):
    rng = random.Random(5)
    long = "".join(chr(rng.randrange(32, 900)) for _ in range(3000))
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "x", None), (6, "y", long)]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    for split in (97, 1 << 20):
        got = {r.record_id: r for r in warc.read_archives(spark, folder, split).collect()}
        assert len(got) == 6
        for page, _, html in rows:
            body, record = (html or "").encode(), got[f"urn:page:{page}"]
            assert (record.payload_bytes, record.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
            assert record.refers_to == ("urn:page:6" if page in (1, 2) else None)


def test_archives_of_an_empty_table_hold_no_records(spark, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).collect() == []


def test_common_extensions_and_likeness():
    a, b = "x" * 40 + "middle" + "y" * 54, "zz" + "x" * 40 + "Middle"
    one, two = (fingerprints.PrefixHashes(fingerprints.characters(t)) for t in (a, b))
    assert one.common_extension(0, two, 2) == 40 and one.span(3, 9) == two.span(5, 11)
    assert fingerprints.likeness(one.fingerprint(), one.fingerprint()) == 1
    changed = fingerprints.PrefixHashes(fingerprints.characters(a[:60] + "q" * 40)).fingerprint()
    assert fingerprints.likeness(one.fingerprint(), changed) == pytest.approx(0.6, abs=0.07)


def test_edits_take_the_next_document(odd):
    rows = sorted(((r.doc_id, r.text or "") for r in odd.where("doc_id is not null").distinct().collect()), reverse=True)
    for parts in (1, 4):
        got = {r.doc_id: r.edited_sha256 for r in fingerprints.fingerprint_edits(odd.where("doc_id is not null").distinct(), parts).collect()}
        for k, (doc, text) in enumerate(rows):
            cut = len(text) // 3
            assert got[doc] == hashlib.sha256((text[: len(text) - cut] + rows[(k + 1) % len(rows)][1][:cut]).encode()).hexdigest()


def test_language_and_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = language.train_language_model(docs.where(~language.held_out()), per_language=150)
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)
    found = language.predict_language(docs.where(language.held_out() & F.col("lang").isNotNull()), model, ("lang",))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    lexicon = toxicity.learn_lexicon(docs, labels.where(~language.held_out()))
    scores = toxicity.score_toxicity(docs, lexicon).join(labels.where(language.held_out()), "doc_id")
    assert scores.agg(F.avg(((F.col("score") >= 0.3) == (F.col("toxic") == 1)).cast("int"))).first()[0] > 0.9


def test_copies_of_a_long_text_leave_the_lexicon_whole(spark):
    # Made-up labelled texts: a long one with many copies, and an insult that few texts hold.
    letters = "bcdfghjklmnpqrstvwxz"
    long = " ".join(a + b + c + d for a in letters for b in letters for c in letters for d in "ae")
    rows = [(long, 1)] * 40 + [(f"you blorgface number {k}", 1) for k in range(10)] + [(f"a fine day number {k}", 0) for k in range(200)]
    rows += [(None, 1), ("", 1)]
    table = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert lexicon.strength("such a blorgface") > 0 == lexicon.strength(long[:400])
    assert lexicon.score("such a blorgface") > 0.5 > lexicon.score("a fine day")


def test_folding_and_exception_phrases():
    lexicon = toxicity.Lexicon({toxicity.folded("clown"): 2.0}, slope=5.0)
    assert lexicon.strength("what a C1ОWN") > 0 and lexicon.strength("a clown fish") == 0 == lexicon.strength("uncloWned")


def test_quality_on_held_out_documents_and_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train_quality_model(docs, labels.where(~language.held_out()))
    scores = quality.score_quality(docs, model).join(labels.where(language.held_out()), "doc_id")
    assert scores.agg(F.avg(((F.col("score") >= 0.7) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None, 5.0), (2, "", 5.0), (None, "word " * 200_000, 5.0)], "doc_id long, text string, score double")
    rows = quality.score_quality(odd, model).collect()
    assert rows[0].score == rows[1].score and all(0 <= r.score <= 1 for r in rows)
    untaught = quality.train_quality_model(odd, labels.limit(0))
    assert [r.score for r in quality.score_quality(odd, untaught).collect()] == [0.5] * 3


def test_additive_model_learns_a_pair_that_neither_number_shows():
    features = np.random.default_rng(0).random((4000, 3))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(int)
    model = quality.fit_additive_model(features, labels)
    assert model.pairs[0] == (0, 1)
    assert ((model.score(features) > 0.5) == labels).mean() > 0.97
