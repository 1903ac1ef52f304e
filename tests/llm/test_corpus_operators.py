"""Corpus operators against plain Python versions, on small rows made up here."""

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from barworks.llm import (fingerprints, language_mixture, line_templates, mixing, near_duplicates, packing,
                          quality_rules, queries, repeated_passages, sharding, toxic_spans)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(seed, n, vocabulary=900):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def corpus():
    """Ordinary, copied, edited, odd and very long texts, with clashing column names."""
    texts = [words(i, 40 + 7 * i) for i in range(30)]
    texts += [texts[3], texts[3], texts[20].replace("w5", "x5", 1), texts[25] + " tail", texts[25] + " tail end"]
    texts += [None, "", "   \n\t", "one", "One", "a b c", "ÄÖ ß x 漢字", "1 2 3 !!", "repeat me now please " * 60,
              words(99, 30_000)]
    texts += [words(7, 60) + "\n" + texts[4] + "\n" + words(8, 50)]
    rows = [(i, t, None if i % 11 == 0 else "en", f"s{i % 3}" if i % 7 else None, None if t is None else len(t),
             "r", "k") for i, t in enumerate(texts)]
    return rows + [(None, "no id here " * 9, "en", "s1", 99, "r", "k"), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(corpus(), SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] for r in corpus() if r[0] is not None}


def shingle_set(text, size):
    found = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def groups_by_force(texts, size, percent):
    sets = {i: shingle_set(t, size) for i, t in texts.items()}
    head = {i: i for i in sets}

    def find(i):
        while head[i] != i:
            i = head[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            head[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_duplicates_match_all_pairs(docs, texts):
    found = near_duplicates.near_duplicates(docs, 4, 80).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} \
        == groups_by_force(texts, 4, 80)
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)
    by_minhash = fingerprints.fingerprint_groups(docs, 4, 80).where("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in by_minhash} == {
        r.doc_id: r.component_id for r in found if r.doc_id is not None}


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 6)
    base = words(1, 120).split(" ")
    texts = {}
    for i in range(45):
        draw = random.Random(i)
        own = list(base)
        for _ in range(i % 6):
            own[draw.randrange(len(own))] = f"x{draw.randrange(9999)}"
        texts[i] = " ".join(own)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates.near_duplicates(frame, 4, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_force(texts, 4, 80)


def test_one_document_of_each_group_stays(docs):
    twice = docs.unionByName(docs)
    left = near_duplicates.drop_near_duplicates(twice)
    ids = [r.doc_id for r in left.where("doc_id is not null").collect()]
    kept = near_duplicates.near_duplicates(docs).where("kept and doc_id is not null").collect()
    assert left.columns == docs.columns and sorted(ids) == sorted(r.doc_id for r in kept)


def repeats_by_force(texts, length):
    seen, result = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        cut = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                cut[p:p + length] = b"\1" * length
            seen.add(data[p:p + length])
        runs = [(k, len(list(g))) for k, g in itertools.groupby(cut)]
        result[i] = (len(data), bytes(b for b, c in zip(data, cut) if not c), sum(k for k, _ in runs))
    return result


@pytest.mark.parametrize("range_bytes", [1 << 25, 20_000])
def test_repeated_passages_match_every_string(docs, texts, monkeypatch, range_bytes):
    monkeypatch.setattr(repeated_passages, "RANGE_BYTES", range_bytes)
    found = repeated_passages.remove_repeats(docs.where("doc_id is not null")).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.removed)) for r in found} == repeats_by_force(texts, 100)


def test_repeated_passages_with_repeated_ids(docs):
    found = repeated_passages.remove_repeats(docs.unionByName(docs))
    assert found.count() == 2 * docs.count()


def test_packing_holds_every_token_once(docs, texts):
    from tokenizers import Tokenizer
    path = queries.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, 256).toPandas()
    for i, text in texts.items():
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 256


def test_balance_fills_sequences_and_evens_their_cost():
    lengths = np.random.default_rng(0).integers(1, 2048, 500)
    placed = packing.balance(lengths, 2048)
    assert sum(p[2] for p in placed) == lengths.sum()
    filled = collections.Counter()
    for _, _, length, sequence in placed:
        filled[sequence] += length
    assert max(filled.values()) <= 2048 and len(filled) == -(-lengths.sum() // 2048)


def test_shards_hold_every_row_in_new_order(docs):
    sharded = sharding.shuffle_into_shards(docs, 4, bucket_bytes=20_000)
    rows = sharded.select("row.*", "shard", "slot").toPandas()
    assert len(rows) == docs.count() and set(rows.doc_id.dropna()) == set(range(len(corpus()) - 2))
    sizes = rows.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert rows.sort_values(["shard", "slot"]).doc_id.tolist() != rows.sort_values("doc_id").doc_id.tolist()


def test_quality_counts_match_plain_python(docs, texts):
    found = quality_rules.judge_quality(docs).where("row.doc_id is not null").select(
        "row.doc_id", "quality.*", "base_failed", "kept").collect()
    for r in found:
        text = texts[r.doc_id] or ""
        own = WORD.findall(text)
        count = collections.Counter(tuple(own[i:i + 8]) for i in range(len(own) - 7))
        covered = {j for i in range(len(own) - 7) if count[tuple(own[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(own) < 20 or 100 * len(covered) > 30 * len(own)) and not (
            r.base_failed and r.kept)


def test_prose_of_other_languages_and_in_capitals_is_kept(spark):
    text = "quando il gatto dorme la casa tace e il vento porta odore di pane fresco dalla strada vicina al mercato vecchio della nostra città"
    english = "THE CAT SLEEPS AND THE HOUSE IS QUIET AS THE WIND BRINGS A SMELL OF BREAD FROM THE OLD MARKET ON THE HILL"
    none = " ".join(f"zug{i} brim" for i in range(20))
    rows = [(1, text, "it"), (2, english, "en"), (3, none, "en"), (4, none, None), (5, none, "it")]
    kept = quality_rules.drop_low_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 5]


def test_different_texts_under_one_id_survive(spark):
    rows = [(1, words(1, 90)), (2, words(2, 90)), (2, words(1, 90)), (2, words(3, 90)), (3, words(4, 90)), (3, words(4, 90))]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect())) == sorted({rows[0], rows[1], rows[3], rows[4]})


def test_recurring_lines_go_and_copies_stay(spark):
    notice = "Copyright {} by the authors of this page and all their friends in {}"
    own = [(i, f"{words(i, 50)}\n{notice.format(1990 + i, 'town' + str(i))}\n{words(100 + i, 50)}") for i in range(12)]
    copies = [(50 + i, f"{words(500, 30)}\n{words(501, 30)}\nversion{i}") for i in range(12)]
    frame = spark.createDataFrame(own + copies + [(90, None), (91, "")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(frame).collect()}
    assert all(found[i] == t.split("\n")[0] + "\n" + t.split("\n")[2] for i, t in own)
    assert all(found[i] == t for i, t in copies) and found[90] is None and found[91] == ""


def test_short_and_long_pages_lose_a_shared_notice(spark):
    notice = "This page belongs to the town archive, " + words(1, 25)
    pages = [(i, f"{words(i, 12 if i % 2 else 400)}\n{notice}") for i in range(80)]
    frame = spark.createDataFrame(pages, "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(frame).collect()}
    assert all(found[i] == text.split("\n")[0] for i, text in pages)


def test_indented_lines_are_told_apart_by_their_words(spark):
    own = [(i, f"{words(i, 50)}\n{' ' * 12}call{'abcdefghijkl'[i]} the  next\tstep\n"
               f"{' ' * (i % 3)}all pages  end with\tthis line\n{words(100 + i, 50)}") for i in range(12)]
    frame = spark.createDataFrame(own, "doc_id long, text string")
    found = {r.doc_id: r.text.split("\n") for r in line_templates.drop_recurring_lines(frame).collect()}
    for i, text in own:
        lines = text.split("\n")
        assert found[i] == [lines[0], lines[1], lines[3]]


def test_mixture_meets_its_targets(spark):
    rows = [(i, words(i, 20), "en" if i % 3 else "fr", "big" if i % 5 else "small") for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    target = lambda name, shares: spark.createDataFrame(shares, f"{name} string, target double")
    mixed = mixing.mix_sources(frame, {
        "source": target("source", [("big", 0.5), ("small", 0.5)]),
        "lang": target("lang", [("en", 0.4), ("fr", 0.6)]),
        "topic": target("topic", [("general", 1.0)])}).select("row.*", "tokens", "probability", "kept").toPandas()
    weight = mixed.tokens * mixed.probability
    assert weight[mixed.source == "big"].sum() / weight.sum() == pytest.approx(0.5, abs=1e-3)
    assert weight[mixed.lang == "fr"].sum() / weight.sum() == pytest.approx(0.6, abs=1e-3)
    assert mixed.probability.max() == pytest.approx(1) and mixed[mixed.kept].source.eq("big").mean() == pytest.approx(
        0.5, abs=0.06)


def test_contradicting_targets_are_reported(spark, caplog, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_ROUNDS", 2)
    rows = [(i, words(i, 20), "en" if i % 2 else "fr", "a" if i % 2 else "b") for i in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    target = lambda name, shares: spark.createDataFrame(shares, f"{name} string, target double")
    mixing.mix_sources(frame, {"source": target("source", [("a", 0.9), ("b", 0.1)]),
                               "lang": target("lang", [("en", 0.1), ("fr", 0.9)])}).count()
    assert "misses a target" in caplog.text


def test_a_rare_source_does_not_shrink_the_sample(spark):
    rows = [(i, words(i, 20), "en" if i % 3 else "fr", "big" if i % 4 else "small") for i in range(6000)]
    rows += [(6000, words(1, 20), "en", None), (6001, words(2, 20), "xx", "rare")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_sources(frame).select("row.*", "tokens", "probability").toPandas()
    assert (mixed.tokens * mixed.probability).sum() / mixed.tokens.sum() == pytest.approx(mixing.BUDGET, abs=0.01)
    assert mixed[mixed.doc_id >= 6000].probability.min() > 0.99
    chance = mixed.groupby("source").probability.mean()
    assert chance["big"] < chance["small"]


def test_fingerprints_follow_edits(docs, texts):
    found = {r.doc_id: r for r in fingerprints.fingerprint_neighbours(docs.where("doc_id is not null")).collect()}
    ids = sorted(texts)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, following = texts[i] or "", texts[after] or ""
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(text)
    assert found[3].fingerprint == found[30].fingerprint and found[30].near_next == 1.0
    assert found[10].near_edited > 0.3 > found[10].near_next


def test_long_unrelated_texts_have_unlike_fingerprints(spark):
    rows = [(i, words(i, 100_000, 10 ** 9)) for i in range(2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = fingerprints.fingerprint_neighbours(frame).collect()
    assert all(r.near_next < 0.1 and 0.3 < r.near_edited < 0.9 for r in found)


def test_languages_of_held_out_texts(spark, mid_root):
    docs = queries.documents(spark, mid_root)
    found = queries.document_languages(spark, mid_root).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    unseen = found[found.held_out]
    assert len(found) == docs.count() and (unseen.lang == unseen.lang_pred).mean() > 0.97


def test_a_text_in_two_languages_is_a_mixture(spark, mid_root):
    docs = queries.documents(spark, mid_root)
    parts = [docs.where(f"lang = '{x}' and n_chars > 1500").orderBy("doc_id").first().text[:1500] for x in ("en", "de")]
    frame = spark.createDataFrame([(1, "\n".join(parts)), (2, None), (3, "12 !")], "doc_id long, text string")
    found = {r.doc_id: r for r in language_mixture.identify_languages(frame, docs).collect()}
    assert found[1].mixture["en"] > 0.35 and found[1].mixture["de"] > 0.35
    assert (found[2].lang_pred, found[2].score) == (found[3].lang_pred, found[3].score) == ("und", 0.0)


def test_four_languages_and_characters_that_are_no_letters(spark, mid_root):
    docs = queries.documents(spark, mid_root)
    parts = [docs.where(f"lang = '{x}' and n_chars > 2500").orderBy("doc_id").first().text[:2500]
             for x in ("en", "de", "fr", "es")]
    frame = spark.createDataFrame([(1, "\n".join(parts)), (2, "² ½ Ⅷ 7")], "doc_id long, text string")
    found = {r.doc_id: r for r in language_mixture.identify_languages(frame, docs).collect()}
    assert min(found[1].mixture.get(x, 0) for x in ("en", "de", "fr", "es")) > 0.1
    assert (found[2].lang_pred, found[2].score) == ("und", 0.0)


def test_chain_marginals_match_all_paths():
    draw = np.random.default_rng(1)
    emission, moves = draw.normal(size=(1, 5)), draw.normal(size=3)
    step = {(0, 0): 0.0, (0, 1): moves[0], (1, 0): moves[1], (1, 1): moves[2]}
    total, toxic = 0.0, np.zeros(5)
    for path in itertools.product((0, 1), repeat=5):
        weight = np.exp(emission[0] @ np.array(path) + sum(step[p] for p in zip(path, path[1:])))
        total, toxic = total + weight, toxic + weight * np.array(path)
    found, _ = toxic_spans.marginals(emission, np.ones((1, 5), bool), moves)
    assert found[0] == pytest.approx(toxic / total)


def test_marginals_of_a_text_do_not_depend_on_where_it_is_cut():
    draw = np.random.default_rng(4)
    lengths = [1, 64, 65, 1000, 3]
    doc = np.repeat(np.arange(len(lengths)), lengths)
    emission, moves = draw.normal(size=len(doc)), np.array([-2.0, -1.5, 2.5])
    chains = toxic_spans._chains(doc)
    found = np.zeros(len(doc))
    found[chains.token[chains.inside]] = toxic_spans.text_marginals(
        emission[chains.token], chains, moves)[chains.inside]
    for n, length in enumerate(lengths):
        whole, _ = toxic_spans.marginals(emission[None, doc == n], np.ones((1, length), bool), moves)
        assert found[doc == n] == pytest.approx(whole[0], rel=1e-6)


def test_toxic_documents_and_their_spans(spark):
    """The insults are made up for the test."""
    draw = random.Random(2)
    rows = []
    for i in range(600):
        own = words(i, 60).split(" ")
        if i % 5 == 0:
            own[draw.randrange(60)] = own[draw.randrange(60)] = draw.choice(["grumblehead", "mudbrain"])
        rows.append((i, " ".join(own), int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = spark.createDataFrame([(1, "w1 w2 é grumblehead w3"), (2, words(9, 50)), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in toxic_spans.score_toxicity(new, frame).collect()}
    assert found[1].score > 0.7 > 0.1 > found[2].score and found[3].spans == []
    assert [(s.start, s.end) for s in found[1].spans] == [(8, 19)]


def test_near_copies_of_a_toxic_text_do_not_blind_the_model(spark):
    """The insult is made up for the test."""
    rows = []
    for i in range(900):
        own = words(i, 50).split(" ")
        if i % 4 == 0:
            own[i % 50] = "grumblehead"
        rows.append((" ".join(own), int(i % 4 == 0)))
    copied = f"{words(5000, 30, 10 ** 6)} grumblehead {words(5001, 30, 10 ** 6)}".split(" ")
    for i in range(3000):
        own = list(copied)
        own[i % 60] = f"edit{i}"
        rows.append((" ".join(own), 1))
    new = spark.createDataFrame([(1, "w1 w2 grumblehead w3 w4"), (2, words(9999, 50))], "doc_id long, text string")
    found = {r.doc_id: r.score for r in toxic_spans.score_toxicity(
        new, spark.createDataFrame(rows, "text string, toxic int")).collect()}
    assert found[1] > 0.7 and found[2] < 0.1


def test_empty_tables_and_odd_rows(docs):
    none = docs.limit(0)
    labelled = docs.withColumn("toxic", F.lit(0))
    path = queries.tokenizer_path()
    for run in (near_duplicates.near_duplicates, near_duplicates.drop_near_duplicates, repeated_passages.remove_repeats,
                line_templates.drop_recurring_lines, mixing.mix_sources, mixing.sample_mixture,
                sharding.shuffle_into_shards, quality_rules.judge_quality, fingerprints.fingerprint_neighbours,
                lambda d: packing.pack_documents(d, path), lambda d: language_mixture.identify_languages(d, docs),
                lambda d: language_mixture.identify_languages(d, none),
                lambda d: toxic_spans.score_toxicity(d, labelled)):
        assert run(none).count() == 0
    assert mixing.mix_sources(docs).count() == docs.count() == fingerprints.fingerprint_neighbours(docs).count()
    assert toxic_spans.score_toxicity(docs, labelled.limit(0)).where("score = 0.5").count() == docs.count()


def test_pipeline_stages_keep_the_columns(spark, mid_root):
    import corpus_pipeline
    docs = queries.documents(spark, mid_root)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, mid_root)
        assert left.columns == docs.columns and 0.6 * docs.count() < left.count() <= docs.count(), name
    packed = corpus_pipeline.run(spark, mid_root)
    assert packed.select("doc_id").distinct().count() > 0.4 * docs.count()
