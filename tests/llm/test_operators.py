"""Operators against brute-force versions, on rows that are made up here."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickscore.llm import (attention, decontamination, language_scores, near_duplicates, nearest_vectors, quality_votes,
                            repeated_lines, source_mixing, token_counts, toxicity)
from clickscore.llm.labelled import sampled_features
from clickscore.llm.url_rules import Rule, judge_urls

DOCS = "doc_id long, text string, source string, size string, label string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed, n, kinds=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(kinds)}" + "." * (draw.random() < 0.1) for _ in range(n))


def odd_rows():
    """Null, empty, blank, very long and repeated texts, beside clashing columns."""
    long = prose(1, 30_000)
    return [(1, None, "a", "x", "y"), (2, "", "a", None, None), (3, " \n ", None, "x", "y"), (4, "one", "b", "x", "y"),
            (5, long, "a", "x", "y"), (6, long, "b", "x", "y"), (7, "Two words", None, "x", "y"), (8, "two words", "b", "x", "y"),
            (9, "same row", "b", "x", "y"), (9, "same row", "b", "x", "y")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS)


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    draw = random.Random(3)
    texts = []
    for seed in range(12):
        base = prose(seed, 120).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = f"new{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    rows = [(100 + i, t, "a", "x", "y") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS).union(odd_docs)).collect()}
    sets = {}
    for doc_id, text, *_ in rows + odd_rows():
        w = words(text)
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_training_mix_keeps_one_of_two_texts_that_share_four_fifths(spark):
    rows = []
    for seed in range(20):
        base = [f"v{seed}x{i}" for i in range(104)]  # 100 shingles; the copy has 90 of them and 10 of its own
        rows += [(2 * seed, " ".join(base)), (2 * seed + 1, " ".join(base[:94] + [f"n{seed}x{i}" for i in range(10)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()} == set(range(0, 40, 2))
    assert near_duplicates.without_near_duplicates(docs).count() == 40


def test_family_over_several_tiles_finds_the_same_links(spark, monkeypatch):
    rows = [(i, " ".join([*prose(5, 100).split()[:95], *(f"x{i}{j}" for j in range(i % 3))]), "a", "x", "y") for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS)
    whole = sorted(near_duplicates.near_duplicate_groups(docs).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    assert sorted(near_duplicates.near_duplicate_groups(docs).collect()) == whole


def test_repeated_runs_are_deleted_from_later_texts(spark, odd_docs):
    passage = ". ".join(prose(seed, 12).replace(".", "") for seed in range(6)) + "."
    rows = [(10, f"Own start here. {passage}\nOwn end.", "a", "x", "y"),
            (11, "Other start.\n" + passage.replace(". ", ".\n", 2) + " Other end.", "a", "x", "y"),
            (12, "Short line.\nShort line.\nClean text of its own.", "a", "x", "y"), (13, passage, "b", "x", "y"),
            (14, "\t" + passage.replace(" ", "  ", 30), "b", "x", "y")]
    got = {r.doc_id: r for r in repeated_lines.without_repeated_runs(spark.createDataFrame(rows, DOCS).union(odd_docs)).collect()}
    assert got[10].text == rows[0][1] and got[12].text == rows[2][1]
    assert got[11].text == "Other start.\nOther end." and got[11].deleted_words == 72
    assert got[13].text == "" and got[14].text == ""
    assert got[1].text is None and got[3].text == " \n " and got[5].text and got[6].text == ""
    assert got[9].text == "same row"


def test_repeated_runs_keep_columns_of_any_name(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "a", 7, "r"), (2, text, "b", 8, "s")], "doc_id long, text string, _id string, deleted_words int, row string")
    left = repeated_lines.without_repeated_runs(docs)
    assert left.columns == ["doc_id", "text", "_id", "row", "deleted_words"]
    assert sorted(map(tuple, left.collect())) == [(1, text, "a", "r", 0), (2, "", "b", "s", 60)]


def test_texts_are_hashed_before_their_stretches_become_rows(spark):
    docs = spark.createDataFrame([(1, prose(1, 200))], "doc_id long, text string")
    plan = repeated_lines.stretches(docs, 20, 50)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Generate", 1)
    assert "xxhash64(text" in below and "xxhash64(text" not in above


def test_repeated_runs_equal_brute_force(spark):
    """Passages that begin and end inside of sentences, or have no sentence at all."""
    draw = random.Random(8)
    passages = [[f"p{i}w{j}" + "." * (i % 2 and j % 17 == 0) for j in range(90)] for i in range(6)]
    texts = []
    for i in range(60):
        text = [f"own{i}x{j}" for j in range(draw.randrange(30))]
        for _ in range(draw.randrange(4)):
            size = draw.choice([30, 49, 50, 51, 61, 90])
            start = draw.randrange(91 - size)
            text += draw.choice(passages)[start:start + size] + [f"own{i}x{draw.randrange(10**6)}"]
        texts.append(text)
    texts += [["again"] * 130, ["again"] * 70, ["one", "two", "three"] * 40]
    first, wanted = {}, {}
    for i, text in enumerate(texts):
        gone = set()
        for at in range(len(text) - 49):
            text_at, place = first.setdefault(tuple(text[at:at + 50]), (i, at))
            if (text_at, place) != (i, at):
                gone |= set(range(max(at, place + 50) if text_at == i else at, at + 50))
        wanted[i] = [w for j, w in enumerate(text) if j not in gone]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_lines.without_repeated_runs(docs).collect()}
    assert {i: r.text.split() for i, r in got.items()} == wanted
    assert all(r.deleted_words == len(texts[i]) - len(wanted[i]) for i, r in got.items())


def test_contamination_finds_replaced_words_and_leaves_clean_texts(spark, odd_docs):
    item = prose(40, 30).replace(".", "").split()
    changed = list(item)
    for place in (4, 11, 22):
        changed[place] = "other"
    rows = [(20, prose(41, 50) + " " + " ".join(item).upper() + " " + prose(42, 20), "a", "x", "y"),
            (21, prose(43, 9) + " " + " ".join(changed), "a", "x", "y"), (22, prose(44, 300), "a", "x", "y"),
            (23, " ".join(item[:9]), "a", "x", "y")]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (None, "tiny item")], "item_id long, text string")
    got = {r.doc_id: r.contaminated for r in
           decontamination.contamination(spark.createDataFrame(rows, DOCS).union(odd_docs), items).collect()}
    assert {i for i, found in got.items() if found} == {20, 21} and len(got) == 13


@pytest.mark.parametrize("size", range(1, 17))
def test_masks_meet_every_stretch_with_replaced_words(size):
    from itertools import combinations
    masks = [mask for mask, least, most in decontamination.ALL_MASKS if least <= size <= (most or size)]
    for bad in combinations(range(size), size - int(decontamination.needed(np.array([size]))[0])):
        assert any(not {s + p for p in mask} & set(bad) for mask in masks for s in range(size - mask[-1]))


def test_contamination_equals_brute_force(spark):
    """Items of all lengths in texts of made-up words, whole, with replaced words and cut off."""
    draw = random.Random(9)
    items = {n: [f"i{n}x{i}" for i in range(n)] for n in range(1, 22)}
    rows = []
    for n, item in items.items():
        for replaced in range(5):
            changed = list(item)
            for place in draw.sample(range(n), min(n, replaced)):
                changed[place] = "other"
            rows += [(len(rows), " ".join(changed)), (len(rows) + 1, " ".join(["before"] * (n % 5) + changed + ["after"]))]
        rows.append((len(rows), " ".join(item[:n * 3 // 4])))

    def found(text, item):
        if len(item) < 5:
            return text == item
        enough = len(item) if len(item) < 8 else math.ceil(min(16, len(item)) * 13 / 16)
        for shift in range(-len(item), len(text)):
            same = [0 <= i + shift < len(text) and text[i + shift] == word for i, word in enumerate(item)]
            if max(sum(same[i:i + 16]) for i in range(len(item))) >= enough:
                return True
        return False

    expected = {i for i, text in rows if any(found(text.split(), item) for item in items.values())}
    given = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    got = decontamination.contamination(spark.createDataFrame(rows, "doc_id long, text string"), given)
    assert {r.doc_id for r in got.collect() if r.contaminated} == expected and len(expected) > 40


def test_mix_meets_targets(spark, odd_docs):
    draw = random.Random(5)
    rows = [(i, prose(i, draw.randrange(1, 200)), f"s{i % 5}", "x", "y") for i in range(1000)]
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, DOCS)).toPandas()
    assert len(mixed) == 1000 and mixed.copies.between(0, 3).all()
    for _, part in mixed.groupby("source"):
        target = part.target.iloc[0]
        assert abs(part.taken.sum() - target) <= max(60, 0.01 * target)
    first = mixed.groupby("source").target.first()
    assert np.allclose(first / first["s0"], [1, 2, 3, 1, 2]) and math.isclose(first.sum(), mixed["size"].sum())
    assert source_mixing.mix_sources(odd_docs).count() == len(odd_rows())


def test_mix_rates_are_tilted_by_size(spark):
    """Tilts against a root search in Python over the same documents."""
    draw = random.Random(6)
    sizes = {source: [draw.randrange(1, 300) for _ in range(200)] + [20_000] * (source == "a") for source in ("a", "b", "c", None)}
    groups = spark.createDataFrame([(source, size, 1) for source, own in sizes.items() for size in own], "source string, size long, n long")
    shares = {"a": 0.3, "b": 1.7, "c": 3.0, None: 1.0}
    targets = spark.createDataFrame(
        [(source, sum(own), sum(own) / len(own), min(own), shares[source] * sum(own)) for source, own in sizes.items()],
        "source string, source_size long, mean double, least long, target double")
    got = {r._of: r.tilt for r in source_mixing._tilts(groups, targets, 3).collect()}
    for source, own in sizes.items():
        mean = sum(own) / len(own)

        def given(tilt):
            return sum(size * min(3, math.exp(min(50, tilt * size / mean))) for size in own)

        assert given(got[source]) == pytest.approx(shares[source] * sum(own), rel=1e-5)
    assert got["a"] < 0 < got["b"] < got["c"] and abs(got[None]) < 1e-6


def test_mix_keeps_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "a b c", "s", 1, 2, 3, 4) for i in range(4)],
                                 "doc_id long, text string, source string, draw int, tilt int, mean int, _source int")
    mixed = source_mixing.mix_sources(docs)
    assert mixed.columns[:7] == docs.columns and mixed.first()[3:7] == (1, 2, 3, 4)


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 300), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_mixing.source_targets(sizes, (1, 2, 3), 3).collect()}
    assert got == pytest.approx({"a": 380, "b": 30, "c": 900, None: 0})


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((700, 24)).astype(np.float32)
    vectors[100:200] = vectors[100]  # many ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [None] * 24), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_vectors.nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = vectors.astype(float)
    norms = np.linalg.norm(exact, axis=1)
    assert set(got) == set(range(0, 700, 50))
    for query, near in got.items():
        cosine = exact @ exact[query] / (norms * norms[query])
        cosine[query] = -2
        best = np.lexsort((np.arange(700), -cosine.round(12)))[:5]
        assert [i for i, _ in near] == best.tolist()
        assert np.allclose([s for _, s in near], cosine[best])


def test_repeated_rows_ask_once_and_each_is_a_neighbour(spark):
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "b"), (1, [9.0, 1.0], "c"), (2, [1.0, 0.0], "d"), (2, [1.0, 0.0], "d"), (3, [0.0, 1.0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = nearest_vectors.nearest(table, table.where("vec_id = 1"), k=9).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 0.0)]


def test_url_rules_equal_brute_force(spark):
    rules = [Rule("org", "/", "allow"), Rule("a.org", "/x", "block"), Rule("a.org", "/xy", "allow"), Rule("com", "", "block")]
    urls = [None, "", "a.org/x", "http://A.org/x?q", "http://b.a.org/xyz#f", "http://ba.org/x", "x://com", "http://org", "https://c.com:80/x", "http:///x"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    for url, row in zip(urls, got, strict=True):
        host, path = re.match(r"(?:.*?://([^/?#]*)([^?#]*))?", url or "").groups()
        assert (row.host, row.path) == ((host or "").lower(), path or "")
        fits = [r for r in rules if (row.host == r.host or row.host.endswith("." + r.host)) and row.path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.key), default=None)
        assert (row.rule, row.verdict) == ((best.key, best.verdict) if best else (None, "allow"))


@needs_tokenizers
def test_token_counts_equal_the_tokenizer(spark, odd_docs):
    from tokenizers import Tokenizer
    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    reference = Tokenizer.from_file(file)
    draw = random.Random(1)
    signs = [*" \n\t'  ABCabcstrevmld109.,!-é€漢🙂\xa0", "<|endoftext|>", "'re", "'ll", "the ", "    "]
    texts = ["".join(draw.choices(signs, k=draw.randrange(50))) for _ in range(3000)]
    # characters of every script, among them some that Python's own table does not know as letters
    drawn = [chr(c) for c in [0x1C89, 0xA7CB, 0xA7DA, *draw.sample(range(0x80, 0xD800), 9000), *draw.sample(range(0x10000, 0x32000), 9000)]]
    texts += ["".join(draw.choice([sign, " " + sign, sign + "a1"]) for sign in drawn[i:i + 20]) for i in range(0, len(drawn), 20)]
    texts += [None, "a" * 3000, "漢字" * 900]
    counter = token_counts.TokenCounter(open(file, encoding="utf-8").read(), token_counts.character_kinds())
    assert counter.count(texts).tolist() == [len(reference.encode(t or "", add_special_tokens=False).ids) for t in texts]
    for row in token_counts.token_counts(odd_docs, file).collect():
        assert row.n_tokens == len(reference.encode(row.text or "", add_special_tokens=False).ids)


def test_attention_slopes_equal_differences():
    model = attention.AttentionModel.new()
    model.weights = {name: value.astype(np.float64) for name, value in model.weights.items()}
    ids = np.random.default_rng(3).integers(0, attention.KNOWN, 60)
    inputs, targets, scored, _ = attention.windowed(ids, np.array([0, 41, 41, 60]))
    assert scored.sum() == 60
    slopes = model.slopes(inputs, targets, scored)
    for name, value in model.weights.items():
        place = np.unravel_index(np.abs(slopes[name]).argmax(), value.shape)
        loss = []
        for move in (1e-4, -2e-4):
            value[place] += move
            loss.append(-model.log_probabilities(inputs, targets, scored).mean())
        value[place] += 1e-4
        assert (loss[0] - loss[1]) / 2e-4 == pytest.approx(slopes[name][place], rel=1e-3, abs=1e-6)


def test_windows_to_learn_from_cover_every_text():
    bounds = np.append(0, np.cumsum([1, 500, 20, 0, 17, 300, 16]))
    _, _, scored, at = attention.windowed(np.zeros(bounds[-1], np.int64), bounds)
    rows = attention.spread(scored, 8)
    texts = np.searchsorted(bounds, at[rows][:, 0], "right")
    assert sorted(rows) == list(range(len(scored)))
    assert len(np.unique(texts[:len(scored) // 8 + 6])) == 6


@needs_tokenizers
def test_language_model_learns_from_every_training_text(spark):
    """Made-up texts: a sample has only the first kind, in which other subwords follow each other than in the second."""
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        tokenizer = file.read()
    first, second = ("one two three four five six " * 8, "six four two five three one " * 8)
    place = np.arange(32_000) % attention.KNOWN
    pieces, bounds = language_scores._subwords(pa.array([first] * 40), tokenizer)
    start = attention.train(place[pieces], bounds, steps=60)
    texts = spark.createDataFrame([(first if i % 2 else second,) for i in range(6000)], "text string").repartition(4)
    after, seen = language_scores.learn_from_all(start, texts, place, tokenizer)
    assert seen >= 6000

    def likely(network, text):
        pieces, bounds = language_scores._subwords(pa.array([text]), tokenizer)
        return network.log_probabilities(*attention.windowed(place[pieces], bounds)[:3]).mean()

    assert likely(after, second) > likely(start, second) + 0.5
    assert language_scores.learn_from_all(start, texts.limit(0), place, tokenizer) == (start, 0)


@needs_tokenizers
def test_language_model_learns_from_every_window(spark):
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        tokenizer = file.read()
    rows = [prose(i, 40 * i) for i in range(8)]
    place = np.arange(32_000) % attention.KNOWN
    pieces, bounds = language_scores._subwords(pa.array(rows), tokenizer)
    start = attention.train(place[pieces], bounds, steps=1)
    _, seen = language_scores.learn_from_all(start, spark.createDataFrame([(t,) for t in rows], "text string"), place, tokenizer)
    assert seen == len(attention.windows(bounds)[0])


@needs_tokenizers
def test_base_score_counts_words_of_training_texts(spark, odd_docs):
    rows = [r for r in odd_rows() if r[0] != 9] + [(9, "same row", "b", "x", "y")]
    learned = Counter(w for i, t, *_ in rows + [rows[-1]] if i != 8 for w in [*words(t), None])
    total, kinds = sum(learned.values()), len(learned)
    got = language_scores.language_scores(odd_docs, F.col("doc_id") != 8, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()
    assert len(got) == len(odd_rows())
    for row in got:
        tokens = [*words(next(t for i, t, *_ in rows if i == row.doc_id)), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(learned[w] > 0 for w in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10((learned[w] + 1) / (total + kinds + 1)) for w in tokens))
        assert row.score < 0


@needs_tokenizers
def test_unseen_strings_cost_no_more_than_unseen_words(spark):
    """Made-up texts: the last ones are long strings of signs that no training text has."""
    draw = random.Random(5)
    rows = [(i, prose(i, 60)) for i in range(60)]
    rows += [(100 + i, " ".join("".join(draw.choices("qxzjkvQXZ0123456789+/", k=80)) for _ in range(10))) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = language_scores.language_scores(docs, F.col("doc_id") < 50, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()
    assert len(got) == 65 and all(math.isfinite(r.score) and r.score > r.base_score - 0.302 for r in got)


def test_unlikely_subwords_have_finite_scores():
    model = attention.AttentionModel.new()
    model.weights["group_bias"][:2] = -200, 200
    targets = np.zeros((1, attention.WINDOW), np.int64)
    assert np.isfinite(model.log_probabilities(targets, targets, np.ones(targets.shape, bool))).all()


def labelled(spark):
    """Made-up texts: one in four is toxic (has bad words), one in four is of low quality (shouts)."""
    rows = []
    for i in range(800):
        text = prose(i, 60)
        if i % 4 == 0:
            draw = random.Random(i)
            parts = text.split()
            for _ in range(4):
                parts[draw.randrange(60)] = draw.choice(["badword", "worseword", "nastyword"])
            text = " ".join(parts)
        rows.append((i, text.upper() if i % 4 == 1 else text, int(i % 4 == 0), int(i % 4 != 1)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int").cache()
    return table.select("doc_id", "text"), table.select("doc_id", "toxic", "quality")


def test_classifiers_are_right_on_held_out_texts(spark, odd_docs):
    docs, labels = labelled(spark)
    learn = labels.where("doc_id % 7 < 5")
    toxic = toxicity.train(docs, learn)
    good = quality_votes.train(docs, learn)
    scored = quality_votes.quality(toxicity.toxicity(docs, toxic), good).join(labels, "doc_id").where("doc_id % 7 >= 5")
    right = scored.select(F.avg(((F.col("toxicity") >= toxicity.CUT) == (F.col("toxic") == 1)).cast("int")),
                          F.avg(((F.col("quality_score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()
    assert right[0] > 0.95 and right[1] > 0.95
    both = quality_votes.quality(toxicity.toxicity(odd_docs, toxic), good).collect()
    assert len(both) == len(odd_rows()) and all(0 <= r.toxicity <= 1 and 0 <= r.quality_score <= 1 for r in both)


def test_toxicity_collects_only_words_that_can_tell_and_learns_the_same(spark, monkeypatch):
    docs, labels = labelled(spark)
    fits, fit = [], toxicity.fit
    monkeypatch.setattr(toxicity, "fit", lambda *samples: fits.append((samples, fit(*samples))) or fits[-1][1])
    toxicity.train(docs, labels)
    assert len(fits) == toxicity.PARTS + 1
    (toxic, unlabelled, prior), model = fits[-1]
    every = [sampled_features(docs, ids.select("doc_id", F.lit(0).alias("label")), toxicity.COLUMNS)
             for ids in (labels.where("toxic = 1"), labels)]
    whole = fit(*((*sample, len(found)) for found, *sample in every), prior)
    assert np.allclose(whole.weights, model.weights) and np.isclose(whole.weights, 0).sum() < toxicity.COLUMNS
    assert all(len(sample[0]) < 0.5 * len(found[1]) for sample, found in zip((toxic, unlabelled), every, strict=True))


def test_toxic_texts_are_found_where_they_are_more_frequent_than_in_labels(spark):
    """Made-up texts: one in ten labelled ones is toxic, but half of the others."""
    rows = []
    for i in range(1600):
        draw, text = random.Random(i), prose(i, 60).split()
        toxic = i % 10 == 0 if i < 800 else i % 2 == 0
        for _ in range(draw.randrange(4, 9) * toxic):
            text[draw.randrange(60)] = draw.choice(["badword", "worseword", "nastyword"])
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()
    model = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 800").select("doc_id", "toxic"))
    flagged = {r.doc_id for r in toxicity.toxicity(docs, model).where(F.col("toxicity") >= toxicity.CUT).collect()}
    right = [(i in flagged) == bool(toxic) for i, _, toxic in rows if i >= 800]
    assert sum(right) > 0.9 * len(right)


def test_classifiers_without_labels_call_nothing_toxic_or_good(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert max(r.toxicity for r in toxicity.toxicity(odd_docs, toxicity.train(odd_docs, none)).collect()) < 1e-9
    assert {r.quality_score for r in quality_votes.quality(odd_docs, quality_votes.train(odd_docs, none)).collect()} == {0.0}


@needs_tokenizers
def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    assert near_duplicates.near_duplicate_groups(none).isEmpty()
    assert repeated_lines.without_repeated_runs(none).isEmpty()
    assert source_mixing.mix_sources(none).isEmpty()
    assert decontamination.contamination(none, items).isEmpty()
    assert not any(r.contaminated for r in decontamination.contamination(odd_docs, items).collect())
    assert language_scores.language_scores(none, F.lit(True), os.path.join(TOKENIZERS, "piece_bpe_32k.model")).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest(vectors, vectors).isEmpty()
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), [Rule("org", "/", "allow")]).isEmpty()


def test_labels_of_other_documents_change_no_score(spark):
    """More labels without a document than a sample holds; the classes are told apart by made-up words."""
    kinds = (("foul", 1, 0), ("kind", 0, 1))
    docs = spark.createDataFrame([(i, f"{kinds[i % 2][0]} {kinds[i % 2][0]}ly " + prose(i, 30)) for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, *kinds[i % 2][1:]) for i in range(200)], "doc_id long, toxic int, quality int")
    others = spark.range(1000, 6000).selectExpr("id as doc_id", "cast(id % 3 = 0 as int) as toxic", "cast(id % 5 = 0 as int) as quality")
    for train, score in ((toxicity.train, toxicity.toxicity), (quality_votes.train, quality_votes.quality)):
        alone, beside = (sorted(map(tuple, score(docs, train(docs, known)).collect())) for known in (labels, labels.union(others)))
        assert alone == beside and len({row[-1] > 0.3 for row in alone}) == 2
