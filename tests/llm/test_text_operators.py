"""Operators on texts: held-out accuracy, brute force and odd rows. All texts are made up for the tests."""

import itertools
import math
import random
import re
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meridian.llm.language_id import DEPTH, SYMBOLS, code_lengths, fit_languages, predict_language
from meridian.llm.pseudonyms import _date, permuted, replace_personal_data
from meridian.llm.queries import source_weights
from meridian.llm import shingle_join
from meridian.llm.shingle_join import near_copy_groups
from meridian.llm.source_mixing import mix_sources
from meridian.llm.template_match import WINDOW, match_templates, templates
from meridian.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from meridian.llm.words import word_hashes

SCHEMA = "doc_id long, text string, source string"


def made_up(n, words, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(1, None, "a"), (2, "", None), (None, "some words here", "a"),
                                  (3, "x " * 30_000, "b"), (3, "x " * 30_000, "b"), (4, "12 34 !!", "b")], SCHEMA)


def test_words_split_at_ascii_white_space_only():
    texts = ["Ab\tcd ef\x0bGH", None, "", "a" * 3_000_000 + " ab cd", "word " * 500_000]
    got = list(word_hashes(texts))
    assert [len(h) for h in got] == [3, 0, 0, 3, 500_000]
    assert got[0][0] == got[3][1] and len(set(got[4].tolist())) == 1


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows, texts = [], made_up(25, words, 1)
    for text in texts:
        for _ in range(rng.randint(1, 6)):
            copy = text.split()
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy).upper() if rng.random() < 0.3 else "  ".join(copy)))
    rows += [(900, "one two"), (901, "ONE\ntwo"), (902, None), (903, ""), (904, "")]
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("best", [True, False])
def test_short_and_long_lists_name_the_same_pairs(monkeypatch, best):
    """Made-up sets of 30 to 2,000 shingles; bitmaps have several widths."""
    rng = np.random.default_rng(5)
    rows = []
    for star in range(25):
        whole = rng.integers(0, 2**63, int(rng.integers(30, 2_000)), dtype=np.uint64)
        for copy in range(4):
            held = np.unique(whole[rng.random(len(whole)) < 0.93])
            for token in rng.choice(40, 6, replace=False):
                rows.append((int(token), 10 * star + copy, star * 2 + copy // 3, len(held),
                             int(rng.integers(0, len(held) // 4)), shingle_join._bitmap(held)))
    lists = pd.DataFrame(rows, columns=["token", "class", "star", "n", "pos", "bits"]).sort_values(["token", "n", "class"])
    halves = [lists.iloc[:250], lists.iloc[250:]]
    told = []
    for longest in (1, 48):
        monkeypatch.setattr(shingle_join, "SHORT_LIST", longest)
        pairs = pd.concat(shingle_join._meetings(0.75, best)(iter(halves)))
        told.append(sorted(map(tuple, pairs[["a", "b", "na", "nb", "pa", "pb"]].to_numpy().tolist())))
    assert told[0] == told[1] and told[0]


def test_maximal_segments():
    assert maximal_segments([(0, 4.0), (10, 3.0), (500, 5.0)], 0.05) == [
        (pytest.approx(6.55), 0, 11), (pytest.approx(5.0), 500, 501)]


def brute_force_segments(scores):
    """The best segment, then those left and right of it, as long as they score above 0."""
    sums = list(itertools.accumulate(scores, initial=0))
    best = max(((sums[b] - sums[a], -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    return (brute_force_segments(scores[:a]) + [(best[0], a, b)]
            + [(s, i + b, j + b) for s, i, j in brute_force_segments(scores[b:])])


def test_segments_match_brute_force():
    rng = random.Random(8)
    for _ in range(300):
        # Odd multiples of a small step, so that no two segments score alike.
        scores = [rng.choice([-1, -1, 1, 2]) * rng.randint(1, 10 ** 6) for _ in range(rng.randint(0, 14))]
        assert maximal_segments(list(enumerate(scores)), 0.0) == brute_force_segments(scores)


def test_segments_of_many_hits_take_linear_time():
    hits = [(3 * i, 1.0 + i % 7) for i in range(200_000)]
    started = time.process_time()
    assert len(maximal_segments(hits, 10.0)) == 200_000
    assert time.process_time() - started < 5


def test_toxicity_on_held_out_texts(spark):
    plain = [f"plain{i}" for i in range(200)]
    texts = made_up(400, plain, 2)
    rows = [(i, t + " vile rotten fool" if i % 4 == 0 else t, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).where("doc_id >= 300").collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in scored)


def test_code_lengths_are_those_of_a_distribution():
    rng = np.random.default_rng(1)
    shape = (SYMBOLS,) * (DEPTH + 1)
    bits = code_lengths(rng.integers(0, 3, shape) * (rng.random(shape) < 0.02))
    assert np.abs(np.exp2(-bits).sum(axis=-1) - 1).max() < 1e-9


def test_language_of_held_out_texts(spark):
    one, two = ["kala", "mato", "lipo", "sana"], ["strj", "brwk", "ngth", "zvuk"]
    rows = [("x", t) for t in made_up(60, one, 1)] + [("y", t) for t in made_up(60, two, 2)]
    model = fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    asked = spark.createDataFrame([("mato sana kala",), ("zvuk brwk",), ("123 !",), (None,)], "text string")
    assert [r.lang_pred for r in predict_language(asked, model).collect()] == ["x", "y", "und", "und"]


def test_templates_find_changed_values_if_consistent(spark):
    item = "if a farmer called Ann has 12 apples and gives Ann half of 12 apples away how many kg are left for the pigs"
    docs = spark.createDataFrame([
        (1, "intro text. " + item, None), (2, item.replace("Ann", "Bob").replace("12", "37"), None),
        (3, item.replace("Ann", "Bob", 1).replace("12", "9", 1), None), (4, "the farmer has apples", None)], SCHEMA)
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = {r.doc_id: r.exact for r in match_templates(docs, items).collect()}
    assert got == {1: True, 2: False}


def test_templates_find_items_with_words_put_in_and_short_items(spark):
    words = [f"{a}{b}" for a in "bdfgklm" for b in ("ana", "elo", "iru", "osk", "upe", "yth")][:40]
    docs = spark.createDataFrame([
        (1, " ".join(words[:20] + ["extra"] + words[20:]), None), (2, " ".join(words[:8] + words[30:]), None),
        (3, "so what is 23 times 7 then", None),
        (4, "we hear that Eva Maria Lund pays 9 euros for the tea", None)], SCHEMA)
    items = spark.createDataFrame([(7, " ".join(words)), (8, "What is 17 times 24?"), (9, "so that Ann pays 5 euros for the tea")],
                                  "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in match_templates(docs, items).collect()} == {(1, 7), (3, 8), (4, 9)}


def test_templates_find_names_that_open_sentences_and_one_changed_value(spark):
    item = "Tom has 12 apples and gives 5 to Anna. Tom then buys 7 more. How many apples does Tom have now?"
    long = " ".join(f"the {w} has {n} of them and keeps it" for w, n in zip(
        ("dog", "cat", "cow", "hen", "pig", "fox"), (31, 31, 4, 5, 6, 7)))
    docs = spark.createDataFrame([(1, item.replace("Tom", "Ben"), None), (2, long.replace("31", "30", 1), None),
                                  (3, item.lower(), None)], SCHEMA)
    items = spark.createDataFrame([(7, item), (8, long)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.exact for r in match_templates(docs, items).collect()}
    assert got == {(1, 7): False, (2, 8): False, (3, 7): True}


def test_templates_shared_by_items_need_the_whole_item(spark):
    opening = "which of the following is the correct answer to the question about"
    topics = ["rivers", "planets", "kings", "metals", "birds"]
    parts = ["one red fox ran over the old bridge at noon", "two sad cats sat under the new table all night"]
    docs = spark.createDataFrame([(1, f"{opening} something else entirely", None), (2, f"so {opening} metals", None),
                                  (3, f"{parts[0]} {parts[1]}", None), (4, parts[0], None)], SCHEMA)
    items = spark.createDataFrame([(i, f"{opening} {t}") for i, t in enumerate(topics)] + [
        (10, parts[0]), (11, parts[1]), (12, " ".join(parts)), (13, f"{parts[0]} {parts[1]}"), (14, f"{opening} {topics[3]}")],
        "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in match_templates(docs, items).collect()}
    assert got == {(2, 3), (2, 14), (3, 10), (3, 11), (3, 12), (3, 13), (4, 10)}


def test_pieces_of_long_templates_hold_every_run_once():
    rng = random.Random(3)
    text = " ".join(rng.choice(["Ann", "Bob Lee", "12 kg", "goes", "home. The", "Anna Maria", "now"]) for _ in range(3000))
    whole = next(templates(text, math.inf))
    pieces = list(templates(text, 100))
    runs_of = lambda piece: [tuple(zip(*(x[i:i + WINDOW] for x in piece))) for i in range(len(piece[0]) - WINDOW + 1)]
    assert len(pieces) > 20 and [r for p in pieces for r in runs_of(p)] == runs_of(whole)


def test_pseudonyms_keep_formats_and_links(spark):
    texts = ["card 4495114827612972 twice 4495114827612972", "card 4495114827612973", "on 2024-02-29", "at 10.1.2.3 now",
             "+1 (274) 555-9629", "mail ann.b@mail.example.com", "version 2.0 of 2024", None, ""]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    first, second = got[0].text.split()[1], got[0].text.split()[3]
    assert first == second != "4495114827612972" and len(first) == 16
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(first))) % 10 == 0
    assert [got[i].n_replaced for i in range(9)] == [2, 0, 1, 1, 1, 1, 0, 0, 0]
    assert [got[i].text for i in (1, 6, 7, 8)] == [texts[i] for i in (1, 6, 7, 8)]


def test_pseudonyms_of_dates_in_usual_formats_and_of_accounts_before_words(spark):
    shapes = {"14.03.1985": r"\d\d\.\d\d\.\d{4}", "03/14/1985": r"[01]\d/\d\d/\d{4}", "14/03/1985": r"(1[3-9]|[23]\d)/[01]\d/\d{4}",
              "1.3.1985": r"\d+\.\d+\.\d{4}", "14 March 1985": r"\d+ [A-Z][a-z]+ \d{4}", "Mar 14, 1985": r"[A-Z][a-z]{2} \d+, \d{4}",
              "1985/03/14": r"\d{4}/\d\d/\d\d",
              "ES91 2100 0418 4502 0005 1332": r"ES\d\d( \d{4}){5}"}
    docs = spark.createDataFrame([(i, f"born {v} BIC", None) for i, v in enumerate(shapes)], SCHEMA)
    got = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    for i, (value, shape) in enumerate(shapes.items()):
        assert re.fullmatch(f"born {shape} BIC", got[i].text) and value not in got[i].text and got[i].n_replaced == 1, got[i]


def test_one_value_in_several_notations_keeps_one_pseudonym(spark):
    """Made-up card, account and phone numbers."""
    values = [["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
              ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
              ["+442079460958", "+44 20 7946 0958", "+44-20-7946-0958"]]
    rows = [(g, v) for g, same in enumerate(values) for v in same]
    got = replace_personal_data(spark.createDataFrame(rows, "g int, text string").withColumn("old", F.col("text")), "key").collect()
    plain = lambda text: re.sub("[^0-9A-Z]", "", text)
    for r in got:
        assert plain(r.text) != plain(r.old) and re.sub("[0-9A-Z]", "", r.text) == re.sub("[0-9A-Z]", "", r.old)
    assert [len({plain(r.text) for r in got if r.g == g}) for g in range(3)] == [1, 1, 1]
    assert all(r.text.startswith("+44") for r in got if r.g == 2)


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(1000).select(permuted(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("p"))
    assert numbers.distinct().count() == 1000
    day = F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).cast("string")
    assert spark.range(72_900).select(_date(day, "k").alias("p")).distinct().count() == 72_900


def test_mix_follows_weights_and_repeats(spark):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 3}") for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, source_weights(docs), share=1.5)
    sums = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("t"))
    assert all(abs(r.taken - r.t) <= 10 for r in sums.collect())
    assert mixed.agg(F.max("copies")).first()[0] == 2
    again = mix_sources(docs.repartition(5), source_weights(docs), share=1.5)
    assert mixed.select("doc_id", "copies").exceptAll(again.select("doc_id", "copies")).isEmpty()
