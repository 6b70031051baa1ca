"""Clustering, infilling and quality: brute force, exact round trips, reference SQL and odd rows.

All texts and vectors are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter
from importlib import resources

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm.infilling import fill_in_middle, original_text, rearranged, restored, rotate, unit_starts
from meridian.llm.quality import fit_quality, score_quality
from meridian.llm.queries import infilling_documents
from meridian.llm.zone_clusters import candidates, cluster_vectors, hilbert_index, nearest

VECTORS = "vec_id long, embedding array<float>, cluster string"


def brute_force_clusters(rows, clusters, rounds, dimensions, scale=1024, seed=3):
    kept = [(i, [int(np.floor(scale * x)) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[0], r[1]))
    centroids = [v for _, v in start[:clusters]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[v for _, v in kept if near(v)[1] == n] for n in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return Counter((i, near(v)[1], near(v)[0], hashlib.sha256(",".join(map(str, centroids[near(v)[1]])).encode()).hexdigest())
                   for i, v in kept)


@pytest.mark.parametrize("crowds", [1, 6])
def test_clusters_match_brute_force(spark, crowds):
    rng = random.Random(crowds)
    rows = []
    for i in range(900):
        middle = i % crowds
        rows.append((i, [middle * 3.0 + rng.gauss(0, 0.3 if crowds > 1 else 1.0), -middle + rng.gauss(0, 0.2), rng.gauss(0, 0.1)], "x"))
    rows += rows[:40] + [(5000, rows[0][1], "x")] * 300
    rows += [(1, None, None), (2, [1.0, 2.0], None), (3, [1.0, None, 2.0], None), (4, [1.0, float("nan"), 2.0], None),
             (5, [1.0, float("-inf"), 2.0], None), (6, [], None)]
    got = cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), 6, 4, 3).collect()
    # Floats are rounded to 32 bits in the table.
    exact = [(i, v if v is None else [None if x is None else float(np.float32(x)) for x in v], c) for i, v, c in rows]
    assert Counter((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in got) == brute_force_clusters(exact, 6, 4, 3)
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}
    for c in {r.cluster for r in got}:
        assert {r.cluster_inertia for r in got if r.cluster == c} == {sum(r.distance for r in got if r.cluster == c)}


def test_few_unknown_and_no_vectors(spark):
    rows = [(None, [1.0, 1.0], None), (7, [1.0, 1.0], None), (None, [3.0, 1.0], None)]
    got = cluster_vectors(spark.createDataFrame(rows, VECTORS), 8, 10, 2).collect()
    # The first two centroids are equal, and the first one wins ties.
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in got) == [(0, 0, 0), (0, 2, 0), (7, 0, 0)]
    empty = cluster_vectors(spark.createDataFrame([], VECTORS), 8, 10, 2)
    assert empty.count() == 0 and empty.columns[0] == "vec_id"


def test_curve_visits_every_cell_in_single_steps():
    for dims, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        place = hilbert_index(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_rule_out_only_far_centroids():
    rng = np.random.default_rng(4)
    pruned = 0
    for _ in range(200):
        centroids = rng.integers(-50, 50, (7, 3))
        points = rng.integers(-50, 50, 3) + rng.integers(0, 20, (30, 3))
        left = candidates(centroids, points.min(axis=0), points.max(axis=0))
        assert set(nearest(points, centroids)[0]) <= set(left)
        pruned += len(left) < 7
    assert pruned > 150


def test_rotation_exchanges_blocks():
    for cut in range(6):
        buffer = bytearray(b"..abcde..")
        rotate(buffer, 2, 2 + cut, 7)
        assert buffer == b".." + b"abcde"[cut:] + b"abcde"[:cut] + b".."


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_every_cut_restores_exactly(form):
    text = "Über <P <S><x M> né\n\n日本 ab".replace("<S>", "<s>").encode()
    places = [*unit_starts(text), len(text)]
    for a in places:
        for b in places:
            if a <= b:
                made = rearranged(text, a, b, form)
                p, m, s = text[:a], text[a:b], text[b:]
                assert made == (b"<P>" + p + b"<S>" + s + b"<M>" + m if form == "psm" else b"<S>" + s + b"<P>" + p + b"<M>" + m)
                assert restored(made, form) == text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_infilling_matches_sql(spark, data_root, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(data_root, folder)}/documents.parquet')")
    sql = resources.files("meridian.llm").joinpath("sql/infilling_documents.sql").read_text()
    want = con.execute(sql).fetchall()
    got = infilling_documents(spark, os.path.join(data_root, folder))
    assert got.columns == [c[0] for c in con.description]
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_infilling_of_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (None, "some words", "a"), (3, "holds <M> itself", "a"), (4, "x é " * 400_000, "a")]
    made = fill_in_middle(spark.createDataFrame(rows * 2, "doc_id long, text string, fim_text string"))
    got = made.select("doc_id", "text", "fim_form", "fim_units", "prefix_chars", original_text().alias("back")).collect()
    assert len(got) == 10 and all(r.back == (r.text or "") for r in got)
    assert {r.fim_form for r in got if r.doc_id in (1, 2, 3)} == {"plain"}
    assert {r.fim_units for r in got if r.doc_id == 4} == {1_600_000}
    assert fill_in_middle(made.limit(0)).count() == 0


def labelled(n, seed):
    """Sentences, and junk of shouts, marks or repeated words, of words unlike in every text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeiourstlnmd", k=rng.randint(2, 9)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(20, 80))]
        junk = rng.random() < 0.3
        if junk:
            kind = rng.randrange(3)
            words = [[w.upper() + "!!" for w in words], [w + "$$$" for w in words], [w for w in words[:9] for _ in range(7)]][kind]
        rows.append((i, " ".join(words).capitalize() if not junk else " ".join(words), 0 if junk else 1))
    return rows


def test_quality_of_held_out_texts(spark):
    rows = labelled(900, 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (5, None)], "doc_id long, quality int")
    weights = fit_quality(docs, labels.where("doc_id % 3 > 0"))
    truth = {i: q for i, _, q in rows}
    held = [r for r in score_quality(docs, weights).collect() if r.doc_id % 3 == 0]
    assert np.mean([(r.quality_score >= 0.5) == truth[r.doc_id] for r in held]) > 0.97
    assert (fit_quality(docs.repartition(7), labels.where("doc_id % 3 > 0")) == weights).all()


def test_quality_of_odd_rows(spark):
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (3, "word " * 300_000), (3, "word " * 300_000)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    scores = [r.quality_score for r in score_quality(odd, fit_quality(odd, none)).collect()]
    assert scores == [0.5] * 5
    one = spark.createDataFrame([(2, 1), (3, 1), (3, 0)], "doc_id long, quality int")
    scored = score_quality(odd, fit_quality(odd, one))
    assert all(0 <= r.quality_score <= 1 for r in scored.collect())
    assert score_quality(odd.limit(0), fit_quality(odd, one)).select(F.count("*")).first()[0] == 0
