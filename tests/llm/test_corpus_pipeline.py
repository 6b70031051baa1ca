"""Each stage of the corpus pipeline keeps what it should, with all columns. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from meridian.llm.storage import stored

CARD = "4495114827612972"
CLASHING = {"copies": "c", "row_key": "r", "size": "s", "toxicity": "t", "_row": "u", "class": "v", "a.b": "w", "_others": "x"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(6)
    words = [f"{a}{b}{c}" for a in "bdfgklm" for b in ("an", "el", "ir", "os") for c in ("ta", "no", "ke", "li")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    item = text(30)
    copy = text(60)
    rows = [(i, text(40) + (" vile rotten fool" * 2 if i % 4 == 0 else ""), f"s{i % 3}") for i in range(200)]
    rows += [(300, copy, "s0"), (301, copy.upper(), "s1"), (302, copy + " end", "s0"), (302, copy + " end", "s0")]
    rows += [(400, f"{text(20)} {item} {text(20)}", "s2"), (500, f"card {CARD} of {text(20)}", "s1"), (600, None, None), (601, "", "s1")]
    base = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.select("*", *[F.lit(v).alias(k) for k, v in CLASHING.items()]).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_stages_one_after_the_other(spark, folder):
    docs = pipeline.table(spark, folder, "documents")
    columns, seen = docs.columns, {}
    for name, stage in pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name)
        seen[name] = docs.collect()
        assert docs.columns == ([*[c for c in columns if c != "copies"], "copies"] if name == "mixing" else columns)
        assert all(r[c] == v for r in seen[name] for c, v in CLASHING.items() if name != "mixing" or c != "copies")

    ids = {name: sorted(r.doc_id for r in rows) for name, rows in seen.items()}
    ordinary = [i for i in range(200) if i % 4]
    assert ids["toxicity"] == ordinary + [300, 301, 302, 302, 400, 500, 600, 601]
    copy = set(ids["near_copies"]) & {300, 301, 302}
    assert len(copy) == 1 and ids["near_copies"] == ordinary + [*copy, 400, 500, 600, 601]
    assert ids["benchmark"] == ids["personal_data"] == [i for i in ids["near_copies"] if i != 400]
    before, after = ({r.doc_id: r.text for r in seen[name]} for name in ("benchmark", "personal_data"))
    assert [i for i in before if before[i] != after[i]] == [500] and CARD not in after[500]
    assert {r.copies for r in seen["mixing"]} <= {1, 2} and len(set(ids["mixing"])) > 60 and not set(ids["mixing"]) & {600, 601}


def test_own_keys_give_own_pseudonyms(spark, folder):
    docs = pipeline.table(spark, folder, "documents").where("doc_id = 500")
    texts = {pipeline.hide_personal_data(spark, docs, folder, **key).first().text for key in ({}, {"key": "one"}, {"key": "two"})}
    assert len(texts) == 3
