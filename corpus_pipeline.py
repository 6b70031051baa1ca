"""Turn raw documents into a training corpus, stage by stage.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet``.
Each stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.pseudonyms import replace_personal_data
from meridian.llm.queries import PSEUDONYM_KEY, source_weights, table
from meridian.llm.shingle_join import near_copy_groups
from meridian.llm.source_mixing import mix_sources
from meridian.llm.storage import stored
from meridian.llm.template_match import match_templates
from meridian.llm.toxicity import fit_toxicity, score_toxicity

Stage = Callable[..., DataFrame]


def carrying_columns(stage: Stage) -> Stage:
    """Let ``stage`` work on ``doc_id``, ``text`` and ``source`` only, and give back all columns of ``docs``.

    The other columns travel packed, so their names can't clash with those
    that the operators add. Columns that the stage itself adds follow them.
    """
    @wraps(stage)
    def carried(spark: SparkSession, docs: DataFrame, folder: str, **options) -> DataFrame:
        used = ["doc_id", "text", "source"]
        others = [c for c in docs.columns if c not in used]
        packed = F.struct(F.lit(0).alias("_"), *[docs[f"`{c}`"] for c in others]).alias("_others")
        done = stage(spark, docs.select(*used, packed), folder, **options)
        added = [c for c in done.columns if c not in [*used, "_others"]]
        return done.select(*[F.col(c) if c in used else F.col("_others")[c].alias(c) for c in docs.columns if c not in added],
                           *added)
    return carried


@carrying_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are more likely ordinary than toxic."""
    model = fit_toxicity(docs, table(spark, folder, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


@carrying_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies; repeated rows count as copies too."""
    groups = near_copy_groups(docs)
    kept = groups.where("row_key = component_row").select("row_key").distinct()
    keyed = docs.withColumn("_row", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    return (keyed.join(kept, keyed["_row"] == kept["row_key"]).dropDuplicates(["_row"]).select(docs.columns))


@carrying_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    found = match_templates(docs, table(spark, folder, "benchmark")).select("row_key").distinct()
    keyed = docs.withColumn("_row", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    return keyed.join(found, keyed["_row"] == found["row_key"], "left_anti").select(docs.columns)


@carrying_columns
def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str, key: str = PSEUDONYM_KEY) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return replace_personal_data(docs, key).select(docs.columns)


@carrying_columns
def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources by weight to as many words as there are.

    ``copies`` says how often to repeat a document, in place of an own column of that name.
    """
    return mix_sources(docs, source_weights(docs)).where("copies > 0").select(*docs.columns, "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_each_group),
    ("benchmark", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str, key: str = PSEUDONYM_KEY) -> DataFrame:
    """The finished corpus: the columns of ``documents`` and ``copies``.

    Whoever knows ``key`` can undo the pseudonyms, so a production run passes its own secret.
    """
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored((partial(stage, key=key) if name == "personal_data" else stage)(spark, docs, folder), name)
    return docs
