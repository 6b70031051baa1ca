"""Jobs over a folder of tables, one for each operator of this package.

Each takes the session and a folder with the Parquet tables ``documents``,
``labels``, ``pages``, ``embeddings`` and ``benchmark`` and returns one row per
input row or match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.html_text import extract_main_text
from meridian.llm.infilling import fill_in_middle, original_text
from meridian.llm.language_id import fit_languages, predict_language
from meridian.llm.neighbour_graph import nearest_vectors
from meridian.llm.pseudonyms import replace_personal_data
from meridian.llm.quality import fit_quality, score_quality
from meridian.llm.shingle_join import near_copy_groups
from meridian.llm.source_mixing import mix_sources
from meridian.llm.template_match import match_templates
from meridian.llm.toxicity import fit_toxicity, score_toxicity
from meridian.llm.zone_clusters import cluster_vectors

#: Default key of the pseudonyms; a production run passes its own secret.
PSEUDONYM_KEY = "meridian"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(column: str = "doc_id") -> Column:
    """One of five folds by the id's checksum; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 5, F.lit(0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels").where(fold() != 0))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold() == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_passages")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside fold 0."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.where(fold() != 0))
    named = predict_language(docs.select("doc_id", "text"), model)
    return named.select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = table(spark, folder, "embeddings")
    return nearest_vectors(rows, rows.where("vec_id % 50 = 0"), 5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1 and 2 in turn, for the sources in code-point order with null last."""
    # One row for each source.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (place % 3 + 1).cast("int")).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, source_weights(docs), share=1.5, most_copies=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return match_templates(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("row_key")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least three quarters of their five-word shingles."""
    return near_copy_groups(table(spark, folder, "documents"), 5, 0.75).select("doc_id", "n_shingles", "component_id")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms for personal data."""
    return replace_personal_data(table(spark, folder, "documents"), PSEUDONYM_KEY)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster around eight centroids, after ten rounds."""
    return cluster_vectors(table(spark, folder, "embeddings"), clusters=8, rounds=10)


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle form and of the text restored from it."""
    made = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    return made.select("doc_id", F.col("fim_units").alias("n"), F.col("fim_form").alias("form"), "prefix_chars",
                       "middle_chars", F.sha2(F.col("fim_text").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(original_text().cast("binary"), 256).alias("restored_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside fold 0."""
    docs = table(spark, folder, "documents")
    weights = fit_quality(docs, table(spark, folder, "labels").where(fold() != 0))
    scored = score_quality(docs.select("doc_id", "text"), weights)
    return scored.select("doc_id", (fold() == 0).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
