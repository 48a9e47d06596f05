"""Queries that run each operator on a full table in a corpus directory, using the production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ebbflow.llm import production
from ebbflow.llm.boilerplate import drop_boilerplate
from ebbflow.llm.grid_join import find_near_duplicate_vectors
from ebbflow.llm.jaccard import cluster_near_duplicates
from ebbflow.llm.language import LanguageModel
from ebbflow.llm.learning import sample_by_label
from ebbflow.llm.mixing import assign_cyclic_weights, plan_mix
from ebbflow.llm.packing import pack_best_fit, estimate_num_shards
from ebbflow.llm.production import read_table
from ebbflow.llm.quality import QualityModel
from ebbflow.llm.shingles import SimilarityConfig
from ebbflow.llm.tokens import tokenize_into_pieces
from ebbflow.llm.top_k import quantize_vectors, top_inner_products
from ebbflow.llm.toxicity import ToxicityModel
from ebbflow.llm.url_filter import apply_url_rules, create_rule_table


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out a quarter of the documents from training."""
    return _train_and_classify(
        spark, corpus_dir, ToxicityModel, "toxic", _in_fold(2, of=4)
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a fifth of the documents from training."""
    return _train_and_classify(
        spark, corpus_dir, QualityModel, "quality", _in_fold(0, of=5)
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's main language and language count, holding out a third of the documents from training."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _in_fold(1, of=3)
    prediction = LanguageModel.fit(docs.where(~held_out)).identify("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "size(found.shares) AS n_languages",
    )


def shingle_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.9 over three-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, corpus_dir, "documents"),
        SimilarityConfig(words=3, threshold=0.9),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    return apply_url_rules(
        read_table(spark, corpus_dir, "pages"),
        create_rule_table(spark, production.URL_RULES),
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th id, with vectors quantized to steps of 1/64."""
    vectors = quantize_vectors(read_table(spark, corpus_dir, "embeddings"), scale=64)
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def embedding_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster vectors connected by a cosine similarity of at least 0.9 and select one to keep per cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, corpus_dir, "embeddings"), min_cosine=0.9
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    docs = read_table(spark, corpus_dir, "documents")
    capacity = production.SEQUENCE_TOKENS
    pieces = tokenize_into_pieces(
        docs, production.get_tokenizer_path(), capacity, production.END_ID
    )
    return pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        capacity,
        estimate_num_shards(docs, capacity),
    )


def texts_without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines repeated on more than 1% of a site's pages, using ``source`` as the site."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, col("source"), count_as="lines_dropped")


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words to take from each document for a data mix the same size as the corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, production.SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold


def _train_and_classify(
    spark: SparkSession, corpus_dir: str, network: type, label: str, held_out: Column
) -> DataFrame:
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, corpus_dir, "labels").select(
        "doc_id", col(label).alias("label")
    )
    model = network.fit(sample_by_label(docs.join(labels.where(~held_out), "doc_id")))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= production.MIN_LABEL_SCORE).cast("int")
    )
