"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All but the
last preserve the input columns, including any extra columns, regardless of their names.
Every stage processes the full text without truncation, and returns empty output for empty input.

``python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR`` writes the sequences, and resumes if it is run again.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from ebbflow.llm import production
from ebbflow.llm.boilerplate import drop_boilerplate
from ebbflow.llm.jaccard import drop_near_duplicates
from ebbflow.llm.language import LanguageModel
from ebbflow.llm.mixing import assign_cyclic_weights, mix
from ebbflow.llm.packing import assemble_sequences, pack_documents
from ebbflow.llm.shingles import SimilarityConfig
from ebbflow.llm.storage import load_or_compute
from ebbflow.session import build_session
from ebbflow.sources.folders import ScratchSpace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages.

    Documents whose text is null or contains no letters are dropped. Detection uses only the text, so a
    document with a null ``lang`` can pass. If no document has a ``lang``, all texts containing a letter are kept.
    """
    production.configure_arrow_batches(spark)
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return docs.where(model.identify("text")["score"] >= production.MIN_LANGUAGE_SCORE)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source, drop documents left blank, and recompute ``n_chars``."""
    stripped = drop_boilerplate(docs, col("source"))
    return stripped.where(col("text").rlike(r"\S")).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id per group of exact or near duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their id; blank texts are dropped."""
    return mix(docs, assign_cyclic_weights(docs, production.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, treating null text as empty, and return its chunks with their ids and sequence positions."""
    production.configure_arrow_batches(spark)
    return pack_documents(
        docs,
        production.get_tokenizer_path(),
        production.SEQUENCE_TOKENS,
        production.END_ID,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each result stays in shared scratch storage until the next is materialized."""
    docs = production.read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchSpace(spark)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs


def build(spark: SparkSession, corpus_dir: str, output_dir: str) -> DataFrame:
    """Checkpoint each stage under its name in ``output_dir``, then write and return the assembled ``sequences``.

    A rerun resumes after the last completed stage and does not need any earlier checkpoints.
    An output directory is therefore only valid for one version of one corpus.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return production.read_table(spark, corpus_dir, "documents")
        *upstream, (name, stage) = stages
        return load_or_compute(
            spark,
            f"{output_dir}/{name}",
            lambda: stage(spark, run_stages(upstream), corpus_dir),
        )

    return load_or_compute(
        spark, f"{output_dir}/sequences", lambda: assemble_sequences(run_stages(STAGES))
    )


def main() -> None:
    """Run :func:`build` from the command line, and show the sequence and token counts."""
    parser = ArgumentParser(description="Turn a corpus into packed training sequences.")
    parser.add_argument("corpus_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir",
        help="a new folder, or that of an interrupted run on the same corpus",
    )
    args = parser.parse_args()
    sequences = build(build_session(), args.corpus_dir, args.output_dir)
    sequences.agg(count("*").alias("sequences"), F.sum("length").alias("tokens")).show()


if __name__ == "__main__":
    main()
