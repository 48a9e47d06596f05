"""Tests for the full-table queries and the pipeline on sample data, edge cases and empty tables."""

from __future__ import annotations

import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ebbflow.catalog import get_module_queries
from ebbflow.definitions import render_definition, find_definition_files
from ebbflow.llm import queries
from ebbflow.llm.production import read_table, get_tokenizer_path
from tests.comparing import assert_matches_sql, executed_plans, to_multiset
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    prose,
    with_clashing_columns,
    write_corpus,
)

QUERIES = get_module_queries(queries)

PIECE_SCHEMA = "doc_id:bigint,piece:int,start:bigint,length:bigint"
COLUMNS = {
    "toxicity_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "quality_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "document_languages": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,n_languages:int",
    "shingle_classes": "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    "url_verdicts": "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    "nearest_vectors": "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    "embedding_classes": "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    "packed_pieces": f"{PIECE_SCHEMA},ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    "texts_without_boilerplate": "doc_id:bigint,source:string,text:string,lines_dropped:int",
    "source_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,source:string,copies:int",
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_schema_for_empty_input(spark, tmp_path, name):
    result = QUERIES[name](spark, write_corpus(tmp_path))
    assert result.schema.simpleString() == f"struct<{COLUMNS[name]}>"
    assert result.collect() == []


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in find_definition_files()]
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, medium_dir), render_definition(name), medium_dir
        )
        > 0
    )


@pytest.mark.parametrize(
    "name", ["texts_without_boilerplate", "source_mix", "url_verdicts"]
)
def test_query_plan_has_no_python_operators_or_cross_joins(spark, small_dir, name):
    with executed_plans(spark) as plans:
        QUERIES[name](spark, small_dir).write.format("noop").mode("overwrite").save()
    forbidden_nodes = (
        "Python",
        "Pandas",
        "Arrow",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    )
    assert plans and [node for node in forbidden_nodes if node in "".join(plans)] == []


@pytest.mark.parametrize(
    ("name", "label", "folds", "fold"),
    [("toxicity", "toxic", 4, 2), ("quality", "quality", 5, 0)],
)
def test_classifier_beats_majority_baseline_on_held_out_documents(
    spark, medium_dir, name, label, folds, fold
):
    true_labels = dict(
        read_table(spark, medium_dir, "labels").select("doc_id", label).collect()
    )
    rows = QUERIES[f"{name}_scores"](spark, medium_dir).collect()
    assert len(rows) == read_table(spark, medium_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    eval_pairs = [
        (row.predicted, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    minority_count = min(Counter(actual for _, actual in eval_pairs).values())
    assert (
        sum(predicted != actual for predicted, actual in eval_pairs)
        <= minority_count / 2
    )


def test_held_out_labels_do_not_leak_into_results(spark, tmp_path_factory):
    def run_model_queries(lang: str, held_out_label: int) -> list:
        def select_label(id_: int, folds: int, fold: int, train_value, held_out_value):
            return (
                held_out_value
                if zlib.crc32(str(id_).encode()) % folds == fold
                else train_value
            )

        docs = [
            {
                "doc_id": id_,
                "text": prose(Random(id_), 9),
                "lang": select_label(id_, 3, 1, "north", lang),
            }
            for id_ in range(30)
        ]
        labels = [
            {
                "doc_id": id_,
                "toxic": select_label(id_, 4, 2, id_ % 2, held_out_label),
                "quality": select_label(id_, 5, 0, id_ % 2, held_out_label),
            }
            for id_ in range(30)
        ]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp(lang), documents=docs, labels=labels
        )
        model_queries = (
            queries.toxicity_scores,
            queries.quality_scores,
            queries.document_languages,
        )
        return [to_multiset(query(spark, corpus_dir)) for query in model_queries]

    assert run_model_queries("east", 0) == run_model_queries("south", 1)


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    true_labels = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = queries.document_languages(spark, medium_dir).where("held_out").collect()
    assert np.mean([row.lang_pred == true_labels[row.doc_id] for row in rows]) > 0.98


def test_piece_checksums_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = {}
    for id_, text in (
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected |= {
            (id_, start, zlib.crc32(ids[start : start + 4096])): 1
            for start in range(0, len(ids), 4096)
        }
    assert (
        to_multiset(
            queries.packed_pieces(spark, small_dir).select(
                "doc_id", "start", "ids_crc32"
            )
        )
        == expected
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    random = Random(1)
    bodies = {
        id_: prose(random, 20_000 if id_ == 5 else 150, ("north", "south")[id_ % 2])
        for id_ in range(60)
    }
    rows = [
        (id_, f"ska vik\n{body}", ("north", "south")[id_ % 2], "abc"[id_ % 3])
        for id_, body in bodies.items()
    ]
    unknown_lang_rows = [
        (100, None, "north", "a"),
        (101, "", None, None),
        (102, "404", "north", "a"),
        (103, "ποτέ", None, "a"),
    ]
    duplicates = [
        (104, bodies[0], "north", "b"),
        (105, f"{bodies[1]} la", None, None),
        rows[2],
    ]
    rows += [
        *unknown_lang_rows,
        *duplicates,
        (106, "ska vik", "north", "a"),
        (None, prose(random, 50), None, "a"),
    ]
    columns = ("doc_id", "text", "lang", "source")
    corpus_dir = write_corpus(
        tmp_path, documents=[dict(zip(columns, row)) for row in rows]
    )

    docs = with_clashing_columns(read_table(spark, corpus_dir, "documents"))
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        input_dtypes = docs.dtypes
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_dtypes or len(stage_outputs) == 4
        stage_outputs.append(docs.collect())
    filtered, cleaned, deduplicated, mixed, pieces = stage_outputs

    assert Counter(row.doc_id for row in filtered) == Counter(
        row[0] for row in rows if row not in unknown_lang_rows
    )
    assert {row.doc_id for row in cleaned} == {*bodies, 104, 105, None}
    assert Counter(row.doc_id for row in deduplicated) == Counter([*bodies, None])
    assert all(
        row.text == bodies.get(row.doc_id, row.text) and row.n_chars == len(row.text)
        for row in mixed
    )
    assert all(row[name] == f"own {name}" for row in mixed for name in CLASHING_COLUMNS)
    doc_counts = Counter(row.doc_id for row in mixed)
    assert {doc_counts[id_] for id_ in range(0, 60, 3)} == {3} and {
        doc_counts[id_] for id_ in range(2, 60, 3)
    } == {0, 1}
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == doc_counts
    assert Counter(corpus_pipeline.run(spark, corpus_dir).collect()) == Counter(pieces)


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [1, 1, 2, None]),
        ("line_dedup", [1, 1, 2, None]),
        ("jaccard_join", [1, 3, 4, None]),
        ("source_mixing", [1, 1, 2, None]),
        ("best_fit_packing", [1, 1, 2, 3, 4, None]),
    ],
)
def test_stage_handles_edge_cases_without_upstream_cleaning(spark, tmp_path, name, ids):
    duplicate = {"doc_id": 1, "text": "ska vik", "lang": "north"}
    rows = [
        duplicate,
        duplicate,
        {"doc_id": 2, "text": "Ska vik"},
        {"doc_id": 3},
        {"doc_id": 4, "text": ""},
    ]
    corpus_dir = write_corpus(tmp_path, documents=[*rows, {"text": "vik ska vik"}])
    docs = with_clashing_columns(read_table(spark, corpus_dir, "documents"))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    assert Counter(row.doc_id for row in result.collect()) == Counter(ids)


def test_interrupted_build_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    rows = [
        {"doc_id": id_, "text": prose(Random(id_), 400), "lang": "north", "source": "a"}
        for id_ in range(12)
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows)
    output_dir = str(tmp_path / "output")

    def build_with_failing_stages(*stage_names: str):
        def interrupt(*_):
            raise InterruptedError

        with monkeypatch.context() as patch:
            stages = [
                (name, interrupt if name in stage_names else stage)
                for name, stage in corpus_pipeline.STAGES
            ]
            patch.setattr(corpus_pipeline, "STAGES", stages)
            return corpus_pipeline.build(spark, corpus_dir, output_dir)

    with pytest.raises(InterruptedError):
        build_with_failing_stages("jaccard_join")
    sequences = build_with_failing_stages("language_id", "line_dedup").collect()
    assert sorted(
        piece.doc_id for sequence in sequences for piece in sequence.pieces
    ) == list(range(12))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
