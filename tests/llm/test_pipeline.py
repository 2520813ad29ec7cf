from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from gridlake.storage.literals import create_local_dataframe
from tests.compare import values
from tests.llm.corpora import (
    INSULTS,
    make_documents,
    apply_random_edits,
    junk,
    generate_text,
)


@pytest.fixture
def write_tables(spark, tmp_path):
    def write(rows, labels):
        docs = make_documents(spark, rows).withColumn(
            "n_chars", length("text").cast("bigint")
        )
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        labels_df = create_local_dataframe(spark, labels, "doc_id bigint, toxic int")
        labels_df.write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_removes_only_its_target_content(spark, write_tables, monkeypatch):
    rng = Random(13)
    passage = generate_text(rng, 63)
    unique_text = generate_text(rng, 90)
    clean = {doc_id: generate_text(rng, 100) for doc_id in range(200)}
    clean.update(
        {None: generate_text(rng, 20_000), 200: f"{generate_text(rng, 90)} {passage}"}
    )
    overlapping = {201: f"{passage} {unique_text}"}
    duplicates = {300: clean[0], 301: apply_random_edits(rng, clean[1], 1)}
    toxic = {
        doc_id: apply_random_edits(rng, generate_text(rng, 100), 3, INSULTS)
        for doc_id in range(400, 450)
    }
    low_quality = {doc_id: junk(rng, 100) for doc_id in range(500, 540)} | {
        540: None,
        541: "",
    }
    rows = [
        *(clean | overlapping | duplicates | toxic | low_quality).items(),
        (2, clean[2]),
    ]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id, _ in rows[::2]] + [
        (1, None),
        (400, 1),
    ]
    stage_inputs = []

    def spy_on(stage):
        def capture_input_and_run(spark, docs, folder):
            stage_inputs.append(docs)
            return stage(spark, docs, folder)

        return capture_input_and_run

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces_df = corpus_pipeline.run(spark, write_tables(rows, labels))

    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    texts = [dict(values(docs, "doc_id", "text")) for docs in stage_inputs]
    assert texts[1] == clean | overlapping | duplicates | toxic
    assert texts[2] == clean | overlapping | duplicates
    assert texts[3] == clean | overlapping and stage_inputs[3].count() == len(texts[3])
    assert texts[4] == clean | {201: unique_text}
    assert (
        stage_inputs[4].filter("n_chars != length(text) OR removed != 'mine'").isEmpty()
    )
    assert {doc_id for (doc_id,) in values(pieces_df, "doc_id")} == set(texts[4])


def test_empty_tables_pass_through_every_stage(spark, write_tables):
    pieces_df = corpus_pipeline.run(spark, write_tables([], []))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
