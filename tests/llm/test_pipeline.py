"""Tests that each pipeline stage removes the defects injected for it and leaves clean documents unchanged."""

from __future__ import annotations

from random import Random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from alarmweave.llm.queries import PACKING_TOKENIZER
from alarmweave.llm.tables import get_tokenizer_path
from alarmweave.scratch import materialize
from tests.llm.corpus import documents, generate_edge_case_texts, generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, lost_shuffles):
    rng = Random(16)
    footer = generate_text(rng, 10)
    passage = generate_text(rng, 55)
    clean = [generate_text(rng, 1500) for _ in range(9)]
    texts = {i: f"{clean[i]}\n{footer}" for i in range(5)}
    texts |= {
        5: clean[5],
        6: clean[5],
        7: f"{clean[5]} more",
        8: f"{clean[6]}<{passage}>",
        9: f"({passage}){clean[7]}",
    }
    texts |= {10: clean[8], 11: "404 !!!"}
    rows = [*texts.items(), *generate_edge_case_texts(rng)]
    docs = materialize(
        documents(
            spark,
            [(*row, "xx", None, len(row[1] or "")) for row in rows],
            DOCUMENTS_SCHEMA,
        )
    )

    expected_changes = [
        {11: None},
        {i: clean[i] for i in range(4)},
        {6: None, 7: None},
        {8: f"{clean[6]}<>", 9: f"(){clean[7]}"},
    ]
    for (_, stage), changes in zip(
        corpus_pipeline.STAGES[:-1], expected_changes, strict=True
    ):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, ""))
        texts = {
            doc_id: text
            for doc_id, text in (texts | changes).items()
            if text is not None
        }
        output_rows = docs.collect()
        assert docs.dtypes == input_dtypes
        assert {
            row.doc_id: row.text for row in output_rows if row.doc_id in range(12)
        } == texts
        assert all(row.n_chars == len(row.text) for row in output_rows)

    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, "").orderBy("piece").collect()
    for doc_id, text in texts.items():
        *ids, eos_id = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id), "<u4"
        )
        assert (tokenizer.decode(ids), eos_id) == (text, 2)


def test_empty_corpus_returns_no_chunks(spark, folder_with):
    chunks = corpus_pipeline.run(
        spark, folder_with(documents=documents(spark, [], DOCUMENTS_SCHEMA))
    )
    assert chunks.isEmpty() and "sequence_id" in chunks.columns
