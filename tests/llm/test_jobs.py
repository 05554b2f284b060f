"""Each job over stored tables gives one row per document or page, with its columns."""

import os

import pytest

from logmill.llm.main_text import page_texts
from logmill.llm.mixing import document_mix
from logmill.llm.quality import document_quality
from logmill.llm.scoring import document_scores
from logmill.llm.toxicity import document_toxicity

COLUMNS = {
    document_scores: ("documents", "doc_id held_out n_tokens n_known train_tokens base_score score"),
    document_mix: ("documents", "doc_id size source_size target taken"),
    document_quality: ("documents", "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"),
    document_toxicity: ("documents", "doc_id held_out score predicted"),
    page_texts: ("pages", "page_id url text n_chars"),
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_job(spark, test_data_dir, job):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    table, columns = COLUMNS[job]
    key = columns.split()[0]
    got = job(spark, data_dir)
    assert set(columns.split()) <= set(got.columns)
    expected = sorted(r[0] for r in spark.read.parquet(f"{data_dir}/{table}.parquet").select(key).collect())
    assert sorted(r[key] for r in got.collect()) == expected
