"""Every job over text tables runs on tables with nulls and repeated rows, and answers for each row."""

import os

import pytest

import corpus_pipeline
from cardvault.llm import (bpe, decontamination, near_duplicates, page_text, repeated_bytes, secrets, sentence_spans, token_frames, toxicity,
                           url_filter)
from tests.llm import brute_force as plain


@pytest.mark.parametrize("job, table", [
    (url_filter.judge_pages_job, "pages"), (page_text.page_text_job, "pages"), (sentence_spans.repeated_passages_job, "documents"),
    (decontamination.benchmark_passages_job, "documents"), (secrets.secrets_job, "documents"), (toxicity.toxicity_job, "documents"),
    (near_duplicates.near_duplicates_job, "documents"), (repeated_bytes.repeated_bytes_job, "documents")])
def test_one_row_for_each_row(spark, odd_root, job, table):
    assert job(spark, odd_root).count() == spark.read.parquet(f"{odd_root}/{table}.parquet").count()


def test_digests_of_token_ids(spark, odd_root):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    rows = spark.read.parquet(f"{odd_root}/documents.parquet").select("doc_id", "text").collect()
    expected = sorted((row.doc_id, library.encode(row.text or "", add_special_tokens=False).ids) for row in rows)
    coded = sorted((row.doc_id, row.n_tokens, row.ids_sha256) for row in bpe.bpe_round_trip_job(spark, odd_root).collect())
    assert coded == [(doc, len(ids), plain.sha(" ".join(map(str, ids)))) for doc, ids in expected]
    stored = sorted((row.doc_id, row.n_tokens, row.ids_crc32) for row in token_frames.token_files_job(spark, odd_root).collect())
    assert stored == [(doc, len(ids) + 1, plain.crc([*ids, 2])) for doc, ids in expected]


def test_the_pipeline_keeps_clean_documents(spark, odd_root):
    found = corpus_pipeline.run(spark, odd_root)
    given = spark.read.parquet(f"{odd_root}/documents.parquet")
    assert 0.5 * given.count() < found.count() <= given.count()
    assert found.join(given, "doc_id", "left_anti").count() == 0
