"""The corpus pipeline on small tables."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from tollworks.llm.corpus import DOCUMENT_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_only_drop_rows(spark, tmp_path, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(root + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        stage(spark, docs, root).write.parquet(path := str(tmp_path / name.replace(" ", "_")))
        docs = spark.read.parquet(path)
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert after and after <= before
        if stage is not corpus_pipeline.pack:
            assert docs.columns == list(DOCUMENT_COLUMNS)
    assert after == before  # packing leaves no document out
