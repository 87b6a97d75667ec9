"""Test that each pipeline stage is applied and clean documents are packed into training sequences."""

import re

import pandas as pd
import pytest

import corpus_pipeline
from moundline.sources.scratch import materialize
from moundline.sources.tables import read_table
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents


def _run_stages(spark, docs, data_dir) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


def test_stages_filter_deduplicate_mask_and_pack(spark, small_dir):
    stage_dfs = _run_stages(spark, read_table(spark, small_dir, "documents"), small_dir)
    assert all(docs.dtypes == stage_dfs[0].dtypes for docs in stage_dfs[1:-1])
    raw, non_toxic, deduped, masked, packed = (
        docs.toPandas().sort_values("doc_id", ignore_index=True) for docs in stage_dfs
    )

    labels = pd.read_parquet(f"{small_dir}/labels.parquet")
    retention_by_label = (
        labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    )
    assert retention_by_label[0] > 0.98 and retention_by_label[1] < 0.2
    assert (
        not non_toxic.text.is_unique
        and deduped.text.is_unique
        and len(deduped) > 0.8 * len(raw)
    )
    has_secret = deduped.text.map(
        re.compile("[0-9a-f]{16}|AKIA[A-Z0-9]{14}|TOKEN = |PASSWORD=").search
    ).notna()
    assert has_secret.any() and list(masked.text != deduped.text) == list(has_secret)
    assert list(masked.n_chars) == list(masked.text.str.len())
    assert set(packed.doc_id) == set(deduped.doc_id)


def test_stages_handle_edge_case_rows(spark, tiny_dir):
    ids = [None, *range(-7, 0)]
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, "a"], [*ids, -5])
    assert (
        values(
            _run_stages(spark, docs, tiny_dir)[-1].where("piece = 0"),
            "doc_id",
            by="doc_id",
        )
        == ids[:-1]
    )


@pytest.mark.parametrize("count", [0, 30])
def test_run_packs_all_retained_documents(spark, tiny_dir, tmp_path, count):
    docs = (
        read_table(spark, tiny_dir, "documents")
        .dropDuplicates(["text"])
        .orderBy("doc_id")
        .limit(count)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "0 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).where("piece = 0").count() == count
