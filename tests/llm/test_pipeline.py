"""End-to-end tests for the five pipeline stages, and tests for the reports on empty tables."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loanlens.llm import queries
from loanlens.llm.__main__ import main
from loanlens.sources.workspace import materialize
from tests.llm.corpus import make_edge_case_documents, make_documents, generate_text
from tests.support import read_table


@pytest.fixture(scope="module")
def no_documents(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-documents")
    for name in ("documents", "labels"):
        pq.write_table(
            read_table(sample_dir, name).slice(0, 0), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_stages(spark, docs, data_dir):
    """Run the stages in order and return their rows by stage name. All but the last must preserve the schema."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes or stage is corpus_pipeline.pack_sequences
        results[name], docs = result.collect(), result
    return results


def test_stages_remove_injected_defects_and_keep_clean_documents(
    spark, sample_dir, sample_documents
):
    good_ids = {
        row["doc_id"]
        for row in read_table(sample_dir, "labels").to_pylist()
        if row["quality"] == 1
    }
    clean_texts = [
        row["text"]
        for row in sample_documents
        if row["doc_id"] in good_ids and row["n_chars"] > 3000
    ]
    # Synthetic cases: low-quality text, an unknown language, a near duplicate, and an email address in recombined prose.
    injected_texts = {
        5001: " ".join(f"{word.upper()}!!" for word in clean_texts[0].split()),
        5002: generate_text(0, 80, ["жу", "ко", "ля", "ми"]).capitalize() + ".",
        5003: clean_texts[1].replace(" ", "  ", 5),
        5004: "\n".join(" ".join(text.split()[10:40]) for text in clean_texts[:9])
        + " ann.lee@example.com",
    }
    injected_docs = make_documents(
        spark, injected_texts.values(), injected_texts, lang=None
    )
    results = run_stages(
        spark,
        queries.read_table(spark, sample_dir, "documents").union(injected_docs),
        sample_dir,
    )
    quality_ids, language_ids, deduped_ids, redacted_ids, packed_ids = [
        {row.doc_id for row in rows} for rows in results.values()
    ]

    assert 5001 not in quality_ids and len(good_ids & quality_ids) >= 0.99 * len(
        good_ids
    )
    assert quality_ids - language_ids == {5002}
    assert 5003 in language_ids - deduped_ids and len(
        {row.text for row in results["simhash_near_dedup"]}
    ) == len(deduped_ids)
    assert deduped_ids == redacted_ids == packed_ids
    assert next(row.text for row in results["pii"] if row.doc_id == 5004).endswith(
        " <EMAIL>"
    )
    assert all(
        "@" not in row.text and row.n_chars == len(row.text) for row in results["pii"]
    )


def test_pipeline_handles_edge_case_documents(spark, no_documents):
    results = run_stages(spark, make_edge_case_documents(spark), no_documents)
    assert sorted(row.doc_id for row in results["pii"]) == [3, 4, 6, 7, 8, 9, 10, 11]


@pytest.mark.parametrize(
    "report",
    [
        corpus_pipeline.run,
        queries.simhash_groups,
        queries.sentencepiece_round_trip,
        queries.token_counts,
        queries.packed_pieces,
        queries.language_predictions,
        queries.quality_scores,
        queries.quality_rule_verdicts,
        queries.personal_data_spans,
    ],
)
def test_empty_input_returns_empty_result(spark, no_documents, report):
    assert report(spark, no_documents).collect() == []


def test_cli_writes_report(spark, sample_dir, tmp_path):
    main(["token_counts", sample_dir, str(tmp_path / "counts")])
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 1000
