"""End-to-end tests for the corpus pipeline."""

import corpus_pipeline
from crowdtape.llm import queries
from crowdtape.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import connect_duckdb


def test_each_stage_removes_expected_documents_and_handles_edge_cases(
    spark, sample_dir
):
    edge_case_rows = [
        (doc_id and -abs(doc_id), text) for doc_id, text in EDGE_CASE_ROWS
    ]
    edge_case_df = make_documents_df(
        spark, edge_case_rows, clashing=["score", "label", "kept", "start"]
    )
    docs_df = queries.read_table(spark, sample_dir, "documents").unionByName(
        edge_case_df, allowMissingColumns=True
    )
    input_ids, removed_ids = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, sample_dir))
        assert result_df.columns == docs_df.columns or name == "packing"
        input_ids[name], output_ids = (
            {row.doc_id for row in df.filter("doc_id >= 0").collect()}
            for df in (docs_df, result_df)
        )
        docs_df, removed_ids[name] = result_df, input_ids[name] - output_ids

    def query_doc_ids(from_clause):
        return {
            doc_id
            for doc_id, in connect_duckdb(sample_dir)
            .sql(f"SELECT doc_id FROM {from_clause}")
            .fetchall()
        }

    for name, condition in [("toxicity", "toxic = 1"), ("quality", "quality = 0")]:
        flagged_ids, clean_ids = (
            query_doc_ids(f"labels WHERE {predicate}") & input_ids[name]
            for predicate in (condition, f"NOT {condition}")
        )
        assert len(removed_ids[name] & flagged_ids) >= 0.85 * len(flagged_ids) and len(
            removed_ids[name] & clean_ids
        ) <= 0.02 * len(clean_ids)
    groups_at_80_percent_sql = queries.get_duckdb_sql("near_duplicates").replace(
        "85 *", "80 *"
    )
    duplicate_ids = (
        query_doc_ids(f"({groups_at_80_percent_sql}) WHERE NOT kept")
        & input_ids["near_duplicates"]
    )
    assert removed_ids["near_duplicates"] <= duplicate_ids and len(
        removed_ids["near_duplicates"]
    ) >= 0.95 * len(duplicate_ids)
    contaminated_ids = query_doc_ids(
        f"({queries.get_duckdb_sql('benchmark_overlap')}) WHERE contaminated"
    )
    assert (
        removed_ids["decontamination"]
        == contaminated_ids & input_ids["decontamination"]
        != set()
    )
    assert removed_ids["packing"] == set()


def test_empty_tables_produce_no_pieces(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in pieces_df.columns and pieces_df.isEmpty()
