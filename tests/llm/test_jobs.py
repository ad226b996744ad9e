import duckdb
import pytest

from gradecast.llm import definitions, jobs
from gradecast.runtime import local_table, run_concurrently
from tests.llm.support import sorted_rows, create_documents_df, write_source_tables

JOBS_WITH_SQL_DEFINITIONS = [
    (jobs.benchmark_overlap, definitions.BENCHMARK_OVERLAP),
    (jobs.near_duplicates, definitions.NEAR_DUPLICATES),
    (jobs.archived_pages, definitions.ARCHIVED_PAGES),
    (jobs.repeated_lines, definitions.REPEATED_LINES),
    (jobs.collocations, definitions.COLLOCATIONS),
]
OTHER_JOBS = [
    jobs.quality_verdicts,
    jobs.token_counts,
    jobs.repeated_bytes,
    jobs.pseudonymised_texts,
    jobs.packed_sequences,
    jobs.repeated_passages,
    jobs.quality_scores,
]


@pytest.mark.parametrize(
    "job, sql",
    JOBS_WITH_SQL_DEFINITIONS,
    ids=[job.__name__ for job, _ in JOBS_WITH_SQL_DEFINITIONS],
)
def test_job_matches_sql_definition(spark, medium, job, sql):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{medium}/{table}.parquet").create_view(table)
    expected = connection.sql(sql)
    actual = job(spark, medium)
    assert actual.columns == expected.columns
    assert sorted_rows(actual.collect()) == sorted_rows(expected.fetchall())


def test_empty_tables_produce_empty_results(spark, tmp_path):
    folder = write_source_tables(
        tmp_path,
        documents=create_documents_df(spark, []),
        labels=local_table(spark, [], "doc_id long, quality int"),
        benchmark=local_table(spark, [], "item_id long, text string"),
        pages=local_table(spark, [], "page_id long, url string, html string"),
    )
    all_jobs = [*dict(JOBS_WITH_SQL_DEFINITIONS), *OTHER_JOBS]
    results = run_concurrently(
        spark, *[lambda job=job: job(spark, folder).collect() for job in all_jobs]
    )
    assert results == [[]] * 12
