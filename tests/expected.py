"""Check jobs with exact results against their SQL or brute-force reference implementations."""

from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from stallflow.cli import available_jobs
from stallflow.plans.word_lists import rehearse_word_list_clear
from tests.brute_force import (
    cdc,
    clients,
    moderation,
    monitoring,
    products,
    shop_files,
    topics,
)
from tests.support import Tables, assert_same_rows, collect_rows

JOBS = available_jobs() | {"word_list_clear": rehearse_word_list_clear}

# Columns with implementation-defined values. Their properties are tested separately.
NONDETERMINISTIC_COLUMNS = {
    "client_sessions_stream": ["session_id"],
    "lake_landing_stream": ["files"],
    "product_gate": ["filter_timestamp"],
    "product_gate_stream": ["filter_timestamp"],
    "search_intake": ["message_id"],
    "topic_mirror": ["target_offset"],
    "topic_rekey": ["new_partition"],
    "word_list_clear": ["request_id", "ts", "seq"],
}

# ML and approximation jobs, which are tested against error bounds instead of exact results.
APPROXIMATE_JOBS = {
    "cdc_lag_quantiles_approx",
    "client_preference_model",
    "client_segments",
    "frequent_search_words_approx",
    "product_category_model",
    "product_search_ranked",
    "search_reach_approx",
    "search_word_rank",
}

EXACT_JOBS = sorted(JOBS.keys() - APPROXIMATE_JOBS)


def compute_expected_results(job_name: str, tables: Tables) -> list[list]:
    """Return the job's expected rows from each available reference implementation (brute force and SQL)."""
    modules = (cdc, clients, moderation, monitoring, products, shop_files, topics)
    results = [
        list(getattr(module, job_name)(tables))
        for module in modules
        if hasattr(module, job_name)
    ]
    sql_module = f"{JOBS[job_name].__module__}_sql"
    if find_spec(sql_module) and (
        sql := getattr(import_module(sql_module), job_name.upper(), None)
    ):
        results.append(tables.query(sql))
    return results


def assert_job_result(
    job_name: str, result_df: DataFrame, tables: Tables, may_be_empty: bool = False
) -> None:
    rows = collect_rows(result_df.drop(*NONDETERMINISTIC_COLUMNS.get(job_name, [])))
    expected_results = compute_expected_results(job_name, tables)
    assert expected_results and (rows or may_be_empty)
    for expected in expected_results:
        assert_same_rows(rows, expected)
