"""Tests that every job with an exact result matches its SQL and brute-force reference implementations."""

import pytest

from stallflow.schemas import TABLE_SCHEMAS
from tests.expected import EXACT_JOBS, APPROXIMATE_JOBS, JOBS, assert_job_result
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_result_matches_reference(spark, tables, name):
    assert_job_result(name, JOBS[name](spark, tables.path), tables)


@pytest.mark.parametrize(
    "name",
    [
        "alert_messages_stream",
        "allowed_products_per_search",
        "block_periods_stream",
        "catalog_upsert",
        "chat_censor",
        "chat_word_list",
        "client_identity_groups",
        "moderation_stats_stream",
        "product_avro_topic",
        "search_index_serving",
        "word_list_clear",
        *sorted(APPROXIMATE_JOBS),
    ],
)
def test_job_handles_empty_tables(spark, inbox, name):
    for table in TABLE_SCHEMAS:
        inbox.add(table, [])
    result = JOBS[name](spark, inbox.path)
    if name in EXACT_JOBS:
        assert_job_result(name, result, inbox, may_be_empty=True)
    else:
        assert_same_rows(
            result, [(None, None, 0, 0)] if name == "search_reach_approx" else []
        )
