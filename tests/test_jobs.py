"""Batch jobs over the given tables, each compared with its SQL statement."""

from __future__ import annotations

import pytest

from tierline.plans import jobs
from tests.compare import assert_same_rows

TABLES = ["user_feed", "product_feed", "order_feed", "events", "customer", "supplier",
          "part", "orders", "documents"]

CASES = [
    (jobs.latest_orders_by_key, jobs.LATEST_ORDERS_BY_KEY_SQL),
    (jobs.latest_users_hashed, jobs.LATEST_USERS_HASHED_SQL),
    (jobs.latest_events_by_user_and_type, jobs.LATEST_EVENTS_BY_USER_AND_TYPE_SQL),
    (jobs.latest_event_per_user_hashed, jobs.LATEST_EVENT_PER_USER_HASHED_SQL),
    (jobs.table_counts_with_distinct, jobs.TABLE_COUNTS_WITH_DISTINCT_SQL),
    (jobs.drop_listed_columns, jobs.DROP_LISTED_COLUMNS_SQL),
    (jobs.hash_columns_sha256, jobs.HASH_COLUMNS_SHA256_SQL),
    (jobs.hash_non_string_columns, jobs.HASH_NON_STRING_COLUMNS_SQL),
    (jobs.add_source_file_name, jobs.ADD_SOURCE_FILE_NAME_SQL),
    (jobs.tag_and_union_tables, jobs.TAG_AND_UNION_TABLES_SQL),
    (jobs.csv_round_trip_product_text, jobs.CSV_ROUND_TRIP_PRODUCT_TEXT_SQL),
    (jobs.documents_csv_round_trip, jobs.DOCUMENTS_CSV_ROUND_TRIP_SQL),
    (jobs.events_csv_round_trip, jobs.EVENTS_CSV_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir, TABLES)
