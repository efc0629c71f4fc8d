"""Tests for approximate plans on edge-case and empty tables small enough to give exact results."""

import pytest

from pagemill.plans import evaluation, features, ingest
from pagemill.plans.warehouse_sql import MESSAGES, PAGES, SCORES, term_counts
from tests.comparison import assert_same_table, connect

DISTINCT_TERMS_SQL = f"""
WITH {PAGES}
SELECT scope, count(DISTINCT image_path) AS n_pages, coalesce(sum(tf), 0)::BIGINT AS n_occurrences,
       count(DISTINCT term) AS distinct_terms
FROM (SELECT image_path, unnest([c.category, 'all']) AS scope
      FROM usable JOIN doc_classes c USING (label))
LEFT JOIN {term_counts("usable")} USING (image_path)
GROUP BY scope
"""

SIZE_PERCENTILES_SQL = f"""
WITH {MESSAGES},
sizes AS (
    SELECT split, unnest(['wire', 'payload']) AS measure,
           unnest([octet_length(value), length(image_bytes)]) AS size
    FROM accepted)
SELECT split, measure, unnest([50, 90, 99]) AS percent, count(*) AS n_messages,
       max(size) AS max_bytes, unnest(quantile_disc(size, [0.5, 0.9, 0.99])) AS size_bytes
FROM sizes GROUP BY split, measure
"""

TEST_ACCURACY_SQL = f"""
WITH {SCORES}
SELECT model_name, count(*) AS n_pages, avg(correct::INT) AS accuracy, true AS is_inside
FROM assessed WHERE split = 'test' GROUP BY model_name
"""


def accuracy_inside_its_interval(spark, data_dir):
    intervals_df = evaluation.bootstrap_accuracy_interval(spark, data_dir)
    is_inside_expr = (
        "0 <= low AND accuracy BETWEEN low AND high AND high <= 1 AS is_inside"
    )
    return intervals_df.selectExpr("model_name", "n_pages", "accuracy", is_inside_expr)


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (features.approx_distinct_terms, DISTINCT_TERMS_SQL),
        (ingest.approx_payload_quantiles, SIZE_PERCENTILES_SQL),
        (accuracy_inside_its_interval, TEST_ACCURACY_SQL),
    ],
    ids=["distinct terms", "percentiles", "interval"],
)
def test_estimates_are_exact_on_small_tables(spark, request, folder, plan, statement):
    data_dir = request.getfixturevalue(folder)
    with connect(data_dir) as conn:
        expected = conn.sql(statement).to_arrow_table()
    assert_same_table(plan(spark, data_dir).toArrow(), expected)
