"""SQL equivalent of the naive Bayes baseline.

This is the only plan in `plans.training` that involves no randomness or solver.
"""

from pagemill.plans.warehouse_sql import VOCABULARY, term_counts

NAIVE_BAYES_PREDICTIONS = f"""
WITH {VOCABULARY},
test AS (SELECT * FROM usable WHERE split = 'test'),
class_terms AS (
    SELECT label AS class, term, sum(tf) AS n
    FROM {term_counts("training")} SEMI JOIN vocabulary USING (term)
    JOIN training USING (image_path) GROUP BY ALL),
classes AS (
    SELECT label AS class, ln(count(*) / (SELECT count(*) FROM training)) AS log_prior,
           (SELECT coalesce(sum(n), 0) FROM class_terms WHERE class_terms.class = training.label)
               + (SELECT count(*) FROM vocabulary) AS total
    FROM training GROUP BY label),
known AS (SELECT * FROM {term_counts("test")} SEMI JOIN vocabulary USING (term)),
candidates AS (
    SELECT image_path, label, unnest((SELECT list(class) FROM classes)) AS class FROM test),
scored AS (
    SELECT image_path, label, class,
           log_prior + coalesce(sum(tf * ln((coalesce(n, 0) + 1) / total)), 0) AS log_score
    FROM candidates JOIN classes USING (class) LEFT JOIN known USING (image_path)
    LEFT JOIN class_terms USING (class, term)
    GROUP BY image_path, label, class, log_prior)
SELECT image_path, label, class AS prediction, log_score FROM scored
QUALIFY row_number() OVER (PARTITION BY image_path ORDER BY log_score DESC, class) = 1
"""
