"""Reference SQL for the plans in `plans.evaluation` that produce exact results."""

from pagemill.plans.warehouse_sql import SCORES
from pagemill.taxonomy import CLASS_NAMES

_TESTED = f"""{SCORES},
tested AS (SELECT * FROM assessed WHERE split = 'test'),
classes AS (SELECT DISTINCT model_name, unnest([label, prediction]) AS class FROM tested)"""

DISPLAYED_PREDICTIONS = f"""
WITH {SCORES}
SELECT image_path, model_name, prediction, category, coalesce(100 * top, 0) AS confidence,
       upper(category) || ' (' || confidence::VARCHAR::DECIMAL(5, 2) || '%)' AS display
FROM filed
"""

SPLIT_ACCURACY = f"""
WITH {SCORES}
SELECT model_name, split, count(*) AS n_pages, count(*) FILTER (correct) AS n_correct,
       n_correct / n_pages AS accuracy
FROM assessed GROUP BY model_name, split
"""

CLASS_MEASURES = f"""
WITH {_TESTED},
per_class AS (
    SELECT model_name, class, count(*) FILTER (label = class) AS support,
           count(*) FILTER (label = class AND correct) AS hits,
           coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM classes JOIN tested USING (model_name) GROUP BY model_name, class)
SELECT model_name, class::VARCHAR AS row_name, p AS "precision", r AS recall, f AS f1, support
FROM per_class
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM per_class GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f, support), sum(support)::BIGINT
FROM per_class GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', avg(correct::INT), avg(correct::INT), avg(correct::INT), count(*)
FROM tested GROUP BY model_name
"""

CONFUSION_CELLS = f"""
WITH {_TESTED}
SELECT actual.model_name, actual.class AS label, predicted.class AS prediction,
       count(image_path) AS n_pages
FROM classes actual JOIN classes predicted USING (model_name)
LEFT JOIN tested t ON t.model_name = actual.model_name AND t.label = actual.class
                  AND t.prediction = predicted.class
GROUP BY actual.model_name, actual.class, predicted.class
"""

_CLASS_COLUMNS = ", ".join(
    f"count(*) FILTER (prediction = {label}) AS {name}"
    for label, name in enumerate(CLASS_NAMES)
)

CONFUSION_GRID = f"""
WITH {_TESTED}
SELECT model_name, t.label, category AS actual, {_CLASS_COLUMNS}
FROM tested t JOIN doc_classes c ON c.label = t.label GROUP BY ALL
"""

SAMPLED_PREDICTIONS = f"""
WITH {_TESTED}
SELECT model_name, image_path, string_split(image_path, '/')[-1] AS file_name,
       upper(a.category) AS actual, upper(p.category) AS predicted,
       CASE WHEN correct THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM tested t JOIN doc_classes a ON a.label = t.label JOIN doc_classes p ON p.label = t.prediction
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY md5('42:' || image_path), image_path)
        <= 5
"""

CONFIDENCE_BANDS = f"""
WITH {_TESTED}
SELECT model_name, list_max([k FOR k IN range(10) IF top >= k / 10::DOUBLE])::INT AS band,
       count(*) AS n_pages, avg(top) AS mean_probability, avg(correct::INT) AS accuracy
FROM tested GROUP BY ALL
"""

FILING_THRESHOLDS = f"""
WITH {SCORES},
swept AS (
    SELECT model_name, prediction, top,
           10 * count(*) FILTER (correct) OVER at_or_above >= 9 * count(*) OVER at_or_above AS safe
    FROM assessed WHERE split = 'validation'
    WINDOW at_or_above AS (PARTITION BY model_name, prediction ORDER BY top DESC)),
thresholds AS (
    SELECT model_name, prediction, min(top) FILTER (safe) AS threshold FROM swept GROUP BY ALL)
SELECT model_name, prediction, threshold,
       count(*) FILTER (top >= threshold AND split = 'validation') AS n_validation,
       count(*) FILTER (top >= threshold AND split = 'test') AS n_test,
       count(*) FILTER (top >= threshold AND split = 'test' AND correct) AS n_test_correct
FROM thresholds JOIN assessed USING (model_name, prediction) GROUP BY ALL
"""

CLASS_AUC = f"""
WITH {_TESTED},
entries AS (
    SELECT model_name, label, unnest(range(16)) AS class, unnest(probs) AS score FROM tested),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, class ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, class, score) - 1) / 2 AS mid_rank
    FROM entries)
SELECT model_name, class::INT AS label, count(*) FILTER (ranked.label = class) AS n_positive,
       count(*) - n_positive AS n_negative,
       (sum(mid_rank) FILTER (ranked.label = class) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY model_name, class
"""

MODEL_COMPARISON = f"""
WITH {_TESTED}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_pages,
       count(*) FILTER (a.prediction = b.prediction) AS n_agree,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a,
       count(*) FILTER (b.correct AND NOT a.correct) AS only_b,
       coalesce((only_a - only_b) ** 2 / nullif(only_a + only_b, 0), 0) AS mcnemar
FROM tested a JOIN tested b ON a.image_path = b.image_path AND a.model_name < b.model_name
GROUP BY model_a, model_b
"""

REVIEW_QUEUE = f"""
WITH {SCORES},
ordered AS (
    SELECT image_path, list_sort([{{'cost': -probs[k + 1], 'class': k}} FOR k IN range(16)]) AS best
    FROM scores WHERE complete AND model_name = 'forest_v3'),
margins AS (
    SELECT winner.category, image_path, second.category AS runner_up,
           round(best[2].cost - best[1].cost, 6) AS margin
    FROM ordered JOIN doc_classes winner ON winner.label = best[1].class
    JOIN doc_classes second ON second.label = best[2].class)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY margin, image_path)::INT AS position,
       image_path, runner_up, margin
FROM margins QUALIFY position <= 20
"""

SUSPECT_LABELS = f"""
WITH {SCORES},
votes AS (
    SELECT image_path, label, prediction, count(*) AS n_models, 100 * min(top) AS least_confidence
    FROM assessed GROUP BY image_path, label, prediction
    QUALIFY count(*) OVER (PARTITION BY image_path, label) = 1)
SELECT image_path, filed.category AS filed_as, other.category AS suggested, n_models,
       least_confidence
FROM votes JOIN doc_classes filed ON filed.label = votes.label
JOIN doc_classes other ON other.label = prediction
WHERE prediction <> votes.label AND n_models >= 2
"""

DAILY_MODEL_HEALTH = f"""
WITH {SCORES}
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS day, count(*) AS n_scored,
       count(*) FILTER (probs IS NULL) AS n_unreadable, 100 * avg(top) AS mean_confidence,
       count(prediction) FILTER (label BETWEEN 0 AND 15) AS n_labelled,
       avg((prediction = label)::INT) FILTER (label BETWEEN 0 AND 15) AS accuracy
FROM scores GROUP BY ALL
"""
