"""Reference SQL for the plans in `plans.features` that produce exact results."""

from pagemill.plans.warehouse_sql import (
    PAGES,
    TOKENS,
    VOCABULARY,
    term_counts,
    vocabulary_cte,
)

PAGE_TERMS = f"""
WITH {PAGES},
tokenized AS (
    SELECT image_path, {TOKENS} AS tokens,
           [token FOR token IN tokens IF NOT list_contains(stopped.words, token)] AS terms
    FROM readable JOIN (SELECT list(word) AS words FROM stop_words) stopped ON true)
SELECT image_path, len(tokens) AS n_tokens, len(terms) AS n_terms, terms FROM tokenized
"""

VOCABULARY_WEIGHTS = f"""
WITH {VOCABULARY}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, occurrences, df, idf
FROM vocabulary
"""

TFIDF_WEIGHTS = f"""
WITH {VOCABULARY}
SELECT image_path, term, tf,
       tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY image_path)) AS weight
FROM {term_counts("usable")} JOIN vocabulary USING (term)
"""

MATRIX_SHAPE = f"""
WITH {PAGES},{vocabulary_cte("readable")}
SELECT (SELECT count(*) FROM readable) AS n_docs, (SELECT count(*) FROM vocabulary) AS n_terms,
       count(*) AS n_nonzero,
       (SELECT count(*) FROM readable) - count(DISTINCT image_path) AS n_empty_docs
FROM {term_counts("readable")} JOIN vocabulary USING (term)
"""

VOCABULARY_COVERAGE = f"""
WITH {VOCABULARY},
per_page AS (
    SELECT image_path, split, label, coalesce(sum(tf), 0) AS terms,
           coalesce(sum(tf) FILTER (df IS NOT NULL), 0) AS known
    FROM usable LEFT JOIN {term_counts("usable")} USING (image_path)
    LEFT JOIN vocabulary USING (term)
    WHERE split IN ('train', 'test', 'validation') GROUP BY ALL)
SELECT split, label, count(*) AS n_pages, sum(terms)::BIGINT AS n_terms,
       sum(known)::BIGINT AS n_known, n_known / nullif(n_terms, 0) AS coverage,
       count(*) FILTER (known = 0) AS n_zero_pages
FROM per_page GROUP BY split, label
"""

CLASS_KEYWORDS = f"""
WITH {VOCABULARY},
classes AS (
    SELECT label, count(*) AS n_class, sum(count(*)) OVER () AS n FROM training GROUP BY label),
cells AS (
    SELECT label, term, count(*)::HUGEINT AS a, df - a AS b, n_class - a AS c, n - df - c AS d
    FROM {term_counts("training")} JOIN vocabulary USING (term) JOIN training USING (image_path)
    JOIN classes USING (label)
    GROUP BY label, term, df, n_class, n),
scored AS (
    SELECT *, ((a + b + c + d) * (a * d - b * c) * (a * d - b * c))
              / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi_square
    FROM cells WHERE a * d > b * c)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY chi_square DESC, term)::INT
           AS position,
       term, a::BIGINT AS n_in_class, b::BIGINT AS n_elsewhere, chi_square
FROM scored QUALIFY position <= 10
"""
