"""SQL equivalents of the plans in `plans.raw_zone`."""

from pagemill.plans.warehouse_sql import MANIFEST, decoded_files

IMAGE_MANIFEST = f"""
WITH {MANIFEST}
SELECT image_path, split, category, label FROM manifest
"""

REFRESHED_MANIFEST = f"""
WITH {MANIFEST}
SELECT image_path, split, category, label,
       CASE WHEN epoch_us(modified_at) < epoch_us(TIMESTAMP '2024-03-11') THEN 1 ELSE 2
       END AS added_in_run
FROM manifest
"""

CLASS_FOLDER_COUNTS = f"""
WITH {MANIFEST},
expected AS (
    SELECT unnest(['train', 'test', 'validation']) AS split, label::INT AS label, category
    FROM doc_classes),
counted AS (
    SELECT split, label, category, count(image_path) AS n_files
    FROM expected LEFT JOIN manifest USING (split, label, category) GROUP BY ALL)
SELECT split, label, category, printf('%s/%s_class_%d', split, category, label) AS folder, n_files,
       coalesce(n_files / nullif(sum(n_files) OVER (PARTITION BY split), 0), 0) AS share
FROM counted
"""

FILE_PROBLEMS = rf"""
WITH {MANIFEST},
checked AS (
    SELECT path, unnest([
        CASE WHEN split = '' THEN 'no_split' END,
        CASE WHEN f.label IS NULL THEN 'no_label' END,
        CASE WHEN f.label IS NOT NULL AND c.label IS NULL THEN 'unknown_label' END,
        CASE WHEN f.category <> c.category THEN 'wrong_category' END,
        CASE WHEN NOT regexp_full_match(names[-1], 'img_[0-9]+\.jpg') THEN 'bad_name' END,
        CASE WHEN format IS NULL THEN 'broken' END,
        CASE WHEN format <> 'jpeg' THEN 'not_jpeg' END]) AS problem
    FROM {decoded_files("manifest")} f LEFT JOIN doc_classes c ON c.label = f.label)
SELECT path, problem FROM checked WHERE problem IS NOT NULL
UNION ALL
SELECT path, 'unlisted' FROM zone WHERE NOT listed
"""

FOLDER_USAGE = """
WITH cuts AS (
    SELECT path, size_bytes, modified_at,
           unnest([i FOR i IN range(2, length(path) + 1) IF path[i] = '/']) AS slash
    FROM raw_files)
SELECT path[:slash - 1] AS folder, count(*) AS n_files,
       count(*) FILTER (NOT contains(path[slash + 1:], '/')) AS n_direct,
       sum(size_bytes)::BIGINT AS total_bytes, max(size_bytes) AS largest_bytes,
       make_timestamp(epoch_us(max(modified_at))) AS last_modified
FROM cuts GROUP BY folder
"""
