"""SQL equivalents of the plans in `plans.serving` that do not require a trained model."""

from pagemill.plans.warehouse_sql import SCORES

ARCHIVED_FILES = f"""
WITH {SCORES}
SELECT lower(category) || '/' || string_split(path, '/')[-1] AS archive_path,
       path AS source_path, sha256(content) AS sha256,
       count(*) OVER (PARTITION BY archive_path) - 1 AS n_turned_away
FROM filed JOIN raw_files ON path = regexp_replace(image_path, '^hdfs://store[.]invalid:9000', '')
WHERE model_name = 'forest_v3'
QUALIFY row_number() OVER (PARTITION BY archive_path ORDER BY scored_at, image_path) = 1
"""

REFILED_PAGES = f"""
WITH {SCORES},
folders AS (
    SELECT image_path,
           max(lower(category)) FILTER (model_name = 'forest_v2') AS old_folder,
           max(lower(category)) FILTER (model_name = 'forest_v3') AS new_folder
    FROM filed WHERE model_name IN ('forest_v2', 'forest_v3') GROUP BY image_path)
SELECT image_path, old_folder, coalesce(new_folder, old_folder) AS folder,
       CASE WHEN old_folder IS NULL THEN 'added' WHEN new_folder IS NULL THEN 'not_rescored'
            WHEN old_folder = new_folder THEN 'stayed' ELSE 'moved' END AS action
FROM folders
"""

ARCHIVE_STATES = """
WITH claims AS (
    SELECT '/srv/archive/' || archive_path AS path, count(DISTINCT event_offset) AS n_claims,
           min(event_offset) AS event_offset, first(sha256 ORDER BY event_offset) AS recorded_sha256
    FROM agent_results WHERE stored AND archive_path IS NOT NULL GROUP BY archive_path)
SELECT path,
       CASE WHEN content IS NULL THEN 'lost' WHEN n_claims IS NULL THEN 'unrecorded'
            WHEN recorded_sha256 IS NULL THEN 'unverified'
            WHEN recorded_sha256 <> sha256(content) THEN 'altered' ELSE 'intact' END AS state,
       coalesce(n_claims, 0) AS n_claims, event_offset, recorded_sha256,
       sha256(content) AS found_sha256
FROM claims FULL JOIN archive_files USING (path)
"""
