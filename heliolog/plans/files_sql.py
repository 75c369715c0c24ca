"""DuckDB reference queries for the file selection jobs."""

LAST_FILES_BY_NAME = """
SELECT site_id, folder, file_id, file_name, octet_length(file_bytes) AS size_bytes,
    count(*) OVER (PARTITION BY site_id, folder) AS candidates
FROM drop_files
WHERE (folder = 'engine' AND file_name ILIKE '%.tsv%')
    OR (folder IN ('irradiance', 'dish') AND file_name ILIKE '%.txt%')
QUALIFY row_number() OVER (PARTITION BY site_id, folder ORDER BY file_name DESC) = 1
"""

NEWEST_WEATHER_FILES = """
SELECT site_id, file_id, file_name, modified_at, file_name ILIKE '%.csv%' AS is_log,
    count(*) OVER (PARTITION BY site_id) AS candidates
FROM drop_files WHERE folder = 'weather' AND contains(file_name, '_')
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY modified_at DESC, file_name DESC) = 1
"""

FIRST_BATCH_FILES = """
WITH wanted AS (
    SELECT *, unnest([1, 2, 3]) AS logger, unnest(['DAQ1', 'DAQ 2', 'DAQ 3']) AS prefix
    FROM (
        SELECT site_id, min(folder) AS folder FROM drop_files
        WHERE starts_with(folder, 'thermocouple/') GROUP BY ALL))
SELECT w.site_id, logger, w.folder, 'thermocouples_' || logger AS target_table,
    arg_min(file_id, file_name) AS file_id, min(file_name) AS file_name,
    count(file_id) AS matching_files
FROM wanted w LEFT JOIN drop_files f
    ON f.site_id = w.site_id AND f.folder = w.folder AND starts_with(file_name, prefix)
GROUP BY ALL
"""
