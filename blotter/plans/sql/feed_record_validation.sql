WITH checks AS (
    SELECT id, case_number, run_id, page_offset,
           [CASE WHEN lower(arrest) IS NULL OR lower(arrest) NOT IN ('true', 'false') THEN 'bad_arrest' END,
            CASE WHEN (latitude IS NOT NULL AND (NOT regexp_matches(latitude, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR try_cast(latitude AS DOUBLE) IS NULL))
                   OR (longitude IS NOT NULL AND (NOT regexp_matches(longitude, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR try_cast(longitude AS DOUBLE) IS NULL)) THEN 'bad_coordinates' END,
            CASE WHEN NOT coalesce(regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') AND try_cast(replace(date, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_date' END,
            CASE WHEN lower(domestic) IS NULL OR lower(domestic) NOT IN ('true', 'false') THEN 'bad_domestic' END,
            CASE WHEN NOT coalesce(regexp_matches(updated_on, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') AND try_cast(replace(updated_on, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_updated_on' END,
            CASE WHEN case_number IS NULL THEN 'missing_case_number' END,
            CASE WHEN id IS NULL THEN 'missing_id' END] AS p
    FROM crime_feed
)
SELECT id, case_number, run_id, page_offset, list_filter(p, lambda x: x IS NOT NULL) AS problems
FROM checks WHERE len(list_filter(p, lambda x: x IS NOT NULL)) > 0
