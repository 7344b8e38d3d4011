normed AS (
    SELECT *,
           upper(trim(regexp_replace(incident_occured_block, '\s+', ' ', 'g'))) AS norm_block,
           upper(trim(regexp_replace(location_type, '\s+', ' ', 'g'))) AS norm_location_type
    FROM staged
)
