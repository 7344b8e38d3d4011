WITH {{watermark}}
SELECT watermark,
       CASE WHEN watermark IS NOT NULL THEN 'updated_on >= ''' || strftime(watermark, '%Y-%m-%dT%H:%M:%S') || '.000''' END AS feed_filter
FROM newest
