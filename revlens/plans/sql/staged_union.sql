-- All staged rows by column name, NULL where a source lacks a column, tagged with the staged source.
SELECT *, 'gmaps' AS _source FROM maps_reviews_raw
UNION ALL BY NAME SELECT *, 'twitter' AS _source FROM tweets_raw
UNION ALL BY NAME SELECT *, 'manual' AS _source FROM survey_reviews_raw
