-- uses: reviews_parsed
-- The five aspects with most mentions.
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, aspect) AS INTEGER) AS rank, aspect, mentions
FROM (SELECT aspect, count(*) AS mentions FROM reviews_parsed GROUP BY ALL) g
ORDER BY mentions DESC, aspect LIMIT 5
