-- uses: staged_union
-- Arabic-normalized review text.
SELECT data_source, file_name, raw_review, translate(coalesce(raw_review, ''), 'إأآىة', 'ااايه') AS normalized_text
FROM staged_union
