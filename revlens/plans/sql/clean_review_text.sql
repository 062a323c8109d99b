-- uses: staged_union
-- Review and author text with white-space runs collapsed and trimmed.
SELECT data_source, file_name, raw_review,
       trim(regexp_replace(raw_review, '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ') AS clean_review,
       trim(regexp_replace(author_name, '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ') AS clean_author
FROM staged_union
