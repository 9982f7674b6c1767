"""DuckDB statements that state what the post cleaning and term jobs return, used to test the jobs.

Web links end at the first Unicode white-space character, spelled out as a class
so that both engines agree on it.
"""

POST_CLEAN_TEXT_SQL = r"""
SELECT post_id,
  trim(regexp_replace(
    regexp_replace(
      regexp_replace(text, '(?:http|www)[^\x{09}-\x{0D}\x{85}\p{Z}]+', '', 'g'),
      '[^\p{L}\p{N}_]', ' ', 'g'),
    ' +', ' ', 'g'), ' ') AS clean_text
FROM posts
"""

POST_TERM_COUNTS_SQL = r"""
WITH terms AS (
  SELECT post_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term
  FROM posts WHERE text IS NOT NULL
)
SELECT post_id, term, count(*) AS count FROM terms GROUP BY post_id, term
"""

# The five posts with the smallest seeded draw u = md5('42:' || post_id), first 8 hex digits over 2^32.
POST_SAMPLE_SQL = r"""
SELECT post_id, u, text, topic FROM (
  SELECT post_id, CAST(('0x' || substr(md5('42:' || post_id), 1, 8)) AS BIGINT) / 4294967296.0 AS u, text, topic
  FROM posts
) ORDER BY u, post_id LIMIT 5
"""
