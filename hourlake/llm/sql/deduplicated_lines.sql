WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM documents
), sets AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM lines
), members AS (
    SELECT place, len(words) AS size, unnest(words) AS word FROM sets
), matches AS (
    SELECT later.place
    FROM members AS later JOIN members AS earlier
      ON later.word = earlier.word AND later.place > earlier.place
     AND 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.place, earlier.place, later.size, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
), judged AS (
    SELECT *, place IN (SELECT place FROM matches) AS is_removed FROM sets
), remaining AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_removed) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_removed), '') AS text
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, remaining.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN remaining USING (doc_id)
