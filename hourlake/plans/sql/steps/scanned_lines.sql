-- Every log line with its outcome and, for a record, its 13 text fields.
WITH split AS (
    SELECT file_name, line_no, line,
           regexp_full_match(line || chr(9), '(("([^"]|"")*"|[^"\t][^\t]*|)\t)*') AS well_quoted,
           list_transform(
               regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^"\t][^\t]*|)\t', 1),
               lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS f
    FROM log_lines
)
SELECT file_name, line_no, line, well_quoted,
       CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
            WHEN NOT well_quoted OR len(f) > 13 THEN 'rejected'
            ELSE 'record' END AS outcome,
       f[1] AS date, f[2] AS user_id, f[3] AS session_id, f[4] AS page_id, f[5] AS action_time,
       f[6] AS search_keyword, f[7] AS click_category_id, f[8] AS click_product_id,
       f[9] AS order_category_ids, f[10] AS order_product_ids, f[11] AS pay_category_ids,
       f[12] AS pay_product_ids, f[13] AS city_id
FROM split
