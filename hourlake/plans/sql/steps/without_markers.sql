-- The input with the missing-value markers in its 13 text fields turned into nulls.
SELECT if(COLUMNS('^(date|action_time|search_keyword|.*_ids?)$') IN (
              '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
              '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null'),
          NULL, COLUMNS('^(date|action_time|search_keyword|.*_ids?)$')) AS '\1',
       source
FROM {{input}} AS source
