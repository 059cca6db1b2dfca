-- The input with the ids in each of its four lists, repeats included, as `order_product_list` etc.
SELECT *, list_transform(
              list_filter(string_split(COLUMNS('^(.*)_ids$'), ','),
                          lambda entry: regexp_full_match(entry, ' *\d{1,9} *')),
              lambda entry: entry::BIGINT) AS '\1_list'
FROM {{input}}
