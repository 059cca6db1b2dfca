-- The JSON objects whose number fields do not all fit, with those fields as text.
SELECT *, list_transform(sent[1:2], lambda m: if(m LIKE '"%', m ->> '$', NULL)) AS times,
       list_transform(sent[3:7], lambda m: m ->> '$') AS numbers
FROM {{message_fields}}
WHERE misfits > 0
