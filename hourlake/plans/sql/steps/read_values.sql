-- Reads the lists of text `times` and `numbers` into `read_times` and `read_numbers`. Each element
-- has a `value`, null if unreadable, and `cut`, which tells whether a fraction was lost.
WITH parts AS (
    SELECT *,
           list_transform(times, lambda t: regexp_extract(t,
               '^[\s\v]*(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)'
               || '(?:[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d{1,9}))?'
               || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?[\s\v]*$',
               ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m'])) AS time_parts,
           list_transform(numbers, lambda n: try_cast(regexp_extract(n,
               '^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE)) AS reals
    FROM {{input}}
), instants AS (
    SELECT *, list_transform(time_parts, lambda p: {
               'ms': epoch_ms(try_cast(replace(p.day, '/', '-') AS DATE))
                     + ('0' || p.h)::BIGINT * 3600000 + ('0' || p.m)::BIGINT * 60000
                     + ('0' || p.s)::BIGINT * 1000 + left(p.fraction || '000', 3)::BIGINT
                     - if(p.sign = '-', -1, 1)
                       * (('0' || p.zone_h)::BIGINT * 3600000 + ('0' || p.zone_m)::BIGINT * 60000),
               'cut': regexp_matches(p.fraction[4:], '[1-9]')}) AS moments
    FROM parts
)
SELECT * EXCLUDE (time_parts, reals, moments),
       list_transform(moments, lambda m:
           {'value': if(abs(m.ms) <= 9223372036854, m.ms, NULL), 'cut': m.cut}) AS read_times,
       list_transform(reals, lambda r:
           {'value': try_cast(trunc(r) AS INTEGER), 'cut': r <> trunc(r)}) AS read_numbers
FROM instants
