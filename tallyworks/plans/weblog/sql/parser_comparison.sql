-- Agreement and salvage of the two parsers, per field.
WITH fields AS (SELECT unnest(['host', 'timestamp', 'method', 'resource', 'protocol', 'status', 'size']) AS field),
compared AS (
    SELECT s.accepted,
           unnest(['host', 'timestamp', 'method', 'resource', 'protocol', 'status', 'size']) AS field,
           unnest([s.host, s."timestamp"::TEXT, s.method, s.resource, s.protocol, s.status::TEXT, s.size::TEXT]) AS by_strict,
           unnest([l.host, l."timestamp"::TEXT, l.method, l.resource, l.protocol, l.status::TEXT, l.size::TEXT]) AS by_lenient
    FROM {{strict_lines}} s JOIN {{lenient_fields}} l USING (line_id)
)
SELECT field,
       count(*) FILTER (accepted AND by_strict IS NOT DISTINCT FROM by_lenient) AS n_same,
       count(*) FILTER (accepted AND by_strict IS DISTINCT FROM by_lenient) AS n_different,
       count(*) FILTER (NOT accepted AND by_lenient <> '') AS n_salvaged,
       count(*) FILTER (NOT accepted AND coalesce(by_lenient, '') = '') AS n_lost
FROM fields LEFT JOIN compared USING (field)
GROUP BY field
