WITH rows AS (
  SELECT _source.company AS company, _id,
         coalesce(regexp_matches(_source.complaint_what_happened,
           '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) AS has_text
  FROM complaint_records
),
agg AS (
  SELECT company, count(*) AS records, count(DISTINCT _id) AS complaints,
         count(DISTINCT CASE WHEN has_text THEN _id END) AS with_narrative
  FROM rows GROUP BY company
)
SELECT company, records, complaints, with_narrative, records / sum(records) OVER () AS share FROM agg
