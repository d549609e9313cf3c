SELECT _source.product AS product,
       count(*) AS narratives,
       sum(CASE WHEN strpos(lower(_source.complaint_what_happened), 'xxxx') > 0 THEN 1 ELSE 0 END) AS masked,
       sum((length(lower(_source.complaint_what_happened))
            - length(replace(lower(_source.complaint_what_happened), 'xxxx', ''))) // 4) AS masks
FROM complaint_records
WHERE _source.complaint_what_happened IS NOT NULL
GROUP BY _source.product
