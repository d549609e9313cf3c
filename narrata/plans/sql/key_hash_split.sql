WITH ids AS (
  SELECT DISTINCT _id AS complaint_id
  FROM complaint_records
  WHERE _source.complaint_what_happened IS NOT NULL
    AND trim(_source.complaint_what_happened, ' ') <> ''
)
SELECT complaint_id,
       CAST(CAST(concat('0x', substr(md5(concat('42:', complaint_id)), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket,
       CASE WHEN CAST(concat('0x', substr(md5(concat('42:', complaint_id)), 1, 8)) AS UBIGINT) % 100 < 70
            THEN 'train' ELSE 'test' END AS side
FROM ids
