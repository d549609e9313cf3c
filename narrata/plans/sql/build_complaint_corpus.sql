WITH rows AS (
  SELECT _id AS complaint_id,
         concat_ws('+', _source.product, _source.sub_product) AS category,
         regexp_replace(
           trim(
             regexp_replace(
               regexp_replace(
                 regexp_replace(lower(_source.complaint_what_happened),
                                '\[[^\n\r\x{85}\x{2028}\x{2029}]*?\]', '', 'g'),
                 '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'),
               '[A-Za-z0-9_]*[0-9][A-Za-z0-9_]*', '', 'g'),
             ' '),
           '[ \t\n\x0B\f\r]*(?:xxxx)+[ \t\n\x0B\f\r]*', '', 'g') AS text
  FROM complaint_records
  WHERE _source.complaint_what_happened IS NOT NULL
    AND trim(_source.complaint_what_happened, ' ') <> ''
)
SELECT complaint_id, best.category AS category, best.text AS text
FROM (SELECT complaint_id, max({'text': text, 'category': category}) AS best FROM rows GROUP BY complaint_id)
