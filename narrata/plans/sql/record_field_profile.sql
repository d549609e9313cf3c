WITH flat AS (
  SELECT _id, _index, _score,
         _source.tags AS tags, _source.zip_code AS zip_code, _source.complaint_id AS complaint_id,
         _source.issue AS issue, _source.date_received AS date_received, _source.state AS state,
         _source.consumer_disputed AS consumer_disputed, _source.product AS product,
         _source.company_response AS company_response, _source.company AS company,
         _source.submitted_via AS submitted_via, _source.date_sent_to_company AS date_sent_to_company,
         _source.company_public_response AS company_public_response, _source.sub_product AS sub_product,
         _source.timely AS timely, _source.complaint_what_happened AS complaint_what_happened,
         _source.sub_issue AS sub_issue, _source.consumer_consent_provided AS consumer_consent_provided,
         _type
  FROM complaint_records
),
long AS (
  SELECT unnest([
    {'field': '_id', 'value': _id},
    {'field': '_index', 'value': _index},
    {'field': 'tags', 'value': tags},
    {'field': 'zip_code', 'value': zip_code},
    {'field': 'complaint_id', 'value': complaint_id},
    {'field': 'issue', 'value': issue},
    {'field': 'date_received', 'value': date_received},
    {'field': 'state', 'value': state},
    {'field': 'consumer_disputed', 'value': consumer_disputed},
    {'field': 'product', 'value': product},
    {'field': 'company_response', 'value': company_response},
    {'field': 'company', 'value': company},
    {'field': 'submitted_via', 'value': submitted_via},
    {'field': 'date_sent_to_company', 'value': date_sent_to_company},
    {'field': 'company_public_response', 'value': company_public_response},
    {'field': 'sub_product', 'value': sub_product},
    {'field': 'timely', 'value': timely},
    {'field': 'complaint_what_happened', 'value': complaint_what_happened},
    {'field': 'sub_issue', 'value': sub_issue},
    {'field': 'consumer_consent_provided', 'value': consumer_consent_provided},
    {'field': '_type', 'value': _type}
  ], recursive := true) FROM flat
)
SELECT field, count(*) AS rows, count(*) - count(value) AS nulls,
       sum(CASE WHEN value = '' THEN 1 ELSE 0 END) AS empties, count(DISTINCT value) AS distinct_values
FROM long GROUP BY field
UNION ALL
SELECT '_score', count(*), count(*) - count(_score), 0, count(DISTINCT _score) FROM flat
