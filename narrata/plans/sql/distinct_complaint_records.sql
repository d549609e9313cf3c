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
)
SELECT *, count(*) AS copies FROM flat GROUP BY ALL
