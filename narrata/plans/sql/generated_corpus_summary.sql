SELECT theme, count(*) AS rows, count(DISTINCT complaint) AS distinct_texts,
       count(*) - count(DISTINCT complaint) AS repeated_rows,
       sum(octet_length(encode(theme)) + octet_length(encode(complaint))) AS bytes,
       max(length(complaint)) AS max_chars
FROM generated_complaints GROUP BY theme
