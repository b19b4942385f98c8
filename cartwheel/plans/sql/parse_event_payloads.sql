-- Request bodies parsed into typed events; non-objects flagged with every field NULL.
WITH p AS (
  SELECT ingest_seq, received_at, CASE WHEN json_valid(payload) THEN payload END AS valid_json
  FROM event_payloads
), q AS (
  SELECT ingest_seq, received_at, coalesce(json_type(valid_json) = 'OBJECT', false) AS ok,
         CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS payload
  FROM p
), f AS (
  SELECT ingest_seq, received_at, ok,
    CASE WHEN ok AND json_type(payload, '$.event_id') = 'VARCHAR' THEN json_extract_string(payload, '$.event_id') END AS event_id,
    CASE WHEN ok AND json_type(payload, '$.event_type') = 'VARCHAR' THEN json_extract_string(payload, '$.event_type') END AS event_type,
    CASE WHEN ok AND json_type(payload, '$.timestamp') = 'VARCHAR' THEN json_extract_string(payload, '$.timestamp') END AS ts_text,
    CASE WHEN ok AND json_type(payload, '$.session_id') = 'VARCHAR' THEN json_extract_string(payload, '$.session_id') END AS session_id,
    CASE WHEN ok AND json_type(payload, '$.user_id') = 'VARCHAR' THEN json_extract_string(payload, '$.user_id') END AS user_id,
    CASE WHEN ok AND json_type(payload, '$.page_url') = 'VARCHAR' THEN json_extract_string(payload, '$.page_url') END AS page_url,
    CASE WHEN ok AND json_type(payload, '$.device_type') = 'VARCHAR' THEN json_extract_string(payload, '$.device_type') END AS device_type,
    CASE WHEN ok AND json_type(payload, '$.country') = 'VARCHAR' THEN json_extract_string(payload, '$.country') END AS country,
    CASE WHEN ok AND json_type(payload, '$.ip_address') = 'VARCHAR' THEN json_extract_string(payload, '$.ip_address') END AS ip_address,
    CASE WHEN ok AND json_type(payload, '$.product_id') = 'VARCHAR' THEN json_extract_string(payload, '$.product_id') END AS product_id,
    CASE WHEN ok AND json_type(payload, '$.category') = 'VARCHAR' THEN json_extract_string(payload, '$.category') END AS category,
    CASE WHEN ok AND json_type(payload, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
         THEN TRY_CAST(json_extract_string(payload, '$.price') AS DECIMAL(10,2)) END AS price,
    CASE WHEN ok AND json_type(payload, '$.quantity') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(json_extract_string(payload, '$.quantity') AS INTEGER)
         WHEN ok AND json_type(payload, '$.quantity') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(payload, '$.quantity'), '\s*[+-]?[0-9]+\s*')
           THEN TRY_CAST(trim(json_extract_string(payload, '$.quantity')) AS INTEGER) END AS quantity
  FROM q
)
SELECT ingest_seq, received_at, ok AS parse_ok, event_id, event_type, ts_text AS timestamp_text,
       CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
            THEN TRY_CAST(ts_text AS TIMESTAMPTZ) END AS event_time,
       session_id, user_id, page_url, device_type, country, ip_address, product_id, category, price, quantity
FROM f
