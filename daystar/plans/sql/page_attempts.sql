-- Attempts per page, the latest status-200 attempt, and the latest attempt's status.
SELECT feed, partition_key, page_offset, CAST(count(*) AS BIGINT) AS attempts,
       arg_max(payload_id, (requested_at, payload_id)) FILTER (WHERE http_status = 200) AS counting_payload_id,
       arg_max(http_status, (requested_at, payload_id)) AS last_status
FROM feed_payloads GROUP BY feed, partition_key, page_offset
