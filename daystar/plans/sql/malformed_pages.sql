-- Counting attempts whose body cannot be read for its feed.
WITH counting AS (
  SELECT * FROM feed_payloads p WHERE http_status = 200 AND payload_id = (
    SELECT arg_max(q.payload_id, (q.requested_at, q.payload_id)) FROM feed_payloads q
    WHERE q.http_status = 200 AND q.feed = p.feed AND q.partition_key = p.partition_key AND q.page_offset = p.page_offset)
)
SELECT payload_id, feed, partition_key, page_offset, requested_at FROM counting
WHERE body IS NOT NULL AND (
  (feed = 'arrests' AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'ARRAY'
       AND json_array_length(body::JSON) = len(list_filter(CAST(json_extract(body::JSON, '$[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT')) END, false))
  OR (feed = 'requests' AND NOT contains(split_part(body, chr(10), 1), 'unique_key')))
