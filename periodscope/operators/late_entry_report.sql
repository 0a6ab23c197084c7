SELECT edition, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE received_at >= make_timestamp(TRY_CAST(substr(edition, 1, 4) AS INTEGER) + 1, 1, 1, 0, 0, 0))
            AS BIGINT) AS late_entries,
       max(received_at) AS latest_received_at
FROM entries WHERE edition IS NOT NULL GROUP BY edition ORDER BY edition
