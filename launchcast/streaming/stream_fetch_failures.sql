-- Requests and failures per feed and UTC hour.
SELECT feed, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed, count(*) FILTER (status = 429) AS n_rate_limited,
       count(*) FILTER (status IS NULL) AS n_timed_out, n_failed / n_requests AS failure_rate
FROM (SELECT DISTINCT fetch_id, fetched_at, feed, status FROM responses)
GROUP BY feed, hour_start
