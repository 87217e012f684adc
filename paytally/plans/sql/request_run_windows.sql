-- Upload window of each requested run from its as-of date, granularity and job.
SELECT request_id,
       CASE WHEN job = 'card' THEN as_of
            WHEN job = 'summary' AND granularity = 'D' THEN as_of
            WHEN job = 'summary' AND granularity = 'W' THEN CAST(date_trunc('week', as_of) AS DATE) - 7
            WHEN job = 'summary' AND granularity = 'M' THEN CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE)
       END AS window_start,
       CASE WHEN job = 'card' THEN as_of
            WHEN job = 'summary' AND granularity = 'D' THEN as_of
            WHEN job = 'summary' AND granularity = 'W' THEN CAST(date_trunc('week', as_of) AS DATE) - 1
            WHEN job = 'summary' AND granularity = 'M' THEN CAST(date_trunc('month', as_of) AS DATE) - 1
       END AS window_end
FROM load_requests
