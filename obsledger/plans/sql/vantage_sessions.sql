-- Sessions of upload activity per vantage point, split by gaps over one hour.
WITH spans AS (
    SELECT json_extract_string(try_cast(extra AS JSON), '$.vantage') AS vantage, start_time AS start, stop_time AS stop
    FROM uploads WHERE json_valid(extra)
),
flagged AS (
    SELECT *, CASE WHEN max(stop) OVER (PARTITION BY vantage ORDER BY start, stop
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)  + INTERVAL 1 HOUR >= start
                   THEN 0 ELSE 1 END AS new_group
    FROM spans WHERE start IS NOT NULL AND stop IS NOT NULL AND start <= stop
),
grouped AS (
    SELECT *, sum(new_group) OVER (PARTITION BY vantage ORDER BY start, stop, new_group DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
    FROM flagged
)

SELECT vantage, min(start) AS start, max(stop) AS stop, count(*) AS n_uploads FROM grouped
WHERE vantage IS NOT NULL GROUP BY vantage, g
