-- How late uploads arrive after their data ends, per format and UTC day of the data's end.
WITH l AS (SELECT format, CAST(stop_time AS DATE) AS day,
                  (epoch_us(uploaded_at) - epoch_us(stop_time)) / 1e6 AS lag FROM uploads
           WHERE format IS NOT NULL AND stop_time IS NOT NULL)
SELECT format, day, count(*) AS n_uploads, quantile_disc(lag, 0.5)::DOUBLE AS median_lag_s,
       max(lag)::DOUBLE AS max_lag_s, count(*) FILTER (WHERE lag > 86400) AS n_late
FROM l GROUP BY 1, 2
