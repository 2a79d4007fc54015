-- Outages per target: broken observations without a working one between them.
WITH seen AS (
    SELECT path[-1] AS target, path[1] AS source, time_from AS t, list_contains(conditions, 'ecn.connectivity.works') AS works
    FROM observations
    WHERE action_ids[1].valid AND path[-1] NOT IN ('', '*')
      AND list_contains(conditions, 'ecn.connectivity.broken') <> list_contains(conditions, 'ecn.connectivity.works')
), working AS (
    SELECT DISTINCT target, t FROM seen WHERE works
), broken AS (
    SELECT target, source, t, (SELECT max(w.t) FROM working w WHERE w.target = s.target AND w.t < s.t) AS last_working,
           (SELECT min(w.t) FROM working w WHERE w.target = s.target AND w.t > s.t) AS recovered
    FROM seen s WHERE NOT works AND NOT EXISTS (SELECT 1 FROM working w WHERE w.target = s.target AND w.t = s.t)
)
SELECT target, min(t) AS first_broken, max(t) AS last_broken, last_working, recovered, count(*) AS n_broken, count(DISTINCT source) AS n_sources
FROM broken GROUP BY target, last_working, recovered
