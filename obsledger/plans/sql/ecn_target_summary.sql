-- Working, broken and offline ECN connectivity observations per target.
WITH cur AS (SELECT * FROM observations WHERE len(action_ids) > 0 AND action_ids[1].valid AND len(path) > 0
             AND list_has_any(conditions, ['ecn.connectivity.works', 'ecn.connectivity.broken', 'ecn.connectivity.offline'])),
g AS (SELECT path[-1] AS target,
             count(*) FILTER (WHERE list_contains(conditions, 'ecn.connectivity.works')) AS n_works,
             count(*) FILTER (WHERE list_contains(conditions, 'ecn.connectivity.broken')) AS n_broken,
             count(*) FILTER (WHERE list_contains(conditions, 'ecn.connectivity.offline')) AS n_offline,
             count(DISTINCT path[1]) AS n_sources
      FROM cur GROUP BY 1)
SELECT *, CASE WHEN n_works + n_broken > 0 THEN n_works / (n_works + n_broken) END AS works_share FROM g
