-- Upload actions each observation derives from, following observation sources transitively.
WITH RECURSIVE base AS (
    SELECT obs_id, coalesce(sources.upl, []) AS upl, coalesce(sources.obs, []) AS parents FROM observations
),
edges AS (SELECT b.obs_id, p AS parent FROM (SELECT obs_id, unnest(parents) AS p FROM base) b
          WHERE p IN (SELECT obs_id FROM observations)),
reach(obs_id, anc, d) AS (
    SELECT obs_id, obs_id, 0 FROM base
    UNION
    SELECT r.obs_id, e.parent, r.d + 1 FROM reach r JOIN edges e ON e.obs_id = r.anc
    WHERE r.d < 64
),
ups AS (SELECT r.obs_id, list_sort(list_distinct(flatten(list(b.upl)))) AS ids
        FROM reach r JOIN base b ON b.obs_id = r.anc GROUP BY 1),
depth AS (SELECT r.obs_id, max(r.d + CASE WHEN len(b.parents) > 0 THEN 1 ELSE 0 END) AS dd
          FROM reach r JOIN base b ON b.obs_id = r.anc GROUP BY 1)
SELECT u.obs_id, u.ids AS upload_action_ids, d.dd::INT AS depth FROM ups u JOIN depth d USING (obs_id)
