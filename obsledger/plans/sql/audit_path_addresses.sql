-- Path elements that are not dotted-quad IPv4 addresses, with occurrence counts.
WITH e AS (SELECT obs_id, unnest(path) AS element FROM observations)
SELECT element, count(*) AS n_occurrences, count(DISTINCT obs_id) AS n_observations FROM e
WHERE element IS NULL OR NOT regexp_full_match(element,
    '([01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])\.([01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])\.([01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])\.([01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])')
GROUP BY element
