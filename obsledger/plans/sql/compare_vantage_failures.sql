-- Failed probes per vantage beside those to expect from other vantages' probes of the same targets.
WITH marks AS (
    SELECT upload_ids[1] AS upload_id, action_id, action FROM actions WHERE action IN ('upload', 'marked_valid', 'marked_invalid')
), live AS (
    SELECT upload_id FROM marks GROUP BY 1
    HAVING bool_or(action = 'upload') AND arg_max(action, action_id) <> 'marked_invalid'
), named AS (
    SELECT path, seq_key, CASE WHEN json_valid(extra) AND json_type(extra::JSON, '$.vantage') = 'VARCHAR'
                               THEN extra::JSON->>'$.vantage' END AS vantage
    FROM uploads JOIN live USING (upload_id) WHERE complete
), lines AS (
    SELECT vantage, unnest(string_split(replace(replace(p.content::VARCHAR, '\x22', '"'), '\x27', ''''), '\x0A')) AS line
    FROM named u JOIN payloads p ON p.path = u.path AND p.entry_key IS NOT DISTINCT FROM u.seq_key WHERE vantage IS NOT NULL
), probes AS (
    SELECT vantage, line::JSON AS j FROM lines WHERE json_valid(line)
), seen AS (
    SELECT vantage, j->>'$.dip' AS dip, ((j->>'$.ok') = 'false')::INT AS failed FROM probes
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.dip') = 'VARCHAR' AND json_type(j, '$.ok') = 'BOOLEAN'
), own AS (
    SELECT vantage, dip, count(*) AS n, sum(failed) AS f FROM seen GROUP BY ALL
), others AS (
    SELECT a.vantage, a.dip, a.n, a.f, sum(b.f) / sum(b.n) AS share
    FROM own a JOIN own b ON a.dip = b.dip AND a.vantage <> b.vantage GROUP BY ALL
)
SELECT vantage, sum(n) AS n_probes, sum(f) AS n_failed, sum(n * share) AS expected_failed FROM others GROUP BY vantage
