-- Analyzers whose newest run used other code than their own.
WITH runs AS (SELECT analyzer_id, arg_max(struct_pack(u := code_url, v := code_version), action_id) AS c,
                     count(*) AS n FROM actions WHERE action = 'analyze' GROUP BY 1),
r AS (SELECT analyzer_id, c.u AS u, c.v AS v, n FROM runs)
SELECT r.analyzer_id, r.v AS run_code_version, an.code_version AS current_code_version, r.n AS n_hidden_runs
FROM r JOIN analyzers an USING (analyzer_id)
WHERE r.u IS DISTINCT FROM an.code_url OR r.v IS DISTINCT FROM an.code_version
