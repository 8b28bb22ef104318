-- What reeltrace.plans.routing.misrouting_episodes returns.
WITH copies AS (SELECT *, registered_at::DATE AS day FROM ${judged_copies} WHERE judged AND registered_at IS NOT NULL),
bad_days AS (SELECT DISTINCT server_id, day FROM copies WHERE misrouted),
starts AS (FROM bad_days d WHERE NOT EXISTS (FROM bad_days e WHERE e.server_id = d.server_id AND e.day = d.day - 1))
SELECT c.server_id, s.day AS first_day, max(c.day) AS last_day, count(*) FILTER (misrouted) AS misrouted_copies,
       count(*) AS judged_copies, count(DISTINCT file_key) FILTER (misrouted) AS files
FROM (FROM copies SEMI JOIN bad_days USING (server_id, day)) c
ASOF JOIN starts s ON s.server_id = c.server_id AND c.day >= s.day
GROUP BY c.server_id, s.day
