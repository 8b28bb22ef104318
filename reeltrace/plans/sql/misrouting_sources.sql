-- What reeltrace.plans.routing.misrouting_sources returns.
SELECT *, misrouted_copies / judged_copies AS misrouted_share,
       misrouted_share / nullif(sum(misrouted_copies) OVER () / sum(judged_copies) OVER (), 0) AS lift
FROM (
    SELECT m.task.operator_code AS operator_code, m.task.profile_name AS profile_name, count(*) AS judged_copies,
           count(*) FILTER (misrouted) AS misrouted_copies
    FROM ${judged_copies} c JOIN ${matched_recordings} m USING (file_key)
    WHERE judged AND matched_by = 'guid'
    GROUP BY ALL
)
