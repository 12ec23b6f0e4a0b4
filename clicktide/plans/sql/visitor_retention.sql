-- Each day's new visitors, and how many of them view pages on later days.
WITH visits AS (
    SELECT DISTINCT user_id, DATE '1970-01-01' + floor(epoch_s / 86400)::INT AS visit_day
    FROM behavior_events
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_day) AS cohort_size
    FROM (SELECT user_id, min(visit_day) AS cohort_day FROM visits GROUP BY user_id)
)
SELECT cohort_day, (visit_day - cohort_day)::INT AS days_later, count(*) AS visitors, cohort_size,
       count(*) / cohort_size AS share
FROM visits JOIN cohorts USING (user_id)
GROUP BY cohort_day, days_later, cohort_size
