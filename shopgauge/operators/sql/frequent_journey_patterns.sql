WITH RECURSIVE pauses AS (
    SELECT *, row_number() OVER timeline AS place,
           event_ts > lag(event_ts) OVER timeline + INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT * FROM shop_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL)
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts, event_id)
),
numbered AS (
    SELECT user_id, place, event_type,
           count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY place) AS visit
    FROM pauses
),
visits AS (
    SELECT user_id, visit, min(place) FILTER (event_type = 'purchase') AS bought_at
    FROM numbered
    GROUP BY ALL
),
matches (user_id, visit, bought_at, steps, ended_at) AS (
    SELECT *, []::VARCHAR[], 0::BIGINT FROM visits
    UNION ALL
    SELECT user_id, visit, bought_at, list_append(steps, event_type), min(place)
    FROM matches JOIN numbered USING (user_id, visit)
    WHERE len(steps) < 5 AND event_type IS NOT NULL
      AND place > ended_at AND (bought_at IS NULL OR place < bought_at)
    GROUP BY ALL
)
SELECT steps[1] AS step_1, steps[2] AS step_2, steps[3] AS step_3, steps[4] AS step_4,
       steps[5] AS step_5, count(*) AS sessions, count(bought_at) AS purchase_sessions,
       purchase_sessions / sessions / (SELECT nullif(count(bought_at), 0) / count(*) FROM visits)
           AS purchase_lift
FROM matches
WHERE len(steps) > 0
GROUP BY steps
HAVING 1000 * sessions >= (SELECT count(*) FROM visits)
