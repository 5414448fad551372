WITH RECURSIVE seen AS (
    SELECT DISTINCT user_id, visitor_id FROM shop_events WHERE user_id IS NOT NULL
),
links AS (
    SELECT user_id AS a, min(user_id) OVER (PARTITION BY visitor_id) AS b
    FROM seen
    WHERE visitor_id IS NOT NULL
),
-- Only a user who shares no browser with a lesser one can be the least of a group.
reached (origin, user_id) AS (
    SELECT user_id, user_id FROM seen WHERE user_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT origin, b FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON a = user_id
),
members AS (
    SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_users
    FROM reached
    GROUP BY user_id
),
credited AS (
    SELECT group_id, count(DISTINCT event_id) AS anonymous_events
    FROM members
    JOIN seen USING (user_id)
    LEFT JOIN (SELECT visitor_id, event_id FROM shop_events WHERE user_id IS NULL)
        USING (visitor_id)
    GROUP BY ALL
)
FROM members JOIN credited USING (group_id)
