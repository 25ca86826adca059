-- Morning checks: an example of an analyst's file. :as_of is the time of the run.

CREATE OR REPLACE TEMPORARY VIEW shop_days AS
SELECT to_date(event_time) AS event_day,
       count(*) AS events,
       try_divide(count_if(event_type = 'purchase'), count_if(event_type = 'page_view')) AS conversion,
       sum(price) FILTER (WHERE event_type = 'purchase') AS revenue
FROM web_events
GROUP BY ALL;

-- Each day against the same weekday a week earlier.
SELECT today.*, try_divide(today.events, earlier.events) - 1 AS traffic_change
FROM shop_days AS today
LEFT JOIN shop_days AS earlier ON earlier.event_day = today.event_day - 7
ORDER BY today.event_day;

-- How fresh the dashboard is; every event type should be a few minutes old at most.
SELECT event_type,
       sum(event_count) AS events,
       timestampdiff(MINUTE, max(minute_start), :as_of) AS minutes_old
FROM minute_partials
GROUP BY event_type
ORDER BY events DESC;

-- The tables on which statements are slow.
SELECT main_table,
       count(*) AS statements,
       percentile_approx(duration_ms, 0.95) AS p95_ms
FROM query_log
GROUP BY main_table
ORDER BY p95_ms DESC;
