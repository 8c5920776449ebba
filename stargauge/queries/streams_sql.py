"""DuckDB SQL batch equivalents of the queries in :mod:`stargauge.queries.streams`."""

from stargauge.queries.shared_sql import (
    DEFAULT_MODEL,
    EVENTS,
    PARSED_RATINGS,
    USABLE_RATINGS,
    join_effects_sql,
    rms_sql,
)

_EVENT_TIME = "coalesce(rated_at, received_at) AT TIME ZONE 'UTC'"

STREAM_INGEST_LINES = f"""WITH {PARSED_RATINGS}
SELECT file_name, count(*) FILTER (blank) AS n_blank, count(*) FILTER (accepted) AS n_accepted,
    count(*) FILTER (NOT blank AND NOT accepted) AS n_rejected, avg(rating) AS mean_rating,
    max(rated_at) AS last_rated_at
FROM parsed_ratings GROUP BY file_name"""

STREAM_LATEST_RATINGS = f"""WITH {EVENTS}
SELECT user_id, item_id, event_id, rating, rated_at FROM feed_events
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, event_id DESC)"""

STREAM_ITEM_EFFECTS = f"""WITH {USABLE_RATINGS}, {EVENTS},
everything AS (
    SELECT item_id, rating, false AS is_new FROM usable
    UNION ALL SELECT item_id, rating, true FROM feed_events)
SELECT item_id, count(*) AS n, count(*) FILTER (is_new) AS n_new,
    sum(rating - (SELECT avg(rating) FROM everything)) / (count(*) + 3) AS b_i
FROM everything GROUP BY item_id"""

STREAM_USER_EFFECTS = f"""WITH {DEFAULT_MODEL}, {EVENTS},
everything AS (
    SELECT user_id, item_id, rating, false AS is_new FROM usable
    UNION ALL SELECT user_id, item_id, rating, true FROM feed_events)
SELECT user_id, count(*) FILTER (NOT is_new) AS n_history, count(*) FILTER (is_new) AS n_new,
    sum(rating - (SELECT mu FROM model_mean) - coalesce(b_i, 0)) / (count(*) + 3) AS b_u
FROM everything LEFT JOIN model_items USING (item_id) GROUP BY user_id HAVING n_new > 0"""

STREAM_SCORE_REQUESTS = f"""WITH {DEFAULT_MODEL},
requests AS (SELECT * FROM score_requests LEFT JOIN movies USING (item_id))
SELECT request_id, mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(b_g, 0) AS prediction,
    b_u IS NOT NULL AS known_user, b_i IS NOT NULL AS known_item
FROM {join_effects_sql("requests", how="LEFT")}"""

STREAM_DAILY_ERROR = f"""WITH {DEFAULT_MODEL}, {EVENTS}
SELECT ({_EVENT_TIME})::DATE AS day, count(*) AS n,
    count(*) FILTER (received_at > rated_at + INTERVAL 24 HOUR) AS n_late,
    count(b_i + b_u) AS n_scored, {rms_sql("rating - mu - b_i - b_u - b_g")} AS rmse
FROM {join_effects_sql("feed_events", how="LEFT")} GROUP BY day"""

STREAM_WEEKLY_TOP_ITEMS = f"""WITH {EVENTS},
weekly AS (
    SELECT *, date_trunc('week', {_EVENT_TIME})::DATE AS week,
        avg(rating) OVER (PARTITION BY week) AS mu
    FROM feed_events),
effects AS (
    SELECT week, item_id, title, count(*) AS n, sum(rating - mu) / (count(*) + 3) AS b_i
    FROM weekly GROUP BY week, item_id, title)
SELECT week,
    row_number() OVER (PARTITION BY week ORDER BY round(b_i, 9) DESC, item_id)::INT AS rank,
    item_id, title, n, b_i
FROM effects QUALIFY rank <= 10"""

STREAM_REQUEST_OUTCOMES = f"""WITH {EVENTS}
SELECT request_id, count(event_id) AS n_events,
    first(event_id ORDER BY received_at, event_id) AS event_id,
    first(rating ORDER BY received_at, event_id) AS rating
FROM score_requests AS r LEFT JOIN feed_events AS e
    ON r.user_id = e.user_id AND r.item_id = e.item_id
    AND received_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOUR
GROUP BY request_id"""
