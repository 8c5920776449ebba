"""DuckDB SQL equivalents of the queries in :mod:`stargauge.queries.evaluation`."""

from stargauge.queries.recommendations_sql import RECOMMEND_UNSEEN
from stargauge.queries.shared_sql import (
    DEFAULT_MODEL,
    EVENTS,
    USABLE_RATINGS,
    join_effects_sql,
    ends,
    fitted,
    rms_sql,
)

_FEATURES = r"""unnest(['none', 'genres', 'release_year', 'month', 'weekday']) AS feature,
    unnest([NULL, genres, nullif(regexp_extract(title, '\(([0-9]{4})\) *$', 1), ''),
        month(rated_at AT TIME ZONE 'UTC')::VARCHAR, isodow(rated_at AT TIME ZONE 'UTC')::VARCHAR])
        AS value"""

TEMPORAL_BACKTEST = f"""WITH {USABLE_RATINGS},
dated AS (
    SELECT *, year(rated_at AT TIME ZONE 'UTC')::INT AS year
    FROM usable WHERE rated_at IS NOT NULL),
past AS (
    SELECT years.year, user_id, item_id, [genres] AS genres, rating
    FROM (SELECT DISTINCT year FROM dated) AS years JOIN dated ON dated.year < years.year),
means AS (SELECT year, count(*) AS n_train, avg(rating) AS mu FROM past GROUP BY year),
items AS (
    SELECT year, item_id, sum(rating - mu) / (count(*) + 3) AS b_i
    FROM past JOIN means USING (year) GROUP BY year, item_id),
users AS (
    SELECT year, user_id, sum(rating - mu - b_i) / (count(*) + 3) AS b_u
    FROM past JOIN means USING (year) JOIN items USING (year, item_id) GROUP BY year, user_id),
kinds AS (
    SELECT year, genres, sum(rating - mu - b_i - b_u) / (count(*) + 3) AS b_g
    FROM past JOIN means USING (year) JOIN items USING (year, item_id)
    JOIN users USING (year, user_id) GROUP BY year, genres)
SELECT year, n_train, count(*) AS n_rows, count(b_i + b_u) AS n_scored,
    {rms_sql("rating - mu - b_i - b_u - b_g")} AS rmse,
    {rms_sql("CASE WHEN b_i + b_u IS NOT NULL THEN rating - mu END")} AS rmse_mean
FROM (SELECT * REPLACE ([genres] AS genres) FROM dated) JOIN means USING (year)
LEFT JOIN items USING (year, item_id) LEFT JOIN users USING (year, user_id)
LEFT JOIN kinds USING (year, genres) GROUP BY year, n_train"""

COLD_START_ERROR = f"""WITH {DEFAULT_MODEL}, {EVENTS}
SELECT CASE WHEN b_u IS NULL AND b_i IS NULL THEN 'both_new' WHEN b_u IS NULL THEN 'new_user'
        WHEN b_i IS NULL THEN 'new_item' ELSE 'warm' END AS segment,
    count(*) AS n,
    {rms_sql("rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0) - coalesce(b_g, 0)")} AS rmse,
    {rms_sql("rating - mu")} AS rmse_mean
FROM {join_effects_sql("feed_events", how="LEFT")} GROUP BY segment"""

ERROR_BY_SUPPORT = f"""WITH {USABLE_RATINGS}, {EVENTS}, {fitted("usable", "VALUES (0), (3)")}
SELECT subject, pow(2, floor(log2(n)))::BIGINT AS support,
    count(*) FILTER (strength = 0) AS n_scored,
    {rms_sql("CASE WHEN strength = 0 THEN error END")} AS rmse_raw,
    {rms_sql("CASE WHEN strength = 3 THEN error END")} AS rmse_regularized
FROM (
    SELECT strength, rating - mu - b_i - b_u AS error, unnest(['item', 'user']) AS subject,
        unnest([n_item, n_user]) AS n
    FROM {join_effects_sql("feed_events")})
GROUP BY subject, support"""

PREDICTION_CALIBRATION = f"""WITH {DEFAULT_MODEL}, {EVENTS}
SELECT floor(round(prediction, 9) * 2) / 2 AS bin_lo, count(*) AS n,
    avg(prediction) AS mean_prediction, avg(rating) AS mean_rating,
    {rms_sql("rating - prediction")} AS rmse
FROM (SELECT rating, mu + b_i + b_u + b_g AS prediction FROM {join_effects_sql("feed_events")})
GROUP BY bin_lo"""

RANKING_QUALITY = f"""WITH {DEFAULT_MODEL}, {EVENTS},
verdicts AS (
    SELECT user_id, round(avg(rating), 9) AS verdict, round(max(b_i + b_g), 9) AS score
    FROM {join_effects_sql("feed_events")} GROUP BY user_id, item_id)
SELECT liked.user_id, count(*) AS n_pairs, count(*) FILTER (liked.score > other.score) AS n_agree,
    count(*) FILTER (liked.score = other.score) AS n_tied,
    (n_agree + n_tied / 2) / n_pairs AS accuracy
FROM verdicts AS liked JOIN verdicts AS other
    ON liked.user_id = other.user_id AND liked.verdict > other.verdict
GROUP BY liked.user_id"""

DRIFTING_ITEMS = f"""WITH {DEFAULT_MODEL}, {EVENTS},
drifts AS (
    SELECT item_id, title, count(*) AS n,
        sum(rating - mu - b_i - b_u - b_g) / (count(*) + 3) AS drift
    FROM {join_effects_sql("feed_events")} GROUP BY item_id, title)
SELECT side, rank, item_id, drift, n, title FROM {ends("drifts", "item_id", "drift")}"""

RECOMMENDATION_OUTCOMES = f"""WITH {EVENTS}, lists AS ({RECOMMEND_UNSEEN}),
verdicts AS (SELECT user_id, item_id, avg(rating) AS rating FROM feed_events GROUP BY ALL)
SELECT rank, count(*) AS n_recommended, count(rating) AS n_rated,
    avg(prediction) FILTER (rating IS NOT NULL) AS mean_prediction, avg(rating) AS mean_rating
FROM lists LEFT JOIN verdicts USING (user_id, item_id) GROUP BY rank"""

POPULARITY_EFFECT = f"""WITH {DEFAULT_MODEL}, {EVENTS},
item_bands AS (SELECT item_id, pow(2, floor(log2(n_item)))::BIGINT AS band FROM model_items),
training AS (SELECT * FROM {join_effects_sql("usable")} JOIN item_bands USING (item_id)),
bands AS (
    SELECT band, count(DISTINCT item_id) AS n_items, count(*) AS n,
        sum(rating - mu) / (count(*) + 3) AS b_p
    FROM training GROUP BY band),
items AS (
    SELECT item_id, sum(rating - mu - b_p) / (count(*) + 3) AS of_item
    FROM training JOIN bands USING (band) GROUP BY item_id),
users AS (
    SELECT user_id, sum(rating - mu - b_p - of_item) / (count(*) + 3) AS of_user
    FROM training JOIN bands USING (band) JOIN items USING (item_id) GROUP BY user_id)
SELECT band, n_items, n, b_p, count(rating) AS n_scored,
    {rms_sql("rating - mu - b_i - b_u")} AS rmse_plain,
    {rms_sql("rating - mu - b_p - of_item - of_user")} AS rmse_extended
FROM bands LEFT JOIN (
    SELECT * FROM {join_effects_sql("feed_events")} JOIN item_bands USING (item_id)
    JOIN items USING (item_id) JOIN users USING (user_id)) USING (band)
GROUP BY band, n_items, n, b_p"""

EXTRA_EFFECTS_COMPARISON = f"""WITH {DEFAULT_MODEL}, {EVENTS},
effects AS (
    SELECT feature, [value] AS value, sum(residual) / (count(*) + 3) AS effect
    FROM (SELECT rating - mu - b_i - b_u AS residual, {_FEATURES} FROM {join_effects_sql("usable")})
    WHERE feature <> 'none' GROUP BY ALL),
scored AS (
    SELECT feature, [value] AS value, residual
    FROM (SELECT rating - mu - b_i - b_u AS residual, {_FEATURES} FROM {join_effects_sql("feed_events")}))
SELECT feature, (SELECT count(*) FROM effects WHERE effects.feature = tried.feature) AS n_groups,
    count(residual) AS n_scored, {rms_sql("residual - coalesce(effect, 0)")} AS rmse
FROM (SELECT unnest(['none', 'genres', 'release_year', 'month', 'weekday']) AS feature) AS tried
LEFT JOIN scored USING (feature) LEFT JOIN effects USING (feature, value) GROUP BY feature"""

# Bounds for each approx_error_quantiles estimate, allowing a rank error of 0.2% in either direction.
ERROR_QUANTILE_BOUNDS = f"""WITH {DEFAULT_MODEL}
SELECT genres, n, name, errors[greatest(floor((q - 0.002) * n), 1)::BIGINT] AS lo,
    errors[least(ceil((q + 0.002) * n), n)::BIGINT] AS hi
FROM (
    SELECT genres, count(*) AS n, list_sort(list(abs(rating - mu - b_i - b_u - b_g))) AS errors,
        unnest(['p50', 'p90', 'p99']) AS name, unnest([0.5, 0.9, 0.99]) AS q
    FROM {join_effects_sql("usable")} GROUP BY genres)"""

# Exact RMSE values for bootstrap_rmse_interval, with standard errors from the delta method.
RMSE_STANDARD_ERRORS = f"""WITH {DEFAULT_MODEL}, {EVENTS},
users AS (
    SELECT method, count(*) AS k, sum(error * error) AS squares
    FROM (
        SELECT user_id, unnest(['mean', 'item', 'item_user']) AS method,
            unnest([rating - mu, rating - mu - b_i, rating - mu - b_i - b_u]) AS error
        FROM {join_effects_sql("feed_events")})
    GROUP BY method, user_id),
overall AS (
    SELECT method, sum(k)::BIGINT AS n_scored, sqrt(sum(squares) / sum(k)) AS rmse
    FROM users GROUP BY method)
SELECT method, n_scored, rmse,
    sqrt(sum(pow(squares - k * rmse * rmse, 2))) / (2 * rmse * n_scored) AS se
FROM users JOIN overall USING (method) GROUP BY method, n_scored, rmse"""
