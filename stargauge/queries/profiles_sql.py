"""DuckDB SQL equivalents of the queries in :mod:`stargauge.queries.profiles`."""

from stargauge.queries.shared_sql import ITEM_LABELS, RAW_MODEL, SPLITS, USABLE_RATINGS

GLOBAL_MEAN = (
    f"WITH {USABLE_RATINGS} SELECT count(*) AS n, avg(rating) AS mu FROM usable"
)

DATASET_SUMMARY = f"""WITH {USABLE_RATINGS}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT item_id) AS n_items, count(DISTINCT [genres]) AS n_genres,
    count(DISTINCT [user_id, item_id]) AS n_pairs, avg(rating) AS mu, stddev_pop(rating) AS rmse
FROM usable"""

KEY_COUNTS = f"""WITH {USABLE_RATINGS}
SELECT 'item' AS subject, item_id::VARCHAR AS label, count(*) AS n FROM usable GROUP BY item_id
UNION ALL SELECT 'user', user_id::VARCHAR, count(*) FROM usable GROUP BY user_id
UNION ALL SELECT 'genres', genres, count(*) FROM usable GROUP BY genres"""

ITEM_MEAN = f"WITH {USABLE_RATINGS} SELECT item_id, avg(rating) AS mean_rating FROM usable GROUP BY item_id"

ITEM_POPULARITY = f"""WITH {USABLE_RATINGS}
SELECT item_id, title, count(*) AS n, avg(rating) AS mean_rating
FROM usable GROUP BY item_id, title"""

DISTINCT_TITLES = f"WITH {SPLITS} SELECT DISTINCT item_id, title FROM dev"

HISTOGRAM_AUTO = f"""WITH {RAW_MODEL},
points AS (
    SELECT 'item_mean' AS subject, avg(rating) AS x FROM usable GROUP BY item_id
    UNION ALL SELECT 'user_effect', b_u FROM model_users
    UNION ALL SELECT 'user_activity', n_user FROM model_users
    UNION ALL SELECT 'genre_effect', b_g FROM model_genres),
widths AS (
    SELECT subject, min(x) AS smallest, if(max(x) - min(x) < 1e-9, 0, (max(x) - min(x)) / 29) AS w
    FROM points GROUP BY subject),
bins AS (
    SELECT *, if(w = 0, smallest, (floor(smallest / w - 0.5) + 0.5) * w) + (bin - 1) * w AS lo
    FROM (SELECT *, unnest(range(1, if(w = 0, 2, 31)))::INT AS bin FROM widths))
SELECT subject, bin, lo, lo + w AS hi,
    count(*) FILTER (w = 0 OR (bin = 1 OR x > lo + 1e-8 * w) AND x <= lo + w + 1e-8 * w) AS n
FROM bins JOIN points USING (subject) GROUP BY subject, bin, lo, w"""

HISTOGRAM_BREAKS = f"""WITH {USABLE_RATINGS},
activity AS (SELECT count(*) AS x FROM usable GROUP BY user_id),
bins AS (SELECT range::INT AS bin, 5 * (bin - 1) AS lo, 5 * bin AS hi FROM range(1, 51))
SELECT bin, lo, hi, count(x) AS n
FROM bins LEFT JOIN activity ON x > lo AND x <= hi GROUP BY bin, lo, hi"""

AUDIT_RATINGS = """WITH counts AS (
    SELECT count(*) AS n_rows, count(*) FILTER (rating IS NULL) AS null_rating,
        count(*) FILTER (NOT isfinite(rating)) AS not_finite,
        count(*) FILTER (isfinite(rating)
            AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS off_scale,
        count(*) FILTER (rated_at IS NULL) AS null_time,
        count(*) FILTER (item_id NOT IN (SELECT item_id FROM movies)) AS unlisted_item,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_row,
        count(*) - count(DISTINCT [user_id, item_id]) AS repeated_pair
    FROM ratings)
SELECT fault, n, n / nullif(n_rows, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME fault VALUE n)"""

# Exact values for the counts that approx_audience estimates.
EXACT_AUDIENCE = f"""WITH {USABLE_RATINGS}, {ITEM_LABELS}
SELECT label, period, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM (
    SELECT *, unnest([year(rated_at AT TIME ZONE 'UTC')::VARCHAR, 'all']) AS period
    FROM usable JOIN item_labels USING (item_id) WHERE rated_at IS NOT NULL)
GROUP BY label, period"""

POPULARITY_FEEDBACK = """WITH dated AS (
    SELECT item_id, rating, year(rated_at AT TIME ZONE 'UTC')::INT AS year
    FROM ratings WHERE isfinite(rating) AND rated_at IS NOT NULL),
pasts AS (
    SELECT years.year, item_id, rating - avg(rating) OVER (PARTITION BY years.year) AS residual
    FROM (SELECT DISTINCT year FROM dated) years JOIN dated ON dated.year < years.year),
points AS (
    SELECT year, n, b, coalesce(k, 0) AS k
    FROM (SELECT year, item_id, count(*) AS n, round(sum(residual) / (count(*) + 3), 9) AS b
        FROM pasts GROUP BY ALL)
    LEFT JOIN (SELECT year, item_id, count(*) AS k FROM dated GROUP BY ALL) USING (year, item_id)),
ranked AS (
    SELECT year,
        rank() OVER (PARTITION BY year ORDER BY b) + count(*) OVER (PARTITION BY year, b) / 2 AS rb,
        rank() OVER (PARTITION BY year ORDER BY n) + count(*) OVER (PARTITION BY year, n) / 2 AS rn,
        rank() OVER (PARTITION BY year ORDER BY k) + count(*) OVER (PARTITION BY year, k) / 2 AS rk
    FROM points),
correlated AS (
    SELECT year, count(*) AS n_items, nullif(corr(rb, rk), 'NaN') AS x,
        nullif(corr(rb, rn), 'NaN') AS y, nullif(corr(rn, rk), 'NaN') AS z,
        (1 - y * y) * (1 - z * z) AS unexplained
    FROM ranked GROUP BY year)
SELECT year, n_items, x AS rho_effect_next, y AS rho_effect_past, z AS rho_past_next,
    CASE WHEN unexplained >= 1e-12 THEN (x - y * z) / sqrt(unexplained) END AS rho_partial
FROM correlated"""
