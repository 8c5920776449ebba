"""DuckDB SQL equivalents of the queries in :mod:`stargauge.queries.jobs`."""

from stargauge.queries.shared_sql import (
    DEFAULT_MODEL,
    EVENTS,
    FACTS,
    PARSED_ITEMS,
    PARSED_RATINGS,
    SPLITS,
    join_effects_sql,
    best_strength,
    error_curves_sql,
    ends,
    fitted,
    rms_sql,
    score,
    split,
)


def _size(subset: str) -> str:
    return f"""SELECT '{subset}' AS subset, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(DISTINCT item_id) AS n_items, count(DISTINCT [genres]) AS n_genres,
    avg(rating) AS mean_rating
FROM {subset}"""


def _ranking_sql(
    subject: str, table: str, key: str, effect_col: str, count_col: str
) -> str:
    return f"""SELECT '{subject}' AS subject, side, rank, {key}::VARCHAR AS label,
    {effect_col} AS effect, {count_col} AS n
FROM {ends(table, key, effect_col)}"""


def _candidate_model_sql(name: str, ratings_sql: str, catalogue: str) -> str:
    return f"""{name}_rows AS (
    SELECT * FROM ({ratings_sql}) LEFT JOIN {catalogue} USING (item_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, is_new DESC, rating DESC)),
{fitted(f"{name}_rows", 3, name)},
{name}_events AS (
    SELECT DISTINCT event_id, user_id, item_id, rating, genres
    FROM rating_feed LEFT JOIN {catalogue} USING (item_id) WHERE isfinite(rating)),
{name}_figures AS (
    SELECT '{name}' AS model, (SELECT count(*) FROM {name}_rows) AS n_train,
        count(n_item + n_user) AS n_warm,
        {rms_sql("rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0) - coalesce(b_g, 0)")} AS rmse
    FROM {join_effects_sql(f"{name}_events", name, "LEFT")})"""


def _preceding_window_sql(partition_clause: str = "") -> str:
    return f"""({partition_clause} ORDER BY epoch_us(rated_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


PREPARE_DATASETS = f"""WITH {FACTS}, {split("facts")}
{" UNION ALL ".join(map(_size, ["facts", "dev", "validation", "train", "test"]))}"""

RUN_ANALYSIS = f"""WITH {FACTS}, {split("facts")},
{error_curves_sql("on_test", "train", "test")}, {error_curves_sql("on_validation", "dev", "validation")}
{score("mean", "on_test", "mean", 0)}
UNION ALL {score("item", "on_test", "item", 0)}
UNION ALL {score("item_user", "on_test", "item_user", 0)}
UNION ALL {score("item_user_tuned", "on_test", "item_user")}
UNION ALL {score("item_user_genre_tuned", "on_test", "item_user_genre")}
UNION ALL {score("final", "on_validation", "item_user_genre")}"""

WRITE_REPORT_TABLES = f"""WITH {SPLITS}, {fitted("train", 0, "raw")}, {fitted("train", 3, "shrunk")}
{_ranking_sql("item", "raw_items", "item_id", "b_i", "n_item")}
UNION ALL {_ranking_sql("user", "raw_users", "user_id", "b_u", "n_user")}
UNION ALL {_ranking_sql("genres", "raw_genres", "genres", "b_g", "n_genres")}
UNION ALL {_ranking_sql("item_regularized", "shrunk_items", "item_id", "b_i", "n_item")}"""

TRAIN_MODEL = f"""WITH {SPLITS}, {error_curves_sql("on_test", "train", "test")},
{fitted("dev", f"SELECT coalesce({best_strength('on_test', 'item_user_genre')}, 0)")}
SELECT 'mu' AS term, NULL AS label, (SELECT count(*) FROM dev) AS n, mu AS effect,
    strength AS "lambda"
FROM model_mean
UNION ALL SELECT 'item', item_id::VARCHAR, n_item, b_i, strength FROM model_items
UNION ALL SELECT 'user', user_id::VARCHAR, n_user, b_u, strength FROM model_users
UNION ALL SELECT 'genres', genres, n_genres, b_g, strength FROM model_genres"""

PREDICT_RATINGS = f"""WITH {DEFAULT_MODEL},
requests AS (SELECT * FROM score_requests LEFT JOIN movies USING (item_id))
SELECT request_id, user_id, item_id, b_i, b_u, b_g, mu + b_i + b_u + b_g AS prediction
FROM {join_effects_sql("requests", how="LEFT")}"""

REPORT_FROM_FILES = f"""WITH {FACTS}, {split("facts")},
{error_curves_sql("on_test", "train", "test")}, {error_curves_sql("on_validation", "dev", "validation")}
SELECT 'item' AS curve, strength AS "lambda", n_scored, item AS rmse FROM on_test
UNION ALL SELECT 'item_user', strength, n_scored, item_user FROM on_test
UNION ALL SELECT 'item_user_genre', strength, n_scored, item_user_genre FROM on_test
UNION ALL SELECT 'final', strength, n_scored, item_user_genre FROM on_validation"""

RETRAIN_AND_PROMOTE = f"""WITH {PARSED_RATINGS}, {PARSED_ITEMS},
history AS (
    SELECT user_id, item_id, rating, rated_at, false AS is_new FROM ratings WHERE isfinite(rating)),
merged_items AS (
    SELECT item_id, genres FROM delivered_items
    UNION ALL SELECT item_id, genres FROM movies ANTI JOIN delivered_items USING (item_id)),
{_candidate_model_sql("current", "FROM history", "movies")},
{_candidate_model_sql("candidate", "FROM history UNION ALL SELECT *, true FROM delivered", "merged_items")}
SELECT *, row_number() OVER (ORDER BY round(rmse, 9) NULLS LAST, model <> 'current') = 1 AS serving
FROM (FROM current_figures UNION ALL FROM candidate_figures)"""

POINT_IN_TIME_EFFECTS = f"""WITH with_mean AS (
    SELECT user_id, item_id, rating, rated_at, avg(rating) OVER {_preceding_window_sql()} AS mu
    FROM ratings WHERE isfinite(rating) AND rated_at IS NOT NULL),
with_item AS (
    SELECT *, count(*) OVER past AS n_item,
        coalesce((sum(rating) OVER past - n_item * mu) / (n_item + 3), 0) AS b_i
    FROM with_mean WINDOW past AS {_preceding_window_sql("PARTITION BY item_id")})
SELECT user_id, item_id, rating, rated_at, n_item, count(*) OVER past AS n_user, mu, b_i,
    coalesce(sum(rating - mu - b_i) OVER past, 0) / (n_user + 3) AS b_u,
    mu + b_i + b_u AS prediction
FROM with_item WINDOW past AS {_preceding_window_sql("PARTITION BY user_id")}"""

# Point predictions used to fit the prediction intervals.
FEED_PREDICTIONS = f"""WITH {DEFAULT_MODEL}, {EVENTS}
SELECT event_id, rating, mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(b_g, 0) AS prediction
FROM {join_effects_sql("feed_events", how="LEFT")}"""
