"""DuckDB SQL equivalents of the queries in :mod:`stargauge.queries.tuning`."""

from stargauge.queries.shared_sql import (
    EVENTS,
    SPLITS,
    USABLE_RATINGS,
    join_effects_sql,
    best_strength,
    error_curves_sql,
    fitted,
    rms_sql,
    score,
)

_TEST_CURVE_CTES = f"{SPLITS}, {error_curves_sql('on_test', 'train', 'test')}"


def _build_sweep_sql(model: str) -> str:
    return f"""WITH {_TEST_CURVE_CTES}
SELECT strength AS "lambda", n_scored AS n_test, {model} AS rmse,
    strength IS NOT DISTINCT FROM {best_strength("on_test", model)} AS is_best
FROM on_test"""


def _build_fold_ctes(number: int) -> str:
    return f"""rest_{number} AS (SELECT * FROM folded WHERE fold <> {number}),
held_{number} AS (SELECT * FROM folded WHERE fold = {number}),
{error_curves_sql(f"fold_{number}", f"rest_{number}", f"held_{number}")}"""


MEAN_MODEL = f"""WITH {SPLITS}, overall AS (SELECT avg(rating) FROM train)
SELECT (FROM overall) AS mu, count(*) AS n, {rms_sql("rating - (FROM overall)")} AS rmse FROM test"""

RMSE = f"""WITH {SPLITS}, {fitted("train", 3)}
SELECT count(*) AS n, count(b_i) AS n_scored, {rms_sql("rating - mu - b_i")} AS rmse
FROM {join_effects_sql("test", how="LEFT")}"""

HOLDOUT_PREDICTIONS = f"""WITH {SPLITS}, {fitted("train", 0)}
SELECT user_id, item_id, rating, mu AS p_mean, mu + b_i AS p_item, mu + b_i + b_u AS p_item_user,
    mu + b_i + b_u + b_g AS p_item_user_genre
FROM {join_effects_sql("test", how="LEFT")}"""

SWEEP_ITEM = _build_sweep_sql("item")
SWEEP_ITEM_USER = _build_sweep_sql("item_user")
SWEEP_ITEM_USER_GENRE = _build_sweep_sql("item_user_genre")

BEST_LAMBDA = f"""WITH {_TEST_CURVE_CTES}
{score("item", "on_test", "item")}
UNION ALL {score("item_user", "on_test", "item_user")}
UNION ALL {score("item_user_genre", "on_test", "item_user_genre")}"""

MODEL_LEADERBOARD = f"""WITH {_TEST_CURVE_CTES}
SELECT 1 AS step, * FROM ({score("mean", "on_test", "mean", 0)})
UNION ALL SELECT 2, * FROM ({score("item", "on_test", "item", 0)})
UNION ALL SELECT 3, * FROM ({score("item_user", "on_test", "item_user", 0)})
UNION ALL SELECT 4, * FROM ({score("item_user_genre", "on_test", "item_user_genre", 0)})
UNION ALL SELECT 5, * FROM ({score("item_user_tuned", "on_test", "item_user")})
UNION ALL SELECT 6, * FROM ({score("item_user_genre_tuned", "on_test", "item_user_genre")})"""

REGULARIZATION_COMPARISON = f"""WITH {_TEST_CURVE_CTES}
{score("item_raw", "on_test", "item", 0)}
UNION ALL {score("item_regularized", "on_test", "item", 3)}
UNION ALL {score("item_tuned", "on_test", "item")}
UNION ALL {score("item_user_raw", "on_test", "item_user", 0)}
UNION ALL {score("item_user_tuned", "on_test", "item_user")}"""

FINAL_VALIDATION = f"""WITH {_TEST_CURVE_CTES}, {error_curves_sql("on_validation", "dev", "validation")}
SELECT strength AS "lambda", n_scored AS n_validation, item_user_genre AS rmse,
    strength IS NOT DISTINCT FROM {best_strength("on_validation", "item_user_genre")} AS is_minimum,
    strength IS NOT DISTINCT FROM {best_strength("on_test", "item_user_genre")} AS is_tuned
FROM on_validation"""

CROSS_VALIDATE_LAMBDA = f"""WITH {USABLE_RATINGS},
folded AS (
    SELECT *, ('0x' || md5('1986:' || user_id || ':' || item_id)[:8])::BIGINT % 5 AS fold
    FROM usable),
{", ".join(map(_build_fold_ctes, range(5)))},
figures AS (
    SELECT strength, sum(n_scored)::BIGINT AS n_scored, avg(item_user) AS mean_rmse,
        min(item_user) AS min_rmse, max(item_user) AS max_rmse
    FROM ({" UNION ALL ".join(f"FROM fold_{number}" for number in range(5))}) GROUP BY strength)
SELECT strength AS "lambda", * EXCLUDE (strength),
    strength IS NOT DISTINCT FROM {best_strength("figures", "mean_rmse")} AS is_best
FROM figures"""

SWEEP_SEPARATE_LAMBDAS = f"""WITH {USABLE_RATINGS}, {EVENTS},
{fitted("usable", "SELECT range::DOUBLE FROM range(11)")},
user_effects AS (
    SELECT strength, lambda_user, user_id, total / (n + lambda_user) AS effect
    FROM (
        SELECT strength, user_id, sum(rating - mu - b_i) AS total, count(*) AS n,
            unnest(range(11))::DOUBLE AS lambda_user
        FROM {join_effects_sql("usable")} GROUP BY strength, user_id)),
errors AS (
    SELECT strength, lambda_user, count(*) AS n, {rms_sql("rating - mu - b_i - effect")} AS rmse
    FROM {join_effects_sql("feed_events")} JOIN user_effects USING (strength, user_id)
    GROUP BY strength, lambda_user)
SELECT strength AS lambda_item, lambda_user, coalesce(n, 0) AS n_scored, rmse,
    rmse IS NOT NULL AND 1 = row_number() OVER (ORDER BY round(rmse, 9), strength, lambda_user)
        AS is_best
FROM (SELECT strength, unnest(range(11))::DOUBLE AS lambda_user FROM model_mean)
LEFT JOIN errors USING (strength, lambda_user)"""
