"""Item and user effects fitted jointly rather than sequentially.

The joint effects minimize the squared error plus ``strength`` times the sum of squared effects.
Given the item effects, each user effect has a closed form, so users can be eliminated. Conjugate
gradient solves the remaining item system in a few passes, where alternating updates take dozens.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.numeric import double
from stargauge.models.bias import DEFAULT_STRENGTH, USER, BiasModel
from stargauge.operators.blocks import in_blocks
from stargauge.operators.joins import stack
from stargauge.operators.linear import conjugate_gradient
from stargauge.sources.schemas import PAIR
from stargauge.sources.scratch import materialize

ACCURACY = 1e-3
# Allowance for floating-point summation error per rating. It matters only at billions of ratings.
ROUNDING_PER_ROW = 1e-14


def joint_effects(
    ratings: DataFrame, strength: float = DEFAULT_STRENGTH, max_error: float = ACCURACY
) -> DataFrame:
    """Return ``subject, id, n, effect, adjusted_mean``, each effect within ``max_error`` stars.

    The bound follows from diagonal dominance: each normal equation's diagonal exceeds the rest of
    its row by ``strength``, so no error exceeds the largest residual divided by ``strength``.
    """
    if strength <= 0:
        raise ValueError("the joint effects are unique only at a positive strength")
    user_model = BiasModel.fit(ratings, [USER], strength)
    n, value = F.count("*"), F.col("value")
    item_system = materialize(
        user_model.attach(ratings)
        .groupBy("item_id")
        .agg(
            n.alias("n"),
            F.sum(user_model.residual()).alias("rhs"),
            (n + strength - F.sum(1 / (F.col(USER.support) + strength))).alias(
                "diagonal"
            ),
            (max_error * strength / 2 + n * ROUNDING_PER_ROW).alias("tolerance"),
        )
    )
    # With these entries as matrix X, eliminating the users subtracts X'X from the item equations.
    scale = 1 / F.sqrt(F.col(USER.support) + strength)
    matrix_entries = user_model.attach(ratings).select(*PAIR, scale.alias("e"))
    vector_value = F.col("vector")[0]

    with in_blocks(matrix_entries, origin=ratings) as matrix:

        def multiply(item_values: DataFrame) -> DataFrame:
            gram_product = matrix.through_users(
                item_values.withColumn("vector", F.array(value))
            )
            product = (F.col("n") + strength) * value - vector_value
            joined_df = item_values.join(item_system, "item_id").join(
                gram_product, "item_id", "left"
            )
            return joined_df.select("item_id", product.alias("product"))

        solution = conjugate_gradient(item_system, "item_id", multiply)
        user_corrections = matrix.to_users(solution.withColumn("vector", F.array("x")))
        user_effects = materialize(
            user_model.effects[USER]
            .where(F.isnotnull("user_id"))
            .join(user_corrections, "user_id", "left")
            .withColumn(
                "effect",
                F.col(USER.effect) - vector_value / F.sqrt(F.col("n") + strength),
            )
            .select(F.col("user_id").alias("id"), "n", "effect")
        )
    item_effects = solution.select(
        F.col("item_id").alias("id"), "n", F.col("x").alias("effect")
    )
    effects = stack({"item": item_effects, "user": user_effects}, "subject")
    return effects.withColumn("adjusted_mean", double(user_model.mu) + F.col("effect"))
