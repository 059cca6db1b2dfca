"""Segment users with k-means on their distribution of action types."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.functions.actions import has_user, action_type_predicates
from hourlake.operators.frames import cached, estimate_task_count
from hourlake.session import cut_lineage


def segment_users(
    actions: DataFrame, segment_count: int = 3, n_init: int = 3
) -> DataFrame:
    """Return each user's search, click, order and payment shares and zero-based ``segment``.

    Users with identical shares are fitted as one weighted point. K-means can converge to a poor
    local optimum, so the lowest-cost model of ``n_init`` runs is used.
    """
    predicates = {
        f"{action_type}_share": cond
        for action_type, cond in action_type_predicates().items()
    }
    users = cut_lineage(
        actions.filter(has_user())
        .groupBy("user_id")
        .agg(
            *(
                (F.count_if(cond) / F.count("*")).alias(name)
                for name, cond in predicates.items()
            )
        )
    )
    profiles = cut_lineage(users.groupBy(*predicates).count())
    if (profile_count := profiles.count()) < 2:
        return users.withColumn("segment", F.lit(0))

    assembler = VectorAssembler(inputCols=list(predicates), outputCol="features")
    kmeans = KMeans(
        k=min(segment_count, profile_count),
        weightCol="count",
        predictionCol="segment",
        tol=1e-3,
        maxIter=50,
    )
    with cached(
        assembler.transform(profiles).coalesce(estimate_task_count(profile_count))
    ) as points:
        models = [kmeans.setSeed(seed).fit(points) for seed in range(n_init)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(users)).drop("features")
