"""A naive Bayes text classifier that stores its model as a table, so it scales to any number of features and labels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from crawlweave.functions import sql, text
from crawlweave.operators.grouping import union_all
from crawlweave.operators.joins import look_up
from crawlweave.operators.small_tables import collect_at_most
from crawlweave.session import materialize

FEATURES = {"words": text.tokens, "trigrams": text.letter_trigrams}

# Log weights are stored as fixed-point integers. Their sums are then exact in any order, so identical
# texts get identical predictions regardless of partitioning.
_FIXED_POINT_SCALE = 1_000_000

# Appended to the features of every text.
_BIAS_FEATURE = "''"


@dataclass(frozen=True)
class TrainingOptions:
    """Training hyperparameters.

    ``smoothing`` is the pseudo-count that shrinks each feature's label distribution toward the class priors.
    A feature is selected if its chi-squared statistic per degree of freedom is at least ``significance``.
    """

    features: str = "words"
    smoothing: float = 10.0
    min_examples: int = 1
    significance: float = 0.0


def _explode_features(kind: str) -> str:
    return f"explode_outer(array_append(array_distinct({FEATURES[kind]('post_text')}), {_BIAS_FEATURE})) AS feature"


def train(examples: DataFrame, options: TrainingOptions) -> DataFrame:
    """Train a model on the ``post_text`` and ``label`` columns.

    The model has a ``weight`` for each co-occurring ``feature`` and ``label``, along with the label's class
    prior in ``share``. All other pairs have an implicit weight of zero. The bias feature maps to the majority
    class, which no label without a weight can outscore.
    """
    counts = (
        examples.selectExpr("label", _explode_features(options.features))
        .groupBy("feature", "label")
        .count()
    )
    counts = materialize(counts, "feature-counts")
    label_counts = counts.filter(f"feature = {_BIAS_FEATURE}")
    num_labels, num_examples = label_counts.selectExpr(
        "count(*)", "coalesce(sum(count), 1)"
    ).first()
    priors = label_counts.selectExpr("label", f"count / {num_examples} AS share")
    pair_counts = counts.filter(f"feature <> {_BIAS_FEATURE}").join(priors, "label")
    chi_squared = "greatest(0, sum(count / share * count) / sum(count) - sum(count))"
    selected_features = (
        pair_counts.groupBy("feature")
        .agg(*sql.to_aliased_columns(seen="sum(count)", chi_squared=chi_squared))
        .filter(
            f"seen >= {options.min_examples} AND chi_squared >= {options.significance * (num_labels - 1)}"
        )
    )
    weight_expr = f"bigint({_FIXED_POINT_SCALE} * log1p(count / share / {sql.literal(options.smoothing)})) AS weight"
    weights = look_up(pair_counts, selected_features, ["feature"]).selectExpr(
        "feature", "label", "share", weight_expr
    )
    fallback = (
        priors.orderBy(-priors.share, "label")
        .limit(1)
        .selectExpr("*", f"{_BIAS_FEATURE} AS feature", "0L AS weight")
    )
    return union_all([weights, fallback]).selectExpr(
        "*", f"{sql.literal(options.features)} AS feature_kind"
    )


def predict(posts: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``post_text`` with ``prediction`` and ``confidence``. The other columns must form a unique key.

    A model without labels predicts null with confidence 0.
    """
    keys = [name for name in posts.columns if name != "post_text"]
    bias_rows = collect_at_most(
        model.filter(f"feature = {_BIAS_FEATURE}"), 1, "the model's fallback"
    )
    if not bias_rows:
        return posts.selectExpr(
            *keys, "cast(NULL AS string) AS prediction", "0D AS confidence"
        )
    best_candidate = "min(struct(-score AS cost, candidate))"
    # Labels with no matching feature contribute only their priors to the normalizing constant.
    unmatched_mass = (
        f"greatest(1 - covered, 0D) * exp(best.cost / {_FIXED_POINT_SCALE})"
    )
    normalizer = f"aggregate(scores, {unmatched_mass}, (so_far, score) -> so_far + exp((score + best.cost) / {_FIXED_POINT_SCALE}))"
    return (
        posts.selectExpr(*keys, _explode_features(bias_rows[0].feature_kind))
        .join(
            model.selectExpr("feature", "label AS candidate", "share", "weight"),
            "feature",
        )
        .groupBy(*keys, "candidate", "share")
        .agg(
            *sql.to_aliased_columns(
                score=f"bigint({_FIXED_POINT_SCALE} * ln(share)) + sum(weight)"
            )
        )
        .groupBy(*keys)
        .agg(
            *sql.to_aliased_columns(
                best=best_candidate,
                covered="round(sum(share), 12)",
                scores="sort_array(collect_list(score))",
            )
        )
        .select(
            *keys,
            *sql.to_aliased_columns(
                prediction="best.candidate", confidence=f"1 / {normalizer}"
            ),
        )
    )
