"""Language detection, sentiment scoring and product category classification for stored posts."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from crawlweave.functions import sql, text, times
from crawlweave.mapping.post_mapper import PostMapper
from crawlweave.operators import classifier
from crawlweave.operators.classifier import TrainingOptions
from crawlweave.operators.grouping import union_all
from crawlweave.operators.joins import anti_join
from crawlweave.operators.small_tables import create_literal_df
from crawlweave.operators.text_scores import (
    detect_languages,
    learn_polarities,
    score_sentiment,
    score_sentiment_with_modifiers,
)
from crawlweave.session import materialize, staged
from crawlweave.settings import DEFAULT_RUN_TIME
from crawlweave.sinks.warehouse import Warehouse
from crawlweave.sources.lexicon import read_lexicon, read_modifiers
from crawlweave.sources.raw_posts import read_valid_posts
from crawlweave.sources.stored_posts import (
    POST_KEY,
    read_latest_posts,
    read_stored_posts,
)
from crawlweave.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_HOLDOUT_START = date(2025, 6, 16)

# Few words are predictive of a category, so the rest are pruned. Nearly every trigram is predictive of a language.
CATEGORY_TRAINING = TrainingOptions("words", min_examples=3, significance=4.0)
LANGUAGE_TRAINING = TrainingOptions("trigrams")

# The provider's language label, or NULL if it is empty or 'un' (undetermined).
_PROVIDER_LANGUAGE = "if(text_language IN ('', 'un'), NULL, text_language)"


def detect_post_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored row with the language that has the most stop word matches, or 'unknown' on a tie or none."""
    posts = read_stored_posts(spark, data_dir, "platform", "row_id", "post_text")
    return detect_languages(posts, read_table(spark, data_dir, "lexicon"))


def score_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored row from -1 to 1 by the mean polarity of its words."""
    posts = read_stored_posts(spark, data_dir, "platform", "row_id", "post_text")
    return score_sentiment(posts, read_table(spark, data_dir, "lexicon"))


def brand_sentiment_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's weekly mean post sentiment, alongside the previous week's value."""
    posts = read_latest_posts(
        spark, data_dir, "competitor", "brand", "week_start", "post_text"
    )
    return (
        score_sentiment(posts, read_table(spark, data_dir, "lexicon"))
        .groupBy("competitor", "brand", "week_start")
        .agg(
            *sql.to_aliased_columns(
                posts="count(*)",
                scored_posts="count_if(scored_tokens > 0)",
                avg_sentiment="avg(sentiment_score)",
            )
        )
        .select(
            "*",
            *sql.to_aliased_columns(
                previous_avg_sentiment=times.previous_week_value(
                    "avg_sentiment", "competitor, brand"
                )
            ),
        )
    )


def _learn(
    posts: DataFrame, model_name: str, options: TrainingOptions, warehouse: Warehouse
) -> DataFrame:
    """Train and save a model on the ``is_training`` posts, and return predictions for the holdout set.

    The saved model's accuracy on the labelled holdout posts is appended to ``model_accuracy``.
    """
    model_table = warehouse.table(f"models/{model_name}")
    with staged(posts, "labelled-posts") as posts:
        model_table.replace(classifier.train(posts.filter("is_training"), options))
        holdout_df = posts.filter("NOT is_training").select(
            *POST_KEY, "label", "has_letter", "post_text"
        )
        predictions = materialize(
            classifier.predict(holdout_df, model_table.read()), "predictions"
        )
    evaluation_df = predictions.filter("label <> '' AND has_letter")
    count, accuracy = evaluation_df.selectExpr(
        "count(*)", "avg(int(prediction <=> label))"
    ).first()
    log.info(
        "the %s model has accuracy %s on %d held-out posts", model_name, accuracy, count
    )
    metrics = {
        "model": model_name,
        "load_name": model_table.loads()[-1].name,
        "held_out_posts": count,
        "accuracy": accuracy,
    }
    schema = "model string, load_name string, held_out_posts bigint, accuracy double"
    warehouse.table("model_accuracy").append(
        create_literal_df(warehouse.spark, [metrics], schema)
    )
    return predictions


def _read_labelled_posts(
    spark: SparkSession, data_dir: str, column: str, label: str, holdout_start: date
) -> DataFrame:
    is_training = f"{text.is_filled('label')} AND has_letter AND grouped_date < {sql.literal(holdout_start)}"
    return read_latest_posts(
        spark, data_dir, "post_text", "grouped_date", column
    ).select(
        *POST_KEY,
        "post_text",
        *sql.to_aliased_columns(
            label=label,
            has_letter=text.has_letter("post_text"),
            is_training=f"coalesce({is_training}, false)",
        ),
    )


def learn_post_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_start: date = DEFAULT_HOLDOUT_START,
) -> DataFrame:
    """Train a product category classifier on the words of older posts, and classify newer and unlabelled ones."""
    posts = _read_labelled_posts(
        spark, data_dir, "category", "category", holdout_start
    ).filter("has_letter")
    predictions = _learn(
        posts, "category", CATEGORY_TRAINING, Warehouse(spark, out_dir)
    )
    return predictions.selectExpr(
        *POST_KEY, "label AS category", "prediction AS predicted_category", "confidence"
    )


def learn_post_language(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_start: date = DEFAULT_HOLDOUT_START,
) -> DataFrame:
    """Train a language classifier on tiktok's own labels for older posts, and classify all other posts."""
    posts = _read_labelled_posts(
        spark, data_dir, "text_language", _PROVIDER_LANGUAGE, holdout_start
    )
    predictions = _learn(
        posts, "language", LANGUAGE_TRAINING, Warehouse(spark, out_dir)
    )
    language_expr = "coalesce(if(has_letter, prediction, NULL), 'unknown')"
    return predictions.selectExpr(
        *POST_KEY,
        "label AS provider_language",
        f"{language_expr} AS predicted_language",
    )


def categorize_landed_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Predict a category for each landed post that has text, and return it alongside the crawl's category.

    Uses the model that ``learn_post_category`` saved in ``out_dir``. If there is none, one is
    first trained on all the stored posts.
    """
    model_table = Warehouse(spark, out_dir).table("models/category")
    if not model_table.loads():
        training_df = _read_labelled_posts(
            spark, data_dir, "category", "category", date.max
        ).filter("is_training")
        model_table.replace(classifier.train(training_df, CATEGORY_TRAINING))
    post_text_expr = PostMapper.load(spark, data_dir, run_time).common_value(
        "post_text"
    )
    posts = read_valid_posts(spark, data_dir, content=post_text_expr).select(
        "row_id",
        "crawl_id",
        "platform",
        "category",
        sql.evaluate_once("post_text", "content"),
    )
    predictions = classifier.predict(
        posts.filter(text.has_letter("post_text")), model_table.read()
    )
    return predictions.withColumnRenamed("prediction", "predicted_category")


def score_open_vocabulary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stored post's language, and score its sentiment accounting for negation and intensifiers.

    No pretrained model is used. A character trigram language classifier is trained on posts labelled by their stop
    words or by the provider. The polarity of out-of-vocabulary words is inferred from the posts they occur in.
    Modifiers are read from the sentiment_modifiers table (word, factor), falling back to a built-in list.
    """
    lexicon = read_lexicon(spark, data_dir)
    modifiers = read_modifiers(spark, data_dir)
    latest_posts = read_latest_posts(spark, data_dir, "post_text", "text_language")
    posts = materialize(
        latest_posts.select(
            "*", *sql.to_aliased_columns(has_letter=text.has_letter("post_text"))
        ),
        "newest-posts",
    )
    texts = posts.select(*POST_KEY, "post_text")
    join_keys = list(POST_KEY)

    label_expr = f"coalesce(if(stopword_hits > 1, nullif(language, 'unknown'), NULL), {_PROVIDER_LANGUAGE}) AS label"
    examples = (
        posts.filter("has_letter")
        .join(detect_languages(texts, lexicon), join_keys)
        .selectExpr("post_text", label_expr)
    )
    model = materialize(
        classifier.train(examples.filter("label IS NOT NULL"), LANGUAGE_TRAINING),
        "model",
    )
    predictions = classifier.predict(posts.drop("text_language"), model)

    learned_lexicon = anti_join(learn_polarities(texts, lexicon), modifiers, ["word"])
    return predictions.join(
        score_sentiment_with_modifiers(
            texts, union_all([lexicon, learned_lexicon]), modifiers
        ),
        join_keys,
    ).selectExpr(
        *POST_KEY,
        "coalesce(if(has_letter, prediction, NULL), 'unknown') AS language",
        "if(has_letter, confidence, 0D) AS language_confidence",
        "scored_tokens",
        "sentiment_score",
    )
