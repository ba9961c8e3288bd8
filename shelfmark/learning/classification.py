"""Classification of works into fields by title, to impute the field of works without topics.

The model is multinomial naive Bayes, stored as a table with one row per word and joined to the
titles, so the vocabulary size is not capped. Rows for the most frequent words are broadcast, and
the rest use a shuffle join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.text import fold_case_and_accents, words
from shelfmark.learning.splits import is_train, split
from shelfmark.operators.relations import get_latest_with_field
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import stage, stage_with_count
from shelfmark.session import get_shuffle_partitions
from shelfmark.sources.tables import read_tables

_SMOOTHING = 0.3
# Maximum (word, field) pairs to broadcast, about 20 MB. Affects the join strategy, not the result.
_MAX_BROADCAST_USES = 500_000


def classify_work_field(works: DataFrame, topics: DataFrame) -> DataFrame:
    """Predict the field of every current work that has a title, using naive Bayes on its words.

    The model is fitted on training rows only, so test rows measure accuracy. Candidates are the
    fields seen with at least one of the title's words; the fallback is the most frequent field.
    """
    documents, document_count = stage_with_count(
        get_latest_with_field(
            works, topics, words=words(fold_case_and_accents("title"))
        )
        .filter(F.col("words").isNotNull())
        .select(
            F.col("id").alias("work_id"),
            split("field_id").alias("split"),
            "field_id",
            "words",
        )
    )
    train = documents.filter(is_train())
    field_stats, field_count = stage_with_count(
        train.groupBy("field_id").agg(
            F.count("*").alias("titles"), F.sum(F.array_size("words")).alias("length")
        )
    )
    # Log-likelihood ratio of the word in this field, relative to a word unseen in the field.
    lift = _to_decimal(F.log1p(F.col("count") / _SMOOTHING)).alias("lift")
    model, vocab_size = stage_with_count(
        train.select("field_id", F.explode("words").alias("word"))
        .groupBy("word", "field_id")
        .count()
        .groupBy("word")
        .agg(
            F.collect_list(F.struct("field_id", lift)).alias("uses"),
            F.sum("count").alias("seen"),
        )
    )

    candidates = (
        _build_word_counts(
            documents, model, _MAX_BROADCAST_USES // max(field_count, 1), document_count
        )
        .groupBy("work_id")
        .agg(
            F.count("*").alias("known"), F.flatten(F.collect_list("uses")).alias("uses")
        )
        .select("work_id", "known", F.inline("uses"))
        .groupBy("work_id", "known", "field_id")
        .agg(F.sum("lift").alias("lift"))
    )
    unseen_log_prob = F.log(
        _SMOOTHING / (F.col("length") + _SMOOTHING * max(vocab_size, 1))
    )
    score = F.log("titles") + F.col("known") * unseen_log_prob + F.col("lift")
    predictions = (
        candidates.join(F.broadcast(field_stats), "field_id")
        .groupBy("work_id")
        .agg(F.min_by("field_id", F.struct(-score, "field_id")).alias("best"))
    )
    fallback_field = field_stats.select(
        F.min_by("field_id", F.struct(-F.col("titles"), "field_id"))
    ).scalar()
    return documents.join(predictions, "work_id", "left").select(
        "work_id",
        "split",
        "field_id",
        F.coalesce("best", fallback_field).alias("predicted_field_id"),
    )


def run_classify_work_field(spark: SparkSession, root: str) -> DataFrame:
    """Predict each work's field from its title, including works without topics."""
    return classify_work_field(*read_tables(spark, root, "works", "topics"))


def _build_word_counts(
    documents: DataFrame,
    model: DataFrame,
    max_broadcast_words: int,
    document_count: int,
) -> DataFrame:
    """Return ``work_id`` and ``uses`` for each in-vocabulary title word, partitioned by work.

    Frequent words occur in most fields, so their large arrays are joined only after the shuffle.
    """
    top_words = (
        model.select("word", "seen")
        .orderBy(F.desc("seen"), "word")
        .limit(max_broadcast_words)
    )
    broadcast_model = stage(model.join(F.broadcast(top_words), "word", "left_semi"))
    occurrences = documents.select("work_id", F.explode("words").alias("word"))
    rare_words = occurrences.join(
        F.broadcast(broadcast_model.select("word")), "word", "left_anti"
    )
    return (
        salted_join(rare_words, model.hint("merge"), "word", at_most=document_count)
        .select("work_id", F.col("uses").alias("rare_uses"))
        .unionByName(documents.select("work_id", "words"), allowMissingColumns=True)
        .repartition(get_shuffle_partitions(documents.sparkSession), "work_id")
        .withColumn("word", F.explode_outer("words"))
        .join(F.broadcast(broadcast_model), "word", "left")
        .select("work_id", F.coalesce("uses", "rare_uses").alias("uses"))
        .filter(F.col("uses").isNotNull())
    )


def _to_decimal(value: Column) -> Column:
    """Cast to decimal so that sums are order-independent and identical titles score the same."""
    return value.cast("decimal(8, 6)")
