"""Citation count regression, used to identify works that are cited more than expected."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.works import (
    author_ids,
    is_open_access,
    main_source_id,
    topic_ids,
)
from shelfmark.learning.splits import is_train, split
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import stage, stage_with_metrics
from shelfmark.operators.versions import select_latest
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.tables import read_table

_ARRAY_COLUMNS = (
    "authorships",
    "locations",
    "topics",
    "concepts",
    "referenced_works",
    "grants",
)
# Smoothing: shrink each category's mean towards the global mean by adding this many average works.
_PRIOR_WORKS = 10
_RIDGE_PENALTY = 1e-3


def predict_citation_counts(works: DataFrame) -> DataFrame:
    """Return the ``actual`` and ``predicted`` ln(1 + citations) for each current work.

    Fits a ridge regression on the training rows. Features are array column lengths, open access
    status, and target encodings of the work's year, type, language, source, topics and authors.
    """
    numeric_features = {
        f"n_{name}": F.log1p(F.coalesce(F.array_size(name), F.lit(0)))
        for name in _ARRAY_COLUMNS
    }
    numeric_features["is_open"] = is_open_access().cast("double")
    categories = _category_columns()
    labelled = (
        select_latest(
            works,
            "cited_by_count",
            categories=F.array(*categories.values()),
            **numeric_features,
        )
        .filter(F.col("cited_by_count") >= 0)
        .withColumn("actual", F.log1p("cited_by_count"))
        .withColumn("split", split("actual"))
    )
    labelled, metrics = stage_with_metrics(
        labelled, works=F.count("*"), mean=F.avg(F.when(is_train(), F.col("actual")))
    )
    output_columns = [F.col("id").alias("work_id"), "split", "actual", "predicted"]
    if metrics["mean"] is None:
        return labelled.withColumn("predicted", F.lit(0.0)).select(*output_columns)

    encodings = _target_encode_categories(
        labelled, list(categories), metrics["mean"], metrics["works"]
    )
    features = stage(labelled.drop("categories").join(encodings, "id"))
    assembler = VectorAssembler(
        inputCols=[*numeric_features, *categories], outputCol="features"
    )
    features = assembler.transform(features)
    regression = LinearRegression(
        labelCol="actual",
        predictionCol="predicted",
        solver="normal",
        regParam=_RIDGE_PENALTY,
        standardization=False,
    )
    return (
        regression.fit(features.filter(is_train()))
        .transform(features)
        .select(*output_columns)
    )


def run_predict_citation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Predict citation counts to identify works that are cited more than expected."""
    return predict_citation_counts(read_table(spark, root, "works"))


def _category_columns() -> dict[str, Column]:
    """Map each categorical feature name to an array column of the work's values."""
    scalar_columns = {
        "by_year": F.col(YEAR),
        "by_decade": F.floor(F.col(YEAR) / 10),
        "by_type": F.col("type"),
        "by_language": F.col("language"),
        "by_source": main_source_id(),
    }
    array_columns = {
        name: F.array(F.concat_ws("", value)) for name, value in scalar_columns.items()
    }
    return array_columns | {"by_topics": topic_ids(), "by_authors": author_ids()}


def _target_encode_categories(
    labelled: DataFrame, feature_names: list[str], global_mean: float, work_count: int
) -> DataFrame:
    """Compute leave-one-out target encodings from training rows, centred on ``global_mean``.

    Excluding each work's own citation count from its features prevents target leakage.
    """
    memberships = labelled.select(
        "id",
        F.when(is_train(), F.col("actual") - global_mean).alias("own"),
        F.posexplode("categories").alias("kind", "category"),
    ).withColumn("category", F.explode("category"))
    category_stats = memberships.groupBy("kind", "category").agg(
        F.sum("own").alias("total"), F.count("own").alias("count")
    )
    leave_one_out_count = F.col("count") - F.col("own").isNotNull().cast("int")
    encoding = (F.zeroifnull("total") - F.zeroifnull("own")) / (
        leave_one_out_count + _PRIOR_WORKS
    )
    encoded_columns = [
        F.zeroifnull(F.avg(F.when(F.col("kind") == index, encoding))).alias(name)
        for index, name in enumerate(feature_names)
    ]
    joined = salted_join(
        memberships, category_stats, ["kind", "category"], at_most=work_count
    )
    return joined.groupBy("id").agg(*encoded_columns)
