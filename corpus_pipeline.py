"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output, and the directory of the input
tables. All stages except the last preserve their input columns, including any extra ones. Empty
input produces empty output. Documents with null or empty text pass every filter and have zero
weight in the mix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.decontamination import drop_contaminated, find_leaks
from shelfmark.llm.jobs import RECIPE, train_toxicity_model
from shelfmark.llm.mixing import mix_sources
from shelfmark.llm.near_duplicates import drop_near_duplicates
from shelfmark.llm.repeated_lines import strip_repeated_lines
from shelfmark.llm.toxicity import drop_toxic
from shelfmark.operators.staging import stage
from shelfmark.sources.tables import read_table


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a model trained on ``labels``. No-op if either class is missing."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Strip boilerplate lines from each text and recompute ``n_chars``. No rows are dropped."""
    # Pack the input into a struct so the operator's count columns cannot overwrite its columns.
    packed_row = F.struct("*").withField("text", F.lit("")).alias("row")
    stripped = strip_repeated_lines(docs.select("doc_id", "text", packed_row))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_dropped") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return stripped.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate repeated rows."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents according to ``RECIPE``, numbering each document's copies in ``copy``."""
    return mix_sources(docs, RECIPE)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared staging folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
