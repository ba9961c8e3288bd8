"""Entity linking of free-text affiliations to institutions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.text import fold_case_and_accents
from shelfmark.learning.splits import is_train, split
from shelfmark.learning.voting import fit_feature_weights, predict_by_vote
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import stage, stage_with_count
from shelfmark.operators.versions import select_latest
from shelfmark.sources.tables import read_tables

# Common abbreviations in organisation names, mapped to the words they replace.
_ABBREVIATIONS = {
    "ctr": ("center", "centre"),
    "dept": ("department",),
    "hosp": ("hospital",),
    "inst": ("institute",),
    "lab": ("laboratories", "laboratory", "labs"),
    "univ": ("university",),
}
# An institution's display name is weighted as this many labelled affiliations.
_NAME_PSEUDOCOUNT = 5


def link_affiliations(works: DataFrame, institutions: DataFrame) -> DataFrame:
    """Predict the institution for every authorship that has affiliation text.

    Segments, words and bigrams of the text vote, with weights learned from the training rows and
    the institution names. Each distinct text is scored once. Test rows measure accuracy.
    """
    authorships, authorship_count = stage_with_count(_entries(works, institutions))
    train_counts = (
        authorships.filter(is_train()).groupBy("text", "institution_id").count()
    )
    name_counts = institutions.select(
        fold_case_and_accents("display_name"), "id", F.lit(_NAME_PSEUDOCOUNT)
    )
    model = fit_feature_weights(
        _explode_features(
            train_counts.union(name_counts).toDF("text", "label", "sightings")
        )
    )

    features = stage(_explode_features(authorships.select("text").distinct()))
    predictions = predict_by_vote(features, ["text"], model).withColumnRenamed(
        "label", "predicted_institution_id"
    )
    return salted_join(
        authorships, predictions, "text", "left", authorship_count
    ).select(
        "work_id", "position", "split", "institution_id", "predicted_institution_id"
    )


def run_link_affiliations(spark: SparkSession, root: str) -> DataFrame:
    """Link affiliation text to institutions, including text the data provider left unlinked."""
    return link_affiliations(*read_tables(spark, root, "works", "institutions"))


def _entries(works: DataFrame, institutions: DataFrame) -> DataFrame:
    byline = F.arrays_zip(
        F.col("authorships.raw_affiliation_string").alias("text"),
        F.col("authorships.institution_ids").alias("ids"),
    )
    unambiguous_id = F.when(F.array_size("entry.ids") == 1, F.get("entry.ids", 0))
    institution_ids = institutions.select(F.col("id").alias("institution_id"))
    return (
        select_latest(works, byline=byline)
        .select("id", F.posexplode("byline").alias("place", "entry"))
        .filter(F.col("entry.text") != "")
        .join(institution_ids, unambiguous_id == F.col("institution_id"), "left")
        .select(
            F.col("id").alias("work_id"),
            (F.col("place") + 1).alias("position"),
            split("institution_id").alias("split"),
            "institution_id",
            fold_case_and_accents("entry.text").alias("text"),
        )
    )


def _explode_features(df: DataFrame) -> DataFrame:
    """Return one row per feature (``clue``) of the text.

    Each comma- or semicolon-separated segment yields itself and its padded word bigrams.
    """
    tokens = F.split("part", " ")
    padding = F.array(F.lit(""))
    bigrams = F.zip_with(
        F.concat(padding, tokens),
        F.concat(tokens, padding),
        lambda a, b: F.concat_ws("+", a, b),
    )
    segment_feature = F.array(F.concat(F.lit("="), "part"))
    return (
        df.withColumn(
            "part",
            F.explode(F.split(_normalize_affiliation(F.col("text")), " ?[,;] ?")),
        )
        .filter(F.col("part") != "")
        .withColumn("clue", F.explode(F.concat(segment_feature, bigrams)))
        .drop("part")
    )


def _normalize_affiliation(text: Column) -> Column:
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{Nd},;]+", " "))
    for abbreviation, full_forms in _ABBREVIATIONS.items():
        text = F.regexp_replace(text, rf"\b({'|'.join(full_forms)})\b", abbreviation)
    return text
