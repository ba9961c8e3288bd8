"""Author name disambiguation: match authorships that have a name but no id to known authors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.text import fold_case_and_accents, words
from shelfmark.functions.works import main_source_id
from shelfmark.learning.splits import is_held_out, is_train, split
from shelfmark.learning.voting import WEIGHT_TYPE, fit_feature_weights, tally_votes
from shelfmark.operators.skew import salted_join, tiled_join
from shelfmark.operators.staging import stage, stage_with_metrics
from shelfmark.operators.versions import select_latest
from shelfmark.session import get_shuffle_partitions
from shelfmark.sources.tables import read_tables

# Context features are 64-bit hashes. This constant feature is included in every context.
_NAME_ONLY_FEATURE = 0
_COAUTHOR_WEIGHT = 1.5
# Use a decimal so that sums are order-independent.
_TERM_TYPE = "decimal(18, 12)"
_AUTHORSHIP_KEY = ["work_id", "position"]


def disambiguate_authors(works: DataFrame, authors: DataFrame) -> DataFrame:
    """Predict the most likely known author for each name without an id, with a ``confidence``.

    A name alone is weak evidence when several authors share it, so it is also crossed with each
    context feature: institutions, affiliation text, topics and source. Each candidate author also
    gets a vote based on the overlap between the byline and their known co-authors.
    Authorships of held-out works are predicted the same way with their id masked, and are returned
    as the ``test`` split to measure accuracy.
    """
    bylines = stage(_extract_bylines(works))
    authorships = _entries(bylines)
    train = authorships.filter(is_train())
    queries = stage(
        authorships.filter(~is_train()).withColumn(
            "name", _normalize_name("author_name")
        )
    )

    query_names = queries.select("name").distinct()
    names = stage(
        _build_name_variants(train, authors).join(query_names, "name", "left_semi")
    )
    default_contexts = (
        authors.select("id")
        .distinct()
        .withColumn("context", F.array(F.lit(_NAME_ONLY_FEATURE)))
    )
    contexts = train.select("author_id", "context").union(default_contexts)
    feature = F.xxhash64("name", "context").alias("clue")
    examples = (
        salted_join(contexts, names.hint("merge"), "author_id")
        .withColumn("context", F.explode("context"))
        .select(feature, "author_id", F.lit(1))
    )
    model = fit_feature_weights(examples.toDF("clue", "label", "sightings"))

    query_features = queries.withColumn("context", F.explode("context")).select(
        *_AUTHORSHIP_KEY, feature
    )
    coauthor_scores = _score_shared_coauthors(
        _build_query_coauthors(bylines, queries),
        _build_coauthor_profiles(bylines, names),
    )
    coauthor_weight = (
        _COAUTHOR_WEIGHT * F.log1p(F.sum("surprise").cast("double"))
    ).cast(WEIGHT_TYPE)
    # Co-author rows have a null clue, so they aggregate into one vote per candidate author.
    votes = (
        salted_join(query_features, model.hint("merge"), "clue")
        .unionByName(coauthor_scores, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(works.sparkSession), *_AUTHORSHIP_KEY)
        .groupBy(*_AUTHORSHIP_KEY, "label", "clue")
        .agg(F.coalesce(F.max("weight"), coauthor_weight).alias("weight"))
    )
    predictions = tally_votes(votes, _AUTHORSHIP_KEY).withColumnRenamed(
        "label", "predicted_author_id"
    )
    return queries.drop("name", "context", "member").join(
        predictions, _AUTHORSHIP_KEY, "left"
    )


def run_disambiguate_authors(spark: SparkSession, root: str) -> DataFrame:
    """Match authorships that have a name but no id to known authors."""
    return disambiguate_authors(*read_tables(spark, root, "works", "authors"))


def _extract_bylines(works: DataFrame) -> DataFrame:
    """Return each current work's ``subject`` and ``byline``.

    In each byline entry, ``member`` is the hash of the normalized author name.
    """
    byline = F.arrays_zip(
        F.col("authorships.author.id").alias("author_id"),
        F.col("authorships.author.display_name").alias("author_name"),
        F.col("authorships.raw_affiliation_string").alias("affiliation"),
        F.col("authorships.institution_ids").alias("institutions"),
    )
    subject = F.array_append(
        _parts("topic", "topics.id"), _hash_feature("source", main_source_id())
    )

    def extract_features(entry: Column) -> Column:
        affiliation = _hash_feature(
            "affiliation", F.lower(_null_if_empty(entry["affiliation"]))
        )
        institutions = _parts("institution", entry["institutions"])
        return F.struct(
            entry["author_id"].alias("author_id"),
            entry["author_name"].alias("author_name"),
            F.concat(
                F.array(F.lit(_NAME_ONLY_FEATURE), affiliation), institutions
            ).alias("context"),
            _normalize_name(entry["author_name"]).alias("member"),
        )

    def with_name_hash(entry: Column) -> Column:
        return entry.withField(
            "member", _hash_feature("name", _null_if_empty(entry["member"]))
        )

    byline = F.transform(F.transform(byline, extract_features), with_name_hash)
    return select_latest(works, byline=byline, subject=subject)


def _entries(bylines: DataFrame) -> DataFrame:
    context = F.concat("entry.context", "subject")
    return (
        bylines.select("id", "subject", F.posexplode("byline").alias("place", "entry"))
        .filter(F.col("entry.author_name").isNotNull())
        .select(
            F.col("id").alias("work_id"),
            (F.col("place") + 1).alias("position"),
            "entry.author_name",
            split("entry.author_id").alias("split"),
            "entry.author_id",
            F.array_except(context, F.array(F.lit(None))).alias("context"),
            "entry.member",
        )
    )


def _score_shared_coauthors(
    query_coauthors: DataFrame, coauthor_profiles: DataFrame
) -> DataFrame:
    """Compute a ``surprise`` score for each co-author shared by a query and a candidate author.

    The score grows with the co-author's share of the candidate's works, relative to that name's
    overall frequency. Joining on name and co-author together avoids materializing candidates that
    share no co-author.
    """
    join_key = F.xxhash64("member", "partner").alias("pair")
    candidates = coauthor_profiles.withColumn("member", F.explode("members")).select(
        join_key, "author_id", "share"
    )
    score = F.log1p(F.col("share") / F.col("chance")).cast(_TERM_TYPE)
    return tiled_join(
        query_coauthors.select(*_AUTHORSHIP_KEY, join_key, "chance"), candidates, "pair"
    ).select(
        *_AUTHORSHIP_KEY, F.col("author_id").alias("label"), score.alias("surprise")
    )


def _build_query_coauthors(bylines: DataFrame, queries: DataFrame) -> DataFrame:
    """Return one row per query and co-author (``partner``), with that name's prior (``chance``).

    The prior is the name's relative frequency in the training bylines. Names unseen in training are
    dropped, as they cannot appear in any co-author profile.
    """
    is_train_byline = ~is_held_out() & F.exists("byline", _is_known_author)
    is_query_byline = is_held_out() | F.exists(
        "byline", lambda entry: ~_is_known_author(entry)
    )
    coauthor_columns = [
        F.col("id").alias("work_id"),
        F.explode(_byline_name_hashes()).alias("partner"),
    ]
    name_counts, metrics = stage_with_metrics(
        bylines.filter(is_train_byline)
        .select(coauthor_columns)
        .groupBy("partner")
        .count(),
        seats=F.sum("count"),
    )
    priors = name_counts.select(
        "partner", (F.col("count") / (metrics["seats"] or 1)).alias("chance")
    )
    coauthors = stage(
        salted_join(
            bylines.filter(is_query_byline).select(coauthor_columns),
            priors.hint("merge"),
            "partner",
        )
    )
    pairs = tiled_join(queries.select(*_AUTHORSHIP_KEY, "member"), coauthors, "work_id")
    return pairs.filter(F.col("partner") != F.col("member"))


def _build_coauthor_profiles(bylines: DataFrame, names: DataFrame) -> DataFrame:
    """Return each co-author (``partner``) of the authors in ``names``, with their ``share``.

    ``share`` is the co-author's fraction of the author's works. Each work's weight is divided among
    its co-authors, so a very long byline contributes little per name and does not outweigh the
    author's other works. ``members`` holds the hashes of the author's own name variants.
    """
    known_authors = F.transform(
        F.filter("byline", _is_known_author),
        lambda entry: entry.dropFields("author_name", "context"),
    )
    authorships = (
        bylines.filter(~is_held_out())
        .withColumn("team", _byline_name_hashes())
        .filter(F.array_size("team") > 0)
        .select("team", F.inline(F.array_distinct(known_authors)))
    )
    work_counts = authorships.groupBy("author_id").agg(F.count("*").alias("works"))
    name_hashes = F.collect_list(_hash_feature("name", F.col("name"))).alias("members")
    candidates = (
        names.groupBy("author_id")
        .agg(name_hashes)
        .join(work_counts.hint("merge"), "author_id")
    )
    fractional_weight = (1 / F.greatest(F.array_size("team") - 1, F.lit(1))).cast(
        _TERM_TYPE
    )
    # Shuffle bylines as arrays and explode them into pairs only after the join on author_id.
    profiles = (
        salted_join(authorships, candidates.hint("merge"), "author_id")
        .withColumn("tie", fractional_weight)
        .withColumn("partner", F.explode("team"))
        .filter(~F.col("partner").eqNullSafe(F.col("member")))
        .groupBy("author_id", "members", "works", "partner")
        .agg((F.sum("tie").cast("double") / F.col("works")).alias("share"))
    )
    return stage(profiles.drop("works"))


def _is_known_author(entry: Column) -> Column:
    return entry["author_id"].isNotNull() & entry["author_name"].isNotNull()


def _byline_name_hashes() -> Column:
    return F.array_except("byline.member", F.array(F.lit(None)))


def _build_name_variants(train: DataFrame, authors: DataFrame) -> DataFrame:
    """Return each author's ``name`` variants: in full, and as first initial plus family name."""
    alternatives = F.coalesce("display_name_alternatives", F.array())
    profiles = select_latest(
        authors, names=F.array_append(alternatives, F.col("display_name"))
    )
    abbreviated_name = F.regexp_replace("full", r"^(\S).* (\S+)$", "$1 $2")
    return (
        train.select("author_id", "author_name")
        .union(profiles.select("id", F.explode("names")))
        .distinct()
        .withColumn("full", _normalize_name("author_name"))
        .select("author_id", F.array("full", abbreviated_name).alias("names"))
        .select("author_id", F.explode_outer("names").alias("name"))
        .filter(F.col("name") != "")
        .distinct()
    )


def _normalize_name(name: Column | str) -> Column:
    """Normalize case, accents and punctuation, and reorder "Family, Given" to given names first."""
    return F.array_join(
        words(
            F.regexp_replace(fold_case_and_accents(name), r"^([^,]*),(.*)$", "$2 $1")
        ),
        " ",
    )


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def _hash_feature(kind: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.xxhash64(F.lit(kind), value))


def _parts(kind: str, values: Column | str) -> Column:
    return F.coalesce(
        F.transform(values, lambda value: _hash_feature(kind, value)), F.array()
    )
