"""Substring and BM25 search over work titles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.text import words, tokenize_query
from shelfmark.operators.versions import select_latest
from shelfmark.sources.parquet import YEAR
from shelfmark.sources.tables import read_table

EXAMPLE_PHRASE = "drift of quorvex lattices"
EXAMPLE_TERMS = ("drift", "quorvex", "lattices")

# Standard BM25 parameters: term frequency saturation (k1) and length normalisation (b).
_K1 = 1.2
_B = 0.75

_RESULT_COLUMNS = ("id", "title", YEAR, "cited_by_count")


def title_search(works: DataFrame, phrase: str, rows: int = 5) -> DataFrame:
    """Return up to ``rows`` arbitrary rows whose title contains ``phrase`` (case-sensitive).

    The filter is pushed down to the Parquet scan.
    """
    return (
        works.filter(F.col("title").contains(phrase))
        .select(*_RESULT_COLUMNS)
        .limit(rows)
    )


def title_search_any_case(works: DataFrame, phrase: str) -> DataFrame:
    """Return all rows whose title contains ``phrase`` in any case, with an ``exact_case`` flag."""
    is_match = F.lower("title").contains(F.lower(F.lit(phrase)))
    return works.filter(is_match).select(
        *_RESULT_COLUMNS, F.col("title").contains(phrase).alias("exact_case")
    )


def ranked_title_search(
    works: DataFrame, terms: Sequence[str], rows: int = 100
) -> DataFrame:
    """Return the top works by BM25 relevance of their latest title, with ``place`` and ``score``.

    Titles are reduced to a length and term frequencies on read; only matches keep their text.
    """
    terms = list(dict.fromkeys(tokenize_query(" ".join(terms))))
    if not terms:
        raise ValueError("There is nothing to search for")
    term_freqs = {
        f"term_{index}": F.array_size("words")
        - F.array_size(F.array_remove("words", term))
        for index, term in enumerate(terms)
    }
    titles = select_latest(
        works.withColumn("words", words("title")),
        length=F.array_size("words"),
        hit=F.when(F.arrays_overlap("words", F.lit(terms)), F.col("title")),
        **term_freqs,
    ).filter(F.col("length") > 0)

    doc_freqs = [
        F.count_if(F.col(term_col) > 0).alias(term_col) for term_col in term_freqs
    ]
    stats = F.struct(
        F.count("*").alias("works"), F.avg("length").alias("length"), *doc_freqs
    )
    sort_order = [F.desc(F.round("score", 9)), "id"]
    top_hits = (
        titles.filter(F.col("hit").isNotNull())
        .withColumn("corpus", titles.select(stats).scalar())
        .select("id", "hit", sum(map(_term_score, term_freqs)).alias("score"))
        .orderBy(*sort_order)
        .limit(rows)
    )
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return top_hits.select(rank, "id", "hit", "score").toDF(
        "place", "work_id", "title", "score"
    )


def run_title_search(
    spark: SparkSession, root: str, phrase: str = EXAMPLE_PHRASE
) -> DataFrame:
    """Show up to five works whose title contains a phrase (case-sensitive)."""
    return title_search(read_table(spark, root, "works"), phrase)


def run_title_search_any_case(
    spark: SparkSession, root: str, phrase: str = EXAMPLE_PHRASE
) -> DataFrame:
    """Find all works whose title contains a phrase (case-insensitive)."""
    return title_search_any_case(read_table(spark, root, "works"), phrase)


def run_ranked_title_search(
    spark: SparkSession, root: str, terms: Sequence[str] = EXAMPLE_TERMS
) -> DataFrame:
    """Find the 100 works whose titles best match the search terms."""
    return ranked_title_search(read_table(spark, root, "works"), terms)


def _term_score(term: str) -> Column:
    term_freq, stats = F.col(term), F.col("corpus")
    idf = F.log(1 + (stats["works"] - stats[term] + 0.5) / (stats[term] + 0.5))
    length_norm = 1 - _B + _B * F.col("length") / stats["length"]
    return idf * (_K1 + 1) * term_freq / (term_freq + _K1 * length_norm)
