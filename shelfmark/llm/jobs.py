"""Jobs that run the operators with production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Each job returns a result
for every input row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import urls
from shelfmark.llm.columns import text_or_empty, word_count
from shelfmark.llm.decontamination import find_leaks, with_contamination
from shelfmark.llm.language import fit_languages, with_language
from shelfmark.llm.mixing import Recipe, round_robin_weights, with_copies
from shelfmark.llm.near_duplicates import near_duplicate_groups
from shelfmark.llm.page_text import extract_main_text
from shelfmark.llm.repeated_lines import strip_repeated_lines
from shelfmark.llm.reputation import ALLOW, BLOCK, Rule, classify_urls
from shelfmark.llm.toxicity import ToxicityModel, fit_toxicity, add_toxicity_scores
from shelfmark.llm.vocabularies import read_byte_vocab
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import stage
from shelfmark.sources.tables import read_table, read_tables

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
RECIPE = Recipe(round_robin_weights([3, 1, 2]), volume=1.5, max_epochs=2)


def held_out() -> Column:
    """Flag the 25% of documents that are excluded from training and reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(documents, labels.filter(~held_out()))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and flag the ones to keep."""
    groups = near_duplicate_groups(
        read_table(spark, root, "documents"), shingle_words=4
    )
    return groups.drop("text_hash")


def run_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    stripped = strip_repeated_lines(read_table(spark, root, "documents"))
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return stripped.select("doc_id", "n_lines", "n_dropped", digest)


def run_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Check each document for benchmark contamination."""
    documents, benchmark = read_tables(spark, root, "documents", "benchmark")
    texts = documents.select("doc_id", "text")
    return with_contamination(texts, find_leaks(texts, benchmark)).drop("text")


def run_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    A page whose URL path ends in the ID of a labelled document inherits that document's labels.
    The page is marked bad if the document is toxic or low quality.
    """
    pages, labels = read_tables(spark, root, "pages", "labels")
    doc_id = F.regexp_extract(urls.path(), r"/(\d+)(?:\.html?|/)?$", 1).try_cast(
        "bigint"
    )
    is_bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labelled_urls = salted_join(
        pages.select("url", doc_id.alias("doc_id")),
        labels.select(F.col("doc_id").cast("bigint"), is_bad.alias("bad")).distinct(),
        "doc_id",
    )
    return classify_urls(pages.select("page_id", "url"), labelled_urls, URL_RULES).drop(
        "url"
    )


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Train the toxicity model and predict each document's probability of being toxic."""
    documents, labels = read_tables(spark, root, "documents", "labels")
    scored = add_toxicity_scores(documents, train_toxicity_model(documents, labels))
    return scored.select("doc_id", held_out(), "score", "predicted")


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Count the words each document contributes to the mix, including repeated copies."""
    documents = read_table(spark, root, "documents")
    doc_sizes = stage(
        documents.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    sampling_plan = with_copies(doc_sizes, RECIPE, F.col("size"))
    return sampling_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def run_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, root, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_lines", "n_shared")


def run_languages(
    spark: SparkSession, root: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Train the language identification model and predict each document's language."""
    documents = read_table(spark, root, "documents")
    model = fit_languages(
        documents.filter(~held_out()), read_byte_vocab(vocabulary_file)
    )
    return with_language(documents, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )
