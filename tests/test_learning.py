"""Tests for model accuracy on held-out works and for the absence of data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfmark.learning.affiliations import link_affiliations, run_link_affiliations
from shelfmark.learning.classification import (
    classify_work_field,
    run_classify_work_field,
)
from shelfmark.learning.expectations import (
    predict_citation_counts,
    run_predict_citation_counts,
)
from shelfmark.learning.identities import disambiguate_authors, run_disambiguate_authors
from shelfmark.learning.profiles import cluster_authors, run_cluster_authors
from shelfmark.learning.splits import is_held_out
from shelfmark.learning.themes import run_title_themes, infer_title_themes
from shelfmark.learning.venues import recommend_sources, run_recommend_sources
from shelfmark.operators.relations import get_latest_with_field
from shelfmark.sources.tables import read_table, read_tables
from tests.builders import make_authorship, latest_works_by_id, table, make_work
from tests.comparing import assert_rows_equal

KEY_COLUMNS = {
    run_classify_work_field: ["work_id"],
    run_predict_citation_counts: ["work_id"],
    run_link_affiliations: ["work_id", "position"],
    run_disambiguate_authors: ["work_id", "position"],
    run_cluster_authors: ["author_id"],
    run_recommend_sources: ["author_id", "place"],
    run_title_themes: ["work_id"],
}


def read_works(root):
    return latest_works_by_id(pq.read_table(f"{root}/works.parquet").to_pylist())


def get_author_ids(row):
    authors = [
        authorship["author"] for authorship in row["authorships"] or [] if authorship
    ]
    return {author["id"] for author in authors if author} - {None}


def first_or_empty(elements):
    return (elements or [None])[0] or {}


def held_out(df):
    return df.where("split = 'test'").toPandas()


@pytest.mark.parametrize("run", KEY_COLUMNS)
def test_edge_case_and_empty_tables_return_one_row_per_key(
    spark, odd_root, empty_root, as_if_large, run
):
    keys = [
        tuple(row[name] for name in KEY_COLUMNS[run])
        for row in run(spark, odd_root).collect()
    ]
    assert len(set(keys)) == len(keys) > 0
    assert run(spark, empty_root).collect() == []


def test_field_classifier_beats_majority_class_baseline(spark, sample_root):
    test_pdf = held_out(run_classify_work_field(spark, sample_root))
    baseline_accuracy = test_pdf.field_id.value_counts(normalize=True).max()
    assert (
        test_pdf.predicted_field_id == test_pdf.field_id
    ).mean() > baseline_accuracy + 0.3


def test_field_classifier_learns_from_case_folded_training_titles(spark):
    rows = [
        make_work("W2", topic="T1", title="salt marsh"),
        make_work("W3", topic="T2", title="Größe star"),
        make_work("W10", topic="T3", title="GRÖSSE"),
        make_work("W4", title="Salt!"),
        make_work("W5", topic="T1"),
    ]
    topics = table(
        spark, "topics", [{"id": f"T{n}", "field_id": f"F{n}"} for n in (1, 2, 3)]
    )
    assert_rows_equal(
        classify_work_field(table(spark, "works", rows), topics),
        [
            ("W2", "train", "F1", "F1"),
            ("W3", "train", "F2", "F2"),
            ("W10", "test", "F3", "F2"),
            ("W4", "unlabelled", None, "F1"),
        ],
    )


def test_citation_model_beats_mean_baseline_without_label_leakage(spark, sample_root):
    works = read_table(spark, sample_root, "works")
    test_pdf = (
        held_out(predict_citation_counts(works)).set_index("work_id").sort_index()
    )
    assert np.sqrt(
        np.mean((test_pdf.predicted - test_pdf.actual) ** 2)
    ) < 0.9 * test_pdf.actual.std(ddof=0)

    inflated_count = F.col("cited_by_count") * F.when(is_held_out(), 9).otherwise(1)
    rerun_pdf = held_out(
        predict_citation_counts(works.withColumn("cited_by_count", inflated_count))
    )
    assert np.allclose(rerun_pdf.sort_values("work_id").predicted, test_pdf.predicted)


def test_affiliation_linking_meets_accuracy_threshold(spark, sample_root):
    test_pdf = held_out(run_link_affiliations(spark, sample_root))
    assert (test_pdf.predicted_institution_id == test_pdf.institution_id).mean() > 0.85


def test_links_affiliation_by_name_unseen_in_training(spark):
    authorships = [
        None,
        make_authorship(
            "A1", affiliation="Dept. of Drift, SÁLT UNIV.", institutions=["I2"]
        ),
        make_authorship("A2", affiliation="nowhere"),
    ]
    names = {"I1": "Salt University", "I2": "Marsh University"}
    institutions = table(
        spark, "institutions", [{"id": k, "display_name": v} for k, v in names.items()]
    )
    assert_rows_equal(
        link_affiliations(
            table(spark, "works", [make_work("W10", authorships=authorships)]),
            institutions,
        ),
        [("W10", 2, "test", "I2", "I1"), ("W10", 3, "unlabelled", None, None)],
    )


def test_author_disambiguation_meets_accuracy_threshold(spark, sample_root):
    test_pdf = held_out(run_disambiguate_authors(spark, sample_root))
    assert (test_pdf.predicted_author_id == test_pdf.author_id).mean() > 0.85


def test_disambiguates_same_name_authors_by_context(spark):
    # Author names are fictional.
    rows = [
        make_work(
            "W2",
            topic="T1",
            authorships=[make_authorship("A1", "Ada Salt", institutions=["I1"])],
        ),
        make_work(
            "W3",
            topic="T2",
            authorships=[make_authorship("A2", "Ada Salt", institutions=["I2"])],
        ),
        make_work(
            "W4",
            topic="T2",
            authorships=[make_authorship(None, "SALT, Ada", institutions=["I2"])],
        ),
        make_work(
            "W5",
            topic="T1",
            authorships=[make_authorship(None, "A. Sält"), make_authorship(None, "Bo")],
        ),
    ]
    result = disambiguate_authors(
        table(spark, "works", rows), table(spark, "authors", [])
    )
    assert_rows_equal(
        result.select("work_id", "position", "predicted_author_id"),
        [("W4", 1, "A2"), ("W5", 1, "A1"), ("W5", 2, None)],
    )


def test_clusters_are_compact_and_independent_of_partitioning(spark, sample_root):
    works, topics = read_tables(spark, sample_root, "works", "topics")
    field_by_topic = dict(topics.select("id", "field_id").collect())
    counts = defaultdict(Counter)
    for row in read_works(sample_root).values():
        if field := field_by_topic.get(first_or_empty(row["topics"]).get("id")):
            for author in get_author_ids(row):
                counts[author][field] += 1

    result = cluster_authors(works, topics).collect()
    assert_rows_equal(cluster_authors(works.repartition(5), topics), result)
    assert {row.author_id: row.works for row in result} == {
        a: n.total() for a, n in counts.items()
    }
    all_fields = set(field_by_topic.values())
    shares = np.array(
        [[counts[row.author_id][f] / row.works for f in all_fields] for row in result]
    )
    clusters = np.array([row.cluster for row in result])

    def inertia(profiles):
        return ((profiles - profiles.mean(axis=0)) ** 2).sum()

    assert set(clusters) == set(range(12))
    assert sum(
        inertia(shares[clusters == label]) for label in range(12)
    ) < 0.6 * inertia(shares)


def test_assigns_one_cluster_per_profile_when_fewer_profiles_than_clusters(spark):
    rows = [
        make_work("W2", by=["A1", "A2"], topic="T1"),
        make_work("W3", by=["A3"], topic="T2"),
    ]
    topics = table(
        spark, "topics", [{"id": f"T{n}", "field_id": f"F{n}"} for n in (1, 2)]
    )
    clusters = dict(
        cluster_authors(table(spark, "works", rows), topics).drop("works").collect()
    )
    assert clusters["A1"] == clusters["A2"] != clusters["A3"]


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    root = str(data_dir / "sf0.1")
    train_sources = defaultdict(set)
    test_sources = defaultdict(set)
    for work_id, row in read_works(root).items():
        if source := (first_or_empty(row["locations"]).get("source") or {}).get("id"):
            for author in get_author_ids(row):
                (test_sources if work_id[-1] in "01" else train_sources)[author].add(
                    source
                )
    popularity = Counter(
        source for sources in train_sources.values() for source in sources
    )
    ranked_sources = sorted(
        popularity, key=lambda source: (-popularity[source], source)
    )

    recommended = defaultdict(set)
    for author, _, source in run_recommend_sources(spark, root).collect():
        recommended[author].add(source)
    assert set(recommended) == set(train_sources)
    assert all(
        len(recommended[author] - seen) == 5 for author, seen in train_sources.items()
    )
    baseline = {
        author: [
            source for source in ranked_sources[: len(seen) + 5] if source not in seen
        ][:5]
        for author, seen in train_sources.items()
    }
    hits = [
        sum(not test_sources[a].isdisjoint(top_k[a]) for a in train_sources)
        for top_k in (recommended, baseline)
    ]
    assert hits[0] > hits[1]


def test_fewer_sources_are_recommended_only_if_fewer_exist(spark):
    rows = [
        make_work("W2", by=["A1", "A2"], source="S1"),
        make_work("W3", by=["A2"], source="S2"),
        make_work("W10", by=["A1", "A3"], source="S3"),
    ]
    assert_rows_equal(recommend_sources(table(spark, "works", rows)), [("A1", 1, "S2")])


def test_unsupervised_themes_align_with_field_labels(spark, data_dir):
    works, topics = read_tables(spark, str(data_dir / "sf0.1"), "works", "topics")
    fields = (
        get_latest_with_field(works, topics).dropna().withColumnRenamed("id", "work_id")
    )
    counts = (
        infer_title_themes(works)
        .join(fields, "work_id")
        .groupBy("theme", "field_id")
        .count()
    )
    counts = counts.toPandas()
    assert counts.groupby("theme")["count"].max().sum() > 0.6 * counts["count"].sum()


def test_titles_with_disjoint_vocabularies_get_different_themes(spark):
    vocabularies = [
        ["salt", "marsh", "tide", "reed"],
        ["star", "orbit", "comet", "dust"],
    ]
    rng = np.random.default_rng(0)
    rows = [
        make_work(str(n), title=" of ".join(rng.choice(vocabularies[n % 2], 4)))
        for n in range(200)
    ]
    result = infer_title_themes(
        table(spark, "works", [*rows, make_work("none", title="Of the")]), 2
    ).collect()

    assert len(result) == 200
    assert {(int(row.work_id) + row.theme) % 2 for row in result} in ({0}, {1})
    for row in result:
        assert set(row.theme_words[:4]) == set(vocabularies[int(row.work_id) % 2])
        assert (
            sum(row.mix) == pytest.approx(1) and row.theme_share == max(row.mix) > 0.9
        )


def test_large_vocabulary_is_not_truncated(spark):
    works = spark.range(300_000).selectExpr(
        "concat('W', id DIV 2, if(id % 2 = 0, '0', '2')) AS id",
        "concat('word', id DIV 2) AS title",
        "array(named_struct('id', concat('T', id DIV 2 % 2))) AS topics",
    )
    topics = table(
        spark, "topics", [{"id": f"T{n}", "field_id": f"F{n}"} for n in (0, 1)]
    )
    assert (
        classify_work_field(works, topics)
        .where("field_id != predicted_field_id")
        .isEmpty()
    )
    assert (
        infer_title_themes(works, 2, passes=2).where("theme_share = 0.5").count() < 10
    )


def test_disambiguates_same_name_authors_by_middle_coauthor(spark):
    # Author names are fictional.
    def make_byline(author_id, coauthor_name):
        coauthors = [
            make_authorship(f"B{name}", name)
            for name in ("Lee First", coauthor_name, "Kim Last")
        ]
        return [coauthors[0], make_authorship(author_id, "Ada Salt"), *coauthors[1:]]

    rows = [
        make_work("W2", authorships=make_byline("A1", "Bo Reed")),
        make_work("W3", authorships=make_byline("A2", "Cy Tide")),
        make_work("W4", authorships=make_byline(None, "Cy Tide")),
        make_work("W5", authorships=make_byline(None, "Bo Reed")),
    ]
    result = disambiguate_authors(
        table(spark, "works", rows), table(spark, "authors", [])
    )
    assert_rows_equal(
        result.select("work_id", "predicted_author_id"), [("W4", "A2"), ("W5", "A1")]
    )


@pytest.mark.parametrize("crowd", [600, 3_000])
def test_long_byline_does_not_outweigh_other_coauthors(spark, crowd):
    # Author names are fictional.
    def make_byline(author_id, *coauthor_names):
        coauthors = [make_authorship(f"B{name}", name) for name in coauthor_names]
        return [coauthors[0], make_authorship(author_id, "Ada Salt"), *coauthors[1:]]

    rows = [
        make_work(
            "W2", authorships=make_byline("A1", "Lee First", "Bo Reed", "Kim Last")
        ),
        make_work(
            "W3", authorships=make_byline("A2", "Lee First", "Cy Tide", "Kim Last")
        ),
        make_work(
            "W4", authorships=make_byline(None, "Lee First", "Cy Tide", "Kim Last")
        ),
        make_work(
            "W5", authorships=make_byline(None, "Lee First", "Bo Reed", "Kim Last")
        ),
        make_work(
            "W6",
            authorships=make_byline("A2", *[f"Member No{n}" for n in range(1, crowd)]),
        ),
        make_work("W7", authorships=make_byline("A1", "Di Moss")),
        make_work("W8", authorships=make_byline(None, "Cy Tide")),
        make_work("W9", authorships=make_byline(None, "Member No7", "Member No555")),
    ]
    result = disambiguate_authors(
        table(spark, "works", rows), table(spark, "authors", [])
    )
    assert_rows_equal(
        result.select("work_id", "predicted_author_id"),
        [("W4", "A2"), ("W5", "A1"), ("W8", "A2"), ("W9", "A2")],
    )


def test_recommends_from_cooccurrence_with_authors_most_popular_source(spark):
    authors_by_source = {
        "S1": ["A"],
        "S2": ["A"],
        "S3": ["A"],
        "S4": [*"ABCDEF"],
        "linked": [*"BCDEF"],
    }
    authors_by_source["popular"] = [*"GHIJKLM"]
    rows = [
        make_work(f"{source}2", by=authors, source=source)
        for source, authors in authors_by_source.items()
    ]
    result = recommend_sources(table(spark, "works", rows), 1)
    assert_rows_equal(result.where("author_id = 'A'"), [("A", 1, "linked")])


def test_clustering_supports_high_dimensional_profiles(spark):
    topics = table(
        spark, "topics", [{"id": f"T{n}", "field_id": f"F{n}"} for n in range(6_000)]
    )
    rows = [
        make_work(f"W{n}", by=[f"A{n}", f"B{n}"], topic=f"T{n}") for n in (0, 5_999)
    ]
    clusters = dict(
        cluster_authors(table(spark, "works", rows), topics).drop("works").collect()
    )
    assert clusters["A0"] == clusters["B0"] != clusters["A5999"] == clusters["B5999"]
