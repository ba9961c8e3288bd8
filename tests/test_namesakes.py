"""Tests for disambiguating many authors with the same name. Author names are fictional."""

from shelfmark.learning import identities
from shelfmark.operators.skew import tiled_join
from tests.builders import make_authorship, table, make_work
from tests.comparing import assert_rows_equal


def test_candidates_are_limited_to_authors_with_shared_coauthor(spark, monkeypatch):
    def make_byline(author_id, index):
        return [
            make_authorship(author_id, "Ada Salt"),
            make_authorship(f"B{index}", f"Bo No{index}"),
        ]

    def tiled_join_spy(*args):
        joined = tiled_join(*args)
        join_row_counts.append(joined.count())
        return joined

    join_row_counts, author_indices = [], range(300)
    monkeypatch.setattr(identities, "tiled_join", tiled_join_spy)
    rows = [
        make_work(f"W{n}-2", authorships=make_byline(f"A{n}", n))
        for n in author_indices
    ]
    rows += [
        make_work(f"W{n}-3", authorships=make_byline(None, n)) for n in author_indices
    ]
    works = table(spark, "works", rows)
    authors = table(spark, "authors", [])
    result = identities.disambiguate_authors(works, authors)
    assert_rows_equal(
        result.select("work_id", "predicted_author_id"),
        [(f"W{n}-3", f"A{n}") for n in author_indices],
    )
    # Each unresolved name joins to the two names on its byline, then to one same-name candidate.
    assert join_row_counts == [2 * len(author_indices), len(author_indices)]
