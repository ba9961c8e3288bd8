"""Generators for small test tables with a high rate of edge cases.

Any value may be null, arrays may be empty or contain duplicates, foreign keys may be orphaned, and
parent links and citations form cycles. Keys are skewed: one author, source, topic and cited work
each appear in about a third of the works. All names, DOIs and corrupt lines are synthetic.
"""

import random

from tests.builders import to_json_line, day

_WORDS = [
    "drift",
    "of",
    "quorvex",
    "lattices",
    "Ärger",
    "пример",
    "格子",
    "x2",
    "on",
    "salt",
]
_TITLES = [
    "",
    " \t",
    "?!",
    "On the drift of quorvex lattices",
    "DRIFT OF QUORVEX LATTICES",
    'a "quoted", back\\slashed\r\nline ',
]
_DOIS = [
    "10.1/a",
    " doi:10.1/A  ",
    "https://resolver.example/10.1/a",
    "10.2/b\t",
    "junk",
    "",
]
# The last two ids sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_IDS = ["", " W1", "w1", "W～", "W\U0001f600"]
_CORRUPT_LINES = [
    '{"id": "W1", "title": "cut o',
    "not json",
    "42",
    "null",
    '"text"',
    "",
    " \t",
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def one_of(self, values):
        return self.maybe(self.choice(values))

    def link(self, prefix: str, count: int):
        """Return a foreign key that is skewed towards id 0 and occasionally orphaned or null."""
        return self.maybe(
            f"{prefix}{0 if self.random() < 0.2 else self.randrange(count + 2)}"
        )

    def several(self, factory, max_size: int):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))]
        )

    def named(self, prefix: str, count: int) -> dict:
        entity_id = self.link(prefix, count)
        return {
            "id": entity_id,
            "display_name": self.one_of([f"Name {entity_id}"] * 3 + ["Other", ""]),
        }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    work_ids = [f"W{n}" for n in range(120)] + _EDGE_CASE_IDS
    works = _versions(rng, work_ids, lambda: _random_work(rng, work_ids))
    works += _random_consortium_papers(rng, work_ids)
    authors = _versions(rng, [f"A{n}" for n in range(60)], lambda: _random_author(rng))
    lookups = _random_lookup_tables(rng)
    new_works = _versions(
        rng, [*work_ids[10:], "W900", "W901"], lambda: _random_work(rng, work_ids)
    )
    type_mismatch_rows = [{**row, "publication_year": "n.d."} for row in new_works[:3]]
    type_mismatch_rows += [{**row, "cited_by_count": 1.5} for row in new_works[3:6]]
    return {
        "works": works,
        "authors": authors,
        **lookups,
        "job_runs": [_random_job_run(rng, run_id) for run_id in range(30)],
        "raw_works": _lines(rng, works[:60] + new_works[:90] + type_mismatch_rows),
        "raw_authors": _lines(
            rng, authors[:50] + [{"id": "A1", "updated_date": day(99)}]
        ),
        "raw_lookups": [
            {"entity": entity, **line}
            for entity, rows in (
                _random_lookup_tables(rng) | {"collections": [{"id": 1}]}
            ).items()
            for line in _lines(rng, rows[1:])
        ],
        "merged_ids": [
            _random_merge_notice(rng, notice_id) for notice_id in range(110)
        ],
    }


def _random_merge_notice(rng: _RandomDataGenerator, notice_id: int) -> dict:
    entity, prefix, count = rng.choice(
        [("works", "W", 70), ("authors", "A", 40), ("sources", "W", 9)]
    )
    return {
        "notice_id": notice_id,
        "entity": entity,
        "id": f"{prefix}{rng.randrange(count)}",
        "merged_into_id": rng.link(prefix, count),
        "merge_date": rng.one_of([day(150), day(151)]),
    }


def _versions(rng: _RandomDataGenerator, ids: list[str], factory) -> list[dict]:
    rows = [
        {"id": entity_id, "updated_date": updated_date, **factory()}
        for entity_id in ids
        for updated_date in rng.sample(
            [None, day(1), day(1.01), day(40)], rng.choice([1, 1, 2, 3])
        )
    ]
    rows += [
        {"id": ids[1], "updated_date": day(50 + n / 50), **factory()} for n in range(30)
    ]
    rows += [
        {"id": None, "updated_date": day(2), **factory()},
        {},
        {},
        *rng.sample(rows, 12),
    ]
    rng.shuffle(rows)
    return rows


def _random_work(rng: _RandomDataGenerator, work_ids: list[str]) -> dict:
    author_pool_size = rng.choice([5, 90, 90])

    def random_authorship():
        return {
            "author": rng.maybe(rng.named("A", author_pool_size)),
            "author_position": rng.one_of(["first", "middle", "last", "First"]),
            "raw_affiliation_string": rng.one_of(
                ["", " Univ. of Salt, Nowhere ", "Name I3", ";"]
            ),
            "institution_ids": rng.several(lambda: rng.link("I", 12), 2),
        }

    def random_location():
        return {
            "source": rng.maybe(rng.named("S", 12)),
            "is_oa": rng.one_of([True, False]),
            "landing_page_url": rng.maybe("https://host.example/page"),
            "pdf_url": rng.one_of(["", "https://host.example/file.pdf"]),
        }

    def random_grant():
        return {
            "funder": rng.link("F", 12),
            "funder_display_name": rng.maybe("Name F0"),
            "award_id": rng.one_of(["", " ", "ab-1", " AB-1 ", "cd-2"]),
        }

    scores = [0.0, 0.25, 1.0, 1.0, float("nan")]
    reference_pool = rng.choice([work_ids[:8], work_ids[:30], [*work_ids, "W999"]])
    return {
        "doi": rng.one_of(_DOIS + [f"10.3/{rng.randrange(150)}"] * 12),
        "title": rng.one_of([rng.choice(_TITLES), " ".join(rng.choices(_WORDS, k=14))]),
        "publication_year": rng.one_of([1007, 2205, *range(2017, 2026)]),
        "type": rng.one_of(["article", "article", "preprint", "Article", "book"]),
        "language": rng.one_of(["en", "ru"]),
        "cited_by_count": rng.one_of(
            [-1, 0, 0, 1, 3, 10, 1000, 1001, 1001, 5_000_000_000]
        ),
        "is_retracted": rng.one_of([True, False, False, False]),
        "authorships": rng.several(random_authorship, rng.choice([1, 3, 6])),
        "locations": rng.several(random_location, 3),
        "topics": rng.several(
            lambda: {**rng.named("T", 12), "score": rng.one_of(scores)}, 4
        ),
        "concepts": rng.several(
            lambda: {
                **rng.named("C", 12),
                "level": rng.maybe(1),
                "score": rng.one_of(scores),
            },
            5,
        ),
        "referenced_works": rng.several(
            lambda: rng.choice(reference_pool), rng.choice([12] * 9 + [200])
        ),
        "grants": rng.several(random_grant, 3),
    }


def _random_consortium_papers(
    rng: _RandomDataGenerator, work_ids: list[str]
) -> list[dict]:
    """Generate four works that share a long reference list.

    All but the last also have the same long author list.
    """
    authorships = [{"author": {"id": f"A{n}"}} for n in range(80, 150)]
    return [
        _random_work(rng, work_ids)
        | {
            "id": f"W70{n}",
            "authorships": authorships[n // 3 :],
            "referenced_works": work_ids[20:90],
        }
        for n in range(4)
    ]


def _random_author(rng: _RandomDataGenerator) -> dict:
    return {
        "display_name": rng.one_of(["Ada Salt", "Salt, Ada", "Bo Ärger", "Other"]),
        "display_name_alternatives": rng.several(lambda: "A. Salt", 2),
        "last_known_institution_id": rng.link("I", 12),
    }


def _random_lookup_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def make_rows(prefix, **column_factories):
        return [
            {"id": f"{prefix}{n}", "display_name": rng.maybe(f"Name {prefix}{n}")}
            | {name: factory() for name, factory in column_factories.items()}
            for n in range(12)
        ]

    def random_country():
        return rng.one_of(["XA", "XB", "XC", "xa"])

    return {
        "institutions": make_rows(
            "I", country_code=random_country, parent_id=lambda: rng.link("I", 12)
        ),
        "sources": make_rows(
            "S",
            type=lambda: rng.one_of(["journal", "repository"]),
            publisher_id=lambda: rng.link("P", 12),
        ),
        "publishers": make_rows(
            "P", country_code=random_country, parent_id=lambda: rng.link("P", 12)
        ),
        "topics": make_rows(
            "T",
            subfield_id=lambda: rng.link("subfields/", 3),
            field_id=lambda: rng.link("fields/", 1),
            field_name=lambda: rng.maybe("Saltology"),
            domain_id=lambda: rng.link("domains/", 0),
        ),
        "concepts": make_rows(
            "C", parent_ids=lambda: rng.several(lambda: rng.link("C", 12), 3)
        ),
        "funders": make_rows("F", country_code=random_country),
    }


def _random_job_run(rng: _RandomDataGenerator, run_id: int) -> dict:
    return {
        "run_id": run_id,
        "entity": rng.choice(
            ["works", "Works", "authors", "work-types", "sdgs", "collections"]
        ),
        "state": rng.choice(["SUCCEEDED", "FAILED", "TIMEOUT", "STOPPED", "RUNNING"]),
        "started_on": day(rng.randrange(3)),
        "execution_seconds": rng.one_of([None, 0, 59, 60, 7_199]),
    }


def _lines(rng: _RandomDataGenerator, records: list[dict]) -> list[dict]:
    folders = ["", "updated_date=2025-01-02", "updated_date=2025-02-10/retry"]
    return [
        {
            "folder": rng.choice(folders),
            "file_name": rng.choice(["a.gz", "b.gz"] * 5 + ["c.gz.tmp", "d.GZ"]),
            "line_no": line_no,
            "line": to_json_line(record),
        }
        for line_no, record in enumerate(records + records[:2] + _CORRUPT_LINES, 1)
    ]
