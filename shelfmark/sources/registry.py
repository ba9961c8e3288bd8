"""Registry of snapshot entities and their storage layouts."""

from __future__ import annotations

from dataclasses import dataclass

from shelfmark.sources.parquet import YEAR

DEFAULT_FILE_COUNT = 20


@dataclass(frozen=True)
class Entity:
    """An entity folder in the snapshot. ``files`` is None if the entity is partitioned by year."""

    name: str
    files: int | None = DEFAULT_FILE_COUNT

    @property
    def table(self) -> str:
        return self.name.replace("-", "_")

    @property
    def partition_by(self) -> str | None:
        return YEAR if self.files is None else None


WORKS = Entity("works", None)

# Snapshot entities and the number of Parquet files written for each.
REGISTRY = (
    WORKS,
    Entity("authors", 100),
    Entity("institutions", 20),
    Entity("sources", 20),
    Entity("publishers", 10),
    Entity("topics", 10),
    Entity("funders", 10),
    Entity("domains", 1),
    Entity("fields", 1),
    Entity("subfields", 5),
    Entity("awards", 1),
    Entity("concepts", 10),
    Entity("continents", 1),
    Entity("countries", 1),
    Entity("institution-types", 1),
    Entity("keywords", 10),
    Entity("languages", 1),
    Entity("licenses", 1),
    Entity("sdgs", 1),
    Entity("source-types", 1),
    Entity("work-types", 1),
)

# Works and the entities they reference. These are the input tables for the reports.
LINKED_ENTITIES = (
    "works",
    "authors",
    "institutions",
    "sources",
    "publishers",
    "topics",
    "concepts",
    "funders",
)


def get_entity(name: str) -> Entity:
    """Look up an entity by name, falling back to the default layout if it is not registered."""
    return next((entity for entity in REGISTRY if entity.name == name), Entity(name))
