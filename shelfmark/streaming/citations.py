"""A deduplicated stream of new citations, used for citation alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators.relations import explode_citations
from shelfmark.streaming.repeats import deduplicate_stream
from shelfmark.streaming.running import start

CITATION_SCHEMA = "citing_work_id string, cited_work_id string"


def stream_new_citations(
    works: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each citation to ``output`` exactly once, when it first appears in a work version.

    State is keyed by the (citing, cited) pair, so highly cited works do not cause skew.
    """
    new_citations_df = deduplicate_stream(
        explode_citations(works).toDF("citing_work_id", "cited_work_id")
    )
    writer = new_citations_df.writeStream.format("parquet").options(
        path=output, compression="snappy"
    )
    return start(works.sparkSession, writer, output, every)
