"""Propagate values through layered DAGs, where every edge points to a higher layer.

Layers are processed in order, so each edge is used once regardless of path length. A large layer
costs one join and one aggregation. Consecutive small layers are batched into a size-limited band,
in which a single task processes each graph's edges. This avoids running a Spark job per layer.
"""

from __future__ import annotations

from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.skew import find_hot_keys
from shelfmark.operators.staging import AppendableStagingTable, scratch_path, stage
from shelfmark.sources.parquet import read_back, write_partitioned

MAX_BAND_EDGES = 500_000

Combine = Literal["sum", "max"]


def propagate_inflow(
    edges: DataFrame,
    combine: Combine,
    max_total_edges: int | None = None,
    max_band_edges: int = MAX_BAND_EDGES,
) -> DataFrame:
    """Add the value of each edge's source node as ``inflow``. The result is staged.

    Each edge has a ``graph``, a ``source``, a ``target``, the target's ``layer``, and two
    non-negative doubles, ``start`` and ``gain``. A node's value is the sum or maximum of inflow
    plus gain over its incoming edges. A source with no incoming edges has the value ``start``.
    ``max_total_edges`` is an upper bound on the number of edges, if known.
    """
    edges = edges.withColumnRenamed("start", "inflow")
    fits_one_band = max_total_edges is not None and max_total_edges <= max_band_edges
    bands = [] if fits_one_band else _split_into_bands(edges, max_band_edges)
    if len(bands) < 2:
        is_single_layer = any(first == last for first, last in bands)
        return stage(
            edges if is_single_layer else _propagate_within_band(edges, combine)
        )

    spark = edges.sparkSession
    partitioned_path = scratch_path(spark, "layers")
    write_partitioned(edges, partitioned_path, "layer")
    edges = read_back(edges, partitioned_path)
    hot_keys = find_hot_keys(edges, "source")
    results = AppendableStagingTable(spark)
    node_values = AppendableStagingTable(spark)
    for band_index, (first, last) in enumerate(bands):
        band = edges.filter(F.col("layer").between(first, last))
        if band_index:
            band = hot_keys.join(
                band, node_values.read().toDF("source", "value"), "source", "left"
            )
            band = band.withColumn("inflow", F.coalesce("value", "inflow")).select(
                edges.columns
            )
        band = results.add(
            band if first == last else _propagate_within_band(band, combine)
        )
        if band_index + 1 < len(bands):
            node_values.add(
                band.groupBy("target").agg(F.expr(f"{combine}(inflow + gain) AS value"))
            )
    return results.read()


def _split_into_bands(edges: DataFrame, max_edges: int) -> list[tuple[int, int]]:
    """Return each band's first and last layer, capping multi-layer bands at ``max_edges`` per graph."""
    layer_sizes = edges.groupBy("graph", "layer").count().groupBy("layer").max("count")
    bands, remaining_capacity = [], 0
    for layer, layer_size in sorted(layer_sizes.collect()):
        if layer_size > remaining_capacity:
            bands.append((layer, layer))
            remaining_capacity = max_edges
        bands[-1] = (bands[-1][0], layer)
        remaining_capacity -= layer_size
    return bands


def _propagate_within_band(band: DataFrame, combine: Combine) -> DataFrame:
    """Recompute the inflow of edges whose source node is in the same band."""
    combine_ufunc = {"sum": np.add, "max": np.maximum}[combine]

    def propagate(edges):
        edges = edges.sort_by("layer")
        endpoints = pa.concat_arrays(
            edges["source"].chunks + edges["target"].chunks
        ).dictionary_encode()
        source, target = endpoints.indices.to_numpy().reshape(2, -1)
        gain = edges["gain"].to_numpy()
        node_values = np.empty(len(endpoints.dictionary))
        node_values[source] = edges["inflow"].to_numpy()
        node_values[target] = 0
        layer_boundaries = np.flatnonzero(np.diff(edges["layer"].to_numpy())) + 1
        for rows in np.split(np.arange(len(edges)), layer_boundaries):
            combine_ufunc.at(
                node_values, target[rows], node_values[source[rows]] + gain[rows]
            )
        return edges.drop_columns("inflow").append_column(
            "inflow", pa.array(node_values[source])
        )

    return band.groupBy("graph").applyInArrow(propagate, band.schema.toNullable())
