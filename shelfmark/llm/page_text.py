"""Extract the main text of web pages by diffing each page against its nearest URLs.

Pages of a host that are adjacent in path order most likely share a template. Their lines are
aligned by longest common subsequence (LCS), and the shared lines are removed. The remaining lines
also identify the element containing the article when the markup does not.

Diffing cannot detect boilerplate that varies between pages, such as rotating adverts and reader
comments, and it would remove a paragraph shared by two articles. Explicit markup therefore takes
precedence: marked boilerplate is removed, and prose inside an ``<article>`` is kept.
"""

import hashlib
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfmark.llm import urls
from shelfmark.llm.html_lines import Line, extract_visible_lines
from shelfmark.llm.neighbours import with_neighbours
from shelfmark.llm.tokens import apply_in_chunks
from shelfmark.operators.numbering import with_group_row_numbers, with_row_numbers
from shelfmark.operators.skew import salted_join
from shelfmark.operators.staging import (
    BucketedStagingTable,
    AppendableStagingTable,
    stage,
    stage_with_count,
)

# A neighbour is a near duplicate if it has the same headline and this fraction of the page's text.
DUPLICATE_THRESHOLD = 0.8

_PAGE_SCHEMA = """struct<
    outline: struct<hashes: array<bigint>, sizes: array<int>, headlines: array<int>>,
    lines: array<struct<
        text: string, path: bigint, joint: int, is_headline: boolean, is_prose: boolean,
        is_link: boolean, is_furniture: boolean, in_article: boolean
    >>
>"""
_COMPARISON_SCHEMA = """struct<
    alignments: array<array<int>>, gaps: array<struct<side: int, missing: int>>, starts_run: boolean
>"""
_RESULT_SCHEMA = "struct<text: string, n_lines: bigint, n_shared: bigint>"

_CONTENT_KEY = ["host", "digest"]
# Maximum number of runs a page probes per iteration. Longer searches take more iterations.
_RUNS_PER_STEP = 1 << 16


class _Outline(NamedTuple):
    """Line metadata needed for alignment. Boilerplate lines have size 0 and are never headlines."""

    hashes: list[int]
    sizes: list[int]
    headlines: list[int]


def extract_main_text(pages: DataFrame, radius: int = 2) -> DataFrame:
    """Extract the main text from each row's ``html``.

    Returns ``page_id``, ``url``, ``text``, ``n_lines`` (visible lines) and ``n_shared`` (lines
    shared with a neighbour).

    Each page is compared with ``radius`` pages of the same host on either side, ordered by path
    and then ``page_id``. Pages of a host with identical lines are deduplicated for comparison and
    take the position of the first. Any number of near duplicates are skipped in favour of the
    pages beyond them. Pages without neighbours or without a host rely on markup alone. Null HTML
    produces empty text.
    """
    page_type, result_type = (
        to_arrow_type(DataType.fromDDL(ddl)) for ddl in (_PAGE_SCHEMA, _RESULT_SCHEMA)
    )

    def parse_html(documents: pa.Array) -> pa.Array:
        parsed = map(extract_visible_lines, documents.to_pylist())
        return pa.array([(_build_outline(lines), lines) for lines in parsed], page_type)

    def remove_boilerplate(page_lines: pa.Array, alignments: pa.Array) -> pa.Array:
        results = (
            _remove_template_lines(_lines(lines.values), page_alignments.as_py() or [])
            for lines, page_alignments in zip(page_lines, alignments, strict=True)
        )
        return pa.array(results, result_type)

    sort_cols = [urls.host().alias("host"), urls.path().alias("path"), "page_id"]
    parsed = BucketedStagingTable(
        pages.select(
            "url",
            *sort_cols,
            apply_in_chunks(parse_html, _PAGE_SCHEMA, "html").alias("page"),
        )
        .select("url", "host", "path", "page_id", "page.*")
        .withColumn("digest", F.xxhash64("outline"))
    )
    unique_pages = (
        parsed.rows.where(F.col("host") != "")
        .groupBy(*_CONTENT_KEY)
        .agg(
            F.min(F.struct("path", "page_id")).alias("first"),
            F.first("outline").alias("outline"),
        )
    )
    sorted_pages = stage(unique_pages.orderBy("host", "first", "digest").drop("first"))
    aligned = stage(
        _align_with_neighbours(
            with_row_numbers(sorted_pages, "position"), radius, parsed.count
        )
    )
    result = F.arrow_udf(remove_boilerplate, _RESULT_SCHEMA)("lines", "alignments")
    return (
        parsed.with_results(aligned, _CONTENT_KEY)
        .select("page_id", "url", result.alias("result"))
        .select("page_id", "url", "result.*")
    )


def _align_with_neighbours(pages: DataFrame, radius: int, max_pages: int) -> DataFrame:
    """For each distinct page, return the indices of the lines shared with each neighbour."""
    comparison_type = to_arrow_type(DataType.fromDDL(_COMPARISON_SCHEMA))

    def compare(own: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        results = (
            _compare_with_neighbours(
                outline, *(_outlines_from_arrow(side.values) for side in sides)
            )
            for outline, *sides in zip(
                _outlines_from_arrow(own), before, after, strict=True
            )
        )
        return pa.array(results, comparison_type)

    neighbour_outlines = [
        F.filter(side, lambda other: other["host"] == F.col("host"))["outline"]
        for side in ("before", "after")
    ]
    comparisons, n_with_gaps = stage_with_count(
        with_neighbours(pages, "position", F.struct("host", "outline"), radius)
        .withColumn(
            "found",
            F.arrow_udf(compare, _COMPARISON_SCHEMA)("outline", *neighbour_outlines),
        )
        .select(*_CONTENT_KEY, "position", "found.*"),
        where=F.array_size("gaps") > 0,
    )
    nearest_alignments = comparisons.select(*_CONTENT_KEY, "alignments")
    if not n_with_gaps:
        return nearest_alignments
    pages_with_runs = pages.join(
        stage(_assign_duplicate_run_ids(comparisons)), "position"
    )
    return (
        nearest_alignments.unionByName(
            _align_across_duplicate_runs(pages_with_runs, radius, max_pages)
        )
        .groupBy(*_CONTENT_KEY)
        .agg(F.flatten(F.collect_list("alignments")).alias("alignments"))
    )


def _assign_duplicate_run_ids(comparisons: DataFrame) -> DataFrame:
    """Assign a ``run`` id to each sequence in which adjacent pages are mutual near duplicates."""
    run_markers = comparisons.select("position", "starts_run", "gaps")
    row_number = F.col("place")
    run_id = F.when(F.col("starts_run"), row_number).otherwise(
        F.col("position") - row_number
    )
    numbered = with_group_row_numbers(run_markers, "starts_run", "position")
    return numbered.select(*run_markers.columns, run_id.alias("run"))


def _align_across_duplicate_runs(
    pages: DataFrame, radius: int, max_pages: int
) -> DataFrame:
    """Fill the ``gaps`` left by near-duplicate neighbours, searching the whole host if needed.

    Each run is represented by its first page, so one comparison skips a run of any length.
    """

    def align(own: pa.Array, other_hashes: pa.Array) -> pa.Array:
        return pa.array(
            map(_align_pages, _outlines_from_arrow(own), _to_int_lists(other_hashes)),
            pa.list_(pa.int32()),
        )

    run_heads = pages.where("starts_run").select(
        "host", "run", F.col("position").alias("head"), "outline.hashes"
    )
    pending = pages.select(
        *_CONTENT_KEY, "position", "run", "outline", F.inline("gaps")
    )
    distance = F.col("distance")
    n_missing = F.col("missing")
    is_new_match = F.col("shared").isNotNull() & (
        F.abs(F.col("head") - F.col("position")) > radius
    )
    matches = F.sort_array(
        F.collect_list(F.when(is_new_match, F.struct(distance, "shared")))
    )
    results = AppendableStagingTable(pages.sparkSession)
    n_probed = 0
    step_size = 2 * radius
    n_pending = 2 * max_pages
    while n_pending:
        probes = pending.withColumn(
            "distance",
            F.explode(F.sequence(F.lit(n_probed + 1), F.lit(n_probed + step_size))),
        ).withColumn("run", F.col("run") + F.col("side") * distance)
        n_probed = n_probed + step_size
        step_size = min(4 * step_size, _RUNS_PER_STEP)
        is_pending = (n_missing > 0) & (F.col("farthest") == n_probed)
        step_result, n_pending = results.add_counting(
            salted_join(probes, run_heads, ["host", "run"], at_most=n_pending)
            .withColumn("shared", F.arrow_udf(align, "array<int>")("outline", "hashes"))
            .groupBy(*_CONTENT_KEY, "side", "missing")
            .agg(
                matches["shared"].alias("alignments"), F.max(distance).alias("farthest")
            )
            .withColumn("alignments", F.slice("alignments", 1, n_missing))
            .withColumn("missing", n_missing - F.array_size("alignments")),
            where=is_pending,
        )
        pending = pages.select(*_CONTENT_KEY, "position", "run", "outline").join(
            step_result.where(is_pending).select(*_CONTENT_KEY, "side", "missing"),
            _CONTENT_KEY,
        )
    return results.read().select(*_CONTENT_KEY, "alignments")


def find_lcs_indices(own: Sequence[int], other: Sequence[int]) -> list[int]:
    """Return the indices in ``own`` of a longest common subsequence with ``other``."""
    common = set(own).intersection(other)
    indices = [i for i, value in enumerate(own) if value in common]
    left = [own[i] for i in indices]
    right = [value for value in other if value in common]
    if left == right or len(left) == 1:
        return indices
    # Hirschberg's divide-and-conquer algorithm keeps memory linear in the input lengths.
    mid = len(left) // 2
    forward_lengths = _compute_lcs_lengths(left[:mid], right)
    backward_lengths = _compute_lcs_lengths(left[mid:][::-1], right[::-1])
    split = int(np.argmax(forward_lengths + backward_lengths[::-1]))
    first_half = find_lcs_indices(left[:mid], right[:split])
    second_half = find_lcs_indices(left[mid:], right[split:])
    return [indices[i] for i in first_half] + [indices[mid + i] for i in second_half]


def _compute_lcs_lengths(own: list[int], other: list[int]) -> np.ndarray:
    """Return the LCS length of ``own`` and each prefix of ``other``.

    Uses the bit-parallel algorithm (Hyyrö, 2004): each row of the dynamic programming table is a
    single integer, with a 0 bit wherever the length increases.
    """
    first_indices: dict[int, int] = {}
    masks: Counter[int] = Counter()
    for i, value in enumerate(other):
        masks[value] |= 1 << (i - first_indices.setdefault(value, i))
    row = full_mask = (1 << len(other)) - 1
    for value in own:
        matches = row & (masks[value] << first_indices.get(value, 0))
        row = ((row + matches) | (row - matches)) & full_mask
    increments = np.frombuffer(
        (row ^ full_mask).to_bytes(len(other) // 8 + 1, "little"), np.uint8
    )
    bits = np.unpackbits(increments, count=len(other), bitorder="little")
    return np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])


def _compare_with_neighbours(
    own: _Outline, before: list[_Outline], after: list[_Outline]
) -> tuple:
    """Return neighbour alignments, gaps left by near duplicates, and whether a new run starts."""
    preceding, following = (
        [_align_pages(own, other.hashes) for other in side] for side in (before, after)
    )
    duplicate_counts = {-1: preceding.count(None), 1: following.count(None)}
    gaps = [(side, count) for side, count in duplicate_counts.items() if count]
    continues_run = (
        preceding[:1] == [None] and _align_pages(before[0], own.hashes) is None
    )
    # A boilerplate-only page has no text regardless of its neighbours, so report no gaps for it.
    return (
        [*filter(None, preceding + following)],
        gaps if any(own.sizes) else [],
        not continues_run,
    )


def _align_pages(own: _Outline, other: list[int]) -> list[int] | None:
    """Return the indices of lines shared with the other page, or None if it is a near duplicate."""
    shared_indices = find_lcs_indices(own.hashes, other)
    return (
        None
        if shared_indices and _is_near_duplicate(own, shared_indices)
        else shared_indices
    )


def _remove_template_lines(lines: list[Line], alignments: list[list[int]]) -> tuple:
    alignments = [alignment for alignment in alignments if alignment]
    match_counts = Counter(i for alignment in alignments for i in alignment)
    content_indices = [
        i
        for i, line in enumerate(lines)
        if not (
            match_counts[i]
            or line.is_furniture
            or line.is_link
            and not line.is_headline
        )
    ]
    chars_by_path: Counter[int] = Counter()
    for i in content_indices:
        chars_by_path[lines[i].path] += (
            0 if lines[i].is_headline else len(lines[i].text)
        )
    body_path = max(+chars_by_path, key=chars_by_path.get, default=None)

    def should_keep(index: int, line: Line) -> bool:
        if line.is_furniture:
            return False
        if line.in_article and line.is_prose:
            return True
        if line.path == body_path:
            # A body paragraph only counts as template text if every neighbour shares it.
            return not line.is_link and match_counts[index] < max(len(alignments), 1)
        return not match_counts[index] and (line.is_headline or not line.is_link)

    main_lines = [
        lines[j].text
        for j in _find_article_lines(lines, content_indices, body_path)
        if should_keep(j, lines[j])
    ]
    return " ".join(main_lines), len(lines), len(match_counts)


def _is_near_duplicate(own: _Outline, shared_indices: list[int]) -> bool:
    total_size = sum(own.sizes)
    unmatched_size = total_size - sum(own.sizes[i] for i in shared_indices)
    same_headline = bool(own.headlines) and set(own.headlines).issubset(shared_indices)
    return unmatched_size <= (1 - DUPLICATE_THRESHOLD) * total_size * same_headline


def _find_article_lines(
    lines: list[Line], own: list[int], body_path: int | None
) -> Sequence[int]:
    """Return the indices of the article's lines.

    Uses the article markup if present, otherwise the element enclosing the headline and body text.
    """
    headline = [i for i in own if lines[i].is_headline][:1]
    if article_indices := [i for i, line in enumerate(lines) if line.in_article]:
        has_headline = any(lines[i].is_headline for i in article_indices)
        return article_indices if has_headline else sorted(headline + article_indices)
    paragraphs = [i for i in own if lines[i].path == body_path]
    if not headline or not paragraphs:
        return range(len(lines))
    first, last = min(headline + paragraphs), max(headline + paragraphs)
    depth = min(line.joint for line in lines[first + 1 : last + 1])
    while first > 0 and lines[first].joint >= depth:
        first -= 1
    while last + 1 < len(lines) and lines[last + 1].joint >= depth:
        last += 1
    return range(first, last + 1)


def _build_outline(lines: list[Line]) -> _Outline:
    return _Outline(
        [*map(_hash_line, lines)],
        [0 if line.is_furniture else len(line.text) for line in lines],
        [
            i
            for i, line in enumerate(lines)
            if line.is_headline and not line.is_furniture
        ],
    )


def _hash_line(line: Line) -> int:
    digest = hashlib.blake2b(line.text.encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _lines(structs: pa.StructArray) -> list[Line]:
    return list(map(Line, *(field.to_pylist() for field in structs.flatten())))


def _outlines_from_arrow(structs: pa.StructArray) -> list[_Outline]:
    return list(map(_Outline, *map(_to_int_lists, structs.flatten())))


def _to_int_lists(arrays: pa.ListArray) -> list[list[int]]:
    return [array.values.to_numpy().tolist() for array in arrays]
