"""Extract the main text of web pages by diffing each page against those with the nearest URLs on the same host.

Neighbouring pages use the same template, so the lines they share in the same order are boilerplate.
Diffing cannot detect boilerplate that varies between pages, or distinguish the template from a paragraph shared
by two articles. Explicit markup therefore takes precedence: menus, adverts and similar elements
yield no lines, and paragraphs inside a marked article are never deleted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    md5,
    octet_length,
    regexp_extract,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from crowdtape.llm.alignment import find_lcs_indices
from crowdtape.llm.arrays import rebatch_by_bytes
from crowdtape.llm.html_lines import is_definite_main_text, extract_text_lines
from crowdtape.llm.tasks import map_batches
from crowdtape.llm.urls import extract_host, extract_path
from crowdtape.operators.joins import broadcast_if_small, skew_safe_join, union_all
from crowdtape.operators.partitions import repartition_if_small
from crowdtape.storage.scratch import Checkpoint, materialize

PARSED_SCHEMA = "page_id long, url string, lines array<string>, certain array<boolean>"
DELETIONS_SCHEMA = "page binary, deleted array<int>"
RUN_BOUNDARIES_SCHEMA = "page binary, opens boolean, closes boolean"

# A neighbour that contains nearly all of a page's text is a near-duplicate and cannot identify the template.
NEAR_DUPLICATE_THRESHOLD = 0.9
# When searching past duplicates, the radius grows by this factor on each pass until it covers the whole host.
SEARCH_RADIUS_GROWTH = 8


def _find_shared_lines(page: dict, neighbour: dict) -> list[int]:
    common_hashes = set(page["hashes"]) & set(neighbour["hashes"])
    indices = [
        i for i, line_hash in enumerate(page["hashes"]) if line_hash in common_hashes
    ]
    neighbour_hashes = [
        line_hash for line_hash in neighbour["hashes"] if line_hash in common_hashes
    ]
    return [
        indices[j]
        for j in find_lcs_indices(
            [page["hashes"][i] for i in indices], neighbour_hashes
        )
    ]


def _check_near_duplicate(
    page: dict, other: dict, shared_indices: list[int]
) -> list[bool]:
    """Return, for each of `page` and `other`, whether the shared lines make up nearly all of its text."""
    shared_size = sum(page["sizes"][i] for i in shared_indices)
    return [
        shared_size >= NEAR_DUPLICATE_THRESHOLD * sum(signature["sizes"])
        for signature in (page, other)
    ]


def _find_template_lines(page: dict, candidates: Iterable[dict]) -> list[int] | None:
    """Return the indices of lines to delete: those shared with the first non-duplicate candidate, if any, else None.

    A short article in a large template looks like a duplicate of every page. Lines therefore also count as template
    if they occur in two longer pages that are not duplicates of each other, provided the page has other lines too.
    """
    longer_page, shared_with_longer = None, set()
    for candidate in candidates:
        shared_indices = _find_shared_lines(page, candidate)
        is_duplicate, is_mutual = _check_near_duplicate(page, candidate, shared_indices)
        if is_duplicate:
            if is_mutual or len(shared_indices) == len(page["hashes"]):
                continue
            if longer_page is None:
                longer_page, shared_with_longer = candidate, set(shared_indices)
                continue
            if any(
                _check_near_duplicate(
                    longer_page, candidate, _find_shared_lines(longer_page, candidate)
                )
            ):
                continue
            shared_indices = [i for i in shared_indices if i in shared_with_longer]
        return [i for i in shared_indices if not page["certain"][i]]
    return None


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in rebatch_by_bytes(batches, "html"):
        sources = batch["html"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        pages = [
            extract_text_lines(source.decode(errors="replace")) for source in sources
        ]
        main_text_masks = [
            [is_definite_main_text(flags) for _, flags in page] for page in pages
        ]
        yield [
            batch["page_id"],
            batch["url"],
            [[line for line, _ in page] for page in pages],
            main_text_masks,
        ]


def _diff_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Diff each page against its neighbours, longest common path prefix first. Deletions are null if unresolved."""
    for batch in batches:
        deletions = {}
        for row in batch.to_struct_array():
            page, *neighbours = row.as_py().values()
            neighbours = sorted(
                filter(None, neighbours),
                key=lambda other: -len(commonprefix([page["path"], other["path"]])),
            )
            if (
                neighbours
                and not all(page["certain"])
                and (deleted := _find_template_lines(page, neighbours)) != []
            ):
                deletions[page["page"]] = deleted
        yield [list(deletions), list(deletions.values())]


def _mark_run_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        pages, start_flags, end_flags = [], [], []
        for row in batch.to_struct_array():
            page, *neighbours = row.as_py().values()
            pages.append(page["page"])
            for flags, other in zip((start_flags, end_flags), neighbours):
                flags.append(
                    not (
                        other
                        and all(
                            _check_near_duplicate(
                                page, other, _find_shared_lines(page, other)
                            )
                        )
                    )
                )
        yield [pages, start_flags, end_flags]


def _diff_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield deletions per page. Rows must be sorted so that each page's signature is followed by its candidates."""
    rows = chain.from_iterable(
        zip(batch["page"].to_pylist(), batch["outline"]) for batch in batches
    )
    for key, group in groupby(rows, lambda row: row[0]):
        signatures = (signature.as_py() for _, signature in group)
        yield [[key], [_find_template_lines(next(signatures), signatures)]]


def _page_signature() -> Column:
    """Build a page signature from each line's hash and size, so that diffing does not shuffle the text."""
    hashes = transform("lines", lambda line: xxhash64(line))
    sizes = transform("lines", octet_length)
    return struct(
        extract_host("url").alias("host"),
        hashes.alias("hashes"),
        sizes.alias("sizes"),
        "certain",
    )


def _deduplicate_signatures(parsed: DataFrame) -> DataFrame:
    """Deduplicate identical pages within a host, keeping the first path, so that they do not become neighbours."""
    path = concat(extract_path("url"), regexp_extract("url", r"^[^?#]*(\?[^#]*)", 1))
    return (
        parsed.groupBy("page", _page_signature().alias("outline"))
        .agg(F.min(path).alias("path"))
        .select("page", "path", "outline.*")
        .filter((col("host") != "") & (size("hashes") > 0))
    )


def _with_range_partition(signatures: DataFrame) -> DataFrame:
    """Range-partition by host and path to spread large hosts across tasks, and add the partition id as `range`."""
    return materialize(
        signatures.repartitionByRange("host", "path", "page").withColumn(
            "range", spark_partition_id()
        )
    )


def _with_neighbours(partitioned: DataFrame) -> DataFrame:
    """Return each `page` with its host's pages `before` and `after` it in path order, or null at either end.

    Only a host's first and last pages in each range are matched across ranges.
    """
    sort_keys = ["path", "page"]
    signature = struct("path", "hashes", "sizes")
    offset_fns = {"before": lag, "after": lead}
    range_window, host_window = (
        Window.partitionBy(*keys).orderBy(*sort_keys)
        for keys in (["host", "range"], ["host"])
    )

    linked = partitioned.withColumns(
        {name: fn(signature).over(range_window) for name, fn in offset_fns.items()}
    )
    is_interior = col("before").isNotNull() & col("after").isNotNull()
    boundary_cols = {
        name: coalesce(name, fn(signature).over(host_window))
        for name, fn in offset_fns.items()
    }
    combined = linked.filter(is_interior).union(
        linked.filter(~is_interior).withColumns(boundary_cols)
    )
    return combined.select(
        struct("page", "path", "hashes", "sizes", "certain").alias("page"), *offset_fns
    )


def _with_duplicate_runs(partitioned: DataFrame) -> DataFrame:
    """Number each host's runs of consecutive near-duplicates from 1 to `runs`, and flag their first and last pages."""
    flagged = materialize(
        partitioned.join(
            map_batches(
                _with_neighbours(partitioned),
                _mark_run_boundaries,
                RUN_BOUNDARIES_SCHEMA,
            ),
            "page",
        )
    )
    n_run_starts = F.sum(col("opens").cast("long"))
    host_window = Window.partitionBy("host")
    counts = flagged.groupBy("host", "range").agg(n_run_starts.alias("opened"))
    run_offset = F.sum("opened").over(host_window.orderBy("range")) - col("opened")
    offsets = counts.select(
        "host",
        "range",
        run_offset.alias("earlier"),
        F.sum("opened").over(host_window).alias("runs"),
    )
    run = col("earlier") + n_run_starts.over(
        Window.partitionBy("host", "range").orderBy("path", "page")
    )
    signature = struct("hashes", "sizes", "certain").alias("outline")
    with_offsets = skew_safe_join(flagged, offsets, ["host", "range"])
    return materialize(
        with_offsets.select(
            "page",
            "host",
            "path",
            signature,
            "opens",
            "closes",
            run.alias("run"),
            "runs",
        )
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda x, y: x.eqNullSafe(y)
    )
    return array_position(array_append(char_matches, False), False) - 1


def _diff_across_runs(
    partitioned: DataFrame, unresolved: DataFrame
) -> Iterator[DataFrame]:
    """Diff unresolved pages against the closest page of each other run on their host, nearest run first."""
    hosts = partitioned.join(unresolved, "page", "left_semi").select("host").distinct()
    pages = _with_duplicate_runs(
        skew_safe_join(partitioned, hosts, "host", "left_semi")
    )
    boundaries = union_all(
        pages.filter(flag).select(
            "host",
            "run",
            lit(is_later).alias("later"),
            col("path").alias("theirs"),
            "outline",
        )
        for flag, is_later in (("closes", False), ("opens", True))
    )
    run, step, radius = col("run"), col("step"), 1
    pending = pages.filter(col("runs") > 1).join(unresolved, "page", "left_semi")
    while not (pending := materialize(pending)).isEmpty():
        steps = sequence(
            greatest(1 - run, lit(-radius)), least(col("runs") - run, lit(radius))
        )
        prefix_length = _common_prefix_length(col("path"), col("theirs"))
        candidates = (
            pending.withColumn("step", explode(array_remove(steps, 0)))
            .select(
                "page",
                "host",
                "path",
                step,
                (run + step).alias("run"),
                (step > 0).alias("later"),
            )
            .join(boundaries, ["host", "run", "later"])
            .select(
                "page",
                array(F.abs(step), -prefix_length, step).alias("turn"),
                "outline",
            )
            .union(pending.select("page", array(lit(0).cast("long")), "outline"))
            .repartition("page")
            .sortWithinPartitions("page", "turn")
        )
        deletions = materialize(
            map_batches(candidates, _diff_candidates, DELETIONS_SCHEMA)
        )
        yield deletions
        has_more_runs = (run - radius > 1) | (run + radius < col("runs"))
        pending = pending.filter(has_more_runs).join(
            deletions.filter(col("deleted").isNull()), "page", "left_semi"
        )
        radius *= SEARCH_RADIUS_GROWTH


def _find_lines_to_delete(signatures: DataFrame) -> DataFrame:
    """Return the `deleted` line indices for each `page` that has lines to delete."""
    partitioned = _with_range_partition(signatures)
    is_unresolved = col("deleted").isNull()
    first_pass = Checkpoint(
        map_batches(_with_neighbours(partitioned), _diff_neighbours, DELETIONS_SCHEMA),
        unsettled=count_if(is_unresolved),
    )
    later_passes = (
        _diff_across_runs(partitioned, first_pass.rows.filter(is_unresolved))
        if first_pass.measures["unsettled"]
        else []
    )
    return union_all([first_pass.rows, *later_passes]).filter(size("deleted") > 0)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from each row's full `html`, one line per block.

    Null or empty HTML gives empty text, and malformed markup is parsed on a best-effort basis. Only markup-based
    filtering applies if a page has no host, is the only page on its host, or has only near-duplicates on its host.
    Every input row produces an output row, including duplicates and rows with null ids. Ties between neighbours go
    to the earlier one. Other columns are ignored, and empty input gives empty output.
    """
    sources = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    parsed = map_batches(
        repartition_if_small(sources, "page_id"), _parse_pages, PARSED_SCHEMA
    )
    parsed = materialize(
        parsed.withColumn("page", unhex(md5(to_json(_page_signature())))),
        {"compression": "zstd"},
    )
    deletions = _find_lines_to_delete(_deduplicate_signatures(parsed))

    line_indices = transform("lines", lambda _, i: i)
    main_lines = transform(
        array_except(line_indices, coalesce("deleted", array())),
        lambda i: get("lines", i),
    )
    with_deletions = parsed.join(broadcast_if_small(deletions), "page", "left")
    return with_deletions.select(
        "page_id", "url", array_join(main_lines, "\n").alias("text")
    )
