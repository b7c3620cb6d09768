"""Point-in-time matching of URL captures against the blocklist and allowlist entries active at fetch time.

An entry assigns an `action` to a `pattern` from `listed_at` until the optional `expires_at`. The action is `block`,
`allow`, or `delist` to remove the listing. A pattern is a domain, which also matches its subdomains, and an optional
path, which also matches its subpaths. Only native DataFrame operations are used; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    ceil,
    col,
    concat,
    element_at,
    explode,
    expr,
    floor,
    least,
    length,
    lit,
    lower,
    max_by,
    regexp_count,
    sequence,
    struct,
    transform,
    trim,
    unix_micros,
)

from crowdtape.llm.urls import extract_host, extract_path
from crowdtape.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small
from crowdtape.operators.ordered import Timeline, apply_ordered_by_group
from crowdtape.storage.scratch import Checkpoint, materialize

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("delist", "allow", "block")

MICROS_PER_DAY = 86_400 * 10**6
INTERVALS_PER_CELL = 2


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Build non-overlapping [`valid_from`, `valid_to`) intervals with their `action` for each `domain` and `path`.

    An entry is valid until it expires or the pattern's next entry supersedes it; a null `valid_to` is open-ended.
    Entries without a domain, a date or a known action are ignored. Ties on timestamp are broken by the strictest
    action, then the latest expiry.
    """
    strictness = array_position(lit(list(ACTIONS)), lower(trim("action")))
    expiry = col("expires_at").cast("timestamp")
    precedence = struct(
        strictness.alias("strictness"),
        expiry.isNull().alias("lasts"),
        expiry.alias("end"),
    )
    changes_df = materialize(
        entries_df.select(
            extract_host("pattern").alias("domain"),
            extract_path("pattern").alias("path"),
            col("listed_at").cast("timestamp").alias("valid_from"),
            precedence.alias("terms"),
        )
        .filter(
            (col("domain") != "")
            & col("valid_from").isNotNull()
            & (col("terms.strictness") > 0)
        )
        .groupBy("domain", "path", "valid_from")
        .agg(F.max("terms").alias("terms"))
        .withColumn("age", -unix_micros("valid_from"))
    )

    def with_next_valid_from(df: DataFrame, descending_timeline: Timeline) -> DataFrame:
        return descending_timeline.with_previous(df, "valid_from")

    with_next_df = apply_ordered_by_group(
        changes_df,
        ["domain", "path"],
        ["age"],
        floor(col("age") / MICROS_PER_DAY),
        with_next_valid_from,
    )
    return with_next_df.select(
        "domain",
        "path",
        element_at(lit(list(ACTIONS)), col("terms.strictness").cast("int")).alias(
            "action"
        ),
        "valid_from",
        least("previous.valid_from", "terms.end").alias("valid_to"),
    ).filter((col("action") != "delist") & _not_expired_at(col("valid_from")))


def _not_expired_at(timestamp: Column) -> Column:
    return col("valid_to").isNull() | (timestamp < col("valid_to"))


def _time_bucket(timestamp_col: str) -> Column:
    """Return a timestamp's bucket in its pattern's time grid. The last bucket is open-ended and includes nulls."""
    return least(
        expr(f"(unix_micros({timestamp_col}) - origin) div width"), col("cells") - 1
    )


def _build_time_grids(intervals_df: DataFrame) -> DataFrame:
    """Split each pattern's history into equal-width time buckets averaging about INTERVALS_PER_CELL intervals."""
    start = unix_micros("valid_from")
    num_buckets = ceil(F.count("*") / INTERVALS_PER_CELL)
    bucket_width = floor((F.max(start) - F.min(start)) / num_buckets) + 1
    by_pattern = intervals_df.groupBy("domain", "path")
    return by_pattern.agg(
        F.min(start).alias("origin"),
        bucket_width.alias("width"),
        num_buckets.alias("cells"),
    )


def _explode_candidate_patterns(
    captures_df: DataFrame, max_domain_labels: int, max_path_depth: int
) -> DataFrame:
    """Explode each capture into its (`domain` suffix, `path` prefix) pairs, up to the maximum listed depth."""
    host, path = col("host"), col("whole_path")
    label_counts = sequence(
        lit(1), least(regexp_count(host, lit(r"\.")) + 1, lit(max_domain_labels))
    )
    path_depths = sequence(
        lit(0), least(regexp_count(path, lit("/")), lit(max_path_depth))
    )
    domain_suffixes = transform(
        label_counts,
        lambda count: call_function("substring_index", host, lit("."), -count),
    )
    path_prefixes = transform(
        path_depths,
        lambda depth: call_function("substring_index", path, lit("/"), depth + 1),
    )
    return (
        captures_df.select(
            "url",
            "fetched_at",
            extract_host("url").alias("host"),
            extract_path("url").alias("whole_path"),
        )
        .select(
            "url",
            "fetched_at",
            domain_suffixes.alias("domains"),
            explode(path_prefixes).alias("path"),
        )
        .select("url", "fetched_at", explode("domains").alias("domain"), "path")
    )


def _join_active_intervals(
    captures_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """As-of join each capture to every interval that matches its URL and is valid at its fetch time.

    Implemented as an equi-join on pattern and time bucket, so a capture is compared with only a few intervals even
    when a pattern has a long history. The average replication factor of the intervals is below two.
    """
    grid_checkpoint = Checkpoint(
        _build_time_grids(intervals_df),
        labels=F.max(regexp_count("domain", lit(r"\."))) + 1,
        slashes=F.max(regexp_count("path", lit("/"))),
    )
    join_keys = ["domain", "path"]
    grids_df = broadcast_if_small(grid_checkpoint.rows)
    overlapping_buckets = explode(
        sequence(_time_bucket("valid_from"), _time_bucket("valid_to"))
    )
    bucketed_df = materialize(
        intervals_df.join(grids_df, join_keys).select(
            *intervals_df.columns, overlapping_buckets.alias("cell")
        )
    )
    return (
        _explode_candidate_patterns(
            captures_df,
            grid_checkpoint.measures["labels"] or 1,
            grid_checkpoint.measures["slashes"] or 0,
        )
        .join(grids_df, join_keys)
        .select(
            "url", "fetched_at", *join_keys, _time_bucket("fetched_at").alias("cell")
        )
        .join(broadcast_if_small(bucketed_df), [*join_keys, "cell"])
        .filter(
            (col("valid_from") <= col("fetched_at"))
            & _not_expired_at(col("fetched_at"))
        )
    )


def with_list_verdicts(captures_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add a `blocked` flag and the applicable `listing` (null if none) to each capture (`url`, `fetched_at`).

    A listing is a struct of `pattern`, `action`, `valid_from` and `valid_to`. Among the entries active at fetch
    time, the longest domain takes precedence, then the longest path. `valid_from` is inclusive and `valid_to`
    is exclusive.

    A capture with a null URL or timestamp, an empty URL or no host matches nothing and is not blocked.
    Long URLs are not truncated. All rows are preserved, including duplicates. Other columns pass through; existing
    `listing` and `blocked` columns are replaced. An empty list blocks nothing, and empty captures return no rows.
    """
    fetched_at = col("fetched_at").cast("timestamp").alias("fetched_at")
    matches_df = _join_active_intervals(
        captures_df.select("url", fetched_at).dropna(),
        materialize(build_validity_intervals(entries_df)),
    )
    listing = struct(
        concat("domain", "path").alias("pattern"), "action", "valid_from", "valid_to"
    )
    longest_match = max_by(listing, struct(length("domain"), length("path"))).alias(
        "listing"
    )
    verdicts_df = materialize(
        matches_df.groupBy("url", "fetched_at").agg(longest_match)
    )
    # Halve the broadcast limit: the size estimate omits `listing`, which is no larger than the rest of its row.
    verdicts_df = broadcast_if_small(verdicts_df, MAX_BROADCAST_BYTES // 2)

    base_df = captures_df.drop("listing", "blocked").alias("capture")
    join_condition = expr(
        "capture.url = verdict.url AND CAST(capture.fetched_at AS timestamp) = verdict.fetched_at"
    )
    joined_df = base_df.join(
        verdicts_df.alias("verdict"), join_condition, "left"
    ).select("capture.*", "verdict.listing")
    return joined_df.withColumn("blocked", col("listing.action").eqNullSafe("block"))
