"""Partition the archive by month and merge corrections into the affected partitions."""

import logging
import re
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.operators.filters import require
from stationlake.operators.ordering import top_n_per_group
from stationlake.operators.sieve import split_by_bloom_filter
from stationlake.sources.archives import (
    MONTH_COLUMNS,
    UNDATED,
    Month,
    get_archive_state,
    find_changed_months,
    diff_month_digests,
    filter_by_months,
    is_partitioned_by_month,
    is_clustered_by_month,
    compute_month_digests,
    open_monthly_archive,
    collect_months,
    scan_months,
    with_month,
)
from stationlake.sources.folders import Folder, join_path
from stationlake.sources.formats import scan_parquet
from stationlake.sources.schemas import READING_KEY
from stationlake.sources.scratch import materialise, new_scratch_path, scratch_scope
from stationlake.sources.tables import table_path
from stationlake.sources.versioned import PartitionedTable

log = logging.getLogger(__name__)

OUT_OF_SCOPE_DIR = "_strays"


def partition_by_month(
    spark: SparkSession, source: str, target: str, months: str | None = None
) -> DataFrame:
    """Write readings partitioned by year and month, or overwrite selected partitions.

    Readings without a valid date go to a partition with null year and month. An existing partition
    is overwritten only if listed in ``months``, e.g. "2024-02,2024-03,undated". In that case, rows
    of an unpartitioned source that belong to other months go to ``_strays`` in the new commit.
    """
    table = open_monthly_archive(spark, target)
    source_state = get_archive_state(spark, source)
    version = table.version()
    if months is not None:
        requested = _parse_months(months)
        readings = scan_months(
            spark, source, requested if is_partitioned_by_month(spark, source) else None
        )
        present = collect_months(readings)
        if not requested <= present:
            raise ValueError(f"{source} has no readings for some of {months}")
        out_of_scope = (
            {OUT_OF_SCOPE_DIR: filter_by_months(readings, present - requested)}
            if present - requested
            else {}
        )
        table.commit(
            filter_by_months(readings, requested),
            replacing=requested,
            attached=out_of_scope,
        )
        if out_of_scope:
            out_of_scope_path = join_path(
                table.folder(version.number + 1), OUT_OF_SCOPE_DIR
            )
            log.warning(
                "Readings of other months were set aside in %s", out_of_scope_path
            )
    elif source_state not in (loaded_states := version.notes.get("loaded", [])):
        readings = scan_months(spark, source)
        if version.commits and collect_months(readings) & set(version.commits):
            raise ValueError(
                f"{target} holds some of these months already; name those to replace"
            )
        table.commit(readings, notes={"loaded": [*loaded_states, source_state]})
    return table.read()


def _parse_months(text: str) -> set[Month]:
    names = [name.strip() for name in text.split(",")]
    if not all(re.fullmatch(r"undated|\d{4}-\d\d", name) for name in names):
        raise ValueError(f"Expected months such as 2024-02,undated but got {text!r}")
    return {
        UNDATED if name == "undated" else (int(name[:4]), int(name[5:]))
        for name in names
    }


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message per reading key by ``sent_at``, then by highest ``message_id``."""
    newest_first = [F.desc("sent_at"), F.desc("message_id")]
    latest_messages = top_n_per_group(
        require(feed, *READING_KEY), READING_KEY, newest_first, 1
    )
    return with_month(latest_messages.drop("place"))


def apply_messages(archive: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Upsert each message, replacing all archived rows with its key, or delete them if withdrawn."""
    unchanged = archive.join(latest_messages, READING_KEY, "left_anti")
    return unchanged.unionByName(
        latest_messages.filter(~F.col("withdrawn")).select(*archive.columns)
    )


def commit_with_corrections(
    table: PartitionedTable,
    archived: DataFrame,
    latest_messages: DataFrame,
    replacing: Collection[Month],
    notes: dict,
    additions: Callable[[DataFrame], DataFrame] | None = None,
    added_months: Collection[Month] | None = None,
) -> None:
    """Apply ``latest_messages`` to the archived and added readings, and commit the result.

    A Bloom filter limits the join to archived readings that may match a message. The same pass
    copies the remaining rows directly to the new files, unless they are not clustered by month and
    must be shuffled first.

    ``additions`` receives the archived readings, covering at least ``added_months``, and returns
    the readings to add.
    """

    def apply_corrections(candidates: DataFrame, existing: DataFrame) -> DataFrame:
        rows = candidates.unionByName(additions(existing)) if additions else candidates
        return apply_messages(rows, latest_messages)

    if is_clustered_by_month(archived):
        with table.drafting() as draft:
            raw_candidates, unaffected = split_by_bloom_filter(
                archived, latest_messages, READING_KEY, store=draft.write
            )
            candidates = with_month(raw_candidates)
            # The draft is partitioned by month, so partition pruning avoids rereading other months.
            existing = filter_by_months(
                candidates.unionByName(unaffected), added_months
            )
            table.commit(
                apply_corrections(candidates, existing), replacing, notes, draft=draft
            )
    else:
        candidates, unaffected = split_by_bloom_filter(
            archived, latest_messages, READING_KEY
        )
        # Recompute the month for the few candidates so their scan need not parse every row's date.
        rows = apply_corrections(with_month(candidates), archived)
        table.commit(rows.unionByName(unaffected), replacing, notes)


def find_stale_months(
    spark: SparkSession, archive: str, previous_state: dict, current_state: dict
) -> set[Month] | None:
    """Return the months whose ``archive`` or ``winners`` state has changed, or ``None`` for all."""
    changed = find_changed_months(
        spark, archive, previous_state.get("archive", {}), current_state["archive"]
    )
    return (
        None
        if changed is None
        else changed
        | diff_month_digests(previous_state["winners"], current_state["winners"])
    )


def merge_feed(spark: SparkSession, archive: str, feed: str, target: str) -> DataFrame:
    """Merge a feed into an archive in one commit, rewriting only the affected months.

    An archive partitioned by month can be updated in place. Any other target is partitioned by
    month and synced to the archive with the feed applied. Runs after the first are incremental,
    rewriting only the months in which the archive or the feed has changed.
    """
    table = open_monthly_archive(spark, target)
    version = table.version()
    with scratch_scope():
        latest_messages = materialise(get_latest_messages(scan_parquet(spark, feed)))
        current_state = {
            "archive": get_archive_state(spark, archive),
            "winners": compute_month_digests(latest_messages),
        }
        # The state saved by the last merge is valid only if no other job has committed since.
        previous_state = (
            version.notes["merged"]
            if version.notes.get("merged_in") == version.number
            else {}
        )
        if Folder(spark, archive).uri == Folder(spark, target).uri:
            months = diff_month_digests(
                previous_state.get("winners", []), current_state["winners"]
            )
            months &= diff_month_digests([], current_state["winners"])
        else:
            months = find_stale_months(spark, archive, previous_state, current_state)
        if months != set():
            commit_with_corrections(
                table,
                scan_months(spark, archive, months),
                filter_by_months(latest_messages, months),
                replacing=months or version.commits,
                notes={"merged": current_state, "merged_in": version.number + 1},
            )
    return table.read().drop(*MONTH_COLUMNS)


@named_query
def partition_archive_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the archive by month and return summary statistics for each partition."""
    source = table_path(data_dir, "observations")
    target = new_scratch_path(spark, "by_month")
    return (
        partition_by_month(spark, source, target)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.countDistinct("station_id").alias("station_count"),
            F.sum("value").alias("value_sum"),
        )
    )


@named_query
def merge_feed_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's inserts, updates and deletes to the archive, using the latest per key."""
    input_paths = table_path(data_dir, "observations"), table_path(
        data_dir, "observation_feed"
    )
    return merge_feed(spark, *input_paths, new_scratch_path(spark, "merged"))
