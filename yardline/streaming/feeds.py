"""One streaming job per feed, each with the same logic as its batch counterpart.

Arbitrarily late data is accepted, so a watermark cannot bound Spark's state. The queries are therefore
stateless: each micro-batch is reduced independently and merged into the target table, which holds all state.
Each job stores its table and checkpoint in one directory; restart it with the same directory to resume.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardline.football import PLAYER_SEASON_KEY
from yardline.operators import joins
from yardline.plans import college, feeds, market
from yardline.session import cached, materialize, create_small_df, limit_partition_size
from yardline.sources.merged import MergedTable
from yardline.sources.paths import StoragePath
from yardline.sources.payloads import parse_objects, get_rejected_payloads

# Target size of the JSON that each task parses and caches.
JSON_BYTES_PER_TASK = 16 * 2**20


@dataclass(frozen=True)
class StreamJob:
    """A streaming source, its micro-batch handler, and a ``read`` function for the output table."""

    source: DataFrame
    root: StoragePath
    apply_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or with ``availableNow`` if none is given."""
        writer = self.source.writeStream.foreachBatch(self.apply_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            writer.option("checkpointLocation", str(self.root / "progress"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.start().awaitTermination()
        return self.read()


def build_weekly_ingest_job(weekly_stats: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends deduplicated regular-season stats to a season-partitioned table.

    A redelivered row keeps its season and loaded_at, which narrows the existing rows to compare
    against. Deduplicating against those rows also makes batch retries idempotent.
    """
    spark = weekly_stats.sparkSession
    schema = weekly_stats.schema
    root = StoragePath(spark, folder)
    table_path = root / "table"

    def read_table(session: SparkSession = spark) -> DataFrame:
        if not table_path.exists():
            return create_small_df(session, [], schema)
        return (
            session.read.schema(schema).parquet(str(table_path)).select(*schema.names)
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        count, candidate_filter = _get_batch_count_and_filter(batch_df)
        if table_path.exists():
            existing_df = read_table(batch_df.sparkSession).filter(candidate_filter)
            new_df = _deduplicate_against_existing(batch_df, count, existing_df)
            input_count = count + existing_df.count()
        else:
            new_df, input_count = batch_df.distinct(), count
        with limit_partition_size(batch_df.sparkSession, input_count):
            new_df.write.partitionBy("season").mode("append").parquet(str(table_path))

    return StreamJob(
        feeds.filter_regular_season(weekly_stats), root, append_batch, read_table
    )


def _get_batch_count_and_filter(batch_df: DataFrame) -> tuple[int, Column]:
    """Return the batch's row count and a predicate that matches every possible duplicate of its rows."""
    summary_df = batch_df.selectExpr(
        "count(*)",
        "collect_set(season)",
        "string(min(loaded_at))",
        "string(max(loaded_at))",
    )
    count, seasons, min_loaded_at, max_loaded_at = summary_df.first()
    loaded_at_filter = (
        F.col("loaded_at").between(min_loaded_at, max_loaded_at)
        | F.col("loaded_at").isNull()
    )
    return count, F.col("season").isin(seasons) & loaded_at_filter


def _deduplicate_against_existing(
    batch_df: DataFrame, count: int, existing_df: DataFrame
) -> DataFrame:
    """Deduplicate the batch and drop rows already in ``existing_df``, using a single aggregation for both."""
    if count <= joins.BROADCAST_ROWS:
        row_hash = F.xxhash64(*batch_df.columns).alias("fingerprint")
        existing_df = existing_df.select("*", row_hash).join(
            F.broadcast(batch_df.select(row_hash)), "fingerprint", "semi"
        )
    combined_df = batch_df.selectExpr("*", "true AS is_new").union(
        existing_df.selectExpr(*batch_df.columns, "false AS is_new")
    )
    return (
        combined_df.groupBy(*batch_df.columns)
        .agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def injury_seasons(injury_reports: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains games missed and the long-absence flag per player and season."""
    root = StoragePath(injury_reports.sparkSession, folder)
    missed_games_df = feeds.flag_missed_games(injury_reports)
    table = MergedTable(
        root,
        missed_games_df.schema,
        PLAYER_SEASON_KEY,
        feeds.sum_missed_games,
        partition="season",
    )
    return StreamJob(
        missed_games_df,
        root,
        table.merge,
        lambda: feeds.with_long_absence_flag(table.read()),
    )


def build_injury_status_job(injury_reports: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts each player's latest designation. Late-arriving older reports never overwrite it."""
    root = StoragePath(injury_reports.sparkSession, folder)
    designations_df = feeds.extract_injury_designations(injury_reports)
    table = MergedTable(
        root, designations_df.schema, ["player_id"], feeds.get_latest_designations
    )
    return StreamJob(designations_df, root, table.merge, table.read)


def snap_shares(
    snap_reports: DataFrame, player_ids: DataFrame, folder: str
) -> StreamJob:
    """Build a job that maintains snap shares per player and season, using the ID crosswalk as of job start.

    The table stores sums and counts because, unlike means, they can be aggregated incrementally.
    """
    spark = snap_reports.sparkSession
    root = StoragePath(spark, folder)
    crosswalk_df = materialize(feeds.build_id_crosswalk(player_ids))
    schema = feeds.compute_partial_snap_totals(
        create_small_df(spark, [], snap_reports.schema), crosswalk_df
    ).schema
    table = MergedTable(
        root, schema, PLAYER_SEASON_KEY, feeds.merge_snap_totals, partition="season"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(feeds.compute_partial_snap_totals(batch_df, crosswalk_df), batch_id)

    return StreamJob(
        snap_reports,
        root,
        merge_batch,
        lambda: feeds.compute_mean_snap_share(table.read()),
    )


def college_seasons(college_payloads: DataFrame, folder: str) -> StreamJob:
    """Build a job that merges college responses into one row per player, year and team, regardless of arrival order."""
    root = StoragePath(college_payloads.sparkSession, folder)
    responses_df = college.parse_college_responses(college_payloads)
    schema = college.pivot_stat_records(
        college.extract_stat_records(responses_df)
    ).schema
    table = MergedTable(
        root,
        schema,
        college.PLAYER_YEAR_TEAM,
        college.aggregate_player_seasons,
        partition="college_season",
    )
    merge_batch = _make_response_merge_handler(
        root,
        table,
        college.parse_college_responses,
        lambda df: college.pivot_stat_records(college.extract_stat_records(df)),
    )
    return StreamJob(
        college_payloads,
        root,
        merge_batch,
        lambda: college.fill_missing_labels(table.read()),
    )


def platform_players(player_payloads: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts each platform player's most recently fetched skill-position record."""
    root = StoragePath(player_payloads.sparkSession, folder)
    responses_df = parse_objects(player_payloads)
    schema = market.parse_player_records(responses_df).schema
    table = MergedTable(root, schema, ["sleeper_id"], market.get_latest_records)
    merge_batch = _make_response_merge_handler(
        root, table, parse_objects, market.parse_player_records
    )
    return StreamJob(player_payloads, root, merge_batch, table.read)


def _make_response_merge_handler(
    root: StoragePath,
    table: MergedTable,
    parse: Callable[[DataFrame], DataFrame],
    extract_records: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """Return a micro-batch handler that parses each response once, writes out the rejects and merges the rest.

    Rejects are written to a separate directory per batch so that retries do not duplicate them.
    Decompressed JSON is dozens of times larger than its files, so partitions are sized by payload bytes.
    """

    def merge_batch(payloads_df: DataFrame, batch_id: int) -> None:
        (json_bytes,) = payloads_df.selectExpr(
            "coalesce(sum(octet_length(payload)), 0)"
        ).first()
        num_partitions = max(
            math.ceil(json_bytes / JSON_BYTES_PER_TASK),
            root.spark.sparkContext.defaultParallelism,
        )
        with cached(
            parse(payloads_df.repartition(num_partitions, *payloads_df.columns))
        ) as parsed_df:
            get_rejected_payloads(parsed_df).write.mode("overwrite").parquet(
                str(root / "rejects" / f"batch={batch_id}")
            )
            table.merge(extract_records(parsed_df), batch_id)

    return merge_batch
