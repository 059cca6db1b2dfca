"""CLI commands for lake maintenance and repair."""

from argparse import Namespace

from pyspark.sql import SparkSession

from hourlake.audits.partitions import audit_ledger
from hourlake.cli import options
from hourlake.cli.options import add_command, open_lake, open_topic
from hourlake.jobs.compaction import compact
from hourlake.jobs.erasure import erase_users
from hourlake.jobs.maintenance import deduplicate, expire_partitions, refile
from hourlake.jobs.merge import backfill
from hourlake.jobs.publish import republish
from hourlake.jobs.quarantine import repair_quarantine
from hourlake.sources.logs import read_logs_in_batches
from hourlake.streaming.ingest import replay_topic


def add_commands(subparsers: options.Commands) -> None:
    """Register the commands that rewrite, backfill, republish and verify a lake."""
    lake, hours = options.lake, options.hours
    add_command(subparsers, "compact", _compact, lake, hours)
    add_command(subparsers, "deduplicate", _deduplicate, lake, hours)
    add_command(subparsers, "refile", _refile, lake, hours)
    parser = add_command(subparsers, "expire", _expire, lake)
    parser.add_argument(
        "--before", required=True, help="the first day to keep, as yyyy-MM-dd"
    )
    parser = add_command(subparsers, "erase", _erase, lake)
    parser.add_argument(
        "--accounts", required=True, help="text file with one user id on each line"
    )
    add_command(subparsers, "backfill", _backfill, options.logs, lake)
    add_command(subparsers, "replay", _replay, options.topic, lake, options.checkpoint)
    add_command(subparsers, "repair", _repair, lake)
    add_command(subparsers, "republish", _republish, lake, options.topic, hours)
    add_command(subparsers, "verify", _verify, lake)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each partition's small files into larger ones."""
    compact(open_lake(spark, args), args.between)


def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicate rows."""
    deduplicate(open_lake(spark, args), args.between)


def _refile(spark: SparkSession, args: Namespace) -> None:
    """Move rows stored in the wrong partition to the partition for their UTC hour."""
    refile(open_lake(spark, args), args.between)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Drop partitions older than the cutoff date."""
    expire_partitions(open_lake(spark, args), args.before)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the given accounts' data, including their anonymous actions before sign-in."""
    accounts = spark.read.csv(args.accounts, "user_id int", mode="FAILFAST")
    erased_counts = erase_users(open_lake(spark, args), accounts)
    print(
        f"{erased_counts.selectExpr('sum(account_rows + anonymous_rows)').first()[0] or 0} rows erased"
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing events into the lake from log files."""
    for log_batch in read_logs_in_batches(spark, args.logs):
        backfill(log_batch, open_lake(spark, args))


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Recover from a lost checkpoint by replaying the whole topic and inserting missing events."""
    topic = open_topic(spark, args)
    lake = open_lake(spark, args)
    replay_topic(topic, lake, args.checkpoint).awaitTermination()


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Repair and ingest quarantined messages whose only errors are type mismatches."""
    repair_quarantine(open_lake(spark, args))


def _republish(spark: SparkSession, args: Namespace) -> None:
    """Republish rows from the lake to a topic."""
    lake = open_lake(spark, args)
    actions = lake.read_between(*args.between) if args.between else lake.read()
    print(f"{republish(actions, open_topic(spark, args))} messages sent")


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Fail if any partition's row count or marker is inconsistent with the ledger."""
    inconsistent_partitions = audit_ledger(open_lake(spark, args)).filter("NOT sound")
    if count := inconsistent_partitions.count():
        inconsistent_partitions.orderBy("dt", "hr").show()
        raise SystemExit(f"{count} hours disagree with the ledger")
