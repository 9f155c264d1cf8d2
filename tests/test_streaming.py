"""Test the streaming jobs with late data, duplicates, restarts and crashes. All test data is synthetic."""

import os
import time
from datetime import date
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from mastlens.sources.keyed import UpsertTable
from mastlens.sources.tables import read_table
from mastlens.streaming.channels import follow_channels
from mastlens.streaming.feeds import StreamStore
from mastlens.streaming.outlets import follow_outlet_activity
from mastlens.streaming.pilot import follow_pilot_takeup
from mastlens.streaming.recharges import follow_site_recharges
from mastlens.streaming.subscribers import follow_site_subscribers
from tests.support import (
    assert_rows_equal,
    make_cell_row,
    make_control_list_rows,
    capture_shuffle_read_counts,
    make_presence_row,
    write_rows,
    write_tables,
)

DAY, LATER = date(2021, 11, 3), date(2021, 11, 20)
CELLS = [make_cell_row("1", "A"), make_cell_row("2", "A"), make_cell_row("2", "B")]


class StreamHarness:
    """Write files to a streaming job's input directory and run the job with one file per micro-batch."""

    def __init__(self, folder, job):
        self.inbox = folder / "inbox"
        self.numbers = count()
        self.run = partial(
            job,
            inbox_dir=str(self.inbox),
            output_dir=str(folder / "output"),
            files_per_batch=1,
        )

    def deliver(self, table, *rows):
        write_rows(
            self.inbox / table / f"{next(self.numbers)}.parquet", table, list(rows)
        )

    def crash(self, after_storing):
        """Run the job and fail its next micro-batch before Spark commits that batch to the checkpoint."""
        original_upsert = UpsertTable.upsert

        def failing_upsert(table, df, label):
            if after_storing:
                original_upsert(table, df, label)
            raise OSError("lost")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(UpsertTable, "upsert", failing_upsert)
            self.run()


def test_older_channel_version_does_not_overwrite_newer(spark, tmp_path):
    def make_channel_row(channel_id, event_date, channel_group):
        return {
            "channel_id": channel_id,
            "event_date": event_date,
            "channel_group": channel_group,
        }

    stream = StreamHarness(tmp_path, partial(follow_channels, spark))
    stream.deliver(
        "channel_ref",
        make_channel_row("c", LATER, None),
        make_channel_row(None, DAY, None),
    )
    stream.run()
    stream.deliver(
        "channel_ref",
        make_channel_row("c", DAY, "old"),
        make_channel_row(None, DAY, "b"),
    )
    stream.crash(after_storing=True)
    stream.run()
    stream.deliver("channel_ref", make_channel_row(None, DAY, "c"))
    current_df = stream.run().select("channel_id", "event_date", "channel_group")
    assert_rows_equal(current_df, [("c", LATER, None), (None, DAY, "b")])


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    stream = StreamHarness(tmp_path, partial(follow_channels, spark))
    stream.deliver("channel_ref", {"channel_id": "fresh", "event_date": LATER})
    stream.run()
    stream.deliver("channel_ref", {"channel_id": "held up", "event_date": DAY})
    one_year_ago = time.time() - 365 * 86_400
    os.utime(stream.inbox / "channel_ref" / "1.parquet", (one_year_ago, one_year_ago))
    assert_rows_equal(stream.run().select("channel_id"), [("fresh",), ("held up",)])


def test_late_sale_updates_outlet_activation_date(spark, tmp_path):
    def make_sale_row(outlet_id, event_date, sale_kind="regular", token=None):
        return {
            "outlet_id": outlet_id,
            "event_date": event_date,
            "sale_kind": sale_kind,
            "no_rs": token,
            "denom": 10.0,
        }

    token_mappings = [("twice", "1"), ("twice", None), ("dealer", "2")]
    data_dir = write_tables(
        tmp_path / "data",
        token_map=[
            {"tokenized_msisdn": token, "msisdn": msisdn, "event_date": DAY}
            for token, msisdn in token_mappings
        ],
        control_lists=make_control_list_rows(dealer_msisdn="2"),
    )
    stream = StreamHarness(tmp_path, partial(follow_outlet_activity, spark, data_dir))
    voucher_sales = [
        make_sale_row("b", LATER, "voucher", "twice"),
        make_sale_row("c", DAY, "voucher", "dealer"),
    ]
    stream.deliver("outlet_sales", make_sale_row("a", LATER), *voucher_sales)
    assert_rows_equal(
        stream.run(), [("202111", "a", 1, 10.0, None), ("202111", "b", 2, 20.0, LATER)]
    )

    stream.deliver(
        "outlet_sales",
        make_sale_row("a", DAY, "starter"),
        make_sale_row("b", DAY),
        make_sale_row("b", DAY),
        make_sale_row(None, DAY),
    )
    stream.crash(after_storing=False)
    stream.crash(after_storing=True)
    assert_rows_equal(
        stream.run(), [("202111", "a", 2, 10.0, LATER), ("202111", "b", 4, 40.0, DAY)]
    )

    stream.deliver("outlet_sales", make_sale_row("a", DAY))
    assert_rows_equal(
        stream.run(), [("202111", "a", 3, 20.0, DAY), ("202111", "b", 4, 40.0, DAY)]
    )


def test_recharge_batch_replay_is_idempotent(spark, tmp_path):
    def make_recharge_row(msisdn, trx_date, amount):
        return {
            "bnum_msisdn": msisdn,
            "event_date": DAY,
            "trx_date": trx_date,
            "trx_rech": 1,
            "rech": amount,
        }

    data_dir = write_tables(
        tmp_path / "data",
        cell_sites=CELLS,
        presence=[make_presence_row("s", DAY, "1")] * 2,
    )
    stream = StreamHarness(tmp_path, partial(follow_site_recharges, spark, data_dir))
    stream.deliver(
        "recharges",
        make_recharge_row("s", DAY, 5.0),
        make_recharge_row("s", None, None),
        make_recharge_row("unseen", DAY, 9.0),
    )
    stream.deliver(
        "recharges",
        make_recharge_row("s", DAY, 1.0),
        make_recharge_row("s", None, None),
    )
    stream.crash(after_storing=True)
    assert_rows_equal(stream.run(), [(DAY, "A", 4, 12.0), (None, "A", 4, None)])


def test_subscribers_are_deduplicated_across_batches_and_feeds(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", cell_sites=CELLS)
    stream = StreamHarness(tmp_path, partial(follow_site_subscribers, spark, data_dir))
    stream.deliver(
        "presence",
        make_presence_row("s", DAY, "1"),
        make_presence_row("t", LATER, "9"),
        make_presence_row(None, DAY, "1"),
    )
    stream.deliver("presence")
    stream.run()
    stream.deliver(
        "presence",
        make_presence_row("s", DAY, "1"),
        make_presence_row("s", DAY, "2", "postpaid"),
        make_presence_row("t", DAY, "1"),
    )
    stream.crash(after_storing=False)
    stream.crash(after_storing=True)
    assert_rows_equal(
        stream.run(), [(DAY, "A", 2, 2, 1), (DAY, "B", 1, 0, 1), (LATER, None, 1, 1, 0)]
    )


def test_presence_batch_is_shuffled_at_most_twice_without_shuffling_other_days(
    spark, tmp_path, monkeypatch, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    cell_rows = [make_cell_row(str(i), f"site {i}") for i in range(500)]
    presence_rows = [make_presence_row("s", DAY, str(i)) for i in range(500)]
    presence_rows += [
        make_presence_row(str(i % 4_990), LATER, "1") for i in range(5_000)
    ]
    data_dir = write_tables(
        tmp_path / "data", cell_sites=cell_rows, presence=presence_rows
    )
    batch_handlers = []
    stream = StreamHarness(tmp_path, partial(follow_site_subscribers, spark, data_dir))
    stream.deliver("presence")
    monkeypatch.setattr(
        StreamStore,
        "catch_up",
        lambda folder, feed, handler: batch_handlers.append(handler),
    )
    stream.run()

    def process_batch(event_date):
        batch_handlers[0](
            read_table(
                spark, data_dir, "presence", first_day=event_date, last_day=event_date
            ),
            f"batch{event_date.day}",
        )
        return True

    process_batch(DAY)
    assert (
        sum(capture_shuffle_read_counts(spark, partial(process_batch, LATER)))
        < 2 * (5_000 + len(cell_rows)) + 100
    )
    assert_rows_equal(
        stream.run().filter(f"event_date = '{LATER}'"),
        [(LATER, "site 1", 4_990, 4_990, 0)],
    )


def test_pilot_join_matches_regardless_of_arrival_order(spark, tmp_path):
    def make_purchase_row(msisdn, trx_date, revenue):
        return {"msisdn": msisdn, "trx_date": trx_date, "trx": 1, "revenue": revenue}

    control_list_rows = make_control_list_rows(pilot_msisdn="s", pilot_site="A") * 2
    data_dir = write_tables(
        tmp_path / "data", cell_sites=CELLS, control_lists=control_list_rows
    )
    stream = StreamHarness(tmp_path, partial(follow_pilot_takeup, spark, data_dir))
    stream.deliver(
        "package_purchases",
        make_purchase_row("s", DAY, 7.0),
        make_purchase_row("other", LATER, 1.0),
    )
    stream.deliver(
        "presence",
        make_presence_row("s", LATER, "1"),
        make_presence_row("other", LATER, "1"),
    )
    assert_rows_equal(stream.run(), [])

    stream.deliver("package_purchases", make_purchase_row("s", LATER, None))
    stream.deliver(
        "presence", make_presence_row("s", DAY, "2"), make_presence_row("s", DAY, "2")
    )
    stream.crash(after_storing=False)
    assert_rows_equal(stream.run(), [(DAY, "A", 2, 14.0), (LATER, "A", 1, 0.0)])
