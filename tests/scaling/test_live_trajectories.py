"""Streaming trajectory jobs buffer only the records whose time slots are still open."""

from pathlib import Path

from cellwake.streaming import feed, trajectories
from tests.build import at, parse_track
from tests.compare import assert_same_table
from tests.test_streaming import FeedFolders


def assert_only_open_slots_are_buffered(spark, folders, job):
    folders.land(parse_track("A@0 A@30 C@40 C@479 C@480 C@600"))
    feed.run_available(job)
    buffered = feed.DoubleBufferedState(
        spark, f"{folders.output}/held", "ts TIMESTAMP"
    ).before(99)
    assert_same_table(buffered, [(at(480),), (at(600),)])
    assert not Path(folders.output, "checkpoint", "state").exists()


def test_stays_job_buffers_only_open_slots(spark, cells, tmp_path):
    folders = FeedFolders(spark, tmp_path)
    job = trajectories.stays_job(spark, folders.landing, cells, folders.output)
    assert_only_open_slots_are_buffered(spark, folders, job)
    assert_same_table(
        trajectories.read_stays(spark, folders.output).select("end_ts"), [(at(30),)]
    )


def test_crossings_job_buffers_only_open_slots_and_drops_late_records(
    spark, cells, tmp_path
):
    folders = FeedFolders(spark, tmp_path)
    job = trajectories.crossings_job(spark, folders.landing, cells, folders.output)
    assert_only_open_slots_are_buffered(spark, folders, job)
    folders.land(parse_track("A@31 C@32", 2))
    folders.close(job)
    assert_same_table(
        trajectories.read_crossings(spark, folders.output), [(at(30), 101, 102, 1)]
    )


def test_crossings_job_reads_each_micro_batch_once(spark, cells, tmp_path):
    folders = FeedFolders(spark, tmp_path)
    folders.land(parse_track("A@0 A@30 C@40 C@479 C@480 C@600"))
    job = trajectories.crossings_job(spark, folders.landing, cells, folders.output)
    query = job.trigger(availableNow=True).start()
    query.awaitTermination()
    assert sum(batch.numInputRows for batch in query.recentProgress) == 6
    assert_same_table(
        trajectories.read_crossings(spark, folders.output), [(at(30), 101, 102, 1)]
    )
