"""Streaming counts keep a few state rows per location and slot, regardless of user count."""

from cellwake.streaming import presence
from tests.build import ring, table, parse_track
from tests.compare import assert_same_table
from tests.test_streaming import FeedFolders


def count_state_rows_for_crowd(folders, job):
    folders.land([row for user in range(1000) for row in parse_track("A@1 A@2", user)])
    query = job.trigger(availableNow=True).start()
    query.awaitTermination()
    folders.close(job)
    return sum(state.numRowsTotal for state in query.recentProgress[0].stateOperators)


def test_state_stays_small_for_crowded_venue(spark, cells, tmp_path):
    folders = FeedFolders(spark, tmp_path)
    outline_around_a = ring((9.999, 49.999), (10.001, 49.999), (10.0, 50.001))
    venues = table(spark, "venues", [(7, None, None, outline_around_a)])
    job = presence.surge_job(spark, folders.landing, cells, venues, folders.output)
    assert count_state_rows_for_crowd(folders, job) < 100
    assert_same_table(
        presence.read_crowds(spark, folders.output).select("n_users"), [(1000,)] * 4
    )


def test_state_stays_small_for_crowded_zone(spark, cells, tmp_path):
    folders = FeedFolders(spark, tmp_path)
    job = presence.presence_job(spark, folders.landing, cells, folders.output)
    assert count_state_rows_for_crowd(folders, job) < 100
    assert_same_table(
        presence.read_presence(spark, folders.output).select("n_users"), [(1000,)]
    )
