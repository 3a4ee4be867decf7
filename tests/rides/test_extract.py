from paceline.jobs.ride_extracts import select_road_ride_batch
from paceline.rides.extract import RideTables, get_ride_efforts
from tests.support import assert_same_rows


def test_prefiltered_tables_return_same_efforts(spark, tables):
    ride_tables = RideTables.from_folder(spark, tables)
    rides_df = select_road_ride_batch(ride_tables.summaries, batch_size=3)
    filtered_tables = ride_tables.narrowed_to(rides_df)
    assert 0 < filtered_tables.efforts.count() < ride_tables.efforts.count()
    assert_same_rows(
        get_ride_efforts(rides_df, filtered_tables),
        get_ride_efforts(rides_df, ride_tables),
    )


def test_efforts_are_filtered_by_broadcast_join_before_shuffle(spark, tables, capsys):
    ride_tables = RideTables.from_folder(spark, tables)
    ride_tables.narrowed_to(
        select_road_ride_batch(ride_tables.summaries)
    ).efforts.explain()
    plan_above_join, plan_below_join = capsys.readouterr().out.split(
        "BroadcastHashJoin"
    )
    assert (
        "hashpartitioning" in plan_above_join
        and "hashpartitioning" not in plan_below_join
    )
