import numpy as np

from paceline.operators.proximity import with_connected_components
from tests import brute_force
from tests.samples import DEGREES_PER_METRE
from tests.support import make_df, to_pandas


def test_connected_components_match_brute_force(spark):
    rng = np.random.default_rng(0)

    def offset_coordinates(lat, lon, north_m, east_m):
        east_deg = np.asarray(east_m) * DEGREES_PER_METRE / np.cos(np.radians(lat))
        north_deg = np.asarray(north_m) * DEGREES_PER_METRE
        return np.column_stack(
            np.broadcast_arrays(lat + north_deg, (lon + east_deg + 180) % 360 - 180)
        )

    east_offsets_m = np.linspace(0, 300, 400)
    scenarios = {
        "scattered": offset_coordinates(48, 7, *rng.uniform(0, 4000, (2, 500))),
        "across longitude 180": offset_coordinates(
            -17, 180, *rng.uniform(-900, 900, (2, 100))
        ),
        "at the pole": np.column_stack(
            [rng.uniform(89.99, 90, 60), rng.uniform(-180, 180, 60)]
        ),
        "a 100 km chain over the equator": offset_coordinates(
            0, 0, np.arange(-250, 250) * 199.9, 0
        ),
        "rows just out of reach": offset_coordinates(
            10, 20, np.repeat([0, 200.05], 400), np.tile(east_offsets_m, 2)
        ),
        "rows just in reach": offset_coordinates(
            11, 20, np.repeat([0, 199.999], 400), np.tile(east_offsets_m, 2)
        ),
        "one crowded spot": offset_coordinates(30, 30, np.zeros(200), 0),
    }
    lat, lon = np.vstack(list(scenarios.values())).T
    positions_df = make_df(
        spark, "i int, lat double, lon double", list(zip(range(len(lat)), lat, lon))
    )
    components = to_pandas(with_connected_components(positions_df, 200)).sort_values(
        "i"
    )
    min_member_ids = components.groupby("component").i.transform("min")
    assert list(min_member_ids) == list(
        brute_force.find_connected_components(lat, lon, 200)
    )
