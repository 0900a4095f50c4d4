import math
import random

import pandas as pd
import pytest

from meteoflow.plans import queue


def test_share_adds_up_every_earlier_reading():
    rng = random.Random(3)
    readings = [(60.0 + rng.randrange(3), 15.0, rng.randrange(24), rng.randrange(-400, 1200), rng.gauss(5, 9)) for _ in range(300)]
    asked = [(i, 60.5, 15.0 + i, day, hour) for i, day in enumerate((-500, -10, 365, 366, 800, 5000)) for hour in (0, 24, 13)]
    got = queue.add_up_share(pd.DataFrame(readings, columns=["lat", "lon", "h", "day", "value"]),
                             pd.DataFrame(asked, columns=["place_id", "plat", "plon", "day", "hour"]), (200.0, 12.0, 2.0))
    sums = {(r.place_id, r.hour): (r.total, r.weight, r.product_total, r.product_weight) for r in got.itertuples()}
    assert len(sums) == 15  # nothing precedes the first day
    for i, lat, lon, day, hour in asked[3:]:
        want = [0.0] * 4
        for la, lo, h, d, v in readings:
            if d < day:
                gap, clock = (day - d) % 365, abs(hour - h)
                km = float(queue._km(lat, lon, la, lo))
                kd, ky, kh = (math.exp(-(g / b) ** 2) for g, b in ((km, 200), (min(gap, 365 - gap), 12), (min(clock, 24 - clock), 2)))
                want = [a + b for a, b in zip(want, ((kd + ky + kh) * v, kd + ky + kh, kd * ky * kh * v, kd * ky * kh))]
        assert sums[i, hour] == pytest.approx(tuple(want))
