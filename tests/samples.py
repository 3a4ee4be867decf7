"""Factories for small test inputs. All names, places, links and texts are synthetic."""

from __future__ import annotations

import json
import math
from itertools import accumulate

from paceline.functions.geo import EARTH_RADIUS_M
from tests.support import LOCAL_START, START, timestamp_at

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)


def make_point(activity, second, lat=48.0, lon=7.1, *, hr=None, cad=None, **overrides):
    """Build a ``trackpoints`` row; ``point_time`` is null if ``second`` is None."""
    return {
        "activity": activity,
        "point_time": None if second is None else timestamp_at(second),
        "lat": lat,
        "lon": lon,
        "extensions": None if hr is None and cad is None else {"hr": hr, "cad": cad},
        "received_at": timestamp_at(second or 0),
        **overrides,
    }


def make_northbound_track(activity, speeds, first_second=0):
    """Build a northbound track with one point per second from per-step speeds in m/s."""
    cumulative_metres = accumulate(speeds, initial=0)
    return [
        make_point(activity, first_second + i, 48 + m * DEGREES_PER_METRE)
        for i, m in enumerate(cumulative_metres)
    ]


def gpx(latitudes):
    """Build a GPX document with one point per second."""
    points = "".join(
        f'<trkpt lat="{lat:.6f}" lon="7.1"><time>{timestamp_at(i):%Y-%m-%dT%H:%M:%SZ}</time></trkpt>\n'
        for i, lat in enumerate(latitudes)
    )
    return f'<?xml version="1.0"?>\n<gpx><trk><trkseg>\n{points}</trkseg></trk></gpx>'


def make_interval_latitudes():
    """Return 92 latitudes where steps 31 to 60 are twice as long as the others."""
    steps = (30 if 31 <= step <= 60 else 15 for step in range(1, 92))
    return [
        (48_000_000 + offset_microdeg) / 1e6
        for offset_microdeg in accumulate(steps, initial=0)
    ]


EXPECTED_INTERVAL_REPORT = [(0, 153.06, 60, "6:32"), (1, 113.13, 30, "4:25")]


def make_activity_summary(activity_id, **overrides):
    """Build an ``activity_summaries`` row, defaulting to a road ride by athlete 1."""
    return {
        "activity_id": activity_id,
        "athlete_id": 1,
        "activity_type": "Ride",
        "start_date": timestamp_at(activity_id),
        "start_date_local": LOCAL_START,
        "fetched_at": START,
        **overrides,
    }


def make_activity_detail(activity_id, effort_ids, fetched=0):
    """Build an ``activity_details`` row, using each effort's list index as its distance."""
    segment_efforts = [
        {"id": effort_id, "distance": float(i)}
        for i, effort_id in enumerate(effort_ids)
    ]
    return {
        "activity_id": activity_id,
        "segment_efforts": segment_efforts,
        "fetched_at": timestamp_at(fetched),
    }


def make_effort_detail(effort_id, **overrides):
    """Build an ``effort_details`` row, defaulting to segment 1."""
    return {
        "effort_id": effort_id,
        "athlete_id": 1,
        "segment_id": 1,
        "start_date_local": LOCAL_START,
        "average_watts": 200.0,
        **overrides,
    }


def make_saved_effort(effort_id, avg_grade=1.0, avg_power=200.0, **overrides):
    """Build a ``saved_efforts`` row, defaulting to an aerobic effort in ride 1 by athlete 1."""
    return {
        "effort_id": effort_id,
        "athlete_id": 1,
        "activity_id": 1,
        "avg_grade": avg_grade,
        "avg_power": avg_power,
        "effort_date": LOCAL_START,
        "duration": 300,
        **overrides,
    }


def make_response(response_id, path, body, status=200):
    """Build a ``ride_responses`` row; higher IDs get later fetch times."""
    return {
        "response_id": response_id,
        "athlete_id": 1,
        "request_path": path,
        "fetched_at": timestamp_at(response_id),
        "http_status": status,
        "payload": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_listing(listing_id, posts, blog_id=1, status=200):
    """Build a ``post_listings`` row from (link, title, published) tuples; higher IDs are newer."""
    items = [dict(zip(("selfLink", "title", "published"), post)) for post in posts]
    return (
        listing_id,
        blog_id,
        timestamp_at(listing_id),
        status,
        json.dumps({"items": items}, indent=1),
    )


def make_post_body(post_id, html, blog_id=1, fetched=0):
    """Build a ``post_bodies`` row with the link ``p<post_id>``."""
    return (post_id, blog_id, f"p{post_id}", timestamp_at(fetched), html)
