"""A feed made up for tests: one record a day, newest first, with every request noted as a file."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

NEWEST = dt.date(2026, 6, 30)


def fetch(offset, length, options):
    """Options: requests (folder), days, late (days that the feed has gained), broken (an offset) and its status."""
    with open(os.path.join(options["requests"], f"{offset}-{length}-{uuid.uuid4().hex}"), "w", encoding="utf-8"):
        pass
    if length > 1 and offset == int(options.get("broken", -1)):
        return int(options["status"]) or None, "down"
    days, newest = options["days"], NEWEST + dt.timedelta(int(options.get("late", 0)))
    rows = [
        {"period": (newest - dt.timedelta(i)).isoformat(), "facility": 9, "facilityName": "Alder Reach", "generator": "1", "capacity": 100, "outage": i, "percentOutage": i}
        for i in range(offset, min(int(days) if days.isdigit() else 0, offset + length))
    ]
    return 200, json.dumps({"response": {"total": days, "data": rows}})
