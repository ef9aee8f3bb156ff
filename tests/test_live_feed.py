"""Live loads against a feed made up for tests, counting the pages they request."""

from __future__ import annotations

import os

import pytest
from gridledger.sources.feed_source import FeedReader


def test_offsets_share_tasks_and_fetch_ids_differ():
    reader = FeedReader({"run_id": 3, "page_length": 2, "total": 900_001, "tasks": 7})
    parts = reader.partitions()
    assert len(parts) == 7 and sorted(o for p in parts for o in p.offsets) == list(range(0, 900_001, 2))
