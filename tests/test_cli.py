"""The command-line runner finds jobs by name."""

from __future__ import annotations

import pytest

from quarry.__main__ import find_job
from quarry.plans import forum, survey


def test_finds_jobs_by_name():
    assert find_job("forum_clusters") is forum.forum_clusters
    assert find_job("time_use_report") is survey.time_use_report


def test_unknown_job_stops():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
