"""Runs of failed logins, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from souk.jobs import accounts
from souk.plans.accounts import check_logins, failure_streaks
from souk.sources.tables import TableFolder
from tests.conftest import tables_dir


def streaks(logins) -> set[tuple]:
    names, found = defaultdict(list), set()
    for r in sorted(logins, key=lambda r: r.request_id):
        if r.status != "invalid_request":
            names[r.user_login].append(r)
    for name, tries in names.items():
        run = []
        for r in [*tries, None]:
            if r is not None and r.status == "invalid_credentials":
                run.append(r)
            elif run:
                found.add((run[0].request_id, name, run[0].user_id, len(run),
                           run[0].received_at, run[-1].received_at, r is not None))
                run = []
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streaks_of_the_sample_tables(spark, scale):
    folder = tables_dir(scale)
    t = TableFolder(spark, folder)
    want = streaks(check_logins(t.login_attempts, t.users).collect())
    got = [tuple(r) for r in accounts.login_failure_streaks_job(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_streaks_across_blocks_of_request_ids(spark):
    """Made-up attempts whose ids lie in several blocks, some negative."""
    rng, start = random.Random(5), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, rng.choice(["ann", "Ann", "bo"]), None, start + dt.timedelta(seconds=rng.randrange(9999)),
             rng.choice(["ok", "invalid_credentials", "invalid_credentials", "invalid_request"]))
            for i in rng.sample(range(-(3 << 20), 5 << 20), 300)]
    logins = spark.createDataFrame(
        rows, "request_id long, user_login string, user_id long, received_at timestamp, status string")
    got = [tuple(r) for r in failure_streaks(logins).collect()]
    want = streaks(logins.collect())
    assert len(got) == len(want) and set(got) == want
    assert not failure_streaks(logins.limit(0)).collect()
