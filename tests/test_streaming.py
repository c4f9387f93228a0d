"""Test that streaming results are unaffected by incremental input, failures and restarts."""

import math
import os
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from jobtide.operators import bloom
from jobtide.plans.loading_sql import LOAD_ERRORS_SQL
from jobtide.plans.preparation_sql import NORMALIZE_SALARY_SQL
from jobtide.schemas import FEED, columns
from jobtide.sources.feed_sql import records
from jobtide.sources.outputs import Output
from jobtide.streaming import (
    mentions,
    new_jobs,
    sketches,
)
from jobtide.workspace import get_shared_folder
from tests import made_up
from tests.compare import rows, sql_rows
from tests.made_up import create_df, make_feed_record, posting


def test_bloom_dedup_emits_only_new_jobs_across_resizes_and_restarts(spark, tmp_path):
    made_up.append_file(
        tmp_path, "postings", [posting(0), posting(1, title=None), posting(None)]
    )
    for batch_id, job_ids in enumerate([[1, 2, 2, None], range(500), range(490, 505)]):
        postings = [posting(job_id, title=f"delivery {batch_id}") for job_id in job_ids]
        messages = [
            make_feed_record(1000 * batch_id + i, "postings", row)
            for i, row in enumerate(postings)
        ]
        made_up.append_file(
            tmp_path,
            FEED,
            [*messages, make_feed_record(-1, "postings", "600,cut short")],
        )
        deduped_df = new_jobs.stream_bloom_dedup(spark, tmp_path, tmp_path / "out")
    expected = [
        (job_id, f"delivery {(job_id > 2) + (job_id >= 500)}")
        for job_id in range(2, 505)
    ]
    assert rows(deduped_df.select("job_id", "title")) == expected

    seen_jobs = new_jobs.SeenJobs(Output(spark, tmp_path / "out", "test"))
    probe_df = spark.range(5000).toDF("job_id")
    candidates = rows(
        bloom.get_candidate_values(
            probe_df, "job_id", seen_jobs.words.read(), seen_jobs.layout()
        )
    )
    assert (
        candidates[:505] == [(job_id,) for job_id in range(505)]
        and len(candidates) < 560
    )


def count_recent_mentions(input_dir):
    query = f"""
        SELECT skill_abr FROM ({records("job_skills")}) WHERE skill_abr IS NOT NULL
        QUALIFY received_at > max(received_at) OVER () - INTERVAL 30 DAY
    """
    return Counter(code for (code,) in sql_rows(input_dir, query))


def test_stream_dgim_expires_inactive_skills(spark, tmp_path):
    for message in (
        make_feed_record(1, "job_skills", "1,FAX"),
        make_feed_record(2, "job_skills", "1,SQL", 30 * 1440),
    ):
        made_up.append_file(tmp_path, FEED, [message])
        counts_df = sketches.stream_dgim(spark, tmp_path, tmp_path / "out")
    assert rows(counts_df) == [("SQL", 1)]


def test_stream_dgim_counts_out_of_order_mentions_and_warns(spark, tmp_path, caplog):
    for message in (
        make_feed_record(1, "job_skills", "1,SQL", 10),
        make_feed_record(2, "job_skills", "1,SQL", 5),
    ):
        assert "out of time order" not in caplog.text
        made_up.append_file(tmp_path, FEED, [message])
        counts_df = sketches.stream_dgim(spark, tmp_path, tmp_path / "out")
    assert rows(counts_df) == [("SQL", 2)]
    assert "out of time order" in caplog.text
