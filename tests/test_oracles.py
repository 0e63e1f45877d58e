"""Every job with reference SQL returns exactly what the SQL states, over the landed tables."""

import pytest

from compare import assert_same
from keyflow.plans import line_jobs, line_sql, reading_jobs, reading_sql, sink_jobs, sink_sql, stream_jobs, stream_sql, text_jobs

BATCH = {
    **{name: getattr(line_jobs, name) for name in line_sql.ORACLES},
    **{name: getattr(reading_jobs, name) for name in reading_sql.ORACLES if hasattr(reading_jobs, name)},
    **{name: getattr(sink_jobs, name) for name in sink_sql.ORACLES},
    "batch_word_count": text_jobs.batch_word_count,
    "streaming_word_count": text_jobs.running_word_counts,
}
SQL = {**line_sql.ORACLES, **reading_sql.ORACLES, **sink_sql.ORACLES}


@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_job_matches_sql(spark, sf_small, name):
    assert_same(BATCH[name](spark, sf_small), sf_small, SQL[name])


@pytest.mark.parametrize("name", sorted(stream_sql.ORACLES))
def test_stream_job_matches_sql(spark, sf_small, name):
    assert_same(getattr(stream_jobs, name)(spark, sf_small), sf_small, stream_sql.ORACLES[name])


@pytest.mark.parametrize(
    "name", ["lateness_classification", "allowed_lateness_job", "session_summary", "rolling_max_by"]
)
def test_larger_tables(spark, sf_medium, name):
    job = getattr(line_jobs, name, None) or getattr(reading_jobs, name)
    assert_same(job(spark, sf_medium), sf_medium, SQL[name])
