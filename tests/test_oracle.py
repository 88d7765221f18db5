"""Each job with a SQL statement returns exactly what DuckDB computes from the
same landed tables, on regular data and on data with NULLs and repeats."""

import pytest

from touchline.plans import jobs
from touchline.plans.oracle import oracle_queries

from tests.compare import assert_same_rows
from tests.conftest import DATA_ROOT

SQL = oracle_queries()
#: Jobs that write partitioned tables run on the smallest scale.
WRITERS = {"match_star_load", "catalog_row_counts", "match_stream_ingest", "day_replacement", "daily_goal_totals_stream"}


def _cases():
    for name in sorted(SQL):
        for scale in ("sf0.01", "odd"):
            if name in WRITERS and scale != "sf0.001":
                scale = "sf0.001"
            yield pytest.param(name, scale, id=f"{name}-{scale}")


@pytest.mark.parametrize("name,scale", sorted(set(_cases())))
def test_job_matches_sql(spark, settled_dir, name, scale):
    if not (DATA_ROOT / scale).exists():
        pytest.skip(f"no {scale} tables")
    job = getattr(jobs, name)
    folder = settled_dir(scale)
    assert_same_rows(job(spark, folder), folder, SQL[name])
