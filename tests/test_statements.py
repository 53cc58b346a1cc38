"""Every job with a DuckDB statement returns the same rows as the statement,
on the regular tables and on the small dirty copy."""

import os

import pytest

from caseworks.operators.statements import FILES, statement
from caseworks.plans import jobs
from tests.compare import assert_same, duck
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.mark.parametrize("name", sorted(FILES))
def test_job_matches_statement(spark, scale, name):
    location = os.path.join(data_root(), scale)
    job = getattr(jobs, name)
    assert_same(job(spark, location), duck(location), statement(name))
