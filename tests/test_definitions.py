"""Check that every job with a SQL definition returns the same result as that query."""

import pytest

from airloom.catalog import JOBS
from airloom.definitions import has_definition
from tests.support import SMALL_GROUPS_CONF, assert_matches_definition, settings

JOBS_WITH_DEFINITION = [name for name in JOBS if has_definition(name)]
FIXED_ROW_COUNTS = {
    "co2_limit_sweep": 21,
    "lateness_profile": 6,
    "occupancy_rule_evaluation": 1,
}


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITION)
def test_matches_sql_definition_on_sample_data(side_by_side, sample_data):
    data_dir = str(sample_data / "sf0.01")

    @side_by_side
    def check(spark, name):
        assert (
            assert_matches_definition(JOBS[name](spark, data_dir), name, data_dir) > 0
        )


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITION)
def test_matches_sql_definition_on_edge_cases_with_skewed_keys_split(
    side_by_side, odd_fleet
):
    @side_by_side
    def check(spark, name):
        with settings(spark, SMALL_GROUPS_CONF):
            assert (
                assert_matches_definition(JOBS[name](spark, odd_fleet), name, odd_fleet)
                > 0
            )


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_input_tables(side_by_side, data):
    @side_by_side
    def check(spark, name):
        assert len(JOBS[name](spark, data.path).collect()) == FIXED_ROW_COUNTS.get(
            name, 0
        )
