"""Facility reports against reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from emitwise.plans import facility_jobs as fj
from emitwise.plans import facility_sql as sql

CASES = [
    (fj.state_rank_comparison, sql.STATE_RANK_COMPARISON_SQL),
    (fj.state_share_of_total, sql.STATE_SHARE_OF_TOTAL_SQL),
    (fj.sector_distance_from_mean, sql.SECTOR_DISTANCE_FROM_MEAN_SQL),
    (fj.state_gap_to_leader, sql.STATE_GAP_TO_LEADER_SQL),
    (fj.state_and_national_mean, sql.STATE_AND_NATIONAL_MEAN_SQL),
    (fj.sector_trail_behind_leader, sql.SECTOR_TRAIL_BEHIND_LEADER_SQL),
    (fj.state_range, sql.STATE_RANGE_SQL),
    (fj.above_state_mean, sql.ABOVE_STATE_MEAN_SQL),
    (fj.three_highest_per_state, sql.THREE_HIGHEST_PER_STATE_SQL),
    (fj.five_highest_per_sector_tx_ca, sql.FIVE_HIGHEST_PER_SECTOR_TX_CA_SQL),
    (fj.sector_sigma_outliers, sql.SECTOR_SIGMA_OUTLIERS_SQL),
    (fj.sector_nested_shares, sql.SECTOR_NESTED_SHARES_SQL),
    (fj.state_concentration_index, sql.STATE_CONCENTRATION_INDEX_SQL),
    (fj.state_concentration_largest_first, sql.STATE_CONCENTRATION_LARGEST_FIRST_SQL),
    (fj.state_top_not_sector_top, sql.STATE_TOP_NOT_SECTOR_TOP_SQL),
    (fj.sector_distance_from_median, sql.SECTOR_DISTANCE_FROM_MEDIAN_SQL),
]


@pytest.mark.parametrize("job,ref", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, job, ref, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, ref)


def test_star_layers_match_sql(spark, sf001):
    assert_same_rows(fj.silver_clean_job(spark, sf001), sf001, sql.SILVER_ROWS_SQL)
    ind = fj.dim_industries_job(spark, sf001)
    assert_same_rows(ind.drop("industry_type_id"), sf001, sql.DIM_INDUSTRY_TRIPLES_SQL)
    fact = fj.fact_emissions_job(spark, sf001)
    got = fact.drop("facility_id_pk", "industry_type_pk")
    assert_same_rows(got, sf001, sql.FACILITY_FACT_ROWS_SQL.replace("SELECT * FROM fact", "SELECT * EXCLUDE (facility_id_pk, industry_type_pk) FROM fact"))
