"""Validate sketch-based estimates and samples against exact results from DuckDB."""

import math

import pytest

from tests.support import AS_OF_DATE, to_multiset, connect_duckdb
from zipgrove import Registry
from zipgrove.plans import estimates
from zipgrove.queries import profiles
from zipgrove.queries.snapshot_sql import active, min_zips_sql, union_tables_sql


@pytest.fixture(params=["sf0.1", "tangled"])
def folder(request, data_dir, tangled_dir):
    return tangled_dir if request.param == "tangled" else f"{data_dir}/{request.param}"


def assert_estimates_close(result_df, folder, sql):
    """Assert that the result matches the exact SQL result within tolerance.

    The first three columns (two keys and a count) must match exactly. The remaining columns are
    estimates and may differ by 5% or by 3, whichever is larger.
    """
    actual = {tuple(row[:3]): tuple(row[3:]) for row in result_df.collect()}
    exact = {row[:3]: row[3:] for row in connect_duckdb(folder).sql(sql).fetchall()}
    assert actual == {
        key: pytest.approx(counts, rel=0.05, abs=3) for key, counts in exact.items()
    }


def test_attribute_profile(spark, folder):
    sql = f"""
        SELECT table_name, typeid, count(*),
            count(DISTINCT (region, objectid)), count(DISTINCT value)
        FROM {union_tables_sql("houses_params", "addr_obj_params")} WHERE typeid IS NOT NULL GROUP BY ALL
    """
    assert_estimates_close(
        profiles.approx_attribute_profile(spark, folder), folder, sql
    )


def test_changed_houses(spark, folder):
    sql = """
        SELECT region, year(updatedate) AS edit_year, count(*), count(DISTINCT (region, objectid))
        FROM houses_params WHERE updatedate IS NOT NULL GROUP BY CUBE (region, edit_year)
    """
    assert_estimates_close(profiles.approx_changed_houses(spark, folder), folder, sql)


def test_street_sizes(spark, folder):
    sql = f"""
        SELECT region, list(size) FROM (
            SELECT region, count(DISTINCT objectid) AS size
            FROM {active("mun_hierarchy")} SEMI JOIN {active("houses")} USING (region, objectid)
            WHERE parentobjid IS NOT NULL GROUP BY region, parentobjid
        ) GROUP BY region
    """
    exact = dict(connect_duckdb(folder).sql(sql).fetchall())
    rows = profiles.approx_street_sizes(spark, folder).collect()
    assert sorted(row.region for row in rows) == sorted(exact)
    for row in rows:
        sizes = exact[row.region]
        assert (row.parents, row.max_size) == (len(sizes), max(sizes))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in sizes
            assert sum(size < estimate for size in sizes) <= (quantile + 0.01) * len(
                sizes
            )
            assert sum(size <= estimate for size in sizes) >= (quantile - 0.01) * len(
                sizes
            )


def test_frequent_values(spark, folder):
    sql = """
        SELECT typeid, value, count(*), sum(count(*)) OVER (PARTITION BY typeid)
        FROM houses_params WHERE typeid IS NOT NULL AND value IS NOT NULL GROUP BY typeid, value
    """
    rows = profiles.frequent_param_values(spark, folder).collect()
    actual = {(row.typeid, row.value): row for row in rows}
    for typeid, value, count, total in connect_duckdb(folder).sql(sql).fetchall():
        if row := actual.pop((typeid, value), None):
            assert count >= 0.005 * total and row.type_rows == total
            assert abs(row.approx_count - count) <= 0.005 * total
        else:
            assert count < 0.01 * total
    assert not actual


def test_audit_sample_has_exact_size_and_is_unbiased(spark, folder):
    sql = f"""
        SELECT region, list((objectid, zip_code) ORDER BY objectid) FROM {min_zips_sql()} GROUP BY ALL
    """
    houses_by_region = dict(connect_duckdb(folder).sql(sql).fetchall())
    sample = profiles.audit_sample(spark, folder).collect()
    assert len(set(sample)) == len(sample)
    assert to_multiset((row.region, row.population) for row in sample) == {
        (region, len(houses)): math.ceil(len(houses) / 100)
        for region, houses in houses_by_region.items()
    }
    relative_ranks = [
        houses_by_region[row.region].index((row.objectid, row.zip_code))
        / row.population
        for row in sample
    ]
    lower_half_fraction = sum(rank < 0.5 for rank in relative_ranks) / len(sample)
    assert abs(lower_half_fraction - 0.5) <= 2 / math.sqrt(len(sample))


def test_audit_sample_depends_on_seed_but_not_row_order(spark, data_dir):
    params_df = Registry.from_parquet(spark, f"{data_dir}/sf0.01").houses_params
    sample = to_multiset(estimates.audit_sample(params_df, AS_OF_DATE, seed=1))
    assert sample == to_multiset(
        estimates.audit_sample(
            params_df.union(params_df).repartition(5), AS_OF_DATE, seed=1
        )
    )
    assert sample != to_multiset(estimates.audit_sample(params_df, AS_OF_DATE, seed=2))
