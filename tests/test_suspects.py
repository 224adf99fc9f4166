from pyspark.sql import functions as F

from tests.support import AS_OF_DATE, to_multiset, edges, make_registry, zips
from zipgrove import Registry
from zipgrove.plans.suspects import suspect_zips


def test_ranks_outliers_and_does_not_flag_split_streets(spark):
    # Street 11 is split between two zips. On street 12, house 121 has a distant zip and house 122
    # has a zip from the neighboring street.
    zip_by_house = {n: "200001" if n % 2 else "200002" for n in range(101, 121)}
    zip_by_house |= dict.fromkeys(range(121, 161), "200003")
    zip_by_house |= {121: "100000", 122: "200001", 123: "2000"}
    house_edges = [(house, 11 if house < 121 else 12) for house in zip_by_house]
    registry = make_registry(
        spark,
        houses=[{"objectid": house} for house in [*zip_by_house, 121, 170]],
        houses_params=zips(zip_by_house | {170: "999999", 171: "000001"}),
        adm_hierarchy=edges(
            [(1, 0), (11, 1), (12, 1), (170, None), (171, 12), *house_edges]
        ),
        addressobjects=[
            {"objectid": n, "level": 6 if n == 1 else 8} for n in (1, 11, 12)
        ],
    )
    # The settlement's zip comes from object 171, which has no house row and so is not flagged.
    expected = [
        (1, 1, 121, 12, 1, "100000", "200003", False),
        (1, 2, 122, 12, 1, "200001", "200003", False),
    ]
    assert to_multiset(suspect_zips(registry, AS_OF_DATE).drop("score")) == to_multiset(
        expected
    )


def test_outlier_on_single_house_street_ranks_first(spark):
    # House 300 is the only house on street 12. House 301 has the lowest zip, but its street is
    # inactive.
    zip_by_house = dict.fromkeys([*range(100, 300), 302], "200003") | {
        300: "100000",
        301: "099999",
    }
    house_edges = [
        (house, {300: 12, 301: 13, 302: 13}.get(house, 11)) for house in zip_by_house
    ]
    streets = [
        {"objectid": n, "level": 8, "isactive": int(n != 13)} for n in (11, 12, 13)
    ]
    registry = make_registry(
        spark,
        houses=[{"objectid": house} for house in [*zip_by_house, 400]],
        houses_params=zips(zip_by_house | {400: "099999"}),
        adm_hierarchy=edges(
            [(1, 0), (11, 1), (12, 1), (13, 1), (400, 2), *house_edges]
        ),
        addressobjects=[{"objectid": 1, "level": 6}, *streets],
    )
    expected = [
        (1, 1, 300, 12, 1, "100000", "200003", True),
        (1, 2, 301, 13, 1, "099999", "200003", False),
    ]
    assert to_multiset(suspect_zips(registry, AS_OF_DATE).drop("score")) == to_multiset(
        expected
    )


def test_detects_injected_zips_with_few_false_positives(spark, data_dir):
    registry = Registry.from_parquet(spark, f"{data_dir}/sf0.1")
    # Inject a synthetic zip starting with 999 into 0.5% of houses.
    hash_bucket = F.pmod(F.xxhash64("region", "objectid"), F.lit(200_000))
    injected_zip = F.when(hash_bucket < 1000, (hash_bucket + 999_000).cast("string"))
    params_df = registry.houses_params.withColumn(
        "value", F.coalesce(injected_zip, "value")
    )

    suspects_df = suspect_zips(registry.replacing(houses_params=params_df), AS_OF_DATE)
    houses_df = (
        registry.houses.filter("isactive = 1").select("region", "objectid").distinct()
    )
    flagged_counts, total_counts = (
        dict(df.groupBy(injected_zip.isNotNull()).count().collect())
        for df in (suspects_df, houses_df)
    )
    assert flagged_counts[True] > 0.8 * total_counts[True]
    assert flagged_counts[False] < 0.02 * total_counts[False]
