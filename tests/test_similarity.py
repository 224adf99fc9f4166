import random
from itertools import combinations

from tests.support import to_multiset, edges, get_executed_plan, make_registry
from zipgrove.operators.similarity import generate_candidate_pairs
from zipgrove.plans.consistency import similar_street_names


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def add_typos(rng, name):
    for _ in range(rng.choice([1, 1, 2, 2, 3])):
        pos = rng.randrange(len(name) + 1)
        name = (
            name[:pos]
            + rng.choice(["", "а", "я", "😀"])
            + name[pos + rng.randrange(2) :]
        )
    return name


def test_finds_all_similar_pairs_across_name_lengths(spark):
    rng = random.Random(5)
    streets, expected = [], []
    lengths = [1, 2, 3, 8, 20, *range(22, 28), 61, 62, 63, 64, 65, 66, 67, 130]
    for parent, length in enumerate(lengths, 1):
        base_name = "".join(rng.choices("абв", k=length))
        names = sorted(
            {base_name, *[add_typos(rng, base_name) for _ in range(12)]} - {""}
        )
        streets += [(parent, name) for name in [*names, f" {base_name.upper()} "]]
        pairs = [(a, b, edit_distance(a, b)) for a, b in combinations(names, 2)]
        expected += [(1, parent, *pair) for pair in pairs if pair[2] <= 2]
    streets += [
        (None, "мира"),
        (None, "мора"),
        (50, "мира"),
        (51, "мора"),
        (50, None),
        (50, ""),
    ]

    registry = make_registry(
        spark,
        addressobjects=[
            {"objectid": n, "name": name, "level": 8}
            for n, (_, name) in enumerate(streets)
        ],
        adm_hierarchy=edges((n, parent) for n, (parent, _) in enumerate(streets)),
    )
    result_df = similar_street_names(registry)
    assert len(expected) > 200
    assert to_multiset(result_df) == to_multiset(expected)
    assert "Broadcast" not in get_executed_plan(result_df)


def test_long_names_with_common_prefix_are_not_all_paired(spark):
    rng = random.Random(7)
    prefix = "территория товарищества "
    names = {prefix + "".join(rng.choices("абвгд", k=48)) for _ in range(10_000)}
    similar_pair = min(names), min(names)[:-1] + "я"
    texts_df = spark.createDataFrame(
        [[name] for name in {*names, *similar_pair}], "text string"
    )
    assert set(
        to_multiset(generate_candidate_pairs(texts_df, texts_df, [], max_edits=2))
    ) == {similar_pair, similar_pair[::-1]}
