"""Test Shapley values against a brute-force reference."""

import itertools
import math
import random

import pytest
from panelrisk.models.shapley import Split
from panelrisk.models.trees import Branch, Leaf, TreeEnsemble
from panelrisk.runtime import create_small_dataframe

FEATURE_VALUES = {
    "days_past_due": [0, 1, 2, None],
    "interest_rate": [0.5, 1.0, 1.5, None],
    "state": ["it's", "${x}\\", "unseen", None],
    "trust_score": [0.0, 1.0, 2.0, None],
}
SCHEMA = "days_past_due int, interest_rate double, state string, trust_score double"


def random_tree(rng, depth):
    if depth == 0 or rng.random() < 0.1:
        return Leaf(rng.randint(1, 50), rng.uniform(-1, 1))
    feature = rng.choice(list(FEATURE_VALUES))
    categories = (
        tuple(FEATURE_VALUES["state"][: rng.randrange(3)])
        if feature == "state"
        else None
    )
    split = Split(feature, rng.choice([0.0, 1.0]), categories, rng.random() < 0.5)
    left = random_tree(rng, depth - 1)
    right = random_tree(rng, depth - 1)
    return Branch(left.cover + right.cover, split, left, right)


def worth(node, known_values: dict) -> float:
    if isinstance(node, Leaf):
        return node.value
    feature, threshold, categories, go_left = node.split
    if feature not in known_values:
        return (
            sum(
                child.cover * worth(child, known_values)
                for child in (node.left, node.right)
            )
            / node.cover
        )
    if known_values[feature] is not None:
        go_left = (
            known_values[feature] <= threshold
            if categories is None
            else known_values[feature] in categories
        )
    return worth(node.left if go_left else node.right, known_values)


@pytest.mark.parametrize("n_rows", [3, 40])
def test_tree_contributions_match_brute_force_shapley_values(spark, n_rows):
    rng = random.Random(5)
    model = TreeEnsemble((Leaf(9, 0.25), *(random_tree(rng, 6) for _ in range(3))))
    all_records = list(itertools.product(*FEATURE_VALUES.values()))
    df = create_small_dataframe(spark, rng.sample(all_records, n_rows), SCHEMA)

    for row in model.explain(model.score(df.coalesce(1), "p")).collect():
        subset_values = {
            frozenset(subset): sum(
                worth(tree, {f: row[f] for f in subset}) for tree in model.trees
            )
            for size in range(len(FEATURE_VALUES) + 1)
            for subset in itertools.combinations(FEATURE_VALUES, size)
        }
        shapley_values = dict.fromkeys(model.features, 0.0)
        for order in itertools.permutations(FEATURE_VALUES):
            for i, feature in enumerate(order):
                marginal_gain = (
                    subset_values[frozenset(order[: i + 1])]
                    - subset_values[frozenset(order[:i])]
                )
                shapley_values[feature] += marginal_gain / math.factorial(
                    len(FEATURE_VALUES)
                )
        assert row.contributions == pytest.approx(
            list(shapley_values.values()), abs=1e-12
        )
        assert row.base_margin == pytest.approx(subset_values[frozenset()])
        assert row.p == pytest.approx(
            1 / (1 + math.exp(-subset_values[frozenset(FEATURE_VALUES)]))
        )


def test_large_ensemble_can_be_scored_and_explained(spark):
    rng = random.Random(1)
    model = TreeEnsemble(tuple(random_tree(rng, 3) for _ in range(800)))
    df = create_small_dataframe(spark, [(1, None, "unseen", 2.0)], SCHEMA)
    row = model.explain(df).selectExpr("*", f"{model.margin()} AS margin").first()
    assert row.base_margin + sum(row.contributions) == pytest.approx(row.margin)
