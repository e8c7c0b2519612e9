"""Tree ensembles stored as plain nodes, with SQL scoring and exact Shapley explanations."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.literals import double, texts
from panelrisk.functions.numeric import sigmoid
from panelrisk.models.shapley import Path, Split, PathStep, shapley_values
from panelrisk.operators.features import FEATURES, TEXT_FEATURES
from panelrisk.runtime import collect_bounded

MAX_NODES = 500_000
_MAX_CODEGEN_TREES = 64


@dataclass(frozen=True)
class Leaf:
    """A leaf node. `cover` is the number of training rows that reached it."""

    cover: float
    value: float


@dataclass(frozen=True)
class Branch:
    """An internal node with a split and two subtrees."""

    cover: float
    split: Split
    left: "Branch | Leaf"
    right: "Branch | Leaf"


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive tree model that predicts log-odds by summing one leaf value per tree."""

    trees: tuple[Branch | Leaf, ...]

    @classmethod
    def from_table(cls, nodes: DataFrame, name: str) -> "TreeEnsemble":
        """Load the model `name` from a `model_trees` table."""
        rows = collect_bounded(
            nodes.filter(F.col("model_name") == name), MAX_NODES, f"model {name}"
        )
        if not rows:
            raise LookupError(f"model_trees holds no model named {name}")
        rows_by_node = {(row.tree_no, row.node_no): row for row in rows}

        def build_node(tree_no: int, node_no: int) -> Branch | Leaf:
            row = rows_by_node[tree_no, node_no]
            if row.left_node < 0:
                return Leaf(row.cover, row.leaf_value)
            if row.feature not in FEATURES:
                raise ValueError(f"{row.feature!r} is not a model feature")
            categories = tuple(row.categories) if row.feature in TEXT_FEATURES else None
            split = Split(row.feature, row.threshold, categories, row.null_left)
            children = (
                build_node(tree_no, child) for child in (row.left_node, row.right_node)
            )
            return Branch(row.cover, split, *children)

        return cls(
            tuple(
                build_node(tree_no, 0)
                for tree_no in sorted({row.tree_no for row in rows})
            )
        )

    @cached_property
    def paths(self) -> list[Path]:
        """All root-to-leaf paths in the ensemble."""
        return [path for tree in self.trees for path in _iter_leaf_paths(tree, ())]

    @property
    def features(self) -> list[str]:
        """The sorted names of the features used in at least one split."""
        return sorted(
            {step.split.feature for path in self.paths for step in path.steps}
        )

    def margin(self) -> str:
        """Return a SQL expression for the log-odds.

        Whole-stage codegen would put the trees in one Java method too large for the JVM to compile.
        A projection containing `aggregate` is excluded from it, so its generated code is split into
        small methods. The `aggregate` also interprets any trees beyond the codegen limit.
        """
        tree_exprs = list(map(_tree_to_sql, self.trees))
        compiled = tree_exprs[:_MAX_CODEGEN_TREES]
        interpreted = ["0D", *tree_exprs[_MAX_CODEGEN_TREES:]]
        interpreted_sum = f"aggregate(array({', '.join(interpreted)}), 0D, (total, leaf) -> total + leaf)"
        return " + ".join([*compiled, interpreted_sum])

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as `output_col`."""
        return df.withColumn(output_col, sigmoid(F.expr(self.margin())))

    def explain(
        self,
        df: DataFrame,
        features: list[str] | None = None,
        source_features: dict[str, str] | None = None,
    ) -> DataFrame:
        """Add `base_margin` and `contributions`, ordered by `features` (default: `self.features`).

        If the trees split on derived SQL expressions, `source_features` maps each expression to
        the feature it was derived from.
        """
        base_margin = sum(path.value * path.share for path in self.paths)
        contributions = shapley_values(
            self.paths, features or self.features, source_features or {}
        )
        return df.withColumns(
            {"base_margin": F.lit(base_margin), "contributions": contributions}
        )


def _iter_leaf_paths(
    node: Branch | Leaf, steps: tuple[PathStep, ...]
) -> Iterator[Path]:
    if isinstance(node, Leaf):
        yield Path(steps, node.value)
        return
    for child, goes_left in ((node.left, True), (node.right, False)):
        yield from _iter_leaf_paths(
            child, (*steps, PathStep(node.split, goes_left, child.cover / node.cover))
        )


def _tree_to_sql(node: Branch | Leaf) -> str:
    if isinstance(node, Leaf):
        return double(node.value)
    split = node.split
    if split.categories is None:
        condition = f"{split.feature} <= {double(split.threshold)}"
    elif split.categories:
        condition = f"{split.feature} IN ({texts(split.categories)})"
    else:
        condition = "false"
    if split.null_left:
        condition += f" OR {split.feature} IS NULL"
    return f"IF({condition}, {_tree_to_sql(node.left)}, {_tree_to_sql(node.right)})"
