"""Convert histogram-based trees to Spark ML models.

PySpark cannot construct these models directly, so they are saved in Spark ML's format and loaded.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from panelrisk.models.bins import Bins
from panelrisk.models.histograms import Tree
from panelrisk.runtime import (
    run_concurrently,
    create_scratch_dir,
    create_small_dataframe,
)

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""

# Maps a node's sums to its prediction, impurity and impurity statistics.
NodeStatsFn = Callable[[np.ndarray], tuple[float, float, list[float]]]


def build_gbt_model(
    spark: SparkSession, trees: Sequence[Tree], bins: Bins, weight: float
) -> GBTRegressionModel:
    """Build a GBT model that predicts the sum of the trees' Newton steps, scaled by `weight`."""

    def compute_node_stats(sums: np.ndarray) -> tuple[float, float, list[float]]:
        _, hessian, gradient = sums.tolist()
        step = gradient / hessian if hessian else 0.0
        return step, 0.0, [hessian, gradient, step * gradient]

    model_classes = (
        "regression.GBTRegressionModel",
        "regression.DecisionTreeRegressionModel",
    )
    path = _save(
        spark,
        trees,
        bins,
        compute_node_stats,
        weight,
        model_classes,
        {"impurity": "variance"},
    )
    return GBTRegressionModel.load(path)


def build_random_forest_model(
    spark: SparkSession, trees: Sequence[Tree], bins: Bins, n_classes: int
) -> RandomForestClassificationModel:
    """Build a random forest model that averages the trees' leaf class probabilities."""

    def compute_node_stats(sums: np.ndarray) -> tuple[float, float, list[float]]:
        counts = sums[1:]
        probs = counts[counts > 0] / sums[0]
        return float(counts.argmax()), float(-probs @ np.log2(probs)), counts.tolist()

    prefixes = "RandomForest", "DecisionTree"
    model_classes = tuple(
        f"classification.{prefix}ClassificationModel" for prefix in prefixes
    )
    params = {"impurity": "entropy", "numTrees": len(trees)}
    path = _save(
        spark,
        trees,
        bins,
        compute_node_stats,
        1.0,
        model_classes,
        params,
        numClasses=n_classes,
    )
    return RandomForestClassificationModel.load(path)


def _save(
    spark: SparkSession,
    trees: Sequence[Tree],
    bins: Bins,
    node_stats_fn: NodeStatsFn,
    weight: float,
    model_classes: tuple[str, str],
    params: dict,
    **extra_metadata: int,
) -> str:
    """Write the trees to a new scratch directory in Spark ML's format and return its path.

    `model_classes` holds the class names of the ensemble and of its trees.
    """
    path = create_scratch_dir(spark)
    version = spark.version
    extra_metadata |= {"numFeatures": len(bins.sizes), "numTrees": len(trees)}

    def build_metadata(model_class: str, **param_map) -> str:
        id_fields = {
            "class": f"org.apache.spark.ml.{model_class}",
            "uid": f"trees_{uuid.uuid4().hex[:12]}",
        }
        param_fields = {
            "paramMap": param_map,
            "defaultParamMap": {"impurity": params["impurity"]},
        }
        return json.dumps(
            id_fields
            | {"timestamp": 0, "sparkVersion": version}
            | param_fields
            | extra_metadata
        )

    def write(
        name: str, rows: list[tuple], schema: str, file_format: str = "parquet"
    ) -> None:
        create_small_dataframe(spark, rows, schema).coalesce(1).write.save(
            f"{path}/{name}", file_format
        )

    tree_rows = [
        (tree_id, build_metadata(model_classes[1]), weight)
        for tree_id in range(len(trees))
    ]
    node_rows = [
        (i, node)
        for i, tree in enumerate(trees)
        for node in _iter_node_rows(tree, bins, node_stats_fn)
    ]
    run_concurrently(
        lambda: write(
            "metadata",
            [(build_metadata(model_classes[0], **params),)],
            "value string",
            "text",
        ),
        lambda: write("treesMetadata", tree_rows, _TREES_SCHEMA),
        lambda: write("data", node_rows, _NODES_SCHEMA),
    )
    return path


def _iter_node_rows(
    tree: Tree, bins: Bins, node_stats_fn: NodeStatsFn
) -> Iterator[tuple]:
    node_ids = {node: node_id for node_id, node in enumerate(sorted(tree.sums))}
    for node, node_id in node_ids.items():
        sums, split = tree.sums[node], tree.cuts.get(node)
        node_fields = node_id, *node_stats_fn(sums), int(sums[0])
        if not split:
            yield *node_fields, -1.0, -1, -1, (-1, [], -1)
            continue
        if arity := bins.arities[split.slot]:
            split_data = split.slot, sorted(map(float, split.left_bins)), arity
        else:
            split_data = (
                split.slot,
                [float(bins.edges[split.slot][split.left_bins[-1]])],
                -1,
            )
        yield *node_fields, split.gain / sums[0], node_ids[2 * node], node_ids[
            2 * node + 1
        ], split_data
