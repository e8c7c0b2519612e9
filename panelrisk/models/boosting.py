"""Gradient-boosted trees on all features, with early stopping on held-out training loans.

Spark ML's built-in boosting stops at the first tree that brings no improvement, cannot be resumed,
and makes several passes over the data per tree. Its random forests grow many trees in those same
passes, so trees are added one forest at a time here. Each tree is fitted to its own sample of the
same Newton steps (Friedman, Hastie and Tibshirani, 2000), and the forest size is capped so that its
trees add up to at most one full step at the learning rate. Validation loss is still evaluated after
every tree.

Spark ML validates, samples and bins all rows again for every forest. Large training sets are
therefore binned once and trained with the same algorithm and parameters in `binned_boosting`.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions.hashing import uniform
from panelrisk.functions.literals import constant, double
from panelrisk.functions.numeric import sigmoid
from panelrisk.models.base import open_model, save_model
from panelrisk.models.binned_boosting import binned_forests
from panelrisk.models.blocks import build_binned_dataset
from panelrisk.models.categories import ALL_FOLDS, loan_fold
from panelrisk.models.encoding import (
    SLOTS,
    VECTOR,
    ClassCounts,
    TreeEncoder,
    build_encoded_training_set,
)
from panelrisk.models.ensembles import build_gbt_model
from panelrisk.models.recipe import (
    HARD_EXAMPLE_THRESHOLD,
    MAX_DELTA_STEP,
    EnsembleParams,
    find_best_round,
)
from panelrisk.models.shapley import Split
from panelrisk.models.trees import MAX_NODES, Branch, Leaf, TreeEnsemble
from panelrisk.runtime import RollingTable, collect_bounded, create_scratch_dir
from panelrisk.settings import TrainingConfig

RISK_LEARNING_RATE = 0.04  # Learning rate for the risk models
EARLY_STOPPING_FRACTION = 0.2
_TRAINING_STAT_FIELDS = ("base_rate", "n_train", "n_stop", "stop_losses")


@dataclass(frozen=True)
class BoostedClassifier:
    """A binary classifier that adds its trees' outputs to the log-odds of `base_rate`.

    `stop_losses` holds the mean log loss after each round on the `n_stop` validation rows held out
    of `n_train`. `fitted` holds the trees up to the best round. With a single class, or too few
    loans for early stopping, no trees are fitted and the model predicts the base rate.
    """

    encoder: TreeEncoder
    base_rate: float
    n_train: int
    n_stop: int = 0
    stop_losses: Sequence[float] = ()
    fitted: GBTRegressionModel | None = None
    saved_at: str | None = None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        encoder: TreeEncoder,
        training: TrainingConfig,
        recipe: EnsembleParams,
    ) -> "BoostedClassifier":
        """Fit to the 0/1 `label` column. Validation labels never leak into trees or fitted rates.

        `positive_weight` influences the splits, but predicted probabilities are corrected for it.
        """
        totals = _count_split_totals(
            train_df, EARLY_STOPPING_FRACTION if recipe.patience else 0.0
        )
        if not totals.n_rows:
            raise ValueError("no training row has a label")
        if totals.n_positives in (0, totals.n_rows) or (
            recipe.patience and totals.n_loans < 2
        ):
            return cls(encoder, totals.n_positives / totals.n_rows, totals.n_rows)
        if recipe.patience and not 0 < 2 * totals.n_stop_loans <= totals.n_loans:
            totals = _count_split_totals(train_df, math.nextafter(totals.least_draw, 1))

        set_aside = _holdout_random_key() < totals.cut
        n_fitted = totals.n_rows - totals.n_stop
        base_rate = (totals.n_positives - totals.n_stop_positives + 0.5) / (
            n_fitted + 1
        )
        encoder = encoder.for_classes(
            train_df.filter(~set_aside), F.expr("int(1 - label)"), 1
        )
        model = cls(encoder, base_rate, totals.n_rows, totals.n_stop)
        if totals.n_rows >= training.bin_once_from_rows:
            return model._fit_binned(
                train_df, set_aside, totals.n_positives, training, recipe
            )

        encoding_fold = F.when(set_aside, ALL_FOLDS).otherwise(loan_fold())
        extra_cols = [F.lit(model._base_margin).alias("margin")]
        if recipe.patience:
            extra_cols.append(set_aside.alias("set_aside"))
        rows = build_encoded_training_set(
            train_df,
            totals.n_rows,
            training,
            encoder,
            encoding_fold,
            "label",
            *extra_cols,
        )
        forests, losses = _boost(
            partial(_grow_forests, rows, training.trees_at_once), recipe
        )
        n_trees = find_best_round(losses) if recipe.patience else recipe.max_rounds
        fitted = _assemble_ensemble(
            train_df.sparkSession, forests, n_trees, recipe.learning_rate
        )
        return replace(model, stop_losses=losses, fitted=fitted)

    @property
    def features(self) -> list[str]:
        """All input features, whether or not a tree splits on them."""
        return self.encoder.features

    @property
    def n_trees(self) -> int:
        """The number of trees in the final ensemble."""
        return self.fitted.getNumTrees if self.fitted else 0

    def score(self, rows: DataFrame, output: str) -> DataFrame:
        """Add the uncalibrated probability as the column `output`."""
        if not self.fitted:
            return rows.withColumn(output, F.lit(self.base_rate))
        scored_df = self.fitted.transform(self.encoder.encode(rows))
        prob = sigmoid(F.col("_sum") + self._base_margin)
        return scored_df.withColumn(output, prob).drop(VECTOR, "_sum")

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add `base_margin` and the Shapley `contributions` of all features.

        A feature and its encoded slots (null flag, or digits and rates) are attributed as one group.
        """
        trees = (Leaf(1, self._base_margin), *self._plain_trees(rows.sparkSession))
        feature_by_slot = {
            f"{SLOTS}[{index}]": name for index, name in enumerate(self.encoder.owners)
        }
        encoded_df = self.encoder.with_slots(rows)
        explained_df = TreeEnsemble(trees).explain(
            encoded_df, self.features, feature_by_slot
        )
        return explained_df.drop(SLOTS)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save as a standalone model at `path`."""
        save_model(spark, path, self.write_parts)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedClassifier":
        """Load the model saved at `path`."""
        return cls.from_parts(spark, *open_model(spark, path))

    def write_parts(self, folder: str) -> dict:
        """Write the artifacts to a new folder and return the metadata, including the feature list."""
        if self.fitted:
            self.fitted.save(f"{folder}/trees")
        stats = {name: getattr(self, name) for name in _TRAINING_STAT_FIELDS}
        metadata = {"features": self.features, "n_trees": self.n_trees, **stats}
        return metadata | {"encoder": self.encoder.save(folder)}

    @classmethod
    def from_parts(
        cls, spark: SparkSession, saved: dict, folder: str
    ) -> "BoostedClassifier":
        """Restore a model from the artifacts and metadata produced by `write_parts`."""
        encoder = TreeEncoder.load(spark, saved["encoder"], folder)
        trees_path = f"{folder}/trees"
        fitted = GBTRegressionModel.load(trees_path) if saved["n_trees"] else None
        return cls(
            encoder,
            *(saved[name] for name in _TRAINING_STAT_FIELDS),
            fitted,
            saved_at=trees_path,
        )

    def _fit_binned(
        self,
        train_df: DataFrame,
        set_aside: Column,
        n_positives: int,
        training: TrainingConfig,
        recipe: EnsembleParams,
    ) -> "BoostedClassifier":
        class_sizes = (self.n_train - n_positives, n_positives)
        label = F.expr("int(label = 1)")
        blocks, bins = build_binned_dataset(
            train_df, class_sizes, training, self.encoder, label, set_aside
        )
        forest_args = (
            blocks,
            bins,
            self.n_train,
            self._base_margin,
            training.trees_at_once,
        )
        forests, losses = _boost(partial(binned_forests, *forest_args), recipe)
        n_trees = find_best_round(losses) if recipe.patience else recipe.max_rounds
        trees = [tree for forest in forests for tree in forest][:n_trees]
        fitted = build_gbt_model(
            train_df.sparkSession, trees, bins, recipe.learning_rate
        )
        fitted = fitted.setFeaturesCol(VECTOR).setPredictionCol("_sum")
        return replace(self, stop_losses=losses, fitted=fitted)

    @property
    def _base_margin(self) -> float:
        rate = min(max(self.base_rate, 1e-15), 1 - 1e-15)
        return math.log(rate / (1 - rate))

    def _plain_trees(self, spark: SparkSession) -> list[Branch | Leaf]:
        """Read the trees from the saved model, the only place Spark exposes per-node row counts."""
        if not self.fitted:
            return []
        path = self.saved_at
        if path is None:
            path = f"{create_scratch_dir(spark)}/model"
            self.fitted.save(path)
        nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        nodes = {
            (row.treeID, row.id): row
            for row in collect_bounded(nodes_df, MAX_NODES, "model")
        }

        def build_subtree(tree_id: int, weight: float, node_id: int) -> Branch | Leaf:
            node = nodes[tree_id, node_id]
            if node.leftChild < 0:
                return Leaf(node.rawCount, weight * node.prediction)
            left, right = (
                build_subtree(tree_id, weight, child)
                for child in (node.leftChild, node.rightChild)
            )
            index, values, n_categories = node.split
            left_categories = tuple(values) if n_categories > 0 else None
            split = Split(f"{SLOTS}[{index}]", values[0], left_categories, False)
            return Branch(left.cover + right.cover, split, left, right)

        return [
            build_subtree(tree_id, weight, 0)
            for tree_id, weight in enumerate(self.fitted.treeWeights)
        ]


def fit_risk_trees(
    train_df: DataFrame,
    counts: ClassCounts,
    encoder: TreeEncoder,
    training: TrainingConfig,
) -> BoostedClassifier:
    """Fit the tree model for a risk target, weighting positives to balance the classes."""
    weight = counts.negatives / max(counts.positives, 1)
    recipe = EnsembleParams(
        training.max_risk_trees,
        RISK_LEARNING_RATE,
        150,
        training.patience,
        training.seed,
    )
    recipe = replace(recipe, shallow_depth=3, positive_weight=weight)
    return BoostedClassifier.fit(train_df, encoder, training, recipe)


def fit_exception_trees(
    train_df: DataFrame, encoder: TreeEncoder, training: TrainingConfig
) -> BoostedClassifier:
    """Fit deeper trees to the non-null values of `exception_required`, without class weights."""
    labelled_df = train_df.withColumn("label", F.col("exception_required")).filter(
        "label IS NOT NULL"
    )
    recipe = EnsembleParams(
        training.max_exception_trees, 0.05, 100, training.patience, training.seed
    )
    # Most records are easy negatives that add nothing after the first forest, so downsample them.
    recipe = replace(recipe, depth=6, easy_share=0.1)
    # This fit runs many sequential passes with few concurrent jobs, so use more partitions.
    adjusted_config = replace(
        training, rows_per_partition=math.ceil(training.rows_per_partition / 3)
    )
    return BoostedClassifier.fit(labelled_df, encoder, adjusted_config, recipe)


def newton_steps(rows: DataFrame, recipe: EnsembleParams, seed: int) -> DataFrame:
    """Build a forest's training set: VECTOR, the Newton step at `margin` as `label`, and `weight`.

    Rows with larger errors are more likely to be sampled. Inverse-probability weighting keeps the
    expected sums in each leaf equal to those of the full data (Ibragimov and Gusev, 2019). The first
    row of each partition is always included, so the sample is non-empty even for a tiny portfolio.
    """
    prob = sigmoid(F.col("margin") + math.log(recipe.positive_weight))
    gradient = F.col("label") - prob
    hessian = F.greatest(
        prob * (1 - prob), F.abs(gradient) / MAX_DELTA_STEP, F.lit(1e-12)
    )
    weight = (
        F.when(F.col("label") == 1, recipe.positive_weight).otherwise(1.0) * hessian
    )
    if recipe.easy_share < 1:
        is_first = F.monotonically_increasing_id() % 2**33 == 0
        sample_rate = F.greatest(
            F.abs(gradient) / HARD_EXAMPLE_THRESHOLD, F.lit(recipe.easy_share)
        )
        rows = rows.withColumn(
            "share", F.when(is_first | (sample_rate > 1), 1.0).otherwise(sample_rate)
        )
        rows = rows.filter(F.rand(seed) < F.col("share"))
        weight = weight / F.col("share")
    return rows.select(
        VECTOR, (gradient / hessian).alias("label"), weight.alias("weight")
    )


def _holdout_random_key() -> Column:
    return uniform("loan_id", F.lit("stop"))


def _count_split_totals(train_df: DataFrame, threshold: float) -> Row:
    """Count loans, rows and positives, overall and for loans with a random key below `threshold`."""
    loan_counts_df = train_df.groupBy(_holdout_random_key().alias("draw")).agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("n_positives")
    )
    is_holdout = f"draw < {double(threshold)}"
    return loan_counts_df.selectExpr(
        f"{double(threshold)} AS cut",
        "min(draw) AS least_draw",
        "count(*) AS n_loans",
        "sum(n) AS n_rows",
        "sum(n_positives) AS n_positives",
        f"count_if({is_holdout}) AS n_stop_loans",
        f"sum(IF({is_holdout}, n, 0)) AS n_stop",
        f"sum(IF({is_holdout}, n_positives, 0)) AS n_stop_positives",
    ).first()


def _boost[Forest](
    grow_forests: Callable[[EnsembleParams], Iterator[tuple[Forest, list[float]]]],
    recipe: EnsembleParams,
) -> tuple[list[Forest], list[float]]:
    """Run boosting and return all forests with the per-round validation losses, if any.

    A loan's monthly rows share a label and most features, so deep trees overfit to individual loans
    when the signal is weak. If the loss starts rising in the first half of the first forest, that
    forest is refitted with shallow trees and training continues with the lower-loss run.
    """
    run = grow_forests(recipe)
    forest, losses = next(run)
    if recipe.shallow_depth and 2 * find_best_round(losses) < len(losses):
        shallow_run = grow_forests(replace(recipe, depth=recipe.shallow_depth))
        shallow_forest, shallow_losses = next(shallow_run)
        if min(shallow_losses) < min(losses):
            run = shallow_run
            forest = shallow_forest
            losses = shallow_losses
    forests, loss_curves = zip((forest, losses), *run)
    return list(forests), [loss for curve in loss_curves for loss in curve]


def _grow_forests(
    rows: DataFrame, trees_at_once: int, recipe: EnsembleParams
) -> Iterator[tuple[RandomForestRegressionModel, list[float]]]:
    """Fit forests sequentially, yielding each with the validation loss after every tree."""
    estimator = RandomForestRegressor(
        featuresCol=VECTOR,
        weightCol="weight",
        predictionCol="mean_step",
        leafCol="leaves",
        maxDepth=recipe.depth,
        minInstancesPerNode=recipe.min_leaf_rows,
        bootstrap=False,
        subsamplingRate=recipe.row_share,
        featureSubsetStrategy=str(recipe.column_share),
        cacheNodeIds=False,  # Avoid storing a node ID per row and tree on every pass
    )
    forest_size = recipe.forest_size(trees_at_once)
    losses, n_rounds = [], 0
    with RollingTable(rows) as table:
        while n_trees := min(forest_size, recipe.last_round(losses) - n_rounds):
            seed = recipe.forest_seed(n_rounds)
            train_df = (
                table.rows.filter("NOT set_aside") if recipe.patience else table.rows
            )
            steps_df = newton_steps(train_df, recipe, seed << 20)
            forest, forest_losses = (
                estimator.setParams(numTrees=n_trees, seed=seed).fit(steps_df),
                [],
            )
            n_rounds += n_trees
            if recipe.patience or n_rounds < recipe.max_rounds:
                table, forest_losses = _advance(table, forest, recipe.learning_rate)
            losses += forest_losses
            yield forest, forest_losses


def _advance(
    table: RollingTable, forest: RandomForestRegressionModel, learning_rate: float
) -> tuple[RollingTable, list[float]]:
    """Add the forest's output to the stored `margin` and compute validation loss after each tree.

    A table without a `set_aside` column has no validation rows, so no losses are returned.
    """
    scored_df = forest.transform(table.rows)
    new_margin = F.col("margin") + F.col("mean_step") * (
        forest.getNumTrees * learning_rate
    )
    if "set_aside" not in table.rows.columns:
        table.store(
            scored_df.withColumn("margin", new_margin).select(table.rows.columns)
        )
        return table, []
    values_by_tree = [
        [learning_rate * float(value) for value in re.findall(r"Predict: (\S+)", tree)]
        for tree in re.split(r"\n +Tree \d+", forest.toDebugString)[1:]
    ]
    updated_df = scored_df.withColumns(
        {
            "margin": new_margin,
            "step_0": F.when(F.col("set_aside"), F.col("margin")),
            "leaves": F.when(F.col("set_aside"), vector_to_array("leaves")),
        }
    )
    # Use one column per tree: Spark generates code for columns but interprets array lambdas.
    step_cols = {
        f"step_{n + 1}": constant(leaf_values, "array<double>")[
            F.expr(f"int(leaves[{n}])")
        ]
        for n, leaf_values in enumerate(values_by_tree)
    }

    def mean_loss(n_trees: int) -> Column:
        margin = " + ".join(f"step_{n}" for n in range(n_trees + 1))
        return F.expr(
            f"avg(log1p(exp((1 - 2 * label) * ({margin})))) AS after_{n_trees}"
        )

    observation = Observation()
    rounds = range(1, len(values_by_tree) + 1)
    observed_df = updated_df.withColumns(step_cols).observe(
        observation, *map(mean_loss, rounds)
    )
    table.store(observed_df.select(table.rows.columns))
    mean_losses = observation.get
    return table, [
        mean_losses[f"after_{n}"] for n in rounds if mean_losses["after_1"] is not None
    ]


def _assemble_ensemble(
    spark: SparkSession,
    forests: Sequence[RandomForestRegressionModel],
    n_trees: int,
    weight: float,
) -> GBTRegressionModel:
    """Build a GBT model from the first `n_trees` trees via the JVM; PySpark lacks the constructor."""
    regression = spark._jvm.org.apache.spark.ml.regression
    new_array = spark._sc._gateway.new_array
    trees = new_array(regression.DecisionTreeRegressionModel, n_trees)
    weights = new_array(spark._jvm.double, n_trees)
    spark._jvm.java.util.Arrays.fill(weights, float(weight))
    arraycopy = spark._jvm.java.lang.System.arraycopy
    n_copied = 0
    for forest in forests:
        n_to_copy = min(forest.getNumTrees, n_trees - n_copied)
        arraycopy(forest._java_obj.trees(), 0, trees, n_copied, n_to_copy)
        n_copied += n_to_copy
    ensemble = regression.GBTRegressionModel(
        f"boosted_{uuid.uuid4().hex[:12]}", trees, weights
    )
    return GBTRegressionModel(ensemble).setFeaturesCol(VECTOR).setPredictionCol("_sum")
