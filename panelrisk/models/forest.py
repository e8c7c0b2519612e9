"""Multiclass classifiers. These use random forests because Spark's GBT classifier is binary only."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.domain import PROBABILITY_COLUMNS, STATES
from panelrisk.functions.literals import texts
from panelrisk.models.base import open_model, save_model
from panelrisk.models.binned_forest import (
    EntropyCriterion,
    grow_trees,
    sum_squared_errors,
)
from panelrisk.models.blocks import build_binned_dataset
from panelrisk.models.categories import loan_fold
from panelrisk.models.encoding import VECTOR, TreeEncoder, build_encoded_training_set
from panelrisk.models.ensembles import build_random_forest_model
from panelrisk.models.histograms import TreeBuilder
from panelrisk.runtime import collect_bounded
from panelrisk.settings import TrainingConfig

MAX_CLASSES = 1000
_FIRST_TREES, _JUDGED_TREES = 8, 4
_DEPTH, _MIN_LEAF_ROWS, _COLUMN_SHARE = 8, 20, 0.5


@dataclass(frozen=True)
class ForestClassifier:
    """Predicts the probability of each training class. Classes are unweighted to keep base rates."""

    encoder: TreeEncoder
    classes: list[str]
    fitted: RandomForestClassificationModel

    @classmethod
    def fit(
        cls, train: DataFrame, label: str, encoder: TreeEncoder, config: TrainingConfig
    ) -> "ForestClassifier":
        """Fit a forest on the rows where the string column `label` is not null.

        The number of trees is chosen from the between-tree variance of a small initial forest.
        """
        labelled_df = train.filter(f"{label} IS NOT NULL")
        label_counts = dict(
            collect_bounded(labelled_df.groupBy(label).count(), MAX_CLASSES, label)
        )
        if not label_counts:
            raise ValueError(f"no training row has a value for {label}")
        classes = sorted(label_counts)
        class_index = F.expr(
            f"int(array_position(array({texts(classes)}), {label}) - 1)"
        )
        encoder = encoder.for_classes(labelled_df, class_index, len(classes))
        if sum(label_counts.values()) >= config.bin_once_from_rows:
            class_counts = [label_counts[name] for name in classes]
            model = _fit_binned(labelled_df, class_index, class_counts, encoder, config)
            return cls(encoder, classes, model)
        # Setting the class count in the metadata saves Spark ML a pass over the data to infer it.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}
        }
        label_col = class_index.cast("double").alias("label", metadata=label_metadata)
        estimator = RandomForestClassifier(
            featuresCol=VECTOR,
            predictionCol="",
            rawPredictionCol="",
            probabilityCol="_chances",
            numTrees=min(_FIRST_TREES, config.max_forest_trees),
            maxDepth=_DEPTH,
            minInstancesPerNode=_MIN_LEAF_ROWS,
            featureSubsetStrategy=str(_COLUMN_SHARE),
            impurity="entropy",
            cacheNodeIds=False,  # Avoid storing a node ID per row and tree on every pass
            seed=config.seed,
        )
        encoded_df = build_encoded_training_set(
            labelled_df,
            sum(label_counts.values()),
            config,
            encoder,
            loan_fold(),
            label_col,
        )
        model = _fit_without_summary(estimator, encoded_df)
        if config.max_forest_trees > _FIRST_TREES:
            required_trees = math.ceil(
                _relative_tree_variance(model, encoded_df) / config.forest_tolerance
            )
            if (n_trees := min(required_trees, config.max_forest_trees)) > _FIRST_TREES:
                model = _fit_without_summary(estimator.setNumTrees(n_trees), encoded_df)
        return cls(encoder, classes, model)

    def predict(
        self, rows: DataFrame, output: str, probability_col: str = "chances"
    ) -> DataFrame:
        """Add the predicted class as `output` and a class-to-probability map as `probability_col`."""
        scored_df = self.fitted.transform(self.encoder.encode(rows))
        classes_sql = f"array({texts(self.classes)})"
        prediction_sql = f"element_at({classes_sql}, int(array_position(_chances, array_max(_chances))))"
        probability_sql = (
            f"map_from_arrays({classes_sql}, slice(_chances, 1, {len(self.classes)}))"
        )
        return (
            scored_df.withColumn("_chances", vector_to_array("_chances"))
            .withColumns(
                {
                    output: F.expr(prediction_sql),
                    probability_col: F.expr(probability_sql),
                }
            )
            .drop(VECTOR, "_chances")
        )

    def state_chances(self, rows: DataFrame) -> DataFrame:
        """Add `next_state_pred` and PROBABILITY_COLUMNS. Applies only to next-state models."""
        prob_exprs = (
            f"coalesce(chances['{s}'], 0D) AS {name}"
            for s, name in zip(STATES, PROBABILITY_COLUMNS)
        )
        return (
            self.predict(rows, "next_state_pred")
            .selectExpr("*", *prob_exprs)
            .drop("chances")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model with its feature list and class names."""

        def write_artifacts(folder: str) -> dict:
            self.fitted.save(f"{folder}/forest")
            return {
                "features": self.encoder.features,
                "classes": self.classes,
                "n_trees": self.fitted.getNumTrees,
                "encoder": self.encoder.save(folder),
            }

        save_model(spark, path, write_artifacts)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestClassifier":
        """Load the model saved at `path`."""
        metadata, folder = open_model(spark, path)
        model = RandomForestClassificationModel.load(f"{folder}/forest")
        return cls(
            TreeEncoder.load(spark, metadata["encoder"], folder),
            metadata["classes"],
            model,
        )


def fit_next_state(
    train: DataFrame, encoder: TreeEncoder, config: TrainingConfig
) -> ForestClassifier:
    """Fit the hazard model, which predicts the probability of each state next month."""
    valid_df = train.filter(f"next_state IN ({texts(STATES)})")
    return ForestClassifier.fit(valid_df, "next_state", encoder, config)


def _fit_binned(
    rows: DataFrame,
    class_index: Column,
    class_counts: list[int],
    encoder: TreeEncoder,
    config: TrainingConfig,
) -> RandomForestClassificationModel:
    """Fit a histogram-based forest on a large dataset, reusing the initial trees when adding more."""
    blocks, bins = build_binned_dataset(
        rows, class_counts, config, encoder, class_index, F.lit(False)
    )
    criterion = EntropyCriterion(max(len(class_counts), 2), config.seed)
    builder = TreeBuilder(
        bins, criterion, _DEPTH, _MIN_LEAF_ROWS, _COLUMN_SHARE, config.seed
    )
    trees = grow_trees(
        builder, blocks, range(min(_FIRST_TREES, config.max_forest_trees))
    )
    if config.max_forest_trees > _FIRST_TREES:
        spread, loss = sum_squared_errors(blocks, bins, trees, _JUDGED_TREES)
        required_trees = (
            _over_loss(spread / _JUDGED_TREES, loss, len(trees))
            / config.forest_tolerance
        )
        n_trees = min(math.ceil(required_trees), config.max_forest_trees)
        trees += grow_trees(builder, blocks, range(len(trees), n_trees))
    forest = build_random_forest_model(
        rows.sparkSession, trees, bins, criterion.n_classes
    )
    forest = forest.setFeaturesCol(VECTOR).setPredictionCol("").setRawPredictionCol("")
    return forest.setProbabilityCol("_chances")


def _fit_without_summary(
    estimator: RandomForestClassifier, rows: DataFrame
) -> RandomForestClassificationModel:
    """Fit a forest and drop its training summary, which would be serialized with every scoring task.

    The summary references the session, which is not serializable once it has used an `Observation`.
    """
    forest = estimator.fit(rows)
    forest._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
    return forest


def _relative_tree_variance(
    forest: RandomForestClassificationModel, rows: DataFrame
) -> float:
    """Estimate single-tree prediction variance relative to the Brier loss of an infinite forest.

    The relative excess loss of an n-tree forest is this ratio divided by n. The variance is
    estimated from a sample of four trees.
    """
    trees = forest.trees[:_JUDGED_TREES]
    n_trees = forest.getNumTrees
    scored_df = forest.transform(rows).withColumn("mean", vector_to_array("_chances"))
    for tree_id, tree in enumerate(trees):
        tree = tree.setFeaturesCol(VECTOR).setPredictionCol("").setRawPredictionCol("")
        scored_df = tree.setProbabilityCol("_own").transform(scored_df)
        scored_df = scored_df.withColumn(f"by_{tree_id}", vector_to_array("_own")).drop(
            "_own"
        )
    squared_diffs = " + ".join(
        f"pow(by_{tree_id}[class] - chance, 2)" for tree_id in range(len(trees))
    )
    exploded_df = scored_df.selectExpr("*", "posexplode(mean) AS (class, chance)")
    spread, loss = exploded_df.selectExpr(
        f"sum({squared_diffs})", "sum(pow(chance - int(class = label), 2))"
    ).first()
    return _over_loss(spread / len(trees), loss, n_trees)


def _over_loss(spread: float, loss: float, n_trees: int) -> float:
    variance = spread * n_trees / (n_trees - 1)
    return variance / max(loss - variance / n_trees, 1e-9)
