"""Predict whether a record is faulty, and its fault type, from auditor labels.

Labeled records go to `test` where `held_out` is true and to `train` otherwise. Unlabeled records
are `unreviewed`. A decision tree is fitted on the training split only and scores every record.
"""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.models.evidence import FEATURES, with_features
from ledger_audit.operators.labels import get_ground_truth
from ledger_audit.schema import KEY, LABEL
from ledger_audit.sources.scratch import materialize

TREE_DEPTH = 8


def predict_fault_probabilities(
    ledger: DataFrame, labels: DataFrame, held_out: Column
) -> DataFrame:
    """Return each record's `data_split` and `fault_probability` (0 without training data)."""
    records = _assign_data_split(ledger, labels, held_out)
    examples = _build_training_examples(records, "faulty")
    if examples.isEmpty():
        return records.selectExpr(KEY, "data_split", "0D AS fault_probability")
    predictions = _judge(records, examples, F.col("faulty"), classes=2)
    probability = vector_to_array(F.col("probability"))[1]
    return predictions.select(KEY, "data_split", probability.alias("fault_probability"))


def predict_fault_types(
    ledger: DataFrame, labels: DataFrame, held_out: Column
) -> DataFrame:
    """Return each record's `data_split` and `predicted_type` (null if no fault is predicted)."""
    records = _assign_data_split(ledger, labels, held_out)
    examples = _build_training_examples(records, LABEL)
    # Labels are free text. Only the most frequent label of each feature combination is worth
    # predicting, which bounds the number of classes by the number of combinations. All other
    # labels are grouped into a final class that is never predicted.
    modes = examples.groupBy(*FEATURES).agg(
        F.expr(f"min(struct(-weight, {LABEL})) AS leader")
    )
    top_labels = modes.select(f"leader.{LABEL}").dropna().distinct().collect()
    if not top_labels:
        return records.selectExpr(KEY, "data_split", "string(NULL) AS predicted_type")

    class_names = F.lit(sorted(name for (name,) in top_labels))
    other_index = len(top_labels) + 1
    position = F.array_position(class_names, F.col(LABEL))
    class_index = (
        F.when(F.isnull(LABEL), 0).when(position > 0, position).otherwise(other_index)
    )
    predictions = _judge(records, examples, class_index, classes=other_index + 1)
    probs = F.slice(vector_to_array(F.col("probability")), 1, other_index)
    predicted_type = F.get(
        class_names, (F.array_position(probs, F.array_max(probs)) - 2).cast("int")
    )
    return predictions.select(KEY, "data_split", predicted_type.alias("predicted_type"))


def _assign_data_split(
    ledger: DataFrame, labels: DataFrame, held_out: Column
) -> DataFrame:
    split = F.when(F.isnull("faulty"), "unreviewed").when(F.col("held_out"), "test")
    features = with_features(ledger).select(KEY, held_out.alias("held_out"), *FEATURES)
    labeled = features.join(get_ground_truth(labels), KEY, "left")
    return labeled.withColumn("data_split", split.otherwise("train"))


def _build_training_examples(records: DataFrame, target: str) -> DataFrame:
    train = records.filter("data_split = 'train'")
    weighted = train.groupBy(*FEATURES, target).agg(
        F.expr("double(count(*)) AS weight")
    )
    return materialize(weighted, "examples")


def _judge(
    records: DataFrame, examples: DataFrame, target: Column, classes: int
) -> DataFrame:
    """Fit a tree on the weighted examples and add `prediction` and `probability` to `records`."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    label = target.cast("double").alias("label", metadata=label_metadata)
    tree = DecisionTreeClassifier(
        weightCol="weight", maxDepth=TREE_DEPTH, impurity="entropy", seed=0
    )
    model = tree.fit(assembler.transform(examples.select("*", label)))
    return model.transform(assembler.transform(records))
