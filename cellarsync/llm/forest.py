"""Train a random forest with Spark and compile it to a single SQL expression."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, avg

from cellarsync.session import new_workspace


def fit_forest(
    examples: DataFrame, features: Sequence[str], n_trees: int, depth: int
) -> str:
    """Fit a forest on `examples` and return SQL over the `features` columns for P(`label` = 1).

    Labels are 0 or 1. If only one class is present, the probability is that label; if there are no
    examples, it is 0.5.
    """
    positive_rate = examples.agg(avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        return f"{0.5 if positive_rate is None else positive_rate}D"
    spark = examples.sparkSession
    vectors = examples.select(
        "label", array_to_vector(array(*features)).alias("features")
    )
    model = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=0).fit(
        vectors
    )
    path = new_workspace(spark, "forest")
    model.save(path)
    trees = defaultdict(dict)
    for row in spark.read.parquet(f"{path}/data").collect():
        trees[row.treeID][row.nodeData.id] = row.nodeData
    tree_exprs = (
        _tree_to_sql(trees[tree_id], 0, features) for tree_id in sorted(trees)
    )
    return f"({' + '.join(tree_exprs)}) / {n_trees}"


def _tree_to_sql(nodes: dict[int, Row], node_id: int, features: Sequence[str]) -> str:
    node = nodes[node_id]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / max(1, sum(node.impurityStats))!r}D"
    condition = f"{features[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D"
    left, right = (
        _tree_to_sql(nodes, child, features)
        for child in (node.leftChild, node.rightChild)
    )
    return f"if({condition}, {left}, {right})"
