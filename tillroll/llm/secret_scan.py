"""Secret detection and redaction: high-recall regexes find candidates, and a random forest drops false positives.

The forest is trained with MLlib and compiled into a single SQL expression. Scanning and redaction therefore run
row by row in the JVM, and the document text is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillroll.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    DICTIONARY,
    extract_features,
)
from tillroll.operators.frames import filter_not_null
from tillroll.sources.scratch import materialize, new_scratch_path

THRESHOLD = 0.5
PLACEHOLDER = "<SECRET>"


@dataclass(frozen=True)
class SecretForest:
    """A compiled forest. ``score_sql`` averages the tree probabilities for a feature array named ``measured``."""

    score_sql: str
    dictionary: Sequence[str]


def fit(
    findings: DataFrame,
    num_trees: int = 30,
    max_depth: int = 9,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
) -> SecretForest:
    """Train on reviewed findings with ``value``, ``before``, ``after`` and ``path`` columns and an ``is_secret`` label.

    The output of ``scan`` has these columns, so it can be corrected manually and used as training data. All labelled
    findings are used. If there are none, no false positives are known and every candidate scores 1.
    """
    spark = findings.sparkSession
    labelled = filter_not_null(findings, "is_secret").select(
        struct("value", "before", "after", "path").alias("finding"),
        col("is_secret").cast("double").alias("label"),
    )
    labelled = materialize(labelled, "findings")
    if labelled.isEmpty():
        return SecretForest("1D", dictionary)
    features = array_to_vector(
        array(*extract_features(col("finding"), dictionary).values())
    )
    examples = materialize(
        labelled.select(features.alias("features"), "label"), "measured-findings"
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=seed
    )
    model_path = new_scratch_path(spark, "forest")
    classifier.fit(examples).save(model_path)
    # Safe to collect: at most num_trees * 2 ** (max_depth + 1) rows.
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{model_path}/data").collect()
    }
    return SecretForest(
        f"({' + '.join(_tree_to_sql(nodes, tree_id, 0) for tree_id in range(num_trees))}) / {num_trees}",
        dictionary,
    )


def scan(
    documents: DataFrame,
    forest: SecretForest,
    path_column: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return one row per candidate in the full ``text`` of each document, with its ``score`` and ``is_secret`` flag.

    Each row also has the ``doc_id``, the character offsets ``start`` (zero-based) and ``end`` (exclusive), the
    ``value``, its ``before`` and ``after`` context, and the ``path``. Null and empty texts have no candidates, a null
    path is treated as empty, and duplicate input rows are each reported.
    """
    # The text hash distinguishes rows that share an id. Each match counts once towards the offsets, even for duplicates.
    texts = documents.select("doc_id", *_text_and_path(path_column)).withColumn(
        "version", xxhash64("text")
    )
    # Exploding a bare column would make Spark infer a filter on it and inline the whole search into that filter.
    candidates = _with_candidates(texts, forest).select(
        "doc_id",
        "version",
        "path",
        posexplode(concat("candidates")).alias("place", "found"),
    )
    deduplicated = candidates.groupBy(*candidates.columns).agg(
        count("*").alias("copies")
    )
    running_window = Window.partitionBy("doc_id", "version", "path").orderBy("place")
    return (
        deduplicated.withColumn(
            "end",
            F.sum(col("found.skipped") + length("found.value")).over(running_window),
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(
            "doc_id",
            (col("end") - length("found.value")).alias("start"),
            "end",
            "found.value",
            "found.before",
            "found.after",
            "path",
            "found.score",
            (col("found.score") >= threshold).alias("is_secret"),
        )
    )


def redact(
    documents: DataFrame,
    forest: SecretForest,
    path_column: str | None = None,
    threshold: float = THRESHOLD,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret that ``scan`` detects in ``text``, preserving all rows, other columns and nulls."""
    packed = documents.select(struct("*").alias("row"), *_text_and_path(path_column))

    def redact_segment(gap: Column, candidate: Column) -> Column:
        return concat_ws(
            "",
            gap,
            when(candidate["score"] >= threshold, placeholder).otherwise(
                candidate["value"]
            ),
        )

    redacted = array_join(zip_with("gaps", "candidates", redact_segment), "")
    text = when(size("candidates") > 0, redacted).otherwise(col("text"))
    return (
        _with_candidates(packed, forest)
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _text_and_path(path_column: str | None) -> list[Column]:
    path = col(path_column) if path_column else lit(None)
    return [
        col("text").cast("string"),
        coalesce(path.cast("string"), lit("")).alias("path"),
    ]


def _with_candidates(df: DataFrame, forest: SecretForest) -> DataFrame:
    """Add the scored ``candidates`` in ``text`` (null if there are none) and ``gaps``, the text around them."""

    def build_finding(value: Column, index: Column) -> Column:
        # Include the previous match: a long identifier is a candidate itself, and the best signal for the next value.
        before = concat_ws("", get("values", index - 1), get("gaps", index))
        return struct(
            value.alias("value"),
            right(before, lit(CONTEXT_CHARS)).alias("before"),
            left(get("gaps", index + 1), lit(CONTEXT_CHARS)).alias("after"),
            col("path"),
            length(get("gaps", index)).alias("skipped"),
        )

    # Run the regex a second time only on the few texts that contain a candidate.
    values = when(
        size("gaps") > 1, regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)
    )
    features = transform(
        "findings",
        lambda finding: array(*extract_features(finding, forest.dictionary).values()),
    )
    scores = expr(f"transform(measures, measured -> {forest.score_sql})")
    return (
        df.withColumn("gaps", split("text", CANDIDATE_PATTERN))
        .withColumn("values", values)
        .withColumn("findings", transform("values", build_finding))
        .withColumn("measures", features)
        .withColumn(
            "candidates",
            zip_with(
                "findings",
                scores,
                lambda finding, score: finding.withField("score", score),
            ),
        )
    )


def _tree_to_sql(nodes: dict[tuple[int, int], Row], tree_id: int, node_id: int) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1):.6f}D"
    condition = f"measured[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
    return f"if({condition}, {_tree_to_sql(nodes, tree_id, node.leftChild)}, {_tree_to_sql(nodes, tree_id, node.rightChild)})"
