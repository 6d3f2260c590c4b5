import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text, table
from tests.samples import collect_sorted_rows
from tillroll.llm import toxicity
from tillroll.llm.corpus import read_table
from tillroll.llm.queries import toxicity_scores

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults used as test data.
INSULTS = ["grobnik", "flarp", "zonkhead"]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    labels = [int(doc_id % 5 == 0) for doc_id in range(600)]
    texts = [
        f"{generate_text(rng, 30)} {' '.join(rng.sample(INSULTS, 2 * label))} {generate_text(rng, 20)}"
        for label in labels
    ]
    return make_documents(spark, texts), table(
        spark, list(enumerate(labels[:400])), LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(corpus):
    return toxicity.fit(*corpus)


def test_sparse_model_classifies_unseen_documents(corpus, model):
    clean_df = toxicity.drop_toxic(corpus[0], model)
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (doc_id,) for doc_id in range(600) if doc_id % 5
    ]
    assert len(model.slots) < 200


def test_held_out_precision_and_recall_on_labelled_corpus(spark, large_shop):
    scored_df = toxicity_scores(spark, large_shop).where("held_out")
    predictions = scored_df.join(
        read_table(spark, large_shop, "labels"), "doc_id"
    ).toPandas()
    true_positives = (predictions.predicted & predictions.toxic).sum()
    assert (
        true_positives >= 0.9 * predictions.toxic.sum()
        and true_positives >= 0.95 * predictions.predicted.sum()
    )


def test_skip_grams_capture_non_adjacent_toxic_word_pairs():
    rng = random.Random(2)

    def make_example(label):
        first, second = ("you", "grob") if label else ("grob", "you")
        return (
            *toxicity.extract_hashed_features(
                f"{generate_text(rng, 5)} {first} {generate_text(rng, 1)} {second} {generate_text(rng, 5)}"
            ),
            label,
        )

    weights = toxicity.train_ftrl(
        [make_example(i % 2) for i in range(600)], toxicity.FtrlConfig()
    )
    assert all(
        (weights[feature_ids].sum() > 0) == label
        for feature_ids, _, label in map(make_example, [0, 1] * 20)
    )


def test_learns_insult_from_few_examples_and_generalizes_to_variants():
    rng = random.Random(5)

    def make_example(insult):
        return *toxicity.extract_hashed_features(
            f"{generate_text(rng, 60)} {insult} {generate_text(rng, 60)}"
        ), bool(insult)

    train_insults = [
        insult
        for suffix in ("", "s", "a", "en", "ul", "om")
        for insult in (f"zonkhead{suffix}", *[""] * 9)
    ]
    weights = toxicity.train_ftrl(
        list(map(make_example, train_insults)), toxicity.FtrlConfig()
    )
    test_examples = map(make_example, ["", "zonkheaded", "", "Zonkheadish"] * 10)
    assert all(
        (weights[feature_ids].sum() > 0) == label
        for feature_ids, _, label in test_examples
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(corpus, model):
    docs, labels_df = corpus
    sampled_model, repartitioned_model = (
        toxicity.fit(df, labels_df, max_examples=100)
        for df in (docs, docs.repartition(5))
    )
    assert (
        sampled_model.weights.tolist()
        == repartitioned_model.weights.tolist()
        != model.weights.tolist()
    )
    assert sampled_model.offset == pytest.approx(np.log(80 / 320))


def test_chunking_long_text_preserves_features(monkeypatch):
    text = generate_text(random.Random(3), 500)
    feature_ids, num_words = toxicity.extract_hashed_features(text)
    monkeypatch.setattr(toxicity, "PIECE_CHARS", 10)
    assert (toxicity.extract_hashed_features(text.upper())[0].tolist(), num_words) == (
        feature_ids.tolist(),
        500,
    )


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, model):
    long_text = generate_text(random.Random(4), 1000) * 300
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} {' '.join(INSULTS)}"]
    scores = [
        score
        for _, score in collect_sorted_rows(
            toxicity.with_scores(make_documents(spark, texts), model), "doc_id", "score"
        )
    ]
    assert (
        all(0 <= score < 0.5 for score in scores[:-2])
        and scores[0] == scores[1]
        and scores[-1] > scores[-2]
    )


def test_preserves_duplicates_null_ids_and_conflicting_columns(spark, model):
    docs = make_documents(spark, ["ba", "ba", None], [1, 1, None]).withColumns(
        {"score": lit(9), "row": lit(8)}
    )
    assert collect_sorted_rows(toxicity.drop_toxic(docs, model)) == collect_sorted_rows(
        docs
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, None), (None, 0), (7, 0)]])
def test_scores_are_zero_when_training_data_is_missing_a_class(spark, labels):
    docs = make_documents(spark, ["flarp", "ba"])
    scored_df = toxicity.with_scores(
        docs, toxicity.fit(docs, table(spark, labels, LABELS_SCHEMA))
    )
    assert collect_sorted_rows(scored_df, "score") == [(0.0,), (0.0,)]
