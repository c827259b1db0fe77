"""Tests for toxicity scoring on held-out documents. The texts and toxic phrases are synthetic."""

import random

import numpy as np
import pytest

from ledgerloom.llm.factorization import FactorizationMachine, FitOptions
from ledgerloom.llm.toxicity import drop_toxic, score_documents, train_toxicity_model
from tests.llm.support import random_words, table
from tests.support.compare import tuples_of

LABEL_SCHEMA = "doc_id long, toxic int"
# Each adjective is toxic with one noun but not the other (XOR), so no linear model fits the labels.
PHRASES = {
    "rotten zorbs": 1,
    "filthy quils": 1,
    "rotten quils": 0,
    "filthy zorbs": 0,
    "": 0,
}


def make_labelled_rows(num_rows):
    rng = random.Random(0)
    vocabulary = random_words(0, 300)
    phrases = rng.choices(list(PHRASES), [1, 1, 1, 1, 8], k=num_rows)
    texts = [" ".join([*rng.sample(vocabulary, 15), phrase]) for phrase in phrases]
    return list(enumerate(texts)), list(enumerate(map(PHRASES.get, phrases)))


DOCUMENT_ROWS, LABEL_ROWS = make_labelled_rows(1500)


def count_misclassified(spark, model):
    scored_df = score_documents(
        table(spark, DOCUMENT_ROWS[1000:]), model, threshold=0.3
    )
    return len(set(tuples_of(scored_df, "doc_id", "predicted")) - set(LABEL_ROWS))


@pytest.fixture(scope="module")
def model(spark):
    edge_case_documents = [*DOCUMENT_ROWS[:9], (None, "no id"), (-1, None), (-2, "")]
    edge_case_labels = [
        *LABEL_ROWS[:9],
        (None, 1),
        (1, None),
        (2, 7),
        (-1, 0),
        (-2, 0),
        (9999, 1),
    ]
    documents_df = table(spark, DOCUMENT_ROWS + edge_case_documents)
    return train_toxicity_model(
        documents_df, table(spark, LABEL_ROWS[:1000] + edge_case_labels, LABEL_SCHEMA)
    )


def test_factorization_machine_learns_interactions_linear_model_cannot(spark, model):
    documents_df = table(spark, DOCUMENT_ROWS)
    labels_df = table(spark, LABEL_ROWS[:1000], LABEL_SCHEMA)
    linear_model = train_toxicity_model(
        documents_df, labels_df, options=FitOptions(rank=0)
    )
    assert count_misclassified(spark, model) == 0
    assert count_misclassified(spark, linear_model) > 30


def test_scores_full_text_and_handles_edge_cases(spark, model):
    long_text = " ".join(random_words(1, 100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} ROTTEN, zorbs!"),
        (None, "fine"),
        (2, ""),
    ]
    documents_df = table(spark, rows)
    scored_rows = tuples_of(score_documents(documents_df, model, threshold=0.3))
    assert [predicted for *_, predicted in scored_rows] == [0, 0, 0, 0, 0, 1]
    assert all(0 <= score <= 1 for _, score, _ in scored_rows)
    non_toxic_df = drop_toxic(documents_df, model, threshold=0.3)
    assert (non_toxic_df.dtypes, non_toxic_df.count()) == (documents_df.dtypes, 5)
    assert score_documents(table(spark, []), model, threshold=0.3).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 1)], 0), ([(1, 1), (2, 0)], 0.5)]
)
def test_returns_constant_score_with_too_few_labels(spark, labels, score):
    documents_df = table(spark, [(1, "one"), (2, "two")])
    model = train_toxicity_model(documents_df, table(spark, labels, LABEL_SCHEMA))
    scores = [
        row.score
        for row in score_documents(documents_df, model, threshold=0.3).collect()
    ]
    assert scores == pytest.approx([score] * 2, abs=0.01)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) for shape in (1, 4, (2, 4))]
    features = (np.array([0, 1, 3, 2, 1, 2]), np.array([0, 3, 3, 4, 6]))
    labels = np.array([1, 0, 0, 1])
    fm = FactorizationMachine(*parameters)

    def compute_log_loss():
        return -np.log(np.abs(1 - labels - fm.probabilities(*features))).mean()

    for parameter, gradient in zip(
        parameters, fm.gradients(*features, labels), strict=True
    ):
        for index in np.ndindex(parameter.shape):
            loss_before = compute_log_loss()
            parameter[index] += 1e-7
            assert (compute_log_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
