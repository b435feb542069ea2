import numpy as np
import pytest

from tablewright.llm.calibration import Isotonic, LabelHistogram, Sigmoid
from tablewright.llm.quality import (
    FourierFeatures,
    KernelRidgeParams,
    compute_document_statistics,
    fit_quality_model,
)
from tablewright.llm.text_statistics import compute_text_statistics
from tests.llm.documents import edge_case_texts, generate_text
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, label int"


def sample_text(seed: int) -> str:
    """Return synthetic prose for even seeds and a low-quality variant of it for odd seeds."""
    text = generate_text(seed, 40 + seed % 200)
    repetitive_text = " ".join(word for word in text.split()[:12] for _ in range(9))
    return (
        (text.upper().replace(" ", "!! "), text.replace(" ", " | "), repetitive_text)[
            seed % 3
        ]
        if seed % 2
        else text
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 4))
    features = FourierFeatures.draw(
        np.zeros(4), np.ones(4), KernelRidgeParams(features=20_000)
    )(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / (2 * 4)), abs=0.03
    )


def test_model_solves_ridge_normal_equations_and_generalizes_to_unlabelled_rows(
    documents, frame
):
    stats_df = compute_document_statistics(documents(map(sample_text, range(400))))
    labels = np.arange(1, 401) % 2
    model = fit_quality_model(
        stats_df,
        frame(LABELS_SCHEMA, enumerate(labels[:300].tolist())),
        KernelRidgeParams(features=64),
    )

    features = model.features(
        np.array([statistics for _, statistics in collect_sorted_rows(stats_df)[:300]])
    )
    residual = (
        features.T @ (features @ model.weights - labels[:300])
        + KernelRidgeParams.penalty * model.weights
    )
    assert residual == pytest.approx(0, abs=1e-8)
    scores = np.array(
        [score for _, score in collect_sorted_rows(model.score(stats_df))]
    )
    assert (
        ((scores >= 0.5) == labels)[300:].all()
        and 0 <= scores.min()
        and scores.max() <= 1
    )


def test_isotonic_calibration_matches_min_max_formula():
    rng = np.random.default_rng(2)
    row_counts = rng.integers(1, 9, 25)
    positives = rng.binomial(row_counts, np.linspace(0.1, 0.9, 25))

    def positive_rate(first: int, last: int) -> float:
        return positives[first : last + 1].sum() / row_counts[first : last + 1].sum()

    expected = [
        max(
            min(positive_rate(first, last) for last in range(i, 25))
            for first in range(i + 1)
        )
        for i in range(25)
    ]
    assert Isotonic.fit(LabelHistogram(np.arange(25.0), row_counts, positives))(
        np.arange(25.0)
    ) == pytest.approx(expected)


def test_sigmoid_calibration_recovers_logistic_parameters():
    scores = np.linspace(-3, 3, 13)
    row_counts = np.full(13, 1e6)
    calibrator = Sigmoid.fit(
        LabelHistogram(scores, row_counts, row_counts / (1 + np.exp(1 - 2 * scores)))
    )
    assert (calibrator.slope, calibrator.intercept) == pytest.approx((2, -1), abs=1e-3)


def test_statistics_cover_full_text():
    assert set(compute_text_statistics(b"").values()) == {0}
    assert (
        compute_text_statistics((generate_text(0, 50_000) + "7").encode())["digits"] > 0
    )


@pytest.mark.parametrize(
    ("labels", "only_score"),
    [
        ([], 0.5),
        ([(7, 1), (4, 1)], 1.0),
        ([(1, 0), (2, 0), (7, 0), (7, 1), (None, 1), (4, None)], None),
    ],
)
def test_edge_case_rows_and_labels(awkward, frame, labels, only_score):
    stats_df = compute_document_statistics(awkward)
    rows = collect_sorted_rows(
        fit_quality_model(
            stats_df, frame(LABELS_SCHEMA, labels), KernelRidgeParams(features=32)
        ).score(stats_df)
    )
    assert len(rows) == len(edge_case_texts()) and dict(rows)[1] == dict(rows)[2]
    assert all(0 <= score <= 1 and only_score in (None, score) for _, score in rows)


def test_empty_input(no_documents, frame):
    stats_df = compute_document_statistics(no_documents)
    assert (
        collect_sorted_rows(
            fit_quality_model(
                stats_df, frame(LABELS_SCHEMA, [(1, 1)]), KernelRidgeParams(features=32)
            ).score(stats_df)
        )
        == []
    )
