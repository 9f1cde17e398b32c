from itertools import pairwise, product

import numpy as np
import pytest

from retailmart.llm.crf import LinearChainCRF, SequenceBatch

LENGTHS = np.array([3, 0, 5, 1, 5, 2])
RANDOM = np.random.default_rng(0)
SCORES = RANDOM.normal(size=(LENGTHS.sum(), 3))
MODEL = LinearChainCRF(np.zeros((3, 1)), RANDOM.normal(size=(3, 3)))


def enumerate_labellings():
    """Yield all possible label paths and their scores for each non-empty sequence."""
    for scores in np.split(SCORES, np.cumsum(LENGTHS)):
        if len(scores):
            paths = list(product(range(3), repeat=len(scores)))
            transition_scores = [
                sum(MODEL.transitions[pair] for pair in pairwise(path))
                for path in paths
            ]
            yield np.array(paths), scores[np.arange(len(scores)), paths].sum(
                axis=1
            ) + transition_scores


def test_marginals_match_brute_force():
    expected = [
        np.average(np.eye(3)[paths], axis=0, weights=np.exp(path_scores))
        for paths, path_scores in enumerate_labellings()
    ]

    assert MODEL.marginals(SCORES, SequenceBatch(LENGTHS)) == pytest.approx(
        np.concatenate(expected)
    )


def test_viterbi_finds_highest_scoring_path():
    expected = np.concatenate(
        [paths[path_scores.argmax()] for paths, path_scores in enumerate_labellings()]
    )

    assert MODEL.viterbi(SCORES, SequenceBatch(LENGTHS)).tolist() == expected.tolist()


def test_marginals_are_numerically_stable_for_long_sequence_with_extreme_scores():
    scores = RANDOM.choice([-5000.0, 5000.0], size=(3000, 3))

    assert MODEL.marginals(scores, SequenceBatch(np.array([3000]))).sum(
        axis=1
    ) == pytest.approx(1)


def test_fit_learns_transitions_when_features_are_uninformative():
    features = np.array([0, 1]), np.array([0, 1])
    item_types = np.tile([0, 2, 2, 2, 1, 2, 2, 2], 9)
    labels = np.tile([0, 1, 0, 1, 1, 0, 1, 0], 9)
    lengths = np.full(18, 4)

    model = LinearChainCRF.fit(
        features, item_types, labels, lengths, (2, 2), 30, rate=0.5, penalty=0.1
    )

    predicted = model.viterbi(
        model.scores([features], 3)[item_types], SequenceBatch(lengths)
    )
    assert predicted.tolist() == labels.tolist()
