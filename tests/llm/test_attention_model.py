"""The text model learns from everything it reads."""

import numpy as np

from visitlens.llm.attention_model import AttentionModel, Descent


def test_every_window_changes_the_weights():
    # Twelve texts of one window each; the symbols are made up for the test.
    texts = np.random.default_rng(4).integers(0, 20, (12, 10))
    first = np.arange(0, 121, 10)

    def learnt(texts):
        model = AttentionModel(np.ones(21))
        model.study(np.append(texts.ravel(), 20), first, Descent(model.weights))
        return model.weights["place"]

    whole = learnt(texts)
    for i in range(12):
        other = texts.copy()
        other[i] = (other[i] + 1) % 20
        assert not np.array_equal(learnt(other), whole)
