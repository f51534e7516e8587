"""Word likelihoods against a plain sum over every way to cut the word."""

import numpy as np
import pytest

from smogflow.llm import language


def test_word_score_sums_all_segmentations(tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    model, pieces, spelled = language._vocabulary(path)
    chances = np.random.default_rng(7).random((model.vocab_size(), 2))
    scorer = language.LanguageModel(["x", "y"], chances, path)

    def likelihood(text: str) -> np.ndarray:
        """Worked out from the end of the text on."""
        found = [np.ones(2)]
        for start in range(len(text) - 1, -1, -1):
            total = np.zeros(2)
            for end in range(start + 1, min(len(text), start + 16) + 1):
                if text[start:end] in pieces:
                    total += chances[pieces[text[start:end]]] * found[len(text) - end]
                elif end == start + 1:  # a letter without a piece is spelled by its bytes
                    total += np.prod([chances[spelled[b]] for b in text[start].encode()], axis=0) * found[len(text) - end]
            found.append(total)
        return found[-1]

    words = ["station", "a", "größe", "город", "溪港", "xกy", "interest", "donaudampfschifffahrtsgesellschaft", "internationalisation" * 6, "龘靐" * 30]
    for word, score in zip(words, scorer.word_scores(words)):
        assert np.exp(score) == pytest.approx(likelihood("▁" + word))


def test_very_long_words_do_not_underflow(tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    chances = np.full((language._vocabulary(path).model.vocab_size(), 1), 1e-6)
    one, many = (language.LanguageModel(["x"], chances, path).word_scores(["龘" * n])[0, 0] for n in (1_000, 20_000))
    assert np.isfinite(many) and many < 19 * one
