"""Which words the language model tells apart by context."""

from __future__ import annotations

import numpy as np

from narrata.llm.recurrent_lm import END, Symbols


def test_hundreds_of_frequent_words_have_symbols_of_their_own():
    words = np.arange(1, 901)
    symbols = Symbols([(END, 5000), *((int(word), 1000) for word in words)], [(3, 10, 4)])
    # The same ending for all of them: only a symbol of its own can tell a word from the others.
    found = symbols.of(words, np.full(len(words), 3))
    assert len(set(found.tolist())) == len(words)
    rare = symbols.of(np.array([5000, 5001]), np.array([3, 3]))
    assert rare[0] == rare[1] and rare[0] not in found
