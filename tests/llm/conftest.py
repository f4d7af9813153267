import random

import pytest

SYLLABLES = ["an", "ber", "co", "dal", "en", "fi", "gor", "hu", "is", "ka", "lo", "mi", "nu", "or", "pel", "qua", "ri", "so", "tu", "ve"]


class Prose:
    """Invented words and sentences, the same for the same seed."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def word(self) -> str:
        return "".join(self.draw.choices(SYLLABLES, k=self.draw.randint(1, 4)))

    def text(self, words: int) -> str:
        return " ".join(self.word() + ("." if self.draw.random() < 0.1 else "") for _ in range(words))


@pytest.fixture
def prose():
    return Prose(7)


@pytest.fixture
def odd_texts(prose):
    """Texts that any corpus has some of, by id: missing, empty, blank, copies, one word, no spaces, accents, very long."""
    shared = prose.text(60)
    return dict(enumerate([None, "", " \n\t ", "word", shared, shared, shared + " " + prose.text(80), prose.text(50) + "\n" + shared, "ab" * 700,
                           "é" * 450, "Größe naïve ça 語   done. " * 30, prose.text(9000), "a\x1cb c", *[prose.text(n) for n in range(1, 60, 4)]]))
