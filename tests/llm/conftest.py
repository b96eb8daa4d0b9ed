import random

import pytest

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


@pytest.fixture(scope="session")
def prose():
    """Sentences of invented words, different for each seed."""

    def write(seed: int, words: int) -> str:
        chance = random.Random(seed)
        out = []
        while words > 0:
            n = min(words, chance.randrange(6, 12))
            sentence = " ".join("".join(chance.choices(SYLLABLES, k=chance.randrange(1, 5))) for _ in range(n))
            out.append(sentence.capitalize() + ".")
            words -= n
        return " ".join(out)

    return write


@pytest.fixture(scope="session")
def docs(spark):
    def make(rows):
        return spark.createDataFrame(rows, "doc_id bigint, text string")

    return make
