import pytest

# Made-up texts for the tests of this folder.
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


@pytest.fixture(scope="session")
def made_up():
    """A function that gives n reproducible words."""
    import random

    rng = random.Random(5)
    return lambda n: " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n))
