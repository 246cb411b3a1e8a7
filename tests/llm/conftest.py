import os
import random

import pytest

# Columns beside doc_id and text, under names the operators use themselves.
EXTRA = "lang string, print long, words int, lost string, first long, row string, size double"
SCHEMA = f"doc_id long, text string, {EXTRA}"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Invented documents: random words, copies, shared passages, odd rows."""
    pick = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "and", "Zoë", "naïve", "日本", "a,b", "x$y"]

    def prose(words: int) -> str:
        return "".join(pick.choice(vocabulary) + pick.choice("      \n") for _ in range(words)).strip()

    texts = [prose(pick.randint(1, 160)) for _ in range(40)]
    passage = prose(70)
    texts += [f"{prose(20)} {passage}\n{prose(30)}" for _ in range(8)]
    texts += [texts[3]] * 6 + [texts[5].replace("w1", "w2", 1), passage, passage + " end"]
    texts += [None, "", "   \n\t ", prose(30_000), "word " * 300, "tab\tand  two   spaces\r\n\r\nend "]
    rows = [(100 - i, text) for i, text in enumerate(texts)]
    return [*rows, (None, passage), (None, None), rows[2]]


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


def frame(spark, rows):
    extra = ("en", 1, 2, "x", None, "y", 0.5)
    return spark.createDataFrame([(*row, *extra) for row in rows], SCHEMA)


@pytest.fixture(scope="session")
def docs(spark, texts):
    return frame(spark, texts).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return frame(spark, [])


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
