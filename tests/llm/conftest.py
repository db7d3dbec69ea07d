import os

import pytest

from haulage.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", shuffle_partitions=4, app="haulage-corpus-tests")


@pytest.fixture(scope="session")
def vocabulary():
    """The path of a public vocabulary file by name."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture()
def docs(spark):
    def make(texts):
        rows = [(n, text, "mine") for n, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, kept string")
    return make
