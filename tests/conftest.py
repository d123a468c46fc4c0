import os
from collections.abc import Iterator
from dataclasses import replace

import pytest
from pyspark.sql import SparkSession

from postlens.models.linear import LinearModel
from postlens.plans.enrich import Enrichment
from postlens.plans.preprocess import Preprocessor
from postlens.session import build_session
from postlens.sources.retail_lists import build_retail_word_lists
from postlens.sources.tables import SCHEMAS, table_path
from postlens.sources.wordlists import TABLES, WordLists

pytest.register_assert_rewrite("tests.support")

STOP_WORDS = "и в на не нет ни никогда ну да это так себе очень где как же".split()
LEMMAS = {
    "цены": "цена",
    "скидки": "скидка",
    "опоздал": "опоздать",
    "озоне": "озон",
    "рекомендую": "рекомендовать",
    "рекомендации": "рекомендация",
    "тормозит": "тормозить",
    "привезли": "привезти",
}
WEIGHTS = [
    ("супер", 0.0, 0.0, 1.5),
    ("топ", 0.0, 0.0, 0.5),
    ("цена", 0.0, 0.5, 0.0),
    ("ужас", 1.5, 0.0, 0.0),
    ("NEG_рекомендовать", 1.0, 0.0, 0.0),
    ("NEG_круто", 0.75, 0.0, 0.0),
]


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to verify that results are independent of the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def table_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return table_folder("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return table_folder("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return table_folder("sf0.1")


@pytest.fixture(scope="session")
def settings_folder(spark, tmp_path_factory) -> str:
    """Write the built-in word lists, test stop words and lemmas, and a small model to a Parquet table directory."""
    settings_dir = str(tmp_path_factory.mktemp("settings"))
    default_lists = build_retail_word_lists(spark)
    stop_words_df = spark.createDataFrame(
        [("stop_word", word) for word in STOP_WORDS], SCHEMAS["lexicon"]
    )
    lists = replace(
        default_lists,
        lexicon=default_lists.lexicon.filter("kind != 'stop_word'").union(
            stop_words_df
        ),
        lemmas=spark.createDataFrame(list(LEMMAS.items()), SCHEMAS["lemmas"]),
    )
    table_dfs = {name: getattr(lists, name) for name in TABLES}
    table_dfs["token_weights"] = spark.createDataFrame(
        WEIGHTS, SCHEMAS["token_weights"]
    )
    for name, df in table_dfs.items():
        df.repartition(1).write.parquet(table_path(settings_dir, name))
    return settings_dir


@pytest.fixture(scope="session")
def lists(spark, settings_folder) -> WordLists:
    return WordLists.read(spark, settings_folder)


@pytest.fixture(scope="session")
def model(spark, settings_folder) -> LinearModel:
    return LinearModel.read(spark, table_path(settings_folder, "token_weights"))


@pytest.fixture(scope="session")
def preprocessor(lists) -> Preprocessor:
    return Preprocessor(lists)


@pytest.fixture(scope="session")
def enrichment(preprocessor, model) -> Enrichment:
    return Enrichment(preprocessor, model)
