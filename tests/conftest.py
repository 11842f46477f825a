import os
import tempfile

import pytest
from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

TABLES = ["actor_films", "game_details", "web_events", "devices", "match_records", "match_details",
          "medals_matches_players", "medals", "maps"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dimfold-test-")
    builder = (SparkSession.builder.master("local[8]").appName("dimfold-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "8g"))
    # Defaults of the installation come first; they are known once the JVM runs.
    SparkContext._ensure_initialized(conf=SparkConf().set("spark.driver.memory", "8g"))
    if not SparkConf().get("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
