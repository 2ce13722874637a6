import datetime
import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

DATA = os.environ["TEST_DATA_DIR"]


def _naive(v):
    """DuckDB returns UTC timestamps with a zone; Spark returns them naive."""
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def data_dir(sf: str) -> str:
    return os.path.join(DATA, sf)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.chorus.maxFilesPerTrigger", "1")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Checkpoints go to spark.checkpoint.dir when set, else to a folder of this run.
        root = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(root or tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck():
    def run(sf_dir: str, sql: str, tables=("comment_log", "sentiment_out", "lang_samples", "lang_names")):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in tables:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
        return [tuple(_naive(v) for v in r) for r in con.execute(sql).fetchall()]

    return run


def rows(df, cols=None):
    """Sorted list of tuples for order-free comparison."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
