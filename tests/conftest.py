import os
import sys
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

#: Folder holding the landed tables at several scales (sf0.001, sf0.01...).
DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])


def data_dir(name: str) -> str:
    return str(DATA_ROOT / name)


@pytest.fixture(scope="session")
def settled_dir(tmp_path_factory):
    """Folders of the landed tables without match documents that are tied but differ.

    Which of them counts is left open, and reports on different columns may choose differently.
    """
    made = {}

    def settled(name: str) -> str:
        if name not in made:
            folder = tmp_path_factory.mktemp(f"settled-{name}")
            for table in (DATA_ROOT / name).glob("*.parquet"):
                if table.name != "match_docs.parquet":
                    (folder / table.name).symlink_to(table)
            duckdb.sql(f"""
                COPY (SELECT d.* FROM '{DATA_ROOT}/{name}/match_docs.parquet' d
                      QUALIFY dense_rank() OVER (PARTITION BY id, landed_at, totalGoalCount ORDER BY CAST(d AS VARCHAR)) = 1)
                TO '{folder}/match_docs.parquet' (FORMAT parquet)""")
            made[name] = str(folder)
        return made[name]

    return settled


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("touchline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "8")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
