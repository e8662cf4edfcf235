"""Intermediate tables take no more disk than they need."""

import tempfile
import time
from pathlib import Path

from chatsieve.llm.tables import FREE_SHUFFLES, stored


def shuffle_files(spark) -> set[Path]:
    return set(Path(spark.conf.get("spark.local.dir", tempfile.gettempdir())).glob("blockmgr-*/*/shuffle_*.data"))


def test_shuffle_files_of_a_stored_table_go_at_once(spark, tmp_path):
    dealt = spark.range(1000).repartition(3, "id")
    setting, before = spark.conf.get(FREE_SHUFFLES, None), shuffle_files(spark)
    dealt.write.parquet(str(tmp_path / "plain"))
    plain = shuffle_files(spark)
    assert plain - before

    table = stored(dealt, "dealt")
    until = time.time() + 20
    while shuffle_files(spark) - plain and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - plain
    assert table.count() == 1000
    assert spark.conf.get(FREE_SHUFFLES, None) == setting
