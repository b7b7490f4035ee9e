"""Session defaults, checked in a separate process so that the shared test
session keeps its own settings."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

SCRIPT = """
import json, sys
from playerscope.session import build_session, checkpoint_root, written_once
spark = build_session("local[2]", checkpoint_dir=sys.argv[1])
df = spark.range(5).withColumnRenamed("id", "player_id")
copy = written_once(df)
joined = copy.join(df, "player_id")
print(json.dumps({
    "partitions": spark.conf.get("spark.sql.shuffle.partitions"),
    "state": spark.conf.get("spark.sql.streaming.stateStore.providerClass"),
    "root": checkpoint_root(spark),
    "rows": joined.count(),
}))
"""


def test_local_session_defaults_and_written_copies():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = subprocess.run([sys.executable, "-c", SCRIPT, scratch], cwd=root, capture_output=True, text=True,
                         timeout=300, env={**os.environ, "PYTHONPATH": root})
    assert out.returncode == 0, out.stderr[-2000:]
    got = json.loads(out.stdout.strip().splitlines()[-1])
    assert got["partitions"] == "8"
    assert got["state"].endswith("RocksDBStateStoreProvider")
    assert got["root"]
    assert got["rows"] == 5
