"""Test the SparkSession used by the CLI. It needs its own JVM, so it runs in a subprocess."""

import json
import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import gc, json, sys, time
from pathlib import Path
from ordermill.session import SESSION_DEFAULTS, checkpointed, open_session

def checkpoints():
    return len(list(Path(sys.argv[1]).glob("*/rdd-*")))

spark = open_session("test")
in_use = checkpointed(spark.range(5)).where("id > 1")
unused = checkpointed(spark.range(7))
before, deadline = checkpoints(), time.monotonic() + 60
del unused
while checkpoints() == before and time.monotonic() < deadline:
    gc.collect()
    spark._jvm.System.gc()
    time.sleep(0.5)
settings = {name: spark.conf.get(name) for name in SESSION_DEFAULTS}
changed = dict(settings.items() - SESSION_DEFAULTS.items())
print(json.dumps([before, checkpoints(), in_use.count(), changed]))
"""


def test_user_config_overrides_defaults_and_only_unused_checkpoints_are_removed(
    tmp_path,
):
    conf_args = f"--conf spark.checkpoint.dir={tmp_path} --conf spark.sql.session.timeZone=Asia/Tokyo"
    output = subprocess.check_output(
        [sys.executable, "-c", SCRIPT, str(tmp_path)],
        cwd=Path(__file__).parents[1],
        env=os.environ
        | {"PYSPARK_SUBMIT_ARGS": f"--master local[1] {conf_args} pyspark-shell"},
        timeout=240,
    )
    checkpoints_before, checkpoints_after, row_count, overrides = json.loads(
        output.splitlines()[-1]
    )
    assert (checkpoints_before, checkpoints_after, row_count) == (2, 1, 3)
    assert overrides == {"spark.sql.session.timeZone": "Asia/Tokyo"}
