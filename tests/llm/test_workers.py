"""Workers need no copy of the package."""

import os
import subprocess
import sys

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
import numpy as np
from pyspark.sql import SparkSession, functions as F
from eventmart.llm import byte_bpe, toxicity
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
rows = spark.createDataFrame([("some words",)], "text string")
assert rows.select(F.udf(lambda text: __import__("importlib.util").util.find_spec("eventmart") is None, "boolean")("text")).first()[0]
path = byte_bpe.rank_file("byte_bpe_multi_50k.tiktoken")
judged = toxicity.judge_toxicity(spark, F.col("text"), toxicity.ToxicityModel(np.zeros(toxicity.SLOTS)))
row = rows.select(byte_bpe.decode(spark, byte_bpe.encode(spark, F.col("text"), path), path), judged["score"]).first()
assert bytes(row[0]) == b"some words", row
"""


def test_texts_are_encoded_and_judged_by_workers_without_the_package(scratch):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    own = {name: value for name, value in os.environ.items() if not name.startswith(("PYTHONPATH", "PYSPARK", "SPARK"))}
    paths = [path for path in os.environ.get("PYTHONPATH", "").split(os.pathsep) if path and os.path.abspath(path) != root]
    done = subprocess.run([sys.executable, "-c", SCRIPT, root], cwd=scratch, env={**own, "PYTHONPATH": os.pathsep.join(paths)}, capture_output=True, text=True, timeout=300, check=False)
    assert done.returncode == 0, done.stderr[-3000:]
