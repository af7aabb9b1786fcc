"""Constants of the feeling tracker and session helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Cadence of the tracker: a tick every 10 s, each tick's window spans the
# previous 60 s, and a stored weight stays readable for 300 s after its write.
TICK_SECONDS = 10
WINDOW_SECONDS = 60
TTL_SECONDS = 300

# A subscriber keeps at most this many undelivered snapshots, oldest dropped.
BACKLOG_LIMIT = 50

# Largest resolved lexicon (in terms) that is broadcast to every task.  A
# lexicon is a hand-curated word list, so it normally sits far below this;
# beyond it the match falls back to a shuffled join.
LEXICON_BROADCAST_LIMIT = 2_000_000

MICROS = 1_000_000


def checkpoint_root(spark: SparkSession, explicit: str | None = None) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``explicit`` when given, else the session's ``spark.checkpoint.dir``,
    else the context's checkpoint folder.  On a cluster one of these must be
    set to a folder every executor can reach; there is deliberately no
    fallback to a machine-local folder there.  Only a single-process
    ``local`` session, where every task runs on this machine, gets a fresh
    private folder (made once per session) when nothing is configured.
    """
    if explicit:
        return explicit.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "no checkpoint folder: pass one explicitly or set spark.checkpoint.dir "
                "to a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="moodtide-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, explicit: str | None = None) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark, explicit)}/moodtide/{job}/{uuid.uuid4().hex}"
