"""Publishing with version retention, so that long-running jobs do not fill the disk."""

from collections import deque

from pyspark.sql import SparkSession

from tempoboard.storage import files
from tempoboard.storage.tables import write_of
from tempoboard.workspace import Workspace

# Spark config key for how many of a run's latest versions remain readable.
RETAINED_VERSIONS_KEY = "spark.tempoboard.keptVersions"


class IncrementalPublisher:
    """Publishes successive versions and deletes its own folders once no retained version uses them.

    Data written by an earlier run or another job is never deleted.
    """

    def __init__(self, spark: SparkSession):
        self._own: set[str] = set()
        self._recent = deque(
            maxlen=max(1, int(spark.conf.get(RETAINED_VERSIONS_KEY, "2")))
        )

    def publish(self, draft: Workspace) -> Workspace:
        """Call ``Workspace.publish``, then clean up superseded folders."""
        draft = draft.flush()
        published = draft.publish()
        self._recent.append(published.used_folders())
        written_folders = self._own | draft.written
        self._own = written_folders & set().union(*self._recent)
        retained_writes = set(map(write_of, self._own))
        superseded = {
            folder if write_of(folder) in retained_writes else write_of(folder)
            for folder in written_folders - self._own
        }
        for folder in superseded:
            files.remove_temp_path(published.spark, f"{published.folder}/{folder}")
        return published
