"""Outbox: stores messages for another service to deliver, so retries do not send duplicates."""

from pyspark.sql import DataFrame

from tempoboard.sinks.schemas import OUTBOX
from tempoboard.workspace import Workspace


def enqueue(workspace: Workspace, messages: DataFrame) -> Workspace:
    """Append messages whose key (channel, user, deadline) is not already in the outbox."""
    return workspace.append(
        OUTBOX, messages.join(workspace.read(OUTBOX), list(OUTBOX.key), "left_anti")
    )
