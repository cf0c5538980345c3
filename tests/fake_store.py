"""A fake key-value store that executors can access. Each executed pipeline is written to a file."""

import json
import time
import uuid
from collections import defaultdict
from pathlib import Path


class FakeStore:
    def __init__(self, folder):
        self._folder = Path(folder)
        self._queued = []

    def connect(self):
        return self

    def close(self):
        pass

    def pipeline(self):
        return FakeStore(self._folder)

    def set(self, key, value):
        self._queued.append(("set", key, value))

    def delete(self, key):
        self._queued.append(("set", key, {}))

    def zadd(self, key, members):
        self._queued.append(("zadd", key, members))

    def zrem(self, key, member):
        self._queued.append(("zrem", key, str(member)))

    def publish(self, channel, payload):
        self._queued.append(("publish", channel, payload))

    def post(self, payload):
        pipeline = self.pipeline()
        pipeline.publish("webhook", payload)
        pipeline.execute()

    def execute(self):
        self._folder.mkdir(exist_ok=True)
        (self._folder / f"{time.time_ns()}-{uuid.uuid4()}").write_text(
            json.dumps(self._queued)
        )

    def pipelines(self):
        """Return the commands of each executed pipeline, oldest first."""
        return [json.loads(file.read_text()) for file in sorted(self._folder.glob("*"))]

    def content(self):
        """Replay all commands and return each key's string, sorted set or published messages."""
        state = defaultdict(dict)
        for op, key, argument in (
            command for commands in self.pipelines() for command in commands
        ):
            if op == "set":
                state[key] = argument
            elif op == "zadd":
                state[key].update(argument)
            elif op == "zrem":
                state[key].pop(argument, None)
            else:
                state[key] = [*state[key], argument]
        return {key: value for key, value in state.items() if value != {}}
