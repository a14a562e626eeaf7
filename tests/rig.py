"""Run a streaming job batch by batch in tests. Each ``run`` restarts from the checkpoint."""

from seatpost.sources.inbox import Inbox
from seatpost.sources.store import Store
from tests.support import make_df, collect_sorted_tuples


class StreamHarness:
    """Test harness that wraps a ``Store`` and its ``Inbox`` sources."""

    def __init__(self, spark, root: str):
        self.spark, self.store = spark, Store(spark, root)

    def inbox(self, name: str) -> Inbox:
        return Inbox(self.spark, f"{self.store.root}/inbox", name)

    def stream(self, name: str):
        return self.inbox(name).stream()

    def preferences(self):
        return self.inbox("preference_changes").read()

    def run(self, job, **input_batches: list[dict]) -> None:
        for name, rows in input_batches.items():
            self.inbox(name).deliver(make_df(self.spark, name, rows))
        job.drain()

    def table(self, name: str, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(
            Store(self.spark, self.store.root).read(name), *columns
        )
