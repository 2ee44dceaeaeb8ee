"""A Spark sink that hands documents to their receivers and keeps a log of every outcome.

``documents.write.format("documents_to_receivers")`` sends one document per row from the tasks
that hold them. What a task sent counts only once all tasks of the write have succeeded: then
the receiver's own ``publish`` step runs, and after it the outcomes become part of the log. A
task or a job that fails midway therefore leaves nothing that says "delivered", and what it
sent is sent again.
"""

from __future__ import annotations

import base64
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

FORMAT = "documents_to_receivers"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path)


class Receiver:
    """Where documents go. Each task works with its own copy; all methods but ``send`` are optional."""

    def send(self, documents: list[str], address: str | None) -> list[str | None]:
        """Hand over documents; for each, None if it was accepted, else what went wrong."""
        raise NotImplementedError

    def finish(self) -> object:
        """Called at the end of a task; what it returns goes to ``publish``."""
        return None

    def publish(self, finished: list) -> None:
        """Called once, after all tasks have succeeded and before their outcomes count."""


class FolderReceiver(Receiver):
    """Puts documents as JSON lines into a shared folder, given as a path or URI.

    Files appear under their final names in ``publish``, so readers of the folder see whole writes
    alone. With an address, documents go to the subfolder of that name.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.files: dict[str, tuple[str, pa.NativeFile]] = {}

    def send(self, documents: list[str], address: str | None) -> list[str | None]:
        place = quote(address, safe="") if address else ""
        if place not in self.files:
            system, root = open_folder(self.folder)
            hidden = posixpath.join(root, "_unfinished")
            system.create_dir(hidden)
            name = f"part-{uuid.uuid4().hex}.jsonl"
            self.files[place] = name, system.open_output_stream(posixpath.join(hidden, name))
        self.files[place][1].write("".join(d + "\n" for d in documents).encode())
        return [None] * len(documents)

    def finish(self) -> list[tuple[str, str]]:
        for _, file in self.files.values():
            file.close()
        return [(place, name) for place, (name, _) in self.files.items()]

    def publish(self, finished: list) -> None:
        system, root = open_folder(self.folder)
        for place, name in (file for files in finished for file in files):
            system.create_dir(posixpath.join(root, place))
            system.move(posixpath.join(root, "_unfinished", name), posixpath.join(root, place, name))


@dataclass
class _Sent(WriterCommitMessage):
    outcomes: str
    finished: object


class _Delivery(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.receiver: Receiver = cloudpickle.loads(base64.b64decode(options["receiver"]))
        self.log, self.batch, self.tries = options["log"], options["batch"], int(options["tries"])

    def _outcomes(self, batch: pa.RecordBatch) -> pa.Table:
        documents, addresses = batch.column("payload").to_pylist(), batch.column("receiver").to_pylist()
        errors: list[str | None] = [None] * len(documents)
        attempts = [0] * len(documents)
        waiting: dict[str | None, list[int]] = {}
        for row, address in enumerate(addresses):
            waiting.setdefault(address, []).append(row)
        for address, rows in waiting.items():
            while rows and attempts[rows[0]] < self.tries:
                try:
                    results = self.receiver.send([documents[r] for r in rows], address)
                except Exception as problem:  # what a receiver raises is an outcome too, and goes into the log
                    results = [f"{type(problem).__name__}: {problem}"] * len(rows)
                for row, error in zip(rows, results, strict=True):
                    attempts[row] += 1
                    errors[row] = error
                rows = [r for r in rows if errors[r] is not None]
        now = pa.scalar(datetime.now(timezone.utc), pa.timestamp("us", tz="UTC"))
        return pa.table({"seq": batch.column("seq"), "receiver": batch.column("receiver"), "sent_at": pa.repeat(now, len(documents)),
                         "delivered": [e is None for e in errors], "attempts": pa.array(attempts, pa.int32()),
                         "error": pa.array(errors, pa.string())})

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, root = open_folder(self.log)
        name, file = f"part-{uuid.uuid4().hex}.parquet", None
        for batch in iterator:
            if not batch.num_rows:
                continue
            outcomes = self._outcomes(batch)
            if file is None:
                system.create_dir(posixpath.join(root, "_unfinished"))
                file = pq.ParquetWriter(posixpath.join(root, "_unfinished", name), outcomes.schema, filesystem=system)
            file.write_table(outcomes)
        if file is not None:
            file.close()
        return _Sent(name if file else "", self.receiver.finish())

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        sent = [m for m in messages if m is not None and m.outcomes]
        self.receiver.publish([m.finished for m in sent])
        system, root = open_folder(self.log)
        place = posixpath.join(root, f"batch={self.batch}")
        system.create_dir(place)
        for message in sent:
            system.move(posixpath.join(root, "_unfinished", message.outcomes), posixpath.join(place, message.outcomes))


class DocumentsToReceivers(DataSource):
    """The sink's registration with Spark; see ``send_documents`` for its options."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return _Delivery(dict(self.options))


def send_documents(documents: DataFrame, receiver: Receiver, log: str, batch: str, tries: int = 3) -> None:
    """Send each row's ``payload`` to the ``receiver`` and add the outcomes to the ``log`` as ``batch``.

    ``documents`` has ``seq``, which names a document in the log, ``receiver``, an address or null, and
    ``payload``. A document is offered up to ``tries`` times. The log is a folder that all executors share,
    given as a path or URI, and has ``seq, receiver, sent_at, delivered, attempts, error``.
    """
    # A micro-batch belongs to a copy of the session, and Spark looks sinks up in the thread's own session.
    for session in (documents.sparkSession, SparkSession.active()):
        session.dataSource.register(DocumentsToReceivers)
    pickled = base64.b64encode(cloudpickle.dumps(receiver)).decode()
    (documents.select("seq", "receiver", "payload").write.format(FORMAT).mode("append")
     .options(receiver=pickled, log=log, batch=batch, tries=tries).save())
