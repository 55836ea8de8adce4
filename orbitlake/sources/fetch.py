"""Distributed archive fetching by link: stream, hash, verify and publish inside executor tasks.

Each task streams its files in pieces into storage, counting bytes and computing MD5 in the same pass, so memory stays
bounded whatever a file's size. A transient failure is retried with exponential backoff, a file appears in storage only
when it is whole and verified, and every scene comes back as one result row.
"""

from __future__ import annotations

import hashlib
import http.client
import time
import urllib.error
import urllib.request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orbitlake.functions import outcomes
from orbitlake.sources import storage
from orbitlake.sources.storage import CHUNK_BYTES

FETCH_RESULT = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("bytes_written", T.LongType()),
    T.StructField("md5", T.StringType()),
    T.StructField("target", T.StringType()),
])


class TransientError(Exception):
    """A failure worth retrying (network error, server error, throttling)."""


def default_opener(href: str):
    """Open a link for streaming; file paths and file:// or http(s):// URLs."""
    if "://" not in href:
        return open(href, "rb")
    try:
        return urllib.request.urlopen(href, timeout=60)
    except urllib.error.HTTPError as e:
        # any HTTP error while fetching is retried: the object may appear or the server recover
        raise TransientError(f"{e.code} {e.reason}") from e
    except urllib.error.URLError as e:
        raise TransientError(str(e.reason)) from e


class Rejected(Exception):
    """A whole file that isn't the one expected."""


def _problem(expected: dict, size: int, digest: str) -> str | None:
    length, md5 = expected["content_length"], expected["expected_md5"]
    if length is not None and length != size:
        return f"Size mismatch: expected {length} bytes, got {size}"
    if md5 is not None and md5 != digest:
        return f"Checksum mismatch: expected {md5}, got {digest}"
    return None


def _transfer(row: dict, incoming: str | None, opener, chunk_bytes: int) -> tuple[int, str]:
    """Stream one file into storage; its size and MD5. Nothing is left behind unless it is whole and as expected."""
    size, md5 = 0, hashlib.md5()
    with opener(row["href"]) as source, storage.published(row["target"], incoming) as out:
        while True:
            try:
                part = source.read(chunk_bytes)
            except (OSError, http.client.HTTPException) as e:  # the connection broke off
                raise TransientError(str(e) or type(e).__name__) from e
            if not part:
                break
            out.write(part)
            md5.update(part)
            size += len(part)
        if problem := _problem(row, size, md5.hexdigest()):
            raise Rejected(problem, size, md5.hexdigest())
    return size, md5.hexdigest()


def fetch_archives(work: DataFrame, opener=default_opener, max_attempts: int = outcomes.MAX_ATTEMPTS,
                   base_wait_s: float = outcomes.BASE_WAIT_S, chunk_bytes: int = CHUNK_BYTES,
                   sleep=time.sleep, incoming: str | None = None) -> DataFrame:
    """Fetch every (product_name, href, target, content_length, expected_md5) row of ``work`` that isn't stored yet.

    Returns per row: status (success, failed_retryable, failed_permanent), message, attempts, bytes written, MD5 and the
    published target (NULL unless verified). A target that already holds a file as expected succeeds with 0 attempts: only
    whole files are ever published there, so it needs no transfer. Files on their way lie in ``incoming``, if given, so that
    even a task that is killed leaves nothing in the storage itself.
    """
    def fetched(row: dict) -> dict:
        stored = storage.digest(row["target"])
        if stored and not _problem(row, *stored):
            return {"status": outcomes.SUCCESS, "attempts": 0, "bytes_written": stored[0], "md5": stored[1], "target": row["target"]}
        for attempt in range(1, max_attempts + 1):
            try:
                size, digest = _transfer(row, incoming, opener, chunk_bytes)
                return {"status": outcomes.SUCCESS, "attempts": attempt, "bytes_written": size, "md5": digest, "target": row["target"]}
            except TransientError as e:
                failure = {"status": outcomes.FAILED_RETRYABLE, "error_message": f"Download failed: {e}", "attempts": attempt}
                if attempt < max_attempts:
                    sleep(base_wait_s * 2 ** (attempt - 1))
            except Rejected as e:
                return {"status": outcomes.FAILED_PERMANENT, "error_message": e.args[0], "attempts": attempt, "bytes_written": e.args[1], "md5": e.args[2]}
            except Exception as e:  # a permanent failure of this one scene
                return {"status": outcomes.FAILED_PERMANENT, "error_message": f"unexpected: {e}"[:outcomes.MESSAGE_LIMIT], "attempts": attempt}
        return failure

    schema = pa.schema([("product_name", pa.string()), ("status", pa.string()), ("error_message", pa.string()),
                        ("attempts", pa.int32()), ("bytes_written", pa.int64()), ("md5", pa.string()), ("target", pa.string())])

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([{"product_name": row["product_name"], "target": None, **fetched(row)}], schema)

    return work.select("product_name", "href", "target", "content_length", "expected_md5").mapInArrow(run, FETCH_RESULT)
