"""Success and failure notifications for job runs."""

import json
import logging
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tickflow import storage

log = logging.getLogger(__name__)

Channel = Callable[[str], None]

# Chat webhooks reject messages longer than this.
WEBHOOK_TEXT_LIMIT = 2_000


def folder_channel(spark: SparkSession, folder: str) -> Channel:
    """Create a channel that writes each notification to a timestamped text file."""

    def send(text: str) -> None:
        filename = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}.txt"
        )
        storage.write_text(spark, f"{folder}/{filename}", text + "\n")

    return send


def webhook_channel(url: str, timeout_s: float = 10) -> Channel:
    """Create a channel that posts each notification to a chat webhook."""

    def send(text: str) -> None:
        body = json.dumps(
            {"username": "tickflow", "content": text[:WEBHOOK_TEXT_LIMIT]}
        ).encode()
        headers = {"Content-Type": "application/json", "User-Agent": "tickflow"}
        urllib.request.urlopen(
            urllib.request.Request(url, body, headers), timeout=timeout_s
        ).close()

    return send


def _send_notification(text: str, channels: Sequence[Channel]) -> None:
    log.info("%s", text)
    for send in channels:
        try:
            send(text)
        except Exception as error:
            log.warning("a notice could not be delivered: %s", error)


@contextmanager
def announced(job: str, channels: Sequence[Channel]) -> Iterator[None]:
    """Notify all channels when the block succeeds or fails. Delivery errors never affect the job's outcome."""
    try:
        yield
    except Exception as error:
        _send_notification(f"{job} failed: {error}", channels)
        raise
    _send_notification(f"{job} succeeded", channels)
