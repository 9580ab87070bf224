"""Tests for run status notifications. The webhook URL is a placeholder and is never contacted."""

import io
import json
import urllib.request

import pytest
from pyspark.errors import AnalysisException

from tickflow.sinks.notices import announced, folder_channel, webhook_channel

WEBHOOK = "https://chat.invalid/hook"


@pytest.fixture
def posted(monkeypatch):
    """Capture the messages posted to the webhook."""
    messages = []

    def fake_urlopen(request, timeout):
        messages.append(json.loads(request.data)["content"])
        return io.BytesIO()

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return messages


def test_failed_pipeline_sends_notification_and_reraises(run_command, tmp_path, posted):
    feed_args = f"--upbit-frames {tmp_path}/absent --binance-frames {tmp_path}/absent"
    with pytest.raises(AnalysisException):
        run_command(
            f"stream compare_raw_feeds --mode replay {feed_args} --output {tmp_path} --notify {WEBHOOK}"
        )
    (notification,) = [
        path.read_text().strip() for path in tmp_path.glob("notices/*.txt")
    ]
    assert (
        notification.startswith("compare_raw_feeds failed:")
        and "absent" in notification
    )
    assert posted == [notification]


def test_notification_failure_does_not_fail_run(spark, tmp_path):
    with announced(
        "job", [webhook_channel("no address"), folder_channel(spark, str(tmp_path))]
    ):
        pass
    assert [path.read_text() for path in tmp_path.glob("*.txt")] == ["job succeeded\n"]
