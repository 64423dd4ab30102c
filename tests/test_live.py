import pytest
from pyspark.errors import StreamingQueryException

from moodstream.plans import models
from moodstream.streaming import live


def test_live_consumer_stops_when_the_dashboard_fails(spark, small, tmp_path):
    class Down:
        def send_form(self, url, fields):
            raise OSError("the dashboard is down")

        send_json = send_form

    _, model_dir = models.bow_model(spark, small)
    with pytest.raises(StreamingQueryException, match="the dashboard is down"):
        live.consume(spark, model_dir, str(tmp_path / "run"), f"{small}/envelopes.parquet", Down(), every="1 second")
    assert not spark.streams.active
