"""What the jobs' plans send over the network."""

import re

import pytest

from newsflow.plans import ingest


@pytest.mark.parametrize("job", [ingest.country_batch_counts, ingest.country_batch_last_tone, ingest.parse_report, ingest.news_items])
def test_raw_text_is_not_shuffled(spark, sf0001, capsys, job):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")   # as for a table of landings too large to broadcast
    try:
        job(spark, sf0001).explain("formatted")
    finally:
        spark.conf.set(key, before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled
    assert not [columns for columns in shuffled if re.search(r"\bvalue#", columns)]
