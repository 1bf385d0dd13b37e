"""Models judged on held-out data against simple baselines."""

from __future__ import annotations

from orderhouse import jobs
from tests.compare import rows_of_spark


def test_failure_model_beats_base_rate(spark, data_dir):
    m = {r.split: r for r in jobs.delivery_failure_model(spark, data_dir).collect()}
    assert set(m) == {"train", "test"}
    test = m["test"]
    assert test.rows > 0
    assert test.log_loss < test.base_log_loss
    assert test.auc > 0.55


def test_clusters_cover_ordering_customers(spark, data_dir):
    got = jobs.customer_value_clusters(spark, data_dir)
    rows = got.collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert {r.cluster for r in rows} == {0, 1, 2, 3}
    means = {c: sum(float(r.monetary) for r in rows if r.cluster == c) / sum(r.cluster == c for r in rows)
             for c in range(4)}
    assert means[0] == max(means.values())
    assert rows_of_spark(jobs.customer_value_clusters(spark, data_dir)) == rows_of_spark(got)
