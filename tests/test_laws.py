"""Queries without reference SQL, checked by the laws they must satisfy on
the sf0.01 tables: brute force with NumPy, round trips and invariants."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import marketlens.queries as q
from marketlens.plans import clickstream, segmentation
from marketlens.schemas import CLICK_EVENT_SCHEMA, NATURAL_KEYS, SURROGATE_KEYS
from marketlens.sources.topic import TopicSource, read_topic
from tests.conftest import data_dir

SF = "sf0.01"
# Fixed centres in (recency_z, frequency_z, monetary_z).
FIXED_CENTRES = ((-0.8, 0.0, -0.6), (-0.8, 0.0, 1.2), (0.9, 0.0, -0.6), (0.9, 0.0, 1.2))


@pytest.fixture(scope="module")
def scaled(spark):
    z = q.scaled_rfm(spark, data_dir(SF))
    pdf = z.toPandas().set_index("customer_id")
    return z, pdf


def _inertia(x, labels, centres):
    return float(((x - centres[labels]) ** 2).sum())


def test_fit_segments_laws(spark, scaled):
    z, pdf = scaled
    labels, centres = segmentation.fit_segments(z)
    got = labels.toPandas().set_index("customer_id").loc[pdf.index]
    x = pdf[list(segmentation.SCALED)].to_numpy()
    lab = got["cluster"].to_numpy()
    d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (d2.argmin(axis=1) == lab).all()
    assert np.allclose(np.sqrt(d2.min(axis=1)), got["distance"].to_numpy())
    for c in range(4):
        assert (lab == c).any()
        assert np.allclose(x[lab == c].mean(axis=0), centres[c], atol=1e-6)
    fixed = np.array(FIXED_CENTRES)
    fixed_labels = ((x[:, None, :] - fixed[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert _inertia(x, lab, centres) <= _inertia(x, fixed_labels, fixed) + 1e-9
    order = [tuple(centres[i][j] for j in (2, 0, 1)) for i in range(4)]
    assert order == sorted(order)


def test_pca_matches_numpy(spark, scaled):
    z, pdf = scaled
    got = segmentation.pca_projection(z).toPandas().set_index("customer_id").loc[pdf.index]
    x = pdf[list(segmentation.SCALED)].to_numpy()
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc.T, bias=True))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(2):
        # Two features have equally large entries here; the first of them is positive.
        size = np.abs(vecs[:, j])
        v = vecs[:, j] * np.sign(vecs[np.argmax(size >= size.max() - 1e-6), j])
        assert np.allclose(xc @ v, got[f"pc{j + 1}"].to_numpy(), atol=1e-9)
    assert np.isclose(got["evr1"].iloc[0], vals[0] / vals.sum())


def test_stream_equals_batch_windows_in_one_batch(spark):
    stream = q.clickstream_window_stream(spark, data_dir(SF))
    exact = q.event_windows(spark, data_dir(SF))
    on = (F.col("e.window_start") == F.col("s.window_start")) & \
        F.col("e.event_type").eqNullSafe(F.col("s.event_type"))
    joined = exact.alias("e").join(stream.alias("s"), on, "full_outer")
    rows = joined.select(F.col("e.event_count").alias("e"), F.col("s.event_count").alias("s"),
                         F.col("e.unique_customers").alias("ec"),
                         F.col("s.unique_customers").alias("sc")).collect()
    assert rows and all(r.e == r.s for r in rows)
    assert all(abs(r.ec - r.sc) <= max(1, 0.1 * r.ec) for r in rows)


def test_published_messages_round_trip(spark):
    out = q.publish_events(spark, data_dir(SF))
    assert out.where(F.col("key").isNotNull()).count() == 0
    fields = [f.name for f in CLICK_EVENT_SCHEMA.fields]
    back = out.select(F.from_json("value", CLICK_EVENT_SCHEMA).alias("e")).select("e.*")
    topic = read_topic(spark, TopicSource(path=f"{data_dir(SF)}/click_messages.parquet"))
    objects = clickstream.parse_click_messages(
        topic.where(clickstream.is_json_object(F.col("payload")))).select(*fields)
    assert back.exceptAll(objects).count() == 0 and objects.exceptAll(back).count() == 0


def test_sample_events_are_distinct_messages(spark):
    rows = q.sample_events(spark, data_dir(SF)).collect()
    assert len(rows) == 10
    parsed = q.parse_click_messages(spark, data_dir(SF))
    sample = spark.createDataFrame(rows)
    assert sample.exceptAll(parsed.select(*sample.columns)).count() == 0


def test_star_keys_are_unique_and_resolve(spark):
    root = data_dir(SF)
    for table in ("dim_customers", "dim_products", "fact_orders", "fact_order_items"):
        df = getattr(q, table)(spark, root)
        key = SURROGATE_KEYS[table]
        n = df.count()
        assert df.select(key).distinct().count() == n
        assert df.where(F.col(key) <= 0).count() == 0
        assert df.select(*NATURAL_KEYS[table]).distinct().count() == n
    orders = q.fact_orders(spark, root)
    customers = q.dim_customers(spark, root)
    assert orders.join(customers, "customer_key", "left_anti").count() == 0


def test_constraint_report_is_clean(spark):
    bad = q.check_constraints(spark, data_dir(SF)).where(F.col("violations") != 0).collect()
    assert bad == []
