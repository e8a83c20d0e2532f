"""The reduction with identities and the weekly model, against what the tables say."""

import datetime

from pyspark.sql import functions as F

from sparsereduce.operators.matrix import MatrixSpec, feature_row
from sparsereduce.plans import identities, retrain, updates
from sparsereduce.plans.common import DECLARED_WIDTH, clean_condition, samples
from sparsereduce.plans.profile import refusal


def test_ads_and_users_have_positions_of_their_own(spark, sf0001):
    kept = samples(spark, sf0001).where(refusal().isNull()).collect()
    train = [r for r in kept if r.split == "train"]
    ads, users = sorted({r.ad_id for r in train}), sorted({r.user_id for r in train} - {None})
    at = {("ad", x): DECLARED_WIDTH + i for i, x in enumerate(ads)} | {("user", x): DECLARED_WIDTH + len(ads) + i for i, x in enumerate(users)}
    spec = MatrixSpec.create(DECLARED_WIDTH + len(ads) + len(users), 4096, "auto", 123)
    found = {r.id: r for r in identities.reduce_with_identities(spark, sf0001).collect()}
    assert found.keys() == {r.sample_id for r in kept}
    assert any(("ad", r.ad_id) not in at for r in kept)
    for r in [r for r in kept if len(r.features.indices) < 40][:150]:
        entries = list(zip(r.features.indices, r.features["values"]))
        entries += [(at[k], 1.0) for k in (("ad", r.ad_id), ("user", r.user_id)) if k in at]
        sums = {}
        for feature, value in entries:
            for component, positive in zip(*feature_row(spec, feature)):
                sums[component] = sums.get(component, 0.0) + value * (1 if positive else -1)
        expected = sorted(k for k, v in sums.items() if v != 0 or v != v)
        assert (found[r.sample_id].split, found[r.sample_id].size) == (r.split, 4096)
        assert [k for k in found[r.sample_id].indices if abs(sums[k]) > 1e-6 or sums[k] != sums[k]] == [k for k in expected if abs(sums[k]) > 1e-6 or sums[k] != sums[k]]


def test_each_week_is_scored_by_what_was_known_before(spark, sf0001):
    rows = retrain.weekly_retrain(spark, sf0001).collect()
    assert rows and len({r.sample_id for r in rows}) == len(rows) and all(0 <= r.score <= 1 for r in rows)
    logged = {r.sample_id: r.day for r in samples(spark, sf0001, where=clean_condition()).select("sample_id", retrain.utc_day("logged_at").alias("day")).collect()}
    assert all(r.week.weekday() == 0 and r.week <= logged[r.sample_id] < r.week + datetime.timedelta(days=7) for r in rows)
    weeks = {r.week: (r.train_rows, r.train_clicks) for r in rows}
    assert len(rows) == sum(d >= min(weeks) for d in logged.values())
    week = max(weeks)
    known = updates.samples_as_of(spark, sf0001, f"{week} 00:00:00").where(clean_condition() & F.col("label").isNotNull())
    labels = [r.label for r in known.where(retrain.utc_day("logged_at") < F.lit(week)).select("label").collect()]
    assert weeks[week] == (len(labels), sum(x == 1.0 for x in labels))
