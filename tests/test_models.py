"""Tests for the models: optimality conditions, holdout accuracy and absence of target leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from adtally import Feeds
from adtally.models import media_mix, nowcast, propensity, response, segments
from adtally.models.least_squares import fit_nnls
from adtally.plans.attribution import attribution_rows
from adtally.plans.social import social_rows
from tests.builders import march_timestamp, make_event, march_date, collect_sorted_rows
from tests.compare import assert_same_rows


def test_nnls_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(50, 20, 4))
    targets = rng.normal(size=(50, 20, 1))
    features[:10, :, 3] = 0
    features[10:20, :, 3] = features[10:20, :, 0]
    gram = features.mT @ features
    moment = (features.mT @ targets)[..., 0]
    coefs = fit_nnls(gram, moment)
    gradient = (gram @ coefs[..., None])[..., 0] - moment
    assert (
        (coefs >= 0).all()
        and (gradient > -1e-6).all()
        and np.abs(coefs * gradient).max() < 1e-6
    )


class TestBudget:
    def assert_optimal(self, curves_df):
        allocation = (
            response.reallocate_budget(curves_df).toPandas().merge(curves_df.toPandas())
        )
        assert (
            len(allocation)
            == curves_df.where("elasticity BETWEEN 0.05 AND 0.95").count()
            > 0
        )
        assert allocation.proposed_cost.sum() == pytest.approx(
            allocation.mean_cost.sum(), rel=1e-9
        )
        predicted_installs = (
            allocation.base_installs * allocation.proposed_cost**allocation.elasticity
        )
        assert list(allocation.expected_installs) == pytest.approx(
            list(predicted_installs)
        )

        cost_ratio = allocation.proposed_cost / allocation.current_cost
        marginal_gain = (
            predicted_installs * allocation.elasticity / allocation.proposed_cost
        )
        assert cost_ratio.between(0.5, 2).all()
        max_gain = marginal_gain[cost_ratio < 2 - 1e-7].max()
        min_loss = marginal_gain[cost_ratio > 0.5 + 1e-7].min()
        assert max_gain <= min_loss * (1 + 1e-9)

    def test_sample_data(self, spark, data_root):
        self.assert_optimal(
            response.spend_response_curves(spark, str(data_root / "sf0.01"))
        )

    @pytest.mark.parametrize(
        "curves",
        [
            [(10.0, 0.5, 1.0)],
            [(10.0, 0.5, 1000.0), (20.0, 0.5, 0.001)],
            [(1e-6, 0.95, 1e9), (1e9, 0.05, 1e-9), (5.0, 0.96, 1.0), (5.0, -0.3, 1.0)],
        ],
        ids=["alone", "all at their bounds", "extremes"],
    )
    def test_edge_case_curves(self, spark, curves):
        rows = [("search", str(i), *curve) for i, curve in enumerate(curves)]
        columns = ["network", "campaign_id", "mean_cost", "elasticity", "base_installs"]
        self.assert_optimal(spark.createDataFrame(rows, columns))


class TestSegments:
    def assert_well_clustered(self, segmented_df):
        ads = segmented_df.toPandas().sort_values(["ecpm", "ad_id"])
        log_x = np.log(ads[list(segments.FEATURES)])
        points = (
            ((log_x - log_x.mean()) / log_x.std().where(log_x.nunique() > 1))
            .fillna(0)
            .to_numpy()
        )
        labels = ads.segment.to_numpy()
        assert set(labels) == {0, 1, 2, 3}
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
        assert (
            assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12
        ).mean() >= 0.95
        baseline_inertia = sum(
            ((quartile - quartile.mean(axis=0)) ** 2).sum()
            for quartile in np.array_split(points, 4)
        )
        assert assigned_sq_distances.sum() <= baseline_inertia + 1e-9

    def profiles(self, spark, points):
        rows = [(f"ad{i:03}", *map(float, point)) for i, point in enumerate(points)]
        return spark.createDataFrame(rows, ["ad_id", *segments.FEATURES])

    def test_sample_data(self, spark, data_root):
        self.assert_well_clustered(
            segments.ad_segments(spark, str(data_root / "sf0.01"))
        )

    def test_mostly_identical_ads_with_one_constant_feature(self, spark):
        points = [(1, 0.1, 1)] * 200 + [(2 + n, 0.1, 50 - n) for n in range(45)]
        self.assert_well_clustered(segments.segment_ads(self.profiles(spark, points)))

    @pytest.mark.parametrize(
        "points", [[(1, 1, 1)], [(1, 1, 1)] * 9, [(1, 1, 1), (2, 2, 2)] * 5]
    )
    def test_fewer_distinct_points_than_segments(self, spark, points):
        labels = segments.segment_ads(self.profiles(spark, points)).toPandas().segment
        assert len(labels) == len(points) and set(labels) <= {0, 1, 2, 3}


class TestNowcast:
    @pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.0), ("sf0.1", 0.9)])
    def test_beats_constant_cost_per_install_baseline(
        self, spark, data_root, scale, allowed
    ):
        feeds = Feeds(spark, str(data_root / scale))
        examples = nowcast.build_ad_day_examples(
            social_rows(feeds), attribution_rows(feeds)
        ).toPandas()
        train = examples[examples.stats_day < nowcast.FIRST_PREDICTED_DAY]
        predictions = nowcast.install_nowcast(spark, feeds.folder).toPandas()
        assert (
            len(predictions) == len(examples) - len(train)
            and (predictions.predicted_installs >= 0).all()
        )
        baseline = (
            predictions.cost.astype(float)
            * train.af_install.sum()
            / float(train.cost.sum())
        )
        mae = (predictions.predicted_installs - predictions.af_install).abs().mean()
        assert mae <= allowed * (baseline - predictions.af_install).abs().mean()

    def test_no_target_leakage_from_predicted_days(self, spark, messy_dir):
        feeds = Feeds(spark, messy_dir)
        social_df = social_rows(feeds)
        attribution_df = attribution_rows(feeds)
        with_actuals_df = nowcast.nowcast_installs(
            social_df, attribution_df, march_date(4)
        )
        history_df = attribution_df.where(col("stats_day") < march_date(4))
        without_actuals_df = nowcast.nowcast_installs(
            social_df, history_df, march_date(4)
        )
        assert_same_rows(
            without_actuals_df.drop("af_install"), with_actuals_df.drop("af_install")
        )

    def test_predicts_zero_without_training_data(self, spark, messy_dir):
        predictions_df = nowcast.install_nowcast(spark, messy_dir, date(2020, 1, 1))
        assert set(collect_sorted_rows(predictions_df, "predicted_installs")) == {
            (0.0,)
        }


class TestPropensity:
    @pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.55), ("sf0.1", 0.68)])
    def test_ranks_returning_users_higher(self, spark, data_root, scale, least):
        scored = propensity.return_propensity(spark, str(data_root / scale)).toPandas()
        assert scored.user_id.is_unique and scored.score.between(0, 1).all()
        assert (scored.returned.isna() == (scored.install_day > march_date(24))).all()
        positive_scores, negative_scores = (
            scored.score[scored.returned == label].to_numpy() for label in (True, False)
        )
        assert (
            np.sign(positive_scores[:, None] - negative_scores).mean() + 1
        ) / 2 >= least

    def test_events_after_first_day_do_not_affect_score(self, spark, make_feeds):
        event_specs = [
            *(("install", 1, user) for user in (1, 2, 3)),
            *(("session", day, 1) for day in (1.5, 4)),
            *(("install", 10, user) for user in (4, 5, 6, 7)),
            *(("session", day, 5) for day in (11.01, 12)),
            ("af_purchase", 11.5, 5),
            ("session", 18, 6),
            ("session", 10.5, 7),
        ]
        events = [
            make_event(n, kind, march_timestamp(day), user)
            for n, (kind, day, user) in enumerate(event_specs)
        ]
        scored_df = propensity.return_propensity(
            spark, make_feeds(ad_events=events).folder
        )
        users, _, returned, scores = zip(*collect_sorted_rows(scored_df), strict=True)
        assert (users, returned) == ((4, 5, 6, 7), (False, True, False, False))
        assert scores[0] == scores[1] == scores[2] < scores[3]

    def test_score_is_constant_without_training_data(self, spark, make_feeds):
        feeds = make_feeds(ad_events=[make_event(1, "install", march_timestamp(25), 7)])
        scored_df = propensity.return_propensity(spark, feeds.folder)
        assert collect_sorted_rows(scored_df) == [(7, march_date(25), None, 0.5)]


class TestMediaMix:
    def invented_market(self) -> tuple[pd.DataFrame, dict[str, float]]:
        """Return synthetic daily market data and each source's true install contribution.

        Search has an immediate effect, social has carryover (adstock) and story has no effect.
        """
        rng = np.random.default_rng(1)
        days = pd.date_range("2024-01-01", periods=150)
        spend = {
            name: rng.uniform(0, 200, len(days))
            for name in ("search", "social", "story")
        }
        social_adstock = np.convolve(
            spend["social"], 0.4 * 0.6 ** np.arange(len(days))
        )[: len(days)]
        contributions = {
            "search": 300 * spend["search"] / (spend["search"] + 100),
            "social": 500 * social_adstock / (social_adstock + 200),
            "story": np.zeros(len(days)),
            "baseline": np.where(days.dayofweek >= 5, 140.0, 100.0),
        }
        installs = sum(contributions.values()) + rng.normal(0, 2, len(days))
        installs[40:44] = np.nan
        market = pd.DataFrame(spend).assign(
            country="US", stats_day=days.date, installs=installs
        )
        return market, {
            name: daily[~np.isnan(installs)].sum()
            for name, daily in contributions.items()
        }

    def test_known_effects_are_recovered(self, spark):
        market, ground_truth = self.invented_market()
        short_history = market.head(5).assign(country=None)
        markets_df = spark.createDataFrame(pd.concat([market, short_history]))
        rows = media_mix.fit_media_mix(markets_df).collect()
        fits = {row.source: row for row in rows if row.country == "US"}
        for source, installs in ground_truth.items():
            expected_share = installs / sum(ground_truth.values())
            assert fits[source].install_share == pytest.approx(expected_share, abs=0.03)
        assert (fits["search"].carryover, fits["social"].carryover) == (0.0, 0.6)
        assert (
            0
            < fits["search"].marginal_installs
            < 1 / fits["search"].cost_per_caused_install
        )
        assert fits["search"].holdout_error < 0.02
        short_shares = {
            row.source: row.install_share for row in rows if row.country is None
        }
        assert (
            sum(short_shares.values()) == pytest.approx(1)
            and short_shares["story"] < short_shares["social"]
        )

    @pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
    def test_beats_naive_baseline_on_holdout_days(self, spark, data_root, scale):
        fits = media_mix.media_mix_model(spark, str(data_root / scale)).toPandas()
        assert np.allclose(fits.groupby("country", dropna=False).install_share.sum(), 1)
        evaluated_fits = fits.dropna(subset="holdout_error")
        errors = evaluated_fits[["holdout_error", "naive_error"]]
        holdout_error, naive_error = np.average(
            errors, axis=0, weights=evaluated_fits.caused_installs
        )
        assert holdout_error < naive_error and (
            scale == "sf0.01" or holdout_error < 0.3
        )
        # Error is relative to total holdout installs, so always predicting zero has an error of 1.
        holdout_error, naive_error = np.average(
            errors, axis=0, weights=evaluated_fits.holdout_installs
        )
        assert holdout_error < min(naive_error, 1)
