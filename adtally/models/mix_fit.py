"""Fitting the media mix of one market. This runs inside a task, on one row per calendar day.

Installs are a weekday or weekend baseline plus one effect per network. Spend carries over
geometrically into later days and saturates along a Hill curve, as in Jin et al., "Bayesian Methods
for Media Mix Modeling with Carryover and Shape Effects" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd

from adtally.models.least_squares import fit_nnls

NETWORKS = ("search", "social", "story")
BASELINE = "baseline"

# The shapes tried: the share of pressure that lasts to the next day, and the multiple of the mean
# daily spend at which half of the greatest possible effect is reached.
ADSTOCK_SATURATION_GRID = list(
    product((0.0, 0.2, 0.4, 0.6, 0.8), (16.0, 4.0, 2.0, 1.0, 0.5))
)

# The ways of fitting that are tried, the most cautious first: the days after which an observation
# counts half, and as how many days of its own a market takes the rates of all markets together.
HYPERPARAMETER_GRID = list(product((28, 7), (10, 1, 0)))

HOLDOUT_FRACTION = 0.2
_SWEEPS = 4

FIT_SCHEMA = """
    country string, source string, days int, spend double, carryover double,
    half_saturation_spend double, caused_installs double, marginal_installs double,
    r_squared double, holdout_installs double, holdout_error double, naive_error double
"""


def _compute_saturated_adstock(spend: np.ndarray, typical: float) -> np.ndarray:
    """A network's saturated pressure on each day (rows) under each shape (columns)."""
    carryover, half_multiple = np.transpose(ADSTOCK_SATURATION_GRID)
    pressure = np.zeros((len(spend) + 1, len(ADSTOCK_SATURATION_GRID)))
    for day, amount in enumerate(spend):
        pressure[day + 1] = carryover * pressure[day] + (1 - carryover) * amount
    return pressure[1:] / (pressure[1:] + half_multiple * typical)


@dataclass(frozen=True)
class _Market:
    """A market's days, and the coefficient of each network and shape that pooled rates imply."""

    baseline: np.ndarray
    exposures: list[np.ndarray]
    pooled: np.ndarray
    installs: np.ndarray

    def fit(
        self, days: np.ndarray, half_life: int, prior_days: int
    ) -> tuple[np.ndarray, ...]:
        """Fit on `days`, trying all shapes for one network at a time.

        Returns the chosen shapes, the coefficients and the design matrix of all days, in which the
        networks' columns come first. Counts scatter more the larger they are, so after each sweep
        the days are weighted by the inverse of their fitted level.
        """
        observed = self.installs[days]
        shapes = np.zeros(len(NETWORKS), int)
        design = np.column_stack(
            [*(exposure[:, 0] for exposure in self.exposures), self.baseline]
        )
        coefficients = prior = np.append(self.pooled[:, 0], [0, 0])
        weights = recency = 0.5 ** ((days.max(initial=0) - days) / half_life)
        for _ in range(_SWEEPS if len(days) else 0):
            for network, exposure in enumerate(self.exposures):
                trials = np.repeat(
                    design[None, days], len(ADSTOCK_SATURATION_GRID), axis=0
                )
                priors = np.tile(prior, (len(ADSTOCK_SATURATION_GRID), 1))
                trials[:, :, network], priors[:, network] = (
                    exposure[days].T,
                    self.pooled[network],
                )
                weighted = trials.mT * weights
                pull = prior_days * (weighted * trials.mT).mean(axis=2)
                gram = weighted @ trials + pull[:, None] * np.eye(len(prior))
                fits = fit_nnls(gram, weighted @ observed + pull * priors)
                errors = (
                    (trials @ fits[:, :, None])[:, :, 0] - observed
                ) ** 2 @ weights
                best = (errors + (pull * (fits - priors) ** 2).sum(axis=1)).argmin()
                shapes[network], design[:, network] = best, exposure[:, best]
                coefficients, prior = fits[best], priors[best]
            weights = recency / (design[days] @ coefficients + observed.mean() / 10 + 1)
        return shapes, coefficients, design

    def missed(self, fitted: tuple[np.ndarray, ...], days: np.ndarray) -> float:
        return np.abs(fitted[2][days] @ fitted[1] - self.installs[days]).sum()

    def best_fit(self, days: np.ndarray) -> tuple[np.ndarray, ...]:
        """Fit with the setting that best predicts the last of `days` from the earlier ones."""
        early, late = np.split(days, [len(days) - int(len(days) * HOLDOUT_FRACTION)])
        setting = min(
            HYPERPARAMETER_GRID,
            key=lambda one: self.missed(self.fit(early, *one), late),
        )
        return self.fit(days, *setting)


def _safe_ratio(part: float, whole: float) -> float:
    return part / whole if whole > 0 else np.nan


def fit_market(market: pd.DataFrame, pooled_rates: np.ndarray) -> pd.DataFrame:
    """A row for each network and one for the baseline, from a market's daily spend and installs.

    Days whose `installs` are unknown pass their spend on to later days but are not fitted. The
    fewer days a market has, the nearer it stays to the `pooled_rates` of installs per unit spent.
    """
    daily = (
        market.set_index(pd.to_datetime(market["stats_day"])).sort_index().asfreq("D")
    )
    installs = daily["installs"].to_numpy(float)
    known = np.flatnonzero(~np.isnan(installs))
    spend = daily[list(NETWORKS)].astype(float).fillna(0).clip(lower=0).to_numpy().T
    result = pd.DataFrame(
        {
            "country": market["country"].iloc[0],
            "source": [*NETWORKS, BASELINE],
            "days": len(known),
            "spend": [*spend[:, known].sum(axis=1), 0.0],
        },
        columns=[column.split()[0] for column in FIT_SCHEMA.split(",")],
    )
    weekend = daily.index.dayofweek >= 5
    typical = [amounts.mean() or 1.0 for amounts in spend]
    exposures = [
        _compute_saturated_adstock(*network)
        for network in zip(spend, typical, strict=True)
    ]
    pooled = (pooled_rates * spend.sum(axis=1))[:, None] / (
        np.sum(exposures, axis=1) + 1e-12
    )
    model = _Market(
        np.column_stack([~weekend, weekend]).astype(float), exposures, pooled, installs
    )

    is_late = daily["held_out"].eq(True).to_numpy()[known]
    early, late = known[~is_late], known[is_late]
    naive = installs[early].sum() / max(len(early), 1)
    result["holdout_installs"] = actual = installs[late].sum()
    result["holdout_error"] = _safe_ratio(
        model.missed(model.best_fit(early), late), actual
    )
    result["naive_error"] = _safe_ratio(np.abs(naive - installs[late]).sum(), actual)

    shapes, coefficients, design = model.best_fit(known)
    if len(known):
        unexplained = ((design[known] @ coefficients - installs[known]) ** 2).mean()
        result["r_squared"] = 1 - _safe_ratio(unexplained, installs[known].var())
    caused = design[known].sum(axis=0) * coefficients
    result["caused_installs"] = [
        *caused[: len(NETWORKS)],
        caused[len(NETWORKS) :].sum(),
    ]
    for network in np.flatnonzero(caused[: len(NETWORKS)]):
        shape, amounts = shapes[network], spend[network]
        raised = _compute_saturated_adstock(amounts * 1.01, typical[network])[
            known, shape
        ].sum()
        gained = raised * coefficients[network] - caused[network]
        result.loc[network, "marginal_installs"] = _safe_ratio(
            gained, 0.01 * amounts[known].sum()
        )
        result.loc[network, "carryover"] = ADSTOCK_SATURATION_GRID[shape][0]
        result.loc[network, "half_saturation_spend"] = (
            ADSTOCK_SATURATION_GRID[shape][1] * typical[network]
        )
    return result
