"""Priors for the three models. Normal priors have mean 0; scales have exponential priors with the given mean."""

from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class _PositiveFieldsMixin:
    def __post_init__(self) -> None:
        if not all(value > 0 for value in astuple(self)):
            raise ValueError(f"every setting must be positive: {self}")


@dataclass(frozen=True)
class RegressionPrior(_PositiveFieldsMixin):
    """Prior for a single regression ``y ~ N(a0 + a1 x, sigma)``."""

    intercept_sd: float = 100.0
    slope_sd: float = 4.0
    sigma_mean: float = 21.0


@dataclass(frozen=True)
class MultilevelPrior(_PositiveFieldsMixin):
    """Prior for the population distribution of group intercepts and slopes.

    ``lkj_shape`` sets the prior on their correlation r: ``(r + 1) / 2 ~ Beta(shape, shape)``.
    """

    mu1_sd: float = 0.1
    mu2_sd: float = 40.0
    tau1_mean: float = 0.1
    tau2_mean: float = 40.0
    sigma_mean: float = 0.08
    lkj_shape: float = 2.0


@dataclass(frozen=True)
class TrendPrior(_PositiveFieldsMixin):
    """Prior for AR(1) per-period slopes: ``(rho + 1) / 2 ~ Beta(rho_a, rho_b)``, with shocks of scale ``sig_t``."""

    rho_a: float = 10.0
    rho_b: float = 5.0
    sig_t_mean: float = 40.0


VERY_WEAK_PRIOR = RegressionPrior(slope_sd=100.0)
WEAKLY_INFORMATIVE_PRIOR = RegressionPrior(slope_sd=4.0)
REGRESSION_PRIORS = {"vweak": VERY_WEAK_PRIOR, "wkinfo": WEAKLY_INFORMATIVE_PRIOR}
