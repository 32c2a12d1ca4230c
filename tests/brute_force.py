"""Brute-force NumPy reference implementations of statistics not expressible in SQL. No library code is shared."""

from statistics import NormalDist

import numpy as np
import pandas as pd


def summarize_draws(draws):
    quantiles = {
        f"q{percent}": np.quantile(draws, percent / 100, axis=0)
        for percent in (5, 25, 50, 75, 95)
    }
    return {"mean": np.mean(draws, axis=0), "sd": np.std(draws, axis=0), **quantiles}


def assert_close_to_posterior(actual, exact, tolerance=0.2):
    """Assert that each statistic in ``actual`` is within ``tolerance`` posterior standard deviations of ``exact``."""
    for name, value in actual.items():
        assert np.all(np.abs(value - exact[name]) <= tolerance * exact["sd"]), (
            name,
            value,
            exact[name],
            exact["sd"],
        )


def gaussian_kernels(grid, values, bandwidth):
    return np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )


def robust_scale(values):
    return min(
        np.std(values, ddof=1), np.subtract(*np.quantile(values, [0.75, 0.25])) / 1.34
    )


def density_curve(values):
    bandwidth = (
        0.9 * (robust_scale(values) or np.std(values, ddof=1)) * len(values) ** -0.2
    )
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 512)
    return bandwidth, grid, gaussian_kernels(grid, values, bandwidth).mean(axis=1)


def split_chains(draws):
    """Return one variable's half chains as matrix rows, or None for unequal chain lengths or non-finite draws."""
    chains = [
        chain.sort_values("iteration").value.to_numpy()
        for _, chain in draws.groupby("chain")
    ]
    if len(set(map(len, chains))) > 1 or not np.isfinite(draws.value).all():
        return None
    n = len(chains[0]) // 2
    return np.array(
        [half for chain in chains for half in (chain[:n], chain[len(chain) - n :])]
    )


def rank_normalize(chains):
    ranks = pd.Series(chains.ravel()).rank()
    return np.reshape(
        [
            NormalDist().inv_cdf((rank - 3 / 8) / (chains.size + 1 / 4))
            for rank in ranks
        ],
        chains.shape,
    )


def rhat(chains):
    if not np.ptp(chains, axis=1).any():
        return None
    z_scores = rank_normalize(chains)
    n = chains.shape[1]
    return np.sqrt(
        (n - 1) / n
        + z_scores.mean(axis=1).var(ddof=1) / z_scores.var(axis=1, ddof=1).mean()
    )


def effective_size(chains):
    if not np.ptp(chains, axis=1).any():
        return None
    n = chains.shape[1]
    centred = chains - chains.mean(axis=1, keepdims=True)
    within_var = chains.var(axis=1, ddof=1).mean()
    between_var = chains.mean(axis=1).var(ddof=1)

    def autocorrelation(lag):
        autocovariance = (centred[:, : n - lag] * centred[:, lag:]).sum(
            axis=1
        ).mean() / n
        return (
            1 - (within_var - autocovariance) / (within_var * (n - 1) / n + between_var)
            if lag
            else 1.0
        )

    k, min_pair_sum, total = 0, np.inf, 0.0
    while (
        round(pair_sum := autocorrelation(2 * k) + autocorrelation(2 * k + 1), 12) > 0
        and 2 * k < n - 5
    ):
        min_pair_sum = min(min_pair_sum, pair_sum)
        total, k = total + min_pair_sum, k + 1
    return chains.size / max(
        2 * total - 1 + max(autocorrelation(2 * k), 0), 1 / np.log10(chains.size)
    )


def sample_regression_posterior(x, y, slope_sd, n_draws=200_000):
    """Sample (a0, a1, sigma) for one regression, using a very fine sigma grid and the full observation covariance."""
    rng = np.random.default_rng(0)
    design = np.column_stack([np.ones(len(x)), x])
    prior_sd = np.array([100.0, slope_sd])
    basis, singular_values, _ = np.linalg.svd(design * prior_sd)
    sigma = np.exp(np.linspace(-16, 10, 20_001))
    variances = np.pad(singular_values**2, (0, len(x) - 2)) + sigma[:, None] ** 2
    log_weight = (
        -(np.log(variances) + (basis.T @ y) ** 2 / variances).sum(axis=1) / 2
        - sigma / 21
        + np.log(sigma)
    )
    cum_weights = np.cumsum(np.exp(log_weight - log_weight.max()))
    indices = np.searchsorted(
        cum_weights, (np.arange(n_draws) + 0.5) / n_draws * cum_weights[-1]
    )
    covariance = np.linalg.inv(
        design.T @ design / sigma[:, None, None] ** 2 + np.diag(prior_sd**-2)
    )
    means = covariance @ (design.T @ y) / sigma[:, None] ** 2
    coefs = means[indices] + np.matvec(
        np.linalg.cholesky(covariance)[indices], rng.standard_normal((n_draws, 2))
    )
    return {"a0": coefs[:, 0], "a1": coefs[:, 1], "sigma": sigma[indices]}


def multilevel_log_likelihood(events, mu1, mu2, tau1, tau2, r, sigma):
    """Sum the multivariate normal log density of each firm's returns."""
    population_cov = np.array([[tau1**2, r * tau1 * tau2], [r * tau1 * tau2, tau2**2]])
    total = 0.0
    for _, firm in events.groupby("ticker"):
        design = np.column_stack([np.ones(len(firm)), firm.earn_surp])
        covariance = design @ population_cov @ design.T + sigma**2 * np.eye(len(firm))
        residuals = firm.ab_ev_ret.to_numpy() - design @ [mu1, mu2]
        total -= (
            np.linalg.slogdet(2 * np.pi * covariance)[1]
            + residuals @ np.linalg.solve(covariance, residuals)
        ) / 2
    return total


def sample_multilevel_metropolis(events, firms, trend, n_chains=64, steps=1_200):
    """Run a Metropolis sampler under the default priors, with all coefficients in one dense normal linear model.

    Returns the shared parameters by name, and the firm coefficients as an array of shape (draws, firms, 2),
    with (intercept, slope) on the last axis.
    """
    rng = np.random.default_rng(1)
    x = events.earn_surp.to_numpy()
    y = events.ab_ev_ret.to_numpy()
    years = np.array([day.year * trend for day in events.ea_date])
    period_dummies = np.eye(np.ptp(years) + 1)[years - years.min()]
    firm_dummies = np.eye(len(firms))[[firms.index(ticker) for ticker in events.ticker]]
    design = np.column_stack(
        [
            np.ones(len(x)),
            period_dummies * x[:, None],
            firm_dummies,
            firm_dummies * x[:, None],
        ]
    )
    n_shared = 1 + period_dummies.shape[1]
    lags = np.abs(np.subtract.outer(np.arange(n_shared - 1), np.arange(n_shared - 1)))

    def evaluate_posterior(params):
        (tau1, tau2, sigma, sig_t), (r, rho) = np.exp(params.T[:4]), np.tanh(
            params.T[4:]
        )
        prior_chol = np.zeros((n_chains, design.shape[1], design.shape[1]))
        prior_chol[:, 0, 0] = 0.1
        scale = (sig_t / np.sqrt(1 - rho**2))[:, None, None]
        prior_chol[:, 1:n_shared, 1:n_shared] = (
            scale * np.linalg.cholesky(rho[:, None, None] ** lags) if trend else 40
        )
        firm_chol = np.array(
            [[tau1, 0 * r], [r * tau2, np.sqrt(1 - r**2) * tau2]]
        ).transpose(2, 0, 1)
        prior_chol[:, n_shared:, n_shared:] = np.kron(firm_chol, np.eye(len(firms)))
        precision_chol = np.linalg.cholesky(
            prior_chol.mT @ (design.T @ design) @ prior_chol / sigma[:, None, None] ** 2
            + np.eye(prior_chol.shape[1])
        )
        z = np.linalg.solve(
            precision_chol,
            (prior_chol.mT @ (design.T @ y) / sigma[:, None] ** 2)[..., None],
        )
        log_prob = ((z**2).sum(axis=(1, 2)) - y @ y / sigma**2) / 2 - len(
            y
        ) * np.log(sigma)
        log_prob -= np.log(np.diagonal(precision_chol, axis1=1, axis2=2)).sum(axis=1)
        log_prob += (
            params[:, :4].sum(axis=1)
            - tau1 / 0.1
            - tau2 / 40
            - sigma / 0.08
            - sig_t / 40
        )
        log_prob += 2 * np.log(1 - r**2) + 10 * np.log(1 + rho) + 5 * np.log(1 - rho)
        return (
            log_prob,
            (
                prior_chol
                @ np.linalg.solve(precision_chol.mT, z + rng.standard_normal(z.shape))
            )[..., 0],
        )

    params = np.array([-4, 0.5, -2.5, 0.5, 0, 0.5]) + 0.3 * rng.standard_normal(
        (n_chains, 6)
    )
    (log_prob, coefs), draws = evaluate_posterior(params), []
    for step in range(steps):
        if step < steps // 4:
            proposal_chol = np.linalg.cholesky(np.cov(params.T))
        proposed = params + 0.8 * rng.standard_normal(params.shape) @ proposal_chol.T
        proposed_log_prob, proposed_coefs = evaluate_posterior(proposed)
        accept = np.log(rng.random(n_chains)) < proposed_log_prob - log_prob
        params[accept], log_prob[accept], coefs[accept] = (
            proposed[accept],
            proposed_log_prob[accept],
            proposed_coefs[accept],
        )
        draws.append(np.hstack([params, coefs]))

    params, shared_coefs, firm_coefs = np.hsplit(
        np.vstack(draws[steps // 4 :]), [6, 6 + n_shared]
    )
    posterior = dict(zip(["tau[1]", "tau[2]", "sigma"], np.exp(params.T)))
    posterior |= {"L_Omega[2,1]": np.tanh(params[:, 4]), "mu_b[1]": shared_coefs[:, 0]}
    if trend:
        posterior |= {"sig_t": np.exp(params[:, 3]), "rho": np.tanh(params[:, 5])}
        posterior |= {
            f"b_t[{period}]": shared_coefs[:, period] for period in range(1, n_shared)
        }
    else:
        posterior["mu_b[2]"] = shared_coefs[:, 1]
    return (
        posterior,
        np.stack(np.hsplit(firm_coefs, 2), axis=2)
        + (shared_coefs[:, :2] * [1, not trend])[:, None, :],
    )


def sample_multilevel_grid(events, firms, n_draws=40_000):
    """Sample tau2 and the firm coefficients of the no-trend model from a grid covering every posterior mode.

    The grid axes are the standard deviations of the intercepts (at the mean x) and slopes, their correlation and sigma.
    """
    rng = np.random.default_rng(2)
    x_mean = events.earn_surp.mean()
    log_sigma_axis = np.log(events.ab_ev_ret.std()) + np.linspace(-0.2, 0.08, 8)
    axes = (
        np.linspace(-9, -3, 18),
        np.linspace(-7.5, 2.5, 55),
        np.linspace(-4.5, 4.5, 19),
        log_sigma_axis,
    )
    log_intercept_sd, log_tau2, atanh_corr, log_sigma = (
        axis.ravel() for axis in np.meshgrid(*axes)
    )
    intercept_sd = np.exp(log_intercept_sd)
    tau2 = np.exp(log_tau2)
    c = np.tanh(atanh_corr)
    sigma = np.exp(log_sigma)
    cov_factors = np.array(
        [
            [intercept_sd * c - x_mean * tau2, intercept_sd * np.sqrt(1 - c * c)],
            [tau2, 0 * c],
        ]
    ).transpose(2, 0, 1)
    tau1 = np.linalg.norm(cov_factors[:, 0], axis=1)
    columns = np.column_stack(
        [np.ones(len(events)), events.earn_surp, events.ab_ev_ret]
    )
    gram_matrices = [
        columns[events.ticker == firm].T @ columns[events.ticker == firm]
        for firm in firms
    ]

    def compute_firm_posterior(gram, grid_index):
        weighted = (
            cov_factors[grid_index].mT @ gram[:2] / sigma[grid_index, None, None] ** 2
        )
        return weighted, np.linalg.inv(
            np.eye(2) + weighted[:, :, :2] @ cov_factors[grid_index]
        )

    # Log priors, including the Jacobian of the transform from (tau1, tau2, r, sigma) to grid coordinates.
    log_prob = (
        5 * log_intercept_sd
        - 4 * np.log(tau1)
        + 2 * np.log(1 - c * c)
        + log_tau2
        + (1 - len(events)) * log_sigma
    )
    log_prob -= tau1 / 0.1 + tau2 / 40 + sigma / 0.08
    quad_form = (
        np.diag([0.1**-2, 40.0**-2, 0]) + sum(gram_matrices) / sigma[:, None, None] ** 2
    )
    for gram in gram_matrices:
        weighted, covariance = compute_firm_posterior(gram, slice(None))
        quad_form -= weighted.mT @ covariance @ weighted
        log_prob += np.log(np.linalg.det(covariance)) / 2
    mu_cov = np.linalg.inv(quad_form[:, :2, :2])
    mu_mean = np.matvec(mu_cov, quad_form[:, :2, 2])
    log_prob += (
        np.log(np.linalg.det(mu_cov))
        - quad_form[:, 2, 2]
        + np.vecdot(mu_mean, quad_form[:, :2, 2])
    ) / 2

    def sample_normal(mean, covariance):
        return mean + np.matvec(
            np.linalg.cholesky(covariance), rng.standard_normal(mean.shape)
        )

    cum_weights = np.cumsum(np.exp(log_prob - log_prob.max()))
    indices = np.searchsorted(
        cum_weights, (np.arange(n_draws) + 0.5) / n_draws * cum_weights[-1]
    )
    mu = sample_normal(mu_mean[indices], mu_cov[indices])
    firm_coefs = []
    for gram in gram_matrices:
        weighted, covariance = compute_firm_posterior(gram, indices)
        rhs = weighted[:, :, 2] - np.matvec(weighted[:, :, :2], mu)
        firm_coefs.append(
            mu
            + np.matvec(
                cov_factors[indices],
                sample_normal(np.matvec(covariance, rhs), covariance),
            )
        )
    return tau2[indices], np.stack(firm_coefs, axis=1)


def fit_dense_ols(predictors, y):
    """Return OLS coefficients and standard errors, intercept first, with NaN for collinear columns."""
    means, basis_cols = predictors.mean(axis=0), [0]
    design = np.column_stack([np.ones(len(y)), predictors - means])
    for column in range(1, design.shape[1]):
        if np.linalg.matrix_rank(design[:, [*basis_cols, column]], tol=1e-8) > len(
            basis_cols
        ):
            basis_cols.append(column)
    pseudoinverse = np.linalg.pinv(design[:, basis_cols])
    uncentre = np.eye(len(basis_cols))
    uncentre[0, 1:] = -means[np.array(basis_cols[1:], int) - 1]
    rss = np.sum((y - design[:, basis_cols] @ pseudoinverse @ y) ** 2)
    dof = len(y) - len(basis_cols)
    coefs, std_errors = np.full((2, design.shape[1]), np.nan)
    coefs[basis_cols] = uncentre @ (pseudoinverse @ y)
    if dof and rss > 1e-18:
        std_errors[basis_cols] = np.linalg.norm(
            uncentre @ pseudoinverse, axis=1
        ) * np.sqrt(rss / dof)
    return coefs, std_errors
