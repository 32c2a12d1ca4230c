"""Reference SQL for the only Bayesian query with a closed-form solution."""

from eventpanel.plans.events_sql import VALID_EVENTS_SQL

# Standard conjugate update: posterior precision p = prior precision k + data precision, and h = p * posterior mean.
KNOWN_POPULATION_EFFECTS_SQL = f"""
WITH population AS (
    SELECT 0e0 AS mu1, 3e0 AS mu2, 0.01e0 AS tau1, 2e0 AS tau2, 0.2e0 AS r, 0.08e0 * 0.08e0 AS noise,
           pow(tau1 * tau2, 2) * (1 - r * r) AS prior_det,
           tau2 * tau2 / prior_det AS k11, -r * tau1 * tau2 / prior_det AS k12, tau1 * tau1 / prior_det AS k22
), sums AS (
    SELECT ticker, count(x) AS n, coalesce(sum(x), 0) AS sx, coalesce(sum(y), 0) AS sy,
           coalesce(sum(x * x), 0) AS xx, coalesce(sum(x * y), 0) AS xy, coalesce(sum(y * y), 0) AS yy
    FROM (SELECT DISTINCT ticker FROM event_panel) LEFT JOIN ({VALID_EVENTS_SQL}) USING (ticker) GROUP BY ticker
), posterior AS (
    SELECT *, k11 + n / noise AS p11, k12 + sx / noise AS p12, k22 + xx / noise AS p22, p11 * p22 - p12 * p12 AS det,
           sy / noise + k11 * mu1 + k12 * mu2 AS h1, xy / noise + k12 * mu1 + k22 * mu2 AS h2
    FROM sums, population
)
SELECT ticker, n, (p22 * h1 - p12 * h2) / det AS b0_mean, (p11 * h2 - p12 * h1) / det AS b1_mean,
       sqrt(p22 / det) AS b0_sd, sqrt(p11 / det) AS b1_sd,
       if(n = 0, 0, -(n * ln(2 * pi() * noise) + ln(prior_det * det) + yy / noise - h1 * b0_mean - h2 * b1_mean
                      + k11 * mu1 * mu1 + 2 * k12 * mu1 * mu2 + k22 * mu2 * mu2) / 2) AS log_marginal
FROM posterior
"""
