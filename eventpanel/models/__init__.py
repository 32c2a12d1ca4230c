"""Bayesian regressions of a response on one predictor, fitted from aggregated moments.

Conditional on their variance parameters, all models are linear and Gaussian, so the coefficients are marginalised
analytically (Lindley and Smith, 1972). Fitting takes a single pass over the input rows and requires no MCMC.
"""
