"""Analysis of sampler output in long format: one row per ``fit_id``, ``chain``, ``iteration`` and ``variable``."""
