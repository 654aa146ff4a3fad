"""Statistical models: panel regressions and estimation of unobserved values."""
