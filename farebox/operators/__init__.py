"""DataFrame-to-DataFrame steps: loading lines, reports, quality checks, estimates and models."""
