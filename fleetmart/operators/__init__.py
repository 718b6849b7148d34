"""DataFrame-to-DataFrame operators the jobs are composed of."""
